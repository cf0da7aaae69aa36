"""Human-readable views of shard records: searchable fields, a numbered listing and ticket details."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.reuse import reusable
from deskmill.functions.text import (
    null_if_empty,
    first_non_empty,
    filter_non_blank,
    trim,
)
from deskmill.operators.columns import Step, with_steps
from deskmill.operators.ordering import sort_by_range, number_rows
from deskmill.schemas import SUMMARY_FIELDS, TEXT_FIELDS, THREADS, string_struct
from deskmill.session import cached

# Maps each searchable field to its JSON paths in nested and flat records, in order of precedence.
_SEARCH_SOURCES = {
    "incident_number": (
        "incident_number",
        "incident_fields.number",
        "metadata.incident_number",
        "number",
    ),
    "sys_id": ("sys_id", "incident_fields.sys_id", "metadata.sys_id"),
    **{name: (name, f"incident_fields.{name}") for name in SUMMARY_FIELDS},
    "source_path": ("source_path",),
}
SEARCH_FIELDS = (*_SEARCH_SOURCES, "reasons", "search_blob")
# Fields of the detail view, in display order.
_DETAIL_FIELDS = (
    "incident_number",
    "number",
    "sys_id",
    "state",
    "active",
    "opened_at",
    "closed_at",
    "priority",
    "assignment_group",
    "assigned_to",
    "sys_created_by",
    "contact_type",
    "category",
    "subcategory",
    "u_resource",
    "close_code",
    "source_path",
)

LINE_WIDTH = 160


def _extract_paths(paths: Iterable[str]) -> Step:
    """Extract strings at JSON paths one or two levels deep into ``_record``. Much cheaper than parsing per path."""
    keys_by_parent = defaultdict(list)
    for path in dict.fromkeys(paths):
        parent, _, key = path.rpartition(".")
        keys_by_parent[parent].append(key)
    schema_fields = [f"{key}: string" for key in keys_by_parent.pop("")]
    schema_fields += [
        f"{parent}: {string_struct(*keys)}" for parent, keys in keys_by_parent.items()
    ]
    return {
        "_record": jsontext.read(
            "document", as_type=f"struct<{', '.join(schema_fields)}>"
        )
    }


def _first_non_empty(paths: Iterable[str]) -> Column:
    return first_non_empty(*(f"_record.{path}" for path in paths))


@reusable
def _search_steps() -> tuple[Step, ...]:
    reasons_array = jsontext.read("document", "rejection_reasons", "array<string>")
    reasons = F.when(
        reasons_array.isNotNull(), F.array_join(filter_non_blank(reasons_array), ",")
    ).otherwise(trim(jsontext.read("document", "rejection_reasons")))
    fields = {
        name: trim(_first_non_empty(paths)) for name, paths in _SEARCH_SOURCES.items()
    } | {"reasons": F.col("_reasons")}
    blob = F.lower(F.array_join(F.array_remove(F.array(*fields), ""), " "))
    return (
        {**_extract_paths(chain(*_SEARCH_SOURCES.values())), "_reasons": reasons},
        fields,
        {"search_blob": blob},
    )


def with_search_fields(df: DataFrame) -> DataFrame:
    """Add the searchable fields, an external tool's rejection ``reasons``, and a ``search_blob`` combining them all."""
    return with_steps(df, _search_steps())


def summary_line(width: int = LINE_WIDTH) -> Column:
    """Format a record's ``list_index`` and searchable fields as a summary of at most ``width`` characters."""

    def format_cell(name: str, min_width: int) -> Column:
        value = F.coalesce(null_if_empty(F.col(name)), F.lit("-"))
        return F.rpad(value, F.greatest(F.length(value), F.lit(min_width)), " ")

    line = F.concat_ws(
        "  ",
        F.format_string("%6s", "list_index"),
        format_cell("incident_number", 12),
        format_cell("state", 10),
        F.substring(format_cell("category", 16), 1, 16),
        F.replace(format_cell("short_description", 1), F.lit("\n"), F.lit(" ")),
    )
    return F.regexp_replace(line, rf"(?s)^(.{{{max(width - 1, 0)}}})..+", "$1…")


def format_listing(indexed_df: DataFrame, width: int = LINE_WIDTH) -> DataFrame:
    """Number records from ``with_search_fields`` in file order and summarize each in at most ``width`` characters."""
    listing_df = indexed_df.select(
        "shard", "line_no", "incident_number", "state", "category", "short_description"
    )
    # The sort reads its input twice, once for sampling, so cache it to avoid parsing the JSON again.
    with cached(listing_df) as cached_df:
        numbered_df = number_rows(
            sort_by_range(cached_df, "shard", "line_no"), "list_index"
        ).rows
    return numbered_df.select(
        "shard", "line_no", "list_index", summary_line(width).alias("summary_line")
    )


@reusable
def _detail_steps() -> tuple[Step, Step]:
    detail_paths = {name: (name, f"incident_fields.{name}") for name in _DETAIL_FIELDS}
    text_paths = {name: (f"incident_fields.{name}", name) for name in TEXT_FIELDS}
    lines = (
        F.concat(F.lit(f"{name}: "), _first_non_empty(paths))
        for name, paths in detail_paths.items()
    )
    columns = {"facts": F.array_compact(F.array(*lines))}
    columns |= {
        name: trim(_first_non_empty(paths)) for name, paths in text_paths.items()
    }
    for name in THREADS:
        texts = jsontext.read(
            "document", f"discussions.{name}", "array<struct<text: string>>"
        )["text"]
        columns[name] = F.array_join(filter_non_blank(texts), "\n\n")
    return _extract_paths(chain(*detail_paths.values(), *text_paths.values())), columns


def format_details(df: DataFrame) -> DataFrame:
    """Return each record's ``facts`` as "key: value" lines, its text fields, and both raw threads in stored order."""
    return with_steps(
        df.select("shard", "line_no", "document"), _detail_steps(), drop=["document"]
    )
