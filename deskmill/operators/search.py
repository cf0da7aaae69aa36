"""Batch text search over shard records.

A search is a list of terms and ``field:value`` filters, all of which must match as case-insensitive substrings.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deskmill.functions.patterns import java_regex
from deskmill.functions.reuse import reusable
from deskmill.functions.text import trim_and_lower
from deskmill.operators.keyed import join_lookup_adaptive
from deskmill.operators.postings import (
    candidates,
    ngram_counts,
    posting_lists,
    rarest_ngrams,
    record_ngrams,
    search_ngrams,
    intersect_postings,
)
from deskmill.session import MAX_BROADCAST_BYTES, reliable_checkpoint
from deskmill.sources.tables import collect_within_limit

# Maps each filterable column to the field names accepted for it in a search.
_FILTER_NAMES = {
    "incident_number": ("incident_number", "incident", "number"),
    "sys_id": ("sys_id", "sysid"),
    "state": ("state",),
    "category": ("category",),
    "subcategory": ("subcategory",),
    "u_resource": ("u_resource", "resource"),
    "close_code": ("close_code", "closecode"),
    "source_path": ("source_path", "source", "path"),
}
_DEFAULT_SEARCH_COLUMN = "search_blob"

HIT_COLUMNS = ("search_id", "shard", "line_no", "incident_number", "short_description")
MAX_INLINE_SEARCHES = 200


@reusable
def _parse_conditions() -> Column:
    """Parse ``query_text`` into an array of structs: the ``column`` to search and the substring (``needle``)."""

    def parse_token(token: Column) -> Column:
        is_filter = token.contains(":") & ~token.startswith(":") & ~token.endswith(":")
        parts = F.split(token, ":", 2)
        columns = (
            F.when(is_filter & parts[0].isin(*aliases), column)
            for column, aliases in _FILTER_NAMES.items()
        )
        term = F.when(is_filter, F.get(parts, 1)).otherwise(token)
        return F.struct(
            F.coalesce(*columns, F.lit(_DEFAULT_SEARCH_COLUMN)).alias("column"),
            term.alias("needle"),
        )

    return F.transform(
        F.regexp_extract_all(
            trim_and_lower("query_text"), F.lit(java_regex(r"\S+")), 0
        ),
        parse_token,
    )


def parse_searches(searches: DataFrame) -> DataFrame:
    """Parse searches (search_id, query_text) into ``search_id`` and ``conditions``."""
    return searches.select("search_id", _parse_conditions().alias("conditions"))


def search_digest() -> Column:
    """Hash the conditions in ``query_text``, ignoring order and duplicates."""
    return F.sha2(F.to_json(F.sort_array(F.array_distinct(_parse_conditions()))), 256)


def verify_candidates(
    pairs: DataFrame, records: DataFrame, searches: DataFrame
) -> DataFrame:
    """Join candidate ``pairs`` (search_id, serial) to their records and keep those that match all conditions."""

    def matches(condition: Column) -> Column:
        fields = (
            F.when(condition["column"] == name, F.lower(name)) for name in _FILTER_NAMES
        )
        return F.coalesce(*fields, _DEFAULT_SEARCH_COLUMN).contains(condition["needle"])

    return (
        join_lookup_adaptive(pairs, searches, ["search_id"])
        .join(records, "serial")
        .filter(F.forall("conditions", matches))
    )


def _match_inline(indexed_df: DataFrame, searches: Sequence[Row]) -> DataFrame:
    """Evaluate all searches as literal predicates in one pass, without a shuffle."""
    hits = []
    for search_id, conditions in searches:
        predicates = (
            F.col(f"haystacks.{column}").contains(term) for column, term in conditions
        )
        hits.append(F.when(reduce(operator.and_, predicates, F.lit(True)), search_id))
    search_fields = F.struct(
        *(F.lower(name).alias(name) for name in _FILTER_NAMES), _DEFAULT_SEARCH_COLUMN
    )
    records = indexed_df.select(*HIT_COLUMNS[1:], search_fields.alias("haystacks"))
    return records.withColumn(
        "search_id", F.explode(F.array_compact(F.array(*hits).cast("array<bigint>")))
    )


def _match_by_postings(
    indexed_df: DataFrame, searches: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Build posting lists for the query n-grams, intersect each search's rarest ones and verify the candidates."""
    searchable_df = indexed_df.select(
        *dict.fromkeys([*HIT_COLUMNS[1:], *_FILTER_NAMES, _DEFAULT_SEARCH_COLUMN])
    )
    records = reliable_checkpoint(
        searchable_df.withColumn("serial", F.monotonically_increasing_id())
    )
    query_ngrams = search_ngrams(searches)
    unique_ngrams = query_ngrams.select("piece").distinct()
    occurrences = join_lookup_adaptive(
        record_ngrams(records),
        unique_ngrams,
        ["piece"],
        "left_semi",
        max_broadcast_bytes,
    )
    postings = reliable_checkpoint(posting_lists(occurrences))
    rarest = reliable_checkpoint(rarest_ngrams(query_ngrams, ngram_counts(postings)))
    return verify_candidates(
        candidates(intersect_postings(rarest, postings, max_broadcast_bytes)),
        records,
        searches,
    )


def run_searches(
    indexed_df: DataFrame,
    searches: DataFrame,
    max_inline: int = MAX_INLINE_SEARCHES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per match between a search (search_id, query_text) and a record from ``with_search_fields``.

    A filter on an unknown field falls back to full-text search, and a blank search matches every record. Up to
    ``max_inline`` searches run in one pass without a shuffle. Use a ``TicketCatalog`` to search the same records
    repeatedly.
    """
    searches = parse_searches(searches)
    collected = collect_within_limit(searches, max_inline)
    hits = (
        _match_by_postings(indexed_df, searches, max_broadcast_bytes)
        if collected is None
        else _match_inline(indexed_df, collected)
    )
    return hits.select(*HIT_COLUMNS)
