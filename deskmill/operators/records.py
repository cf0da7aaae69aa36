"""Parse and look up records in JSONL shards. Ours are nested tickets; other tools write flat or mixed schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.text import null_if_empty, trim
from deskmill.operators.columns import with_pushdown_barrier
from deskmill.operators.documents import with_document
from deskmill.operators.keyed import join_lookup
from deskmill.operators.tickets import with_ticket_blocks
from deskmill.schemas import TICKET_BLOCKS

# JSON paths that may hold the incident number, in order of precedence.
_NUMBER_SOURCES = (
    "incident_fields.number",
    "metadata.incident_number",
    "incident_number",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``document``, dropping lines that are blank, malformed or not a JSON object."""
    return (
        with_document(lines, "line", trimmed=True)
        .filter("document IS NOT NULL")
        .drop("is_json")
    )


def record_tickets(
    records: DataFrame, record_id: Column | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Convert parsed records to tickets for the model stages. ``record_id`` defaults to shard and line number."""
    id_cols = {
        "record_id": F.struct("shard", "line_no") if record_id is None else record_id,
        "source_path": jsontext.read("document", "source_path"),
    }
    return with_ticket_blocks(records.withColumns(id_cols)).select(
        *id_cols, *TICKET_BLOCKS, *carry
    )


def record_number() -> Column:
    """Return the incident number used as a record's lookup key, or an empty string if it has none."""
    return trim(
        F.coalesce(
            *(
                null_if_empty(jsontext.read("document", path))
                for path in _NUMBER_SOURCES
            )
        )
    )


def find_first_matches(
    incidents: DataFrame, records: DataFrame, *carry: str
) -> DataFrame:
    """Return the ``incidents`` (one row per incident_number) found in ``records``, with their number of ``matches``.

    Each row includes the shard, line_no and ``carry`` columns of its first match in file order.
    """
    keyed_df = with_pushdown_barrier(
        records, "incident_number", record_number()
    ).filter("incident_number != ''")
    return (
        join_lookup(keyed_df, incidents, ["incident_number"], "inner")
        .groupBy(*incidents.columns)
        .agg(
            F.count("*").alias("matches"),
            F.min(F.struct("shard", "line_no", *carry)).alias("first"),
        )
        .select(*incidents.columns, "matches", "first.*")
    )


def look_up(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Add each lookup's number of ``matches`` and the shard, line_no and source_path of its first match.

    The lookup's ``incident_number`` is trimmed and must then match exactly.
    """
    trimmed_df = lookups.withColumn("incident_number", trim("incident_number"))
    records_with_paths = records.withColumn(
        "source_path", trim(jsontext.read("document", "source_path"))
    )
    matches_df = find_first_matches(
        trimmed_df.select("incident_number").distinct(),
        records_with_paths,
        "source_path",
    )
    return join_lookup(trimmed_df, matches_df, ["incident_number"]).fillna(
        {"matches": 0}
    )


def with_embedded_ticket(df: DataFrame, value: Column) -> DataFrame:
    """Parse a serialized ticket of any size from ``value`` and add it as the JSON object ``ticket_json``.

    Also add the object's ``top_level_keys`` and incident ``number``, and the ``kind`` of input.
    The kind is 'missing' for null or blank, 'object' for an object, 'value' for any other
    JSON (wrapped in ``_value``), and 'raw' for unparseable text (wrapped in ``_raw``).
    """
    text = F.col("_text")
    parsed = F.col("_parsed")
    kind = F.col("kind")
    kind_expr = (
        F.when(text == "", "missing")
        .when(parsed.isNull(), "raw")
        .when(jsontext.is_object(parsed), "object")
        .otherwise("value")
    )
    ticket = (
        F.when(kind == "object", text)
        .when(kind == "value", F.concat(F.lit('{"_value":'), text, F.lit("}")))
        .when(kind == "raw", F.to_json(F.struct(text.alias("_raw"))))
    )
    wrapper_keys = F.when(kind == "missing", F.array()).otherwise(
        F.array(F.concat(F.lit("_"), kind))
    )
    output_cols = {
        "top_level_keys": F.coalesce(jsontext.keys(parsed), wrapper_keys),
        "number": trim(jsontext.read(parsed, "incident_fields.number")),
        "ticket_json": ticket,
    }
    parsed_df = with_pushdown_barrier(
        df.withColumn("_text", trim(value.cast("string"))),
        "_parsed",
        jsontext.parse(text),
    )
    reparsed_df = with_pushdown_barrier(
        parsed_df, "_parsed", jsontext.parse_oversized(text, parsed)
    )
    return (
        reparsed_df.withColumn("kind", kind_expr)
        .withColumns(output_cols)
        .drop("_text", "_parsed")
    )
