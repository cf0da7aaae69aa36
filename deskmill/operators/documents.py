"""Parse a column of JSON strings, each expected to contain a single object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.reuse import reusable
from deskmill.functions.text import let, trim_long
from deskmill.operators.columns import with_pushdown_barrier
from deskmill.session import configure_session


@reusable
def _parse_steps(
    column: str, trimmed: bool
) -> tuple[Column, Column, dict[str, Column]]:
    text = trim_long(F.col(column)) if trimmed else F.col(column)
    document = F.col("document")
    output_cols = {
        "is_json": document.isNotNull(),
        "document": F.when(jsontext.is_object(document), document),
    }
    return (
        let(text, jsontext.parse),
        jsontext.parse_oversized(text, document),
        output_cols,
    )


def with_document(df: DataFrame, column: str, *, trimmed: bool = False) -> DataFrame:
    """Parse ``column``, adding ``document`` (null unless a JSON object) and ``is_json`` (true for any valid JSON)."""
    configure_session(df.sparkSession)
    primary_parse, fallback_parse, output_cols = _parse_steps(column, trimmed)
    return with_pushdown_barrier(
        with_pushdown_barrier(df, "document", primary_parse), "document", fallback_parse
    ).withColumns(output_cols)


def with_document_to_edit(
    df: DataFrame, column: str, fallback_parse: Column
) -> DataFrame:
    """Parse like ``with_document``, with ``MemberEdit.second_look`` as the only Python step, added as ``second_look``."""
    configure_session(df.sparkSession)
    primary_parse, _, output_cols = _parse_steps(column, False)
    parsed_df = with_pushdown_barrier(
        with_pushdown_barrier(df, "document", primary_parse),
        "second_look",
        fallback_parse,
    )
    return parsed_df.withColumn(
        "document", F.coalesce("document", "second_look.document")
    ).withColumns(output_cols)
