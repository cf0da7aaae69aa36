"""Reports for inspecting a completed run's output folders before release."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.functions.pii import PLACEHOLDERS, redact, count_redactions
from deskmill.operators.columns import named_map
from deskmill.operators.keyed import top_per_key
from deskmill.operators.ordering import sort_by_range, number_rows
from deskmill.operators.records import with_embedded_ticket
from deskmill.operators.synthesis import REDACTED_COLUMNS
from deskmill.reports.common import fill_missing_keys
from deskmill.sources.tables import read_parquet

QA_VIEW_COLUMNS = (
    "incident_number",
    "short_description",
    "qa_question",
    "qa_answer",
    "qa_summary",
    "qa_tags",
    "quality_reason",
)
# The free-text columns of each output.
_AUDITED_COLUMNS = {
    "accepted": (*REDACTED_COLUMNS, "qa_tags"),
    "rejected": ("quality_reason", "quality_raw"),
}


def _sort_columns(df: DataFrame) -> list[str]:
    """Return the sort keys: source_path followed by every other column, so that only identical rows tie."""
    return sorted(df.columns, key=lambda name: name != "source_path")


def preview_rows(
    df: DataFrame, columns: Sequence[str] = QA_VIEW_COLUMNS, count: int = 3
) -> DataFrame:
    """Return the first ``count`` rows in ``with_row_index`` order, selecting the requested columns that exist."""
    return (
        df.orderBy(_sort_columns(df))
        .limit(count)
        .select(*(name for name in columns if name in df.columns))
    )


def with_row_index(df: DataFrame) -> DataFrame:
    """Prepend a deterministic, zero-based ``row_index`` that is independent of the storage layout."""
    return number_rows(sort_by_range(df, *_sort_columns(df)), "row_index").rows.select(
        "row_index", *df.columns
    )


def get_row_at_index(df: DataFrame, index: int = 0) -> DataFrame:
    """Return the ``with_row_index`` row at ``index``, sorting only the paths and then the matching path's rows."""
    paths_df, count = number_rows(
        sort_by_range(df.select("source_path"), "source_path"), "row_index"
    )
    if not 0 <= index < count:
        raise ValueError(f"There is no row {index} among {count} rows.")
    matches_path = F.col("source_path").eqNullSafe(
        paths_df.filter(F.col("row_index") == index).first().source_path
    )
    global_index = (
        F.col("row_index")
        + paths_df.filter(matches_path).agg(F.min("row_index")).first()[0]
    )
    return (
        with_row_index(df.filter(matches_path))
        .withColumn("row_index", global_index)
        .filter(F.col("row_index") == index)
    )


def with_original_ticket(df: DataFrame) -> DataFrame:
    """Parse the embedded original ticket JSON, if present."""
    ticket_json = (
        F.col("original_ticket_json")
        if "original_ticket_json" in df.columns
        else F.lit(None)
    )
    return with_embedded_ticket(df, ticket_json).drop("top_level_keys", "number")


def unpivot_fields(indexed_df: DataFrame) -> DataFrame:
    """Unpivot to one row per ``row_index`` and column, with ``position``, ``column_name`` and a string ``value``."""

    def format_value(name: str, dtype: str) -> Column:
        is_array = dtype == "array<string>"
        text = (
            F.when(F.size(name) > 0, F.array_join(name, ", "))
            if is_array
            else F.col(name).cast("string")
        )
        return F.coalesce(text, F.lit("[missing]"))

    fields = named_map(
        {
            name: format_value(name, dtype)
            for name, dtype in indexed_df.dtypes
            if name != "row_index"
        }
    )
    return indexed_df.select(
        "row_index", F.posexplode(fields).alias("position", "column_name", "value")
    )


def browse_output(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    *,
    head: bool = False,
    count: int = 3,
) -> DataFrame:
    """Read an output with ``row_index`` and the requested columns that exist; ``head`` limits it to ``count`` rows."""
    output_df = read_parquet(spark, folder)
    indexed_df = with_row_index(
        preview_rows(output_df, output_df.columns, count) if head else output_df
    )
    return indexed_df.select(
        "row_index",
        *(name for name in columns or output_df.columns if name in output_df.columns),
    )


def inspect_outputs(
    spark: SparkSession, accepted_path: str, rejected_path: str
) -> DataFrame:
    """Report each output's row count, columns and first paths, plus the total count. Fail if a folder is missing."""
    outputs = {
        "accepted": read_parquet(spark, accepted_path),
        "rejected": read_parquet(spark, rejected_path),
    }
    summary_dfs = []
    for name, df in outputs.items():
        count_df = df.agg(F.count("*").alias("row_count"))
        summary_dfs.append(
            count_df.withColumn("output", F.explode(F.lit([name, "total"])))
        )
        summary_dfs.append(
            preview_rows(df.select("source_path"), ["source_path"]).withColumn(
                "output", F.lit(name)
            )
        )
    column_name_exprs = (
        F.when(F.col("output") == name, F.lit(df.columns))
        for name, df in outputs.items()
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs)
        .groupBy("output")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.coalesce(*column_name_exprs, F.array()).alias("column_names"),
            F.sort_array(F.collect_list("source_path")).alias("first_paths"),
        )
    )


def _explode_text_columns(df: DataFrame, output: str) -> DataFrame:
    text_map = named_map(
        {
            name: F.col(name) if name == "qa_tags" else F.array(name)
            for name in _AUDITED_COLUMNS[output]
        }
    )
    arrays_df = df.select(
        F.lit(output).alias("output"), F.explode(text_map).alias("column_name", "texts")
    )
    return arrays_df.select("output", "column_name", F.explode("texts").alias("text"))


def pii_audit(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count ``checked`` values, ``flagged`` values and matches by PII type, per output and free-text column."""
    texts_df = _explode_text_columns(accepted_df, "accepted").unionByName(
        _explode_text_columns(rejected_df, "rejected")
    )
    redaction_counts = count_redactions(F.col("text"), F.col("redacted"))
    counts_df = texts_df.withColumn("redacted", redact("text")).withColumns(
        redaction_counts
    )
    metrics_df = counts_df.groupBy("output", "column_name").agg(
        F.count("*").alias("checked"),
        F.count_if(F.greatest(*PLACEHOLDERS) > 0).alias("flagged"),
        *(F.sum(pii_type).alias(pii_type) for pii_type in PLACEHOLDERS),
    )
    expected_keys = [
        (output, name) for output, names in _AUDITED_COLUMNS.items() for name in names
    ]
    return fill_missing_keys(
        metrics_df, expected_keys, "output string, column_name string"
    )


def top_tags(accepted_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent tags per category, with their row count and ``share`` of the category's rows."""
    # Append a null sentinel tag to every row to get the category total in the same pass. It always ranks first.
    distinct_tags = F.array_distinct(F.transform("qa_tags", lambda tag: F.lower(tag)))
    exploded_tag = F.explode(F.array_append(distinct_tags, F.lit(None).cast("string")))
    tags_df = accepted_df.select(
        F.lower("category").alias("category"), exploded_tag.alias("tag")
    )
    counts_df = tags_df.groupBy("category", "tag").agg(F.count("*").alias("qa_rows"))
    share = F.col("qa_rows") / F.max("qa_rows").over(Window.partitionBy("category"))
    return (
        top_per_key(
            counts_df,
            ["category"],
            [F.desc("qa_rows"), F.asc_nulls_first("tag")],
            count + 1,
        )
        .select(
            "category",
            (F.col("rank") - 1).alias("rank"),
            "tag",
            "qa_rows",
            share.alias("share"),
        )
        .filter("rank > 0")
    )
