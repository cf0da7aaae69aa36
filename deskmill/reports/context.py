"""Reports on model context size and the text removed by cleaning and truncation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.comments import clean_comment_texts
from deskmill.functions.text import trim_and_lower
from deskmill.operators.context import with_context
from deskmill.reports.common import field_group_key, fill_missing_keys
from deskmill.schemas import THREADS


def compare_budgets(tickets: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Report context sizes and omitted comments per budget. Threads are cleaned once for all budgets."""
    sizes = with_context(tickets, F.explode(F.lit(list(budgets)))).select(
        "max_chars",
        F.length("ticket_context").alias("chars"),
        (F.col("comments.omitted") + F.col("work_notes.omitted")).alias("omitted"),
        (F.length("all_sections") > F.col("max_chars")).alias("over_budget"),
    )
    metrics = sizes.groupBy("max_chars").agg(
        F.count("*").alias("records"),
        F.sum("chars").alias("total_chars"),
        F.max("chars").alias("longest_chars"),
        F.sum("omitted").alias("omitted_entries"),
        F.count_if(F.col("omitted") > 0).alias("records_with_omissions"),
        F.count_if("over_budget").alias("records_over_budget"),
    )
    return fill_missing_keys(metrics, zip(budgets), "max_chars int")


def length_percentiles(
    tickets: DataFrame, max_chars: int, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate context length percentiles per category using a mergeable sketch with at most 0.01% rank error."""
    contexts = with_context(tickets.select("*", field_group_key("category")), max_chars)
    lengths = contexts.select("category", F.length("ticket_context").alias("chars"))
    estimates = F.percentile_approx(
        "chars", [percent / 100 for percent in percents], 10_000
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates")).alias(
        "percent", "context_chars"
    )
    return (
        lengths.groupBy("category")
        .agg(F.count("*").alias("records"), estimates.alias("estimates"))
        .select("category", "records", by_percent)
        .select("category", "percent", "records", "context_chars")
    )


def noise_by_author(tickets: DataFrame) -> DataFrame:
    """Count each author's comments that are dropped as ``noise``, ``emptied`` by cleaning or ``kept``.

    An author with many short kept comments is likely an automated sender that the filter misses.
    """
    entries = F.array_compact(
        F.concat(*(F.coalesce(f"discussions.{name}", F.array()) for name in THREADS))
    )
    entry_lengths = F.zip_with(
        "entries",
        clean_comment_texts(F.col("entries")),
        lambda entry, cleaned: F.struct(
            trim_and_lower(entry["created_by"]).alias("author"),
            F.length(entry["text"]).alias("before"),
            F.length(cleaned).alias("after"),
        ),
    )
    cleaned_length = F.col("after")
    return (
        tickets.select(entries.alias("entries"))
        .select(F.inline(entry_lengths))
        .groupBy("author")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(cleaned_length.isNull()).alias("noise"),
            F.count_if(cleaned_length == 0).alias("emptied"),
            F.count_if(cleaned_length > 0).alias("kept"),
            F.sum("before").alias("raw_chars"),
            F.sum("after").alias("kept_chars"),
        )
        .fillna(0)
    )
