"""Shared helpers for reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import trim_and_lower
from deskmill.sources.tables import literal_rows


def field_group_key(name: str, alias: str | None = None) -> Column:
    """Return an incident field as a trimmed, lowercase grouping key. Empty values form their own group."""
    return trim_and_lower(f"incident_fields.{name}").alias(alias or name)


def agreement_counts(
    first: Column, second: Column, first_only_alias: str, second_only_alias: str
) -> list[Column]:
    """Return aggregate expressions for the record count and the confusion matrix of two keep/reject decisions."""
    return [
        F.count("*").alias("records"),
        F.count_if(first & second).alias("both_keep"),
        F.count_if(first & ~second).alias(first_only_alias),
        F.count_if(~first & second).alias(second_only_alias),
        F.count_if(~first & ~second).alias("neither"),
    ]


def fill_missing_keys(
    metrics: DataFrame,
    keys: Iterable[tuple],
    schema: str,
    zeros: Iterable[str] | None = None,
) -> DataFrame:
    """Return one row per key, even without data. Fill nulls with 0 in ``zeros`` (default: all numeric columns)."""
    expected_keys = literal_rows(metrics.sparkSession, keys, schema)
    # The metrics have at most one row per configured key, so they are safe to broadcast.
    join_keys = [name for name in expected_keys.columns if name in metrics.columns]
    return expected_keys.join(F.broadcast(metrics), join_keys, "left").fillna(
        0, None if zeros is None else list(zeros)
    )
