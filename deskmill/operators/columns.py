"""Helpers for building columns and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Step = Mapping[str, Column]


def named_map(values: Mapping[str, Column]) -> Column:
    """Build a map column of the values keyed by name. Exploding it yields one row per entry."""
    return F.create_map(
        *(column for name, value in values.items() for column in (F.lit(name), value))
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can reference without recomputing it.

    Spark pushes a filter through a projection by inlining the column's expression. It doesn't push one through
    a generator, so the value is produced by exploding a single-element array. Generators also block nested
    column pruning, so extract any required struct fields first.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_steps(
    df: DataFrame, steps: Iterable[Step], drop: Iterable[str] = ()
) -> DataFrame:
    """Add columns in sequential steps, where each step can reference columns from earlier ones.

    Added columns prefixed with ``_`` are temporary and are dropped at the end, along with those in ``drop``.
    """
    columns_to_drop = list(drop)
    for step in steps:
        df = df.withColumns(dict(step))
        columns_to_drop += [name for name in step if name.startswith("_")]
    return df.drop(*columns_to_drop) if columns_to_drop else df
