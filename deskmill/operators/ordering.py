"""Global ordering operations that avoid moving all rows to a single partition."""

from __future__ import annotations

import json
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.session import reliable_checkpoint

# Largest limit that uses Spark's built-in top-N, which merges every partition's top rows in a single task.
_MAX_SINGLE_TASK_LIMIT = 1_000


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def sort_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` and sort each partition. Later row-wise operations and explodes preserve the order."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_rows(sorted_df: DataFrame, output_col: str) -> NumberedRows:
    """Assign consecutive 0-based row numbers to the output of ``sort_by_range``.

    Only per-partition aggregates are collected to the driver. Range boundaries come from sampling, so the
    DataFrame is checkpointed first to keep them stable.
    """
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    indexed_df = reliable_checkpoint(indexed_df)
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    count = 0
    for partition_id, first_serial, partition_size in partition_stats:
        offsets[partition_id] = count - first_serial
        count += partition_size
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return NumberedRows(
        indexed_df.withColumn(output_col, F.col("_serial") + offset).drop(
            "_range", "_serial"
        ),
        count,
    )


def with_prefix_sum(sorted_df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` to ``sort_by_range`` output. Collects one sum per partition."""
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    indexed_df = reliable_checkpoint(indexed_df)
    partition_sums = dict(indexed_df.groupBy("_range").sum(value_col).collect())
    offsets = list(
        accumulate(
            (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
            initial=0,
        )
    )
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    running_total = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_serial")
    )
    return indexed_df.withColumn(
        output_col, offset + running_total - F.col(value_col)
    ).drop("_range", "_serial")


def take_first(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``limit`` rows in the given order. Intended for narrow rows."""
    if limit <= _MAX_SINGLE_TASK_LIMIT:
        return df.orderBy(*order_by).limit(limit)
    return (
        number_rows(sort_by_range(df, *order_by), "_place")
        .rows.filter(F.col("_place") < limit)
        .drop("_place")
    )


def is_among_first(df: DataFrame, limit: int, unique_key: Column) -> Column:
    """Return a predicate matching the ``limit`` rows with the lowest keys. Only the keys are ranked."""
    max_key_df = take_first(df.select(unique_key.alias("key")), limit, "key").agg(
        F.max("key").alias("key")
    )
    max_key_json = max_key_df.select(F.to_json(F.struct("key"))).first()[0]
    return unique_key <= F.from_json(F.lit(max_key_json), max_key_df.schema)["key"]


def filter_first(df: DataFrame, limit: int, unique_key: Column) -> DataFrame:
    """Return the ``limit`` wide rows with the lowest keys, filtering on a cutoff key so the scan can skip the rest."""
    return df.filter(is_among_first(df, limit, unique_key))


def draw(
    df: DataFrame, sample_size: int, total_rows: int, unique_key: str
) -> DataFrame:
    """Return a deterministic, hash-based sample of ``sample_size`` rows out of ``total_rows``."""
    key_hash = F.xxhash64(unique_key)
    return (
        df.filter(F.pmod(key_hash, max(total_rows, 1)) < 2 * sample_size + 100)
        .orderBy(key_hash)
        .limit(sample_size)
    )
