"""Cluster stored rows by a *bucket* number derived from their key, so small batches can avoid a full scan.

Files are sorted by bucket rather than partitioned by it. Parquet statistics then let a scan skip the row groups and
pages of other buckets, without creating a small file per bucket.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.sources.tables import collect_within_limit

BUCKET_COLUMN = "_part"

# A batch that affects more buckets than this uses a full scan, as the filter would cost more than it saves.
_MAX_LISTED_BUCKETS = 500
# Parquet checks IN lists up to this size value by value, and longer lists only by their min and max.
_MAX_PUSHDOWN_VALUES = 10


def hash_bucket(*keys: str) -> Column:
    """Hash the keys into one of about a million buckets."""
    return F.pmod(F.xxhash64(*keys), 1 << 20)


def cluster_by_bucket(
    df: DataFrame, bucket: Column, *, together: bool = False
) -> DataFrame:
    """Add the bucket column and sort partitions by it for writing. ``together`` gives each file a disjoint range."""
    bucketed_df = df.withColumn(BUCKET_COLUMN, bucket.cast("bigint"))
    return (
        bucketed_df.repartitionByRange(BUCKET_COLUMN) if together else bucketed_df
    ).sortWithinPartitions(BUCKET_COLUMN)


def affected_buckets_filter(batch_df: DataFrame, bucket: Column) -> Column:
    """Return a predicate that keeps at least the stored rows whose bucket occurs in ``batch_df`` or is null."""
    affected_buckets = collect_within_limit(
        batch_df.select(bucket).dropna().distinct(), _MAX_LISTED_BUCKETS
    )
    if affected_buckets is None:
        return F.lit(True)
    return pushdown_isin(
        BUCKET_COLUMN, [value for (value,) in affected_buckets]
    ) | F.isnull(BUCKET_COLUMN)


def pushdown_isin(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate that can be pushed down to Parquet files sorted by ``column``.

    For short lists, Parquet skips every page without a match. For longer lists, it skips the row groups whose
    dictionary or Bloom filter has no match.
    """
    max_list_size = (
        _MAX_PUSHDOWN_VALUES if len(values) <= _MAX_LISTED_BUCKETS else len(values)
    )

    def build_predicate(sorted_values: Sequence[int]) -> str:
        if len(sorted_values) <= max_list_size:
            return f"{column} IN ({', '.join(f'{value}L' for value in sorted_values) or 'NULL'})"
        lower = sorted_values[: len(sorted_values) // 2]
        upper = sorted_values[len(sorted_values) // 2 :]
        below = f"{column} < {upper[0]}L"
        above = f"{column} >= {upper[0]}L"
        return f"({below} AND {build_predicate(lower)} OR {above} AND {build_predicate(upper)})"

    # A SQL string takes one JVM call instead of one per value.
    return F.expr(build_predicate(sorted(values)))
