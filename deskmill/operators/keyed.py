"""Joins and per-key operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.session import MAX_BROADCAST_BYTES

# Per-row overhead in a broadcast hash table, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 100
# Bloom filter size in 64-bit words. The false positive rate is about 1 in 500 at 1M keys and 1 in 20 at 5M keys.
_FILTER_WORDS, _BITS_PER_KEY = 500_000, 3


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the grouping keys. Spark sorts fastest when leading bytes differ, and paths share prefixes."""
    return [F.xxhash64(*keys), *keys]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with a 1-based ``rank``.

    Spark applies the limit within each task before the shuffle, so a hot key contributes only a few rows per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``version_cols``."""
    return top_per_key(df, keys, [F.desc(name) for name in version_cols], 1).drop(
        "rank"
    )


def _skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hash_fn: Callable[..., Column],
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split skewed partitions of ``df``.

    AQE does so only if both sides come directly from a shuffle. A lookup already grouped by the join keys would skip
    its shuffle, so the join also compares a hash of the keys to force one.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    condition = [
        hash_fn(*keys) == hash_fn(*lookup_keys),
        *(F.col(left) == F.col(right) for left, right in zip(keys, lookup_keys)),
    ]
    return df.join(
        lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys))), condition, how
    ).drop(*lookup_keys)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` with at most one row per key."""
    return _skew_aware_join(df, lookup_df, keys, how, F.hash)


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan ``df`` to estimate its size and return whether it is small enough to broadcast."""
    row_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    )
    return (df.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0) <= max_bytes


def join_lookup_adaptive(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast join ``lookup_df`` if it is small enough, otherwise use ``join_lookup``. It may have duplicate keys."""
    if fits_broadcast(lookup_df, max_bytes):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_lookup(df, lookup_df, keys, how)


def with_key_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for every row whose ``key`` occurs in ``lookup_df``, with few false positives.

    The key must have the same type on both sides. Rows are checked against a broadcast Bloom filter, so ``df`` isn't
    shuffled. The filter's size is bounded regardless of the lookup's size.
    """
    word_col = f"{output_col}_word"
    bits_col = f"{output_col}_bits"
    word_index = F.pmod(F.xxhash64(key), _FILTER_WORDS)
    one = F.lit(1).cast("long")
    probes = (
        F.call_function("shiftleft", one, F.pmod(F.hash(key, F.lit(seed)), 64))
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, probes)
    bloom_df = F.broadcast(
        lookup_df.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(mask).alias(bits_col)
        )
    )
    joined_df = df.join(bloom_df, word_index == F.col(word_col), "left")
    return joined_df.withColumn(
        output_col, F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(word_col, bits_col)


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other_df``. Both sides may be skewed.

    With ``per``, add those columns from ``other_df``, repeating each row once per distinct value for its key.
    """
    how = "inner" if per else "left_semi"
    # Use a different hash from join_lookup, or a later join_lookup would skip its shuffle and not split hot keys.
    return _skew_aware_join(
        df, other_df.select(*keys, *per).distinct(), keys, how, F.xxhash64
    )
