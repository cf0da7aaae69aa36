"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from deskmill.operators.keyed import join_lookup, fits_broadcast, with_key_prefilter
from deskmill.session import reliable_checkpoint, configure_session, new_scratch_path
from deskmill.sources.tables import read_parquet
from deskmill.workers import once_per_worker

# Row limit for broadcasting a lookup table with a few numeric columns, which amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
MAX_LOOKUP_BYTES = 64 << 20

# Above this many keys, the Bloom filter's false positive rate is too high to justify a second scan.
_MOST_FILTERED_KEYS = 15_000_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    conf = configure_session(spark).conf
    # A global lock would prevent the classes that call this from being serialized for tasks.
    with once_per_worker("settings lock", None, threading.Lock):
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            yield
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and immediately clean up the shuffle files used to compute it."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # A DataFrame reads the setting when it is created. Re-aliasing the columns also assigns new expression IDs,
        # without which two checkpoints of the same columns are ambiguous in a join.
        realiased = rows.toDF(*rows.columns)
    return reliable_checkpoint(realiased)


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but writes Parquet, which is much smaller and faster to read for many narrow rows."""
    path = new_scratch_path(rows.sparkSession, purpose)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema.toDDL())


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def digest(text: Column | str) -> Column:
    """Return a 16-byte hash of ``text``, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def row_key(*columns: Column | str) -> Column:
    """Hash short column values into a 16-byte composite key. Unlike in a regular join, nulls compare equal."""
    fields = (
        item for i, column in enumerate(columns) for item in (F.lit(str(i)), column)
    )
    return digest(F.to_json(F.named_struct(*fields)))


def as_bytes(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def join_by_lookup_size(
    rows: DataFrame,
    lookup: DataFrame,
    count: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a narrow ``lookup`` of ``count`` rows, using a broadcast join if it is small and a skew-aware join if not."""
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_lookup(rows, lookup, keys, how)


def prefilter_by_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` that ``with_key_prefilter`` flags as possible matches."""
    may_match_col = temp_column_name("possible")
    return (
        with_key_prefilter(rows, lookup, key, may_match_col)
        .filter(F.col(may_match_col))
        .drop(may_match_col)
    )


def join_prefiltered(
    rows: DataFrame, lookup: DataFrame, count: int, key: str
) -> DataFrame:
    """Run an inner ``join_by_lookup_size`` on wide ``rows`` with few matches. Most unmatched rows are never shuffled."""
    lookup = lookup.withColumn(key, F.col(key).try_cast(rows.schema[key].dataType))
    candidates = (
        rows if count <= MAX_BROADCAST_ROWS else prefilter_by_lookup(rows, lookup, key)
    )
    return join_by_lookup_size(candidates, lookup, count, [key], "inner")


def with_sparse_lookup(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Like ``with_lookup``, but for wide ``rows`` with few matches in a materialized ``lookup``.

    The lookup's column names must not collide with those of ``rows``. A small lookup is broadcast. With a larger one,
    rows ruled out by a Bloom filter bypass the join.
    """
    key_col = temp_column_name("key")
    may_match_col = temp_column_name("possible")
    rows, lookup = rows.withColumn(key_col, key), lookup.toDF(
        key_col, *lookup.columns[1:]
    )
    if fits_broadcast(lookup, MAX_LOOKUP_BYTES):
        return rows.join(F.broadcast(lookup), key_col, "left").drop(key_col)
    if lookup.count() > _MOST_FILTERED_KEYS:
        return join_lookup(rows, lookup, [key_col]).drop(key_col)
    flagged = with_key_prefilter(rows, lookup, key_col, may_match_col)
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in lookup.schema[1:]
    }
    unmatched = flagged.filter(~F.col(may_match_col)).withColumns(null_cols)
    return (
        join_lookup(flagged.filter(F.col(may_match_col)), lookup, [key_col])
        .union(unmatched)
        .drop(key_col, may_match_col)
    )


def with_lookup(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup`` to ``rows``, matching ``key`` against its first column and adding the remaining columns.

    Existing columns with the same names are overwritten. Skewed join keys are supported.
    """
    key_col = temp_column_name("key")
    match_col = temp_column_name("found")
    lookup_key, *value_cols = lookup.columns
    packed = lookup.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    joined = join_lookup(rows.withColumn(key_col, key), packed, [key_col])
    return joined.withColumns(
        {column: F.col(match_col)[column] for column in value_cols}
    ).drop(key_col, match_col)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few config rows, embedded as a literal in the query plan."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
