"""Append-only storage with atomic commits, so that an interrupted job never exposes partial results.

Each commit is written to a hidden staging folder and then renamed to ``commit=N``. This requires a single writer and
a file system with atomic directory renames (HDFS, a POSIX cluster file system, a hierarchical object store).
This module never deletes files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.locations import Location, literal_glob
from deskmill.operators.keyed import join_lookup
from deskmill.operators.parts import (
    BUCKET_COLUMN,
    hash_bucket,
    cluster_by_bucket,
    affected_buckets_filter,
)
from deskmill.sources.tables import literal_rows

_COMMIT_PREFIX = "commit="
_NOTES = "_NOTES"


class CommitLog:
    """A log of atomic commits, stored as numbered folders under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str | None = None
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema

    def numbers(self) -> list[int]:
        """Return the IDs of the completed commits in ascending order."""
        names = Location(self._spark, self._root).names()
        return sorted(
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        )

    def last(self) -> int:
        """Return the latest commit ID, or 0 if there are no commits."""
        return max(self.numbers(), default=0)

    def size_bytes(self, start_id: int) -> int:
        """Return the total size in bytes of the commits from ``start_id`` onward."""
        return sum(
            self._location(commit_id).size_bytes()
            for commit_id in self.numbers()
            if commit_id >= start_id
        )

    def commit(
        self,
        commit_id: int,
        write: Callable[[str], object] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Call ``write`` on a staging folder and publish it as ``commit_id``. Do nothing if that commit exists.

        ``notes`` is a small JSON-serializable metadata mapping, published atomically with the commit.
        """
        target = self._location(commit_id)
        if not target.exists():
            staging_path = f"{self._root}/_pending-{uuid.uuid4().hex}"
            if write:
                write(staging_path)
            if notes is not None:
                Location(self._spark, f"{staging_path}/{_NOTES}").write_text(
                    json.dumps(notes)
                )
            Location(self._spark, staging_path).move_to(target)

    def notes(self, commit_id: int) -> dict:
        """Return a commit's metadata, or an empty dict if it has none or doesn't exist."""
        return json.loads(
            Location(self._spark, f"{self.folder(commit_id)}/{_NOTES}").read_text()
            or "{}"
        )

    def append(
        self, df: DataFrame, commit_id: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Commit ``df`` as Parquet, using the next commit ID by default."""
        self.commit(
            self.last() + 1 if commit_id is None else commit_id, df.write.parquet, notes
        )
        self._schema = self._schema or ", ".join(
            f"`{name}` {dtype}" for name, dtype in df.dtypes
        )

    def read(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given Parquet commits (all by default), with the commit ID in the ``commit`` column."""
        commit_ids = self.numbers() if commit_ids is None else commit_ids
        if not commit_ids and not self._schema:
            raise FileNotFoundError(f"Nothing has been saved in {self._root}.")
        if not commit_ids:
            return literal_rows(self._spark, [], f"{self._schema}, commit int")
        reader = self._spark.read.option("basePath", self._root)
        reader = reader.schema(self._schema) if self._schema else reader
        return reader.parquet(
            *(
                f"{literal_glob(self._root)}/{_COMMIT_PREFIX}{commit_id}"
                for commit_id in commit_ids
            )
        )

    def read_inside(
        self, commit_ids: Sequence[int], table: str, schema: str
    ) -> DataFrame:
        """Read the Parquet subfolder ``table`` from each of the given commits."""
        if not commit_ids:
            return literal_rows(self._spark, [], schema)
        paths = (
            literal_glob(f"{self.folder(commit_id)}/{table}")
            for commit_id in commit_ids
        )
        return self._spark.read.schema(schema).parquet(*paths)

    def folder(self, commit_id: int) -> str:
        return f"{self._root}/{_COMMIT_PREFIX}{commit_id}"

    def _location(self, commit_id: int) -> Location:
        return Location(self._spark, self.folder(commit_id))


class KeyedTable:
    """A merge-on-read Parquet table that supports upserts by key. A key may have multiple rows.

    The table is stored as a snapshot plus a change log, so an upsert writes only the changed rows. Every
    ``compact_after`` upserts, the changes are compacted into a new snapshot if they total at least a quarter of the
    current snapshot's size. This bounds write amplification regardless of table size.

    Rows are bucketed by ``part``, which defaults to a hash of the key and must be the same for all versions of a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        part: Column | None = None,
    ) -> None:
        self._keys = list(keys)
        self._compact_after = compact_after
        self._columns = StructType.fromDDL(schema).names
        self._part = hash_bucket(*keys) if part is None else part
        self._snapshots = CommitLog(
            spark, f"{root}/snapshots", f"{schema}, {BUCKET_COLUMN} bigint"
        )
        self._changes = CommitLog(
            spark,
            f"{root}/changes",
            f"{schema}, {BUCKET_COLUMN} bigint, _deleted boolean",
        )

    def version(self) -> int:
        """Return the table version, which increments on every write, or 0 if the table doesn't exist."""
        return max(self._snapshots.last(), self._changes.last())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, pruned to the buckets of ``near`` if given. Later writes don't affect the result."""
        snapshot_id = self._snapshots.last()
        bucket_filter = (
            F.lit(True) if near is None else affected_buckets_filter(near, self._part)
        )
        snapshot_df = (
            self._snapshots.read([snapshot_id] if snapshot_id else [])
            .filter(bucket_filter)
            .select(*self._columns)
        )
        commit_ids = [
            commit_id
            for commit_id in self._changes.numbers()
            if commit_id > snapshot_id
        ]
        if not commit_ids:
            return snapshot_df
        changes_df = self._changes.read(commit_ids).filter(bucket_filter)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self._keys), self._keys, "left_anti"
        )
        return (
            self._newest(changes_df, commit_ids)
            .filter("NOT _deleted")
            .select(*snapshot_df.columns)
            .unionByName(unchanged_df)
        )

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the latest rows of keys changed after ``version``, with ``_deleted``; None if a newer snapshot exists."""
        if self._snapshots.last() > version:
            return None
        commit_ids = [
            commit_id for commit_id in self._changes.numbers() if commit_id > version
        ]
        return self._newest(self._changes.read(commit_ids), commit_ids).select(
            *self._columns, "_deleted"
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        self._snapshots.append(
            cluster_by_bucket(df.select(*self._own_columns(df)), self._part),
            self.version() + 1,
        )

    def upsert(self, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys. Rows where ``delete`` is true are tombstones."""
        version = self.version() + 1
        is_deleted = F.lit(False) if delete is None else delete
        changes_df = df.select(*self._own_columns(df), is_deleted.alias("_deleted"))
        self._changes.append(cluster_by_bucket(changes_df, self._part), version)
        snapshot_id = self._snapshots.last()
        is_compaction_due = (version - snapshot_id) % self._compact_after == 0
        if is_compaction_due and 4 * self._changes.size_bytes(
            snapshot_id
        ) >= self._snapshots.size_bytes(snapshot_id):
            self.replace_all(self.read())

    def newer_than_stored(
        self, df: DataFrame, version_cols: Sequence[str], batch: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``version_cols`` are greater than those stored for their key.

        Keys with no stored version are included and flagged as ``is_new_key``. Pass ``batch`` to prune the table scan
        to its buckets; it must be cheap to read and contain every key in ``df``.
        """
        if not self.version():
            return df.withColumn("is_new_key", F.lit(True))
        versioned_df = self.read(near=batch).filter(F.col(version_cols[0]).isNotNull())
        stored_versions_df = versioned_df.groupBy(*self._keys).agg(
            F.max(F.struct(*version_cols)).alias("_stored")
        )
        joined_df = join_lookup(df, stored_versions_df, self._keys).withColumn(
            "is_new_key", F.col("_stored").isNull()
        )
        return joined_df.filter(
            F.col("is_new_key") | (F.struct(*version_cols) > F.col("_stored"))
        ).drop("_stored")

    def _newest(self, changes_df: DataFrame, commit_ids: Sequence[int]) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("commit"))
        )
        return (
            changes_df.withColumn("_age", recency_rank).filter("_age = 1")
            if len(commit_ids) > 1
            else changes_df
        )

    def _own_columns(self, df: DataFrame) -> list[str]:
        """Return the table columns present in ``df``. Missing columns are read back as null."""
        return [name for name in self._columns if name in df.columns]
