"""Streaming sources and helpers for starting a query from its checkpoint."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskmill.locations import Location, literal_glob
from deskmill.schemas import TABLES
from deskmill.session import configure_session, new_scratch_path
from deskmill.sinks.commits import CommitLog, KeyedTable
from deskmill.sources.tables import read_parquet

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query that resumes from ``checkpoint``.

    Without a trigger ``interval`` (e.g. "5 minutes"), the query processes all available data and stops.
    ``state_partitions`` is fixed on the first start and defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def keep_current(self, aggregate: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert a streaming aggregate into a table, writing only the groups that each batch changes."""
        return self.start(
            aggregate, lambda batch_df, _: table.upsert(batch_df), mode="update"
        )

    def check_owns(self, spark: SparkSession, logs: Sequence[CommitLog]) -> None:
        """Raise if the checkpoint is new but ``logs`` already contain commits, since the batch IDs would collide."""
        if not Location(spark, self.checkpoint).names() and any(
            log.numbers() for log in logs
        ):
            raise FileExistsError(
                f"The outputs were written with another checkpoint than {self.checkpoint}."
            )

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        *,
        mode: str = "append",
        logs: Sequence[CommitLog] = (),
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each batch and its ID. A restart may replay the last batch.

        ``logs`` are the outputs that ``write_batch`` commits to by batch ID; see ``check_owns``.
        """
        spark = configure_session(stream.sparkSession)
        self.check_owns(spark, logs)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        # State never expires here, so keep it on disk in RocksDB and upload only the changelog after each batch.
        default_conf = {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        }
        settings = {
            key: value
            for key, value in default_conf.items()
            if spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _STREAM_START_LOCK, _temporary_session_conf(spark, settings):
            return writer.foreachBatch(write_batch).start()


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``."""
    reader = (
        configure_session(spark)
        .readStream.schema(TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return reader.parquet(literal_glob(folder))


def replay_table_as_stream(
    spark: SparkSession, path: str, table: str, batch_count: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about ``batch_count`` batches, for backfills and test runs.

    A table with enough files is streamed in place. Otherwise it is first copied into several files.
    """
    if _count_parquet_files(spark, path) < batch_count:
        df = read_parquet(spark, path, TABLES[table])
        path = new_scratch_path(spark, table)
        rows_per_file = math.ceil(
            df.count() / batch_count / max(1, df.rdd.getNumPartitions())
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return read_table_stream(
        spark, path, table, math.ceil(_count_parquet_files(spark, path) / batch_count)
    )


def _count_parquet_files(spark: SparkSession, folder: str) -> int:
    return Location(spark, f"{literal_glob(folder)}/*.parquet").count_matches()
