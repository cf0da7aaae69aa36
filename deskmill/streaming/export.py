"""Streaming conversion and progress counts for incoming ticket export files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.times import utc_hour
from deskmill.operators.export import is_ticket_file, classify_files, status_counts
from deskmill.operators.rules import RuleSet
from deskmill.plans.convert import DEFAULT_FORMAT, ShardFormat, select_quarantined
from deskmill.session import cached
from deskmill.sinks.commits import CommitLog, KeyedTable
from deskmill.streaming.runner import StreamRun


def start_conversion_stream(
    files: DataFrame,
    rules: RuleSet,
    output: str,
    quarantine: str,
    run: StreamRun,
    shard_format: ShardFormat = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Append the tickets that pass the rules to shards under ``output``, and bad files to ``quarantine``."""
    shard_log = CommitLog(files.sparkSession, output)
    quarantine_log = CommitLog(files.sparkSession, quarantine)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            shard_log.commit(batch_id, partial(shard_format.write, batch_df))
            quarantine_log.append(select_quarantined(batch_df), batch_id)

    return run.start(
        shard_format.convert(files, rules),
        write_batch,
        logs=[shard_log, quarantine_log],
    )


def progress_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of hourly conversion counts."""
    schema = "hour_start timestamp, files bigint, parse_errors bigint, filtered bigint, written bigint"
    return KeyedTable(spark, folder, schema, ["hour_start"])


def start_progress_stream(
    files: DataFrame, rules: RuleSet, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain conversion counts per UTC hour of ``modified_at``. The state holds one row per hour."""
    classified = classify_files(files.filter(is_ticket_file()), rules)
    return run.keep_current(
        classified.groupBy(utc_hour("modified_at").alias("hour_start")).agg(
            *status_counts()
        ),
        table,
    )
