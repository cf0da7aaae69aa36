"""Queries that backfill the stored tables through the streaming jobs and return their final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmill.plans.current_dataset import CurrentDataset
from deskmill.queries.desk import Desk
from deskmill.queries.export import read_written_tickets
from deskmill.schemas import ACCEPTED_SCHEMA
from deskmill.sinks.commits import CommitLog
from deskmill.sources.tables import table_path
from deskmill.streaming import dataset, export, replies
from deskmill.streaming.runner import StreamRun, replay_table_as_stream


def _prepare_backfill(desk: Desk, table: str) -> tuple[DataFrame, StreamRun]:
    """Return a table as a stream, and a new run with state partitions capped at the table's partition count."""
    shuffle_partitions = int(desk.spark.conf.get("spark.sql.shuffle.partitions"))
    run = StreamRun(
        desk.scratch("stream"),
        state_partitions=min(
            shuffle_partitions, desk.table(table).rdd.getNumPartitions()
        ),
    )
    return (
        replay_table_as_stream(desk.spark, table_path(desk.folder, table), table),
        run,
    )


def stream_convert_export(spark: SparkSession, tables: str) -> DataFrame:
    """Convert ticket files as they arrive, appending those that pass the standard rules to shards exactly once."""
    desk = Desk(spark, tables)
    shards_dir = desk.scratch("shards")
    files, run = _prepare_backfill(desk, "ticket_files")
    export.start_conversion_stream(
        files, desk.rules(), shards_dir, desk.scratch("quarantine"), run
    ).awaitTermination()
    return read_written_tickets(spark, shards_dir)


def stream_convert_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain hourly counts of written, filtered and unparseable files while an export is ingested."""
    desk = Desk(spark, tables)
    table = export.progress_table(spark, desk.scratch("progress"))
    files, run = _prepare_backfill(desk, "ticket_files")
    export.start_progress_stream(files, desk.rules(), table, run).awaitTermination()
    return table.read()


def stream_qa_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Gate tickets and synthesize grounded Q&A pairs as they arrive, appending to both outputs exactly once."""
    desk = Desk(spark, tables)
    output = desk.scratch("dataset")
    tickets, run = _prepare_backfill(desk, "ticket_records")
    dataset.start_synthesis_stream(
        tickets, desk.model, output, run, desk.settings, desk.handbook
    ).awaitTermination()
    return CommitLog(spark, f"{output}/accepted", ACCEPTED_SCHEMA).read().drop("commit")


def stream_merged_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Merge tickets, which may arrive out of order, into the one-row-per-ticket dataset through its request queue."""
    desk = Desk(spark, tables)
    merged_dataset = CurrentDataset(spark, desk.scratch("dataset"), desk.settings)
    tickets, run = _prepare_backfill(desk, "ticket_records")
    dataset.start_merge_stream(
        tickets, desk.model, merged_dataset, run
    ).awaitTermination()
    return merged_dataset.read()


def stream_docs_index(spark: SparkSession, tables: str) -> DataFrame:
    """Apply page edits and deletions to the stored index, handling late and duplicate events."""
    desk = Desk(spark, tables)
    index = desk.stored_index()
    changes, run = _prepare_backfill(desk, "doc_changes")
    dataset.start_index_stream(changes, index, run).awaitTermination()
    return index.stored_chunks().select(
        "path", "position", "section_heading", "text", "embedding", "change_id"
    )


def stream_latest_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest reply per ticket and stage from a call log with retries, redeliveries and late rows."""
    desk = Desk(spark, tables)
    table = replies.latest_replies_table(spark, desk.scratch("latest-replies"))
    reply_log, run = _prepare_backfill(desk, "model_replies")
    replies.track_latest_replies(reply_log, table, run).awaitTermination()
    return table.read()


def stream_gate_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Monitor the gate's pass counts, mean score and invalid replies over six-hour sliding windows."""
    desk = Desk(spark, tables)
    table = replies.gate_monitor_table(spark, desk.scratch("gate-monitor"))
    reply_log, run = _prepare_backfill(desk, "model_replies")
    replies.monitor_gate(
        reply_log, table, run, desk.settings.threshold
    ).awaitTermination()
    return table.read()


def stream_unanswered_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Match the ticket stream with the gate reply stream, and return the tickets with no reply within an hour."""
    desk = Desk(spark, tables)
    table = replies.unanswered_table(spark, desk.scratch("unanswered"))
    tickets, _ = _prepare_backfill(desk, "ticket_records")
    reply_log, run = _prepare_backfill(desk, "model_replies")
    replies.track_unanswered(tickets, reply_log, table, run).awaitTermination()
    return table.read()
