"""Queries on the raw export in ticket_files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.operators import export
from deskmill.operators.records import parse_lines
from deskmill.plans.archive import TicketArchive
from deskmill.plans.convert import ShardFormat, convert_export, read_export
from deskmill.queries.desk import Desk
from deskmill.reports.export import field_profile, funnel_by_month, with_file_outcomes
from deskmill.sinks.outputs import write_parquet
from deskmill.sources.shards import read_written_lines
from deskmill.sources.tables import read_parquet


def _list_length(path: str, name: str) -> Column:
    return jsontext.list_length("document", path).alias(name)


def read_written_tickets(spark: SparkSession, shards: str) -> DataFrame:
    """Read a conversion's output shards: one row per line, with its source path, number, title and top-level keys."""
    return parse_lines(read_written_lines(spark, shards)).select(
        jsontext.read("document", "source_path").alias("source_path"),
        export.incident_field("number"),
        export.incident_field("short_description"),
        _list_length("discussions.customer_facing_comments", "comment_count"),
        jsontext.keys("document").alias("top_level_keys"),
        F.col("line").alias("ticket_json"),
    )


def scan_ticket_files(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the exported tickets into typed rows with provenance. Missing and malformed blocks are read as empty."""
    fields = (
        "number",
        "sys_id",
        "state",
        "opened_at",
        "short_description",
        "description",
    )
    return export.parse_export_tickets(
        read_export(spark, Desk(spark, tables).table("ticket_files"))
    ).select(
        "source_path",
        *map(export.incident_field, fields),
        _list_length("discussions.customer_facing_comments", "comment_count"),
        _list_length("discussions.internal_work_notes", "work_note_count"),
        _list_length("attachments", "attachment_count"),
    )


def quarantine_bad_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the files that can't be parsed as a ticket to a quarantine folder, and list them with the reason."""
    desk = Desk(spark, tables)
    quarantine_path = desk.scratch("quarantine")
    bad_files_df = export.select_bad_files(
        export.with_documents(desk.table("ticket_files"))
    )
    write_parquet(bad_files_df, quarantine_path)
    quarantined_df = read_parquet(
        spark, quarantine_path, "source_path string, reason string, content string"
    )
    return quarantined_df.select(
        "source_path", "reason", F.length("content").alias("content_chars")
    )


def convert_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the status counts for a dry run of the conversion under the standard rules."""
    desk = Desk(spark, tables)
    return export.classify_files(desk.table("ticket_files"), desk.rules()).agg(
        *export.status_counts()
    )


def convert_ticket_export(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the export to JSONL shards under the standard rules, without attachments, and read them back."""
    desk = Desk(spark, tables)
    shards_path = desk.scratch("shards")
    convert_export(spark, desk.table("ticket_files"), shards_path, desk.rules())
    return read_written_tickets(spark, shards_path)


def repack_export_with_attachments(
    spark: SparkSession, tables: str, export_root: str = "/data/export"
) -> DataFrame:
    """Repack the export as small gzip shards under the lenient rules, with attachments and absolute paths."""
    desk = Desk(spark, tables)
    shards_path = desk.scratch("shards")
    shard_format = ShardFormat(
        1000,
        prefix="repacked",
        gzip=True,
        keep_attachments=True,
        export_root=export_root,
    )
    convert_export(
        spark,
        desk.table("ticket_files"),
        shards_path,
        desk.rules("lenient"),
        shard_format,
    )
    return parse_lines(read_written_lines(spark, shards_path)).select(
        jsontext.read("document", "source_path").alias("source_path"),
        jsontext.keys("document").alias("top_level_keys"),
        _list_length("attachments", "attachment_count"),
        export.attachment_names().alias("attachment_names"),
        F.col("line").alias("ticket_json"),
    )


def export_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the export's keys and types, including how often they are blank and when they first appear."""
    return field_profile(Desk(spark, tables).table("ticket_files"))


def _file_outcomes(desk: Desk) -> DataFrame:
    return with_file_outcomes(
        desk.table("ticket_files"), desk.rules(), desk.model, desk.settings
    )


def export_file_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each exported file reached the dataset, or which stage dropped it and why."""
    return _file_outcomes(Desk(spark, tables)).select(
        "source_path", "outcome", "detail", "quality_score"
    )


def export_funnel_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Count the exported tickets that pass the rules, the gate and synthesis, by month opened and category."""
    return funnel_by_month(_file_outcomes(Desk(spark, tables)))


def upsert_ticket_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Load ticket_records into an archive and upsert the export into it, keeping each ticket's latest version."""
    desk = Desk(spark, tables)
    archive = TicketArchive(spark, desk.scratch("archive"))
    archive.load(desk.tickets)
    archive.merge(desk.table("ticket_files"))
    return archive.read().select(
        "sys_id", "origin", "source_path", "state", "sys_updated_on", "change_kind"
    )
