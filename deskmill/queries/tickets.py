"""Queries on the text of ticket_records: cleaning, truncation, redaction and profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.comments import close_notes_kind, truncate_thread, clean_thread
from deskmill.functions.pii import redact, count_redactions
from deskmill.functions.text import shorten, trim_long
from deskmill.operators.columns import named_map
from deskmill.operators.context import (
    with_clean_threads,
    with_context,
    with_head_sections,
)
from deskmill.operators.tickets import select_for_output, with_flat_fields
from deskmill.queries.desk import Desk
from deskmill.reports.context import (
    compare_budgets,
    length_percentiles,
    noise_by_author,
)
from deskmill.reports.variety import distinct_counts, frequent_texts
from deskmill.schemas import FLAT_COLUMNS, TEXT_FIELDS, THREADS


def _field(name: str) -> Column:
    return trim_long(F.col(f"incident_fields.{name}"))


def flatten_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the identifying fields passed through the model stages. IDs fall back to the metadata block."""
    return select_for_output(
        with_flat_fields(Desk(spark, tables).tickets), "record_id", *FLAT_COLUMNS
    )


def truncate_at_sentence(spark: SparkSession, tables: str) -> DataFrame:
    """Truncate each description to 180, 600 and 1800 characters, at a sentence or line boundary where possible."""
    description = F.col("description")
    max_chars = F.col("max_chars")
    return (
        Desk(spark, tables)
        .tickets.select("record_id", _field("description").alias("description"))
        .withColumn("max_chars", F.explode(F.lit([180, 600, 1800])))
        .withColumns(
            {
                "text": shorten(description, max_chars),
                "truncated": F.length(description) > max_chars,
            }
        )
        .drop("description")
    )


def boilerplate_close_notes(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each ticket's close notes as empty, boilerplate or a real resolution."""
    notes = Desk(spark, tables).tickets.select(
        "record_id", _field("close_notes").alias("notes")
    )
    return notes.select(
        "record_id", close_notes_kind(F.col("notes")).alias("notes_kind")
    )


def clean_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Return both threads' comments in chronological order, without system noise, code wrappers or email headers."""
    threads = F.explode(
        named_map({name: F.col(f"discussions.{name}") for name in THREADS})
    ).alias("thread", "entries")
    texts = F.posexplode(clean_thread(F.col("entries"))).alias("position", "text")
    return (
        Desk(spark, tables)
        .tickets.select("record_id", threads)
        .select("record_id", "thread", texts)
    )


def budget_threads(spark: SparkSession, tables: str) -> DataFrame:
    """Truncate cleaned comments to 3600 characters and work notes to 3000, and count the omitted entries."""
    comments, work_notes = map(F.col, THREADS)
    truncated_threads = {
        "comments": truncate_thread(comments, 3600),
        "work_notes": truncate_thread(work_notes, 3000),
    }
    return (
        with_clean_threads(Desk(spark, tables).tickets)
        .withColumns(truncated_threads)
        .select(
            "record_id",
            *(F.col(f"{name}.text").alias(name) for name in truncated_threads),
            *(
                F.col(f"{name}.omitted").alias(f"omitted_{name}")
                for name in truncated_threads
            ),
        )
    )


def context_head_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Return each context's metadata, problem and resolution sections, truncated to their share of the budget."""
    desk = Desk(spark, tables)
    sections = with_head_sections(desk.tickets, desk.settings.context_max_chars)
    return sections.select("record_id", "metadata_line", "problem", "resolution")


def build_ticket_context(spark: SparkSession, tables: str) -> DataFrame:
    """Build the cleaned, length-limited context sent to the model for each ticket."""
    desk = Desk(spark, tables)
    return with_context(desk.tickets, desk.settings.context_max_chars).select(
        "record_id", "ticket_context"
    )


def redact_ticket_text(spark: SparkSession, tables: str) -> DataFrame:
    """Replace PII with placeholders in the title, description and close notes, and count the redactions."""
    fields = F.explode(named_map({name: _field(name) for name in TEXT_FIELDS}))
    return (
        Desk(spark, tables)
        .tickets.select("record_id", fields.alias("field_name", "original"))
        .withColumn("text", redact("original"))
        .withColumns(count_redactions(F.col("original"), F.col("text")))
        .drop("original")
    )


def context_budget_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare context sizes and omitted comments for budgets of 6000, 12000 and 24000 characters."""
    return compare_budgets(Desk(spark, tables).tickets, [6000, 12000, 24000])


def comment_noise_by_author(spark: SparkSession, tables: str) -> DataFrame:
    """Count each author's comments removed by the noise filter and cleaner, to find automated senders they miss."""
    return noise_by_author(Desk(spark, tables).tickets)


def approx_context_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate context length percentiles per category, to size the model's context window and batches."""
    desk = Desk(spark, tables)
    return length_percentiles(desk.tickets, desk.settings.context_max_chars)


def approx_ticket_variety(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate distinct counts of tickets, requesters and titles, per category and overall."""
    return distinct_counts(Desk(spark, tables).tickets)


def approx_frequent_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Find high-frequency titles and close notes as candidates for new patterns."""
    return frequent_texts(
        Desk(spark, tables).tickets, ["short_description", "close_notes"]
    )
