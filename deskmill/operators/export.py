"""Parse the raw export (one JSON file per ticket), apply the filter rules and convert tickets to JSONL shard lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from deskmill.functions import jsontext
from deskmill.functions.reuse import reusable
from deskmill.functions.text import trim
from deskmill.operators.columns import with_pushdown_barrier
from deskmill.operators.documents import with_document, with_document_to_edit
from deskmill.operators.rules import RULE_FIELDS, RuleSet, rejection_reasons
from deskmill.schemas import string_struct

LOG = logging.getLogger(__name__)

TICKET_SUFFIX = ".json"


def is_ticket_file() -> Column:
    """Return whether ``path`` has the ticket file extension."""
    return F.col("path").endswith(TICKET_SUFFIX)


@reusable
def file_problem() -> Column:
    """Return the error reason for a file with no parsed document: 'unreadable', 'not_object' or 'invalid_json'."""
    return (
        F.when(F.isnull("content"), "unreadable")
        .when(F.col("is_json"), "not_object")
        .otherwise("invalid_json")
    )


def with_documents(files: DataFrame) -> DataFrame:
    """Add ``source_path`` and the parsed ``document``, which is null unless the file is a single JSON object."""
    output_cols = {
        "source_path": F.col("path"),
        "document": F.when(is_ticket_file(), F.col("document")),
    }
    return with_document(files, "content").withColumns(output_cols)


def parse_export_tickets(files: DataFrame) -> DataFrame:
    """Parse the ticket files and return those with a valid ``document``."""
    return with_documents(files.filter(is_ticket_file())).filter("document IS NOT NULL")


def select_bad_files(parsed_df: DataFrame) -> DataFrame:
    """Return source_path, reason and content for the ticket files that ``with_documents`` failed to parse."""
    invalid_df = parsed_df.filter(is_ticket_file() & F.col("document").isNull())
    return invalid_df.select("source_path", file_problem().alias("reason"), "content")


def classify_files(files: DataFrame, rules: RuleSet) -> DataFrame:
    """Parse the files and add ``rejection_reasons`` and ``status``.

    The status is 'ignored' (not a ticket file), 'parse_error', 'filtered' or 'written'.
    """
    return _classify_parsed(with_documents(files), rules)


def _classify_parsed(parsed_df: DataFrame, rules: RuleSet) -> DataFrame:
    rule_fields = jsontext.read(
        "document", "incident_fields", string_struct(*RULE_FIELDS)
    )
    parsed_df = parsed_df.withColumn("incident_fields", rule_fields)
    status = (
        F.when(~is_ticket_file(), "ignored")
        .when(F.col("document").isNull(), "parse_error")
        .when(F.size("rejection_reasons") > 0, "filtered")
        .otherwise("written")
    )
    evaluated_df = with_pushdown_barrier(
        parsed_df, "rejection_reasons", rejection_reasons(rules)
    )
    return evaluated_df.drop("incident_fields").withColumn("status", status)


def status_counts() -> list[Column]:
    """Return aggregates over classified files: total ``files``, ``parse_errors``, ``filtered`` and ``written``."""
    status = F.col("status")
    return [
        F.count_if(status != "ignored").alias("files"),
        F.count_if(status == "parse_error").alias("parse_errors"),
        F.count_if(status == "filtered").alias("filtered"),
        F.count_if(status == "written").alias("written"),
    ]


def first_bad_paths(path: Column) -> Column:
    """Return a bounded-size aggregate that joins the first ten non-null paths into the string ``bad_paths``."""
    first_paths = InternalFunction.collect_top_k(
        F.struct(path.isNull(), path.alias("path")), 10, True
    )
    return F.array_join(first_paths["path"], ", ").alias("bad_paths")


def log_bad_files(count: int, bad_paths: str) -> None:
    """Log a warning if any invalid files were skipped, listing the paths from ``first_bad_paths``."""
    if count:
        LOG.warning("Skipped %d files that are no tickets, first: %s", count, bad_paths)


@reusable
def _conversion_columns(
    keep_attachments: bool, export_root: str | None
) -> tuple[Column, Column]:
    """Return expressions for a file's fallback parse and its shard line, which is null unless it passes the rules."""
    path = (
        F.concat(F.lit(export_root.rstrip("/") + "/"), "path")
        if export_root
        else F.col("path")
    )
    edit = jsontext.MemberEdit(
        "source_path", path, () if keep_attachments else ("attachments",)
    )
    line = F.when(
        F.col("status") == "written", edit.line(F.col("document"), F.col("second_look"))
    )
    return edit.second_look(F.col("content"), F.col("document")), line


def convert_files(
    files: DataFrame, rules: RuleSet, keep_attachments: bool, export_root: str | None
) -> DataFrame:
    """Return the ``status`` and output record of each ticket file.

    Tickets that pass the rules get ``line``: the full JSON object with its path as source_path, prefixed with
    ``export_root`` if given. Files that fail to parse get ``bad``: a struct of source_path, reason and content.
    """
    fallback_parse, line = _conversion_columns(keep_attachments, export_root)
    classified_df = _classify_parsed(
        with_document_to_edit(
            files.filter(is_ticket_file()), "content", fallback_parse
        ),
        rules,
    )
    bad_record = F.struct(
        F.col("path").alias("source_path"), file_problem().alias("reason"), "content"
    )
    return classified_df.select(
        "status",
        line.alias("line"),
        F.when(F.col("status") == "parse_error", bad_record).alias("bad"),
    )


def incident_field(name: str) -> Column:
    """Extract and trim an incident field from ``document``, aliased to ``name``."""
    return trim(jsontext.read("document", f"incident_fields.{name}")).alias(name)


def attachment_names() -> Column:
    """Extract the file names from the ``attachments`` array of ``document``, skipping non-string values."""
    names = jsontext.read(
        "document", "attachments", "array<struct<file_name: variant>>"
    )["file_name"]
    string_names = F.filter(names, jsontext.is_string)
    return F.coalesce(string_names.cast("array<string>"), F.array())
