"""Suggest past answers for the open tickets in a new export, using an existing Q&A dataset as the knowledge base."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import trim_and_lower, trim
from deskmill.locations import Location
from deskmill.models.encoders import Encoder
from deskmill.operators.export import first_bad_paths, log_bad_files, with_documents
from deskmill.operators.keyed import top_per_key
from deskmill.operators.ordering import sort_by_range, number_rows
from deskmill.operators.retrieval import VectorIndex, ranked_hits
from deskmill.operators.tickets import ticket_identity, with_ticket_blocks
from deskmill.plans.convert import read_export
from deskmill.plans.current_dataset import read_dataset
from deskmill.session import reliable_checkpoint
from deskmill.sinks.outputs import (
    validate_output_folders,
    fail_if_nested,
    write_parquet,
)
from deskmill.sources.tables import read_parquet

_ENTRY_COLUMNS = ("sys_id", "qa_question", "qa_answer")


@dataclass(frozen=True)
class SuggestionReport:
    """Counts of bad files and open tickets in the export, and of suggestions written."""

    bad_files: int
    open_tickets: int
    suggestions: int


def store_entries(dataset: DataFrame, encoder: Encoder, folder: str) -> DataFrame:
    """Deduplicate by sys_id, embed each question, and write the entries to ``folder``, numbered in sys_id order.

    Existing entries are reused if they were built from the same dataset with the same encoder.
    """
    spark = dataset.sparkSession
    entries = dataset.select(*_ENTRY_COLUMNS)
    row_hash = F.xxhash64(F.lit(encoder.fingerprint()), *_ENTRY_COLUMNS).cast(
        "decimal(38)"
    )
    marker_file = Location(
        spark, f"{folder}/_PUBLISHED-{entries.agg(F.sum(row_hash)).first()[0]}"
    )
    if not marker_file.exists():
        validate_output_folders(spark, [folder], overwrite=True)
        ordered = sort_by_range(
            top_per_key(entries, ["sys_id"], _ENTRY_COLUMNS[1:], 1).drop("rank"),
            "sys_id",
        )
        numbered = number_rows(
            encoder.with_embedding(ordered, F.col("qa_question")), "chunk_id"
        )
        write_parquet(numbered.rows, folder, overwrite=True)
        marker_file.touch()
    return read_parquet(spark, folder)


def _select_open_and_bad_files(files: DataFrame) -> DataFrame:
    """Select open tickets, with their ``own_id`` and ``problem``, and files that cannot be parsed as tickets."""
    tickets = with_ticket_blocks(
        with_documents(files), ("sys_id", "active", "short_description", "description")
    )
    problem = F.concat_ws(
        " ",
        trim("incident_fields.short_description"),
        trim("incident_fields.description"),
    )
    open_or_bad = tickets.filter(
        F.isnull("document") | (trim_and_lower("incident_fields.active") == "true")
    )
    return open_or_bad.select(
        "source_path",
        F.isnull("document").alias("is_bad"),
        ticket_identity().alias("own_id"),
        problem.alias("problem"),
    )


def suggest_answers(
    spark: SparkSession,
    dataset: str,
    export: str | DataFrame,
    output: str,
    encoder: Encoder,
    *,
    count: int = 3,
    overwrite: bool = False,
) -> SuggestionReport:
    """Write each open ticket's ``count`` nearest entries, excluding self-matches, to ``suggestions`` under ``output``.

    ``dataset`` is a run's accepted folder or a merged dataset. ``export`` is a folder or DataFrame of ticket files.
    The embedded ``entries`` are saved alongside the suggestions for reuse with later exports.
    """
    fail_if_nested(
        spark, [dataset, export if isinstance(export, str) else None, output]
    )
    validate_output_folders(spark, [f"{output}/suggestions"], overwrite)
    entries = store_entries(read_dataset(spark, dataset), encoder, f"{output}/entries")

    files = reliable_checkpoint(_select_open_and_bad_files(read_export(spark, export)))
    is_bad = F.col("is_bad")
    agg_exprs = (
        F.count_if(~is_bad),
        F.count_if(is_bad),
        first_bad_paths(F.when(is_bad, F.col("source_path"))),
    )
    open_ticket_count, bad_file_count, bad_paths = files.agg(*agg_exprs).first()
    log_bad_files(bad_file_count, bad_paths)

    matches = VectorIndex(entries).with_hits(
        encoder.with_embedding(files.filter(~is_bad), F.col("problem")), count + 1
    )
    non_self_hits = F.slice(
        F.filter("hits", lambda hit: hit["sys_id"] != F.col("own_id")), 1, count
    )
    suggestions = ranked_hits(
        matches.withColumn("hits", non_self_hits), "source_path"
    ).select(
        "source_path",
        "rank",
        F.col("sys_id").alias("answer_sys_id"),
        "qa_question",
        "qa_answer",
        "score",
    )
    suggestion_count = write_parquet(
        suggestions, f"{output}/suggestions", overwrite=overwrite
    )
    return SuggestionReport(bad_file_count, open_ticket_count, suggestion_count)
