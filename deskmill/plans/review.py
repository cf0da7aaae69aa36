"""Create a copy of a dataset for manual review, with each Q&A row joined to its full original ticket."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.text import trim_long
from deskmill.operators.keyed import (
    join_lookup,
    join_lookup_adaptive,
    semi_join,
    hash_prefixed_keys,
)
from deskmill.operators.records import parse_lines, record_tickets
from deskmill.operators.tickets import select_for_output, with_flat_fields
from deskmill.plans.current_dataset import read_dataset
from deskmill.session import reliable_checkpoint
from deskmill.sinks.outputs import (
    validate_output_folders,
    fail_if_nested,
    write_parquet,
)
from deskmill.sources.shards import load_shard_lines
from deskmill.sources.tables import read_parquet

LOG = logging.getLogger(__name__)

_IDENTIFIERS = ("source_path", "incident_number", "sys_id")
_POSITION_COLUMNS = ("shard", "line_no")


@dataclass(frozen=True)
class ReviewReport:
    """Row counts for a review copy: the total, and those with no matching ticket in any shard."""

    rows: int
    without_ticket: int


def with_original_tickets(dataset: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each row's identifiers, question and answer to the first shard record matching all three identifiers.

    ``copies`` counts the matching records, and ``other_exports`` counts records with the same sys_id but a different
    source_path. Matching uses only the identifiers, so only the matched lines are serialized and shuffled.
    """
    tickets = with_flat_fields(record_tickets(parse_lines(lines)))
    agg_exprs = F.count("*").alias("copies"), F.min("record_id").alias("first")
    grouped = (
        select_for_output(tickets, *_IDENTIFIERS, "record_id")
        .groupBy(*hash_prefixed_keys(_IDENTIFIERS))
        .agg(*agg_exprs)
    )
    groups = reliable_checkpoint(grouped.select(*_IDENTIFIERS, "copies", "first.*"))

    matched = reliable_checkpoint(semi_join(groups, dataset, _IDENTIFIERS))
    ticket_json = jsontext.canonicalize_json(
        trim_long(F.col("line")), F.col("document")
    ).alias("original_ticket_json")
    originals = parse_lines(
        join_lookup_adaptive(lines, matched, _POSITION_COLUMNS, "inner")
    ).select(*matched.columns, ticket_json)

    qa_rows = dataset.select(*_IDENTIFIERS, "qa_question", "qa_answer")
    for name, keys in (
        ("of_ticket", ["sys_id"]),
        ("of_path", ["sys_id", "source_path"]),
    ):
        qa_rows = join_lookup(
            qa_rows,
            groups.filter("sys_id != ''")
            .groupBy(*keys)
            .agg(F.sum("copies").alias(name)),
            keys,
        )
    joined = join_lookup(qa_rows, originals, _IDENTIFIERS).fillna(
        0, ["copies", "of_ticket", "of_path"]
    )
    return joined.withColumn(
        "other_exports", F.col("of_ticket") - F.col("of_path")
    ).drop("of_ticket", "of_path")


def write_review_copy(
    spark: SparkSession,
    dataset: str,
    shards: DataFrame | str | Sequence[str],
    output: str,
    *,
    recursive: bool = True,
    overwrite: bool = False,
) -> ReviewReport:
    """Read the ``dataset`` folder, join it to the original tickets in ``shards``, and write the result to ``output``.

    Makes no model calls and leaves the source dataset unchanged. Tickets are not redacted, so do not publish the copy.
    """
    shard_paths = (
        []
        if isinstance(shards, DataFrame)
        else [shards] if isinstance(shards, str) else shards
    )
    for input_path in (dataset, *shard_paths):
        fail_if_nested(spark, [input_path, output])
    validate_output_folders(spark, [output], overwrite)
    review = with_original_tickets(
        read_dataset(spark, dataset),
        load_shard_lines(spark, shards, recursive=recursive),
    )
    row_count = write_parquet(review, output, overwrite=overwrite)
    report = ReviewReport(
        row_count,
        read_parquet(spark, output, "copies bigint").filter("copies = 0").count(),
    )
    LOG.log(
        logging.WARNING if report.without_ticket else logging.INFO,
        "Wrote the review copy: %s",
        report,
    )
    return report
