"""End-to-end pipeline: run all three jobs in order, from raw ticket files and markdown pages to the final dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskmill.functions import jsontext
from deskmill.models.chat import ChatModel
from deskmill.models.encoders import Encoder
from deskmill.operators.grounding import Documentation
from deskmill.operators.pages import DEFAULT_CHUNKING, Chunking
from deskmill.operators.records import parse_lines, record_tickets
from deskmill.operators.rules import RuleSet
from deskmill.plans.convert import ConversionReport, convert_export
from deskmill.plans.index import DocsIndex, IndexReport
from deskmill.plans.synthesize import Outputs, SynthesisReport, SynthesisRun
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.outputs import fail_if_exists
from deskmill.sources.shards import read_written_lines


@dataclass(frozen=True)
class DatasetReport:
    """Combined reports from the conversion, indexing and synthesis jobs."""

    conversion: ConversionReport
    index: IndexReport
    synthesis: SynthesisReport


def build_dataset(
    spark: SparkSession,
    export: str | DataFrame,
    docs: str | DataFrame,
    output: str,
    *,
    rules: RuleSet | str,
    model: ChatModel,
    encoder: Encoder,
    settings: ModelSettings | str = DEFAULT_SETTINGS,
    chunking: Chunking = DEFAULT_CHUNKING,
    state: str | None = None,
    overwrite: bool = False,
) -> DatasetReport:
    """Convert, index and synthesize, writing to the shards, index, accepted and rejected folders under ``output``."""
    shards_folder, index_folder, accepted_folder, rejected_folder = folders = [
        f"{output}/{name}" for name in ("shards", "index", "accepted", "rejected")
    ]
    fail_if_exists(spark, folders, overwrite)
    conversion = convert_export(
        spark, export, shards_folder, rules, overwrite=overwrite
    )
    index = DocsIndex(spark, index_folder, encoder, chunking)
    indexing = index.build(docs, overwrite=overwrite)

    # Use the path as the record ID: it is unique within an export and, unlike a line number, stable across reruns.
    records = parse_lines(read_written_lines(spark, shards_folder))
    tickets = record_tickets(
        records, record_id=jsontext.read("document", "source_path")
    )
    run = SynthesisRun(
        spark, model, settings, Documentation(index.chunks(), encoder), state
    )
    return DatasetReport(
        conversion,
        indexing,
        run.run(tickets, Outputs(accepted_folder, rejected_folder, overwrite)),
    )
