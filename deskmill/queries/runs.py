"""Queries that run the quality gate and the Q&A synthesis job, and inspect their outputs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.times import utc_midnight
from deskmill.models.chat import Backlog, LiveLogModel, OfflineModel
from deskmill.models.prompts import GATE, QA
from deskmill.operators.records import record_tickets
from deskmill.operators.synthesis import accepted_rows, rejected_rows, with_qa
from deskmill.operators.tickets import select_for_output, with_flat_fields
from deskmill.plans.current_dataset import CurrentDataset
from deskmill.plans.end_to_end import build_dataset
from deskmill.plans.retry import gate_with_retries
from deskmill.plans.review import write_review_copy
from deskmill.plans.suggest import suggest_answers
from deskmill.plans.synthesize import Outputs, SynthesisRun
from deskmill.queries.desk import Desk
from deskmill.reports.audits import detect_account_leaks, audit_faithfulness
from deskmill.reports.gate import stage_counts
from deskmill.reports.outputs import (
    browse_output,
    unpivot_fields,
    preview_rows,
    inspect_outputs,
    pii_audit,
    get_row_at_index,
    top_tags,
    with_row_index,
)
from deskmill.schemas import (
    ACCEPTED_SCHEMA,
    GATE_COLUMNS,
    REJECTED_SCHEMA,
    RESULT_COLUMNS,
    TICKET_BLOCKS,
)
from deskmill.session import reliable_checkpoint
from deskmill.sinks.outputs import write_parquet
from deskmill.sources.tables import read_parquet


def _create_scratch_outputs(desk: Desk) -> Outputs:
    return Outputs(desk.scratch("accepted"), desk.scratch("rejected"))


def _write_and_read_dataset(desk: Desk) -> DataFrame:
    """Write the accepted rows from the recorded replies to Parquet and read them back."""
    folder = desk.scratch("accepted")
    write_parquet(accepted_rows(desk.answered), folder)
    return read_parquet(desk.spark, folder)


def _build_merged_dataset(desk: Desk) -> str:
    """Merge all tickets into a dataset in weekly batches and return its path."""
    folder = desk.scratch("dataset")
    CurrentDataset(desk.spark, folder, desk.settings).merge_by_week(
        desk.tickets, desk.model
    )
    return folder


def _build_dataset_from_raw_shards(desk: Desk) -> str:
    """Run synthesis on the records in shard_lines and return the path of the accepted output."""
    outputs = Outputs(accepted=desk.scratch("accepted"))
    desk.synthesis().run(record_tickets(desk.records), outputs)
    return outputs.accepted


def gate_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Score every ticket, write the rejected ones with their reasons, and return all gate results."""
    desk = Desk(spark, tables)
    run = desk.synthesis()
    run.gate(desk.tickets)
    run.publish(Outputs(rejected=desk.scratch("rejected")))
    return select_for_output(
        run.gate_results(), "record_id", "source_path", *GATE_COLUMNS
    )


def redacted_rejections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rejected output with PII redacted from reasons and replies, so that it can be shared."""
    desk = Desk(spark, tables)
    run = desk.synthesis()
    outputs = Outputs(rejected=desk.scratch("rejected"), redact_rejected=True)
    run.gate(desk.tickets)
    run.publish(outputs)
    return read_parquet(spark, outputs.rejected, REJECTED_SCHEMA)


def synthesize_qa_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Build the redacted Q&A dataset from ticket_records, grounded in the handbook, and read it back."""
    desk = Desk(spark, tables)
    outputs = _create_scratch_outputs(desk)
    desk.synthesis(desk.handbook).run(desk.tickets, outputs)
    return read_parquet(spark, outputs.accepted, ACCEPTED_SCHEMA)


def synthesize_from_raw_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Run synthesis without documentation directly on shard_lines, which includes malformed lines."""
    return read_parquet(
        spark, _build_dataset_from_raw_shards(Desk(spark, tables)), ACCEPTED_SCHEMA
    )


def export_to_qa_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Run all three jobs end to end, from the raw export and the markdown pages to the final dataset."""
    desk = Desk(spark, tables)
    export = desk.table("ticket_files")
    docs = desk.table("doc_files")
    output = desk.scratch("dataset")
    build_dataset(
        spark,
        export,
        docs,
        output,
        rules=desk.rules(),
        model=desk.model,
        encoder=desk.encoder,
        settings=desk.settings,
    )
    return read_parquet(spark, f"{output}/accepted", ACCEPTED_SCHEMA)


def smoke_run_first_tickets(
    spark: SparkSession, tables: str, limit: int = 50
) -> DataFrame:
    """Smoke-test the job on the first ``limit`` tickets and return the outcome of each."""
    desk = Desk(spark, tables)
    run = desk.synthesis()
    run.run(desk.tickets, Outputs(accepted=desk.scratch("accepted")), limit=limit)
    return run.outcomes().select(
        "record_id",
        "incident_number",
        "quality_score",
        "outcome",
        "qa_question",
        "qa_answer",
    )


def resume_qa_synthesis(
    spark: SparkSession, tables: str, stopped_on: date = date(2026, 1, 15)
) -> DataFrame:
    """Resume a run interrupted after gating the records loaded before ``stopped_on``, then run it a third time.

    ``gated_in_run`` shows that no record was gated twice. The third run has nothing left to process.
    """
    desk = Desk(spark, tables)
    state_dir = desk.scratch("synthesis")
    outputs = replace(_create_scratch_outputs(desk), overwrite=True)
    desk.synthesis(state=state_dir).gate(
        desk.tickets.filter(F.col("loaded_at") < utc_midnight(stopped_on))
    )
    for _ in range(2):
        run = desk.synthesis(state=state_dir)
        run.run(desk.tickets, outputs)
    gated_in_run = F.col("commit").alias("gated_in_run")
    return run.outcomes().select(
        "record_id", gated_in_run, "quality_score", "outcome", "qa_question"
    )


def regate_at_new_threshold(
    spark: SparkSession, tables: str, threshold: int = 60
) -> DataFrame:
    """Lower the threshold after a run, reusing its saved scores, and return the newly accepted rows."""
    desk = Desk(spark, tables)
    first_run = desk.synthesis()
    outputs = _create_scratch_outputs(desk)
    first_run.run(desk.tickets, outputs)
    second_run = SynthesisRun(
        spark,
        desk.model,
        replace(desk.settings, threshold=threshold),
        state=first_run.state,
    )
    second_run.synthesize()
    second_run.publish(replace(outputs, overwrite=True))
    return accepted_rows(
        second_run.qa_results().filter(F.col("quality_score") < desk.settings.threshold)
    )


def merge_qa_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Merge weekly runs into one dataset: upsert new and re-exported tickets, and delete those no longer accepted."""
    return CurrentDataset(spark, _build_merged_dataset(Desk(spark, tables))).read()


def _simulate_outage(desk: Desk, down_from: date) -> Iterator[CurrentDataset]:
    """Yield the stored dataset after each of three runs: before, during and after a model outage.

    The first two runs ingest newly loaded tickets. The third only drains the persisted queue.
    """
    folder = desk.scratch("dataset")
    before_outage = F.col("loaded_at") < utc_midnight(down_from)
    backlog = Backlog(desk.tickets, run=F.when(before_outage, 1).otherwise(2))
    model = LiveLogModel(desk.model).for_many_runs(GATE, QA, backlog=backlog)
    for run in (
        lambda dataset: dataset.merge(desk.tickets.filter(before_outage), model),
        lambda dataset: dataset.merge(
            desk.tickets.filter(~before_outage), OfflineModel()
        ),
        lambda dataset: dataset.drain(model),
    ):
        run(dataset := CurrentDataset(desk.spark, folder, desk.settings))
        yield dataset


def drain_pending_requests(
    spark: SparkSession, tables: str, down_from: date = date(2026, 1, 15)
) -> DataFrame:
    """Simulate a model outage and return the status of every ticket after each run.

    Unanswered requests are queued. Their tickets' published rows are retained until a later run gets the replies.
    """
    runs = enumerate(_simulate_outage(Desk(spark, tables), down_from), start=1)
    return reduce(
        DataFrame.union,
        (dataset.statuses().selectExpr(f"{run} AS run", "*") for run, dataset in runs),
    )


def stuck_requests(
    spark: SparkSession, tables: str, down_from: date = date(2026, 1, 15)
) -> DataFrame:
    """Return the requests still queued after an outage, with the number of ``runs`` that tried them without success."""
    *_, dataset = _simulate_outage(Desk(spark, tables), down_from)
    pending = dataset.queue.waiting().withColumn(
        "quality_score", F.when(F.col("quality_keep"), F.col("quality_score"))
    )
    return select_for_output(
        pending, "record_id", "sys_id", "source_path", "status", "runs", "quality_score"
    )


def drain_in_portions(spark: SparkSession, tables: str, portions: int = 3) -> DataFrame:
    """Queue all tickets with the model offline, then drain them in ``portions`` equal batches, as under a call quota.

    Returns the status of every ticket after each batch (``portion``). The queue is FIFO and unanswered requests are
    requeued at the back, so every request has been attempted after the last batch.
    """
    desk = Desk(spark, tables)
    folder = desk.scratch("dataset")
    model = LiveLogModel(desk.model).for_many_runs(GATE, QA)
    queued_count = (
        CurrentDataset(spark, folder, desk.settings)
        .merge(desk.tickets, OfflineModel())
        .queued
    )
    dataset = CurrentDataset(
        spark,
        folder,
        desk.settings,
        max_requests=math.ceil(max(queued_count, 1) / portions),
    )
    snapshots = []
    for batch_number in range(1, portions + 1):
        dataset.drain(model)
        snapshots.append(
            dataset.statuses().selectExpr(f"{batch_number} AS portion", "*")
        )
    return reduce(DataFrame.union, snapshots)


def attach_original_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Build the dataset from the raw shards, then write a review copy with each row's full, unredacted ticket."""
    desk = Desk(spark, tables)
    dataset_dir = _build_dataset_from_raw_shards(desk)
    review_dir = desk.scratch("review")
    write_review_copy(spark, dataset_dir, desk.lines, review_dir)
    return read_parquet(spark, review_dir)


def retry_failed_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Gate tickets with up to four attempts on invalid replies, and quarantine those that keep failing."""
    desk = Desk(spark, tables)
    results = gate_with_retries(
        desk.tickets, desk.model, desk.scratch("unsettled"), desk.settings
    )
    return results.withColumnRenamed("attempts", "rounds")


def inspect_run_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Run the job, then report the sizes, columns and first rows of its accepted and rejected outputs."""
    desk = Desk(spark, tables)
    outputs = _create_scratch_outputs(desk)
    desk.synthesis().run(desk.tickets, outputs)
    return inspect_outputs(spark, outputs.accepted, outputs.rejected)


def preview_qa_dataset(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Preview the main columns of a stored dataset's first three rows. Build the dataset if ``folder`` is omitted."""
    return preview_rows(
        read_parquet(spark, folder)
        if folder
        else _write_and_read_dataset(Desk(spark, tables))
    )


def qa_row_details(
    spark: SparkSession,
    tables: str,
    folder: str | None = None,
    index: int | None = None,
) -> DataFrame:
    """Unpivot a stored dataset, or only its row at ``index``, into one row per field with a stable row index."""
    dataset = (
        read_parquet(spark, folder)
        if folder
        else _write_and_read_dataset(Desk(spark, tables))
    )
    return unpivot_fields(
        with_row_index(dataset) if index is None else get_row_at_index(dataset, index)
    )


def browse_rejected_output(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Return stored rejections with scores, reasons and raw replies, numbered in a stable order for pagination."""
    if not folder:
        desk = Desk(spark, tables)
        write_parquet(rejected_rows(desk.gated), folder := desk.scratch("rejected"))
    return browse_output(spark, folder)


def audit_qa_faithfulness(spark: SparkSession, tables: str) -> DataFrame:
    """List the flags, versions, codes and tags in each accepted record that don't appear in its source ticket."""
    desk = Desk(spark, tables)
    passed_tickets = with_flat_fields(desk.kept).drop(*TICKET_BLOCKS)
    return audit_faithfulness(
        with_qa(passed_tickets, desk.model, desk.settings, desk.handbook), desk.settings
    )


def find_account_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find requester and staff usernames that remain in the dataset after redaction."""
    desk = Desk(spark, tables)
    return detect_account_leaks(desk.answered, desk.tickets)


def suggest_answers_for_open_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the merged dataset's three most similar questions, with answers, for each open ticket in the export."""
    desk = Desk(spark, tables)
    output = desk.scratch("suggested")
    suggest_answers(
        spark,
        _build_merged_dataset(desk),
        desk.table("ticket_files"),
        output,
        desk.encoder,
    )
    return read_parquet(spark, f"{output}/suggestions")


def synthesis_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count a run's loaded, kept, rejected and accepted tickets, and those dropped between gate and output."""
    return stage_counts(Desk(spark, tables).answered)


def output_pii_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the PII remaining in a run's outputs, including the tags and rejected records, which aren't redacted."""
    results = reliable_checkpoint(
        Desk(spark, tables).answered.select(*RESULT_COLUMNS).drop("qa_raw")
    )
    return pii_audit(accepted_rows(results), rejected_rows(results))


def qa_top_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent tags in each ticket category, to show the dataset's topic coverage."""
    return top_tags(accepted_rows(Desk(spark, tables).answered))
