"""Run records through both model stages incrementally, with a persistent retry queue for unanswered requests.

A missing response is not a rejection. The record stays pending at its stage with everything needed to retry, and later
runs process pending records along with new ones. The weekly merge and all streaming jobs use this queue.

Each run commits its gate responses, commits its results, and then publishes them. The queue consists of the pending
rows in the results, so both are updated atomically. If a run is interrupted, the next one resumes it from its last
committed step.

A run that sends only some requests leaves the rest in their existing commits, which avoids rewriting a large backlog
on every batch. The queue is then the pending rows across several runs, excluding those superseded by a later run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.models.chat import ChatModel
from deskmill.models.prompts import qa_request
from deskmill.operators.grounding import Documentation
from deskmill.operators.keyed import join_lookup
from deskmill.operators.ordering import is_among_first
from deskmill.operators.synthesis import (
    outcome,
    needs_retry,
    with_gate,
    with_model_input,
    with_qa,
)
from deskmill.operators.tickets import with_flat_fields
from deskmill.schemas import FLAT_COLUMNS, GATE_COLUMNS
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.commits import CommitLog

LOG = logging.getLogger(__name__)

PENDING_GATE, PENDING_QA = PENDING = ("pending_gate", "pending_qa")
ARRIVAL_ORDER = ("loaded_at", "record_id")

_STATUSES = ("accepted", "gate_rejected", "qa_failed", *PENDING)
_REQUEST_SCHEMA = (
    f"record_id bigint, loaded_at timestamp, {', '.join(f'{name} string' for name in FLAT_COLUMNS)}, "
    "ticket_context string, quality_score int, quality_keep boolean, quality_reason string, quality_raw string, "
    "status string, runs int, asked_in int"
)
_RESULT_SCHEMA = (
    f"{_REQUEST_SCHEMA}, qa_replied boolean, qa_parse_ok boolean, qa_question string, qa_answer string, qa_summary string, "
    "qa_tags array<string>, qa_raw string, docs_chunks array<string>, request_digest bigint"
)
# Compact the queue into a single run's results once it spans this many runs.
_MAX_UNCOMPACTED_RUNS = 256


@dataclass(frozen=True)
class RunReport:
    """Record counts for a run: ``answered``, still ``queued``, and per status."""

    run: int
    answered: int = 0
    queued: int = 0
    accepted: int = 0
    gate_rejected: int = 0
    qa_failed: int = 0
    pending_gate: int = 0
    pending_qa: int = 0


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
            for field in StructType.fromDDL(schema)
        )
    )


def _is_due(runs_waited: Column, backoff_after: int | None) -> Column:
    """Check whether a retry is due: ``runs_waited`` is below ``backoff_after``, or a power-of-two multiple of it."""
    if backoff_after is None:
        return F.lit(True)
    is_backoff_step = (runs_waited % backoff_after == 0) & (
        F.bit_count(F.floor(runs_waited / backoff_after)) == 1
    )
    return (runs_waited < backoff_after) | is_backoff_step


def _count_statuses(
    df: DataFrame, write: Callable[[DataFrame], None] | None = None
) -> dict[str, int]:
    """Count rows by status. If ``write`` is given, write the rows with it and count them in the same pass."""
    if write is None:
        return dict(df.groupBy("status").count().collect())
    observation = Observation()
    write(
        df.observe(
            observation,
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in _STATUSES
            ),
        )
    )
    return observation.get


def _can_skip_compaction(metadata: dict, latest: RunReport) -> bool:
    """Check that the queue spans few enough runs and over half the rows ``saved`` since its ``oldest`` are pending.

    Compaction triggered by that ratio rewrites no more rows than have left the queue since the last compaction.
    """
    run_span = latest.run - metadata.get("oldest", latest.run) + 1
    return (
        run_span < _MAX_UNCOMPACTED_RUNS
        and 0 < metadata.get("saved", 0) < 2 * latest.queued
    )


def _queue_sort_key() -> Column:
    """Return a key that sorts unsent requests first, then the least recently sent, breaking ties by arrival order."""
    arrival_micros = F.unix_micros("loaded_at").alias("arrived")
    return F.struct(
        F.coalesce("asked_in", F.lit(0)).alias("asked_in"), arrival_micros, "record_id"
    )


class RequestQueue:
    """Retry queue persisted in ``folder`` as runs numbered from 1. The stored ticket text is not redacted.

    ``publish`` is called with each run's completed records and run number, and may receive them again after an
    interruption. If a queued and a new record share a ``key``, only the later arrival is kept. New records must have
    unique keys.

    A request that always fails, such as one that is too long, would cost a model call in every micro-batch. Setting
    ``backoff_after`` enables exponential backoff: once a failed request has waited that many runs, it is retried only
    each time its wait doubles. It stays queued in between, and runs without new tickets ignore the backoff.

    ``max_requests`` caps the records sent per run to fit a quota or time window; the rest stay queued. Scheduling is
    round-robin, so requests that always fail cannot starve the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        publish: Callable[[DataFrame, int], None],
        settings: ModelSettings = DEFAULT_SETTINGS,
        docs: Documentation | None = None,
        backoff_after: int | None = None,
        max_requests: int | None = None,
        key: str | None = None,
    ) -> None:
        if any(
            limit is not None and limit < 1 for limit in (backoff_after, max_requests)
        ):
            raise ValueError("backoff_after and max_requests must be at least 1.")
        self._publish = publish
        self._settings = settings
        self._docs = docs
        self._key = key
        self._backoff_after = backoff_after
        self._max_requests = max_requests
        self._gated = CommitLog(spark, f"{folder}/gate", _REQUEST_SCHEMA)
        self._results = CommitLog(spark, f"{folder}/results", _RESULT_SCHEMA)
        self._finished = CommitLog(spark, f"{folder}/runs")
        self.logs = (self._gated, self._results, self._finished)

    def history(self) -> list[RunReport]:
        """Return the reports of all finished runs, oldest first."""
        return [self._report(run_id) for run_id in self._finished.numbers()]

    def latest(self) -> RunReport:
        """Return the report of the last finished run, or an all-zero report if there is none."""
        return self._report(self._finished.last())

    def waiting(self) -> DataFrame:
        """Return the queued records with their ``status``, any gate response, and age in ``runs``.

        ``asked_in`` is the last run that sent the request, or null if it was never sent.
        """
        latest = self.latest()
        return (
            self._waiting_after(latest.run)
            if latest.queued
            else _conform_to_schema(self._results.read([]), _REQUEST_SCHEMA)
        )

    def complete_stopped_run(self, model: ChatModel) -> None:
        """Resume an interrupted run, if any, from its last committed step."""
        run_id = self._finished.last() + 1
        if run_id == self._gated.last() > self._results.last():
            gated = self._gated.read([run_id])
            self._save_results(
                gated, model.about(gated), run_id, self._gated.notes(run_id)
            )
        if run_id == self._results.last():
            self._finish(run_id, _count_statuses(self._results.read([run_id])))

    def run(
        self,
        model: ChatModel,
        tickets: DataFrame | None = None,
        *,
        batch: int | None = None,
    ) -> RunReport:
        """Send queued records and new ``tickets`` to the model, and publish those that complete.

        Streaming callers pass their ``batch`` ID so that an already processed micro-batch is skipped.
        """
        self.complete_stopped_run(model)
        latest = self.latest()
        prev_metadata = self._finished.notes(latest.run)
        if (tickets is None and not latest.queued) or (
            batch is not None and batch == prev_metadata.get("batch")
        ):
            return latest
        run_id = latest.run + 1
        metadata = {"batch": prev_metadata.get("batch") if batch is None else batch}

        requests = (
            self.waiting() if tickets is None else self._new_requests(tickets, model)
        )
        if tickets is not None and latest.queued:
            requests = self._with_queued(requests)
        should_send = self._whose_turn(
            requests, model, None if tickets is None else self._backoff_after
        )
        if should_send is not None and _can_skip_compaction(prev_metadata, latest):
            requests = requests.filter(should_send | (F.col("runs") == 0))
            metadata |= {
                "oldest": prev_metadata.get("oldest", latest.run),
                "saved": prev_metadata["saved"],
            }
        asked_in = (
            F.lit(run_id)
            if should_send is None
            else F.when(should_send, run_id).otherwise(F.col("asked_in"))
        )

        gated = self._after_gate(
            requests.withColumn("asked_in", asked_in), model, run_id
        )
        if model.reads_requests:
            self._gated.append(gated, run_id, metadata)
            gated = self._gated.read([run_id])
        counts = self._save_results(gated, model, run_id, metadata)
        return self._finish(run_id, counts)

    def narrowed(self, model: ChatModel, tickets: DataFrame) -> ChatModel:
        """Resume any interrupted run, then scope the model to the tickets and queued records via ``model.about``."""
        self.complete_stopped_run(model)
        return model.about(self.to_ask(tickets))

    def to_ask(self, tickets: DataFrame) -> DataFrame:
        """Return ``source_path`` and ``loaded_at`` for the tickets and all queued records."""
        schema = "source_path string, loaded_at timestamp"
        incoming = _conform_to_schema(tickets, schema)
        return (
            incoming.union(_conform_to_schema(self.waiting(), schema))
            if self.latest().queued
            else incoming
        )

    def _new_requests(self, tickets: DataFrame, model: ChatModel) -> DataFrame:
        needs_context = model.reads_requests or model.may_answer_later or self._docs
        inputs = (
            with_model_input(tickets, self._settings)
            if needs_context
            else with_flat_fields(tickets)
        )
        return _conform_to_schema(
            inputs.withColumns({"status": F.lit(PENDING_GATE), "runs": F.lit(0)}),
            _REQUEST_SCHEMA,
        )

    def _waiting_after(self, run_id: int) -> DataFrame:
        oldest_run = self._results.notes(run_id).get("oldest", run_id)
        is_pending = F.col("status").isin(*PENDING)
        results = self._results.read(range(oldest_run, run_id + 1))
        if oldest_run == run_id:
            return _conform_to_schema(results.filter(is_pending), _REQUEST_SCHEMA)
        # Advance ``runs`` to this run so that every stored version of a request has the same value.
        aged = results.withColumn("runs", F.col("runs") + run_id - F.col("commit"))
        keyed = aged.withColumn(
            "request",
            F.col(self._key) if self._key else F.struct(*ARRIVAL_ORDER, "runs"),
        )
        last_commits = (
            keyed.filter(F.col("commit") > oldest_run)
            .groupBy("request")
            .agg(F.max("commit").alias("last_commit"))
        )
        pending = join_lookup(keyed.filter(is_pending), last_commits, ["request"])
        return _conform_to_schema(
            pending.filter(F.col("commit") == F.coalesce("last_commit", "commit")),
            _REQUEST_SCHEMA,
        )

    def _with_queued(self, incoming: DataFrame) -> DataFrame:
        """Merge ``incoming`` requests with the queue, comparing only keys to avoid shuffling queued ticket text."""
        pending = self.waiting()
        arrival = F.struct(*ARRIVAL_ORDER)
        if self._key:
            joined = join_lookup(
                incoming,
                pending.select(self._key, arrival.alias("queued")),
                [self._key],
            )
            incoming = joined.filter(
                F.isnull("queued") | (arrival > F.col("queued"))
            ).drop("queued")
            pending = pending.join(incoming.select(self._key), self._key, "left_anti")
        return incoming.unionByName(pending)

    def _whose_turn(
        self, requests: DataFrame, model: ChatModel, backoff_after: int | None
    ) -> Column | None:
        """Return a predicate selecting the requests to send in this run, or None to send all."""
        if model.is_offline:
            return F.lit(False)
        is_due = F.isnull("asked_in") | _is_due(F.col("runs"), backoff_after)
        if self._max_requests:
            return is_due & is_among_first(
                requests.filter(is_due), self._max_requests, _queue_sort_key()
            )
        return is_due if backoff_after else None

    def _after_gate(
        self, requests: DataFrame, model: ChatModel, run_id: int
    ) -> DataFrame:
        """Apply the quality gate. Records already pending Q&A skip it and keep their stored gate response."""
        is_pending_gate = F.col("status") == PENDING_GATE
        should_send = is_pending_gate & F.col("asked_in").eqNullSafe(run_id)
        scored = with_gate(
            requests.withColumn("stored", F.struct(*GATE_COLUMNS)),
            model,
            self._settings,
            where=should_send,
        )
        gate_cols = {
            name: F.when(should_send, F.col(name)).otherwise(F.col(f"stored.{name}"))
            for name in GATE_COLUMNS
        }
        status = F.when(
            is_pending_gate & (~should_send | needs_retry(model, "gate_replied")),
            PENDING_GATE,
        )
        status = status.when(gate_cols["quality_keep"], PENDING_QA).otherwise(
            "gate_rejected"
        )
        return _conform_to_schema(
            scored.withColumns(
                gate_cols | {"status": status, "runs": F.col("runs") + 1}
            ),
            _REQUEST_SCHEMA,
        )

    def _save_results(
        self, gated: DataFrame, model: ChatModel, run_id: int, metadata: dict
    ) -> dict[str, int]:
        """Run the Q&A stage, commit the results and return counts by status. The run must have no results yet."""
        status = F.col("status")
        should_send = (status == PENDING_QA) & F.col("asked_in").eqNullSafe(run_id)
        result_cols = {
            "status": F.when(
                should_send & ~needs_retry(model, "qa_replied"), outcome()
            ).otherwise(status),
            "request_digest": F.when(
                should_send, F.xxhash64(qa_request(self._settings))
            ),
        }
        results = with_qa(
            gated, model, self._settings, self._docs, where=should_send
        ).withColumns(result_cols)
        retry_context = F.when(status.isin(*PENDING), F.col("ticket_context"))
        output = _conform_to_schema(
            results.withColumn("ticket_context", retry_context), _RESULT_SCHEMA
        )
        return _count_statuses(
            output, lambda df: self._results.append(df, run_id, metadata)
        )

    def _finish(self, run_id: int, counts: dict[str, int]) -> RunReport:
        results = self._results.read([run_id])
        metadata = self._results.notes(run_id)
        metadata["saved"] = metadata.get("saved", 0) + sum(counts.values())
        if "oldest" in metadata:
            counts |= _count_statuses(self._waiting_after(run_id))
        queued = sum(counts.get(status, 0) for status in PENDING)
        report = RunReport(run_id, sum(counts.values()) - queued, queued, **counts)
        self._publish(results.filter(~F.col("status").isin(*PENDING)), run_id)
        self._finished.commit(run_id, notes=metadata | {"report": asdict(report)})
        LOG.log(
            logging.WARNING if queued else logging.INFO,
            "Finished a run of the model stages: %s",
            report,
        )
        return report

    def _report(self, run_id: int) -> RunReport:
        return RunReport(**self._finished.notes(run_id).get("report", {"run": 0}))
