"""Job 3: score tickets, retrieve documentation for those that pass the gate, generate Q&A, and publish the dataset.

Model calls are expensive, so each stage persists its results before anything reads them. A run restarted with the
same state folder calls the model only for missing results. This also supports lowering the threshold: the saved
scores are reused, and only the newly passing tickets go on to synthesis. Results saved with a different model,
prompt or documentation index raise an error.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskmill.locations import Location
from deskmill.models.chat import ChatModel
from deskmill.models.prompts import gate_request, qa_request
from deskmill.operators.grounding import Documentation
from deskmill.operators.ordering import filter_first
from deskmill.operators.records import parse_lines, record_tickets
from deskmill.operators.replies import passes_gate
from deskmill.operators.synthesis import (
    accepted_rows,
    outcome,
    rejected_rows,
    needs_retry,
    with_gate,
    with_model_input,
    with_qa,
    with_redaction,
)
from deskmill.operators.tickets import ticket_digest, with_only_fields
from deskmill.plans.basis import ModelSetup
from deskmill.schemas import FLAT_COLUMNS, QA_COLUMNS, TICKET_BLOCKS
from deskmill.session import reliable_checkpoint, new_scratch_path
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.commits import CommitLog
from deskmill.sinks.outputs import (
    validate_output_folders,
    fail_if_nested,
    write_parquet,
)
from deskmill.sources.shards import read_shard_lines
from deskmill.sources.tables import read_parquet

LOG = logging.getLogger(__name__)

_COMMON_COLUMNS = ("record_id", *FLAT_COLUMNS, "quality_score", "quality_reason")


@dataclass(frozen=True)
class Outputs:
    """Output folders and write options for a run. An output with no folder is skipped."""

    accepted: str | None = None
    rejected: str | None = None
    overwrite: bool = False
    redact_rejected: bool = False


@dataclass(frozen=True)
class SynthesisReport:
    """Counts of records scored, kept and rejected by the gate, and of rows in the accepted output, if configured."""

    loaded: int
    kept: int
    rejected: int
    accepted: int


def read_tickets(
    spark: SparkSession, shard_paths: str | Sequence[str], *, recursive: bool = True
) -> DataFrame:
    """Read tickets from JSONL shards using the declared ticket schema, skipping lines that are not JSON objects."""
    return record_tickets(
        parse_lines(read_shard_lines(spark, shard_paths, recursive=recursive))
    )


def _exclude_records(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return df.join(excluded_df.select("record_id"), "record_id", "left_anti")


class SynthesisRun:
    """A run and its saved results. Without ``state``, they go to a new folder under spark.checkpoint.dir.

    The saved results hold ticket text that isn't redacted. Each row has a ``request_digest``, which shows whether
    two results were given for the same prompt. A request that a live model left ``unanswered`` is saved as such, and
    the next run with the same state asks again.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: ChatModel,
        settings: ModelSettings | str = DEFAULT_SETTINGS,
        docs: Documentation | None = None,
        state: str | None = None,
    ) -> None:
        self.state = state or new_scratch_path(spark, "synthesis")
        self._spark = spark
        self._model = model
        self._docs = docs
        self._settings = (
            ModelSettings.from_toml(settings) if isinstance(settings, str) else settings
        )
        self._basis = ModelSetup(spark, model, self._settings, docs)
        self._gate_log, self._qa_log = (
            CommitLog(spark, f"{self.state}/{stage}") for stage in ("gate", "qa")
        )

    def run(
        self,
        source: DataFrame | str | Sequence[str],
        outputs: Outputs,
        *,
        limit: int | None = None,
        recursive: bool = True,
    ) -> SynthesisReport:
        """Run the full job on a DataFrame of tickets, or on shard files, folders and globs.

        ``limit`` processes only the first tickets in read order, for a trial before the full run.
        """
        shard_paths = (
            []
            if isinstance(source, DataFrame)
            else [source] if isinstance(source, str) else source
        )
        for path in [self.state, *shard_paths]:
            fail_if_nested(self._spark, [path, outputs.accepted, outputs.rejected])
        validate_output_folders(
            self._spark, [outputs.accepted, outputs.rejected], outputs.overwrite
        )
        tickets = (
            source
            if isinstance(source, DataFrame)
            else read_tickets(self._spark, shard_paths, recursive=recursive)
        )
        tickets = (
            tickets
            if limit is None
            else filter_first(tickets, limit, F.col("record_id"))
        )
        self._check_state(tickets)
        self._check_basis(self._qa_log, self._basis.qa)
        LOG.info("Saving model results in %s.", self.state)
        self.gate(tickets, few=limit is not None)
        self.synthesize(few=limit is not None)
        return self.publish(outputs)

    def gate(self, tickets: DataFrame, *, few: bool = False) -> None:
        """Score the tickets that have no saved score, and save the results. For ``few``, see ``ChatModel.about``."""
        digest = F.xxhash64(gate_request(self._settings)).alias("request_digest")

        def score_tickets(pending_df: DataFrame) -> DataFrame:
            model = self._model.about(pending_df) if few else self._model
            input_df = with_model_input(
                pending_df.select("*", ticket_digest()), self._settings
            ).drop(*TICKET_BLOCKS)
            scored_df = with_gate(input_df, model, self._settings).withColumn(
                "unanswered", needs_retry(model, "gate_replied")
            )
            reason = F.when(F.col("unanswered"), "unanswered").otherwise(
                F.col("quality_reason")
            )
            output_columns = (
                *_COMMON_COLUMNS,
                "quality_raw",
                "ticket_context",
                "ticket_digest",
                "unanswered",
                digest,
            )
            return scored_df.withColumn("quality_reason", reason).select(
                *output_columns
            )

        self._complete(
            self._gate_log, self._basis.gate, with_only_fields(tickets), score_tickets
        )

    def synthesize(self, *, few: bool = False) -> None:
        """Generate and save Q&A for the tickets that passed the gate and have no saved Q&A."""
        digest = F.xxhash64(qa_request(self._settings)).alias("request_digest")

        def generate_qa(pending_df: DataFrame) -> DataFrame:
            model = self._model.about(pending_df) if few else self._model
            qa_df = with_qa(pending_df, model, self._settings, self._docs)
            is_unanswered = needs_retry(model, "qa_replied").alias("unanswered")
            return qa_df.select(
                *_COMMON_COLUMNS,
                *QA_COLUMNS,
                "qa_replied",
                "docs_chunks",
                is_unanswered,
                digest,
            )

        self._complete(
            self._qa_log,
            self._basis.qa,
            self.gate_results().filter("quality_keep"),
            generate_qa,
        )

    def publish(self, outputs: Outputs) -> SynthesisReport:
        """Write the outputs from the saved results, one row per record. Up-to-date outputs are skipped."""
        scored_df = self.gate_results()
        observation = None
        accepted_count = 0
        count_exprs = F.count("*").alias("loaded"), F.count_if("quality_keep").alias(
            "kept"
        )
        if outputs.rejected and not self._stamp(outputs.rejected, outputs).exists():
            observed_df = scored_df.observe(observation := Observation(), *count_exprs)
            self._publish(
                rejected_rows(observed_df, redacted=outputs.redact_rejected),
                outputs.rejected,
                outputs,
            )
        if outputs.accepted:
            accepted_count = self._publish(
                accepted_rows(self.qa_results()), outputs.accepted, outputs
            )
        loaded_count, kept_count = (
            (observation.get["loaded"], observation.get["kept"])
            if observation
            else scored_df.agg(*count_exprs).first()
        )
        report = SynthesisReport(
            loaded_count, kept_count, loaded_count - kept_count, accepted_count
        )
        LOG.info("Published the run: %s", report)
        return report

    def gate_results(self) -> DataFrame:
        """Return the saved scores with the current threshold applied. ``commit`` is the 1-based commit number."""
        return self._saved(self._gate_log).withColumn(
            "quality_keep", passes_gate(self._settings.threshold)
        )

    def qa_results(self) -> DataFrame:
        """Return the saved Q&A replies, including failures. ``commit`` is the 1-based commit number."""
        return self._saved(self._qa_log).withColumn(
            "quality_keep", passes_gate(self._settings.threshold)
        )

    def outcomes(self) -> DataFrame:
        """Return each record's gate results and ``outcome``, with its redacted question and answer if accepted."""
        accepted_df = with_redaction(self.qa_results().filter(outcome() == "accepted"))
        joined_df = self.gate_results().join(
            accepted_df.select("record_id", "qa_question", "qa_answer"),
            "record_id",
            "left",
        )
        failure_outcome = F.when(~F.col("quality_keep"), "gate_rejected").when(
            F.isnull("qa_question"), "qa_failed"
        )
        return joined_df.withColumn("outcome", failure_outcome.otherwise("accepted"))

    def _check_state(self, tickets: DataFrame) -> None:
        """Raise an error unless every saved result matches an unchanged ticket in the input.

        Matching on record_id alone is not enough: a file or shard line keeps its id when it is rewritten.
        """
        if not self._gate_log.numbers():
            return
        current_df = with_only_fields(tickets).select("record_id", ticket_digest())
        if (
            not self._gate_log.read()
            .join(current_df, current_df.columns, "left_anti")
            .isEmpty()
        ):
            raise ValueError(
                f"{self.state} holds results about other tickets, or about earlier states of these; "
                "this input needs its own state folder."
            )

    def _check_basis(self, commit_log: CommitLog, fingerprint: str) -> None:
        if not commit_log.numbers():
            return
        saved_df = commit_log.read()
        if (
            "basis" not in saved_df.columns
            or not saved_df.filter(F.col("basis") != fingerprint).isEmpty()
        ):
            raise ValueError(
                f"{self.state} holds results of another model, prompt or documentation index; "
                "this run needs its own state folder."
            )

    def _saved(self, commit_log: CommitLog) -> DataFrame:
        """Return the saved results deduplicated by record, preferring an answered row over an unanswered one."""
        saved_df = commit_log.read()
        if len(commit_log.numbers()) == 1 or saved_df.filter("unanswered").isEmpty():
            return saved_df
        answered_df = saved_df.filter("NOT unanswered")
        return answered_df.unionByName(
            _exclude_records(saved_df.filter("unanswered"), answered_df)
        )

    def _complete(
        self,
        commit_log: CommitLog,
        fingerprint: str,
        df: DataFrame,
        run_stage: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._check_basis(commit_log, fingerprint)
        unanswered_df = None
        if commit_log.numbers():
            saved_df = commit_log.read()
            df = _exclude_records(df, saved_df.filter("NOT unanswered"))
            if df.isEmpty():
                return
            unanswered_df = saved_df.filter("unanswered").select(
                "record_id", "unanswered"
            )
        for batch_df in self._portions(df):
            results_df = run_stage(batch_df).withColumn("basis", F.lit(fingerprint))
            if unanswered_df is not None and not unanswered_df.isEmpty():
                results_df = reliable_checkpoint(results_df).join(
                    unanswered_df, unanswered_df.columns, "left_anti"
                )
            commit_log.append(results_df)

    def _portions(self, df: DataFrame) -> Iterator[DataFrame]:
        """Hash-partition rows into one batch per save point, so a failure repeats at most one batch of model calls."""
        num_batches = self._settings.save_points
        if num_batches == 1:
            yield df
            return
        staging_path = new_scratch_path(self._spark, "portions")
        batched_df = df.withColumn(
            "portion", F.pmod(F.xxhash64("record_id"), num_batches)
        )
        batched_df.write.partitionBy("portion").parquet(staging_path)
        staged_df = self._spark.read.schema(batched_df.schema).parquet(staging_path)
        yield from (
            staged_df.filter(F.col("portion") == batch_id).drop("portion")
            for batch_id in range(num_batches)
        )

    def _publish(self, df: DataFrame, output_path: str, outputs: Outputs) -> int:
        marker = self._stamp(output_path, outputs)
        if marker.exists():
            return read_parquet(self._spark, output_path, "source_path string").count()
        row_count = write_parquet(df, output_path, overwrite=outputs.overwrite)
        marker.touch()
        return row_count

    def _stamp(self, output_path: str, outputs: Outputs) -> Location:
        """Return the location of the marker file that indicates an output is up to date."""
        return Location(
            self._spark, f"{output_path}/_PUBLISHED-{self._edition(outputs)}"
        )

    def _edition(self, outputs: Outputs) -> str:
        """Hash everything the outputs depend on. A state folder recreated at the same path gets a new ID."""
        identity_dir = Location(self._spark, f"{self.state}/identity")
        if not identity_dir.names():
            Location(self._spark, f"{self.state}/identity/{uuid.uuid4().hex}").touch()
        state_version = (
            identity_dir.names(),
            self._gate_log.last(),
            self._qa_log.last(),
        )
        return hashlib.sha256(
            repr(
                (state_version, self._settings.threshold, outputs.redact_rejected)
            ).encode()
        ).hexdigest()
