"""An incrementally updated Q&A dataset with at most one row per ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.times import utc_midnight, utc_week_start
from deskmill.models.chat import Backlog, ChatModel
from deskmill.models.prompts import GATE, QA
from deskmill.operators.grounding import Documentation
from deskmill.operators.keyed import latest_per_key
from deskmill.operators.synthesis import with_redaction
from deskmill.operators.tickets import (
    select_for_output,
    ticket_identity,
    with_only_fields,
)
from deskmill.plans.queue import ARRIVAL_ORDER, RequestQueue, RunReport
from deskmill.schemas import ACCEPTED_SCHEMA, ACCEPTED_COLUMNS
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.commits import KeyedTable
from deskmill.sources.tables import read_parquet

_STORED_SCHEMA = (
    f"{ACCEPTED_SCHEMA}, loaded_at timestamp, record_id bigint, status string"
)


class CurrentDataset:
    """A dataset keyed by sys_id that reflects each ticket's latest record once the model has responded to it.

    If that record is accepted, it replaces the stored row; otherwise the ticket is withdrawn. A withdrawn ticket
    leaves a tombstone with its key and arrival time, so an older record cannot restore it. Records without a response
    stay in the ``queue`` and do not change stored rows. Each merge is one commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ModelSettings = DEFAULT_SETTINGS,
        docs: Documentation | None = None,
        backoff_after: int | None = None,
        max_requests: int | None = None,
    ) -> None:
        self._table = KeyedTable(spark, folder, _STORED_SCHEMA, ["sys_id"])
        self.queue = RequestQueue(
            spark,
            f"{folder}/requests",
            self._publish,
            settings,
            docs,
            backoff_after,
            max_requests,
            key="sys_id",
        )

    def exists(self) -> bool:
        return self._table.version() > 0

    def merge(self, tickets: DataFrame, model: ChatModel) -> RunReport:
        """Run the model on queued records and on those that are new or newer than stored, then upsert the results.

        A newer record for a ticket supersedes the queued one.
        """
        model = self.queue.narrowed(model, tickets)
        keyed_tickets = (
            with_only_fields(tickets)
            .withColumn("sys_id", ticket_identity())
            .filter("sys_id != ''")
        )
        updates = self._table.newer_than_stored(
            latest_per_key(keyed_tickets, ["sys_id"], ARRIVAL_ORDER), ARRIVAL_ORDER
        )
        return self.queue.run(model, updates)

    def drain(self, model: ChatModel) -> RunReport:
        """Process only the queued records. If the queue is empty, do nothing and return the last run's report."""
        return self.queue.run(model)

    def merge_by_week(self, tickets: DataFrame, model: ChatModel) -> None:
        """Backfill with one merge per week of ``loaded_at``, oldest first."""
        self.queue.complete_stopped_run(model)
        week = F.coalesce(F.unix_date(utc_week_start("loaded_at")), F.lit(0))
        model = model.for_many_runs(
            GATE, QA, backlog=Backlog(self.queue.to_ask(tickets), week)
        )
        for (week_start,) in sorted(
            tickets.select(utc_week_start("loaded_at")).distinct().collect()
        ):
            start = utc_midnight(week_start)
            end = utc_midnight(week_start, days_later=7)
            self.merge(
                tickets.filter(
                    (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)
                ),
                model,
            )

    def read(self) -> DataFrame:
        """Return the current dataset."""
        return (
            self._table.read()
            .filter("qa_question IS NOT NULL")
            .select(*ACCEPTED_COLUMNS)
        )

    def statuses(self) -> DataFrame:
        """Return each known ticket's latest ``record_id`` and ``status``, with its published path and question.

        Later merges do not affect the result.
        """
        queued = self.queue.waiting().select(
            "sys_id", F.struct("record_id", "status").alias("queued")
        )
        return (
            self._table.read()
            .join(queued, "sys_id", "full")
            .select(
                "sys_id",
                *(
                    F.coalesce(f"queued.{name}", name).alias(name)
                    for name in ("record_id", "status")
                ),
                F.col("source_path").alias("published_path"),
                F.col("qa_question").alias("published_question"),
            )
        )

    def _publish(self, results: DataFrame, run_number: int) -> None:
        is_accepted = F.col("status") == "accepted"
        masked_columns = {
            name: F.when(is_accepted, F.col(name))
            for name in ACCEPTED_COLUMNS
            if name != "sys_id"
        }
        rows = select_for_output(results, *ACCEPTED_COLUMNS, *ARRIVAL_ORDER, "status")
        self._table.upsert(with_redaction(rows.withColumns(masked_columns)))


def read_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read a merged dataset, or the accepted output of a run or stream. The folder must exist."""
    dataset = CurrentDataset(spark, folder)
    return dataset.read() if dataset.exists() else read_parquet(spark, folder)
