"""Growing the Q&A dataset and the documentation index as tickets and page edits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskmill.models.chat import ChatModel
from deskmill.models.prompts import GATE, QA
from deskmill.operators.grounding import Documentation
from deskmill.operators.synthesis import accepted_rows, rejected_rows
from deskmill.operators.tickets import with_only_fields
from deskmill.plans.basis import ModelSetup
from deskmill.plans.current_dataset import CurrentDataset
from deskmill.plans.index import DocsIndex
from deskmill.plans.queue import RequestQueue
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.commits import CommitLog
from deskmill.streaming.runner import StreamRun


def create_append_queue(
    spark: SparkSession,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    docs: Documentation | None = None,
    backoff_after: int | None = None,
    max_requests: int | None = None,
) -> RequestQueue:
    """Create a queue under ``output`` that appends one commit per run to its accepted and rejected outputs."""

    def publish(decisions: DataFrame, commit_id: int) -> None:
        for name, select_rows in (
            ("accepted", accepted_rows),
            ("rejected", rejected_rows),
        ):
            CommitLog(spark, f"{output}/{name}").append(
                select_rows(decisions), commit_id
            )

    return RequestQueue(
        spark, output, publish, settings, docs, backoff_after, max_requests
    )


def start_synthesis_stream(
    tickets: DataFrame,
    model: ChatModel,
    output: str,
    run: StreamRun,
    settings: ModelSettings = DEFAULT_SETTINGS,
    docs: Documentation | None = None,
    backoff_after: int | None = None,
    max_requests: int | None = None,
) -> StreamingQuery:
    """Gate, ground and synthesize incoming tickets, appending to accepted and rejected under ``output``.

    A batch replayed after a restart resumes from its last completed stage. Records without a model reply go to
    neither output: they are queued and retried on every start and every batch, or less often with ``backoff_after``
    and ``max_requests`` (see ``RequestQueue``). Restarting with a different model, prompt or threshold fails, but the
    documentation may change.
    """
    spark = tickets.sparkSession
    queue = create_append_queue(
        spark, output, settings, docs, backoff_after, max_requests
    )
    run.check_owns(spark, queue.logs)
    ModelSetup(spark, model, settings, None).claim(
        output, has_results=any(log.numbers() for log in queue.logs)
    )
    model = model.for_many_runs(GATE, QA)
    queue.run(model)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        queue.run(queue.narrowed(model, batch_df), batch_df, batch=batch_id)

    return run.start(with_only_fields(tickets), write_batch)


def start_merge_stream(
    tickets: DataFrame, model: ChatModel, dataset: CurrentDataset, run: StreamRun
) -> StreamingQuery:
    """Merge incoming tickets into a dataset, sharing its queue with batch merges.

    The dataset tracks which records it has seen, so replaying a batch is idempotent.
    """
    model = model.for_many_runs(GATE, QA)
    dataset.drain(model)
    return run.start(
        with_only_fields(tickets), lambda batch_df, _: dataset.merge(batch_df, model)
    )


def start_index_stream(
    changes: DataFrame, index: DocsIndex, run: StreamRun
) -> StreamingQuery:
    """Apply page edits and deletions to the stored index. The index determines which change is the latest."""
    return run.start(changes, lambda batch_df, _: index.refresh(batch_df))
