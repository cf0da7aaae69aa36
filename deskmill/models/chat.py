"""Chat models as DataFrame operators, using either live batch inference or replay of logged calls."""

from __future__ import annotations

import hashlib
import inspect
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence, Set
from functools import partial
from pathlib import PurePath
from types import CodeType, FunctionType, MethodType, ModuleType
from typing import NamedTuple, TypedDict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.operators.keyed import (
    join_lookup,
    semi_join,
    latest_per_key,
    hash_prefixed_keys,
    top_per_key,
    with_key_prefilter,
)
from deskmill.operators.parts import (
    BUCKET_COLUMN,
    hash_bucket,
    cluster_by_bucket,
    affected_buckets_filter,
)
from deskmill.session import reliable_checkpoint, new_scratch_path
from deskmill.sources.tables import read_parquet
from deskmill.workers import once_per_worker

# Sort key for calls in a log.
CALL_ORDER = ("replied_at", "reply_id")
_REPLY_COLUMNS = ("reply_id", "generated_text")
_MAX_DESCRIBE_DEPTH = 12


class Request(TypedDict):
    """A chat request. ``response_schema`` is the serialized JSON Schema that the reply should conform to."""

    messages: list[dict[str, str]]
    temperature: float
    max_tokens: int
    response_schema: str


# A loaded model returns one reply per request in the batch, in order, with None for unanswered requests.
Generate = Callable[[Sequence[Request]], Sequence[str | None]]


class Backlog(NamedTuple):
    """All ``tickets`` to process across a series of runs, and each ticket's ``run`` as a non-null integer."""

    tickets: DataFrame
    run: Column


class ChatModel(ABC):
    """Base class for models that answer one request per ticket."""

    # False if replies don't depend on the request, so building the request can be skipped.
    reads_requests = True
    # False if retrying an unanswered request can never produce a reply.
    may_answer_later = True
    # True if the model is known to return no replies, so requests don't count as attempts.
    is_offline = False

    def fingerprint(self) -> str:
        """Tells this model from others. Saved results record it, and a run with another model refuses them."""
        return type(self).__qualname__

    @abstractmethod
    def answer(
        self, df: DataFrame, stage: str, request: Column, where: Column | None = None
    ) -> DataFrame:
        """Add ``generated_text``, ``replied`` and the call's ``reply_id``, if any, to each ticket row.

        Only rows matching ``where`` are sent to the model; the others are retained without a reply.
        """

    def attempts(self, stage: str, count: int) -> list[ChatModel]:
        """Return one model for each of ``count`` successive attempts on the same ticket."""
        return [self] * count

    def about(self, tickets: DataFrame) -> ChatModel:
        """Return this model scoped to a run that only queries ``tickets``, a small subset of all tickets."""
        return self

    def for_many_runs(self, *stages: str, backlog: Backlog | None = None) -> ChatModel:
        """Return this model after precomputing any work that each run of ``stages`` would otherwise repeat.

        With a ``backlog``, only its tickets may be queried, and rows must include the columns that determine their run.
        """
        return self


def _describe_loader(load: object, ancestor_ids: tuple[int, ...] = ()) -> str:
    """Fingerprint a loader from its name, code, bound arguments, closure variables and attributes."""
    if isinstance(load, str | bytes | int | float | PurePath | None):
        return repr(load)
    name = getattr(load, "__qualname__", type(load).__qualname__)
    if (
        id(load) in ancestor_ids
        or len(ancestor_ids) > _MAX_DESCRIBE_DEPTH
        or not (members := _get_members(load))
    ):
        return name
    descriptions = [
        _describe_loader(member, (*ancestor_ids, id(load))) for member in members
    ]
    normalized = (
        sorted(descriptions) if isinstance(load, Set | Mapping) else descriptions
    )
    return f"{name}-{hashlib.sha256(repr(normalized).encode()).hexdigest()[:16]}"


def _get_members(value: object) -> Collection[object]:
    match value:
        case partial():
            return value.func, value.args, value.keywords
        case MethodType():
            return value.__func__, value.__self__
        case FunctionType():
            closure_vars = inspect.getclosurevars(value)
            string_globals = {
                name: text
                for name, text in closure_vars.globals.items()
                if isinstance(text, str)
            }
            return (
                value.__code__,
                value.__defaults__,
                value.__kwdefaults__,
                closure_vars.nonlocals,
                string_globals,
            )
        case CodeType():
            return value.co_names, value.co_consts
        case Mapping():
            return list(value.items())
        case list() | tuple() | Set():
            return value
        case type() | ModuleType():
            return ()
    return list(getattr(value, "__dict__", {}).items())


class BatchedModel(ChatModel):
    """Runs batch inference on executors. Each Python worker calls ``load`` once and reuses the model across tasks.

    ``concurrency`` sets the task count, which caps the number of active model instances. If unset, the input isn't
    repartitioned and every task slot may load one. ``name`` identifies the model and defaults to ``load``'s fingerprint.
    """

    def __init__(
        self,
        load: Callable[[], Generate],
        batch_size: int = 32,
        concurrency: int | None = None,
        name: str = "",
    ) -> None:
        self._load = partial(once_per_worker, "chat model", uuid.uuid4(), load)
        self._batch_size = batch_size
        self._concurrency = concurrency
        self._name = name or _describe_loader(load)

    def fingerprint(self) -> str:
        return self._name

    def answer(
        self, df: DataFrame, stage: str, request: Column, where: Column | None = None
    ) -> DataFrame:
        load, batch_size = self._load, self._batch_size

        @F.arrow_udf("string")
        def ask_model(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for requests in arrow_batches:
                replies: list[str | None] = [None] * len(requests)
                valid_indices = [
                    index
                    for index, is_valid in enumerate(requests.is_valid().to_pylist())
                    if is_valid
                ]
                for start in range(0, len(valid_indices), batch_size):
                    indices = valid_indices[start : start + batch_size]
                    for index, reply in zip(
                        indices, load()(requests.take(indices).to_pylist()), strict=True
                    ):
                        replies[index] = reply
                # A reply truncated in the middle of a surrogate pair can't be encoded as UTF-8.
                yield pa.array(
                    [reply and reply.encode(errors="replace") for reply in replies],
                    pa.string(),
                )

        # Mark the UDF as non-deterministic so that the optimizer doesn't duplicate or reorder the call.
        reply = ask_model.asNondeterministic()(
            request if where is None else F.when(where, request)
        )
        # Partition by key: replies are non-deterministic, so round-robin partitioning could move rows on task retry.
        partitioned_df = (
            df.repartition(self._concurrency, "record_id") if self._concurrency else df
        )
        metadata_columns = {
            "replied": F.col("generated_text").isNotNull(),
            "reply_id": F.lit(None).cast("bigint"),
        }
        return partitioned_df.withColumn("generated_text", reply).withColumns(
            metadata_columns
        )


class _ReplyTable(ChatModel):
    """Looks up replies in a table with at most one row per source_path and stage."""

    reads_requests = may_answer_later = False

    def __init__(self, replies: DataFrame) -> None:
        self._replies = replies.select("source_path", "stage", *_REPLY_COLUMNS)

    def fingerprint(self) -> str:
        """Identify the model by its source table paths, which stay stable as part files and partitions are added."""
        table_paths = {
            re.sub(r"(/[^/]+=[^/]*)*/part-[^/]*$", "", file)
            for file in self._replies.inputFiles()
        }
        return " ".join(["recorded", *sorted(table_paths)])

    def answer(
        self, df: DataFrame, stage: str, request: Column, where: Column | None = None
    ) -> DataFrame:
        joined_df = join_lookup(
            df,
            self._replies.filter(F.col("stage") == stage).drop("stage"),
            ["source_path"],
        )
        reply_id, text = (
            F.col(name) if where is None else F.when(where, F.col(name))
            for name in _REPLY_COLUMNS
        )
        return joined_df.withColumns(
            {
                "reply_id": reply_id,
                "generated_text": text,
                "replied": reply_id.isNotNull(),
            }
        )

    def about(self, tickets: DataFrame) -> ChatModel:
        return _ReplyTable(semi_join(self._replies, tickets, ["source_path"]))

    def for_many_runs(self, *stages: str, backlog: Backlog | None = None) -> ChatModel:
        return _StoredReplies(self._at(stages))

    def _at(self, stages: Sequence[str]) -> DataFrame:
        return self._replies.filter(F.col("stage").isin(*stages))


def _prefilter_replies(replies: DataFrame, tickets: DataFrame) -> DataFrame:
    """Filter replies to the given tickets without a shuffle. The result may include a few false positives."""
    return with_key_prefilter(replies, tickets, "source_path", "_possible").filter(
        "_possible"
    )


class _StoredReplies(_ReplyTable):
    """Replies partitioned by stage and sorted by path hash, so a small run reads only the Parquet pages it needs.

    A larger run scans each page once, but a Bloom filter drops nearly all unrelated replies before the shuffle.
    """

    def __init__(self, replies: DataFrame) -> None:
        scratch_path = new_scratch_path(replies.sparkSession, "replies")
        # Stage must be the leading sort key, or the writer re-sorts the rows by stage alone.
        sorted_df = cluster_by_bucket(
            replies, hash_bucket("source_path"), together=True
        ).sortWithinPartitions("stage", BUCKET_COLUMN)
        sorted_df.write.partitionBy("stage").parquet(scratch_path)
        self._stored = read_parquet(
            replies.sparkSession, scratch_path, sorted_df.schema.toDDL()
        )
        super().__init__(self._stored)

    def about(self, tickets: DataFrame) -> ChatModel:
        # Checkpoint the paths: they are used three times, and each scan of a micro-batch reads all of its columns.
        paths_df = reliable_checkpoint(tickets.select("source_path"))
        pruned_df = self._stored.filter(
            affected_buckets_filter(paths_df, hash_bucket("source_path"))
        )
        return _ReplyTable(_prefilter_replies(pruned_df, paths_df)).about(paths_df)


class _RepliesByRun(_ReplyTable):
    """Replies partitioned by stage and ``run``, so that each run reads only its own partitions."""

    def __init__(self, stored_df: DataFrame, run: Column) -> None:
        super().__init__(stored_df)
        self._stored, self._run = stored_df, run

    def answer(
        self, df: DataFrame, stage: str, request: Column, where: Column | None = None
    ) -> DataFrame:
        keyed_df = df.withColumn(
            BUCKET_COLUMN, self._run if where is None else F.when(where, self._run)
        )
        joined_df = join_lookup(
            keyed_df,
            self._stored.filter(F.col("stage") == stage).drop("stage"),
            ["source_path", BUCKET_COLUMN],
        )
        return joined_df.drop(BUCKET_COLUMN).withColumn(
            "replied", F.isnotnull("reply_id")
        )

    def about(self, tickets: DataFrame) -> ChatModel:
        return _RepliesByRun(
            self._stored.filter(affected_buckets_filter(tickets, self._run)), self._run
        )

    def for_many_runs(self, *stages: str, backlog: Backlog | None = None) -> ChatModel:
        return self


class RecordedModel(_ReplyTable):
    """Replays a ``model_replies`` log, returning the latest reply for each ticket's exact source_path.

    This allows runs and reports to be reproduced, or rerun with different thresholds, without calling the model.
    """

    def __init__(self, log: DataFrame) -> None:
        self._log = log.filter("source_path IS NOT NULL").select(
            "source_path", "stage", *CALL_ORDER, "generated_text"
        )
        super().__init__(
            latest_per_key(self._log, ["source_path", "stage"], CALL_ORDER)
        )

    def about(self, tickets: DataFrame) -> ChatModel:
        return RecordedModel(semi_join(self._log, tickets, ["source_path"]))

    def for_many_runs(self, *stages: str, backlog: Backlog | None = None) -> ChatModel:
        if backlog is None:
            return super().for_many_runs(*stages)
        spark = self._log.sparkSession
        scratch_path = new_scratch_path(self._log.sparkSession, "replies")
        backlog_df = reliable_checkpoint(
            backlog.tickets.select("source_path", backlog.run.alias(BUCKET_COLUMN))
        )
        latest_df = RecordedModel(_prefilter_replies(self._log, backlog_df))._at(stages)
        by_run_df = semi_join(
            latest_df, backlog_df, ["source_path"], per=[BUCKET_COLUMN]
        )
        # Without the rebalance, every task would write a small file for every run.
        by_run_df.hint("rebalance", "stage", BUCKET_COLUMN).write.partitionBy(
            "stage", BUCKET_COLUMN
        ).parquet(scratch_path)
        return _RepliesByRun(
            read_parquet(spark, scratch_path, by_run_df.schema.toDDL()), backlog.run
        )

    def attempts(self, stage: str, count: int) -> list[ChatModel]:
        calls_df = self._log.filter(F.col("stage") == stage).distinct()
        earliest_df = reliable_checkpoint(
            top_per_key(calls_df, ["source_path"], CALL_ORDER, count)
        )
        return [
            _ReplyTable(earliest_df.filter(F.col("rank") == attempt))
            for attempt in range(1, count + 1)
        ]


class LiveLogModel(ChatModel):
    """Replays a log that is still being written, e.g. by a batch service. Missing or null replies may arrive later."""

    reads_requests = False

    def __init__(self, replay: ChatModel) -> None:
        self._replay = replay

    def fingerprint(self) -> str:
        return self._replay.fingerprint()

    def answer(
        self, df: DataFrame, stage: str, request: Column, where: Column | None = None
    ) -> DataFrame:
        return self._replay.answer(df, stage, request, where).withColumn(
            "replied", F.isnotnull("generated_text")
        )

    def about(self, tickets: DataFrame) -> ChatModel:
        return LiveLogModel(self._replay.about(tickets))

    def for_many_runs(self, *stages: str, backlog: Backlog | None = None) -> ChatModel:
        return LiveLogModel(self._replay.for_many_runs(*stages, backlog=backlog))


class OfflineModel(ChatModel):
    """Returns no replies, so that a run can ingest and queue new records while the real model is unavailable."""

    reads_requests, is_offline = False, True

    def answer(
        self, df: DataFrame, stage: str, request: Column, where: Column | None = None
    ) -> DataFrame:
        reply_id = F.lit(None).cast("bigint")
        text = F.lit(None).cast("string")
        return df.withColumns(
            {"reply_id": reply_id, "generated_text": text, "replied": F.lit(False)}
        )


def latest_calls(calls_df: DataFrame) -> DataFrame:
    """Return the latest reply and the number of ``calls`` per source_path and stage. The log must be deduplicated.

    This is a plain aggregation, so it works on both streaming and batch DataFrames.
    """
    latest = F.max(F.struct(*CALL_ORDER, "generated_text")).alias("latest")
    keys = ("source_path", "stage")
    aggregated_df = calls_df.groupBy(*hash_prefixed_keys(keys)).agg(
        latest, F.count("*").alias("calls")
    )
    return aggregated_df.select(
        "source_path", "stage", "latest.reply_id", "latest.generated_text", "calls"
    )
