"""Monitor the model call log, which contains retries, duplicate deliveries and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.times import utc_hour
from deskmill.models.chat import latest_calls
from deskmill.models.prompts import GATE
from deskmill.operators.keyed import join_lookup
from deskmill.operators.replies import with_gate_scores
from deskmill.session import cached
from deskmill.settings import DEFAULT_SETTINGS
from deskmill.sinks.commits import KeyedTable
from deskmill.streaming.runner import StreamRun


def latest_replies_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table holding the latest reply for each ticket and stage."""
    schema = "source_path string, stage string, reply_id bigint, generated_text string, calls bigint"
    return KeyedTable(spark, folder, schema, ["source_path", "stage"])


def track_latest_replies(
    log: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain the latest reply and call count per source_path and stage.

    Rows are deduplicated on the evenly distributed reply_id and then partially aggregated within each task, so
    a ticket with very many calls does not cause skew.
    """
    return run.keep_current(
        latest_calls(
            log.filter("source_path IS NOT NULL").dropDuplicates(["reply_id"])
        ),
        table,
    )


def gate_monitor_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of gate metrics per window."""
    schema = "window_start timestamp, replies bigint, kept bigint, unparsed bigint, mean_score double"
    return KeyedTable(spark, folder, schema, ["window_start"])


def monitor_gate(
    log: DataFrame,
    table: KeyedTable,
    run: StreamRun,
    threshold: int = DEFAULT_SETTINGS.threshold,
) -> StreamingQuery:
    """Maintain the gate's counts and mean score over six-hour sliding windows that start every hour on the hour."""
    scored = with_gate_scores(log.filter(F.col("stage") == GATE), threshold)
    deduped = scored.select(
        "reply_id", "replied_at", "quality_score", "quality_keep", "quality_parsed"
    ).dropDuplicates(["reply_id"])
    metrics = deduped.groupBy(
        F.window("replied_at", "6 hours", "1 hour")["start"].alias("window_start")
    ).agg(
        F.count("*").alias("replies"),
        F.count_if("quality_keep").alias("kept"),
        F.count_if(~F.col("quality_parsed")).alias("unparsed"),
        F.avg("quality_score").alias("mean_score"),
    )
    return run.keep_current(metrics, table)


def unanswered_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of tickets with no on-time gate reply yet, partitioned by arrival hour."""
    schema = "record_id bigint, source_path string, loaded_at timestamp"
    return KeyedTable(
        spark, folder, schema, ["record_id"], part=F.unix_seconds(utc_hour("loaded_at"))
    )


def track_unanswered(
    tickets: DataFrame, log: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain the table of tickets with no gate reply within one hour after ``loaded_at`` (bounds inclusive).

    A stream-stream join would pair every record for a path with every reply for it. Instead, the state holds two
    timestamps per path and hourly bucket: the last reply in that hour and the first in the next. A ticket loaded in
    that hour is answered if and only if either is on time. A late-arriving row for an on-time reply removes its ticket.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    bucket_keys = ["source_path", "hour"]
    arrivals = tickets.select(
        "record_id", "source_path", "loaded_at", utc_hour("loaded_at").alias("hour")
    )
    replies = log.filter(
        (F.col("stage") == GATE)
        & F.isnotnull("generated_text")
        & F.isnotnull("source_path")
    )
    reply_hour = utc_hour("replied_at")
    bucketed_replies = replies.select(
        "source_path",
        "replied_at",
        F.explode(F.array(reply_hour, reply_hour - one_hour)).alias("hour"),
    )

    # Include tickets in the aggregation so that each batch emits their buckets even when there is no new reply.
    in_bucket_hour = F.col("replied_at") < F.col("hour") + one_hour
    buckets = (
        bucketed_replies.unionByName(
            arrivals.select(*bucket_keys), allowMissingColumns=True
        )
        .groupBy(*bucket_keys)
        .agg(
            F.max(F.when(in_bucket_hour, F.col("replied_at"))).alias("last_reply"),
            F.min(F.when(~in_bucket_hour, F.col("replied_at"))).alias("next_reply"),
        )
    )
    is_answered = (F.col("last_reply") >= F.col("loaded_at")) | (
        F.col("next_reply") <= F.col("loaded_at") + one_hour
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            updated_buckets = batch_df.filter("record_id IS NULL").select(
                *buckets.columns
            )
            new_tickets = batch_df.filter("record_id IS NOT NULL").select(
                *arrivals.columns, F.lit(False).alias("listed")
            )
            stored = table.read(
                near=updated_buckets.select(F.col("hour").alias("loaded_at"))
            )
            existing_tickets = stored.withColumns(
                {"hour": utc_hour("loaded_at"), "listed": F.lit(True)}
            )
            # Start from the stored table so the join runs in its session, where AQE can split a skewed bucket.
            joined = join_lookup(
                existing_tickets.unionByName(new_tickets),
                updated_buckets,
                bucket_keys,
                "inner",
            )
            changes = joined.filter(
                F.coalesce(is_answered, F.lit(False)) == F.col("listed")
            )
            table.upsert(changes, delete=F.col("listed"))

    return run.start(
        buckets.unionByName(arrivals, allowMissingColumns=True),
        write_batch,
        mode="update",
    )
