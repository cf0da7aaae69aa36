"""Reports on the yield, score stability and failures of the model stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.times import utc_date
from deskmill.models.chat import CALL_ORDER, ChatModel, RecordedModel
from deskmill.models.prompts import GATE, GATE_TRIAL
from deskmill.operators.replies import (
    deduplicate_calls,
    with_gate_scores,
    with_reply_object,
)
from deskmill.operators.synthesis import qa_failure, with_gate, with_qa
from deskmill.reports.common import agreement_counts, field_group_key, fill_missing_keys
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings


def stage_counts(results: DataFrame) -> DataFrame:
    """Return one row of loaded, kept and rejected counts, with kept records broken down by Q&A outcome."""
    is_kept = F.col("quality_keep")
    qa_outcome = F.col("fate")
    outcomes_df = results.select(
        is_kept,
        F.when(is_kept, F.coalesce(qa_failure(), F.lit("accepted"))).alias("fate"),
    )
    return outcomes_df.agg(
        F.count("*").alias("loaded"),
        F.count_if(is_kept).alias("kept"),
        F.count_if(~is_kept).alias("rejected"),
        *(
            F.count_if(qa_outcome == name).alias(name)
            for name in ("qa_missing", "qa_unparsed", "qa_blank", "accepted")
        ),
    )


def sweep_thresholds(
    scored_df: DataFrame,
    model: ChatModel,
    thresholds: Sequence[int],
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the tickets and dataset rows that each threshold would yield, using a single score histogram."""
    qa_df = with_qa(
        scored_df, model, settings, where=F.col("quality_score") >= min(thresholds)
    )
    histogram_df = qa_df.groupBy("quality_score").agg(
        F.count("*").alias("records"), F.count_if(qa_failure().isNull()).alias("usable")
    )
    keep_flag = (F.col("quality_score") >= F.col("threshold")).cast("int")
    record_count = F.col("records")
    kept_count = F.sum(keep_flag * record_count)
    metrics_df = (
        histogram_df.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            kept_count.alias("kept"),
            F.sum((1 - keep_flag) * record_count).alias("rejected"),
            F.sum(keep_flag * F.col("usable")).alias("accepted"),
            F.try_divide(
                F.sum(keep_flag * record_count * F.col("quality_score")), kept_count
            ).alias("mean_kept_score"),
        )
    )
    return fill_missing_keys(
        metrics_df,
        zip(thresholds),
        "threshold int",
        zeros=["kept", "rejected", "accepted"],
    )


def compare_prompts(
    tickets: DataFrame, model: RecordedModel, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare current and trial prompt scores and decisions per category, for tickets with recorded replies to both."""
    current_df = with_gate(
        tickets.select("source_path", field_group_key("category")), model, settings
    ).filter("gate_replied")
    baseline_df = current_df.select(
        "source_path",
        "category",
        F.col("quality_score").alias("gate_score"),
        F.col("quality_keep").alias("gate_keep"),
    )
    comparison_df = with_gate(baseline_df, model, settings, stage=GATE_TRIAL).filter(
        "gate_replied"
    )
    return comparison_df.groupBy("category").agg(
        *agreement_counts(
            F.col("gate_keep"), F.col("quality_keep"), "only_gate", "only_trial"
        ),
        F.avg("gate_score").alias("mean_gate_score"),
        F.avg("quality_score").alias("mean_trial_score"),
        F.avg(F.abs(F.col("quality_score") - F.col("gate_score"))).alias(
            "mean_abs_change"
        ),
    )


def score_stability(
    replies: DataFrame, threshold: int = DEFAULT_SETTINGS.threshold
) -> DataFrame:
    """Report the score spread and decision changes (``flips``) for each ticket with multiple parsed gate replies.

    The reply log can be heavily skewed toward one ticket, so it is range-partitioned evenly to avoid sending all of
    that ticket's replies to one task. Replies are pre-aggregated by ticket, partition (``stretch``) and score, and
    only these partial aggregates are merged per ticket.
    """
    scored_df = with_gate_scores(
        replies.filter((F.col("stage") == GATE) & F.isnotnull("source_path")), threshold
    )
    calls_df = deduplicate_calls(
        scored_df.filter("quality_parsed"), "source_path", "replied_at", "quality_score"
    )
    partitioned_df = calls_df.repartitionByRange("source_path", *CALL_ORDER).withColumn(
        "stretch", F.spark_partition_id()
    )

    score = F.col("quality_score")
    call_struct = F.struct(*CALL_ORDER, "quality_score")
    prev_score = F.lag(score).over(
        Window.partitionBy("source_path", "stretch").orderBy(*CALL_ORDER)
    )
    partial_agg_df = (
        partitioned_df.withColumn(
            "flipped", (score >= threshold) != (prev_score >= threshold)
        )
        .groupBy("source_path", "stretch", "quality_score")
        .agg(
            F.count("*").alias("replies"),
            F.count_if("flipped").alias("flips"),
            F.min(call_struct).alias("first"),
            F.max(call_struct).alias("last"),
        )
    )

    ticket_window = Window.partitionBy("source_path")
    partition_window = ticket_window.orderBy("stretch")
    is_first_in_partition = F.col("first") == F.min("first").over(
        partition_window.rangeBetween(0, 0)
    )
    prev_partition_score = F.max("last").over(
        partition_window.rangeBetween(Window.unboundedPreceding, -1)
    )["quality_score"]
    flagged_df = partial_agg_df.withColumns(
        {
            "flipped_between": is_first_in_partition
            & ((score >= threshold) != (prev_partition_score >= threshold)),
            "past_half": 2 * F.sum("replies").over(ticket_window.orderBy(score))
            >= F.sum("replies").over(ticket_window),
        }
    )
    metrics_df = flagged_df.groupBy("source_path").agg(
        F.sum("replies").alias("replies"),
        F.min(score).alias("min_score"),
        F.min(F.when(F.col("past_half"), score)).alias("median_score"),
        F.max(score).alias("max_score"),
        (F.sum("flips") + F.count_if("flipped_between")).alias("flips"),
        F.max("last")["quality_score"].alias("last_score"),
    )
    return metrics_df.filter("replies >= 2")


def failures_by_day(replies: DataFrame) -> DataFrame:
    """Count calls, replies without a JSON object, and their token usage per UTC day, stage and finish reason."""
    derived_columns = {
        "reply_date": utc_date("replied_at"),
        "finish_reason": F.coalesce("finish_reason", F.lit("unknown")),
        "failed": F.isnull("reply_object"),
        "tokens": F.col("completion_tokens"),
    }
    return (
        deduplicate_calls(
            with_reply_object(replies).withColumns(derived_columns),
            "stage",
            *derived_columns,
        )
        .groupBy("reply_date", "stage", "finish_reason")
        .agg(
            F.count("*").alias("replies"),
            F.count_if("failed").alias("unparsed"),
            F.sum("tokens").alias("completion_tokens"),
            F.sum(F.when(F.col("failed"), F.col("tokens"))).alias("wasted_tokens"),
            F.max("tokens").alias("longest_tokens"),
        )
        .fillna(0, ["completion_tokens", "wasted_tokens"])
    )
