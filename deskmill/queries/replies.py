"""Queries on model requests and the recorded replies in model_replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.models.chat import latest_calls
from deskmill.models.prompts import (
    GATE,
    GATE_TRIAL,
    QA,
    gate_request,
    prompt_context,
    prompt_docs,
    qa_request,
)
from deskmill.operators.grounding import with_docs_context
from deskmill.operators.keyed import join_lookup
from deskmill.operators.replies import (
    deduplicate_calls,
    with_gate_scores,
    with_qa_fields,
    with_reply_object,
    with_violations,
)
from deskmill.operators.synthesis import with_model_input
from deskmill.queries.desk import Desk
from deskmill.reports import gate as reports
from deskmill.schemas import GATE_COLUMNS, QA_COLUMNS


def _log(desk: Desk, *stages: str) -> DataFrame:
    return desk.table("model_replies").filter(F.col("stage").isin(*stages))


def gate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Build the chat request that scores each ticket's suitability for Q&A generation."""
    desk = Desk(spark, tables)
    requests_df = with_model_input(desk.tickets, desk.settings).withColumn(
        "request", gate_request(desk.settings)
    )
    return requests_df.select(
        "record_id", prompt_context(desk.settings).alias("ticket_context"), "request.*"
    )


def qa_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Build the chat request for a Q&A record, grounded in the handbook, for each ticket that passed the gate."""
    desk = Desk(spark, tables)
    grounded_df = with_docs_context(
        desk.kept, desk.handbook, desk.settings.top_k, F.col("short_description")
    )
    return grounded_df.withColumn("request", qa_request(desk.settings)).select(
        "record_id",
        prompt_context(desk.settings).alias("ticket_context"),
        prompt_docs().alias("docs_context"),
        "request.*",
    )


def replay_model_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Return the recorded call count and the latest reply, which is the one replayed, for each ticket and stage."""
    desk = Desk(spark, tables)
    calls_df = deduplicate_calls(
        _log(desk, GATE, QA), "source_path", "stage", "replied_at", "generated_text"
    )
    ticket_stages_df = desk.tickets.select(
        "record_id", "source_path", F.explode(F.lit([GATE, QA])).alias("stage")
    )
    joined_df = join_lookup(
        ticket_stages_df, latest_calls(calls_df), ["source_path", "stage"]
    ).fillna({"calls": 0})
    return joined_df.select("record_id", "stage", "calls", "reply_id", "generated_text")


def extract_reply_json(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the JSON object from each reply, ignoring code fences and surrounding text."""
    calls_df = deduplicate_calls(
        Desk(spark, tables).table("model_replies"), "generated_text"
    )
    return with_reply_object(calls_df).select(
        "reply_id",
        F.isnotnull("reply_object").alias("found"),
        jsontext.variant_keys("reply_object").alias("object_keys"),
        jsontext.extract_json_text("generated_text", "reply_object").alias(
            "object_json"
        ),
    )


def score_gate_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each gate reply into a clamped score, a decision and a reason. Scores are recovered from truncated JSON."""
    desk = Desk(spark, tables)
    calls_df = deduplicate_calls(_log(desk, GATE, GATE_TRIAL), "generated_text")
    return with_gate_scores(calls_df, desk.settings.threshold).select(
        "reply_id", *GATE_COLUMNS
    )


def parse_qa_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each synthesis reply into question, answer, summary and tags, flagging parse failures."""
    calls_df = deduplicate_calls(_log(Desk(spark, tables), QA), "generated_text")
    return with_qa_fields(calls_df).select("reply_id", *QA_COLUMNS)


def reply_schema_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the replies that violate their stage's response schema, with the violations."""
    calls_df = deduplicate_calls(
        _log(Desk(spark, tables), GATE, GATE_TRIAL, QA), "stage", "generated_text"
    )
    return (
        with_violations(calls_df)
        .filter("size(violations) > 0")
        .select("reply_id", "stage", "violations")
    )


def gate_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tickets and Q&A rows that each threshold from 0 to 100, in steps of 5, would yield."""
    desk = Desk(spark, tables)
    return reports.sweep_thresholds(
        desk.gated, desk.model, range(0, 101, 5), desk.settings
    )


def compare_gate_prompts(spark: SparkSession, tables: str) -> DataFrame:
    """Compare scores and decisions between the trial and current gate prompts, per category."""
    desk = Desk(spark, tables)
    return reports.compare_prompts(desk.tickets, desk.model, desk.settings)


def gate_score_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Report how consistent a ticket's gate score is across repeated calls, and how often the decision flips."""
    desk = Desk(spark, tables)
    return reports.score_stability(desk.table("model_replies"), desk.settings.threshold)


def reply_failure_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report call outcomes and tokens spent on unusable replies, per day and stage."""
    return reports.failures_by_day(Desk(spark, tables).table("model_replies"))
