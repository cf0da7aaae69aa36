"""Reports on the schema of a raw export and the processing outcome of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.text import WHITESPACE
from deskmill.functions.times import utc_date
from deskmill.models.chat import ChatModel
from deskmill.operators.export import (
    parse_export_tickets,
    file_problem,
    incident_field,
    classify_files,
)
from deskmill.operators.rules import RuleSet
from deskmill.operators.synthesis import (
    outcome,
    qa_failure,
    with_gate,
    with_input_for_model,
    with_qa,
)
from deskmill.operators.tickets import with_ticket_blocks
from deskmill.schemas import TICKET_BLOCKS
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings


def field_profile(files: DataFrame) -> DataFrame:
    """Profile an export's schema: ticket count, blank count and first-seen date per block, key and JSON type."""
    block_paths = {"top": "", **{name: name for name in TICKET_BLOCKS}}
    block_structs = (
        F.struct(
            F.lit(block).alias("block"),
            jsontext.read("document", path, "map<string, variant>").alias("members"),
        )
        for block, path in block_paths.items()
    )
    fields_df = (
        parse_export_tickets(files)
        .select("modified_at", F.inline(F.array(*block_structs)))
        .select(
            "modified_at", "block", F.explode("members").alias("field_name", "value")
        )
        .withColumn("json_type", jsontext.json_type_name(F.col("value")))
    )
    is_blank = (F.col("json_type") == "string") & (
        F.ltrim(F.col("value").cast("string"), F.lit(WHITESPACE)) == ""
    )
    return fields_df.groupBy("block", "field_name", "json_type").agg(
        F.count("*").alias("tickets"),
        F.count_if(is_blank).alias("blank_tickets"),
        utc_date(F.min("modified_at")).alias("first_seen"),
    )


def with_file_outcomes(
    files: DataFrame,
    rules: RuleSet,
    model: ChatModel,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the rules, quality gate and Q&A synthesis, adding each file's ``outcome`` and its reason (``detail``).

    ``quality_score`` is null for a file that never reached the gate.
    """
    passed_rules = F.col("status") == "written"
    outcome_col = F.col("outcome")
    parse_error = F.when(F.col("status") == "parse_error", file_problem())
    classified_df = classify_files(files, rules).withColumns(
        {"file_problem": parse_error, "record_id": F.col("path")}
    )
    tickets_df = with_ticket_blocks(classified_df).withColumn(
        "opened_at", incident_field("opened_at")
    )
    model_input_df = with_input_for_model(tickets_df, model, settings)
    scored_df = with_gate(model_input_df, model, settings, where=passed_rules)
    qa_df = with_qa(
        scored_df, model, settings, where=passed_rules & F.col("quality_keep")
    )
    detail = (
        F.when(outcome_col == "parse_error", F.col("file_problem"))
        .when(outcome_col == "filtered", F.array_join("rejection_reasons", ","))
        .when(outcome_col == "gate_rejected", F.col("quality_reason"))
        .when(outcome_col == "qa_failed", qa_failure())
        .otherwise("")
    )
    outcomes_df = qa_df.withColumn(
        "outcome", F.when(passed_rules, outcome()).otherwise(F.col("status"))
    )
    return outcomes_df.withColumns(
        {
            "detail": detail,
            "quality_score": F.when(passed_rules, F.col("quality_score")),
        }
    )


def funnel_by_month(outcomes: DataFrame) -> DataFrame:
    """Count the tickets passing each stage per opening month and category, from ``with_file_outcomes`` output."""
    month = F.regexp_substr("opened_at", F.lit("^[0-9]{4}-[0-9]{2}"))
    outcome_col = F.col("outcome")
    return (
        outcomes.filter(F.col("status").isin("filtered", "written"))
        .groupBy(
            F.coalesce(month, F.lit("unknown")).alias("opened_month"),
            F.lower("category").alias("category"),
        )
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(outcome_col != "filtered").alias("passed_rules"),
            F.count_if(outcome_col.isin("qa_failed", "accepted")).alias("passed_gate"),
            F.count_if(outcome_col == "accepted").alias("accepted"),
        )
        .withColumn("accepted_share", F.col("accepted") / F.col("tickets"))
    )
