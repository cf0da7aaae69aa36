"""Trace selected incidents through every stage, with prompts and raw replies, for prompt development."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import trim
from deskmill.models.chat import ChatModel
from deskmill.models.prompts import gate_request, qa_request
from deskmill.operators.grounding import Documentation, with_docs_context
from deskmill.operators.keyed import join_lookup
from deskmill.operators.records import find_first_matches, parse_lines, record_tickets
from deskmill.operators.synthesis import (
    checkpoint_gate,
    with_gate,
    with_model_input,
    with_qa,
)
from deskmill.operators.tickets import select_for_output
from deskmill.schemas import GATE_COLUMNS, QA_COLUMNS
from deskmill.session import reliable_checkpoint
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings

LOG = logging.getLogger(__name__)

TRACE_COLUMNS = ("source_path", "ticket_context", "docs_chunks", *GATE_COLUMNS)


def trace(
    lookups_df: DataFrame,
    lines_df: DataFrame,
    model: ChatModel,
    settings: ModelSettings = DEFAULT_SETTINGS,
    docs: Documentation | None = None,
) -> DataFrame:
    """Return one row per lookup (lookup_id, incident_number, force_qa), tracing its first match in the shard lines.

    ``found`` is false for an incident missing from ``lines_df``. The prompts are in ``gate_messages`` and
    ``qa_messages``. ``force_qa`` generates Q&A even if the gate rejects the ticket; the Q&A columns are null where
    ``qa_ran`` is false. Nothing is redacted. Lookups are deduplicated by incident before the model is called.
    """
    normalized_df = lookups_df.withColumns(
        {
            "incident_number": trim("incident_number"),
            "force_qa": F.expr("force_qa IS TRUE"),
        }
    )
    incidents_df = normalized_df.groupBy("incident_number").agg(
        F.bool_or("force_qa").alias("forced")
    )
    first_matches_df = find_first_matches(
        incidents_df, parse_lines(lines_df), "line"
    ).withColumnRenamed("incident_number", "asked")

    input_df = with_model_input(
        record_tickets(parse_lines(first_matches_df), carry=("asked", "forced")),
        settings,
    )
    scored_df = with_gate(
        with_docs_context(input_df, docs, settings.top_k, F.col("short_description")),
        model,
        settings,
    )
    qa_df = with_qa(
        checkpoint_gate(scored_df, model),
        model,
        settings,
        where=F.col("quality_keep") | F.col("forced"),
    )
    prompts = {
        "gate_messages": gate_request(settings)["messages"],
        "qa_messages": qa_request(settings)["messages"],
    }
    traces_df = select_for_output(
        qa_df.withColumns(prompts), "asked", *TRACE_COLUMNS, *QA_COLUMNS, *prompts
    )

    is_found = F.col("quality_score").isNotNull()
    # Checkpoint so that later actions on the trace never repeat model calls.
    result_df = reliable_checkpoint(
        join_lookup(
            normalized_df,
            traces_df.withColumnRenamed("asked", "incident_number"),
            ["incident_number"],
        )
        .withColumns(
            {
                "found": is_found,
                "qa_ran": is_found & (F.col("quality_keep") | F.col("force_qa")),
            }
        )
        .withColumns(
            {
                name: F.when(F.col("qa_ran"), F.col(name))
                for name in (*QA_COLUMNS, "qa_messages")
            }
        )
    )
    if missing_count := result_df.filter("NOT found").count():
        LOG.warning(
            "%d lookups name an incident that is not in the shards.", missing_count
        )
    return result_df
