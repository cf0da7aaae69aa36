"""Retry the quality gate for tickets whose response could not be parsed."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.models.chat import ChatModel
from deskmill.models.prompts import GATE
from deskmill.operators.synthesis import with_gate, with_model_input
from deskmill.session import reliable_checkpoint
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.outputs import validate_output_folders, write_parquet

LOG = logging.getLogger(__name__)


def gate_with_retries(
    tickets: DataFrame,
    model: ChatModel,
    dead_letter_folder: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    *,
    max_attempts: int = 4,
    overwrite: bool = False,
) -> DataFrame:
    """Score the tickets, trying each up to ``max_attempts`` times until the response contains a JSON object.

    Returns record_id, attempts, settled, and the parsed response's reply_id, quality_score and quality_keep.
    Tickets that exhaust their attempts are written to ``dead_letter_folder`` with their context and last response.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1.")
    validate_output_folders(tickets.sparkSession, [dead_letter_folder], overwrite)
    is_parsed = F.col("quality_parsed")
    gate_result = F.struct(
        F.col("gate_reply_id").alias("reply_id"), "quality_score", "quality_keep"
    )
    retry_state = F.struct(
        "source_path", "ticket_context", F.col("quality_raw").alias("last_reply")
    )
    columns = {
        "settled": is_parsed,
        "verdict": F.when(is_parsed, gate_result),
        "open": F.when(~is_parsed, retry_state),
    }

    pending = with_model_input(tickets, settings)
    results = []
    for attempt, attempt_model in enumerate(
        model.attempts(GATE, max_attempts), start=1
    ):
        # Both the result and the next attempt read this, so checkpoint it to avoid calling the model twice.
        scored = reliable_checkpoint(
            with_gate(pending, attempt_model, settings)
            .withColumns(columns)
            .select("record_id", *columns)
        )
        completed = scored if attempt == max_attempts else scored.filter("settled")
        results.append(
            completed.select(
                "record_id", F.lit(attempt).alias("attempts"), "settled", "verdict.*"
            )
        )
        pending = scored.filter("NOT settled").select("record_id", "open.*")

    LOG.info(
        "%d tickets stay unsettled.",
        write_parquet(pending, dead_letter_folder, overwrite=overwrite),
    )
    return reduce(DataFrame.unionByName, results)
