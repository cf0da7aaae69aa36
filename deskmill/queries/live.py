"""Queries that run model inference inside Spark tasks.

Each takes its language model or encoder as an argument, or from the TOML file set in the Spark config
``spark.deskmill.settings``. If neither is provided, the model falls back to recorded replies and the encoder to word
vectors; a warning is logged, and the result's ``model`` or ``encoder`` column identifies the fallback.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.models.backends import create_live_model, load_stand_in
from deskmill.models.chat import BatchedModel, ChatModel
from deskmill.models.encoders import Encoder, create_pretrained_encoder
from deskmill.models.prompts import GATE, gate_request
from deskmill.operators.pages import chunk_pages
from deskmill.operators.synthesis import (
    outcome,
    with_gate,
    with_input_for_model,
    with_model_input,
    with_qa,
    with_redaction,
)
from deskmill.operators.tickets import select_for_output
from deskmill.queries.desk import SETTINGS_KEY, Desk
from deskmill.schemas import GATE_COLUMNS
from deskmill.session import reliable_checkpoint

LOG = logging.getLogger(__name__)

# Value of the ``model`` column when replies come from the model_replies table.
RECORDED_MODEL_NAME = "recorded"


def _resolve_model(
    desk: Desk, model_override: ChatModel | None
) -> tuple[ChatModel, str]:
    if model_override or desk.settings.model_source:
        model = model_override or create_live_model(desk.settings)
        return model, model.fingerprint()
    LOG.warning(
        "%s names no language model; the recorded replies answer instead.", SETTINGS_KEY
    )
    return desk.model, RECORDED_MODEL_NAME


def _resolve_encoder(desk: Desk) -> Encoder:
    if desk.settings.encoder_source:
        return create_pretrained_encoder(desk.settings.encoder_source)
    LOG.warning(
        "%s names no pretrained encoder; the word vectors stand in.", SETTINGS_KEY
    )
    return desk.encoder


def batch_generate_with_model(
    spark: SparkSession, tables: str, model: ChatModel | None = None
) -> DataFrame:
    """Return the raw reply to each ticket's gate request from ``model``, which defaults to the stub model."""
    desk = Desk(spark, tables)
    model = model or BatchedModel(
        load_stand_in, desk.settings.batch_size, desk.settings.concurrency
    )
    replies_df = model.answer(
        with_model_input(desk.tickets, desk.settings), GATE, gate_request(desk.settings)
    )
    return select_for_output(
        replies_df, "record_id", "source_path", "incident_number", "generated_text"
    )


def live_quality_scoring(
    spark: SparkSession, tables: str, model: ChatModel | None = None
) -> DataFrame:
    """Score every ticket with the model. The result is checkpointed, so rereading it makes no further model calls."""
    desk = Desk(spark, tables)
    model, model_name = _resolve_model(desk, model)
    scored_df = with_gate(
        with_input_for_model(desk.tickets, model, desk.settings), model, desk.settings
    )
    output_df = select_for_output(scored_df, "record_id", "source_path", *GATE_COLUMNS)
    return reliable_checkpoint(output_df).withColumn("model", F.lit(model_name))


def live_qa_generation(
    spark: SparkSession, tables: str, model: ChatModel | None = None
) -> DataFrame:
    """Generate redacted Q&A, grounded in the handbook, for the tickets that passed the gate."""
    desk = Desk(spark, tables)
    model, model_name = _resolve_model(desk, model)
    qa_df = with_qa(desk.kept, model, desk.settings, desk.handbook).withColumn(
        "outcome", outcome()
    )
    text_columns = ("qa_question", "qa_answer", "qa_summary", "qa_tags")
    output_df = select_for_output(
        with_redaction(qa_df),
        "record_id",
        "source_path",
        "outcome",
        *text_columns,
        "docs_chunks",
    )
    return reliable_checkpoint(output_df).withColumn("model", F.lit(model_name))


def neural_text_embedding(
    spark: SparkSession, tables: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed documentation chunks and ticket titles as unit vectors using the same sentence encoder.

    ``item`` is a title's record_id, or a chunk's path and position. The fallback encoder uses the word_vectors table.
    """
    desk = Desk(spark, tables)
    encoder = encoder or _resolve_encoder(desk)
    chunks_df = chunk_pages(desk.pages).select(
        F.lit("chunk"), F.concat_ws("#", "path", "position"), "text"
    )
    titles_df = desk.titles.select(
        F.lit("title"), F.col("record_id").cast("string"), "short_description"
    )
    embedded_df = encoder.with_embedding(
        chunks_df.union(titles_df).toDF("kind", "item", "text"), F.col("text")
    )
    return embedded_df.select(
        "kind", "item", F.lit(encoder.name).alias("encoder"), "embedding"
    )
