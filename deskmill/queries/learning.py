"""Queries that train, save and apply a small model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.times import utc_midnight
from deskmill.learning.classifiers import (
    fit_categories,
    fit_prescreen,
    with_keep_probability,
    with_predicted_category,
)
from deskmill.learning.docs_encoder import learn_encoder
from deskmill.operators.pages import chunk_pages
from deskmill.operators.synthesis import with_gate
from deskmill.operators.tickets import with_only_fields
from deskmill.queries.desk import Desk
from deskmill.reports.common import field_group_key
from deskmill.schemas import TEXT_FIELDS
from deskmill.session import reliable_checkpoint

# Tickets loaded before this date are used for training; the rest are used for prediction.
TRAINING_CUTOFF_DATE = date(2026, 1, 22)


def learn_gate_prescreen(
    spark: SparkSession, tables: str, trained_until: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train on past gate decisions and predict the probability that each newer ticket passes the gate."""
    desk = Desk(spark, tables)
    is_before_cutoff = F.col("loaded_at") < utc_midnight(trained_until)
    labeled_df = with_gate(
        with_only_fields(desk.tickets.filter(is_before_cutoff), TEXT_FIELDS),
        desk.model,
        desk.settings,
    )
    prescreen = fit_prescreen(labeled_df.filter("quality_parsed"))
    prescreen.save(desk.scratch("prescreen"))
    return with_keep_probability(
        desk.tickets.filter(~is_before_cutoff), prescreen
    ).select("record_id", "keep_probability")


def learn_ticket_category(
    spark: SparkSession, tables: str, trained_until: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train a classifier on the text of past tickets, and predict categories for newer or uncategorized tickets."""
    desk = Desk(spark, tables)
    tickets_df = desk.tickets.select("*", field_group_key("category"))
    is_training_row = (F.col("loaded_at") < utc_midnight(trained_until)) & (
        F.col("category") != ""
    )
    classifier = fit_categories(tickets_df.filter(is_training_row))
    classifier.save(desk.scratch("categories"))
    predictions_df = with_predicted_category(
        tickets_df.filter(~is_training_row), classifier
    )
    return predictions_df.select("record_id", "category", "predicted_category")


def learn_docs_encoder(spark: SparkSession, tables: str) -> DataFrame:
    """Train a text encoder on the documentation alone, and use it to embed the documentation chunks."""
    desk = Desk(spark, tables)
    chunks_df = reliable_checkpoint(
        chunk_pages(desk.pages).select("path", "position", "text")
    )
    encoder = learn_encoder(chunks_df, desk.scratch("encoder"))
    return encoder.with_embedding(chunks_df, F.col("text")).drop("text")
