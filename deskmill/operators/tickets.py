"""Parse ticket JSON into typed columns and flatten the identifying fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.reuse import reusable
from deskmill.functions.text import first_non_empty, trim
from deskmill.schemas import MODEL_FIELDS, SUMMARY_FIELDS, TICKET_BLOCKS, string_struct


def with_ticket_blocks(
    parsed_df: DataFrame, fields: Iterable[str] = MODEL_FIELDS
) -> DataFrame:
    """Extract ``metadata``, ``discussions`` and the given ``incident_fields`` from ``document`` (null if malformed)."""
    schemas = TICKET_BLOCKS | {"incident_fields": string_struct(*fields)}
    return parsed_df.withColumns(
        {
            name: jsontext.read("document", name, dtype)
            for name, dtype in schemas.items()
        }
    )


def ticket_identity() -> Column:
    """Return a ticket's ``sys_id``. Trimming happens last, so a whitespace-only value doesn't fall back to metadata."""
    return trim(first_non_empty("incident_fields.sys_id", "metadata.sys_id"))


@reusable
def _flat_fields() -> dict[str, Column]:
    return {
        "incident_number": trim(
            first_non_empty("incident_fields.number", "metadata.incident_number")
        ),
        "sys_id": ticket_identity(),
        **{name: trim(f"incident_fields.{name}") for name in SUMMARY_FIELDS},
    }


def with_flat_fields(tickets: DataFrame) -> DataFrame:
    """Add the trimmed ``incident_number``, ``sys_id`` and summary fields.

    ``source_path`` is not trimmed until output, because recorded replies are keyed by its exact value.
    """
    return tickets.withColumns(_flat_fields())


def with_only_fields(
    tickets: DataFrame, fields: Iterable[str] = MODEL_FIELDS
) -> DataFrame:
    """Prune ``incident_fields`` to the given fields, so that the others are neither scanned nor shuffled."""
    return tickets.withColumn(
        "incident_fields", F.struct(*(f"incident_fields.{name}" for name in fields))
    )


def ticket_digest() -> Column:
    """Hash a ticket for change detection. It is serialized to JSON first because hashing the fields skips nulls."""
    return F.xxhash64(F.to_json(F.struct("source_path", *TICKET_BLOCKS))).alias(
        "ticket_digest"
    )


def select_for_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns for output, with ``source_path`` trimmed like every other field."""
    return df.select(
        *(trim(name).alias(name) if name == "source_path" else name for name in columns)
    )
