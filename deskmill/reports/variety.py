"""Reports on ticket cardinality and frequent values. Both run in one pass and shuffle only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import null_if_empty, trim_and_lower
from deskmill.operators.columns import named_map
from deskmill.operators.tickets import ticket_identity
from deskmill.reports.common import field_group_key

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def distinct_counts(tickets: DataFrame) -> DataFrame:
    """Estimate the distinct ``tickets``, ``requesters`` and ``titles``, per category and overall."""
    columns = {
        "tickets": ticket_identity(),
        "requesters": trim_and_lower("incident_fields.sys_created_by"),
        "titles": trim_and_lower("incident_fields.short_description"),
    }
    hll_aggs = (
        F.hll_sketch_agg(null_if_empty(F.col(name)), _SKETCH_BITS).alias(name)
        for name in columns
    )
    category_df = (
        tickets.withColumns(columns)
        .groupBy(field_group_key("category"))
        .agg(F.count("*").alias("records"), *hll_aggs)
    )
    total_df = category_df.agg(
        F.lit("").alias("category"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    )
    union_df = category_df.withColumn("scope", F.lit("category")).unionByName(
        total_df.withColumn("scope", F.lit("all"))
    )
    return union_df.select(
        "scope",
        "category",
        "records",
        *(F.hll_sketch_estimate(name).alias(name) for name in columns),
    )


def frequent_texts(
    tickets: DataFrame, fields: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return the texts that make up at least ``min_support`` of each field's non-empty values, with estimated counts.

    These are candidates for new title patterns and boilerplate close notes. The frequency error is less than a
    quarter of ``min_support``, and no text with a frequency below half of ``min_support`` is returned.
    """
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the total.
    cutoff = 0.75 * min_support
    max_items_tracked = math.ceil(3.5 / (min_support / 4))
    text_map = named_map(
        {name: trim_and_lower(f"incident_fields.{name}") for name in fields}
    )
    top_texts = F.call_function(
        "approx_top_k",
        "text",
        F.lit(math.ceil(2 / min_support)),
        F.lit(max_items_tracked),
    )
    return (
        tickets.select(F.explode(text_map).alias("field_name", "text"))
        .filter("text != ''")
        .groupBy("field_name")
        .agg(F.count("*").alias("total"), top_texts.alias("commonest"))
        .select("field_name", "total", F.inline("commonest").alias("text", "records"))
        .filter(F.col("records") >= F.col("total") * cutoff)
        .drop("total")
    )
