"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
assigned directly. For the fractional part, pairs of documents randomly transfer probability, preserving their expected
word count, until one reaches 0 or 1. The other is then paired with the next document. Each group's undecided document
moves up a reduction tree of Spark stages, leaving at most one per source at the root.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import (
    digest,
    join_by_lookup_size,
    row_key,
    materialize,
    temp_column_name,
)
from deskmill.operators.keyed import join_lookup
from deskmill.operators.ordering import sort_by_range, number_rows

# Takes one row per source, with ``source`` and ``source_size``, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_PROBABILITY_SCHEMA = (
    "key binary, source_key binary, size long, chance double, node long, nodes long"
)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sort_by_range(sources, F.asc_nulls_last("source")), "place"
        ).rows
        weight_index = F.pmod("place", len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return add_weights


def weights_from_table(weights: DataFrame) -> WeightFunction:
    """Look up weights in a ``source``/``weight`` table. Duplicates are summed; missing sources get no weight."""
    lookup = weights.groupBy(F.col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    return lambda sources: sources.join(
        lookup, F.col("source").eqNullSafe(F.col("listed")), "left"
    ).drop("listed")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess of capped sources until none exceeds its cap."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = (F.col("source_size") * max_copies).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_scale = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            target = F.least(weight * scale, cap).alias("target")
            return sources.select("source_key", "source_size", "documents", target)
        scale = next_scale


def pivotal_sample(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of ``probs`` to 0 or 1, preserving their sum weighted by the positive ``sizes``.

    With uniform ``draws``, the expected value of each probability is unchanged.
    """
    probs, pivot = list(probs), None
    for current, draw in enumerate(draws):
        if not 0 < probs[current] < 1:
            continue
        if pivot is not None:
            pair = pivot, current
            mass = [probs[i] * sizes[i] for i in pair]
            headroom = [(1 - probs[i]) * sizes[i] for i in pair]
            gains = min(headroom[0], mass[1]), min(headroom[1], mass[0])
            winner = 0 if draw * sum(gains) < gains[1] else 1
            probs[pair[winner]] = max(
                0.0, 1 - (headroom[winner] - gains[winner]) / sizes[pair[winner]]
            )
            probs[pair[1 - winner]] = (mass[1 - winner] - gains[winner]) / sizes[
                pair[1 - winner]
            ]
        pivot = next(
            (i for i in (pivot, current) if i is not None and 0 < probs[i] < 1), None
        )
    return probs


def _round_node(node: pa.Table, seed: int) -> pa.Table:
    """Round the probabilities in one tree node, largest document first so the undecided one tends to be small."""
    node = node.sort_by([("size", "descending"), ("key", "ascending")])
    draws = np.random.default_rng(
        [seed, node["nodes"][0].as_py(), *node["key"][0].as_py()]
    ).random(len(node))
    probs = pivotal_sample(
        node["chance"].to_pylist(), node["size"].to_pylist(), draws.tolist()
    )
    return node.set_column(
        node.schema.get_field_index("chance"), "chance", pa.array(probs, pa.float64())
    )


def _select_rounded_up_keys(
    candidates: DataFrame, max_source_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the keys whose probability rounds up to 1. Each source's last undecided key is rounded to nearest."""
    num_leaves = F.ceil(F.col("documents") / fan_in)
    node_cols = F.pmod(F.xxhash64("key", F.lit(seed)), num_leaves).alias(
        "node"
    ), num_leaves.alias("nodes")
    undecided = candidates.select("key", "source_key", "size", "chance", *node_cols)
    selected = []
    width = max_source_docs
    round_node = partial(_round_node, seed=seed)
    while width > 1:
        rounded = materialize(
            undecided.groupBy("source_key", "node").applyInArrow(
                lambda node: round_node(node), _PROBABILITY_SCHEMA
            )
        )
        selected.append(rounded.filter(F.col("chance") >= 1))
        parent_cols = {
            "node": F.floor(F.col("node") / fan_in),
            "nodes": F.ceil(F.col("nodes") / fan_in),
        }
        undecided = rounded.filter(
            (F.col("chance") > 0) & (F.col("chance") < 1)
        ).withColumns(parent_cols)
        width = math.ceil(width / fan_in)
    return reduce(
        DataFrame.union, selected, undecided.filter(F.col("chance") >= 0.5)
    ).select("key")


def _build_sampling_plan(
    documents: DataFrame,
    weigh: WeightFunction,
    total_share: float,
    max_copies: int,
    fan_in: int,
    seed: int,
) -> DataFrame:
    """Return one row per distinct document with its sizes, target, input row count (``rows``) and total ``copies``."""
    doc_sizes = documents.select(
        _document_key().alias("key"), "source", word_count("text").alias("size")
    )
    distinct_docs = doc_sizes.groupBy("key", "source", "size").agg(
        F.count("*").alias("rows")
    )
    distinct_docs = materialize(
        distinct_docs.withColumn("source_key", row_key("source"))
    )
    totals = F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(
        "*"
    ).alias("documents")
    sources = materialize(
        weigh(materialize(distinct_docs.groupBy("source_key", "source").agg(*totals)))
    )
    source_count, max_source_docs = sources.agg(
        F.count("*"), F.max("documents")
    ).first()

    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    expected_copies = F.when(F.col("size") > 0, rate * F.col("rows")).otherwise(0.0)
    with_targets = join_by_lookup_size(
        distinct_docs,
        _with_targets(sources, total_share, max_copies),
        source_count,
        ["source_key"],
    )
    allocations = with_targets.withColumns(
        {
            "whole": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
        }
    )
    rounded_up_keys = _select_rounded_up_keys(
        allocations.filter(F.col("chance") > 0), max_source_docs or 0, fan_in, seed
    )
    rounded = allocations.join(
        rounded_up_keys.withColumn("extra", F.lit(1)), "key", "left"
    )
    return rounded.withColumn("copies", F.col("whole") + F.coalesce("extra", F.lit(0)))


def _document_key() -> Column:
    return row_key("doc_id", "source", digest("text"))


def assign_copies(
    documents: DataFrame,
    weigh: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    fan_in: int = 256,
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """Add a struct column ``into`` with each document's ``size`` in words, ``source_size``, ``target`` and ``copies``.

    A budget of ``total_share`` times the total word count is split among sources by weight, capping each at
    ``max_copies`` times its size. Each source ends up within half a document of its target. The result is deterministic
    for the same rows and ``seed``, regardless of partitioning. Each tree node processes about ``fan_in`` documents.

    Null sources and ids are treated as regular values. Null and blank texts have size 0 and get no copies; long texts
    are never truncated. Null and negative weights count as 0. Copies are spread as evenly as possible over duplicate
    rows (same id, source and text); if those span several tasks, each task may be off by one copy. An existing ``into``
    column is replaced, all other columns pass through, and empty input gives empty output.
    """
    if total_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "The share can't be negative, and at least one copy and a fan-in of two are needed."
        )
    key_col = temp_column_name("key")
    plan_col = temp_column_name("planned")
    row_id_col = temp_column_name("serial")
    plan_struct = F.struct("size", "source_size", "target", "rows", "copies").alias(
        plan_col
    )
    plan = _build_sampling_plan(
        documents, weigh, total_share, max_copies, fan_in, seed
    ).select(F.col("key").alias(key_col), plan_struct)
    # A sort-merge join makes duplicate rows adjacent, so they can be distinguished by consecutive row ids.
    joined = join_lookup(
        documents.withColumn(key_col, _document_key()), plan.hint("merge"), [key_col]
    )
    numbered = joined.withColumn(row_id_col, F.monotonically_increasing_id())
    doc_plan = F.col(plan_col)
    dup_index = F.pmod(row_id_col, doc_plan["rows"]).cast("double")
    copies = F.floor((dup_index + 1) * doc_plan["copies"] / doc_plan["rows"]) - F.floor(
        dup_index * doc_plan["copies"] / doc_plan["rows"]
    )
    return numbered.withColumn(
        into, doc_plan.dropFields("rows").withField("copies", copies)
    ).drop(key_col, plan_col, row_id_col)


def mix_sources(
    documents: DataFrame,
    weigh: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the resampled dataset, repeating each row unchanged by its copy count from ``assign_copies``."""
    mix_col = temp_column_name("mix")
    assigned = assign_copies(
        documents, weigh, total_share, max_copies, seed=seed, into=mix_col
    )
    return assigned.withColumn(
        mix_col,
        F.explode(F.array_repeat(F.lit(0), F.col(mix_col)["copies"].cast("int"))),
    ).drop(mix_col)
