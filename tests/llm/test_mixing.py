"""Tests for source mixing: targets against a reference implementation, and dependent rounding guarantees."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm.mixing import (
    _select_rounded_up_keys,
    assign_copies,
    round_robin_weights,
    weights_from_table,
    mix_sources,
    pivotal_sample,
)
from deskmill.llm.queries import source_mix
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import (
    create_documents_df,
    read_fixture_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import collect_rows


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(rows, total_share=1.5):
    sizes = Counter()
    for source, text in rows:
        sizes[source] += count_words(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, excess = dict.fromkeys(sizes, 0.0), total_share * sum(sizes.values())
    while excess > 1e-9:
        uncapped_sources = [
            source for source in sizes if targets[source] < 2 * sizes[source]
        ]
        for source in uncapped_sources:
            targets[source] += (
                excess
                * weights[source]
                / sum(weights[other] for other in uncapped_sources)
            )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sizes)
        targets = {source: min(targets[source], 2 * sizes[source]) for source in sizes}
    return sizes, targets


def assert_meets_targets(mixed_rows, input_rows):
    (sizes, targets), by_source = reference_targets(input_rows), defaultdict(list)
    for row in mixed_rows:
        by_source[row["source"]].append(row)
    assert len(mixed_rows) == len(input_rows)
    for source, rows in by_source.items():
        assert (
            {row["source_size"] for row in rows}
            == {sizes[source]}
            == {sum(row["size"] for row in rows)}
        )
        assert [row["target"] for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def skewed_rows():
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "Zeta", "alpha", "é", "🙂", "\uffff"], [12, 1, 2, 3, 4, 5], k=600
    )
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 40)), "xx", source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        rows
        + edge_case_rows()
        + [(7, "the same row", "xx", "é")] * 300
        + [(8, "", "xx", "blank")]
    )


def test_pivotal_sampling_preserves_total_and_expected_values():
    probs = [0.3, 0.5, 0.9, 0.1, 1.0, 0.0, 0.45]
    sizes = [50, 7, 7, 100, 3, 9, 1]
    rng = np.random.default_rng(0)
    samples = np.array(
        [pivotal_sample(probs, sizes, rng.random(len(sizes))) for _ in range(20_000)]
    )
    assert np.allclose(samples @ sizes, np.dot(probs, sizes))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1
    assert np.allclose(samples.mean(axis=0), probs, atol=0.015)


def reference_tree_rounding(probs, sizes, leaves, widths, fan_in):
    """Return the keys rounded up by tree-based pivotal sampling, using exact fractions.

    In each pair of fractional probabilities, the first moves to its upper or lower feasible bound.
    """
    probs = {key: Fraction(prob) for key, prob in probs.items()}
    for level, width in enumerate(widths):
        for node in range(width):
            node_keys = [
                key
                for key in probs
                if leaves[key] // fan_in**level == node and 0 < probs[key] < 1
            ]
            node_keys.sort(key=lambda key: (-sizes[key], key))
            draws = (
                np.random.default_rng([0, width, *node_keys[0]]).random(len(node_keys))
                if node_keys
                else []
            )
            for index in range(1, len(node_keys)):
                first, second = (
                    key for key in node_keys[: index + 1] if 0 < probs[key] < 1
                )
                expected_words = (
                    probs[first] * sizes[first] + probs[second] * sizes[second]
                )
                low = max(0, (expected_words - sizes[second]) / sizes[first])
                high = min(1, expected_words / sizes[first])
                probs[first] = (
                    high if draws[index] < (probs[first] - low) / (high - low) else low
                )
                probs[second] = (expected_words - probs[first] * sizes[first]) / sizes[
                    second
                ]
    return sorted(key for key, prob in probs.items() if prob >= 0.5)


def test_tree_rounding_matches_reference(spark):
    rng = random.Random(5)
    sizes = {rng.randbytes(16): rng.randint(1, 500) for _ in range(200)}
    probs = {key: rng.random() for key in sizes}
    rows = (
        (key, b"source", size, probs[key], len(sizes)) for key, size in sizes.items()
    )
    df = literal_rows(
        spark,
        rows,
        "key binary, source_key binary, size long, chance double, documents long",
    )
    leaves = dict(
        collect_sorted(df.select("key", F.pmod(F.xxhash64("key", F.lit(0)), 34)))
    )
    actual = sorted(
        key
        for (key,) in collect_sorted(
            _select_rounded_up_keys(df, len(sizes), fan_in=6, seed=0)
        )
    )
    assert actual == reference_tree_rounding(
        probs, sizes, leaves, widths=(34, 6, 1), fan_in=6
    )


def test_deep_tree_meets_targets_on_edge_case_rows_regardless_of_partitioning(spark):
    documents_df = with_conflicting_columns(create_documents_df(spark, skewed_rows()))
    baseline_df, repartitioned_df = (
        assign_copies(df, round_robin_weights((5, 2, 1)), 1.5, fan_in=8).selectExpr(
            "doc_id", "source", "mix.*", "mix.size * mix.copies AS taken"
        )
        for df in (documents_df, documents_df.repartition(5))
    )
    assert_meets_targets(
        collect_rows(baseline_df), collect_sorted(documents_df, "source", "text")
    )
    assert collect_sorted(baseline_df) == collect_sorted(repartitioned_df)


def test_mix_sources_resamples_whole_rows_using_weights_table(spark):
    rows = [(doc_id, "two words", "xx", "abc"[doc_id % 3]) for doc_id in range(30)]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    weights_df = literal_rows(
        spark,
        [("a", 3.0), ("b", 1.0), ("elsewhere", 9.0)],
        "source string, weight double",
    )
    mixed_df = mix_sources(
        documents_df, weights_from_table(weights_df), total_share=2 / 3
    )
    assert set(collect_sorted(mixed_df)) <= set(collect_sorted(documents_df))
    assert Counter(collect_sorted(mixed_df, "source")) == {("a",): 15, ("b",): 5}


def test_empty_input(spark):
    assert (
        collect_sorted(
            mix_sources(create_documents_df(spark, []), round_robin_weights((1,)))
        )
        == []
    )


def test_query_meets_targets_on_fixture_documents(spark, data_dir):
    input_rows = [
        (row["source"], row["text"]) for row in read_fixture_rows(data_dir, "documents")
    ]
    assert_meets_targets(
        collect_rows(source_mix(spark, str(data_dir / "sf0.01"))), input_rows
    )
