"""Tests for joins against a large lookup table where few rows match."""

import pytest
from pyspark.sql import functions as F

from deskmill.llm import frames
from deskmill.llm.frames import (
    join_prefiltered,
    with_sparse_lookup,
    prefilter_by_lookup,
)
from tests.llm.corpus import sort_rows, collect_sorted


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_lookup(
        spark.range(2_000_000), spark.range(0, 2_000_000, 2), "id"
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert matches == 1_000_000 and false_positives < 3_000


@pytest.mark.parametrize(
    ("lookup_bytes", "filtered_keys"), [(10**6, 100), (0, 100), (0, 0)]
)
def test_sparse_lookup_preserves_all_rows_for_any_lookup_size(
    spark, monkeypatch, lookup_bytes, filtered_keys
):
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", lookup_bytes)
    monkeypatch.setattr(frames, "_MOST_FILTERED_KEYS", filtered_keys)
    df = spark.range(60).selectExpr("id AS `meta.data`", "nullif(id % 50, 10) AS key")
    joined_df = with_sparse_lookup(
        df, F.col("key"), spark.range(0, 100, 10).selectExpr("id", "array(id) AS found")
    )
    keys = [None if row_id == 10 else row_id % 50 for row_id in range(60)]
    assert joined_df.columns == ["meta.data", "key", "found"]
    assert collect_sorted(joined_df) == sort_rows(
        (i, key, [key] if key in (0, 20, 30, 40) else None)
        for i, key in enumerate(keys)
    )


def test_join_prefilters_before_shuffle_with_mismatched_key_types(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(-50, 50).selectExpr("nullif(id, 10) AS key", "id AS value")
    lookup_df = spark.range(-100, 100, 10).selectExpr(
        "int(nullif(id, 20)) AS key", "-id AS found"
    )
    joined_df = join_prefiltered(df, lookup_df, 20, "key")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("Range (-50")
    )
    assert collect_sorted(joined_df) == sort_rows(
        (key, key, -key) for key in range(-50, 50, 10) if key not in (10, 20)
    )
