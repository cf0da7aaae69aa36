"""Tests for commit-based tables and global ordering."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.models.chat import RecordedModel
from deskmill.operators.ordering import draw, filter_first, sort_by_range, number_rows
from deskmill.operators.totals import sum_over_batches
from deskmill.plans.archive import TicketArchive
from deskmill.session import reliable_checkpoint, new_scratch_path
from deskmill.sinks.commits import CommitLog, KeyedTable
from deskmill.sinks.outputs import write_parquet
from deskmill.sources.tables import literal_rows
from tests.made_up import make_timestamp, make_record, make_ticket
from tests.support import (
    assert_same_rows,
    sorted_column_values,
    collect_rows,
    table,
    write_tree,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "id bigint")

    def fail_mid_write(folder):
        write_tree(Path(folder), {"part-0.parquet": "half written"})
        raise OSError("The disk went away.")

    with pytest.raises(OSError, match="went away"):
        log.commit(0, fail_mid_write)
    assert log.read().count() == 0
    log.append(spark.range(2), 0)
    log.append(spark.range(9), 0)
    assert (
        sorted_column_values(log.read(), "id")
        == sorted_column_values(spark.read.parquet(str(tmp_path)), "id")
        == [0, 1]
    )


def test_keyed_table_matches_reference_dict_across_compaction(spark, tmp_path):
    keyed_table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3),
        {},
    )
    for change in (
        {"a": [1, 2], "b": [3]},
        {"a": [4], "c": []},
        {"b": []},
        {"b": [5, 5], "a": []},
        {"b": [6]},
    ):
        previous_df = keyed_table.read()
        previous_rows = [(key, value) for key in expected for value in expected[key]]
        rows = [(key, value) for key in change for value in change[key] or [None]]
        keyed_table.upsert(
            literal_rows(spark, rows, KEY_VALUE_SCHEMA), delete=F.isnull("value")
        )
        expected |= change
        assert_same_rows(
            collect_rows(keyed_table.read()),
            [(key, value) for key in expected for value in expected[key]],
        )
        assert_same_rows(collect_rows(previous_df), previous_rows)
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["commit=4"]


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=1
    )
    keyed_table.replace_all(
        spark.range(5000).select(
            F.sha1(F.bin("id")).alias("key"), F.lit(0).alias("value")
        )
    )
    keyed_table.upsert(literal_rows(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert keyed_table.read().count() == 5001 and [
        path.name for path in (tmp_path / "snapshots").iterdir()
    ] == ["commit=1"]


def test_archive_merge_preserves_raw_tickets_and_is_idempotent(spark, tmp_path):
    archive = TicketArchive(spark, str(tmp_path))
    archive.load(
        table(
            spark,
            "ticket_records",
            [
                make_record(1, comments=["old"]),
                make_record(2),
                make_record(3, sys_id=" "),
            ],
        )
    )
    updated_json = json.dumps(make_ticket(2, comments=["new"]) | {"unknown": [1]})
    files_df = table(
        spark,
        "ticket_files",
        [
            ("2.json", make_timestamp(1), updated_json),
            ("none.json", make_timestamp(1), "{}"),
        ],
    )
    archive.merge(files_df)
    merged_rows = collect_rows(archive.read())
    archive.merge(files_df)
    assert_same_rows(collect_rows(archive.read()), merged_rows)
    assert updated_json in sorted_column_values(archive.read(), "ticket_json")
    assert sorted_column_values(
        archive.tickets(), "discussions.customer_facing_comments.text"
    ) == [["new"], ["old"]]
    assert sorted_column_values(archive.unidentified(), "source_path") == [
        "none.json",
        "t/3.json",
    ]


def test_scratch_path_is_under_session_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(new_scratch_path(spark, "work")).parent == tmp_path


def test_numbers_rows_across_range_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    numbered_df, count = number_rows(
        sort_by_range(spark.range(5000, numPartitions=7), F.desc("id")), "place"
    )
    assert (
        count == 5000
        and sorted_column_values(
            numbered_df.select((F.col("id") + F.col("place")).alias("sum")), "sum"
        )
        == [4999] * 5000
    )


@pytest.mark.parametrize("limit", [0, 3, 1500, 9000])
def test_filter_first_respects_order_and_limit(spark, limit):
    assert sorted_column_values(
        filter_first(spark.range(1999, -1, -1), limit, F.col("id")), "id"
    ) == list(range(min(limit, 2000)))


def test_sample_does_not_depend_on_partitioning(spark):
    first, second = (
        sorted_column_values(
            draw(spark.range(9000, numPartitions=num_partitions), 50, 9000, "id"), "id"
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50


def test_sum_over_batches_with_more_tasks_than_collect_limit(spark):
    df = reliable_checkpoint(spark.range(15, numPartitions=20))
    totals = sum_over_batches(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()])
    )
    assert totals.tolist() == [15, 105]


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_parquet(spark.range(3), output_dir)
    failing_df = spark.range(4).select(
        F.when(F.col("id") == 2, F.raise_error("A task failed."))
        .otherwise(0)
        .alias("id")
    )
    with pytest.raises(Exception, match="A task failed"):
        write_parquet(failing_df, output_dir, overwrite=True)
    assert sorted_column_values(spark.read.parquet(output_dir), "id") == [0, 1, 2]


def test_overwrite_keeps_previous_output_in_hidden_backup(spark, tmp_path):
    partition_dir = f"{tmp_path}/week=1/"
    write_parquet(spark.range(3), partition_dir)
    assert (
        write_parquet(
            spark.read.parquet(partition_dir).filter("id > 0"),
            partition_dir,
            overwrite=True,
        )
        == 2
    )
    assert sorted_column_values(spark.read.parquet(str(tmp_path)), "id") == [1, 2]
    [backup_dir] = tmp_path.glob(".week=1.replaced-*")
    assert sorted_column_values(
        spark.read.parquet(*map(str, backup_dir.glob("part-*"))), "id"
    ) == [0, 1, 2]


def count_scanned_rows(df):
    """Run the query and return the number of rows its Parquet scans output after data skipping."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_small_batch_prunes_stored_table_scans(spark, tmp_path, configure):
    configure(
        {"parquet.page.row.count.limit": "100", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "string(id) AS source_path", "id AS reply_id"
    )
    batch_df = df.filter("reply_id % 2000 = 0").withColumn(
        "reply_id", F.lit(25_000).cast("bigint")
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), "source_path string, reply_id bigint", ["source_path"]
    )
    keyed_table.replace_all(df)
    keyed_table.upsert(df.filter("reply_id < 5000"), delete=F.col("reply_id") == 0)
    newer_df = keyed_table.newer_than_stored(batch_df, ["reply_id"], batch_df)
    assert (
        sorted_column_values(newer_df, "is_new_key") == [False] * 12 + [True]
        and 0 < count_scanned_rows(newer_df) < 10_000
    )

    log_df = df.selectExpr(
        "*", "'gate' AS stage", "now() AS replied_at", "'{}' AS generated_text"
    )
    answered_df = (
        RecordedModel(log_df)
        .for_many_runs("gate")
        .about(batch_df)
        .answer(batch_df.drop("reply_id"), "gate", F.lit(None))
    )
    assert (
        sorted_column_values(answered_df, "reply_id") == list(range(0, 50_000, 2000))
        and 0 < count_scanned_rows(answered_df) < 10_000
    )
