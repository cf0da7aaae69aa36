"""Tests for replaying one reply log across multiple runs, using synthetic replies and tickets."""

import json
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from deskmill.models.chat import LiveLogModel, OfflineModel, RecordedModel
from deskmill.plans.current_dataset import CurrentDataset
from deskmill.queries.runs import drain_pending_requests
from deskmill.streaming.dataset import create_append_queue
from tests.made_up import make_reply_row, make_timestamp, make_record, make_gate_reply
from tests.support import (
    sorted_column_values,
    track_parquet_rows_read,
    stage_total,
    table,
)


def make_ticket_records(spark, *specs):
    """Build a ticket_records DataFrame from (number, source_path, sys_id, arrival day) tuples."""
    rows = (
        (n, path, day and make_timestamp(day), *make_record(n, sys_id=sys_id)[3:])
        for n, path, sys_id, day in specs
    )
    return table(spark, "ticket_records", rows)


def make_accepted_replies(number, path, question):
    """Return the gate and QA reply rows for an accepted ticket."""
    qa_reply = json.dumps({"question": question, "answer": "So."})
    return [
        make_reply_row(2 * number, path, "gate", make_gate_reply(90)),
        make_reply_row(2 * number + 1, path, "qa", qa_reply),
    ]


def test_run_shuffles_only_replies_matching_its_tickets(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = F.concat(F.lit("ticket "), F.col("id").cast("string"))
    reply_columns = {
        "stage": F.lit("gate"),
        "reply_id": F.col("id"),
        "replied_at": F.timestamp_seconds("id"),
    }
    log_df = spark.range(50_000).withColumns(
        {"source_path": path, "generated_text": F.upper(path), **reply_columns}
    )
    model = RecordedModel(log_df).for_many_runs("gate")
    tickets_df = spark.range(0, 51_000, 50).withColumn(
        "source_path", F.when(F.col("id") > 0, path)
    )
    with stage_total(spark, "shuffleWriteRecords") as rows_shuffled:
        answers = (
            model.about(tickets_df)
            .answer(tickets_df, "gate", F.lit(None))
            .select("id", "generated_text")
            .collect()
        )
    assert sorted(answers) == [
        (n, f"TICKET {n}" if 0 < n < 50_000 else None) for n in range(0, 51_000, 50)
    ]
    assert rows_shuffled[0] < 10 * len(answers)


def test_weekly_merges_scan_log_once_then_read_only_matching_replies(spark, tmp_path):
    reply_rows = [
        row for n in range(10_000) for row in make_accepted_replies(n, f"t{n}", f"q{n}")
    ]
    table(spark, "model_replies", reply_rows).write.parquet(str(tmp_path / "log"))
    model = RecordedModel(spark.read.parquet(str(tmp_path / "log")))
    tickets_df = make_ticket_records(
        spark, *((n, f"t{n}", f"id{n}", 1 + n % 2 * 7) for n in range(1200))
    )
    dataset = CurrentDataset(spark, str(tmp_path / "dataset"))
    with track_parquet_rows_read(spark) as rows_read:
        dataset.merge_by_week(tickets_df, model)
    assert sorted_column_values(dataset.read(), "qa_question") == sorted(
        f"q{n}" for n in range(1200)
    )
    assert rows_read[0] < 1.5 * len(reply_rows)


@pytest.mark.parametrize("max_requests", [None, 3])
def test_weekly_merges_handle_queued_requests_and_duplicate_or_null_paths(
    spark, tmp_path, max_requests
):
    reply_specs = enumerate(
        [("queued", "q"), ("again", "old"), ("again", "new"), (None, "nobody's")]
    )
    reply_rows = [
        row for n, spec in reply_specs for row in make_accepted_replies(n, *spec)
    ] + [make_reply_row(9, "mute", "gate", None)]
    dataset = CurrentDataset(spark, str(tmp_path), max_requests=max_requests)
    dataset.merge(make_ticket_records(spark, (0, "queued", "a", None)), OfflineModel())
    first_week = (
        (1, "mute", "b", 1),
        (2, None, "c", 1),
        (3, "again", "d", 1),
        (3, "again", "d", 1),
    )
    tickets_df = make_ticket_records(spark, *first_week, (4, "again", "e", 8))
    dataset.merge_by_week(
        tickets_df,
        LiveLogModel(RecordedModel(table(spark, "model_replies", reply_rows * 2))),
    )
    assert sorted(
        dataset.statuses().select("sys_id", "status", "published_question").collect()
    ) == [
        ("a", "accepted", "q"),
        ("b", "pending_gate", None),
        ("c", "pending_gate", None),
        ("d", "accepted", "new"),
        ("e", "accepted", "new"),
    ]


def test_weekly_merges_handle_empty_backlog_and_empty_log(spark, tmp_path):
    dataset = CurrentDataset(spark, str(tmp_path))
    model = RecordedModel(table(spark, "model_replies", []))
    dataset.merge_by_week(make_ticket_records(spark), model)
    assert not dataset.exists()
    dataset.merge_by_week(make_ticket_records(spark, (1, "t1", "a", 1)), model)
    assert sorted_column_values(dataset.statuses(), "status") == ["gate_rejected"]


def test_batch_reads_replies_once_and_tickets_and_results_twice(spark, tmp_path):
    reply_rows = [
        row for n in range(1000) for row in make_accepted_replies(n, f"t{n}", f"q{n}")
    ]
    model = RecordedModel(table(spark, "model_replies", reply_rows)).for_many_runs(
        "gate", "qa"
    )
    make_ticket_records(
        spark, *((n, f"t{n}", f"id{n}", 1) for n in range(600))
    ).write.parquet(str(tmp_path / "in"))
    batch_df = spark.read.parquet(str(tmp_path / "in"))
    queue = create_append_queue(spark, str(tmp_path / "out"))
    with track_parquet_rows_read(spark) as rows_read:
        assert queue.run(queue.narrowed(model, batch_df), batch_df).accepted == 600
    assert rows_read[0] <= len(reply_rows) + 4 * 600


def test_batch_counts_handle_duplicates_null_paths_and_empty_input(spark, tmp_path):
    reply_rows = [
        *make_accepted_replies(1, "t1", "q"),
        *make_accepted_replies(2, None, "nobody's"),
        make_reply_row(9, "t3", "gate", make_gate_reply(90)),
    ]
    edge_cases_df = make_ticket_records(
        spark,
        (1, "t1", "a", 1),
        (1, "t1", "a", 1),
        (2, None, None, 1),
        (3, "t3", "c", 1),
    )
    queue = create_append_queue(spark, str(tmp_path))
    for log_rows, batch_df in (
        (reply_rows * 2, edge_cases_df),
        (reply_rows, make_ticket_records(spark)),
        ([], edge_cases_df),
    ):
        model = RecordedModel(table(spark, "model_replies", log_rows)).for_many_runs(
            "gate", "qa"
        )
        queue.run(queue.narrowed(model, batch_df), batch_df)
    assert [astuple(report)[3:6] for report in queue.history()] == [
        (2, 1, 1),
        (0, 0, 0),
        (0, 4, 0),
    ]


def simulate_outage(spark, input_dir, tickets_df, reply_rows):
    """Simulate an outage from day 15; return each ticket's status and question per run, and the total rows read."""
    tickets_df.write.parquet(str(input_dir / "ticket_records.parquet"))
    table(spark, "model_replies", reply_rows).write.parquet(
        str(input_dir / "model_replies.parquet")
    )
    with track_parquet_rows_read(spark) as rows_read:
        states_df = drain_pending_requests(spark, str(input_dir))
    return (
        sorted(
            states_df.select("run", "sys_id", "status", "published_question").collect()
        ),
        rows_read[0],
    )


def test_outage_runs_read_unrelated_replies_only_once(spark, tmp_path):
    reply_rows = [
        row for n in range(2000) for row in make_accepted_replies(n, f"t{n}", f"q{n}")
    ]
    tickets_df = make_ticket_records(spark, (1, "t1", "a", 1), (2, "t2", "b", 20))
    states, rows_read = simulate_outage(spark, tmp_path, tickets_df, reply_rows)
    assert states[-2:] == [(3, "a", "accepted", "q1"), (3, "b", "accepted", "q2")]
    assert rows_read < 1.5 * len(reply_rows)


def test_outage_runs_handle_duplicates_and_null_paths_timestamps_or_text(
    spark, tmp_path
):
    reply_specs = enumerate(
        [("again", "old"), ("again", "new"), (None, "nobody's"), ("undated", "q")]
    )
    reply_rows = [
        row for n, spec in reply_specs for row in make_accepted_replies(n, *spec)
    ] + [make_reply_row(9, "mute", "gate", None)]
    pre_outage = (1, "again", "a", 1), (1, "again", "a", 1), (2, "mute", "b", 1)
    tickets_df = make_ticket_records(
        spark,
        *pre_outage,
        (3, "again", "c", 15),
        (4, None, "d", 20),
        (5, "undated", "e", None),
    )
    states, _ = simulate_outage(spark, tmp_path, tickets_df, reply_rows * 2)
    assert [state for state in states if state.sys_id > "b"] == [
        (2, "c", "pending_gate", None),
        (2, "d", "pending_gate", None),
        (3, "c", "accepted", "new"),
        (3, "d", "pending_gate", None),
    ]
    unchanged = ("a", "accepted", "new"), ("b", "pending_gate", None)
    assert [state for state in states if state.sys_id <= "b"] == [
        (n, *row) for n in (1, 2, 3) for row in unchanged
    ]


def test_outage_runs_handle_no_tickets_and_empty_log(spark, tmp_path):
    assert (
        simulate_outage(
            spark,
            tmp_path / "idle",
            make_ticket_records(spark),
            make_accepted_replies(1, "t1", "q"),
        )[0]
        == []
    )
    states, _ = simulate_outage(
        spark, tmp_path / "mute", make_ticket_records(spark, (1, "t1", "a", 20)), []
    )
    assert states == [(2, "a", "pending_gate", None), (3, "a", "pending_gate", None)]
