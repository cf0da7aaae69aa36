"""Tests for queueing unanswered model requests in batch merges and streams, using synthetic tickets."""

import json
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from deskmill.models.backends import load_stand_in
from deskmill.models.chat import BatchedModel, OfflineModel
from deskmill.plans.current_dataset import CurrentDataset
from deskmill.plans.queue import _is_due
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sinks.commits import KeyedTable
from deskmill.streaming.dataset import (
    create_append_queue,
    start_merge_stream,
    start_synthesis_stream,
)
from deskmill.streaming.runner import StreamRun, read_table_stream
from tests.made_up import make_timestamp, make_record
from tests.support import ModelSpy, sorted_column_values, table
from tests.test_synthesis import prompted_incident_numbers, fields_with_score


def make_failing_model_loader(*markers):
    """Return a loader for a stub model that returns None for requests containing any of ``markers``."""

    def generate(requests):
        pairs = zip(requests, load_stand_in()(requests))
        return [
            None if any(marker in json.dumps(request) for marker in markers) else reply
            for request, reply in pairs
        ]

    return lambda: generate


@pytest.fixture
def records(spark):
    """Return a factory that builds ticket records from (number, sys_id, score), using the number as the load day."""

    def make_records(*specs):
        rows = (
            make_record(
                n, at=make_timestamp(n), sys_id=sys_id, **fields_with_score(score, n)
            )
            for n, sys_id, score in specs
        )
        return table(spark, "ticket_records", rows).coalesce(1)

    return make_records


@pytest.fixture
def dataset(spark, tmp_path):
    """Return a factory that reopens the dataset on each call, so only on-disk state carries over."""
    return lambda: CurrentDataset(spark, str(tmp_path / "dataset"))


def statuses(dataset):
    return {
        row[0]: row[1:] for row in dataset.statuses().drop("published_path").collect()
    }


def test_failed_requests_leave_rows_unchanged_and_only_pending_stages_are_retried(
    dataset, records, witness
):
    dataset().merge(
        records((1, "a", 80), (2, "b", 80), (3, "c", 80)), BatchedModel(load_stand_in)
    )
    dataset().merge(
        records((4, "a", 80), (5, "b", 10), (6, "d", 10)),
        BatchedModel(make_failing_model_loader("disk n5", "qa_record")),
    )
    assert statuses(dataset()) == {
        "a": (4, "pending_qa", "disk n1"),
        "b": (5, "pending_gate", "disk n2"),
        "c": (3, "accepted", "disk n3"),
        "d": (6, "gate_rejected", None),
    }
    for _ in range(2):
        dataset().drain(witness.model())
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([5], [4])
    assert sorted(
        dataset().read().select("incident_number", "quality_reason").collect()
    ) == [
        ("INC3", "80 words"),
        ("INC4", "80 words"),
    ]
    assert [astuple(report)[:3] for report in dataset().queue.history()] == [
        (1, 3, 0),
        (2, 1, 2),
        (3, 2, 0),
    ]


def test_only_newer_record_replaces_queued_record(dataset, records, witness):
    dataset().merge(
        records((3, "a", 80), (4, "b", 80), (5, "c", 80)),
        BatchedModel(make_failing_model_loader("qa_record")),
    )
    dataset().merge(records((9, "a", 80), (1, "b", 10), (5, "c", 80)), witness.model())
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([9], [4, 5, 9])
    assert sorted_column_values(dataset().read(), "incident_number") == [
        "INC4",
        "INC5",
        "INC9",
    ]


def test_failed_requests_are_retried_with_backoff_and_never_dropped(
    spark, records, witness, tmp_path
):
    dataset = CurrentDataset(spark, str(tmp_path / "dataset"), backoff_after=1)
    failing_model = BatchedModel(make_failing_model_loader("disk n1", "qa_record"))
    dataset.merge(records((1, "a", 80), (2, "b", 80)), failing_model)
    for _ in range(2):
        dataset.drain(OfflineModel())

    assert astuple(dataset.merge(records((3, "c", 80)), witness.model()))[:3] == (
        4,
        1,
        2,
    )
    assert (
        prompted_incident_numbers(witness, "gate_verdict")
        == prompted_incident_numbers(witness, "qa_record")
        == [3]
    )
    assert astuple(dataset.merge(records((4, "d", 10)), witness.model()))[:3] == (
        5,
        3,
        0,
    )
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([1, 3, 4], [1, 2, 3])


def test_outage_alone_does_not_trigger_backoff(spark, records, witness, tmp_path):
    dataset = CurrentDataset(spark, str(tmp_path / "dataset"), backoff_after=1)
    dataset.merge(records((1, "a", 10)), OfflineModel())
    for _ in range(2):
        dataset.drain(OfflineModel())
    assert astuple(dataset.merge(records((2, "b", 10)), witness.model()))[:3] == (
        4,
        2,
        0,
    )


def test_quota_schedules_requests_fairly_and_failures_do_not_starve_others(
    spark, records, witness, tmp_path
):
    dataset = CurrentDataset(spark, str(tmp_path / "dataset"), max_requests=2)
    tickets = records(*((number, f"id{number}", 80) for number in range(1, 6)))
    assert astuple(
        dataset.merge(
            tickets, BatchedModel(make_failing_model_loader("disk n1", "qa_record"))
        )
    )[:3] == (1, 0, 5)
    assert astuple(dataset.drain(witness.model()))[:3] == (2, 2, 3)
    assert (
        prompted_incident_numbers(witness, "gate_verdict")
        == prompted_incident_numbers(witness, "qa_record")
        == [3, 4]
    )
    assert astuple(dataset.drain(witness.model()))[:3] == (3, 2, 1)
    pending_df = dataset.queue.waiting().select(
        "record_id", "status", "runs", "asked_in"
    )
    assert pending_df.collect() == [(2, "pending_qa", 3, 1)]
    assert astuple(dataset.drain(witness.model()))[:3] == (4, 1, 0)
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([1, 3, 4, 5], [1, 2, 3, 4, 5])


def test_run_writes_only_new_requests_during_outage(
    spark, dataset, records, witness, tmp_path
):
    dataset().merge(
        records((2, "a", 80), (3, "b", 80), (4, "c", 80), (5, "d", 80)), OfflineModel()
    )
    dataset().merge(records((6, "a", 80), (1, "b", 10), (7, "e", 80)), OfflineModel())
    assert (
        dataset()
        .merge(records((8, "a", 10), (4, "c", 80)), OfflineModel())
        .pending_gate
        == 5
    )
    saved_df = spark.read.parquet(str(tmp_path / "dataset/requests/results")).filter(
        "commit > 1"
    )
    assert sorted(saved_df.select("commit", "record_id").collect()) == [
        (2, 6),
        (2, 7),
        (3, 8),
    ]
    assert dict(dataset().queue.waiting().select("record_id", "runs").collect()) == {
        3: 3,
        4: 3,
        5: 3,
        7: 2,
        8: 1,
    }

    assert astuple(dataset().drain(witness.model()))[:3] == (4, 5, 0)
    assert prompted_incident_numbers(witness, "gate_verdict") == [3, 4, 5, 7, 8]


def test_unkeyed_queue_does_not_deduplicate_records(spark, records, tmp_path):
    queue = create_append_queue(spark, str(tmp_path), max_requests=1)
    queue.run(OfflineModel(), records((1, "a", 10), (2, "a", 10)))
    assert queue.run(OfflineModel(), records((2, "a", 10))).queued == 3
    assert astuple(queue.run(BatchedModel(load_stand_in)))[:3] == (3, 1, 2)
    assert sorted(queue.waiting().select("record_id", "runs").collect()) == [
        (2, 2),
        (2, 3),
    ]


def test_retry_backoff_is_exponential(spark):
    due_df = spark.range(100).filter(_is_due(F.col("id"), backoff_after=3))
    assert sorted_column_values(due_df, "id") == [0, 1, 2, 3, 6, 12, 24, 48, 96]


@pytest.mark.parametrize("step", ["writing", "publishing"])
def test_interrupted_run_leaves_dataset_readable_and_preserves_replies(
    dataset, records, witness, monkeypatch, step
):
    dataset().merge(records((1, "a", 80)), OfflineModel())
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="went away|not callable"
    ):
        patch.setattr(KeyedTable, "upsert", None)
        dataset().merge(
            records((2, "b", 80)),
            witness.model(fail_on="qa_record" if step == "writing" else None),
        )
    assert statuses(dataset()) == {"a": (1, "pending_gate", None)}

    assert astuple(dataset().drain(witness.model()))[:3] == (2, 2, 0)
    assert (
        prompted_incident_numbers(witness, "gate_verdict")
        == prompted_incident_numbers(witness, "qa_record")
        == [1, 2]
    )
    assert sorted_column_values(dataset().read(), "incident_number") == ["INC1", "INC2"]


@pytest.fixture
def arriving(spark, records, tmp_path):
    """Return a helper that appends records to the source directory and returns its stream and a ``StreamRun``."""

    def append_records(*specs):
        if specs:
            records(*specs).write.parquet(str(tmp_path / "in"), mode="append")
        return read_table_stream(
            spark, str(tmp_path / "in"), "ticket_records"
        ), StreamRun(str(tmp_path / "checkpoint"))

    return append_records


def test_streaming_and_batch_merges_share_one_queue(
    dataset, records, arriving, witness
):
    dataset().merge(records((1, "a", 80)), OfflineModel())
    tickets, run = arriving((2, "b", 80))
    start_merge_stream(
        tickets, BatchedModel(make_failing_model_loader("disk n2")), dataset(), run
    ).awaitTermination()
    assert statuses(dataset()) == {
        "a": (1, "accepted", "disk n1"),
        "b": (2, "pending_gate", None),
    }
    dataset().drain(witness.model())
    assert prompted_incident_numbers(witness, "gate_verdict") == [2]


def test_append_stream_retries_requests_and_rejects_changed_model_or_settings(
    spark, arriving, witness, tmp_path
):
    output = str(tmp_path / "out")

    def run_stream(model, *specs, settings=DEFAULT_SETTINGS):
        tickets, run = arriving(*specs)
        start_synthesis_stream(tickets, model, output, run, settings).awaitTermination()
        return [
            sorted_column_values(spark.read.parquet(f"{output}/{name}"), "source_path")
            for name in ("accepted", "rejected")
        ]

    failing_model = ModelSpy(tmp_path).model(
        make_failing_model_loader("disk n1", "qa_record")
    )
    assert run_stream(failing_model, (1, "a", 10), (2, "b", 80), (3, "c", 10)) == [
        [],
        ["t/3.json"],
    ]
    for kwargs in (
        {"model": BatchedModel(load_stand_in)},
        {"model": failing_model, "settings": ModelSettings(threshold=5)},
    ):
        with pytest.raises(ValueError, match="another model"):
            run_stream(**kwargs)
    assert run_stream(witness.model()) == [["t/2.json"], ["t/1.json", "t/3.json"]]
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([1], [2])
    assert create_append_queue(spark, output).latest().queued == 0
