"""Tests for synthesis and related jobs with a model running in Spark tasks, using synthetic tickets and replies."""

import json
import os
import re
from dataclasses import astuple, replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from deskmill.models.backends import load_stand_in
from deskmill.models.chat import BatchedModel, RecordedModel
from deskmill.models.encoders import BatchedEncoder
from deskmill.operators.grounding import Documentation
from deskmill.plans.current_dataset import CurrentDataset
from deskmill.plans.retry import gate_with_retries
from deskmill.plans.synthesize import Outputs, SynthesisRun
from deskmill.plans.trace import trace
from deskmill.queries.desk import Desk
from deskmill.settings import ModelSettings
from deskmill.sinks.commits import CommitLog
from tests.made_up import (
    make_reply_row,
    make_qa_reply,
    make_timestamp,
    make_record,
    make_ticket,
    make_gate_reply,
)
from tests.support import (
    ModelSpy,
    sorted_column_values,
    collect_rows,
    shuffled_columns,
    snapshot_mtimes,
    table,
    write_tree,
)


def fields_with_score(score, number):
    """Build incident fields that get the given score from the stub model, which counts distinct words."""
    return {
        "short_description": f"disk n{number}",
        "description": " ".join(f"w{n}" for n in range(score - 4)),
    }


def prompted_incident_numbers(spy, stage):
    return sorted(
        int(re.search(r"Issue: disk n(\d+)", prompt)[1])
        for prompt in spy.prompts(stage)
    )


@pytest.fixture
def tickets(spark):
    """Return 30 tickets, split evenly between scores of 80, 65 and 10."""
    return table(
        spark,
        "ticket_records",
        [
            make_record(n, **fields_with_score((80, 65, 10)[n % 3], n))
            for n in range(30)
        ][::-1],
    )


@pytest.fixture
def outputs(tmp_path):
    return Outputs(
        str(tmp_path / "out" / "accepted"), str(tmp_path / "out" / "rejected")
    )


@pytest.fixture
def docs(spark, tmp_path):
    embeddings = {"Disks": [1.0, 0.0, 0.0], "Tapes": [0.0, 1.0, 0.0]}
    chunks = [
        (n, "p", "u", "Page", name, f"All on {name}.", embeddings[name])
        for n, name in enumerate(embeddings)
    ]
    return Documentation(
        table(spark, "handbook_chunks", chunks), ModelSpy(tmp_path).encoder()
    )


def test_records_are_prompted_once_and_get_docs_only_after_passing_gate(
    spark, tickets, outputs, witness, docs
):
    report = SynthesisRun(spark, witness.model(), ModelSettings(top_k=1), docs).run(
        tickets, outputs
    )
    assert astuple(report) == (30, 10, 20, 10)
    assert prompted_incident_numbers(witness, "gate_verdict") == list(range(30))
    assert prompted_incident_numbers(witness, "qa_record") == list(range(0, 30, 3))
    assert all(
        ":\n[Page — Disks]\nAll on Disks.\nTicket:\nIssue" in prompt
        for prompt in witness.prompts("qa_record")
    )
    assert not any("Disks" in prompt for prompt in witness.prompts("gate_verdict"))
    assert (
        sorted_column_values(spark.read.parquet(outputs.rejected), "quality_score")
        == [10] * 10 + [65] * 10
    )


def test_respects_batch_size_and_concurrency(spark, tickets, witness):
    SynthesisRun(spark, witness.model(batch_size=4, concurrency=2)).gate(tickets)
    assert witness.loads() <= 2 and (
        max(map(len, witness.batches())),
        len(witness.items()),
    ) == (4, 30)


def test_model_and_encoder_load_once_per_worker(spark, tmp_path):
    def make_single_use_loader(kind, predict_fn):
        def load():
            (tmp_path / f"{kind}-{os.getpid()}").touch(exist_ok=False)
            return predict_fn

        return load

    model = BatchedModel(
        make_single_use_loader("model", lambda requests: ["{}"] * len(requests))
    )
    encoder = BatchedEncoder(
        "ones", make_single_use_loader("encoder", lambda texts: [[1.0]] * len(texts))
    )
    df = spark.range(96, numPartitions=96).withColumn(
        "text", F.col("id").cast("string")
    )
    assert len(collect_rows(model.answer(df, "gate", F.struct("text")))) == 96
    assert len(collect_rows(encoder.with_embedding(df, F.col("text")))) == 96
    assert all(
        0 < len(list(tmp_path.glob(f"{kind}-*"))) < 96 for kind in ("model", "encoder")
    )


def test_rejects_saved_state_from_different_model_prompt_or_index(
    spark, tickets, outputs, docs
):
    model = BatchedModel(lambda: lambda requests: ['{"score": 99}'] * len(requests))
    overwrite_outputs = replace(outputs, overwrite=True)
    first_run = SynthesisRun(spark, model, docs=docs)
    first_run.run(tickets, outputs)
    edited_docs = Documentation(
        docs.chunks.withColumn("text", F.upper("text")), docs.encoder
    )
    for overrides in (
        {
            "model": BatchedModel(
                lambda: lambda requests: ['{"score": 0}'] * len(requests)
            )
        },
        {"settings": ModelSettings(retired_systems=("Old",))},
        {"settings": ModelSettings(context_max_chars=500)},
        {"settings": ModelSettings(qa_temperature=1)},
        {"settings": ModelSettings(top_k=1)},
        {"docs": edited_docs},
        {"docs": None},
    ):
        with pytest.raises(ValueError, match="another model, prompt or documentation"):
            SynthesisRun(
                spark,
                **{"model": model, "docs": docs, **overrides},
                state=first_run.state,
            ).run(tickets, overwrite_outputs)
    compatible_settings = ModelSettings(threshold=100, batch_size=1, save_points=2)
    assert astuple(
        SynthesisRun(spark, model, compatible_settings, docs, first_run.state).run(
            tickets, overwrite_outputs
        )
    ) == (30, 0, 30, 0)


def test_refused_requests_count_as_unanswered_and_are_retried(
    spark, tickets, outputs, tmp_path, witness
):
    def load_refusing_model():
        def should_refuse(request):
            return re.search(
                r"disk n0\\n.*gate_verdict|disk n3\\n.*qa_record", json.dumps(request)
            )

        return lambda requests: [
            None if should_refuse(request) else load_stand_in()([request])[0]
            for request in requests
        ]

    def run_synthesis(model):
        job = SynthesisRun(spark, model, state=str(tmp_path / "state"))
        return astuple(job.run(tickets, replace(outputs, overwrite=True)))

    for _ in range(2):
        assert run_synthesis(ModelSpy(tmp_path).model(load_refusing_model)) == (
            30,
            9,
            21,
            8,
        )
        assert (
            sorted_column_values(
                spark.read.parquet(outputs.rejected), "quality_reason"
            ).count("unanswered")
            == 1
        )
    assert run_synthesis(witness.model()) == (30, 10, 20, 10)
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([0], [0, 3])


def test_gate_shuffles_contexts_but_not_raw_tickets(
    spark, made_up_tables, witness, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    desk, shuffles = Desk(spark, made_up_tables), []
    monkeypatch.setattr(
        CommitLog,
        "append",
        lambda _, df: shuffles.append(set().union(*shuffled_columns(df))),
    )
    for model in (desk.model, witness.model(concurrency=2)):
        SynthesisRun(spark, model).gate(desk.tickets)
    payload_columns = {"ticket_context", "discussions", "incident_fields"}
    assert [columns & payload_columns for columns in shuffles] == [
        {"ticket_context"}
    ] * 2


def test_job_fails_when_model_returns_too_few_replies(spark, tickets, witness):
    with pytest.raises(Exception, match="shorter"):
        SynthesisRun(
            spark, witness.model(lambda: lambda requests: ["{}"] * (len(requests) - 1))
        ).gate(tickets)


def test_limit_restricts_records_sent_to_model(spark, tickets, tmp_path, witness):
    SynthesisRun(spark, witness.model()).run(
        tickets, Outputs(str(tmp_path / "out" / "accepted")), limit=4
    )
    assert prompted_incident_numbers(witness, "gate_verdict") == [0, 1, 2, 3]
    assert not any("Documentation" in prompt for prompt in witness.prompts("qa_record"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["accepted"]


def test_existing_output_raises_before_any_model_call(
    spark, tickets, outputs, tmp_path, witness
):
    write_tree(tmp_path / "out" / "rejected", {"old": ""})
    with pytest.raises(FileExistsError):
        SynthesisRun(spark, witness.model()).run(tickets, outputs)
    assert not witness.items()


def test_interrupted_run_resumes_from_last_save_point(
    spark, tickets, outputs, tmp_path, witness
):
    state_dir = str(tmp_path / "state")
    settings = ModelSettings(save_points=3)
    last_bucket_ids = sorted_column_values(
        tickets.filter("pmod(xxhash64(record_id), 3) = 2"), "record_id"
    )
    failing_model = ModelSpy(tmp_path).model(fail_on=f"disk n{last_bucket_ids[-1]}\\n")
    with pytest.raises(Exception, match="went away"):
        SynthesisRun(spark, failing_model, settings, state=state_dir).run(
            tickets, outputs
        )
    write_tree(
        tmp_path / "state" / "gate" / "_pending-stopped",
        {"part-0.parquet": "half written"},
    )

    assert astuple(
        SynthesisRun(spark, witness.model(), state=state_dir).run(tickets, outputs)
    ) == (30, 10, 20, 10)
    assert prompted_incident_numbers(witness, "gate_verdict") == last_bucket_ids
    assert sorted_column_values(
        spark.read.parquet(outputs.accepted), "sys_id"
    ) == sorted(f"id{n}" for n in range(0, 30, 3))

    mtimes_before = snapshot_mtimes(tmp_path)
    rerun = SynthesisRun(spark, witness.model(), state=state_dir)
    assert astuple(rerun.run(tickets, replace(outputs, overwrite=True))) == (
        30,
        10,
        20,
        10,
    )
    assert snapshot_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="other tickets"):
        rerun.run(tickets.filter("record_id > 0"), replace(outputs, overwrite=True))


def test_changing_threshold_reuses_saved_scores(
    spark, tickets, outputs, tmp_path, witness
):
    first_run = SynthesisRun(spark, ModelSpy(tmp_path).model())
    first_run.run(tickets, outputs)
    for threshold, accepted_count in ((60, 20), (75, 10)):
        rerun = SynthesisRun(
            spark,
            witness.model(),
            ModelSettings(threshold=threshold),
            state=first_run.state,
        )
        rerun.run(tickets, replace(outputs, overwrite=True))
        assert [
            spark.read.parquet(path).count()
            for path in (outputs.accepted, outputs.rejected)
        ] == [accepted_count, 30 - accepted_count]
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([], list(range(1, 30, 3)))


def test_run_on_shard_files_preserves_duplicate_lines(spark, outputs, tmp_path):
    line = json.dumps(make_ticket(1) | {"source_path": "p"})
    shards_dir = write_tree(
        tmp_path / "shards",
        {"a.jsonl": f"{line}\n{{cut\n\n{line}\n{json.dumps(make_ticket(2))}"},
    )
    log_df = table(
        spark,
        "model_replies",
        [
            make_reply_row(1, "p", "gate", make_gate_reply(70)),
            make_reply_row(2, "p", "qa", make_qa_reply()),
        ],
    )
    assert astuple(
        SynthesisRun(spark, RecordedModel(log_df)).run(shards_dir, outputs)
    ) == (3, 2, 1, 2)
    limited_report = SynthesisRun(spark, RecordedModel(log_df)).run(
        shards_dir, replace(outputs, overwrite=True), limit=2
    )
    assert astuple(limited_report) == (2, 2, 0, 2)


def test_retries_only_tickets_with_unparseable_replies(
    spark, tickets, tmp_path, witness
):
    def load_model():
        return lambda requests: [
            '{"score": 90' if "disk n7\\n" in json.dumps(r) else "{}" for r in requests
        ]

    dead_letter_dir = str(tmp_path / "unsettled")
    results_df = gate_with_retries(
        tickets, witness.model(load_model), dead_letter_dir, max_attempts=3
    )
    assert sorted_column_values(results_df, "attempts") == [1] * 29 + [3]
    assert prompted_incident_numbers(witness, "gate_verdict") == sorted(
        [*range(30), 7, 7]
    )
    assert sorted_column_values(spark.read.parquet(dead_letter_dir), "last_reply") == [
        '{"score": 90'
    ]


def test_trace_reports_prompts_and_missing_incidents(spark, witness, docs, caplog):
    lines_df = table(
        spark,
        "shard_lines",
        [
            ("s", n, json.dumps(make_ticket(n, **fields_with_score(10, n))))
            for n in range(3)
        ],
    )
    lookups = [
        (0, "INC1", True),
        (1, " INC1", None),
        (2, "INC2", False),
        (3, "INC9", True),
    ]
    trace_df = trace(
        table(spark, "incident_lookups", lookups), lines_df, witness.model(), docs=docs
    )
    rows = collect_rows(trace_df.orderBy("lookup_id"))
    assert [row["found"] for row in rows] == [True, True, True, False]
    assert [row["qa_ran"] for row in rows] == [True, False, False, False]
    assert (
        prompted_incident_numbers(witness, "gate_verdict"),
        prompted_incident_numbers(witness, "qa_record"),
    ) == ([1, 2], [1])
    assert rows[0]["gate_messages"][1]["content"] in witness.prompts("gate_verdict")
    assert [rows[0]["qa_messages"][1]["content"]] == witness.prompts("qa_record")
    assert rows[1]["qa_raw"] is None and rows[2]["docs_chunks"] == [
        "Page — Disks",
        "Page — Tapes",
    ]
    assert "1 lookups" in caplog.text


def test_merge_ignores_stale_and_duplicate_records(spark, tmp_path, witness):
    dataset = CurrentDataset(spark, str(tmp_path / "dataset"))
    newer_records = [
        make_record(1, at=make_timestamp(9), sys_id="a", **fields_with_score(10, 1)),
        make_record(2, at=make_timestamp(9), sys_id="b", **fields_with_score(80, 2)),
    ]
    older_records = [
        make_record(number, sys_id=sys_id, **fields_with_score(80, number))
        for number, sys_id in enumerate("abc", 3)
    ]
    for batch in (newer_records, older_records, newer_records):
        dataset.merge(table(spark, "ticket_records", batch), witness.model())
    assert sorted_column_values(dataset.read(), "incident_number") == ["INC2", "INC5"]
    assert prompted_incident_numbers(witness, "gate_verdict") == [1, 2, 5]


def test_rejects_saved_state_after_shard_is_rewritten(
    spark, outputs, tmp_path, witness
):
    def run_synthesis(score):
        shards_dir = write_tree(
            tmp_path / "shards",
            {"a.jsonl": json.dumps(make_ticket(1, **fields_with_score(score, 1)))},
        )
        job = SynthesisRun(spark, witness.model(), state=str(tmp_path / "state"))
        return astuple(job.run(shards_dir, replace(outputs, overwrite=True)))

    assert run_synthesis(80) == run_synthesis(80) == (1, 1, 0, 1)
    with pytest.raises(ValueError, match="other tickets"):
        run_synthesis(10)
    assert prompted_incident_numbers(witness, "gate_verdict") == [1]


def test_merge_runs_gate_and_qa_generation_in_separate_tasks(spark, tickets, tmp_path):
    marker_dir = tmp_path / "tasks"
    marker_dir.mkdir()

    def generate_and_record_task(requests):
        stage = json.loads(requests[0]["response_schema"])["title"]
        (marker_dir / f"{TaskContext.get().taskAttemptId()}.{stage}").touch()
        return load_stand_in()(requests)

    dataset = CurrentDataset(spark, str(tmp_path / "dataset"))
    dataset.merge(tickets, BatchedModel(lambda: generate_and_record_task))
    assert len({marker.stem for marker in marker_dir.iterdir()}) == len(
        list(marker_dir.iterdir())
    )
    assert dataset.read().count() == 10
