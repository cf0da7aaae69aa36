"""Tests for browsing, auditing and reusing an output dataset. All people, tickets and replies are synthetic."""

import json
from dataclasses import astuple

import pytest

from deskmill.models.chat import RecordedModel
from deskmill.operators.synthesis import with_gate, with_model_input, with_qa
from deskmill.plans.suggest import suggest_answers
from deskmill.reports.audits import detect_account_leaks, audit_faithfulness
from deskmill.reports.outputs import browse_output, get_row_at_index
from deskmill.sources.tables import literal_rows
from tests.made_up import make_reply_row, make_record, make_ticket, make_gate_reply
from tests.support import assert_same_rows, collect_rows, table, write_tree


def test_row_lookup_and_head_match_full_indexed_output(spark, tmp_path):
    rows = [("b", 2), ("a", 9), ("b", 1), ("b", 1), ("c", 0)]
    output_dir = str(tmp_path / "stored")
    literal_rows(spark, rows, "source_path string, score int").write.parquet(output_dir)
    indexed_rows = [(index, *row) for index, row in enumerate(sorted(rows))]
    assert_same_rows(collect_rows(browse_output(spark, output_dir)), indexed_rows)
    assert_same_rows(
        collect_rows(browse_output(spark, output_dir, ["score", "absent"], head=True)),
        [(0, 9), (1, 1), (2, 1)],
    )
    for index in (0, 3, 4):
        assert_same_rows(
            collect_rows(get_row_at_index(spark.read.parquet(output_dir), index)),
            [indexed_rows[index]],
        )
    with pytest.raises(ValueError, match="no row 5"):
        get_row_at_index(spark.read.parquet(output_dir), 5)
    with pytest.raises(FileNotFoundError):
        browse_output(spark, str(tmp_path / "missing"))


def answer_first_ticket(spark, records, answer, tags):
    """Return the tickets and their QA results, where only the first passes the quality gate and is answered."""
    tickets = table(spark, "ticket_records", records)
    source_path = tickets.first().source_path
    qa_reply = json.dumps({"question": "Why?", "answer": answer, "tags": tags})
    reply_rows = [
        make_reply_row(1, source_path, "gate", make_gate_reply(90)),
        make_reply_row(2, source_path, "qa", qa_reply),
    ]
    model = RecordedModel(table(spark, "model_replies", reply_rows))
    return tickets, with_qa(with_gate(with_model_input(tickets), model), model)


def test_account_leak_detection_counts_literal_whole_word_matches_with_overlaps(spark):
    account_names = [" Ann ", "a.a", "x+(y", "李", "bo b", "SYSTEM", "a.c"]
    records = [
        make_record(number, sys_created_by=name)
        for number, name in enumerate(account_names)
    ]
    answer = "ANN, anna, ann_: a.a.a x+(y 李李 system abc"
    tickets, qa_results = answer_first_ticket(
        spark, records, answer, ["bo", "b", "ann", "-ann"]
    )
    leaks = detect_account_leaks(qa_results, tickets).drop(
        "record_id", "incident_number"
    )
    expected_answer_leaks = [
        ("ann", 1, True),
        ("a.a", 2, False),
        ("x+(y", 1, False),
        ("李", 2, False),
    ]
    assert_same_rows(
        collect_rows(leaks),
        [
            *(("qa_answer", *row) for row in expected_answer_leaks),
            ("qa_tags", "ann", 2, True),
        ],
    )


def test_faithfulness_audit_matches_only_whole_ticket_tokens(spark):
    records = [make_record(0, short_description="GCC 12.1 fails with --fast-math.")]
    _, qa_results = answer_first_ticket(
        spark,
        records,
        "Use 12.1. Not 12, --fast or --fast-math... --",
        ["GCC", "Mpi", "mpi"],
    )
    assert_same_rows(
        collect_rows(audit_faithfulness(qa_results)),
        [(0, "INC0", 4, 2, [], ["--fast", "12"], ["mpi"])],
    )


def test_suggestions_exclude_self_matches_and_reuse_stored_embeddings(
    spark, tmp_path, witness, caplog
):
    entries = [
        ("id1", "disk", "own"),
        ("z", "disk?", "late"),
        ("b", "disk!", "early"),
        ("c", "tape", "far"),
    ]
    dataset = literal_rows(
        spark, entries, "sys_id string, qa_question string, qa_answer string"
    )
    dataset.write.parquet(str(tmp_path / "qa"))
    files = {
        f"{number}.json": json.dumps(
            make_ticket(
                number, active=active, short_description="my", description="disk"
            )
        )
        for number, active in enumerate(["false", " TRUE"])
    }
    paths = (
        str(tmp_path / "qa"),
        write_tree(tmp_path / "in", files | {"cut.json": "{"}),
        str(tmp_path / "out"),
    )

    for overwrite in (False, True):
        assert astuple(
            suggest_answers(spark, *paths, witness.encoder(), overwrite=overwrite)
        ) == (1, 1, 3)
    suggestions = spark.read.parquet(f"{paths[2]}/suggestions").select(
        "source_path", "rank", "qa_answer", "score"
    )
    expected_ranking = [(1, "early", 1.0), (2, "late", 1.0), (3, "far", 0.0)]
    assert_same_rows(
        collect_rows(suggestions), [("1.json", *row) for row in expected_ranking]
    )
    assert witness.items().count("tape") == 1 and "first: cut.json" in caplog.text
    with pytest.raises(FileExistsError):
        suggest_answers(spark, *paths, witness.encoder())
