"""Tests for the review copy, which joins a dataset to its original tickets. The tickets are synthetic."""

import json
from dataclasses import astuple

import pytest

from deskmill.plans.review import write_review_copy
from deskmill.sources.tables import literal_rows
from tests.made_up import make_ticket
from tests.support import snapshot_mtimes, write_tree

QA_SCHEMA = "source_path string, incident_number string, sys_id string, qa_question string, qa_answer string"


def test_joins_first_matching_ticket_regardless_of_nesting_and_counts_unmatched_rows(
    spark, tmp_path
):
    nested_json = '{"source_path":"deep","x":' + "[" * 30_000 + "]" * 30_000 + "}"
    lines = [
        json.dumps(make_ticket(1) | {"source_path": path})
        for path in ("other", " p ", "p")
    ]
    shards = write_tree(
        tmp_path / "shards", {"a.jsonl": "\n".join([*lines, "{cut", nested_json])}
    )
    identifiers = [
        ("p", "INC1", "id1"),
        ("p", "INC1", "id1"),
        ("deep", "", ""),
        ("lost", "INC1", "id1"),
    ]
    literal_rows(
        spark, ((*ids, "Q", "A") for ids in identifiers), QA_SCHEMA
    ).write.parquet(str(tmp_path / "qa"))
    mtimes_before = snapshot_mtimes(tmp_path / "qa")

    assert astuple(
        write_review_copy(spark, str(tmp_path / "qa"), shards, str(tmp_path / "copy"))
    ) == (4, 1)
    rows = sorted(spark.read.parquet(str(tmp_path / "copy")).collect())
    counts = [
        (row.source_path, row.copies, row.line_no, row.other_exports) for row in rows
    ]
    assert counts == [
        ("deep", 1, 4, 0),
        ("lost", 0, None, 3),
        ("p", 2, 1, 1),
        ("p", 2, 1, 1),
    ]
    assert [
        row.original_ticket_json == text for row, text in zip(rows, (nested_json, None))
    ] == [True, True]
    assert snapshot_mtimes(tmp_path / "qa") == mtimes_before


@pytest.mark.parametrize(
    ("output", "error"), [("copy", FileNotFoundError), ("qa/copy", ValueError)]
)
def test_rejects_missing_dataset_and_output_path_inside_dataset(
    spark, tmp_path, output, error
):
    with pytest.raises(error, match="qa"):
        write_review_copy(
            spark,
            str(tmp_path / "qa"),
            str(tmp_path / "shards"),
            str(tmp_path / output),
        )
