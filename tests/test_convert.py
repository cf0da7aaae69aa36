"""Tests for the conversion job on real directories and its filter rules. Tickets and corrupt files are synthetic."""

import gzip
import json
from dataclasses import astuple
from pathlib import Path

import pytest

from deskmill.operators.rules import RuleSet, load_rule_sets, rejection_reasons
from deskmill.plans.convert import ShardFormat, convert_export, read_export
from deskmill.sources.tables import read_table
from tests.made_up import make_timestamp, make_record, make_ticket
from tests.support import sorted_column_values, collect_rows, table, write_tree

DEFAULT_RULES = RuleSet.of([])
FILES = {
    "a/z.json": json.dumps(
        make_ticket(1)
        | {"attachments": [{"file_name": "x"}], "note": ' "\\,#\t\x01\u2028😀 '}
    ),
    "a-1/é +%20:[x].json": json.dumps(make_ticket(2)),
    "_hidden/.dot.json": json.dumps(make_ticket(3)),
    "open.json": json.dumps(make_ticket(4, state="Active")),
    "folder.json/empty.json": "",
    "latin.json": b'{"note": "\xe9"}',
    "notes.txt": json.dumps(make_ticket(5)),
}


def list_shard_files(output_dir):
    return sorted(Path(output_dir).glob("[a-z]*"))


def read_shard_records(output_dir):
    shards = (
        gzip.decompress(p.read_bytes()) if p.suffix == ".gz" else p.read_bytes()
        for p in list_shard_files(output_dir)
    )
    return {
        (record := json.loads(line))["source_path"]: record
        for shard in shards
        for line in shard.splitlines()
    }


@pytest.fixture
def export(tmp_path):
    return write_tree(tmp_path / "the export [1]", FILES)


@pytest.fixture
def many(spark):
    files = [
        (f"{number}.json", make_timestamp(1), json.dumps(make_ticket(number)))
        for number in range(25)
    ]
    return table(spark, "ticket_files", files).coalesce(1)


def test_every_json_file_is_written_rejected_or_quarantined(spark, export, tmp_path):
    output_dir = str(tmp_path / "out [1]")
    quarantine_dir = str(tmp_path / "bad")
    report = convert_export(
        spark, export, output_dir, DEFAULT_RULES, quarantine=quarantine_dir
    )
    assert astuple(report) == (6, 2, 1, 3, len(list_shard_files(output_dir)))
    tickets = read_shard_records(output_dir)
    assert set(tickets) == {"a/z.json", "a-1/é +%20:[x].json", "_hidden/.dot.json"}
    assert tickets["a/z.json"] == make_ticket(1) | {
        "note": ' "\\,#\t\x01\u2028😀 ',
        "source_path": "a/z.json",
    }
    quarantined = sorted(map(tuple, spark.read.parquet(quarantine_dir).collect()))
    assert quarantined == [
        ("folder.json/empty.json", "invalid_json", ""),
        ("latin.json", "unreadable", None),
    ]


@pytest.mark.parametrize("as_table", [False, True])
def test_read_export_respects_limit_and_recursive_options(spark, export, as_table):
    source = (
        table(
            spark, "ticket_files", [(path, make_timestamp(1), "{}") for path in FILES]
        )
        if as_table
        else export
    )
    assert sorted_column_values(read_export(spark, source, limit=2), "path") == [
        "_hidden/.dot.json",
        "a/z.json",
    ]
    assert sorted_column_values(
        read_export(spark, source, recursive=False), "path"
    ) == ["latin.json", "open.json"]


def test_shard_size_prefix_compression_and_absolute_paths(spark, many, tmp_path):
    shard_format = ShardFormat(
        10, prefix="run7", gzip=True, export_root="/data/export/"
    )
    assert (
        convert_export(
            spark, many, str(tmp_path / "out"), DEFAULT_RULES, shard_format
        ).shards
        == 3
    )
    shards = list_shard_files(tmp_path / "out")
    assert all(
        shard.name.startswith("run7-") and shard.name.endswith(".jsonl.gz")
        for shard in shards
    )
    assert sorted(
        gzip.decompress(shard.read_bytes()).count(b"\n") for shard in shards
    ) == [5, 10, 10]
    assert set(read_shard_records(tmp_path / "out")) == {
        f"/data/export/{n}.json" for n in range(25)
    }


def test_existing_output_requires_overwrite_and_is_fully_replaced(
    spark, many, tmp_path
):
    output_dir = write_tree(
        tmp_path / "out", {"old-1.jsonl": '{"source_path": "old"}\n'}
    )
    with pytest.raises(FileExistsError):
        convert_export(spark, many, output_dir, DEFAULT_RULES)
    assert set(read_shard_records(output_dir)) == {"old"}
    convert_export(spark, many, output_dir, DEFAULT_RULES, overwrite=True, limit=1)
    assert set(read_shard_records(output_dir)) == {"0.json"}


@pytest.mark.parametrize("output", ["out", "out/thesis.txt"])
def test_overwrite_does_not_delete_unrelated_files(spark, many, tmp_path, output):
    write_tree(tmp_path / "out", {"old.jsonl": "{}", "thesis.txt": "years of work"})
    with pytest.raises(FileExistsError, match="not just earlier output"):
        convert_export(
            spark, many, str(tmp_path / output), DEFAULT_RULES, overwrite=True
        )
    assert (tmp_path / "out" / "thesis.txt").read_text() == "years of work"


def test_rejects_output_directory_containing_the_export(spark, export, tmp_path):
    with pytest.raises(ValueError, match="separate"):
        convert_export(spark, export, str(tmp_path), DEFAULT_RULES, overwrite=True)


def test_export_without_ticket_files_raises(spark, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        convert_export(
            spark,
            write_tree(tmp_path / "in", {"a.JSON": "{}"}),
            str(output_dir),
            DEFAULT_RULES,
        )
    with pytest.raises(NotADirectoryError):
        convert_export(spark, str(tmp_path / "missing"), str(output_dir), DEFAULT_RULES)
    assert not output_dir.exists()


def test_empty_allowed_states_rejects_all_tickets(spark, many, tmp_path):
    write_tree(tmp_path, {"rules.toml": "[state]\nallowed_states = []"})
    report = convert_export(
        spark, many, str(tmp_path / "out"), str(tmp_path / "rules.toml")
    )
    assert astuple(report) == (25, 0, 25, 0, 0)


def test_each_rule_file_key_validates_its_field(spark, tmp_path):
    (tmp_path / "rules.toml").write_text("""
        state = "not a table"
        date = { min_opened_date = 2021-05-01 }
        close_codes = { allowed = ["Solved", "Both"], rejected = [" BOTH "] }
        contact_types = { allowed = [""], rejected = ["Phone", ""] }
        auto_generated = { reject_if_short_description_matches = ['^re:', 'x*$^'] }
        categories = { rejected = ["Hardware"] }
        resources = { allowed = ["Ülvane"] }
        assignment_groups = { rejected = ["Security"] }
        """)
    valid_fields = {
        "opened_at": "2021-05-01",
        "close_code": "solved ",
        "u_resource": "ÜLVANE",
        "short_description": " ",
    }
    violations = [
        *({"opened_at": value} for value in ("2021-04-30 23:59:59", None)),
        *({"close_code": value} for value in ("Both", "Other", None)),
        {"state": "Active"},
        {"contact_type": "PHONE"},
        {"short_description": "RE: disk"},
        {"category": "hardware", "u_resource": None, "assignment_group": "Security"},
        {},
    ]
    tickets = table(
        spark,
        "ticket_records",
        [
            make_record(n, **valid_fields | violation)
            for n, violation in enumerate(violations)
        ],
    )
    reasons = rejection_reasons(RuleSet.from_toml(tmp_path / "rules.toml")).alias(
        "reasons"
    )
    assert [
        row["reasons"]
        for row in collect_rows(tickets.orderBy("record_id").select(reasons))
    ] == list(map(list, violations))


def test_invalid_regex_error_includes_the_pattern(tmp_path):
    (tmp_path / "rules.toml").write_text(
        "auto_generated.reject_if_short_description_matches = ['(open']"
    )
    with pytest.raises(ValueError, match=r"\(open"):
        RuleSet.from_toml(tmp_path / "rules.toml")


def test_ignores_unknown_and_duplicate_rules(spark, made_up_tables):
    rules = read_table(spark, made_up_tables, "filter_rules")
    unknown_rules = table(
        spark,
        "filter_rules",
        [("strict", "priority", "deny", "1"), ("strict", "state", "max", "z")],
    )
    assert load_rule_sets(rules.union(rules).union(unknown_rules)) == load_rule_sets(
        rules
    )


@pytest.mark.parametrize(
    "options",
    [{"shard_size": 0}, {"prefix": "_hidden"}, {"prefix": "a/b"}, {"prefix": ""}],
)
def test_rejects_invalid_shard_formats(options):
    with pytest.raises(ValueError):
        ShardFormat(**options)
