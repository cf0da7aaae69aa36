"""End-to-end CLI tests from raw files to dataset inspection, using the example config. All input is synthetic."""

import json
from pathlib import Path

import pytest

from deskmill.cli import main
from tests.made_up import make_markdown, make_ticket
from tests.support import write_tree

CONFIG = Path(__file__).parents[1] / "config"
DETAILED_FIELDS = {
    "opened_at": "2024-01-01",
    "description": " ".join(f"w{n}" for n in range(90)) + " ann@example.org",
}
EXPORT_FILES = {
    "1.json": json.dumps(make_ticket(1, **DETAILED_FIELDS)),
    "2.json": json.dumps(
        make_ticket(2, opened_at="2024-01-01", short_description="vpn down")
    ),
    "3.json": json.dumps(make_ticket(3, **DETAILED_FIELDS, category="Hardware")),
    "4.json": "{cut",
}


@pytest.fixture
def run(spark, capsys, tmp_path, made_up_tables):
    """Provide a CLI runner that expands ~ to the test's temporary directory and returns the captured output."""
    write_tree(tmp_path / "export", EXPORT_FILES)
    write_tree(tmp_path / "docs", {"disks.md": make_markdown("Disks", "disk quota")})
    path_aliases = {"~": tmp_path, "CONFIG": CONFIG, "TABLES": made_up_tables}

    def run_command(command, status=0):
        arg_parts = (arg.partition("/") for arg in command.split())
        assert (
            main(
                [
                    f"{path_aliases.get(head, head)}{slash}{rest}"
                    for head, slash, rest in arg_parts
                ]
            )
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


MODEL_ARGS = "--settings CONFIG/model.toml --word-vectors TABLES/word_vectors.parquet"


def test_convert_index_and_synthesize_run_separately(run):
    convert_stats = json.loads(
        run(
            "convert --export ~/export --output ~/shards --rules CONFIG/rules.toml --gzip"
        )
    )
    assert [
        convert_stats[name] for name in ("files", "parse_errors", "filtered", "written")
    ] == [4, 1, 1, 2]
    index_stats = json.loads(run(f"index --docs ~/docs --output ~/index {MODEL_ARGS}"))
    assert index_stats == {"pages": 1, "chunks": 1, "dimension": 64}
    synthesize_cmd = f"synthesize --shards ~/shards --output ~/qa --rejected ~/rejected --index ~/index {MODEL_ARGS}"
    assert json.loads(run(synthesize_cmd)) == {
        "loaded": 2,
        "kept": 1,
        "rejected": 1,
        "accepted": 1,
    }
    assert "exists already" in run(synthesize_cmd, status=1)

    [row] = json.loads(run("inspect --accepted ~/qa --columns qa_answer absent"))
    assert list(row) == ["qa_answer"] and row["qa_answer"].endswith("w89 [EMAIL]")
    assert json.loads(run("inspect --accepted ~/qa --row 0"))[0]["kind"] == "missing"
    assert "no row 1" in run("inspect --accepted ~/qa --row 1", status=1)
    [rejection] = json.loads(run("inspect --rejected ~/rejected"))
    assert list(rejection) == [
        "source_path",
        "quality_score",
        "quality_reason",
        "quality_raw",
    ]
    row_counts = json.loads(run("inspect --accepted ~/qa --rejected ~/rejected"))
    assert sorted(row["row_count"] for row in row_counts) == [1, 1, 2]
    assert "does not exist" in run(
        "inspect --accepted ~/qa --rejected ~/missing", status=1
    )

    run(
        f"refresh-index --index ~/index --changes TABLES/doc_changes.parquet {MODEL_ARGS}"
    )
    trace_output = run(
        f"trace --shards ~/shards --incidents INC2 INC9 --force-qa --index ~/index {MODEL_ARGS}"
    )
    found, missing = json.loads(trace_output)
    assert (found["qa_question"], len(found["docs_chunks"]), missing["found"]) == (
        "vpn down",
        3,
        False,
    )


def test_build_runs_all_jobs_and_is_idempotent_with_overwrite(run):
    build_cmd = f"build --export ~/export --docs ~/docs --output ~/out --rules CONFIG/rules.toml {MODEL_ARGS}"
    first_run = json.loads(run(build_cmd))
    assert (
        first_run["synthesis"]["accepted"] == 1
        and json.loads(run(f"{build_cmd} --overwrite")) == first_run
    )


def test_synthesize_reuses_state_across_limited_full_and_lower_threshold_runs(
    spark, run, tmp_path
):
    write_tree(
        tmp_path / "shards",
        {
            "a.jsonl": "\n".join(EXPORT_FILES.values()),
            "b.jsonl": EXPORT_FILES["1.json"],
        },
    )
    synthesize_cmd = "synthesize --shards ~/shards --output ~/qa --state ~/state --settings ~/model.toml --overwrite"
    for threshold, limit, counts in (
        (70, "--limit 1", [1, 1, 0, 1]),
        (70, "", [4, 3, 1, 3]),
        (1, "", [4, 4, 0, 4]),
    ):
        settings = f"model_source = 'stand-in'\nconcurrency = 2\nsave_points = 2\nquality.score_threshold = {threshold}"
        write_tree(tmp_path, {"model.toml": settings})
        assert list(json.loads(run(f"{synthesize_cmd} {limit}")).values()) == counts
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("state/gate", "state/qa", "qa")
    ] == [4] * 3


def test_search_and_show_read_from_shards(run):
    assert run("search --shards ~/export --query vpn").split() == [
        "1",
        "INC2",
        "Closed",
        "-",
        "vpn",
        "down",
    ]
    assert (
        "state: Closed"
        in json.loads(run("show --shards ~/export --incident INC2"))["facts"]
    )
    assert json.loads(
        run("show --shards ~/export --incident INC2 --raw")
    ) == json.loads(EXPORT_FILES["2.json"])
    assert "INC9" in run("show --shards ~/export --incident INC9", status=1)


def test_watch_commands_stream_input_directories(spark, run, tmp_path, made_up_tables):
    path_args = "--export ~/export --output ~/shards --quarantine ~/bad --checkpoint ~/export-checkpoint"
    run(f"watch-export {path_args} --rules CONFIG/rules.toml --absolute-paths")
    assert f"source_path: {tmp_path}/export/1.json" in run(
        "show --shards ~/shards --incident INC1"
    )

    write_tree(
        tmp_path / "tickets",
        {"1.parquet": Path(made_up_tables, "ticket_records.parquet").read_bytes()},
    )
    run(
        f"watch-tickets --tickets ~/tickets --output ~/out --checkpoint ~/tickets-checkpoint {MODEL_ARGS}"
    )
    assert spark.read.parquet(str(tmp_path / "out" / "results")).count() == 90


def test_runs_query_by_name(run):
    assert json.loads(run("query synthesis_counts --tables TABLES"))[0]["loaded"] == 90
    assert json.loads(run("query flatten_tickets --tables TABLES --output ~/flat")) == {
        "rows": 90
    }


def test_search_show_and_trace_read_from_catalog(run):
    assert (
        json.loads(run("catalog --shards ~/export --catalog ~/catalog"))["records"] == 3
    )
    assert run("search --catalog ~/catalog --query vpn").split() == [
        "1",
        "INC2",
        "Closed",
        "-",
        "vpn",
        "down",
    ]
    assert json.loads(
        run("show --catalog ~/catalog --incident INC2 --raw")
    ) == json.loads(EXPORT_FILES["2.json"])
    [trace] = json.loads(
        run(f"trace --catalog ~/catalog --incidents INC2 --force-qa {MODEL_ARGS}")
    )
    assert trace["qa_question"] == "vpn down"
    assert "holds no catalog" in run("search --catalog ~/missing", status=1)


def test_offline_merge_queues_tickets_and_online_merge_drains_queue(run):
    queued_count = json.loads(
        run("merge --tickets TABLES/ticket_records.parquet --output ~/qa --offline")
    )["queued"]
    report = json.loads(run("queue --output ~/qa --rows 2"))
    assert [row["status"] for row in report["waiting"]] == ["pending_gate"] * 2 and len(
        report["runs"]
    ) == 1
    assert (
        json.loads(run(f"merge --output ~/qa {MODEL_ARGS}"))["answered"]
        == queued_count
        > 0
    )
    assert "no merged dataset" in run(
        f"merge --output ~/missing {MODEL_ARGS}", status=1
    )
