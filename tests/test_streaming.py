"""Tests that streaming jobs produce correct output when a restart replays the last micro-batch."""

import json
import threading

import pyarrow.parquet as pq
import pytest

from deskmill.operators.rules import RuleSet
from deskmill.plans.convert import convert_export
from deskmill.queries.desk import Desk
from deskmill.queries.export import read_written_tickets
from deskmill.settings import ModelSettings
from deskmill.streaming import dataset, export, replies
from deskmill.streaming.manifest import ExportManifest
from deskmill.streaming.runner import (
    StreamRun,
    read_table_stream,
    replay_table_as_stream,
)
from tests.brute import expected
from tests.brute.desk import BruteForceDesk
from tests.made_up import make_ticket
from tests.support import (
    ModelSpy,
    assert_same_rows,
    sorted_column_values,
    collect_rows,
    write_tree,
)


@pytest.fixture
def desk(spark, made_up_tables):
    return Desk(spark, made_up_tables)


@pytest.fixture(scope="module")
def naive(made_up_tables):
    return BruteForceDesk(made_up_tables)


class CrashingRun(StreamRun):
    """A stream run that fails after writing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream_df, write_batch, **options):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("The power went out.")

        return super().start(stream_df, write_and_crash, **options)


@pytest.fixture
def deliver(spark, made_up_tables, tmp_path):
    """Return a runner that crashes a job on the second half of its input, then adds the first half and restarts it."""

    def run_job(job, *table_names):
        def start_query(run_cls):
            streams = (
                read_table_stream(spark, str(tmp_path / name), name)
                for name in table_names
            )
            return job(
                *streams, run_cls(str(tmp_path / "checkpoint"), state_partitions=2)
            )

        def write_input(make_slice):
            for name in table_names:
                rows = pq.read_table(f"{made_up_tables}/{name}.parquet")
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    rows[make_slice(len(rows) // 2)],
                    tmp_path / name / f"{make_slice(1).start}.parquet",
                )

        write_input(lambda midpoint: slice(midpoint, None))
        with pytest.raises(Exception, match="power went out"):
            start_query(CrashingRun).awaitTermination()
        write_input(lambda midpoint: slice(0, midpoint))
        start_query(StreamRun).awaitTermination()

    return run_job


def test_conversion_stream_recovers_from_crash(spark, desk, naive, deliver, tmp_path):
    shards_dir = str(tmp_path / "shards")
    quarantine_dir = str(tmp_path / "bad")
    deliver(
        lambda files_df, run: export.start_conversion_stream(
            files_df, desk.rules(), shards_dir, quarantine_dir, run
        ),
        "ticket_files",
    )
    assert_same_rows(
        collect_rows(read_written_tickets(spark, shards_dir)),
        expected.convert_ticket_export(naive),
    )
    bad_paths = sorted(row[0] for row in expected.quarantine_bad_files(naive))
    assert (
        sorted_column_values(spark.read.parquet(quarantine_dir), "source_path")
        == bad_paths
    )


def test_progress_stream_recovers_from_crash(spark, desk, naive, deliver, tmp_path):
    counts = export.progress_table(spark, str(tmp_path / "counts"))
    deliver(
        lambda files_df, run: export.start_progress_stream(
            files_df, desk.rules(), counts, run
        ),
        "ticket_files",
    )
    assert_same_rows(
        collect_rows(counts.read()), expected.stream_convert_progress(naive)
    )


def test_synthesis_stream_recovers_from_crash(spark, desk, naive, deliver, tmp_path):
    output_dir = str(tmp_path / "out")
    deliver(
        lambda tickets_df, run: dataset.start_synthesis_stream(
            tickets_df, desk.model, output_dir, run
        ),
        "ticket_records",
    )
    for name, get_expected_rows in (
        ("accepted", naive.accepted),
        ("rejected", naive.rejected),
    ):
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{output_dir}/{name}").drop("commit")),
            get_expected_rows(naive.tickets),
        )


def test_replayed_batch_does_not_repeat_model_calls(naive, deliver, tmp_path, witness):
    output_dir = str(tmp_path / "out")
    deliver(
        lambda tickets_df, run: dataset.start_synthesis_stream(
            tickets_df, witness.model(), output_dir, run
        ),
        "ticket_records",
    )
    assert len(witness.prompts("gate_verdict")) == len(naive.tickets)
    assert len(witness.prompts("qa_record")) == sum(
        row[3] for row in expected.stub_model_scores(naive)
    )


def test_outage_during_qa_generation_does_not_repeat_gate_calls(
    spark, made_up_tables, naive, tmp_path, witness
):
    (tmp_path / "in").mkdir()
    pq.write_table(
        pq.read_table(f"{made_up_tables}/ticket_records.parquet"),
        tmp_path / "in" / "all.parquet",
    )

    def run_stream(model):
        tickets_df = read_table_stream(spark, str(tmp_path / "in"), "ticket_records")
        output_dir = str(tmp_path / "out")
        stream_run = StreamRun(str(tmp_path / "checkpoint"))
        dataset.start_synthesis_stream(
            tickets_df, model, output_dir, stream_run, ModelSettings(threshold=0)
        ).awaitTermination()

    with pytest.raises(Exception, match="went away"):
        run_stream(ModelSpy(tmp_path).model(fail_on="qa_record"))
    run_stream(witness.model())
    assert (
        len(witness.prompts("gate_verdict")),
        len(witness.prompts("qa_record")),
    ) == (0, len(naive.tickets))


def test_index_stream_recovers_from_crash(desk, naive, deliver):
    index = desk.stored_index()
    deliver(
        lambda changes_df, run: dataset.start_index_stream(changes_df, index, run),
        "doc_changes",
    )
    chunks_df = index.stored_chunks().select(
        "path", "position", "section_heading", "text", "embedding", "change_id"
    )
    assert_same_rows(collect_rows(chunks_df), expected.stream_docs_index(naive))


@pytest.mark.parametrize(
    ("make_table", "job", "names", "wanted"),
    [
        (
            replies.latest_replies_table,
            replies.track_latest_replies,
            [],
            expected.stream_latest_replies,
        ),
        (
            replies.gate_monitor_table,
            replies.monitor_gate,
            [],
            expected.stream_gate_monitor,
        ),
        (
            replies.unanswered_table,
            replies.track_unanswered,
            ["ticket_records"],
            expected.stream_unanswered_tickets,
        ),
    ],
)
def test_reply_log_streams_recover_from_crash(
    spark, naive, deliver, tmp_path, make_table, job, names, wanted
):
    target_table = make_table(spark, str(tmp_path / "table"))
    deliver(
        lambda *args: job(*args[:-1], target_table, args[-1]), *names, "model_replies"
    )
    assert_same_rows(collect_rows(target_table.read()), wanted(naive))


def test_streaming_conversion_matches_batch_including_hidden_and_empty_files(
    spark, tmp_path
):
    def run_conversion(checkpoint):
        files_df = ExportManifest(spark, input_dir, f"{shards_dir}/_files").files()
        run = StreamRun(str(tmp_path / checkpoint))
        export.start_conversion_stream(
            files_df, RuleSet.of([]), shards_dir, quarantine_dir, run
        ).awaitTermination()

    input_dir, shards_dir, quarantine_dir, batch_shards_dir, batch_quarantine_dir = (
        str(tmp_path / name) for name in ("in é", "s1", "b1", "s2", "b2")
    )
    file_batches = [["a/1 +%20é.json", "_2.json"], [".b/c/3.json", "a/.4.json"]]
    for number, paths in enumerate(file_batches):
        invalid_files = {
            f"empty{number}.json": "",
            f"_latin{number}.json": b"\xe9",
            f"{number}.json.tmp": "{}",
        }
        write_tree(
            tmp_path / "in é",
            dict.fromkeys(paths, json.dumps(make_ticket(number), indent=1))
            | invalid_files,
        )
        run_conversion("checkpoint")
    convert_export(
        spark,
        input_dir,
        batch_shards_dir,
        RuleSet.of([]),
        quarantine=batch_quarantine_dir,
    )
    assert sorted_column_values(
        read_written_tickets(spark, shards_dir), "source_path"
    ) == sorted(file_batches[0] + file_batches[1])
    assert_same_rows(
        collect_rows(read_written_tickets(spark, shards_dir)),
        collect_rows(read_written_tickets(spark, batch_shards_dir)),
    )
    assert spark.read.parquet(quarantine_dir).count() == 4
    assert_same_rows(
        collect_rows(spark.read.parquet(quarantine_dir).drop("commit")),
        collect_rows(spark.read.parquet(batch_quarantine_dir)),
    )
    with pytest.raises(FileExistsError, match="another checkpoint"):
        run_conversion("other")


def test_running_stream_discovers_new_files(spark, tmp_path):
    manifest = ExportManifest(
        spark, write_tree(tmp_path / "in", {"1.json": ""}), str(tmp_path / "files")
    )
    seen_paths = []

    def record_paths(batch_df, _):
        seen_paths.extend(sorted_column_values(batch_df, "path"))
        write_tree(tmp_path / "in", {"_2.json": ""})
        if len(seen_paths) == 2:
            raise RuntimeError("Seen enough.")

    query = StreamRun(str(tmp_path / "checkpoint"), "1 second").start(
        manifest.files(), record_paths
    )
    timeout_timer = threading.Timer(120, query.stop)
    timeout_timer.start()
    with pytest.raises(Exception, match="Seen enough"):
        manifest.follow(query, "1 second")
    timeout_timer.cancel()
    assert seen_paths == ["1.json", "_2.json"]


def test_stored_table_is_replayed_in_multiple_batches(spark, data_dir, tmp_path):
    path = str(data_dir / "sf0.01" / "model_replies.parquet")
    batch_sizes = []
    stream_df = replay_table_as_stream(spark, path, "model_replies")
    StreamRun(str(tmp_path)).start(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert (
        len([size for size in batch_sizes if size]) > 1
        and sum(batch_sizes) == pq.read_metadata(path).num_rows
    )
