"""Tests for JSONL shard discovery, line numbering and search."""

import gzip
import json

import pytest

from deskmill.locations import Location
from deskmill.operators.browse import with_search_fields
from deskmill.operators.records import parse_lines
from deskmill.operators.search import run_searches
from deskmill.queries.desk import Desk
from deskmill.sources.shards import BROWSABLE_SUFFIXES, read_shard_lines
from tests.brute import expected
from tests.support import (
    assert_same_rows,
    sorted_column_values,
    collect_rows,
    shuffled_columns,
    table,
    write_tree,
)


@pytest.fixture
def root(tmp_path):
    files = {
        "a.jsonl": "a",
        "b.jsonl.gz": gzip.compress(b"b"),
        "c.json": "c",
        "d.jsonl.tmp": "d",
    }
    return write_tree(
        tmp_path / "é +%20", files | {"x/e.jsonl": "e", "x/y/f.jsonl": "f"}
    )


@pytest.mark.parametrize(
    ("inputs", "options", "lines"),
    [
        ([""], {}, "abef"),
        ([""], {"recursive": False}, "ab"),
        ([""], {"suffixes": BROWSABLE_SUFFIXES}, "abcef"),
        (["/b.jsonl.gz", "/x/y", "/[ad].*", "/nothing*"], {}, "abf"),
        (["/**/[aef].jsonl"], {}, "aef"),
        (["/x", "/x/e.jsonl"], {}, "ef"),
    ],
)
def test_reads_files_directories_and_globs(spark, root, inputs, options, lines):
    assert sorted_column_values(
        read_shard_lines(spark, [root + path for path in inputs], **options), "line"
    ) == list(lines)


@pytest.mark.parametrize(
    ("inputs", "options", "lines"),
    [
        ([""], {}, "abcde"),
        ([""], {"recursive": False}, "abc"),
        (["/*.jsonl"], {}, "abc"),
        (["/**/*.jsonl*"], {}, "abcde"),
        (["/_b.jsonl", "/.c.jsonl", "/_b.jsonl"], {}, "bc"),
        (["/_old", "", "/_old/d.jsonl"], {}, "abcde"),
    ],
)
def test_reads_hidden_files_but_skips_uncommitted_output(
    spark, tmp_path, inputs, options, lines
):
    files = {
        "a.jsonl": "a",
        "_b.jsonl": "b",
        ".c.jsonl": "c",
        "_old/d.jsonl": "d",
        "_empty.jsonl": "",
    }
    files |= {
        "x/.é %20/_e.jsonl.gz": gzip.compress(b"e"),
        "_f.txt": "f",
        "_temporary/0/g.jsonl": "g",
    }
    files |= {
        f"_pending-{'0' * 32}/h.jsonl": "h",
        f".x.replaced-{'0' * 32}/i.jsonl": "i",
    }
    root = write_tree(tmp_path / "é +%20", files)
    assert sorted_column_values(
        read_shard_lines(spark, [root + path for path in inputs], **options), "line"
    ) == list(lines)


def test_hidden_and_visible_shards_yield_same_lines_and_line_numbers(spark, tmp_path):
    root = write_tree(
        tmp_path,
        dict.fromkeys(["a.jsonl", "_a.jsonl"], "\ufeffone\r\n\ntwo\u2028\rthree\n"),
    )
    lines = list(enumerate(["one", "", "two\u2028", "three"]))
    expected_rows = [
        (f"{root}/{name}", *line) for name in ("a.jsonl", "_a.jsonl") for line in lines
    ]
    assert_same_rows(collect_rows(read_shard_lines(spark, root)), expected_rows)


@pytest.mark.parametrize(
    ("given", "error"),
    [
        ("/missing", FileNotFoundError),
        ("/d.jsonl.tmp", ValueError),
        ("/z*", FileNotFoundError),
        ("/d*", FileNotFoundError),
    ],
)
def test_invalid_input_paths_raise(spark, root, given, error):
    with pytest.raises(error):
        read_shard_lines(spark, root + given)


def test_line_numbers_are_preserved_when_shard_spans_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "" if number % 7 == 0 else f"line {number}" * (number % 5 + 1)
        for number in range(400)
    ]
    data = "".join(f"{line}\n" for line in lines).encode()
    files = {
        "big.jsonl": data,
        "big.jsonl.gz": gzip.compress(data),
        "one.jsonl": "x\r\n",
    }
    root = write_tree(tmp_path / "é +%20", files)
    expected_rows = [
        (f"{root}/{name}", *line)
        for name in ("big.jsonl", "big.jsonl.gz")
        for line in enumerate(lines)
    ]
    lines_df = read_shard_lines(spark, root)
    assert lines_df.rdd.getNumPartitions() > 8
    assert_same_rows(
        collect_rows(lines_df), [*expected_rows, (f"{root}/one.jsonl", 0, "x")]
    )


def test_changed_input_splits_raise_instead_of_misnumbering_lines(
    spark, tmp_path, configure
):
    lines_df = read_shard_lines(
        spark, write_tree(tmp_path, {"a.jsonl": "line\n" * 400})
    )
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    with pytest.raises(Exception, match="changed while"):
        lines_df.collect()


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_searches_above_inline_limit_match_brute_force(
    spark, tables, brute, max_broadcast_bytes
):
    desk = Desk(spark, tables)
    matches_df = run_searches(
        with_search_fields(desk.records),
        desk.table("saved_searches"),
        0,
        max_broadcast_bytes,
    )
    assert_same_rows(collect_rows(matches_df), expected.search_tickets(brute))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_bulk_search_does_not_shuffle_record_text_per_substring(
    spark, configure, max_broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = table(
        spark,
        "shard_lines",
        [("s", n, json.dumps({"incident_number": f"INC{n:05}"})) for n in range(200)],
    )
    searches = table(
        spark,
        "saved_searches",
        [(n, " " if n % 1000 == 999 else f"inc{n:05}") for n in range(5000)],
    )
    matches_df = run_searches(
        with_search_fields(parse_lines(lines)),
        searches,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert sorted_column_values(matches_df, "search_id") == sorted(
        [*range(200), *[*range(999, 5000, 1000)] * 200]
    )
    assert not [
        columns
        for columns in shuffled_columns(matches_df)
        if {"piece", "search_blob"} <= columns
    ]


@pytest.mark.parametrize(
    ("glob", "lines"),
    [
        ("/{x,y/z}/_*", "ac"),
        ("/[!x]/_?.jsonl", "b"),
        ("/?", "abc"),
        ("/y/{_b,z/_{c,d}}.jsonl", "bc"),
        (r"/\[*", "d"),
    ],
)
def test_globs_match_hidden_shards(spark, tmp_path, glob, lines):
    root = write_tree(
        tmp_path,
        {
            "x/_a.jsonl": "a",
            "y/_b.jsonl": "b",
            "y/z/_c.jsonl": "c",
            "[w]/_d.jsonl": "d",
        },
    )
    assert sorted_column_values(read_shard_lines(spark, root + glob), "line") == list(
        lines
    )


def test_shard_listing_is_not_collected_to_driver(spark, tmp_path, monkeypatch):
    root = write_tree(
        tmp_path, {f"{n % 3}/{'_' * (n % 2)}{n}.jsonl": "x" for n in range(60)}
    )
    df_class, row_counts = type(spark.range(1)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: row_counts.append(len(rows := original_collect(df))) or rows,
    )
    monkeypatch.setattr(df_class, "inputFiles", None)
    monkeypatch.setattr(Location, "_paths_of", None)
    assert read_shard_lines(spark, root).count() == 60 and max(row_counts) == 1
