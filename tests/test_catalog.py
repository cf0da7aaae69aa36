"""Tests for building, extending and querying the stored catalog, using synthetic records."""

import gzip
import json
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from deskmill.cli import main
from deskmill.plans import catalog as catalog_module
from deskmill.plans.catalog import TicketCatalog
from deskmill.sources.tables import literal_rows
from tests.made_up import make_ticket
from tests.support import (
    sorted_column_values,
    track_parquet_rows_read,
    snapshot_mtimes,
    table,
    write_tree,
)

RECORD_COUNT = 20_000


def make_shard(*numbers):
    return "".join(json.dumps(make_ticket(number)) + "\n" for number in numbers)


def searches(spark, *queries):
    return table(spark, "saved_searches", enumerate(queries))


def make_lookups(spark, *numbers):
    return table(
        spark,
        "incident_lookups",
        ((lookup_id, number, False) for lookup_id, number in enumerate(numbers)),
    )


def test_extend_ingests_only_new_shards_and_queries_do_not_read_shards(
    spark, tmp_path, monkeypatch
):
    root = write_tree(
        tmp_path / "shards",
        {"m.jsonl.gz": gzip.compress(make_shard(1, 2).encode()), "bad.jsonl": "{cut"},
    )
    catalog = TicketCatalog(spark, str(tmp_path / "catalog"))
    assert astuple(catalog.extend(root)) == (2, 2, 2)

    # Overwrite the ingested shard with invalid gzip data so that any attempt to reread it fails.
    write_tree(
        tmp_path / "shards",
        {
            "m.jsonl.gz": "spoilt",
            "a.jsonl": make_shard(2, 3),
            "z/_b.jsonl": make_shard(4),
        },
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(catalog_module, "posting_lists", None)
        catalog.extend(root)
    before_extend_df = catalog.look_up(make_lookups(spark, "INC2", "INC3"))
    assert astuple(catalog.extend([f"{root}/*.jsonl*", f"{root}/z"])) == (2, 3, 5)
    mtimes = snapshot_mtimes(tmp_path / "catalog")
    assert (
        astuple(catalog.extend(root)) == (0, 0, 5)
        and snapshot_mtimes(tmp_path / "catalog") == mtimes
    )

    write_tree(tmp_path / "shards", {"a.jsonl": "", "z/_b.jsonl": ""})
    assert before_extend_df.select("lookup_id", "shard", "list_index").collect() == [
        (0, f"{root}/m.jsonl.gz", 1)
    ]
    lookup_df = catalog.look_up(
        make_lookups(spark, " INC2 ", "inc2", "", None), whole=True
    )
    assert lookup_df.select("matches", "shard", "line").collect() == [
        (2, f"{root}/a.jsonl", make_shard(2).strip())
    ]
    search_df = catalog.search(searches(spark, " ")).select(
        "list_index", "incident_number"
    )
    assert sorted(search_df.collect()) == list(
        enumerate(["INC2", "INC3", "INC1", "INC2", "INC4"])
    )


def test_index_merge_matches_full_build_and_skips_large_index(spark, tmp_path):
    catalog = TicketCatalog(spark, str(tmp_path / "catalog"), max_indexes=2)
    root = tmp_path / "shards"
    for name, numbers in (("m", range(10, 100)), ("z", [1, 10]), ("a", [2, 1])):
        catalog.extend(write_tree(root, {f"{name}.jsonl": make_shard(*numbers)}))
    assert catalog._indexes(3) == {1: 90, 3: 4}

    lookup_df = catalog.look_up(make_lookups(spark, "INC1", "INC10")).select(
        "lookup_id", "matches", "list_index"
    )
    assert sorted(lookup_df.collect()) == [(0, 2, 1), (1, 2, 2)]
    in_file_order = [f"INC{number}" for number in (2, 1, *range(10, 100), 1, 10)]
    search_df = catalog.search(searches(spark, "number:inc1")).select(
        "list_index", "incident_number"
    )
    assert sorted(search_df.collect()) == [
        hit for hit in enumerate(in_file_order) if hit[1].startswith("INC1")
    ]


def test_withdrawn_shard_is_excluded_and_can_be_reingested_with_new_records(
    spark, tmp_path
):
    catalog = TicketCatalog(spark, str(tmp_path / "catalog"), max_indexes=1)
    shard_dir = tmp_path / "shards"
    root = write_tree(
        shard_dir,
        {
            "a.jsonl": make_shard(1, 2, 2),
            "b.jsonl": make_shard(3, 2),
            "bad.jsonl": "{cut",
        },
    )
    catalog.extend(root)

    def collect_matches():
        lookup_df = catalog.look_up(make_lookups(spark, "INC1", "INC2", "INC4"))
        return sorted(
            lookup_df.select("incident_number", "matches", "list_index").collect()
        )

    shard_paths = [
        f"{root}/a.jsonl",
        f"{root}/a.jsonl",
        f"{root}/bad.jsonl",
        "unknown",
        None,
    ]
    shards_df = literal_rows(spark, zip(shard_paths), "shard string")
    assert astuple(catalog.withdraw(shards_df)) == (2, 3, 2) and collect_matches() == [
        ("INC2", 1, 1)
    ]
    mtimes = snapshot_mtimes(tmp_path / "catalog")
    assert (
        astuple(catalog.withdraw(shards_df)) == (0, 0, 2)
        and snapshot_mtimes(tmp_path / "catalog") == mtimes
    )

    assert astuple(
        catalog.extend(write_tree(shard_dir, {"a.jsonl": make_shard(4, 4, 2)}))
    ) == (2, 3, 5)
    assert collect_matches() == [("INC2", 2, 2), ("INC4", 2, 0)]


def test_cli_drops_missing_shards_and_rereads_overwritten_shards(spark, tmp_path):
    root = write_tree(
        tmp_path / "shards",
        {
            "a.jsonl": make_shard(1),
            "b é+%.jsonl": make_shard(2),
            "_c.jsonl": make_shard(3),
        },
    )
    command = ["catalog", "--catalog", str(tmp_path / "catalog"), "--shards"]
    assert main([*command, root]) == 0
    write_tree(tmp_path / "shards", {"b é+%.jsonl": make_shard(4, 2)})
    assert (
        main(
            [
                *command,
                f"{root}/[b_]*",
                "--drop-missing",
                "--reread",
                f"{root}/b é+%.jsonl",
            ]
        )
        == 0
    )

    catalog = TicketCatalog(spark, str(tmp_path / "catalog"))
    search_df = catalog.search(searches(spark, "")).select(
        "list_index", "incident_number"
    )
    assert sorted(search_df.collect()) == list(enumerate(["INC3", "INC4", "INC2"]))
    assert catalog.look_up(make_lookups(spark, "INC1", "INC2")).select(
        "matches", "line_no"
    ).collect() == [(1, 1)]


def test_compaction_purges_withdrawn_and_erased_records_and_persists_erasures(
    spark, tmp_path
):
    source, compacted, recompacted = (
        TicketCatalog(spark, str(tmp_path / name)) for name in ("old", "new", "newest")
    )
    mismatched_number_line = json.dumps(make_ticket(7) | {"incident_number": "INC2"})
    files = {
        "a.jsonl": make_shard(1),
        "b.jsonl": make_shard(2, 3, 2) + mismatched_number_line + "\n{}",
        "c.jsonl": make_shard(2),
    }
    source.extend(root := write_tree(tmp_path / "shards", files))
    source.keep_only(f"{root}/[bc]*")
    mtimes = snapshot_mtimes(tmp_path / "old")

    assert astuple(
        source.compact_into(
            compacted.folder, make_lookups(spark, " INC2", "INC2", "INC9", "", None)
        )
    ) == (1, 4, 2)
    assert sorted_column_values(
        spark.read.parquet(f"{compacted.folder}/commit=1/records"), "line"
    ) == [make_shard(3).strip(), "{}"]
    assert snapshot_mtimes(tmp_path / "old") == mtimes
    with pytest.raises(FileExistsError):
        source.compact_into(compacted.folder)

    assert (
        main(
            [
                "compact",
                "--catalog",
                compacted.folder,
                "--output",
                recompacted.folder,
                "--incidents",
                "INC4",
            ]
        )
        == 0
    )
    write_tree(tmp_path / "shards", {"d.jsonl": make_shard(9, 4, 5, 2)})
    assert astuple(recompacted.extend(f"{root}/[bcd]*")) == (1, 1, 3)
    lookup_df = recompacted.look_up(
        make_lookups(spark, *(f"INC{number}" for number in range(10)))
    )
    positions_df = lookup_df.select("incident_number", "line_no", "list_index")
    assert sorted(positions_df.collect()) == [("INC3", 1, 0), ("INC5", 2, 2)]


def test_index_merge_bounds_write_amplification():
    indexes, records_written = {}, 0
    for update in range(1000):
        to_merge = (
            catalog_module._select_indexes_to_merge(indexes, 1)
            if len(indexes) >= 16
            else []
        )
        indexes[update] = 1 + sum(map(indexes.pop, to_merge))
        records_written += indexes[update]
    assert (
        len(indexes) <= 16
        and sum(indexes.values()) == 1000
        and records_written < 12 * 1000
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a large catalog where all titles share a common term and one in 7,000 also has a rare term."""
    title = F.when(F.col("id") % 7000 == 5, "allocation of a zebra").otherwise(
        "allocation question"
    )
    number = F.format_string("INC%06d", "id").alias("incident_number")
    line = F.to_json(F.struct(number, title.alias("short_description"))).alias("line")
    shard = F.format_string(
        "%d.jsonl", F.least(F.floor(F.col("id") / 3000), F.lit(4))
    ).alias("shard")
    catalog = TicketCatalog(
        spark, str(tmp_path_factory.mktemp("catalog")), page_rows=128
    )
    catalog.extend(
        spark.range(RECORD_COUNT).select(shard, F.col("id").alias("line_no"), line)
    )
    return catalog


def test_lookup_scans_small_fraction_of_rows(spark, large):
    with track_parquet_rows_read(spark) as rows_read:
        assert sorted_column_values(
            large.look_up(make_lookups(spark, "INC012345", "INC999999")), "list_index"
        ) == [12345]
    assert 0 < rows_read[0] < RECORD_COUNT / 25


def test_search_starts_from_most_selective_ngrams(spark, large):
    with track_parquet_rows_read(spark) as rows_read:
        search_df = large.search(
            searches(spark, "allocation ZEBRA", "allocation zebu", "question z")
        )
        assert sorted(search_df.select("search_id", "list_index").collect()) == [
            (0, 5),
            (0, 7005),
            (0, 14005),
        ]
    assert 0 < rows_read[0] < RECORD_COUNT / 5


def test_requests_exceeding_filter_value_limit_return_same_rows(
    spark, large, monkeypatch
):
    numbers = [f"INC{n:06}" for n in range(0, RECORD_COUNT, 25)]
    expected = list(range(0, RECORD_COUNT, 25))
    assert (
        sorted_column_values(large.look_up(make_lookups(spark, *numbers)), "list_index")
        == expected
    )
    monkeypatch.setattr(catalog_module, "_MAX_NAMED_VALUES", 0)
    assert (
        sorted_column_values(
            large.search(searches(spark, *(f"number:{number}" for number in numbers))),
            "list_index",
        )
        == expected
    )


def test_empty_catalog_returns_no_rows_and_missing_catalog_raises(spark, tmp_path):
    catalog = TicketCatalog(spark, str(tmp_path / "catalog"))
    with pytest.raises(FileNotFoundError):
        catalog.search(searches(spark, ""))
    assert astuple(catalog.extend(table(spark, "shard_lines", []))) == (0, 0, 0)
    assert catalog.search(searches(spark, "")).isEmpty()
