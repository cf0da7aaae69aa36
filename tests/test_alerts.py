"""Test that saved search alerts report each hit exactly once. All records are synthetic."""

from dataclasses import astuple

import pytest

from deskmill.cli import main
from deskmill.locations import Location
from deskmill.plans.alerts import SearchAlerts
from deskmill.plans.catalog import TicketCatalog
from tests.support import sorted_column_values, write_tree
from tests.test_catalog import searches, make_shard


def collect_alert_hits(alerts, after):
    return sorted(alerts.hits(after).select("search_id", "incident_number").collect())


def test_search_resumes_unless_conditions_change_and_failed_poll_loses_no_hits(
    spark, tmp_path, monkeypatch
):
    catalog = TicketCatalog(spark, str(tmp_path / "catalog"), max_indexes=1)
    alerts = SearchAlerts(spark, str(tmp_path / "alerts"), catalog)
    catalog.extend(write_tree(tmp_path / "shards", {"m.jsonl": make_shard(11, 21)}))
    assert astuple(alerts.poll(searches(spark, "number:inc1 inc", "number:inc1"))) == (
        1,
        2,
        0,
        2,
    )

    catalog.extend(write_tree(tmp_path / "shards", {"a.jsonl": make_shard(12, 22)}))
    edited_df = searches(spark, " INC  Number:INC1", "number:inc2")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Location, "move_to", None)
        alerts.poll(edited_df)
    assert astuple(alerts.poll(edited_df)) == (2, 1, 1, 3)
    assert collect_alert_hits(alerts, after=1) == [
        (0, "INC12"),
        (1, "INC21"),
        (1, "INC22"),
    ]
    assert astuple(alerts.poll(edited_df)) == (3, 0, 2, 0)
    assert astuple(alerts.poll(searches(spark))) == (4, 0, 0, 0)


def test_incremental_search_skips_old_files_and_alerts_reject_other_catalogs(
    spark, tmp_path
):
    catalog = TicketCatalog(spark, str(tmp_path / "catalog"))
    for name, number in (("m", 1), ("a", 2)):
        catalog.extend(
            write_tree(tmp_path / "shards", {f"{name}.jsonl": make_shard(number)})
        )
    assert sorted_column_values(
        catalog.search(searches(spark, None), as_of=1), "incident_number"
    ) == ["INC1"]
    with pytest.raises(ValueError, match="no versions"):
        catalog.search(searches(spark, ""), since=3)

    searches(spark, "").write.parquet(str(tmp_path / "searches"))
    command = [
        "alerts",
        "--searches",
        str(tmp_path / "searches"),
        "--output",
        str(tmp_path / "alerts"),
        "--catalog",
    ]
    catalog.compact_into(other_path := str(tmp_path / "other"))
    assert [
        main([*command, path])
        for path in (str(tmp_path / "none"), catalog.folder, other_path)
    ] == [1, 0, 1]

    # Corrupt the first version's Parquet files so that any attempt to read them fails.
    for file in (tmp_path / "catalog/commit=1").rglob("*.parquet"):
        file.write_text("spoilt")
    hits_df = catalog.search(searches(spark, ""), since=1)
    assert hits_df.select("incident_number", "list_index").collect() == [("INC2", 0)]
