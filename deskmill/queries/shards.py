"""Queries on the raw JSONL in shard_lines: reading, browsing, searching and tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.text import trim, trim_long
from deskmill.operators.browse import format_details, format_listing, with_search_fields
from deskmill.operators.records import look_up, parse_lines, with_embedded_ticket
from deskmill.operators.search import HIT_COLUMNS, run_searches
from deskmill.plans.alerts import SearchAlerts
from deskmill.plans.catalog import TicketCatalog
from deskmill.plans.trace import TRACE_COLUMNS, trace
from deskmill.queries.desk import Desk
from deskmill.schemas import QA_COLUMNS


def scan_shard_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each shard record's layout and top-level keys. Blank and malformed lines are skipped."""
    return Desk(spark, tables).records.select(
        "shard",
        "line_no",
        trim(jsontext.read("document", "source_path")).alias("source_path"),
        F.when(jsontext.is_object("document", "incident_fields"), "nested")
        .otherwise("flat")
        .alias("layout"),
        jsontext.keys("document").alias("top_level_keys"),
    )


def canonical_ticket_json(spark: SparkSession, tables: str) -> DataFrame:
    """Serialize each full record as canonical JSON, so that equal tickets produce identical strings."""
    canonical_json = jsontext.canonicalize_json(
        trim_long(F.col("line")), F.col("document")
    ).alias("original_ticket_json")
    return Desk(spark, tables).records.select("shard", "line_no", canonical_json)


def ticket_raw_view(spark: SparkSession, tables: str) -> DataFrame:
    """Pretty-print each full record as JSON with sorted keys, to inspect fields that the detail view omits."""
    pretty_json = jsontext.pretty_print_json(
        trim_long(F.col("line")), F.col("document")
    ).alias("raw_view")
    return Desk(spark, tables).records.select("shard", "line_no", pretty_json)


def search_index(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the searchable fields and a combined lowercase search text from both nested and flat records."""
    return with_search_fields(Desk(spark, tables).records).drop("line", "document")


def search_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the records that match each saved search."""
    desk = Desk(spark, tables)
    return run_searches(with_search_fields(desk.records), desk.table("saved_searches"))


def ticket_list_lines(spark: SparkSession, tables: str) -> DataFrame:
    """List all records, numbered in file order, each with a fixed-width one-line summary."""
    return format_listing(with_search_fields(Desk(spark, tables).records))


def ticket_details(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's detail view: its main fields, its descriptions and both threads."""
    return format_details(Desk(spark, tables).records)


def lookup_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the match count and the location of the first match for each requested incident number."""
    desk = Desk(spark, tables)
    return look_up(desk.table("incident_lookups").drop("force_qa"), desk.records)


def unpack_embedded_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the original ticket embedded as JSON in flat records. Unparseable values are kept as text."""
    key = "original_ticket_json"
    records = Desk(spark, tables).records.filter(
        jsontext.read("document", key, "variant").isNotNull()
    )
    unpacked = with_embedded_ticket(
        records, jsontext.read_lossless(F.col("line"), F.col("document"), key)
    )
    return unpacked.select(
        "shard", "line_no", "kind", "top_level_keys", "number", "ticket_json"
    )


def _query_catalog(catalog: TicketCatalog, desk: Desk, run: int) -> DataFrame:
    hits_by_kind = {
        "search": catalog.search(desk.table("saved_searches")),
        "lookup": catalog.look_up(desk.table("incident_lookups")),
    }
    output_columns = (
        "shard",
        "line_no",
        "list_index",
        "incident_number",
        "short_description",
    )
    search_hits, lookup_hits = (
        hits.selectExpr(
            f"{run} AS run",
            f"'{kind}' AS request_kind",
            f"{kind}_id AS request_id",
            *output_columns,
        )
        for kind, hits in hits_by_kind.items()
    )
    return search_hits.union(lookup_hits)


def serve_ticket_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog the uncompressed shards, then the compressed ones, and run all searches and lookups after each load."""
    desk = Desk(spark, tables)
    catalog = TicketCatalog(spark, desk.scratch("catalog"))
    catalog.extend(desk.lines, suffixes=(".jsonl",))
    first_run_hits = _query_catalog(catalog, desk, run=1)
    catalog.extend(desk.lines)
    return first_run_hits.union(_query_catalog(catalog, desk, run=2))


def withdraw_catalog_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog all shards, remove the uncompressed ones from the catalog, and run all searches and lookups on it."""
    desk = Desk(spark, tables)
    catalog = TicketCatalog(spark, desk.scratch("catalog"))
    catalog.extend(desk.lines)
    catalog.keep_only(desk.lines, suffixes=(".jsonl.gz",))
    return _query_catalog(catalog, desk, run=1).drop("run")


def erase_catalog_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Compact a catalog of the uncompressed shards, erasing the requested incidents, then add the rest and search it.

    The result is the same as if the shards had never contained those incidents.
    """
    desk = Desk(spark, tables)
    original, compacted = (
        TicketCatalog(spark, desk.scratch(name)) for name in ("catalog", "compacted")
    )
    original.extend(desk.lines, suffixes=(".jsonl",))
    original.compact_into(compacted.folder, erase=desk.table("incident_lookups"))
    compacted.extend(desk.lines)
    return compacted.search(desk.table("saved_searches")).select(
        *HIT_COLUMNS, "list_index"
    )


def standing_search_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Poll the saved searches after loading the uncompressed, then the compressed shards. No hit is reported twice."""
    desk = Desk(spark, tables)
    catalog = TicketCatalog(spark, desk.scratch("catalog"))
    alerts = SearchAlerts(spark, desk.scratch("alerts"), catalog)
    for suffix in (".jsonl", ".jsonl.gz"):
        catalog.extend(desk.lines, suffixes=(suffix,))
        alerts.poll(desk.table("saved_searches"))
    return alerts.hits()


def catalog_ticket_details(spark: SparkSession, tables: str) -> DataFrame:
    """Return the detail view of each requested incident's first record, read from a catalog instead of the shards."""
    desk = Desk(spark, tables)
    catalog = TicketCatalog(spark, desk.scratch("catalog"))
    catalog.extend(desk.lines)
    return format_details(parse_lines(catalog.lines_of(desk.table("incident_lookups"))))


def trace_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Trace the requested incidents through context, retrieval, gate and synthesis. Missing incidents are logged."""
    desk = Desk(spark, tables)
    traced = trace(
        desk.table("incident_lookups"),
        desk.lines,
        desk.model,
        desk.settings,
        desk.handbook,
    )
    return traced.filter("found").select(
        "lookup_id", *TRACE_COLUMNS, "qa_ran", *QA_COLUMNS
    )
