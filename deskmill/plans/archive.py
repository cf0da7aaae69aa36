"""Ticket archive: the latest known version of each ticket, updated incrementally from new exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import trim
from deskmill.operators.export import parse_export_tickets
from deskmill.operators.keyed import latest_per_key
from deskmill.operators.records import parse_lines
from deskmill.operators.tickets import ticket_identity, with_ticket_blocks
from deskmill.schemas import TICKET_BLOCKS
from deskmill.session import cached
from deskmill.sinks.commits import CommitLog, KeyedTable

_ENTRY_SCHEMA = (
    "sys_id string, origin string, record_id bigint, source_path string, state string, sys_updated_on string, "
    "ticket_json string"
)
# Keep the latest update. Ties prefer 'export' over 'archive', then the greater record_id, then the greater path.
_VERSION_ORDER = ("sys_updated_on", "origin", "record_id", "source_path")


def _to_entries(
    tickets: DataFrame, origin: str, record_id: Column, ticket_json: Column
) -> DataFrame:
    return tickets.select(
        ticket_identity().alias("sys_id"),
        F.lit(origin).alias("origin"),
        record_id.cast("bigint").alias("record_id"),
        "source_path",
        *(
            trim(f"incident_fields.{name}").alias(name)
            for name in ("state", "sys_updated_on")
        ),
        ticket_json.alias("ticket_json"),
    )


class TicketArchive:
    """A table keyed by sys_id that stores each full ticket as JSON to preserve unknown fields.

    A merge writes only changed tickets in one atomic commit, so an interrupted merge leaves the archive unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark,
            f"{folder}/tickets",
            f"{_ENTRY_SCHEMA}, change_kind string",
            ["sys_id"],
        )
        self._unidentified = CommitLog(spark, f"{folder}/unidentified", _ENTRY_SCHEMA)

    def load(self, records: DataFrame) -> None:
        """Initialize the archive from a DataFrame of ticket records."""
        ticket_json = F.to_json(F.struct(*TICKET_BLOCKS), {"ignoreNullFields": "false"})
        latest_entries = self._identified(
            _to_entries(records, "archive", F.col("record_id"), ticket_json)
        )
        self._table.replace_all(
            latest_entries.withColumn("change_kind", F.lit("unchanged"))
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert tickets from a raw export that are new or newer than the stored version. No filter rules apply."""
        tickets = with_ticket_blocks(
            parse_export_tickets(files), ["sys_id", "state", "sys_updated_on"]
        )
        with cached(
            _to_entries(tickets, "export", F.lit(None), F.col("content"))
        ) as entries:
            upserts = self._table.newer_than_stored(
                self._identified(entries), _VERSION_ORDER
            )
            change_kind = F.when(F.col("is_new_key"), "inserted").otherwise("updated")
            self._table.upsert(upserts.withColumn("change_kind", change_kind))

    def read(self) -> DataFrame:
        """Return the stored rows. ``change_kind`` is 'inserted' or 'updated' for merged rows, otherwise 'unchanged'."""
        return self._table.read()

    def tickets(self) -> DataFrame:
        """Return the stored tickets, parsed for the model stages, with sys_id as the record ID."""
        lines = (
            self.read()
            .select("sys_id", "source_path", "ticket_json")
            .toDF("record_id", "source_path", "line")
        )
        return with_ticket_blocks(parse_lines(lines)).drop("line", "document")

    def unidentified(self) -> DataFrame:
        """Return the distinct tickets quarantined for a missing sys_id."""
        return self._unidentified.read().drop("commit").distinct()

    def _identified(self, entries: DataFrame) -> DataFrame:
        """Quarantine entries without a sys_id and return the latest entry for each remaining ticket."""
        self._unidentified.append(entries.filter("sys_id = ''"))
        return latest_per_key(
            entries.filter("sys_id != ''"), ["sys_id"], _VERSION_ORDER
        )
