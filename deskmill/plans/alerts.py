"""Saved search alerts: each poll of a catalog stores the hits that its searches have not already reported.

A poll commits its hits, the searches it ran and the catalog version atomically, so an interrupted poll reports nothing
and the next one misses nothing. Searches included in the previous poll run incrementally, reading only the records
added since then and the indexes that cover them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.locations import Location
from deskmill.operators.search import HIT_COLUMNS, search_digest
from deskmill.plans.catalog import TicketCatalog
from deskmill.session import reliable_checkpoint
from deskmill.sinks.commits import CommitLog

LOG = logging.getLogger(__name__)

_HITS_SCHEMA = "poll int, search_id bigint, shard string, line_no bigint, incident_number string, short_description string"
_ANSWERED_SCHEMA = "search_id bigint, digest string"


@dataclass(frozen=True)
class PollReport:
    """Counts of new searches, continued searches and saved hits for one poll."""

    poll: int
    new_searches: int
    continued_searches: int
    hits: int


class SearchAlerts:
    """Polls of one ``catalog``, stored in ``folder`` and numbered from 1. Ticket titles are not redacted."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog: TicketCatalog
    ) -> None:
        self._log = CommitLog(spark, folder)
        self._catalog = catalog
        self._polled = Location(spark, catalog.folder).absolute()

    def poll(self, searches: DataFrame) -> PollReport:
        """Run the searches (search_id, query_text) and save their new hits. Search IDs must be unique.

        A search is backfilled with all its hits if it was absent from the previous poll or its conditions changed,
        ignoring case, whitespace and word order. Records from a re-ingested shard count as new.
        """
        last_poll = self._log.last()
        version = self._catalog.version()
        metadata = self._log.notes(last_poll)
        if not version:
            raise FileNotFoundError(f"{self._polled} holds no catalog.")
        if metadata.get("catalog", self._polled) != self._polled:
            raise ValueError(
                f"These alerts follow another catalog, {metadata['catalog']}."
            )

        previous_searches = self._log.read_inside(
            [last_poll] if last_poll else [], "searches", _ANSWERED_SCHEMA
        )
        watermarks = previous_searches.withColumn(
            "since", F.lit(metadata.get("version", 0))
        )
        current = searches.select(
            "search_id", "query_text", search_digest().alias("digest")
        )
        versioned = reliable_checkpoint(
            current.join(watermarks, ["search_id", "digest"], "left").fillna(
                {"since": 0}
            )
        )
        counts = dict(versioned.groupBy("since").count().collect())

        hits = self._log.read_inside([], "hits", _HITS_SCHEMA)
        for since in sorted(counts.keys() - {version}):
            new_hits = self._catalog.search(
                versioned.filter(F.col("since") == since), since=since, as_of=version
            )
            hits = hits.union(new_hits.select(F.lit(last_poll + 1), *HIT_COLUMNS))

        def write(folder: str) -> None:
            hits.write.parquet(f"{folder}/hits")
            versioned.select("search_id", "digest").write.parquet(f"{folder}/searches")

        self._log.commit(
            last_poll + 1, write, {"catalog": self._polled, "version": version}
        )
        num_new = counts.get(0, 0)
        report = PollReport(
            last_poll + 1,
            num_new,
            sum(counts.values()) - num_new,
            self.hits(after=last_poll).count(),
        )
        LOG.info("Polled the catalog: %s", report)
        return report

    def hits(self, after: int = 0) -> DataFrame:
        """Return a snapshot of the hits from polls numbered above ``after``, each with its ``poll`` number."""
        return self._log.read_inside(
            [number for number in self._log.numbers() if number > after],
            "hits",
            _HITS_SCHEMA,
        )
