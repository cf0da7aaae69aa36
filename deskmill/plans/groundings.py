"""Store each ticket's top-k documentation chunks and keep them exact as the documentation changes.

After an edit, each ticket is scored only against the changed pages, because no other chunk can have overtaken its
lowest-ranked stored hit. The result is exact unless the ticket lost a hit and found no replacement at least as good.
Only those tickets need a full index search.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.retrieval import VectorIndex, ranked_hits
from deskmill.plans.index import DocsIndex
from deskmill.plans.saved_cells import QUOTED_COLUMNS, SavedIndex, to_search_entries
from deskmill.session import reliable_checkpoint
from deskmill.settings import DEFAULT_SETTINGS
from deskmill.sinks.commits import CommitLog

LOG = logging.getLogger(__name__)

_HIT_FIELDS = {
    "chunk_id": "string",
    "path": "string",
    "position": "int",
    "text_digest": "string",
    "score": "double",
}
_STORED_SCHEMA = (
    "record_id bigint, embedding array<float>, "
    f"hits array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _HIT_FIELDS.items())}, previous_rank: int>>"
)


@dataclass(frozen=True)
class RegroundingReport:
    """Counts of ``records`` processed by an update and of those that needed a full index search (``anew``)."""

    records: int
    anew: int


def _project_hits(hits: Column | str) -> Column:
    return F.transform(
        hits, lambda hit: F.struct(*(hit[name].alias(name) for name in _HIT_FIELDS))
    )


def _hit_sort_key(hit: Column) -> Column:
    """Return a key that sorts hits by descending score, then by chunk_id."""
    return F.struct(
        (-hit["score"]).alias("distance"), hit["chunk_id"].alias("chunk_id")
    )


def _with_previous_ranks(rows: DataFrame) -> DataFrame:
    """Set each hit's ``previous_rank`` to the rank of the first ``earlier`` hit with the same path and text."""

    def add_previous_rank(hit: Column) -> Column:
        matches = F.transform(
            "earlier",
            lambda prev: (prev.path == hit.path)
            & (prev.text_digest == hit.text_digest),
        )
        return hit.withField(
            "previous_rank",
            F.nullif(F.array_position(matches, True), F.lit(0)).cast("int"),
        )

    return rows.select(
        "record_id",
        "embedding",
        F.transform(_project_hits("hits"), add_previous_rank).alias("hits"),
    )


class Groundings:
    """Groundings retrieved from ``index`` and stored in ``folder``. Each write is one atomic commit.

    ``limits`` are passed to ``VectorIndex``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: DocsIndex,
        top_k: int = DEFAULT_SETTINGS.top_k,
        **limits: int,
    ) -> None:
        self._folder = folder
        self._index = index
        self._top_k = top_k
        self._limits = limits
        self._log = CommitLog(spark, folder, _STORED_SCHEMA)

    def exists(self) -> bool:
        return self._log.last() > 0

    def add(self, titles: DataFrame) -> None:
        """Retrieve groundings for records (record_id, short_description) and upsert them by record_id.

        Existing groundings are updated first. A title that the encoder cannot embed has no groundings.
        """
        if self.exists():
            self.update()
        saved_index = self._index.prepare_search(**self._limits).without_quotes()
        embedded = self._index.encoder.with_embedding(
            titles, F.col("short_description")
        )
        retrieved = saved_index.with_hits(
            embedded.select("record_id", "embedding"), self._top_k
        )
        upserts = _with_previous_ranks(
            retrieved.withColumn("earlier", F.slice("hits", 1, 0))
        )
        retained = (
            self._stored().join(titles.select("record_id"), "record_id", "left_anti")
            if self.exists()
            else None
        )
        self._commit(
            upserts if retained is None else upserts.unionByName(retained), saved_index
        )

    def update(self) -> RegroundingReport:
        """Refresh all groundings against the current index, reusing the stored title embeddings."""
        previous = self._stored().withColumnRenamed("hits", "earlier")
        metadata = self._log.notes(self._log.last())
        if metadata["encoder"] != (fingerprint := self._index.encoder.fingerprint()):
            raise ValueError(
                f"{self._folder} was made with the encoder {metadata['encoder']}, not with {fingerprint}."
            )
        saved_index = self._index.prepare_search(**self._limits).without_quotes()
        if metadata == self._notes(saved_index):
            return RegroundingReport(0, 0)
        if (metadata["fit"], metadata["top_k"]) == (
            saved_index.edition.fit,
            self._top_k,
        ):
            reranked = reliable_checkpoint(
                self._revised(previous, self._index.changed_since(metadata["version"]))
            )
        else:
            reranked = previous.withColumns(
                {"hits": F.col("earlier"), "is_sure": F.isnull("embedding")}
            )

        report = RegroundingReport(
            *reranked.agg(F.count("*"), F.count_if(~F.col("is_sure"))).first()
        )
        rows = _with_previous_ranks(reranked.filter("is_sure"))
        if report.anew:
            recomputed = saved_index.with_hits(
                reranked.filter("NOT is_sure").drop("hits"), self._top_k
            )
            rows = rows.union(_with_previous_ranks(recomputed))
        self._commit(rows, saved_index)
        LOG.info("Updated the groundings: %s", report)
        return report

    def read(self) -> DataFrame:
        """Return one row per record and grounding: ``rank``, ``path``, ``position``, ``score`` and ``previous_rank``.

        ``previous_rank`` is the rank of the same text on the same page before the last update, or null if unranked.
        """
        return ranked_hits(self._stored(), "record_id").drop("chunk_id", "text_digest")

    def _revised(self, previous: DataFrame, changes: DataFrame) -> DataFrame:
        """Compute top-k ``hits`` from unchanged groundings and changed pages. ``is_sure`` marks provably exact results."""
        hit_paths = previous.select(
            "record_id", F.explode("earlier.path").alias("path")
        )
        stale_paths = hit_paths.join(changes.select("path").distinct(), "path").groupBy(
            "record_id"
        )
        with_stale_paths = previous.join(
            stale_paths.agg(F.collect_set("path").alias("lost")), "record_id", "left"
        )
        changed_chunks = VectorIndex(
            to_search_entries(changes).drop(*QUOTED_COLUMNS), **self._limits
        )

        valid_hits = F.filter(
            "earlier",
            lambda hit: F.isnull("lost") | ~F.array_contains("lost", hit["path"]),
        )
        candidates = F.concat(_project_hits(valid_hits), _project_hits("hits"))
        sorted_hits = F.sort_array(
            F.transform(
                candidates, lambda hit: F.struct(_hit_sort_key(hit), hit.alias("hit"))
            )
        )
        top_hits = F.slice(sorted_hits["hit"], 1, self._top_k)
        merged = changed_chunks.with_hits(with_stale_paths, self._top_k).withColumn(
            "hits", top_hits
        )

        kth_hit, previous_kth_hit = (
            F.get(name, self._top_k - 1) for name in ("hits", "earlier")
        )
        meets_cutoff = kth_hit.isNotNull() & (
            _hit_sort_key(kth_hit) <= _hit_sort_key(previous_kth_hit)
        )
        # A previous list with fewer than top_k hits already contained every chunk in the index.
        return merged.withColumn(
            "is_sure", previous_kth_hit.isNull() | meets_cutoff
        ).drop("lost")

    def _stored(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"{self._folder} holds no groundings.")
        return self._log.read([self._log.last()]).drop("commit")

    def _notes(self, saved_index: SavedIndex) -> dict:
        index_metadata = {
            "fit": saved_index.edition.fit,
            "version": saved_index.edition.version,
        }
        return index_metadata | {
            "top_k": self._top_k,
            "encoder": self._index.encoder.fingerprint(),
        }

    def _commit(self, rows: DataFrame, saved_index: SavedIndex) -> None:
        self._log.append(rows, notes=self._notes(saved_index))
