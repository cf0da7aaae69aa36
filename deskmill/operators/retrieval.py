"""Top-k search by inner product over unit vectors, for an index of any size.

An index that is measured to be small is broadcast and searched where the queries are, without a shuffle. A larger
one is searched in tiles, of which a query visits only those that can matter. Both ways give the same result, and both
can confine a query to its nearest cells.
"""

from __future__ import annotations

import logging
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deskmill.functions.nearest import VectorBlockIndex
from deskmill.functions.vectors import (
    find_nearest_centroids,
    row_keys,
    to_list_array,
    to_matrix,
)
from deskmill.operators.keyed import join_lookup, top_per_key
from deskmill.operators.pruning import CellIndex
from deskmill.operators.tiles import TILE_BYTES, search_in_tiles
from deskmill.session import MAX_BROADCAST_BYTES, reliable_checkpoint, broadcast_value

LOG = logging.getLogger(__name__)


def _assign_nearest_cells(
    rows: DataFrame, centres: np.ndarray, count: int
) -> DataFrame:
    """Each row once for every ``cell`` among the ``count`` whose centres are closest to its embedding."""
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def find_cells(embeddings: pa.Array) -> pa.Array:
        cells = find_nearest_centroids(to_matrix(embeddings), shared.value, count)
        return to_list_array(
            pa.array(cells.ravel()), np.full(len(cells), cells.shape[1])
        )

    return rows.withColumn("cell", F.explode_outer(find_cells("embedding")))


def _embedding_key() -> Column:
    """128 bits that stand for an ``embedding`` in shuffles and joins."""
    return F.concat_ws(
        "-", F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.lit(1), "embedding"))
    )


def entry_bytes(chunks: DataFrame) -> Column:
    """What a row of ``chunks`` takes in a broadcast index."""
    carried = [
        F.col(name).cast("string") for name in chunks.columns if name != "embedding"
    ]
    return (
        F.size("embedding") * 4
        + F.octet_length(F.concat_ws("", *carried))
        + 8 * len(carried)
    )


def ranked_hits(found: DataFrame, *columns: str) -> DataFrame:
    """One row per hit: the chosen columns, ``rank`` from 1, and the fields of the hit."""
    # A plain explode would get a filter on the list's size, for which the search would run a second time.
    hits = found.select(
        *columns, F.posexplode_outer("hits").alias("place", "hit")
    ).filter("place IS NOT NULL")
    return hits.select(*columns, (F.col("place") + 1).alias("rank"), "hit.*")


class VectorIndex:
    """Chunks with a unique ``chunk_id`` and an ``embedding``. Their other columns are returned with every hit."""

    def __init__(
        self,
        chunks: DataFrame,
        centres: np.ndarray | None = None,
        *,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        tile_bytes: int = TILE_BYTES,
    ) -> None:
        self._given, self._centres = chunks, centres
        self._max_broadcast_bytes = max_broadcast_bytes
        self._tile_bytes = tile_bytes
        self._carried = {
            name: kind for name, kind in chunks.dtypes if name != "embedding"
        }
        fields = "".join(f"{name}: {kind}, " for name, kind in self._carried.items())
        self._hits_type = f"array<struct<{fields}score: double>>"
        self._broadcasts: dict[int, Broadcast] = {}
        self._cells: dict[int, CellIndex] = {}

    @cached_property
    def _chunks(self) -> DataFrame:
        return self._given.filter("embedding IS NOT NULL")

    @cached_property
    def _facts(self) -> Row:
        size = F.sum(entry_bytes(self._chunks))
        return self._chunks.agg(
            size.alias("size"), F.bit_xor(F.xxhash64("*")).alias("digest")
        ).first()

    @property
    def size_bytes(self) -> int:
        """The measured size of the vectors and carried columns."""
        return self._facts.size or 0

    @property
    def digest(self) -> int | None:
        """A hash of all chunks, in any order."""
        return self._facts.digest

    def with_hits(
        self, rows: DataFrame, top_k: int, probes: int | None = None
    ) -> DataFrame:
        """Add ``hits``: the ``top_k`` chunks closest to ``embedding``, each with its ``score``.

        Scores are rounded to six decimals; the best comes first, and ties go to the lower chunk_id. A row without
        an embedding has an empty list. The search is exact, unless ``probes`` confines it to the chunks around that
        many of the index's centres.
        """
        no_hits = F.array().cast(self._hits_type)
        if not self.size_bytes:
            LOG.warning("The index has no embedded chunk, so nothing is retrieved.")
            return rows.withColumn("hits", no_hits)
        if self.size_bytes <= self._max_broadcast_bytes:
            return rows.withColumn("hits", self._search_in_place(top_k, probes))
        # The rows are needed twice, and may have come out of a model.
        rows = reliable_checkpoint(rows.withColumn("query_key", _embedding_key()))
        queries = (
            rows.filter("embedding IS NOT NULL")
            .select("query_key", "embedding")
            .distinct()
        )
        found = join_lookup(
            rows, self._search_in_tiles(queries, top_k, probes), ["query_key"]
        )
        return found.withColumn("hits", F.coalesce("hits", no_hits)).drop("query_key")

    def _search_in_place(self, top_k: int, probes: int | None) -> Column:
        if top_k not in self._broadcasts:
            table = (
                self._chunks.toArrow()
                .sort_by("chunk_id")
                .combine_chunks()
                .to_batches()[0]
            )
            block = VectorBlockIndex(
                to_matrix(table["embedding"]), top_k, self._centres
            )
            self._broadcasts[top_k] = broadcast_value(
                self._chunks.sparkSession, (block, table.drop_columns("embedding"))
            )
        shared = self._broadcasts[top_k]

        @F.arrow_udf(self._hits_type)
        def search_index(embeddings: pa.Array) -> pa.Array:
            (block, carried), queries = shared.value, to_matrix(embeddings)
            # Repeated titles are searched once.
            _, distinct, copy_of = np.unique(
                row_keys(queries), return_index=True, return_inverse=True
            )
            best = block.search(queries[distinct], probes)
            hits = (
                carried.take(best.vector)
                .append_column("score", pa.array(best.score))
                .to_struct_array()
            )
            # One more, empty list serves the rows without an embedding.
            lists = to_list_array(
                hits, np.bincount(best.query, minlength=len(distinct) + 1)
            )
            chosen = np.full(len(embeddings), len(distinct))
            chosen[np.asarray(embeddings.is_valid())] = copy_of
            return lists.take(chosen)

        return search_index("embedding")

    def _useful_vectors(self, top_k: int) -> DataFrame:
        """Among copies of a vector only the lowest ids can ever be returned."""
        vectors = self._chunks.select("chunk_id", "embedding")
        return top_per_key(vectors, ["embedding"], ["chunk_id"], top_k).drop("rank")

    def _exact_search(
        self, queries: DataFrame, top_k: int
    ) -> tuple[DataFrame, DataFrame]:
        """Each query's best chunk ids, and chunks among which those are."""
        if top_k not in self._cells:
            self._cells[top_k] = CellIndex.of(
                self._useful_vectors(top_k), self._tile_bytes
            )
        return self._cells[top_k].search(queries, top_k), self._chunks

    def _search_in_tiles(
        self, queries: DataFrame, top_k: int, probes: int | None
    ) -> DataFrame:
        if probes:
            visits = reliable_checkpoint(
                _assign_nearest_cells(queries, self._centres, probes)
            )
            stored = reliable_checkpoint(
                _assign_nearest_cells(self._useful_vectors(top_k), self._centres, 1)
            )
            best = search_in_tiles(
                visits, stored, top_k, len(self._centres), self._tile_bytes
            )
            chunks = self._chunks
        else:
            best, chunks = self._exact_search(queries, top_k)
        if len(self._carried) > 1:
            best = best.drop("cell").join(chunks.select(*self._carried), "chunk_id")
        ranked = F.sort_array(
            F.collect_list(
                F.struct("rank", F.struct(*self._carried, "score").alias("hit"))
            )
        )
        return best.groupBy("query_key").agg(ranked["hit"].alias("hits"))
