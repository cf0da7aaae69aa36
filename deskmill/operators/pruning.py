"""Exact top-k search over a large index, pruning the cells that cannot contain a query's results.

Vectors are clustered into cells with precomputed radii. A query first searches its nearest cell, where the k-th best
score sets a lower bound. The triangle inequality gives each other cell an upper bound, and those below it are pruned.
If few cells remain, queries are replicated to them. Otherwise a sweep scans the cells, shuffling each query only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.nearest import (
    SAMPLES_PER_CENTROID,
    compute_score_upper_bounds,
    assign_nearest_cells,
    estimate_centroids,
)
from deskmill.functions.vectors import (
    iter_row_slices,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from deskmill.operators.keyed import top_per_key
from deskmill.operators.ordering import draw
from deskmill.operators.sweeps import sweep_cells
from deskmill.operators.tiles import search_in_tiles, vector_bytes
from deskmill.session import MAX_BROADCAST_BYTES, reliable_checkpoint
from deskmill.sources.tables import literal_rows

# Smaller cells prune more, and larger ones are searched faster.
_CELLS_PER_TILE = 2
# Sentinel radius for an empty cell.
_UNUSED = -1.0


def cells_needed(vector_bytes: int, tile_bytes: int) -> int:
    """Return the number of cells for an index of the given size."""
    return (
        math.ceil(_CELLS_PER_TILE * vector_bytes / tile_bytes)
        if vector_bytes > tile_bytes
        else 1
    )


@dataclass(frozen=True)
class Cells:
    """The centroid, radius (maximum angle from the centroid to a member vector) and size in bytes of each cell.

    ``longest`` is the maximum vector norm across all cells.
    """

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    longest: float = 0.0

    @classmethod
    def around(cls, centres: np.ndarray | None) -> Cells:
        """Create empty cells from the given centroids, or a single cell without a centroid if None."""
        centres = np.zeros((1, 0), np.float32) if centres is None else centres
        return cls(
            centres,
            np.full(len(centres), _UNUSED, np.float32),
            np.zeros(len(centres), np.int64),
        )

    @classmethod
    def fit(cls, vectors: DataFrame, count: int, width: int, num_cells: int) -> Cells:
        """Fit empty cells to ``count`` vectors of ``width`` bytes each. Only a bounded sample is collected."""
        if min(count, num_cells) <= 1:
            return cls.around(None)
        sample_size = min(
            SAMPLES_PER_CENTROID * num_cells, MAX_BROADCAST_BYTES // width
        )
        sample = draw(
            vectors.select("chunk_id", "embedding"), sample_size, count, "chunk_id"
        ).toArrow()
        return cls.around(
            estimate_centroids(
                normalize_rows(to_matrix(sample["embedding"].combine_chunks())),
                num_cells,
            )
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Add each embedding's nearest ``cell``, its ``angle`` to that centroid and its norm as ``length``."""
        if len(self.centres) == 1:
            return rows.withColumns(
                {"cell": F.lit(0), "angle": F.lit(0.0), "length": F.lit(0.0)}
            )
        centres = rows.sparkSession.sparkContext.broadcast(self.centres)

        @F.arrow_udf("cell int, angle float, length float")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            points = to_matrix(embeddings)
            fields = *assign_nearest_cells(points, centres.value), np.linalg.norm(
                points, axis=1
            )
            return pa.StructArray.from_arrays(fields, ["cell", "angle", "length"])

        return rows.withColumn("place", assign_cells("embedding")).select(
            *rows.columns, "place.*"
        )

    def covering(self, assigned_df: DataFrame) -> Cells:
        """Return a copy with the radii, sizes and maximum norm updated to include the vectors in ``assigned_df``."""
        cell_stats = (
            assigned_df.groupBy("cell")
            .agg(F.max("angle"), F.max("length"), vector_bytes())
            .toArrow()
        )
        cell_ids, angles, norms, added_bytes = (
            column.to_numpy() for column in cell_stats.columns
        )
        radii = self.radii.copy()
        sizes = self.sizes.copy()
        radii[cell_ids], sizes[cell_ids] = (
            np.maximum(radii[cell_ids], angles),
            sizes[cell_ids] + added_bytes,
        )
        return Cells(self.centres, radii, sizes, float(norms.max(initial=self.longest)))

    def promising(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every other ``cell`` whose upper bound is at least its ``floor``, if it has one."""
        nonempty = np.flatnonzero(self.radii != _UNUSED).astype(np.int32)
        max_norm = self.longest
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(
            (nonempty, self.centres[nonempty], self.radii[nonempty])
        )

        @F.arrow_udf("array<int>")
        def find_candidate_cells(
            embeddings: pa.Array, nearest_cells: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            points = to_matrix(embeddings)
            nearest_cells = nearest_cells.to_numpy()
            min_scores = min_scores.fill_null(-math.inf).to_numpy()
            (cells, centres, radii), candidate_lists = broadcast_cells.value, []
            for row_slice in iter_row_slices(len(points), len(cells)):
                upper_bounds = compute_score_upper_bounds(
                    points[row_slice], centres, radii, max_norm
                )
                is_candidate = (upper_bounds >= min_scores[row_slice, None]) & (
                    cells != nearest_cells[row_slice, None]
                )
                candidate_lists.append(
                    to_list_array(
                        pa.array(cells[np.nonzero(is_candidate)[1]]),
                        is_candidate.sum(axis=1),
                    )
                )
            return pa.concat_arrays(candidate_lists)

        probes = queries.withColumn(
            "cell", F.explode_outer(find_candidate_cells("embedding", "cell", "floor"))
        )
        return probes.filter("cell IS NOT NULL")


@dataclass(frozen=True)
class CellIndex:
    """A clustered vector index. ``members`` returns (chunk_id, embedding, cell) for at least the probed cells."""

    cells: Cells
    members: Callable[[DataFrame], DataFrame]
    tile_bytes: int

    @classmethod
    def of(cls, vectors: DataFrame, tile_bytes: int) -> CellIndex:
        """Cluster vectors (chunk_id, embedding) into a session-scoped index."""
        vectors = reliable_checkpoint(vectors)
        count, width = vectors.agg(F.count("*"), F.max(F.size("embedding")) * 4).first()
        num_cells = cells_needed(count * width, tile_bytes)
        cells = (
            Cells.fit(vectors, count, width, num_cells)
            if num_cells > 1
            else Cells.around(None)
        )
        assigned_df = (
            reliable_checkpoint(cells.place(vectors))
            if len(cells.centres) > 1
            else cells.place(vectors)
        )
        return cls(cells.covering(assigned_df), lambda probes: assigned_df, tile_bytes)

    def search(self, queries: DataFrame, top_k: int) -> DataFrame:
        """Return the exact top-k vectors for each query (query_key, embedding), in the ``search_in_tiles`` schema."""
        assigned_df = reliable_checkpoint(
            self.cells.place(queries).select("query_key", "embedding", "cell")
        )
        if len(self.cells.centres) == 1:
            return self._visit(assigned_df, top_k)
        initial_hits = reliable_checkpoint(self._visit(assigned_df, top_k))
        min_scores = initial_hits.filter(F.col("rank") == top_k).select(
            "query_key", F.col("score").alias("floor")
        )
        other_hits = self._search_other_cells(
            reliable_checkpoint(assigned_df.join(min_scores, "query_key", "left")),
            top_k,
        )
        return top_per_key(
            initial_hits.drop("rank").unionByName(other_hits),
            ["query_key"],
            [F.desc("score"), "chunk_id"],
            top_k,
        )

    def _search_other_cells(self, queries: DataFrame, top_k: int) -> DataFrame:
        spark = queries.sparkSession
        probes = self.cells.promising(queries)
        max_norm = self.cells.longest
        probe_counts = dict(probes.groupBy("cell").count().collect())
        # A sweep shuffles each query once, so replicate queries only if that shuffles no more rows.
        if sum(probe_counts.values()) <= queries.count():
            return self._visit(reliable_checkpoint(probes), top_k).drop("rank")
        broadcast_cells = spark.sparkContext.broadcast(
            (self.cells.centres, self.cells.radii)
        )

        def compute_cell_bounds(points: np.ndarray, cell: int) -> np.ndarray:
            centres, radii = broadcast_cells.value
            return compute_score_upper_bounds(
                points, centres[[cell]], radii[[cell]], max_norm
            ).ravel()

        probed_cells = self._sizes(spark, probe_counts)
        return sweep_cells(
            queries,
            self.members(probed_cells),
            probed_cells,
            top_k,
            self.tile_bytes,
            compute_cell_bounds,
        )

    def _sizes(self, spark: SparkSession, cells: Iterable[int]) -> DataFrame:
        nonempty_sizes = (
            (cell, int(self.cells.sizes[cell]))
            for cell in cells
            if self.cells.sizes[cell]
        )
        return literal_rows(spark, nonempty_sizes, "cell int, vector_bytes bigint")

    def _visit(self, probes: DataFrame, top_k: int) -> DataFrame:
        sizes = self._sizes(probes.sparkSession, range(len(self.cells.centres)))
        return search_in_tiles(
            probes,
            self.members(probes),
            top_k,
            len(self.cells.centres),
            self.tile_bytes,
            sizes,
        )
