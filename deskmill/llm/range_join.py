"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

A cosine similarity of at least ``t`` is equivalent to a distance of at most ``sqrt(2 - 2t)``, the *radius*. Each vector
is a *home vector* of its nearest pivot's Voronoi cell. The line between vectors in two cells crosses the hyperplane
that bisects the pivots. If the vectors match, then by the triangle inequality their distances to that hyperplane, their
*depths*, sum to at most the radius. The nearer one is therefore within half the radius of the boundary, and only such
vectors are copied to the other cell, as *replicas*.

Each cell independently joins its home vectors with each other and with its replicas. Oversized cells are split into
tiles of bounded size. Pruning efficiency depends on the data: uniformly distributed high-dimensional vectors lie near
many boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.functions.vectors import iter_row_slices
from deskmill.llm.components import UnionFind, with_component_ids
from deskmill.llm.frames import join_by_lookup_size, materialize
from deskmill.operators.keyed import join_lookup
from deskmill.operators.ordering import draw
from deskmill.session import broadcast_value

Arrays = tuple[np.ndarray, ...]

# Unit vectors are quantized to this step so their dot products are exact regardless of summation order. All tasks
# then agree on which of two vectors is nearer the boundary, and no match is double-counted or missed.
_QUANTIZATION_STEP = 2.0**-24
_ROWS_PER_BATCH = 256
# Maximum number of elements in the pivot matrix. Beyond this, cells grow and are split into more blocks.
_MAX_PIVOT_ELEMENTS = 4 << 20
# A tile holds _GUEST_BLOCKS blocks of replicas with up to _NARROW dimensions, and fewer blocks at higher dimensions.
_GUEST_BLOCKS, _NARROW = 8, 64
_HOME_CELL_ORIGIN = -1
_CELL_ASSIGNMENT_SCHEMA = "home int, visited array<int>"
_TILE_RESULT_SCHEMA = "node long, parent long, links long"


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _scale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by powers of two to avoid overflow when squared, and their L2 norms."""
    vectors = np.asarray(vectors, np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=-1))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    (left, left_norms), (right, right_norms) = _scale_with_norms(
        left
    ), _scale_with_norms(right)
    return (left * right).sum(axis=-1) / (left_norms * right_norms)


def to_quantized_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length and round them to the quantization step."""
    scaled, norms = _scale_with_norms(vectors)
    return (
        np.rint(scaled / (norms[..., None] * _QUANTIZATION_STEP)) * _QUANTIZATION_STEP
    )


def _quantization_error_bound(dim: int) -> float:
    """Return a strict upper bound on the quantization error in the distance or cosine between two unit vectors."""
    return 2 * _QUANTIZATION_STEP * math.sqrt(dim)


@dataclass(frozen=True)
class Pivots:
    """Unit vectors whose Voronoi cells partition the space, and the cosine similarity ``threshold`` for a match.

    ``points`` has the largest dimension of any input vector. Vectors with fewer dimensions are treated as zero-padded.
    """

    points: np.ndarray
    threshold: float

    @classmethod
    def draw(cls, vectors: DataFrame, threshold: float, cell_size: int) -> Pivots:
        """Sample one pivot per ``cell_size`` distinct ``vectors`` by hash, up to a fixed memory limit."""
        count, dim = vectors.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        n_pivots = max(1, min(math.ceil(count / cell_size), _MAX_PIVOT_ELEMENTS // dim))
        sampled = [
            row.embedding
            for row in draw(
                vectors.select("embedding"), n_pivots, count, "embedding"
            ).collect()
        ]
        padded = np.array(
            [np.pad(vector, (0, dim - len(vector))) for vector in sampled]
        ).reshape(-1, dim)
        return cls(to_quantized_unit_vectors(padded), threshold)

    @property
    def radius(self) -> float:
        """The maximum distance between matching unit vectors, allowing for quantization error."""
        return math.sqrt(2 - 2 * self.threshold) + _quantization_error_bound(
            self.points.shape[1]
        )

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's home cell and a boolean mask of the cells it must be replicated to."""
        similarities = unit_vectors @ self.points[:, : unit_vectors.shape[1]].T
        home_cells = similarities.argmax(axis=1)
        squared_norms = np.einsum("ij,ij->i", self.points, self.points)
        pivot_distances = np.sqrt(
            squared_norms[home_cells, None]
            + squared_norms
            - 2 * self.points[home_cells] @ self.points.T
        )
        is_replica = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= self.radius / 2 * pivot_distances
        )
        is_replica[np.arange(len(home_cells)), home_cells] = False
        return home_cells, is_replica


def _assign_cells(
    batches: Iterator[pa.RecordBatch], pivots: Pivots
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["width"].to_numpy()
        for dim_batch in (batch.filter(dims == dim) for dim in np.unique(dims)):
            for chunk in (
                dim_batch[row_slice]
                for row_slice in iter_row_slices(len(dim_batch), len(pivots.points))
            ):
                home_cells, is_replica = pivots.place(
                    to_quantized_unit_vectors(_to_matrix(chunk["embedding"]))
                )
                offsets = np.append(0, is_replica.sum(axis=1).cumsum())
                cells = np.nonzero(is_replica)[1]
                replica_cells = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), cells.astype(np.int32)
                )
                yield chunk.append_column(
                    "home", pa.array(home_cells, pa.int32())
                ).append_column("visited", replica_cells)


def replicate_to_tiles(
    vectors: DataFrame, pivots: Broadcast, block_size: int
) -> DataFrame:
    """Replicate each vector to every tile that needs it. ``origin`` is a replica's home cell, or -1 for a home vector.

    A tile holds one ``block`` of a ``cell``'s home vectors and one group (``party``) of its replicas. Vectors from the
    cell's earlier blocks also count as replicas. Vectors of different dimensions never share a tile.
    """
    with_dim = vectors.select(
        "node", "copies", "embedding", F.size("embedding").alias("width")
    )
    schema = StructType(
        [*with_dim.schema, *StructType.fromDDL(_CELL_ASSIGNMENT_SCHEMA)]
    )
    assigned = materialize(
        with_dim.mapInArrow(
            lambda batches: _assign_cells(batches, pivots.value), schema
        )
    )
    cell_rows = assigned.withColumn(
        "cell", F.explode(F.array_append("visited", F.col("home")))
    ).drop("visited")

    is_home_cell = F.col("cell") == F.col("home")
    replica_blocks = F.ceil(
        _GUEST_BLOCKS * _NARROW / F.greatest("width", F.lit(_NARROW))
    )
    n_blocks = F.ceil(F.count_if(is_home_cell) / block_size).alias("blocks")
    n_replica_groups = F.ceil(F.count("*") / (block_size * replica_blocks)).alias(
        "parties"
    )
    cells = materialize(
        cell_rows.groupBy("width", "cell")
        .agg(n_blocks, n_replica_groups)
        .filter(F.col("blocks") > 0)
    )
    home_cells = cells.select(
        "width", F.col("cell").alias("home"), F.col("blocks").alias("home_blocks")
    )
    n_cells = cells.count()
    cell_rows = join_by_lookup_size(
        join_by_lookup_size(cell_rows, home_cells, n_cells, ["width", "home"]),
        cells,
        n_cells,
        ["width", "cell"],
        "inner",
    )

    # Keep replicas from the same block in one group, since a tile computes its home vectors' depths once per origin.
    home_block = F.pmod(F.xxhash64("node"), F.col("home_blocks"))
    replica_group = F.pmod(F.xxhash64("home", home_block), F.col("parties"))
    is_home_block = is_home_cell & (F.col("block") == home_block)
    target_blocks = F.sequence(
        F.when(is_home_cell, home_block).otherwise(0), F.col("blocks") - 1
    )
    target_groups = F.when(
        is_home_block, F.sequence(F.lit(0), F.col("parties") - 1)
    ).otherwise(F.array(replica_group))
    origin = (
        F.when(is_home_block, _HOME_CELL_ORIGIN)
        .otherwise(F.col("home"))
        .alias("origin")
    )
    replicated = cell_rows.withColumn("block", F.explode(target_blocks)).withColumn(
        "party", F.explode(target_groups)
    )
    return replicated.select(
        "width", "cell", "block", "party", origin, "node", "copies", "embedding"
    )


def _sort_by_depth(
    rows: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(depths)
    return rows[order], depths[order]


def _iter_candidate_ranges(
    tile: pa.Table, unit_vectors: np.ndarray, pivots: Pivots
) -> Iterator[Arrays]:
    """For each origin in a tile, yield its rows, the home rows, and the start and end of each row's candidate range.

    A home vector is compared with subsequent home vectors, only in the first replica group's tile. A replica is
    compared with home vectors at a greater depth but within the radius; those at a smaller depth are replicated to its
    cell instead. Ties are handled by the higher-numbered cell. Within one cell all depths are 0, so a replica from
    another block is compared with every home vector. Later ranges are nested within earlier ones.
    """
    cell = tile["cell"][0].as_py()
    origins = tile["origin"].to_numpy()
    home_rows = np.flatnonzero(origins == _HOME_CELL_ORIGIN)
    if tile["party"][0].as_py() == 0:
        yield home_rows, home_rows, np.arange(len(home_rows)) + 1, np.full(
            len(home_rows), len(home_rows)
        )
    home_vectors = unit_vectors[home_rows]
    for origin in np.unique(origins[origins != _HOME_CELL_ORIGIN]):
        axis = pivots.points[cell] - pivots.points[origin]
        replica_rows = np.flatnonzero(origins == origin)
        scaled_radius = pivots.radius * np.linalg.norm(axis)
        axis = axis[: unit_vectors.shape[1]]
        sorted_home_rows, home_depths = _sort_by_depth(home_rows, home_vectors @ axis)
        replica_rows, replica_depths = _sort_by_depth(
            replica_rows, unit_vectors[replica_rows] @ -axis
        )
        starts = np.searchsorted(
            home_depths, replica_depths, "left" if origin <= cell else "right"
        )
        yield replica_rows, sorted_home_rows, starts, np.searchsorted(
            home_depths, scaled_radius - replica_depths, "right"
        )


def _iter_matching_pairs(tile: pa.Table, pivots: Pivots) -> Iterator[Arrays]:
    """Yield a tile's matching row pairs in bounded batches. Each pair is found by exactly one tile."""
    vectors = _to_matrix(tile["embedding"].combine_chunks())
    unit_vectors = to_quantized_unit_vectors(vectors)
    error_bound = _quantization_error_bound(vectors.shape[1])
    for rows, home_rows, starts, ends in _iter_candidate_ranges(
        tile, unit_vectors, pivots
    ):
        for offset in range(0, len(rows), _ROWS_PER_BATCH):
            range_rows = home_rows[starts[offset] : ends[offset]]
            cosines = (
                unit_vectors[rows[offset : offset + _ROWS_PER_BATCH]]
                @ unit_vectors[range_rows].T
            ).ravel()
            candidates = np.flatnonzero(cosines >= pivots.threshold - error_bound)
            if not len(candidates):
                continue
            row_idx = offset + candidates // len(range_rows)
            home_idx = starts[offset] + candidates % len(range_rows)
            left = rows[row_idx]
            right = home_rows[home_idx]
            is_match = home_idx >= starts[row_idx]
            borderline = np.flatnonzero(
                is_match & (cosines[candidates] < pivots.threshold + error_bound)
            )
            for chunk in (
                borderline[row_slice]
                for row_slice in iter_row_slices(len(borderline), vectors.shape[1])
            ):
                is_match[chunk] = (
                    _cosine_similarities(vectors[left[chunk]], vectors[right[chunk]])
                    >= pivots.threshold
                )
            yield left[is_match], right[is_match]


def _join_tile(tile: pa.Table, pivots: Pivots) -> pa.Table:
    """Return the match count and union-find root (``parent``) of each vector that has a match in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    union_find = UnionFind(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for left, right in _iter_matching_pairs(tile, pivots):
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        union_find.unite(left, right)
    return pa.table(
        {"node": nodes, "parent": nodes[union_find.roots], "links": match_counts}
    ).filter(match_counts > 0)


def group_near_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_size: int = 8192
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``) connected by a float64 cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its own).

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing. Vectors of different
    dimensions never match. Duplicate rows match each other, but a shared id alone is not a match. ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored, and empty input gives empty output.
    Vectors are never truncated. Matches are counted within tiles, so a dense group's pairs are never materialized.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    rows = embeddings.select("vec_id", "embedding")
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = rows.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    distinct = valid.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    vectors = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    pivots = broadcast_value(
        embeddings.sparkSession,
        Pivots.draw(vectors, threshold, max(1, block_size // 2)),
    )
    tiles = replicate_to_tiles(vectors, pivots, block_size).groupBy(
        "width", "cell", "block", "party"
    )
    tile_results = materialize(
        tiles.applyInArrow(
            lambda tile: _join_tile(tile, pivots.value), _TILE_RESULT_SCHEMA
        )
    )
    match_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_ids(vectors, tile_results).join(
        match_counts, "node", "left"
    )

    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return join_lookup(rows, components, ["embedding"]).select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
