"""Cluster an index into cells of similar chunks with spherical k-means, and search only the nearest cells."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.vectors import (
    find_nearest_centroids,
    sparse_product,
    to_matrix,
    normalize_rows,
)
from deskmill.models.encoders import Encoder
from deskmill.operators.grounding import with_title_hits
from deskmill.operators.ordering import draw
from deskmill.operators.retrieval import VectorIndex, ranked_hits
from deskmill.operators.totals import sum_over_batches
from deskmill.session import MAX_BROADCAST_BYTES, reliable_checkpoint
from deskmill.sinks.outputs import fail_if_exists, write_parquet
from deskmill.sources.tables import literal_rows, read_parquet

LOG = logging.getLogger(__name__)

ASSIGNMENT_SCHEMA = "chunk_id bigint, cell int, similarity double"
# Cells used only to route queries can have a looser convergence tolerance than cells that people inspect.
_SEARCH_TOLERANCE = 0.01
_CALIBRATION_QUERY_COUNT = 1000


@dataclass(frozen=True)
class Clustering:
    """Fitted cells. Chunks are assigned to the nearest row of ``anchors``; ``centres`` are the normalized cell means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, chunks: DataFrame) -> DataFrame:
        """Return each embedded chunk's ``cell`` and its ``similarity`` to that cell's centroid."""
        centres_broadcast = chunks.sparkSession.sparkContext.broadcast(
            (self.anchors, self.centres)
        )

        @F.arrow_udf("cell int, similarity double")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            (anchors, centres), points = centres_broadcast.value, to_matrix(embeddings)
            cells = find_nearest_centroids(points, anchors).ravel()
            return pa.StructArray.from_arrays(
                [cells, (points * centres[cells]).sum(axis=1)], ["cell", "similarity"]
            )

        assignments = chunks.filter("embedding IS NOT NULL").withColumn(
            "place", assign_cells("embedding")
        )
        return assignments.select("chunk_id", "place.*")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the non-empty cells with their ``centre`` and number of ``chunks``."""
        rows = (
            (int(cell), self.centres[cell], int(self.sizes[cell]))
            for cell in np.flatnonzero(self.sizes)
        )
        return literal_rows(
            spark, rows, "cell int, centre array<double>, chunks bigint"
        )


def _aggregate_cells(
    points: DataFrame, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum and count of each cell's embeddings in one pass over the points."""
    anchors_broadcast = points.sparkSession.sparkContext.broadcast(anchors)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["embedding"])
        weights = batch["count"].to_numpy()
        cells = find_nearest_centroids(vectors, anchors_broadcast.value).ravel()
        with_ones = np.column_stack([vectors, np.ones(len(batch))])
        return sparse_product(
            cells,
            np.arange(len(batch)),
            weights,
            with_ones,
            len(anchors_broadcast.value),
        )

    totals = sum_over_batches(points, aggregate_batch)
    anchors_broadcast.destroy()
    return totals[:, :-1], totals[:, -1]


def fit_cells(
    chunks: DataFrame, cell_count: int | None = None, tolerance: float = 0.0004
) -> Clustering:
    """Cluster the chunks' embeddings until reassignment would improve mean similarity by at most ``tolerance``.

    ``cell_count`` defaults to the square root of the number of distinct embeddings. Embeddings are deduplicated
    and weighted by frequency. Initial centroids are sampled by hash, so the result is deterministic.
    """
    points = reliable_checkpoint(
        chunks.filter("embedding IS NOT NULL").groupBy("embedding").count()
    )
    distinct_count, dimension = points.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not distinct_count:
        return Clustering(np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    cell_count = cell_count or math.isqrt(distinct_count - 1) + 1
    if cell_count * dimension * 8 > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{cell_count} centres are too many to broadcast; ask for fewer cells."
        )

    seeds = draw(points, cell_count, distinct_count, "embedding")
    anchors = normalize_rows(
        to_matrix(seeds.toArrow()["embedding"].combine_chunks()).astype(np.float64)
    )
    sums, sizes = _aggregate_cells(points, anchors)
    while True:
        centres = np.where(sizes[:, None] > 0, normalize_rows(sums), anchors)
        next_sums, next_sizes = _aggregate_cells(points, centres)
        # The loop terminates because each iteration must gain more than the tolerance and similarity can't exceed 1.
        if ((next_sums - sums) * centres).sum() <= tolerance * sizes.sum():
            return Clustering(anchors, centres, sizes)
        anchors = centres
        sums = next_sums
        sizes = next_sizes


def cluster_index(
    chunks: DataFrame, output_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Cluster an index, write ``centres`` and ``cells`` under ``output_dir``, and return the stored assignments."""
    spark = chunks.sparkSession
    fail_if_exists(spark, [output_dir], overwrite)
    clustering = fit_cells(chunks)
    write_parquet(
        clustering.describe(spark).coalesce(1),
        f"{output_dir}/centres",
        overwrite=overwrite,
    )
    write_parquet(clustering.assign(chunks), f"{output_dir}/cells", overwrite=overwrite)
    return read_parquet(spark, f"{output_dir}/cells", ASSIGNMENT_SCHEMA)


def _estimate_probe_count(
    sample_queries: DataFrame, chunks: DataFrame, centres: np.ndarray, recall: float
) -> int:
    """Estimate how many cells to probe to reach the target ``recall`` on the sample queries' exact ``hits``."""
    exact_hits = ranked_hits(sample_queries, "embedding")
    pairs = (
        chunks.withColumnRenamed("embedding", "target")
        .join(F.broadcast(exact_hits), "chunk_id")
        .toArrow()
    )
    if not len(pairs):
        return len(centres)
    queries, targets = (
        to_matrix(pairs[name].combine_chunks()) for name in ("embedding", "target")
    )
    target_cells = find_nearest_centroids(targets, centres).ravel()
    probe_counts = [
        np.count_nonzero((scores := centres @ query) >= scores[cell])
        for query, cell in zip(queries, target_cells)
    ]
    return int(np.quantile(probe_counts, recall, method="higher"))


def with_approximate_hits(
    titles: DataFrame,
    chunks: DataFrame,
    encoder: Encoder,
    top_k: int,
    recall: float = 0.96,
) -> DataFrame:
    """Add ``hits`` to titles (record_id, short_description), comparing each only with the chunks of nearby cells.

    The number of cells to probe depends on the data, so it is calibrated: an exact search runs on a sample of the
    tickets, and the probe count is chosen to reach the target ``recall`` on those results.
    """
    vectors = chunks.select("chunk_id", "embedding")
    clustering = fit_cells(vectors, tolerance=_SEARCH_TOLERANCE)
    is_non_empty = clustering.sizes > 0
    centres = clustering.anchors[is_non_empty]
    index = VectorIndex(chunks, centres)
    sample_queries = with_title_hits(
        draw(titles, _CALIBRATION_QUERY_COUNT, titles.count(), "record_id"),
        index,
        encoder,
        top_k,
    )
    # Probe enough cells to return ``top_k`` hits even if they are the smallest ones.
    min_probes = (
        int(np.searchsorted(np.sort(clustering.sizes[is_non_empty]).cumsum(), top_k))
        + 1
    )
    probes = max(
        _estimate_probe_count(sample_queries, vectors, centres, recall), min_probes
    )
    LOG.info("Each title visits %d of %d cells.", probes, len(centres))
    return index.with_hits(
        encoder.with_embedding(titles, F.col("short_description")), top_k, probes
    )
