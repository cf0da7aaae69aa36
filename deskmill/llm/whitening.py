"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

Each partition maintains the spectrum of its vectors with rank-one updates. The spectra are merged by tree aggregation
across Spark stages, and a Rayleigh-Ritz pass over all vectors then removes the accumulated rounding error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.vectors import to_list_array, to_matrix
from deskmill.llm.frames import materialize
from deskmill.llm.spectra import Spectrum
from deskmill.operators.totals import sum_over_batches
from deskmill.sinks.outputs import write_parquet
from deskmill.sources.tables import literal_rows, read_parquet

# A spectrum of this dimension takes 128 MB, which bounds the size of anything collected or broadcast.
MAX_DIMENSION = 4096

_BLOCK_BYTES = 32 << 20
_NODE_SCHEMA = "node int, spectrum binary"
_MODEL_SCHEMA = "component int, vector array<double>, variance double, count long, identity_error double"
# Oversample during refinement to separate the last requested component from those with nearby eigenvalues.
_EXTRA_COMPONENTS = 8


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    finite = F.forall(
        vector,
        lambda entry: F.coalesce(
            F.abs(entry.cast("double")) < float("inf"), F.lit(False)
        ),
    )
    return F.coalesce(finite, F.lit(False))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for batch in filter(len, batches):
        buffer.append(to_matrix(batch["vector"]))
        if sum(matrix.nbytes for matrix in buffer) >= _BLOCK_BYTES:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def compute_spectrum(vectors: DataFrame, dimension: int, fan_in: int = 8) -> Spectrum:
    """Compute the spectrum of a materialized ``vector`` column. Each task merges at most ``fan_in`` partial spectra."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(
            Spectrum.with_points, _iter_blocks(batches), Spectrum.empty(dimension)
        )
        if spectrum.count:
            yield pa.record_batch({"spectrum": [spectrum.to_bytes()]})

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        spectra = (
            Spectrum.from_bytes(serialized.as_py())
            for serialized in siblings.sort_by("node")["spectrum"]
        )
        return pa.table(
            {
                "node": siblings["parent"][:1],
                "spectrum": [reduce(Spectrum.merged, spectra).to_bytes()],
            }
        )

    level = vectors.mapInArrow(aggregate_partition, "spectrum binary").withColumn(
        "node", F.spark_partition_id()
    )
    last_node = vectors.rdd.getNumPartitions() - 1
    while last_node:
        parents = level.withColumn(
            "parent", F.floor(F.col("node") / fan_in).cast("int")
        )
        level = parents.groupBy("parent").applyInArrow(merge_siblings, _NODE_SCHEMA)
        last_node = last_node // fan_in
    (root,) = level.collect()
    return Spectrum.from_bytes(root.spectrum)


def _compute_moments(
    vectors: DataFrame, centre: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the mean, the covariance along the columns of ``axes``, and the total variance in a single pass.

    ``centre`` is subtracted from the vectors before any multiplication and should be close to their mean.
    """
    broadcast = vectors.sparkSession.sparkContext.broadcast(axes)

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch["vector"]) - centre
        projected = centred @ broadcast.value
        return np.concatenate(
            [
                [len(batch), np.square(centred).sum()],
                centred.sum(axis=0),
                (projected.T @ projected).ravel(),
            ]
        )

    sums = sum_over_batches(vectors, compute_batch_sums)
    broadcast.destroy()
    _, (mean_sq_norm,), mean_offset, products = np.split(
        sums / sums[0], [1, 2, 2 + len(centre)]
    )
    covariance = products.reshape(axes.shape[1], axes.shape[1]) - np.outer(
        mean_offset @ axes, mean_offset @ axes
    )
    return (
        centre + mean_offset,
        covariance,
        float(mean_sq_norm - mean_offset @ mean_offset),
    )


@dataclass(frozen=True)
class Whitening:
    """Whitening model: the ``mean`` of ``count`` vectors and unit ``components`` (columns) by descending ``variances``.

    Covariances are normalized by ``count``. ``identity_error`` is the maximum absolute difference between the
    covariance of the whitened training vectors and the identity matrix. ``fitted`` holds the training vectors in a
    ``vector`` column, or is None if the model was loaded from storage.
    """

    fitted: DataFrame | None
    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_components: int,
        column: str = "embedding",
        *,
        distinct: bool = True,
    ) -> Whitening:
        """Fit on all vectors in ``column``. With ``distinct``, deduplicate first so duplicates cannot bias the fit.

        Vectors are excluded if they are null or empty, contain a null or non-finite entry, or don't have the most
        common length (the greater on a tie). Zero-variance directions are dropped, so small inputs give fewer than
        ``n_components`` components and empty input gives none. Each component's largest entry by magnitude is positive,
        and equal variances get an arbitrary orthogonal basis. A dimension above ``MAX_DIMENSION`` raises ValueError.
        """
        if n_components < 1:
            raise ValueError("Ask for at least one component.")
        valid_vectors = df.filter(is_finite(column) & (F.size(column) > 0)).select(
            F.col(column).alias("vector")
        )
        vectors = materialize(valid_vectors.distinct() if distinct else valid_vectors)
        dimension_counts = vectors.groupBy(F.size("vector").alias("dimension")).count()
        count, dimension = dimension_counts.agg(
            F.max(F.struct("count", "dimension"))
        ).first()[0] or (0, 0)
        if not count:
            return cls(vectors, 0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0)
        if dimension > MAX_DIMENSION:
            raise ValueError(
                f"The vectors have {dimension} dimensions, and at most {MAX_DIMENSION} can be whitened."
            )
        train_vectors = vectors.filter(F.size("vector") == dimension)
        points = train_vectors.select(F.col("vector").cast("array<double>"))

        spectrum = compute_spectrum(points, dimension)
        basis, _ = np.linalg.qr(
            spectrum.vectors[:, ::-1][:, : n_components + _EXTRA_COMPONENTS]
        )
        mean, projected_cov, total_variance = _compute_moments(
            points, spectrum.mean, basis
        )
        ritz_values, rotation = np.linalg.eigh(projected_cov)
        noise_floor = dimension * np.finfo(np.float64).eps * total_variance
        leading = np.flatnonzero(ritz_values > max(noise_floor, 0.0))[::-1][
            :n_components
        ]
        axes = basis @ rotation[:, leading]
        variances = ritz_values[leading]
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(leading))])

        _, whitened_cov, _ = _compute_moments(points, mean, axes / np.sqrt(variances))
        error = float(np.abs(whitened_cov - np.eye(len(leading))).max(initial=0.0))
        return cls(train_vectors, count, mean, axes, variances, total_variance, error)

    def save(self, spark: SparkSession, path: str, *, overwrite: bool = False) -> None:
        """Save the model as Parquet so that new vectors can be whitened into the same space.

        Each component is a row with its ``vector`` and ``variance``. Row 0 holds the mean and the total variance.
        """
        axes = enumerate(
            zip((self.mean, *self.components.T), (self.total_variance, *self.variances))
        )
        rows = (
            (index, vector, variance, self.count, self.identity_error)
            for index, (vector, variance) in axes
        )
        write_parquet(
            literal_rows(spark, rows, _MODEL_SCHEMA).coalesce(1),
            path,
            overwrite=overwrite,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by ``save``."""
        table = read_parquet(spark, path, _MODEL_SCHEMA).toArrow().sort_by("component")
        vectors = np.stack(table["vector"].to_numpy())
        variances = table["variance"].to_numpy()
        count, error = (table[name][0].as_py() for name in ("count", "identity_error"))
        return cls(
            None,
            count,
            vectors[0],
            vectors[1:].T,
            variances[1:],
            float(variances[0]),
            error,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(
        self, df: DataFrame, column: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add ``output_col`` with each vector's whitened coordinates, or null for vectors that ``fit`` would exclude.

        No rows are shuffled or dropped, duplicate rows get the same result, and an existing ``output_col`` is replaced.
        """
        if not self.count:
            return df.withColumn(output_col, F.lit(None).cast("array<double>"))
        broadcast = df.sparkSession.sparkContext.broadcast(
            (self.mean, self.components / np.sqrt(self.variances))
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            (mean, projection), not_null = broadcast.value, np.asarray(
                vectors.is_valid()
            )
            coordinates = (
                to_matrix(vectors).reshape(-1, len(mean)) - mean
            ) @ projection
            return to_list_array(
                pa.array(coordinates.ravel()), not_null * projection.shape[1], ~not_null
            )

        is_valid = is_finite(column) & (F.size(column) == len(self.mean))
        return df.withColumn(
            output_col, whiten(F.when(is_valid, F.col(column).cast("array<double>")))
        )

    def by_component(
        self, df: DataFrame, *keep_cols: str, column: str = "embedding"
    ) -> DataFrame:
        """Return one row per vector and one-based ``component``, with ``keep_cols``, ``whitened`` and ``explained``."""
        # With a non-outer explode, Spark infers a filter on the array size, which would evaluate the UDF twice.
        explode_expr = F.posexplode_outer("whitened").alias("component", "whitened")
        exploded = (
            self.apply(df, column)
            .select(*keep_cols, explode_expr)
            .filter("component IS NOT NULL")
        )
        ratios = F.lit(self.explained.tolist()).cast("array<double>")
        return exploded.withColumns(
            {
                "component": F.col("component") + 1,
                "explained": ratios[F.col("component")],
            }
        )
