"""Sum a fixed-size array of statistics over all rows, for iterative model fitting."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_FAN_IN = 8


def _sum_and_serialize(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    buffer = io.BytesIO()
    np.save(buffer, sum(arrays))
    yield pa.record_batch({"total": [buffer.getvalue()]})


def _deserialize_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.load(io.BytesIO(value.as_py()))
        for batch in batches
        for value in batch["total"]
    )


def sum_over_batches(
    df: DataFrame,
    compute_stats: Callable[[pa.RecordBatch], np.ndarray],
    collected: int = _FAN_IN,
) -> np.ndarray:
    """Sum ``compute_stats`` over all Arrow batches of a checkpointed DataFrame.

    Per-partition sums are combined by tree aggregation, so at most ``collected`` arrays are collected
    to the driver, regardless of the number of partitions.
    """
    num_partitions = df.rdd.getNumPartitions()
    sums = df.mapInArrow(
        lambda batches: _sum_and_serialize(map(compute_stats, batches)), "total binary"
    )
    while num_partitions > collected:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        sums = sums.repartition(num_partitions).mapInArrow(
            lambda batches: _sum_and_serialize(_deserialize_arrays(batches)),
            "total binary",
        )
    return sum(_deserialize_arrays(sums.toArrow().to_batches()))
