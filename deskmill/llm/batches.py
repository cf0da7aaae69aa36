"""Calling Python helpers on rows that travel in Arrow batches, without holding a batch of long texts twice."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


def rows_in(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch as tuples, made one at a time."""
    return (tuple(value.as_py() for value in row) for row in zip(*batch.columns))


def slice_by_size(rows: Sliceable, sizes: pa.Array, limit: int) -> Iterator[Sliceable]:
    """Consecutive parts of an array or batch, whose ``sizes`` add up to at most ``limit`` beside the first."""
    turns = np.cumsum(sizes.to_numpy()) // limit
    _, firsts, counts = np.unique(turns, return_index=True, return_counts=True)
    return (rows.slice(first, count) for first, count in zip(firsts, counts))


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    """Tuples as batches of up to ``size`` rows."""
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.record_batch([list(column) for column in zip(*some)], schema)


def make_scalar_udf(
    function: Callable[..., Any], returns: str
) -> Callable[..., Column]:
    """A column function that calls ``function`` on each row's values."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def on_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            (function(*(value.as_py() for value in row)) for row in zip(*columns)),
            arrow_kind,
        )

    return F.arrow_udf(on_batch, kind)
