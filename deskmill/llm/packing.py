"""Bin-pack document chunks into as few fixed-size sequences as possible, using exact fit and then best-fit decreasing.

Chunks of equal length are interchangeable, so planning only needs the length histogram, which has at most
``capacity`` entries for any corpus. The plan is a list of patterns with repeat counts. Spark then numbers the chunks
in length order, and each chunk's row number determines its sequence and offset.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import join_by_lookup_size, materialize
from deskmill.llm.tokens import Vocabulary, tokenize_into_chunks
from deskmill.operators.ordering import sort_by_range, number_rows
from deskmill.sources.tables import literal_rows

# The chunk lengths in one sequence, longest first.
Pattern = tuple[int, ...]

_MAX_PARTS = 3
_SLOT_SCHEMA = "length long, first_number long, pieces long, side_by_side long, first_sequence long, first_offset long"


class _PieceInventory:
    """Tracks the chunks still to be packed, with a subset-sum table for combinations of up to three chunks.

    ``_ways[parts, total]`` counts the ways to reach ``total`` with ``parts`` chunks. At most three chunks per length
    are indexed, since no complement needs more, so an entry is nonzero exactly when its sum is still reachable.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = Counter()
        self._ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` chunks of ``length``, or remove them if ``count`` is negative."""
        delta = min(self.counts[length] + count, _MAX_PARTS) - min(
            self.counts[length], _MAX_PARTS
        )
        self.counts[length] += count
        for _ in range(abs(delta)):
            for parts in (
                range(_MAX_PARTS, 0, -1) if delta > 0 else range(1, _MAX_PARTS + 1)
            ):
                self._ways[parts, length:] += (
                    np.sign(delta) * self._ways[parts - 1, :-length]
                )

    def complement(self, length: int, gap: int) -> list[int] | None:
        """Return the fewest chunk lengths that sum to ``gap``, excluding one chunk of ``length``.

        Returns None if up to three chunks can't fill it. Prefers similar lengths to save short chunks for small gaps.
        """
        self.add(length, -1)
        parts = next(
            (parts for parts in range(_MAX_PARTS + 1) if self._ways[parts, gap]), None
        )
        result = None if parts is None else []
        if parts:
            feasible = np.flatnonzero(
                (self._ways[1, : gap + 1] > 0) & (self._ways[parts - 1, gap::-1] > 0)
            )
            first_lengths = feasible[feasible * parts >= gap].tolist()
            candidates = (
                (first, self.complement(first, gap - first)) for first in first_lengths
            )
            result = next(
                [first, *rest]
                for first, rest in candidates
                if rest is not None and len(rest) < parts
            )
        self.add(length, 1)
        return result


def _pack_exact_fit(
    inventory: _PieceInventory, capacity: int
) -> Iterator[tuple[Pattern, int]]:
    """Yield exact-fit patterns with their maximum repeat counts, consuming ``inventory`` longest chunk first."""
    for length in sorted(inventory.counts, reverse=True):
        while (
            inventory.counts[length]
            and (complement := inventory.complement(length, capacity - length))
            is not None
        ):
            required = Counter([length, *complement])
            repeats = min(
                inventory.counts[chunk_length] // count
                for chunk_length, count in required.items()
            )
            for chunk_length, count in required.items():
                inventory.add(chunk_length, -count * repeats)
            yield tuple(sorted(required.elements(), reverse=True)), repeats


def _pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Pattern, int]]:
    """Place each chunk, longest first, in the smallest gap that fits. Identical sequences are updated as a group."""
    bins: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = bisect_left(bins, (length,))
            gap, pattern, num_bins = (
                bins.pop(best_fit)
                if best_fit < len(bins)
                else (capacity, (), remaining)
            )
            per_bin = min(gap // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                bins,
                (gap - per_bin * length, pattern + (length,) * per_bin, num_filled),
            )
            if pattern and num_bins > num_filled:
                insort(bins, (gap, pattern, num_bins - num_filled))
            remaining -= per_bin * num_filled
    return ((pattern, num_bins) for _, pattern, num_bins in bins)


def plan_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that exactly cover the length histogram ``counts``."""
    inventory = _PieceInventory(counts, capacity)
    exact_fits = list(_pack_exact_fit(inventory, capacity))
    return exact_fits + list(_pack_best_fit_decreasing(inventory.counts, capacity))


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of chunk numbers to sequences and offsets."""
    lengths = sorted(counts)
    next_number = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=0))
    )
    sequence_id = 0
    for pattern, repeats in plan_patterns(counts, capacity):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_number[
                length
            ], per_sequence * repeats, per_sequence, sequence_id, offset
            next_number[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    keep_ids: bool = True,
) -> DataFrame:
    """Return the ``tokenize_into_chunks`` rows with a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Only documents longer than ``capacity`` tokens are split. Null and empty texts take one token, duplicate rows are
    each packed, and empty input gives empty output. Equal-length chunks are placed in id order for determinism.
    Other columns are ignored. If ``keep_ids`` is false, only the layout is computed and no tokens are shuffled.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    chunks = tokenize_into_chunks(documents, vocabulary, capacity, keep_ids)
    # The unique ``serial`` lets range partitioning split duplicate rows across partitions.
    materialized = materialize(
        chunks.withColumn("serial", F.monotonically_increasing_id())
    )
    slots = list(
        _plan_slots(dict(materialized.groupBy("length").count().collect()), capacity)
    )
    ordered = sort_by_range(
        materialized.drop("ids"), "length", "doc_id", "piece", "ids_crc32", "serial"
    )
    numbered = number_rows(ordered, "number").rows
    if keep_ids:
        numbered = numbered.join(materialized.select("serial", "ids"), "serial")
    slot_table = literal_rows(documents.sparkSession, slots, _SLOT_SCHEMA)
    candidates = join_by_lookup_size(
        numbered, slot_table, len(slots), ["length"], "inner"
    )
    index_in_slot = F.col("number") - F.col("first_number")
    return candidates.filter(
        (index_in_slot >= 0) & (index_in_slot < F.col("pieces"))
    ).select(
        *chunks.columns,
        (
            F.col("first_sequence")
            + F.call_function("div", index_in_slot, F.col("side_by_side"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + index_in_slot % F.col("side_by_side") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output into one row per sequence, with concatenated ``ids`` and chunk ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
