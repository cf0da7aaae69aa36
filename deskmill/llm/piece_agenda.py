"""Executor-side BPE encoding of text batches, using a priority queue of adjacent symbol pairs.

Among adjacent pairs that form a vocabulary piece, the highest-scoring one is merged, with ties broken leftmost first.
The newly adjacent pairs are queued, and this repeats until the queue is empty.

A merge can't span a character bigram that appears in no piece. Texts are split into segments at those bigrams, and
each distinct segment in a batch is encoded once. Short segments are vectorised as rows of a matrix, while long
segments are merged individually using a heap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from deskmill.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel

# A symbol is either a code point or this offset plus a piece id.
_FIRST_PIECE_SYMBOL = 0x110000
_MAX_ROW_WIDTH = 64
_NO_PAIR = np.iinfo(np.int32).max
_NUM_BIGRAM_BUCKETS = 1 << 20


def merge_symbols(text: str, ranks: dict[str, int]) -> list[str]:
    """Apply BPE merges to ``text``, lowest rank first and then leftmost first, and return the resulting symbols.

    The heap holds each mergeable pair as (rank, start, end). ``ends`` maps a symbol's start offset to its end, or to 0
    once it is merged into its predecessor. A heap entry is stale unless exactly two symbols span its range.
    """
    size, get_rank = len(text), ranks.get
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pair_ranks = map(get_rank, map(str.__add__, text, text[1:]))
    heap = [(rank, start, start + 2) for start, rank in enumerate(pair_ranks) if rank]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(text[prev_starts[start] : end])):
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(text[start : ends[end]])):
            heappush(heap, (rank, start, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    """Hash each adjacent symbol pair into a bucket. A collision can miss a split, which only affects performance."""
    return (symbols[:-1] * 1021 + symbols[1:]) & (_NUM_BIGRAM_BUCKETS - 1)


def _joined(lists: pa.ListArray, bounds: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


class PieceEncoder:
    """Encodes texts that are already normalised and have their spaces escaped."""

    def __init__(self, model: PieceModel) -> None:
        self._ids = model.ids_of(NORMAL)
        self._fixed = model.ids_of(USER_DEFINED)
        (self._unknown,), byte_ids = model.ids_of(UNKNOWN).values(), model.ids_of(BYTE)
        self._bytes = (
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)]
            if model.byte_fallback
            else None
        )
        self._fixed_pieces = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._fixed, key=len, reverse=True)))})"
        )
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(model.scores), reverse=True), start=1
            )
        }
        self._ranks = {
            piece: rank_by_score[model.scores[piece_id]]
            for piece, piece_id in self._ids.items()
        }

        merge_rules = [
            (self._symbol(left) << 32 | self._symbol(right), rank, self._symbol(piece))
            for piece, rank in self._ranks.items()
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            )
            if all(len(part) == 1 or part in self._ids for part in (left, right))
        ]
        # The last entry is a sentinel for unmergeable pairs, whose lookups return index -1.
        pairs, ranks, merged = np.array([*merge_rules, (-1, _NO_PAIR, 0)]).T
        self._pairs = pd.Index(pairs)
        self._pair_ranks = ranks.astype(np.int32)
        self._merged = merged.astype(np.int32)
        vocab_bigrams = np.concatenate(
            [_hash_bigrams(_code_points(piece)) for piece in ("", *self._ids)]
        )
        self._never_joined = (
            np.bincount(vocab_bigrams, minlength=_NUM_BIGRAM_BUCKETS) == 0
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        text_symbols = [np.empty(0, np.int32), *map(self._first_symbols, texts)]
        symbols = np.concatenate(text_symbols)
        text_bounds = np.cumsum([len(part) for part in text_symbols])
        is_split = np.zeros(len(symbols) + 1, bool)
        is_split[1:-1] = self._never_joined[_hash_bigrams(symbols)]
        user_defined = np.flatnonzero(symbols >= _FIRST_PIECE_SYMBOL)
        is_split[text_bounds] = is_split[user_defined] = is_split[user_defined + 1] = (
            True
        )
        splits = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(splits * symbols.itemsize), pa.py_buffer(symbols)]
        segment_codes = (
            pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )
        unique_indices = np.empty(segment_codes.max(initial=-1) + 1, np.int64)
        unique_indices[segment_codes] = np.arange(len(segment_codes))
        ids = self._segment_ids(
            symbols, splits[unique_indices], np.diff(splits)[unique_indices]
        ).take(segment_codes)
        encoded = _joined(ids, splits.searchsorted(text_bounds))
        return encoded if self._bytes else self._with_unknown_runs_as_one(encoded)

    def _symbol(self, text: str) -> int:
        return ord(text) if len(text) == 1 else _FIRST_PIECE_SYMBOL + self._ids[text]

    def _first_symbols(self, text: str) -> np.ndarray:
        """A text's code points, except that a user-defined piece is one symbol, which never merges."""
        if not self._fixed:
            return _code_points(text)
        parts = enumerate(self._fixed_pieces.split(text))
        part_symbols = [
            [_FIRST_PIECE_SYMBOL + self._fixed[part]] if i % 2 else _code_points(part)
            for i, part in parts
        ]
        return np.concatenate(part_symbols, dtype=np.int32)

    def _segment_ids(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.ListArray:
        results = list(self._merge_side_by_side(symbols, starts, sizes))
        for segment in np.flatnonzero(sizes > _MAX_ROW_WIDTH):
            text = (
                symbols[starts[segment] :][: sizes[segment]]
                .tobytes()
                .decode("utf-32-le")
            )
            results.append(
                (
                    [segment],
                    np.array(
                        [[*map(self._symbol, merge_symbols(text, self._ranks))]],
                        np.int32,
                    ),
                )
            )
        segments, matrices = zip(*results)
        merged = pa.array(np.concatenate(matrices, axis=None)).dictionary_encode()
        symbol_ids = pa.array(
            map(self._ids_of, merged.dictionary.to_pylist()), pa.list_(pa.int32())
        ).take(merged.indices)
        widths = np.concatenate([[0], *(np.full(*matrix.shape) for matrix in matrices)])
        return _joined(symbol_ids, widths.cumsum()).take(
            np.concatenate(segments).argsort()
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorised merges on the short segments, yielding segment indices and final symbols for each width.

        ``candidates`` holds the index of the pair starting at each symbol. Each iteration merges the best pair in every
        row, shrinking the matrix by one column, and then appends the segments of the new width.
        """
        segments, rows = np.empty(0, np.int64), np.empty((0, _MAX_ROW_WIDTH), np.int32)
        candidates = rows.copy()
        for width in range(_MAX_ROW_WIDTH, 0, -1):
            new_segments = np.flatnonzero(sizes == width)
            new_rows = symbols[starts[new_segments, None] + np.arange(width)]
            new_pairs = np.pad(
                self._look_up(new_rows[:, :-1], new_rows[:, 1:]),
                ((0, 0), (0, 1)),
                constant_values=-1,
            )
            segments, rows, candidates = map(
                np.concatenate,
                ((segments, new_segments), (rows, new_rows), (candidates, new_pairs)),
            )

            merge_pos = self._pair_ranks[candidates].argmin(axis=1)
            best_pairs = candidates[np.arange(len(rows)), merge_pos]
            can_merge = best_pairs >= 0
            yield segments[~can_merge], rows[~can_merge]
            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            segments, merge_pos = segments[can_merge], merge_pos[can_merge]
            rows, candidates = (
                matrix[keep_mask].reshape(len(segments), width - 1)
                for matrix in (rows, candidates)
            )
            row_indices = np.arange(len(rows))
            rows[row_indices, merge_pos], candidates[row_indices, merge_pos] = (
                self._merged[best_pairs[can_merge]],
                -1,
            )
            for left in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((left >= 0) & (left < width - 2))
                candidates[row, left[row]] = self._look_up(
                    rows[row, left[row]], rows[row, left[row] + 1]
                )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge table index of each symbol pair, or -1 if the pair can't be merged."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return indices.astype(np.int32).reshape(left.shape)

    def _ids_of(self, symbol: int) -> list[int]:
        if symbol >= _FIRST_PIECE_SYMBOL:
            return [symbol - _FIRST_PIECE_SYMBOL]
        if self._bytes and chr(symbol) not in self._ids:
            return [self._bytes[byte] for byte in chr(symbol).encode()]
        return [self._ids.get(chr(symbol), self._unknown)]

    def _with_unknown_runs_as_one(self, id_lists: pa.ListArray) -> pa.ListArray:
        arrays = (ids.values.to_numpy() for ids in id_lists)
        return pa.array(
            (
                ids[(ids != self._unknown) | (np.diff(ids, prepend=-1) != 0)]
                for ids in arrays
            ),
            id_lists.type,
        )
