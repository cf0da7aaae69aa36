"""Task-local array routines for the repeated-span search: minimizers and suffix sorting by bucket pointer refinement."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increments that grow ``length`` to ``target``, at most doubling it each time."""
    while length < target:
        step = min(length, target - length)
        length += step
        yield step


def _ngram_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash the ``width``-byte n-gram at each position."""
    unit = 8 if width >= 8 else 1
    hashes = np.ndarray(len(data) - unit + 1, f"<u{unit}", data, strides=(1,)).astype(
        np.uint64
    )
    for step in _doubling_steps(unit, width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        hashes = mixed * _HASH_MULTIPLIER + hashes[step:]
    return (hashes * _HASH_MULTIPLIER).view(np.int64)


def find_minimizer_runs(
    data: bytes, window: int, anchor: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Group consecutive ``window``-byte windows of ``data`` into runs by minimizer (minimum ``anchor``-gram hash).

    Identical windows have the same minimizer regardless of position. Each run is yielded as its minimizer, first
    window offset, window count, and whether the minimizer recurs in it. If it does not, the run's windows are distinct.
    """
    ngrams_per_window = window - anchor + 1
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        minimizers = hashes = _ngram_hashes(
            data[base : base + _WINDOWS_PER_BATCH + window - 1], anchor
        )
        for step in _doubling_steps(1, ngrams_per_window):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
        )
        recurs = np.logical_or.reduceat(
            np.append(hashes[ngrams_per_window:] == minimizers[:-1], False), starts
        )
        ends = [*starts[1:].tolist(), len(minimizers)]
        for value, start, end, has_repeat in zip(
            minimizers[starts].tolist(), starts.tolist(), ends, recurs.tolist()
        ):
            for first in range(start, end, ngrams_per_window):
                yield value, base + first, min(
                    ngrams_per_window, end - first
                ), has_repeat


def bucket_pointers(
    symbols: np.ndarray, remaining: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes and return the tied suffixes with their bucket pointers.

    ``remaining`` is the number of bytes from each position to the end of its text; shorter suffixes are excluded.
    Suffixes are first bucketed by q-gram. A bucket pointer is the suffix array index where a suffix's bucket starts.
    Each pass sorts the non-singleton buckets by the pointers at later offsets and updates the pointers for the next
    pass, so the sorted depth grows geometrically. The result is in suffix order.
    """
    bits = max(len(symbols).bit_length(), 8)
    sorted_depth = min((64 - bits) // 8, depth)
    suffixes = np.flatnonzero(remaining >= sorted_depth)
    keys, key_bits = _pack_keys(
        [symbols[suffixes + offset] for offset in range(sorted_depth)], 8
    )
    pointers = np.zeros(len(symbols), np.uint64)
    positions = np.arange(len(suffixes))
    while True:
        suffixes, keys = _sort_by_keys(suffixes, keys, key_bits, bits)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])[
            : len(keys) + 1
        ]
        pointers[suffixes] = np.maximum.accumulate(
            np.where(is_boundary[:-1], positions, 0)
        )
        tied = suffixes[~(is_boundary[:-1] & is_boundary[1:])]
        if sorted_depth == depth or not len(tied):
            return tied, pointers[tied]
        next_depth = min(sorted_depth * max(2, 64 // bits - 1), depth)
        suffixes = tied[remaining[tied] >= next_depth]
        positions = _suffix_array_positions(pointers[suffixes].view(np.int64))
        offsets = [
            *range(0, next_depth - sorted_depth, sorted_depth),
            next_depth - sorted_depth,
        ]
        (keys, key_bits), sorted_depth = (
            _pack_keys([pointers[suffixes + offset] for offset in offsets], bits),
            next_depth,
        )


def _suffix_array_positions(pointers: np.ndarray) -> np.ndarray:
    """Assign consecutive suffix array positions to the members of each bucket, starting at its bucket pointer."""
    indices = np.arange(len(pointers))
    return indices + np.maximum.accumulate(pointers - indices)


def _pack_keys(columns: list[np.ndarray], bits: int) -> tuple[np.ndarray, int]:
    keys = columns[0].astype(np.uint64)
    for column in columns[1:]:
        keys <<= np.uint64(bits)
        keys |= column
    return keys, bits * len(columns)


def _sort_by_keys(
    suffixes: np.ndarray, keys: np.ndarray, key_bits: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. When key and suffix fit in 64 bits, sorting them packed is much faster."""
    if key_bits + bits > 64:
        order = np.argsort(keys)
        return suffixes[order], keys[order]
    packed = keys << np.uint64(bits) | suffixes.view(np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << bits) - 1)).view(np.int64), packed >> np.uint64(
        bits
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
