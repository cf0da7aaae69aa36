"""Remove long repeated byte strings from a corpus, using suffix sorting with bucket-pointer refinement.

A *window* is the first ``min_bytes`` of a suffix. One row per suffix would be many times the size of the corpus, so
windows are shuffled in *segments*: runs of consecutive windows with the same *anchor*, their minimizer (the q-gram with
the smallest hash). Equal windows have the same anchor, so each anchor's bucket can be sorted independently, and a
bucket with a single segment needs no sorting.

1. Count anchors, and extract only the segments whose anchor occurs more than once.
2. Deduplicate segments into one row with a count. Split any bucket that is still too large using longer anchors.
3. Sort the suffixes of each bucket within one task, and emit the unique windows.
4. Treat all remaining windows of a repeated anchor as repeats, and remove the bytes they cover.

Hashes are used only for partitioning. Windows are compared for equality on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deskmill.llm.batches import to_record_batches, make_scalar_udf, rows_in
from deskmill.llm.frames import (
    as_bytes,
    digest,
    join_by_lookup_size,
    with_sparse_lookup,
    materialize,
    temp_column_name,
    with_lookup,
)
from deskmill.llm.suffixes import bucket_pointers, find_minimizer_runs, find_true_runs
from deskmill.operators.keyed import join_lookup

_SEGMENT_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "text_key": pa.binary(),
        "start": pa.int64(),
        "copies": pa.int64(),
        "data": pa.binary(),
    }
)
_RUN_SCHEMA = pa.schema(
    {"text_key": pa.binary(), "start": pa.int64(), "windows": pa.int64()}
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_SEGMENTS_PER_BATCH = 8192
# Buckets are sorted in batches of up to about this size so the arrays fit in the CPU cache.
_SORT_BATCH_BYTES = 48_000
# Each split of an oversized bucket reduces the number of candidate anchors per window by this factor.
_NARROWING = 12


def _find_anchors(data: bytes, window: int, anchor: int) -> list[int]:
    """Return the anchor of each segment in a text, listed twice if the segment may contain an internal repeat."""
    return [
        anchor_hash
        for anchor_hash, _, _, may_repeat in find_minimizer_runs(data, window, anchor)
        for _ in range(1 + may_repeat)
    ]


def _extract_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Extract the segments in the ``wanted`` buckets (all buckets if null) from texts or existing segments."""

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for text_key, start, copies, data, wanted_buckets in chain.from_iterable(
            map(rows_in, batches)
        ):
            bucket_filter = wanted_buckets and set(wanted_buckets)
            for bucket, offset, n_windows, _ in find_minimizer_runs(
                data, window, anchor
            ):
                if bucket_filter is None or bucket in bucket_filter:
                    yield bucket, text_key, start + offset, copies, data[
                        offset : offset + n_windows + window - 1
                    ]

    return texts.select("text_key", "start", "copies", "data", "wanted").mapInArrow(
        lambda batches: to_record_batches(
            iter_segments(batches), _SEGMENT_SCHEMA, _SEGMENTS_PER_BATCH
        ),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )


def _find_candidate_segments(
    documents: DataFrame, window: int, anchor: int
) -> DataFrame:
    """Return the segments with a repeated anchor, once per distinct text, with the text's row count in ``copies``."""
    texts = documents.select(
        digest("text").alias("text_key"), as_bytes("text").alias("data")
    )
    texts = texts.where(F.length("data") >= window)
    anchors_udf = make_scalar_udf(
        partial(_find_anchors, window=window, anchor=anchor), "array<long>"
    )
    text_anchors = materialize(
        texts.select("text_key", anchors_udf("data").alias("buckets"))
    )
    distinct = materialize(
        text_anchors.groupBy("text_key").agg(
            F.first("buckets").alias("buckets"), F.count("*").alias("copies")
        )
    )
    anchors = distinct.select(
        "text_key", "copies", F.explode("buckets").alias("bucket")
    )
    repeated_anchors = materialize(
        anchors.groupBy("bucket")
        .agg(F.sum("copies").alias("all"))
        .where("all > 1")
        .select("bucket")
    )
    candidate_anchors = join_lookup(anchors, repeated_anchors, ["bucket"], "left_semi")
    buckets_by_text = materialize(
        candidate_anchors.groupBy("text_key", "copies").agg(
            F.collect_set("bucket").alias("wanted")
        )
    )
    candidate_texts = (
        texts.dropDuplicates(["text_key"])
        .join(buckets_by_text, "text_key")
        .withColumn("start", F.lit(0))
    )
    return materialize(_extract_segments(candidate_texts, window, anchor))


def _split_oversized_buckets(
    segments: DataFrame, window: int, anchor: int, max_bucket_bytes: int
) -> DataFrame:
    """Deduplicate segments and split buckets larger than ``max_bucket_bytes``.

    A segment's ``text_key`` and ``start`` remain valid only if it has no duplicates. Anchors grow until they span a
    full window, at which point a bucket holds one distinct segment.
    """
    completed = []
    while True:
        aggregations = (
            F.min("text_key").alias("text_key"),
            F.min("start").alias("start"),
            F.sum("copies").alias("copies"),
        )
        distinct = materialize(segments.groupBy("bucket", "data").agg(*aggregations))
        bucket_sizes = distinct.groupBy("bucket").agg(
            F.sum(F.length("data")).alias("bytes")
        )
        oversized = materialize(
            bucket_sizes.where(F.col("bytes") > max_bucket_bytes).select("bucket")
        )
        if anchor == window or not (n_oversized := oversized.count()):
            return reduce(DataFrame.unionByName, completed, distinct)
        completed.append(
            join_by_lookup_size(
                distinct, oversized, n_oversized, ["bucket"], "left_anti"
            )
        )
        anchor = window - (window - anchor) // _NARROWING
        to_split = join_by_lookup_size(
            distinct, oversized, n_oversized, ["bucket"], "left_semi"
        )
        segments = _extract_segments(
            to_split.withColumn("wanted", F.lit(None).cast("array<long>")),
            window,
            anchor,
        )


def _find_unique_runs(segments: pa.StructArray, window: int) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once in ``segments``, which must contain complete buckets."""
    lengths = pc.binary_length(segments.field("data")).to_numpy()
    ends = np.cumsum(lengths)
    symbols = np.frombuffer(b"".join(segments.field("data").to_pylist()), np.uint8)
    suffix_lengths = np.repeat(ends, lengths) - np.arange(len(symbols))
    is_unique = (suffix_lengths >= window) & np.repeat(
        segments.field("copies").to_numpy() == 1, lengths
    )
    is_unique[bucket_pointers(symbols, suffix_lengths, window)[0]] = False
    run_starts, run_ends = find_true_runs(is_unique)
    segment_idx = np.searchsorted(ends, run_starts, side="right")
    text_offsets = (
        segments.field("start").to_numpy()[segment_idx]
        + run_starts
        - (ends - lengths)[segment_idx]
    )
    return pa.record_batch(
        [
            segments.field("text_key").take(segment_idx),
            text_offsets,
            run_ends - run_starts,
        ],
        _RUN_SCHEMA,
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sort_batch_ids = np.cumsum(batch["bytes"].to_numpy()) // _SORT_BATCH_BYTES
        for offset, count in zip(
            *np.unique(sort_batch_ids, return_index=True, return_counts=True)[1:]
        ):
            yield _find_unique_runs(
                batch["stretches"].slice(offset, count).flatten(), window
            )


def _merge_repeat_spans(steps: list[int], window: int) -> list[tuple[int, int]]:
    """Merge repeated windows into maximal byte ranges with a sweep line.

    Each step is an event encoded as ``2 * position + bit``. The bit is 1 (increment) where candidate windows start or
    unique windows end, and 0 (decrement) for the reverse. Windows between two events are repeated if the running
    total is positive.
    """
    steps = np.sort(steps)
    positions = steps >> 1
    coverage = np.cumsum(2 * (steps & 1) - 1)
    repeated = np.flatnonzero((coverage[:-1] > 0) & (positions[:-1] < positions[1:]))
    if not len(repeated):
        return []
    starts = positions[repeated]
    ends = positions[repeated + 1] + window - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _find_spans_by_text(
    documents: DataFrame, window: int, max_bucket_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A repeat is at least one byte long.")
    anchor = max(1, window // 3)
    candidates = _find_candidate_segments(documents, window, anchor)
    by_bucket = _split_oversized_buckets(
        candidates, window, anchor, max_bucket_bytes
    ).groupBy("bucket")
    buckets = by_bucket.agg(
        F.collect_list(F.struct("text_key", "start", "copies", "data")).alias(
            "stretches"
        ),
        F.sum(F.length("data")).alias("bytes"),
        F.min("copies").alias("fewest_copies"),
    )
    buckets_to_sort = buckets.where(F.col("fewest_copies") == 1)
    unique_runs = buckets_to_sort.mapInArrow(
        partial(_sort_buckets, window=window), from_arrow_schema(_RUN_SCHEMA)
    )

    def encode_events(runs: DataFrame, start_bit: int) -> DataFrame:
        events = F.array(
            F.col("start") * 2 + start_bit,
            (F.col("start") + F.col("windows")) * 2 + 1 - start_bit,
        )
        return runs.select("text_key", events.alias("steps"))

    candidate_runs = candidates.withColumn("windows", F.length("data") - window + 1)
    by_text = (
        encode_events(candidate_runs, start_bit=1)
        .union(encode_events(unique_runs, start_bit=0))
        .groupBy("text_key")
    )
    spans_udf = make_scalar_udf(
        partial(_merge_repeat_spans, window=window), _SPANS_SCHEMA
    )
    text_events = by_text.agg(F.flatten(F.collect_set("steps")).alias("steps"))
    return materialize(
        text_events.select("text_key", spans_udf("steps").alias("spans"))
    )


def mark_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    max_bucket_bytes: int = 1 << 20,
    into: str = "spans",
) -> DataFrame:
    """Add column ``into`` with the maximal byte ranges (``start``, ``end``) of repeated ``min_bytes``-byte substrings.

    A substring is repeated if it also starts at another position in the same text or in another text, even if the
    occurrences overlap. Substrings never cross text boundaries, and every occurrence is marked. Null, empty and short
    texts have no spans, and long texts are never truncated. Ids are ignored, so duplicate rows count as repeats. An
    existing ``into`` column is replaced, all other columns pass through, and empty input gives empty output.
    """
    spans_by_text = _find_spans_by_text(
        documents, min_bytes, max_bucket_bytes
    ).withColumnRenamed("spans", into)
    return with_lookup(documents, digest("text"), spans_by_text).withColumn(
        into, F.coalesce(into, F.array().cast(_SPANS_SCHEMA))
    )


def _slices_outside_spans(data: bytes, spans: list[dict]) -> Iterator[bytes]:
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["end"])),
        len(data),
    ]
    return (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def bytes_outside_spans(text: Column | str, spans: Column | str) -> Column:
    """Concatenate the bytes of ``text`` outside its ``spans``. A span boundary may split a multi-byte character."""
    return make_scalar_udf(
        lambda data, row_spans: b"".join(_slices_outside_spans(data, row_spans)),
        "binary",
    )(as_bytes(text), spans)


def _remove_spans(data: bytes | None, spans: list[dict] | None) -> bytes | None:
    return (
        b"".join(
            part.decode(errors="ignore").encode()
            for part in _slices_outside_spans(data, spans)
        )
        if spans
        else data
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, max_bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from each text, along with any partial characters they leave.

    Texts without spans, including nulls, are unchanged. A row is dropped if the removal leaves only whitespace.
    """
    spans_col = temp_column_name("spans")
    spans_by_text = _find_spans_by_text(documents, min_bytes, max_bucket_bytes).where(
        F.size("spans") > 0
    )
    marked = with_sparse_lookup(
        documents, digest("text"), spans_by_text.toDF("text_key", spans_col)
    )
    has_spans = F.isnotnull(spans_col)
    cleaned_text = (
        make_scalar_udf(_remove_spans, "binary")
        .asNondeterministic()(F.when(has_spans, as_bytes("text")), spans_col)
        .cast("string")
    )
    return (
        marked.withColumn("text", F.coalesce(cleaned_text, "text"))
        .where(~has_spans | F.col("text").rlike(r"\S"))
        .drop(spans_col)
    )
