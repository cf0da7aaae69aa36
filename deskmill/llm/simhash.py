"""Find near-duplicate documents with SimHash, using deletion variants of fingerprint segments.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a segment that
differs in at most one bit. Each segment value is indexed once per bit, with that bit as a wildcard. Values one bit
apart then share a variant, so an equi-join finds the candidates, which are verified on their full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deskmill.functions.vectors import iter_row_slices
from deskmill.llm.batches import make_scalar_udf
from deskmill.llm.components import EDGE_SCHEMA, UnionFind, with_component_ids
from deskmill.llm.frames import (
    as_bytes,
    digest,
    join_by_lookup_size,
    with_sparse_lookup,
    row_key,
    materialize,
    temp_column_name,
)
from deskmill.operators.keyed import join_lookup

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
# Nearly all blocks hold one fingerprint. Blocks up to this size are compared using native column expressions.
_SMALL_BLOCK_SIZE = 4


def simhash(data: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text. A bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _build_segment_blocks(
    fingerprints: DataFrame, n_segments: int, block_size: int
) -> DataFrame:
    """Group fingerprints by segment value into numbered blocks, each with about ``block_size`` ``members`` at most."""
    bounds = [64 * index // n_segments for index in range(n_segments + 1)]
    segment_structs = (
        F.struct(
            F.lit(low).alias("segment"),
            F.lit(high - low).alias("width"),
            F.shiftrightunsigned(F.shiftleft("node", 64 - high), 64 - high + low).alias(
                "value"
            ),
        )
        for low, high in zip(bounds, bounds[1:])
    )
    segments = fingerprints.select("node", F.inline(F.array(*segment_structs)))
    block_counts = segments.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    hot_keys = materialize(block_counts.filter(F.col("blocks") > 1))
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).alias("block")
    with_block_counts = join_by_lookup_size(
        segments, hot_keys, hot_keys.count(), ["segment", "value"]
    )
    return materialize(
        with_block_counts.groupBy("segment", "width", "value", block).agg(
            F.collect_list("node").alias("members")
        )
    )


def _find_candidate_segment_pairs(blocks: DataFrame) -> DataFrame:
    """Return each segment's (``value``, ``other``) pairs that are at most one bit apart and cover multiple fingerprints.

    Only distinct values are indexed, so each variant maps to at most two values and the join has no hot keys.
    """
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("wildcard"))
    values = blocks.select("segment", "width", "value").distinct()
    variants = values.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    ).select(
        "segment",
        "wildcard",
        F.col("value").bitwiseAND(F.bitwise_not(bit_mask)).alias("variant"),
        (F.col("value").bitwiseAND(bit_mask) != 0).alias("was_set"),
    )
    matched = variants.filter(~F.col("was_set")).join(
        variants.filter("was_set"), ["variant", "segment", "wildcard"], "semi"
    )
    one_bit_pairs = matched.select(
        "segment",
        F.col("variant").alias("value"),
        F.col("variant").bitwiseOR(bit_mask).alias("other"),
    )
    shared_values = blocks.filter((F.size("members") > 1) | (F.col("block") > 0))
    return one_bit_pairs.union(
        shared_values.select(
            "segment", "value", F.col("value").alias("other")
        ).distinct()
    )


def _link_near_duplicates(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two blocks by Hamming distance and return just enough edges to connect the matching fingerprints."""
    nodes = np.concatenate([left, right])
    union_find = UnionFind(len(nodes))
    for row_slice in iter_row_slices(len(left), 4 * len(right)):
        left_idx, right_idx = np.nonzero(
            np.bitwise_count((left[row_slice, None] ^ right).view(np.uint64))
            <= max_distance
        )
        union_find.unite(row_slice.start + left_idx, len(left) + right_idx)
    parents = nodes[union_find.roots]
    return nodes[nodes != parents], parents[nodes != parents]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pairs = zip(batch["members"], batch["others"])
        edges = [
            _link_near_duplicates(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            )
            for left, right in pairs
        ]
        yield pa.record_batch(
            [np.concatenate(endpoints) for endpoints in zip(*edges)], ["node", "parent"]
        )


def _link_small_blocks(block_pairs: DataFrame, max_distance: int) -> DataFrame:
    # A plain explode would push a filter below the joins, preventing shuffle reuse with the large-block branch.
    pairs = block_pairs.withColumn("ours", F.explode_outer("members")).withColumn(
        "theirs", F.explode_outer("others")
    )
    matches = pairs.filter(
        F.bit_count(F.col("ours").bitwiseXOR(F.col("theirs"))).between(1, max_distance)
    )
    return matches.select(
        F.greatest("ours", "theirs").alias("node"),
        F.least("ours", "theirs").alias("parent"),
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 16_384
) -> DataFrame:
    """Return edges (``node``, ``parent``) that connect near duplicates among the distinct fingerprints in ``node``.

    The edges give the same connected components as the full set of pairs within ``max_distance``. A segment value
    shared by more than ``block_size`` fingerprints is split into blocks to spread the comparisons across tasks.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    blocks = _build_segment_blocks(fingerprints, max_distance // 2 + 1, block_size)
    left_keys = ["segment", "value", "block"]
    right_keys = ["segment", "other", "other_block"]
    left_blocks = blocks.select(*left_keys, "members")
    right_blocks = left_blocks.toDF(*right_keys, "others")
    # Pair block ids before joining their members, so a hot key's fingerprints never all land in one task.
    key_pairs = (
        _find_candidate_segment_pairs(blocks)
        .join(left_blocks.select(left_keys), left_keys[:2])
        .join(right_blocks.select(right_keys), right_keys[:2])
    )
    unique_pairs = key_pairs.filter(
        (F.col("value") != F.col("other")) | (F.col("block") <= F.col("other_block"))
    )
    block_pairs = (
        unique_pairs.join(left_blocks, left_keys)
        .join(right_blocks, right_keys)
        .select("members", "others")
    )
    is_small_pair = F.greatest(F.size("members"), F.size("others")) <= _SMALL_BLOCK_SIZE
    large_block_edges = block_pairs.filter(~is_small_pair).mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )
    return large_block_edges.union(
        _link_small_blocks(block_pairs.filter(is_small_pair), max_distance)
    )


def _document_key() -> Column:
    return row_key("doc_id", digest("text"))


def _with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = make_scalar_udf(
        partial(simhash, shingle_words=shingle_words), "long"
    )(as_bytes("text"))
    return materialize(
        documents.select(
            "doc_id", _document_key().alias("key"), fingerprint.alias("node")
        )
    )


def _fingerprint_components(
    fingerprints: DataFrame, sort_key: Column | str, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its documents' minimum ``sort_key`` (``first_id``) and its ``component_id``."""
    distinct = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first_id"))
    )
    return with_component_ids(distinct, link_fingerprints(distinct, max_distance))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document with its ``doc_id``, signed ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable through fingerprints within Hamming distance ``max_distance``. Null
    and blank texts have fingerprint 0 and are matched like any other; long texts are never truncated. Duplicate rows
    are preserved, and a shared id alone is not a match. A row with a null id gets its component's id, which is null
    only if all ids in the component are null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _with_fingerprints(documents, shingle_words)
    grouped = join_lookup(
        fingerprints,
        _fingerprint_components(fingerprints, "doc_id", max_distance),
        ["node"],
    )
    return grouped.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` component: the one with the smallest id, with all its columns.

    Null ids sort last. Ties are broken by the text digest and then by the other columns, so the result is deterministic.
    """
    fingerprints = _with_fingerprints(documents, shingle_words)
    key_col = temp_column_name("key")
    keep_col = temp_column_name("wins")
    rank_col = temp_column_name("place")
    components = _fingerprint_components(
        fingerprints, F.struct(F.isnull("doc_id"), "doc_id", "key"), max_distance
    )
    canonical_keys = components.filter("first_id.key = component_id.key").select(
        "first_id.key", F.lit(True).alias(keep_col)
    )
    key_status = (
        fingerprints.groupBy("key")
        .count()
        .join(canonical_keys, "key", "left")
        .withColumn(keep_col, F.isnotnull(keep_col))
    )
    duplicate_keys = materialize(
        key_status.filter(~F.col(keep_col) | (F.col("count") > 1)).select(
            "key", keep_col
        )
    )

    flagged = with_sparse_lookup(
        documents.withColumn(key_col, _document_key()), F.col(key_col), duplicate_keys
    )
    deduplicated = flagged.filter(F.isnull(keep_col))
    if not duplicate_keys.filter(F.col(keep_col)).isEmpty():
        tiebreak_window = Window.partitionBy(key_col).orderBy(
            F.to_json(F.struct("*").dropFields("text"))
        )
        ranked = flagged.filter(F.col(keep_col)).withColumn(
            rank_col, F.row_number().over(tiebreak_window)
        )
        deduplicated = deduplicated.union(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(key_col, keep_col)
