"""Exact top-k search for queries that probe many cells, without replicating each query per cell.

Queries and vectors are serialized into blocks and checkpointed once. A cross join reads the blocks without a shuffle:
each task holds one query block and streams the vector blocks. Only the few remaining top-k candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.nearest import VectorBlockIndex
from deskmill.functions.vectors import to_matrix
from deskmill.operators.tiles import vector_bytes
from deskmill.session import reliable_checkpoint

# Sizes, as multiples of the tile size, of a query block, a vector block, and all vectors scanned by one task.
_QUERY_BLOCK, _VECTOR_BLOCK, _SWEEP = 0.25, 0.5, 8

# Given query vectors and a cell, returns an upper bound on each query's score in that cell.
ScoreBound = Callable[[np.ndarray, int], np.ndarray]


def _serialize_batch(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_batch(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def _query_blocks(queries: DataFrame, block_bytes: float) -> DataFrame:
    """Serialize ``queries`` into numbered blocks, with one partition per ``block``."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        parallelism,
        math.ceil((queries.agg(vector_bytes()).first()[0] or 0) / block_bytes),
    )
    bucketed_df = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_key"), num_blocks).cast("int")
    )

    def serialize(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": table["block"][:1],
                "queries": [_serialize_batch(table.drop_columns("block"))],
            }
        )

    blocks = bucketed_df.repartitionById(num_blocks, "block").groupBy("block")
    return reliable_checkpoint(
        blocks.applyInArrow(serialize, "block int, queries binary")
    )


def _vector_blocks(
    vectors: DataFrame, sizes: DataFrame, block_bytes: float
) -> DataFrame:
    """Serialize ``vectors`` into blocks, each from a single ``cell`` and sorted by chunk id."""
    bucket = F.pmod(
        F.xxhash64("chunk_id"), F.ceil(F.col("vector_bytes") / block_bytes)
    ).alias("part")
    bucketed_df = vectors.join(F.broadcast(sizes), "cell").select(
        "cell", bucket, "chunk_id", "embedding"
    )

    def serialize(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "cell": table["cell"][:1],
                "vectors": [
                    _serialize_batch(table.drop_columns("part").sort_by("chunk_id"))
                ],
            }
        )

    return reliable_checkpoint(
        bucketed_df.groupBy("cell", "part").applyInArrow(
            serialize, "cell int, vectors binary"
        )
    )


def _top_k_for_block(
    block_pairs: Iterable[pa.RecordBatch], top_k: int, score_bound: ScoreBound
) -> list[pa.RecordBatch]:
    """Return the top-k matches for one query block, using each query's k-th best score to prune later vector blocks."""
    queries, top_pairs = None, []
    for block_pair in block_pairs:
        if queries is None:
            queries = _deserialize_batch(block_pair["queries"][0])
            query_matrix = to_matrix(queries["embedding"])
            query_cells = queries["cell"].to_numpy()
            min_scores = queries["floor"].fill_null(-math.inf).to_numpy().copy()
        cell = block_pair["cell"][0].as_py()
        active = np.flatnonzero(
            (query_cells != cell) & (score_bound(query_matrix, cell) >= min_scores)
        )
        if not len(active):
            continue
        vectors = _deserialize_batch(block_pair["vectors"][0])
        matches = VectorBlockIndex(to_matrix(vectors["embedding"]), top_k).search(
            query_matrix[active], floors=min_scores[active]
        )
        hit_columns = {
            name: vectors[name].take(matches.vector) for name in ("chunk_id", "cell")
        }
        pairs = pa.concat_tables(
            [
                *top_pairs,
                pa.table(
                    {
                        "query": active[matches.query],
                        **hit_columns,
                        "score": matches.score,
                    }
                ),
            ]
        )
        pairs = pairs.sort_by(
            [("query", "ascending"), ("score", "descending"), ("chunk_id", "ascending")]
        )
        query = pairs["query"].to_numpy()
        score = pairs["score"].to_numpy()
        rank = np.arange(1, len(query) + 1) - np.searchsorted(query, query)
        min_scores[query[rank == top_k]] = score[rank == top_k]
        top_pairs = [pairs.filter(rank <= top_k)]
    keyed_pairs = (
        pairs.set_column(0, "query_key", queries["query_key"].take(pairs["query"]))
        for pairs in top_pairs
    )
    return [batch for pairs in keyed_pairs for batch in pairs.to_batches()]


def sweep_cells(
    queries: DataFrame,
    vectors: DataFrame,
    sizes: DataFrame,
    top_k: int,
    tile_bytes: int,
    score_bound: ScoreBound,
) -> DataFrame:
    """Return candidates (query_key, chunk_id, cell, score) that include each query's top k outside its own cell.

    ``queries`` should be materialized and has (query_key, embedding, cell, floor); scores below ``floor`` are dropped.
    ``vectors`` has (chunk_id, embedding, cell), and ``sizes`` has at least ``vector_bytes`` for each ``cell`` in it.
    """
    num_partitions = math.ceil(
        (sizes.agg(F.sum("vector_bytes")).first()[0] or 1) / (_SWEEP * tile_bytes)
    )
    vector_blocks = _vector_blocks(vectors, sizes, _VECTOR_BLOCK * tile_bytes).coalesce(
        num_partitions
    )
    # The hint prevents a broadcast join. Each task streams its left partition and buffers its right partition.
    block_pairs = vector_blocks.hint("shuffle_replicate_nl").crossJoin(
        _query_blocks(queries, _QUERY_BLOCK * tile_bytes)
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
        )
        for _, block_rows in groupby(rows, lambda row: row["block"][0].as_py()):
            yield from _top_k_for_block(block_rows, top_k, score_bound)

    id_columns_ddl = ", ".join(map(" ".join, vectors.select("chunk_id", "cell").dtypes))
    return block_pairs.mapInArrow(
        search_blocks, f"query_key string, {id_columns_ddl}, score double"
    )
