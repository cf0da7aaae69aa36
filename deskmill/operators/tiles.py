"""Top-k search when neither the queries nor the vectors fit in one task.

Both sides are partitioned into blocks. Within a cell, each query block is paired with each vector block to form a
tile of bounded size, and each tile emits only its top-k matches per query.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from deskmill.functions.nearest import NO_MATCHES, VectorBlockIndex
from deskmill.functions.vectors import to_matrix
from deskmill.operators.keyed import top_per_key
from deskmill.session import reliable_checkpoint

TILE_BYTES = 32 << 20
_MAX_TASKS = 100_000
_TILE_KEYS = ("cell", "query_block", "vector_block")


def vector_bytes() -> Column:
    """Return an aggregate of the total embedding size in bytes, aliased as ``vector_bytes``."""
    return F.sum(F.size("embedding") * 4).alias("vector_bytes")


def _build_tile_grid(
    queries: DataFrame, sizes: DataFrame, tile_bytes: int, min_tiles_per_cell: float
) -> DataFrame:
    """Compute query and vector block counts separately for each cell, so that skewed cells don't overload a task."""
    min_query_blocks = F.ceil(min_tiles_per_cell / F.col("vector_blocks"))
    return (
        queries.groupBy("cell")
        .agg(F.ceil(vector_bytes() / tile_bytes).alias("query_blocks"))
        .join(
            sizes.select(
                "cell",
                F.ceil(F.col("vector_bytes") / tile_bytes).alias("vector_blocks"),
            ),
            "cell",
        )
        .withColumn("query_blocks", F.greatest("query_blocks", min_query_blocks))
    )


def search_in_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    top_k: int,
    num_cells: int,
    tile_bytes: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top-k vectors in the cells it probes, as query_key, chunk_id, cell, score and rank.

    ``queries`` has one row (query_key, embedding, cell) per probe, and ``vectors`` has (chunk_id, embedding, cell).
    Both should be materialized, as they are scanned for size before the search. Passing ``sizes`` skips that scan of
    the vectors: it must have at least ``vector_bytes`` for each non-empty ``cell``.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    sizes = vectors.groupBy("cell").agg(vector_bytes()) if sizes is None else sizes
    grid = reliable_checkpoint(
        _build_tile_grid(queries, sizes, tile_bytes, parallelism / num_cells)
    )
    num_tiles = (
        grid.agg(F.sum(F.col("query_blocks") * F.col("vector_blocks"))).first()[0] or 1
    )
    # Tiles are hash-partitioned. Small cells may share a partition, but the tiles of a split cell should be spread out.
    num_partitions = min(max(parallelism, 4 * (num_tiles - num_cells)), _MAX_TASKS)

    def group_by_tile(
        df: DataFrame, key: str, block_column: str, other_block_column: str
    ) -> GroupedData:
        # The grid is safe to broadcast: it has one row per centroid, and the centroids are already broadcast.
        replicated_df = df.join(F.broadcast(grid), "cell").select(
            "cell",
            F.pmod(F.xxhash64(key), F.col(f"{block_column}s")).alias(block_column),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_column}s") - 1)).alias(
                other_block_column
            ),
            key,
            "embedding",
        )
        return replicated_df.repartition(num_partitions, *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        vector_block = vector_block.sort_by("chunk_id")
        query_matrix, vector_matrix = (
            to_matrix(block["embedding"].combine_chunks())
            for block in (query_block, vector_block)
        )
        matches = (
            VectorBlockIndex(vector_matrix, top_k).search(query_matrix)
            if len(vector_matrix)
            else NO_MATCHES
        )
        hit_columns = {
            name: vector_block[name].take(matches.vector)
            for name in ("chunk_id", "cell")
        }
        return pa.table(
            {
                "query_key": query_block["query_key"].take(matches.query),
                **hit_columns,
                "score": matches.score,
            }
        )

    id_columns_ddl = ", ".join(map(" ".join, vectors.select("chunk_id", "cell").dtypes))
    candidates = (
        group_by_tile(queries, "query_key", "query_block", "vector_block")
        .cogroup(group_by_tile(vectors, "chunk_id", "vector_block", "query_block"))
        .applyInArrow(search_tile, f"query_key string, {id_columns_ddl}, score double")
    )
    return top_per_key(candidates, ["query_key"], [F.desc("score"), "chunk_id"], top_k)
