"""Tests for vector search against a brute-force reference, and for the text encoders."""

from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmill.functions.nearest import VectorBlockIndex
from deskmill.functions.vectors import normalize_rows
from deskmill.models.encoders import WordVectorEncoder
from deskmill.operators import pruning
from deskmill.operators.retrieval import VectorIndex, ranked_hits
from deskmill.operators.tiles import search_in_tiles
from deskmill.queries.desk import Desk
from deskmill.sources.tables import literal_rows
from tests.brute import expected
from tests.support import assert_same_rows, collect_rows, stage_total


def make_clustered_vectors(seed, count, dimension=8, spread=0.3):
    """Generate unit vectors around five centroids. The last third are duplicates of the first vector."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(5, dimension))
    vectors = normalize_rows(
        centroids[rng.integers(5, size=count)]
        + spread * rng.normal(size=(count, dimension))
    )
    vectors[count - count // 3 :] = vectors[0]
    return vectors.astype(np.float32)


def reference_top_k(queries, vectors, count):
    scores = (queries[:, None].astype(float) * vectors).sum(axis=2).round(6)
    ranked = np.argsort(-scores, kind="stable")[:, :count].tolist()
    return [
        (query, vector, float(scores[query, vector]))
        for query, top_k in enumerate(ranked)
        for vector in top_k
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    size=st.sampled_from([1, 2, 3, 40, 9000]),
    dimension=st.sampled_from([1, 2, 3, 16]),
    spread=st.sampled_from([0, 1e-7, 1e-3, 0.3, 5]),
    count=st.integers(1, 5),
    uneven=st.booleans(),
)
def test_ring_pruning_preserves_exact_results(size, dimension, spread, count, uneven):
    vectors = make_clustered_vectors(1, size, dimension, spread)
    vectors *= np.linspace(0, 2, size, dtype=np.float32)[:, None] if uneven else 1
    queries = np.vstack(
        [
            make_clustered_vectors(2, 12, dimension),
            -make_clustered_vectors(3, 6, dimension),
            vectors[:2],
        ]
    )
    assert list(
        zip(*VectorBlockIndex(vectors, count).search(queries))
    ) == reference_top_k(queries, vectors, count)


@pytest.mark.parametrize("spread", [0, 0.3, 5])
def test_score_thresholds_drop_lower_scores_and_keep_ties(spread):
    vectors = make_clustered_vectors(1, 900, spread=spread)
    queries = np.vstack([make_clustered_vectors(2, 30), -make_clustered_vectors(3, 9)])
    hits = reference_top_k(queries, vectors, 3)
    min_scores = np.array([score for _, _, score in hits[1::3]])
    expected_hits = [
        (query, vector, score)
        for query, vector, score in hits
        if score >= min_scores[query]
    ]
    assert (
        list(zip(*VectorBlockIndex(vectors, 3).search(queries, floors=min_scores)))
        == expected_hits
    )


def search(spark, queries, vectors, count, probes=None, **options):
    chunks = [(10 * i, f"chunk {i}", vector) for i, vector in enumerate(vectors)] + [
        (5, "none", None)
    ]
    chunks_df = literal_rows(
        spark, chunks[::-1], "chunk_id bigint, name string, embedding array<float>"
    )
    queries_df = literal_rows(
        spark, [*enumerate(queries), (-1, None)], "query int, embedding array<float>"
    )
    hits_df = VectorIndex(chunks_df, **options).with_hits(queries_df, count, probes)
    assert hits_df.filter("query = -1").first().hits == []
    return collect_rows(ranked_hits(hits_df, "query"))


@pytest.mark.parametrize("size", [0, 2, 150])
@pytest.mark.parametrize(
    "options",
    [{}, {"max_broadcast_bytes": 0, "tile_bytes": 600}],
    ids=["broadcast", "tiles"],
)
def test_broadcast_and_tiled_search_return_top_k_chunks(spark, size, options):
    queries = make_clustered_vectors(4, 60)
    vectors = make_clustered_vectors(5, 150)[:size]
    reference_hits = zip(
        cycle(range(1, min(size, 3) + 1)), reference_top_k(queries, vectors, 3)
    )
    expected_rows = [
        (query, rank, 10 * vector, f"chunk {vector}", score)
        for rank, (query, vector, score) in reference_hits
    ]
    assert_same_rows(search(spark, queries, vectors, 3, **options), expected_rows)


def test_pruning_shuffles_clustered_queries_to_few_tiles(spark, monkeypatch):
    rng, probe_counts = np.random.default_rng(1), []
    centroids = rng.normal(size=(60, 16))
    noisy_points = centroids[rng.integers(60, size=6300)] + 0.05 * rng.normal(
        size=(6300, 16)
    )
    points = normalize_rows(noisy_points).astype(np.float32)
    queries = points[:300]
    vectors = points[300:]
    num_blocks = 100

    def count_and_search(queries_df, *args):
        probe_counts.append(queries_df.count())
        return search_in_tiles(queries_df, *args)

    monkeypatch.setattr(pruning, "search_in_tiles", count_and_search)
    rows = search(
        spark,
        queries,
        vectors,
        3,
        max_broadcast_bytes=0,
        tile_bytes=vectors.nbytes // num_blocks,
    )
    hits = [(row["query"], row["chunk_id"] // 10, row["score"]) for row in rows]
    assert sorted(hits) == sorted(reference_top_k(queries, vectors, 3))
    assert sum(probe_counts) < len(queries) * num_blocks / 10


def test_queries_probing_all_cells_are_not_replicated_per_cell(spark):
    points = normalize_rows(np.random.default_rng(2).normal(size=(1100, 32))).astype(
        np.float32
    )
    queries = points[:300]
    vectors = np.vstack([points[300:], points[300:500]])
    with stage_total(spark, "shuffleWriteRecords") as shuffle_records:
        rows = search(
            spark,
            queries,
            vectors,
            3,
            max_broadcast_bytes=0,
            tile_bytes=vectors.nbytes // 20,
        )
    hits = [(row["query"], row["chunk_id"] // 10, row["score"]) for row in rows]
    assert sorted(hits) == sorted(reference_top_k(queries, vectors, 3))
    assert shuffle_records[0] < 25 * (len(queries) + len(vectors))


def test_broadcast_and_tiled_search_match_with_limited_probes(spark):
    queries = make_clustered_vectors(4, 60)
    vectors = make_clustered_vectors(5, 150)
    ivf_options = {"centres": vectors[:12].astype(float), "probes": 2}
    tiled_rows = search(
        spark, queries, vectors, 3, **ivf_options, max_broadcast_bytes=0, tile_bytes=200
    )
    assert_same_rows(tiled_rows, search(spark, queries, vectors, 3, **ivf_options))


def test_word_vectors_too_large_to_broadcast_produce_same_embeddings(
    spark, tables, brute
):
    desk = Desk(spark, tables)
    encoder = WordVectorEncoder(desk.table("word_vectors"), max_broadcast_bytes=0)
    embedded_df = encoder.with_embedding_and_count(
        desk.titles, F.col("short_description")
    )
    assert_same_rows(
        collect_rows(embedded_df.drop("short_description")),
        expected.embed_ticket_titles(brute),
    )


def test_batched_encoder_deduplicates_texts_and_loads_once(spark, witness):
    texts = [
        None,
        " ",
        "other",
        *(["disk " * 3 + "vpn " * 4] * 50),
        *(f"tape {'x' * n}" for n in range(9, 0, -1)),
    ]
    df = literal_rows(spark, enumerate(texts), "place int, text string").coalesce(1)
    rows = collect_rows(
        witness.encoder(batch_size=4).with_embedding(df, F.col("text")).drop("text")
    )
    assert_same_rows(
        rows, enumerate([None] * 3 + [[0.6, 0.0, 0.8]] * 50 + [[0.0, 1.0, 0.0]] * 9)
    )
    assert (witness.loads(), list(map(len, witness.batches()))) == (1, [4, 4, 3])
