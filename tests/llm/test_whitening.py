"""Test rank-one updates and whitening against a direct eigendecomposition. All vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given as any_of
from hypothesis import settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from deskmill.llm import queries
from deskmill.llm.spectra import Spectrum, rank_one_update
from deskmill.llm.whitening import MAX_DIMENSION, Whitening, compute_spectrum
from deskmill.session import reliable_checkpoint
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import read_fixture_rows, collect_sorted, with_conflicting_columns
from tests.support import collect_rows, shuffled_columns

RNG = np.random.default_rng(7)


def embeddings(spark, vectors):
    vector_lists = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    return literal_rows(
        spark, enumerate(vector_lists), "vec_id long, embedding array<double>"
    ).coalesce(3)


def scatter_matrix(points):
    centred = points - points.mean(axis=0)
    return centred.T @ centred


def assert_eigendecomposition(values, vectors, matrix):
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs((vectors * values) @ vectors.T - matrix).max() <= 1e-11 * scale
    assert np.abs(values - np.linalg.eigvalsh(matrix)).max() <= 1e-11 * scale


def reference_whitening(train_points, points, components):
    values, vectors = np.linalg.eigh(scatter_matrix(train_points) / len(train_points))
    values = values[::-1][:components]
    vectors = vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), range(len(values))]
    )
    return (points - train_points.mean(axis=0)) @ vectors / np.sqrt(values)


def collect_whitened(df):
    return [
        row["whitened"]
        for row in sorted(collect_rows(df), key=lambda row: row["vec_id"])
    ]


@pytest.mark.parametrize(
    "values",
    [
        np.zeros(12),
        np.ones(12),
        np.repeat([1.0, 2.0, 3.0], 4),
        1 + 1e-14 * np.arange(12),
        np.logspace(-15, 3, 12),
    ],
    ids=["zero", "equal", "repeated", "nearly equal", "graded"],
)
@pytest.mark.parametrize(
    "pulls",
    [
        np.ones(12),
        np.logspace(-20, 0, 12),
        np.eye(12)[3],
        np.zeros(12),
        np.full(12, 1e9),
    ],
)
def test_rank_one_update_matches_full_decomposition(values, pulls):
    vectors, _ = np.linalg.qr(RNG.normal(size=(12, 12)))
    direction = vectors @ pulls
    expected = (vectors * values) @ vectors.T + np.outer(direction, direction)
    assert_eigendecomposition(*rank_one_update(values, vectors, direction), expected)


@settings(max_examples=150, deadline=None)
@any_of(
    arrays(
        np.float64,
        array_shapes(min_dims=2, max_dims=2, max_side=9),
        elements=st.integers(-3, 3),
    ),
    st.data(),
)
def test_merging_incremental_and_batch_spectra_matches_full_decomposition(points, data):
    split_index = data.draw(st.integers(1, len(points)))
    empty = Spectrum.empty(points.shape[1])
    incremental = empty
    for point in points[split_index:]:
        incremental = incremental.with_points(point[None])
    merged = Spectrum.from_bytes(
        incremental.merged(empty.with_points(points[:split_index])).to_bytes()
    )
    assert merged.count == len(points) and np.allclose(merged.mean, points.mean(axis=0))
    assert_eigendecomposition(merged.values, merged.vectors, scatter_matrix(points))


def test_tree_aggregation_is_exact_with_multiple_levels_and_empty_partitions(spark):
    points = RNG.normal(size=(40, 6)) * np.arange(1, 7)
    vectors_df = reliable_checkpoint(
        embeddings(spark, points)
        .selectExpr("embedding AS vector")
        .repartition(23, "vector")
    )
    spectrum = compute_spectrum(vectors_df, 6, fan_in=3)
    assert_eigendecomposition(spectrum.values, spectrum.vectors, scatter_matrix(points))


def test_whitened_fixture_embeddings_match_reference(spark, data_dir):
    rows = sorted(
        read_fixture_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    actual = collect_whitened(
        queries.whitened_embeddings(spark, str(data_dir / "sf0.01"))
    )
    assert np.allclose(
        actual,
        reference_whitening(np.unique(points, axis=0), points, 16),
        rtol=0,
        atol=1e-9,
    )


def test_large_mean_offset_preserves_precision(spark):
    points = np.floor(RNG.normal(size=(300, 40)) * np.linspace(2, 30, 40))
    whitening = Whitening.fit(shifted_df := embeddings(spark, points + 1e9), 5)
    assert np.allclose(
        collect_whitened(whitening.apply(shifted_df)),
        reference_whitening(points, points, 5),
        rtol=0,
        atol=1e-7,
    )
    assert whitening.identity_error < 1e-12
    assert np.allclose(
        whitening.explained,
        np.linalg.eigvalsh(scatter_matrix(points))[::-1][:5]
        / scatter_matrix(points).trace(),
    )


@pytest.mark.parametrize("distinct", [True, False])
def test_fit_deduplicates_vectors_unless_disabled(spark, distinct):
    points = RNG.normal(size=(30, 4))
    with_duplicates = np.vstack([points, np.tile(points[0], (60, 1))])
    df = embeddings(spark, with_duplicates)
    actual = collect_whitened(Whitening.fit(df, 3, distinct=distinct).apply(df))
    assert np.allclose(
        actual,
        reference_whitening(
            points if distinct else with_duplicates, with_duplicates, 3
        ),
    )


def test_invalid_vectors_yield_null_and_other_columns_are_preserved(spark):
    points = RNG.normal(size=(20, 3))
    infinity = float("inf")
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [1.0, float("nan"), 2.0],
        [infinity, 0.0, 0.0],
        [0.0, -infinity, 0.0],
        [1.0],
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*points, *invalid]),
        ["vector", "whitened", "count", "node", "a.b"],
    )
    result_df = Whitening.fit(df, 16).apply(df)
    actual = collect_whitened(result_df)
    assert np.allclose(actual[:20], reference_whitening(points, points, 3)) and actual[
        20:
    ] == [None] * len(invalid)
    assert result_df.columns == df.columns and not shuffled_columns(result_df)


def test_equal_variances_yield_identity_covariance(spark):
    df = embeddings(spark, np.vstack([np.eye(5), -np.eye(5)]))
    actual = np.array(collect_whitened(Whitening.fit(df, 3).apply(df)))
    assert np.allclose(scatter_matrix(actual) / 10, np.eye(3))


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.2]] * 3, 0),
        ([[0.1 * step, 0.3 * step, 5.0] for step in range(9)], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = embeddings(spark, vectors)
    components_df = Whitening.fit(df, 16, distinct=False).by_component(df, "vec_id")
    assert collect_sorted(components_df, "vec_id", "component") == [
        (vec_id, 1) for vec_id in range(len(vectors) * components)
    ]


def test_rejects_vectors_above_max_dimension(spark):
    with pytest.raises(ValueError, match="dimensions"):
        Whitening.fit(embeddings(spark, [[0.0] * (MAX_DIMENSION + 1)]), 1)


@pytest.mark.parametrize("count", [40, 0], ids=["fitted", "empty"])
def test_saved_model_applies_same_transform_to_new_vectors(spark, tmp_path, count):
    train_points, new_points = (
        RNG.normal(size=(size, 5)) * [9, 5, 3, 2, 1] + 100 for size in (count, 7)
    )
    Whitening.fit(embeddings(spark, train_points), 3).save(spark, str(tmp_path / "fit"))
    loaded = Whitening.load(spark, str(tmp_path / "fit"))
    actual = [
        row.whitened
        for row in sorted(loaded.apply(embeddings(spark, new_points)).collect())
    ]
    assert loaded.count == count
    assert (
        np.allclose(actual, reference_whitening(train_points, new_points, 3))
        if count
        else actual == [None] * 7
    )
