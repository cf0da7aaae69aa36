"""Tests that compare approximate queries with exact results and evaluate trained models on held-out rows."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from deskmill.learning.classifiers import (
    CategoryModel,
    fit_categories,
    fit_prescreen,
    with_keep_probability,
    with_predicted_category,
)
from deskmill.learning.docs_encoder import learn_encoder
from deskmill.learning.logistic import fit_logistic
from deskmill.models.encoders import WordVectorEncoder
from deskmill.queries import learning
from deskmill.sources.tables import literal_rows
from tests.brute import expected, text
from tests.brute.desk import BruteForceDesk, flatten_ticket, group_by
from tests.brute.text import field
from tests.made_up import make_record
from tests.support import sorted_column_values, collect_rows, stage_total, table

TRAINING_CUTOFF = datetime(2026, 1, 22, tzinfo=UTC)


def group_by_category(tickets):
    return group_by(tickets, lambda ticket: field(ticket, "category").lower())


def test_context_length_percentiles(result, brute):
    rows = result("approx_context_lengths")
    groups = group_by_category(brute.tickets)
    assert sorted((r["category"], r["percent"]) for r in rows) == [
        (c, p) for c in sorted(groups) for p in (50, 90, 99)
    ]
    for row in rows:
        lengths = sorted(
            len(brute.contexts[ticket["record_id"]])
            for ticket in groups[row["category"]]
        )
        min_rank, max_rank = (
            (row["percent"] + error) / 100 * len(lengths) for error in (-0.5, 0.5)
        )
        assert row["records"] == len(lengths)
        assert (
            row["context_chars"]
            in lengths[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
        )


def test_distinct_counts(result, brute):
    groups = {
        ("category", name): tickets
        for name, tickets in group_by_category(brute.tickets).items()
    }
    groups["all", ""] = brute.tickets
    for row in result("approx_ticket_variety"):
        tickets = groups.pop((row["scope"], row["category"]))
        field_names = ("sys_created_by", "short_description")
        values = [
            (
                flatten_ticket(ticket)[2],
                *(field(ticket, name).lower() for name in field_names),
            )
            for ticket in tickets
        ]
        exact_counts = [len(set(column) - {""}) for column in zip(*values)]
        assert row["records"] == len(tickets)
        assert [row["tickets"], row["requesters"], row["titles"]] == pytest.approx(
            exact_counts, rel=0.05
        )
    assert not groups


@pytest.mark.parametrize("name", ["short_description", "close_notes"])
def test_frequent_texts(result, brute, name):
    exact_counts = Counter(
        filter(None, (field(ticket, name).lower() for ticket in brute.tickets))
    )
    approx_counts = {
        row["text"]: row["records"]
        for row in result("approx_frequent_texts")
        if row["field_name"] == name
    }
    tolerance = exact_counts.total() / 400
    assert {
        value for value, count in exact_counts.items() if count >= 2 * tolerance
    } <= approx_counts.keys()
    assert all(
        exact_counts[value] >= tolerance >= abs(count - exact_counts[value])
        for value, count in approx_counts.items()
    )


def test_docs_index_clustering_converges(result, brute):
    rows = sorted(result("cluster_docs_index"), key=lambda row: row["chunk_id"])
    chunks = [chunk for chunk in brute.index if chunk["embedding"]]
    assert [row["chunk_id"] for row in rows] == [chunk["chunk_id"] for chunk in chunks]
    embeddings = np.array([chunk["embedding"] for chunk in chunks])
    cells = np.array([row["cell"] for row in rows])
    num_distinct = len(np.unique(embeddings, axis=0))
    num_cells = math.ceil(math.sqrt(num_distinct))
    assert set(cells) <= set(range(num_cells)) and 2 * len(set(cells)) >= num_cells
    assert len(np.unique(np.column_stack([embeddings, cells]), axis=0)) == num_distinct

    nonempty_cells, cell_indices = np.unique(cells, return_inverse=True)
    cell_sums = np.array(
        [embeddings[cells == cell].sum(axis=0) for cell in nonempty_cells]
    )
    similarity = embeddings @ cell_sums.T / np.linalg.norm(cell_sums, axis=1)
    assigned_similarity = similarity[np.arange(len(embeddings)), cell_indices]
    assert [row["similarity"] for row in rows] == pytest.approx(assigned_similarity)
    assert similarity.max(axis=1).mean() - assigned_similarity.mean() <= 0.0005


def test_approximate_retrieval_meets_recall_threshold(result, brute):
    rows_by_record = group_by(
        sorted(result("approx_doc_retrieval"), key=lambda row: row["rank"]),
        lambda row: row["record_id"],
    )
    hits, ranking_by_title = [], {}
    for ticket in brute.tickets:
        title = field(ticket, "short_description")
        exact_results = brute.in_index(ticket)
        rows = rows_by_record.get(ticket["record_id"], [])
        ranking = [(-row["score"], row["chunk_id"]) for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, len(exact_results) + 1))
        assert (
            ranking
            == sorted(set(ranking))
            == ranking_by_title.setdefault(title, ranking)
        )
        for row in rows:
            expected_score = np.dot(
                brute.embed(title), brute.index[row["chunk_id"]]["embedding"]
            )
            assert row["score"] == pytest.approx(expected_score, abs=1e-6)
            hits.append(row["score"] >= exact_results[-1][1] - 0.00001)
    assert np.mean(hits) >= 0.9


@pytest.fixture(scope="module")
def large(data_dir):
    """Return the path of a dataset large enough for training, and its brute-force reference."""
    return str(data_dir / "sf0.1"), BruteForceDesk(data_dir / "sf0.1")


def test_prescreen_meets_auc_threshold_on_holdout(spark, large):
    tables_dir, brute = large
    probabilities = dict(learning.learn_gate_prescreen(spark, tables_dir).collect())
    holdout = [
        ticket for ticket in brute.tickets if ticket["loaded_at"] >= TRAINING_CUTOFF
    ]
    assert probabilities.keys() == {ticket["record_id"] for ticket in holdout}
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    labelled = [
        ticket
        for ticket in holdout
        if text.reply_object(brute.reply(ticket, "gate")) is not None
    ]
    by_label = group_by(labelled, lambda ticket: brute.gate(ticket)[1])
    positive_scores, negative_scores = (
        [probabilities[ticket["record_id"]] for ticket in by_label[label]]
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 >= 0.78


def test_category_model_meets_accuracy_threshold_on_holdout(spark, large):
    tables_dir, brute = large
    rows = collect_rows(learning.learn_ticket_category(spark, tables_dir))
    expected_ids = [
        t["record_id"]
        for t in brute.tickets
        if t["loaded_at"] >= TRAINING_CUTOFF or not field(t, "category")
    ]
    assert sorted(row["record_id"] for row in rows) == sorted(expected_ids)
    assert {row["predicted_category"] for row in rows} <= group_by_category(
        brute.tickets
    ).keys() - {""}
    assert (
        np.mean(
            [
                row["category"] == row["predicted_category"]
                for row in rows
                if row["category"]
            ]
        )
        >= 0.8
    )


def test_trained_encoder_nearest_neighbours_share_a_topic(spark, large):
    tables_dir, brute = large
    rows = sorted(
        tuple(row.values())
        for row in collect_rows(learning.learn_docs_encoder(spark, tables_dir))
    )
    chunks = sorted(expected.chunk_doc_pages(brute))
    assert [row[:2] for row in rows] == [chunk[:2] for chunk in chunks]
    embeddings = np.array([row[2] for row in rows])
    assert embeddings.shape[1] == 64 and np.linalg.norm(
        embeddings, axis=1
    ) == pytest.approx(1, abs=1e-4)
    similarity = embeddings @ embeddings.T
    for field_index in (0, 5):
        codes = np.unique(
            [chunk[field_index] for chunk in chunks], return_inverse=True
        )[1]
        similarity[np.equal.outer(codes, codes)] = -2
    topics = np.array([chunk[0].split("/")[0] for chunk in chunks])
    assert np.mean(topics[similarity.argmax(axis=1)] == topics) >= 0.93


@pytest.mark.parametrize(
    "query", [learning.learn_gate_prescreen, learning.learn_ticket_category]
)
def test_training_is_deterministic_on_edge_cases(spark, made_up_tables, query):
    first_run, second_run = (
        sorted(query(spark, made_up_tables).collect()) for _ in range(2)
    )
    assert (
        first_run == second_run
        and first_run
        and all(row[-1] is not None for row in first_run)
    )


def test_encoder_trains_with_fewer_words_than_dimensions(spark, made_up_tables):
    embeddings = np.array(
        [
            row.embedding
            for row in learning.learn_docs_encoder(spark, made_up_tables).collect()
        ]
    )
    assert embeddings.shape[1] == 64 and np.linalg.norm(
        embeddings, axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_saved_encoder_embeds_non_latin_text(spark, tmp_path):
    texts = ["диск квота", "диск место", "сеть туннель", "сеть маршрут"]
    learn_encoder(
        literal_rows(spark, zip(texts), "text string"), str(tmp_path / "encoder")
    )
    encoder = WordVectorEncoder(spark.read.parquet(str(tmp_path / "encoder")))
    inputs = literal_rows(spark, zip([*texts, "ТУННЕЛЬ?"]), "text string")
    embeddings = dict(encoder.with_embedding(inputs, F.col("text")).collect())
    assert (
        max(
            texts,
            key=lambda candidate: np.dot(embeddings[candidate], embeddings["ТУННЕЛЬ?"]),
        )
        == "сеть туннель"
    )


def test_saved_model_predicts_and_insufficient_data_yields_constant_predictions(
    spark, tmp_path
):
    tickets = table(
        spark,
        "ticket_records",
        [make_record(n, short_description=("disk", "tape")[n % 2]) for n in range(6)],
    )
    labels = {
        "category": F.col("incident_fields.short_description"),
        "quality_keep": F.lit(True),
    }
    examples = tickets.withColumns(labels)
    fit_categories(examples).save(str(tmp_path / "model"))
    predictions = with_predicted_category(
        examples, CategoryModel.load(spark, str(tmp_path / "model"))
    )
    assert predictions.filter("category = predicted_category").count() == 6
    assert (
        with_predicted_category(tickets, fit_categories(examples.limit(0)))
        .first()
        .predicted_category
        is None
    )
    assert (
        sorted_column_values(
            with_keep_probability(tickets, fit_prescreen(examples)), "keep_probability"
        )
        == [1.0] * 6
    )


def test_category_model_supports_hundreds_of_classes(spark):
    rows = [
        make_record(
            n, short_description=f"help with topic{n % 400}", category=f"c{n % 400}"
        )
        for n in range(2000)
    ]
    tickets = table(spark, "ticket_records", rows).withColumn(
        "category", F.col("incident_fields.category")
    )
    model = fit_categories(tickets.filter("record_id < 1600"))
    predictions = with_predicted_category(tickets.filter("record_id >= 1600"), model)
    assert predictions.filter("category = predicted_category").count() == 400


def test_saved_prescreen_separates_classes_using_rare_words(spark, tmp_path):
    common_words = " ".join(f"common{n}" for n in range(1100))
    rows = [
        make_record(n, short_description=f"rare{n % 100}", description=common_words)
        for n in range(500)
    ]
    tickets = table(spark, "ticket_records", rows).withColumn(
        "quality_keep", F.col("record_id") % 2 == 0
    )
    fit_prescreen(tickets.filter("record_id < 400")).save(str(tmp_path / "model"))
    scored = with_keep_probability(
        tickets.filter("record_id >= 400"), PipelineModel.load(str(tmp_path / "model"))
    )
    positive_scores, negative_scores = (
        sorted_column_values(
            scored.filter(F.col("quality_keep") == label), "keep_probability"
        )
        for label in (True, False)
    )
    assert min(positive_scores) > max(negative_scores)


def test_skewed_word_frequencies_do_not_slow_prescreen_convergence(spark):
    rng = np.random.default_rng(0)
    titles = (" ".join(f"w{word}" for word in rng.zipf(1.3, 12)) for _ in range(4000))
    tickets = table(
        spark,
        "ticket_records",
        [make_record(n, short_description=title) for n, title in enumerate(titles)],
    )
    label = F.col("incident_fields.short_description").contains("w3") != (
        F.col("record_id") % 5 == 0
    )
    with stage_total(spark, "resultSize") as result_bytes:
        fit_prescreen(tickets.coalesce(2).withColumn("quality_keep", label))
    assert result_bytes[0] < 50e6


def test_fit_logistic_matches_mllib_coefficients(spark):
    rng = np.random.default_rng(1)
    features = rng.random((300, 6)) < [0, 0.02, 0.1, 0.3, 0.5, 0.7]
    labels = features @ rng.normal(size=6) + rng.logistic(size=300) > 1
    rows = (
        (np.flatnonzero(row), row.astype(float), float(label))
        for row, label in zip(features, labels)
    )
    examples = literal_rows(
        spark, rows, "present array<int>, marks array<double>, label double"
    ).coalesce(1)
    estimator = LogisticRegression(regParam=0.03, standardization=False, tol=1e-12)
    mllib_model = estimator.fit(
        examples.withColumn("features", array_to_vector("marks"))
    )
    # At least one partition stays empty.
    weights, intercept = fit_logistic(examples.repartition(3, "label"), 6, 0.03)
    assert [*weights, intercept] == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-4
    )


def test_trained_encoder_does_not_truncate_large_vocabulary(spark, tmp_path):
    texts = literal_rows(
        spark,
        [(" ".join(f"w{n}x{k}" for k in range(30)),) for n in range(4000)],
        "text string",
    )
    encoder = learn_encoder(texts, str(tmp_path / "encoder"))
    assert spark.read.parquet(str(tmp_path / "encoder")).count() == 120_000
    assert (
        encoder.with_embedding(texts, F.col("text")).filter("embedding IS NULL").count()
        == 0
    )
