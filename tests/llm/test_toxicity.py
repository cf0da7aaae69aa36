"""Test the toxicity language models against their formulas and check held-out accuracy. Insults are placeholders."""

import math
import random
import string
import weakref
import zlib
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from deskmill.llm import expressions, frames, recipe
from deskmill.llm.expressions import count_bigrams
from deskmill.llm.kneser_ney import CLASSES, ClassModels, Discounts
from deskmill.llm.queries import toxicity_scores
from deskmill.llm.toxicity import ToxicityModel, fit_isotonic_curve
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import (
    create_documents_df,
    read_fixture_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(count):
    """Yield toxic texts with "zorb" or "grim nack", and non-toxic texts that use "grim" and "nack" as often, but reversed."""
    for doc_id in range(count):
        toxic = doc_id % 4 == 0
        phrase = random.Random(doc_id).choice(
            ["zorb", "grim nack"] if toxic else ["ka", "nack grim"]
        )
        yield doc_id, f"{generate_text(doc_id, 10)} {phrase} {generate_text(-doc_id, 10)}", toxic


def bigrams(text):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]{1,5}", (text or "").lower())
    return list(zip(["", *tokens], [*tokens, ""])) if tokens else []


class ReferenceModels:
    """Reference language models computed directly from the formulas, keyed by class label (True is toxic)."""

    def __init__(self, labelled_texts, discounts=Discounts()):
        bigram_counts = {True: Counter(), False: Counter()}
        for text, toxic in labelled_texts:
            bigram_counts[toxic].update(set(bigrams(text)))
        class_weights = {
            toxic: (bigram_counts[True].total() + bigram_counts[False].total())
            / bigram_counts[toxic].total()
            for toxic in bigram_counts
        }

        def discount_count(counts, toxic, ngram, prior):
            a, b = (
                counts[label][ngram] * class_weights[label] + prior for label in counts
            )
            return counts[toxic][ngram] * (abs(a - b) / (a + b)) ** discounts.sharpness

        self.own, self.after, self.spare, continuation_counts = (
            {True: Counter(), False: Counter()} for _ in range(4)
        )
        self.shared = Counter()
        for toxic in bigram_counts:
            for (previous, token), count in bigram_counts[toxic].items():
                self.own[toxic][previous, token] = discounted_count = discount_count(
                    bigram_counts, toxic, (previous, token), discounts.pair_prior
                )
                self.after[toxic][previous] += count
                self.spare[toxic][previous] += count - discounted_count
                continuation_counts[toxic][token] += count - discounted_count
        for toxic in bigram_counts:
            for token, count in continuation_counts[toxic].items():
                self.own[toxic][None, token] = discounted_count = discount_count(
                    continuation_counts, toxic, token, discounts.token_prior
                )
                self.after[toxic][None] += count
                self.spare[toxic][None] += count - discounted_count
                self.shared[token] += count - discounted_count

    def chance(self, toxic, previous, token):
        # The base probability of an unseen token is arbitrary because it is the same in both classes.
        probability = self.shared.get(token, 1) / (
            self.spare[True][None] + self.spare[False][None]
        )
        for history in (None, previous):
            if history_count := self.after[toxic][history]:
                probability = (
                    self.own[toxic][history, token]
                    + self.spare[toxic][history] * probability
                ) / history_count
        return probability

    def log_ratio(self, text):
        ratios = [
            math.log(self.chance(True, *bigram) / self.chance(False, *bigram))
            for bigram in bigrams(text)
        ]
        return fmean(ratios) if ratios else None


def log_ratios(spark, models, texts):
    ratio_by_index = dict(
        collect_sorted(
            models.log_ratios(
                literal_rows(spark, enumerate(texts), "place int, text string"), "place"
            )
        )
    )
    return [ratio_by_index[index] for index in range(len(texts))]


def fit_model(spark, labelled_rows):
    """Fit a toxicity model on (doc_id, text, toxic) rows."""
    labels_df = literal_rows(
        spark,
        [(doc_id, int(toxic)) for doc_id, _, toxic in labelled_rows],
        LABELS_SCHEMA,
    )
    return ToxicityModel.fit(
        create_documents_df(spark, [row[:2] for row in labelled_rows]), labels_df
    )


@pytest.mark.parametrize("broadcast_terms", [expressions.MAX_BROADCAST_TERMS, 40, 0])
def test_log_ratios_match_normalized_reference_models(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(expressions, "MAX_BROADCAST_TERMS", broadcast_terms)
    rng = random.Random(0)
    words = ["a", "b", "c", "d", "e"]
    labelled_phrases = [
        ("zorb", True),
        ("grim nack", True),
        ("nack grim", False),
        ("a", False),
    ] * 150
    rows = [
        (f"{' '.join(rng.choices(words, k=4))} {phrase} {rng.choice(words)}", toxic)
        for phrase, toxic in labelled_phrases
    ]
    rows += [
        ("Größenwahn, ÉCOLE 日本語のテキスト 🙂 e\u0301", True),
        ("once only", True),
        ("", True),
        (None, False),
    ]
    classes = dict(zip(CLASSES, (F.col("is_toxic"), ~F.col("is_toxic"))))
    models = ClassModels.from_counts(
        count_bigrams(
            literal_rows(spark, rows, "text string, is_toxic boolean"), classes
        )
    )
    assert len(models.terms.frequent.value[0]) <= broadcast_terms + 1

    reference = ReferenceModels(rows)
    for toxic in (True, False):
        for previous in reference.shared:
            assert sum(
                reference.chance(toxic, previous, token) for token in reference.shared
            ) == pytest.approx(1)
    texts = [
        "a zorb b",
        "grim nack",
        None,
        "nack grim",
        "a b c",
        "zorb zorb zorb",
        "...",
        "e grim a nack",
        "",
    ]
    texts += [
        "once only",
        "only once",
        "never seen",
        "größenwahn: école 日本語のテ e\u0301!",
    ]
    assert log_ratios(spark, models, texts) == pytest.approx(
        list(map(reference.log_ratio, texts)), abs=1e-10
    )


def roc_auc(scores, labels):
    """Return the probability that a toxic text scores higher than a non-toxic one, counting ties as half."""
    scores_by_class = (
        [score for score, label in zip(scores, labels) if label == class_label]
        for class_label in (True, False)
    )
    positive_scores, negative_scores = scores_by_class
    return fmean(
        (positive > negative) + (positive == negative) / 2
        for positive in positive_scores
        for negative in negative_scores
    )


@pytest.mark.parametrize("evidence", ["rare", "diffuse"])
def test_learns_rare_insults_and_weakly_predictive_words(spark, evidence):
    rng = random.Random(1)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(620)
    ]
    insults, common_words = words[:120], words[120:]

    def make_labelled_row(doc_id):
        toxic = doc_id % 5 == 0
        if evidence == "rare":
            sampled_words = (
                rng.choices(common_words, k=30) + [insults[doc_id // 5 % 120]] * toxic
            )
        else:
            sampled_words = rng.choices(
                common_words,
                [3 if toxic and index < 125 else 1 for index in range(500)],
                k=80,
            )
        return doc_id, " ".join(rng.sample(sampled_words, len(sampled_words))), toxic

    # Each insult appears in only four of the labelled texts.
    model = fit_model(spark, list(map(make_labelled_row, range(2400))))
    test_rows = list(map(make_labelled_row, range(2400, 3000)))
    score_by_id = dict(
        collect_sorted(
            model.score(create_documents_df(spark, [row[:2] for row in test_rows])),
            "doc_id",
            "score",
        )
    )
    scores = [score_by_id[doc_id] for doc_id, _, _ in test_rows]
    labels = [label for _, _, label in test_rows]
    assert roc_auc(scores, labels) >= 0.95
    confusion_matrix = Counter(
        (label, score >= 0.3) for score, label in zip(scores, labels)
    )
    assert confusion_matrix[True, True] >= 108 and confusion_matrix[False, True] <= 24


def test_worker_releases_packing_word_cache_before_scoring(spark):
    load_encoder = recipe.load_vocabulary().send(spark)
    texts = pa.array(["some plain words"])
    ids = list(load_encoder()(texts))
    cache_ref = weakref.ref(load_encoder().__self__)
    assert len(cache_ref()) >= 3
    expressions.extract_bigrams(texts.cast(pa.binary()))
    assert cache_ref() is None
    assert list(load_encoder()(texts)) == ids


def test_isotonic_curve_pools_decreasing_bins():
    curve = fit_isotonic_curve(
        [(-3, -1, 0, 10), (0, 0, 6, 10), (1, 2, 2, 10), (3, 3, 10, 10)]
    )
    assert [ratio for ratio, _ in curve[1:-1]] == [-3, -1, 0, 2, 3]
    assert [probability for _, probability in curve] == pytest.approx(
        [0, 0, 0, 0.4, 0.4, 1, 1], abs=0.002
    )
    assert len({probability for _, probability in curve}) == len(curve)


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, -1])
def test_detects_toxic_words_and_bigrams_among_edge_cases_with_broadcast_and_shuffle(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(expressions, "MAX_BROADCAST_TERMS", broadcast_rows)
    labelled_rows = list(make_labelled_texts(1000))
    labels = [(doc_id, int(toxic)) for doc_id, _, toxic in labelled_rows[:800]]
    labels += [(0, 0), (1, 0), (1, None), (None, 1), (900_000, 1)]
    edge_cases = [
        (doc_id and doc_id + 5000, *rest) for doc_id, *rest in edge_case_rows()
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in labelled_rows] + edge_cases)
    )
    model = ToxicityModel.fit(
        docs_df, literal_rows(spark, labels + [(5900, 1), (5901, 0)], LABELS_SCHEMA)
    )

    scores = collect_sorted(model.score(docs_df), "doc_id", "score")
    assert len(scores) == len(labelled_rows) + len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.3} == {
        doc_id for doc_id, _, toxic in labelled_rows if toxic
    }
    assert {score for doc_id, score in scores if doc_id in (5900, 5901, 5902)} == {0}
    non_toxic_df = model.drop_toxic(docs_df, 0.3)
    assert non_toxic_df.columns == docs_df.columns and collect_sorted(
        non_toxic_df, "score"
    ) == [("theirs",)] * (750 + len(edge_cases))


def test_learns_common_insult_from_distinct_texts_but_not_duplicates_or_repeats(spark):
    def make_text(doc_id):
        return f"{generate_text(doc_id, 10)}. {'Good day' if doc_id % 4 else 'Utter zorb'}! {generate_text(-doc_id, 10)}"

    labelled_rows = [
        (doc_id, make_text(doc_id), doc_id % 4 == 0) for doc_id in range(400)
    ]
    labelled_rows += [
        (2000 + index, f"Frell dask. {generate_text(2000 + index, 3)}", False)
        for index in range(2500)
    ]
    model = fit_model(
        spark,
        labelled_rows
        + [
            (1000 + index, "Utter zorb! " + "Quib wug. " * 50, True)
            for index in range(49)
        ],
    )

    test_df = create_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400, 500)]
    )
    flagged_ids = {
        doc_id
        for doc_id, score in collect_sorted(model.score(test_df), "doc_id", "score")
        if score >= 0.3
    }
    assert flagged_ids == set(range(400, 500, 4))
    reference = ReferenceModels(
        {row[1:] for row in labelled_rows} | {("Utter zorb! Quib wug. Quib wug.", True)}
    )
    test_texts = ["quib wug", "frell dask", "yarp snib"]
    assert log_ratios(spark, model.models, test_texts) == pytest.approx(
        list(map(reference.log_ratio, test_texts)), abs=1e-10
    )


@pytest.mark.parametrize("rows", [[], [(1, "only one class")]])
def test_scores_are_zero_without_both_classes(spark, rows):
    model = ToxicityModel.fit(
        create_documents_df(spark, rows), literal_rows(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert collect_sorted(model.score(create_documents_df(spark, rows)), "score") == [
        (0.0,)
    ] * len(rows)


def test_query_ranking_matches_reference_on_fixture_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_fixture_rows(data_dir, "documents")
    }
    training_labels = [
        row
        for row in read_fixture_rows(data_dir, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2
    ]
    reference = ReferenceModels(
        {(texts[row["doc_id"]], row["toxic"] == 1) for row in training_labels}
    )
    expected = {doc_id: reference.log_ratio(text) for doc_id, text in texts.items()}
    base_dir = str(data_dir / "sf0.01")
    docs_df = recipe.read(spark, base_dir, "documents")
    ratios_df = recipe.train_toxicity_model(spark, docs_df, base_dir).models.log_ratios(
        docs_df, "doc_id"
    )
    assert dict(collect_sorted(ratios_df)) == pytest.approx(expected, abs=1e-10)
    scores = dict(collect_sorted(toxicity_scores(spark, base_dir), "doc_id", "score"))
    ranked_scores = [
        scores[doc_id]
        for doc_id in sorted(texts, key=lambda doc_id: expected[doc_id] or -math.inf)
    ]
    assert ranked_scores == pytest.approx(sorted(ranked_scores), abs=1e-8)


def test_held_out_accuracy_on_fixture_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_fixture_rows(data_dir, "labels", "sf0.1")
    }
    scored_rows = collect_rows(toxicity_scores(spark, str(data_dir / "sf0.1")))
    assert len(scored_rows) == 10_000 and all(
        row["predicted"] == (row["score"] >= 0.3) for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
