"""Score text toxicity using the likelihood ratio between toxic and non-toxic language models."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.expressions import count_bigrams
from deskmill.llm.frames import (
    digest,
    join_prefiltered,
    with_sparse_lookup,
    materialize,
    temp_column_name,
    with_lookup,
)
from deskmill.llm.kneser_ney import CLASSES, ClassModels, Discounts

# One of this many folds of the labelled texts is held out for calibration.
_CALIBRATION_FOLDS = 4
# The probability saturates for mean log-ratios beyond this magnitude.
_MAX_LOG_RATIO = 50.0
# The corpus is joined to the rare terms in this many passes, which keeps shuffle files well below the corpus size.
_SCORING_PASSES = 3

# The (log-ratio, toxicity probability) points of an increasing piecewise linear calibration curve.
Curve = list[tuple[float, float]]


def fit_isotonic_curve(bins: Iterable[tuple[float, float, int, int]]) -> Curve:
    """Fit an isotonic regression to ascending bins of (min log-ratio, max log-ratio, toxic count, total count).

    A very small slope is added so that the curve still ranks texts within a pool.
    """
    pools: list[tuple[float, float, int, int]] = []
    for min_ratio, max_ratio, n_toxic, n_total in bins:
        while pools and pools[-1][2] * n_total >= n_toxic * pools[-1][3]:
            min_ratio, _, prev_toxic, prev_total = pools.pop()
            n_toxic, n_total = n_toxic + prev_toxic, n_total + prev_total
        pools.append((min_ratio, max_ratio, n_toxic, n_total))
    observed = {
        edge: n_toxic / n_total for *edges, n_toxic, n_total in pools for edge in edges
    }
    probs = {-_MAX_LOG_RATIO: 0.0, **observed, _MAX_LOG_RATIO: 1.0}
    return [
        (edge, 0.998 * probs[edge] + 0.002 * index / (len(probs) - 1))
        for index, edge in enumerate(probs)
    ]


def _calibrate(models: ClassModels | None, examples: DataFrame) -> Curve | None:
    """Fit a calibration curve to labelled ``examples`` using under 300 bins. Return None if a class is missing."""
    if models is None:
        return None
    ratios = models.log_ratios(
        examples.withColumn("text_key", digest("text")), "text_key", "is_toxic"
    )
    binned = ratios.dropna().groupBy(
        F.round(8 * F.asinh(1e6 * F.col("log_ratio"))).alias("bin")
    )
    aggs = (
        F.min("log_ratio"),
        F.max("log_ratio"),
        F.count_if("is_toxic").alias("toxic"),
        F.count("*").alias("texts"),
    )
    bins = sorted(binned.agg(*aggs).drop("bin").collect())
    return (
        fit_isotonic_curve(bins)
        if 0 < sum(row.toxic for row in bins) < sum(row.texts for row in bins)
        else None
    )


def _interpolate(curve: Curve, ratio: Column) -> Column:
    score = F.when(ratio <= curve[0][0], curve[0][1])
    for (x0, y0), (x1, y1) in zip(curve, curve[1:]):
        score = score.when(ratio <= x1, y0 + (ratio - x0) * ((y1 - y0) / (x1 - x0)))
    return F.round(score.otherwise(curve[-1][1]), 9)


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the curve that maps their log-ratio to a probability. Both are None if no fit exists."""

    models: ClassModels | None
    curve: Curve | None

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, discounts: Discounts = Discounts()
    ) -> ToxicityModel:
        """Train on the full text of all ``documents`` that have ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        A bigram is counted once per distinct text in each class, so exact duplicates and repetition within a text
        have no effect. Null ids and labels are ignored, and a document with conflicting labels is treated as toxic.
        """
        valid = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        doc_labels = materialize(
            valid.groupBy("doc_id").agg(
                (F.max(F.col("toxic").cast("int")) > 0).alias("is_toxic")
            )
        )
        labelled = join_prefiltered(
            documents.select("doc_id", "text"), doc_labels, doc_labels.count(), "doc_id"
        )
        examples = labelled.select("text", "is_toxic").distinct()
        is_holdout = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0

        class_filters = dict(zip(CLASSES, (F.col("is_toxic"), ~F.col("is_toxic"))))
        train_filters = {
            f"trial_{name}": in_class & ~is_holdout
            for name, in_class in class_filters.items()
        }
        counts = count_bigrams(examples, class_filters | train_filters)
        train_counts = counts.withColumns(
            {name: F.col(f"trial_{name}") for name in CLASSES}
        )
        curve = _calibrate(
            ClassModels.from_counts(train_counts, discounts),
            examples.filter(is_holdout),
        )
        models = ClassModels.from_counts(counts, discounts)
        return cls(models, curve or _calibrate(models, examples))

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` with the probability that the text is toxic. Only the ``text`` column is used.

        Texts that are null or have no letter or digit score 0, as does every text if the labels lacked a class.
        Long texts are not truncated, duplicate rows are each scored, an existing ``output_col`` is replaced, and empty
        input gives empty output.
        """
        if self.curve is None:
            return documents.withColumn(output_col, F.lit(0.0))
        return with_lookup(
            documents, digest("text"), self._scores_by_text(documents, output_col)
        )

    def _scores_by_text(self, documents: DataFrame, output_col: str) -> DataFrame:
        keyed = documents.select(digest("text").alias("text_key"), "text")
        ratios = self.models.log_ratios(keyed, "text_key", passes=_SCORING_PASSES)
        score = F.when(F.isnull("log_ratio"), 0.0).otherwise(
            _interpolate(self.curve, F.col("log_ratio"))
        )
        return ratios.select("text_key", score.alias(output_col))

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        if self.curve is None:
            return documents.filter(F.lit(threshold > 0))
        score_col = temp_column_name("score")
        toxic_scores = self._scores_by_text(documents, score_col).filter(
            F.col(score_col) >= threshold
        )
        return (
            with_sparse_lookup(documents, digest("text"), toxic_scores)
            .filter(F.isnull(score_col))
            .drop(score_col)
        )
