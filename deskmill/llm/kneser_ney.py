"""Train and apply two interpolated Kneser-Ney bigram models in Spark, one for toxic and one for ordinary text.

For a class ``c`` and a token ``w`` following ``v``::

    P_c(w | v) = (pairs_c(v, w) - discount)  / after_c(v)   +  backoff_c(v) * P_c(w)
    P_c(w)     = (continued_c(w) - discount) / continued_c  +  backoff_c    * shared(w) / shared

Following Kneser and Ney, the counts at each order are the discounts from the next higher order. The continuation count
``continued_c(w)`` sums the discounts of the bigrams ending in ``w``. Both classes back off to ``shared(w)``, which sums
the discounts of ``w`` across the two classes.

There is no pruning: every observed n-gram has its own weight. Instead, the discount is a fraction of the count, and is
larger for n-grams that are rarer or more evenly split between the classes. With a constant discount, spurious
differences between the classes, such as their language mix, accumulate over a text and outweigh its few toxic words.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.expressions import LOW_32_BITS, TermTable
from deskmill.llm.frames import join_by_lookup_size, materialize

CLASSES = ("toxic", "ordinary")


@dataclass(frozen=True)
class Discounts:
    """Discounting parameters. An n-gram retains the fraction ``(|a - b| / (a + b)) ** sharpness`` of its counts.

    ``a`` and ``b`` are its counts in the two classes, each scaled to the combined class size, plus a prior count.
    Bigrams far outnumber unigrams, so more of them skew towards one class by chance and they need a larger prior.
    """

    token_prior: float = 10.0
    pair_prior: float = 200.0
    sharpness: float = 4.0

    def __post_init__(self) -> None:
        if min(self.token_prior, self.pair_prior, self.sharpness) <= 0:
            raise ValueError("The priors and the sharpness must be positive.")

    def with_kept(
        self, counts: DataFrame, prior: float, class_sizes: Mapping[str, float]
    ) -> DataFrame:
        """Add a ``kept_*`` column with the discounted count for each class."""
        toxic, ordinary = (
            F.col(name) * (sum(class_sizes.values()) / class_sizes[name]) + prior
            for name in CLASSES
        )
        kept_fraction = F.pow(
            F.abs(toxic - ordinary) / (toxic + ordinary), self.sharpness
        )
        return counts.withColumns(
            {f"kept_{name}": kept_fraction * F.col(name) for name in CLASSES}
        )


@dataclass(frozen=True)
class ClassModels:
    """Log-likelihood ratio of the two models, stored as n-gram weights (``terms``) added to an unseen-token baseline."""

    terms: TermTable
    unseen_log_ratio: float

    @classmethod
    def from_counts(
        cls, counts: DataFrame, discounts: Discounts = Discounts()
    ) -> ClassModels | None:
        """Fit the models on ``count_bigrams`` output with one group per class. Return None if a class has no text."""
        class_sizes = _sum_columns(counts, *CLASSES)
        if not all(class_sizes.values()):
            return None
        observed = counts.select("pair", *CLASSES).filter(_sum_over_classes("{}") > 0)
        token_cols = {
            "previous": F.shiftrightunsigned("pair", 32),
            "token": F.col("pair").bitwiseAND(LOW_32_BITS),
        }
        bigrams = discounts.with_kept(
            observed.withColumns(token_cols), discounts.pair_prior, class_sizes
        )
        unigrams = materialize(
            discounts.with_kept(
                _compute_token_counts(bigrams), discounts.token_prior, class_sizes
            )
        )

        totals = _sum_columns(
            unigrams.withColumn("rows", F.lit(1)),
            "rows",
            *CLASSES,
            *(f"kept_{name}" for name in CLASSES),
        )
        discount_mass = {
            name: totals[name] - totals[f"kept_{name}"] for name in CLASSES
        }
        shared_prob = (_sum_over_classes("{}") - _sum_over_classes("kept_{}")) / sum(
            discount_mass.values()
        )
        unigram_probs = {
            f"alone_{name}": (F.col(f"kept_{name}") + discount_mass[name] * shared_prob)
            / totals[name]
            for name in CLASSES
        }
        unigrams = unigrams.withColumns(unigram_probs)
        unseen_log_ratio = math.log(
            (discount_mass["toxic"] / totals["toxic"])
            / (discount_mass["ordinary"] / totals["ordinary"])
        )
        # Each token is followed by exactly one other, so its backoff weight can be folded into its unigram term.
        unigram_term = _log_ratio("alone") + _log_ratio("backoff") - unseen_log_ratio
        terms = unigrams.select(
            "token", unigram_term, _sum_over_classes("after_{}")
        ).union(_compute_bigram_terms(bigrams, unigrams, totals["rows"]))
        return cls(
            TermTable.of(terms.toDF("expression", "term", "count")), unseen_log_ratio
        )

    def log_ratios(self, texts: DataFrame, *keys: str, passes: int = 1) -> DataFrame:
        """Return ``log_ratio`` for each key: the toxic minus ordinary log-likelihood of its ``text``, per token.

        The result is null for texts with no tokens.
        """
        # Round off floating-point noise that depends on summation order.
        ratio = F.round(F.col("mean") + self.unseen_log_ratio, 11)
        return self.terms.per_token(texts, *keys, passes=passes).select(
            *keys, ratio.alias("log_ratio")
        )


def _sum_columns(df: DataFrame, *columns: str) -> dict[str, float]:
    return df.agg(*(F.sum(name).alias(name) for name in columns)).first().asDict()


def _sum_over_classes(column_template: str) -> Column:
    return sum(F.col(column_template.format(name)) for name in CLASSES)


def _log_ratio(prefix: str) -> Column:
    return F.log(F.col(f"{prefix}_toxic") / F.col(f"{prefix}_ordinary"))


def _compute_token_counts(bigrams: DataFrame) -> DataFrame:
    """Compute each token's per-class continuation count, context count (``after_*``) and ``backoff_*`` weight."""
    exploded_tokens = F.posexplode(F.array("previous", "token")).alias("side", "either")
    is_context, aggregations = F.col("side") == 0, []
    for name in CLASSES:
        count = F.col(name)
        discounted_count = F.col(f"kept_{name}")
        context_count = F.sum(F.when(is_context, count))
        aggregations += [
            F.sum(F.when(~is_context, count - discounted_count)).alias(name),
            context_count.alias(f"after_{name}"),
            (
                1
                - F.sum(F.when(is_context, discounted_count))
                / F.greatest(context_count, F.lit(1))
            ).alias(f"backoff_{name}"),
        ]
    return (
        bigrams.select("*", exploded_tokens)
        .groupBy(F.col("either").alias("token"))
        .agg(*aggregations)
    )


def _compute_bigram_terms(
    bigrams: DataFrame, unigrams: DataFrame, vocabulary_size: int
) -> DataFrame:
    """Return each bigram with the between-class log-ratio of its gain over the backoff estimate, and its count."""
    context_cols = (
        f"{prefix}_{name}" for prefix in ("after", "backoff") for name in CLASSES
    )
    bigrams = join_by_lookup_size(
        bigrams,
        unigrams.select(F.col("token").alias("previous"), *context_cols),
        vocabulary_size,
        ["previous"],
    )
    bigrams = join_by_lookup_size(
        bigrams,
        unigrams.select("token", *(f"alone_{name}" for name in CLASSES)),
        vocabulary_size,
        ["token"],
    )
    for name in CLASSES:
        discounted_prob = F.col(f"kept_{name}") / F.greatest(f"after_{name}", F.lit(1))
        bigrams = bigrams.withColumn(
            f"gain_{name}",
            1 + discounted_prob / (F.col(f"backoff_{name}") * F.col(f"alone_{name}")),
        )
    return bigrams.select("pair", _log_ratio("gain"), _sum_over_classes("{}"))
