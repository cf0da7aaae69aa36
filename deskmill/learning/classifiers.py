"""Ticket classifiers trained on past runs to predict the quality filter's decision and the ticket category.

Both train on all rows and the full vocabulary. Use ``save`` to persist a model and ``load`` to reuse it in a later export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.functions.reuse import reusable
from deskmill.functions.words import ANY_SCRIPT_WORDS
from deskmill.learning.logistic import fit_logistic
from deskmill.operators.keyed import join_lookup_adaptive
from deskmill.schemas import TEXT_FIELDS, THREADS
from deskmill.session import reliable_checkpoint
from deskmill.sources.tables import read_parquet

# Size of the hashed feature space. The weight vector is broadcast to every task.
_PRESCREEN_NUM_FEATURES = 1 << 18
_PRESCREEN_L2_PENALTY = 0.03
_SMOOTHING = 0.05


@reusable
def _extract_ticket_words() -> Column:
    threads = (F.col(f"discussions.{name}.text") for name in THREADS)
    fields = (f"incident_fields.{name}" for name in TEXT_FIELDS)
    return F.array_distinct(ANY_SCRIPT_WORDS.words(F.concat_ws(" ", *fields, *threads)))


@reusable
def _extract_category_features() -> Column:
    """Return the ticket's words plus separate features for title words, which are a stronger topic signal."""
    title_words = F.array_distinct(
        ANY_SCRIPT_WORDS.words("incident_fields.short_description")
    )
    title_features = F.transform(
        title_words, lambda word: F.concat(F.lit("title:"), word)
    )
    return F.concat(_extract_ticket_words(), title_features)


def _build_regression_model(
    weights: DenseVector, intercept: float
) -> LogisticRegressionModel:
    """Wrap fitted weights in an MLlib model for persistence and scoring. PySpark has no constructor for this."""
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    uid = LogisticRegression().uid
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(java_class, uid, weights, intercept)
    )


def fit_prescreen(labelled_tickets: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``quality_keep``, or a constant model if either class is missing."""
    hashing_tf = HashingTF(
        numFeatures=_PRESCREEN_NUM_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    labelled = labelled_tickets.select(
        _extract_ticket_words().alias("words"),
        F.col("quality_keep").cast("double").alias("label"),
    )
    feature_indices = F.unwrap_udt(F.col("features"))["indices"].alias("present")
    training = reliable_checkpoint(
        hashing_tf.transform(labelled).select(feature_indices, "label")
    )
    keep_rate = training.agg(F.avg("label")).first()[0]
    if keep_rate in (None, 0, 1):
        constant = f"double({0.5 if keep_rate is None else keep_rate})"
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {constant} AS keep_probability FROM __THIS__"
                )
            ]
        )
    weights, intercept = fit_logistic(
        training, _PRESCREEN_NUM_FEATURES, _PRESCREEN_L2_PENALTY
    )
    return PipelineModel(
        [hashing_tf, _build_regression_model(DenseVector(weights), intercept)]
    )


def with_keep_probability(tickets: DataFrame, prescreen: PipelineModel) -> DataFrame:
    """Add ``keep_probability``, used to prioritize model calls for the tickets most likely to be kept."""
    scored = prescreen.transform(tickets.withColumn("words", _extract_ticket_words()))
    if "probability" in scored.columns:
        # Round off floating-point noise that depends on the order in which task results were summed during training.
        scored = scored.withColumn(
            "keep_probability", F.round(vector_to_array(F.col("probability"))[1], 6)
        )
    return scored.select(*tickets.columns, "keep_probability")


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as an integer scaled by 1e6, so that sums are order-independent."""
    return F.round(F.log(value) * 1e6).cast("bigint")


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model stored as two DataFrames, so it scales to any number of categories and words.

    A category's score is its ``prior``, plus its ``per_word`` for each in-vocabulary word in the ticket, plus the
    ``gain`` from ``words`` for each of those words seen in that category.
    """

    categories: DataFrame
    words: DataFrame

    def save(self, path: str) -> None:
        self.categories.write.parquet(f"{path}/categories")
        self.words.write.parquet(f"{path}/words")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        return cls(
            read_parquet(spark, f"{path}/categories"),
            read_parquet(spark, f"{path}/words"),
        )


def fit_categories(labelled_tickets: DataFrame) -> CategoryModel:
    """Fit a naive Bayes model that predicts ``category`` from each word's per-category document frequency."""
    # Append an empty-string sentinel to each ticket, so a single pass counts both tickets and words.
    exploded_words = F.explode(F.array_append(_extract_category_features(), "")).alias(
        "word"
    )
    counts = reliable_checkpoint(
        labelled_tickets.select("category", exploded_words)
        .groupBy("category", "word")
        .count()
    )
    is_word = F.col("word") != ""
    count = F.col("count")
    vocabulary_size = counts.select("word").distinct().count()
    categories = counts.groupBy("category").agg(
        _fixed_point_log(F.sum(F.when(~is_word, count))).alias("prior"),
        _fixed_point_log(
            1
            / (
                F.sum(F.when(is_word, count).otherwise(0))
                + _SMOOTHING * vocabulary_size
            )
        ).alias("per_word"),
    )
    gain = _fixed_point_log(1 + count / _SMOOTHING).alias("gain")
    return CategoryModel(
        categories, counts.filter(is_word).select("word", "category", gain)
    )


def with_predicted_category(tickets: DataFrame, model: CategoryModel) -> DataFrame:
    """Add ``predicted_category``, so that category rules can also judge tickets that have none.

    It is the likeliest category that shares a word with the ticket, or else the commonest.
    """
    # Rows with a null category count each ticket's in-vocabulary words.
    vocabulary = model.words.select(
        "word", F.lit(None).alias("category"), F.lit(1).alias("gain")
    ).distinct()
    words = tickets.select(
        "record_id", F.explode(_extract_category_features()).alias("word")
    )
    matched = join_lookup_adaptive(
        words, model.words.unionByName(vocabulary), ["word"], "inner"
    )
    gains = matched.groupBy("record_id", "category").agg(F.sum("gain").alias("gain"))
    known_word_count = F.max(F.when(F.isnull("category"), F.col("gain"))).over(
        Window.partitionBy("record_id")
    )
    scored = join_lookup_adaptive(
        gains.withColumn("known", known_word_count),
        model.categories,
        ["category"],
        "inner",
    )
    score = F.col("prior") + F.col("known") * F.col("per_word") + F.col("gain")
    predictions = scored.groupBy("record_id").agg(
        F.max(F.struct(score, "category"))["category"].alias("predicted_category")
    )
    default_category = F.lit(
        model.categories.agg(F.max(F.struct("prior", "category"))["category"]).first()[
            0
        ]
    )
    predicted_category = F.coalesce("predicted_category", default_category).alias(
        "predicted_category"
    )
    return tickets.join(predictions, "record_id", "left").select(
        *tickets.columns, predicted_category
    )
