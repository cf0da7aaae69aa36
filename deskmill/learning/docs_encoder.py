"""Train word vectors on the documentation corpus, for deployments without a pretrained embedding model.

Uses latent semantic analysis (Deerwester et al., 1990): the leading singular vectors of the chunks' TF-IDF matrix,
computed by subspace iteration (Halko et al., 2011). Each iteration is one pass over the chunks without a shuffle.
Words are hashed into a fixed number of buckets, so every word gets a vector while the size of the broadcast matrix
stays bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.vectors import sparse_product, to_list_array
from deskmill.functions.words import ANY_SCRIPT_WORDS
from deskmill.models.encoders import WordVectorEncoder
from deskmill.operators.keyed import join_lookup
from deskmill.operators.totals import sum_over_batches
from deskmill.session import reliable_checkpoint
from deskmill.sinks.outputs import validate_output_folders, write_parquet
from deskmill.sources.tables import read_parquet

_NUM_HASH_BUCKETS = 1 << 17


def _hash_to_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), _NUM_HASH_BUCKETS)


def _multiply_by_gram_matrix(
    texts: DataFrame, buckets: np.ndarray, idf_weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where each row of A is a text's L2-normalized TF-IDF vector over ``buckets``."""
    broadcast = texts.sparkSession.sparkContext.broadcast((buckets, idf_weights, basis))

    def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
        used_buckets, idf, basis_vectors = broadcast.value
        text_idx = pc.list_parent_indices(batch["slots"]).to_numpy()
        bucket_idx = used_buckets.searchsorted(batch["slots"].flatten())
        flat_idx, term_freq = np.unique(
            text_idx * len(used_buckets) + bucket_idx, return_counts=True
        )
        text_idx, bucket_idx = np.divmod(flat_idx, len(used_buckets))
        tfidf = term_freq * idf[bucket_idx]
        tfidf /= np.sqrt(np.bincount(text_idx, tfidf * tfidf))[text_idx]
        return sparse_product(
            bucket_idx,
            text_idx,
            tfidf,
            sparse_product(text_idx, bucket_idx, tfidf, basis_vectors, len(batch)),
            len(used_buckets),
        )

    product = sum_over_batches(texts.select("slots"), compute_partial_product)
    broadcast.destroy()
    return product


def _fit_bucket_vectors(
    texts: DataFrame, text_count: int, dimension: int, tolerance: float
) -> DataFrame:
    """Return a vector (``axes``) for each non-empty hash bucket (``slot``).

    Iterates until the relative gain in explained variance is at most ``tolerance``.
    """
    counts = (
        texts.select(F.explode(F.array_distinct("slots")).alias("slot"))
        .groupBy("slot")
        .count()
    )
    buckets, doc_freq = (
        column.to_numpy() for column in counts.toArrow().sort_by("slot").columns
    )
    vectors = np.zeros((len(buckets), dimension), np.float32)
    basis = np.random.default_rng(0).standard_normal(vectors.shape)
    variance_history = []
    while len(buckets) and (
        len(variance_history) < 3
        or variance_history[-1] > variance_history[-2] * (1 + tolerance)
    ):
        product = _multiply_by_gram_matrix(
            texts, buckets, np.log((text_count + 1) / doc_freq), basis
        )
        basis, variances, _ = np.linalg.svd(product, full_matrices=False)
        variance_history.append(variances.sum())
        # Scale the components by their singular values so that topics outweigh differences in phrasing.
        vectors[:, : basis.shape[1]] = basis * np.sqrt(variances)
    list_array = to_list_array(
        pa.array(vectors.ravel()), np.full(len(vectors), dimension)
    )
    return texts.sparkSession.createDataFrame(
        pa.table({"slot": buckets, "axes": list_array})
    )


def learn_word_vectors(
    texts: DataFrame, dimension: int = 64, tolerance: float = 0.002
) -> DataFrame:
    """Train on the ``text`` column and return a (word, weights) table of all its words for ``WordVectorEncoder``."""
    tokenized = (
        texts.select("text")
        .distinct()
        .select(ANY_SCRIPT_WORDS.words("text").alias("words"))
    )
    texts = reliable_checkpoint(
        tokenized.withColumn("slots", F.transform("words", _hash_to_bucket))
    )
    text_count = texts.count()
    doc_freqs = (
        texts.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    bucket_vectors = _fit_bucket_vectors(texts, text_count, dimension, tolerance)
    weights = F.transform(
        "axes", lambda x: (x * F.log((text_count + 1) / F.col("count"))).cast("float")
    )
    joined = join_lookup(
        doc_freqs.withColumn("slot", _hash_to_bucket(F.col("word"))),
        bucket_vectors,
        ["slot"],
    )
    return joined.select(
        "word", weights.alias("weights"), F.lit(True).alias("any_script")
    )


def learn_encoder(
    texts: DataFrame, path: str, *, overwrite: bool = False
) -> WordVectorEncoder:
    """Train word vectors, write them to ``path`` and return an encoder backed by the saved table."""
    validate_output_folders(texts.sparkSession, [path], overwrite)
    write_parquet(learn_word_vectors(texts), path, overwrite=overwrite)
    return WordVectorEncoder(read_parquet(texts.sparkSession, path))
