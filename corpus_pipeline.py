"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the SparkSession, the previous stage's output, and the table directory. All stages process full
texts without truncation, return empty output for empty input, and accept nulls in any column. Extra columns,
regardless of name, pass through unchanged until the packing stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm import recipe
from deskmill.llm.cli import main
from deskmill.llm.mixing import mix_sources
from deskmill.llm.packing import pack_documents
from deskmill.llm.repeats import remove_repeats
from deskmill.llm.simhash import drop_near_duplicates
from deskmill.session import new_scratch_path
from deskmill.sources.tables import read_parquet


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same result. If the labels lack a class, all rows are kept.
    """
    return recipe.train_toxicity_model(spark, docs, sf_dir).drop_toxic(
        docs, recipe.TOXICITY_THRESHOLD
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (nulls last, ties broken by text).

    Identical rows count as duplicates, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, **recipe.SIMHASH_PARAMS)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings, drop documents that become empty, and recompute ``n_chars``.

    Every occurrence is removed, including across duplicate rows. Null, empty and short texts are unchanged.
    """
    return remove_repeats(docs, recipe.MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero or more times, and copies keep the original id.

    A null source is its own group. Null and blank texts have no words and are dropped. Duplicate rows count separately.
    """
    return mix_sources(docs, **recipe.MIX_PARAMS)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence and offset within that sequence.

    A null or empty text yields only the end token. Every copy of a document is packed under the same id.
    """
    return pack_documents(docs, recipe.load_vocabulary(), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed_by_source),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = recipe.read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = read_parquet(spark, f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(jobs=[run])
