"""Production settings and input tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.mixing import round_robin_weights
from deskmill.llm.pieces import SentencePieceTokenizer
from deskmill.llm.tokens import Vocabulary
from deskmill.llm.toxicity import ToxicityModel
from deskmill.sources.tables import read_parquet, table_path

TOXICITY_THRESHOLD = 0.3
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIN_REPEAT_BYTES = 200
MIX_PARAMS = {
    "weigh": round_robin_weights((5, 2, 1)),
    "total_share": 1.5,
    "max_copies": 2,
}
SEQUENCE_TOKENS = 2048
NEAR_DUPLICATE_COSINE = 0.9
WHITENED_COMPONENTS = 16
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return read_parquet(spark, table_path(tables_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from all training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def load_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used for sequence packing."""
    return Vocabulary.named("word_bpe_49k.json", end_id=0, by_word=True)


def sentence_pieces() -> SentencePieceTokenizer:
    """Load the SentencePiece model used to encode text."""
    return SentencePieceTokenizer.named("piece_bpe_32k.model")


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, tables_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the ``documents`` with labels in ``tables_dir``, excluding the holdout set."""
    return ToxicityModel.fit(
        documents, read(spark, tables_dir, "labels").filter(~is_held_out())
    )
