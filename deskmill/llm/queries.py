"""Queries that run each corpus operator with its production settings on a full table from a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm import recipe
from deskmill.llm.frames import as_bytes, create_literal_df
from deskmill.llm.language import LanguageModel
from deskmill.llm.licenses import LicenseScanner
from deskmill.llm.mixing import assign_copies
from deskmill.llm.order_minhash import OrderMinHash
from deskmill.llm.packing import pack_documents
from deskmill.llm.range_join import group_near_vectors
from deskmill.llm.recipe import is_held_out, read
from deskmill.llm.repeats import bytes_outside_spans, mark_repeats
from deskmill.llm.simhash import group_near_duplicates
from deskmill.llm.spelling import count_words, group_variants, word_occurrences
from deskmill.llm.urls import classify_urls
from deskmill.llm.whitening import Whitening


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return LicenseScanner().find(read(spark, tables, "documents"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read(spark, tables, "documents"), **recipe.SIMHASH_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words it contributes to the mix."""
    assigned = assign_copies(read(spark, tables, "documents"), **recipe.MIX_PARAMS)
    sampled_words = F.col("mix.size") * F.col("mix.copies")
    return assigned.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        sampled_words.alias("taken"),
        "source",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether it was rejected for low confidence."""
    documents = read(spark, tables, "documents")
    predictions = LanguageModel.fit(documents.filter(~is_held_out())).identify(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    documents = read(spark, tables, "documents")
    scored = recipe.train_toxicity_model(spark, documents, tables).score(documents)
    predicted = (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether deduplication keeps it."""
    return group_near_vectors(
        read(spark, tables, "embeddings"), recipe.NEAR_DUPLICATE_COSINE
    )


def repeated_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's total and repeated byte counts, its span count, and a digest of the remaining bytes."""
    marked = mark_repeats(read(spark, tables, "documents"), recipe.MIN_REPEAT_BYTES)
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return marked.select(
        "doc_id",
        F.length(as_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's Order MinHash fingerprint, to be stored and compared with later versions."""
    return read(spark, tables, "documents").select(
        "doc_id", OrderMinHash().fingerprint("text").alias("fingerprint")
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(
        read(spark, tables, "documents"),
        recipe.load_vocabulary(),
        recipe.SEQUENCE_TOKENS,
        keep_ids=False,
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the rule or scores behind the decision."""
    rules = create_literal_df(
        spark, recipe.URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read(spark, tables, "pages"), rules)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Project each vector onto the leading principal components, scaled to unit variance."""
    embeddings = read(spark, tables, "embeddings")
    return (
        Whitening.fit(embeddings, recipe.WHITENED_COMPONENTS)
        .apply(embeddings)
        .select("vec_id", "whitened")
    )


def piece_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    tokenized = recipe.sentence_pieces().round_trip(read(spark, tables, "documents"))
    return tokenized.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("pieces.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Map frequent long words in the documents to their more common spellings."""
    return group_variants(
        count_words(word_occurrences(read(spark, tables, "documents")))
    )
