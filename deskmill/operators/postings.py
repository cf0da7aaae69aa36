"""Posting lists for substring search, mapping each n-gram (``piece``) of up to three characters to its records.

Each list is split into rows covering 64 consecutive ``serial`` numbers: ``block`` identifies the range and ``bits`` is
its bitmap. This keeps values small even for an n-gram in every record, and lets a plain aggregation intersect lists.
N-grams are stored as hashes. A collision only adds candidates, which have to be verified anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.text import let
from deskmill.operators.keyed import join_lookup, join_lookup_adaptive
from deskmill.session import MAX_BROADCAST_BYTES

POSTINGS_SCHEMA = "piece bigint, block bigint, bits bigint"
NGRAM_COUNTS_SCHEMA = "piece bigint, records bigint"

_NGRAM_CHARS = 3
_BLOCK_BITS = 6
# Maximum number of posting lists a search intersects, rarest first, and their maximum length relative to the shortest.
_MOST_ANCHORS, _MOST_TIMES_COMMONER = 6, 50


def block_of(serial: Column | str) -> Column:
    """Return the block number for a record's serial."""
    return F.shiftright(serial, _BLOCK_BITS)


def next_block_start(serial: int) -> int:
    """Round ``serial`` up to a block boundary. Posting lists that are built separately must not share a block."""
    return -(-serial >> _BLOCK_BITS) << _BLOCK_BITS


def _char_ngrams(text: Column, size: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?=([^ ]{{{size}}}))"))


def _normalize_sigma(text: Column | str) -> Column:
    """Normalize the Greek final sigma. Lowercasing depends on word position, so a field and its blob may differ."""
    return F.replace(text, F.lit("ς"), F.lit("σ"))


def record_ngrams(records: DataFrame) -> DataFrame:
    """Return ``serial`` and ``piece`` for each distinct n-gram of ``search_blob``, including the empty n-gram."""

    def extract_ngrams(blob: Column) -> Column:
        return F.array_distinct(
            F.concat(
                F.lit([""]),
                *(_char_ngrams(blob, size + 1) for size in range(_NGRAM_CHARS)),
            )
        )

    ngram = F.explode(let(_normalize_sigma("search_blob"), extract_ngrams)).alias(
        "piece"
    )
    return records.select("serial", ngram).withColumn("piece", F.xxhash64("piece"))


def search_ngrams(searches: DataFrame) -> DataFrame:
    """Return ``search_id`` and ``piece`` for each term's longest n-grams. A blank search yields the empty n-gram."""

    def extract_ngrams(term: Column) -> Column:
        return F.when(F.length(term) < _NGRAM_CHARS, F.array(term)).otherwise(
            _char_ngrams(term, _NGRAM_CHARS)
        )

    terms = F.when(F.size("conditions") > 0, F.col("conditions.needle")).otherwise(
        F.lit([""])
    )
    ngrams = F.flatten(
        F.transform(terms, lambda term: extract_ngrams(_normalize_sigma(term)))
    )
    ngram = F.explode(F.array_distinct(ngrams)).alias("piece")
    return searches.select("search_id", ngram).withColumn("piece", F.xxhash64("piece"))


def posting_lists(ngrams: DataFrame) -> DataFrame:
    """Aggregate ``record_ngrams`` into ``POSTINGS_SCHEMA`` rows. Adjacent records are merged before the shuffle."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        (F.col("serial") % (1 << _BLOCK_BITS)).cast("int"),
    )
    return ngrams.groupBy("piece", block_of("serial").alias("block")).agg(
        F.bit_or(bit).alias("bits")
    )


def ngram_counts(postings: DataFrame) -> DataFrame:
    """Count the ``records`` that contain each n-gram."""
    return postings.groupBy("piece").agg(F.sum(F.bit_count("bits")).alias("records"))


def rarest_ngrams(query_ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each search's most selective ``search_ngrams``, with the number selected in ``anchors``.

    A search yields no rows if any of its n-grams is absent from all records.
    """
    counted_df = join_lookup(query_ngrams, counts, ["piece"]).fillna({"records": 0})
    search_window = Window.partitionBy("search_id")
    record_count = F.col("records")
    rarity_window = search_window.orderBy("records", "piece")
    is_selective = record_count <= _MOST_TIMES_COMMONER * F.first("records").over(
        rarity_window
    )
    flagged_df = counted_df.withColumn(
        "chosen", is_selective & (F.row_number().over(rarity_window) <= _MOST_ANCHORS)
    )
    anchor_count = F.count("*").over(search_window).alias("anchors")
    return flagged_df.filter(F.col("chosen") & (record_count > 0)).select(
        "search_id", "piece", anchor_count
    )


def intersect_postings(
    anchors: DataFrame,
    postings: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """For each ``search_id`` and ``block``, return the bitmap of records containing all its ``rarest_ngrams``."""
    matched_df = join_lookup_adaptive(
        postings, anchors, ["piece"], "inner", max_broadcast_bytes
    )
    aggregates = F.bit_and("bits").alias("bits"), F.count("*").alias("lists")
    merged_df = matched_df.groupBy("search_id", "anchors", "block").agg(*aggregates)
    return merged_df.filter("lists = anchors AND bits != 0").select(
        "search_id", "block", "bits"
    )


def candidates(blocks: DataFrame) -> DataFrame:
    """Expand the bitmaps from ``intersect_postings`` into one row per ``search_id`` and ``serial``."""
    exploded_df = blocks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit((1 << _BLOCK_BITS) - 1)))
    )
    serial = (F.shiftleft("block", _BLOCK_BITS) + F.col("place")).alias("serial")
    return exploded_df.filter(F.getbit("bits", "place") == 1).select(
        "search_id", serial
    )
