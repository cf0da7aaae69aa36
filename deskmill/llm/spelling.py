"""Group spelling variants in a corpus by mapping each rare word to a much more frequent word at edit distance 1."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import materialize
from deskmill.llm.letter_trie import find_single_edit_pairs
from deskmill.operators.keyed import join_lookup

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"


def _lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII words use Spark's ``lower``, which is equivalent for them and much faster."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def word_occurrences(documents: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in each full text, with A-Z lowercased.

    Null and empty texts produce no rows, duplicate rows are each processed, and other columns are ignored.
    """
    matches = documents.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    return matches.withColumn("word", _lower_ascii(F.col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _neighbour_stats(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each paired word's neighbour count ``n_near``, most frequent neighbour ``form`` and its ``form_n``."""
    edges = (
        F.struct(F.col(a).alias("word"), F.col(b).alias("form"))
        for a, b in (("word", "other"), ("other", "word"))
    )
    neighbours = join_lookup(
        pairs.select(F.inline(F.array(*edges))),
        words.toDF("form", "form_n"),
        ["form"],
        "inner",
    )
    most_frequent = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form")).alias(
        "best"
    )
    grouped = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    return grouped.select(
        "word", "n_near", "best.form", (-F.col("best.rarity")).alias("form_n")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``word`` to the ``root`` of its ``form`` chain. Pointer jumping doubles the reach each iteration."""
    pointers = forms.select("word", F.col("form").alias("root"))
    while True:
        joined = materialize(
            join_lookup(pointers, pointers.toDF("root", "further"), ["root"])
        )
        pointers = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers


def group_variants(
    counts: DataFrame, min_ratio: float = 5, **trie_options: int
) -> DataFrame:
    """Map word counts (``word``, ``n``) to ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Neighbours differ by one inserted, deleted or substituted code point, and ``n_near`` counts them. ``form`` is the
    most frequent neighbour, with ties broken by code point order, provided that its count ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the ``form`` chain.

    Rows without a word or a positive count are ignored, and counts for duplicate words are summed. Words may be empty
    or of any length, other columns are ignored, and empty input gives empty output. ``trie_options`` are passed to
    ``find_single_edit_pairs``.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variant, so the ratio must be above 1."
        )
    valid_counts = counts.filter(F.col("word").isNotNull() & (F.col("n") > 0))
    words = materialize(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
    stats = words.join(
        _neighbour_stats(words, find_single_edit_pairs(words, **trie_options)),
        "word",
        "left",
    ).fillna({"n_near": 0})
    meets_ratio = F.col("form_n") >= min_ratio * F.col("n")
    forms = materialize(
        stats.withColumns(
            {name: F.when(meets_ratio, F.col(name)) for name in ("form", "form_n")}
        )
    )
    with_roots = forms.join(
        _resolve_roots(forms.filter("form IS NOT NULL")), "word", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
