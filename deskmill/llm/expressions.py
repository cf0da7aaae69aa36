"""Count the unigrams and bigrams in texts, and score texts against a table of n-gram weights.

An ``expression`` is an n-gram encoded as a 64-bit integer. The low 32 bits hold the token's hash; the high 32 bits hold
the previous token's hash for a bigram, or 0 for a unigram.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.batches import slice_by_size
from deskmill.llm.frames import as_bytes, materialize, materialize_as_parquet
from deskmill.operators.keyed import join_lookup, with_key_prefilter
from deskmill.workers import once_per_worker, release_unused_memory

# Long words are split, so that inflected forms share their stem and scripts without spaces are tokenized too.
TOKEN_CHARS = 5
LOW_32_BITS = 0xFFFFFFFF
# At 16 bytes per entry, this caps the broadcast at 32 MB.
MAX_BROADCAST_TERMS = 2_000_000

_BOUNDARY_TOKEN = 1
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Intermediate arrays take about 50x the text size. Counting uses larger chunks to pre-aggregate more duplicate bigrams.
_BYTES_COUNTED_AT_ONCE = 1 << 20
_BYTES_SCORED_AT_ONCE = 1 << 18


def _build_word_char_mask() -> np.ndarray:
    return np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(sys.maxunicode + 1)
        ),
        bool,
    )


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token bigrams of UTF-8 ``texts`` in order, and the index of the text each one came from.

    Words are lowercased runs of letters, marks and digits. Texts with at least one word get a boundary token at each end.
    """
    lowered = [text.decode(errors="replace").lower() for text in texts.to_pylist()]
    code_points = np.frombuffer(
        " ".join(["", *lowered, " " * TOKEN_CHARS]).encode("utf-32-le"), np.uint32
    )
    # Reusing the tokenizer's cache slot evicts any words this worker cached during an earlier packing job.
    is_word_char = once_per_worker(
        "tokenizer", "word characters", _build_word_char_mask
    )[code_points]
    word_starts, word_ends = (
        (np.flatnonzero(np.diff(is_word_char)) + 1).reshape(-1, 2).T
    )
    tokens_per_word = (word_ends - word_starts - 1) // TOKEN_CHARS + 1
    token_starts = (
        word_starts - TOKEN_CHARS * (tokens_per_word.cumsum() - tokens_per_word)
    ).repeat(tokens_per_word) + TOKEN_CHARS * np.arange(tokens_per_word.sum())
    remaining_chars = word_ends.repeat(tokens_per_word) - token_starts
    hashes = np.zeros(len(token_starts), np.uint64)
    for offset in range(TOKEN_CHARS):
        hashes = (
            hashes + code_points[token_starts + offset] * (offset < remaining_chars)
        ) * _HASH_FACTOR

    text_ends = np.searchsorted(
        token_starts, np.cumsum([len(text) + 1 for text in lowered])
    )
    token_counts = np.diff(text_ends, prepend=0)
    tokens = np.insert(
        np.maximum(hashes >> 32, _BOUNDARY_TOKEN + 1),
        text_ends[token_counts > 0],
        _BOUNDARY_TOKEN,
    )
    return (np.roll(tokens, 1) << 32 | tokens).view(np.int64), np.arange(
        len(texts)
    ).repeat(token_counts + (token_counts > 0))


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    yield from (
        chunk
        for batch in batches
        for chunk in slice_by_size(batch, pc.binary_length(batch["text"]), size)
    )
    release_unused_memory()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _split_batches(batches, _BYTES_COUNTED_AT_ONCE):
        bigrams, row_idx = extract_bigrams(chunk["text"])
        unique_bigrams, bigram_idx = np.unique(bigrams, return_inverse=True)
        occurrences = np.sort(bigram_idx * len(chunk) + row_idx)
        bigram_idx, row_idx = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], len(chunk)
        )
        group_masks = {
            name: np.asarray(chunk[name])[row_idx]
            for name in chunk.drop_columns("text").column_names
        }
        counts = {
            name: np.bincount(bigram_idx[mask], minlength=len(unique_bigrams))
            for name, mask in group_masks.items()
        }
        yield pa.record_batch({"pair": unique_bigrams, **counts})


def count_bigrams(texts: DataFrame, groups: dict[str, Column]) -> DataFrame:
    """Return each bigram (``pair``) in the ``text`` column with its document frequency in each of the ``groups``."""
    flagged = texts.select(
        as_bytes("text").alias("text"),
        *(condition.alias(name) for name, condition in groups.items()),
    )
    partial_counts = flagged.mapInArrow(
        _count, ", ".join(f"{name} long" for name in ("pair", *groups))
    )
    return materialize_as_parquet(
        partial_counts.groupBy("pair").agg(
            *(F.sum(name).alias(name) for name in groups)
        ),
        "pair-counts",
    )


def _look_up(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, list_rest: bool
) -> Iterator[pa.RecordBatch]:
    known_ngrams, weights = frequent.value
    for chunk in _split_batches(batches, _BYTES_SCORED_AT_ONCE):
        bigrams, row_idx = extract_bigrams(chunk["text"])
        token_counts = np.bincount(row_idx, minlength=len(chunk))
        ngrams = np.column_stack([bigrams, bigrams & LOW_32_BITS]).ravel()
        row_idx = row_idx.repeat(2)
        unique_ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
        positions = np.searchsorted(known_ngrams, unique_ngrams)
        is_known = known_ngrams[positions] == unique_ngrams
        totals = np.bincount(
            row_idx, (weights[positions] * is_known)[ngram_idx], len(chunk)
        ).astype(np.float64)
        needs_join = (~is_known & list_rest)[ngram_idx]
        unmatched = pa.ListArray.from_arrays(
            np.searchsorted(row_idx[needs_join], np.arange(len(chunk) + 1)),
            ngrams[needs_join],
        )
        keys = chunk.drop_columns("text")
        yield pa.record_batch(
            [*keys.columns, token_counts, totals, unmatched],
            [*keys.column_names, "tokens", "total", "rest"],
        )


def _broadcast_sorted(terms: DataFrame) -> Broadcast:
    ngrams, weights = (
        column.to_numpy() for column in terms.select("expression", "term").toArrow()
    )
    release_unused_memory()
    order = np.argsort(ngrams)
    # Append a max-value sentinel so that searchsorted always returns a valid index.
    ngrams = np.append(ngrams[order], np.iinfo(np.int64).max)
    weights = np.append(weights[order], 0.0)
    return terms.sparkSession.sparkContext.broadcast((ngrams, weights))


@dataclass(frozen=True)
class TermTable:
    """Lookup table of weights for any number of n-grams. ``frequent`` ones are broadcast and ``rare`` ones joined."""

    frequent: Broadcast
    rare: DataFrame | None

    @classmethod
    def of(cls, terms: DataFrame) -> TermTable:
        """Build the table from rows with an ``expression``, its weight (``term``) and a positive occurrence ``count``."""
        freq_bucket = F.floor(4 * F.log2("count"))
        bucket_sizes = terms.groupBy(freq_bucket).count().collect()
        capacity = MAX_BROADCAST_TERMS
        max_rare_bucket = None
        for bucket, size in sorted(bucket_sizes, reverse=True):
            if (capacity := capacity - size) < 0:
                max_rare_bucket = bucket
                break
        is_rare = (
            F.lit(False) if max_rare_bucket is None else freq_bucket <= max_rare_bucket
        )
        frequent = _broadcast_sorted(terms.filter(~is_rare))
        release_unused_memory()
        rare = (
            None
            if max_rare_bucket is None
            else terms.filter(is_rare).select("expression", "term")
        )
        return cls(frequent, rare)

    def per_token(self, texts: DataFrame, *keys: str, passes: int = 1) -> DataFrame:
        """Return ``mean`` for each key: the total n-gram weight of its ``text`` per token, or null if it has no tokens.

        N-grams missing from the table count as 0, and most are filtered out before the join. The rest can be as large
        as the texts, so the join is split into ``passes``, each of which frees its shuffle files before the next.
        """
        if self.rare is None:
            return materialize(self._means(texts, keys))
        shards = (
            texts.filter(F.pmod(F.xxhash64(*keys), passes) == shard_id)
            for shard_id in range(passes)
        )
        return reduce(
            DataFrame.union, (materialize(self._means(shard, keys)) for shard in shards)
        )

    def _means(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        key_cols = [f"key_{i}" for i in range(len(keys))]
        keyed = texts.select(*keys, as_bytes("text")).toDF(*key_cols, "text")
        schema = f"{keyed.drop('text').schema.toDDL()}, tokens long, total double, rest array<long>"
        partial_sums = keyed.mapInArrow(
            partial(_look_up, frequent=self.frequent, list_rest=self.rare is not None),
            schema,
        )
        if self.rare is not None:
            # Carry each text's partial sums through the join under a synthetic join key, so texts are scanned only once.
            exploded = F.posexplode(
                F.array_prepend("rest", F.xxhash64(*key_cols))
            ).alias("place", "expression")
            candidates = with_key_prefilter(
                partial_sums.select(*key_cols, "tokens", "total", exploded),
                self.rare,
                "expression",
                "possible",
            )
            is_synthetic = F.col("place") == 0
            sum_cols = (
                F.when(is_synthetic, F.col(name)).alias(name)
                for name in ("tokens", "total")
            )
            candidates = candidates.filter(is_synthetic | F.col("possible")).select(
                *key_cols, "expression", *sum_cols
            )
            partial_sums = join_lookup(
                candidates, self.rare, ["expression"]
            ).withColumn("total", F.coalesce("total", "term"))
        return (
            partial_sums.groupBy(*key_cols)
            .agg(F.try_divide(F.sum("total"), F.sum("tokens")))
            .toDF(*keys, "mean")
        )
