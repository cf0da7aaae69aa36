"""Detect license notices with MinHash LSH over sliding windows, then verify candidates by shingle containment.

Each window spans ``2 * stride`` shingles and advances by ``stride``, so any run of ``stride`` shingles is fully
contained in some window. Templates are split into segments of at most that length. If a passage contains a given
fraction of a template, it contains at least that fraction of some segment, which gives a lower bound on the Jaccard
similarity of the segment and its window. The number of bands is derived from that bound. Only DataFrame functions are
used, and only candidate passages are shuffled.
"""

from __future__ import annotations

import json
import math
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import let
from deskmill.llm.frames import (
    create_literal_df,
    digest,
    with_sparse_lookup,
    materialize,
)
from deskmill.llm.license_notices import NOTICES

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# The index for this many template characters takes tens of megabytes. Larger template sets use additional scans.
_MAX_BROADCAST_CHARACTERS = 200_000
_LOW_31_BITS = (1 << 31) - 1


@dataclass(frozen=True)
class LicenseScanner:
    """Scan documents for ``templates``: (license name, text) pairs with at least ``shingle_words`` words of text.

    A template-length passage containing ``min_containment`` of the template's shingles is retrieved with probability
    at least ``recall``. Words are lowercase runs of letters and digits. Increasing ``band_rows`` reduces false
    positive candidates but requires many more bands, so it only helps if all templates are long.

    A template may mark ``{{key phrases}}``, such as a name and a version. A passage must contain these verbatim, in
    order, and at most twice as far apart as in the template.
    """

    templates: Sequence[tuple[str, str]] = NOTICES
    min_containment: float = 0.85
    recall: float = 0.9999
    shingle_words: int = 3
    stride: int = 6
    band_rows: int = 1

    def __post_init__(self) -> None:
        if not (
            self.templates and 0 < self.min_containment <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "A scan needs templates, a containment up to 1 and a recall below 1."
            )

    def bands(self, min_segment_size: int) -> int:
        """Return the bands needed to reach ``recall`` for segments of at least ``min_segment_size`` shingles."""

        def min_jaccard(num_shingles: int) -> float:
            overlap = math.ceil(self.min_containment * num_shingles - 1e-9)
            return overlap / (2 * self.stride + num_shingles - overlap)

        similarity = min(map(min_jaccard, range(min_segment_size, self.stride + 1)))
        return math.ceil(
            math.log(1 - self.recall) / math.log(1 - similarity**self.band_rows)
        )

    def find(self, documents: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` and detected ``license``, with the highest ``containment`` of its templates.

        ``near_word`` is the word offset of the first matching window. Texts are searched in full; null, empty and
        too-short texts produce no rows. A passage that matches several licenses reports all of them; key phrases
        distinguish related licenses. Rows with the same ID, including null, are aggregated together. Other columns
        are ignored, and empty input gives empty output.
        """
        matches = reduce(
            DataFrame.union,
            (self._matches(documents, batch) for batch in self._batches()),
        )
        aggregations = F.max("containment").alias("containment"), F.min("start").cast(
            "long"
        ).alias("near_word")
        return matches.groupBy("doc_id", "license").agg(*aggregations)

    def _batches(self) -> Iterator[list[tuple[str, str]]]:
        batch, size = [], 0
        for template in self.templates:
            if batch and size + len(template[1]) > _MAX_BROADCAST_CHARACTERS:
                yield batch
                batch, size = [], 0
            batch.append(template)
            size += len(template[1])
        yield batch

    def _matches(
        self, documents: DataFrame, template_batch: Sequence[tuple[str, str]]
    ) -> DataFrame:
        rows = (
            (i, name, text, _build_key_phrase_pattern(text))
            for i, (name, text) in enumerate(template_batch)
        )
        schema = "template int, license string, text string, key_pattern string"
        templates = _with_words(create_literal_df(documents.sparkSession, rows, schema))
        segments = self._segments(templates)
        min_segment_size = segments.agg(
            F.min(F.size(self._shingles(F.col("words"))))
        ).first()[0]
        if not min_segment_size:
            raise ValueError(
                f"Every template needs at least {self.shingle_words} words."
            )
        num_bands = self.bands(min_segment_size)
        index = self._band_keys(
            segments.withColumn("start", F.lit(0)), num_bands
        ).select("band_key", "template", "reach")

        texts = _with_words(documents.select(digest("text").alias("text_key"), "text"))
        last_start = F.greatest(
            F.size("words") - self.shingle_words - self.stride, F.lit(0)
        )
        windows = texts.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(self.stride)))
        )
        collisions = self._band_keys(windows, num_bands).join(
            F.broadcast(index.distinct()), "band_key"
        )
        # A window of a long license collides in most bands, so deduplicate the hits before extracting passages.
        hits = (
            collisions.select("text_key", "start", "template", "reach")
            .distinct()
            .groupBy("text_key")
        )
        hits_by_text = materialize(
            hits.agg(
                F.collect_list(F.struct("start", "template", "reach")).alias("hits")
            )
        )
        retrieved = with_sparse_lookup(
            documents.select("doc_id", "text"), digest("text"), hits_by_text
        ).filter("hits IS NOT NULL")

        passage_start = F.greatest(F.col("start") - F.col("reach"), F.lit(0))
        passage_end = F.col("start") + 2 * self.stride + F.col("reach")
        passage = F.array_join(
            F.slice("words", passage_start + 1, passage_end - passage_start), " "
        ).alias("passage")
        candidates = (
            _with_words(retrieved)
            .select("*", F.inline("hits"))
            .select("doc_id", "start", "template", passage)
        )
        template_shingles = templates.select(
            "template",
            "license",
            "key_pattern",
            self._shingles(F.col("words")).alias("wanted"),
        )
        overlap = F.size(
            F.array_intersect("wanted", self._shingles(F.split("passage", " ")))
        )
        scored = candidates.join(F.broadcast(template_shingles), "template").withColumn(
            "containment", overlap / F.size("wanted")
        )
        has_key_phrases = F.regexp_like(
            F.concat(F.lit(" "), "passage", F.lit(" ")), "key_pattern"
        )
        matches = scored.filter(
            (F.col("containment") >= self.min_containment) & has_key_phrases
        )
        return matches.select("doc_id", "license", "containment", "start")

    def _segments(self, templates: DataFrame) -> DataFrame:
        """Split each template evenly into segments of up to ``stride`` shingles. ``reach`` is its total word count."""
        num_shingles = F.greatest(
            F.size("words") - self.shingle_words + 1, F.lit(1)
        ).cast("long")
        num_segments = F.ceil(num_shingles / self.stride)
        start, end = (
            F.floor((F.col("segment") + offset) * num_shingles / num_segments).cast(
                "int"
            )
            for offset in (0, 1)
        )
        words = F.slice("words", start + 1, end - start + self.shingle_words - 1)
        segments = templates.withColumn(
            "segment", F.explode(F.sequence(F.lit(0), num_segments - 1))
        )
        return segments.select(
            "template", F.size("words").alias("reach"), words.alias("words")
        )

    def _shingles(self, words: Column) -> Column:
        def distinct_shingles(tokens: Column) -> Column:
            start_tokens = F.slice(
                tokens, 1, F.greatest(F.size(tokens) - self.shingle_words + 1, F.lit(0))
            )
            shingles = F.transform(
                start_tokens,
                lambda _, i: F.array_join(
                    F.slice(tokens, i + 1, self.shingle_words), " "
                ),
            )
            return F.array_distinct(shingles)

        return let(words, distinct_shingles)

    def _band_keys(self, windows: DataFrame, num_bands: int) -> DataFrame:
        """Return a row per band for the ``words`` window at ``start``. ``band_key`` hashes the band and its MinHashes.

        Shingles are columns rather than an array, which keeps this hot loop in generated code. A window that extends
        past the end repeats the last shingle. Each MinHash permutes the 31-bit hashes with its own odd multiplier.
        """
        last_start = F.size("words") - self.shingle_words
        hashes = {
            f"shingle_{offset}": F.xxhash64(
                *(
                    F.get("words", F.least(F.col("start") + offset, last_start) + i)
                    for i in range(self.shingle_words)
                )
            ).bitwiseAND(_LOW_31_BITS)
            for offset in range(2 * self.stride)
        }
        random_bits = random.Random(0).getrandbits
        factors = [
            {f"factor_{row}": random_bits(31) | 1 for row in range(self.band_rows)}
            for _ in range(num_bands)
        ]
        schema = f"array<struct<{', '.join(f'{name}: long' for name in factors[0])}>>"
        banded = windows.withColumns(hashes).select(
            "*", F.inline(F.from_json(F.lit(json.dumps(factors)), schema))
        )
        minhashes = (
            F.least(
                *(
                    (F.col(name) * F.col(factor)).bitwiseAND(_LOW_31_BITS)
                    for name in hashes
                )
            )
            for factor in factors[0]
        )
        return banded.withColumn("band_key", F.xxhash64("factor_0", *minhashes))


def _build_key_phrase_pattern(template: str) -> str:
    """Build a regex for the template's key phrases in space-padded text. With no key phrases, every passage matches."""
    parts = (
        re.findall(r"[^\W_]+", part)
        for part in re.split(r"\{\{|\}\}", template.lower())[1:-1]
    )
    subpatterns = (
        (
            f"(?: [^ ]+){{0,{2 * len(words)}}}"
            if index % 2
            else "".join(f" {word}" for word in words)
        )
        for index, words in enumerate(parts)
    )
    return "".join(subpatterns) + " "


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "words",
        F.regexp_extract_all(
            F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
        ),
    )
