"""Language identification using averaged hashed subword embeddings and a linear softmax, with calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.batches import make_scalar_udf
from deskmill.llm.frames import materialize, temp_column_name
from deskmill.operators.keyed import join_lookup
from deskmill.session import broadcast_value
from deskmill.sources.tables import literal_rows

UNDETERMINED = "und"

_MAX_SUBWORD_CHARS = 4
_CHARS_PER_BATCH = 1 << 14
# Snippet lengths for training and calibration. Full documents are rarely ambiguous, so short inputs are needed too.
_SNIPPET_LENGTHS = (12, 30, 80, 200)
_CALIBRATION_FOLDS = 5
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_texts`` texts, totalling at most ``max_bytes``, are collected to the driver.

    The rejection threshold is the lowest confidence at which the accepted holdout snippets reach ``precision``.
    """

    max_texts: int = 6_000
    max_bytes: int = 32 << 20
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    min_steps: int = 8_000
    learning_rate: float = 1.0
    precision: float = 0.99
    seed: int = 0


def _words(text: Column | str) -> Column:
    """Normalize text to lowercase words with a space on each side. Return null if the text has no letters."""
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return F.when(F.regexp_like(text, F.lit(r"\p{L}")), normalized)


def hash_subwords(text: str, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the character 1- to 4-grams of each space-padded word, in bounded batches."""
    for start in range(0, len(text), _CHARS_PER_BATCH):
        chunk = text[start : start + _CHARS_PER_BATCH + _MAX_SUBWORD_CHARS - 1]
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        in_word = codes != ord(" ")
        hashes = np.zeros(len(codes) + 1, np.uint32)
        valid = np.ones(len(codes) + 1, bool)
        ngram_hashes = []
        for length in range(1, min(_MAX_SUBWORD_CHARS, len(codes)) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[length - 1 :]
            ) * np.uint32(0x9E3779B1)
            valid = valid[:-1] & in_word[length - 2 : -1] if length > 2 else valid[:-1]
            ngram_hashes.append(
                hashes[:_CHARS_PER_BATCH][
                    (valid if length > 1 else in_word)[:_CHARS_PER_BATCH]
                ]
            )
        yield np.concatenate(ngram_hashes) >> (32 - bucket_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over mean subword embeddings, with a calibrated temperature and threshold."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Train on a bounded sample of ``text`` and ``lang``, ignoring rows with no language or no letters.

        Distinct texts are sampled by hash and stratified by language, so the same rows give the same model.
        """
        sample = _sample_training_texts(labelled_df, config)
        languages = tuple(sorted({language for _, language in sample}))
        rng = np.random.default_rng(config.seed)
        shape = (1 << config.bucket_bits, config.dimensions)
        weights = rng.normal(0, 1, (config.dimensions, len(languages))).astype(
            np.float32
        )
        model = cls(languages, np.zeros(shape, np.float32), weights)
        train_set, holdout_set = [], []
        for label, language in enumerate(languages):
            for index, text in enumerate(
                (text for text, lang in sample if lang == language), start=1
            ):
                (train_set if index % _CALIBRATION_FOLDS else holdout_set).append(
                    (text, label)
                )
        model._descend(train_set, config, rng)
        return (
            model._calibrated(holdout_set, config.precision, rng)
            if holdout_set
            else model
        )

    def _subwords(self, text: str) -> Iterator[np.ndarray]:
        return hash_subwords(text, len(self.embeddings).bit_length() - 1)

    def _logits(self, text: str) -> np.ndarray:
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for buckets in self._subwords(text):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / count @ self.weights

    def _descend(
        self,
        examples: Sequence[tuple[str, int]],
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with SGD, one text or snippet per step, decaying the learning rate linearly to 0."""
        steps = max(config.epochs * len(examples), config.min_steps) if examples else 0
        lengths = rng.choice([*_SNIPPET_LENGTHS, config.max_bytes], steps)
        for step, (index, length) in enumerate(zip(rng.permutation(steps), lengths)):
            text, label = examples[index % len(examples)]
            subwords = np.concatenate(
                list(self._subwords(_sample_snippet(text, length, rng)))
            )
            buckets, counts = np.unique(subwords, return_counts=True)
            frequencies = (counts / len(subwords)).astype(np.float32)
            vectors = self.embeddings[buckets]
            mean = frequencies @ vectors
            error = _softmax(mean @ self.weights)
            error[label] -= 1
            error *= config.learning_rate * (1 - step / steps)
            self.embeddings[buckets] = vectors - np.outer(
                frequencies, self.weights @ error
            )
            self.weights[:] -= np.outer(mean, error)

    def _calibrated(
        self,
        holdout_set: Sequence[tuple[str, int]],
        precision: float,
        rng: np.random.Generator,
    ) -> LanguageModel:
        """Return a copy with the temperature that minimizes holdout log loss and a threshold for ``precision``."""
        snippets = (
            _sample_snippet(text, length, rng)
            for text, _ in holdout_set
            for length in _SNIPPET_LENGTHS
        )
        logits = np.array([self._logits(snippet) for snippet in snippets])
        labels = np.repeat([label for _, label in holdout_set], len(_SNIPPET_LENGTHS))
        # Label smoothing keeps a perfectly classified sample from driving the temperature to zero.
        smoothing = 1 / (len(labels) + 2)
        targets = np.eye(len(self.languages))[labels] * (
            1 - smoothing
        ) + smoothing / len(self.languages)

        def log_loss(temperature: float) -> float:
            return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

        temperature = min(np.geomspace(0.1, 10, 81), key=log_loss)
        confidence = _softmax(logits / temperature).max(axis=1)
        order = np.argsort(-confidence)
        precision_at_k = np.cumsum(
            (logits.argmax(axis=1) == labels)[order]
        ) / np.arange(1, len(order) + 1)
        threshold = confidence[order][precision_at_k >= precision].min(initial=1.0)
        return replace(
            self,
            temperature=float(temperature),
            threshold=float(min(threshold, precision)),
        )

    def _predict(self, text: str | None) -> tuple[str, float, bool]:
        if text is None or not self.languages:
            return UNDETERMINED, 0.0, True
        probs = _softmax(self._logits(text) / self.temperature)
        return (
            self.languages[probs.argmax()],
            float(probs.max()),
            bool(probs.max() < self.threshold),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and a low-confidence flag ``rejected``.

        Predictions use the full text and no other column. Text that is null or has no letters is labelled ``und``
        with score 0 and rejected, as is all text if the model had no training data. Ties go to the language that sorts
        first. Duplicate rows are preserved, existing output columns are overwritten, and empty input gives empty
        output. The model is broadcast, and its size is fixed by ``TrainingConfig``.
        """
        model = broadcast_value(documents.sparkSession, self)
        prediction_col = temp_column_name("language")
        predict = make_scalar_udf(
            lambda text: model.value._predict(text), _PREDICTION_SCHEMA
        )
        fields = {
            name: F.col(prediction_col)[name]
            for name in ("lang_pred", "score", "rejected")
        }
        return (
            documents.withColumn(prediction_col, predict(_words("text")))
            .withColumns(fields)
            .drop(prediction_col)
        )


def _sample_snippet(text: str, length: int, rng: np.random.Generator) -> str:
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _sample_training_texts(
    labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Sample (normalized text, language) pairs. Only hashes and sizes are ranked; texts are fetched afterwards."""
    size = F.octet_length("text")
    is_valid = (
        F.col("lang").isNotNull()
        & F.col("text").rlike(r"\p{L}")
        & (size <= config.max_bytes)
    )
    hashed = labelled_df.filter(is_valid).select(
        "text", "lang", F.xxhash64("text", "lang").alias("lot"), size.alias("size")
    )
    distinct = materialize(hashed.drop("text").distinct())
    with_counts = join_lookup(
        distinct, distinct.groupBy("lang").agg(F.count("*").alias("texts")), ["lang"]
    )
    # Hashes are uniform, so this estimates a text's rank within its language without sorting a language in one task.
    rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("texts")
    candidates = (
        with_counts.orderBy(rank, "lot")
        .limit(config.max_texts)
        .select("lot", "size")
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    sample_keys = [
        (row.lot,)
        for row, total in zip(candidates, cumulative_bytes)
        if total <= config.max_bytes
    ]
    sample_keys_df = F.broadcast(
        literal_rows(labelled_df.sparkSession, sample_keys, "lot long")
    )
    sample = hashed.join(sample_keys_df, "lot").dropDuplicates(["lot"])
    return [
        (text, language)
        for _, text, language in sorted(
            sample.select("lot", _words("text"), "lang").collect()
        )
    ]
