"""Text encoders. All return unit vectors, so the inner product equals the cosine similarity."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deskmill.functions.text import null_if_empty, trim
from deskmill.functions.vectors import sparse_product, to_embeddings, to_matrix
from deskmill.functions.words import ANY_SCRIPT_WORDS, ASCII_WORDS
from deskmill.operators.keyed import join_lookup
from deskmill.session import MAX_BROADCAST_BYTES, reliable_checkpoint
from deskmill.workers import once_per_worker

# A loaded encoder returns one vector per text in the batch.
Encode = Callable[[Sequence[str]], np.ndarray]


class Encoder(ABC):
    """Base class for text embedding models."""

    name: str

    def fingerprint(self) -> str:
        """Return the encoder's identifier. An index stores it and rejects any other encoder."""
        return self.name

    @abstractmethod
    def with_embedding(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the ``embedding`` of ``text``, or null if the text can't be embedded, e.g. because it is blank."""


class WordVectorEncoder(Encoder):
    """Adds up the ``weights`` of a text's words from a table (word, weights), ignoring unknown words.

    Words are runs of a-z and 0-9, unless a column ``any_script`` marks the table as made for all scripts. A table
    that is measured to be small is broadcast; a larger one is joined word by word.
    """

    name = "word-vectors"

    def __init__(
        self, vectors: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self._vectors = vectors
        self._max_broadcast_bytes = max_broadcast_bytes
        self._alphabet = (
            ANY_SCRIPT_WORDS if "any_script" in vectors.columns else ASCII_WORDS
        )

    def fingerprint(self) -> str:
        return f"{self.name}-{self._facts.digest}"

    def with_embedding(self, df: DataFrame, text: Column) -> DataFrame:
        if self._shared is None:
            return self._by_join(df, text).drop("known_words")
        broadcast = self._shared
        tokenizer = self._alphabet

        @F.arrow_udf("array<float>")
        def add_word_vectors(texts: pa.Array) -> pa.Array:
            vocabulary, weights = broadcast.value
            return to_embeddings(
                sparse_product(
                    *tokenizer.find(texts, vocabulary), None, weights, len(texts)
                )
            )

        return df.withColumn("embedding", add_word_vectors(text))

    def with_embedding_and_count(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``embedding`` and ``known_words``, the number of in-vocabulary words in the text."""
        if self._shared is None:
            return self._by_join(df, text)
        broadcast = self._shared
        tokenizer = self._alphabet

        @F.arrow_udf("int")
        def count_known_words(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.bincount(
                    tokenizer.find(texts, broadcast.value[0])[0], minlength=len(texts)
                ),
                pa.int32(),
            )

        return self.with_embedding(df, text).withColumn(
            "known_words", count_known_words(text)
        )

    @cached_property
    def _facts(self) -> Row:
        dimension = F.size("weights")
        return self._vectors.agg(
            F.coalesce(F.sum(dimension * 8 + F.octet_length("word")), F.lit(0)).alias(
                "size"
            ),
            F.max(dimension).alias("dimension"),
            F.hex(F.bit_xor(F.xxhash64("word", "weights"))).alias("digest"),
        ).first()

    @cached_property
    def _shared(self) -> Broadcast | None:
        if self._facts.size > self._max_broadcast_bytes:
            return None
        table = self._vectors.toArrow()
        weights = np.asfortranarray(
            to_matrix(table["weights"].combine_chunks()), np.float64
        )
        return self._vectors.sparkSession.sparkContext.broadcast(
            (table["word"].combine_chunks(), weights)
        )

    def _by_join(self, df: DataFrame, text: Column) -> DataFrame:
        # Checkpoint the input: it is used twice, and recomputing it could repeat model inference.
        df = reliable_checkpoint(df.withColumn("_text", text)).withColumn(
            "_key", F.unhex(F.sha2("_text", 256))
        )
        exploded_words = F.explode(self._alphabet.words("_text")).alias("word")
        words_df = df.select("_key", "_text").distinct().select("_key", exploded_words)
        vector_sum = F.array(
            *(F.sum(F.col("weights")[dim]) for dim in range(self._facts.dimension))
        )
        l2_norm = F.sqrt(F.aggregate("total", F.lit(0.0), lambda acc, x: acc + x * x))
        unit_vector = F.when(
            F.col("length") > 0, F.transform("total", lambda x: x / F.col("length"))
        )
        embeddings_df = (
            words_df.join(self._vectors, "word")
            .groupBy("_key")
            .agg(
                F.count("*").cast("int").alias("known_words"), vector_sum.alias("total")
            )
            .withColumn("length", l2_norm)
            .select(
                "_key",
                "known_words",
                unit_vector.cast("array<float>").alias("embedding"),
            )
        )
        return (
            join_lookup(df, embeddings_df, ["_key"])
            .fillna({"known_words": 0})
            .drop("_key", "_text")
        )


class BatchedEncoder(Encoder):
    """Runs any embedding model on executors. Each Python worker calls ``load`` once and reuses the model."""

    def __init__(
        self, name: str, load: Callable[[], Encode], batch_size: int = 64
    ) -> None:
        self.name, self._batch_size = name, batch_size
        self._load = partial(once_per_worker, "encoder", uuid.uuid4(), load)

    def with_embedding(self, df: DataFrame, text: Column) -> DataFrame:
        load, batch_size = self._load, self._batch_size

        @F.arrow_udf("array<float>")
        def run_encoder(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for arrow_batch in arrow_batches:
                # Deduplicate texts so each is encoded once, and batch them by length to reduce padding.
                dict_array = arrow_batch.dictionary_encode()
                texts = dict_array.dictionary.to_pylist()
                if not texts:
                    yield pa.nulls(len(arrow_batch), pa.list_(pa.float32()))
                    continue
                encode = load()
                order = np.argsort([len(text) for text in texts])
                batches = (
                    order[start : start + batch_size]
                    for start in range(0, len(order), batch_size)
                )
                vectors = np.vstack(
                    [encode([texts[index] for index in batch]) for batch in batches]
                )
                yield to_embeddings(vectors[order.argsort()]).take(dict_array.indices)

        return df.withColumn("embedding", run_encoder(null_if_empty(trim(text))))


def load_sentence_transformer(model: str) -> Encode:
    """Load a pretrained model by name or path. Requires the optional sentence-transformers package on the executors."""
    from sentence_transformers import SentenceTransformer

    transformer = SentenceTransformer(model)
    return lambda texts: transformer.encode(
        list(texts), batch_size=len(texts), show_progress_bar=False
    )


def load_onnx(model_file: str, window: int = 512) -> Encode:
    """Load a transformer exported to ONNX, with its tokenizer.json beside it, and pool its token states by mean.

    A text longer than the network's ``window`` is read window by window, so all of it counts.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(Path(model_file).with_name("tokenizer.json")))
    tokenizer.enable_truncation(window)
    tokenizer.no_padding()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_file, options)

    def encode(texts: Sequence[str]) -> np.ndarray:
        encodings = enumerate(tokenizer.encode_batch(list(texts)))
        text_indices, chunks = zip(
            *(
                (i, chunk.ids)
                for i, enc in encodings
                for chunk in (enc, *enc.overflowing)
            )
        )
        lengths = np.array([len(ids) for ids in chunks])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(chunks)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = session.run(
            None, {node.name: inputs[node.name] for node in session.get_inputs()}
        )[0]
        sums = np.zeros((len(texts), hidden_states.shape[-1]))
        np.add.at(
            sums, list(text_indices), np.einsum("wt,wtd->wd", mask, hidden_states)
        )
        return sums

    return encode


def create_pretrained_encoder(source: str, batch_size: int = 64) -> BatchedEncoder:
    """Create an encoder from an ``.onnx`` file readable by all executors, or from a sentence-transformers model."""
    load = load_onnx if source.endswith(".onnx") else load_sentence_transformer
    return BatchedEncoder(source, partial(load, source), batch_size)
