"""Tokenize texts and split the token ids into chunks that fit the sequence length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from deskmill.llm.batches import to_record_batches, slice_by_size
from deskmill.session import MAX_BROADCAST_BYTES, broadcast_value
from deskmill.workers import once_per_worker, release_unused_memory

# Encodes texts as uint32 token ids, without special tokens or the end-of-document id.
Encode = Callable[[pa.Array], Iterator[bytes]]

_ID_BYTES = 4
_BYTES_PER_BATCH = 8 << 20
_CHUNKS_PER_BATCH = 1024
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)
# Per-worker word cache limits: number of entries and bytes per word. A full cache uses about 90 MB.
_REMEMBERED_WORDS = 600_000
_REMEMBERED_WORD_BYTES = 40
_PROBE_TEXT = "Two wörds,\tthen\n it's 42. ΟΔΟΣ."


def _encode(tokenizer: Tokenizer, data: bytes) -> bytes:
    return array(
        "I",
        tokenizer.encode(data.decode(errors="replace"), add_special_tokens=False).ids,
    ).tobytes()


class _NormalizedCharCache(dict):
    """Cache of each character's mid-word form after normalization and pre-tokenization; a space if it splits words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        word = f"x{chr(code_point)}x"
        word = self._normalizer.normalize_str(word) if self._normalizer else word
        parts = self._splitter.pre_tokenize_str(word) if self._splitter else []
        self[code_point] = parts[0][0][1:-1] if len(parts) == 1 else " "
        return self[code_point]


class _WordTokenCache(dict):
    """Lazily populated cache of token ids by word.

    Preprocessing dominates tokenization time, so purely alphabetic words go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _NormalizedCharCache(tokenizer)
        self._marks = {punct: _encode(tokenizer, bytes([punct])) for punct in b".,;:!?"}

    def __missing__(self, word: bytes) -> bytes:
        punct_ids = self._marks.get(word[-1], b"") if word else b""
        stripped = word[:-1] if punct_ids else word
        if punct_ids and stripped in self:
            return self[stripped] + punct_ids
        text = stripped.decode(errors="replace")
        if not (text.isalpha() and is_normalized("NFKC", text)) or " " in (
            normalized := text.translate(self._spellings)
        ):
            return _encode(self._tokenizer, word)
        ids = array(
            "I", [token.id for token in self._model.tokenize(normalized)]
        ).tobytes()
        if len(self) < _REMEMBERED_WORDS and len(stripped) <= _REMEMBERED_WORD_BYTES:
            self[stripped] = ids
        return ids + punct_ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each text. Arrow splits several megabytes at a time, so Python only handles the distinct words."""
        return chain.from_iterable(
            map(
                self._encode_some,
                slice_by_size(texts, pc.binary_length(texts), _BYTES_PER_BATCH),
            )
        )

    def _encode_some(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        ids = pa.array(
            map(self.__getitem__, distinct), pa.large_binary(), size=len(distinct)
        ).take(dict_array.indices)
        _, offsets, data = ids.buffers()
        boundaries = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        return (data[start:end].to_pybytes() for start, end in pairwise(boundaries))


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file on the driver and the end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and splits words from punctuation. Each distinct word is then
    encoded only once, which gives the same ids several times faster.
    """

    path: str
    end_id: int = 0
    by_word: bool = False

    @classmethod
    def named(
        cls,
        name: str,
        directory: str | None = None,
        end_id: int = 0,
        by_word: bool = False,
    ) -> Vocabulary:
        """Create a vocabulary for the file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name),
            end_id,
            by_word,
        )

    def send(self, spark: SparkSession) -> Callable[[], Encode]:
        """Broadcast the file and return a loader for tasks to call. Each worker builds the tokenizer only once."""
        if os.path.getsize(self.path) > MAX_BROADCAST_BYTES:
            raise ValueError(f"{self.path} is too large to be sent to every executor.")
        content = Path(self.path).read_bytes()
        broadcast = broadcast_value(spark, content)
        cache_key = (self, sha256(content).digest())
        return lambda: once_per_worker(
            "tokenizer", cache_key, lambda: self._build(broadcast.value)
        )

    def load(self) -> Encode:
        """Load the tokenizer for use in the current process."""
        return self._build(Path(self.path).read_bytes())

    def _build(self, content: bytes) -> Encode:
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_full_texts(texts: pa.Array) -> Iterator[bytes]:
            return (
                _encode(tokenizer, text.as_py())
                for text in texts.cast(pa.large_binary())
            )

        if not self.by_word:
            return encode_full_texts
        word_cache = _WordTokenCache(tokenizer)
        probe = pa.array([_PROBE_TEXT])
        if list(word_cache.encode(probe)) != list(encode_full_texts(probe)):
            raise ValueError(
                f"{self.path} can't be used word by word: it joins white space or punctuation to words."
            )
        return word_cache.encode


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], Encode],
    end_id: int,
    capacity: int,
    keep_ids: bool,
) -> Iterator[tuple]:
    encode = load()
    end_token = array("I", [end_id]).tobytes()
    encoded = (
        zip(batch["doc_id"].to_pylist(), encode(batch["text"])) for batch in batches
    )
    for doc_id, ids in chain.from_iterable(encoded):
        ids += end_token
        for chunk_index, start in enumerate(range(0, len(ids) // _ID_BYTES, capacity)):
            chunk = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
            yield doc_id, chunk_index, start, len(chunk) // _ID_BYTES, zlib.crc32(
                chunk
            ), (chunk if keep_ids else None)
    release_unused_memory()


def tokenize_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, keep_ids: bool = True
) -> DataFrame:
    """Tokenize each text, append the end id, and split it into chunks of ``capacity`` tokens; the last may be shorter.

    The output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length``,
    ``ids_crc32`` and, with ``keep_ids``, ``ids`` as little-endian uint32. A null or empty text produces only the end
    id. Rows with a null ``doc_id`` and duplicate rows are chunked like any other, and other columns are ignored.
    """
    load = vocabulary.send(documents.sparkSession)
    tokenize = partial(
        _tokenize_batches,
        load=load,
        end_id=vocabulary.end_id,
        capacity=capacity,
        keep_ids=keep_ids,
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    chunks = texts.mapInArrow(
        lambda batches: to_record_batches(
            tokenize(batches), _CHUNK_SCHEMA, _CHUNKS_PER_BATCH
        ),
        from_arrow_schema(_CHUNK_SCHEMA),
    )
    return chunks if keep_ids else chunks.drop("ids")
