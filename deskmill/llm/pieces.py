"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle.

Token ids are computed by ``piece_agenda``. Each Arrow batch is also validated against the sentencepiece library, and
any mismatch fails the task, so training never uses ids that differ from those of the model's own tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from deskmill.llm.frames import as_bytes
from deskmill.llm.piece_agenda import PieceEncoder
from deskmill.llm.piece_model import SPACE, PieceDecoder, PieceModel
from deskmill.session import MAX_BROADCAST_BYTES, configure_session
from deskmill.workers import once_per_worker


class Codec:
    """Encodes and decodes Arrow batches with one model, optionally validating against the sentencepiece library."""

    def __init__(self, content: bytes) -> None:
        self._model = PieceModel.parse(content)
        self._library = SentencePieceProcessor(model_proto=content)
        self._encoder, self._decoder = PieceEncoder(self._model), PieceDecoder(
            self._model
        )

    def encode(self, texts: pa.Array, checked: bool) -> pa.Array:
        """Encode each text, given as bytes, into token ids."""
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        encoded = self._encoder.encode([self._normalised(text) for text in strings])
        for text, ids in zip(strings, encoded) if checked else ():
            if not np.array_equal(
                ids.values.to_numpy(), self._library.encode_as_numpy(text)
            ):
                raise ValueError(
                    f"The sentencepiece library encodes this text otherwise: {text[:80]!r}"
                )
        return encoded

    def decode(self, id_lists: pa.Array, checked: bool) -> pa.Array:
        """Decode each list of token ids into text."""
        indexed_ids = enumerate(self._valid_ids(ids.values) for ids in id_lists)
        valid_ids = {index: ids for index, ids in indexed_ids if ids is not None}
        texts = dict(zip(valid_ids, self._decoder.decode(list(valid_ids.values()))))
        for index, ids in valid_ids.items() if checked else ():
            if len(ids) and texts[index] != self._library.decode(ids):
                raise ValueError(
                    f"The sentencepiece library decodes these ids otherwise: {ids[:20].tolist()}"
                )
        return pa.array(map(texts.get, range(len(id_lists))), pa.string())

    def round_trip(self, texts: pa.Array, checked: bool) -> pa.Array:
        """Encode and then decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts, checked)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids, checked)], ["ids", "decoded"]
        )

    def _normalised(self, text: str) -> str:
        """Normalise ``text``. The model's character map is precompiled, so applying it is delegated to the library."""
        if self._model.maps_characters or self._model.squeezes_spaces:
            return self._library.normalize(text)
        return (SPACE if text and self._model.adds_space else "") + text.replace(
            " ", SPACE
        )

    def _valid_ids(self, values: pa.Array | None) -> np.ndarray | None:
        if values is None or values.null_count:
            return None
        ids = values.to_numpy()
        return (
            ids
            if ids.min(initial=0) >= 0 and ids.max(initial=0) < len(self._model.pieces)
            else None
        )


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Tokenizer for the BPE model file at ``path``, which only needs to exist on the driver.

    ``checked`` validates every result against the sentencepiece library, which dominates the run time.
    """

    path: str
    checked: bool = True

    @classmethod
    def named(cls, name: str, model_dir: str | None = None) -> SentencePieceTokenizer:
        """Create a tokenizer for the model ``name`` in ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name))

    def encode(
        self, df: DataFrame, column: str = "text", into: str = "ids"
    ) -> DataFrame:
        """Add a column ``into`` with each text's token ids, without truncation or BOS/EOS tokens.

        Null and empty texts give an empty array, and invalid UTF-8 is read as U+FFFD. Pairs with equal scores merge
        leftmost first. Duplicate rows are each encoded, an existing ``into`` column is replaced, all other columns pass
        through, and empty input gives empty output.
        """
        return df.withColumn(
            into, self._on_batches(df, Codec.encode, "array<int>")(as_bytes(column))
        )

    def decode(
        self, df: DataFrame, column: str = "ids", into: str = "decoded"
    ) -> DataFrame:
        """Add a column ``into`` with the decoded text of each array of token ids.

        An empty array gives an empty string. An array that is null, or contains a null or out-of-vocabulary id, gives
        null. Rows and other columns are handled as in ``encode``.
        """
        return df.withColumn(into, self._on_batches(df, Codec.decode, "string")(column))

    def round_trip(
        self, df: DataFrame, column: str = "text", into: str = "pieces"
    ) -> DataFrame:
        """Add a struct column ``into`` with the ``ids`` from ``encode`` and their ``decoded`` text from ``decode``.

        This shows what the model's normalisation discards. It runs as a single UDF, so ids cross Arrow only once.
        """
        round_trip_udf = self._on_batches(
            df, Codec.round_trip, "struct<ids: array<int>, decoded: string>"
        )
        return df.withColumn(into, round_trip_udf(as_bytes(column)))

    def _on_batches(
        self,
        df: DataFrame,
        batch_fn: Callable[[Codec, pa.Array, bool], pa.Array],
        return_type: str,
    ) -> Callable[[Column | str], Column]:
        content = Path(self.path).read_bytes()
        checked = self.checked
        if len(content) > MAX_BROADCAST_BYTES:
            raise ValueError(f"{self.path} is too large to be sent to every executor.")
        PieceModel.parse(content)
        broadcast_model = configure_session(df.sparkSession).sparkContext.broadcast(
            content
        )
        model_hash = sha256(content).hexdigest()

        def sentencepiece_udf(batch: pa.Array) -> pa.Array:
            return batch_fn(
                once_per_worker(
                    "sentence pieces", model_hash, lambda: Codec(broadcast_model.value)
                ),
                batch,
                checked,
            )

        # Mark the UDF as non-deterministic so the optimiser doesn't duplicate the call for each use of its result.
        return F.arrow_udf(sentencepiece_udf, return_type).asNondeterministic()
