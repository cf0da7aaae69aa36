"""Tokenization for the small encoders and classifiers. Tokens are runs of allowed characters in lowercased text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


class Alphabet(NamedTuple):
    """Token characters, defined as a regex for Spark and as a translation table that maps other bytes to spaces."""

    pattern: str
    spacing: bytes

    def words(self, text: Column | str) -> Column:
        """Tokenize ``text``, preserving order and duplicates; null returns an empty array."""
        return F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(self.pattern), 0
        )

    def spaced(self, text: str) -> bytes:
        """Lowercase and encode ``text``, replacing non-token bytes with spaces. Runs on executors."""
        return text.lower().encode().translate(self.spacing)

    def find(
        self, texts: pa.Array, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of each in-vocabulary token occurrence. Runs on executors."""
        tokens = pc.ascii_split_whitespace(
            pa.array([self.spaced(t or "") for t in texts.to_pylist()], pa.string())
        )
        token_ids = pc.index_in(tokens.flatten(), vocabulary).cast(pa.int64())
        in_vocab = pc.and_(token_ids.is_valid(), pc.not_equal(tokens.flatten(), ""))
        return (
            pc.list_parent_indices(tokens).filter(in_vocab).to_numpy(),
            token_ids.filter(in_vocab).to_numpy(),
        )


_ASCII_TRANSLATION_TABLE = bytes(
    code if chr(code) in string.ascii_lowercase + string.digits else ord(" ")
    for code in range(128)
)

ASCII_WORDS = Alphabet("[a-z0-9]+", _ASCII_TRANSLATION_TABLE + b" " * 128)
# Treat every non-ASCII character as a letter, which keeps accented words intact and supports any script.
ANY_SCRIPT_WORDS = Alphabet(
    r"[a-z0-9\x{80}-\x{10FFFF}]+", _ASCII_TRANSLATION_TABLE + bytes(range(128, 256))
)
