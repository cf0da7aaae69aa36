"""Parse SentencePiece BPE model files and decode token ids back into text."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = "▁"

# Enum values for the piece types and the BPE model type, as defined by the model file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size


@dataclass(frozen=True)
class PieceModel:
    """Holds ``pieces``, ``scores`` and ``kinds`` indexed by id, plus whitespace and unknown-character settings."""

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[int]
    byte_fallback: bool
    unknown_surface: bytes
    maps_characters: bool
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse the bytes of a ``.model`` file. Raises ValueError for non-BPE models and unsupported features."""
        fields = list(_parse_protobuf_fields(content))
        entries = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer, denormalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3, 5)
        )
        kinds = [entry.get(3, NORMAL) for entry in entries]
        if trainer.get(3) != _BPE_MODEL_TYPE:
            raise ValueError(
                "Only SentencePiece models of the merge (BPE) type are supported."
            )
        unsupported = {
            "unused pieces": UNUSED in kinds,
            "spaces as suffixes": trainer.get(24),
            "unescaped spaces": not normalizer.get(5, True),
            "rules for decoding": denormalizer.get(2),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"SentencePiece models with {' or '.join(found)} are not supported."
            )
        return cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()),
            maps_characters=bool(normalizer.get(2)),
            adds_space=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of type ``kind``."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


class PieceDecoder:
    """Decodes token ids back into text."""

    def __init__(self, model: PieceModel) -> None:
        def get_surface_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return {CONTROL: b"", UNKNOWN: model.unknown_surface}.get(
                kind, piece.replace(SPACE, " ").encode()
            )

        self._model = model
        self._surfaces = pa.array(
            map(get_surface_bytes, model.pieces, model.kinds), pa.binary()
        )
        self._is_control = np.array(model.kinds) == CONTROL

    def decode(self, id_lists: Sequence[np.ndarray]) -> Iterator[str]:
        """Decode each list of valid ids. Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD.

        Bytes for the whole batch are gathered at once and split into runs at control ids, since no character spans one.
        """
        flat_ids = np.concatenate([np.empty(0, np.int32), *id_lists])
        bounds = np.cumsum([0, *map(len, id_lists)])
        splits = np.union1d(bounds, np.flatnonzero(self._is_control[flat_ids]))
        runs = pc.binary_join(
            pa.ListArray.from_arrays(splits, self._surfaces.take(flat_ids)), b""
        ).to_pylist()
        for ids, (start, end) in zip(id_lists, pairwise(splits.searchsorted(bounds))):
            yield "".join(map(_as_text, runs[start:end]))[self._added_spaces(ids) :]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that were added by encoding and are not part of the original text."""
        model, count = self._model, 0
        if model.adds_space or model.squeezes_spaces:
            for piece in (
                model.pieces[piece_id]
                for piece_id in ids
                if not self._is_control[piece_id]
            ):
                count += piece.startswith(SPACE)
                if piece != SPACE or not model.squeezes_spaces:
                    break
        return count


def _as_text(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub("�", content.decode(errors="surrogateescape"))
