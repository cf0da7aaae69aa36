"""Order MinHash document fingerprints, which distinguish texts that contain the same words in a different order.

Each token k-mer is hashed together with its occurrence index. Each signature slot selects the few smallest k-mers
under its own ordering, restores their text order and hashes the tuple. Two texts match in a slot if they select the
same k-mers in the same order, which becomes less likely as their edit distance grows
(Marçais, DeBlasio, Pandey and Kingsford, 2019).

The slot orderings are rotations of a single hash ring, so only one sort is needed. Everything is a column
expression, with no shuffle or Python UDF, and costs ``O(n log n)`` in the number of tokens per text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.llm.arrays import count_below, let

# Kana, ideographs and Thai are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPT_CHARS = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{E00}-\x{E7F}"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_CHARS}]{{1,32}}|[{_UNSPACED_SCRIPT_CHARS}]"
# Each k-mer is packed into a long for fast sorting: hash in the upper 32 bits, position in the lower 32.
_POSITION_MASK = 0xFFFFFFFF
_SLOT_DIGITS = 8


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds case-sensitive signatures of ``slots`` tuples, each of ``tuple_size`` k-mers of ``kmer_tokens`` tokens."""

    kmer_tokens: int = 2
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(self.kmer_tokens, self.tuple_size, self.slots) < 1:
            raise ValueError("K-mers, tuples and signatures can't be empty.")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the signature of the full text, as eight hex digits per slot.

        Identical token sequences have the same fingerprint, and null is treated as empty. A text with too few tokens
        forms a single k-mer, and one with too few k-mers uses them all. Only ``text`` is read, so rows are independent.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0
        )
        kmers = let(F.transform(tokens, lambda token: F.xxhash64(token)), self._kmers)
        return let(
            kmers,
            lambda hashes: let(
                self._ring(hashes), lambda ring: self._signature(hashes, ring)
            ),
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots, or null if either is null."""
        starts = F.sequence(
            F.lit(1), F.lit(self.slots * _SLOT_DIGITS), F.lit(_SLOT_DIGITS)
        )

        def compute_similarity(pair: Column) -> Column:
            digits = F.lit(_SLOT_DIGITS)
            matches = F.transform(
                starts,
                lambda start: pair[0].substr(start, digits)
                == pair[1].substr(start, digits),
            )
            return (
                F.aggregate(
                    matches, F.lit(0), lambda acc, is_match: acc + is_match.cast("int")
                )
                / self.slots
            )

        return let(F.array(left, right).cast("array<binary>"), compute_similarity)

    def _kmers(self, tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - self.kmer_tokens, F.lit(0))
        )
        offsets = range(self.kmer_tokens)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(tokens, start + offset) for offset in offsets)
            ),
        )

    @staticmethod
    def _ring(hashes: Column) -> Column:
        """Build the hash ring by rehashing each k-mer with its occurrence index and sorting the results."""

        def build_ring(sorted_kmers: Column) -> Column:
            def rehash(kmer: Column, index: Column) -> Column:
                is_repeat = F.get(sorted_kmers, index - 1) >= _kmer_hash(kmer)
                occurrence = F.when(
                    is_repeat, index - count_below(sorted_kmers, _kmer_hash(kmer))
                ).otherwise(0)
                return _kmer_hash(F.xxhash64(_kmer_hash(kmer), occurrence)).bitwiseOR(
                    _kmer_position(kmer)
                )

            return F.sort_array(F.transform(sorted_kmers, rehash))

        return let(
            F.sort_array(
                F.transform(
                    hashes, lambda kmer, index: _kmer_hash(kmer).bitwiseOR(index)
                )
            ),
            build_ring,
        )

    def _signature(self, hashes: Column, ring: Column) -> Column:
        origins = F.lit(
            [(slot << 64) // self.slots - (1 << 63) for slot in range(self.slots)]
        ).cast("array<long>")
        offsets = F.sequence(
            F.lit(0), F.least(F.size(ring), F.lit(self.tuple_size)) - 1
        )

        def select_kmers(start: Column) -> Column:
            positions = F.transform(
                offsets,
                lambda offset: _kmer_position(ring[(start + offset) % F.size(ring)]),
            )
            return F.transform(
                F.sort_array(positions), lambda position: hashes[position.cast("int")]
            )

        def hash_slot(origin: Column) -> Column:
            hashed = F.xxhash64(
                origin, let(count_below(ring, _kmer_hash(origin)), select_kmers)
            )
            return F.lpad(F.hex(F.shiftrightunsigned(hashed, 32)), _SLOT_DIGITS, "0")

        return F.lower(F.array_join(F.transform(origins, hash_slot), ""))
