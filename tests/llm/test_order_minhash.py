"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import random
import re
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from deskmill.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    assert_native_plan,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def chained_xxhash64(*parts):
    """Reproduce Spark's xxhash64, where each value's hash seeds the next."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64(
            part if isinstance(part, bytes) else struct.pack("<Q", part % 2**64),
            seed=seed,
        ).intdigest()
    return seed


def reference_fingerprint(text, sketch):
    tokens = [
        chained_xxhash64(word)
        for word in re.sub("([\u3400-\u9fff])", r" \1 ", text or "").encode().split()
    ]
    starts = range(max(len(tokens) - sketch.kmer_tokens, 0) + 1)
    kmers = [
        chained_xxhash64(*tokens[start : start + sketch.kmer_tokens])
        for start in starts
    ]
    occurrences = Counter()
    ranks = []
    for kmer in kmers:
        ranks.append(
            chained_xxhash64(
                kmer >> 32 << 32, struct.pack("<i", occurrences[kmer >> 32])
            )
            >> 32
        )
        occurrences[kmer >> 32] += 1
    slots = []
    for slot in range(sketch.slots):
        origin = (slot << 64) // sketch.slots - 2**63
        selected_starts = sorted(
            starts, key=lambda start: (ranks[start] - (origin >> 32)) % 2**32
        )[: sketch.tuple_size]
        slots.append(
            chained_xxhash64(
                origin, *(kmers[start] for start in sorted(selected_starts))
            )
            >> 32
        )
    return "".join(f"{slot:08x}" for slot in slots)


def similarities_to(spark, original, variants, sketch):
    documents_df = create_documents_df(spark, enumerate(variants))
    similarity = sketch.likeness(
        sketch.fingerprint("text"), sketch.fingerprint(F.lit(original))
    )
    return [
        value
        for _, value in sorted(
            collect_sorted(documents_df.select("doc_id", similarity))
        )
    ]


def test_fingerprints_match_reference_on_edge_case_and_repetitive_texts(spark):
    rows = edge_case_rows() + [(1, "a b " * 20_000), (2, "a b"), (3, "a b c d")]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    for sketch in (OrderMinHash(), OrderMinHash(kmer_tokens=3, tuple_size=4, slots=5)):
        fingerprints_df = documents_df.select("doc_id", sketch.fingerprint("text"))
        assert_native_plan(fingerprints_df)
        assert collect_sorted(fingerprints_df) == sort_rows(
            (row[0], reference_fingerprint(row[1], sketch)) for row in rows
        )


def test_similarity_decreases_with_edit_rate(spark):
    words = generate_text(0, 2000).split()
    rng = random.Random(0)
    edited = [
        " ".join("new" if rng.random() < rate else word for word in words)
        for rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    similarities = similarities_to(
        spark, " ".join(words), edited, OrderMinHash(slots=256)
    )
    assert (
        similarities[0] == 1
        and similarities[-1] == 0
        and similarities == sorted(set(similarities), reverse=True)
    )


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    lines = [generate_text(line, 100) for line in range(30)]
    variants = [
        " ".join(lines[15:] + lines[:15]),
        " ".join(reversed(lines)),
        " ".join(lines * 3),
    ]
    swapped, backwards, tripled = similarities_to(
        spark, " ".join(lines), variants, OrderMinHash(slots=256)
    )
    assert 0.35 < swapped < 0.65 and backwards < 0.2 and tripled < 0.25


def test_cjk_text_is_tokenized_by_character(spark):
    text = "".join(
        chr(0x4E00 + code) for code in random.Random(0).choices(range(3000), k=1000)
    )
    assert similarities_to(spark, text, ["新" + text], OrderMinHash())[0] > 0.9


def test_empty_input(spark):
    assert (
        collect_sorted(
            create_documents_df(spark, []).select(OrderMinHash().fingerprint("text"))
        )
        == []
    )
