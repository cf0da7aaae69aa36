"""Tests for sequence packing: lossless token id round trips and efficiency bounds on packing plans."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from deskmill.llm import recipe
from deskmill.llm.packing import assemble_sequences, pack_documents, plan_patterns
from deskmill.llm.queries import packed_pieces
from deskmill.llm.tokens import Vocabulary, tokenize_into_chunks
from tests.llm.corpus import (
    create_documents_df,
    read_fixture_rows,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import collect_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(recipe.load_vocabulary().path)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            piece = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, start // capacity, start, len(piece), zlib.crc32(piece)


def count_gapless_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in map(sorted, sequences.values()):
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None, max_examples=300)
@for_all(
    st.dictionaries(
        st.integers(1, 30), st.one_of(st.integers(1, 4), st.integers(1, 10**9))
    )
)
def test_plan_uses_each_piece_once_with_at_most_one_half_empty_sequence(counts):
    plan = plan_patterns(counts, 30)
    used_counts = Counter()
    for pattern, repeats in plan:
        assert repeats > 0 and 0 < sum(pattern) <= 30
        used_counts.update(
            {length: count * repeats for length, count in Counter(pattern).items()}
        )
    assert used_counts == counts
    assert sum(repeats for pattern, repeats in plan if sum(pattern) <= 15) <= 1


def most_balanced_subset(subsets):
    """Return the most balanced of the subsets with the fewest pieces.

    Each piece in turn is the shortest that covers at least an equal share of the remaining length.
    """
    orders = (order for subset in subsets for order in permutations(subset))
    balanced = (
        order
        for order in orders
        if all(
            length * len(order[i:]) >= sum(order[i:]) for i, length in enumerate(order)
        )
    )
    return sorted(min(balanced, key=lambda order: (len(order), order)), reverse=True)


def reference_packing(lengths, capacity):
    """Brute-force an exact complement of up to three pieces for each piece, then pack the rest by best fit."""
    pending = sorted(lengths, reverse=True)
    residual = []
    sequences = []
    while pending:
        piece = pending.pop(0)
        complements = [
            subset
            for size in range(4)
            for subset in combinations(pending, size)
            if piece + sum(subset) == capacity
        ]
        if not complements:
            residual.append(piece)
            continue
        sequences.append([piece, *most_balanced_subset(complements)])
        for other in sequences[-1][1:]:
            pending.remove(other)
    for piece in residual:
        sequences.append([])
        max(
            (sequence for sequence in sequences if sum(sequence) + piece <= capacity),
            key=sum,
        ).append(piece)
    return sorted(tuple(sequence) for sequence in sequences if sequence)


def test_plans_match_reference_packing():
    rng = random.Random(0)
    for _ in range(300):
        lengths = rng.choices(range(1, rng.choice([12, 25, 41])), k=rng.randint(0, 24))
        actual = sorted(
            pattern
            for pattern, repeats in plan_patterns(Counter(lengths), 40)
            for _ in range(repeats)
        )
        expected = reference_packing(lengths, 40)
        # Best-fit ties may be broken either way, which does not affect the sequence totals.
        assert sorted(map(sum, actual)) == sorted(map(sum, expected))
        actual_full, expected_full = (
            [seq for seq in plan if sum(seq) == 40 and len(seq) <= 4]
            for plan in (actual, expected)
        )
        assert actual_full == expected_full


def test_exact_complements_use_fewer_sequences_than_best_fit():
    assert sorted(plan_patterns({9: 1, 8: 1, 6: 1, 5: 1, 4: 3}, 20)) == [
        ((8, 4, 4, 4), 1),
        ((9, 6, 5), 1),
    ]


def test_complement_does_not_exceed_available_piece_counts():
    assert plan_patterns({10: 1, 5: 1}, 20) == [((10, 5), 1)]


def test_per_word_encoding_matches_full_text_encoding():
    encode_by_word = recipe.load_vocabulary().load()
    encode_full_text = Vocabulary(recipe.load_vocabulary().path).load()
    fragments = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\x1c",
            "\u00a0",
            "'s",
            "e",
            "\u0301",
            "ΟΔΟΣ",
            "İ",
            "<|endoftext|>",
        ]
    )
    letters = st.text(st.characters(categories=["L"]), max_size=4) | st.sampled_from(
        [".", ",", "\u1100", "\u1161"]
    )

    @settings(deadline=None, max_examples=500)
    @for_all(st.lists(fragments | letters | st.text(max_size=4)).map("".join))
    def assert_encodings_match(text):
        assert list(encode_by_word(pa.array([text, "", text]))) == list(
            encode_full_text(pa.array([text, "", text]))
        )

    assert_encodings_match()
    all_letters = " ".join(
        f"{letter}{letter}a{letter}."
        for letter in map(chr, range(0x32400))
        if letter.isalpha()
    )
    assert zlib.crc32(*encode_by_word(pa.array([all_letters]))) == zlib.crc32(
        *encode_full_text(pa.array([all_letters]))
    )
    assert list(encode_by_word(pa.array([""]))) == [b""]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.named("byte_bpe_50k.json", by_word=True).load()


def test_tasks_use_serialized_tokenizer_without_reading_its_file(spark, tmp_path):
    path = tmp_path / "tokenizer.json"
    dfs_by_word_id = {}
    for word_id in (1, 2):
        Tokenizer(
            WordLevel({"end": 0, "word": word_id, "other": 3 - word_id}, "other")
        ).save(str(path))
        dfs_by_word_id[word_id] = tokenize_into_chunks(
            create_documents_df(spark, [(1, "word")]), Vocabulary(str(path)), capacity=8
        )
    path.write_text("")
    for word_id, pieces_df in dfs_by_word_id.items():
        assert collect_sorted(pieces_df, "ids") == [
            (np.array([word_id, 0], "<u4").tobytes(),)
        ]


def test_sequences_round_trip_token_ids_of_edge_case_rows(spark):
    rows = (
        edge_case_rows()
        + [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)]
        + [(1, "a hot row")] * 200
    )
    packed_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)),
        recipe.load_vocabulary(),
        capacity=128,
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    pieces = collect_rows(packed_df)
    for row in pieces:
        row["ids_crc32"] = zlib.crc32(
            sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
        )
    assert sort_rows(
        [row[name] for name in PIECE_COLUMNS] for row in pieces
    ) == sort_rows(reference_pieces(rows, 128))
    assert count_gapless_sequences(pieces, 128) == len(sequences)


def test_empty_input(spark):
    assert (
        collect_sorted(
            pack_documents(create_documents_df(spark, []), recipe.load_vocabulary())
        )
        == []
    )


def test_query_packs_fixture_documents_near_optimally(spark, data_dir):
    expected = sort_rows(
        reference_pieces(
            [
                (row["doc_id"], row["text"])
                for row in read_fixture_rows(data_dir, "documents")
            ],
            2048,
        )
    )
    pieces = collect_rows(packed_pieces(spark, str(data_dir / "sf0.01")))
    assert (
        sort_rows([row[name] for name in PIECE_COLUMNS] for row in pieces) == expected
    )
    assert count_gapless_sequences(pieces, 2048) <= 1.005 * math.ceil(
        sum(row["length"] for row in pieces) / 2048
    )
