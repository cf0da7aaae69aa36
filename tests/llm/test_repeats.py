"""Test repeated span detection against a brute-force count of every window in every text."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from deskmill.llm.queries import repeated_spans
from deskmill.llm.repeats import mark_repeats, remove_repeats
from deskmill.llm.suffixes import bucket_pointers, find_minimizer_runs
from tests.llm.corpus import (
    create_documents_df,
    read_fixture_rows,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

two_letter_texts = st.text("ab", min_size=1, max_size=120).map(str.encode)


def reference_spans(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        covered = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                covered[start : start + window] = b"x" * window
        yield [run.span() for run in re.finditer(b"x+", covered)]


def assert_spans_match_reference(docs_df, window, **options):
    ids, texts = zip(*collect_sorted(docs_df, "doc_id", "text"))
    marked_rows = collect_sorted(
        mark_repeats(docs_df, window, **options), "doc_id", "spans"
    )
    actual = [
        (doc_id, [(span["start"], span["end"]) for span in spans])
        for doc_id, spans in marked_rows
    ]
    assert sort_rows(actual) == sort_rows(zip(ids, reference_spans(texts, window)))


@settings(deadline=None, max_examples=400)
@for_all(
    st.lists(two_letter_texts, min_size=1, max_size=4),
    st.integers(1, 60),
    st.booleans(),
)
def test_bucket_pointers_returns_sorted_suffixes_with_shared_prefixes(
    texts, depth, add_near_duplicate
):
    texts = texts + [texts[0][1:] + b"\xff"] * add_near_duplicate
    data = b"".join(texts)
    suffix_lengths = np.concatenate([np.arange(len(text), 0, -1) for text in texts])
    counts = Counter(
        data[start : start + depth] for start in np.flatnonzero(suffix_lengths >= depth)
    )
    suffixes, pointers = bucket_pointers(
        np.frombuffer(data, np.uint8), suffix_lengths, depth
    )
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(
        prefix for prefix in counts.elements() if counts[prefix] > 1
    )
    assert len(set(prefixes)) == len(set(pointers)) == len(set(zip(prefixes, pointers)))


def test_bucket_pointers_handles_input_too_large_for_packed_key():
    symbols = np.random.default_rng(0).integers(0, 256, 2_200_000, dtype=np.uint8)
    symbols[2_000_000:2_000_202] = *symbols[:201], ~symbols[201]
    suffixes, _ = bucket_pointers(symbols, np.arange(len(symbols), 0, -1), 200)
    assert sorted(suffixes) == [0, 1, 2_000_000, 2_000_001]


@settings(deadline=None, max_examples=300)
@for_all(two_letter_texts, st.integers(1, 12), st.integers(0, 12))
def test_minimizer_runs_cover_each_window_once_and_colocate_duplicates(
    data, minimizer_length, extra_length
):
    window = minimizer_length + extra_length
    bucket_by_window = {}
    starts = []
    for bucket, run_start, count, may_repeat in find_minimizer_runs(
        data, window, minimizer_length
    ):
        windows = [
            data[start : start + window]
            for start in range(run_start, run_start + count)
        ]
        assert all(
            bucket_by_window.setdefault(window_bytes, bucket) == bucket
            for window_bytes in windows
        )
        assert may_repeat or len(set(windows)) == count
        starts += range(run_start, run_start + count)
    assert starts == list(range(len(data) - window + 1))


def test_handles_edge_cases_and_window_length_boundaries(spark):
    passage = generate_text("passage", 200)
    other_passage = generate_text("other", 200)
    rows = edge_case_rows() + [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{other_passage[:199]}>"),
        (4, f"[{other_passage[:199]}]"),
        (5, other_passage[300:400]),
        (6, other_passage[400:500]),
        (7, other_passage[300:500]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "ab" * 50_000),
        (11, f"{passage[300:550]}|{passage[300:550]}"),
        (12, generate_text("long", 60_000)[65_400:65_900]),
    ]
    assert_spans_match_reference(
        with_conflicting_columns(create_documents_df(spark, rows)), 200
    )


@pytest.mark.parametrize(
    ("window", "alphabet"),
    [(1, "abcdefghijklmnopqrstuvwxyz"), (13, "ab"), (200, "abcdef")],
)
def test_repartitions_oversized_buckets_without_losing_spans(spark, window, alphabet):
    rng = random.Random(window)
    shared_text = generate_text("shared", 60)

    def generate_noise():
        return "".join(rng.choices(alphabet, k=rng.randint(0, window)))

    rows = [
        (
            doc_id,
            generate_noise()
            + shared_text[: rng.choice([90, 199, 260])]
            + generate_noise(),
        )
        for doc_id in range(120)
    ]
    assert_spans_match_reference(
        create_documents_df(spark, [*rows, (200, "QRS"), (201, "T")]),
        window,
        max_bucket_bytes=500,
    )


def test_remove_repeats_keeps_valid_utf8_and_drops_only_newly_empty_documents(spark):
    shared_text = "日本" * 50
    # "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, f"a{shared_text}é1"),
        (2, f"b{shared_text}è2"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (None, "untouched"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [(1, "a1"), (2, "b2"), (4, None), (5, ""), (None, "untouched")]
    assert collect_sorted(result_df, "doc_id", "text", "spans") == sort_rows(
        (*row, "theirs") for row in expected
    )


def test_remove_repeats_handles_empty_input(spark):
    assert collect_sorted(remove_repeats(create_documents_df(spark, []))) == []


def test_query_matches_reference_on_fixture_documents(spark, data_dir):
    rows = read_fixture_rows(data_dir, "documents", "sf0.001")
    expected = []
    for row, spans in zip(rows, reference_spans([row["text"] for row in rows], 200)):
        deduplicated = bytearray(data := row["text"].encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert collect_sorted(
        repeated_spans(spark, str(data_dir / "sf0.001"))
    ) == sort_rows(expected)
