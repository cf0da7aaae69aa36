"""Test spelling variants against a brute-force reference that enumerates every edit. Inline words are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations, product

import pytest
from hypothesis import given as any_of
from hypothesis import strategies as st

from deskmill.llm import letter_trie, queries
from deskmill.llm.letter_trie import Subtree, find_single_edit_pairs, one_edit_apart
from deskmill.llm.spelling import count_words, group_variants, word_occurrences
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import (
    create_documents_df,
    read_fixture_rows,
    sort_rows,
    edge_case_rows,
    collect_sorted,
    with_conflicting_columns,
)


def single_edits(word, alphabet):
    splits = [(word[:index], word[index:]) for index in range(len(word) + 1)]
    return {
        prefix + replacement + suffix[skip:]
        for prefix, suffix in splits
        for replacement in ("", *alphabet)
        for skip in (0, 1)
    } - {word}


def reference_variants(counts, min_ratio=5):
    alphabet = set("".join(counts))
    neighbors = {
        word: sorted(single_edits(word, alphabet) & counts.keys()) for word in counts
    }
    top_neighbors = {
        word: max(candidates, key=counts.get)
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    word_form_pairs = ((word, preferred_forms.get(word)) for word in counts)
    return sort_rows(
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(form),
        )
        for word, form in word_form_pairs
    )


def reference_words(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def frequent(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


def make_word_counts(spark, rows):
    return literal_rows(spark, rows, "word string, n long").coalesce(3)


@any_of(st.text("ab", max_size=5), st.text("ab", max_size=5))
def test_one_edit_apart_matches_brute_force(word, candidate):
    assert one_edit_apart(word, candidate) == (
        len(candidate) <= len(word) and candidate in single_edits(word, "ab")
    )


def test_query_matches_reference_on_fixture_documents(spark, data_dir):
    counts = frequent(
        word
        for row in read_fixture_rows(data_dir, "documents")
        for word in reference_words(row["text"])
    )
    actual = collect_sorted(queries.spelling_variants(spark, str(data_dir / "sf0.01")))
    assert actual == reference_variants(counts) and any(form for _, form, *_ in actual)


@pytest.mark.parametrize(
    ("groups", "task_words"),
    [(16, 20_000), (5, 60), (2, 15)],
    ids=["whole", "nodes", "leaves"],
)
def test_result_is_independent_of_trie_partitioning(spark, groups, task_words):
    rng = random.Random(groups)
    words = {"".join(rng.choices("abcqé🙂", k=rng.randint(0, 6))) for _ in range(1500)}
    counts = {word: rng.choice([1, 1, 5, 25, 125, 625]) for word in sorted(words)}
    result_df = group_variants(
        make_word_counts(spark, counts.items()), groups=groups, task_words=task_words
    )
    assert collect_sorted(result_df) == reference_variants(counts)


def test_finds_each_pair_in_large_leaf_once(spark):
    words = [
        "".join(letters)
        for length in (5, 6)
        for letters in product("aqé", repeat=length)
    ]
    pairs = collect_sorted(
        find_single_edit_pairs(
            make_word_counts(spark, ((word, 1) for word in words)), groups=1
        )
    )
    expected = [
        (word, neighbor)
        for word in words
        for neighbor in single_edits(word, "aqé") & set(words)
        if word < neighbor
    ]
    assert sort_rows(map(sorted, pairs)) == sort_rows(expected)


def test_missing_letter_group_does_not_route_words_to_negative_count_node(spark):
    words_df = make_word_counts(
        spark, (("".join(letters), 1) for letters in product("abc", repeat=4))
    )
    paths_df = words_df.select(
        "word", letter_trie.letter_counts(words_df.word, 4).alias("counts")
    )
    rows_per_node = Counter(
        tuple(node)
        for (node,) in collect_sorted(
            letter_trie._route_to_subtrees(paths_df, 4, task_words=40), "node"
        )
    )
    assert min(map(min, rows_per_node)) == 0 and max(rows_per_node.values()) < 3**4


def test_salts_skewed_searches_on_small_node_adjacent_to_large_node(spark):
    words_df = make_word_counts(
        spark,
        [("abc", 1), *(("".join(letters), 1) for letters in product("abcd", repeat=4))],
    )
    paths_df = words_df.select(
        "word", letter_trie.letter_counts(words_df.word, 1).alias("counts")
    )
    routed_df = letter_trie._route_to_subtrees(paths_df, 1, task_words=30)
    assert (
        Counter(tuple(node) for (node,) in collect_sorted(routed_df, "node"))[3,] == 257
    )
    salted_counts_df = (
        letter_trie._salt_subtree_searches(routed_df, task_words=30)
        .groupBy("node", "part", "lane")
        .count()
    )
    assert max(collect_sorted(salted_counts_df, "count")) < (3 * 30,)


def test_large_anagram_set_avoids_all_pairs_comparison(monkeypatch):
    words = ["commonstart" + "".join(letters) for letters in permutations("abcdefg")]
    comparisons = []
    monkeypatch.setattr(
        letter_trie, "one_edit_apart", lambda *pair: comparisons.append(pair)
    )
    subtree = Subtree((word, []) for word in words)
    assert not [neighbor for word in words for neighbor in subtree.near(word, [], 0)]
    assert len(comparisons) < 20 * len(words)


def test_resolves_chains_to_root_and_breaks_ties_lexicographically(spark):
    counts = {"w" * length: 5**length for length in range(1, 20)} | {
        "cat": 2,
        "bat": 10,
        "Zat": 10,
        "cut": 3,
    }
    actual = collect_sorted(group_variants(make_word_counts(spark, counts.items())))
    assert actual == reference_variants(counts)
    assert ("cat", "Zat", "Zat", 2, 3, 10) in actual and (
        "w",
        "ww",
        "w" * 19,
        5,
        1,
        25,
    ) in actual


def test_handles_nulls_duplicates_long_words_and_conflicting_columns(spark):
    long_word = "ab" * 20_000
    rows = [
        (None, 9),
        ("lost", None),
        ("none", 0),
        ("word", 3),
        ("word", 2),
        ("ward", 1),
        (long_word, 1),
        (long_word + "c", 7),
    ]
    result_df = group_variants(
        with_conflicting_columns(
            make_word_counts(spark, rows), ["form", "root", "counts", "node", "a.b"]
        )
    )
    assert collect_sorted(result_df, "word", "form", "n") == sort_rows(
        [
            ("word", None, 5),
            ("ward", "word", 1),
            (long_word, long_word + "c", 1),
            (long_word + "c", None, 7),
        ]
    )


@pytest.mark.parametrize(
    "rows",
    [[*edge_case_rows(), (1, "GRÖSSER×Größe ÉCOLES-écoles " * 5)], []],
    ids=["odd", "empty"],
)
def test_edge_case_documents_match_reference(spark, rows):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["word", "n", "a.b"]
    )
    expected = reference_variants(
        frequent(word for row in rows for word in reference_words(row[1]))
    )
    assert (
        collect_sorted(group_variants(count_words(word_occurrences(docs_df))))
        == expected
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError):
        group_variants(make_word_counts(spark, []), min_ratio=1)
