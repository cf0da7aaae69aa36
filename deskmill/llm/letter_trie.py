"""Find word pairs at edit distance 1 using a trie of letter counts.

Letters are grouped by code point, and a word's trie path is its letter count in each group. A single edit increments
at most one count and decrements at most one. A search therefore follows its word's path with a budget of one
*surplus* (+1) and one *deficit* (-1), and verifies the candidates in the leaves it reaches. The deficit must be spent
first: two different paths diverge with a deficit in only one direction, so each pair is found once.

Spark traverses the top of the trie level by level, while nodes are too large for one task. Each remaining subtree is
searched depth-first within a task, and hot subtrees are replicated across several tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import let
from deskmill.llm.batches import to_record_batches
from deskmill.llm.frames import join_by_lookup_size, materialize

# How much of its edit budget a search has spent.
_NOTHING, _DEFICIT, _BOTH = range(3)
# Leaves with at most this many words are scanned linearly.
_SMALL_LEAF_SIZE = 8
_PAIR_SCHEMA = pa.schema({"word": pa.string(), "other": pa.string()})
_PAIRS_PER_BATCH = 10_000


def one_edit_apart(word: str, other: str) -> bool:
    """Return whether replacing or deleting exactly one code point of ``word`` gives ``other``."""
    prefix_len = 0
    for char, other_char in zip(word, other):
        if char != other_char:
            break
        prefix_len += 1
    return (
        prefix_len < len(word)
        and word[prefix_len + 1 :] == other[prefix_len + (len(word) == len(other)) :]
    )


class _Leaf:
    """Index of words with the same letter counts, and therefore the same length.

    A single edit leaves one half of the ``start:end`` slice intact. Large leaves are recursively indexed by both
    halves, which avoids pairwise comparison of large sets of anagrams.
    """

    def __init__(self, words: Sequence[str], start: int, end: int) -> None:
        self._words = words
        self._start = start
        self._end = end
        self._halves: dict[tuple[bool, str], _Leaf] = {}

    def candidates(self, word: str) -> Iterable[str]:
        """Return a superset of the words ``one_edit_apart`` from ``word``, possibly with duplicates."""
        start, end = self._start, self._end
        if len(self._words) <= _SMALL_LEAF_SIZE or end - start < 2:
            return self._words
        middle = (start + end) // 2
        length_diff = len(word) - len(self._words[0])
        if not self._halves:
            by_half = defaultdict(list)
            for member in self._words:
                by_half[True, member[start:middle]].append(member)
                by_half[False, member[middle:end]].append(member)
            remaining_span = {True: (middle, end), False: (start, middle)}
            self._halves = {
                half: _Leaf(members, *remaining_span[half[0]])
                for half, members in by_half.items()
            }
        halves = (True, word[start:middle]), (
            False,
            word[middle + length_diff : end + length_diff],
        )
        return chain.from_iterable(
            self._halves[half].candidates(word)
            for half in halves
            if half in self._halves
        )


class Subtree:
    """In-memory trie built from (word, counts) pairs, where counts is the word's path below the subtree root."""

    def __init__(self, members: Iterable[tuple[str, Sequence[int]]]) -> None:
        self._root: dict = {}
        by_path = defaultdict(list)
        for word, counts in members:
            by_path[tuple(counts)].append(word)
        for counts, words in by_path.items():
            node = self._root
            for count in counts:
                node = node.setdefault(count, {})
            node["leaf"] = _Leaf(words, 0, len(words[0]))

    def near(self, word: str, counts: Sequence[int], spent: int) -> Iterator[str]:
        """Yield the members one edit from ``word``, given the budget already ``spent`` to reach this subtree."""
        stack = [(self._root, 0, spent)] if self._root else []
        while stack:
            node, first_level, spent = stack.pop()
            delta = {_NOTHING: -1, _DEFICIT: 1}.get(spent)
            for level in range(first_level, len(counts)):
                if delta and (branch := node.get(counts[level] + delta)):
                    stack.append((branch, level + 1, spent + 1))
                if (node := node.get(counts[level])) is None:
                    break
            else:
                candidates = {
                    other
                    for other in node["leaf"].candidates(word)
                    if spent or other < word
                }
                yield from (
                    other for other in candidates if one_edit_apart(word, other)
                )


def letter_counts(word: Column, groups: int) -> Column:
    """Count the word's code points in each letter group."""

    def count_by_group(letters: Column) -> Column:
        return F.array(
            *(
                F.size(letters) - F.size(F.array_remove(letters, group))
                for group in range(groups)
            )
        )

    return let(
        F.transform(
            F.regexp_extract_all(word, F.lit("(?s)."), 0),
            lambda char: F.ascii(char) % groups,
        ),
        count_by_group,
    )


def _find_oversized_nodes(
    paths: DataFrame, groups: int, task_words: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each level's nodes with more than ``task_words`` words, and the number of such nodes, root first."""
    for depth in range(groups + 1):
        num_parts = F.ceil(F.count("*") / task_words).cast("int").alias("parts")
        oversized = materialize(
            paths.groupBy(F.slice("counts", 1, depth).alias("node"))
            .agg(num_parts)
            .filter("parts > 1")
        )
        if not (count := oversized.count()):
            return
        yield oversized, count


def _route_to_children(depth: int) -> Column:
    """Route a search from an oversized node to the exact child, and to an adjacent child if its budget allows."""
    exact_count = F.col("counts")[depth]
    spent = F.col("spent")

    def build_child(count: Column, new_spent: Column) -> Column:
        return F.struct(
            F.array_append("node", count).alias("node"), new_spent.alias("spent")
        )

    adjacent_count = exact_count + F.when(spent == _NOTHING, -1).otherwise(1)
    children = F.array(
        build_child(exact_count, spent), build_child(adjacent_count, spent + 1)
    )
    return F.when((spent < _BOTH) & (adjacent_count >= 0), children).otherwise(
        F.array(build_child(exact_count, spent))
    )


def _route_to_subtrees(paths: DataFrame, groups: int, task_words: int) -> DataFrame:
    """Return a row per word and subtree (``node``, ``part``) it searches. ``is_member`` is true once per word."""
    visits = paths.withColumns(
        {"node": F.slice("counts", 1, 0), "spent": F.lit(_NOTHING)}
    )
    num_parts = F.lit(1)
    for depth, (oversized, count) in enumerate(
        _find_oversized_nodes(paths, groups, task_words)
    ):
        visits = join_by_lookup_size(visits, oversized, count, ["node"])
        if depth == groups:
            num_parts = F.coalesce("parts", num_parts)
        else:
            routes = F.when(
                F.isnull("parts"), F.array(F.struct("node", "spent"))
            ).otherwise(_route_to_children(depth))
            visits = visits.select("word", "counts", F.inline(routes))
    return visits.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    ).select(
        "node",
        "part",
        (
            (F.col("spent") == _NOTHING)
            & (F.col("part") == F.pmod(F.xxhash64("word"), num_parts))
        ).alias("is_member"),
        "word",
        F.slice("counts", F.size("node") + 1, groups).alias("counts"),
        "spent",
    )


def _salt_subtree_searches(visits: DataFrame, task_words: int) -> DataFrame:
    """Salt each subtree's searches so that each salt value (``lane``) gets at most about ``task_words`` of them.

    Members are replicated to every salt value. Each member searches under one, and has a null ``spent`` in the rest.
    """
    required_salts = F.ceil(F.count("*") / task_words).cast("int").alias("lanes")
    hot_keys = materialize(
        visits.filter(~F.col("is_member"))
        .groupBy("node", "part")
        .agg(required_salts)
        .filter("lanes > 1")
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    word_salt = F.pmod(F.hash("word"), num_salts)
    salts = F.when(F.col("is_member"), F.sequence(F.lit(0), num_salts - 1)).otherwise(
        F.array(word_salt)
    )
    salted = join_by_lookup_size(
        visits, hot_keys, hot_keys.count(), ["node", "part"]
    ).withColumn("lane", F.explode(salts))
    spent = F.when(F.col("lane") == word_salt, F.col("spent")).alias("spent")
    return salted.select("node", "part", "lane", "is_member", "word", "counts", spent)


def _to_pylist(column: pa.Array) -> list:
    """Like ``to_pylist``, but convert numeric lists in bulk to avoid creating an Arrow scalar per element."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy().tolist()
    return [
        values[start:end] for start, end in pairwise(column.offsets.to_numpy().tolist())
    ]


def _search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find pairs in rows sorted by subtree and salt, members first. Members are buffered; other rows are streamed."""

    def generate_pairs() -> Iterator[tuple[str, str]]:
        rows = (
            row for batch in batches for row in zip(*map(_to_pylist, batch.columns))
        )
        for _, subtree_rows in groupby(rows, itemgetter(0, 1, 2)):
            subtree = Subtree([])
            for is_member, visits in groupby(subtree_rows, itemgetter(3)):
                searches = (visit[4:] for visit in visits)
                if is_member:
                    searches = list(searches)
                    subtree = Subtree((word, counts) for word, counts, _ in searches)
                for word, counts, spent in searches:
                    if spent is not None:
                        yield from zip(repeat(word), subtree.near(word, counts, spent))

    return to_record_batches(generate_pairs(), _PAIR_SCHEMA, _PAIRS_PER_BATCH)


def find_single_edit_pairs(
    words: DataFrame, groups: int = 16, task_words: int = 20_000
) -> DataFrame:
    """Return the unique (``word``, ``other``) pairs that differ by one inserted, deleted or replaced code point.

    The ``word`` column of ``words`` must be unique and non-null. A task holds at most about ``task_words`` words in
    memory: an oversized leaf is split into parts, each of which is searched. The same approximate limit applies to
    non-member searches per task. Neither ``groups`` nor ``task_words`` affects the result.
    """
    if groups < 1 or task_words < 1:
        raise ValueError(
            "The trie needs at least one group of letters, and a task room for a word."
        )
    paths = materialize(
        words.select("word", letter_counts(F.col("word"), groups).alias("counts"))
    )
    partitioned = _salt_subtree_searches(
        _route_to_subtrees(paths, groups, task_words), task_words
    ).repartition("node", "part", "lane")
    ordered = partitioned.sortWithinPartitions(
        "node", "part", "lane", F.desc("is_member")
    )
    return ordered.mapInArrow(_search_subtrees, "word string, other string")
