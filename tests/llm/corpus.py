"""Small test corpora and shared helpers. All generated words and texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from deskmill.sources.tables import literal_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "bucket component_id copies count data fingerprint is_toxic key length license lot mix node offset phrase piece "
    "rank root rows score size spans start target text_key toxic weight words meta.data"
).split()


def generate_text(
    seed,
    num_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vel",
        "do",
        "ni",
        "or",
        "ex",
        "pa",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame from (doc_id, text) rows with optional lang and source."""
    full_rows = [
        (*row, *("xx", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return literal_rows(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df, names=CONFLICTING_COLUMNS):
    return df.withColumns({name: F.lit("theirs") for name in names})


def edge_case_rows():
    """Return rows with nulls in each column, blank and very long texts, duplicates, and an id shared by two texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "Größe ÉCOLE 日本語 🙂 no\u00a0break \x00"),
        (905, generate_text("long", 60_000)),
        (906, generate_text("twice", 80)),
        (906, generate_text("twice", 80)),
        (906, generate_text("same id", 80)),
        (None, generate_text("no id", 80)),
        (None, None, None, None),
        (907, generate_text("no source", 80), None, None),
    ]


def read_fixture_rows(data_dir, name, scale="sf0.01"):
    return pq.read_table(data_dir / scale / f"{name}.parquet").to_pylist()


def collect_sorted(df, *columns):
    """Collect the rows as tuples in a deterministic, null-safe order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def components(num_nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def min_component_ids(ids, roots):
    min_id_by_root = {}
    for row_id, root in zip(ids, roots):
        if row_id is not None:
            min_id_by_root[root] = min(row_id, min_id_by_root.get(root, row_id))
    return [min_id_by_root.get(root) for root in roots]


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if operator in plan
    ]
