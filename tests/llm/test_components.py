"""Tests for connected components against a reference union-find."""

import random

from deskmill.llm.components import EDGE_SCHEMA, find_roots
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import components, sort_rows, collect_sorted


def test_find_roots_returns_min_node_for_chain_star_and_isolated_edges(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (700, 701),
        (701, 700),
        (702, 702),
    ]
    expected = [
        (node, root) for node, root in enumerate(components(703, edges)) if node != root
    ]
    assert collect_sorted(
        find_roots(literal_rows(spark, edges, EDGE_SCHEMA))
    ) == sort_rows(expected)
