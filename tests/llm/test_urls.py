"""Test URL verdicts against reference rule matching, and trust scores against exact PageRank. All sites are fictional."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm.link_trust import HostGraph, propagate_trust
from deskmill.llm.queries import url_verdicts
from deskmill.llm.recipe import URL_RULES
from deskmill.llm.urls import extract_host_links, classify_urls
from deskmill.session import cached
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import (
    assert_native_plan,
    read_fixture_rows,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)

PAGES = "page_id long, url string, html string"
RULES = "host string, path string, verdict string"
SEEDS_SCHEMA = "host string, verdict string"


def reference_rule_match(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def reference_verdicts(pages, links=(), domain_verdicts=None, damping=0.85):
    """Return the expected rows for (page_id, url) pages, solving the PageRank equations directly."""
    rule_matches = [reference_rule_match(*page[:2]) for page in pages]
    hosts = sorted({row[1] for row in rule_matches} | {target for _, target in links})

    def get_seed_verdict(host):
        domains = [
            domain
            for domain in domain_verdicts or ()
            if f".{host}".endswith(f".{domain}")
        ]
        votes = Counter(row[4] for row in rule_matches if row[1] == host)
        majority = next(
            (verdict for verdict, count in votes.items() if 2 * count > votes.total()),
            None,
        )
        return (
            domain_verdicts[max(domains, key=len)]
            if domains
            else reference_rule_match(0, f"://{host}/")[4] or majority
        )

    seeds = list(map(get_seed_verdict, hosts))
    adjacency = np.zeros((len(hosts), len(hosts)))
    for source, target in links:
        adjacency[hosts.index(source), hosts.index(target)] = source != target

    def solve_pagerank(edges, verdict):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(len(hosts)) - damping * transitions.T,
            [seed == verdict for seed in seeds],
        )

    trust = solve_pagerank(adjacency, "allow")
    distrust = solve_pagerank(adjacency.T, "block")
    graph_verdicts = np.where(
        (distrust >= 0.05) & (distrust > trust), "block", "allow"
    ).tolist()
    verdict_by_host = {
        host: seed_verdict or graph_verdict
        for host, seed_verdict, graph_verdict in zip(hosts, seeds, graph_verdicts)
    }
    return sort_rows(
        (*row[:4], row[4] or verdict_by_host[row[1]]) for row in rule_matches
    )


def assert_verdicts(verdicts_df, pages, *graph_args):
    assert collect_sorted(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == reference_verdicts(pages, *graph_args)
    assert set(collect_sorted(verdicts_df, "verdict")) == {("allow",), ("block",)}


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


@pytest.mark.parametrize("part_size", [2, 100])
def test_scores_match_exact_pagerank(spark, part_size):
    rng = random.Random(0)
    links = [(rng.randrange(30), rng.randrange(30)) for _ in range(70)] + [
        (host, 5) for host in range(20)
    ]
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(edges, seeds):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(30) - 0.4 * transitions.T, np.isin(range(30), seeds)
        )

    links_df = literal_rows(
        spark, [*links, (None, 1), (1, None)], "source int, target int"
    )
    seeds_df = literal_rows(
        spark,
        [(0, True), (0, True), (1, True), (5, False), (6, None)],
        "host int, trusted boolean",
    )
    actual = np.zeros((30, 2))
    for host, *scores in collect_sorted(
        propagate_trust(
            links_df, seeds_df, damping=0.4, tolerance=1e-3, part_size=part_size
        )
    ):
        actual[host] = scores
    assert actual == pytest.approx(
        np.column_stack(
            [solve_pagerank(adjacency, [0, 1]), solve_pagerank(adjacency.T, [5])]
        ),
        abs=1e-3,
    )


def test_propagation_avoids_edge_shuffle_and_splits_hub_across_partitions(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    graph = HostGraph.of(
        spark.range(1, 3001).selectExpr("id AS source", "0L AS target"),
        damping=0.5,
        part_size=30,
    )
    with cached(graph.ways) as edges_df:
        assert edges_df.count() == 6000
        assert max(
            collect_sorted(
                edges_df.filter("host = 0").groupBy(F.spark_partition_id()).count(),
                "count",
            )
        ) < (1500,)
        propagated_df = graph.pass_on(
            literal_rows(
                spark, [(False, 0, 6000.0)], "trusted boolean, host long, mass double"
            )
        )
        plan = propagated_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "Exchange"
            not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
        )
        assert [
            mass for (mass,) in collect_sorted(propagated_df, "mass")
        ] == pytest.approx([1.0] * 3000)


def test_linked_page_verdicts_match_reference(spark):
    rng = random.Random(3)
    hosts = [
        f"{subdomain}site{n}.{tld}"
        for n in range(20)
        for subdomain, tld in (("", "net"), ("m.", "net"), ("", "com"))
    ]
    hosts += ["a.org", "b.org", "adult-education.edu"]
    domain_verdicts = {
        "site1.net": "block",
        "site2.net": "block",
        "m.site2.net": "allow",
        "b.org": "block",
    }
    sites = [
        (host, rng.choice(["de", "fr", "en", "en"]), rng.choice(hosts))
        for host in hosts
        for _ in range(3)
    ]
    pages = [
        (page_id, f"http://{host}/{language}/x", make_links_html(target))
        for page_id, (host, language, target) in enumerate(sites)
    ]
    seeds_df = literal_rows(
        spark,
        [
            *domain_verdicts.items(),
            ("site1.net", "allow"),
            (None, "block"),
            ("net", None),
        ],
        SEEDS_SCHEMA,
    )
    rules_df = literal_rows(spark, URL_RULES, RULES)
    verdicts_df = classify_urls(
        literal_rows(spark, pages, PAGES),
        rules_df,
        seeds_df,
        damping=0.5,
        tolerance=1e-4,
    )
    assert_verdicts(
        verdicts_df,
        pages,
        [(host, target) for host, _, target in sites],
        domain_verdicts,
        0.5,
    )
    assert (
        verdicts_df.filter(
            "rule IS NULL AND verdict = 'block' AND distrust < 1"
        ).count()
        > 10
    )


def test_distrust_propagates_backwards_and_trust_outweighs_it(spark):
    sites = {
        "library.org": (make_links_html("review.net"), "allow"),
        "review.net": (make_links_html("big-casino.net"), "allow"),
        "farm.net": (make_links_html("big-casino.net"), "block"),
        "feeder.net": (make_links_html("farm.net"), "block"),
        "big-casino.net": (make_links_html("victim.net"), "block"),
        "victim.net": (None, "allow"),
        "downloads.net": ("", "allow"),
        "affiliate.net": (make_links_html("uncrawled.banned.net"), "block"),
    }
    pages = [
        (page_id, f"http://{host}/x", html)
        for page_id, (host, (html, _)) in enumerate(sites.items())
    ]
    edge_case_rules = [
        ("Banned.net", None, "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    rules_df = literal_rows(spark, [*URL_RULES, *edge_case_rules], RULES)
    seeds_df = literal_rows(spark, [("big-casino.net", "block")], SEEDS_SCHEMA)
    verdicts_df = classify_urls(literal_rows(spark, pages, PAGES), rules_df, seeds_df)
    assert_native_plan(verdicts_df)
    assert dict(collect_sorted(verdicts_df, "host", "verdict")) == {
        host: verdict for host, (_, verdict) in sites.items()
    }


def test_unlinked_seeds_do_not_affect_scores_or_verdicts(spark):
    chain = ["big-casino.net", "farm.net", "feeder.net", "far.net"]
    linked = [(host, make_links_html(target)) for target, host in zip(chain, chain[1:])]
    unlinked = [(f"site{n}.org", None) for n in range(1000)] + [
        (f"casino{n}.net", None) for n in range(2000)
    ]
    seeds_df = literal_rows(
        spark,
        [(host, "block") for host in (chain[0], *dict(unlinked[1000:]))],
        SEEDS_SCHEMA,
    )

    def collect_linked_verdicts(sites):
        pages = [
            (page_id, f"http://{host}/x", html)
            for page_id, (host, html) in enumerate(sites)
        ]
        verdicts_df = classify_urls(
            literal_rows(spark, pages, PAGES),
            literal_rows(spark, URL_RULES, RULES),
            seeds_df,
        )
        return collect_sorted(
            verdicts_df.filter(F.col("page_id") < len(linked)),
            "page_id",
            "verdict",
            "distrust",
        )

    expected = [
        (page_id, "block", pytest.approx(0.85 ** (page_id + 1)))
        for page_id in range(len(linked))
    ]
    assert collect_linked_verdicts(linked + unlinked) == expected
    assert collect_linked_verdicts(linked) == expected


def test_extracts_links_from_anchors_only(spark):
    html = """<A class=x HREF = 'HTTP://One.net?q'>, <a href=//two.net>, <a href="/own">, <a href="http://me.net/">,
        <img src="http://image.net/">, <a data-href="http://data.net/">, <area href="http://area.net/">"""
    links_df = extract_host_links(
        literal_rows(
            spark,
            [(1, "http://me.net/", html + "<a " * 50_000), (2, None, html)],
            PAGES,
        )
    )
    assert_native_plan(links_df)
    assert collect_sorted(links_df) == [("me.net", "one.net"), ("me.net", "two.net")]


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org/",
        "http://a.org",
        "http://a.org?x=/",
        "http://aorg/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/1#x",
        "x://example.org/ES/",
        "http://example.org/en/12",
        "http://É.com/de/\n",
    ]
    urls += [
        "http://a.com:80/de/",
        "a?b://c.com/fr/://d.org/",
        "http://" + "a." * 50_000 + "com/de/",
    ]
    pages = [
        *((page_id, url, None) for page_id, url in enumerate(urls)),
        *[(None, "http://a.com/fr/", "")] * 2,
    ]
    pages_df = with_conflicting_columns(
        literal_rows(spark, pages, PAGES), ["host", "path", "rule", "verdict", "target"]
    )
    assert_verdicts(
        classify_urls(pages_df, literal_rows(spark, URL_RULES, RULES)), pages
    )


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("a.net", "/", "allow"),
        ("net", "/xy", "block"),
        ("b.net", "/", "allow"),
        ("b.net", "/", "block"),
    ]
    pages_df = literal_rows(
        spark, [(1, "http://a.net/xy", None), (2, "http://b.net/", None)], PAGES
    )
    verdicts_df = classify_urls(pages_df, literal_rows(spark, rules, RULES))
    assert collect_sorted(verdicts_df, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]


def test_handles_empty_pages_and_rules(spark):
    assert (
        collect_sorted(
            classify_urls(
                literal_rows(spark, [], PAGES), literal_rows(spark, [], RULES)
            )
        )
        == []
    )


def test_query_matches_reference_on_fixture_pages(spark, data_dir):
    pages = [
        (row["page_id"], row["url"]) for row in read_fixture_rows(data_dir, "pages")
    ]
    assert_verdicts(url_verdicts(spark, str(data_dir / "sf0.01")), pages)
