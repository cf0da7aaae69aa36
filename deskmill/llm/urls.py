"""Allow or block pages by URL rules, falling back to the host's trust scores in the link graph."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import materialize
from deskmill.llm.link_trust import propagate_trust
from deskmill.operators.keyed import join_lookup

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end, lowercasing A-Z; empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from each page's host (``source``) to other hosts its ``html`` links to (``target``)."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    anchors = pages.select(
        extract_host("url").alias("source"), F.explode(targets).alias("target")
    )
    links = anchors.withColumn("target", _lower_ascii("target"))
    return links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains in precedence order, omitting hosts with none."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    )
    domain = _lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    name = F.concat(domain, path)
    rule = F.struct(
        F.length(name),
        F.length(domain),
        "verdict",
        name.alias("name"),
        path.alias("path"),
    )
    domain_rules = valid_rules.select(domain.alias("domain"), rule.alias("rule"))
    max_labels = (
        domain_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    matches = hosts.withColumn("domain", F.explode(suffixes)).join(
        domain_rules, "domain"
    )
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_set("rule"), asc=False).alias("rules")
    )


def _first_matching_rule(path: Column) -> Column:
    return F.get(F.filter("rules", lambda rule: F.startswith(path, rule["path"])), 0)


def _match_seed_hosts(hosts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return hosts that are a seed domain or its subdomain, with the most specific seed's verdict as ``listed``."""
    seed_rules = seeds.select("host", F.lit("").alias("path"), "verdict")
    return _rules_by_host(hosts, seed_rules).select(
        "host", F.col("rules")[0]["verdict"].alias("listed")
    )


def _majority_verdicts(parsed_urls: DataFrame, host_rules: DataFrame) -> DataFrame:
    """For each host with rules and pages, return the rule verdict shared by a ``majority`` of its pages, or null."""
    joined = join_lookup(parsed_urls, host_rules, ["host"], "inner").withColumn(
        "rule", _first_matching_rule(F.col("path"))
    )
    candidates = (
        F.when(2 * F.count_if(F.col("rule.verdict") == v) > F.count("*"), v)
        for v in ("allow", "block")
    )
    return joined.groupBy("host").agg(F.coalesce(*candidates).alias("majority"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A rule (``host``, ``path``, ``verdict`` of allow or block) matches pages on its host and all subdomains by path
    prefix. The longest match takes precedence, then the one with the longer host, then block. Rules without a host or
    verdict are ignored.

    If no rule matches, the page takes its host's verdict. A seed host uses the first available of: the verdict of its
    most specific domain in ``seeds`` (``host``, ``verdict``; block wins ties), such as a blocklist; the rule verdict
    for its root path; or the rule verdict for over half of its pages. Any other host is blocked if its distrust is at
    least ``min_distrust`` and greater than its trust. Scores are accurate to within ``tolerance``, so keep that well
    below ``min_distrust``.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null ``html`` has no links. URLs
    and ``html`` are never truncated. Rows with null ids and duplicate rows are preserved, other columns are ignored,
    and empty input gives empty output.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    links = materialize(extract_host_links(pages))
    hosts = parsed_urls.select("host").union(links.select("target")).distinct()
    host_rules = _rules_by_host(hosts, rules)
    seed_hosts = _match_seed_hosts(hosts, rules.limit(0) if seeds is None else seeds)
    for lookup in (host_rules, seed_hosts, _majority_verdicts(parsed_urls, host_rules)):
        hosts = hosts.join(lookup, "host", "left")
    seed_verdict = F.coalesce(
        "listed", _first_matching_rule(F.lit("/"))["verdict"], "majority"
    )
    hosts = materialize(hosts.select("host", "rules", seed_verdict.alias("seed")))

    scores = propagate_trust(
        links, hosts.withColumn("trusted", F.col("seed") == "allow"), damping, tolerance
    )
    scored_hosts = hosts.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "rule.verdict", "seed", F.when(is_distrusted, "block").otherwise("allow")
    )
    joined = join_lookup(parsed_urls, scored_hosts, ["host"]).withColumn(
        "rule", _first_matching_rule(F.col("path"))
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )
