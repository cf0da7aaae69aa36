"""Reports on rule rejections and the differences between rule sets."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import select_matching_names, trim
from deskmill.models.chat import RecordedModel
from deskmill.operators.columns import named_map
from deskmill.operators.keyed import top_per_key
from deskmill.operators.rules import (
    RULE_FIELDS,
    RuleSet,
    matches_pattern,
    passes,
    rejection_reasons,
)
from deskmill.operators.synthesis import with_gate
from deskmill.reports.common import agreement_counts, field_group_key, fill_missing_keys
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings


def _explode_rule_verdicts(verdicts: Mapping[str, Column], value_type: str) -> Column:
    """Explode to one row of ``rule_set`` and ``verdict`` per rule set."""
    return F.explode(named_map(verdicts).cast(f"map<string, {value_type}>")).alias(
        "rule_set", "verdict"
    )


def hit_counts(tickets: DataFrame, rule_sets: Mapping[str, RuleSet]) -> DataFrame:
    """Count tickets per rule set that ``failed`` on each field, and those that failed only on it (``failed_alone``)."""
    reasons = {name: rejection_reasons(rules) for name, rules in rule_sets.items()}
    counts_df = (
        tickets.select(_explode_rule_verdicts(reasons, "array<string>"))
        .groupBy("rule_set", "verdict")
        .count()
    )
    single_failure_count = F.when(F.size("verdict") == 1, F.col("count"))
    metrics_df = (
        counts_df.withColumn("field_name", F.explode_outer("verdict"))
        .groupBy("rule_set", "field_name")
        .agg(
            F.sum("count").alias("failed"),
            F.sum(single_failure_count).alias("failed_alone"),
        )
    )
    return fill_missing_keys(
        metrics_df,
        product(rule_sets, RULE_FIELDS),
        "rule_set string, field_name string",
    )


def compare_to_baseline(
    tickets: DataFrame, rule_sets: Mapping[str, RuleSet], baseline: RuleSet
) -> DataFrame:
    """Count tickets ``kept`` per rule set and category, and those ``gained`` and ``lost`` relative to the baseline."""
    flags = {
        f"_kept_{index}": passes(rules)
        for index, rules in enumerate(rule_sets.values())
    }
    counts_df = (
        tickets.withColumns(flags)
        .groupBy(field_group_key("category"), passes(baseline).alias("now"), *flags)
        .count()
    )
    is_kept, was_kept = F.col("verdict"), F.col("now")
    conditions = {
        "records": F.lit(True),
        "kept": is_kept,
        "gained": is_kept & ~was_kept,
        "lost": was_kept & ~is_kept,
    }
    return (
        counts_df.select(
            "*",
            _explode_rule_verdicts(dict(zip(rule_sets, map(F.col, flags))), "boolean"),
        )
        .groupBy("rule_set", "category")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def pattern_hits(
    tickets: DataFrame, rule_sets: Mapping[str, RuleSet], max_examples: int = 3
) -> DataFrame:
    """Report each title pattern's ``matched`` count and most frequent titles, to find unused or overly broad patterns."""
    patterns = {
        name: rules.values("short_description", "pattern")
        for name, rules in rule_sets.items()
    }
    rule_set_patterns = [
        (name, pattern) for name in patterns for pattern in patterns[name]
    ]
    conditions = {
        pattern: matches_pattern(F.col("title"), pattern)
        for _, pattern in rule_set_patterns
    }
    title_counts_df = (
        tickets.select(trim("incident_fields.short_description").alias("title"))
        .withColumn("pattern", F.explode(select_matching_names(conditions)))
        .groupBy("pattern", "title")
        .count()
    )
    top_titles_df = (
        top_per_key(
            title_counts_df, ["pattern"], [F.desc("count"), "title"], max_examples
        )
        .groupBy("pattern")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "title")))["title"].alias(
                "top_titles"
            )
        )
    )
    metrics_df = (
        title_counts_df.groupBy("pattern")
        .agg(F.sum("count").alias("matched"))
        .join(top_titles_df, "pattern")
    )
    filled_df = fill_missing_keys(
        metrics_df, rule_set_patterns, "rule_set string, pattern string"
    )
    return filled_df.select(
        "rule_set",
        "pattern",
        "matched",
        F.coalesce("top_titles", F.array()).alias("top_titles"),
    )


def yield_by_requester(
    tickets: DataFrame,
    rules: RuleSet,
    model: RecordedModel,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare rule decisions with recorded quality gate decisions per requester.

    A high ``only_rules`` count means wasted model calls; a high ``only_gate`` count means the rules drop good tickets.
    """
    evaluated_df = tickets.select(
        "source_path",
        field_group_key("sys_created_by", "requester"),
        passes(rules).alias("passed"),
    )
    count_exprs = agreement_counts(
        F.col("passed"), F.col("quality_keep"), "only_rules", "only_gate"
    )
    by_requester = with_gate(evaluated_df, model, settings).groupBy("requester")
    return by_requester.agg(*count_exprs, F.avg("quality_score").alias("mean_score"))
