"""Queries that apply the rule sets in filter_rules to ticket_records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.rules import rejection_reasons
from deskmill.queries.desk import Desk
from deskmill.reports import rules as reports


def rule_rejection_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each ticket passes the standard rules, and every field that fails them."""
    desk = Desk(spark, tables)
    evaluated_df = desk.tickets.withColumn(
        "rejection_reasons", rejection_reasons(desk.rules())
    )
    return evaluated_df.select(
        "record_id",
        (F.size("rejection_reasons") == 0).alias("kept"),
        "rejection_reasons",
    )


def rule_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tickets rejected per rule set and field, and those rejected only by that field's rules."""
    desk = Desk(spark, tables)
    return reports.hit_counts(desk.tickets, desk.rule_sets)


def compare_rule_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Report the tickets each rule set would gain or lose relative to the standard one, per category."""
    desk = Desk(spark, tables)
    return reports.compare_to_baseline(desk.tickets, desk.rule_sets, desk.rules())


def title_pattern_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tickets matching each title pattern, and list its three most frequent titles."""
    desk = Desk(spark, tables)
    return reports.pattern_hits(desk.tickets, desk.rule_sets)


def requester_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Report where the standard rules and the quality gate agree and disagree, per requester."""
    desk = Desk(spark, tables)
    return reports.yield_by_requester(
        desk.tickets, desk.rules(), desk.model, desk.settings
    )
