"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from deskmill.models.chat import RecordedModel
from deskmill.operators.rules import RuleSet
from deskmill.operators.synthesis import with_gate, with_qa
from deskmill.plans.convert import DEFAULT_FORMAT
from deskmill.queries.catalog import all_queries
from deskmill.reports.gate import score_stability
from deskmill.sources.tables import read_table
from tests.brute import expected
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(spark, made_up_tables, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(name):
        all_queries()[name](spark, made_up_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "rule_rejection_reasons",
        "build_ticket_context",
        "gate_requests",
        "redact_ticket_text",
        "chunk_doc_pages",
    ],
)
def test_text_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["scan_ticket_files", "search_tickets", "ticket_details"]
)
def test_json_queries_avoid_shuffles_and_use_udf_only_for_long_unparsed_text(
    plan_of, name
):
    plan = plan_of(name)
    assert "Exchange" not in plan and plan.count("Python") == 1
    assert re.search(
        r"ArrowEvalPython \[\w+\(CASE WHEN \(isnull\(document#\d+\) AND \(octet_length",
        plan,
    )


def test_conversion_parses_once_with_one_udf_and_no_shuffle(
    spark, made_up_tables, capsys
):
    DEFAULT_FORMAT.convert(
        read_table(spark, made_up_tables, "ticket_files"), RuleSet.of([])
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("parseJson"), plan.count("Python"), plan.count("Exchange")) == (
        1,
        1,
        0,
    )


def test_small_index_search_uses_one_udf_and_no_shuffle(plan_of):
    plan = plan_of("format_docs_context")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    ["scan_ticket_files", "convert_summary", "search_tickets", "lookup_incidents"],
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_reports_prune_columns_and_push_down_stage_filter(plan_of):
    plan = plan_of("compare_gate_prompts")
    assert (
        "ReadSchema: struct<source_path:string,incident_fields:struct<category:string>>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(stage,gate_trial\)", plan)


def test_replies_are_partially_deduplicated_per_ticket_before_shuffle(plan_of):
    plan = plan_of("requester_yield")
    assert re.search(
        r"Exchange hashpartitioning.*source_path.*\n.*WindowGroupLimit .* Partial", plan
    )


@pytest.mark.parametrize("narrowed", [False, True])
def test_skewed_join_key_is_split_across_tasks(spark, configure, narrowed):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    path = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("source_path")
    )
    tickets = spark.range(30_000, numPartitions=10).select(
        "id", path, F.sha1(F.bin("id")).alias("short_description")
    )
    reply_columns = {
        "stage": F.explode(F.lit(["gate", "qa"])),
        "replied_at": F.now(),
        "generated_text": F.lit('{"score": 90}'),
    }
    model = RecordedModel(
        tickets.withColumnRenamed("id", "reply_id").withColumns(reply_columns)
    )
    model = model.for_many_runs("gate", "qa").about(tickets) if narrowed else model
    qa_df = with_qa(
        with_gate(tickets, model).withColumn("gate_task", F.spark_partition_id()), model
    )
    result_pdf = (
        qa_df.withColumn("qa_task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert len(result_pdf) == 30_000 and result_pdf.quality_keep.all()
    assert (
        max(result_pdf[task].value_counts().max() for task in ("gate_task", "qa_task"))
        < 3_000
    )


def test_verdict_flips_are_counted_across_range_partitions_of_hot_key(
    spark, tables, brute, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "37",
        }
    )
    stability_df = score_stability(read_table(spark, tables, "model_replies"))
    assert_same_rows(collect_rows(stability_df), expected.gate_score_stability(brute))
