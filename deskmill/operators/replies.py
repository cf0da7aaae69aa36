"""Parse model replies in ``generated_text``. Malformed replies never fail a job."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions import jsontext
from deskmill.functions.patterns import java_regex
from deskmill.functions.reuse import reusable
from deskmill.functions.text import (
    null_if_empty,
    select_matching_names,
    filter_non_blank,
    trim,
    trim_long,
)
from deskmill.models.prompts import GATE_SCHEMA, QA, QA_SCHEMA
from deskmill.operators.columns import Step, with_pushdown_barrier, with_steps
from deskmill.session import configure_session

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_SCORE_IN_BROKEN_JSON = java_regex(r'(?i)"score"\s*:\s*([0-9]+)')
_LOWEST_SCORE, _HIGHEST_SCORE = 0, 100


def deduplicate_calls(call_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``reply_id`` and the given columns from a call log, dropping duplicate entries."""
    return call_log.select("reply_id", *columns).distinct()


@reusable
def _reply_parse_attempts() -> tuple[Column, Column]:
    reply = F.col("generated_text")
    return jsontext.extract_json_object(reply), jsontext.extract_oversized_json_object(
        reply, F.col("reply_object")
    )


def with_reply_object(df: DataFrame, as_type: str = "variant") -> DataFrame:
    """Add ``reply_object``: the JSON object of any size in ``generated_text``, or null if there is none."""
    configure_session(df.sparkSession)
    initial_parse, fallback_parse = _reply_parse_attempts()
    parsed_df = with_pushdown_barrier(df, "reply_object", initial_parse)
    return with_pushdown_barrier(
        parsed_df, "reply_object", F.try_variant_get(fallback_parse, "$", as_type)
    )


def _with_reply(df: DataFrame, fields: str) -> DataFrame:
    return with_reply_object(df, f"struct<{fields}>").withColumnRenamed(
        "reply_object", "_reply"
    )


def passes_gate(threshold: int) -> Column:
    """Return whether ``quality_score`` meets the threshold. The model's own ``keep`` field is ignored."""
    return F.col("quality_score") >= threshold


@reusable
def _score_steps(threshold: int) -> tuple[Step, ...]:
    raw_score, number, raw_reply, is_parsed = map(
        F.col, ("_reply.score", "_number", "quality_raw", "quality_parsed")
    )
    string_score = F.regexp_substr(
        trim(raw_score.cast("string")), F.lit(_DECIMAL)
    ).cast("double")
    numeric_score = F.when(jsontext.is_string(raw_score), string_score).otherwise(
        raw_score.try_cast("double")
    )
    is_truncated = ~is_parsed & raw_reply.startswith("{")
    fallback_score = null_if_empty(
        F.regexp_extract(raw_reply, _SCORE_IN_BROKEN_JSON, 1)
    ).cast("double")
    # A missing score defaults to the minimum because greatest() skips nulls.
    unclamped = F.when(is_truncated, fallback_score).otherwise(number)
    score = F.least(F.greatest(unclamped, F.lit(_LOWEST_SCORE)), F.lit(_HIGHEST_SCORE))
    reason = (
        F.when(is_truncated, "invalid_json_truncated")
        .when(~is_parsed, "invalid_json_from_llm")
        .when(raw_score.isNotNull() & number.isNull(), "invalid_score")
        .otherwise(
            F.coalesce(
                null_if_empty(F.col("_reason")),
                F.format_string("score_%s", "quality_score"),
            )
        )
    )
    return (
        {
            "quality_raw": trim_long(F.col("generated_text")),
            "quality_parsed": F.col("_reply").isNotNull(),
            "_number": numeric_score,
            "_reason": trim("_reply.reason"),
        },
        {"quality_score": score.cast("int")},
        {"quality_reason": reason, "quality_keep": passes_gate(threshold)},
    )


def with_gate_scores(df: DataFrame, threshold: int) -> DataFrame:
    """Parse gate replies into the ``quality_*`` columns: score, keep, reason, raw and parsed.

    Scores are clamped to 0-100 and truncated to integers. The score is also recovered from replies that hit the
    token limit.
    """
    return with_steps(
        _with_reply(df, "score: variant, reason: string"),
        _score_steps(threshold),
        drop=["_reply"],
    )


@reusable
def _qa_step() -> Step:
    return {
        "qa_parse_ok": F.col("_reply").isNotNull(),
        **{
            f"qa_{key}": trim_long(F.col(f"_reply.{key}"))
            for key in ("question", "answer", "summary")
        },
        "qa_tags": filter_non_blank(F.col("_reply.tags")),
        "qa_raw": trim_long(F.col("generated_text")),
    }


def with_qa_fields(df: DataFrame) -> DataFrame:
    """Parse Q&A replies into non-null ``qa_*`` columns. Length limits are not enforced."""
    replies = _with_reply(
        df, "question: string, answer: string, summary: string, tags: array<string>"
    )
    return with_steps(replies, [_qa_step()], drop=["_reply"])


def _satisfies(value: Column, schema: Mapping[str, Any]) -> Column:
    """Validate a variant against a property's JSON Schema. Supports only the subset used by the response schemas."""

    def within_bounds(size: Column, min_key: str, max_key: str) -> Column:
        return (
            size.between(schema[min_key], schema[max_key])
            if min_key in schema
            else F.lit(True)
        )

    match schema["type"]:
        case "boolean":
            valid = jsontext.is_boolean(value)
        case "integer":
            number = value.try_cast("double")
            is_number = ~jsontext.is_string(value) & ~jsontext.is_boolean(value)
            valid = (
                is_number
                & (number % 1 == 0)
                & within_bounds(number, "minimum", "maximum")
            )
        case "string":
            valid = jsontext.is_string(value) & within_bounds(
                F.length(value.cast("string")), "minLength", "maxLength"
            )
        case "array":
            items = value.try_cast("array<variant>")
            all_items_valid = F.forall(
                items, lambda item: _satisfies(item, schema["items"])
            )
            valid = (
                within_bounds(F.array_size(items), "minItems", "maxItems")
                & all_items_valid
            )
        case unsupported_type:
            raise ValueError(
                f"Replies can't be checked for the type {unsupported_type}."
            )
    return F.coalesce(valid, F.lit(False))


@reusable
def _violations() -> Column:
    def find_invalid_keys(schema: Mapping[str, Any]) -> Column:
        properties = schema["properties"].items()
        return select_matching_names(
            {key: ~_satisfies(F.col(f"_reply.{key}"), spec) for key, spec in properties}
        )

    by_stage = F.when(F.col("stage") == QA, find_invalid_keys(QA_SCHEMA)).otherwise(
        find_invalid_keys(GATE_SCHEMA)
    )
    return F.when(F.col("_reply").isNull(), F.array(F.lit("no_object"))).otherwise(
        by_stage
    )


def with_violations(calls: DataFrame) -> DataFrame:
    """Add ``violations``: the reply keys that violate the response schema for the row's ``stage``, or 'no_object'."""
    fields = ", ".join(
        f"{key}: variant"
        for schema in (GATE_SCHEMA, QA_SCHEMA)
        for key in schema["properties"]
    )
    return with_pushdown_barrier(
        _with_reply(calls, fields), "violations", _violations()
    ).drop("_reply")
