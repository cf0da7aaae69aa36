"""Pre-release audits of a Q&A dataset for hallucinated terms and leaked usernames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import trim_and_lower
from deskmill.models.prompts import prompt_context, prompt_docs
from deskmill.operators.columns import named_map, with_pushdown_barrier
from deskmill.operators.keyed import join_lookup, join_lookup_adaptive
from deskmill.operators.synthesis import REDACTED_COLUMNS, outcome, with_redaction
from deskmill.schemas import THREADS
from deskmill.session import reliable_checkpoint
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings

_NAME_CHARACTER = "[a-z0-9_]"


def _distinct_tokens(lowercase_text: Column | str) -> Column:
    """Extract the distinct tokens made of a-z, 0-9, ``_``, ``.`` and ``-``, stripping trailing dots and hyphens."""
    tokens = F.array_distinct(
        F.regexp_extract_all(lowercase_text, F.lit("[a-z0-9_.-]+"), 0)
    )
    return F.array_distinct(
        F.transform(tokens, lambda token: F.rtrim(token, F.lit(".-")))
    )


def audit_faithfulness(
    qa_results: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each accepted record's tags and answer *terms* (flags and tokens with a digit) against its sources.

    A term is ``supported`` if it occurs in the ticket context sent to the model. ``docs_only_terms`` occur only in
    the quoted documentation, and ``unsupported_terms`` in neither. ``unsupported_tags`` don't occur in the ticket.
    """
    normalized = qa_results.filter(outcome() == "accepted").select(
        "record_id",
        "incident_number",
        "qa_tags",
        F.lower(prompt_context(settings)).alias("ticket"),
        F.lower(prompt_docs()).alias("docs"),
        F.filter(
            _distinct_tokens(F.lower("qa_answer")),
            lambda token: token.rlike("^--|[0-9]"),
        ).alias("terms"),
    )
    compared = with_pushdown_barrier(
        normalized, "foreign", F.array_except("terms", _distinct_tokens("ticket"))
    )
    compared = with_pushdown_barrier(
        compared, "nowhere", F.array_except("foreign", _distinct_tokens("docs"))
    )
    tags = F.array_distinct(F.transform("qa_tags", lambda tag: F.lower(tag)))
    return compared.select(
        "record_id",
        "incident_number",
        F.size("terms").alias("terms"),
        (F.size("terms") - F.size("foreign")).alias("supported"),
        F.sort_array(F.array_except("foreign", "nowhere")).alias("docs_only_terms"),
        F.sort_array("nowhere").alias("unsupported_terms"),
        F.sort_array(F.filter(tags, lambda tag: ~F.contains("ticket", tag))).alias(
            "unsupported_tags"
        ),
    )


def _extract_accounts(tickets: DataFrame) -> DataFrame:
    """Return one row per record and user account that created it or commented on it."""
    authors = (
        F.coalesce(f"discussions.{thread}.created_by", F.array()) for thread in THREADS
    )
    names = F.transform(
        F.concat(F.array("incident_fields.sys_created_by"), *authors),
        lambda name: trim_and_lower(name),
    )
    return tickets.select(
        "record_id",
        F.explode(F.array_except(names, F.lit(["", "system"]))).alias("account"),
    )


def _tokenize_for_mentions(text: Column | str) -> Column:
    """Explode text into distinct words and other non-space characters. A mention contains all its account's tokens."""
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(text, F.lit(f"{_NAME_CHARACTER}+|[^ ]"), 0)
        )
    ).alias("part")


def detect_account_leaks(qa_results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find whole-word mentions of any account from ``tickets`` in the accepted, redacted records.

    Returns one row per record, ``column_name`` and ``account``, with the number of ``mentions`` and whether it is
    that record's ``own_account``. Each account is matched only against texts that contain its rarest token.
    """
    record_accounts = reliable_checkpoint(_extract_accounts(tickets))
    tokens = (
        record_accounts.select("account")
        .distinct()
        .select("account", _tokenize_for_mentions("account"))
    )
    token_counts = join_lookup(tokens, tokens.groupBy("part").count(), ["part"])
    rarest_tokens = reliable_checkpoint(
        token_counts.groupBy("account").agg(
            F.min(F.struct("count", "part"))["part"].alias("part")
        )
    )

    texts_by_column = named_map(
        {
            **{name: F.array(name) for name in REDACTED_COLUMNS},
            "qa_tags": F.col("qa_tags"),
        }
    )
    redacted = with_redaction(qa_results.filter(outcome() == "accepted"))
    join_keys = ["record_id", "column_name"]
    cells = redacted.select(
        "record_id",
        "incident_number",
        F.explode(texts_by_column).alias("column_name", "texts"),
    )
    cells = reliable_checkpoint(
        cells.withColumn("texts", F.transform("texts", lambda text: F.lower(text)))
    )
    candidates = join_lookup_adaptive(
        cells.select(*join_keys, _tokenize_for_mentions(F.array_join("texts", " "))),
        rarest_tokens,
        ["part"],
        "inner",
    )

    escaped_account = F.regexp_replace("account", r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(f"(?<!{_NAME_CHARACTER})(?="),
        escaped_account,
        F.lit(f"(?!{_NAME_CHARACTER}))"),
    )
    mention_count = F.aggregate(
        "texts", F.lit(0), lambda total, text: total + F.regexp_count(text, pattern)
    )
    leaks = with_pushdown_barrier(
        candidates.join(cells, join_keys), "mentions", mention_count
    ).filter("mentions > 0")
    with_ownership = leaks.join(
        record_accounts.withColumn("own", F.lit(True)), ["record_id", "account"], "left"
    )
    own_account = F.isnotnull("own").alias("own_account")
    return with_ownership.select(
        "record_id",
        "incident_number",
        "column_name",
        "account",
        "mentions",
        own_account,
    )
