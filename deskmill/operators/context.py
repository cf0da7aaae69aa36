"""Build the model context for a ticket from five sections that share one character budget.

All transformations are row-wise and run in the JVM. The budget is a column, so one pass can evaluate several budgets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.comments import close_notes_kind, truncate_thread, clean_thread
from deskmill.functions.reuse import reusable
from deskmill.functions.text import (
    null_if_empty,
    prefix_with_label,
    shorten,
    trim,
    trim_long,
)
from deskmill.operators.columns import Step, with_steps
from deskmill.schemas import THREADS

_METADATA_FIELDS = (
    "u_resource",
    "category",
    "subcategory",
    "u_user_category",
    "close_code",
)
# Each section's share of the budget. Without a resolution, the two threads split its share.
_BUDGET_SHARES = {
    "metadata": 0.10,
    "problem": 0.15,
    "resolution": 0.20,
    "comments": 0.30,
    "work_notes": 0.25,
}
# User categories that carry no information about the ticket's topic.
_VAGUE_USER_CATEGORIES = ("important", "other")
_DETAILS_LABEL = "\nDetails: "
_MIN_DETAILS_CHARS = 50


def _section_budget(section: str) -> Column:
    return (F.col("max_chars") * _BUDGET_SHARES[section]).cast("int")


def _metadata_line() -> Column:
    resource, category, subcategory, user_category, close_code = (
        trim(f"incident_fields.{name}") for name in _METADATA_FIELDS
    )
    return F.concat_ws(
        " | ",
        prefix_with_label("Resource: ", resource),
        F.concat(
            prefix_with_label("Category: ", category),
            F.coalesce(prefix_with_label(" > ", subcategory), F.lit("")),
        ),
        F.when(
            ~F.lower(user_category).isin(*_VAGUE_USER_CATEGORIES),
            prefix_with_label("User category: ", user_category),
        ),
        prefix_with_label("Resolved: ", close_code),
    )


def _problem_section(issue: Column, description: Column) -> Column:
    """Return the full title followed by the description, truncated to the remaining section budget."""
    budget = _section_budget("problem")
    remaining = F.coalesce(budget - F.length(issue) - len(_DETAILS_LABEL), budget)
    details = F.when(
        (description != "") & (issue.isNull() | (remaining > _MIN_DETAILS_CHARS)),
        shorten(description, remaining),
    )
    return F.concat_ws(_DETAILS_LABEL, issue, details)


@reusable
def _head_steps() -> tuple[Step, ...]:
    notes = F.col("_notes")
    is_useful = close_notes_kind(notes) == "useful"
    return (
        {
            "_metadata": _metadata_line(),
            "_issue": prefix_with_label(
                "Issue: ", trim("incident_fields.short_description")
            ),
            "_description": trim_long(F.col("incident_fields.description")),
            "_notes": trim_long(F.col("incident_fields.close_notes")),
        },
        {
            "metadata_line": shorten(F.col("_metadata"), _section_budget("metadata")),
            "problem": _problem_section(F.col("_issue"), F.col("_description")),
            "resolution": F.when(
                is_useful, shorten(notes, _section_budget("resolution"))
            ).otherwise(""),
        },
    )


@reusable
def _thread_step() -> Step:
    return {name: clean_thread(F.col(f"discussions.{name}")) for name in THREADS}


@reusable
def _assembly_steps() -> tuple[Step, ...]:
    extra_chars = F.when(
        F.col("resolution") == "", (_section_budget("resolution") / 2).cast("int")
    ).otherwise(0)
    comments, work_notes = map(F.col, THREADS)
    sections = (
        null_if_empty(F.col("metadata_line")),
        prefix_with_label("\n", F.col("problem")),
        prefix_with_label("\nResolution:\n", F.col("resolution")),
        prefix_with_label("\nComments:\n", F.col("comments.text")),
        prefix_with_label("\nWork Notes:\n", F.col("work_notes.text")),
    )
    return (
        {
            "_comments_budget": _section_budget("comments") + extra_chars,
            "_notes_budget": _section_budget("work_notes") + extra_chars,
        },
        {
            "comments": truncate_thread(comments, F.col("_comments_budget")),
            "work_notes": truncate_thread(work_notes, F.col("_notes_budget")),
        },
        {"all_sections": F.concat_ws("\n", *sections)},
        {"ticket_context": shorten(F.col("all_sections"), F.col("max_chars"))},
    )


def with_clean_threads(tickets: DataFrame) -> DataFrame:
    """Add one column per thread, named after it, containing its cleaned messages, oldest first."""
    return with_steps(tickets, [_thread_step()])


def with_head_sections(tickets: DataFrame, max_chars: Column | int) -> DataFrame:
    """Add ``max_chars`` and the sections ``metadata_line``, ``problem`` and ``resolution``."""
    return with_steps(tickets.withColumn("max_chars", F.lit(max_chars)), _head_steps())


def with_context(tickets: DataFrame, max_chars: Column | int) -> DataFrame:
    """Add ``ticket_context`` and its component columns.

    These are the head sections, the truncated threads ``comments`` and ``work_notes``, and ``all_sections``,
    which is the context before the final truncation to ``max_chars``.
    """
    return with_steps(
        with_head_sections(with_clean_threads(tickets), max_chars), _assembly_steps()
    )
