"""Column expressions that clean ticket comments, classify close notes and truncate threads to a character limit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.patterns import (
    COLLAPSE_BLANK_LINES,
    Rewrite,
    java_regex,
    apply_rewrites,
)
from deskmill.functions.text import let, shorten, trim_long

# Markers of comments generated by the ticket system.
_SYSTEM_AUTHOR = java_regex(r"(?i)^\s*system\s*$")
_AUTO_CLOSE_PHRASE = "incident automatically closed"

# Strip the web form's code tags (keeping the code) and leftover email reply headers.
# To keep matching linear, only the first opening tag after the previous match is tried: if it is unclosed, so are
# all later ones. Likewise, runs of spaces or underscores are only matched from their start.
_COMMENT_REWRITES = (
    Rewrite(
        r"(?is)\G(?>(.*?)\[code\]\s*+<pre><code>)\s*+(|.*?\S)\s*+</code></pre>\s*+\[/code\]",
        "$1\n$2\n",
        cue="[/",
    ),
    Rewrite(
        r"(?im)reply from:.*?(\n|$)|_(?<!__)_++\s*\nFrom:|^From:\s*\n", "", cue=":"
    ),
    COLLAPSE_BLANK_LINES,
)

# Boilerplate close notes that say nothing about the resolution.
_BOILERPLATE_NOTE_PATTERNS = (
    r"questions? answered\.?$",
    r"resolved with no close notes\.?$",
    r"resolved by (user|requester) with comment:",
    r"closed by (user|requester)\.?$",
    r"user resolved\.?$",
    r"no (additional )?information provided\.?$",
)

# Characters reserved for the omitted-comments note, and the remaining length at or below which no comment is added.
_NOTE_RESERVED_CHARS = 20
_MIN_REMAINING_CHARS = 50
_COMMENT_SEPARATOR = "\n\n"


def close_notes_kind(notes: Column) -> Column:
    """Classify trimmed close notes as 'empty', 'boilerplate' or 'useful'."""
    boilerplate_pattern = java_regex(f"(?i)^(?:{'|'.join(_BOILERPLATE_NOTE_PATTERNS)})")
    return (
        F.when(notes == "", "empty")
        .when(notes.rlike(boilerplate_pattern), "boilerplate")
        .otherwise("useful")
    )


def _clean_comment(entry: Column) -> Column:
    text = entry["text"]
    is_system_comment = entry["created_by"].rlike(_SYSTEM_AUTHOR) | F.lower(
        text
    ).contains(_AUTO_CLOSE_PHRASE)
    return F.when(is_system_comment, None).otherwise(trim_long(text))


def clean_comment_texts(entries: Column) -> Column:
    """Strip code tags and email headers from each entry's text, preserving order. System comments become null."""
    rewritten = apply_rewrites(F.transform(entries, _clean_comment), _COMMENT_REWRITES)
    return F.transform(
        rewritten, lambda text: F.when(text.isNotNull(), trim_long(text))
    )


def clean_thread(entries: Column) -> Column:
    """Return the cleaned, non-empty texts of a newest-first thread in chronological order."""
    return F.coalesce(
        F.reverse(F.filter(clean_comment_texts(entries), lambda text: text != "")),
        F.array(),
    )


def _build_thread_state(text: Column, count: Column, *, full: bool) -> Column:
    return F.struct(text.alias("text"), count.alias("count"), F.lit(full).alias("full"))


def truncate_thread(texts: Column, max_chars: Column | int) -> Column:
    """Concatenate as many texts as fit in ``max_chars``, returning a struct of ``text`` and the ``omitted`` count.

    A text longer than the remaining space is truncated. Separators and the trailing note don't count toward the limit.
    """
    max_chars, count = F.lit(max_chars), F.size(texts)

    def append_comment(acc: Column, text: Column) -> Column:
        def next_state(remaining_chars: Column) -> Column:
            appended = F.concat(
                acc["text"], shorten(text, remaining_chars), F.lit(_COMMENT_SEPARATOR)
            )
            appended_state = _build_thread_state(appended, acc["count"] + 1, full=False)
            full_state = _build_thread_state(acc["text"], acc["count"], full=True)
            return F.when(
                remaining_chars > _MIN_REMAINING_CHARS, appended_state
            ).otherwise(full_state)

        used_chars = F.length(acc["text"]) - acc["count"] * len(_COMMENT_SEPARATOR)
        reserved_chars = F.when(
            acc["count"] < count - 1, _NOTE_RESERVED_CHARS
        ).otherwise(0)
        return F.when(acc["full"], acc).otherwise(
            let(max_chars - used_chars - reserved_chars, next_state)
        )

    def finish(acc: Column) -> Column:
        omitted = count - acc["count"]
        text_with_note = F.format_string(
            "%s...[%s more comment(s) omitted]", acc["text"], omitted
        )
        full_text = F.left(acc["text"], F.length(acc["text"]) - len(_COMMENT_SEPARATOR))
        return F.struct(
            F.when(omitted > 0, text_with_note).otherwise(full_text).alias("text"),
            omitted.alias("omitted"),
        )

    joined = F.array_join(texts, _COMMENT_SEPARATOR)
    fits_with_margin = (
        F.octet_length(joined) + (_NOTE_RESERVED_CHARS + _MIN_REMAINING_CHARS)
        < max_chars
    )
    initial_state = _build_thread_state(F.lit(""), F.lit(0), full=False)
    untruncated = F.struct(joined.alias("text"), F.lit(0).alias("omitted"))
    return F.when(fits_with_margin, untruncated).otherwise(
        F.aggregate(texts, initial_state, append_comment, finish)
    )
