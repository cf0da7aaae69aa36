"""Trim, coalesce and truncate text. Null is treated as the empty string, and lengths are in code points."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Truncated text retains more than this fraction of the maximum length.
_MIN_RETAINED_FRACTION = 0.7
# Truncation points in order of preference: ". ", ".\n", "! ", "?\n", "? ", then any newline.
_SENTENCE_BOUNDARY_PATTERN = r"(?s)^(?:.*\. |.*\.\n|.*! |.*\?\n|.*\? |.*\n)"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; null becomes the empty string."""
    return F.coalesce(F.btrim(text, F.lit(WHITESPACE)), F.lit(""))


def trim_long(text: Column) -> Column:
    """Strip whitespace like ``trim``, optimized for long strings.

    Spark decodes the whole string to trim its end, so that is skipped when the last byte is visible ASCII.
    """
    ends_with_visible_ascii = F.substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return F.when(ends_with_visible_ascii, F.ltrim(text, F.lit(WHITESPACE))).otherwise(
        trim(text)
    )


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase ``text`` to normalize field values for comparison and grouping."""
    return F.lower(trim(text))


def null_if_empty(text: Column) -> Column:
    """Return ``text``, or null if it is the empty string."""
    return F.when(text != "", text)


def first_non_empty(*column_names: str) -> Column:
    """Return the first of the named columns that is neither null nor the empty string."""
    return F.coalesce(*(null_if_empty(F.col(name)) for name in column_names))


def prefix_with_label(label: str, text: Column) -> Column:
    """Prefix ``text`` with ``label``; null for empty or null text, so that ``concat_ws`` skips it."""
    return F.when(text != "", F.concat(F.lit(label), text))


def filter_non_blank(texts: Column) -> Column:
    """Trim the strings in an array and drop the empty ones; a null array becomes an empty array."""
    return F.coalesce(F.array_remove(F.transform(texts, trim_long), ""), F.array())


def select_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the non-empty names whose condition is true, in the given order."""
    name_exprs = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*name_exprs).cast("array<string>"), "")


def shorten(text: Column, max_chars: Column | int) -> Column:
    """Truncate ``text`` to ``max_chars`` characters, at a sentence or line boundary if one is near the limit.

    Without such a boundary, "..." is appended and does not count towards the limit.
    """
    max_chars = F.lit(max_chars)
    whitespace = F.lit(WHITESPACE)
    min_chars = (max_chars * _MIN_RETAINED_FRACTION).cast("int") + 1
    tail = F.regexp_substr(
        F.substring(text, min_chars + 1, max_chars - min_chars),
        F.lit(_SENTENCE_BOUNDARY_PATTERN),
    )
    truncated_at_boundary = F.rtrim(
        F.concat(F.substring(text, 1, min_chars), tail), whitespace
    )
    truncated_at_limit = F.concat(
        F.rtrim(F.substring(text, 1, max_chars), whitespace), F.lit("...")
    )
    is_within_limit = (F.octet_length(text) <= max_chars) | (
        F.length(text) <= max_chars
    )
    return F.when(is_within_limit, text).otherwise(
        F.coalesce(truncated_at_boundary, truncated_at_limit)
    )


def path_sort_key(path: Column | str) -> Column:
    """Return a sort key that compares paths by component, so that ``a/z`` comes before ``a-1/b``."""
    return F.split(path, "/")
