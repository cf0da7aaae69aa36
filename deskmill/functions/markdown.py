"""Extract URLs, titles, plain text and sections from Markdown pages. Code fences get no special treatment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.patterns import (
    COLLAPSE_BLANK_LINES,
    Rewrite,
    java_regex,
    apply_rewrites,
)
from deskmill.functions.text import let, trim, trim_long

# Markup in removal order: images, links, comments, admonition markers, attribute lists,
# heading markers and emphasis.
# The patterns avoid rescanning. If an opening delimiter is unclosed, so are the others in the text just scanned.
# A second alternative captures that text and emits it unchanged, instead of retrying from each delimiter.
_MARKUP_REWRITES = (
    Rewrite(r"(?s)!\[(?>.*?\]\()[^)]*+\)|(!\[.*)", "$1", cue="!["),
    Rewrite(r"\[([^\]]++)\]\([^)]++\)|(\[[^\]]++(?:\]\([^)]*+\Z)?)", "$1$2", cue="]("),
    Rewrite(r"(?s)<!--.*?-->|(<!--.*)", "$1", cue="-->"),
    Rewrite(r"(?m)^[!?]{3}\+?\s+\w+.*$", ""),
    Rewrite(r"\{[^}\n]++\}|(\{[^}\n]++)", "$1", cue="}"),
    Rewrite(r"(?m)^#{1,6}\s+", "", cue="#"),
    Rewrite(r"\*{1,3}([^*\n]+)\*{1,3}", "$1", cue="*"),
    COLLAPSE_BLANK_LINES,
)
_TITLE_PATTERN = java_regex(r"(?m)^# (.+)$")
_SECTION_HEADING_PATTERN = java_regex(r"(?m)^## (?=.)")

# Minimum plain-text length for a page's introduction or section to be worth retrieving.
_MIN_INTRO_CHARS = 81
_MIN_SECTION_CHARS = 40


def normalize_line_endings(content: Column | str) -> Column:
    """Convert every CRLF and lone CR in ``content`` to LF."""
    return F.replace(
        F.replace(content, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def page_url(path: Column | str, base_url: str) -> Column:
    """Build a page's public URL: ``a/index.md`` is served at ``a/``, and ``a/b.md`` at ``a/b/``."""
    url_path = F.regexp_replace(
        F.regexp_replace(path, r"(^|/)index\.md\z", "$1"), r"\.md\z", "/"
    )
    return F.concat(F.lit(base_url.rstrip("/") + "/"), url_path)


def page_title(content: Column | str) -> Column:
    """Return the first top-level heading anywhere in a page, including inline markup; empty if there is none."""
    return trim(F.regexp_extract(content, _TITLE_PATTERN, 1))


def full_heading(title: Column, heading: Column) -> Column:
    """Prefix a section heading with its page title."""
    return F.concat(title, F.lit(" — "), heading)


def _strip_markup(texts: Column) -> Column:
    return F.transform(apply_rewrites(texts, _MARKUP_REWRITES), trim_long)


def plain_text(content: Column | str) -> Column:
    """Strip the markup from ``content``."""
    return _strip_markup(F.array(content))[0]


def split_sections(content: Column, title: Column) -> Column:
    """Split a page into its introduction and H2 sections, as structs of ``section_heading`` and plain ``text``.

    Each text is prefixed with its headings to provide context for search. Short sections are dropped.
    """

    def get_first_line(part: Column) -> Column:
        return F.substring_index(part, "\n", 1)

    def extract_body(part: Column, index: Column) -> Column:
        without_title = F.array_join(F.split(part, _TITLE_PATTERN, 2), "")
        return F.when(index == 0, without_title).otherwise(
            F.substr(part, F.length(get_first_line(part)) + 1)
        )

    def build_sections(parts: Column) -> Column:
        def build_section(body: Column, index: Column) -> Column:
            is_intro = index == 0
            heading = F.when(is_intro, title).otherwise(
                trim(get_first_line(parts[index]))
            )
            prefix = F.when(is_intro, title).otherwise(full_heading(title, heading))
            is_long_enough = F.length(body) >= F.when(
                is_intro, _MIN_INTRO_CHARS
            ).otherwise(_MIN_SECTION_CHARS)
            text = F.concat(prefix, F.lit("\n\n"), body)
            return F.when(
                is_long_enough,
                F.struct(heading.alias("section_heading"), text.alias("text")),
            )

        return F.array_compact(
            F.transform(_strip_markup(F.transform(parts, extract_body)), build_section)
        )

    return let(F.split(content, _SECTION_HEADING_PATTERN), build_sections)
