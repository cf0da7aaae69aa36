"""Translate Python regular expressions to run on Spark's Java regex engine.

Rule files and the cleaning patterns expect Unicode-aware classes and only ``\\n`` as a line terminator. Java's
Unicode mode defines those classes differently (word characters include combining marks), so they are expanded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_CHARS = r"\p{L}\p{N}_"
# Java's lookbehind uses whole code points only if the pattern contains one above U+FFFF, hence the extra letter.
_LOOKBEHIND_WORD_CHARS = _WORD_CHARS + "\U00010000"

_CLASSES = {
    r"\s": f"[{_WHITESPACE_CHARS}]",
    r"\S": f"[^{_WHITESPACE_CHARS}]",
    r"\w": f"[{_WORD_CHARS}]",
    r"\W": f"[^{_WORD_CHARS}]",
    r"\d": r"\p{Nd}",
    r"\D": r"\P{Nd}",
    r"\v": r"\x0b",
}
_INSIDE_BRACKETS = _CLASSES | {
    r"\b": r"\x08",
    "[": r"\[",
    "]": r"\]",
    "&": r"\&",
    " ": r"\ ",
    "#": r"\#",
}
_BOUNDARIES = {
    r"\b": f"(?:(?=[{_WORD_CHARS}])(?<![{_LOOKBEHIND_WORD_CHARS}])|(?![{_WORD_CHARS}])(?<=[{_LOOKBEHIND_WORD_CHARS}]))",
    r"\B": f"(?:(?=[{_WORD_CHARS}])(?<=[{_LOOKBEHIND_WORD_CHARS}])|(?![{_WORD_CHARS}])(?<![{_LOOKBEHIND_WORD_CHARS}]))",
}
_OUTSIDE_BRACKETS = _CLASSES | _BOUNDARIES | {r"\Z": r"\z", "{": r"\{"}
_TOKEN = re.compile(
    r"""
      (?P<opening>\[\^?+) (?P<members>\]?(?:\\.|[^]\\])*) \]
    | \(\?P< (?P<group>\w+) >
    | \(\?P= (?P<repeated>\w+) \)
    | (?P<comment>\(\?\#[^)]*\))
    | \{ (?P<bounds>\d+|\d*,\d*) \}
    | \\U (?P<code>[0-9a-fA-F]{8})
    | \\[pPN]\{[^}]*\} | \\. | \{
    """,
    re.VERBOSE | re.DOTALL,
)


def _translate_token(token: re.Match[str]) -> str:
    if token["opening"]:
        members = re.findall(r"\\.|.", token["members"], re.DOTALL)
        return (
            token["opening"]
            + "".join(_INSIDE_BRACKETS.get(member, member) for member in members)
            + "]"
        )
    if name := token["group"] or token["repeated"]:
        alphanumeric_name = "g" + name.encode().hex()
        return (
            f"(?<{alphanumeric_name}>"
            if token["group"]
            else rf"\k<{alphanumeric_name}>"
        )
    if token["bounds"]:
        return (
            f"{{0{token['bounds']}}}" if token["bounds"].startswith(",") else token[0]
        )
    if token["code"]:
        return rf"\x{{{token['code']}}}"
    return "" if token["comment"] else _OUTSIDE_BRACKETS.get(token[0], token[0])


def java_regex(pattern: str) -> str:
    """Translate a Python regex ``pattern`` to its Java equivalent."""
    return "(?du)" + _TOKEN.sub(_translate_token, pattern)


def _apply_pattern(
    text: Column, pattern: str, build_expr: Callable[[str], Column]
) -> Column:
    """Call ``build_expr`` with the Java pattern. ASCII text uses native word boundaries: equivalent and 3x as fast."""
    unicode_pattern = ascii_pattern = java_regex(pattern)
    for boundary, expansion in _BOUNDARIES.items():
        ascii_pattern = ascii_pattern.replace(expansion, boundary)
    if ascii_pattern == unicode_pattern:
        return build_expr(unicode_pattern)
    return F.when(
        F.octet_length(text) == F.length(text), build_expr(ascii_pattern)
    ).otherwise(build_expr(unicode_pattern))


def matches_ignore_case(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches anywhere in ``text``, ignoring case."""
    return _apply_pattern(text, pattern, lambda regex: text.rlike("(?i)" + regex))


class Rewrite(NamedTuple):
    """Replaces all matches of ``pattern``; ``$1`` in the replacement is the first group.

    ``cue`` is a literal that every match contains, used as a prefilter. Texts without it skip the regex, which is
    several times slower than a substring search.
    """

    pattern: str
    replacement: str
    cue: str = ""

    def apply(self, text: Column) -> Column:
        rewritten = _apply_pattern(
            text,
            self.pattern,
            lambda regex: F.regexp_replace(text, regex, self.replacement),
        )
        return (
            F.when(text.contains(self.cue), rewritten).otherwise(text)
            if self.cue
            else rewritten
        )


COLLAPSE_BLANK_LINES = Rewrite(r"\n{3,}", "\n\n", cue="\n\n\n")


def apply_rewrites(texts: Column, rewrites: Iterable[Rewrite]) -> Column:
    """Apply the rewrites in order to every string in an array."""
    for rewrite in rewrites:
        texts = F.transform(texts, rewrite.apply)
    return texts
