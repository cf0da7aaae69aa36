"""Redact PII by replacing email addresses, user directories and display names with placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.patterns import Rewrite, apply_rewrites

# PII in redaction order: email addresses, home and scratch directories, "Last, First (login)".
# The email pattern is tried only at the first word boundary in a run of address characters, or after the last match:
# if it fails there it fails at every later one, and trying them all takes quadratic time. The leading lookahead in
# the name pattern only makes it fail faster.
_REDACTIONS = (
    Rewrite(
        r"(?:\G|(?<![\w.+-]))((?>[.+-]*?\b))[\w.+-]++@[\w.-]+\.[a-zA-Z]{2,}\b",
        "$1[EMAIL]",
        cue="@",
    ),
    Rewrite(r"/global/homes/[a-z]/\w+", "/global/homes/[USER]", cue="/global/homes/"),
    Rewrite(r"/pscratch/[a-z]/\w+", "/pscratch/[USER]", cue="/pscratch/"),
    Rewrite(
        r"(?=[A-Z])\b[A-Z][a-z]+(?:[- ][A-Z][a-z]+)?,\s+[A-Z][a-z]+(?:[- ][A-Z][a-z]+)?(?:\s+\(\w+\))?(?=\s|$|[,.])",
        "[NAME]",
        cue=",",
    ),
)
PLACEHOLDERS = {"emails": "[EMAIL]", "paths": "[USER]", "names": "[NAME]"}


def redact_texts(texts: Column) -> Column:
    """Redact every string in an array."""
    return apply_rewrites(texts, _REDACTIONS)


def redact(text: Column | str) -> Column:
    """Replace PII in ``text`` with placeholders. Word pairs that only look like names are replaced too."""
    return redact_texts(F.array(text))[0]


def count_redactions(original: Column, redacted: Column) -> dict[str, Column]:
    """Count the ``emails``, ``paths`` and ``names`` replaced between the original and redacted text.

    No pattern matches a bracket, so each replacement adds one placeholder and removes none. Counting
    placeholders therefore avoids a second regex pass.
    """

    def count_added(placeholder: str) -> Column:
        bytes_before, bytes_after = (
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit(placeholder)))
            for text in (original, redacted)
        )
        return F.when(original == redacted, 0).otherwise(
            ((bytes_after - bytes_before) / len(placeholder)).cast("int")
        )

    return {
        pii_type: count_added(placeholder)
        for pii_type, placeholder in PLACEHOLDERS.items()
    }
