"""What the queries return, stated a second time in DuckDB's SQL so that tests can compare the two.

Each file is one SELECT and is named for what it computes. It may read the input tables and, by name, other files.
``$space`` stands for all Unicode white space, and ``$lax_json`` for a pattern that finds what DuckDB lets pass as
JSON although it isn't: NaN, Infinity and trailing commas. Rule patterns must be within DuckDB's regex dialect.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

from deskmill.functions.text import WHITESPACE

_WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in WHITESPACE) + ")"
)
_LAX_JSON_PATTERN = r"""'(?is)^(?:[^"]|"(?:\\.|[^"\\])*")*?(?:nan|inf|,\s*[]}])'"""


def sql_names() -> list[str]:
    """The names of all statements, those that only serve others included."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def sql_for(name: str) -> str:
    """One self-contained statement: the named file, with the files that it reads as common table expressions."""
    known = set(sql_names())
    texts = {}
    reads = {}
    waiting = [name]
    while waiting:
        current = waiting.pop()
        text = (files(__name__) / f"{current}.sql").read_text(encoding="utf-8")
        texts[current] = text.replace("$space", _WHITESPACE_SQL).replace(
            "$lax_json", _LAX_JSON_PATTERN
        )
        reads[current] = sorted(
            known.intersection(re.findall(r"(?:FROM|JOIN)\s+(\w+)", texts[current]))
        )
        waiting += [other for other in reads[current] if other not in texts]
    parts = (
        f"{part} AS MATERIALIZED (\n{texts[part]})"
        for part in TopologicalSorter(reads).static_order()
    )
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
