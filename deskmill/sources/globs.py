"""Distributed glob listing that never collects the matched paths on a single machine."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.locations import Location
from deskmill.sources.tables import literal_rows
from deskmill.sources.tree import list_tree

_FILES_SCHEMA = "path string, root_uri string, relative_path string"
_INNERMOST_BRACES = re.compile(
    r"((?:\\.|[^\\])*?)\{((?:\\.|[^\\{}])*)\}(.*)", re.DOTALL
)
_TOKEN = re.compile(
    r"\\(?P<escaped>.)|\[(?P<negated>[!^]?)(?P<members>(?:\\.|[^\]\\])+)\]|.", re.DOTALL
)
_LITERAL = re.compile(r"(?:\\.|[^\\*?\[])*", re.DOTALL)


def _expand_braces(glob: str) -> Iterator[str]:
    if not (match := _INNERMOST_BRACES.fullmatch(glob)):
        yield glob
        return
    for alternative in re.findall(r"((?:\\.|[^\\,])*),", match[2] + ","):
        yield from _expand_braces(match[1] + alternative + match[3])


def _segment_to_regex(segment: str) -> str:
    """Convert one path segment of a glob to a regular expression."""

    def translate(token: re.Match[str]) -> str:
        if token["members"]:
            return f"(?!/)[{'^' if token['negated'] else ''}{token['members']}]"
        return {"*": "[^/]*", "?": "[^/]"}.get(token[0]) or re.escape(
            token["escaped"] or token[0]
        )

    return _TOKEN.sub(translate, segment)


def _list_matches_under_root(
    spark: SparkSession, root: str, patterns: list[list[str]], suffixes: tuple[str, ...]
) -> DataFrame:
    """List files that match a pattern directly or through an ancestor folder, pruning folders that cannot match."""

    def build_prefix_regex(segments: Sequence[str]) -> str:
        return (
            f"{segments[0]}(?:/{build_prefix_regex(segments[1:])})?"
            if segments
            else ".*"
        )

    path_regex = "|".join(
        "/".join(segments) + "(?:/.*)?" if segments else ".*" for segments in patterns
    )
    folder_filter = F.col("path").rlike(
        rf"(?s)^(?:{'|'.join(map(build_prefix_regex, patterns))})\z"
    )
    files = list_tree(spark, root, suffixes, opened=folder_filter).filter(
        F.col("path").rlike(rf"(?s)^(?:{path_regex})\z")
    )
    root_location = Location(spark, root)
    absolute_path = F.concat(F.lit(root_location.absolute().rstrip("/") + "/"), "path")
    return files.select(absolute_path, F.lit(root_location.uri()), "path")


def list_matching_files(
    spark: SparkSession, globs: Sequence[str], suffixes: tuple[str, ...]
) -> DataFrame:
    """List files ending in one of ``suffixes`` that match a Hadoop glob or are under a matching folder.

    Results are deduplicated by ``path``, which has the format of ``Location.absolute``. Tasks open a file by resolving
    ``relative_path`` against ``root_uri``. Hidden files are included.
    """
    patterns_by_root = defaultdict(list)
    for glob in (expanded for pattern in globs for expanded in _expand_braces(pattern)):
        segments = glob.rstrip("/").split("/")
        prefix = list(takewhile(_LITERAL.fullmatch, segments))
        root = re.sub(r"(?s)\\(.)", r"\1", "/".join(prefix)) or ("/" if prefix else ".")
        patterns_by_root[root].append(
            [
                _segment_to_regex(segment)
                for segment in segments[len(prefix) :]
                if segment
            ]
        )

    locations = {root: Location(spark, root) for root in patterns_by_root}
    folders = {root for root, loc in locations.items() if loc.is_folder()}
    file_locations = (
        loc
        for root, loc in locations.items()
        if root not in folders and root.endswith(suffixes)
    )
    files = literal_rows(
        spark,
        ((loc.absolute(), loc.uri(), "") for loc in file_locations if loc.exists()),
        _FILES_SCHEMA,
    )
    listings = (
        _list_matches_under_root(spark, root, patterns_by_root[root], suffixes)
        for root in sorted(folders)
    )
    return reduce(DataFrame.union, listings, files).dropDuplicates(["path"])
