"""Read plain and gzipped JSONL shards from any mix of files, folders and globs."""

from __future__ import annotations

import io
import operator
import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.locations import Location, literal_glob, readable_path
from deskmill.operators.keyed import join_lookup_adaptive
from deskmill.schemas import TABLES
from deskmill.session import reliable_checkpoint, configure_session
from deskmill.sources.globs import list_matching_files
from deskmill.sources.tables import collect_within_limit

SHARD_SUFFIXES = (".jsonl", ".jsonl.gz")
# Other tools write JSONL with a .json extension, so browsing accepts those files too.
BROWSABLE_SUFFIXES = (*SHARD_SUFFIXES, ".json", ".json.gz")

_MAX_BROADCAST_SPLITS = 500_000
_MAX_NAMED_SHARDS = 10_000
_MAX_READING_TASKS = 100_000
_LINES_PER_BATCH = 1024
# Temporary folders where Spark and this package store uncommitted or replaced output.
_TEMP_FOLDER_PATTERN = r"/(?:_temporary|\.spark-staging-[^/]+|(?:_|\.[^/]+\.)(?:pending|replaced)-[0-9a-f]{32})/"


def _expand_recursive_glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Expand ``**``, which Hadoop globs don't support, into one glob per existing folder depth."""
    head, separator, tail = pattern.partition("**/")
    if not separator:
        yield pattern
        return
    while Location(spark, head + "*").count_matches():
        yield from _expand_recursive_glob(spark, head + tail)
        head += "*/"


def _resolve_globs(
    spark: SparkSession, path: str, recursive: bool, suffixes: tuple[str, ...]
) -> list[str]:
    location = Location(spark, path)
    if location.is_folder():
        return (
            [literal_glob(path)]
            if recursive
            else [f"{literal_glob(path)}/*{suffix}" for suffix in suffixes]
        )
    if location.exists():
        if not path.endswith(suffixes):
            raise ValueError(
                f"{path} is not a shard: its name must end in {' or '.join(suffixes)}."
            )
        return [literal_glob(path)]
    if literal_glob(path) == path:
        raise FileNotFoundError(f"{path} does not exist.")
    return list(_expand_recursive_glob(spark, path)) if recursive else [path]


def _listed(
    spark: SparkSession,
    inputs: str | Sequence[str],
    recursive: bool,
    suffixes: tuple[str, ...],
) -> tuple[list[str], DataFrame]:
    """Return the resolved input globs that have matches, and a distributed listing with one row per ``shard``."""
    inputs = [inputs] if isinstance(inputs, str) else inputs
    globs = [
        glob
        for path in inputs
        for glob in _resolve_globs(spark, path, recursive, suffixes)
    ]
    globs = [glob for glob in globs if Location(spark, glob).count_matches()]
    shards = list_matching_files(spark, globs, suffixes).withColumnRenamed(
        "path", "shard"
    )
    return globs, shards.filter(~F.col("shard").rlike(_TEMP_FOLDER_PATTERN))


def _scan_text_files(
    spark: SparkSession, globs: Sequence[str], suffixes: tuple[str, ...]
) -> DataFrame:
    name_filter = "*{" + ",".join(suffixes) + "}"
    return configure_session(spark).read.text(
        list(globs), recursiveFileLookup=True, pathGlobFilter=name_filter
    )


def _read_in_tasks(shards: DataFrame, shard_count: int) -> DataFrame:
    """Read and number the lines of shards that Spark's reader skips. Each shard is streamed by a single task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            filesystem, root = fs.FileSystem.from_uri(shard["root_uri"])
            path = posixpath.join(root, shard["relative_path"]).rstrip("/")
            with io.TextIOWrapper(
                filesystem.open_input_stream(path), "utf-8-sig", "replace"
            ) as reader:
                rows = (
                    (shard["shard"], line_no, line.removesuffix("\n"))
                    for line_no, line in enumerate(reader)
                )
                while chunk := list(islice(rows, _LINES_PER_BATCH)):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk))), ["shard", "line_no", "line"]
                    )

    return shards.repartition(min(shard_count, _MAX_READING_TASKS), "shard").mapInArrow(
        read, TABLES["shard_lines"]
    )


def read_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all shards under ``folder`` into a ``line`` column in a single pass, without line numbers."""
    return _scan_text_files(spark, [literal_glob(folder)], SHARD_SUFFIXES).toDF("line")


def _number_lines(scan: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return a scan's numbered lines, the ``shard`` of each split it read, and the split count.

    The first pass counts the lines in each split. The second uses those counts as starting offsets, which avoids
    sorting the lines.
    """
    lines = scan.filter(
        ~F.col("_metadata.file_path").rlike(_TEMP_FOLDER_PATTERN)
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "start").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file").orderBy("start")
    ) - F.col("size")
    splits = reliable_checkpoint(
        splits.withColumns({"before": lines_before, "shard": readable_path("file")})
    )
    split_count = splits.count()

    offset = F.col("serial") - F.col("first")
    line_no = F.when(
        offset.between(0, F.col("size") - 1), F.col("before") + offset
    ).otherwise(
        F.raise_error(
            "The shards or the spark.sql.files settings changed while the shards were being read."
        )
    )
    joined = lines.join(
        F.broadcast(splits) if split_count <= _MAX_BROADCAST_SPLITS else splits,
        ["file", "start"],
        "left",
    )
    return (
        joined.select("shard", line_no.alias("line_no"), "line"),
        splits.select("shard"),
        split_count,
    )


def read_shard_lines(
    spark: SparkSession,
    inputs: str | Sequence[str],
    *,
    recursive: bool = True,
    suffixes: tuple[str, ...] = SHARD_SUFFIXES,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Read all shards, including hidden ones, as ``shard``, zero-based ``line_no`` and ``line``. Raise if empty.

    Spark's scan reads large shards in parallel but ignores names starting with ``_`` or ``.``. The inputs are
    therefore also listed on the executors, and any shards the scan missed are read separately.

    If ``skipped`` is given, its ``shard`` values are excluded and an empty result is allowed. When few shards remain,
    only those are opened.
    """
    globs, shards = _listed(spark, inputs, recursive, suffixes)
    shards = _exclude_shards(shards, skipped)
    remaining = (
        None
        if skipped is None
        else collect_within_limit(shards.select("shard"), _MAX_NAMED_SHARDS)
    )
    scanned_globs = (
        globs if remaining is None else [literal_glob(shard) for (shard,) in remaining]
    )

    lines, scanned_shards, split_count = _number_lines(
        _scan_text_files(spark, scanned_globs, suffixes)
    )
    hidden_shards = reliable_checkpoint(
        shards.join(scanned_shards, "shard", "left_anti")
    )
    if hidden_count := hidden_shards.count():
        lines = lines.union(_read_in_tasks(hidden_shards, hidden_count))
    if skipped is None and not split_count and lines.isEmpty():
        raise FileNotFoundError(f"No shard with any lines in {', '.join(inputs)}.")
    return _exclude_shards(lines, skipped) if remaining is None else lines


def load_shard_lines(
    spark: SparkSession,
    source: DataFrame | str | Sequence[str],
    *,
    recursive: bool = True,
    suffixes: tuple[str, ...] = SHARD_SUFFIXES,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Read paths with ``read_shard_lines``, or filter a DataFrame of shard lines by ``suffixes`` and ``skipped``."""
    if not isinstance(source, DataFrame):
        return read_shard_lines(
            spark, source, recursive=recursive, suffixes=suffixes, skipped=skipped
        )
    return _exclude_shards(
        source.filter(reduce(operator.or_, map(F.col("shard").endswith, suffixes))),
        skipped,
    )


def list_shard_names(
    spark: SparkSession,
    source: DataFrame | str | Sequence[str],
    *,
    recursive: bool = True,
    suffixes: tuple[str, ...] = SHARD_SUFFIXES,
) -> DataFrame:
    """List the distinct ``shard`` values that ``load_shard_lines`` would read, without opening the shards."""
    if isinstance(source, DataFrame):
        return (
            load_shard_lines(spark, source, suffixes=suffixes)
            .select("shard")
            .distinct()
        )
    return _listed(spark, source, recursive, suffixes)[1].select("shard")


def _exclude_shards(df: DataFrame, skipped: DataFrame | None) -> DataFrame:
    return (
        df
        if skipped is None
        else join_lookup_adaptive(df, skipped, ["shard"], "left_anti")
    )
