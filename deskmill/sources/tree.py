"""Read directory trees of many small text files, such as ticket exports and documentation sources.

Listing and reading run on the executors, so no single machine holds the full file list. Spark's built-in file
sources also skip empty files and names with a leading underscore, and fail on unreadable files, whereas all of
these must be accounted for here.
"""

from __future__ import annotations

import math
import os
import posixpath
import time
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import path_sort_key
from deskmill.locations import Location
from deskmill.operators.ordering import take_first
from deskmill.session import reliable_checkpoint, configure_session

LISTING_SCHEMA = "path string, modified_at timestamp"

_FOLDERS_PER_TASK = 50
_FILES_PER_TASK = 20_000
_ROWS_PER_BATCH = 256

# These errors are caused by the file itself, so retrying won't help.
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    UnicodeDecodeError,
)
_RETRY_DELAYS_SECONDS = (0.2, 2)


def _repartition_by_path(
    df: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(1, min(row_count, parallelism), math.ceil(row_count / rows_per_task)),
        "path",
    )


def _paginate_folder(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[list[fs.FileInfo]]:
    """Yield a folder's entries in bounded pages on a mounted file system, or as a single page on other stores."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield filesystem.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        while page := [entry.path for entry in islice(entries, _FILES_PER_TASK)]:
            yield filesystem.get_file_info(page)


def _list_entries(
    folders: DataFrame, uri: str, suffix: str | tuple[str, ...]
) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            for page in _paginate_folder(filesystem, posixpath.join(root, folder)):
                entries = [
                    entry
                    for entry in page
                    if entry.type == fs.FileType.Directory
                    or (entry.is_file and entry.base_name.endswith(suffix))
                ]
                columns = {
                    "path": pa.array(
                        [posixpath.join(folder, entry.base_name) for entry in entries],
                        pa.string(),
                    ),
                    "modified_at": pa.array(
                        [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                    ),
                    "is_file": pa.array(
                        [entry.is_file for entry in entries], pa.bool_()
                    ),
                }
                yield from pa.table(columns).to_batches(_FILES_PER_TASK)

    return folders.mapInArrow(list_folders, f"{LISTING_SCHEMA}, is_file boolean")


def _read_text(
    filesystem: fs.FileSystem, path: str, errors: str, pauses: tuple[float, ...]
) -> str | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read().decode("utf-8", errors)
    except _NON_RETRYABLE_ERRORS:
        return None
    except OSError:
        if not pauses:
            raise
    time.sleep(pauses[0])
    return _read_text(filesystem, path, errors, pauses[1:])


def read_texts(
    filesystem: fs.FileSystem,
    paths: Iterable[str],
    errors: str,
    pauses: tuple[float, ...] = _RETRY_DELAYS_SECONDS,
) -> Iterator[str | None]:
    """Yield each file's text, or None on a non-retryable file error. Runs inside a task.

    Storage errors are retried and then fail the task, so an outage is never mistaken for unreadable files.
    """
    return (_read_text(filesystem, path, errors, pauses) for path in paths)


def with_content(listing: DataFrame, root: str, errors: str = "strict") -> DataFrame:
    """Add a ``content`` column to a batch or streaming ``list_tree`` listing, with null for unreadable files.

    Invalid UTF-8 makes a file unreadable unless ``errors`` is "replace".
    """
    uri = Location(listing.sparkSession, root).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                paths = (
                    posixpath.join(root_path, path)
                    for path in chunk["path"].to_pylist()
                )
                yield chunk.append_column(
                    "content",
                    pa.array(read_texts(filesystem, paths, errors), pa.string()),
                )

    return listing.mapInArrow(read_files, f"{LISTING_SCHEMA}, content string")


def list_tree(
    spark: SparkSession,
    root: str,
    suffix: str | tuple[str, ...],
    *,
    recursive: bool = True,
    limit: int | None = None,
    opened: Column | None = None,
) -> DataFrame:
    """List the relative ``path`` and ``modified_at`` of files under ``root`` ending in ``suffix``, partitioned by path.

    If ``limit`` is given, return only that many files, taken in path order. If ``opened`` is given, traverse only
    the folders whose ``path`` satisfies that predicate.
    """
    location = Location(configure_session(spark), root)
    if not location.is_folder():
        raise NotADirectoryError(f"{root} is not a folder.")

    should_traverse = (
        ~F.col("is_file")
        & F.lit(recursive)
        & (F.lit(True) if opened is None else opened)
    )
    levels, file_count = [], 0
    folders = spark.range(1).select(F.lit("").alias("path"))
    folder_count = 1
    while folder_count:
        level = reliable_checkpoint(
            _list_entries(
                _repartition_by_path(folders, folder_count, _FOLDERS_PER_TASK),
                location.uri(),
                suffix,
            )
        )
        level_file_count, folder_count = level.agg(
            F.count_if("is_file"), F.count_if(should_traverse)
        ).first()
        levels.append(level.filter("is_file").drop("is_file"))
        file_count += level_file_count
        folders = level.filter(should_traverse).select("path")

    listing = reduce(DataFrame.unionByName, levels)
    if limit is not None:
        listing = take_first(listing, limit, path_sort_key("path"))
        file_count = min(limit, file_count)
    return _repartition_by_path(listing, file_count, _FILES_PER_TASK)


def read_tree(
    spark: SparkSession,
    root: str,
    suffix: str,
    *,
    recursive: bool = True,
    limit: int | None = None,
    errors: str = "strict",
) -> DataFrame:
    """List files with ``list_tree`` and read them using ``with_content``. Only the listed files are opened."""
    return with_content(
        list_tree(spark, root, suffix, recursive=recursive, limit=limit), root, errors
    )
