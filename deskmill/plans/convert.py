"""Job 1: convert an export with one file per ticket to rule-filtered JSONL shards, in one pass without a shuffle."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import path_sort_key
from deskmill.operators.export import (
    TICKET_SUFFIX,
    convert_files,
    first_bad_paths,
    is_ticket_file,
    log_bad_files,
    status_counts,
)
from deskmill.operators.ordering import filter_first
from deskmill.operators.rules import RuleSet
from deskmill.session import cached
from deskmill.sinks.outputs import (
    SHARD_SIZE,
    validate_output_folders,
    fail_if_nested,
    write_parquet,
    write_shards,
)
from deskmill.sources.tree import read_tree

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardFormat:
    """Shard output options. ``export_root`` is prepended to each path to make source_path absolute."""

    shard_size: int = SHARD_SIZE
    prefix: str = "tickets"
    gzip: bool = False
    keep_attachments: bool = False
    export_root: str | None = None

    def __post_init__(self) -> None:
        if self.shard_size < 1:
            raise ValueError("shard_size must be at least 1.")
        if not self.prefix[:1].isalnum() or "/" in self.prefix:
            raise ValueError(
                "prefix must be a file name that starts with a letter or digit."
            )

    def convert(self, files: DataFrame, rules: RuleSet) -> DataFrame:
        """Apply the rules and convert the files to shard lines; see ``convert_files``."""
        return convert_files(files, rules, self.keep_attachments, self.export_root)

    def write(self, converted: DataFrame, folder: str, overwrite: bool = False) -> int:
        """Write the converted tickets that passed the rules and return the number of shards."""
        lines = converted.filter("status = 'written'").select("line")
        return write_shards(
            lines,
            folder,
            shard_size=self.shard_size,
            prefix=self.prefix,
            gzip=self.gzip,
            overwrite=overwrite,
        )


DEFAULT_FORMAT = ShardFormat()


@dataclass(frozen=True)
class ConversionReport:
    """Counts of ticket files (total, malformed, filtered and written) and of output shards."""

    files: int
    parse_errors: int
    filtered: int
    written: int
    shards: int


def select_quarantined(converted: DataFrame) -> DataFrame:
    """Return the source_path, reason and content of files that could not be parsed as tickets."""
    return converted.filter("status = 'parse_error'").select("bad.*")


def convert_export(
    spark: SparkSession,
    export: str | DataFrame,
    output: str,
    rules: RuleSet | str,
    shard_format: ShardFormat = DEFAULT_FORMAT,
    *,
    overwrite: bool = False,
    limit: int | None = None,
    recursive: bool = True,
    quarantine: str | None = None,
) -> ConversionReport:
    """Write the tickets that pass the rules as shards in ``output``. Malformed files are counted but never fail the job.

    ``export`` is a folder of .json files or a DataFrame of (path, content). ``rules`` is a rule set or the path to its
    TOML file. ``limit`` converts only the first files in path order. ``quarantine`` is a folder for malformed files.
    """
    rules = RuleSet.from_toml(rules) if isinstance(rules, str) else rules
    fail_if_nested(
        spark, [export if isinstance(export, str) else None, output, quarantine]
    )
    validate_output_folders(spark, [output, quarantine], overwrite)
    files = read_export(spark, export, recursive=recursive, limit=limit)
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"The export holds no {TICKET_SUFFIX} file.")

    observation = Observation()
    converted = shard_format.convert(files, rules)
    with cached(converted) if quarantine else nullcontext():
        observed = converted.observe(
            observation, *status_counts(), first_bad_paths(F.col("bad.source_path"))
        )
        shard_count = shard_format.write(observed, output, overwrite)
        if quarantine:
            write_parquet(
                select_quarantined(converted), quarantine, overwrite=overwrite
            )
    metrics = dict(observation.get)
    log_bad_files(metrics["parse_errors"], metrics.pop("bad_paths"))
    report = ConversionReport(
        **metrics, shards=shard_count if metrics["written"] else 0
    )
    LOG.info("Converted the export: %s", report)
    return report


def read_export(
    spark: SparkSession,
    export: str | DataFrame,
    *,
    recursive: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """Read ticket files from a folder or DataFrame: all, top-level only, or the first ``limit`` in path order."""
    if isinstance(export, str):
        return read_tree(spark, export, TICKET_SUFFIX, recursive=recursive, limit=limit)
    files = export.filter(is_ticket_file())
    files = files if recursive else files.filter("NOT contains(path, '/')")
    return files if limit is None else filter_first(files, limit, path_sort_key("path"))
