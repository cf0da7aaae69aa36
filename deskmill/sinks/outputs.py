"""Pre-run validation and writers for job output folders."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskmill.locations import Location, literal_glob

LOG = logging.getLogger(__name__)

SHARD_SIZE = 10_000
_OUTPUT_GLOB = "{*.parquet,*.jsonl,*.jsonl.gz,_SUCCESS,_PUBLISHED-*,_temporary}"


def fail_if_exists(
    spark: SparkSession, folders: Iterable[str | None], overwrite: bool
) -> None:
    """Fail fast, before any expensive work, if an output already exists and ``overwrite`` is false."""
    for folder in filter(None, folders):
        if not overwrite and Location(spark, folder).exists():
            raise FileExistsError(
                f"{folder} exists already; set overwrite to replace it."
            )


def fail_if_nested(spark: SparkSession, folders: Iterable[str | None]) -> None:
    """Fail if any two folders are identical or nested, since overwriting one would also replace the other."""
    paths = [
        Location(spark, folder).absolute().rstrip("/") + "/"
        for folder in filter(None, folders)
    ]
    for parent, child in permutations(paths, 2):
        if child.startswith(parent):
            raise ValueError(f"{parent} and {child} must be separate folders.")


def validate_output_folders(
    spark: SparkSession, folders: Sequence[str | None], overwrite: bool
) -> None:
    """Fail unless each folder is new, or ``overwrite`` is set and it contains only output files.

    This prevents a mistyped path from replacing unrelated files.
    """
    fail_if_exists(spark, folders, overwrite)
    for folder in filter(None, folders if overwrite else []):
        location = Location(spark, folder)
        entries, outputs = (
            Location(spark, f"{literal_glob(folder)}/{pattern}")
            for pattern in ("*", _OUTPUT_GLOB)
        )
        if location.exists() and (
            not location.is_folder()
            or entries.count_matches() > outputs.count_matches()
        ):
            raise FileExistsError(
                f"{folder} is not just earlier output, so it is not replaced."
            )


def _write_with_staging(
    spark: SparkSession, folder: str, overwrite: bool, write: Callable[[str], None]
) -> None:
    """Call ``write`` to populate ``folder``. When overwriting, stage the new output and keep the old as a backup.

    Spark's built-in overwrite mode clears the folder first, so a failed job would leave no output at all.
    """
    validate_output_folders(spark, [folder], overwrite)
    target = Location(spark, folder)
    if not target.exists():
        write(folder)
        return
    write_id = uuid.uuid4().hex
    staging_path, backup_path = (
        target.hidden_sibling(f"{prefix}-{write_id}")
        for prefix in ("pending", "replaced")
    )
    write(staging_path)
    target.move_to(Location(spark, backup_path))
    LOG.warning("The earlier output of %s is kept in %s.", folder, backup_path)
    Location(spark, staging_path).move_to(target)


def write_parquet(df: DataFrame, folder: str, *, overwrite: bool = False) -> int:
    """Write ``df`` as Parquet and return the row count observed during the write."""
    observation = Observation()
    _write_with_staging(
        df.sparkSession,
        folder,
        overwrite,
        df.observe(observation, F.count("*").alias("rows")).write.parquet,
    )
    return observation.get["rows"]


def write_shards(
    lines: DataFrame,
    folder: str,
    *,
    shard_size: int = SHARD_SIZE,
    prefix: str = "tickets",
    gzip: bool = False,
    overwrite: bool = False,
) -> int:
    """Write a single column of compact JSON as ``<prefix>-*.jsonl`` shards and return the shard count."""
    # Only the CSV writer supports a custom file extension, which avoids renaming millions of shards afterwards. With
    # quoting disabled and a separator that JSON always escapes, it writes each line unchanged.
    options = {
        "extension": "jsonl",
        "quote": "",
        "escapeQuotes": False,
        "sep": "\x01",
        "mapreduce.output.basename": prefix,
        "maxRecordsPerFile": shard_size,
        "compression": "gzip" if gzip else "none",
    }
    _write_with_staging(
        lines.sparkSession, folder, overwrite, lines.write.options(**options).csv
    )
    return Location(
        lines.sparkSession, literal_glob(f"{folder}/{prefix}-") + "*"
    ).count_matches()
