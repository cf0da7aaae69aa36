"""SparkSession configuration and helpers for checkpointing, caching and broadcasting."""

from __future__ import annotations

import atexit
import pickle
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from deskmill.locations import Location

# Data is broadcast only after its size has been checked against this limit.
MAX_BROADCAST_BYTES = 128 << 20


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. If ``master`` is omitted, spark-submit determines it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("deskmill").config(
        map={**defaults, **(options or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the configuration the jobs require, preserving any tuning options that are already set."""
    # Exports and model replies contain duplicate JSON keys; the last value is used.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tuning_defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Compressed text is expensive to process per byte, so even small files and shuffles benefit from several tasks.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Limit the Arrow batch size, since an idle Python worker retains the memory used by its largest batch.
        "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
        # Repeated scans of the same files must produce the same partitions, even as executors are added or removed.
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    for key, value in tuning_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting.

    It then gets a temporary folder, which is removed when the program ends, as it holds unredacted text.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="deskmill-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        checkpoint_dir = temp_dir.name
    if Location(spark, checkpoint_dir).absolute() not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. They must be cheap and safe to recompute if a block is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, using cloudpickle to include this package's class definitions."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value whose size was already checked. Unlike a plain broadcast, this supports deskmill objects."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
