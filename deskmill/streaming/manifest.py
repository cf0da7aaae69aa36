"""Stream new ticket files from a directory tree.

Spark's file stream source skips empty files and names starting with ``_`` or ``.``, and lists the tree on one
machine. Instead, executors list the tree into a manifest of paths, which is streamed to executors that read the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.locations import literal_glob
from deskmill.operators.export import TICKET_SUFFIX
from deskmill.session import reliable_checkpoint, configure_session
from deskmill.sinks.commits import CommitLog
from deskmill.sources.tree import LISTING_SCHEMA, list_tree, with_content

_PATHS_PER_FILE = 10_000


class ExportManifest:
    """Manifest in ``folder`` of the ticket files under ``root``. Files must appear atomically and are ingested once."""

    def __init__(self, spark: SparkSession, root: str, folder: str) -> None:
        self._spark = configure_session(spark)
        self._root = root
        self._folder = folder
        self._log = CommitLog(spark, folder, LISTING_SCHEMA)

    def update(self) -> None:
        """List the tree and append new files to the manifest."""
        listing = list_tree(self._spark, self._root, TICKET_SUFFIX)
        new_files = reliable_checkpoint(
            listing.join(self._log.read(), "path", "left_anti")
        )
        if not self._log.last() or not new_files.isEmpty():
            self._log.commit(
                self._log.last() + 1,
                new_files.write.option("maxRecordsPerFile", _PATHS_PER_FILE).parquet,
            )

    def files(self, files_per_batch: int = 1_000_000) -> DataFrame:
        """Stream the path, modified_at and content of existing files and any that ``update`` adds later."""
        self.update()
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", max(1, files_per_batch // _PATHS_PER_FILE)
        )
        paths = reader.schema(LISTING_SCHEMA).parquet(
            literal_glob(self._folder), recursiveFileLookup=True
        )
        return with_content(
            paths.repartition(self._spark.sparkContext.defaultParallelism, "path"),
            self._root,
        )

    def follow(self, query: StreamingQuery, interval: str | None) -> None:
        """Wait for a query on ``files`` to terminate, calling ``update`` every ``interval`` (e.g. "5 minutes")."""
        if not interval:
            query.awaitTermination()
            return
        epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
            "interval"
        )
        interval_seconds = (
            self._spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()[0]
        )
        while not query.awaitTermination(max(interval_seconds, 1)):
            self.update()
