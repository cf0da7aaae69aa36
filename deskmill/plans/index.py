"""Job 2: build and incrementally update the search index for a markdown documentation tree."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import path_sort_key
from deskmill.locations import Location
from deskmill.models.encoders import Encoder
from deskmill.operators.grounding import Documentation
from deskmill.operators.keyed import latest_per_key
from deskmill.operators.ordering import NumberedRows, sort_by_range, number_rows
from deskmill.operators.pages import (
    DEFAULT_CHUNKING,
    PAGE_SUFFIX,
    Chunking,
    chunk_pages,
    is_page,
)
from deskmill.operators.tiles import TILE_BYTES
from deskmill.plans.saved_cells import (
    CommitMetadata,
    SavedCells,
    SavedIndex,
    to_search_entries,
)
from deskmill.schemas import CHUNK_COLUMNS, TABLES
from deskmill.session import reliable_checkpoint
from deskmill.sinks.commits import KeyedTable
from deskmill.sinks.outputs import fail_if_exists
from deskmill.sources.tables import read_parquet
from deskmill.sources.tree import read_tree

LOG = logging.getLogger(__name__)

# When a change leaves a page with no chunks, a tombstone row with a null position records that change.
_STORED_SCHEMA = f"{TABLES['handbook_chunks']}, position int, encoder string, changed_at timestamp, change_id bigint"
_CHANGE_ORDER = ("changed_at", "change_id")


@dataclass(frozen=True)
class IndexReport:
    """Build statistics: readable page count, chunk count and embedding dimension."""

    pages: int
    chunks: int
    dimension: int


def read_pages(spark: SparkSession, docs: str | DataFrame) -> DataFrame:
    """Return the readable markdown pages from a folder or a DataFrame of files (path, content)."""
    # Pages are sampled, sorted and counted; checkpoint to avoid rereading every small file for each action.
    files = (
        reliable_checkpoint(read_tree(spark, docs, PAGE_SUFFIX, errors="replace"))
        if isinstance(docs, str)
        else docs
    )
    return files.filter(is_page()).select("path", "content")


def embed_pages(
    pages: DataFrame, encoder: Encoder, chunking: Chunking = DEFAULT_CHUNKING
) -> NumberedRows:
    """Chunk and embed the pages, assigning a zero-based ``chunk_id`` ordered by path and position."""
    chunks = chunk_pages(sort_by_range(pages, path_sort_key("path")), chunking).select(
        *CHUNK_COLUMNS
    )
    return number_rows(encoder.with_embedding(chunks, F.col("text")), "chunk_id")


class DocsIndex:
    """Persisted documentation index. Each write is one commit, so a failed job leaves the previous version readable.

    Once the vector index is saved, every write also updates it. ``build`` saves it automatically for large indexes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: Encoder,
        chunking: Chunking = DEFAULT_CHUNKING,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self.encoder = encoder
        self._chunking = chunking
        self._table = KeyedTable(spark, folder, _STORED_SCHEMA, ["path"])
        self._cells = SavedCells(spark, f"{folder}/cells")
        self._encoder_checked = False

    def exists(self) -> bool:
        return self._table.version() > 0

    def build(self, docs: str | DataFrame, *, overwrite: bool = False) -> IndexReport:
        """Index a full documentation tree. Raises without modifying the index if there are no chunks."""
        fail_if_exists(self._spark, [self._folder], overwrite)
        pages = read_pages(self._spark, docs)
        chunks, chunk_count = embed_pages(pages, self.encoder, self._chunking)
        if not chunk_count:
            raise ValueError(
                "The documentation yields no chunk; check its root folder."
            )
        self._table.replace_all(
            chunks.withColumn("encoder", F.lit(self.encoder.fingerprint()))
        )
        self._encoder_checked = True
        dimension_row = (
            chunks.filter("embedding IS NOT NULL").select(F.size("embedding")).first()
        )
        report = IndexReport(
            pages.count(), chunk_count, dimension_row[0] if dimension_row else 0
        )
        if self._cells.edition() or 4 * report.chunks * report.dimension > TILE_BYTES:
            self._save_cells()
        LOG.info("Built the documentation index: %s", report)
        return report

    def refresh(self, changes: DataFrame) -> None:
        """Apply upserts and deletes (see the doc_changes table), chunking and embedding only the affected pages.

        A change is applied only if it is newer than every change seen for its path, so out-of-order and duplicate
        changes are safe.
        """
        self._check_encoder()
        updates = self._table.newer_than_stored(
            latest_per_key(changes, ["path"], _CHANGE_ORDER), _CHANGE_ORDER, changes
        )
        pages = updates.withColumn(
            "content", F.when(~F.col("is_deleted") & is_page(), F.col("content"))
        )
        chunks = chunk_pages(pages, self._chunking, keep_empty=True).select(
            *CHUNK_COLUMNS, *_CHANGE_ORDER
        )
        embedded = self.encoder.with_embedding(chunks, F.col("text"))
        self._table.upsert(
            embedded.withColumn("encoder", F.lit(self.encoder.fingerprint()))
        )
        if self._cells.edition():
            self._save_cells()

    def prepare_search(
        self, cell_count: int | None = None, **limits: int
    ) -> SavedIndex:
        """Save the vector index if it is missing or stale, then load it. See ``VectorIndex`` for ``limits``.

        Changed pages are assigned to existing cells. The ``cell_count`` centroids are fitted only on the first save
        and after a full rewrite of the index, whether by a build or by compaction.
        """
        self._check_encoder()
        self._save_cells(cell_count)
        return self.saved_search(**limits)

    def saved_search(self, **limits: int) -> SavedIndex | None:
        """Load the saved vector index, or return None if it is missing or stale. Read-only."""
        self._check_encoder()
        metadata = self._current_edition()
        return metadata and SavedIndex(self._cells, metadata, **limits)

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the rows of pages changed after ``version`` (at least one per page), or None after a full rewrite."""
        return self._table.changed_since(version)

    def stored_chunks(self) -> DataFrame:
        """Return the current chunks as stored. Chunks of changed pages have a ``change_id`` but no ``chunk_id``."""
        return self._table.read().filter("position IS NOT NULL")

    def chunks(self) -> DataFrame:
        """Return the current chunks with the IDs that a full rebuild would assign."""
        self._check_encoder()
        chunks = self.stored_chunks()
        if (
            self._table.version() > 1
            and not self._table.read().filter("change_id IS NOT NULL").isEmpty()
        ):
            chunks = number_rows(
                sort_by_range(chunks, path_sort_key("path"), "position"), "chunk_id"
            ).rows
        return chunks.select("chunk_id", *CHUNK_COLUMNS, "embedding")

    def _save_cells(self, cell_count: int | None = None) -> None:
        version = self._table.version()
        metadata = self._cells.edition()
        if not version:
            raise FileNotFoundError(f"{self._folder} holds no index.")
        if metadata and metadata.version == version:
            return
        if metadata and (changes := self.changed_since(metadata.base)) is not None:
            self._cells.amend(
                version, changes.select("path").distinct(), to_search_entries(changes)
            )
        else:
            self._cells.fit(
                version,
                to_search_entries(self.stored_chunks()),
                self.encoder.fingerprint(),
                cell_count,
            )

    def _current_edition(self) -> CommitMetadata | None:
        metadata = self._cells.edition()
        return (
            metadata if metadata and metadata.version == self._table.version() else None
        )

    def _check_encoder(self) -> None:
        if self._encoder_checked:
            return
        stored = self._current_edition() or self._table.read().select("encoder").first()
        if stored and stored.encoder != (fingerprint := self.encoder.fingerprint()):
            raise ValueError(
                f"{self._folder} was built with the encoder {stored.encoder}, not with {fingerprint}."
            )
        self._encoder_checked = True


def load_documentation(
    spark: SparkSession, path: str | None, encoder: Encoder
) -> Documentation | None:
    """Load the index at ``path``, either a ``DocsIndex`` or a plain Parquet table of embedded chunks.

    Documentation is optional, so a missing index logs a warning and returns None instead of raising.
    """
    if path is None or not Location(spark, path).exists():
        LOG.warning(
            "No documentation index%s; Q&A is written without documentation.",
            f" at {path}" if path else "",
        )
        return None
    index = DocsIndex(spark, path, encoder)
    if not index.exists():
        return Documentation(
            read_parquet(spark, path, TABLES["handbook_chunks"]), encoder
        )
    saved_index = index.saved_search()
    return Documentation(
        index.stored_chunks() if saved_index else index.chunks(), encoder, saved_index
    )
