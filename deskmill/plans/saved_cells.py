"""The search structure of the documentation index, saved beside it so that no later search has to build it.

A *base* commit holds every embedded chunk in the folder of its cell, with the cells' centres, radii and sizes. A later
one holds only the pages changed since its base, placed in the same cells, and radii and sizes that cover them too.
Commits are numbered as the versions of the index that they mirror.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.vectors import to_list_array, to_matrix
from deskmill.locations import Location, literal_glob
from deskmill.operators.grounding import quoted_columns
from deskmill.operators.pruning import CellIndex, Cells, cells_needed
from deskmill.operators.retrieval import VectorIndex, entry_bytes
from deskmill.operators.tiles import TILE_BYTES
from deskmill.session import MAX_BROADCAST_BYTES, reliable_checkpoint
from deskmill.sinks.commits import CommitLog
from deskmill.sources.tables import literal_rows

_ENTRY_SCHEMA = (
    "chunk_id string, path string, position int, text_digest string, heading string, quote string, "
    "embedding array<float>, cell int"
)
# These columns are needed only for prompts and account for most of an entry's size.
QUOTED_COLUMNS = ("heading", "quote")
_CELL_SCHEMA = "cell int, centre array<float>, radius float, vector_bytes bigint"


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata of a commit. ``fit`` identifies its centroids; ``size_bytes`` is an upper bound on total entry size.

    Includes the chunks' ``encoder`` fingerprint so that a search can validate its encoder without reading any chunks.
    """

    version: int
    base: int
    fit: str
    encoder: str
    size_bytes: int = 0
    longest: float = 0.0


def to_search_entries(chunks: DataFrame) -> DataFrame:
    """Select the columns needed for search from the chunks that have an embedding.

    ``chunk_id`` is a string that sorts by path segment, then by position. This breaks ties in the same order as
    sequential IDs, while editing one page leaves the chunk IDs of other pages unchanged.
    """
    escaped = F.replace(
        F.replace("path", F.lit("\0"), F.lit("\0\2")), F.lit("/"), F.lit("\0\1")
    )
    chunk_id = F.concat(
        escaped, F.lit("\0\0"), F.lpad(F.col("position").cast("string"), 10, "0")
    ).alias("chunk_id")
    columns = (
        chunk_id,
        "path",
        "position",
        F.sha2("text", 256).alias("text_digest"),
        *quoted_columns(),
    )
    return chunks.filter("embedding IS NOT NULL").select(*columns, "embedding")


class SavedCells:
    """Reads and writes the vector index commits in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._log = CommitLog(spark, folder)

    def edition(self) -> CommitMetadata | None:
        """Return the latest commit's metadata, or None if there are no commits."""
        return (
            CommitMetadata(**fields)
            if (fields := self._log.notes(self._log.last()))
            else None
        )

    def fit(
        self,
        version: int,
        entries: DataFrame,
        encoder: str,
        cell_count: int | None = None,
    ) -> None:
        """Cluster all entries (see ``to_search_entries``) and save them as a new base commit.

        Cells default to half the tile size. An index small enough to broadcast is searched faster with smaller cells.
        """
        agg_exprs = (
            F.count("*"),
            F.max(F.size("embedding")) * 4,
            F.sum(entry_bytes(entries)),
        )
        count, bytes_per_vector, total_bytes = entries.agg(*agg_exprs).first()
        can_broadcast = (total_bytes or 0) <= MAX_BROADCAST_BYTES
        default_cell_count = (
            math.isqrt(count)
            if can_broadcast
            else cells_needed(count * bytes_per_vector, TILE_BYTES)
        )
        cells = Cells.fit(
            entries, count, bytes_per_vector, cell_count or default_cell_count
        )
        self._save(
            CommitMetadata(version, version, uuid.uuid4().hex, encoder), cells, entries
        )

    def amend(self, version: int, paths: DataFrame, entries: DataFrame) -> None:
        """Write a delta commit replacing the entries for ``paths``, which must cover all changes since the base."""
        base = CommitMetadata(**self._log.notes(self.edition().base))
        self._save(replace(base, version=version), self.cells(base), entries, paths)

    def cells(self, metadata: CommitMetadata) -> Cells:
        """Load the cell centroids, radii and sizes, which are small enough to broadcast."""
        table = (
            self._log.read_inside([metadata.version], "cells", _CELL_SCHEMA)
            .toArrow()
            .sort_by("cell")
        )
        cell_stats = table["radius"].to_numpy(), table["vector_bytes"].to_numpy()
        return Cells(
            to_matrix(table["centre"].combine_chunks()), *cell_stats, metadata.longest
        )

    def entries(
        self, metadata: CommitMetadata, cells: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current entries of ``cells`` (default: all). Other partitions are pruned before file listing."""

        def read_commit(version: int) -> DataFrame:
            folder = f"{self._log.folder(version)}/entries"
            partitions = {
                name
                for name in Location(self._spark, folder).names()
                if name.startswith("cell=")
            }
            selected = (
                partitions
                if cells is None
                else partitions.intersection(f"cell={cell}" for cell in cells)
            )
            if not selected:
                return literal_rows(self._spark, [], _ENTRY_SCHEMA)
            reader = self._spark.read.schema(_ENTRY_SCHEMA).option("basePath", folder)
            return reader.parquet(
                *(literal_glob(f"{folder}/{name}") for name in sorted(selected))
            )

        if metadata.version == metadata.base:
            return read_commit(metadata.base)
        changed = self._log.read_inside([metadata.version], "paths", "path string")
        return read_commit(metadata.version).unionByName(
            read_commit(metadata.base).join(changed, "path", "left_anti")
        )

    def _save(
        self,
        metadata: CommitMetadata,
        cells: Cells,
        entries: DataFrame,
        paths: DataFrame | None = None,
    ) -> None:
        assigned = reliable_checkpoint(cells.place(entries))
        cells = cells.covering(assigned)
        added_bytes = assigned.agg(F.sum(entry_bytes(entries))).first()[0] or 0
        cell_count, dimension = cells.centres.shape
        centroids = to_list_array(
            pa.array(cells.centres.ravel()), np.full(cell_count, dimension)
        )
        cell_stats = {"radius": cells.radii, "vector_bytes": cells.sizes}
        cell_table = pa.table(
            {
                "cell": np.arange(cell_count, dtype=np.int32),
                "centre": centroids,
                **cell_stats,
            }
        )

        def write(folder: str) -> None:
            assigned.select(*entries.columns, "cell").hint(
                "rebalance", "cell"
            ).write.parquet(f"{folder}/entries", partitionBy="cell")
            self._spark.createDataFrame(cell_table, _CELL_SCHEMA).coalesce(
                1
            ).write.parquet(f"{folder}/cells")
            if paths is not None:
                paths.write.parquet(f"{folder}/paths")

        fields = asdict(
            replace(
                metadata,
                size_bytes=metadata.size_bytes + added_bytes,
                longest=cells.longest,
            )
        )
        self._log.commit(metadata.version, write, fields)


class SavedIndex(VectorIndex):
    """A ``VectorIndex`` backed by ``SavedCells``.

    Above the broadcast threshold, a search reads vectors only from probed cells, and text only from cells with hits.
    Hits include all stored entry columns except ``excluded_columns``.
    """

    def __init__(
        self,
        saved: SavedCells,
        metadata: CommitMetadata,
        excluded_columns: Collection[str] = (),
        *,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        tile_bytes: int = TILE_BYTES,
    ) -> None:
        self._saved = saved
        self.edition = metadata
        self._layout = saved.cells(metadata)
        self._left_out = excluded_columns
        self._limits = {
            "max_broadcast_bytes": max_broadcast_bytes,
            "tile_bytes": tile_bytes,
        }
        centroids = self._layout.centres if self._layout.centres.size else None
        # Pass only the schema to the base class. Entry files are listed lazily, when a broadcast needs them.
        super().__init__(
            saved.entries(metadata, ()).drop("cell", *excluded_columns),
            centroids,
            **self._limits,
        )

    def without_quotes(self) -> SavedIndex:
        """Return a view of this index that skips reading text columns, for searches that only identify chunks."""
        return SavedIndex(self._saved, self.edition, QUOTED_COLUMNS, **self._limits)

    @cached_property
    def _chunks(self) -> DataFrame:
        return self._saved.entries(self.edition).drop("cell", *self._left_out)

    @cached_property
    def size_bytes(self) -> int:
        """Index size. The stored bound includes replaced pages, so a small index is remeasured in case it is empty."""
        is_delta = self.edition.version > self.edition.base
        may_be_empty = is_delta and self.edition.size_bytes <= self._max_broadcast_bytes
        return super().size_bytes if may_be_empty else self.edition.size_bytes

    def _exact_search(
        self, queries: DataFrame, top_k: int
    ) -> tuple[DataFrame, DataFrame]:
        hits = reliable_checkpoint(
            CellIndex(self._layout, self._entries_in, self._tile_bytes).search(
                queries, top_k
            )
        )
        return hits, self._entries_in(hits)

    def _entries_in(self, df: DataFrame) -> DataFrame:
        """Read the entries for each distinct ``cell`` in ``df``."""
        return self._saved.entries(
            self.edition, [cell for (cell,) in df.select("cell").distinct().collect()]
        )
