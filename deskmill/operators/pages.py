"""Identify the pages in a documentation tree and split them into chunks for retrieval."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions import markdown
from deskmill.functions.reuse import reusable

PAGE_SUFFIX = ".md"
# Folders that hold a site's assets rather than its pages.
_ASSET_FOLDERS = ("images", "img", "stylesheets")


@dataclass(frozen=True)
class Chunking:
    """Chunking configuration: the documentation's base URL and the maximum chunk length."""

    base_url: str = "https://docs.example.org/"
    max_chars: int = 3000


DEFAULT_CHUNKING = Chunking()


@reusable
def is_page() -> Column:
    """Return whether a file (path, content) is a readable Markdown page outside the asset folders."""
    is_asset = F.arrays_overlap(F.split("path", "/"), F.lit(list(_ASSET_FOLDERS)))
    return (
        F.col("path").endswith(PAGE_SUFFIX) & ~is_asset & F.col("content").isNotNull()
    )


def with_page_metadata(
    pages: DataFrame, base_url: str = DEFAULT_CHUNKING.base_url
) -> DataFrame:
    """Normalize line endings in ``content`` and add ``url`` and ``page_title``."""
    metadata_cols = {
        "url": markdown.page_url("path", base_url),
        "page_title": markdown.page_title("content"),
    }
    return pages.withColumn(
        "content", markdown.normalize_line_endings("content")
    ).withColumns(metadata_cols)


@reusable
def _sections() -> Column:
    return markdown.split_sections(F.col("content"), F.col("page_title"))


def chunk_pages(
    pages: DataFrame, chunking: Chunking = DEFAULT_CHUNKING, *, keep_empty: bool = False
) -> DataFrame:
    """Explode pages into one row per chunk, in page order, with a 0-based ``position`` within each page.

    With ``keep_empty``, a page without chunks produces one row with a null position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    chunks = with_page_metadata(pages, chunking.base_url).select(
        "*", explode(_sections()).alias("position", "section")
    )
    chunk_cols = {
        "section_heading": F.col("section.section_heading"),
        "text": F.substring("section.text", 1, chunking.max_chars),
    }
    return chunks.withColumns(chunk_cols).drop("content", "section")
