"""Queries on documentation: pages, chunks, the index and retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.markdown import plain_text
from deskmill.learning.cells import cluster_index, with_approximate_hits
from deskmill.operators.grounding import with_docs_context, with_title_hits
from deskmill.operators.pages import chunk_pages, with_page_metadata
from deskmill.operators.retrieval import VectorIndex, ranked_hits
from deskmill.operators.synthesis import outcome
from deskmill.operators.tiles import TILE_BYTES
from deskmill.plans.groundings import Groundings
from deskmill.queries.desk import Desk
from deskmill.reports.docs import chunk_usage, coverage_gaps, stale_groundings
from deskmill.schemas import CHUNK_COLUMNS


def doc_page_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List the Markdown pages in the documentation tree with their public URLs and titles."""
    return with_page_metadata(Desk(spark, tables).pages).select(
        "path", "url", "page_title"
    )


def strip_markdown(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each page to plain text."""
    return with_page_metadata(Desk(spark, tables).pages).select(
        "path", plain_text("content").alias("text")
    )


def chunk_doc_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Split pages at second-level headings into cleaned, titled chunks."""
    return chunk_pages(Desk(spark, tables).pages).select(*CHUNK_COLUMNS)


def build_docs_index(spark: SparkSession, tables: str) -> DataFrame:
    """Build and persist the search index of the documentation tree, and read its chunks back."""
    return Desk(spark, tables).stored_index().chunks().drop("position")


def refresh_docs_index(spark: SparkSession, tables: str) -> DataFrame:
    """Persist the index, apply doc_changes to it, and read it back. Only changed pages are re-embedded."""
    desk = Desk(spark, tables)
    index = desk.stored_index()
    index.refresh(desk.table("doc_changes"))
    return index.stored_chunks().select(
        *CHUNK_COLUMNS, "embedding", F.isnotnull("change_id").alias("refreshed")
    )


def embed_ticket_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Embed each ticket's title as a unit vector and count its in-vocabulary words."""
    desk = Desk(spark, tables)
    embedded_df = desk.encoder.with_embedding_and_count(
        desk.titles, F.col("short_description")
    )
    return embedded_df.select("record_id", "known_words", "embedding")


def _retrieve_chunks(desk: Desk, index: VectorIndex) -> DataFrame:
    return ranked_hits(
        with_title_hits(desk.titles, index, desk.encoder, desk.settings.top_k),
        "record_id",
    )


def retrieve_doc_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Retrieve the top-k handbook sections (three by default) for each ticket's title, using exact search."""
    desk = Desk(spark, tables)
    return _retrieve_chunks(
        desk, VectorIndex(desk.table("handbook_chunks").select("chunk_id", "embedding"))
    )


def retrieve_from_large_index(spark: SparkSession, tables: str) -> DataFrame:
    """Run exact top-k search over the documentation tree, whose index need not fit on one machine."""
    desk = Desk(spark, tables)
    return _retrieve_chunks(
        desk,
        VectorIndex(
            desk.doc_chunks.select("chunk_id", "url", "section_heading", "embedding")
        ),
    )


def retrieve_without_broadcast(
    spark: SparkSession, tables: str, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Run exact top-k search over the documentation tree, always in tiles, for memory-constrained executors."""
    desk = Desk(spark, tables)
    vectors_df = desk.doc_chunks.select("chunk_id", "embedding")
    return _retrieve_chunks(
        desk, VectorIndex(vectors_df, max_broadcast_bytes=0, tile_bytes=tile_bytes)
    )


def approx_doc_retrieval(spark: SparkSession, tables: str) -> DataFrame:
    """Retrieve the top-k documentation chunks (three by default) per ticket by approximate nearest neighbor search."""
    desk = Desk(spark, tables)
    vectors_df = desk.doc_chunks.select("chunk_id", "embedding")
    return ranked_hits(
        with_approximate_hits(
            desk.titles, vectors_df, desk.encoder, desk.settings.top_k
        ),
        "record_id",
    )


def cluster_docs_index(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the documentation chunks by similarity, and persist the clusters and centroids."""
    desk = Desk(spark, tables)
    return cluster_index(desk.doc_chunks, desk.scratch("cells"))


def format_docs_context(spark: SparkSession, tables: str) -> DataFrame:
    """Format each ticket's retrieved handbook sections as the documentation block of its Q&A prompt."""
    desk = Desk(spark, tables)
    grounded_df = with_docs_context(
        desk.titles, desk.handbook, desk.settings.top_k, F.col("short_description")
    )
    return grounded_df.drop("short_description")


def doc_chunk_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Report which handbook sections are retrieved for the most tickets, and which are never retrieved."""
    desk = Desk(spark, tables)
    return chunk_usage(
        desk.tickets, desk.table("handbook_chunks"), desk.encoder, desk.settings.top_k
    )


def docs_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find topics whose tickets pass the gate but have no similar handbook section to ground their answers."""
    desk = Desk(spark, tables)
    return coverage_gaps(
        desk.gated.filter("quality_keep"), desk.table("handbook_chunks"), desk.encoder
    )


def stale_doc_groundings(spark: SparkSession, tables: str) -> DataFrame:
    """Find accepted records that need regenerating because doc_changes altered or removed their supporting sections."""
    desk = Desk(spark, tables)
    index = desk.stored_index()
    previous_chunks_df = index.chunks()
    index.refresh(desk.table("doc_changes"))
    accepted_df = desk.answered.filter(outcome() == "accepted")
    return stale_groundings(
        accepted_df,
        previous_chunks_df,
        index.stored_chunks(),
        desk.encoder,
        desk.settings.top_k,
    )


def reground_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Persist the search index and each ticket's groundings, apply doc_changes, and update the groundings.

    ``previous_rank`` distinguishes a ticket's existing groundings from its new ones.
    """
    desk = Desk(spark, tables)
    index = desk.stored_index()
    groundings = Groundings(
        spark, desk.scratch("groundings"), index, desk.settings.top_k
    )
    groundings.add(desk.titles)
    index.refresh(desk.table("doc_changes"))
    groundings.update()
    return groundings.read()
