"""Reports on documentation retrieval: chunk usage, coverage gaps and stale grounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import trim_and_lower
from deskmill.models.encoders import Encoder
from deskmill.operators.grounding import with_title_hits
from deskmill.operators.retrieval import VectorIndex, ranked_hits
from deskmill.session import reliable_checkpoint


def chunk_usage(
    tickets: DataFrame, chunks: DataFrame, encoder: Encoder, top_k: int
) -> DataFrame:
    """Count the retrieval hits and distinct ticket titles for each chunk, including unused chunks."""
    titles = tickets.select("incident_fields.short_description")
    title_hits = with_title_hits(
        titles, VectorIndex(chunks.select("chunk_id", "embedding")), encoder, top_k
    )
    counts = {
        "hits": F.count("*"),
        "first_hits": F.count_if(F.col("rank") == 1),
        "distinct_titles": F.count_distinct("title"),
    }
    usage = (
        ranked_hits(
            title_hits.withColumn("title", trim_and_lower("short_description")), "title"
        )
        .groupBy("chunk_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.avg("score").alias("mean_score"),
        )
    )
    return (
        chunks.select("chunk_id", "url", "section_heading")
        .join(usage, "chunk_id", "left")
        .fillna(0, list(counts))
    )


def coverage_gaps(
    tickets: DataFrame,
    chunks: DataFrame,
    encoder: Encoder,
    score_threshold: float = 0.6,
) -> DataFrame:
    """Count titles with no match or a ``weak`` one, per category and subcategory. Expects ``with_flat_fields`` rows."""
    titles = tickets.select(
        *(F.lower(name).alias(name) for name in ("category", "subcategory")),
        "short_description",
    )
    title_hits = with_title_hits(
        titles, VectorIndex(chunks.select("chunk_id", "embedding")), encoder, 1
    )
    best_score = F.col("best")
    return (
        title_hits.withColumn("best", F.get("hits", 0)["score"])
        .groupBy("category", "subcategory")
        .agg(
            F.count("*").alias("records"),
            F.count_if(best_score.isNull()).alias("unsearched"),
            F.count_if(best_score < score_threshold).alias("weak"),
            F.avg(best_score).alias("mean_best_score"),
        )
    )


def stale_groundings(
    accepted: DataFrame,
    old_chunks: DataFrame,
    new_chunks: DataFrame,
    encoder: Encoder,
    top_k: int,
) -> DataFrame:
    """Find accepted records grounded in an old chunk whose text is no longer on the same page in ``new_chunks``."""
    digest = F.sha2("text", 256).alias("digest")
    new_digests = new_chunks.select(
        "path", digest, F.lit(True).alias("survives")
    ).distinct()
    compared = old_chunks.select("chunk_id", "embedding", "path", digest).join(
        new_digests, ["path", "digest"], "left"
    )
    stale_path = F.when(F.isnull("survives"), F.col("path")).alias("stale_path")
    index = VectorIndex(
        reliable_checkpoint(compared.select("chunk_id", "embedding", stale_path))
    )

    titles = accepted.select("record_id", "incident_number", "short_description")
    return (
        ranked_hits(
            with_title_hits(titles, index, encoder, top_k),
            "record_id",
            "incident_number",
        )
        .filter("stale_path IS NOT NULL")
        .groupBy("record_id", "incident_number")
        .agg(
            F.count("*").cast("int").alias("stale_chunks"),
            F.min("rank").alias("best_stale_rank"),
            F.sort_array(F.collect_set("stale_path")).alias("stale_paths"),
        )
    )
