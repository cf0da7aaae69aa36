"""Retrieve the documentation sections most similar to a ticket's title and format them for the Q&A prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.markdown import full_heading
from deskmill.functions.reuse import reusable
from deskmill.models.encoders import Encoder
from deskmill.operators.retrieval import VectorIndex

# Excerpt length and separator. The length is capped so that documentation doesn't crowd out the ticket.
_QUOTED_CHARS = 1000
_SEPARATOR = "\n\n---\n\n"


def quoted_columns() -> tuple[Column, Column]:
    """Return the chunk columns included in a prompt: ``heading`` and ``quote``."""
    heading = full_heading(F.col("page_title"), F.col("section_heading"))
    return heading.alias("heading"), F.substring("text", 1, _QUOTED_CHARS).alias(
        "quote"
    )


class Documentation:
    """Embedded documentation chunks and their encoder, which must also be used to embed titles.

    Hits from ``index`` include the columns used in prompts. The index is built from the chunks unless one is given.
    """

    def __init__(
        self, chunks: DataFrame, encoder: Encoder, index: VectorIndex | None = None
    ) -> None:
        self.chunks, self.encoder = chunks, encoder
        self.index = index or VectorIndex(
            chunks.select("chunk_id", "embedding", *quoted_columns())
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes with the encoder or any content that a prompt could include."""
        return f"{self.encoder.fingerprint()} {self.index.digest}"


def with_title_hits(
    df: DataFrame, index: VectorIndex, encoder: Encoder, top_k: int
) -> DataFrame:
    """Add the ``embedding`` of each row's ``short_description`` and its ``hits`` in the index."""
    return index.with_hits(
        encoder.with_embedding(df, F.col("short_description")), top_k
    )


@reusable
def _formatted_hits() -> dict[str, Column]:
    excerpts = F.transform(
        "hits",
        lambda hit: F.concat(F.lit("["), hit["heading"], F.lit("]\n"), hit["quote"]),
    )
    return {
        "docs_context": F.array_join(excerpts, _SEPARATOR),
        "docs_chunks": F.col("hits.heading"),
    }


def with_docs_context(
    df: DataFrame, docs: Documentation | None, top_k: int, title: Column
) -> DataFrame:
    """Add ``docs_context`` (excerpts of the chunks most similar to ``title``) and ``docs_chunks`` (their headings).

    Both are empty if ``docs`` is None or the encoder can't embed the title.
    """
    if docs is None:
        return df.withColumns(
            {"docs_context": F.lit(""), "docs_chunks": F.array().cast("array<string>")}
        )
    hits_df = docs.index.with_hits(docs.encoder.with_embedding(df, title), top_k)
    return hits_df.withColumns(_formatted_hits()).drop("embedding", "hits")
