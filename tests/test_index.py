"""Building, refreshing and loading the documentation index. The pages are made up."""

from dataclasses import astuple

import pytest

from deskmill.models.encoders import WordVectorEncoder
from deskmill.operators.pages import Chunking
from deskmill.plans.index import DocsIndex, load_documentation
from tests.made_up import make_markdown, make_timestamp
from tests.support import (
    ModelSpy,
    assert_same_rows,
    sorted_column_values,
    collect_rows,
    table,
    write_tree,
)

PAGES = {
    "a.md": make_markdown("A", "disk", "tape"),
    "b.md": make_markdown("B", "vpn"),
    "c.md": make_markdown("C", "disk disk"),
}
CHANGES = [
    (1, "a.md", make_timestamp(2), False, make_markdown("A", "vpn vpn")),
    (2, "a.md", make_timestamp(1), True, None),
    (3, "b.md", make_timestamp(1), True, None),
    (4, "0.md", make_timestamp(1), False, make_markdown("New", "tape")),
]


@pytest.fixture
def folder(spark, tmp_path):
    """Build an index from PAGES and return its path."""
    path = str(tmp_path / "index")
    DocsIndex(spark, path, ModelSpy(tmp_path).encoder()).build(
        table(spark, "doc_files", PAGES.items())
    )
    return path


def test_builds_index_from_directory_tree(spark, tmp_path, witness):
    # The last page contains an invalid UTF-8 byte.
    extra_pages = {
        "_index.md": "",
        "img/skipped.md": PAGES["a.md"],
        "d/index.md": b"\xff" + b"nothing known " * 9,
    }
    docs_dir = write_tree(tmp_path / "img" / "docs", PAGES | extra_pages)
    index = DocsIndex(
        spark,
        str(tmp_path / "index"),
        witness.encoder(),
        Chunking("https://x.example/", 30),
    )
    assert astuple(index.build(docs_dir)) == (5, 5, 3)
    last_chunk = collect_rows(index.chunks().orderBy("chunk_id"))[4]
    assert (last_chunk["url"], last_chunk["embedding"]) == (
        "https://x.example/d/",
        None,
    )
    assert last_chunk["text"] == "\n\n\ufffdnothing known nothing known"


def test_rebuild_requires_overwrite_and_at_least_one_chunk(spark, folder, witness):
    index = DocsIndex(spark, folder, witness.encoder())
    single_page = table(spark, "doc_files", [("b.md", PAGES["b.md"])])
    with pytest.raises(FileExistsError):
        index.build(single_page)
    with pytest.raises(ValueError, match="no chunk"):
        index.build(
            table(spark, "doc_files", [("a.md", "short"), ("b.md", None)]),
            overwrite=True,
        )
    assert index.chunks().count() == 4
    index.build(single_page, overwrite=True)
    assert sorted_column_values(index.chunks(), "path") == ["b.md"]


def test_refresh_embeds_only_changed_pages_and_matches_full_rebuild(
    spark, folder, tmp_path, witness
):
    index = DocsIndex(spark, folder, witness.encoder())
    for _ in range(2):
        index.refresh(table(spark, "doc_changes", CHANGES))
    assert sorted(text.partition(" ")[0] for text in witness.items()) == ["A", "New"]

    rebuilt_index = DocsIndex(spark, str(tmp_path / "rebuilt"), witness.encoder())
    pages = {"a.md": CHANGES[0][4], "0.md": CHANGES[3][4], "c.md": PAGES["c.md"]}
    rebuilt_index.build(table(spark, "doc_files", pages.items()))
    assert_same_rows(collect_rows(index.chunks()), collect_rows(rebuilt_index.chunks()))


def test_failed_refresh_leaves_index_unchanged(spark, folder, witness):
    index = DocsIndex(spark, folder, witness.encoder(fail_on="New"))
    original_chunks = collect_rows(index.chunks())
    with pytest.raises(Exception, match="went away"):
        index.refresh(table(spark, "doc_changes", CHANGES))
    assert_same_rows(collect_rows(index.chunks()), original_chunks)


def test_rejects_mismatched_encoder(spark, folder):
    with pytest.raises(ValueError, match="three-words"):
        load_documentation(
            spark,
            folder,
            WordVectorEncoder(table(spark, "word_vectors", [("disk", [1.0])])),
        )


def test_missing_index_logs_warning_and_returns_none(spark, tmp_path, witness, caplog):
    assert (
        load_documentation(spark, str(tmp_path / "missing"), witness.encoder()) is None
    )
    assert "No documentation index" in caplog.text
