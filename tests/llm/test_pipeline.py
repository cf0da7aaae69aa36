"""Test the corpus pipeline on synthetic documents. "zorb" is a placeholder insult."""

from collections import Counter

import corpus_pipeline
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 60)
CLEAN, TOXIC = range(100, 300), range(300, 360)


def write_tables(spark, base_dir, docs_df, labels):
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    literal_rows(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    return str(base_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 40), "xx", "ab"[doc_id % 2]) for doc_id in CLEAN
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 20)} zorb {generate_text(-doc_id, 20)}")
        for doc_id in TOXIC
    ]
    rows += [
        (1, generate_text(1, 900)),
        (2, generate_text(1, 900)),
        (3, generate_text(1, 900) + " more"),
    ]
    rows += [
        (4, f"{generate_text(4, 99)}<{PASSAGE}>"),
        (5, f"[{PASSAGE}]{generate_text(5, 99)}"),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    base_dir = write_tables(
        spark,
        tmp_path,
        docs_df,
        [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)],
    )
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], base_dir).write.parquet(f"{base_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{base_dir}/{name}"))

    for df in stage_dfs[:-1]:
        assert df.dtypes == docs_df.dtypes
    original, non_toxic, deduplicated, trimmed, mixed = (
        Counter(collect_sorted(df, "doc_id", "text")) for df in stage_dfs[:-1]
    )
    assert {doc_id for doc_id, _ in original - non_toxic} == set(
        TOXIC
    ) and not non_toxic - original
    assert Counter(
        doc_id for doc_id, _ in (non_toxic - deduplicated).elements()
    ) == Counter([2, 3, 901, 902, 906, None])
    assert set(trimmed - deduplicated) == {
        (4, f"{generate_text(4, 99)}<>"),
        (5, f"[]{generate_text(5, 99)}"),
    } and len(trimmed) == len(deduplicated)
    char_counts = collect_sorted(stage_dfs[3], "text", "n_chars")
    assert all(
        count == (None if text is None else len(text)) for text, count in char_counts
    )
    assert set(mixed) <= set(trimmed) and max(mixed.values()) == 2
    first_piece_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted(stage_dfs[-1].filter("piece = 0"), "doc_id")
    )
    assert first_piece_counts == Counter(doc_id for doc_id, _ in mixed.elements())


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, create_documents_df(spark, []), [])
    )
    assert "sequence_id" in packed_df.columns and collect_sorted(packed_df) == []
