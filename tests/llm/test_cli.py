"""Tests for the corpus jobs CLI."""

import pytest

from deskmill.llm import cli
from deskmill.llm.order_minhash import OrderMinHash
from tests.llm.corpus import create_documents_df, edge_case_rows, collect_sorted


@pytest.fixture
def corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    create_documents_df(spark, edge_case_rows()).write.parquet(
        f"{tmp_path}/tables/documents.parquet"
    )
    return f"{tmp_path}/tables"


def test_job_writes_output_and_requires_flag_to_overwrite(spark, corpus, tmp_path):
    args = ["document_fingerprints", corpus, f"{tmp_path}/out"]
    cli.main(args)
    with pytest.raises(FileExistsError):
        cli.main(args)
    cli.main([*args, "--overwrite"])
    expected = collect_sorted(
        create_documents_df(spark, edge_case_rows()),
        "doc_id",
        OrderMinHash().fingerprint("text"),
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == expected


def test_rejects_overwriting_input_table(corpus):
    with pytest.raises(ValueError):
        cli.main(
            [
                "document_fingerprints",
                corpus,
                f"{corpus}/documents.parquet",
                "--overwrite",
            ]
        )
