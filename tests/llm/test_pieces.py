"""Test the agenda-based encoder and the decoder against sentencepiece. Inline texts and small models are synthetic."""

import struct
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given as any_of
from hypothesis import settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from deskmill.llm import piece_agenda, piece_model, queries, recipe
from deskmill.llm.pieces import Codec, SentencePieceTokenizer
from deskmill.sources.tables import literal_rows
from tests.llm.corpus import (
    create_documents_df,
    read_fixture_rows,
    sort_rows,
    edge_case_rows,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import shuffled_columns

NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5


def field(field_number, value):
    """Encode a Protocol Buffers field. The field number must be below 16 and the length below 128."""
    if isinstance(value, float):
        return bytes([field_number << 3 | 5]) + struct.pack("<f", value)
    return (
        bytes([field_number << 3, value])
        if isinstance(value, int)
        else bytes([field_number << 3 | 2, len(value)]) + value
    )


def small_model(*more, model_type=2, adds_space=True, squeezes_spaces=False):
    """Build a serialized model with no byte pieces, tied scores, and pieces that span a space."""
    merges = {
        "aa": -1,
        "ab": -1,
        "ba": -1,
        "a▁": -2,
        "a▁b": -3,
        "▁b": -2,
        "aab": 0,
        "▁▁": -4,
        "abab": -5,
    }
    char_scores = dict.fromkeys("abc▁", -9)
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((*item, NORMAL) for item in (merges | char_scores).items()),
    ]
    pieces += more
    entries = (
        field(1, text.encode()) + field(2, float(score)) + field(3, piece_type)
        for text, score, piece_type in pieces
    )
    normalizer = field(3, adds_space) + field(4, squeezes_spaces)
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, field(3, model_type))
        + field(3, normalizer)
    )


MODELS = {
    "public": lambda: Path(recipe.sentence_pieces().path).read_bytes(),
    "small": small_model,
    "no added space": lambda: small_model(adds_space=False),
    "squeezed spaces": lambda: small_model(squeezes_spaces=True),
    "user-defined": lambda: small_model(
        ("bc", 0, USER_DEFINED), ("bcx", 0, USER_DEFINED)
    ),
}


@cache
def both(name):
    content = MODELS[name]()
    return Codec(content), SentencePieceProcessor(model_proto=content)


def encode_texts(codec, texts):
    return codec.encode(pa.array(texts, pa.binary()), checked=False).to_pylist()


@pytest.mark.parametrize("name", MODELS)
@settings(max_examples=100, deadline=None)
@any_of(
    st.lists(
        st.text("abcx ▁")
        | st.text("ab ", min_size=50)
        | st.text()
        | st.text(" \n\ttheingß日🙂0")
    )
)
def test_encode_matches_sentencepiece(name, texts):
    codec, reference = both(name)
    assert encode_texts(codec, texts) == [reference.encode(text) for text in texts]


@pytest.mark.parametrize("name", MODELS)
@settings(max_examples=400, deadline=None)
@any_of(st.data())
def test_decode_matches_sentencepiece_for_arbitrary_ids(name, data):
    codec, reference = both(name)
    max_id = reference.vocab_size() - 1
    edge_case_ids = st.sampled_from(
        [0, 1, reference.piece_to_id("▁"), *reference.encode("𒀀")]
    )
    ids = data.draw(
        st.lists(
            edge_case_ids | st.integers(0, min(max_id, 300)) | st.integers(0, max_id),
            min_size=1,
        )
    )
    assert codec.decode(pa.array([ids]), checked=False)[0].as_py() == reference.decode(
        ids
    )


def test_decode_does_not_merge_bytes_across_rows_or_control_ids():
    codec, reference = both("public")
    _, *byte_ids = reference.encode("𒀀")
    id_lists = [
        [],
        byte_ids[:2],
        None,
        byte_ids[2:],
        [],
        [*byte_ids[:2], 1, *byte_ids[2:]],
        [1, 2],
        byte_ids,
        [],
    ]
    expected = [
        None if ids is None else reference.decode(ids) if ids else ""
        for ids in id_lists
    ]
    assert codec.decode(pa.array(id_lists), checked=True).to_pylist() == expected
    assert codec.decode(pa.array(id_lists)[:0], checked=True).to_pylist() == []


@pytest.mark.parametrize(
    "text",
    [" " * 5000, "a" * 50_000, "日本語" * 20_000],
    ids=["spaces", "letter", "no spaces"],
)
def test_encodes_long_segment_without_splitting(text):
    codec, reference = both("public")
    assert encode_texts(codec, [text]) == [reference.encode(text)]


def test_sentencepiece_mismatch_fails_batch(monkeypatch):
    monkeypatch.setattr(piece_agenda, "merge_symbols", lambda text, ranks: list(text))
    with pytest.raises(ValueError, match="encodes this text otherwise"):
        Codec(small_model()).encode(pa.array([b"c", b"abab" * 20]), checked=True)
    monkeypatch.setattr(piece_model, "_as_text", repr)
    with pytest.raises(ValueError, match="decodes these ids otherwise"):
        Codec(small_model()).decode(pa.array([None, [], [2, 3]]), checked=True)


@pytest.mark.parametrize(
    "content",
    [small_model(model_type=1), small_model(("cc", 0, UNUSED))],
    ids=["type", "unused"],
)
def test_rejects_unsupported_models_before_any_task_runs(spark, tmp_path, content):
    (tmp_path / "other.model").write_bytes(content)
    with pytest.raises(ValueError, match="supported"):
        SentencePieceTokenizer.named("other.model", str(tmp_path)).encode(
            create_documents_df(spark, [])
        )


def test_fixture_document_digests_match_sentencepiece(spark, data_dir):
    reference, expected = both("public")[1], []
    for row in read_fixture_rows(data_dir, "documents"):
        ids = reference.encode(row["text"] or "")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.piece_round_trips(spark, str(data_dir / "sf0.01"))
    assert collect_sorted(result_df) == sort_rows(expected)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sentence_pieces(") == 1 and not shuffled_columns(result_df)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_handles_edge_cases_and_conflicting_columns(spark, rows):
    tokenizer = recipe.sentence_pieces()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["ids", "decoded", "a.b"]
    )
    result_df = tokenizer.decode(tokenizer.encode(docs_df))
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df, "doc_id", "decoded") == sort_rows(
        (row[0], row[1] or "") for row in rows
    )
    assert collect_sorted(
        tokenizer.round_trip(docs_df, into="ids"), "doc_id", "ids.*"
    ) == collect_sorted(result_df, "doc_id", "ids", "decoded")


def test_invalid_id_lists_decode_to_null(spark):
    id_lists = [None, [264, None], [-1], [32_000], [], [1, 264, 2]]
    ids_df = literal_rows(spark, enumerate(id_lists), "place int, ids array<long>")
    assert collect_sorted(
        recipe.sentence_pieces().decode(ids_df), "place", "decoded"
    ) == [*enumerate([None] * 4 + ["", "a"])]
