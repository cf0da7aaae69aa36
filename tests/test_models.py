"""Tests for model settings, request building and model backends.

No model is downloaded and no server is contacted: the chat messages, API key and ONNX model are synthetic.
"""

import io
import json
import sys
import urllib.error
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from deskmill.models.backends import ChatEndpoint, create_live_model, load_engine
from deskmill.models.chat import BatchedModel
from deskmill.models.encoders import load_onnx, load_sentence_transformer
from deskmill.models.prompts import GATE_SCHEMA
from deskmill.queries.desk import SETTINGS_KEY
from deskmill.queries.live import (
    live_qa_generation,
    live_quality_scoring,
    neural_text_embedding,
)
from deskmill.queries.replies import gate_requests
from deskmill.queries.shards import trace_incidents
from deskmill.settings import ModelSettings
from tests.brute.desk import BruteForceDesk
from tests.brute.expected import stub_model_scores
from tests.brute.text import field, parse_qa_reply, redacted
from tests.support import assert_same_rows, collect_rows

REQUEST = {
    "messages": [{"role": "user", "content": "Rate this."}],
    "temperature": 0.5,
    "max_tokens": 9,
    "response_schema": json.dumps(GATE_SCHEMA),
}


def test_example_settings_match_defaults():
    example_path = Path(__file__).parents[1] / "config" / "model.toml"
    assert ModelSettings.from_toml(example_path) == ModelSettings(
        model_source="stand-in"
    )


def test_settings_are_loaded_from_toml_and_validated(tmp_path):
    (tmp_path / "s.toml").write_text(
        'concurrency = "3"\nqa = 5\nquality.score_threshold = 60\nengine_kwargs.x = 1'
    )
    expected = ModelSettings(concurrency=3, threshold=60, engine_options={"x": 1})
    assert ModelSettings.from_toml(tmp_path / "s.toml") == expected
    with pytest.raises(ValueError, match="batch_size"):
        ModelSettings(batch_size=0)
    with pytest.raises(ValueError, match="model_source"):
        create_live_model(ModelSettings())


def strip_quoted_text(rows, get_quoted_text):
    """Return the distinct request templates left after stripping the quoted text from each user message."""
    templates = set()
    for row in rows:
        system, user = row["messages"]
        assert (system["role"], user["role"]) == ("system", "user") and user[
            "content"
        ].endswith(get_quoted_text(row))
        instruction = user["content"].removesuffix(get_quoted_text(row))
        templates.add(
            (
                instruction,
                system["content"],
                row["temperature"],
                row["max_tokens"],
                row["response_schema"],
            )
        )
    return sorted(templates)


def test_gate_requests(result, brute):
    rows = result("gate_requests")
    contexts = {
        record_id: context.strip()[:12000]
        for record_id, context in brute.contexts.items()
    }
    assert (
        len(rows) == len(contexts)
        and {row["record_id"]: row["ticket_context"] for row in rows} == contexts
    )
    [(instruction, _, *sampling, schema)] = strip_quoted_text(
        rows, lambda row: "Ticket:\n" + row["ticket_context"]
    )
    assert sampling == [0.0, 128] and json.loads(schema)["required"] == [
        "score",
        "keep",
        "reason",
    ]
    assert all(f"up to {points}" in instruction for points in (30, 40, 20, 10))


def test_gate_requests_respect_settings_file(
    spark, made_up_tables, tmp_path, configure
):
    (tmp_path / "s.toml").write_text(
        'context_max_chars = 300\n[quality]\nmax_tokens = 7\nretired_systems = ["Old"]'
    )
    configure({SETTINGS_KEY: str(tmp_path / "s.toml")})
    rows = collect_rows(gate_requests(spark, made_up_tables))
    [(instruction, _, _, max_tokens, _)] = strip_quoted_text(
        rows, lambda row: row["ticket_context"]
    )
    assert (
        "Old" in instruction
        and max_tokens == 7
        and max(len(row["ticket_context"]) for row in rows) == 300
    )


def test_qa_requests(result, brute):
    rows = result("qa_requests")
    passing_tickets = [ticket for ticket in brute.tickets if brute.gate(ticket)[1]]
    docs = {
        ticket["record_id"]: brute.docs_context(ticket)[0].strip()
        for ticket in passing_tickets
    }
    expected_rows = [
        (record_id, brute.contexts[record_id].strip()[:12000], docs[record_id])
        for record_id in docs
    ]
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected_rows)
    base, grounded = strip_quoted_text(
        rows, lambda r: f"{r['docs_context']}\nTicket:\n{r['ticket_context']}".lstrip()
    )
    assert (
        grounded[0].removeprefix(base[0]).count("\n") == 1 and base[1:] == grounded[1:]
    )
    assert base[2:4] == (0.1, 512) and json.loads(base[4])["required"] == [
        "question",
        "answer",
        "summary",
        "tags",
    ]


def test_live_generation_falls_back_to_recorded_replies_and_labels_them(result, brute):
    rows = {row["record_id"]: row for row in result("live_qa_generation")}
    passing_tickets = {
        ticket["record_id"]: ticket for ticket in brute.tickets if brute.gate(ticket)[1]
    }
    assert rows.keys() == passing_tickets.keys()
    for record_id, ticket in passing_tickets.items():
        row, (_, *texts, tags, _) = rows[record_id], parse_qa_reply(
            brute.reply(ticket, "qa")
        )
        assert [row["qa_question"], row["qa_answer"], row["qa_summary"]] == list(
            map(redacted, texts)
        )
        assert (row["qa_tags"], row["outcome"], row["model"]) == (
            tags,
            brute.outcome(ticket),
            "recorded",
        )
        assert row["docs_chunks"] == brute.docs_context(ticket)[1]


@pytest.fixture
def stand_in(tmp_path, configure):
    (tmp_path / "s.toml").write_text("model_source = 'stand-in'")
    configure({SETTINGS_KEY: str(tmp_path / "s.toml")})


def test_live_scoring_uses_configured_model(spark, tables, brute, stand_in):
    assert_same_rows(
        collect_rows(live_quality_scoring(spark, tables)), stub_model_scores(brute)
    )


def test_live_generation_covers_passing_tickets_and_records_model_name(
    spark, tables, brute, stand_in
):
    rows = {
        row["record_id"]: row for row in collect_rows(live_qa_generation(spark, tables))
    }
    passing_tickets = {
        ticket["record_id"]: ticket for ticket in brute.tickets if brute.gate(ticket)[1]
    }
    assert rows.keys() == passing_tickets.keys()
    for record_id, row in rows.items():
        last_section = (
            brute.contexts[record_id].strip()[:12000].split("\n\n")[-1].strip()
        )
        assert (row["qa_answer"], row["model"]) == (redacted(last_section), "stand-in")
        assert row["docs_chunks"] == brute.docs_context(passing_tickets[record_id])[1]


@pytest.fixture
def server(monkeypatch):
    """Mock an HTTP server that replays the failures in ``script``, then responds successfully."""
    state = SimpleNamespace(script=[], calls=[])

    def fake_urlopen(request, timeout):
        state.calls.append(request)
        if state.script:
            failure = state.script.pop(0)
            if isinstance(failure, bytes):
                return io.BytesIO(failure)
            raise (
                urllib.error.HTTPError(request.full_url, failure, "", {}, None)
                if isinstance(failure, int)
                else failure
            )
        return io.BytesIO(b'{"choices": [{"message": {"content": "fine"}}]}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("OPENAI_API_KEY", "made-up-key")
    state.endpoint = ChatEndpoint(
        "http://models.example/", "tiny", pauses_seconds=(0, 0)
    )
    return state


def test_endpoint_sends_request_and_retries_transient_errors(server):
    server.script = [429, ConnectionResetError()]
    assert server.endpoint([REQUEST]) == ["fine"]
    request = server.calls[2]
    body = json.loads(server.calls[2].data)
    assert request.full_url == "http://models.example/v1/chat/completions"
    assert request.get_header("Authorization") == "Bearer made-up-key"
    assert body.pop("response_format")["json_schema"]["schema"] == GATE_SCHEMA
    assert body == {
        "model": "tiny",
        "messages": REQUEST["messages"],
        "temperature": 0.5,
        "max_tokens": 9,
    }


def test_endpoint_retries_malformed_responses(server):
    server.script = [b'{"choices": [{"mess', b"<html>Starting up</html>"]
    assert server.endpoint([REQUEST]) == ["fine"]


@pytest.mark.parametrize(
    ("asked", "least"), [(None, 2), ("30", 30), ("1", 2), ("soon", 2), ("99999", 600)]
)
def test_backoff_adds_jitter_and_respects_retry_after(
    server, monkeypatch, asked, least
):
    delays = []
    headers = {"Retry-After": asked} if asked else {}
    monkeypatch.setattr(
        "deskmill.models.backends.time", SimpleNamespace(sleep=delays.append)
    )
    server.script = [urllib.error.HTTPError("", 429, "", headers, None)] * 5
    assert ChatEndpoint("http://models.example/", "tiny", pauses_seconds=(2,) * 5)(
        [REQUEST]
    ) == ["fine"]
    assert len(set(delays)) == 5 and all(
        least <= delay <= 1.5 * least for delay in delays
    )


def test_rejected_request_returns_none_even_in_single_request_batch(server):
    server.script = [400]
    assert set(server.endpoint([REQUEST] * 2)) == {None, "fine"}
    server.script = [413]
    assert server.endpoint([REQUEST]) == [None]


def test_live_queries_use_endpoint_with_custom_transport(spark, made_up_tables):
    def fake_transport(request, timeout):
        body = json.loads(request.data)
        length = len(body["messages"][1]["content"].partition("Ticket:\n")[2])
        replies = {
            "gate_verdict": {
                "score": length % 101,
                "keep": True,
                "reason": body["model"],
            },
            "qa_record": {
                "question": str(length),
                "answer": "Ask x@example.org",
                "summary": "s",
                "tags": ["t"],
            },
        }
        content = json.dumps(replies[body["response_format"]["json_schema"]["name"]])
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    model = create_live_model(
        ModelSettings("tiny", "http://models.example", batch_size=5, concurrency=3),
        fake_transport,
    )
    lengths = {
        key: len(context.strip()[:12000])
        for key, context in BruteForceDesk(made_up_tables).contexts.items()
    }
    scores = collect_rows(live_quality_scoring(spark, made_up_tables, model))
    assert {row["record_id"]: row["quality_score"] for row in scores} == {
        key: lengths[key] % 101 for key in lengths
    }
    assert {(row["quality_reason"], row["model"]) for row in scores} == {
        ("tiny", "tiny")
    }
    qa_rows = collect_rows(live_qa_generation(spark, made_up_tables, model))
    assert all(row["qa_question"] == str(lengths[row["record_id"]]) for row in qa_rows)
    outcomes = {(row["outcome"], row["qa_answer"], row["model"]) for row in qa_rows}
    assert outcomes == {("accepted", "Ask [EMAIL]", "tiny")}


def test_traces_respect_settings_file(spark, made_up_tables, tmp_path, configure):
    (tmp_path / "s.toml").write_text(
        "context_max_chars = 60\nquality.score_threshold = 0\ndocs.top_k = 1"
    )
    configure({SETTINGS_KEY: str(tmp_path / "s.toml")})
    rows = collect_rows(trace_incidents(spark, made_up_tables))
    assert all(row["quality_keep"] and len(row["ticket_context"]) <= 63 for row in rows)
    assert max(len(row["docs_chunks"]) for row in rows) == 1


@pytest.mark.parametrize(
    ("script", "requests"),
    [([503] * 3, 1), ([401], 1), ([400] * 99, 1), ([400] * 99, 15)],
)
def test_outage_raises_instead_of_returning_replies(server, script, requests):
    server.script = script
    with pytest.raises((urllib.error.HTTPError, RuntimeError)):
        server.endpoint([REQUEST] * requests)


def test_vllm_engine_receives_options_and_schema(monkeypatch):
    def make_fake_engine(**options):
        def chat(conversations, sampling, use_tqdm):
            outputs = (
                SimpleNamespace(text=(options, *pair))
                for pair in zip(conversations, sampling)
            )
            return [SimpleNamespace(outputs=[output]) for output in outputs]

        return SimpleNamespace(chat=chat)

    monkeypatch.setitem(
        sys.modules, "vllm", SimpleNamespace(LLM=make_fake_engine, SamplingParams=dict)
    )
    monkeypatch.setitem(
        sys.modules,
        "vllm.sampling_params",
        SimpleNamespace(StructuredOutputsParams=dict),
    )
    sampling = {
        "temperature": 0.5,
        "max_tokens": 9,
        "structured_outputs": {"json": REQUEST["response_schema"]},
    }
    assert load_engine("tiny", {"x": 1})([REQUEST]) == [
        ({"model": "tiny", "x": 1}, REQUEST["messages"], sampling)
    ]


def test_sentence_transformer_receives_whole_batches(monkeypatch):
    def make_fake_model(name):
        return SimpleNamespace(
            encode=lambda texts, batch_size, show_progress_bar: (
                name,
                texts,
                batch_size,
            )
        )

    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=make_fake_model),
    )
    assert load_sentence_transformer("tiny")(("a", "b")) == ("tiny", ["a", "b"], 2)


def encode_protobuf(*fields):
    """Encode (field number, small integer or bytes) pairs as a protobuf message."""

    def varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + varint(number // 128)
        )

    return b"".join(
        (
            varint(8 * tag) + varint(value)
            if isinstance(value, int)
            else varint(8 * tag + 2) + varint(len(value)) + value
        )
        for tag, value in fields
    )


@pytest.fixture
def onnx_file(tmp_path):
    """Write a single-node ONNX model that one-hot encodes tokens as unknown, "disk" or "quota"."""
    tokenizer = Tokenizer(
        models.WordLevel({"other": 0, "disk": 1, "quota": 2}, unk_token="other")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    node = encode_protobuf(
        (1, b"axes"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    weights = encode_protobuf(
        (1, 3), (1, 3), (2, 1), (8, b"axes"), (9, np.eye(3, dtype="<f4").tobytes())
    )
    graph = encode_protobuf(
        (1, node),
        (2, b"tiny"),
        (5, weights),
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"states", 1)),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(tmp_path / "model.onnx")


def test_onnx_encoder_does_not_truncate_long_text(onnx_file):
    assert load_onnx(onnx_file, window=4)(["disk " * 9 + "quota", "x"]).tolist() == [
        [0, 9, 1],
        [1, 0, 0],
    ]


def test_configured_encoder_embeds_chunks_and_titles(
    spark, made_up_tables, onnx_file, tmp_path, configure
):
    (tmp_path / "s.toml").write_text(f"docs.model = '{onnx_file}'")
    configure({SETTINGS_KEY: str(tmp_path / "s.toml")})
    rows = {
        row["item"]: row
        for row in collect_rows(neural_text_embedding(spark, made_up_tables))
    }
    tickets = collect_rows(
        spark.read.parquet(f"{made_up_tables}/ticket_records.parquet")
    )
    record_id = next(
        ticket["record_id"]
        for ticket in tickets
        if field(ticket, "short_description") == "disk quota"
    )
    assert {row["encoder"] for row in rows.values()} == {onnx_file}
    assert rows[str(record_id)]["embedding"] == pytest.approx([0, 0.5**0.5, 0.5**0.5])
    assert (
        np.dot(rows["a/z.md#0"]["embedding"], rows[str(record_id)]["embedding"]) > 0.99
    )


def test_fingerprint_depends_on_values_captured_by_loader():
    class Client:
        def __init__(self, name):
            self.options, self.owner = {"model": [name]}, self

        def __call__(self):
            return self

    def make_loaders(name):
        return (
            lambda: Client(name),
            lambda model_name=name: model_name,
            Client(name),
            Client(name).__call__,
        )

    small, small_repeat, large = (
        [BatchedModel(loader).fingerprint() for loader in make_loaders(name)]
        for name in ("s", "s", "l")
    )
    assert small == small_repeat and len({*small, *large}) == 8
