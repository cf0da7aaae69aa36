"""LLM backends for ``BatchedModel``, including a stub for dry runs."""

from __future__ import annotations

import json
import os
import random
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, BinaryIO

from deskmill.functions.words import ASCII_WORDS
from deskmill.models.chat import BatchedModel, Generate, Request
from deskmill.models.prompts import GATE_SCHEMA, TICKET_LABEL
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings

STUB_MODEL_NAME = "stand-in"

# Sends a request with a timeout and returns the response body, like ``urllib.request.urlopen``.
Transport = Callable[..., BinaryIO]

# The server rejected this specific request, for example because it exceeds the model's context length.
_REJECTED_STATUSES = (HTTPStatus.REQUEST_ENTITY_TOO_LARGE, HTTPStatus.BAD_REQUEST)
_RETRYABLE_STATUSES = (
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
    *range(500, 600),
)
_PROBE_MESSAGES = [
    {"role": "user", "content": "Reply with any object that fits the schema."}
]
_MAX_RETRY_AFTER_SECONDS = 600


def _sleep_with_jitter(seconds: float, error: Exception) -> None:
    """Sleep before a retry, honoring a longer Retry-After. Jitter keeps tasks from retrying simultaneously."""
    retry_after = (
        error.headers.get("Retry-After", "")
        if isinstance(error, urllib.error.HTTPError)
        else ""
    )
    if retry_after.isdecimal():
        seconds = max(seconds, min(int(retry_after), _MAX_RETRY_AFTER_SECONDS))
    time.sleep(seconds * random.uniform(1, 1.5))


@dataclass(frozen=True)
class ChatEndpoint:
    """A server with the common ``/v1/chat/completions`` interface. A batch is sent as concurrent requests.

    The key, if the server wants one, is read on the executors from the variable OPENAI_API_KEY. A request that
    the server refuses has no reply. A server that stays away, denies access or refuses even the shortest chat fails
    the task, so that an outage isn't blamed on the tickets. ``transport`` replaces plain HTTP, say to sign calls.
    """

    base_url: str
    model: str
    timeout_seconds: float = 600
    pauses_seconds: tuple[float, ...] = (1, 4, 15, 60)
    transport: Transport | None = None

    def __call__(self, requests: Sequence[Request]) -> list[str | None]:
        with ThreadPoolExecutor(len(requests)) as pool:
            replies = list(pool.map(self._complete, requests))
        if (
            set(replies) == {None}
            and self._complete({**requests[0], "messages": _PROBE_MESSAGES}) is None
        ):
            raise RuntimeError(
                f"{self.base_url} refuses even the shortest chat; check the model and its token limits."
            )
        return replies

    def _complete(self, request: Request) -> str | None:
        for backoff_seconds in self.pauses_seconds:
            try:
                return self._post(request)
            except (OSError, HTTPException, json.JSONDecodeError) as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in _RETRYABLE_STATUSES
                ):
                    raise
                _sleep_with_jitter(backoff_seconds, error)
        return self._post(request)

    def _post(self, request: Request) -> str | None:
        body = {"model": self.model, **request}
        schema = json.loads(body.pop("response_schema"))
        body["response_format"] = {
            "type": "json_schema",
            "json_schema": {"name": schema["title"], "schema": schema},
        }
        url = self.base_url.rstrip("/").removesuffix("/v1") + "/v1/chat/completions"
        http_request = urllib.request.Request(url, json.dumps(body).encode())
        http_request.add_header("Content-Type", "application/json")
        if api_key := os.environ.get("OPENAI_API_KEY"):
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with (self.transport or urllib.request.urlopen)(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"].get("content")
        except urllib.error.HTTPError as error:
            if error.code in _REJECTED_STATUSES:
                return None
            raise


def load_engine(model: str, options: Mapping[str, Any]) -> Generate:
    """Load a model onto the task's GPUs. Requires the optional vllm package on the executors."""
    from vllm import LLM, SamplingParams
    from vllm.sampling_params import StructuredOutputsParams

    engine = LLM(model=model, **options)

    def generate(requests: Sequence[Request]) -> list[str | None]:
        sampling_params = [
            SamplingParams(
                temperature=request["temperature"],
                max_tokens=request["max_tokens"],
                structured_outputs=StructuredOutputsParams(
                    json=request["response_schema"]
                ),
            )
            for request in requests
        ]
        results = engine.chat(
            [request["messages"] for request in requests],
            sampling_params,
            use_tqdm=False,
        )
        return [result.outputs[0].text for result in results]

    return generate


def load_stand_in() -> Generate:
    """Return a heuristic stub model for end-to-end dry runs with no inference cost.

    The stub scores a ticket by its distinct word count and uses its title and last section as the Q&A pair.
    """
    gate_schema = json.dumps(GATE_SCHEMA)
    threshold = DEFAULT_SETTINGS.threshold
    title_pattern = re.compile("^Issue: (.*)", re.MULTILINE)

    def build_reply(request: Request) -> dict[str, object]:
        context = request["messages"][-1]["content"].partition(TICKET_LABEL)[2]
        if request["response_schema"] == gate_schema:
            word_count = len(set(ASCII_WORDS.spaced(context).split()))
            return {
                "score": min(word_count, 100),
                "keep": word_count >= threshold,
                "reason": f"{word_count} words",
            }
        title = (
            match[1]
            if (match := title_pattern.search(context))
            else context.partition("\n")[0]
        )
        tags = sorted(
            set(ASCII_WORDS.spaced(title).decode().split()),
            key=lambda tag: (-len(tag), tag),
        )[:3]
        return {
            "question": title,
            "answer": context.rpartition("\n\n")[2],
            "summary": title,
            "tags": tags,
        }

    return lambda requests: [
        json.dumps(build_reply(request), separators=(",", ":")) for request in requests
    ]


def create_live_model(
    settings: ModelSettings, transport: Transport | None = None
) -> BatchedModel:
    """Create the configured model, backed by a remote ``endpoint``, an engine loaded on the executors, or the stub."""
    if not settings.model_source:
        raise ValueError(
            f"Set model_source to a model's name, or to {STUB_MODEL_NAME!r} for a rehearsal."
        )
    if settings.model_source == STUB_MODEL_NAME:
        load = load_stand_in
    elif settings.endpoint:
        load = partial(
            ChatEndpoint, settings.endpoint, settings.model_source, transport=transport
        )
    else:
        load = partial(
            load_engine, settings.model_source, dict(settings.engine_options)
        )
    return BatchedModel(
        load, settings.batch_size, settings.concurrency, settings.model_source
    )
