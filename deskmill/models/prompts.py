"""Prompts and JSON response schemas for each model stage."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.reuse import reusable
from deskmill.functions.text import trim_long
from deskmill.settings import ModelSettings

# Stage names used in the call log.
GATE, GATE_TRIAL, QA = "gate", "gate_trial", "qa"

TICKET_LABEL = "Ticket:\n"


def _response_schema(title: str, **properties: dict[str, Any]) -> dict[str, Any]:
    return {
        "title": title,
        "type": "object",
        "properties": properties,
        "required": list(properties),
    }


def _string_schema(max_length: int) -> dict[str, Any]:
    return {"type": "string", "minLength": 1, "maxLength": max_length}


GATE_SCHEMA = _response_schema(
    "gate_verdict",
    score={"type": "integer", "minimum": 0, "maximum": 100},
    keep={"type": "boolean"},
    reason=_string_schema(200),
)
QA_SCHEMA = _response_schema(
    "qa_record",
    question=_string_schema(800),
    answer=_string_schema(6400),
    summary=_string_schema(400),
    tags={"type": "array", "items": {"type": "string"}, "minItems": 1, "maxItems": 8},
)

_GATE_SYSTEM_PROMPT = "You decide which closed help-desk tickets would make good entries in a technical knowledge base."
_GATE_TASK_PROMPT = """\
Rate the ticket below by how much a reader with the same problem would learn from it. Add up points for:
- problem clarity, up to 30: exact messages, versions and circumstances are named;
- solution completeness, up to 40: the fix is spelled out and known to have worked;
- technical depth, up to 20: it goes into settings, commands or causes;
- reproducibility, up to 10: a stranger could repeat the steps.
Give points only for what is written down. Paperwork and tickets without a stated fix belong below 50.
{retired}Answer with only JSON: an object with "score" (a whole number from 0 to 100), "keep" (true from
{threshold} points up) and "reason" (one short sentence, at most 200 characters).

"""
_RETIRED_SYSTEMS_NOTE = "These systems are out of service: {names}. Give at most 30 points if one of them is the subject.\n"

_QA_SYSTEM_PROMPT = (
    "You write knowledge base entries from solved help-desk tickets. "
    "You report what the people in the ticket found, and you add no knowledge of your own."
)
_QA_TASK_PROMPT = """\
Write one entry from the ticket below. Answer with only JSON, without a code fence: an object with these keys.
- "question": what the requester would ask, in their own voice, with the symptom, the system and what they had
  tried. At most 800 characters.
- "answer": the fix that worked, first; then any attempt that failed, marked as such. Comments run from oldest to
  newest. Keep it as short as the fix allows, at most 6400 characters.
- "summary": problem and fix in one complete sentence of at most 400 characters.
- "tags": a list of 1 to 8 short technical terms that occur in the ticket.
Stay faithful to the ticket: every step and command must come from it. You cannot see its attachments, so leave
them out. Leave out personal data too: names, logins, e-mail addresses and personal folders.

"""
_DOCS_PREAMBLE = "Documentation that may be related. Use it to understand the ticket, but take no steps from it:\n"


def prompt_context(settings: ModelSettings) -> Column:
    """Return ``ticket_context`` for both prompts, trimmed and truncated to ``context_max_chars``."""
    return F.substring(
        trim_long(F.col("ticket_context")), 1, settings.context_max_chars
    )


def prompt_docs() -> Column:
    """Return the trimmed ``docs_context`` for the Q&A prompt."""
    return trim_long(F.col("docs_context"))


def _build_request(
    system_prompt: str,
    user_prompt: Column,
    temperature: float,
    max_tokens: int,
    schema: dict[str, Any],
) -> Column:
    prompts = {"system": F.lit(system_prompt), "user": user_prompt}
    messages = (
        F.struct(F.lit(role).alias("role"), text.alias("content"))
        for role, text in prompts.items()
    )
    return F.struct(
        F.array(*messages).alias("messages"),
        F.lit(float(temperature)).alias("temperature"),
        F.lit(max_tokens).alias("max_tokens"),
        F.lit(json.dumps(schema)).alias("response_schema"),
    )


@reusable
def gate_request(settings: ModelSettings) -> Column:
    """Build the ticket scoring request as a struct of messages, temperature, max_tokens and response_schema."""
    retired_note = (
        _RETIRED_SYSTEMS_NOTE.format(names=", ".join(settings.retired_systems))
        if settings.retired_systems
        else ""
    )
    instruction = _GATE_TASK_PROMPT.format(
        retired=retired_note, threshold=settings.threshold
    )
    user_prompt = F.concat(F.lit(instruction + TICKET_LABEL), prompt_context(settings))
    return _build_request(
        _GATE_SYSTEM_PROMPT,
        user_prompt,
        settings.gate_temperature,
        settings.gate_max_tokens,
        GATE_SCHEMA,
    )


@reusable
def qa_request(settings: ModelSettings) -> Column:
    """Build the Q&A generation request, including a documentation section only if any was retrieved."""
    docs = prompt_docs()
    docs_block = F.when(docs != "", F.concat(F.lit(_DOCS_PREAMBLE), docs, F.lit("\n")))
    user_prompt = F.concat_ws(
        "",
        F.lit(_QA_TASK_PROMPT),
        docs_block,
        F.lit(TICKET_LABEL),
        prompt_context(settings),
    )
    return _build_request(
        _QA_SYSTEM_PROMPT,
        user_prompt,
        settings.qa_temperature,
        settings.qa_max_tokens,
        QA_SCHEMA,
    )
