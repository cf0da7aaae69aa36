"""The two model stages, quality gate and Q&A generation, and the dataset rows they produce.

The stages only add columns, and rows excluded from a stage pass through without a model call, so a replayed run
can execute as a single query plan. With a live model, each stage's results must be materialized before anything
else reads them, as ``plans.synthesize``, ``plans.queue`` and ``checkpoint_gate`` do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.pii import redact, redact_texts
from deskmill.functions.reuse import reusable
from deskmill.models.chat import ChatModel
from deskmill.models.prompts import GATE, QA, gate_request, qa_request
from deskmill.operators.columns import Step, with_steps
from deskmill.operators.context import with_context
from deskmill.operators.grounding import Documentation, with_docs_context
from deskmill.operators.replies import with_gate_scores, with_qa_fields
from deskmill.operators.tickets import select_for_output, with_flat_fields
from deskmill.schemas import ACCEPTED_COLUMNS, FLAT_COLUMNS
from deskmill.session import reliable_checkpoint
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings

# The dataset's free-text columns to redact. Tags are not redacted.
REDACTED_COLUMNS = (
    "short_description",
    "qa_question",
    "qa_answer",
    "qa_summary",
    "quality_reason",
)


def with_model_input(
    tickets: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the input columns for the model stages: the flattened fields and ``ticket_context``."""
    output_columns = dict.fromkeys([*tickets.columns, *FLAT_COLUMNS, "ticket_context"])
    return with_context(with_flat_fields(tickets), settings.context_max_chars).select(
        *output_columns
    )


def with_input_for_model(
    tickets: DataFrame, model: ChatModel, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like ``with_model_input``, but omit the context if the model won't read it. Use when nothing else needs it."""
    return (
        with_model_input(tickets, settings)
        if model.reads_requests
        else with_flat_fields(tickets)
    )


def with_gate(
    inputs: DataFrame,
    model: ChatModel,
    settings: ModelSettings = DEFAULT_SETTINGS,
    *,
    where: Column | None = None,
    stage: str = GATE,
) -> DataFrame:
    """Score the inputs with the model, adding the ``quality_*`` columns, ``gate_replied`` and ``gate_reply_id``."""
    replies = model.answer(inputs, stage, gate_request(settings), where)
    scored_df = with_gate_scores(replies, settings.threshold).drop("generated_text")
    return scored_df.withColumnsRenamed(
        {"replied": "gate_replied", "reply_id": "gate_reply_id"}
    )


def checkpoint_gate(gated: DataFrame, model: ChatModel) -> DataFrame:
    """Checkpoint a live model's gate results before Q&A generation.

    A task running both stages would hold two copies of the model and repeat its gate calls if generation failed.
    """
    return reliable_checkpoint(gated) if model.reads_requests else gated


def with_qa(
    gated: DataFrame,
    model: ChatModel,
    settings: ModelSettings = DEFAULT_SETTINGS,
    docs: Documentation | None = None,
    *,
    where: Column | None = None,
) -> DataFrame:
    """Generate Q&A for records matching ``where`` (default: those that passed the gate), adding the ``qa_*`` columns.

    Documentation is retrieved for the same records, unless ``docs_context`` already exists.
    """
    where = F.col("quality_keep") if where is None else where
    if "docs_context" not in gated.columns:
        gated = with_docs_context(
            gated, docs, settings.top_k, F.when(where, F.col("short_description"))
        )
    replies = model.answer(gated, QA, qa_request(settings), where)
    return (
        with_qa_fields(replies)
        .drop("generated_text", "reply_id")
        .withColumnRenamed("replied", "qa_replied")
    )


def needs_retry(model: ChatModel, replied_column: str) -> Column:
    """Return whether to retry a call, based on ``replied_column``. Always false when replaying a completed log."""
    return ~F.col(replied_column) if model.may_answer_later else F.lit(False)


@reusable
def qa_failure() -> Column:
    """Return the Q&A failure reason: 'qa_missing', 'qa_unparsed', 'qa_blank', or null on success."""
    return (
        F.when(~F.col("qa_replied"), "qa_missing")
        .when(~F.col("qa_parse_ok"), "qa_unparsed")
        .when((F.col("qa_question") == "") | (F.col("qa_answer") == ""), "qa_blank")
    )


@reusable
def outcome() -> Column:
    """Return a record's status after both stages: 'gate_rejected', 'qa_failed' or 'accepted'."""
    failed = qa_failure().isNotNull()
    return (
        F.when(~F.col("quality_keep"), "gate_rejected")
        .when(failed, "qa_failed")
        .otherwise("accepted")
    )


@reusable
def _redaction_steps() -> tuple[Step, ...]:
    return (
        {"_redacted": redact_texts(F.array(*REDACTED_COLUMNS))},
        {
            name: F.col("_redacted")[index]
            for index, name in enumerate(REDACTED_COLUMNS)
        },
    )


def with_redaction(df: DataFrame) -> DataFrame:
    """Replace the dataset's free-text columns with their redacted values."""
    return with_steps(df, _redaction_steps())


def accepted_rows(answered: DataFrame) -> DataFrame:
    """Return the final dataset: records that passed the gate and have valid Q&A, redacted, without the raw ticket."""
    return select_for_output(
        with_redaction(answered.filter(outcome() == "accepted")), *ACCEPTED_COLUMNS
    )


def rejected_rows(gated: DataFrame, *, redacted: bool = False) -> DataFrame:
    """Return the records rejected by the gate. The reason and raw reply are redacted only if ``redacted`` is set."""
    df = select_for_output(
        gated.filter("NOT quality_keep"),
        "source_path",
        "quality_score",
        "quality_reason",
        "quality_raw",
    )
    return (
        df.withColumns(
            {name: redact(name) for name in ("quality_reason", "quality_raw")}
        )
        if redacted
        else df
    )
