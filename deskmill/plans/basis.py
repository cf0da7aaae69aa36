"""Fingerprints of each model stage's inputs other than the ticket, so that an output never mixes configurations."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from deskmill.locations import Location
from deskmill.models.chat import ChatModel
from deskmill.models.prompts import gate_request, qa_request
from deskmill.operators.grounding import Documentation
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sources.tables import literal_rows


@dataclass
class ModelSetup:
    """A model with its settings and documentation."""

    spark: SparkSession
    model: ChatModel
    settings: ModelSettings
    docs: Documentation | None

    @cached_property
    def gate(self) -> str:
        """Fingerprint of the gate stage, excluding the threshold so that regating can reuse scores.

        The threshold appears in the prompt, but scores remain comparable across thresholds.
        """
        return self._digest(
            gate_request(replace(self.settings, threshold=DEFAULT_SETTINGS.threshold))
        )

    @cached_property
    def qa(self) -> str:
        grounding = (self.docs.fingerprint(), self.settings.top_k) if self.docs else ()
        return self._digest(qa_request(self.settings), *grounding)

    def claim(self, folder: str, *, has_results: bool) -> None:
        """Record the fingerprints and threshold in ``folder``. Raise if its existing results used different ones."""
        marker = Location(self.spark, f"{folder}/_BASIS")
        fingerprint = f"{self.gate} {self.qa} {self.settings.threshold}"
        if not has_results:
            marker.write_text(fingerprint)
        elif marker.read_text() != fingerprint:
            raise ValueError(
                f"{folder} holds results of another model, prompt or threshold; name a new output."
            )

    def _digest(self, request: Column, *extra_parts: object) -> str:
        dummy_df = literal_rows(
            self.spark, [("-", "-")], "ticket_context string, docs_context string"
        )
        parts = (
            self.model.fingerprint(),
            dummy_df.select(F.to_json(request)).first()[0],
            self.settings.context_max_chars,
        )
        return hashlib.sha256(repr((*parts, *extra_parts)).encode()).hexdigest()
