"""Access to a help desk's tables, and the defaults shared by the queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskmill.models.chat import RecordedModel
from deskmill.models.encoders import WordVectorEncoder
from deskmill.operators.context import with_context
from deskmill.operators.grounding import Documentation
from deskmill.operators.records import parse_lines
from deskmill.operators.rules import RuleSet, load_rule_sets, pick_rule_set
from deskmill.operators.synthesis import with_gate, with_input_for_model, with_qa
from deskmill.operators.tickets import with_only_fields
from deskmill.plans.index import DocsIndex, embed_pages, load_documentation, read_pages
from deskmill.plans.synthesize import SynthesisRun
from deskmill.session import new_scratch_path
from deskmill.settings import DEFAULT_SETTINGS, ModelSettings
from deskmill.sources.shards import load_shard_lines
from deskmill.sources.tables import read_table, table_path

# Spark config key for the path to a TOML file of model settings for the queries.
SETTINGS_KEY = "spark.deskmill.settings"


class Desk:
    """Query context for a folder of ``schemas.TABLES``. The model replays replies; the encoder uses word vectors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def scratch(self, purpose: str) -> str:
        """Return a new scratch path for job output on the cluster's shared storage."""
        return new_scratch_path(self.spark, purpose)

    @cached_property
    def settings(self) -> ModelSettings:
        path = self.spark.conf.get(SETTINGS_KEY, None)
        return ModelSettings.from_toml(path) if path else DEFAULT_SETTINGS

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table("ticket_records")

    @cached_property
    def titles(self) -> DataFrame:
        return self.tickets.select("record_id", "incident_fields.short_description")

    @cached_property
    def lines(self) -> DataFrame:
        """Lines from the completed shards."""
        return load_shard_lines(self.spark, self.table("shard_lines"))

    @cached_property
    def records(self) -> DataFrame:
        return parse_lines(self.lines)

    @cached_property
    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.table("doc_files"))

    @cached_property
    def rule_sets(self) -> dict[str, RuleSet]:
        return load_rule_sets(self.table("filter_rules"))

    def rules(self, name: str = "standard") -> RuleSet:
        return pick_rule_set(self.rule_sets, name)

    @cached_property
    def model(self) -> RecordedModel:
        return RecordedModel(self.table("model_replies"))

    @cached_property
    def encoder(self) -> WordVectorEncoder:
        return WordVectorEncoder(self.table("word_vectors"))

    @cached_property
    def handbook(self) -> Documentation | None:
        return load_documentation(
            self.spark, table_path(self.folder, "handbook_chunks"), self.encoder
        )

    @cached_property
    def gated(self) -> DataFrame:
        """Tickets with their quality gate results."""
        return with_gate(
            with_input_for_model(self.tickets, self.model, self.settings),
            self.model,
            self.settings,
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Tickets that pass the gate, with their titles and contexts. No context is built for rejected tickets."""
        scored_df = with_gate(with_only_fields(self.tickets), self.model, self.settings)
        passed_df = scored_df.filter("quality_keep").select(
            "*", "incident_fields.short_description"
        )
        return with_context(passed_df, self.settings.context_max_chars)

    @cached_property
    def answered(self) -> DataFrame:
        """Tickets after the gate and Q&A stages, without documentation context."""
        return with_qa(self.gated, self.model, self.settings)

    @cached_property
    def doc_chunks(self) -> DataFrame:
        """Chunks of the documentation tree, with IDs and embeddings."""
        return embed_pages(self.pages, self.encoder).rows

    def synthesis(
        self, docs: Documentation | None = None, state: str | None = None
    ) -> SynthesisRun:
        """Create a synthesis run that replays the recorded replies."""
        return SynthesisRun(self.spark, self.model, self.settings, docs, state)

    def stored_index(self) -> DocsIndex:
        """Build and persist a new index of the documentation tree."""
        index = DocsIndex(self.spark, self.scratch("docs-index"), self.encoder)
        index.build(self.table("doc_files"))
        return index
