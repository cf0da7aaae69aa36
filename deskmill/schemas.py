"""Schema definitions for the input tables and output datasets."""

from __future__ import annotations


def string_struct(*names: str) -> str:
    """Return the DDL type of a struct whose fields are all strings."""
    return f"struct<{', '.join(f'{name}: string' for name in names)}>"


METADATA = string_struct("incident_number", "sys_id")
INCIDENT_FIELDS = string_struct(
    "number",
    "sys_id",
    "state",
    "active",
    "priority",
    "opened_at",
    "closed_at",
    "sys_updated_on",
    "sys_created_by",
    "assigned_to",
    "assignment_group",
    "contact_type",
    "category",
    "subcategory",
    "u_resource",
    "u_user_category",
    "short_description",
    "description",
    "close_code",
    "close_notes",
)
THREADS = ("customer_facing_comments", "internal_work_notes")
_THREAD_SCHEMA = f"array<{string_struct('created_by', 'text')}>"
DISCUSSIONS = f"struct<{', '.join(f'{name}: {_THREAD_SCHEMA}' for name in THREADS)}>"

# The nested struct columns of a ticket. A tickets DataFrame also has a unique record_id and a source_path.
TICKET_BLOCKS = {
    "metadata": METADATA,
    "incident_fields": INCIDENT_FIELDS,
    "discussions": DISCUSSIONS,
}

TABLES = {
    "ticket_files": "path string, modified_at timestamp, content string",
    "ticket_records": (
        "record_id bigint, source_path string, loaded_at timestamp, "
        f"metadata {METADATA}, incident_fields {INCIDENT_FIELDS}, discussions {DISCUSSIONS}"
    ),
    "shard_lines": "shard string, line_no bigint, line string",
    "model_replies": (
        "reply_id bigint, source_path string, stage string, replied_at timestamp, "
        "finish_reason string, completion_tokens int, generated_text string"
    ),
    "doc_files": "path string, content string",
    "doc_changes": "change_id bigint, path string, changed_at timestamp, is_deleted boolean, content string",
    "incident_lookups": "lookup_id bigint, incident_number string, force_qa boolean",
    "handbook_chunks": (
        "chunk_id bigint, path string, url string, page_title string, section_heading string, text string, "
        "embedding array<float>"
    ),
    "word_vectors": "word string, weights array<float>",
    "filter_rules": "rule_set string, field_name string, kind string, rule_value string",
    "saved_searches": "search_id bigint, query_text string",
}

# The incident fields that describe a ticket in lists, searches and the dataset.
SUMMARY_FIELDS = (
    "state",
    "category",
    "subcategory",
    "u_resource",
    "short_description",
    "close_code",
)
TEXT_FIELDS = ("short_description", "description", "close_notes")
# The incident fields that the model stages read.
MODEL_FIELDS = (
    "number",
    "sys_id",
    *SUMMARY_FIELDS,
    "u_user_category",
    "description",
    "close_notes",
)

FLAT_COLUMNS = ("source_path", "incident_number", "sys_id", *SUMMARY_FIELDS)
GATE_COLUMNS = ("quality_score", "quality_keep", "quality_reason", "quality_raw")
QA_COLUMNS = (
    "qa_parse_ok",
    "qa_question",
    "qa_answer",
    "qa_summary",
    "qa_tags",
    "qa_raw",
)
# All columns needed to build the accepted and rejected outputs.
RESULT_COLUMNS = (*FLAT_COLUMNS, *GATE_COLUMNS, *QA_COLUMNS, "qa_replied")
CHUNK_COLUMNS = ("path", "position", "url", "page_title", "section_heading", "text")

ACCEPTED_COLUMNS = (
    *FLAT_COLUMNS,
    "qa_question",
    "qa_answer",
    "qa_summary",
    "qa_tags",
    "quality_reason",
)
ACCEPTED_SCHEMA = ", ".join(
    f"{name} {'array<string>' if name == 'qa_tags' else 'string'}"
    for name in ACCEPTED_COLUMNS
)
REJECTED_SCHEMA = (
    "source_path string, quality_score int, quality_reason string, quality_raw string"
)
