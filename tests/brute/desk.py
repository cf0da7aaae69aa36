"""In-memory reference implementation: loads Parquet tables as Python lists and caches shared intermediate results."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.brute import text
from tests.brute.text import as_text, field, first_non_empty, tidy

RULE_FIELDS = "opened_at state close_code contact_type short_description category u_resource assignment_group".split()
SUMMARY_FIELDS = (
    "state category subcategory u_resource short_description close_code".split()
)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def flatten_ticket(ticket):
    number = first_non_empty(
        ticket, "incident_fields.number", "metadata.incident_number"
    )
    sys_id = first_non_empty(ticket, "incident_fields.sys_id", "metadata.sys_id")
    return (
        tidy(ticket.get("source_path")),
        tidy(number),
        tidy(sys_id),
        *(field(ticket, n) for n in SUMMARY_FIELDS),
    )


class BruteForceDesk:
    def __init__(self, data_dir):
        self.table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )

    @property
    def tickets(self):
        return self.table("ticket_records")

    @cached_property
    def contexts(self):
        return {ticket["record_id"]: text.context(ticket) for ticket in self.tickets}

    @cached_property
    def files(self):
        """Return the .json file rows with their parsed content added as ``value``."""
        rows = self.table("ticket_files")
        return [
            row | {"value": text.parse_strict_json(row["content"])}
            for row in rows
            if row["path"].endswith(".json")
        ]

    @cached_property
    def exported(self):
        return [
            file["value"] | {"source_path": file["path"]}
            for file in self.files
            if type(file["value"]) is dict
        ]

    @cached_property
    def records(self):
        """Return (shard, line number, parsed object) for each JSONL record, in file order."""
        lines = sorted(tuple(row.values()) for row in self.table("shard_lines"))
        parsed = (
            (shard, line_number, text.parse_strict_json(line.strip()))
            for shard, line_number, line in lines
        )
        return [
            row
            for row in parsed
            if re.search(r"\.jsonl(\.gz)?\Z", row[0]) and type(row[2]) is dict
        ]

    @cached_property
    def records_by_number(self):
        paths = (
            "incident_fields.number",
            "metadata.incident_number",
            "incident_number",
        )
        return group_by(
            self.records, lambda record: first_non_empty(record[2], *paths).strip()
        ) | {"": []}

    @cached_property
    def rule_sets(self):
        return group_by(self.table("filter_rules"), lambda rule: rule["rule_set"])

    def reasons(self, ticket, rule_set="standard"):
        failed_fields = []
        for name in RULE_FIELDS:
            rules = [
                rule
                for rule in self.rule_sets.get(rule_set, [])
                if rule["field_name"] == name
            ]
            rules_by_kind = group_by(
                rules, lambda rule: tidy(rule["rule_value"]) and rule["kind"]
            )
            allowed, denied, patterns, minimums = (
                [tidy(rule["rule_value"]) for rule in rules_by_kind.get(kind, [])]
                for kind in ("allow", "deny", "pattern", "min")
            )
            allowed = (
                ["closed", "resolved"] if name == "state" and not rules else allowed
            )
            value = field(ticket, name)
            if (
                (
                    (allowed or name == "state")
                    and value.lower() not in map(str.lower, allowed)
                )
                or value.lower() in map(str.lower, denied)
                or any(
                    value and re.search(pattern, value, re.IGNORECASE)
                    for pattern in patterns
                )
                or any(value < minimum for minimum in minimums)
            ):
                failed_fields.append(name)
        return failed_fields

    @cached_property
    def calls(self):
        """Return model calls deduplicated by ``reply_id``, oldest first."""
        calls_by_id = {row["reply_id"]: row for row in self.table("model_replies")}
        return sorted(
            calls_by_id.values(),
            key=lambda call: (call["replied_at"], call["reply_id"]),
        )

    @cached_property
    def calls_by_ticket(self):
        calls_with_path = (
            call for call in self.calls if call["source_path"] is not None
        )
        return group_by(
            calls_with_path, lambda call: (call["source_path"], call["stage"])
        )

    def calls_about(self, ticket, stage):
        return self.calls_by_ticket.get((as_text(ticket.get("source_path")), stage), [])

    def reply(self, ticket, stage):
        calls = self.calls_about(ticket, stage)
        return calls[-1]["generated_text"] if calls else None

    def gate(self, ticket):
        return text.parse_gate_reply(self.reply(ticket, "gate"))

    def qa_fate(self, ticket):
        parsed, question, answer, *_ = text.parse_qa_reply(self.reply(ticket, "qa"))
        if not parsed:
            return "qa_unparsed" if self.calls_about(ticket, "qa") else "qa_missing"
        return "accepted" if question and answer else "qa_blank"

    def outcome(self, ticket):
        if not self.gate(ticket)[1]:
            return "gate_rejected"
        return "accepted" if self.qa_fate(ticket) == "accepted" else "qa_failed"

    def accepted(self, tickets, score_range=range(70, 101)):
        rows = []
        for ticket in tickets:
            score, _, reason, _ = self.gate(ticket)
            if score in score_range and self.qa_fate(ticket) == "accepted":
                *metadata, title, close_code = flatten_ticket(ticket)
                _, *texts, tags, _ = text.parse_qa_reply(self.reply(ticket, "qa"))
                title, reason, *texts = map(text.redacted, [title, reason, *texts])
                rows.append((*metadata, title, close_code, *texts, tags, reason))
        return rows

    def rejected(self, tickets, threshold=70):
        gate_results = (
            (flatten_ticket(ticket)[0], *self.gate(ticket)) for ticket in tickets
        )
        return [
            (path, score, reason, raw)
            for path, score, _, reason, raw in gate_results
            if score < threshold
        ]

    @cached_property
    def _weights(self):
        return {
            row["word"]: np.array(row["weights"]) for row in self.table("word_vectors")
        }

    def known_vectors(self, content):
        words = re.findall("[a-z0-9]+", (content or "").lower())
        return [self._weights[word] for word in words if word in self._weights]

    def embed(self, content):
        total = sum(self.known_vectors(content))
        return (
            (total / np.linalg.norm(total)).astype(np.float32).tolist()
            if np.any(total)
            else None
        )

    @cached_property
    def pages(self):
        return list(
            filter(
                None,
                (
                    text.parse_page(row["path"], row["content"])
                    for row in self.table("doc_files")
                ),
            )
        )

    @cached_property
    def index(self):
        columns = ("path", "position", "url", "page_title", "section_heading", "text")
        pages = sorted(self.pages, key=lambda page: page[0].split("/"))
        chunks = (
            dict(zip(columns, chunk)) for page in pages for chunk in text.chunks(*page)
        )
        return [
            {"chunk_id": n, **chunk, "embedding": self.embed(chunk["text"])}
            for n, chunk in enumerate(chunks)
        ]

    @cached_property
    def refreshed(self):
        """Apply all document changes and return each chunk with its embedding and source change ID appended."""
        docs = {row["path"]: (row["content"], None) for row in self.table("doc_files")}
        for change in sorted(
            self.table("doc_changes"),
            key=lambda row: (row["changed_at"], row["change_id"]),
        ):
            docs[change["path"]] = (
                None if change["is_deleted"] else change["content"],
                change["change_id"],
            )
        pages = (
            (text.parse_page(path, content), change_id)
            for path, (content, change_id) in docs.items()
        )
        chunks = (
            (chunk, change_id)
            for page, change_id in pages
            if page
            for chunk in text.chunks(*page)
        )
        return [
            (*chunk, self.embed(chunk[-1]), change_id) for chunk, change_id in chunks
        ]

    def searcher(self, chunks):
        """Build a brute-force search function that returns the top three (chunk, score) pairs for a ticket."""
        chunks = sorted(
            (chunk for chunk in chunks if chunk["embedding"]),
            key=lambda chunk: chunk["chunk_id"],
        )
        matrix = np.array([chunk["embedding"] for chunk in chunks])

        @cache
        def search_by_title(title):
            if not chunks or not (query := self.embed(title)):
                return []
            scores = (matrix * query).sum(axis=1).round(6)
            return [
                (chunks[index], float(scores[index]))
                for index in np.argsort(-scores, kind="stable")[:3]
            ]

        return lambda ticket: search_by_title(field(ticket, "short_description"))

    @cached_property
    def in_handbook(self):
        return self.searcher(self.table("handbook_chunks"))

    @cached_property
    def in_index(self):
        return self.searcher(self.index)

    def docs_context(self, ticket):
        chunks = [chunk for chunk, _ in self.in_handbook(ticket)]
        headings = [
            "{page_title} — {section_heading}".format(**chunk) for chunk in chunks
        ]
        return (
            "\n\n---\n\n".join(
                f"[{h}]\n{chunk['text']:.1000}" for h, chunk in zip(headings, chunks)
            ),
            headings,
        )
