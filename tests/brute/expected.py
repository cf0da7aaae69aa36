"""Compute the expected rows for every query with an exact result. Each public function is named after its query."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise, product
from statistics import fmean, median_low

from tests.brute import text
from tests.brute.desk import RULE_FIELDS, SUMMARY_FIELDS, flatten_ticket, group_by
from tests.brute.text import THREADS, get_nested, field, first_non_empty, items, tidy

_FREE_TEXT_FIELDS = ("short_description", "description", "close_notes")
_GENERATED_COLUMNS = (
    "qa_question",
    "qa_answer",
    "qa_summary",
    "qa_tags",
    "quality_reason",
)


def _mean(values):
    return fmean(values) if values else None


def _group_by_field(tickets, name="category"):
    return group_by(tickets, lambda ticket: field(ticket, name).lower()).items()


def _most_common(values, count):
    return sorted(Counter(values).items(), key=lambda pair: (-pair[1], pair[0]))[:count]


def _agreement_counts(pairs):
    return len(pairs), *(pairs.count(case) for case in product((True, False), repeat=2))


def _truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def _list_lengths(ticket):
    return [
        len(items(get_nested(ticket, path)))
        for path in (*(f"discussions.{name}" for name in THREADS), "attachments")
    ]


def scan_ticket_files(desk):
    names = (
        "number",
        "sys_id",
        "state",
        "opened_at",
        "short_description",
        "description",
    )
    return [
        (t["source_path"], *(field(t, name) for name in names), *_list_lengths(t))
        for t in desk.exported
    ]


def quarantine_bad_files(desk):
    for file in desk.files:
        if file["content"] is None:
            yield file["path"], "unreadable", None
        elif type(file["value"]) is not dict:
            yield file["path"], (
                "invalid_json" if file["value"] is text.INVALID_JSON else "not_object"
            ), len(file["content"])


def _conversion_counts(desk, files):
    failures = [
        bool(desk.reasons(file["value"]))
        for file in files
        if type(file["value"]) is dict
    ]
    return (
        len(files),
        len(files) - len(failures),
        failures.count(True),
        failures.count(False),
    )


def convert_summary(desk):
    return [_conversion_counts(desk, desk.files)]


def stream_convert_progress(desk):
    files_by_hour = group_by(
        desk.files, lambda file: _truncate_to_hour(file["modified_at"])
    )
    return [
        (hour, *_conversion_counts(desk, files))
        for hour, files in files_by_hour.items()
    ]


def convert_ticket_export(desk):
    for ticket in desk.exported:
        if not desk.reasons(ticket):
            record = {
                key: value for key, value in ticket.items() if key != "attachments"
            }
            summary = (
                field(record, "number"),
                field(record, "short_description"),
                _list_lengths(record)[0],
            )
            yield record["source_path"], *summary, sorted(record), json.dumps(record)


def stream_convert_export(desk):
    return convert_ticket_export(desk)


def repack_export_with_attachments(desk):
    for ticket in desk.exported:
        if not desk.reasons(ticket, "lenient"):
            row = ticket | {"source_path": "/data/export/" + ticket["source_path"]}
            names = [
                get_nested(attachment, "file_name")
                for attachment in items(row.get("attachments"))
            ]
            yield row["source_path"], sorted(row), len(names), [
                n for n in names if type(n) is str
            ], json.dumps(row)


def export_field_profile(desk):
    types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    occurrences = [
        (
            (block, key, types.get(type(value), "null")),
            type(value) is str and not value.strip(),
            file["modified_at"],
        )
        for file in desk.files
        for block in ("top", "metadata", "incident_fields", "discussions")
        if type(
            members := (
                file["value"] if block == "top" else get_nested(file["value"], block)
            )
        )
        is dict
        for key, value in members.items()
    ]
    for key, rows in group_by(occurrences, lambda row: row[0]).items():
        yield *key, len(rows), sum(row[1] for row in rows), min(
            row[2] for row in rows
        ).date()


def export_file_outcomes(desk):
    results = {row["path"]: ("ignored", "", None) for row in desk.table("ticket_files")}
    results |= {
        path: ("parse_error", reason, None)
        for path, reason, _ in quarantine_bad_files(desk)
    }
    for ticket in desk.exported:
        (score, _, reason, _), outcome = desk.gate(ticket), desk.outcome(ticket)
        detail = {
            "gate_rejected": reason,
            "qa_failed": desk.qa_fate(ticket),
            "accepted": "",
        }[outcome]
        violations = ",".join(desk.reasons(ticket))
        results[ticket["source_path"]] = (
            ("filtered", violations, None) if violations else (outcome, detail, score)
        )
    return [(path, *result) for path, result in results.items()]


def export_funnel_by_month(desk):
    def group_key(ticket):
        month = re.match("[0-9]{4}-[0-9]{2}", field(ticket, "opened_at"))
        return month[0] if month else "unknown", field(ticket, "category").lower()

    for key, tickets in group_by(desk.exported, group_key).items():
        results = [
            desk.outcome(ticket) for ticket in tickets if not desk.reasons(ticket)
        ]
        accepted = results.count("accepted")
        yield *key, len(tickets), len(results), accepted + results.count(
            "qa_failed"
        ), accepted, accepted / len(tickets)


def upsert_ticket_archive(desk):
    versions = [
        (field(t, "sys_updated_on"), 0, t["record_id"], t) for t in desk.tickets
    ]
    versions += [
        (field(t, "sys_updated_on"), 1, t["source_path"], t) for t in desk.exported
    ]
    for sys_id, candidates in group_by(
        versions, lambda version: flatten_ticket(version[3])[2]
    ).items():
        updated_on, from_export, _, ticket = max(
            candidates, key=lambda version: version[:3]
        )
        change_type = (
            "inserted"
            if all(version[1] for version in candidates)
            else ("unchanged", "updated")[from_export]
        )
        if sys_id:
            origin = "export" if from_export else "archive"
            yield sys_id, origin, ticket["source_path"], field(
                ticket, "state"
            ), updated_on, change_type


def rule_rejection_reasons(desk):
    return [
        (ticket["record_id"], not desk.reasons(ticket), desk.reasons(ticket))
        for ticket in desk.tickets
    ]


def rule_hit_counts(desk):
    for rule_set in desk.rule_sets:
        ticket_reasons = [desk.reasons(ticket, rule_set) for ticket in desk.tickets]
        for name in RULE_FIELDS:
            yield rule_set, name, sum(
                name in reasons for reasons in ticket_reasons
            ), ticket_reasons.count([name])


def compare_rule_sets(desk):
    for rule_set, (category, tickets) in product(
        desk.rule_sets, _group_by_field(desk.tickets)
    ):
        decisions = [
            (not desk.reasons(ticket, rule_set), not desk.reasons(ticket))
            for ticket in tickets
        ]
        total, passed_both, candidate_only, standard_only, _ = _agreement_counts(
            decisions
        )
        yield rule_set, category, total, passed_both + candidate_only, candidate_only, standard_only


def title_pattern_hits(desk):
    titles = list(
        filter(None, (field(ticket, "short_description") for ticket in desk.tickets))
    )
    for rule_set, rules in desk.rule_sets.items():
        for pattern in {
            tidy(rule["rule_value"]) for rule in rules if rule["kind"] == "pattern"
        } - {""}:
            matched = list(filter(re.compile(pattern, re.IGNORECASE).search, titles))
            yield rule_set, pattern, len(matched), [
                title for title, _ in _most_common(matched, 3)
            ]


def requester_yield(desk):
    for requester, tickets in _group_by_field(desk.tickets, "sys_created_by"):
        decisions = [
            (not desk.reasons(ticket), desk.gate(ticket)[1]) for ticket in tickets
        ]
        yield requester, *_agreement_counts(decisions), fmean(
            desk.gate(ticket)[0] for ticket in tickets
        )


def flatten_tickets(desk):
    return [(ticket["record_id"], *flatten_ticket(ticket)) for ticket in desk.tickets]


def truncate_at_sentence(desk):
    for ticket, budget in product(desk.tickets, (180, 600, 1800)):
        description = field(ticket, "description")
        yield ticket["record_id"], budget, text.truncate(description, budget), len(
            description
        ) > budget


def boilerplate_close_notes(desk):
    return [
        (ticket["record_id"], text.classify_close_notes(field(ticket, "close_notes")))
        for ticket in desk.tickets
    ]


def clean_comments(desk):
    for ticket, name in product(desk.tickets, THREADS):
        yield from (
            (ticket["record_id"], name, *entry)
            for entry in enumerate(text.thread_texts(ticket, name))
        )


def budget_threads(desk):
    for ticket in desk.tickets:
        comments, notes = (
            text.fit_to_budget(text.thread_texts(ticket, n), size)
            for n, size in zip(THREADS, (3600, 3000))
        )
        yield ticket["record_id"], comments[0], notes[0], comments[1], notes[1]


def context_head_sections(desk):
    return [
        (ticket["record_id"], *text.head_sections(ticket, 12000))
        for ticket in desk.tickets
    ]


def build_ticket_context(desk):
    return desk.contexts.items()


def redact_ticket_text(desk):
    for ticket, name in product(desk.tickets, _FREE_TEXT_FIELDS):
        yield ticket["record_id"], name, *text.redaction(field(ticket, name))


def context_budget_report(desk):
    for budget in (6000, 12000, 24000):
        contexts = [text.all_sections(ticket, budget) for ticket in desk.tickets]
        lengths = [len(text.truncate(full_text, budget)) for full_text, _ in contexts]
        omitted = [count for _, count in contexts if count]
        num_over_budget = sum(len(full_text) > budget for full_text, _ in contexts)
        yield budget, len(contexts), sum(lengths), max(lengths, default=0), sum(
            omitted
        ), len(omitted), num_over_budget


def comment_noise_by_author(desk):
    threads = (
        items(get_nested(ticket, f"discussions.{name}"))
        for ticket, name in product(desk.tickets, THREADS)
    )
    entries = [entry for thread in threads for entry in thread if entry is not None]
    for author, comments in group_by(
        entries, lambda entry: tidy(entry["created_by"]).lower()
    ).items():
        cleaned = list(map(text.cleaned, comments))
        valid = list(filter(None, cleaned))
        raw_chars = sum(len(entry["text"] or "") for entry in comments)
        yield author, len(comments), cleaned.count(None), cleaned.count(""), len(
            valid
        ), raw_chars, sum(map(len, valid))


def scan_shard_lines(desk):
    for *location, record in desk.records:
        layout = "nested" if type(record.get("incident_fields")) is dict else "flat"
        yield *location, tidy(record.get("source_path")), layout, sorted(record)


def canonical_ticket_json(desk):
    return [
        (*location, json.dumps(record, sort_keys=True, separators=",:"))
        for *location, record in desk.records
    ]


def ticket_raw_view(desk):
    for *location, record in desk.records:
        yield *location, json.dumps(
            record, sort_keys=True, indent=2, ensure_ascii=False
        )


def _search_fields(record):
    number_paths = (
        "incident_number",
        "incident_fields.number",
        "metadata.incident_number",
        "number",
    )
    reasons = record.get("rejection_reasons")
    values = {
        "incident_number": first_non_empty(record, *number_paths),
        "sys_id": first_non_empty(
            record, "sys_id", "incident_fields.sys_id", "metadata.sys_id"
        ),
        **{
            name: first_non_empty(record, name, f"incident_fields.{name}")
            for name in SUMMARY_FIELDS
        },
        "source_path": record.get("source_path"),
        "reasons": (
            ",".join(filter(None, map(tidy, reasons)))
            if type(reasons) is list
            else reasons
        ),
    }
    values = {name: tidy(value) for name, value in values.items()}
    return values | {"search_blob": " ".join(filter(None, values.values())).lower()}


def search_index(desk):
    return [
        (*location, *_search_fields(record).values())
        for *location, record in desk.records
    ]


def search_tickets(desk):
    columns = {
        name: name
        for name in ("incident_number", "sys_id", "source_path", *SUMMARY_FIELDS)
    }
    columns |= {
        "incident": "incident_number",
        "number": "incident_number",
        "sysid": "sys_id",
        "resource": "u_resource",
    }
    columns |= {
        "closecode": "close_code",
        "source": "source_path",
        "path": "source_path",
    }
    del columns["short_description"]
    for *location, record in desk.records:
        values = _search_fields(record)
        for search in desk.table("saved_searches"):
            tokens = (search["query_text"] or "").lower().split()
            filters = (
                (
                    match.groups()
                    if (match := re.fullmatch("([^:]+):(.*[^:])", t))
                    else ("", t)
                )
                for t in tokens
            )
            if all(
                term in values[columns.get(name, "search_blob")].lower()
                for name, term in filters
            ):
                yield search["search_id"], *location, values["incident_number"], values[
                    "short_description"
                ]


def ticket_list_lines(desk):
    for index, (*location, record) in enumerate(desk.records):
        display = {name: value or "-" for name, value in _search_fields(record).items()}
        cells = [
            str(index).rjust(6),
            display["incident_number"].ljust(12),
            display["state"].ljust(10),
        ]
        line = "  ".join(
            [
                *cells,
                display["category"].ljust(16)[:16],
                display["short_description"].replace("\n", " "),
            ]
        )
        yield *location, index, line[:159] + "…" if line[160:] else line


def ticket_details(desk):
    keys = (
        "incident_number number sys_id state active opened_at closed_at priority assignment_group assigned_to "
        "sys_created_by contact_type category subcategory u_resource close_code source_path"
    ).split()
    for *location, record in desk.records:
        details = [
            f"{key}: {value}"
            for key in keys
            if (value := first_non_empty(record, key, f"incident_fields.{key}"))
        ]
        free_text = (
            first_non_empty(record, f"incident_fields.{n}", n)
            for n in _FREE_TEXT_FIELDS
        )
        threads = (
            [
                tidy(get_nested(entry, "text"))
                for entry in items(get_nested(record, f"discussions.{n}"))
            ]
            for n in THREADS
        )
        yield *location, details, *map(tidy, free_text), *(
            "\n\n".join(filter(None, thread)) for thread in threads
        )


def lookup_incidents(desk):
    for lookup in desk.table("incident_lookups"):
        number = tidy(lookup["incident_number"])
        matches = desk.records_by_number.get(number, [])
        first_match = (
            (*matches[0][:2], tidy(matches[0][2].get("source_path")))
            if matches
            else (None,) * 3
        )
        yield lookup["lookup_id"], number, len(matches), *first_match


def unpack_embedded_tickets(desk):
    for *location, record in desk.records:
        if "original_ticket_json" not in record:
            continue
        raw_json = tidy(record["original_ticket_json"])
        value = text.parse_strict_json(raw_json)
        parsed_kind = "object" if type(value) is dict else "value"
        kind = (
            "missing"
            if not raw_json
            else "raw" if value is text.INVALID_JSON else parsed_kind
        )
        ticket = {
            "missing": {},
            "raw": {"_raw": raw_json},
            "object": value,
            "value": {"_value": value},
        }[kind]
        yield *location, kind, sorted(ticket), field(ticket, "number"), (
            json.dumps(ticket) if raw_json else None
        )


def trace_incidents(desk):
    for lookup in desk.table("incident_lookups"):
        for _, _, ticket in desk.records_by_number.get(
            tidy(lookup["incident_number"]), []
        )[:1]:
            qa_ran = desk.gate(ticket)[1] or bool(lookup["force_qa"])
            qa_result = (
                text.parse_qa_reply(desk.reply(ticket, "qa")) if qa_ran else (None,) * 6
            )
            inputs = (
                flatten_ticket(ticket)[0],
                text.context(ticket),
                desk.docs_context(ticket)[1],
            )
            yield lookup["lookup_id"], *inputs, *desk.gate(ticket), qa_ran, *qa_result


def doc_page_catalog(desk):
    return [page[:3] for page in desk.pages]


def strip_markdown(desk):
    return [(page[0], text.plain_text(page[3])) for page in desk.pages]


def chunk_doc_pages(desk):
    return [chunk for page in desk.pages for chunk in text.chunks(*page)]


def build_docs_index(desk):
    return [
        {name: value for name, value in chunk.items() if name != "position"}
        for chunk in desk.index
    ]


def refresh_docs_index(desk):
    return [(*chunk, change_id is not None) for *chunk, change_id in desk.refreshed]


def stream_docs_index(desk):
    return [chunk[:2] + chunk[4:] for chunk in desk.refreshed]


def embed_ticket_titles(desk):
    titles = (
        (ticket["record_id"], field(ticket, "short_description"))
        for ticket in desk.tickets
    )
    return [
        (record_id, len(desk.known_vectors(title)), desk.embed(title))
        for record_id, title in titles
    ]


def neural_text_embedding(desk):
    yield from (
        ("chunk", f"{c['path']}#{c['position']}", "word-vectors", c["embedding"])
        for c in desk.index
    )
    yield from (
        ("title", str(key), "word-vectors", vector)
        for key, _, vector in embed_ticket_titles(desk)
    )


def _ranked_hits(desk, search, *names):
    for ticket in desk.tickets:
        for rank, (chunk, score) in enumerate(search(ticket), 1):
            yield ticket["record_id"], rank, *(
                chunk[name] for name in ("chunk_id", *names)
            ), score


def retrieve_doc_chunks(desk):
    return _ranked_hits(desk, desk.in_handbook)


def retrieve_from_large_index(desk):
    return _ranked_hits(desk, desk.in_index, "url", "section_heading")


def retrieve_without_broadcast(desk):
    return _ranked_hits(desk, desk.in_index)


def format_docs_context(desk):
    return [
        (ticket["record_id"], *desk.docs_context(ticket)) for ticket in desk.tickets
    ]


def doc_chunk_usage(desk):
    titles = {
        ticket["record_id"]: field(ticket, "short_description").lower()
        for ticket in desk.tickets
    }
    hits_by_chunk = group_by(retrieve_doc_chunks(desk), lambda hit: hit[2])
    for chunk in desk.table("handbook_chunks"):
        hits = hits_by_chunk.get(chunk["chunk_id"], [])
        counts = (
            len(hits),
            sum(hit[1] == 1 for hit in hits),
            len({titles[hit[0]] for hit in hits}),
        )
        yield chunk["chunk_id"], chunk["url"], chunk["section_heading"], *counts, _mean(
            [hit[3] for hit in hits]
        )


def docs_coverage_gaps(desk):
    for category, passed_gate in _group_by_field(
        ticket for ticket in desk.tickets if desk.gate(ticket)[1]
    ):
        for subcategory, tickets in _group_by_field(passed_gate, "subcategory"):
            top_scores = [
                score for ticket in tickets for _, score in desk.in_handbook(ticket)[:1]
            ]
            yield category, subcategory, len(tickets), len(tickets) - len(
                top_scores
            ), sum(s < 0.6 for s in top_scores), _mean(top_scores)


def stale_doc_groundings(desk):
    current = {(chunk[0], chunk[5]) for chunk in desk.refreshed}
    for ticket in desk.tickets:
        ranked = enumerate((chunk for chunk, _ in desk.in_index(ticket)), 1)
        stale = {
            rank: chunk["path"]
            for rank, chunk in ranked
            if (chunk["path"], chunk["text"]) not in current
        }
        if stale and desk.outcome(ticket) == "accepted":
            yield ticket["record_id"], flatten_ticket(ticket)[1], len(stale), min(
                stale
            ), sorted(set(stale.values()))


def batch_generate_with_model(desk):
    for ticket in desk.tickets:
        count = len(
            set(
                re.findall(
                    "[a-z0-9]+",
                    desk.contexts[ticket["record_id"]].strip()[:12000].lower(),
                )
            )
        )
        reply = f'{{"score":{min(count, 100)},"keep":{str(count >= 70).lower()},"reason":"{count} words"}}'
        yield ticket["record_id"], *flatten_ticket(ticket)[:2], reply


def live_quality_scoring(desk):
    return [(*row, "recorded") for row in gate_tickets(desk)]


def stub_model_scores(desk):
    return [
        (key, path, *text.parse_gate_reply(reply), "stand-in")
        for key, path, _, reply in batch_generate_with_model(desk)
    ]


def replay_model_replies(desk):
    for ticket, stage in product(desk.tickets, ("gate", "qa")):
        calls = desk.calls_about(ticket, stage)
        reply_id = calls[-1]["reply_id"] if calls else None
        yield ticket["record_id"], stage, len(calls), reply_id, desk.reply(
            ticket, stage
        )


def stream_latest_replies(desk):
    return [
        (*key, c[-1]["reply_id"], c[-1]["generated_text"], len(c))
        for key, c in desk.calls_by_ticket.items()
    ]


def extract_reply_json(desk):
    for call in desk.calls:
        parsed = text.reply_object(call["generated_text"])
        yield call["reply_id"], *(
            (False, None, None)
            if parsed is None
            else (True, sorted(parsed), json.dumps(parsed))
        )


def score_gate_replies(desk):
    calls = (call for call in desk.calls if call["stage"] in ("gate", "gate_trial"))
    return [
        (call["reply_id"], *text.parse_gate_reply(call["generated_text"]))
        for call in calls
    ]


def parse_qa_replies(desk):
    return [
        (call["reply_id"], *text.parse_qa_reply(call["generated_text"]))
        for call in desk.calls
        if call["stage"] == "qa"
    ]


def reply_schema_violations(desk):
    def make_length_check(max_length):
        return lambda value: type(value) is str and 1 <= len(value) <= max_length

    gate_rules = {
        "score": lambda value: type(value) in (int, float) and value in range(101),
        "keep": lambda value: type(value) is bool,
        "reason": make_length_check(200),
    }
    qa_rules = {
        "question": make_length_check(800),
        "answer": make_length_check(6400),
        "summary": make_length_check(400),
    }
    qa_rules["tags"] = lambda value: len(items(value)) <= 8 and set(
        map(type, items(value))
    ) == {str}
    for call in desk.calls:
        if rules := {"gate": gate_rules, "gate_trial": gate_rules, "qa": qa_rules}.get(
            call["stage"]
        ):
            parsed = text.reply_object(call["generated_text"])
            violations = (
                ["no_object"]
                if parsed is None
                else [key for key, check in rules.items() if not check(parsed.get(key))]
            )
            if violations:
                yield call["reply_id"], call["stage"], violations


def gate_threshold_sweep(desk):
    scored = [
        (desk.gate(ticket)[0], desk.qa_fate(ticket) == "accepted")
        for ticket in desk.tickets
    ]
    for threshold in range(0, 101, 5):
        passed = [pair for pair in scored if pair[0] >= threshold]
        yield threshold, len(passed), len(scored) - len(passed), sum(
            ok for _, ok in passed
        ), _mean([s for s, _ in passed])


def compare_gate_prompts(desk):
    stages = ("gate", "gate_trial")
    for category, tickets in _group_by_field(
        t for t in desk.tickets if all(desk.calls_about(t, s) for s in stages)
    ):
        baseline, trial = (
            [text.parse_gate_reply(desk.reply(ticket, stage))[0] for ticket in tickets]
            for stage in stages
        )
        counts = _agreement_counts(
            [(a >= 70, b >= 70) for a, b in zip(baseline, trial)]
        )
        yield category, *counts, fmean(baseline), fmean(trial), fmean(
            abs(a - b) for a, b in zip(baseline, trial)
        )


def _is_usable(call):
    return text.reply_object(call["generated_text"]) is not None


def gate_score_stability(desk):
    for (path, stage), calls in desk.calls_by_ticket.items():
        scores = [
            text.parse_gate_reply(call["generated_text"])[0]
            for call in calls
            if stage == "gate" and _is_usable(call)
        ]
        if len(scores) > 1:
            flips = sum((a >= 70) != (b >= 70) for a, b in pairwise(scores))
            yield path, len(scores), min(scores), median_low(scores), max(
                scores
            ), flips, scores[-1]


def reply_failure_report(desk):
    def group_key(call):
        return (
            call["replied_at"].date(),
            call["stage"],
            {None: "unknown"}.get(reason := call["finish_reason"], reason),
        )

    for key, calls in group_by(desk.calls, group_key).items():
        tokens = [
            call["completion_tokens"]
            for call in calls
            if call["completion_tokens"] is not None
        ]
        wasted_tokens = [
            call["completion_tokens"] or 0 for call in calls if not _is_usable(call)
        ]
        yield *key, len(calls), len(wasted_tokens), sum(tokens), sum(
            wasted_tokens
        ), max(tokens, default=None)


def stream_gate_monitor(desk):
    call_offsets = product(
        (call for call in desk.calls if call["stage"] == "gate"), range(6)
    )
    for start, pairs in group_by(
        call_offsets,
        lambda pair: _truncate_to_hour(pair[0]["replied_at"])
        - timedelta(hours=pair[1]),
    ).items():
        scores = [text.parse_gate_reply(call["generated_text"])[0] for call, _ in pairs]
        yield start, len(pairs), sum(s >= 70 for s in scores), sum(
            not _is_usable(c) for c, _ in pairs
        ), fmean(scores)


def stream_unanswered_tickets(desk):
    for ticket in desk.tickets:
        calls = (
            call
            for call in desk.calls_about(ticket, "gate")
            if call["generated_text"] is not None
        )
        if not any(
            0 <= (call["replied_at"] - ticket["loaded_at"]).total_seconds() <= 3600
            for call in calls
        ):
            yield ticket["record_id"], ticket["source_path"], ticket["loaded_at"]


def retry_failed_replies(desk):
    for ticket in desk.tickets:
        successful_attempts = (
            (
                attempt,
                True,
                call["reply_id"],
                *text.parse_gate_reply(call["generated_text"])[:2],
            )
            for attempt, call in enumerate(desk.calls_about(ticket, "gate")[:4], 1)
            if _is_usable(call)
        )
        yield ticket["record_id"], *next(
            successful_attempts, (4, False, None, None, None)
        )


def gate_tickets(desk):
    return [
        (ticket["record_id"], flatten_ticket(ticket)[0], *desk.gate(ticket))
        for ticket in desk.tickets
    ]


def redacted_rejections(desk):
    return [
        (path, score, *map(text.redacted, texts))
        for path, score, *texts in desk.rejected(desk.tickets)
    ]


def synthesize_qa_dataset(desk):
    return desk.accepted(desk.tickets)


def stream_qa_dataset(desk):
    return desk.accepted(desk.tickets)


def synthesize_from_raw_shards(desk):
    return desk.accepted(record for _, _, record in desk.records)


def export_to_qa_dataset(desk):
    return desk.accepted(ticket for ticket in desk.exported if not desk.reasons(ticket))


def regate_at_new_threshold(desk):
    return desk.accepted(desk.tickets, range(60, 70))


def merge_qa_dataset(desk):
    ordered = sorted(
        desk.tickets, key=lambda ticket: (ticket["loaded_at"], ticket["record_id"])
    )
    return desk.accepted(
        {
            flatten_ticket(ticket)[2]: ticket
            for ticket in ordered
            if flatten_ticket(ticket)[2]
        }.values()
    )


def _question_and_answer(desk, ticket):
    return next((row[9:11] for row in desk.accepted([ticket])), (None, None))


def smoke_run_first_tickets(desk):
    for t in sorted(desk.tickets, key=lambda ticket: ticket["record_id"])[:50]:
        yield t["record_id"], flatten_ticket(t)[1], desk.gate(t)[0], desk.outcome(
            t
        ), *_question_and_answer(desk, t)


def resume_qa_synthesis(desk):
    for t in desk.tickets:
        run = 1 if t["loaded_at"].isoformat() < "2026-01-15" else 2
        yield t["record_id"], run, desk.gate(t)[0], desk.outcome(
            t
        ), _question_and_answer(desk, t)[0]


def synthesis_counts(desk):
    qa_statuses = [
        desk.qa_fate(ticket) for ticket in desk.tickets if desk.gate(ticket)[1]
    ]
    counts = map(
        qa_statuses.count, ("qa_missing", "qa_unparsed", "qa_blank", "accepted")
    )
    return [
        (
            len(desk.tickets),
            len(qa_statuses),
            len(desk.tickets) - len(qa_statuses),
            *counts,
        )
    ]


def inspect_run_outputs(desk):
    accepted, rejected = (
        sorted(row[0] for row in select(desk.tickets))
        for select in (desk.accepted, desk.rejected)
    )
    generated_columns = [
        "qa_question",
        "qa_answer",
        "qa_summary",
        "qa_tags",
        "quality_reason",
    ]
    columns = [
        "source_path",
        "incident_number",
        "sys_id",
        *SUMMARY_FIELDS,
        *generated_columns,
    ]
    yield "accepted", len(accepted), columns, accepted[:3]
    yield "rejected", len(rejected), [
        "source_path",
        "quality_score",
        "quality_reason",
        "quality_raw",
    ], rejected[:3]
    yield "total", len(accepted + rejected), [], []


def output_pii_audit(desk):
    accepted = desk.accepted(desk.tickets)
    rejected = desk.rejected(desk.tickets)
    column_indices = {
        "short_description": 7,
        "qa_question": 9,
        "qa_answer": 10,
        "qa_summary": 11,
        "quality_reason": 13,
    }
    values = {
        ("accepted", name): [row[index] for row in accepted]
        for name, index in column_indices.items()
    }
    values["accepted", "qa_tags"] = [tag for row in accepted for tag in row[12]]
    values["rejected", "quality_reason"] = [row[2] for row in rejected]
    values["rejected", "quality_raw"] = [row[3] for row in rejected]
    for key, texts in values.items():
        counts = [text.redaction(value)[1:] for value in texts]
        yield *key, len(texts), sum(map(any, counts)), *map(
            sum, zip((0, 0, 0), *counts)
        )


def qa_top_tags(desk):
    for category, rows in group_by(
        desk.accepted(desk.tickets), lambda row: row[4].lower()
    ).items():
        tags = (tag for row in rows for tag in set(map(str.lower, row[12])))
        for rank, (tag, count) in enumerate(_most_common(tags, 10), 1):
            yield category, rank, tag, count, count / len(rows)


def preview_qa_dataset(desk):
    return [
        (row[1], row[7], *row[9:]) for row in sorted(desk.accepted(desk.tickets))[:3]
    ]


def browse_rejected_output(desk):
    return [
        (index, *row) for index, row in enumerate(sorted(desk.rejected(desk.tickets)))
    ]


def qa_row_details(desk):
    columns = (
        "source_path",
        "incident_number",
        "sys_id",
        *SUMMARY_FIELDS,
        *_GENERATED_COLUMNS,
    )
    for index, row in enumerate(sorted(desk.accepted(desk.tickets))):
        for position, (name, value) in enumerate(zip(columns, row, strict=True)):
            yield index, position, name, (
                (", ".join(value) or "[missing]") if name == "qa_tags" else value
            )


def audit_qa_faithfulness(desk):
    def tokenize(content):
        return {
            token.rstrip(".-") for token in re.findall("[a-z0-9_.-]+", content.lower())
        }

    for t in (ticket for ticket in desk.tickets if desk.outcome(ticket) == "accepted"):
        _, _, answer, _, tags, _ = text.parse_qa_reply(desk.reply(t, "qa"))
        context, doc_tokens = desk.contexts[t["record_id"]].strip()[
            :12000
        ].lower(), tokenize(desk.docs_context(t)[0])
        terms = {
            token
            for token in tokenize(answer)
            if token.startswith("--") or re.search("[0-9]", token)
        }
        unmatched_terms = terms - tokenize(context)
        unmatched_tags = {tag.lower() for tag in tags if tag.lower() not in context}
        findings = map(
            sorted,
            (
                unmatched_terms & doc_tokens,
                unmatched_terms - doc_tokens,
                unmatched_tags,
            ),
        )
        yield t["record_id"], flatten_ticket(t)[1], len(terms), len(
            terms - unmatched_terms
        ), *findings


def find_account_leaks(desk):
    def get_accounts(t):
        authors = (
            get_nested(entry, "created_by")
            for name in THREADS
            for entry in items(get_nested(t, f"discussions.{name}"))
        )
        return {
            tidy(name).lower() for name in (field(t, "sys_created_by"), *authors)
        } - {"", "system"}

    known_accounts = set().union(*map(get_accounts, desk.tickets))
    for t in desk.tickets:
        for row in desk.accepted([t]):
            for name, value in zip(
                ("short_description", *_GENERATED_COLUMNS), (row[7], *row[9:])
            ):
                texts = [
                    content.lower()
                    for content in (value if name == "qa_tags" else [value])
                ]
                for account in (
                    account
                    for account in known_accounts
                    if any(account in content for content in texts)
                ):
                    pattern = f"(?<![a-z0-9_])(?={re.escape(account)}(?![a-z0-9_]))"
                    if mentions := sum(
                        len(re.findall(pattern, content)) for content in texts
                    ):
                        yield t["record_id"], row[
                            1
                        ], name, account, mentions, account in get_accounts(t)


def suggest_answers_for_open_tickets(desk):
    entries = [
        (row[2], *row[9:11], vector)
        for row in merge_qa_dataset(desk)
        if (vector := desk.embed(row[9]))
    ]
    for t in desk.exported:
        query = desk.embed(f"{field(t, 'short_description')} {field(t, 'description')}")
        if query and field(t, "active").lower() == "true":
            candidates = (
                entry for entry in entries if entry[0] != flatten_ticket(t)[2]
            )
            scored = sorted(
                (-round(sum(a * b for a, b in zip(query, vector)), 6), *entry)
                for *entry, vector in candidates
            )
            yield from (
                (t["source_path"], rank, *entry, -score)
                for rank, (score, *entry) in enumerate(scored[:3], 1)
            )


def _simulate_outage(desk):
    """Simulate three runs with a model outage in the second, yielding (run, state, published rows) after each.

    ``state`` maps each ``sys_id`` to its latest record, its status and the number of runs that attempted it.
    """
    state, published = {}, {}
    tickets_by_run = group_by(
        desk.tickets,
        lambda ticket: 1 if ticket["loaded_at"].isoformat() < "2026-01-15" else 2,
    )
    for run in (1, 2, 3):
        for ticket in sorted(
            tickets_by_run.get(run, []),
            key=lambda ticket: (ticket["loaded_at"], ticket["record_id"]),
        ):
            state[flatten_ticket(ticket)[2]] = ticket, "pending_gate", 0
        state.pop("", None)
        for sys_id, (ticket, status, attempts) in state.items():
            if not status.startswith("pending"):
                continue
            if run != 2 and desk.reply(ticket, "gate") is not None:
                is_qa_pending = (
                    desk.gate(ticket)[1] and desk.reply(ticket, "qa") is None
                )
                status = "pending_qa" if is_qa_pending else desk.outcome(ticket)
            if not status.startswith("pending"):
                published[sys_id] = next(
                    ((row[0], row[9]) for row in desk.accepted([ticket])), None
                )
            state[sys_id] = ticket, status, attempts + 1
        yield run, state, published


def drain_pending_requests(desk):
    for run, state, published in _simulate_outage(desk):
        for sys_id, (ticket, status, _) in state.items():
            yield run, sys_id, ticket["record_id"], status, *(
                published.get(sys_id) or (None, None)
            )


def stuck_requests(desk):
    *_, (_, state, _) = _simulate_outage(desk)
    for sys_id, (ticket, status, attempts) in state.items():
        if status.startswith("pending"):
            score = desk.gate(ticket)[0] if status == "pending_qa" else None
            yield ticket["record_id"], sys_id, flatten_ticket(ticket)[
                0
            ], status, attempts, score


def drain_in_portions(desk):
    def sort_key(ticket):
        return ticket["loaded_at"], ticket["record_id"]

    latest = {
        flatten_ticket(ticket)[2]: ticket
        for ticket in sorted(desk.tickets, key=sort_key)
        if flatten_ticket(ticket)[2]
    }
    for index, ticket in enumerate(sorted(latest.values(), key=sort_key)):
        status = "pending_gate"
        if desk.reply(ticket, "gate") is not None:
            status = (
                "pending_qa"
                if desk.gate(ticket)[1] and desk.reply(ticket, "qa") is None
                else desk.outcome(ticket)
            )
        published = next(
            ((row[0], row[9]) for row in desk.accepted([ticket])), (None, None)
        )
        for batch in (1, 2, 3):
            state = (
                (status, *published)
                if index < batch * -(-len(latest) // 3)
                else ("pending_gate", None, None)
            )
            yield batch, flatten_ticket(ticket)[2], ticket["record_id"], *state


def stream_merged_dataset(desk):
    return merge_qa_dataset(desk)


def _query_catalog(desk, shard_suffixes):
    search_hits = list(search_tickets(desk))
    for run, suffix in enumerate(shard_suffixes, 1):
        records = (
            (shard, n, _search_fields(record))
            for shard, n, record in desk.records
            if shard.endswith(suffix)
        )
        catalog = {
            (shard, n): (
                shard,
                n,
                index,
                values["incident_number"],
                values["short_description"],
            )
            for index, (shard, n, values) in enumerate(records)
        }
        yield from (
            (run, "search", hit[0], *catalog[hit[1:3]])
            for hit in search_hits
            if hit[1:3] in catalog
        )
        for lookup in desk.table("incident_lookups"):
            hits = desk.records_by_number.get(tidy(lookup["incident_number"]), [])
            yield from [
                (run, "lookup", lookup["lookup_id"], *catalog[hit[:2]])
                for hit in hits
                if hit[:2] in catalog
            ][:1]


def serve_ticket_catalog(desk):
    return _query_catalog(desk, [".jsonl", ""])


def withdraw_catalog_shards(desk):
    return [row[1:] for row in _query_catalog(desk, [".jsonl.gz"])]


def erase_catalog_incidents(desk):
    numbers = {
        tidy(lookup["incident_number"]) for lookup in desk.table("incident_lookups")
    } - {""}
    deleted = {
        row[:2] for number in numbers for row in desk.records_by_number.get(number, [])
    }
    deleted |= {
        row[:2]
        for row in desk.records
        if _search_fields(row[2])["incident_number"] in numbers
    }
    row_indices = {
        key: index
        for index, key in enumerate(
            row[:2] for row in desk.records if row[:2] not in deleted
        )
    }
    return [
        (*hit, row_indices[hit[1:3]])
        for hit in search_tickets(desk)
        if hit[1:3] in row_indices
    ]


def standing_search_alerts(desk):
    return [
        (1 if hit[1].endswith(".jsonl") else 2, *hit) for hit in search_tickets(desk)
    ]


def catalog_ticket_details(desk):
    matched_locations = {row[3:5] for row in lookup_incidents(desk)}
    return [row for row in ticket_details(desk) if row[:2] in matched_locations]


def reground_tickets(desk):
    search = desk.searcher(
        {
            "chunk_id": (path.split("/"), position),
            "key": (path, content),
            "embedding": embedding,
        }
        for path, position, *_, content, embedding, _ in desk.refreshed
    )
    for ticket in desk.tickets:
        previous_keys = [
            (chunk["path"], chunk["text"]) for chunk, _ in desk.in_index(ticket)
        ]
        for rank, (chunk, score) in enumerate(search(ticket), 1):
            previous_rank = (
                previous_keys.index(chunk["key"]) + 1
                if chunk["key"] in previous_keys
                else None
            )
            yield ticket["record_id"], rank, chunk["key"][0], chunk["chunk_id"][
                1
            ], score, previous_rank


def attach_original_tickets(desk):
    by_sys_id = group_by(desk.records, lambda record: flatten_ticket(record[2])[2])
    for row in synthesize_from_raw_shards(desk):
        matches = [
            record
            for record in by_sys_id[row[2]]
            if flatten_ticket(record[2])[:3] == row[:3]
        ]
        other_versions = [
            record
            for record in by_sys_id[row[2]]
            if row[2] and flatten_ticket(record[2])[0] != row[0]
        ]
        original_json = json.dumps(matches[0][2], sort_keys=True, separators=",:")
        yield *row[:3], *row[9:11], len(matches), *matches[0][:2], original_json, len(
            other_versions
        )
