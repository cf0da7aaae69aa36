"""Small test tables that cover edge cases.

All data is synthetic: the people, addresses and directories, the model replies, and the
deliberately corrupted files and lines.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

WORDS = "disk quota login vpn queue job module compiler tape kernel mount fails slow reset 404 up down".split()
HOT_PATH = "probe/hot.json"

SAMPLE_TEXTS = [
    None,
    "",
    " \x1c\u3000\n",
    "Write to ann.example+x@mail.example.org or é\u0301@x.example. Ask Doe, Jane (jdoe), or Roe-Poe, Al.",
    "See /global/homes/a/änn²/x and /pscratch/b/bob_1. Éva, Doe and 𝐀Doe, Jane stay. [NAME] and [EMAIL] were here.",
    "[CODE] <pre><code>\x1f ls -l \n</code></pre>\u00a0[/code]\n\n\n\nReply From: x@example.org\r\nkept\u2028line",
    "From: \n\n____\nFrom: someone\n[code]<pre><code>never closed",
    "reply from: nobody",
    "The INCIDENT automatically CLOSED itself.",
    "Questions answered.",
    "RESOLVED BY USER WITH COMMENT: fine",
    "User resolved..",
    "Job fails! Why? " * 40,
    "😀 слово " * 500,
    "line of a log\n" * 400,
    "x" * 126 + ". " + "y" * 200,
    "A sentence about the disk.\nAnother one?\n" * 30,
]
TITLES = [
    None,
    "",
    " ",
    "up down",
    "ΟΔΟΣ vpn",
    "İdisk Kernel",
    "Re: disk\nquota",
    "quota " * 2500,
    "unknown words",
]

GATE_REPLIES = [
    None,
    "",
    "I cannot judge this.",
    "73",
    '[{"score": 90}]',
    '"a string with {} inside"',
    'json [{"score": 90}]',
    '```json\n{"score": 88, "keep": false, "reason": " fenced ``` "}\n```',
    'Sure: {"score": 71.9, "reason": {"a": [1]}} and {"score": 1}',
    'Use {braces} like {"score": 90}',
    '\u00a0{"Score" : 0065, "keep": tr',
    '{"score": 99999999999999999999999999999999999999999, "reason": "cut',
    '```\n{"score": 95, "reason": "fenced and cut',
    "{'score': 90}",
    '{"score": 10, "score": " 75.5 ", "reason": ""}',
    '{"score": null, "reason": "x"}',
    '{"score": "true"}',
    '{"score": "NaN"}',
    '{"score": NaN}',
    '{"score": true, "keep": 1}',
    '{"score": -5, "reason": "Ask Doe, Jane."}',
    '{"score": 1e2, "keep": true, "reason": "Mail ann@example.org"}',
    '{"score": [80]}',
    "{}",
    '{"score": 70.0, "keep": true, "reason": "%s"}' % ("😀" * 200),
    '{"score": 69, "keep": true, "reason": "%s"}' % ("x" * 201),
]
QA_REPLIES = [
    None,
    "No.",
    '{"question": "cut',
    '{"question": " ", "answer": "a"}',
    '{"Question": "q", "answer": "a"}',
    '{"question": 5, "answer": ["a", null], "summary": null, "tags": "one"}',
    '{"question": "q", "answer": "a", "summary": "s", "tags": [" Disk ", "disk", "", null, 404, {"k": true}]}',
    '{"question": "q", "answer": "a", "summary": "s", "tags": []}',
]
MALFORMED_JSON = [
    "",
    " \n",
    "null",
    "42",
    '"text"',
    "[{}]",
    '{"a": 1',
    '{"a": 1} trailing',
    '{"a": 1}{"b": 2}',
    '{"a": 1}, {"b": 2}',
    '{"a": 1}] and more',
    "{'a': 1}",
    '\ufeff{"a": 1}',
    '{"a": "raw\ttab"}',
    '{"a": NaN}',
    '\u00a0{"a": 1}\x1c',
]
SCHEMA_MISMATCHES = [
    {},
    {
        "incident_fields": [],
        "metadata": "x",
        "discussions": 5,
        "attachments": {"file_name": "x"},
    },
    {
        "incident_fields": {"state": 7, "number": True, "assignment_group": {"id": 1}},
        "source_path": 12,
    },
    {
        "\uffff": 1,
        "😀": [{"b": 1, "a": '\x7f\x01/é\\"'}],
        "Z": None,
        "a.b": 12345678901234567890123,
    },
]


def make_timestamp(day, hour=0, minute=0, second=0):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(
        day - 1, second, minutes=minute, hours=hour
    )


def make_ticket(number, comments=(), **fields):
    """Build a ticket that passes the default rules, with optional incident field overrides."""
    defaults = {
        "number": f"INC{number}",
        "sys_id": f"id{number}",
        "state": "Closed",
        "short_description": "disk",
    }
    thread = [{"created_by": "ann", "text": text} for text in comments]
    return {
        "metadata": {},
        "incident_fields": defaults | fields,
        "discussions": {"customer_facing_comments": thread},
    }


def make_record(number, path=None, at=None, **fields):
    """Build a ticket_records row."""
    return (
        number,
        path or f"t/{number}.json",
        at or make_timestamp(1),
        *make_ticket(number, **fields).values(),
    )


def make_gate_reply(score):
    return json.dumps({"score": score, "keep": score >= 70, "reason": f"worth {score}"})


def make_qa_reply(question="How?", answer="So.", tags=("disk",)):
    return json.dumps(
        {
            "question": question,
            "answer": answer,
            "summary": "In short.",
            "tags": list(tags),
        }
    )


def make_reply_row(reply_id, path, stage, text, at=None):
    """Build a model_replies row."""
    return (
        reply_id,
        path,
        stage,
        at or make_timestamp(1, second=reply_id),
        "stop",
        10,
        text,
    )


def make_markdown(title, *bodies):
    return f"# {title}\n" + "".join(
        f"\n## About {body}\n\n{(body + ' ') * 20}\n" for body in bodies
    )


def _random_phrase(pick, count):
    return " ".join(pick(WORDS) for _ in range(count))


def _random_ticket(pick, number):
    def make_thread():
        authors = ["ann", " Ann", " SYSTEM ", "bob", None]
        entries = [
            {"created_by": pick(authors), "text": pick(SAMPLE_TEXTS)} for _ in range(9)
        ]
        return pick([None, [], [None], entries[:2], [*entries, None]])

    fields = {
        "number": pick([f"INC{number}"] * 4 + ["INC1", "", " ", None]),
        "sys_id": pick([f"id{number}"] * 3 + ["id-hot", " id-hot\n", "", " ", None]),
        "state": pick(["Closed"] * 5 + [" resolved\u00a0", "Active", None]),
        "opened_at": pick(
            ["2023-04-05 06:07:08"] * 4 + ["2021-05-01", "2020-01-01", "soon", None]
        ),
        "sys_updated_on": pick(["2024-01-01", " 2024-01-01 ", "2025-01-01", None]),
        "sys_created_by": pick(["ann", "ANN ", "bob", None]),
        "assignment_group": pick(["Help"] * 5 + ["security", None]),
        "contact_type": pick(["Email"] * 5 + ["Phone", None]),
        "category": pick(
            [
                "Software",
                "SOFTWARE\t",
                "Data",
                "A very long category name",
                "Hardware",
                "",
                None,
            ]
        ),
        "subcategory": pick(["Tapes", "", None]),
        "u_resource": pick(["Ülvane", "Long. " * 300, "", None]),
        "u_user_category": pick(["Jobs", "IMPORTANT", None]),
        "short_description": pick(
            [
                _random_phrase(pick, 3),
                _random_phrase(pick, 2),
                "disk quota",
                pick(TITLES),
                SAMPLE_TEXTS[3],
            ]
        ),
        "description": pick(SAMPLE_TEXTS),
        "close_code": pick(["Solved"] * 5 + ["Duplicate", None]),
        "close_notes": pick(SAMPLE_TEXTS),
    }
    return {
        "metadata": pick(
            [{"incident_number": f"META{number}", "sys_id": f"meta{number % 9}"}, None]
        ),
        "incident_fields": pick([fields] * 15 + [None]),
        "discussions": pick(
            [
                {
                    "customer_facing_comments": make_thread(),
                    "internal_work_notes": make_thread(),
                }
            ]
            * 9
            + [None]
        ),
    }


def _make_ticket_files(pick):
    attachments = [
        None,
        [],
        "none",
        [{"file_name": "a.log"}, 5, {"file_name": 7}, {}, {"file_name": " b "}],
    ]
    tickets = [
        _random_ticket(pick, number) | {"attachments": pick(attachments)}
        for number in range(40, 100)
    ]
    for ticket in tickets[::7]:
        malformed_threads = {
            "customer_facing_comments": [5, "x", {"text": 7}],
            "internal_work_notes": {"attachments": 1},
        }
        ticket |= {"discussions": malformed_threads}
    tickets = [value | {"source_path": "old"} for value in tickets] + SCHEMA_MISMATCHES
    texts = [
        json.dumps(value, indent=pick([None, 1]), ensure_ascii=pick([True, False]))
        for value in tickets
    ]
    texts += [
        None,
        *MALFORMED_JSON,
        '\r\n{"incident_fields": 1, '
        + json.dumps(make_ticket(7, opened_at="2022"))[1:],
    ]
    path_templates = ["a/{}.json"] * 6 + ["a-1/é +%20{}.json", "{}.json"]
    rows = [
        (
            pick(path_templates).format(n),
            make_timestamp(pick([1, 2]), pick([0, 23]), pick([0, 59])),
            t,
        )
        for n, t in enumerate(texts)
    ]
    return rows + [
        (name, make_timestamp(9), texts[0]) for name in ("a/1.JSON", "a/2.json.bak")
    ]


def _make_shard_lines(pick):
    embedded = [
        None,
        " ",
        "{cut",
        "[1]",
        "null",
        5,
        [1],
        {"incident_fields": {"number": " I "}},
        json.dumps(make_ticket(3)),
    ]
    records = [
        _random_ticket(pick, n) | {"source_path": f"t/{n}.json"} for n in range(30)
    ]
    for record in records[::4]:
        record |= {
            "state": pick(["", " ", "Top"]),
            "rejection_reasons": pick([" one ", [" A", None, "", 1], {"k": 1}]),
        }
    records += [
        {
            "incident_number": f"FLAT{n}",
            "number": "x",
            "source_path": f"t/{n}.json",
            "original_ticket_json": value,
        }
        for n, value in enumerate(embedded)
    ]
    lines = [json.dumps(value) for value in records + records[:3] + SCHEMA_MISMATCHES]
    lines += [text for text in MALFORMED_JSON if "\n" not in text]
    shards = ["b/1.jsonl"] * 4 + ["a/2.jsonl.gz", "B/3.jsonl"]
    rows = [(pick(shards), number * 3, line) for number, line in enumerate(lines)]
    return rows + [(name, 0, lines[0]) for name in ("a/0.jsonl.tmp", "a/0.JSONL")]


def _make_model_replies(pick, paths):
    stages = ("gate", "gate_trial", "qa")
    requests = [
        (path, stage)
        for path in paths
        for stage in stages
        for _ in range(pick([0, 1, 1, 2, 5]))
    ]
    requests += [(HOT_PATH, "gate")] * (len(requests) // 2) + [
        (None, "gate"),
        (paths[0], "Gate"),
        ("unknown", "qa"),
    ]
    rows = []
    for reply_id, (path, stage) in enumerate(requests):
        if stage == "qa":
            text = pick(
                [
                    make_qa_reply(
                        pick(SAMPLE_TEXTS[3:5]), tags=[pick(WORDS), "a@example.org"]
                    ),
                    pick(QA_REPLIES),
                ]
            )
        else:
            text = pick([make_gate_reply(pick([65, 90, 90])), pick(GATE_REPLIES)])
        replied_at = make_timestamp(
            pick([1, 15, 22]), pick([0, 1, 2]), pick([0, 30]), pick([0, 0, 1])
        )
        completion_fields = (
            pick(["stop", "length", "", None]),
            pick([0, 7, 2**31 - 1, None]),
        )
        rows.append((reply_id, path, stage, replied_at, *completion_fields, text))
    return rows + rows[::9]


def _make_doc_files(pick):
    edge_case_markdown = (
        "\ufeff# Not a title\r\n"
        + "disk " * 20
        + "\r# Title  \n## [A](b) \n![x\n](y) [link](z) <!-- a\nb -->\n"
        "???+ tip 'x'\n    ***kernel*** {: .c } *a\n\n\n\n### deep\n```\n## in a fence\n"
    )
    edge_cases = {
        "index.md": edge_case_markdown
        + "tape\u2028" * 700
        + "\n## \n##  \n"
        + "mount " * 9,
        "a/z.md": make_markdown("Same", "disk quota"),
        "a-1/b.md": make_markdown("Same", "disk quota"),
        "a/index.md": "x" * 81
        + "\n## 39\n"
        + "y" * 39
        + "\n## 40\n"
        + "z" * 40
        + "\n#\n## Late\n# Late title",
        "a/reindex.md": "x" * 80,
        "a/Images/é.md": make_markdown("Up", "up down"),
        "a/img/skipped.md": make_markdown("Asset", "disk"),
        "a/upper.MD": make_markdown("Other suffix", "disk"),
        "a/empty.md": "",
        "a/unreadable.md": None,
    }
    duplicates = {f"copies/{n}.md": edge_cases["a/z.md"] for n in range(15)}
    regular_docs = {
        f"b/{n}.md": make_markdown(
            pick(WORDS), _random_phrase(pick, 2), _random_phrase(pick, 3)
        )
        for n in range(12)
    }
    return list((edge_cases | duplicates | regular_docs).items())


def _make_doc_changes(pick, paths):
    texts = [
        None,
        "short",
        *(make_markdown(pick(WORDS), _random_phrase(pick, 2)) for _ in range(6)),
    ]
    rows = [
        (
            n,
            pick(paths),
            make_timestamp(pick([1, 2, 3])),
            pick([True, False, False]),
            pick(texts),
        )
        for n in range(30)
    ]
    return rows + rows[::5]


def _make_filter_rules():
    standard_rules = [
        ("opened_at", "min", "2021-05-01"),
        ("opened_at", "min", " 2019 "),
        ("state", "allow", " CLOSED "),
        ("state", "allow", "Resolved"),
        ("close_code", "deny", "duplicate"),
        ("contact_type", "deny", "Phone"),
        ("short_description", "pattern", r"^re:.*\bquota$"),
        ("short_description", "pattern", r" \bοδος\b "),
        ("short_description", "pattern", r"(?P<a_word>\w+) (?P=a_word)\Z"),
        ("short_description", "pattern", " "),
        ("category", "deny", "Hardware"),
        ("assignment_group", "deny", "Security"),
        ("assignment_group", "deny", None),
    ]
    other_rules = [
        ("strict", "u_resource", "allow", "ülvane"),
        ("strict", "close_code", "allow", "Solved"),
        ("strict", "short_description", "pattern", "^re:"),
        ("lenient", "category", "allow", " "),
        ("locked", "state", "allow", None),
    ]
    return [("standard", *rule) for rule in standard_rules * 2] + other_rules


def _string_struct(names):
    return pa.struct(dict.fromkeys(names.split(), pa.string()))


_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_ID = pa.int64()
_VECTOR = pa.list_(pa.float32())
_THREAD_TYPE = pa.list_(_string_struct("created_by text"))
TABLE_SCHEMAS = {
    "ticket_files": {"path": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "ticket_records": {
        "record_id": _ID,
        "source_path": _TEXT,
        "loaded_at": _TIME,
        "metadata": _string_struct("incident_number sys_id"),
        "incident_fields": _string_struct(
            "number sys_id state active priority opened_at closed_at sys_updated_on sys_created_by assigned_to "
            "assignment_group contact_type category subcategory u_resource u_user_category short_description "
            "description close_code close_notes"
        ),
        "discussions": pa.struct(
            {
                "customer_facing_comments": _THREAD_TYPE,
                "internal_work_notes": _THREAD_TYPE,
            }
        ),
    },
    "shard_lines": {"shard": _TEXT, "line_no": _ID, "line": _TEXT},
    "model_replies": {
        "reply_id": _ID,
        "source_path": _TEXT,
        "stage": _TEXT,
        "replied_at": _TIME,
        "finish_reason": _TEXT,
        "completion_tokens": pa.int32(),
        "generated_text": _TEXT,
    },
    "doc_files": {"path": _TEXT, "content": _TEXT},
    "doc_changes": {
        "change_id": _ID,
        "path": _TEXT,
        "changed_at": _TIME,
        "is_deleted": pa.bool_(),
        "content": _TEXT,
    },
    "incident_lookups": {
        "lookup_id": _ID,
        "incident_number": _TEXT,
        "force_qa": pa.bool_(),
    },
    "handbook_chunks": {
        "chunk_id": _ID,
        **dict.fromkeys(
            ("path", "url", "page_title", "section_heading", "text"), _TEXT
        ),
        "embedding": _VECTOR,
    },
    "word_vectors": {"word": _TEXT, "weights": _VECTOR},
    "filter_rules": dict.fromkeys(
        ("rule_set", "field_name", "kind", "rule_value"), _TEXT
    ),
    "saved_searches": {"search_id": _ID, "query_text": _TEXT},
}


def write_tables(output_dir, rows_by_table):
    """Write all tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_synthetic_tables(output_dir, seed=7):
    """Write edge-case tables with key skew: one path holds a third of the tickets and replies."""
    pick = random.Random(seed).choice
    rng = np.random.default_rng(seed)
    records = [
        (
            1000 - 7 * n,
            pick([HOT_PATH, f"t/{n}.json", pick([f"t/{n}.json", f" t/{n}.json "])]),
            make_timestamp(pick([1, 15, 22]), pick([-1, 0, 1]), pick([0, 30])),
            *_random_ticket(pick, n).values(),
        )
        for n in range(90)
    ]
    files = _make_ticket_files(pick)
    docs = _make_doc_files(pick)
    paths = sorted(
        {row[1] for row in records}
        | {row[0] for row in files}
        | {f"t/{n}.json" for n in range(30)}
    )
    weights = dict(zip(WORDS, rng.normal(size=(len(WORDS), 64)).astype(np.float32)))
    weights["down"] = -weights["up"]
    vectors = [
        vector / np.linalg.norm(vector)
        for vector in [*weights.values(), *[weights["disk"]] * 8]
    ]
    searches = [
        None,
        " ",
        ":",
        "re:",
        "STATE:closed\u00a0disk",
        "path:t/1",
        "owner:quota",
        "a,1",
        "οδος",
        "a:b:c",
        "x",
    ]
    lookups = [
        "INC1",
        " INC1\n",
        "inc1",
        "",
        None,
        "FLAT2",
        "true",
        *(f"INC{n}" for n in range(2, 30)),
    ]
    return write_tables(
        output_dir,
        {
            "ticket_records": records,
            "ticket_files": files,
            "shard_lines": _make_shard_lines(pick),
            "model_replies": _make_model_replies(pick, paths),
            "doc_files": docs,
            "doc_changes": _make_doc_changes(
                pick, [path for path, _ in docs[::2]] + ["new/page.md", "img/new.md"]
            ),
            "incident_lookups": [
                (n, number, pick([True, False, None]))
                for n, number in enumerate(lookups * 2)
            ],
            "handbook_chunks": [
                (
                    100 - n,
                    f"{n}.md",
                    f"url/{n}",
                    pick(["", "Page"]),
                    f" Part {n}",
                    pick(SAMPLE_TEXTS[1:]),
                    vector,
                )
                for n, vector in enumerate(vectors)
            ],
            "word_vectors": weights.items(),
            "filter_rules": _make_filter_rules(),
            "saved_searches": enumerate([*searches, "short_description:closed", "x"]),
        },
    )
