"""Tests for column functions on edge cases, and against naive reference implementations on random text.

All test data is synthetic, including the names, addresses and malformed JSON.
"""

import json
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from deskmill.functions import jsontext, markdown
from deskmill.functions.comments import (
    clean_comment_texts,
    close_notes_kind,
    truncate_thread,
)
from deskmill.functions.patterns import java_regex
from deskmill.functions.pii import redact, count_redactions
from deskmill.functions.text import shorten, trim, trim_long
from deskmill.operators.documents import with_document
from tests.brute import text as naive
from tests.made_up import MALFORMED_JSON
from tests.support import apply_column_function, table

EDGE_CASE_CHARACTERS = list("\n\r\x1c\x85\xa0\u2028\u0301\u200dé²½_𝐀😀İſ٣ ")


def random_strings(fragments, count=3000, longest=14):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


@pytest.mark.parametrize("function", [trim, trim_long])
def test_trim_strips_all_unicode_whitespace(spark, function):
    texts = [
        None,
        *(f"{chr(code_point)}a {chr(code_point)}" for code_point in range(0x3100)),
        *random_strings(["a", *EDGE_CASE_CHARACTERS], 500),
    ]
    assert apply_column_function(spark, function, texts) == [
        (text or "").strip() for text in texts
    ]


@pytest.mark.parametrize("budget", [0, 1, 10, 20, 30])
def test_shorten_matches_reference(spark, budget):
    texts = random_strings(
        ["ab", "😀", ". ", ".\n", "! ", "!\n", "? ", "?\n", "\n", "\xa0"], longest=25
    )
    assert apply_column_function(spark, lambda text: shorten(text, budget), texts) == [
        naive.truncate(t, budget) for t in texts
    ]


def test_shorten_prefers_a_full_stop_to_a_later_question_mark(spark):
    texts = ["x" * 15 + ". y? zzzz", "x" * 14 + ". yyyyyyy"]
    assert apply_column_function(spark, lambda text: shorten(text, 20), texts) == [
        "x" * 15 + ".",
        "x" * 14 + ". yyyy...",
    ]


def test_shorten_computes_sentence_boundary_threshold_in_double_precision(spark):
    assert apply_column_function(
        spark, lambda text: shorten(text, 180), ["x" * 126 + ". " + "y" * 99]
    ) == ["x" * 126 + "."]


@pytest.mark.filterwarnings("ignore:Possible:FutureWarning")
def test_java_regex_matches_python_semantics(spark):
    patterns = [
        *(
            r"\w+",
            r"\W",
            r"\s+",
            r"\S+",
            r"\d",
            r"\D",
            r"\ba\b",
            r"a\B",
            r".+",
            r"(?m)^a.*$",
            r"a$",
            r"a\Z",
            r"\v",
        ),
        *(
            r"[^\s\w]",
            r"[\w.-]+",
            r"[]a]",
            r"[^]a]",
            r"[a&&b[]",
            r"a{,2}b",
            r"a{2}",
            r"{a}",
            r"(?i)[is]+",
            r"\\b",
        ),
        *(r"(?P<x_1>.)(?P=x_1)", r"a(?#note)b", r"\U0001F600", r"(?x) a [ #] b"),
    ]
    texts = random_strings([*"aab[]&{}\\#\v", *EDGE_CASE_CHARACTERS], 1500, 8)
    actual = apply_column_function(
        spark,
        lambda t: F.array(
            *(F.regexp_replace(t, java_regex(p), "<$0>") for p in patterns)
        ),
        texts,
    )
    assert actual == [
        [re.sub(pattern, r"<\g<0>>", text) for pattern in patterns] for text in texts
    ]


def test_redaction_and_counts_match_reference(spark):
    fragments = [
        "Doe",
        "Doe, Jane",
        ", ",
        " ",
        "-",
        " (jd)",
        "a.b",
        "@",
        "@x.org",
        "/global/homes/a/",
        "/pscratch/b/",
    ]
    texts = random_strings(
        [*fragments * 3, "[NAME]", "[USER]", "[", *EDGE_CASE_CHARACTERS]
    )
    actual = apply_column_function(
        spark,
        lambda t: F.struct(redact(t), *count_redactions(t, redact(t)).values()),
        texts,
    )
    assert [tuple(row.values()) for row in actual] == list(map(naive.redaction, texts))


def test_redaction_of_adjacent_emails_matches_reference(spark):
    texts = random_strings(
        ["a", "é", "𝐀", "_", ".", "+", "-", "@", "b@c.de", "@x.org", " "], 4000, 9
    )
    assert apply_column_function(spark, redact, texts) == list(
        map(naive.redacted, texts)
    )


def test_redaction_takes_linear_time_on_one_long_token(spark):
    token = "a-" * 125_000
    texts = [f"{token} x@y.org", f"é {token}@{token}", f"x@{'a.' * 125_000}"]
    texts += [f"{'-' * 250_000}x@y.org", f"{token}@y.org"]
    start_time = time.monotonic()
    assert apply_column_function(spark, redact, texts) == [
        f"{token} [EMAIL]",
        *texts[1:3],
        f"{'-' * 250_000}[EMAIL]",
        "[EMAIL]",
    ]
    assert time.monotonic() - start_time < 30


def test_comment_cleaning_matches_reference(spark):
    fragments = [
        "[code]",
        "[CODE] <pre><code>",
        "</code></pre>[/code]",
        "Reply from:",
        "From:",
        "__",
        "\n",
        "\n",
        "x",
    ]
    comments = [
        {"created_by": "ann", "text": text}
        for text in random_strings(fragments * 3 + EDGE_CASE_CHARACTERS)
    ]
    comments += [
        {"created_by": author, "text": "x"}
        for author in (None, "\u3000SYSTEM\n", "systems", "a system")
    ]
    schema = "struct<created_by: string, text: string>"
    assert apply_column_function(
        spark,
        lambda comment: clean_comment_texts(F.array(comment))[0],
        comments,
        schema,
    ) == list(map(naive.cleaned, comments))


@pytest.mark.parametrize("budget", [0, 51, 71, 200])
def test_truncate_thread_matches_reference(spark, budget):
    rng = random.Random(2)
    texts = ["x" + text for text in random_strings(["wörd ", "end. ", "\n"], 200, 30)]
    threads = [rng.choices(texts, k=rng.randint(0, 6)) for _ in range(1500)]
    actual = apply_column_function(
        spark, lambda thread: truncate_thread(thread, budget), threads, "array<string>"
    )
    assert [tuple(row.values()) for row in actual] == [
        naive.fit_to_budget(thread, budget) for thread in threads
    ]


def test_boilerplate_close_notes_require_a_full_match(spark):
    expected_kinds = {
        "": "empty",
        "Question answered": "boilerplate",
        "NO ADDITIONAL INFORMATION PROVIDED.": "boilerplate",
        "Resolved by requester with comment:\nthanks": "boilerplate",
        "User resolved.\nHere is how.": "useful",
        "closed  by user": "useful",
    }
    assert apply_column_function(spark, close_notes_kind, expected_kinds) == list(
        expected_kinds.values()
    )


def test_markdown_parsing_matches_reference(spark):
    fragments = [
        "\n## ",
        "\n# ",
        "\n",
        "![",
        "[a",
        "](",
        ")",
        "<!--",
        "-->",
        "\n!?!+ ",
        "{",
        "}",
        "*",
        "**",
        "\u2028",
    ]
    pages = random_strings([*fragments, *["some plain words "] * 8], 1500, 40)
    assert apply_column_function(spark, markdown.plain_text, pages) == list(
        map(naive.plain_text, pages)
    )
    actual = apply_column_function(
        spark,
        lambda page: markdown.split_sections(page, markdown.page_title(page)),
        pages,
    )
    expected = [
        [chunk[4:] for chunk in naive.chunks(*naive.parse_page("a.md", page))]
        for page in pages
    ]
    assert [
        [tuple(section.values()) for section in page] for page in actual
    ] == expected


def test_page_urls(spark):
    url_suffixes = {
        "index.md": "",
        "a/index.md": "a/",
        "a/reindex.md": "a/reindex/",
        "a.md/é b.md.md": "a.md/é b.md/",
    }
    actual = apply_column_function(
        spark,
        lambda path: markdown.page_url(path, "https://x.example/docs"),
        url_suffixes,
    )
    assert actual == [
        f"https://x.example/docs/{suffix}" for suffix in url_suffixes.values()
    ]


JSON_FRAGMENTS = [
    '{"a":',
    '{"a": 1}',
    "{}",
    "}",
    "[",
    "]",
    ",",
    "1",
    '"',
    '"s"',
    " ",
    "\n",
    "\xa0",
    "null",
    "x",
    "```",
]


def test_json_parsing_is_strict(spark):
    texts = [None, *MALFORMED_JSON, *random_strings(JSON_FRAGMENTS, longest=5)]
    actual = apply_column_function(
        spark, lambda text: jsontext.parse(text).isNotNull(), texts
    )
    assert actual == [
        naive.parse_strict_json(text) is not naive.INVALID_JSON for text in texts
    ]


def test_extract_json_object_matches_reference(spark):
    replies = random_strings([*JSON_FRAGMENTS, "json", "JSON"], longest=6)
    actual = apply_column_function(
        spark, lambda reply: jsontext.extract_json_object(reply).cast("string"), replies
    )
    assert [text and json.loads(text) for text in actual] == list(
        map(naive.reply_object, replies)
    )


def test_canonicalize_json_preserves_large_integers_and_is_idempotent(spark):
    def canonicalize(lines):
        records = with_document(
            table(spark, "shard_lines", [("s", *line) for line in enumerate(lines)]),
            "line",
        )
        serialized = records.select(
            "line_no", jsontext.canonicalize_json(F.col("line"), F.col("document"))
        )
        return [text for _, text in sorted(serialized.collect())]

    texts = [
        '{"b": [%s], "a": "\\ud83d é\\u001F\\/", "a ": {"z": 1, "y": 2}}' % ("9" * 60),
        None,
    ]
    first_pass = canonicalize(texts)
    assert first_pass == [
        '{"a":"\\ud83d \\u00e9\\u001f/","a ":{"y":2,"z":1},"b":[%s]}' % ("9" * 60),
        None,
    ]
    assert canonicalize(first_pass) == first_pass


def cleaned_text(text):
    return clean_comment_texts(
        F.array(F.struct(F.lit("ann").alias("created_by"), text.alias("text")))
    )[0]


def test_cleaning_unclosed_markup_matches_backtracking_reference(spark):
    pages = random_strings(
        [
            "![",
            "[",
            "]",
            "](",
            "(",
            ")",
            "<!--",
            "-->",
            "-",
            "{",
            "}",
            "\n",
            "a",
            "$1",
            "\\",
        ],
        20_000,
        18,
    )
    assert apply_column_function(spark, markdown.plain_text, pages) == list(
        map(naive.plain_text, pages)
    )
    fragments = [
        "[code]",
        "<pre><code>",
        "[code]<pre><code>",
        "</code></pre>",
        "[/code]",
        "</code></pre> [/CODE]",
    ]
    comments = random_strings(
        [*fragments, " ", "\n", "a", "_", "__", "\nFrom:", "reply from:"], 20_000
    )
    assert apply_column_function(spark, cleaned_text, comments) == [
        naive.cleaned({"text": text}) for text in comments
    ]


@pytest.mark.parametrize(
    ("clean", "heads", "repeated"),
    [
        (
            markdown.plain_text,
            ["-->}](", "!!!", "*"],
            ["![a](", "![a] ", "[", "[a](", "[](", "<!--", "{", " ", "\n"],
        ),
        (
            cleaned_text,
            [":[/", ":[/[code]<pre><code>a"],
            ["[code]<pre><code>", "</code></pre>", "_", " ", "__\n"],
        ),
    ],
    ids=["pages", "comments"],
)
def test_cleaning_unclosed_markup_takes_linear_time(spark, clean, heads, repeated):
    texts = [
        prefix + fragment * (250_000 // len(fragment)) + suffix
        for prefix in heads
        for fragment in repeated
        for suffix in ".)"
    ]
    start_time = time.monotonic()
    assert None not in apply_column_function(spark, clean, texts)
    assert time.monotonic() - start_time < len(texts)
