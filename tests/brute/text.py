"""Pure-Python reference implementations of the scalar functions."""

from __future__ import annotations

import json
import re

THREADS = ("customer_facing_comments", "internal_work_notes")
INVALID_JSON = object()


def get_nested(value, path):
    for key in path.split("."):
        value = value.get(key) if type(value) is dict else None
    return value


def as_text(value):
    if value is None or type(value) is str:
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def tidy(value):
    return (as_text(value) or "").strip()


def field(ticket, name):
    return tidy(get_nested(ticket, f"incident_fields.{name}"))


def first_non_empty(record, *paths):
    return next(
        (text for path in paths if (text := as_text(get_nested(record, path)))), ""
    )


def items(value):
    return value if type(value) is list else []


def _reject_json_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(parse_constant=_reject_json_constant)


def parse_strict_json(text):
    try:
        return _DECODER.decode(text)
    except (ValueError, TypeError):
        return INVALID_JSON


def reply_object(reply):
    unfenced = re.sub(
        "```", "", re.sub("```JSON", "", re.sub("```json", "", reply or ""))
    ).strip()
    if (parsed := parse_strict_json(unfenced)) is not INVALID_JSON:
        return parsed if type(parsed) is dict else None
    try:
        return _DECODER.raw_decode(unfenced, unfenced.index("{"))[0]
    except ValueError:
        return None


def parse_gate_reply(reply, threshold=70):
    """Parse a gate reply into (score, passed, reason, raw text)."""
    raw, parsed = tidy(reply), reply_object(reply)
    if parsed is None:
        is_truncated = raw[:1] == "{"
        score_matches = (
            re.findall(r'(?i)"score"\s*:\s*([0-9]+)', raw) if is_truncated else []
        )
        numeric_score = float([*score_matches, 0][0])
        reason = "invalid_json_truncated" if is_truncated else "invalid_json_from_llm"
    else:
        raw_score = parsed.get("score", 0)
        is_numeric = type(raw_score) in (int, float, bool) or (
            type(raw_score) is str
            and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", raw_score.strip())
        )
        numeric_score, reason = (
            (float(raw_score), tidy(parsed.get("reason")))
            if is_numeric
            else (0, "invalid_score")
        )
    score = int(sorted([0, numeric_score, 100])[1])
    return score, score >= threshold, reason or f"score_{score}", raw


def parse_qa_reply(reply):
    """Parse a Q&A reply into (success flag, question, answer, summary, tags, raw text)."""
    parsed = reply_object(reply)
    texts = [tidy(get_nested(parsed, key)) for key in ("question", "answer", "summary")]
    return (
        parsed is not None,
        *texts,
        list(filter(None, map(tidy, items(get_nested(parsed, "tags"))))),
        tidy(reply),
    )


def truncate(text, budget):
    if not text[budget:]:
        return text
    tail_indices = [index for index in range(budget) if index > 0.7 * budget]
    boundaries = (
        index + 1
        for delimiter in (". ", ".\n", "! ", "?\n", "? ", "\n")
        for index in reversed(tail_indices)
        if text.startswith(delimiter, index, budget)
    )
    return (
        text[:end].rstrip()
        if (end := next(boundaries, None))
        else text[:budget].rstrip() + "..."
    )


def classify_close_notes(notes):
    boilerplate_phrases = {
        "question answered",
        "questions answered",
        "resolved with no close notes",
        "closed by user",
        "closed by requester",
        "user resolved",
        "no information provided",
        "no additional information provided",
    }
    boilerplate_prefixes = (
        "resolved by user with comment:",
        "resolved by requester with comment:",
    )
    if notes.lower().removesuffix(
        "."
    ) in boilerplate_phrases or notes.lower().startswith(boilerplate_prefixes):
        return "boilerplate"
    return "useful" if notes else "empty"


def cleaned(entry):
    """Return an entry's cleaned text, or None for system and auto-close messages."""
    text = tidy(get_nested(entry, "text"))
    if tidy(get_nested(entry, "created_by")).lower() == "system" or re.search(
        "(?i)incident automatically closed", text
    ):
        return None
    text = re.sub(
        r"(?is)\[code\]\s*<pre><code>(.*?)</code></pre>\s*\[/code\]",
        lambda m: f"\n{m[1].strip()}\n",
        text,
    )
    text = re.sub(r"(?im)reply from:.*?(\n|$)|__+\s*\nFrom:|^From:\s*\n", "", text)
    return re.sub(r"\n{3,}", "\n\n", text).strip()


def thread_texts(ticket, name):
    return list(
        filter(None, map(cleaned, items(get_nested(ticket, f"discussions.{name}"))))
    )[::-1]


def fit_to_budget(texts, budget):
    """Return the thread truncated to its character budget, and the number of omitted entries."""
    included, remaining = [], list(texts)
    while (
        remaining
        and (
            available_chars := budget
            - sum(map(len, included))
            - 20 * (len(remaining) > 1)
        )
        > 50
    ):
        included.append(truncate(remaining.pop(0), available_chars))
    return "\n\n".join(
        included + [f"...[{len(remaining)} more comment(s) omitted]"] * bool(remaining)
    ), len(remaining)


def head_sections(ticket, budget):
    category = field(ticket, "category")
    user_category = field(ticket, "u_user_category")
    metadata = {
        "Resource": field(ticket, "u_resource"),
        "Category": category
        and " > ".join(filter(None, [category, field(ticket, "subcategory")])),
        "User category": user_category.lower() not in ("important", "other")
        and user_category,
        "Resolved": field(ticket, "close_code"),
    }
    metadata_line = " | ".join(
        f"{label}: {value}" for label, value in metadata.items() if value
    )
    title, description, notes = (
        field(ticket, name)
        for name in ("short_description", "description", "close_notes")
    )
    details_budget = budget * 15 // 100 - len(title) - 17
    details = (
        "\nDetails: " + truncate(description, details_budget)
        if description and details_budget > 50
        else ""
    )
    return (
        truncate(metadata_line, budget // 10),
        (
            f"Issue: {title}{details}"
            if title
            else truncate(description, budget * 15 // 100)
        ),
        truncate(notes, budget // 5) * (classify_close_notes(notes) == "useful"),
    )


def all_sections(ticket, budget):
    """Return the context before final truncation, and the number of omitted entries."""
    head = head_sections(ticket, budget)
    budget_pcts = (30, 25) if head[2] else (40, 35)
    threads, omitted = zip(
        *(
            fit_to_budget(thread_texts(ticket, name), budget * pct // 100)
            for name, pct in zip(THREADS, budget_pcts)
        )
    )
    labels = ("", "\n", "\nResolution:\n", "\nComments:\n", "\nWork Notes:\n")
    return "\n".join(
        label + text for label, text in zip(labels, head + threads) if text
    ), sum(omitted)


def context(ticket, budget=12000):
    return truncate(all_sections(ticket, budget)[0], budget)


def redaction(text):
    """Return the redacted text and the counts of emails, user paths and names replaced."""
    name_pattern = r"\b[A-Z][a-z]+(?:[- ][A-Z][a-z]+)?,\s+[A-Z][a-z]+(?:[- ][A-Z][a-z]+)?(?:\s+\(\w+\))?(?=\s|$|[,.])"
    text, email_count = re.subn(r"\b[\w.+-]+@[\w.-]+\.[a-zA-Z]{2,}\b", "[EMAIL]", text)
    text, home_count = re.subn(r"/global/homes/[a-z]/\w+", "/global/homes/[USER]", text)
    text, scratch_count = re.subn(r"/pscratch/[a-z]/\w+", "/pscratch/[USER]", text)
    text, name_count = re.subn(name_pattern, "[NAME]", text)
    return text, email_count, home_count + scratch_count, name_count


def redacted(text):
    return redaction(text)[0]


def plain_text(markdown):
    for pattern, replacement in (
        (r"(?s)!\[.*?\]\(.*?\)", ""),
        (r"\[([^\]]+)\]\([^\)]+\)", r"\1"),
        (r"(?s)<!--.*?-->", ""),
        (r"(?m)^[!?]{3}\+?\s+\w+.*$", ""),
        (r"\{[^}\n]+\}", ""),
        (r"(?m)^#{1,6}\s+", ""),
        (r"\*{1,3}([^*\n]+)\*{1,3}", r"\1"),
        (r"\n{3,}", "\n\n"),
    ):
        markdown = re.sub(pattern, replacement, markdown)
    return markdown.strip()


def parse_page(path, content):
    """Return (path, url, title, text) for a documentation page, or None for any other file."""
    *folders, name = path.split("/")
    if (
        content is None
        or not name.endswith(".md")
        or {"images", "img", "stylesheets"} & set(folders)
    ):
        return None
    lines = re.split("\r\n|\r|\n", content)
    segments = folders if name == "index.md" else [*folders, name.removesuffix(".md")]
    title = next(
        (line[2:].strip() for line in lines if line.startswith("# ") and line[2:]), ""
    )
    return (
        path,
        "https://docs.example.org/" + "".join(f"{segment}/" for segment in segments),
        title,
        "\n".join(lines),
    )


def chunks(path, url, title, content):
    sections = [(None, [])]
    for line in content.split("\n"):
        if line.startswith("## ") and line[3:]:
            sections[-1][1].append("")
            sections.append((line[3:].strip(), [""]))
        else:
            sections[-1][1].append(line)
    intro = sections[0][1]
    for index in [
        index for index, line in enumerate(intro) if line.startswith("# ") and line[2:]
    ][:1]:
        intro[index] = ""

    chunk_rows = []
    for heading, lines in sections:
        body = plain_text("\n".join(lines))
        heading, prefix, min_length = (
            (title, title, 81)
            if heading is None
            else (heading, f"{title} — {heading}", 40)
        )
        if len(body) >= min_length:
            chunk_rows.append(
                (
                    path,
                    len(chunk_rows),
                    url,
                    title,
                    heading,
                    f"{prefix}\n\n{body}"[:3000],
                )
            )
    return chunk_rows
