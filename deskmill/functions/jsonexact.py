"""Executor-side fallbacks for the rare JSON that exceeds Spark's parser limits or that Spark would alter on output."""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Collection, Iterator
from contextlib import suppress

from pyspark.sql.variant_utils import VariantBuilder

# An unterminated string matches to the end of the input, so quotes inside it aren't retried as new strings.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_DELIMITER = re.compile(_STRING_PATTERN + "|[][{},]", re.DOTALL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_JSON_WHITESPACE = " \t\r\n"
_COLON = re.compile(f"[{_JSON_WHITESPACE}]*+:")
# Variant limits: total size in bytes, and digits per number.
_MAX_VARIANT_BYTES, _MAX_DIGITS = 128 << 20, 38
# Matches the nesting limit of Spark's parser, so small and large documents parse consistently.
_MAX_LAYER_DEPTH = 1000


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder with four-byte offsets. The format and the JVM allow them, but PySpark stops at three bytes."""

    def _get_integer_size(self, value: int) -> int:
        return 4 if value >= 1 << 24 else super()._get_integer_size(value)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _parse_number(text: str) -> int | float:
    """Parse an integer. Like Spark, fall back to a double beyond the variant digit limit so it stays numeric."""
    return int(text) if len(text.lstrip("-")) <= _MAX_DIGITS else float(text)


def _load(text: str) -> object:
    return json.loads(text, parse_int=_parse_number, parse_constant=_reject_constant)


def _marks(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(delimiter, offset, nesting depth)`` for each bracket, brace and comma outside string literals."""
    depth = 0
    for token in _STRING_OR_DELIMITER.finditer(text):
        if (delimiter := text[token.start()]) != '"':
            depth += delimiter in "[{"
            yield delimiter, token.start(), depth
            depth -= delimiter in "]}"


def _split_into_layers(
    text: str, placeholder_prefix: str
) -> tuple[list[str], dict[str, slice]]:
    """Split JSON into layers to bound recursion. Return the layers (outermost last) and each inner layer's span.

    Each inner layer is replaced in its parent by a string of ``placeholder_prefix`` plus its index. Raises
    ValueError if a layer is unclosed or appears as an object key.
    """
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 5 * _MAX_LAYER_DEPTH))
    layers = []
    spans = {}
    stack = [[]]
    starts = []
    cursor = 0
    for delimiter, offset, depth in (
        _marks(text) if text.count("[") + text.count("{") > _MAX_LAYER_DEPTH else ()
    ):
        if delimiter == "," or depth <= 1 or depth % _MAX_LAYER_DEPTH != 1:
            continue
        if delimiter in "[{":
            stack[-1].append(text[cursor:offset])
            stack.append([])
            starts.append(cursor := offset)
        else:
            placeholder = f'"{placeholder_prefix}{len(layers)}"'
            layers.append(
                "".join([*stack.pop(), text[cursor : (cursor := offset + 1)]])
            )
            spans[placeholder] = slice(starts.pop(), cursor)
            stack[-1].append(placeholder)
            if _COLON.match(text, cursor):
                raise ValueError("Only a string can be a key.")
    if starts:
        raise ValueError("A value is never closed.")
    return [*layers, "".join([*stack[0], text[cursor:]])], spans


def _parse_deeply_nested(text: str) -> object:
    """Parse JSON layer by layer. Values nested below the outermost layer are validated and kept as raw text."""
    placeholder_prefix = uuid.uuid4().hex
    (*inner_layers, outermost), spans = _split_into_layers(text, placeholder_prefix)
    for layer in inner_layers:
        _load(layer)
    return _load(
        re.sub(
            f'"{placeholder_prefix}[0-9]+"',
            lambda match: json.dumps(text[spans[match[0]]]),
            outermost,
        )
    )


def _as_variant(value: object) -> dict[str, bytes]:
    sanitized_json = _LONE_SURROGATE.sub("?", json.dumps(value, ensure_ascii=False))
    return dict(
        zip(
            ("value", "metadata"),
            _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(sanitized_json),
        )
    )


def as_document(text: str) -> dict[str, bytes] | None:
    """Build a variant like ``jsontext.parse``, without Spark's parser limits. Return None if invalid or over 128 MB."""
    with suppress(ValueError):
        return _as_variant([_parse_deeply_nested(text)])
    return None


def object_in_reply(reply: str) -> dict[str, bytes] | None:
    """Extract a variant from an unfenced reply like ``jsontext.extract_json_object``, without Spark's parser limits."""
    if reply.lstrip().startswith(("[", '"')) and as_document(reply.strip()):
        return None
    with suppress(ValueError, StopIteration):
        return _as_variant(_parse_deeply_nested(first_object(reply)))
    return None


def first_object(text: str) -> str:
    """Return the text of the JSON object that starts at the first brace, assuming it is valid."""
    text = text[text.index("{") :]
    return text[
        : next(
            offset
            for delimiter, offset, depth in _marks(text)
            if delimiter == "}" and depth == 1
        )
        + 1
    ]


def _parse_raw_members(text: str) -> dict[str, str]:
    """Map each key of a valid JSON object to its raw member text. For duplicate keys, keep the last."""
    offsets = [offset for _, offset, depth in _marks(text) if depth == 1]
    members = filter(
        None,
        (
            text[start + 1 : end].strip(_JSON_WHITESPACE)
            for start, end in zip(offsets, offsets[1:])
        ),
    )
    return {json.JSONDecoder().raw_decode(member)[0]: member for member in members}


def member_text(text: str, key: str) -> str | None:
    """Return the raw JSON value for ``key`` in a valid object, or None if it is missing, null or a string."""
    if (member := _parse_raw_members(text).get(key)) is None:
        return None
    value = member[json.JSONDecoder().raw_decode(member)[1] :].lstrip(
        _JSON_WHITESPACE + ":"
    )
    return None if value == "null" or value.startswith('"') else value


def update_members(
    text: str, drop_keys: Collection[str], updates: dict[str, str]
) -> str:
    """Upsert and drop members of a valid JSON object and return it on one line. Other members aren't reserialized."""
    members = _parse_raw_members(text) | {
        key: f"{json.dumps(key)}:{json.dumps(value)}" for key, value in updates.items()
    }
    return re.sub(
        r"[\r\n][ \t\r\n]*",
        "",
        "{" + ",".join(members[key] for key in members if key not in drop_keys) + "}",
    )


def _reformat_layer(layer: str, **layout: object) -> str:
    serialized = json.dumps(json.loads(layer), sort_keys=True, **layout)
    if "Infinity" in serialized:
        # Python serializes numbers that overflow a double as Infinity, which isn't valid JSON.
        serialized = re.sub(
            f"({_STRING_PATTERN})|Infinity",
            lambda match: match[1] or "1e999",
            serialized,
        )
    return serialized


def reprinted(text: str, **layout: object) -> bytes:
    """Reserialize valid JSON of any depth with sorted keys and exact integers, passing ``layout`` to ``json.dumps``.

    Only the outermost layer is indented, because whitespace would otherwise grow quadratically with depth.
    """
    sys.set_int_max_str_digits(0)
    placeholder_prefix = uuid.uuid4().hex
    compact_layout = layout | {"indent": None, "separators": (",", ":")}
    (*inner_layers, outermost), _ = _split_into_layers(text, placeholder_prefix)

    def split_on_placeholders(serialized: str) -> list[str | int]:
        """Return alternating text fragments and inner layer indexes, in reverse order."""
        parts = (
            re.split(f'"{placeholder_prefix}([0-9]+)"', serialized)
            if inner_layers
            else [serialized]
        )
        return [int(part) if index % 2 else part for index, part in enumerate(parts)][
            ::-1
        ]

    fragments = []
    stack = split_on_placeholders(_reformat_layer(outermost, **layout))
    while stack:
        if isinstance(part := stack.pop(), int):
            stack += split_on_placeholders(
                _reformat_layer(inner_layers[part], **compact_layout)
            )
        else:
            fragments.append(part)
    return "".join(fragments).encode(errors="backslashreplace")
