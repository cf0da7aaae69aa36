"""Strict JSON parsing with null-safe access to the parsed values.

``parse`` converts text to a *document*, which ``read`` and ``keys`` query. A type mismatch returns null, and any
value read as a string returns its compact JSON text. Duplicate keys require ``session.configure_session``.

All texts are parsed and serialized in the JVM. Only those it would reject as oversized, or alter, fall back to Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from deskmill.functions.jsonexact import (
    as_document,
    first_object,
    member_text,
    object_in_reply,
    reprinted,
    update_members,
)
from deskmill.functions.text import let, trim

# Casting to this type is free and succeeds only for objects.
_EMPTY_STRUCT_SCHEMA = "struct<>"
_KEYS_ONLY_SCHEMA = f"map<string, {_EMPTY_STRUCT_SCHEMA}>"
# Code fences that models put around their JSON, in removal order.
_CODE_FENCES = ("```json", "```JSON", "```")
# Spark's parser rejects 1,000 digits or nesting levels, and far longer strings and keys, so shorter texts always fit.
_MIN_OVERSIZED_BYTES = 1000
# Values that may not round-trip through Spark: fractions, exponents, very long integers and unpaired surrogates.
_LOSSY_VALUE_PATTERN = (
    r"[:,\[]\s*+-?(?:[0-9]{38}|[0-9]++[.eE])[-+.eE0-9]*+\s*+[,\]}]"
    r"|\\(?:\\u[dD]|u[dD][89abAB]..(?!\\u[dD][c-fC-F])|(?<!\\u[dD][89abAB]..\\)u[dD][c-fC-F])"
)
# Characters that Spark escapes in upper case, or sorts after those beyond U+FFFF.
_ESCAPE_OR_ORDER_MISMATCH_PATTERN = r"\\u(?:00[01]|[eEfF])|[\uE000-\uFFFF]"
# The last character in a key that Spark sorts after those beyond U+FFFF.
_KEY_ORDER_MISMATCH_PATTERN = (
    r'(?:[\uE000-\uFFFF]|\\u[eEfF])(?:[^"\\\uE000-\uFFFF]++|\\(?!\\?u[eEfF]).)*+"\s*+:'
)
_PLAIN_OR_ESCAPED_RUN_PATTERN = r"(?:[ -\[\]-~]++|\\[^u])++|(?:\\u....)++|[^ -~]++"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# A bracket and the text up to the next change in depth. Empty arrays and objects are treated as scalars.
_BRACKET_SEGMENT_PATTERN = (
    rf'[\[\]{{}}](?:{_STRING_PATTERN}|[^"\[\]{{}}]++|\[\]|\{{\}})*+'
)


def _apply_fallback_udf(
    func: Callable[..., object],
    return_type: DataType,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` in an Arrow UDF to each row where ``text`` is not null."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [None if row[0] is None else func(*row) for row in rows], arrow_type
        )

    return F.arrow_udf(process_batch, return_type)(text, *extra_cols)


def parse(text: Column) -> Column:
    """Parse ``text`` into a document; null unless it is exactly one valid JSON value within Spark's size limits."""
    # Spark ignores trailing content after the first value. To detect it, parse the array [text, hash of text]:
    # the hash is the second element only if nothing follows the value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return let(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == sentinel, parsed
        ),
    )


def _may_be_oversized(text: Column, document: Column) -> Column:
    return document.isNull() & (F.octet_length(text) >= _MIN_OVERSIZED_BYTES)


def parse_oversized(text: Column, document: Column) -> Column:
    """Return ``document``, falling back to parsing in Python where ``text`` exceeded Spark's size limits."""
    fallback_text = F.when(_may_be_oversized(text, document), text)
    return F.coalesce(
        document, _apply_fallback_udf(as_document, VariantType(), fallback_text)
    )


def read(document: Column | str, path: str = "", as_type: str = "string") -> Column:
    """Return the value at a dotted path (the root by default); null if missing or not castable to ``as_type``."""
    return F.try_variant_get(document, f"$[0].{path}" if path else "$[0]", as_type)


def is_object(document: Column | str, path: str = "") -> Column:
    """Check whether the value at ``path`` is an object."""
    return read(document, path, _EMPTY_STRUCT_SCHEMA).isNotNull()


def list_length(document: Column | str, path: str) -> Column:
    """Return the length of the array at ``path``, regardless of element type; 0 if it is not an array."""
    return F.coalesce(
        F.array_size(read(document, path, f"array<{_EMPTY_STRUCT_SCHEMA}>")), F.lit(0)
    )


def keys(document: Column | str) -> Column:
    """Return the document's top-level keys sorted by code point; null unless it is an object."""
    return F.sort_array(F.map_keys(read(document, as_type=_KEYS_ONLY_SCHEMA)))


def variant_keys(value: Column | str) -> Column:
    """Return the sorted top-level keys of a plain variant, as ``keys`` does for a document."""
    return F.sort_array(F.map_keys(F.try_variant_get(value, "$", _KEYS_ONLY_SCHEMA)))


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_boolean(value: Column) -> Column:
    """Check whether a variant is a JSON boolean."""
    return F.schema_of_variant(value) == "BOOLEAN"


def json_type_name(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    return (
        F.when(
            F.try_variant_get(value, "$", _EMPTY_STRUCT_SCHEMA).isNotNull(), "object"
        )
        .when(
            F.try_variant_get(value, "$", f"array<{_EMPTY_STRUCT_SCHEMA}>").isNotNull(),
            "array",
        )
        .when(is_string(value), "string")
        .when(is_boolean(value), "boolean")
        .when(F.is_variant_null(value), "null")
        .otherwise("number")
    )


def _strip_code_fences(reply: Column) -> Column:
    stripped = reply
    for fence in _CODE_FENCES:
        stripped = F.replace(stripped, F.lit(fence))
    return F.when(reply.contains(_CODE_FENCES[-1]), stripped).otherwise(reply)


def extract_json_object(reply: Column) -> Column:
    """Extract the object starting at the first brace of a model's reply as a variant; null if there is none.

    Code fences and surrounding text are ignored. A reply that is valid JSON of another type returns null,
    even if it contains nested objects. Malformed JSON is not repaired.
    """

    def parse_from_first_brace(text: Column) -> Column:
        # This relies on Spark ignoring trailing content after the first value.
        start = F.instr(text, "{")
        is_non_object_json = (
            text.rlike(r'^[^{\["]*+[\["]') & let(trim(text), parse).isNotNull()
        )
        candidate = F.when(start == 1, text).when(
            (start > 1) & ~is_non_object_json, F.substr(text, start)
        )
        return F.try_parse_json(candidate)

    return let(_strip_code_fences(reply), parse_from_first_brace)


def extract_oversized_json_object(reply: Column, extracted: Column) -> Column:
    """Return the object ``extracted`` by ``extract_json_object``, retrying possibly oversized replies in Python."""
    # Spark's size limits may prevent parsing the object, or detecting that the whole reply is an array or a string.
    is_ambiguous = extracted.isNull() | reply.rlike(r'^[^{\["]*+[\["]')
    needs_python = (
        (F.octet_length(reply) >= _MIN_OVERSIZED_BYTES)
        & is_ambiguous
        & reply.contains("}")
    )
    fallback = _apply_fallback_udf(
        object_in_reply, VariantType(), F.when(needs_python, _strip_code_fences(reply))
    )
    return F.when(needs_python, fallback).otherwise(extracted)


def read_lossless(text: Column, document: Column, key: str) -> Column:
    """Read a top-level key as a string, preserving the full precision and nesting of non-string values."""
    fallback_text = F.when(_may_be_lossy(text, document), text)
    return F.coalesce(
        _apply_fallback_udf(partial(member_text, key=key), StringType(), fallback_text),
        read(document, key),
    )


def extract_json_text(reply_column: str, extracted_column: str) -> Column:
    """Return lossless JSON text for the result of ``extract_json_object``, given the reply and result column names."""
    reply = F.col(reply_column)
    extracted = F.col(extracted_column)
    may_be_deep = F.regexp_count(reply, F.lit(r"[\[{]")) >= _MIN_OVERSIZED_BYTES
    fallback_text = F.when(
        extracted.isNotNull() & (reply.rlike(_LOSSY_VALUE_PATTERN) | may_be_deep),
        _strip_code_fences(reply),
    )
    return F.coalesce(
        _apply_fallback_udf(first_object, StringType(), fallback_text),
        extracted.cast("string"),
    )


@dataclass(frozen=True)
class MemberEdit:
    """Sets an object's ``key`` to a string ``value`` and removes its ``dropped`` keys. No other value changes."""

    key: str
    value: Column
    dropped: tuple[str, ...] = ()

    def second_look(self, text: Column, document: Column) -> Column:
        """In one Python UDF, parse oversized text into ``document`` and edit oversized or lossy text into ``line``."""
        key, dropped = self.key, self.dropped

        def parse_and_edit(original: str, was_rejected: bool, value: str) -> dict:
            parsed = as_document(original) if was_rejected else None
            is_editable = (parsed or not was_rejected) and original.lstrip().startswith(
                "{"
            )
            return {
                "document": parsed,
                "line": (
                    update_members(original, dropped, {key: value})
                    if is_editable
                    else None
                ),
            }

        return_type = (
            StructType().add("document", VariantType()).add("line", StringType())
        )
        fallback_text = F.when(
            _may_be_oversized(text, document) | _may_be_lossy(text, document), text
        )
        return _apply_fallback_udf(
            parse_and_edit, return_type, fallback_text, document.isNull(), self.value
        )

    def line(self, document: Column, fallback: Column) -> Column:
        """Serialize the edited object as one line, preferring the ``fallback`` result from ``second_look``."""
        members = read(document, as_type="map<string, variant>")
        retained_members = F.map_filter(
            members, lambda name, _: ~name.isin(self.key, *self.dropped)
        )
        new_member = F.create_map(F.lit(self.key), self.value.cast("variant"))
        return F.coalesce(
            fallback["line"], F.to_json(F.map_concat(retained_members, new_member))
        )


def _may_be_lossy(text: Column, document: Column) -> Column:
    """Check whether serializing the document may alter its value. Documents parsed in Python have no second element."""
    return document.isNotNull() & (
        F.try_variant_get(document, "$[1]", "string").isNull()
        | text.rlike(_LOSSY_VALUE_PATTERN)
    )


def _escape_non_ascii(printed: Column) -> Column:
    """Rewrite Spark-serialized JSON with lower-case escapes for everything except printable ASCII."""

    def escape(part: Column) -> Column:
        unicode_escapes = F.regexp_replace(
            F.hex(F.encode(part, "UTF-16BE")), "....", r"\\u$0"
        )
        escaped = F.when(part.startswith("\\u"), part).when(
            F.ascii(part) > ord("~"), unicode_escapes
        )
        return F.coalesce(F.lower(escaped), part)

    parts = F.regexp_extract_all(printed, F.lit(_PLAIN_OR_ESCAPED_RUN_PATTERN), 0)
    return F.when(
        printed.rlike(r"[^ -~]|\\u"), F.array_join(F.transform(parts, escape), "")
    ).otherwise(printed)


def canonicalize_json(text: Column, document: Column) -> Column:
    """Canonicalize valid JSON: sort keys, remove whitespace and escape everything except printable ASCII."""
    needs_python = text.rlike(_KEY_ORDER_MISMATCH_PATTERN) | _may_be_lossy(
        text, document
    )
    serialize_compact = partial(reprinted, separators=(",", ":"))
    serialized = let(F.to_json(read(document, as_type="variant")), _escape_non_ascii)
    return F.coalesce(
        _apply_fallback_udf(
            serialize_compact, StringType(), F.when(needs_python, text)
        ),
        serialized,
    )


def _indent_json(compact: Column) -> Column:
    """Format compact JSON with one value per line and two-space indentation."""
    spaced = compact
    for separator, whitespace in ((":", " "), (",", "\n")):
        spaced = F.regexp_replace(
            spaced,
            rf'\G(?:{_STRING_PATTERN}|[^"{separator}]++)*+{separator}',
            f"$0{whitespace}",
        )
    segments = F.regexp_extract_all(spaced, F.lit(_BRACKET_SEGMENT_PATTERN), 0)
    indexed = F.transform(
        segments, lambda text, index: F.struct(index.alias("place"), text.alias("text"))
    )

    def is_opening(segment: Column) -> Column:
        return segment["text"].startswith("{") | segment["text"].startswith("[")

    def indent_segment(segment: Column, text: Column, depth: Column) -> Column:
        line_start = F.concat(F.lit("\n"), F.repeat(F.lit("  "), depth))
        return F.struct(
            segment["place"].alias("place"),
            F.replace(text, F.lit("\n"), line_start).alias("text"),
        )

    # ``rank`` counts the preceding brackets of the same kind (opening or closing). That gives a segment's depth
    # without a running sum, which would copy the accumulated text at every step.
    def format_opening(segment: Column, rank: Column) -> Column:
        text = F.concat(
            F.substring(segment["text"], 1, 1),
            F.lit("\n"),
            F.substr(segment["text"], F.lit(2)),
        )
        return indent_segment(segment, text, 2 * rank - segment["place"] + 1)

    def format_closing(segment: Column, rank: Column) -> Column:
        return indent_segment(
            segment,
            F.concat(F.lit("\n"), segment["text"]),
            segment["place"] - 2 * rank - 1,
        )

    def join_segments(all_segments: Column) -> Column:
        opening = F.transform(F.filter(all_segments, is_opening), format_opening)
        closing = F.transform(
            F.filter(all_segments, lambda segment: ~is_opening(segment)), format_closing
        )
        return F.array_join(F.sort_array(F.concat(opening, closing))["text"], "")

    return F.when(
        F.substring(compact, 1, 2).rlike(r"[\[{][^\]}]"), let(indexed, join_segments)
    ).otherwise(compact)


def pretty_print_json(text: Column, document: Column) -> Column:
    """Pretty-print valid JSON with sorted keys and one value per line."""
    needs_python = text.rlike(_ESCAPE_OR_ORDER_MISMATCH_PATTERN) | _may_be_lossy(
        text, document
    )
    serialize_pretty = partial(reprinted, indent=2, ensure_ascii=False)
    serialized = let(F.to_json(read(document, as_type="variant")), _indent_json)
    return F.coalesce(
        _apply_fallback_udf(serialize_pretty, StringType(), F.when(needs_python, text)),
        serialized,
    )
