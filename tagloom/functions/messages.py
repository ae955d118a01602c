"""JSON request parsing and response serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    equal_null,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    named_struct,
    octet_length,
    regexp_like,
    regexp_replace,
    startswith,
    substr,
    to_json,
    when,
    xxhash64,
)

from tagloom.functions.arrays import ColumnOrName, evaluate_once

OK = "ok"
MALFORMED = "malformed"
NO_QUESTION = "no_question"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Payloads shorter than this cannot hit the parser's other limits, which are not configurable.
_SAFE_LENGTH = 1000
_JSON_STRING = r'(?s)"((?:[^"\\]+|\\.)*+"?)'
_MARKER_PREFIX = "_"
_ENVELOPE_SCHEMA = (
    f"items array<struct<{_MARKER_PREFIX}question: string, seal: string>>, error string"
)


def parse_request(payload: ColumnOrName) -> Column:
    """Parse a request into ``struct<status, question>``.

    The status is ``malformed`` unless the payload is exactly one strict JSON object,
    ``no_question`` unless that object's ``question`` is a string, and otherwise ``ok``.

    ``from_json`` alone is too permissive. It coerces ``42`` to ``"42"``, so every JSON string,
    including keys, is first prefixed with a marker. It ignores content after the first value, so
    the payload is wrapped in an array that must end with a sentinel (``seal``): a hash of the
    payload, which the payload cannot forge. It also continues after errors, so the corrupt record
    column is checked.
    """
    payload = coalesce(payload, lit(""))
    sentinel = xxhash64(payload).cast("string")
    prefixed = regexp_replace(
        _sanitize_payload(payload), _JSON_STRING, f'"{_MARKER_PREFIX}$1'
    )
    envelope = concat(
        lit('{"items":['), prefixed, lit(',{"seal":"'), sentinel, lit('"}]}')
    )
    starts_with_object = regexp_like(payload, lit(r"^[ \t\r\n]*\{"))

    def validate_request(parsed: Column) -> Column:
        has_sentinel = equal_null(get(parsed["items"], 1)["seal"], sentinel)
        is_well_formed = starts_with_object & isnull(parsed["error"]) & has_sentinel
        question = get(parsed["items"], 0)[f"{_MARKER_PREFIX}question"]
        return (
            when(~is_well_formed, _build_parse_result(MALFORMED))
            .when(
                startswith(question, lit(_MARKER_PREFIX)),
                _build_parse_result(OK, substr(question, lit(2))),
            )
            .otherwise(_build_parse_result(NO_QUESTION))
        )

    return evaluate_once(
        from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), validate_request
    )


def _sanitize_payload(payload: Column) -> Column:
    """Rewrite a payload to stay within parser limits without changing its validity or question.

    The parser rejects very long keys, so they are replaced with empty ones. It cannot convert deeply
    nested values to strings, so each array or object is moved under an empty key and replaced with 0.
    """
    string_pattern = r'"(?:[^"\\]+|\\.)*+"'
    long_key_pattern = (
        r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){100,}+"(?=\s*+:)'
    )
    container_key_pattern = rf"{string_pattern}(?=\s*+:\s*+[\[{{])"

    def build_scan_pattern(key_pattern: str) -> str:
        return rf'(?s)\G((?:[^"]+|(?!{key_pattern}){string_pattern})*+)({key_pattern})'

    renamed = regexp_replace(payload, build_scan_pattern(long_key_pattern), '$1""')
    sanitized = regexp_replace(
        renamed, build_scan_pattern(container_key_pattern), '$1$2:0,""'
    )
    return when(octet_length(payload) > _SAFE_LENGTH, sanitized).otherwise(payload)


def _build_parse_result(status: str, question: Column | None = None) -> Column:
    return named_struct(lit("status"), lit(status), lit("question"), lit(question))


def format_response(tags: ColumnOrName) -> Column:
    """Serialize tags as ``{"tags":[["a","b"]]}``, with one inner list per question. Null input returns null."""
    return when(isnotnull(tags), to_json(named_struct(lit("tags"), array(tags))))
