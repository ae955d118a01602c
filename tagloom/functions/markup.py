"""HTML-to-text conversion and punctuation removal."""

from __future__ import annotations

import html
import json
import string
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

from tagloom.functions.arrays import (
    ColumnOrName,
    evaluate_once,
    sql_string,
    transform_sql,
)

# Every ASCII punctuation character except the hyphen.
PUNCTUATION = string.punctuation.replace("-", "")

_COMMENT = r"!--.*?-->"
_SCRIPT_OR_STYLE = r"(script|style)(?=[\s/>])(?>.*?</\1(?=[\s/>]))[^>]*+>"
_OPENER = r"!--|(?:script|style)[\s/>]"
_TAG_START = r"[/!?]?[a-z]"
_TAG = rf"""(?!{_OPENER}){_TAG_START}(?:[^>=]+|=\s*(?:"[^"]*+"|'[^']*+')?)*+>"""

# Unclosed markup is kept as text. Detecting it requires scanning to the end of the input, so the
# match also consumes what follows to avoid rescanning at each later "<". After a truncated tag, it
# consumes everything up to a comment, a script, or a quoted value that contains markup.
_PLAIN_VALUE = "|".join(
    rf"{quote}(?:[^{quote}<]+|<(?![/!?a-z]))*+{quote}" for quote in "\"'"
)
_CUT_OFF_TAG = (
    rf"""{_TAG_START}(?:[^<=]+|=\s*+(?:{_PLAIN_VALUE}|(?!["']))|<(?!{_OPENER}))*+"""
)
_UNCLOSED = rf"(?=!--|{_TAG_START})(?<=(<))((?={_OPENER}).*|[^>]*+\z|{_CUT_OFF_TAG})"
_MARKUP = rf"<(?is:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_TAG}|{_UNCLOSED})"

# Spark scans maps linearly, so the entities most common in escaped code come first.
_NAMED_CHARACTERS = {
    name: html5[name] for name in ("quot;", "gt;", "lt;", "amp;", "nbsp;")
} | html5
_NAMES_WITHOUT_SEMICOLON = sorted(
    (n for n in html5 if not n.endswith(";")), key=len, reverse=True
)

# HTML5 decodes numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    html.unescape(f"&#{code_point};") for code_point in range(128, 160)
)

# Parse "#233;" or "#xE9" into a code point, or null if it has too many digits.
_ENTITY_TO_CODE_POINT_SQL = """
    entity -> try_cast(
        IF(entity ILIKE '#x%',
           conv(regexp_extract(entity, '^#.0*([^;]{1,6});?$'), 16, 10),
           regexp_extract(entity, '([0-9]+)'))
        AS INT)"""
# Spark's chr only supports values up to 255, so decode from UTF-32 with a byte order mark instead.
_CODE_POINT_TO_CHAR_SQL = f"""
    number -> CASE
        WHEN number IS NULL OR number = 0 OR number > {0x10FFFF}
            OR number BETWEEN {0xD800} AND {0xDFFF} THEN {sql_string(chr(0xFFFD))}
        WHEN number BETWEEN 128 AND 159 THEN substr({sql_string(_WINDOWS_1252)}, number - 127, 1)
        ELSE decode(unhex(concat('0000FEFF', lpad(hex(number), 8, '0'))), 'UTF-32')
    END"""


def strip_markup(text: ColumnOrName) -> Column:
    """Remove HTML tags and entire comment, script and style blocks, without inserting whitespace.

    An unclosed comment, script or style is left unchanged, along with all text after it.
    """
    return regexp_replace(text, _MARKUP, "$2$3")


def decode_entities(text: ColumnOrName) -> Column:
    """Decode named and numeric character entities in one pass, following the HTML5 rules for text.

    The text is split on ampersands and only the start of each segment is decoded, so ``&amp;lt;``
    becomes ``&lt;``. Unknown entities are left unchanged.
    """
    entity_map = from_json(lit(json.dumps(_NAMED_CHARACTERS)), "map<string, string>")

    def decode_named(entity: Column) -> Column:
        return try_element_at(entity_map, entity)

    def decode_numeric(entity: Column) -> Column:
        code_points = transform_sql(array(entity), _ENTITY_TO_CODE_POINT_SQL)
        return get(transform_sql(code_points, _CODE_POINT_TO_CHAR_SQL), 0)

    def decode_prefix(
        segment: Column, pattern: str, decoder: Callable[[Column], Column]
    ) -> Column:
        """Return the segment with its leading entity decoded, or null if none is recognized."""
        matched_entity = get(regexp_extract_all(segment, lit(f"^(?:{pattern})"), 0), 0)
        return evaluate_once(
            matched_entity,
            lambda entity: when(
                isnotnull(entity), overlay(segment, decoder(entity), 1, length(entity))
            ),
        )

    def decode_segment(segment: Column, index: Column) -> Column:
        return coalesce(
            when(index == 0, segment),
            decode_prefix(segment, "[A-Za-z0-9]++;", decode_named),
            decode_prefix(segment, "#[0-9]++;?|#[xX][0-9A-Fa-f]++;?", decode_numeric),
            decode_prefix(segment, "|".join(_NAMES_WITHOUT_SEMICOLON), decode_named),
            concat(lit("&"), segment),
        )

    return array_join(transform(split(text, "&"), decode_segment), "")


def html_to_text(text: ColumnOrName) -> Column:
    """Convert HTML to plain text. Markup is stripped before decoding to preserve escaped code."""
    return decode_entities(strip_markup(text))


def delete_punctuation(text: ColumnOrName, punctuation: str = PUNCTUATION) -> Column:
    """Remove all occurrences of the given characters, so ``node.js`` becomes ``nodejs``."""
    if not punctuation:
        return concat(text)
    escaped = "".join(rf"\x{{{ord(character):x}}}" for character in punctuation)
    return regexp_replace(text, f"[{escaped}]+", "")


def clean_html(text: ColumnOrName, punctuation: str = PUNCTUATION) -> Column:
    """Convert HTML to plain text and remove punctuation, as is done for training data."""
    return delete_punctuation(html_to_text(text), punctuation)
