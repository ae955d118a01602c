"""Column functions for text normalization, tokenization and term extraction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    transform,
    trim,
)

from tagloom.functions.arrays import ColumnOrName, filter_not_in, filter_sql, sql_is_in
from tagloom.functions.markup import PUNCTUATION

# Regex character class contents: Unicode whitespace, currency signs, and symbols that always
# form a standalone token.
WHITE_SPACE = r"\s\p{Z}\x1c-\x1f\x85"
_CURRENCY = r"\p{Sc}\u20c0"
_SYMBOLS = r"""()\[\]{}"'`‘’“”«»;!%|©®…–—"""

# Matches a character that does not end a token.
_INSIDE_TOKEN = "|".join(
    [
        rf"[^{WHITE_SPACE}{_CURRENCY}{_SYMBOLS},.:?-]",
        r"-(?!-)",
        rf"\.(?!\.|[{WHITE_SPACE}]*+\z)",
        r",(?=[0-9])",
        r":(?=//)",
        rf"\?(?=[^{WHITE_SPACE}])",
    ]
)
# Matches a span of words and plain spaces, a standalone symbol, or a run of punctuation.
# Matching spans and then splitting on spaces is twice as fast as matching each token.
_STRETCH = rf"(?:[\w ]+|{_INSIDE_TOKEN})++[{_CURRENCY}]?|-+|\.+|,+|[^{WHITE_SPACE}]"


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using the Unicode root collation, so the JVM locale does not affect the result."""
    return lower(collate(text, "UNICODE")).cast("string")


def coerce_text(value: ColumnOrName, fill: str = "") -> Column:
    """Cast a value to a string, replacing null with ``fill``."""
    return coalesce(call_function("string", value), lit(fill))


def lower_trim(text: ColumnOrName) -> Column:
    """Lowercase text and trim leading and trailing spaces. Tabs and line breaks are preserved."""
    return trim(lower_case(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or only whitespace, or null for null input."""
    return regexp_like(text, lit(rf"^[{WHITE_SPACE}]*+\z"))


def tokenize(text: ColumnOrName, without: Iterable[str] = ()) -> Column:
    """Split text into tokens, keeping names such as ``node.js`` and ``c#`` intact.

    Text is split on whitespace and after a currency sign. These become separate tokens: brackets,
    quotes and a few other symbols; runs of hyphens, dots or commas; a comma unless a digit follows;
    a colon unless ``//`` follows; a question mark that ends a word; a period that ends the text.

    Tokens listed in ``without`` are filtered out at no extra cost.
    """
    space_delimited = array_join(regexp_extract_all(text, lit(_STRETCH), 0), " ")
    return filter_not_in(split(space_delimited, " "), ["", *without])


def drop_punct_tokens(tokens: ColumnOrName, punctuation: str = PUNCTUATION) -> Column:
    """Drop tokens that start with ``punctuation``: by default ``.net``, but not ``c#`` or ``-v``."""
    return filter_sql(
        tokens, f"token -> NOT {sql_is_in('substr(token, 1, 1)', punctuation)}"
    )


def compact_tokens(tokens: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace from each token and drop empty tokens."""
    trim_pattern = rf"^[{WHITE_SPACE}]++|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z"
    stripped = transform(tokens, lambda token: regexp_replace(token, trim_pattern, ""))
    return filter_not_in(stripped, [""])


def join_tokens(tokens: ColumnOrName) -> Column:
    """Join tokens with single spaces."""
    return array_join(tokens, " ")


def combine_text(title: ColumnOrName, body: ColumnOrName) -> Column:
    """Concatenate the title and body with a space, treating nulls as empty strings."""
    return concat_ws(" ", coerce_text(title), coerce_text(body))


def keep_terms(tokens: ColumnOrName) -> Column:
    """Keep tokens that are long enough to be features (at least two code points)."""
    # A code point is at most four bytes, and checking the byte length avoids scanning the string.
    return filter_sql(tokens, "token -> octet_length(token) > 4 OR length(token) >= 2")


def extract_terms(text: ColumnOrName) -> Column:
    """Extract lowercase terms, defined as runs of two or more non-whitespace characters."""
    return regexp_extract_all(lower_case(text), lit(f"[^{WHITE_SPACE}]{{2,}}+"), 0)
