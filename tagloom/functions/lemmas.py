"""Verb lemmatization, stop word removal and text normalization shared by training and prediction."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tagloom.functions.arrays import (
    ColumnOrName,
    filter_not_in,
    sql_is_in,
    sql_string,
    transform_sql,
)
from tagloom.functions.text import drop_punct_tokens, lower_case, tokenize

# (suffix, replacement) pairs that reduce regular English verbs to their base form.
SUFFIX_RULES = (
    ("s", ""),
    ("ies", "y"),
    ("es", "e"),
    ("es", ""),
    ("ed", "e"),
    ("ed", ""),
    ("ing", "e"),
    ("ing", ""),
)
_ENDINGS = ("s", "ed", "ing")
_ENTRIES_PER_MAP = 8


@dataclass(frozen=True)
class Lexicon:
    """Word lists for a language. Entries are matched exactly, without normalization."""

    stop_words: frozenset[str] = frozenset()
    verbs: frozenset[str] = frozenset()
    irregular_verbs: frozenset[tuple[str, str]] = frozenset()

    def irregular_lemmas(self) -> dict[str, str]:
        """Map each irregular form to the shortest known verb among the form and its listed lemmas."""
        candidates = defaultdict(set)
        for form, lemma in sorted(self.irregular_verbs):
            candidates[form] |= {form, lemma} & self.verbs
        return {
            form: _sort_by_length(known_verbs or {form})[0]
            for form, known_verbs in candidates.items()
        }

    def evident_stop_forms(self) -> set[str]:
        """Return tokens that resolve to stop words without suffix rules (about half of typical text)."""
        lemmas = {word: word for word in self.stop_words if not word.endswith(_ENDINGS)}
        lemmas |= self.irregular_lemmas()
        return {form for form, lemma in lemmas.items() if lemma in self.stop_words}


class LexiconTables(NamedTuple):
    """Word lists as DataFrames, used when a ``Lexicon`` is too large to send to every task."""

    stop_words: DataFrame
    verbs: DataFrame
    irregular_verbs: DataFrame


def collect_lexicon(lexicon: Lexicon | LexiconTables) -> Lexicon:
    """Require an in-memory ``Lexicon``, for steps implemented only as column expressions."""
    if isinstance(lexicon, LexiconTables):
        raise ValueError(
            "this step needs a lexicon that is small enough for every task to hold"
        )
    return lexicon


def _sort_by_length(words: Iterable[str]) -> list[str]:
    return sorted(words, key=lambda word: (len(word), word))


def _apply_suffix_rules_sql(word: str) -> str:
    """Build SQL for an array of each matching rule's result, shortest first, followed by ``word``."""
    branches = []
    for suffix in sorted(dict(SUFFIX_RULES), key=len, reverse=True):
        matching_rules = [
            (old, new) for old, new in SUFFIX_RULES if suffix.endswith(old)
        ]
        endings = _sort_by_length(
            {suffix.removesuffix(old) + new for old, new in matching_rules}
        )
        stem = f"substr({word}, 1, length({word}) - {len(suffix)})"
        candidates = ", ".join(
            f"concat({stem}, '{ending}')" if ending else stem for ending in endings
        )
        branches.append(
            f"WHEN endswith({word}, '{suffix}') THEN array({candidates}, {word})"
        )
    return f"CASE {' '.join(branches)} ELSE array({word}) END"


def lemma_candidates_sql(token: str, max_verb_length: int) -> str:
    """Build SQL for the candidate lemmas of a regular ``token``, in priority order.

    No rule matches the output of a rule that appends a letter, so repeated application follows
    a single chain, stripping one suffix at a time (warnings, warning, warn). For the few tokens
    with multiple suffixes, a regex extracts that chain from the reversed token. It skips forms
    that are too long to yield a known verb, which keeps the cost linear in the token's length.
    """
    removable_suffixes = sorted(
        (old for old, new in SUFFIX_RULES if not new), key=len, reverse=True
    )
    suffix_pattern = f"(?>{'|'.join(suffix[::-1] for suffix in removable_suffixes)})"
    too_long = f".{{{max_verb_length + len(removable_suffixes[0]) + 1}}}"
    step_pattern = rf"(?s)\G(?:(?={too_long}){suffix_pattern})*+(?!{too_long})(?=(.*)){suffix_pattern}"
    forms = f"transform(regexp_extract_all(reverse({token}), r'{step_pattern}'), word -> reverse(word))"
    has_multiple_suffixes = (
        f"reverse({token}) RLIKE '^{suffix_pattern}{suffix_pattern}'"
    )
    all_candidates = (
        f"flatten(transform({forms}, word -> {_apply_suffix_rules_sql('word')}))"
    )
    return f"IF({has_multiple_suffixes}, {all_candidates}, {_apply_suffix_rules_sql(token)})"


def _map_lookup_sql(key: str, mapping: Mapping[str, str]) -> str:
    """Build SQL to look up ``key``. Spark scans maps linearly, so entries are hashed into small buckets."""
    n_buckets = 1 + len(mapping) // _ENTRIES_PER_MAP
    buckets = [["'', ''"] for _ in range(n_buckets)]
    for word, value in mapping.items():
        if word:
            buckets[zlib.crc32(word.encode()) % n_buckets] += [
                sql_string(word),
                sql_string(value),
            ]
    maps_sql = ", ".join(f"map({', '.join(entries)})" for entries in buckets)
    return f"array({maps_sql})[int(crc32({key}) % {n_buckets})][{key}]"


def lemmatize(tokens: ColumnOrName, lexicon: Lexicon) -> Column:
    """Replace each token with its verb lemma, if it has one.

    Irregular forms are looked up. For other tokens, suffix rules are applied repeatedly until
    they produce a known verb. If several match, the shortest is used.
    """
    irregular_lemmas = lexicon.irregular_lemmas()
    has_suffix = " OR ".join(f"endswith(token, '{suffix}')" for suffix in _ENDINGS)
    candidates = lemma_candidates_sql("token", max(map(len, lexicon.verbs), default=0))
    known_verbs = (
        f"filter({candidates}, candidate -> {sql_is_in('candidate', lexicon.verbs)})"
    )
    return transform_sql(
        tokens,
        f"""token -> CASE
            WHEN {sql_is_in("token", irregular_lemmas)} THEN {_map_lookup_sql("token", irregular_lemmas)}
            WHEN {has_suffix} THEN coalesce(get({known_verbs}, 0), token)
            ELSE token
        END""",
    )


def remove_stop_words(tokens: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Drop tokens that exactly match a stop word, preserving order and duplicates."""
    return filter_not_in(tokens, stop_words)


def normalize(
    text: ColumnOrName, lexicon: Lexicon, has_punctuation: bool = True
) -> Column:
    """Lowercase and tokenize text, drop punctuation tokens, lemmatize verbs and remove stop words.

    Stop words are removed last, so ``done`` becomes ``do`` and is dropped. Null yields an empty array.
    Pass ``has_punctuation=False`` to skip punctuation filtering if it has already been removed.
    """
    lowercased = lower_case(coalesce(text, lit("")))
    tokens = tokenize(lowercased, without=lexicon.evident_stop_forms())
    if has_punctuation:
        tokens = drop_punct_tokens(tokens)
    return remove_stop_words(lemmatize(tokens, lexicon), lexicon.stop_words)
