"""The language of web pages, by Bayesian fusion of their text, markup and address.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two are estimated from the crawl
itself, by summing what the texts of the other pages say. So a declaration that templates get wrong
loses its weight. The host's prior is smoothed towards its domain's, that towards its address
suffix's, and that towards the suffix's usual language and the whole crawl.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
    zip_with,
)

from tagloom.functions.markup import html_to_text
from tagloom.llm.arrays import list_array, reduce_segments, split_batches
from tagloom.llm.tables import look_up, apply_text_udf, share, with_struct_fields
from tagloom.llm.words import fold, text_bytes, translate
from tagloom.sources.scratch import materialize, temporary_folder

MAX_LANGUAGES = 256

# The country suffixes under which each language is the usual one.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_lowercase else 32
    for byte in range(256)
)
# Before the crawl says otherwise, a declaration or a country suffix is believed to be right this often.
_TRUST = 0.9

_HOST = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+(\[[^\]]*+\]|[^/?#:\s]*+)"
)
_DOMAIN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.0-9][^.]*+))$"
)
_SUFFIX = r"\.([^.0-9][^.]*+)$"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each trigram bucket in each of at most ``MAX_LANGUAGES`` languages."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def evidence(self, texts: pa.Array) -> pa.StructArray:
        """Whether each text has letters, and its likelihoods, scaled to add up to 1."""
        buckets, offsets = _hash_trigrams(texts)
        sums = np.column_stack(
            [
                reduce_segments(np.add, row[buckets], offsets, np.float64)
                for row in self.log_chances
            ]
        )
        # Each letter lies in three trigrams but is only one observation.
        likelihoods = np.exp((sums - sums.max(axis=1, keepdims=True)) / 3)
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        by_text = list_array(
            likelihoods.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets) > 0, by_text], ["has_text", "by_text"]
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of every ``text`` by its ``lang``. Rows that lack either are left out."""
    docs = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").isNotNull()
    )
    languages = tuple(
        sorted(
            row.lang for row in docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
        for batch in split_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            language = pc.index_in(
                batch["lang"], value_set=pa.array(languages)
            ).to_numpy()
            np.add.at(
                counts,
                np.repeat(language << _BUCKET_BITS, np.diff(offsets)) + buckets,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        docs.mapInArrow(count, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((max(1, len(languages)), 1 << _BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    chances = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # The same floor for every language, so that unseen trigrams favour none.
    return LanguageModel(
        languages or ("und",),
        np.log(chances + 0.1 / counts.shape[1]).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 10.0
) -> DataFrame:
    """For each row of ``page_id, url, html``: its ``language`` and ``confidence``, and the evidence.

    ``smoothing`` is how many pages the next wider level is worth. Each level leaves out the pages
    of the one below it, so that none counts twice and no page vouches for itself.

    A page with null, empty or letterless markup has a null ``text_language`` and is judged by the
    rest. Pages without a host share one. Texts of any length are read whole. Ties go to the first
    language in alphabetical order, and a model fitted on nothing says ``und``. Null ids and repeated
    rows are pages like any other, other columns are ignored, and an empty table gives no rows.
    """
    languages = model.languages
    with temporary_folder(pages.sparkSession, "language") as folder:
        pages = materialize(_extract_language_signals(pages, model), folder)
        own = transform(
            "by_text", lambda chance: chance * col("has_text").cast("double")
        )
        pages = pages.withColumns({"page_votes": own, "page_size": lit(1)})

        def tally(table: DataFrame, below: str, *keys: str) -> DataFrame:
            votes = array(
                *(F.sum(col(f"{below}_votes")[i]) for i in range(len(languages)))
            )
            totals = votes.alias(f"{keys[0]}_votes"), F.sum(f"{below}_size").alias(
                f"{keys[0]}_size"
            )
            return materialize(table.groupBy(*keys).agg(*totals), folder)

        def descend(
            wider: DataFrame, key: str, table: DataFrame, below: str
        ) -> DataFrame:
            """The prior of each row of ``table``: the other votes in its group, smoothed by the group's prior."""
            wider = wider.select(key, "prior", f"{key}_votes", f"{key}_size")
            joined = look_up(table, wider, key, "inner", weight=f"{key}_size")
            others = _subtract_votes(f"{key}_votes", f"{below}_votes")
            return _with_normalized_weights(
                joined,
                "prior",
                zip_with(others, "prior", lambda n, p: n + smoothing * p),
            )

        hosts = tally(pages, "page", "host", "domain", "suffix")
        domains = tally(hosts, "host", "domain", "suffix")
        suffixes = tally(domains, "domain", "suffix")
        declarations = tally(pages, "page", "declared")
        totals = declarations.agg(
            *(F.sum(col("declared_votes")[i]) for i in range(len(languages)))
        ).first()
        crawl_votes = [total or 0.0 for total in totals]

        suffixes = suffixes.withColumn("prior", _suffix_prior(languages, crawl_votes))
        domains = materialize(descend(suffixes, "suffix", domains, "domain"), folder)
        hosts = materialize(descend(domains, "domain", hosts, "host"), folder)
        pages = look_up(
            descend(hosts, "host", pages, "page"),
            declarations,
            "declared",
            "inner",
            "declared_size",
        )

        fused = _multiply_arrays(
            _multiply_arrays("by_text", "prior"),
            _declaration_likelihood(languages, crawl_votes, smoothing),
        )
        decided = _with_normalized_weights(pages, "posterior", fused).select(
            "page_id",
            _most_likely_language("posterior", languages).alias("language"),
            array_max("posterior").alias("confidence"),
            when(col("has_text"), _most_likely_language("by_text", languages)).alias(
                "text_language"
            ),
            nullif("declared", lit("")).alias("declared_language"),
            _most_likely_language("prior", languages).alias("host_language"),
            nullif("host", lit("")).alias("host"),
        )
        return materialize(decided)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each byte of a letter, and the offsets of the texts."""
    data, offsets = text_bytes(fold(texts))
    letters = translate(data, _LETTERS_ONLY).astype(np.uint32)
    middles = np.flatnonzero(letters != ord(" "))
    trigrams = (np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1))[
        middles
    ]
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
        np.int64
    ), np.searchsorted(middles, offsets)


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """What each page says about itself. A missing host, suffix or declaration is the empty string."""
    shared = share(pages.sparkSession, model)
    pages = pages.select(
        "page_id", *(coalesce(name, lit("")).alias(name) for name in ("url", "html"))
    )
    declared = (
        get(regexp_extract_all("html", lit(pattern)), 0) for pattern in _DECLARATIONS
    )
    pages = pages.withColumn(
        "host", btrim(regexp_extract(lower("url"), _HOST, 1), lit("."))
    ).withColumns(
        {
            "domain": coalesce(
                nullif(regexp_extract("host", _DOMAIN, 1), lit("")), "host"
            ),
            "suffix": regexp_extract("host", _SUFFIX, 1),
            "declared": lower(coalesce(*declared, lit(""))),
        }
    )
    # As a generator's output, the text is computed ahead of the Python step and not inlined into it.
    pages = pages.withColumn(
        "text", explode(array(html_to_text(replace("html", lit("<"), lit(" <")))))
    )
    by_text = apply_text_udf(
        lambda texts: shared.value.evidence(texts),
        "has_text boolean, by_text array<double>",
    )
    return with_struct_fields(pages, by_text).drop("url", "html", "text")


def _suffix_prior(languages: Sequence[str], crawl_votes: Sequence[float]) -> Column:
    crawl = (np.array(crawl_votes) + 1) / (sum(crawl_votes) + len(languages))
    prior = lit(crawl.tolist())
    for language, certain in zip(languages, np.eye(len(languages)), strict=True):
        if language in TLDS_BY_LANGUAGE:
            usual = lit((_TRUST * certain + (1 - _TRUST) * crawl).tolist())
            prior = when(
                col("suffix").isin(*TLDS_BY_LANGUAGE[language]), usual
            ).otherwise(prior)
    return prior


def _declaration_likelihood(
    languages: Sequence[str], crawl_votes: Sequence[float], smoothing: float
) -> Column:
    """For each language, the share of its other pages that declare what this one does."""
    believed = transform(
        lit(list(languages)),
        lambda language: when(language == col("declared"), _TRUST).otherwise(
            (1 - _TRUST) / len(languages)
        ),
    )
    alike = zip_with(
        _subtract_votes("declared_votes", "page_votes"),
        believed,
        lambda n, p: n + smoothing * p,
    )
    shares = zip_with(
        alike,
        _subtract_votes(lit(list(crawl_votes)), "page_votes"),
        lambda n, of: n / (of + smoothing),
    )
    return when(col("declared") != "", shares).otherwise(lit([1.0] * len(languages)))


def _subtract_votes(votes: Column | str, own: str) -> Column:
    return zip_with(votes, own, lambda total, part: greatest(total - part, lit(0.0)))


def _multiply_arrays(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda one, other: one * other)


def _with_normalized_weights(table: DataFrame, name: str, weights: Column) -> DataFrame:
    total = aggregate(name, lit(0.0), lambda so_far, weight: so_far + weight)
    shares = zip_with(
        name, array_repeat(total, size(name)), lambda weight, of: weight / of
    )
    return table.withColumn(name, weights).withColumn(name, shares)


def _most_likely_language(chances: str, languages: Sequence[str]) -> Column:
    return get(
        lit(list(languages)),
        array_position(chances, array_max(chances)).cast("int") - 1,
    )
