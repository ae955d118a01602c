"""Preprocess raw questions into normalized words and terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    size,
    transform,
)

from tagloom.functions.arrays import ColumnOrName
from tagloom.functions.lemmas import (
    Lexicon,
    LexiconTables,
    collect_lexicon,
    lemma_candidates_sql,
    lemmatize,
    normalize,
    remove_stop_words,
)
from tagloom.functions.markup import clean_html
from tagloom.functions.text import (
    drop_punct_tokens,
    join_tokens,
    keep_terms,
    lower_case,
    tokenize,
)
from tagloom.operators.extract import TEXT_COLUMNS
from tagloom.sources.scratch import materialize, temporary_folder

# The most frequent tokens make up much of any text, so their lemmas are broadcast to avoid join skew.
_MAX_HOT_TOKENS = 10_000


def _build_text_array(columns: Sequence[str], clean_markup: bool) -> Column:
    """Combine the columns into one array, so the query plan embeds the word lists only once."""
    texts = array(*(coalesce(name, lit("")) for name in columns))
    return transform(texts, lambda text: clean_html(text)) if clean_markup else texts


def prepare_text(
    df: DataFrame,
    lexicon: Lexicon | LexiconTables,
    columns: Sequence[str] = TEXT_COLUMNS,
    clean_markup: bool = True,
) -> DataFrame:
    """Replace the text columns with their normalized ``text`` and its ``terms``.

    Columns are normalized independently and joined with a single space, even when one is empty.
    Pass ``clean_markup=False`` for text that was already cleaned during extraction.
    A ``Lexicon`` needs no shuffle. ``LexiconTables`` give the same result using joins, except for
    streaming input, where they are collected instead.
    """
    texts = _build_text_array(columns, clean_markup)
    if isinstance(lexicon, LexiconTables) and not df.isStreaming:
        token_arrays = transform(
            texts, lambda text: drop_punct_tokens(tokenize(lower_case(text)))
        )
        with_words = _add_words_via_joins(df, token_arrays, lexicon)
    else:
        words = transform(
            texts,
            lambda text: normalize(
                text, collect_lexicon(lexicon), has_punctuation=not clean_markup
            ),
        )
        with_words = df.withColumn("_words", words)
    return (
        with_words.drop(*columns)
        .withColumns(
            {
                "text": join_tokens(
                    transform("_words", lambda tokens: join_tokens(tokens))
                ),
                "terms": keep_terms(flatten("_words")),
            }
        )
        .drop("_words")
    )


def add_lemmas(
    df: DataFrame, tokens: ColumnOrName, lexicon: Lexicon | LexiconTables
) -> DataFrame:
    """Add a ``lemmas`` column: the token array with verbs lemmatized. Supports lexicons of any size."""
    if isinstance(lexicon, Lexicon):
        return df.withColumn("lemmas", lemmatize(tokens, lexicon))
    with_words = _add_words_via_joins(
        df, array(tokens), lexicon._replace(stop_words=lexicon.stop_words.limit(0))
    )
    return with_words.withColumn("lemmas", flatten("_words")).drop("_words")


def add_content_words(
    df: DataFrame, tokens: ColumnOrName, lexicon: Lexicon | LexiconTables
) -> DataFrame:
    """Add a ``words`` column: the token array with stop words removed. Supports lexicons of any size."""
    if isinstance(lexicon, Lexicon):
        return df.withColumn("words", remove_stop_words(tokens, lexicon.stop_words))
    stop_words_only = LexiconTables(
        lexicon.stop_words, lexicon.verbs.limit(0), lexicon.irregular_verbs.limit(0)
    )
    return (
        _add_words_via_joins(df, array(tokens), stop_words_only)
        .withColumn("words", flatten("_words"))
        .drop("_words")
    )


def _add_words_via_joins(
    df: DataFrame, token_arrays: Column, tables: LexiconTables
) -> DataFrame:
    """Add a ``_words`` column by lemmatizing each array in ``token_arrays`` and removing stop words."""
    with temporary_folder(df.sparkSession, "words") as scratch:
        rows = materialize(
            df.withColumns(
                {"_words": token_arrays, "_row": monotonically_increasing_id()}
            ),
            scratch,
        )
        tokens = rows.selectExpr("_row", "posexplode(_words) AS (part, tokens)")
        tokens = tokens.selectExpr(
            "_row", "part", "posexplode(tokens) AS (place, token)"
        )

        lemma_lookup = join_lemmas(
            tokens.groupBy("token").count(), tables.verbs, tables.irregular_verbs
        )
        stop_words = tables.stop_words.selectExpr(
            "word AS lemma", "true AS is_stop"
        ).distinct()
        lemma_lookup = materialize(
            lemma_lookup.join(stop_words, "lemma", "left"), scratch
        )
        hot_tokens = broadcast(
            lemma_lookup.orderBy(desc("count"), "token").limit(_MAX_HOT_TOKENS)
        )
        lemmas = tokens.join(hot_tokens, "token").unionByName(
            tokens.join(hot_tokens, "token", "left_anti").join(lemma_lookup, "token")
        )

        content_words = lemmas.filter("is_stop IS NULL").groupBy("_row")
        content_words = content_words.agg(
            expr("sort_array(collect_list((part, place, lemma))) AS _kept")
        )
        words = expr(
            "transform(_words, (_, i) -> coalesce(filter(_kept, word -> word.part = i).lemma, array()))"
        )
        return materialize(
            rows.join(content_words, "_row", "left")
            .withColumn("_words", words)
            .drop("_row", "_kept")
        )


def _cleaned_tokens() -> Column:
    texts = _build_text_array(TEXT_COLUMNS, clean_markup=True)
    return flatten(transform(texts, lambda text: tokenize(lower_case(text))))


def question_tokens(questions: DataFrame) -> DataFrame:
    """Return one ``id, token`` row per lowercase token in the cleaned title and body."""
    return questions.select("id", explode(_cleaned_tokens()).alias("token"))


def token_funnel(questions: DataFrame, lexicon: Lexicon | LexiconTables) -> DataFrame:
    """Count, per question, the tokens that are lemmatized, dropped as stop words or too short, or kept as terms."""
    tokens = questions.select(
        "id", drop_punct_tokens(_cleaned_tokens()).alias("tokens")
    )
    return (
        add_content_words(add_lemmas(tokens, "tokens", lexicon), "lemmas", lexicon)
        .withColumn("n_terms", size(keep_terms("words")))
        .selectExpr(
            "id",
            "bigint(size(tokens)) AS n_tokens",
            "bigint(size(filter(lemmas, (lemma, i) -> lemma != tokens[i]))) AS n_changed",
            "bigint(size(lemmas) - size(words)) AS n_stop",
            "bigint(size(words) - n_terms) AS n_short",
            "bigint(n_terms) AS n_terms",
        )
    )


def join_lemmas(
    tokens: DataFrame, verbs: DataFrame, irregular_verbs: DataFrame
) -> DataFrame:
    """Add a ``lemma`` column to a DataFrame that is unique on ``token``.

    Produces the same lemmas as ``functions.lemmas.lemmatize``, but uses joins to support lexicon
    tables of any size.
    """
    max_verb_length = verbs.agg(F.max(length("lemma"))).first()[0] or 0
    irregular_forms = irregular_verbs.selectExpr("form AS token", "lemma AS listed")
    regular_candidates = lemma_candidates_sql("token", max_verb_length)
    known_verbs = verbs.selectExpr("lemma AS candidate", "true AS is_known")
    sort_key = "(IF(listed IS NULL, position, length(candidate)), candidate)"
    return (
        tokens.join(irregular_forms, "token", "left")
        .selectExpr(
            "*",
            f"posexplode_outer(IF(listed IS NULL, {regular_candidates}, array(token, listed)))"
            " AS (position, candidate)",
        )
        .join(known_verbs, "candidate", "left")
        .groupBy(*tokens.columns)
        .agg(
            expr(
                f"coalesce(min(IF(is_known, {sort_key}, NULL)).candidate, token) AS lemma"
            )
        )
    )
