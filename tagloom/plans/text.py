"""Queries for individual text preprocessing steps and the full pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    flatten,
    posexplode_outer,
    size,
    split,
    transform,
)

from tagloom.functions import markup, text
from tagloom.operators import documents
from tagloom.operators.extract import TEXT_COLUMNS, map_columns
from tagloom.operators.requests import (
    deduplicate_requests,
    request_terms,
    valid_requests,
)
from tagloom.plans.dataset import Dataset
from tagloom.sources.lexicons import import_english_lexicon, lexicon_entries
from tagloom.sources.scratch import create_scratch_folder


def import_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a lexicon of built-in English stop words and the given verbs and irregular forms."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "lexicon")
    return lexicon_entries(
        import_english_lexicon(
            spark, folder, data.table("verbs"), data.table("irregular_verbs")
        )
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all question titles and bodies from HTML to plain text."""
    questions = Dataset(spark, data_dir).texts("questions").select("id", *TEXT_COLUMNS)
    return map_columns(questions, TEXT_COLUMNS, markup.html_to_text)


def delete_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation from the plain-text titles and bodies of all questions."""
    return map_columns(
        html_to_text(spark, data_dir), TEXT_COLUMNS, markup.delete_punctuation
    )


def clean_html_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the extract's text cleaning to full web pages and count the punctuation removed."""
    pages = Dataset(spark, data_dir).texts("pages")
    return (
        map_columns(pages, ["html"], markup.html_to_text)
        .withColumn("text", markup.delete_punctuation("html"))
        .selectExpr(
            "page_id", "text", "bigint(length(html) - length(text)) AS n_deleted"
        )
    )


def map_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim titles and bodies by mapping one function over both columns."""
    questions = (
        Dataset(spark, data_dir).table("questions").select("id", *TEXT_COLUMNS, "tags")
    )
    return map_columns(
        questions, TEXT_COLUMNS, lambda raw: text.lower_trim(text.coerce_text(raw))
    )


def lower_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase titles and bodies and trim surrounding spaces, preserving nulls."""
    questions = Dataset(spark, data_dir).table("questions").select("id", *TEXT_COLUMNS)
    return map_columns(questions, TEXT_COLUMNS, text.lower_trim)


def coerce_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with nulls replaced by empty strings."""
    questions = Dataset(spark, data_dir).table("questions")
    return questions.select("id", text.coerce_text("title").alias("title"))


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the raw title and body of each question."""
    questions = Dataset(spark, data_dir).table("questions")
    return questions.select("id", text.combine_text("title", "body").alias("text"))


def _select_joined_tokens(
    df: DataFrame, key: str, tokens: Column, name: str = "tokens"
) -> DataFrame:
    return df.select(key, tokens.alias("items")).select(
        key,
        text.join_tokens("items").alias(name),
        size("items").cast("long").alias("n_tokens"),
    )


def _concat_title_and_body_items(extract_items: Callable[[Column], Column]) -> Column:
    """Apply ``extract_items`` to the title and body and concatenate the arrays in that order."""
    return flatten(
        transform(
            array(*map(text.coerce_text, TEXT_COLUMNS)), lambda raw: extract_items(raw)
        )
    )


def _plain_tokens() -> Column:
    return _concat_title_and_body_items(
        lambda raw: text.tokenize(text.lower_case(markup.html_to_text(raw)))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw title and body, returning one row per token."""
    tokens = posexplode_outer(_concat_title_and_body_items(text.tokenize)).alias(
        "position", "token"
    )
    return (
        Dataset(spark, data_dir)
        .texts("questions")
        .select("id", tokens)
        .filter("position IS NOT NULL")
    )


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lowercase tokens of each plain-text title and body with single spaces."""
    return _select_joined_tokens(
        Dataset(spark, data_dir).texts("questions"), "id", _plain_tokens()
    )


def drop_punct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tokens that start with punctuation from each title and body."""
    filtered_tokens = text.drop_punct_tokens(_plain_tokens())
    return _select_joined_tokens(
        Dataset(spark, data_dir).texts("questions"), "id", filtered_tokens
    )


def compact_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the lines of each raw title and body and drop empty lines."""
    lines = text.compact_tokens(
        _concat_title_and_body_items(lambda raw: split(raw, "\n"))
    )
    return _select_joined_tokens(
        Dataset(spark, data_dir).texts("questions"), "id", lines
    )


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the tokens of each title and body with their verb lemmas."""
    data = Dataset(spark, data_dir)
    tokens = data.texts("questions").select("id", _plain_tokens().alias("tokens"))
    return _select_joined_tokens(
        documents.add_lemmas(tokens, "tokens", data.lexicon), "id", col("lemmas")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from the tokens of each title and body."""
    data = Dataset(spark, data_dir)
    tokens = data.texts("questions").select("id", _plain_tokens().alias("tokens"))
    return _select_joined_tokens(
        documents.add_content_words(tokens, "tokens", data.lexicon), "id", col("words")
    )


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lowercase terms of two or more non-whitespace characters from each raw title and body."""
    terms = _concat_title_and_body_items(text.extract_terms)
    return _select_joined_tokens(
        Dataset(spark, data_dir).texts("questions"), "id", terms
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each valid request, preserving case."""
    requests = valid_requests(Dataset(spark, data_dir).texts("tag_requests"))
    return deduplicate_requests(
        _select_joined_tokens(requests, "request_id", text.tokenize("question"))
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid request with the preprocessing shared by training and prediction."""
    data = Dataset(spark, data_dir)
    requests = request_terms(valid_requests(data.texts("tag_requests")), data.lexicon)
    return deduplicate_requests(
        _select_joined_tokens(
            requests, "request_id", array_remove(split("text", " "), ""), "text"
        )
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token in the extract with its lemma and occurrence count."""
    data = Dataset(spark, data_dir)
    counts = (
        documents.question_tokens(data.selected_texts())
        .groupBy("token")
        .agg(count("*").alias("n_occurrences"))
    )
    lemmatized = documents.join_lemmas(
        counts, data.table("verbs"), data.table("irregular_verbs")
    )
    return lemmatized.select("token", "lemma", "n_occurrences")


def token_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens affected by lemmatization and stop word removal per question in the extract."""
    data = Dataset(spark, data_dir)
    return documents.token_funnel(data.selected_texts(), data.lexicon)
