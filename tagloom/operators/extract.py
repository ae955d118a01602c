"""Select training questions and clean their text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    exists,
    explode,
    isnull,
    size,
    trim,
    when,
)

from tagloom import schemas
from tagloom.functions.dates import utc_month
from tagloom.functions.markup import PUNCTUATION, clean_html
from tagloom.functions.tags import split_tags
from tagloom.functions.text import is_blank
from tagloom.settings import Selection, utc_midnight

TEXT_COLUMNS = ("title", "body")


def is_answered(selection: Selection) -> Column:
    return col("answer_count") > selection.answers_above


def is_recent(selection: Selection) -> Column:
    """Match questions created on or after ``selection.first_day``, with no upper bound."""
    return col("creation_date") >= utc_midnight(selection.first_day)


def is_well_scored(selection: Selection) -> Column:
    return col("score") > selection.score_above


def is_selected(selection: Selection) -> Column:
    """Combine the three filters into a predicate that supports pushdown. Nulls never match."""
    return is_answered(selection) & is_recent(selection) & is_well_scored(selection)


def created_through(day: date) -> Column:
    """Match questions created on or before ``day`` (UTC), for a point-in-time extract."""
    return col("creation_date") < utc_midnight(day + timedelta(days=1))


def project_questions(questions: DataFrame) -> DataFrame:
    """Select the extract columns in schema order."""
    return questions.select(*schemas.EXTRACT)


def map_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform``, a column function or pandas UDF, to each of the given columns."""
    return df.withColumns({name: transform(col(name)) for name in columns})


def clean_html_columns(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, punctuation: str = PUNCTUATION
) -> DataFrame:
    """Convert HTML columns to plain text and strip punctuation."""
    return map_columns(df, columns, lambda text: clean_html(text, punctuation))


def extract(questions: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected questions with cleaned title and body, without a shuffle."""
    return clean_html_columns(
        project_questions(questions.where(is_selected(selection)))
    )


def extract_funnel(questions: DataFrame, selection: Selection) -> DataFrame:
    """Count the questions per month that pass each individual filter and all filters combined."""
    return questions.groupBy(utc_month("creation_date").alias("month")).agg(
        count("*").alias("n_questions"),
        count_if(is_answered(selection)).alias("n_answered"),
        count_if(is_recent(selection)).alias("n_recent"),
        count_if(is_well_scored(selection)).alias("n_well_scored"),
        count_if(is_selected(selection)).alias("n_selected"),
    )


def find_quality_issues(questions: DataFrame) -> DataFrame:
    """Return ``id, problem`` for missing text and invalid tags that would degrade training."""
    tags = split_tags("tags")
    checks = {
        "null_title": isnull("title"),
        "null_body": isnull("body"),
        "blank_title": is_blank(clean_html("title")),
        "blank_body": is_blank(clean_html("body")),
        "no_tags": size(tags) == 0,
        "repeated_tag": size(array_distinct(tags)) < size(tags),
        "odd_tag": exists(tags, lambda tag: (tag == "") | (trim(tag) != tag)),
    }
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    return questions.select("id", explode(array_compact(problems)).alias("problem"))
