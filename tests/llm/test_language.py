import re

import pytest

from tagloom.llm import queries
from tagloom.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
ENGLISH_TEXT = (
    "the weather is fine and they are walking through the old town with their children"
)
GERMAN_TEXT = (
    "das wetter ist schön und sie gehen mit ihren kindern durch die alte stadt"
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [("en", ENGLISH_TEXT), ("de", GERMAN_TEXT), (None, "x"), ("fr", None)]
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    )


def test_text_language_matches_declared_language(spark, data_dir, corpus_db):
    html_rows = corpus_db.sql(
        "SELECT page_id, html FROM pages WHERE html <> ''"
    ).fetchall()
    declared = {
        page_id: re.search('lang="(..)"', html)[1] for page_id, html in html_rows
    }
    pages = [
        page
        for page in queries.page_languages(spark, data_dir).collect()
        if page.page_id in declared
    ]

    def count_matches(column):
        return sum(page[column] == declared[page.page_id] for page in pages)

    assert count_matches("declared_language") == len(pages) == len(declared)
    assert (
        count_matches("language") >= count_matches("text_language") > 0.95 * len(pages)
    )


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    background_pages = [
        *[(0, "http://news.a.com/", GERMAN_TEXT)] * 30,
        *[(0, "http://b.com/", f'<html lang="en">{ENGLISH_TEXT}')] * 90,
        *[(0, "http://en.a.com/", ENGLISH_TEXT)] * 12,
    ]
    expected = [
        (1, "https://user@NEWS.a.com:8080/x?y", "<p>123</p>", "de"),
        (2, "http://en.a.com", "", "en"),
        (3, "http://unseen.a.com/", None, "de"),
        (4, "http://unseen.com/", None, "en"),
        (5, "unseen.at/page", None, "de"),
        (6, "http://unseen.org/", "<HTML xml:lang='DE-ch'>", "de"),
        (7, None, '<meta content="de" http-equiv="Content-Language">', "de"),
        (
            8,
            "http://b.com/",
            f'<html lang="en"><script>{ENGLISH_TEXT * 9}</script>{GERMAN_TEXT}',
            "de",
        ),
        (
            9,
            "http://[::1]/",
            f"{ENGLISH_TEXT} " * 2000 + f"{GERMAN_TEXT} " * 9000,
            "de",
        ),
        (None, None, None, "en"),
    ]
    pages = spark.createDataFrame(
        [*background_pages, *(row[:3] for row in expected)], PAGES_SCHEMA
    ).coalesce(2)
    actual = identify_languages(
        pages.selectExpr("*", "1 AS host", "2 AS prior", "3 AS language"), model
    ).collect()
    assert len(actual) == pages.count() and all(
        0.5 <= page.confidence <= 1 for page in actual
    )
    assert {page.page_id: page.language for page in actual if page.page_id != 0} == {
        row[0]: row[3] for row in expected
    }
    assert next(
        (page.host, page.text_language) for page in actual if page.page_id == 1
    ) == ("news.a.com", None)


def test_ties_and_empty_tables(spark, model):
    no_signal_df = spark.createDataFrame([(1, None, None)], PAGES_SCHEMA).coalesce(1)
    assert collect_sorted_rows(
        identify_languages(no_signal_df, model), "language", "confidence"
    ) == [("de", 0.5)]
    empty_model = fit_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert empty_model.languages == ("und",)
    assert identify_languages(no_signal_df.limit(0), empty_model).count() == 0
