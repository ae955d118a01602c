"""Check named queries against hand-computed results on a small synthetic dataset.

The sample model has weight 5 and intercept -2. A single in-vocabulary term gives its tag a margin
of 3, and two terms for different tags give each tag a margin of 5 / sqrt(2) - 2.
"""

import hashlib
import math
from datetime import date

import pytest

from tagloom import schemas
from tagloom.operators import splits
from tagloom.plans.catalog import named_queries
from tagloom.sources.model_store import ModelStore
from tagloom.sources.tables import table_path
from tests import samples
from tests.comparing import rows_of
from tests.samples import question, make_request, utc

NEW_YEARS_EVE = utc(2023, 12, 31, 23, 59)
QUESTIONS = [
    question(1, title=None, body="<p>joins the x</p>", tags="sql|sql"),
    question(2, title="Join", body="jvm!", tags="sql|java|sql"),
    question(3, title="", body="join", tags="java|old", creation_date=NEW_YEARS_EVE),
    question(4, title=None, body=None, tags="java|sql"),
    question(5, title=None, body="jvm", tags=None, creation_date=NEW_YEARS_EVE),
    question(6, title=None, body="table", tags="go", creation_date=None),
]
REQUESTS = [
    make_request(1, "join zebra zebra"),
    make_request(1, "join zebra zebra"),
    make_request(2, "the JVM joins apple x"),
    make_request(3, "zebra apple mango"),
    (4, utc(2024, 1, 20), None),
]
# Midnight UTC, converted because Spark collects timestamps in the machine's local time zone.
MAY_10, MAY_11 = (
    utc(2022, 5, day).astimezone().replace(tzinfo=None) for day in (10, 11)
)
HIGH_PROBABILITY = 1 / (1 + math.exp(-3))
# Questions 1 to 4 are the labeled examples. Three contain "join" and one contains "jvm".
IDF_JOIN, IDF_JVM, IDF_UNSEEN = (math.log(5 / (1 + n)) + 1 for n in (3, 1, 0))
JOIN, JVM = (idf / math.hypot(IDF_JOIN, IDF_JVM) for idf in (IDF_JOIN, IDF_JVM))

EXPECTED = {
    "label_cooccurrence": [
        ("java", "old", 1, 3, 1, 4 / 3),
        ("java", "sql", 2, 3, 3, 8 / 9),
    ],
    "label_set_counts": [
        ("java|old", 2, 1, 1 / 4),
        ("java|sql", 2, 2, 1 / 2),
        ("sql", 1, 1, 1 / 4),
    ],
    "tag_term_profiles": [
        ("java", "join", 2, (1 + JOIN) / 3, (1 + JOIN) / 3 - 1),
        ("java", "jvm", 1, JVM / 3, JVM / 3),
        ("old", "join", 1, 1.0, 1 - (1 + JOIN) / 3),
        ("old", "jvm", 2, 0, -JVM / 3),
        ("sql", "join", 2, (1 + JOIN) / 3, (1 + JOIN) / 3 - 1),
        ("sql", "jvm", 1, JVM / 3, JVM / 3),
    ],
    "vocabulary_drift": [
        ("class", "dropped", 1, 0, IDF_UNSEEN),
        ("join", "kept", 1, 3, IDF_JOIN),
        ("jvm", "kept", 1, 1, IDF_JVM),
        ("table", "dropped", 1, 0, IDF_UNSEEN),
    ],
    "token_funnel": [
        (1, 3, 1, 1, 1, 1),
        (2, 2, 0, 0, 0, 2),
        (3, 1, 0, 0, 0, 1),
        (4, 0, 0, 0, 0, 0),
        (5, 1, 0, 0, 0, 1),
    ],
    "unknown_request_terms": [
        ("apple", 1, 2, 2),
        ("mango", 3, 1, 1),
        ("zebra", 2, 2, 3),
    ],
    "tag_confusion": [("java", "sql", 1, 1 / 2), ("old", "sql", 1, 1)],
    "monthly_model_quality": [
        (date(2023, 12, 1), 2, 1, 2, 0, 2, 2, 0),
        (date(2024, 1, 1), 3, 3, 2, 3, 0, 2, 3 / 4),
    ],
    "retag_candidates": [
        (3, "old", "remove", 0),
        (3, "sql", "add", HIGH_PROBABILITY),
        (5, "java", "add", HIGH_PROBABILITY),
        (6, "sql", "add", HIGH_PROBABILITY),
    ],
    "recency_cutoff": [
        (1, date(2024, 1, 1), MAY_11),
        (2, date(2024, 1, 1), MAY_11),
        (3, date(2023, 12, 31), MAY_10),
        (4, date(2024, 1, 1), MAY_11),
        (5, date(2023, 12, 31), MAY_10),
        (6, None, None),
    ],
    "null_if_empty": [
        (1, "sql|sql"),
        (2, "sql|java|sql"),
        (3, "java|old"),
        (4, "java|sql"),
        (5, None),
    ],
    "rename_columns": [
        (1, "joins the x", None, "sql|sql"),
        (2, "jvm", "Join", "sql|java|sql"),
        (3, "join", "", "java|old"),
        (4, None, None, "java|sql"),
    ],
    "predict_labels": [(1, "100"), (2, "110"), (3, "000")],
    "evaluate_per_tag": [
        ("java", 1, 1, 2, 1, 1 / 2, 1 / 3, 2 / 5),
        ("old", 0, 0, 1, 4, None, 0, 0),
        ("sql", 2, 1, 1, 1, 2 / 3, 2 / 3, 2 / 3),
    ],
    "precision_at_k": [
        (1, 4, 3 / 4, 1 / 2, 3 / 4),
        (2, 4, 6 / 8, 7 / 8, 1),
        *((k, 4, 7 / 4 / k, 1, 1) for k in (3, 4, 5)),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("data"))
    tables = {
        "questions": [tuple(row.values()) for row in QUESTIONS],
        "tag_requests": REQUESTS,
        "stop_words": [("the",)],
        "verbs": [("join",)],
        "irregular_verbs": [],
    }
    for name, rows in tables.items():
        samples.table(spark, rows, schemas.TABLES[name]).write.parquet(
            table_path(path, name)
        )
    ModelStore(spark, path).import_tables(samples.model().to_tables(spark))
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, folder, name):
    expected = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in EXPECTED[name]
    ]
    assert rows_of(named_queries()[name](spark, folder)) == expected


def test_stable_split_assigns_by_hash_with_exclusive_threshold(
    spark, folder, monkeypatch
):
    def get_expected_split(question_id):
        return (
            "test"
            if hashlib.md5(f"0:{question_id}".encode()).hexdigest()[:8] < "33333333"
            else "train"
        )

    assert rows_of(named_queries()["stable_split"](spark, folder)) == [
        (n, get_expected_split(n)) for n in range(1, 6)
    ]
    hashes_df = samples.table(
        spark, [("33333332ff",), ("3333333300",)], {"hash": "string"}
    )
    monkeypatch.setattr(splits, "id_hash", lambda seed: hashes_df["hash"])
    assert rows_of(hashes_df.filter(splits.in_stable_test_set(0.2, 0))) == [
        ("33333332ff",)
    ]
