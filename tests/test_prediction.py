"""Parsing and answering requests. The broken payloads are made up for the tests."""

import json
import math
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors

from tagloom.functions.messages import parse_request
from tagloom.jobs.predict import run_prediction, run_request_triage, run_tagging
from tagloom.operators import requests, scoring
from tagloom.sources.model_store import ModelError, ModelStore
from tagloom.sources.tables import Source
from tests import brute_force, samples
from tests.comparing import rows_of
from tests.samples import LEXICON, question, make_request, utc

REQUESTS = [
    make_request(1, "JOINS of the JVM"),
    make_request(1, "JOINS of the JVM"),
    make_request(2, "nothing known"),
    make_request(3, "<b>class</b>"),
    (4, utc(2024, 1, 20), '{"question": 1}'),
    (5, utc(2024, 1, 20), None),
]
EXPECTED_RESPONSES = [
    (1, "java|sql", '{"tags":[["java","sql"]]}'),
    (2, "", '{"tags":[[]]}'),
    (3, "", '{"tags":[[]]}'),
    (4, None, None),
    (5, None, None),
]


def test_parse_request_handles_large_and_deeply_nested_payloads(spark):
    nested = '[{"a":' * 1100 + "1" + "}]" * 1100
    long_string = '"' + "n" * 60_000 + '"'
    cases = {
        f'{{"other":{nested},"question":"q"}}': ("ok", "q"),
        f'{{"other":{"9" * 1200},"question":"q"}}': ("ok", "q"),
        f'{{{long_string} : [1],"question":"a\\":[b"}}': ("ok", 'a":[b'),
        f'{{"question":{nested},"question":{long_string}}}': ("ok", long_string[1:-1]),
        f'{{"question":"q","question":{nested}}}': ("no_question", None),
        f'{{"question":{"9" * 1200}}}': ("no_question", None),
        f'{{"other":{nested}],"question":"q"}}': ("malformed", None),
        f'{{{long_string[:-1]}\n":1,"question":"q"}}': ("malformed", None),
        f'{{"other":["a":{nested}],"question":"q"}}': ("malformed", None),
    }
    assert list(map(tuple, samples.apply(spark, parse_request, list(cases)))) == list(
        cases.values()
    )


def test_parse_request_enforces_json_standard(spark):
    valid_json = json.dumps(
        {"a": [1.5, {"question": "no"}], "question": 'é "x" \\ 🙂', "b": None}
    )
    payloads = [
        None,
        "",
        "null",
        "[]",
        '"a"',
        f"[{valid_json}]",
        f" \n{valid_json}\t",
        valid_json * 2,
    ]
    payloads += [
        valid_json + suffix for suffix in ("x", "]", ",{}", ',{"seal":""}]', "/**/")
    ]
    values = [
        '""',
        '"42"',
        '"_"',
        "42",
        "null",
        "true",
        '["a"]',
        '{"a":1,"a":2}',
        "NaN",
        "'a'",
        "01",
    ]
    values += [
        '"a\nb"',
        r'"\x"',
        '"a",',
        '"a","question":"b"',
        '"a","question":7',
        "-Infinity",
    ]
    payloads += ['{"question":%s}' % value for value in values]
    payloads += ['{"other":%s,"question":"q"}' % value for value in values]
    payloads += [
        '{"Question":"a"}',
        r'{"question":"a"}',
        '{"_question":"a"}',
        '{question:"a"}',
    ]
    rng = random.Random(4)
    for position in range(len(valid_json)):
        payloads.append(valid_json[:position])
        if "\\ud" not in valid_json[max(0, position - 6) : position + 3]:
            payloads.append(
                valid_json[:position]
                + rng.choice('"{}[],: x')
                + valid_json[position + 1 :]
            )

    parsed = dict(
        zip(payloads, map(tuple, samples.apply(spark, parse_request, payloads)))
    )
    assert parsed == {
        payload: brute_force.parse_request(payload) for payload in payloads
    }


def test_parse_request_does_not_recover_from_syntax_errors(spark):
    rng = random.Random(6)
    prefixes = ["{", '{"question":', '{"question":"a', '{"question":[', '{"other":']
    fragments = ['"question"', '"question":"b"', '"a"', "null", *':",{}[]1x-\n\\ ']
    payloads = [
        rng.choice(prefixes) + "".join(rng.choices(fragments, k=rng.randrange(5))) + "}"
        for _ in range(20_000)
    ]
    parsed = samples.apply(spark, parse_request, payloads)
    assert list(map(tuple, parsed)) == list(map(brute_force.parse_request, payloads))


def test_rejected_requests_are_written_with_payload(spark, tmp_path):
    run_request_triage(samples.requests(spark, *REQUESTS), str(tmp_path / "out"))
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "status=no_question"))
    assert rows_of(rejected_df, "request_id", "payload") == [(4, '{"question": 1}')]


@pytest.mark.parametrize("max_weights", [4, 1000])
def test_one_response_per_request_regardless_of_model_size(
    spark, store, tmp_path, max_weights
):
    limited_store = ModelStore(spark, store.path, max_weights)
    raw_df = samples.requests(spark, *REQUESTS)
    responses_df = run_prediction(raw_df, LEXICON, limited_store, str(tmp_path / "out"))
    assert rows_of(responses_df, "request_id", "tags", "response") == EXPECTED_RESPONSES
    assert set(rows_of(responses_df, "model_version")) == {("2023-10-31",)}
    assert dict(
        rows_of(responses_df, "request_id", "top_probability")
    ) == pytest.approx({1: 0.82281, 2: 0.11920, 3: 0.11920, 4: None, 5: None}, abs=1e-5)


def test_clean_markup_applies_training_preprocessing_to_requests(
    spark, store, tmp_path
):
    raw_df = samples.requests(spark, *REQUESTS)
    responses_df = run_prediction(
        raw_df, LEXICON, store, str(tmp_path / "out"), clean_markup=True
    )
    assert (3, "java") in rows_of(responses_df, "request_id", "tags")
    assert (3, "", "java", 0, 1, True) in rows_of(
        requests.serving_skew(raw_df, LEXICON, store.load())
    )


def test_prediction_writes_nothing_without_model(spark, tmp_path):
    empty_store = ModelStore(spark, str(tmp_path / "models"))
    with pytest.raises(ModelError):
        run_prediction(
            samples.requests(spark, *REQUESTS),
            LEXICON,
            empty_store,
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_prediction_does_not_overwrite_existing_output(spark, store, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_prediction(
            samples.requests(spark, *REQUESTS), LEXICON, store, str(tmp_path)
        )


def test_tagging_rerun_overwrites_output_table(spark, store, tmp_path):
    for rows in (
        [question(1), question(2)],
        [question(2, title=None, body="<p>Table!</p>")],
    ):
        tagged_df = run_tagging(
            samples.questions(spark, *rows), LEXICON, store, str(tmp_path / "out")
        )
    assert rows_of(tagged_df, "id", "predicted_tags") == [(2, "sql")]
    assert rows_of(Source(str(tmp_path / "out")).read(spark, {"id": "bigint"})) == [
        (2,)
    ]


def test_suggestions_and_explanations_break_ties_by_name(spark):
    model = samples.model()
    raw_df = samples.requests(
        spark, make_request(1, ""), make_request(2, "table join jvm")
    )
    scored_df = requests.score_requests(raw_df, LEXICON, model)
    suggestions = rows_of(scoring.suggest_tags(scored_df, model, 5, "request_id"))
    assert [row[2] for row in suggestions] == [
        "java",
        "sql",
        "old",
        "sql",
        "java",
        "old",
    ]
    explanations = rows_of(
        scoring.explain_predictions(scored_df, model, 1, "request_id")
    )
    assert [row[:4] for row in explanations] == [
        (2, "java", 1, "jvm"),
        (2, "sql", 1, "join"),
    ]


def test_dense_and_sparse_vectors_produce_same_margins(spark):
    rows = [(Vectors.dense([0, 1, 0, 0]),), (Vectors.sparse(4, {1: 1.0}),)]
    scored_df = scoring.add_margins(
        spark.createDataFrame(rows, ["features"]), samples.model()
    )
    assert rows_of(scored_df, "margins") == [([3.0, -2.0, -math.inf],)] * 2


def test_compare_models_without_previous_model(spark):
    raw_df = samples.requests(spark, *REQUESTS)
    assert rows_of(requests.compare_models(raw_df, LEXICON, None, samples.model())) == [
        ("java", False, True, 0, 0, 1),
        ("old", False, True, 0, 0, 0),
        ("sql", False, True, 0, 0, 1),
    ]
