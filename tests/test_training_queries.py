"""Tests that compare model training and sketch queries with exact single-machine reference results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tagloom.plans import features, quality, tags, training
from tagloom.plans.dataset import SELECTION
from tagloom.plans.dataset_sql import ALL_TEXTS, statement
from tagloom.plans.staging_sql import READ_EXTRACT_FILES
from tagloom.plans.text_sql import NORMALIZE_TEXT
from tagloom.sources.lexicons import load_lexicon
from tagloom.sources.model_store import ModelStore
from tests import brute_force


def records(duck, sql):
    return duck.sql(sql).to_arrow_table().to_pylist()


def make_document(row, words):
    doc_tags = row["tags"].split("|") if row.get("tags") else []
    return {**row, "tags": doc_tags, "terms": [word for word in words if len(word) > 1]}


def column(documents, name):
    return [doc[name] for doc in documents]


def truth(documents, tag):
    return np.array([tag in doc["tags"] for doc in documents], dtype=bool)


class ReferenceTagger:
    """Dense-matrix reference for label selection, train/test split, vocabulary and exact model fitting."""

    def __init__(self, documents, n_labels=50, n_terms=1000, train_only=False):
        self.labels = brute_force.most_frequent(column(documents, "tags"), n_labels)
        self.examples = [
            doc for doc in documents if set(doc["tags"]) & set(self.labels)
        ]
        test_ids = brute_force.held_out_ids(column(self.examples, "id"))
        self.train = [doc for doc in self.examples if doc["id"] not in test_ids]
        self.test = [doc for doc in self.examples if doc["id"] in test_ids]
        corpus = column(self.train if train_only else self.examples, "terms")
        self.terms = brute_force.most_frequent(corpus, n_terms)
        self.idf = brute_force.fit_idf(corpus, self.terms)
        self.x_train, self.x_test = self.vectors(self.train), self.vectors(self.test)

    def vectors(self, documents):
        return brute_force.tfidf(column(documents, "terms"), self.terms, self.idf)

    def fit(self, tag, c=1.0):
        return brute_force.fit_logistic_regression(
            self.x_train, truth(self.train, tag), c
        )

    def objective(self, tag, parameters=None, c=1.0):
        parameters = self.fit(tag, c) if parameters is None else parameters
        return brute_force.objective(
            self.x_train, truth(self.train, tag), parameters, c
        )

    def check_weight_rows(self, weights_df, labels):
        rows_by_tag = defaultdict(list)
        for row in weights_df.toArrow().sort_by("term").to_pylist():
            rows_by_tag[row["tag"]].append(row)
        assert sorted(rows_by_tag) == labels
        for tag, rows in rows_by_tag.items():
            assert column(rows, "term") == self.terms
            counts = {(row["n_train"], row["n_positive"]) for row in rows}
            assert counts == {(len(self.train), truth(self.train, tag).sum())}
            parameters = np.array(column(rows, "weight") + [rows[0]["intercept"]])
            assert self.objective(tag, parameters) == approx_minimum(
                self.objective(tag)
            )


def approx_minimum(value):
    return pytest.approx(value, rel=1e-5)


def approx_loss(value):
    return pytest.approx(value, rel=5e-3)


@pytest.fixture(scope="module")
def documents(duck):
    query = "SELECT * FROM question_rows JOIN normalized ON doc = id"
    rows = records(duck, statement(query, texts=ALL_TEXTS))
    return [make_document(row, row["text"].split(" ")) for row in rows]


def filter_eligible_documents(documents, first_day, last_day=None):
    return [
        doc
        for doc in documents
        if (doc["answer_count"] or 0) > 0
        and (doc["score"] or 0) > 3
        and doc["creation_date"]
        if first_day <= doc["creation_date"].date() <= (last_day or first_day.max)
    ]


@pytest.fixture(scope="module")
def selected(documents):
    return filter_eligible_documents(documents, SELECTION.first_day)


@pytest.fixture(scope="module")
def exact(selected):
    return ReferenceTagger(selected)


def test_fit_binary(spark, data_dir, exact, selected):
    top_tags = brute_force.most_frequent(column(selected, "tags"), 1)
    exact.check_weight_rows(training.fit_binary(spark, data_dir), top_tags)


def test_fit_one_vs_rest(spark, data_dir, exact):
    exact.check_weight_rows(training.fit_one_vs_rest(spark, data_dir), exact.labels)


def test_train_tagger(spark, duck, data_dir):
    lexicon = load_lexicon(spark, data_dir)

    def extract_tokens(row):
        return [
            token
            for field in ("title", "body")
            for token in brute_force.normalize(row[field] or "", lexicon)
        ]

    reference = ReferenceTagger(
        [
            make_document(row, extract_tokens(row))
            for row in records(duck, READ_EXTRACT_FILES)
        ]
    )
    weights_df = training.train_tagger(spark, data_dir)
    reference.check_weight_rows(weights_df, reference.labels)
    for row in weights_df.filter("label_index = 0 OR term_index = 0").collect():
        assert (row.tag, row.term) == (
            reference.labels[row.label_index],
            reference.terms[row.term_index],
        )
        assert row.idf == pytest.approx(reference.idf[row.term_index])


def test_holdout_predictions(spark, data_dir, exact):
    rows = training.holdout_predictions(spark, data_dir).collect()
    assert len(rows) == len(exact.test) * len(exact.labels)
    rows_by_key = {(row.id, row.tag): row for row in rows}
    for tag in exact.labels:
        for doc, expected_prob in zip(
            exact.test, brute_force.predict_probabilities(exact.x_test, exact.fit(tag))
        ):
            row = rows_by_key[doc["id"], tag]
            assert abs(row.probability - expected_prob) < 0.004
            assert (row.actual, row.predicted) == (
                tag in doc["tags"],
                row.probability > 0.5,
            )


def test_holdout_metrics(spark, data_dir, selected):
    reference = ReferenceTagger(selected, train_only=True)
    rows = training.holdout_metrics(spark, data_dir).collect()
    assert sorted(row.tag for row in rows) == reference.labels
    for row in rows:
        parameters = reference.fit(row.tag)
        y_true = truth(reference.test, row.tag)
        probs = brute_force.predict_probabilities(reference.x_test, parameters)
        assert (row.n_test, row.n_positive) == (len(y_true), y_true.sum())
        assert (probs[y_true] > 0.504).sum() <= row.tp <= (probs[y_true] > 0.496).sum()
        assert (
            (probs[~y_true] > 0.504).sum() <= row.fp <= (probs[~y_true] > 0.496).sum()
        )
        f1_denominator = row.tp + row.fp + row.n_positive
        assert row.f1 == (2 * row.tp / f1_denominator if f1_denominator else None)
        assert row.log_loss == approx_loss(
            brute_force.log_loss(reference.x_test, y_true, parameters)
        )


def test_regularization_sweep(spark, data_dir, exact):
    rows = training.regularization_sweep(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (t, e) for t in exact.labels for e in (-1, 0, 1)
    ]
    for row in rows:
        c = 10.0**row.c_exponent
        parameters = exact.fit(row.tag, c)
        y_true = truth(exact.test, row.tag)
        assert row.n_positive == truth(exact.train, row.tag).sum()
        assert row.objective == approx_minimum(exact.objective(row.tag, parameters, c))
        assert row.log_loss == approx_loss(
            brute_force.log_loss(exact.x_test, y_true, parameters)
        )
        best = min(
            (other.log_loss, other.c_exponent) for other in rows if other.tag == row.tag
        )
        assert row.is_best == (row.c_exponent == best[1])


def test_cross_validate(spark, data_dir, exact):
    folds = np.array(
        [int(brute_force.id_hash(doc["id"])[:8], 16) % 5 for doc in exact.examples]
    )
    vectors = exact.vectors(exact.examples)
    rows = training.cross_validate(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (f, t) for f in np.unique(folds) for t in exact.labels
    ]
    for row in rows:
        test_mask = folds == row.fold
        y_true = truth(exact.examples, row.tag)
        parameters = brute_force.fit_logistic_regression(
            vectors[~test_mask], y_true[~test_mask]
        )
        assert row[2:5] == (
            (~test_mask).sum(),
            test_mask.sum(),
            y_true[test_mask].sum(),
        )
        expected_loss = brute_force.log_loss(
            vectors[test_mask], y_true[test_mask], parameters
        )
        assert row.log_loss == approx_loss(expected_loss)


def test_backtest_refresh(spark, data_dir, documents):
    rows = training.backtest_refresh(spark, data_dir).collect()
    for as_of in training.BACKTEST_DATES:
        reference = ReferenceTagger(
            filter_eligible_documents(documents, as_of - timedelta(600), as_of)
        )
        test_docs = filter_eligible_documents(
            documents, as_of + timedelta(1), as_of + timedelta(90)
        )
        vectors, rows_for_date = reference.vectors(test_docs), [
            row for row in rows if row.as_of == as_of
        ]
        assert sorted(row.tag for row in rows_for_date) == reference.labels
        for row in rows_for_date:
            y_true = truth(test_docs, row.tag)
            assert row[2:5] == (len(reference.train), len(test_docs), y_true.sum())
            assert row.log_loss == approx_loss(
                brute_force.log_loss(vectors, y_true, reference.fit(row.tag))
            )


def test_fit_wide_tagger(spark, data_dir, selected):
    reference = ReferenceTagger(selected, n_labels=200, n_terms=10_000)
    rows = sorted(training.fit_wide_tagger(spark, data_dir).collect())
    assert [row.tag for row in rows] == reference.labels
    for row in rows:
        assert row[1:4] == (
            len(reference.terms),
            len(reference.train),
            truth(reference.train, row.tag).sum(),
        )
        assert (
            (0 < row.n_iterations <= 1000)
            == (row.n_positive > 0)
            == (row.objective > 0)
        )
    for row in sorted(rows, key=lambda row: -row.n_positive)[::20]:
        assert row.objective == approx_minimum(reference.objective(row.tag))


def test_refresh_model(spark, duck, data_dir, exact):
    valid_requests = [
        make_document(row, row["text"].split(" "))
        for row in records(duck, NORMALIZE_TEXT)
    ]
    vectors = exact.vectors(valid_requests)
    expected_probs = np.array(
        [
            brute_force.predict_probabilities(vectors, exact.fit(tag))
            for tag in exact.labels
        ]
    )
    rows = training.refresh_model(spark, data_dir).collect()
    assert [(len(rows),)] == duck.sql(
        "SELECT count(DISTINCT request_id) FROM tag_requests"
    ).fetchall()
    assert {row.model_version for row in rows} == {"2024-01-31"}
    responses = {row.request_id: row for row in rows}
    for request, probs in zip(valid_requests, expected_probs.T):
        response = responses.pop(request["request_id"])
        predicted_mask = np.isin(
            exact.labels, response.tags.split("|") if response.tags else []
        )
        assert (
            predicted_mask[probs > 0.504].all()
            and not predicted_mask[probs < 0.496].any()
        )
        assert abs(response.top_probability - probs.max()) < 0.004
    assert all(row[2:] == (None, None) for row in responses.values())


def test_warm_start_refit(spark, data_dir, selected):
    model = ModelStore(spark, data_dir).load()
    labelled_docs = [doc for doc in selected if set(doc["tags"]) & set(model.labels)]
    vectors = brute_force.tfidf(
        column(labelled_docs, "terms"), model.vocabulary.terms, model.vocabulary.idf
    )
    rows_by_tag = {
        row.tag: row for row in training.warm_start_refit(spark, data_dir).collect()
    }
    assert sorted(rows_by_tag) == sorted(model.labels)
    for tag, weights, intercept in zip(model.labels, model.weights, model.intercepts):
        y_true, row = truth(labelled_docs, tag), rows_by_tag[tag]
        initial_parameters = np.append(
            weights, intercept if math.isfinite(intercept) else 0.0
        )
        optimal_parameters = brute_force.fit_logistic_regression(vectors, y_true)
        assert (row.n_train, row.n_positive) == (len(labelled_docs), y_true.sum())
        assert row.start_objective == pytest.approx(
            brute_force.objective(vectors, y_true, initial_parameters)
        )
        assert row.final_objective == approx_minimum(
            brute_force.objective(vectors, y_true, optimal_parameters)
        )


def assert_frequent_items(estimates, counts, k, max_error):
    assert len(estimates) == min(k, len(counts))
    assert all(
        item in counts and abs(counts[item] - n) <= max_error
        for item, n in estimates.items()
    )
    cutoff_count = counts.most_common(k)[-1][1]
    assert all(
        item in estimates
        for item, n in counts.items()
        if n > cutoff_count + 2 * max_error
    )
    assert all(counts[item] >= cutoff_count - 2 * max_error for item in estimates)


def test_approx_top_tags(spark, data_dir, documents):
    counts = Counter(tag for doc in documents for tag in doc["tags"])
    rows = sorted(
        tags.approx_top_tags(spark, data_dir).collect(),
        key=lambda r: (-r.estimate, r.tag),
    )
    assert_frequent_items(
        {row.tag: row.estimate for row in rows}, counts, 50, counts.total() / 1000
    )
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))


def test_approx_vocabulary(spark, data_dir, exact):
    counts = Counter(term for doc in exact.examples for term in doc["terms"])
    rows = sorted(features.approx_vocabulary(spark, data_dir).collect())
    assert_frequent_items(
        {row.term: row.estimate for row in rows}, counts, 1000, counts.total() / 1e5
    )
    assert [row.term_index for row in rows] == list(range(len(rows)))


def test_approx_distinct_terms(spark, data_dir, exact):
    rows = sorted(features.approx_distinct_terms(spark, data_dir).collect())
    assert [row.tag for row in rows] == exact.labels
    for row in rows:
        term_lists = [doc["terms"] for doc in exact.examples if row.tag in doc["tags"]]
        assert row.n_examples == len(term_lists)
        assert row.distinct_terms == pytest.approx(
            len(set().union(*term_lists)), rel=0.05, abs=2
        )


def test_approx_probability_quantiles(spark, duck, data_dir):
    query = (
        "SELECT tag, list(probability ORDER BY probability) FROM margins GROUP BY tag"
    )
    sorted_probs_by_tag = dict(duck.sql(statement(query, texts=ALL_TEXTS)).fetchall())
    rows = quality.approx_probability_quantiles(spark, data_dir).collect()
    assert sorted(row.tag for row in rows) == sorted(sorted_probs_by_tag)
    for tag, n, *estimates in rows:
        probs = sorted_probs_by_tag[tag]
        assert n == len(probs)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((q - 0.001) * n))
            max_rank = min(n, math.ceil((q + 0.001) * n))
            assert probs[min_rank - 1] - 1e-9 <= estimate <= probs[max_rank - 1] + 1e-9
