"""The quality and toxicity classifiers. The abusive sentences here are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import quality, queries, toxicity
from tagloom.llm.boosting import BoostedTrees, IsotonicCurve
from tagloom.llm.labels import labelled_sample
from tagloom.llm.toxicity_features import FEATURES, Lexicon, toxicity_features
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

parametrize_classifiers = pytest.mark.parametrize(
    "fit, score",
    [
        (quality.fit_quality_model, quality.score_quality),
        (toxicity.fit_toxicity_model, toxicity.score_toxicity),
    ],
    ids=["quality", "toxicity"],
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, mark int").coalesce(1)


@pytest.mark.parametrize(
    "query, column, threshold, min_recall",
    [
        (queries.quality_scores, "quality", 0.3, 0.9),
        (queries.toxicity_scores, "toxic", 0.5, 0.6),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, corpus_db, given_documents, query, column, threshold, min_recall
):
    scores = query(spark, data_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(doc_id for doc_id, _ in given_documents)
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= threshold)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]

    held_out = scores[scores.held_out].merge(
        corpus_db.sql(f"SELECT doc_id, {column} AS truth FROM labels").df()
    )
    assert (held_out.predicted == held_out.truth).groupby(
        held_out.truth
    ).mean().min() >= min_recall


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    ids = collect_sorted_rows(queries.training_labels(spark, data_dir), "doc_id")
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for (doc_id,) in ids)


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1), (9, 1)],
    )
    assert collect_sorted_rows(labelled_sample(docs, labels_df, "mark", 10)) == [
        (1, 1, "b"),
        (2, 0, ""),
    ]
    assert labelled_sample(docs, labels_df, "mark", 1).count() == 1


@parametrize_classifiers
def test_edge_case_rows_are_scored_on_full_text(spark, fit, score):
    def generate_positive_text(seed, n_words):
        return generate_text(seed, n_words) + " GLORPNAX!!" * (n_words // 3)

    examples = [
        (100 + i, generate_positive_text(i, 40) if i % 4 == 0 else generate_text(i, 40))
        for i in range(120)
    ]
    docs = documents(
        spark,
        [
            *examples,
            *make_edge_case_rows(),
            (8, generate_positive_text("late", 100_000)),
        ],
        clashing=True,
    )
    model = fit(
        docs,
        labels(spark, [(1, 0), *((100 + i, int(i % 4 == 0)) for i in range(120))]),
        "mark",
    )
    scored_df = score(docs, model)
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert scored_df.columns == docs.columns and len(scores) == docs.count()
    assert all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[8] > 0.9 > 0.1 > dict(scores)[6]
    assert (
        dict(scores)[1] == dict(scores)[2]
        and len({value for doc_id, value in scores if doc_id == 4}) == 1
    )


@parametrize_classifiers
def test_empty_tables(spark, fit, score):
    model = fit(documents(spark, []), labels(spark, []), "mark")
    assert score(documents(spark, []), model).collect() == []
    assert model.scores(pa.array(["anything", None])).tolist() == [0.5, 0.5]


def test_knn_weights_by_similarity_and_includes_ties():
    texts = [generate_text(i, 20, 60) for i in range(40)] * 2
    targets = np.random.default_rng(0).integers(0, 2, len(texts))
    model = quality.QualityModel.fit(
        quality.term_frequencies(pa.array(texts)), targets, 8, n_neighbours=3
    )
    query_texts = pa.array([generate_text(-i, 20, 60) for i in range(50, 70)])

    expected = []
    for vector in (
        quality.term_frequencies(query_texts) - model.center
    ) @ model.projection:
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        # Every training example is duplicated, so the third neighbour ties with the fourth.
        nearest = np.argsort(-similarities)[:4]
        expected.append(np.average(targets[nearest], weights=similarities[nearest]))
    np.testing.assert_allclose(model.scores(query_texts), expected)


def test_toxicity_features_match_expected_values():
    texts = pa.array(["YOU are an id1ot!! Sooo bad?", "idiot", "you", None])
    targeted, insult_only, pronoun_only, empty = (
        dict(zip(FEATURES, row, strict=True))
        for row in toxicity_features(texts, Lexicon(np.arange(0), np.ones(0)))
    )
    for name in (
        "seed_density",
        "aimed_density",
        "second_person_density",
        "masked_rate",
        "stretched_rate",
    ):
        assert targeted[name] == 1 / 26
    assert targeted["second_person_closeness"] == 1 / 3
    assert (
        targeted["capital_rate"],
        targeted["exclamation_rate"],
        targeted["punctuation_rate"],
    ) == (4 / 29, 2 / 29, 3 / 29)
    assert (
        insult_only["strongest_term"] == 1
        and insult_only["aimed_density"] == pronoun_only["aimed_density"] == 0
    )
    assert not any(empty.values())


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = BoostedTrees.fit(
        features[:2000], targets[:2000], n_trees=30, depth=3, rate=0.3
    )
    assert ((trees.margins(features[2000:]) > 0) == targets[2000:]).mean() > 0.97


def test_isotonic_fit_pools_violators_and_ties():
    curve = IsotonicCurve.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert curve(np.array([0, 1, 1.5, 2, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]
