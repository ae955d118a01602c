"""Tests for labels, vocabulary fitting, vectorization, train/test splits and sketches on small DataFrames."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tagloom.functions import tags
from tagloom.model import Vocabulary
from tagloom.operators import drift, features, labels, sketches, splits
from tagloom.operators.ranking import running_totals
from tagloom.settings import Selection, TrainingSettings
from tests import brute_force, samples
from tests.comparing import rows_of
from tests.samples import question, utc

TAG_STRINGS = ["sql|java", "sql|sql|rust", "rust", "java", None, ""]


def tagged(spark, tag_strings=TAG_STRINGS):
    return samples.questions(
        spark, *(question(i, tags=t) for i, t in enumerate(tag_strings))
    )


def documents(spark, *texts):
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    return samples.table(spark, rows, {"id": "bigint", "terms": "array<string>"})


def test_split_tags_preserves_whitespace_and_empty_tags(spark):
    tag_lists = samples.apply(spark, tags.split_tags, ["a|| B |c++", "|", "", None])
    assert tag_lists == [["a", "", " B ", "c++"], ["", ""], [], []]


def test_top_tags_counts_duplicates_and_breaks_ties_by_name(spark):
    assert rows_of(labels.top_tags(tagged(spark), 2)) == [
        ("java", 2, 2, 0),
        ("sql", 3, 1, 1),
    ]
    assert rows_of(labels.tag_counts(tagged(spark)))[-1] == ("sql", 3, 2)


def test_labels_are_in_code_point_order(spark):
    top_tags_df = labels.top_tags(tagged(spark, ["🙂|Ａ|a|Z|"]), 9)
    assert [tag for _, tag in rows_of(top_tags_df, "label_index", "tag")] == [
        "",
        "Z",
        "a",
        "Ａ",
        "🙂",
    ]


def test_filtered_tags_preserve_order_and_duplicates_and_labels_round_trip(spark):
    label_names = ["java", "sql"]
    filtered_df = labels.keep_top_tags(tagged(spark), label_names)
    encoded_df = filtered_df.withColumn(
        "flags", tags.binarize_labels("tags", label_names)
    )
    assert rows_of(
        encoded_df, "id", "tags", "flags", tags.decode_labels("flags", label_names)
    ) == [
        (0, ["sql", "java"], [1, 1], ["java", "sql"]),
        (1, ["sql", "sql"], [0, 1], ["sql"]),
        (3, ["java"], [1, 0], ["java"]),
    ]


@pytest.mark.parametrize("head_size", [0, 3, 1000])
def test_label_coverage_matches_brute_force(spark, head_size):
    rng = random.Random(3)
    tag_lists = [
        [f"t{int(rng.paretovariate(0.5))}" for _ in range(n % 4)] for n in range(300)
    ]
    counts = Counter(tag for row_tags in tag_lists for tag in row_tags)
    ranked = sorted(counts, key=lambda tag: (-counts[tag], tag))
    covered_counts = [
        sum(bool(set(row_tags) & set(ranked[: n + 1])) for row_tags in tag_lists)
        for n in range(len(ranked))
    ]

    coverage_df = labels.label_coverage(
        tagged(spark, map("|".join, tag_lists)), head_size
    )
    assert rows_of(coverage_df, "rank", "tag", "n_covered", "share") == [
        (rank, tag, n, n / 300)
        for rank, (tag, n) in enumerate(zip(ranked, covered_counts), 1)
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = running_totals(session.range(500), [desc("id")], {"total": col("id")})
    assert rows_of(totals_df) == [(n, sum(range(n, 500))) for n in range(500)]


def test_tag_reentering_ranking_has_no_previous_rank(spark):
    questions_df = samples.questions(
        spark,
        question(1, tags="a", creation_date=utc(2024, 1, 1, 23, 59)),
        question(2, tags="b", creation_date=utc(2024, 1, 2)),
        question(3, tags="a|b|a", creation_date=utc(2024, 1, 3)),
    )
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    assert rows_of(
        labels.rolling_top_tags(questions_df, Selection(max_age_days=0), days, 2)
    ) == [
        (days[0], "a", 1, 1, None),
        (days[1], "b", 1, 1, None),
        (days[2], "a", 2, 1, None),
        (days[2], "b", 1, 2, 1),
    ]


def test_label_churn_includes_dropped_labels(spark):
    assert rows_of(drift.label_churn(tagged(spark), ["rust", "sql", "cobol"], 2)) == [
        ("cobol", "dropped", 2, None, 0),
        ("java", "added", None, 0, 2),
        ("rust", "dropped", 0, None, 2),
        ("sql", "kept", 1, 1, 2),
    ]


def test_tfidf_matches_hand_computed_values(spark):
    corpus = documents(spark, "spark spark join", "spark sql", "java", "")
    vocabulary = features.fit_vocabulary(corpus, TrainingSettings())
    assert vocabulary.terms == ["java", "join", "spark", "sql"]
    assert vocabulary.idf == pytest.approx(
        [1.916291, 1.916291, 1.510826, 1.916291], abs=1e-6
    )
    features_df = features.feature_rows(
        features.vectorize(corpus, vocabulary), vocabulary
    )
    assert rows_of(features_df, "id", "term_index", "term", F.round("weight", 6)) == [
        (0, 1, "join", 0.535566),
        (0, 2, "spark", 0.844493),
        (1, 2, "spark", 0.619130),
        (1, 3, "sql", 0.785288),
        (2, 0, "java", 1.0),
        (3, -1, None, 0.0),
    ]


def test_vocabulary_ranks_by_term_count_after_document_frequency_filter(spark):
    corpus = documents(
        spark, "log log log log log all", "all bb aa", "all bb aa", "all"
    )

    def fit_terms(**settings):
        return features.fit_vocabulary(
            corpus, TrainingSettings(max_terms=1, **settings)
        ).terms

    assert fit_terms() == ["log"]
    assert fit_terms(min_df=0.5) == ["all"]
    assert fit_terms(min_df=0.5, max_df=0.5) == ["aa"]


def test_empty_vocabulary_produces_zero_vectors(spark):
    empty_vocabulary = Vocabulary([], np.zeros(0, int), np.zeros(0))
    features_df = features.feature_rows(
        features.vectorize(documents(spark, "aa"), empty_vocabulary), empty_vocabulary
    )
    assert rows_of(features_df) == [(0, -1, None, 0.0)]


@pytest.mark.parametrize(
    "n_ids, max_sorted", [(0, 10), (1, 10), (15, 10), (16, 10), (30_000, 1)]
)
def test_exact_split_selects_distinct_ids_with_smallest_hashes(
    spark, n_ids, max_sorted
):
    ids_df = spark.range(-5, n_ids - 5)
    duplicated_df = ids_df.union(ids_df)
    test_df = duplicated_df.filter(
        splits.in_exact_test_set(duplicated_df, 0.2, 0, max_sorted)
    )
    assert {row.id for row in test_df.collect()} == brute_force.held_out_ids(
        range(-5, n_ids - 5)
    )


@pytest.mark.parametrize(
    "fraction, n_test", [(0, 0), (0.07, 7), (1 / 3, 34), (1e-9, 1)]
)
def test_exact_split_rounds_test_size_up(spark, fraction, n_test):
    ids_df = spark.range(100)
    assert (
        ids_df.filter(splits.in_exact_test_set(ids_df, fraction, 3)).count() == n_test
    )


def test_seed_changes_stable_split_but_not_test_fraction(spark):
    first, second = (
        set(rows_of(spark.range(5000).filter(splits.in_stable_test_set(0.2, seed))))
        for seed in (0, 1)
    )
    assert first != second
    assert (len(first), len(second)) == pytest.approx((1000, 1000), rel=0.1)


def test_frequent_items_stay_within_error_bound_on_sketch_overflow(spark):
    mostly_unique_expr = (
        "array(IF(id % 3 = 0, 'hot', string(id)), IF(id % 10 = 0, 'warm', string(-id)))"
    )
    items_df = spark.range(1, 30_001).selectExpr(f"{mostly_unique_expr} AS items")
    top_items = rows_of(
        sketches.frequent_items(items_df, "items", 5, 0.01, "item"),
        "rank",
        "item",
        "estimate",
    )
    assert len({item for _, item, _ in top_items}) == 5
    assert [item for _, item, _ in top_items[:2]] == ["hot", "warm"]
    assert [n for _, _, n in top_items] == pytest.approx(
        [10_000, 3000, 1, 1, 1], abs=600
    )


def test_frequent_items_reports_counts_below_error_bound(spark):
    items_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "array(string(id DIV 18)) AS items"
    )
    assert (
        rows_of(
            sketches.frequent_items(items_df, "items", 50, 0.001, "item"), "estimate"
        )
        == [(18,)] * 50
    )


@pytest.mark.parametrize(
    "texts, expected", [((), []), (("aa bb aa",), [("aa", 2), ("bb", 1)])]
)
def test_frequent_items_with_empty_partitions(spark, texts, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    top_terms_df = sketches.frequent_items(
        documents(session, *texts), "terms", 5, 0.01, "term"
    )
    assert rows_of(top_terms_df, "term", "estimate") == expected


@pytest.mark.parametrize(
    "bad",
    [{"n_labels": 0}, {"max_terms": 10**8}, {"min_df": 0.6, "max_df": 0.5}, {"c": 0}],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        TrainingSettings(**bad)
