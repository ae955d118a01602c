"""Queries that build training examples, a vocabulary and feature vectors from labelled questions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.tags import join_tags
from tagloom.model import Vocabulary
from tagloom.operators import drift, features, sketches, splits
from tagloom.plans.dataset import SETTINGS, Dataset
from tagloom.sources.scratch import materialize, create_scratch_table_path
from tagloom.sources.tables import write_table


def select_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training examples: each labelled question's normalized text and labels."""
    examples = Dataset(spark, data_dir).examples()
    return examples.select("id", "text", join_tags("tags").alias("tags"))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training examples to a table and read them back."""
    return write_table(
        select_examples(spark, data_dir), create_scratch_table_path(spark, "examples")
    )


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse document-term matrix of the examples, with no vocabulary limit applied."""
    return features.document_term_counts(Dataset(spark, data_dir).examples())


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus count and document frequency of every term in the examples."""
    return features.term_stats(Dataset(spark, data_dir).examples())


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent terms with their index and IDF."""
    return features.select_vocabulary(Dataset(spark, data_dir).examples(), SETTINGS)


def select_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent terms with their index and occurrence count."""
    return fit_vocabulary(spark, data_dir).select("term", "term_index", "n_occurrences")


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed inverse document frequency of each vocabulary term."""
    return fit_vocabulary(spark, data_dir).select("term", "doc_freq", "idf")


def fit_pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary of terms in 0.5% to 25% of examples, to exclude boilerplate and pasted logs."""
    pruning_settings = replace(SETTINGS, min_df=0.005, max_df=0.25)
    return features.select_vocabulary(
        Dataset(spark, data_dir).examples(), pruning_settings
    )


def _vectorize_examples(data: Dataset) -> tuple[DataFrame, Vocabulary]:
    examples = materialize(data.examples().select("id", "tags", "terms"))
    vocabulary = features.fit_vocabulary(examples, SETTINGS)
    return features.vectorize(examples, vocabulary), vocabulary


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF vector of every example, one row per entry."""
    return features.feature_rows(*_vectorize_examples(Dataset(spark, data_dir)))


def tag_term_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discriminative terms for each label."""
    data = Dataset(spark, data_dir)
    vectors, vocabulary = _vectorize_examples(data)
    return features.tag_term_profiles(vectors, data.labels, vocabulary, 10)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 80/20 train/test split of the examples, with an exact test set size."""
    labelled = Dataset(spark, data_dir).labelled()
    is_test = splits.in_exact_test_set(labelled, SETTINGS.test_fraction, SETTINGS.seed)
    return splits.assign_splits(labelled, is_test)


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 train/test split whose assignments are stable across data refreshes."""
    is_test = splits.in_stable_test_set(SETTINGS.test_fraction, SETTINGS.seed)
    return splits.assign_splits(Dataset(spark, data_dir).selected(), is_test)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the terms that refitting the vocabulary would add or drop, and the changes in IDF."""
    data = Dataset(spark, data_dir)
    return drift.vocabulary_drift(
        data.examples(), data.model.vocabulary, SETTINGS.max_terms
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1,000 most frequent terms without keeping a count for every rare identifier."""
    examples = Dataset(spark, data_dir).examples()
    frequent_terms = sketches.frequent_items(
        examples, "terms", SETTINGS.max_terms, 1e-5, "term"
    )
    return frequent_terms.selectExpr("term", "index AS term_index", "estimate")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in each label's questions."""
    return sketches.distinct_terms_per_label(Dataset(spark, data_dir).examples())
