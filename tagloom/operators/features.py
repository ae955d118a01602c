"""Build term statistics, the vocabulary and TF-IDF vectors from each document's ``terms`` array."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    log,
    row_number,
    unwrap_udt,
)

from tagloom.functions.arrays import count_items, string_array, transform_sql
from tagloom.model import Vocabulary
from tagloom.operators.ranking import item_counts, top_k
from tagloom.settings import TrainingSettings, as_fraction


def document_term_counts(documents: DataFrame, key_col: str = "id") -> DataFrame:
    """Return the sparse document-term matrix as ``key_col, term, n_occurrences`` (no shuffle)."""
    return documents.select(
        key_col, inline(count_items("terms")).alias("term", "n_occurrences")
    )


def term_stats(documents: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return ``term, n_occurrences, doc_freq`` per term, weighting each document by ``weight``."""
    return item_counts(documents, "terms", "term", weight).withColumnRenamed(
        "n_rows", "doc_freq"
    )


def smoothed_idf(doc_freq: Column, n_documents: int) -> Column:
    """Compute ``ln((1 + N) / (1 + df)) + 1``. MLlib's ``IDF`` omits the trailing ``+ 1``."""
    return log((1 + n_documents) / (doc_freq + 1)) + 1


def select_vocabulary(documents: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return ``term, term_index, n_occurrences, doc_freq, idf`` for the most frequent terms.

    Document frequency bounds are applied before the limit. Documents with no terms are included in
    the document count.
    """
    n_documents = documents.count()
    min_doc_freq = math.ceil(as_fraction(settings.min_df) * n_documents)
    max_doc_freq = math.floor(as_fraction(settings.max_df) * n_documents)
    eligible = term_stats(documents).filter(
        f"doc_freq BETWEEN {min_doc_freq} AND {max_doc_freq}"
    )
    top_terms = top_k(
        eligible, settings.max_terms, "n_occurrences", "term", index="term_index"
    )
    idf = smoothed_idf(col("doc_freq"), n_documents).alias("idf")
    return top_terms.select("term", "term_index", "n_occurrences", "doc_freq", idf)


def fit_vocabulary(documents: DataFrame, settings: TrainingSettings) -> Vocabulary:
    """Collect the result of ``select_vocabulary`` (at most ``max_terms`` rows) to the driver."""
    return Vocabulary.from_arrow(select_vocabulary(documents, settings).toArrow())


def vectorize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``features`` (L2-normalized TF-IDF vector) and ``n_known`` (in-vocabulary term count).

    Out-of-vocabulary terms are dropped before normalization, and a document with no known terms
    gets the zero vector. ``features`` is an MLlib vector column. No shuffle is required, so this
    also works on streaming DataFrames.
    """
    documents = documents.drop("features", "n_known")
    if not vocabulary.terms:
        empty_vector = array_to_vector(array().cast("array<double>"))
        return documents.withColumns(
            {"features": empty_vector, "n_known": lit(0).cast("long")}
        )
    idf = Vectors.dense(vocabulary.idf)
    for stage in (
        CountVectorizerModel.from_vocabulary(vocabulary.terms, "terms", "_counts"),
        ElementwiseProduct(scalingVec=idf, inputCol="_counts", outputCol="_weighted"),
        Normalizer(inputCol="_weighted", outputCol="features"),
    ):
        documents = stage.transform(documents)
    n_known = aggregate(vector_values("_counts"), lit(0.0), lambda acc, x: acc + x)
    return documents.withColumn("n_known", n_known.cast("long")).drop(
        "_counts", "_weighted"
    )


def vector_indices(vector_col: str = "features") -> Column:
    """Return the indices of a vector column's stored entries (all indices for a dense vector)."""
    dense_indices = transform_sql(vector_values(vector_col), "(value, i) -> i")
    return coalesce(unwrap_udt(vector_col)["indices"], dense_indices)


def vector_values(vector_col: str = "features") -> Column:
    """Return the stored values of a vector column."""
    return unwrap_udt(vector_col)["values"]


def explode_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode vectors into ``term_index, weight`` rows, keeping ``passthrough_cols``.

    A zero vector yields index -1 and weight 0.
    """
    entries = inline_outer(arrays_zip(vector_indices(), vector_values()))
    return vectors.select(
        *passthrough_cols, entries.alias("position", "value")
    ).selectExpr(
        *passthrough_cols,
        "bigint(coalesce(position, -1)) AS term_index",
        "coalesce(value, 0D) AS weight",
    )


def feature_rows(
    vectors: DataFrame, vocabulary: Vocabulary, key_col: str = "id"
) -> DataFrame:
    """Convert vectors to long format: ``key_col, term_index, term, weight``.

    A zero vector yields a null term.
    """
    terms = broadcast(vocabulary.to_frame(vectors.sparkSession))
    term_weights = explode_vectors(vectors, key_col).join(terms, "term_index", "left")
    return term_weights.select(key_col, "term_index", "term", "weight")


def tag_term_profiles(
    vectors: DataFrame, labels: Sequence[str], vocabulary: Vocabulary, n_terms: int
) -> DataFrame:
    """Return each label's top terms by mean weight with the label minus mean weight without it.

    Each example is aggregated under each of its labels and under a null tag for the grand total.
    Totals without a label are derived by subtraction, so the cost does not grow with the number of
    labels. After the two aggregations, table sizes are bounded by labels times terms.
    """
    exploded = vectors.selectExpr(
        "features", "explode(array_union(tags, array(NULL))) AS tag"
    )
    example_counts = exploded.groupBy("tag").agg(count("*").alias("n"))
    terms = vocabulary.to_frame(vectors.sparkSession)
    # Add zero weights so that terms that never occur with a label are still ranked for it.
    zero_weights = terms.select(
        explode(string_array(labels)).alias("tag"), "term_index", lit(0.0)
    )
    mean_without = "coalesce(try_divide(total_of_all - total, n_of_all - n), 0D)"
    rank_window = Window.partitionBy("tag").orderBy(desc(F.round("gap", 9)), "term")
    return (
        explode_vectors(exploded, "tag")
        .union(zero_weights)
        .groupBy("tag", "term_index")
        .agg(F.sum("weight").alias("total"))
        .selectExpr(
            "*",
            "max(IF(tag IS NULL, total, 0D)) OVER (PARTITION BY term_index) AS total_of_all",
        )
        .join(example_counts.selectExpr("*", "max(n) OVER () AS n_of_all"), "tag")
        .join(broadcast(terms), "term_index")
        .selectExpr(
            "tag",
            "term",
            "total / n AS mean_with",
            f"total / n - {mean_without} AS gap",
        )
        .select(
            "tag",
            "term",
            row_number().over(rank_window).alias("rank"),
            "mean_with",
            "gap",
        )
        .filter(col("rank") <= n_terms)
    )
