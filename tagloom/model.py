"""In-memory and tabular representations of a fitted tagger.

Model size depends only on the number of labels and terms, not on the amount of training data.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


class ModelTables(NamedTuple):
    """The three tables that store any number of model versions."""

    vocabulary: DataFrame
    labels: DataFrame
    weights: DataFrame

    def only(self, version: str) -> ModelTables:
        matches_version = col("model_version") == version
        return ModelTables(*(table.filter(matches_version) for table in self))

    def to_frame(self) -> DataFrame:
        """Return one row per version, label and term, with the ``weight`` and all label and term attributes."""
        return (
            self.weights.join(self.labels, ["model_version", "label_index"])
            .selectExpr(
                "* EXCEPT (weights)", "posexplode(weights) AS (term_index, weight)"
            )
            .withColumn("term_index", col("term_index").cast("long"))
            .join(self.vocabulary, ["model_version", "term_index"])
        )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The terms of a feature space in index order, with their document frequency and IDF."""

    terms: list[str]
    doc_freq: np.ndarray
    idf: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Vocabulary:
        ordered = table.sort_by("term_index")
        return cls(
            ordered["term"].to_pylist(),
            ordered["doc_freq"].to_numpy(),
            ordered["idf"].to_numpy(),
        )

    def to_arrow(self) -> pa.Table:
        return pa.table(
            {
                "term_index": np.arange(len(self), dtype=np.int64),
                "term": pa.array(self.terms, pa.string()),
                "doc_freq": pa.array(self.doc_freq, pa.int64()),
                "idf": pa.array(self.idf, pa.float64()),
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with columns ``term_index, term, doc_freq, idf``."""
        return spark.createDataFrame(self.to_arrow())


@dataclass(frozen=True, eq=False)
class TagModel:
    """One logistic regression per label. ``weights`` has a row per label and a column per term.

    A label that was constant in training has an infinite intercept.
    """

    version: str
    vocabulary: Vocabulary
    labels: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    def to_tables(self, spark: SparkSession, label_offset: int = 0) -> ModelTables:
        """Convert the model to tables. For a model shard, label indices start at ``label_offset``."""
        n_labels, n_terms = self.weights.shape
        label_index = label_offset + np.arange(n_labels, dtype=np.int64)
        weight_rows = pa.ListArray.from_arrays(
            np.arange(n_labels + 1) * n_terms, self.weights.ravel()
        )
        tags = pa.array(self.labels, pa.string())

        def to_versioned_df(table: pa.Table) -> DataFrame:
            versions = pa.repeat(self.version, len(table))
            return spark.createDataFrame(table.add_column(0, "model_version", versions))

        return ModelTables(
            to_versioned_df(self.vocabulary.to_arrow()),
            to_versioned_df(
                pa.table(
                    dict(label_index=label_index, tag=tags, intercept=self.intercepts)
                )
            ),
            to_versioned_df(
                pa.table(dict(label_index=label_index, weights=weight_rows))
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per label and term, with the ``weight`` and all label and term attributes."""
        return self.to_tables(spark).to_frame()
