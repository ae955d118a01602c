"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder that also holds the
labels and the benchmark. All but the last return the columns of ``documents`` and drop any others.
Every stage returns an empty table for empty input, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tagloom.frames import rebalance_scan
from tagloom.llm import decontamination, line_dedup, near_dedup, quality, queries
from tagloom.sources.scratch import materialize, temporary_folder

DOCUMENT_COLUMNS = "doc_id", "text", "lang", "source", "n_chars"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Scores depend only on text, so duplicates score the same.

    A null or empty text scores the fraction of positive labels. Without labels, all documents are kept.
    """
    model = quality.fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return quality.drop_low_quality(
        rebalance_scan(docs), model, queries.MIN_QUALITY
    ).select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and recompute ``n_chars`` for affected rows.

    All rows are kept, even if their text is null or becomes empty. Null sources are not counted.
    """
    cleaned = line_dedup.remove_boilerplate(docs)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping one row with the smallest id per cluster.

    Texts that are null or have no words are never clustered, so they are all kept.
    """
    return near_dedup.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Null and empty texts are kept."""
    leaks = decontamination.find_leaks(docs, queries.benchmark_items(spark, sf_dir))
    return decontamination.drop_contaminated(docs, leaks).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences. A null or empty text yields only the end token id."""
    return queries.sequence_layout(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus-pipeline") as temp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return materialize(final_stage(spark, docs, sf_dir))
