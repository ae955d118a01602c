"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower

from tagloom.frames import rebalance_scan
from tagloom.llm import (
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    token_files,
    toxicity,
)
from tagloom.llm.labels import is_held_out
from tagloom.llm.minhash import NearDuplicateSettings
from tagloom.llm.tokenizing import TextEncoder
from tagloom.sources.scratch import create_scratch_table_path
from tagloom.sources.tables import table_path

SEQUENCE_LENGTH = 2048
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_answers(read(spark, data_dir, "benchmark"))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    encoder = TextEncoder.from_file("word_bpe_49k.json", end_id=0, folder=tokenizer_dir)
    chunks = packing.chunk_documents(rebalance_scan(docs), encoder, SEQUENCE_LENGTH)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, using best fit to reduce the sequence count."""
    return sequence_layout(read(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring ASCII case."""
    decisions = exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))
    return decisions.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back and return the offset and checksum of each document's token ids."""
    path = create_scratch_table_path(spark, "token-files")
    encoder = TextEncoder.from_file("byte_bpe_50k.json", end_id=2)
    token_files.write_token_files(read(spark, data_dir, "documents"), encoder, path)
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using 4-word shingles and a 0.8 similarity threshold."""
    docs = rebalance_scan(read(spark, data_dir, "documents"))
    return near_dedup.find_near_duplicates(docs, NearDuplicateSettings(shingle_words=4))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines that appear in ten or more sources."""
    cleaned = line_dedup.remove_boilerplate(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return _select_predictions(
        quality.score_quality(rebalance_scan(docs), model), MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _select_predictions(
        toxicity.score_toxicity(rebalance_scan(docs), model), MIN_TOXICITY
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model fitted on all documents."""
    model = language.fit_language_model(read(spark, data_dir, "documents"))
    return language.identify_languages(read(spark, data_dir, "pages"), model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which."""
    docs = read(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        rebalance_scan(docs), benchmark_items(spark, data_dir)
    )
    return decontamination.flag_contaminated(docs, leaks)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
