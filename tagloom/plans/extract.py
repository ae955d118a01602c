"""Queries that select and clean questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom import schemas
from tagloom.functions import dates
from tagloom.jobs.extract import run_extract, run_validation
from tagloom.operators import extract
from tagloom.plans.dataset import SELECTION, Dataset
from tagloom.sources.scratch import create_scratch_table_path


def scan_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the questions table through a ``Source`` and validate it against the declared schema."""
    return Dataset(spark, data_dir).source("questions").read(spark, schemas.QUESTIONS)


def project_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the extract columns for all questions."""
    return extract.project_questions(Dataset(spark, data_dir).table("questions"))


def filter_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions with at least one answer."""
    return project_questions(spark, data_dir).filter(extract.is_answered(SELECTION))


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions that are at most 600 days old."""
    return project_questions(spark, data_dir).filter(extract.is_recent(SELECTION))


def filter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions with a score above 3."""
    return project_questions(spark, data_dir).filter(extract.is_well_scored(SELECTION))


def recency_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extract's recency cutoff as of each question's creation date."""
    questions = Dataset(spark, data_dir).table("questions")
    as_of_dates = questions.select("id", dates.utc_day("creation_date").alias("as_of"))
    return as_of_dates.withColumn(
        "cutoff", dates.recency_cutoff(col("as_of"), SELECTION.max_age_days)
    )


def extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions that pass each extract filter, by month."""
    return extract.extract_funnel(
        Dataset(spark, data_dir).table("questions"), SELECTION
    )


def extract_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job: filter and clean questions, stage them as CSV and read them back."""
    source = Dataset(spark, data_dir).source("questions")
    return run_extract(
        spark, source, create_scratch_table_path(spark, "extract"), SELECTION
    )


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing text and invalid tags in the selected questions that would degrade training."""
    source = Dataset(spark, data_dir).source("questions")
    return run_validation(
        spark, source, create_scratch_table_path(spark, "problems"), SELECTION
    )
