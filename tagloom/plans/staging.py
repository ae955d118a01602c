"""Queries that write and read staged CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tagloom import schemas
from tagloom.jobs.keyless import run_keyless_import
from tagloom.jobs.train import load_staged
from tagloom.operators.extract import project_questions
from tagloom.plans.dataset import STAGING_PREFIX, Dataset
from tagloom.sources import csv_folder, staged_files
from tagloom.sources.scratch import create_scratch_folder


def _stage_as_csv(questions: DataFrame) -> str:
    folder = create_scratch_folder(questions.sparkSession, "csv")
    csv_folder.write_csv(project_questions(questions), folder)
    return folder


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw questions to CSV and read them back losslessly."""
    folder = _stage_as_csv(Dataset(spark, data_dir).table("questions"))
    return csv_folder.read_csv(spark, folder, schemas.EXTRACT)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the selected raw questions to CSV and read them back with the training reader.

    Empty strings are read as null.
    """
    records = staged_files.read_folder_records(
        spark, _stage_as_csv(Dataset(spark, data_dir).selected())
    )
    return staged_files.select_valid_records(staged_files.parse_records(records)).drop(
        "file_name"
    )


def scan_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged training input files with their sizes in bytes."""
    files = Dataset(spark, data_dir).table("extract_files")
    matching_files = files.filter(
        staged_files.is_staged_csv("file_name", STAGING_PREFIX)
    )
    return matching_files.select(
        "file_name", octet_length("file_text").cast("long").alias("n_bytes")
    )


def union_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged files by column name, keeping duplicates."""
    files = Dataset(spark, data_dir).table("extract_files")
    parsed = staged_files.parse_records(
        staged_files.read_listing_records(files, STAGING_PREFIX)
    )
    return staged_files.select_valid_records(parsed).drop("file_name")


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid staged records with their file names and quarantine invalid records."""
    files = Dataset(spark, data_dir).table("extract_files")
    return load_staged(
        spark, files, STAGING_PREFIX, create_scratch_folder(spark, "rejects")
    )


def import_keyless_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import staged records with surrogate keys in file and line order, so no source id is required."""
    files = Dataset(spark, data_dir).table("extract_files")
    return run_keyless_import(
        spark, files, STAGING_PREFIX, create_scratch_folder(spark, "numbered")
    ).extract


def audit_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged file is read, along with its data quality issues."""
    return staged_files.audit_files(
        Dataset(spark, data_dir).table("extract_files"), STAGING_PREFIX
    )
