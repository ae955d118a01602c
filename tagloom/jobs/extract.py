"""Jobs for extracting questions and validating the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.frames import rebalance_scan
from tagloom.operators.extract import extract, find_quality_issues, is_selected
from tagloom.settings import Selection
from tagloom.sources.csv_folder import read_csv, write_csv
from tagloom.sources.tables import Source, write_table


def run_extract(
    spark: SparkSession, source: Source, output: str, selection: Selection
) -> DataFrame:
    """Replace the contents of the CSV folder ``output`` with the selected, cleaned questions.

    Returns the rows of the generation committed by this run, regardless of what later runs write.
    """
    source.check_outside(spark, output)
    written = write_csv(
        extract(rebalance_scan(source.read(spark, schemas.QUESTIONS)), selection),
        output,
    )
    return read_csv(spark, written, schemas.EXTRACT)


def run_validation(
    spark: SparkSession, source: Source, output: str, selection: Selection
) -> DataFrame:
    """Validate the source schema and write the selected questions' data quality issues to a table."""
    selected = rebalance_scan(source.read(spark, schemas.QUESTIONS)).filter(
        is_selected(selection)
    )
    return write_table(find_quality_issues(selected), output)
