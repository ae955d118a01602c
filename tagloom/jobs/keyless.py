"""Job for importing staged CSV files that have no usable ID column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from tagloom import schemas
from tagloom.jobs.train import quarantine_bad_records
from tagloom.operators.ranking import running_totals
from tagloom.sources import csv_folder, staged_files
from tagloom.sources.folders import Folder
from tagloom.sources.scratch import temporary_folder

NUMBERED_EXTRACT = {"id": "bigint", "source_file": "string"} | schemas.EXTRACT


class ImportResult(NamedTuple):
    """The stored extract and the number of quarantined records."""

    extract: DataFrame
    n_bad: int


def run_keyless_import(
    spark: SparkSession,
    staged: DataFrame | str,
    prefix: str,
    output: str,
    rejects_path: str | None = None,
) -> ImportResult:
    """Assign sequential IDs to valid staged records and write them to ``output`` for training.

    ``staged`` is a folder or a DataFrame of ``file_name, file_text``. Existing ID columns are ignored.
    Bad records are written to the ``rejects_table`` at ``rejects_path`` (default ``output/rejects``).
    A rerun assigns the same IDs and replaces the previous extract once the new one is complete.
    """
    if not isinstance(staged, DataFrame):
        input_path = Folder(spark, staged).uri(prefix)
        output_path = Folder(spark, output).uri()
        if input_path.startswith(output_path) or output_path.startswith(input_path):
            raise ValueError(
                f"the output folder {output} overlaps the staged files in {staged}"
            )
    with temporary_folder(spark, "keyless") as scratch:
        records = staged_files.read_staged_records(spark, staged, prefix, scratch)
        parsed = staged_files.parse_records(records, needs_id=False)
        valid_records, n_bad = quarantine_bad_records(
            parsed, rejects_path or f"{output}/rejects", scratch
        )
        records_with_ids = assign_record_ids(valid_records).withColumnRenamed(
            "file_name", "source_file"
        )
        output_path = csv_folder.write_csv(
            records_with_ids.select(*NUMBERED_EXTRACT), output
        )
    return ImportResult(
        csv_folder.read_csv(spark, output_path, NUMBERED_EXTRACT), n_bad
    )


def assign_record_ids(records: DataFrame, stretch_records: int = 4096) -> DataFrame:
    """Set ``id`` to a zero-based row number, ordered by ``file_name, chunk, position``.

    Files are split into buckets of at most ``stretch_records`` rows, and only the bucket counts are
    sorted globally. The text is shuffled once, by bucket, so a large file is spread across tasks.
    """
    bucket_keys = ["file_name", "chunk", "stretch"]
    bucketed = records.withColumn("stretch", expr(f"position DIV {stretch_records:d}"))
    cumulative_counts = running_totals(
        bucketed.groupBy(*bucket_keys).count(), bucket_keys, {"n_so_far": col("count")}
    )
    row_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("position")
    )
    record_id = col("n_so_far") - col("count") + row_in_bucket - 1
    return (
        bucketed.join(cumulative_counts, bucket_keys)
        .withColumn("id", record_id)
        .drop("stretch", "count", "n_so_far")
    )
