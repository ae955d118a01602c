"""Lossless reading and writing of DataFrames as folders of CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagloom.schemas import Schema, to_ddl
from tagloom.sources.folders import writer_with_success_marker
from tagloom.sources.generations import resolve_current_folder, new_generation_path

# RFC 4180, with UTC timestamps and no whitespace trimming. An explicit line separator prevents
# the parser from normalizing line breaks inside quoted fields.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
RECORDS_PER_FILE = 25_000


def write_csv(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Write a new generation of CSV files that supersedes the folder's contents, and return its path.

    Each file has a header. Null is written as an empty field and the empty string as ``""``.
    """
    generation_path = new_generation_path(df.sparkSession, path)
    writer_with_success_marker(df).options(
        **_DIALECT,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=records_per_file,
    ).csv(generation_path)
    return generation_path


def csv_read_options() -> dict[str, str]:
    """Return the reader options for files written by ``write_csv``.

    Spark parses a field as null if it is unquoted and empty or equals ``nullValue``. Setting that
    option to a random sentinel preserves ``""``, ``null`` and ``\\N`` as strings.
    """
    return {
        **_DIALECT,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "pathGlobFilter": "*.csv",
        "recursiveFileLookup": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read the ``.csv`` files in a folder, inferring the schema unless one is given.

    Fails on a malformed record or a header that does not match the schema. For external files
    that may be malformed, see ``staged_files``.
    """
    reader = spark.read.options(**csv_read_options())
    path = resolve_current_folder(spark, path)
    return (
        reader.csv(path, to_ddl(schema))
        if schema
        else reader.csv(path, inferSchema=True)
    )
