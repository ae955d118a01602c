"""Batch and streaming access to tables in any format that Spark supports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.sources.csv_folder import csv_read_options
from tagloom.sources.folders import Folder, writer_with_success_marker
from tagloom.sources.generations import resolve_current_folder

_FILE_FORMATS = {"parquet", "orc", "avro", "csv", "json"}
_CATALOG_FORMAT = "table"


@dataclass(frozen=True)
class Source:
    """A table source: a path with a file format, a catalog ``table``, or a named connector."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: schemas.Schema) -> DataFrame:
        """Read the columns in ``schema`` as a batch DataFrame.

        Self-describing sources are validated against the schema. Setting it on the reader would fill
        a missing column with nulls, and a job would then overwrite its output with an empty result.
        """
        reader = spark.read
        if self.format == "json":
            reader = reader.schema(schemas.to_ddl(schema))
        elif self.format == "csv":
            csv_schema = {
                name: schema.get(name, "string")
                for name in self._load(spark, spark.read).columns
            }
            reader = reader.schema(schemas.to_ddl(csv_schema))
        return schemas.conform_to_schema(self._load(spark, reader), schema)

    def read_stream(self, spark: SparkSession, schema: schemas.Schema) -> DataFrame:
        """Read the columns in ``schema`` as a streaming DataFrame."""
        reader = spark.readStream
        if self.format in _FILE_FORMATS:
            reader = reader.schema(schemas.to_ddl(schema))
        return schemas.conform_to_schema(self._load(spark, reader), schema)

    def check_outside(self, spark: SparkSession, output: str) -> None:
        """Raise if the output folder contains this source, since overwriting it would replace the input."""
        if self.format in _FILE_FORMATS:
            if Folder(spark, output).contains(Folder(spark, self.location)):
                raise ValueError(
                    f"the output folder {output} holds the input {self.location}"
                )

    def _load(self, spark: SparkSession, reader) -> DataFrame:
        defaults = csv_read_options() if self.format == "csv" else {}
        reader = reader.options(**{**defaults, **self.options})
        if self.format == _CATALOG_FORMAT:
            return reader.table(self.location)
        location = self.location or None
        if location and self.format in _FILE_FORMATS:
            location = resolve_current_folder(spark, location)
        return reader.format(self.format).load(location)


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table from a data folder using its declared schema."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
        table_path(folder, name)
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table to a new path and return a DataFrame that reads it back."""
    writer_with_success_marker(df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
