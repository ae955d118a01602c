"""Fixity checks for replicas of a WARC archive using Merkle trees.

Each site builds a tree from its own replica, so an audit transfers no archive data. If the roots
match, the audit ends immediately. Otherwise it descends, level by level, into the branches whose
digests differ. A node's ``path`` lists its ancestors from the top::

    root > file group > file > offset span > offset range > record
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnull,
    lit,
    lpad,
    md5,
    nullif,
    row_number,
    shiftright,
    struct,
    substring,
    when,
)
from pyspark.sql.window import Window

from tagloom.llm.tables import look_up
from tagloom.llm.warc import ordered_digest, read_records
from tagloom.sources.scratch import materialize, temporary_folder

RECORD_DEPTH = 5

_NODES_SCHEMA = "path array<string>, digest binary"
_RECORDS_SCHEMA = f"{_NODES_SCHEMA}, file string, offset long, length long, record_id string, target_uri string"
# 4,096 groups, 16 MiB spans and 64 KiB ranges keep each node's fan-out small.
_GROUP_DIGITS, _SPAN_BITS, _RANGE_BITS = 3, 24, 16


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored as one Parquet table per level."""

    spark: SparkSession
    location: str

    @classmethod
    def build(cls, spark: SparkSession, archive_path: str, location: str) -> MerkleTree:
        """Build a tree in a new folder from the WARC files under ``archive_path``, reading their bytes once."""
        tree = cls(spark, location)
        offsets = (
            lpad(F.hex(shiftright("offset", bits)), 12, "0")
            for bits in (_SPAN_BITS, _RANGE_BITS, 0)
        )
        path = array(substring(md5("file"), 1, _GROUP_DIGITS), "file", *offsets)
        with temporary_folder(spark, "warc") as folder:
            read_records(spark, archive_path, folder).withColumn(
                "path", path
            ).write.parquet(tree._folder(RECORD_DEPTH))
        for depth in reversed(range(RECORD_DEPTH)):
            children = tree.level(depth + 1).groupBy(
                F.slice("path", 1, depth).alias("path")
            )
            children.agg(
                ordered_digest(get("path", depth)).alias("digest")
            ).write.parquet(tree._folder(depth))
        return tree

    def level(self, depth: int) -> DataFrame:
        return self.spark.read.schema(
            _RECORDS_SCHEMA if depth == RECORD_DEPTH else _NODES_SCHEMA
        ).parquet(self._folder(depth))

    def children(self, parents: DataFrame, depth: int) -> DataFrame:
        """Return the direct children of ``parents``, a materialized table of ``parent`` paths at ``depth``."""
        nodes = self.level(depth + 1).withColumn("parent", F.slice("path", 1, depth))
        return look_up(nodes, parents, "parent", "left_semi")

    def root(self) -> bytes | None:
        """Return the root digest, or None if the replica contains no bytes."""
        return next((bytes(row.digest) for row in self.level(0).collect()), None)

    def _folder(self, depth: int) -> str:
        return f"{self.location}/level-{depth}"


def locate_corruption(expected: MerkleTree, actual: MerkleTree) -> DataFrame:
    """Return one row per record that differs between two replicas, with its offset and length in each.

    ``status`` is ``altered`` (different bytes), ``moved`` (intact, but shifted by earlier corruption),
    ``missing`` (only in ``expected``) or ``unexpected`` (only in ``actual``). Records are matched by
    file and id, and in file order for duplicate or null ids. Identical or empty replicas return no rows.
    """
    if expected.root() == actual.root():
        return _classify_differences(
            *(
                tree.level(RECORD_DEPTH).filter(lit(False))
                for tree in (expected, actual)
            )
        )

    with temporary_folder(expected.spark, "fixity") as folder:
        expected_nodes, actual_nodes = expected.level(1), actual.level(1)
        for depth in range(1, RECORD_DEPTH):
            unmatched = (
                expected_nodes.unionByName(actual_nodes)
                .groupBy("path", "digest")
                .count()
                .filter(col("count") == 1)
            )
            parents = materialize(
                unmatched.select(col("path").alias("parent")).distinct(), folder
            )
            expected_nodes, actual_nodes = expected.children(
                parents, depth
            ), actual.children(parents, depth)

        join_keys = ["path", "length", "digest"]
        return materialize(
            _classify_differences(
                expected_nodes.join(actual_nodes, join_keys, "left_anti"),
                actual_nodes.join(expected_nodes, join_keys, "left_anti"),
            )
        )


def _classify_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    def prepare_for_join(records: DataFrame, alias: str) -> DataFrame:
        records = records.fillna("", ["record_id"])
        occurrence = row_number().over(
            Window.partitionBy("file", "record_id").orderBy("offset")
        )
        metadata = struct("offset", "length", "digest", "target_uri")
        return records.select(
            "file", "record_id", occurrence.alias("repeat"), metadata.alias(alias)
        )

    status = (
        when(isnull("actual"), "missing")
        .when(isnull("expected"), "unexpected")
        .when(col("expected.digest") == col("actual.digest"), "moved")
        .otherwise("altered")
    )
    joined = prepare_for_join(expected, "expected").join(
        prepare_for_join(actual, "actual"), ["file", "record_id", "repeat"], "full"
    )
    return joined.select(
        "file",
        nullif("record_id", lit("")).alias("record_id"),
        coalesce("expected.target_uri", "actual.target_uri").alias("target_uri"),
        status.alias("status"),
        col("expected.offset").alias("expected_offset"),
        col("expected.length").alias("expected_length"),
        col("actual.offset").alias("actual_offset"),
        col("actual.length").alias("actual_length"),
    )
