"""Index the location and digest of every record in a folder of WARC files, including corrupt ones.

Files are split at each version line, so large files are read in parallel, a task holds one record
at a time, and reading resumes after corrupt data. Every byte belongs to exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    unhex,
)
from pyspark.sql.window import Window

from tagloom.sources.folders import Folder
from tagloom.sources.scratch import materialize

_WARC_VERSION_PREFIX = "WARC/1."
_BLANK_LINE = "\r\n\r\n"
_CELL_BITS = 20
_COLUMNS = "file", "offset", "length", "record_id", "target_uri", "digest"


def read_records(
    spark: SparkSession, archive_path: str, folder: str | None = None
) -> DataFrame:
    """Read ``file, offset, length, record_id, target_uri, digest`` from ``.warc`` and ``.warc.gz`` files.

    ``file`` is relative to ``archive_path``, and offsets are in uncompressed bytes. A partially
    readable file, such as a corrupt gzip stream, is read up to the failure. Extraneous bytes are
    assigned to the preceding record, or form a row with a null id at the start of a file. Missing
    headers yield null, and empty files yield no rows. Intermediate tables are written under ``folder``.
    """
    fragments = materialize(
        _add_offsets(materialize(_scan_fragments(spark, archive_path), folder)), folder
    )
    return _merge_record_fragments(fragments, folder).select(*_COLUMNS)


def ordered_digest(sort_key: Column) -> Column:
    """Aggregate a bounded group into the SHA-256 of its keys and digests, ordered by ``sort_key``."""
    children = sort_array(collect_list(struct(sort_key.alias("name"), "digest")))
    return unhex(sha2(to_json(children), 256))


def _scan_fragments(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the fragments between version lines. Each fragment includes its leading version line."""
    reader = spark.read.options(
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
        ignoreCorruptFiles=True,
    )
    fragments = reader.text(archive_path, lineSep=_WARC_VERSION_PREFIX).select(
        "value", "_metadata"
    )
    fragments = fragments.withColumn("header", substring_index("value", _BLANK_LINE, 1))

    def extract_header(name: str) -> Column:
        return get(
            regexp_extract_all("header", lit(rf"(?i)\r\n{name}:[ \t]*+([^\r\n]*)")), 0
        )

    framing_bytes = (
        octet_length("header") + len(_WARC_VERSION_PREFIX) + 2 * len(_BLANK_LINE)
    )
    return fragments.select(
        substr(
            "_metadata.file_path", lit(len(Folder(spark, archive_path).uri()) + 1)
        ).alias("file"),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("order"),
        (octet_length("value").cast("long") + len(_WARC_VERSION_PREFIX)).alias(
            "length"
        ),
        (
            extract_header("Content-Length").try_cast("int").cast("long")
            + framing_bytes
        ).alias("declared_length"),
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Target-URI").alias("target_uri"),
        unhex(sha2(concat(lit(_WARC_VERSION_PREFIX), "value"), 256)).alias("digest"),
    )


def _add_offsets(fragments: DataFrame) -> DataFrame:
    """Compute offsets as running sums of lengths: within each split, and over each file's per-split totals."""
    splits = fragments.groupBy("file", "file_size", "split").agg(
        F.sum("length").alias("size")
    )
    # The fragment before a file's first version line has no version prefix.
    base_offset = (
        F.sum("size").over(Window.partitionBy("file").orderBy("split"))
        - col("size")
        - len(_WARC_VERSION_PREFIX)
    )
    with_offsets = fragments.join(
        splits.select("file", "split", base_offset.alias("base")), ["file", "split"]
    )
    end_offset = col("base") + F.sum("length").over(
        Window.partitionBy("file", "split").orderBy("order")
    )
    with_offsets = with_offsets.withColumn("end", end_offset).withColumn(
        "length", least("length", "end")
    )

    # Account for bytes that Spark skips: a byte order mark, or a version line at the very end of a file.
    bytes_read = (F.sum("size") - len(_WARC_VERSION_PREFIX)).alias("seen")
    skipped = (
        splits.filter(col("file").endswith(".warc"))
        .groupBy("file", col("file_size").alias("end"))
        .agg(bytes_read)
    )
    skipped = skipped.withColumn("length", col("end") - col("seen"))
    skipped = skipped.withColumn(
        "digest", unhex(sha2(col("length").cast("string"), 256))
    )

    with_offsets = with_offsets.unionByName(skipped, allowMissingColumns=True).filter(
        col("length") > 0
    )
    return with_offsets.withColumn("offset", col("end") - col("length")).select(
        *_COLUMNS, "end", "declared_length"
    )


def _merge_record_fragments(fragments: DataFrame, folder: str | None) -> DataFrame:
    """Reassemble records whose payload contains version lines, such as a nested WARC file.

    A record's ``Content-Length`` is trusted only if it aligns with the end of a later fragment.
    """
    truncated = fragments.filter(col("declared_length") > col("length"))
    truncated = truncated.select(
        "file",
        col("offset").alias("start"),
        (col("offset") + col("declared_length")).alias("end"),
    )
    spans = materialize(
        truncated.join(fragments, ["file", "end"], "left_semi").withColumnRenamed(
            "end", "stop"
        ),
        folder,
    )
    if spans.isEmpty():
        return fragments

    range_bins = explode(
        sequence(shiftright("start", _CELL_BITS), shiftright("stop", _CELL_BITS))
    )
    contained = fragments.withColumn("cell", shiftright("offset", _CELL_BITS))
    contained = contained.join(spans.withColumn("cell", range_bins), ["file", "cell"])
    contained = contained.filter(
        (col("start") <= col("offset")) & (col("offset") < col("stop"))
    )
    outermost = contained.groupBy(*_COLUMNS).agg(F.min("start").alias("start"))
    merged = outermost.groupBy("file", "start").agg(
        F.min("offset").alias("offset"),
        F.sum("length").alias("length"),
        min_by("record_id", "offset").alias("record_id"),
        min_by("target_uri", "offset").alias("target_uri"),
        ordered_digest(col("offset") - col("start")).alias("digest"),
    )
    return fragments.join(outermost, ["file", "offset"], "left_anti").unionByName(
        merged, allowMissingColumns=True
    )
