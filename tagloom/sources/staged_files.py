"""Read staged CSV files that may have differing headers and malformed records.

Spark's CSV reader applies one column order to all files and cannot detect a file truncated inside
a quoted field, so records and fields are extracted with regular expressions instead. Files are split
into ``file_name, header, record`` rows, then parsed into typed rows with a ``problem`` column. Sorting
by ``chunk, position`` restores a file's record order; their values depend on how the file was read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    endswith,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    startswith,
    struct,
    substr,
    url_decode,
    when,
)

from tagloom import kernels, schemas
from tagloom.frames import rebalance_scan
from tagloom.functions.arrays import ColumnOrName, string_array, transform_sql
from tagloom.functions.dates import parse_iso_timestamp
from tagloom.sources.folders import Folder
from tagloom.sources.generations import current_paths_pattern
from tagloom.sources.scratch import materialize, create_scratch_folder

# Fields may be quoted, and quotes may be unterminated. Blank lines are not records.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]+|\r(?!\n|\z))*+'
_RECORD = rf"(?!\A\ufeff|\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_COMPLETE_RECORD_LINE = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\n"

# Files up to this size are read whole. Larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 64 << 20
# Records from a listing row larger than this are shuffled across all tasks.
_MAX_UNSHUFFLED_BYTES = 4 << 20
# The folder where a Spark job keeps its uncommitted files.
_UNCOMMITTED_FOLDER = "_temporary"


def is_staged_csv(file_name: ColumnOrName, prefix: str) -> Column:
    """Check whether a relative path starts with ``prefix`` and ends with ``.csv`` (case-sensitive)."""
    return startswith(file_name, lit(prefix)) & endswith(file_name, lit(".csv"))


def _extract_records(text: ColumnOrName) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 0)


def _extract_raw_fields(record: ColumnOrName) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD}\\r?)"))


def _unquote_fields(fields: ColumnOrName) -> Column:
    unescaped_sql = (
        f"""replace(regexp_extract(field, r'^"({_QUOTED_TEXT})'), '""', '"')"""
    )
    suffix_sql = f"""regexp_replace(field, r'^"{_QUOTED_TEXT}"?', '')"""
    return transform_sql(
        fields,
        f"""field -> IF(field LIKE '"%', {unescaped_sql} || {suffix_sql}, field)""",
    )


def parse_header(file_text: ColumnOrName) -> Column:
    """Parse the column names from the first record of a file."""
    return _unquote_fields(_extract_raw_fields(regexp_extract(file_text, _RECORD, 0)))


def split_records(files: DataFrame) -> DataFrame:
    """Split ``file_name, file_text`` rows into one ``file_name, header, record, chunk, position`` row per record."""
    return (
        files.select(
            "file_name", "file_text", parse_header("file_text").alias("header")
        )
        .select(
            "*", posexplode(_extract_records("file_text")).alias("position", "record")
        )
        .filter("position > 0")
        .selectExpr(
            "file_name",
            "header",
            "record",
            "(0L AS block, 0L AS part) AS chunk",
            "position",
        )
    )


def read_listing_records(files: DataFrame, prefix: str) -> DataFrame:
    """Read the records of the staged files in a ``file_name, file_text`` table.

    A single row may hold most of the records, so those from large files are shuffled to avoid skew.
    """
    staged_df = files.filter(is_staged_csv("file_name", prefix))
    is_large = octet_length("file_text") > _MAX_UNSHUFFLED_BYTES
    rebalanced_df = split_records(staged_df.filter(is_large)).hint("rebalance")
    return split_records(rebalance_scan(staged_df.filter(~is_large))).unionByName(
        rebalanced_df
    )


def read_folder_records(
    spark: SparkSession,
    path: str,
    prefix: str = "",
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    scratch: str | None = None,
) -> DataFrame:
    """Recursively read records from staged files of any size in a filesystem folder.

    Only uncommitted files under ``_temporary`` and non-current generations of a ``write_csv``
    folder are skipped. Spark's readers cannot open names that start with a dot or an underscore,
    so those files are read from copies under ``scratch``.
    """
    root = Folder(spark, path)
    hidden_files = list(root.hidden_files())
    current_pattern = current_paths_pattern(hidden_files)
    records = _read_visible_records(
        root, prefix, max_whole_bytes, scratch, current_pattern
    )
    hidden_files = [
        name
        for name in hidden_files
        if name.startswith(prefix) and name.endswith(".csv")
    ]
    hidden_files = [
        name
        for name in hidden_files
        if _UNCOMMITTED_FOLDER not in name.split("/")
        and re.match(current_pattern, name)
    ]
    if not hidden_files:
        return records
    copy_folder = (
        Folder(spark, scratch or create_scratch_folder(spark, "hidden-files"))
        / uuid.uuid4().hex
    )
    for name in hidden_files:
        (root / name).copy_to(copy_folder / f"x{name.replace('/', '/x')}")
    copied_records = _read_visible_records(copy_folder, "", max_whole_bytes, scratch)
    return records.unionByName(
        copied_records.withColumn(
            "file_name", regexp_replace("file_name", "(^|/)x", "$1")
        )
    )


def read_staged_records(
    spark: SparkSession,
    source: DataFrame | str,
    prefix: str,
    scratch: str | None = None,
) -> DataFrame:
    """Read records from a filesystem folder or a ``file_name, file_text`` table."""
    if isinstance(source, DataFrame):
        return read_listing_records(source, prefix)
    return read_folder_records(spark, source, prefix, scratch=scratch)


def _read_visible_records(
    root: Folder,
    prefix: str,
    max_whole_bytes: int,
    scratch: str | None,
    pattern: str = "^",
) -> DataFrame:
    def to_relative_path(uri: ColumnOrName) -> Column:
        return url_decode(
            replace(substr(uri, lit(len(root.uri()) + 1)), lit("+"), lit("%2B"))
        )

    file_path = col("_metadata.file_path")
    file_name = to_relative_path("file_path")
    is_staged = file_path.startswith(root.uri(prefix)) & to_relative_path(
        file_path
    ).rlike(pattern)
    is_small = col("_metadata.file_size") <= max_whole_bytes

    def scan_files(file_filter: Column, **options: str) -> DataFrame:
        """Scan the matching staged files. Metadata filters prune files before they are read."""
        reader = root.spark.read.options(
            recursiveFileLookup="true", pathGlobFilter="*.csv", **options
        )
        staged_df = (
            reader.format("text").load(root.path).filter(is_staged & file_filter)
        )
        return staged_df.select(
            file_path, expr("_metadata.file_block_start AS block"), "value"
        )

    small_files = scan_files(is_small, wholetext="true").withColumnRenamed(
        "value", "file_text"
    )
    records = rebalance_scan(
        split_records(small_files.withColumn("file_name", file_name))
    )
    lines = scan_files(~is_small, lineSep="\n")
    if lines.rdd.getNumPartitions() == 0:
        return records
    chunks = lines.mapInArrow(kernels.join_lines, kernels.CHUNKS_SCHEMA)
    return records.unionByName(
        _reassemble_records(chunks.withColumn("file_name", file_name), scratch)
    )


def _reassemble_records(chunks: DataFrame, scratch: str | None) -> DataFrame:
    """Reassemble records from files that several tasks have read as chunks of whole lines.

    A chunk starts either at a record boundary or inside a quoted field. It is parsed both ways,
    using the whole-file grammar, to find its final quote state. Each chunk either sets that state
    regardless of earlier chunks or propagates it, possibly inverted. Window functions over one small
    row per chunk compose these transitions. If a chunk starts inside a quoted field, its leading
    fragment is moved to the chunk where the record began, so every chunk holds complete records.
    """

    def ends_in_quote(text: Column) -> Column:
        return ~regexp_like(text, lit(rf"\A(?:{_COMPLETE_RECORD_LINE})*+\z"))

    quote_prefixed_text = concat(lit('"'), "text")
    rest_of_record = regexp_extract(
        quote_prefixed_text, rf"\A{_COMPLETE_RECORD_LINE}", 0
    )
    chunks = chunks.select(
        "file_name",
        struct("block", "part").alias("chunk"),
        "text",
        ends_in_quote(col("text")).alias("opens"),
        ends_in_quote(quote_prefixed_text).alias("stays_open"),
        nullif(length(rest_of_record) - 1, lit(-1)).alias("rest_length"),
        when(regexp_like("text", lit(_RECORD)), parse_header("text")).alias(
            "first_record"
        ),
    )
    chunks = materialize(chunks, scratch)
    running_window = "PARTITION BY file_name ORDER BY chunk"
    preceding_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    parity_sql = f"count_if(opens AND NOT stays_open) OVER ({preceding_window}) % 2 = 1 AS flipped"
    last_known_state_sql = f"last(IF(opens = stays_open, opens != flipped, NULL), true) OVER ({preceding_window})"
    quote_states = chunks.selectExpr("*", parity_sql).selectExpr(
        "*", f"coalesce({last_known_state_sql}, false) != flipped AS in_quote"
    )
    chunk_metadata = quote_states.selectExpr(
        "file_name",
        "chunk",
        "in_quote",
        f"max(IF(in_quote AND rest_length IS NULL, NULL, chunk)) OVER ({preceding_window}) AS began_in",
        f"first(first_record, true) OVER ({running_window}) AS header",
        f"min(IF(first_record IS NULL, NULL, chunk)) OVER ({running_window}) AS header_chunk",
    )
    split_chunk_sql = (
        "stack(2, began_in, left(text, cut), chunk, substr(text, cut + 1))"
    )
    return (
        chunks.join(chunk_metadata, ["file_name", "chunk"])
        .withColumn("cut", expr("IF(in_quote, coalesce(rest_length, length(text)), 0)"))
        .selectExpr("*", f"{split_chunk_sql} AS (owner, piece)")
        .groupBy("file_name", "owner", "header", "header_chunk")
        .agg(
            expr(
                "array_join(sort_array(collect_list((chunk, piece))).piece, '') AS text"
            )
        )
        # Prepend a newline so that a mid-file byte order mark is not mistaken for the file's leading one.
        .select(
            "*",
            posexplode(_extract_records(concat(lit("\n"), "text"))).alias(
                "position", "record"
            ),
        )
        .filter("position > 0 OR owner != header_chunk")
        .selectExpr("file_name", "header", "record", "owner AS chunk", "position")
    )


def _parse_field(text: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return regexp_extract(text, r"^[+-]?[0-9]+\z", 0).try_cast("long")
    return parse_iso_timestamp(text) if data_type == "timestamp" else text


def parse_records(records: DataFrame, needs_id: bool = True) -> DataFrame:
    """Parse records into ``file_name`` and the extract columns, plus ``record`` and ``problem`` if invalid.

    Columns are matched by header name. Empty fields and unparseable numbers or timestamps become null.
    If ``needs_id`` is false, ids are not validated and each record keeps its ``chunk`` and ``position``.
    """
    position_columns = () if needs_id else ("chunk", "position")
    field_exprs = [
        f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '') AS {name}"
        for name in schemas.EXTRACT
    ]
    problem_sql = rf"""CASE
        WHEN element_at(raw_fields, -1) RLIKE r'^"{_QUOTED_TEXT}\z' THEN 'open_quote'
        WHEN size(raw_fields) != size(header) THEN 'field_count'
        WHEN {needs_id} AND id IS NULL THEN 'bad_id' END AS problem"""
    return (
        # Emit the fields from a generator so that later filters do not re-evaluate the extraction.
        records.select(
            "*", explode(array(_extract_raw_fields("record"))).alias("raw_fields")
        )
        .select("*", explode(array(_unquote_fields("raw_fields"))).alias("fields"))
        .selectExpr("*", *field_exprs)
        .withColumns(
            {
                name: _parse_field(col(name), data_type)
                for name, data_type in schemas.EXTRACT.items()
            }
        )
        .selectExpr(
            "file_name", *position_columns, *schemas.EXTRACT, "record", problem_sql
        )
        .withColumn("record", when(isnotnull("problem"), col("record")))
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the extract columns for valid records, including duplicates."""
    return parsed_df.filter("problem IS NULL").drop("record", "problem")


def select_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name, problem, record`` for invalid records."""
    return parsed_df.filter("problem IS NOT NULL").select(
        "file_name", "problem", "record"
    )


def audit_files(files: DataFrame, prefix: str) -> DataFrame:
    """Report whether each file is read, its valid, invalid and duplicate counts, and its missing columns.

    An id that occurs once belongs to exactly one file. Subtracting those from each file's valid count
    gives its duplicate count without joining on id, which may be heavily skewed.
    """
    parsed_df = parse_records(read_listing_records(files, prefix))
    entries_sql = """inline(array(
        (NULL AS id, file_name AS counted_in, problem IS NULL AS is_good, file_name),
        (IF(problem IS NULL, id, NULL) AS id, NULL AS counted_in, NULL AS is_good, file_name)))"""
    counts = (
        parsed_df.selectExpr(entries_sql)
        .groupBy("id", "counted_in", "is_good")
        .agg(expr("count(*) AS n"), expr("min(file_name) AS file_name"))
        .groupBy("file_name")
        .agg(
            expr("sum(IF(is_good, n, 0)) AS n_good"),
            expr("sum(IF(NOT is_good, n, 0)) AS n_bad"),
            expr("count_if(id IS NOT NULL AND n = 1) AS n_single"),
        )
    )
    missing_columns = array_except(
        string_array(schemas.EXTRACT), parse_header("file_text")
    )
    is_read = is_staged_csv("file_name", prefix)
    return (
        files.select(
            "file_name",
            is_read.alias("is_read"),
            when(is_read, array_join(missing_columns, ",")).alias("missing_columns"),
        )
        .join(counts, "file_name", "left")
        .selectExpr(
            "file_name",
            "is_read",
            "IF(is_read, coalesce(n_good, 0), NULL) AS n_good",
            "IF(is_read, coalesce(n_bad, 0), NULL) AS n_bad",
            "IF(is_read, coalesce(n_good - n_single, 0), NULL) AS n_repeated",
            "missing_columns",
        )
    )
