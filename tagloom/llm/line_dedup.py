"""Line-level deduplication to remove boilerplate: lines that appear on many distinct sites.

A line repeated a million times on one site is kept, while one that appears once on each of ten sites
is removed. Lines are compared by a 64-bit hash of their whitespace-trimmed text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nullif,
    posexplode,
    sequence,
    split,
    transform,
    xxhash64,
)

from tagloom.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from tagloom.llm.tables import look_up, row_key, share, temp_column_name
from tagloom.llm.words import ASCII_SPACES
from tagloom.sources.scratch import materialize, temporary_folder

MAX_BROADCAST_LINES = 4_000_000

_MARGIN_STANDARD_ERRORS = 5


def find_boilerplate(
    docs: DataFrame, min_sites: int, site_col: str = "source", sketch_bits: int = 12
) -> DataFrame:
    """Return ``line_hash, n_sites, n_lines, is_exact`` for lines that appear on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, and the
    aggregation merges them, so even the most frequent line costs one sketch per task. If an estimate
    is within five standard errors of ``min_sites``, a second pass computes the exact distinct count.

    Null sites are not counted, and blank lines are never boilerplate. Duplicate rows do not increase
    the site count.
    """
    lines = docs.select(
        col(site_col).alias("site"), explode(_split_lines()).alias("line")
    )
    lines = lines.filter(col("site").isNotNull())
    lines = lines.select(
        _line_hash(col("line")).alias("line_hash"), xxhash64("site").alias("site")
    ).dropna()
    error_margin = math.ceil(
        _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )

    with temporary_folder(docs.sparkSession, "line-dedup") as folder:
        estimates = lines.groupBy("line_hash").agg(
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
            count("*").alias("n_lines"),
        )
        estimates = materialize(
            estimates.filter(col("n_sites") >= min_sites - error_margin), folder
        )
        is_borderline = col("n_sites") <= min_sites + error_margin

        # Aggregating by line and site first avoids skew when a few sites repeat the same line many times.
        borderline_lines = look_up(
            lines,
            estimates.filter(is_borderline),
            "line_hash",
            "left_semi",
            weight="n_lines",
        )
        exact_counts = borderline_lines.groupBy("line_hash").agg(
            count_distinct("site").alias("n_sites"), count("*").alias("n_lines")
        )
        exact_counts = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
            "is_exact", lit(True)
        )
        return materialize(
            estimates.filter(~is_borderline)
            .withColumn("is_exact", lit(False))
            .unionByName(exact_counts)
        )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 12,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Return every row of ``docs`` with the lines found by ``find_boilerplate`` removed from ``text``.

    Adds or overwrites ``n_lines`` and ``n_removed``; other columns pass through. With up to
    ``max_broadcast_lines`` boilerplate lines, their hashes are broadcast and no text is shuffled.
    Above that limit a join is used, with the same result.

    Remaining lines keep their bytes and order. Null text stays null and has zero lines, and text that
    is entirely boilerplate becomes empty. Rows with a null id or site are cleaned normally, duplicate
    rows are preserved, and empty input returns no rows.
    """
    boilerplate = find_boilerplate(docs, min_sites, site_col, sketch_bits)
    lines_col = temp_column_name()
    drop_positions_col = temp_column_name()
    if boilerplate.count() <= max_broadcast_lines:
        flagged = docs.withColumn(
            drop_positions_col, _positions_by_broadcast(boilerplate)
        )
    else:
        flagged = _positions_by_join(docs, boilerplate, drop_positions_col)

    flagged = flagged.withColumns(
        {
            lines_col: _split_lines(),
            drop_positions_col: coalesce(drop_positions_col, array()),
        }
    )
    keep_positions = array_except(
        sequence(lit(0), array_size(lines_col) - 1), drop_positions_col
    )
    output_columns = {
        "text": array_join(
            transform(keep_positions, lambda position: get(lines_col, position)), "\n"
        ),
        "n_lines": coalesce(array_size(lines_col), lit(0)),
        "n_removed": array_size(drop_positions_col),
    }
    return flagged.withColumns(output_columns).drop(lines_col, drop_positions_col)


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return nullif(xxhash64(btrim(line, lit(ASCII_SPACES))), xxhash64(lit("")))


def _positions_by_broadcast(boilerplate: DataFrame) -> Column:
    hashes = np.sort(boilerplate.select("line_hash").toArrow()["line_hash"].to_numpy())
    broadcast_hashes = share(boilerplate.sparkSession, hashes)

    def find_positions(line_hashes: pa.Array) -> pa.Array:
        counts = line_hashes.value_lengths().fill_null(0).to_numpy()
        hashes = line_hashes.flatten().fill_null(0).to_numpy()
        is_match = np.searchsorted(
            broadcast_hashes.value, hashes, "right"
        ) > np.searchsorted(broadcast_hashes.value, hashes)
        return list_array(
            concat_ranges(0, counts)[is_match].astype(np.int32),
            lengths_to_offsets(is_match)[lengths_to_offsets(counts)],
        )

    return arrow_udf(find_positions, "array<int>")(
        transform(_split_lines(), _line_hash)
    )


def _positions_by_join(
    docs: DataFrame, boilerplate: DataFrame, output_col: str
) -> DataFrame:
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, row_key())
    lines = keyed_docs.select(
        join_key,
        posexplode(transform(_split_lines(), _line_hash)).alias(
            "position", "line_hash"
        ),
    )
    matches = look_up(lines, boilerplate, "line_hash", "left_semi", weight="n_lines")
    return keyed_docs.join(
        matches.groupBy(join_key).agg(collect_set("position").alias(output_col)),
        join_key,
        "left",
    ).drop(join_key)
