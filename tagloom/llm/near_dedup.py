"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact verification.

Identical texts are first collapsed into one node. Nodes that match on a band share a bucket, and a
bucket is never exploded into all of its pairs:

1. Its members are compared with a single pivot, which connects a near-duplicate cluster in linear time.
2. If it still spans multiple components, it is split into blocks and each task compares one pair of
   blocks (a tile). Blocks of its largest component are not compared with each other.

Every candidate pair is therefore either compared or already connected, regardless of bucket size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tagloom.llm.components import connected_components
from tagloom.llm.minhash import (
    HASH_TYPE,
    NearDuplicateSettings,
    verify_candidate_pairs,
    prune_candidate_pairs,
    sketch,
)
from tagloom.llm.tables import (
    look_up,
    apply_text_udf,
    row_key,
    temp_column_name,
    with_struct_fields,
)
from tagloom.sources.scratch import materialize, temporary_folder

# Another pivot pass is worthwhile if a bucket has more blocks than this outside its largest component.
_FEW_BLOCKS = 4


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, component_size`` for each row of ``docs``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set holds
    the distinct shingles of its full text, or its whole word sequence if shorter than one shingle.
    ``component_id`` is the smallest id in the connected component, and the row with that id is ``kept``.

    Text that is null or has no words has an empty set and matches nothing. Each row is a separate
    document: duplicate rows are linked and get the same result, and null ids rank last.
    Other columns are ignored, and empty input returns no rows.
    """
    with temporary_folder(docs.sparkSession, "near-dedup") as folder:
        rows = _assign_components(docs, settings, folder).withColumn(
            "component_id", col("keeper.doc_id")
        )
        kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return materialize(
            rows.select("doc_id", "n_shingles", "component_id", kept, "component_size")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns and one copy of duplicate rows."""
    key_col = temp_column_name()
    with temporary_folder(docs.sparkSession, "near-dedup") as folder:
        duplicates = _assign_components(docs, settings, folder).filter(
            col("node") != col("keeper.node")
        )
        duplicates = duplicates.groupBy(col("row_key").alias(key_col)).agg(
            count("*").alias("n_rows"),
            bool_or(col("row_key") == col("keeper.row_key")).alias("repeats_keeper"),
        )
        duplicates = materialize(duplicates)
    keyed = docs.withColumn(key_col, row_key())
    kept = look_up(keyed, duplicates, key_col, "left_anti", weight="n_rows")
    repeated = duplicates.filter("repeats_keeper")
    if not repeated.isEmpty():
        kept = kept.unionByName(
            look_up(
                keyed, repeated, key_col, "left_semi", weight="n_rows"
            ).dropDuplicates([key_col])
        )
    return kept.drop(key_col)


def _assign_components(
    docs: DataFrame, settings: NearDuplicateSettings, folder: str
) -> DataFrame:
    """Assign each row a ``node`` id, its component's representative (``keeper``) and the component size."""
    docs = docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        col("text").cast("string"),
    )
    sketches = apply_text_udf(
        lambda texts: sketch(texts, settings), "n_shingles long, signature binary"
    )
    rows = with_struct_fields(docs, sketches).withColumns(
        {"node": monotonically_increasing_id(), "digest": unhex(sha2("text", 256))}
    )
    rows = materialize(rows.drop("text"), folder)

    has_words = col("n_shingles") > 0
    exact_dups = (
        rows.filter(has_words)
        .groupBy("digest")
        .agg(F.min("node").alias("first"), count("*").alias("n_copies"))
    )
    exact_dups = materialize(exact_dups.filter(col("n_copies") > 1), folder)
    nodes = look_up(
        rows.filter(has_words), exact_dups, "digest", "left", weight="n_copies"
    )
    roots = _find_component_roots(
        nodes.filter(col("node") == coalesce("first", "node")),
        rows,
        docs,
        settings,
        folder,
    )

    # Join exact duplicates to their root on digest, where the counts identify the hot keys.
    exact_dups = look_up(
        exact_dups.withColumnRenamed("first", "node"), roots, "node", "left"
    )
    exact_dups = exact_dups.select(
        "digest", "n_copies", coalesce("root", "node").alias("copy_root")
    )
    with_roots = look_up(
        look_up(rows, roots, "node", "left"),
        exact_dups,
        "digest",
        "left",
        weight="n_copies",
    )
    root = coalesce("copy_root", "root", "node").alias("root")
    with_roots = materialize(
        with_roots.select("node", "doc_id", "row_key", "n_shingles", root), folder
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "node")
    components = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("component_size")
    )
    components = materialize(components.filter(col("component_size") > 1), folder)
    with_components = look_up(
        with_roots, components, "root", "left", weight="component_size"
    )
    return with_components.withColumn("keeper", coalesce("keeper", sort_key)).fillna(
        1, ["component_size"]
    )


def _find_component_roots(
    nodes: DataFrame,
    rows: DataFrame,
    docs: DataFrame,
    settings: NearDuplicateSettings,
    folder: str,
) -> DataFrame:
    """Return ``node, root`` for each node connected to a node with a smaller id."""
    members = _find_candidate_buckets(nodes, settings, folder)
    comparator = _CandidateComparator.of(members, rows, docs, settings, folder)
    roots = docs.sparkSession.range(0).select(
        col("id").alias("node"), col("id").alias("root")
    )
    for pivot_pass in range(max(1, settings.max_pivot_passes)):
        roots = comparator.extend(roots, _build_pivot_tiles(members))
        members, n_blocks = _find_unresolved_buckets(members, roots, pivot_pass, folder)
        if n_blocks <= _FEW_BLOCKS:
            break
    return comparator.extend(roots, _build_block_tiles(members)) if n_blocks else roots


def _find_candidate_buckets(
    nodes: DataFrame, settings: NearDuplicateSettings, folder: str
) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes. ``load`` is the fraction of a block a node uses."""
    band_bytes = settings.band_hashes * HASH_TYPE.itemsize
    band_key = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    load = greatest(
        col("n_shingles") / settings.block_shingles, lit(1 / settings.block_documents)
    )
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(settings.bands - 1)))
    )
    banded = banded.select(
        band_key.alias("bucket"), "band", "node", load.cast("float").alias("load")
    )

    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        count("*").alias("size"),
        ceil(F.sum("load")).alias("n_blocks"),
    )
    buckets = materialize(buckets.filter(col("size") > 1), folder)
    members = materialize(
        look_up(banded, buckets, "bucket", "inner", weight="size"), folder
    )
    return members.withColumns({"root": col("node"), "pivot_root": col("pivot")})


def _find_unresolved_buckets(
    members: DataFrame, roots: DataFrame, seed: int, folder: str
) -> tuple[DataFrame, int]:
    """Drop the previous pivots and pick a new one for each bucket that still spans multiple components.

    Return the members of those buckets and the maximum block count outside a bucket's largest component.
    """
    members = members.filter(col("node") != col("pivot")).select(
        "bucket", "band", "node", "load"
    )
    members = look_up(members, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    bucket_components = members.groupBy("bucket", "root").agg(
        F.min("node").alias("node"),
        count("*").alias("size"),
        F.sum("load").alias("load"),
    )
    pivot_order = struct("size", xxhash64("node", lit(seed)))
    buckets = bucket_components.groupBy("bucket").agg(
        count("*").alias("n_parts"),
        F.sum("size").alias("size"),
        min_by("node", pivot_order).alias("pivot"),
        min_by("root", pivot_order).alias("pivot_root"),
        max_by("root", "load").alias("main_root"),
        ceil(F.max("load")).alias("main_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("rest_blocks"),
    )
    buckets = buckets.filter(col("n_parts") > 1).withColumn(
        "n_blocks", col("main_blocks") + col("rest_blocks")
    )
    buckets = materialize(buckets, folder)
    members = materialize(
        look_up(members, buckets, "bucket", "inner", weight="size"), folder
    )
    return members, buckets.agg(F.max("rest_blocks")).first()[0] or 0


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(n_blocks_col))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair a pivot (left) with a block of nodes sharing a bucket with it (right)."""
    pairs = members.filter(col("root") != col("pivot_root"))
    pairs = pairs.groupBy("node", "root", "pivot", "pivot_root").agg(
        F.max("n_blocks").alias("n_blocks")
    )
    pair_sides = array(
        struct(
            col("pivot").alias("node"),
            col("pivot_root").alias("root"),
            lit(True).alias("left"),
        ),
        struct("node", "root", lit(False).alias("left")),
    )
    tile_rows = pairs.select(
        concat_ws(":", "pivot", _block_id("n_blocks")).alias("tile"), inline(pair_sides)
    )
    return tile_rows.distinct().withColumns({"right": ~col("left"), "band": lit(0)})


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block outside a bucket's largest component with itself and every later block."""
    in_main = col("root") == col("main_root")
    block_id = when(in_main, col("rest_blocks") + _block_id("main_blocks")).otherwise(
        _block_id("rest_blocks")
    )
    n_tiles = when(in_main, col("rest_blocks")).otherwise(col("n_blocks"))
    tile_rows = members.withColumn("own", block_id).withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    return tile_rows.select(
        concat_ws(
            ":", "bucket", "band", least("own", "other"), greatest("own", "other")
        ).alias("tile"),
        "node",
        "root",
        (col("own") <= col("other")).alias("left"),
        (col("own") >= col("other")).alias("right"),
        "band",
    )


@dataclass(frozen=True)
class _CandidateComparator:
    """Compares candidate nodes, with their signatures and texts materialized once for all passes."""

    signatures: DataFrame
    texts: DataFrame
    settings: NearDuplicateSettings
    folder: str

    @classmethod
    def of(
        cls,
        members: DataFrame,
        rows: DataFrame,
        docs: DataFrame,
        settings: NearDuplicateSettings,
        folder: str,
    ) -> _CandidateComparator:
        candidate_nodes = materialize(members.select("node").distinct(), folder)
        signatures = materialize(
            look_up(rows, candidate_nodes, "node", "left_semi"), folder
        )
        texts = look_up(docs, signatures.select("row_key", "node"), "row_key", "inner")
        texts = materialize(texts.select("node", "text").distinct(), folder)
        return cls(
            signatures.select("node", "n_shingles", "signature"),
            texts,
            settings,
            folder,
        )

    def extend(self, roots: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge the edges found in ``tiles`` into the components. Only texts of unpruned pairs are sent to a tile."""
        settings = self.settings
        signature_tiles = tiles.join(self.signatures, "node").groupBy("tile")
        candidates = signature_tiles.applyInArrow(
            lambda tile: prune_candidate_pairs(tile, settings),
            "tile string, node long, root long, partners array<long>",
        )
        text_tiles = candidates.join(self.texts, "node").groupBy("tile")
        edges = text_tiles.applyInArrow(
            lambda tile: verify_candidate_pairs(tile, settings), "node long, root long"
        )
        return connected_components(
            roots.unionByName(materialize(edges, self.folder)), self.folder
        )
