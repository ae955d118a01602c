"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from tagloom.llm.tables import look_up
from tagloom.sources.scratch import materialize

EDGES_PER_BATCH = 1_000_000

_EDGES_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, folder: str, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is its component's smallest node.

    ``edges`` is a materialized table of ``node, root`` with ``node > root``. Each task first contracts
    its own edges into stars, about ``batch_size`` at a time, which avoids most shuffle rounds. The
    edge count never grows and the number of rounds is polylogarithmic. Each round is materialized
    under ``folder``.
    """
    coalesced = edges.coalesce(1 + edges.count() // batch_size)
    edges = materialize(
        coalesced.mapInArrow(
            lambda batches: _contract_edges(batches, batch_size), _EDGES_SCHEMA
        ),
        folder,
    )
    while not _is_forest_of_stars(edges):
        # Connect each node's larger neighbours to its neighbourhood minimum (large-star), then its
        # smaller neighbours (small-star).
        min_neighbours = _find_min_neighbours(edges, folder).withColumnRenamed(
            "hub", "root"
        )
        edges = look_up(edges, min_neighbours, "root", "inner", weight="degree")
        edges = materialize(
            edges.select("node", col("smallest").alias("root")).distinct(), folder
        )
        min_neighbours = _find_min_neighbours(edges, folder).withColumnRenamed(
            "hub", "node"
        )
        source_node = when(col("root") == col("smallest"), col("node")).otherwise(
            col("root")
        )
        edges = look_up(edges, min_neighbours, "node", "inner", weight="degree")
        edges = materialize(
            edges.select(
                source_node.alias("node"), col("smallest").alias("root")
            ).distinct(),
            folder,
        )
    return edges


def _contract_edges(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node to the smallest node in its local component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parents] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parents[is_non_root]]}
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("node", "root")).alias("hub"), "root")


def _find_min_neighbours(edges: DataFrame, folder: str) -> DataFrame:
    """Return each node's degree and the minimum ID among the node and its neighbours."""
    min_neighbours = (
        _explode_endpoints(edges)
        .groupBy("hub")
        .agg(F.min("root").alias("smallest"), count("*").alias("degree"))
    )
    return materialize(min_neighbours, folder)


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    violates_star = (F.min("root") < col("hub")) & (count("*") > 1)
    return (
        _explode_endpoints(edges)
        .groupBy("hub")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
