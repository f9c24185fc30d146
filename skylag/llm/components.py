"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import map_batches, rebatch_by_group
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.sources.scratch import checkpoint_to_scratch

EDGE_SCHEMA = "node bigint, parent bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with one edge from each non-root node to the component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node it can reach. Component roots are omitted.

    ``edges`` has the columns ``node`` and ``parent``. Each iteration partitions the edges by node, contracts each
    batch to stars, and then repoints every edge to its grandparent (pointer jumping). The iteration count is
    logarithmic in a component's diameter, and the children of a high-degree root are never grouped into one task.
    """
    edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        sorted_edges = (
            edges.distinct().repartition("node").sortWithinPartitions("node", "parent")
        )
        star_edges = checkpoint_to_scratch(
            map_batches(sorted_edges, _contract_edges, EDGE_SCHEMA)
        )
        unconverged = checkpoint_and_measure(_find_unconverged_nodes(star_edges))
        if not unconverged.n_rows:
            return star_edges.withColumnRenamed("parent", "component")
        edges = lookup_join(star_edges, unconverged, ["parent"]).select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "node"):
        nodes, parents = to_star_edges(
            batch["node"].to_numpy(), batch["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and children, with their smallest parent as ``above``."""
    endpoints = star_edges.selectExpr(
        "stack(2, node, parent, parent, cast(null AS bigint)) AS (vertex, above)"
    )
    node_stats = endpoints.groupBy("vertex").agg(
        F.min("above").alias("above"), F.count("*").alias("n_links")
    )
    return node_stats.where("above IS NOT NULL AND n_links > 1").select(
        F.col("vertex").alias("parent"), "above"
    )
