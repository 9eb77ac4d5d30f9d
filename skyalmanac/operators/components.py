"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyalmanac.plans.batches import iter_chunks
from skyalmanac.plans.lineage import checkpoint

EDGES_PER_CHUNK = 1_000_000


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node id reachable from each node in ``range(num_nodes)``, treating edges as undirected."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _local_roots(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's local root: the lowest-ranked node reachable within its chunk of edges.

    Nodes are ranked by hash. Ranking by id would shorten a path of increasing ids by only one edge per iteration.
    """
    for edges in iter_chunks(batches, chunk_edges):
        nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ranks, first_idx, inverse = np.unique(
            pd.util.hash_array(nodes).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        root = min_reachable_nodes(*np.split(inverse, 2), len(ranks))
        yield pa.record_batch(
            [nodes[first_idx], nodes[first_idx[root]], ranks[root]],
            ["node", "root", "rank"],
        )


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges as bigint columns ``a`` and ``b``.

    In each iteration, every task merges the nodes connected by its local edges, and the edges are rewritten between
    the merged nodes. The graph shrinks by a constant factor per iteration regardless of its diameter, and no step
    collects a node's adjacency list. Nodes with no edge to another node are omitted.
    """
    root_mappings = []
    edges = checkpoint(
        edges.select("a", "b").where(F.col("a") != F.col("b")).distinct()
    )
    while (edge_count := edges.count()) or not root_mappings:
        # Coalesce because fuller chunks contract more of the graph.
        chunks = edges.coalesce(edge_count // chunk_edges + 1)
        candidate_roots = chunks.mapInArrow(
            partial(_local_roots, chunk_edges), "node bigint, root bigint, rank bigint"
        )
        roots = checkpoint(
            candidate_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        root_mappings.append(roots)
        if edge_count < chunk_edges:
            break
        for endpoint in ("a", "b"):
            edges = (
                edges.join(roots.toDF(endpoint, "root"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        contracted_edges = edges.where(F.col("a") != F.col("b"))
        edges = checkpoint(
            contracted_edges.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )

    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        joined_df = roots.join(components.toDF("root", "_final"), "root", "left")
        components = joined_df.select(
            "node", F.coalesce("_final", "root").alias("root")
        )
    return components
