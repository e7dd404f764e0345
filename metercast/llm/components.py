"""Distributed connected components using graph contraction.

Each task finds the components of its local edges. Nodes seen by multiple tasks link their local roots, forming a
smaller graph that is solved recursively. Roots are chosen in random order, so even a long path shrinks by a constant
factor at each level, and a high-degree node costs one row per batch instead of one per edge.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from metercast.llm.batches import Batches, map_batches, splitmix64
from metercast.operators.joins import join_balanced
from metercast.sources.scratch import materialize_as_parquet

EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its smallest reachable node as `component`. Expects two non-null long columns."""
    labels = materialize_as_parquet(component_labels(edges))
    components = materialize_as_parquet(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), count("*").alias("n_rows")
        )
    )
    return join_balanced(labels, components, ["label"], sizes=components).select(
        "node", "component"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` with a `label`, an arbitrary representative node shared by its whole component.

    The edges are materialized first so that a retried task reads the same edges and finds the same roots.
    """
    return _contract_graph(materialize_as_parquet(edges), level=0)


def _contract_graph(edges: DataFrame, level: int) -> DataFrame:
    star_edges = map_batches(
        edges.toDF("one", "other"),
        partial(_emit_star_edges, seed=level),
        "node long, root long, rank long",
    )
    star_edges = materialize_as_parquet(
        star_edges.withColumn(
            "label", min_by("root", "rank").over(Window.partitionBy("node"))
        ).drop("rank")
    )
    labels = star_edges.select("node", "label").distinct()
    root_edges = star_edges.filter(col("root") != col("label")).select("root", "label")
    if root_edges.isEmpty():
        return labels
    root_labels = materialize_as_parquet(
        _contract_graph(root_edges, level + 1).toDF("label", "upper_label")
    )
    relabelled = join_balanced(labels, root_labels, ["label"], "left")
    return relabelled.select("node", coalesce("upper_label", "label").alias("label"))


def _emit_star_edges(batches: Batches, seed: int) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= EDGES_PER_BATCH:
            yield _find_local_components(pa.Table.from_batches(pending), seed)
            pending = []
    if pending:
        yield _find_local_components(pa.Table.from_batches(pending), seed)


def _find_local_components(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to its local root, the node in its component with the smallest seeded hash."""
    endpoints = np.concatenate([edges["one"].to_numpy(), edges["other"].to_numpy()])
    hashes = splitmix64(endpoints.view(np.uint64), seed).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots, (src, dst) = np.arange(len(ranks)), np.split(node_indices, 2)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    nodes = endpoints[first_indices]
    return pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
