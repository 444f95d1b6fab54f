"""Connected components for graphs of any diameter.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
every node merges into its neighbor with the lowest random priority, which removes a constant fraction of the nodes
per iteration regardless of the graph's diameter. Each task first runs union-find on its own edges, so most graphs
converge in a few iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from blotter.operators.joins import join_group_attributes
from blotter.storage.scratch import checkpoint, checkpoint_measured

# Limit on the number of edges a task buffers in memory.
EDGES_PER_CHUNK = 2_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (`node`, `component`) row for each node in the undirected edges (`node`, `neighbor`).

    The component ID is an arbitrary node of that component.
    """
    mappings = []
    for seed in count():
        stars = checkpoint(_build_local_stars(edges, seed))
        assignments = stars.groupBy("node").agg(
            F.min(struct(_node_priority(seed, "hub"), "hub"))["hub"].alias("component"),
            (F.min("hub") != F.max("hub")).alias("is_torn"),
        )
        assignments, metrics = checkpoint_measured(
            assignments, torn_nodes=count_if("is_torn")
        )
        mappings.append(assignments.drop("is_torn"))
        if not metrics["torn_nodes"]:
            break
        edges = _contract_edges(stars, mappings[-1])

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_group_attributes(
            mapping,
            components.toDF("component", "final"),
            ["component"],
            spread_by=["node"],
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _node_priority(seed: int, node_col: str) -> Column:
    return xxhash64(lit(seed), node_col)


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Link every node to a `hub`, the lowest-priority node in its task-local component."""
    node_type = dict(edges.dtypes)["node"]
    return (
        edges.select("node", "neighbor")
        .hint("rebalance", "node")
        .withColumns(
            {
                "rank": _node_priority(seed, "node"),
                "their_rank": _node_priority(seed, "neighbor"),
            }
        )
        .mapInArrow(_union_find_batches, f"node {node_type}, hub {node_type}")
    )


def _contract_edges(stars: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    hub_edges = (
        stars.join(mapping, "node")
        .select(col("component").alias("node"), "hub")
        .distinct()
    )
    return (
        join_group_attributes(
            hub_edges, mapping.toDF("hub", "neighbor"), ["hub"], spread_by=["node"]
        )
        .filter("node <> neighbor")
        .select(
            least("node", "neighbor").alias("node"),
            greatest("node", "neighbor").alias("neighbor"),
        )
        .distinct()
    )


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_CHUNK:
            yield _union_find_chunk(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _union_find_chunk(pa.Table.from_batches(chunk))


def _union_find_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorized union-find on one chunk, with nodes indexed in priority order."""
    encoded = pa.concat_arrays(
        edges["node"].chunks + edges["neighbor"].chunks
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    priority = np.empty(len(encoded.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate(
        [edges["rank"].to_numpy(), edges["their_rank"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    left, right = np.split(np.argsort(priority_order)[codes], 2)

    parent = np.arange(len(priority))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]

    nodes = encoded.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "hub": nodes.take(parent)})
