"""Distributed connected components by iterative graph contraction.

Each task receives the edges incident to a subset of nodes and runs a local union-find to assign
every node a root. When a node is assigned multiple roots, those roots are connected by new edges.
This much smaller graph is contracted in the next iteration.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.skew import find_skewed_keys, salted_shuffle_join
from riskloom.operators.joins import add_salt_counts
from riskloom.runtime import materialize

DEFAULT_EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, links_at_once: int = DEFAULT_EDGES_PER_BATCH
) -> DataFrame:
    """Return each `node` and its component's `root`, given edges between integer ids `a` and `b`.

    The root is an arbitrary node of the component. Each task buffers about `links_at_once` edges.
    """
    levels = []
    edges = materialize(edges.select("a", "b").distinct())
    while not levels or not edges.isEmpty():
        contract = partial(
            _contract_edges, links_at_once=links_at_once, seed=len(levels)
        )
        roots = materialize(
            _partition_by_node(edges)
            .mapInArrow(contract, "node bigint, root bigint")
            .groupBy("node")
            .agg(F.sort_array(F.collect_set("root")).alias("roots"))
        )
        min_root = F.col("roots")[0]
        levels.append(roots.select("node", min_root.alias("root")))
        edges = roots.select(min_root.alias("a"), F.explode("roots").alias("b")).filter(
            "a != b"
        )

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.select(
            F.col("node").alias("root"), F.col("root").alias("top")
        )
        labels = salted_shuffle_join(level, parent_labels, ["root"], "left")
        labels = materialize(
            labels.select("node", F.coalesce("top", "root").alias("root"))
        )
    return labels


def union_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each `a`, `b` pair. `labels` maps each node to its set's smallest index."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _partition_by_node(edges: DataFrame) -> DataFrame:
    """Replicate each edge to the partitions of both endpoints, salting high-degree nodes.

    Partitions are sorted so that contraction is deterministic across task retries.
    """
    endpoints = edges.withColumn("end", F.explode(F.array("a", "b")))
    salt = F.lit(0)
    if (skewed_keys := find_skewed_keys(endpoints, ["end"])) is not None:
        endpoints = add_salt_counts(endpoints, ["end"], skewed_keys)
        salt = F.pmod(F.xxhash64("a", "b"), F.coalesce("_pieces", F.lit(1)))
    return (
        endpoints.repartition("end", salt)
        .sortWithinPartitions("end", "a", "b")
        .select("a", "b")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_at_once: int, seed: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_at_once:
            yield _find_local_roots(pa.Table.from_batches(buffer), seed)
            buffer = []
    if buffer:
        yield _find_local_roots(pa.Table.from_batches(buffer), seed)


def _find_local_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Find each node's root within a batch of edges.

    Roots are chosen in pseudorandom order, since a chain of ordered ids would contract slowly.
    """
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]).astype(
        np.int64
    )
    odd_factor = np.random.default_rng(seed).integers(2**62) | 1
    _, first_idx, inverse = np.unique(
        endpoints * odd_factor, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    labels = union_sets(np.arange(len(nodes)), *np.split(inverse, 2))
    return pa.record_batch({"node": nodes, "root": nodes[labels]})
