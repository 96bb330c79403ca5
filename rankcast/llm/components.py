"""Compute the connected components of a graph stored as an edge table."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.sources.scratch import stage_as_parquet

MAX_EDGES_PER_TASK = 1_000_000

# With a fixed seed a star graph contracts in two iterations; reseeding each time only halves it.
_STEPS_PER_HASH = 3


def connected_components(
    edges_df: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each endpoint of the edges ``(node, other)`` to ``root``, its component's representative.

    Each node is merged into the neighbour with the smallest hash, itself included. With a fresh
    hash seed, this shrinks any graph by a constant factor in expectation. The contraction is
    repeated using joins and aggregations until no edges remain. Before each iteration, every task
    contracts its own partition locally, ``max_task_edges`` edges at a time.
    """
    label_history = []
    while True:
        seed = len(label_history) // _STEPS_PER_HASH
        edges_df = stage_as_parquet(
            _contract_edges(edges_df, seed, max_task_edges), "edges"
        )
        if edges_df.isEmpty():
            break
        endpoints = (
            F.struct(_node_priority(seed, col_name), F.col(col_name).alias("node"))
            for col_name in edges_df.columns
        )
        labels = edges_df.union(edges_df.select("other", "node")).groupBy("node")
        labels = stage_as_parquet(
            labels.agg(F.min(F.least(*endpoints))["node"].alias("label")), "labels"
        )
        label_history.append(labels)
        labeled_df = lookup_join(edges_df, labels, ["node"])
        labeled_df = lookup_join(
            labeled_df, labels.toDF("other", "other_label"), ["other"]
        )
        edges_df = labeled_df.select("label", "other_label").toDF("node", "other")

    roots_df = label_history.pop() if label_history else edges_df
    for labels in reversed(label_history):
        joined_df = lookup_join(
            labels, roots_df.toDF("label", "root"), ["label"], "left"
        )
        roots_df = stage_as_parquet(
            joined_df.select("node", F.coalesce("root", "label").alias("root")),
            "components",
        )
    return roots_df.toDF("node", "root")


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to the union-find array ``roots`` in place. A root is its set's smallest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _node_priority(seed: int, col_name: str) -> Column:
    return F.xxhash64(F.lit(seed), col_name)


def _contract_edges(edges_df: DataFrame, seed: int, max_task_edges: int) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving the connected components."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    edges_df = edges_df.filter("node != other").select(*endpoints).distinct()
    # Partition by a hash: the raw endpoints could reuse the shuffle above, which may end in one task.
    num_partitions = max(edges_df.sparkSession.sparkContext.defaultParallelism, 2)
    partitioned_df = edges_df.repartition(num_partitions, F.xxhash64("node", "other"))
    partitioned_df = partitioned_df.withColumns(
        {
            f"{col_name}_draw": _node_priority(seed, col_name)
            for col_name in edges_df.columns
        }
    )
    return partitioned_df.mapInArrow(
        partial(_contract_partition, max_task_edges), edges_df.schema
    )


def _contract_partition(
    most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        edges = pa.Table.from_batches([*buffered, batch])
        while len(edges) > most:
            yield _to_star_edges(edges[:most])
            edges = edges[most:]
        buffered = edges.to_batches()
    if buffered:
        yield _to_star_edges(pa.Table.from_batches(buffered))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each node to the node with the smallest priority hash in its component of ``edges``."""
    encoded = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    priorities = np.empty(len(encoded.dictionary), np.int64)
    priorities[endpoints] = np.concatenate(
        [edges["node_draw"].to_numpy(), edges["other_draw"].to_numpy()]
    )
    order = np.argsort(priorities)
    nodes = encoded.dictionary.take(order)
    roots = np.arange(len(order))
    union_edges(roots, *np.split(np.argsort(order)[endpoints], 2))
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "other": nodes.take(roots[leaves])}
    )
