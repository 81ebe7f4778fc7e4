"""Connected components by iterative graph contraction.

In each pass, tasks find local components within bounded chunks of edges, and every node merges
into the lowest-hash node of its local components. Reseeding the hash each pass shrinks any graph,
even a long chain, by an expected constant factor, so the number of passes is at most logarithmic
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from starloom.operators.joins import skew_aware_join
from starloom.storage.scratch import materialize, materialize_with_cleanup

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Return each `node` and its `component` for the undirected edges (`a`, `b`).

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.
    Each task holds about `chunk_size` edges at a time; this does not affect component membership.
    """

    def contract_graph(graph: DataFrame, seed: int) -> DataFrame:
        unique_edges = _normalise_edges(graph)
        if unique_edges.count() <= chunk_size:
            return _find_local_components(
                unique_edges.coalesce(1), seed, chunk_size
            ).drop("rank")
        labels = materialize(
            _find_local_components(unique_edges, seed, chunk_size)
            .groupBy("node")
            .agg(min_by("component", "rank").alias("component"))
        )
        contracted_edges = _relabel(_relabel(unique_edges, "a", labels), "b", labels)
        return _relabel(
            labels, "component", label_components(contracted_edges, seed + 1)
        )

    def label_components(graph: DataFrame, seed: int) -> DataFrame:
        return materialize_with_cleanup(
            graph.sparkSession, lambda: contract_graph(graph, seed)
        )

    return label_components(edges, 0)


def assign_component_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Annotate `nodes` (node, weight) with their component's minimum node and total weight.

    The new columns are `group_id` and `group_weight`. An isolated node forms its own group.
    """
    components = connected_components(edges)
    groups = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            F.sum("weight").alias("group_weight"),
            count("*").alias("members"),
        )
    )
    members = skew_aware_join(
        components, materialize(groups), ["component"], row_count="members"
    )
    return nodes.join(members, "node", "left").select(
        *nodes.columns,
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_weight", "weight").alias("group_weight"),
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _find_local_components(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk, n_rows = [], 0
        while n_rows < chunk_size and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            n_rows += batch.num_rows
        return chunk

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := read_chunk(batches):
            a, b, hash_a, hash_b = pa.Table.from_batches(chunk).columns
            endpoints = pa.concat_arrays([*a.chunks, *b.chunks]).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate([hash_a, hash_b])

            # Union-find over hash ranks: link each root to a lower-ranked one, then compress paths.
            hash_order = np.argsort(hashes)
            active_edges = np.argsort(hash_order)[codes].reshape(2, -1)
            root = np.arange(len(hashes))
            while active_edges.size:
                np.minimum.at(root, active_edges.max(axis=0), active_edges.min(axis=0))
                while not np.array_equal(root, root[root]):
                    root = root[root]
                active_edges = root[active_edges]
                active_edges = active_edges[:, active_edges[0] != active_edges[1]]

            nodes = endpoints.dictionary.take(hash_order)
            columns = [nodes, nodes.take(root), hashes[hash_order][root]]
            yield pa.record_batch(columns, names=["node", "component", "rank"])

    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.select(
        "a", "b", *[xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")]
    )
    return hashed.mapInArrow(
        label_partition, f"node {node_type}, component {node_type}, rank long"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    relabelled = skew_aware_join(df, mapping, [column]).withColumn(
        column, coalesce("_renamed", column)
    )
    return relabelled.select(*df.columns)
