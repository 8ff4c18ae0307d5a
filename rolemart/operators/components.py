"""Connected components by iterative graph contraction.

Each iteration range-partitions and sorts the edges, which colocates a vertex with its neighbours and spreads
high-degree vertices across tasks. Each task finds its local components (the ``piece`` column) and labels each with
the vertex that has the lowest hash. Local components that share a vertex form the next, smaller graph. Vertices are
rehashed in every iteration, which shrinks even a long chain by about half, so the iteration count is logarithmic.
Overlapping local components are linked to the one with the lowest hash in the next iteration, so that they merge
in a single step.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    size,
    xxhash64,
)

from rolemart.operators.joins import join_summary
from rolemart.sources.scratch import materialize_with_count

# Maximum Arrow batches a task holds in memory (a million edges by default), regardless of partition size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex``, given undirected edges ``(vertex, neighbour)``.

    Each component is identified by one of its vertices.
    """
    label_history = []
    for iteration in itertools.count():
        # A vertex has at most one local component per partition, so the task count bounds the collected set.
        memberships = (
            _local_components(edges, iteration)
            .groupBy("vertex")
            .agg(collect_set("piece").alias("pieces"))
        )
        memberships, shared_vertex_count = materialize_with_count(
            memberships, size("pieces") > 1
        )
        root = expr(
            f"array_min(transform(pieces, piece -> struct(xxhash64(piece, {iteration + 1}), piece))).piece"
        )
        label_history.append(memberships.select("vertex", root.alias("component")))
        if not shared_vertex_count:
            break
        edges = memberships.filter("size(pieces) > 1").select(
            root.alias("vertex"), "pieces"
        )
        edges = edges.select("vertex", explode("pieces").alias("neighbour")).filter(
            "vertex != neighbour"
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        merged = join_summary(
            previous_labels,
            labels.toDF("component", "merged_into"),
            ["component"],
            "left",
        )
        labels = merged.select(
            "vertex", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _local_components(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each vertex's local component as ``piece``, once per range of edges that contains the vertex."""

    # Nested so that it is serialized by value and executors don't need this package installed.
    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
            vertex, neighbour, vertex_hash, neighbour_hash = pa.Table.from_batches(
                chunk
            ).columns
            encoded = pa.concat_arrays(
                vertex.chunks + neighbour.chunks
            ).dictionary_encode()
            hashes = np.empty(len(encoded.dictionary), np.int64)
            hashes[encoded.indices] = np.concatenate([vertex_hash, neighbour_hash])
            hash_order = np.argsort(hashes)
            endpoints = np.argsort(hash_order)[encoded.indices].reshape(2, -1)
            parent = np.arange(len(hashes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
                endpoints = parent[endpoints]
            vertex_ids = encoded.dictionary.take(hash_order)
            yield pa.record_batch(
                [vertex_ids, vertex_ids.take(parent)], ["vertex", "piece"]
            )

    vertex_type = edges.schema["vertex"].dataType.simpleString()
    return (
        edges.selectExpr(
            "stack(2, vertex, neighbour, neighbour, vertex) AS (vertex, neighbour)"
        )
        .repartitionByRange("vertex", "neighbour")
        .sortWithinPartitions("vertex", "neighbour")
        .select(
            "*",
            *(
                xxhash64(name, lit(iteration)).alias(f"{name}_draw")
                for name in ("vertex", "neighbour")
            ),
        )
        .mapInArrow(contract_edges, f"vertex {vertex_type}, piece {vertex_type}")
    )
