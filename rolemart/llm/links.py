"""Convert the per-tile edges of a similarity join into one cluster assignment per item.

Identical items share a ``key`` and are compared once. Each tile emits one row per linked key rather than one per pair,
so the output does not grow quadratically with the size of a group of near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rolemart.operators.components import connected_components
from rolemart.operators.joins import join_summary
from rolemart.operators.stacking import union_by_name
from rolemart.sources.scratch import materialize

EDGE_SUMMARY_SCHEMA = "key binary, n_links long, piece binary"


def summarize_edges(items: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce edges between ``items`` (``key``, ``copies``) to each linked key's link count and local component."""
    copies = np.asarray(items["copies"])
    parent = np.arange(len(items))
    n_links = np.bincount(left, copies[right], len(items)) + np.bincount(
        right, copies[left], len(items)
    )
    edges = np.stack([left, right])
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    keys = items["key"]
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "key": keys.take(linked),
            "n_links": n_links[linked].astype(np.int64),
            "piece": keys.take(parent[linked]),
        }
    )


def components_from_summaries(summaries: DataFrame) -> DataFrame:
    """Map each linked ``key`` to its connected ``component``, identified by one of its keys."""
    edges = (
        summaries.filter("key != piece")
        .selectExpr("key AS vertex", "piece AS neighbour")
        .distinct()
    )
    return connected_components(edges).withColumnRenamed("vertex", "key")


def with_clusters(
    members: DataFrame, id_column: str, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component`` (a key in the cluster) and ``component_id`` (its smallest id) to each member.

    Members with the same ``key`` are all linked to each other, and a member with a null key has no links.
    ``summaries`` must count each link between two keys exactly once.
    """
    summaries = materialize(summaries)
    keyed = members.filter("key IS NOT NULL")
    partial_stats = [
        keyed.select("key", col(id_column).alias("first_id"), lit(1).alias("n_links")),
        summaries.select("key", "n_links"),
        components_from_summaries(summaries),
    ]
    key_stats = materialize(
        union_by_name(partial_stats)
        .groupBy("key")
        .agg(
            F.min("first_id").alias("first_id"),
            (F.sum("n_links") - 1).alias("n_links"),
            coalesce(F.max("component"), "key").alias("component"),
        )
    )
    component_ids = key_stats.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = join_summary(key_stats, component_ids, ["component"]).drop("first_id")
    singletons = members.filter("key IS NULL").withColumns(
        {"n_links": lit(0), "component_id": col(id_column)}
    )
    return union_by_name([keyed.join(clusters, "key"), singletons])
