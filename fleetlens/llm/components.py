"""Connected components, each labeled with its minimum node id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.sources.workspace import checkpoint, checkpoint_with_metrics

_EDGES_PER_TASK = 2_000_000


def connected_components(pairs_df: DataFrame) -> Lookup:
    """Map each `node` of a two-column edge list to its `component`, omitting root (minimum) nodes.

    Each iteration reconnects both endpoints of every edge to their smallest neighbors, similar to
    the star operations of Kiveris et al. (2014), until each component is a star. A path graph takes
    O(log n) iterations. Adjacency lists are never collected, so components can be of any size.
    """
    edges_df, metrics = checkpoint_with_metrics(
        _orient_edges(pairs_df), edges=F.count("*")
    )
    parallelism = pairs_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["edges"] // _EDGES_PER_TASK)
    while True:
        min_neighbor_df = (
            edges_df.coalesce(num_partitions)
            .groupBy("node")
            .agg(F.min("lower").alias("component"))
        )
        parents = Lookup.computed(min_neighbor_df.coalesce(num_partitions))
        grandparents = parents.view(lambda df: df.toDF("lower", "lowest"))
        joined_df = grandparents.join(
            parents.join(edges_df.coalesce(num_partitions), ["node"]), ["lower"], "left"
        )
        joined_df = joined_df.withColumn("lowest", F.coalesce("lowest", "lower"))
        if joined_df.filter("component != lower OR lowest != lower").isEmpty():
            return parents
        next_edges_df = joined_df.selectExpr(
            "stack(2, node, least(component, lowest), component, lowest)"
        )
        edges_df = checkpoint(
            _orient_edges(next_edges_df).distinct().coalesce(num_partitions)
        )


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with its component, using one task's local edges."""
    labels = np.arange(num_nodes)
    while (is_unmerged := (src := labels[src]) != (dst := labels[dst])).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    node_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("lower")
    )
    return oriented_df.filter("node != lower")
