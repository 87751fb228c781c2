"""Connected components of a large undirected graph, per group.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) shrink every component to a star around its smallest
node in O(log^2 n) rounds. Each round is a few grouped aggregates and equi-joins on the
node key, so hubs of any degree are handled by partial aggregation and adaptive skew
joins rather than by one task. Every round's edges are written to the checkpoint
folder, which cuts the lineage and lets lost executors recompute only one round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.session import require_checkpoint_dir


def _neighbours(edges: DataFrame) -> DataFrame:
    forward = edges.select("grp", F.col("u").alias("x"), F.col("v").alias("y"))
    backward = edges.select("grp", F.col("v").alias("x"), F.col("u").alias("y"))
    return forward.unionByName(backward)


# A group with at most this many edges is solved inside one task (a few tens of MB of
# edge arrays); larger groups take the distributed rounds.
LOCAL_EDGE_LIMIT = 2_000_000


def _local_components(key, table):
    """Union-find over one group's edges: hook larger roots under smaller, then jump."""
    u = table.column("u").to_numpy()
    v = table.column("v").to_numpy()
    nodes, inverse = np.unique(np.concatenate([u, v]), return_inverse=True)
    ei, ej = inverse[: len(u)], inverse[len(u):]
    parent = np.arange(len(nodes))
    while True:
        pi, pj = parent[ei], parent[ej]
        differ = pi != pj
        if not differ.any():
            break
        np.minimum.at(parent, np.maximum(pi[differ], pj[differ]), np.minimum(pi[differ], pj[differ]))
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
    grp = key[0].as_py()
    return pa.table(
        {
            "grp": pa.array([grp] * len(nodes), pa.string()),
            "node": pa.array(nodes.astype(np.int64)),
            "root": pa.array(nodes[parent].astype(np.int64)),
        }
    )


def connected_components(edges: DataFrame, max_rounds: int = 100, local_limit: int = LOCAL_EDGE_LIMIT) -> DataFrame:
    """``(grp, node, root)`` for every node of ``edges`` (``grp, u, v``); ``root`` is the
    smallest node of its component.

    Groups with at most ``local_limit`` edges (counted first) are solved one task per
    group; the others by distributed large-star and small-star rounds.
    """
    edges = edges.where(F.col("u") != F.col("v")).select("grp", "u", "v").checkpoint()
    sizes = edges.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.where(F.col("n") <= local_limit).select("grp")
    local = (
        edges.join(small, "grp", "left_semi")
        .groupBy("grp")
        .applyInArrow(_local_components, "grp string, node bigint, root bigint")
    )
    large = edges.join(small, "grp", "left_anti")
    if large.limit(1).count() == 0:
        return local
    return local.unionByName(star_components(large, max_rounds))


def star_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Large-star / small-star rounds until every component is a star on its minimum.
    Raises when ``max_rounds`` does not suffice rather than returning partial labels."""
    spark = edges.sparkSession
    require_checkpoint_dir(spark)
    current = (
        edges.where(F.col("u") != F.col("v"))
        .select("grp", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        near = _neighbours(current)
        summary = (
            near.groupBy("grp", "x")
            .agg(
                F.min("y").alias("low"),
                F.max("y").alias("high"),
                F.sum(F.when(F.col("y") < F.col("x"), 1).otherwise(0)).alias("smaller"),
            )
            .persist()
        )
        # A star forest: every node has at most one smaller neighbour, and a node with
        # a smaller neighbour has no larger one.
        unsettled = summary.where(
            (F.col("smaller") > 1) | ((F.col("smaller") == 1) & (F.col("high") > F.col("x")))
        )
        if unsettled.limit(1).count() == 0:
            settled = summary.select("grp", F.col("x").alias("node"), F.least("x", "low").alias("root")).checkpoint()
            summary.unpersist()
            return settled
        # Large star: every larger neighbour of x links to the smallest of x's closed
        # neighbourhood.
        low = summary.select("grp", "x", F.least("x", "low").alias("m"))
        large = (
            near.join(low, ["grp", "x"])
            .where(F.col("y") > F.col("x"))
            .select("grp", F.least("y", "m").alias("u"), F.greatest("y", "m").alias("v"))
            .where(F.col("u") != F.col("v"))
        )
        # Small star: each node and its smaller neighbours link to the smallest of them.
        top = large.groupBy("grp", "v").agg(F.min("u").alias("m"))
        small_leaves = large.join(top, ["grp", "v"]).select(
            "grp", F.least("u", "m").alias("u"), F.greatest("u", "m").alias("v")
        )
        small_hubs = top.select("grp", F.col("m").alias("u"), "v")
        current = (
            small_leaves.unionByName(small_hubs)
            .where(F.col("u") != F.col("v"))
            .distinct()
            .checkpoint()
        )
        summary.unpersist()
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
