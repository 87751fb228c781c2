"""Distributed cosine DBSCAN over z-scored vectors, independently per group.

Semantics (Ester et al., KDD 1996, with a row counting itself): a row is core when at
least ``min_samples - 1`` other rows lie within cosine distance ``eps`` (inclusive) of
it; core rows linked through chains of core-to-core neighbours form one cluster;
clusters are numbered from 0 in order of their smallest core key; a non-core
neighbour of a core row joins the lowest-numbered adjacent cluster; every other row is
noise (-1). A row whose scaled vector is all zeros has no neighbours, not even its own
copies. Scaling statistics are fitted per group, so the same row may cluster
differently in different groups.

Plan: identical vectors collapse to one weighted point (blank answers are common, and
k copies would otherwise make k(k-1)/2 pairs); where one neighbour makes a row core, clusters
are the connected pieces of ``operators.pieces``, else the tiled radius join emits per-tile
spanning forests and neighbour weights; connected components run as DataFrame rounds;
cluster numbers come from a distributed ranking of component roots. Points are as many as
different texts, so joins with them sort both sides and never broadcast one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.operators.components import connected_components
from themeweave.operators.neighbors import DEFAULT_BLOCK, neighbor_facts
from themeweave.operators.pieces import linked_pieces
from themeweave.operators.ranking import number_within
from themeweave.operators.vectors import scaling_stats


def collapse_copies(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Group rows with identical sparse vectors within a group.

    ``rows``: ``grp, <key>, idx, val``. Returns ``points`` (``grp, pid, w, idx, val``,
    ``pid`` the smallest key of the copies) and ``members`` (``grp, <key>, pid``).
    """
    points = rows.groupBy("grp", "idx", "val").agg(
        F.min(key).alias("pid"), F.count(F.lit(1)).alias("w")
    )
    points = points.select("grp", "pid", "w", "idx", "val").checkpoint()
    members = rows.join(points.select("grp", "idx", "val", "pid").hint("merge"), ["grp", "idx", "val"]).select(
        "grp", key, "pid"
    )
    return points, members


def collapse_shared(groups: DataFrame, vectors: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``collapse_copies`` for groups that share rows: ``groups`` (``grp, <key>``) over
    ``vectors`` (``<key>, idx, val``).

    Equal vectors are merged once for all groups, so only a number per row is copied into
    every group; the vectors themselves rejoin the distinct points of each group.
    """
    distinct = vectors.groupBy("idx", "val").agg(F.min(key).alias("vec")).checkpoint()
    numbered = vectors.join(distinct.hint("merge"), ["idx", "val"]).select(key, "vec")
    rows = groups.join(numbered, key).select("grp", key, "vec").checkpoint()
    counted = rows.groupBy("grp", "vec").agg(F.min(key).alias("pid"), F.count(F.lit(1)).alias("w"))
    points = counted.join(distinct.hint("merge"), "vec").select("grp", "pid", "w", "vec", "idx", "val").checkpoint()
    members = rows.join(points.select("grp", "vec", "pid"), ["grp", "vec"]).select("grp", key, "pid")
    return points.drop("vec"), members


def _linked_cores(points, stats, eps, min_samples, dims, block_size) -> DataFrame:
    """``grp, pid, core, root`` where one neighbour makes a core row: clusters are then the
    connected pieces, and no neighbours need to be counted."""
    pieces, zero = linked_pieces(points, stats, eps, dims, block_size)
    copied = (F.col("w") > 1) & F.col("zero").isNull()
    return (
        points.select("grp", "pid", "w")
        .join(pieces.hint("merge"), ["grp", "pid"], "left")
        .join(zero.withColumn("zero", F.lit(True)), ["grp", "pid"], "left")
        .select(
            "grp",
            "pid",
            (F.lit(min_samples <= 1) | F.col("root").isNotNull() | copied).alias("core"),
            F.coalesce("root", "pid").alias("root"),
        )
        .checkpoint()
    )


def _dense_cores(points, stats, eps, min_samples, dims, block_size) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All points with their ``core`` flag, the core points with the ``root`` of their
    cluster, and the borders between core and other points."""
    facts = neighbor_facts(points, stats, eps, dims, {"deg", "zero"}, block_size).checkpoint()
    degree = facts.where(F.col("kind") == "deg").groupBy("grp", F.col("a").alias("pid")).agg(
        F.sum("value").alias("deg")
    )
    zero = facts.where(F.col("kind") == "zero").select("grp", F.col("a").alias("pid"), F.lit(True).alias("zero"))
    flagged = (
        points.join(degree.hint("merge"), ["grp", "pid"], "left")
        .join(zero, ["grp", "pid"], "left")
        .select(
            "grp",
            "pid",
            "w",
            "idx",
            "val",
            (
                F.coalesce("deg", F.lit(0.0))
                + F.when(F.col("zero").isNull(), F.col("w") - 1).otherwise(F.lit(0))
                >= F.lit(min_samples - 1)
            ).alias("core"),
        )
        .checkpoint()
    )
    linked = neighbor_facts(flagged, stats, eps, dims, {"link", "border"}, block_size).checkpoint()
    edges = linked.where(F.col("kind") == "link").select("grp", F.col("a").alias("u"), F.col("b").alias("v"))
    stars = linked.where(F.col("kind") == "star").select("grp", F.col("a").alias("node"), F.col("b").alias("root"))
    components = connected_components(edges).unionByName(stars)
    cores = flagged.where("core").select("grp", "pid")
    rooted = cores.join(
        components.select("grp", F.col("node").alias("pid"), "root"), ["grp", "pid"], "left"
    ).select("grp", "pid", F.coalesce("root", "pid").alias("root"))
    return flagged, rooted, linked.where(F.col("kind") == "border")


def dbscan_points(
    points: DataFrame,
    eps: float,
    min_samples: int,
    dims: int,
    block_size: int = DEFAULT_BLOCK,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Cluster weighted points; returns ``grp, pid, cluster, is_core`` for every point."""
    stats = stats if stats is not None else scaling_stats(points, dims)
    stats = stats.checkpoint()
    if min_samples <= 2:
        flagged = _linked_cores(points, stats, eps, min_samples, dims, block_size)
        rooted, borders = flagged.where("core").select("grp", "pid", "root"), None
    else:
        flagged, rooted, borders = _dense_cores(points, stats, eps, min_samples, dims, block_size)
    roots = rooted.select("grp", "root").distinct()
    numbered = number_within(roots, ["grp"], ["root"], "cluster")
    core_labels = rooted.join(numbered, ["grp", "root"]).select("grp", "pid", "cluster")

    labels = core_labels
    if borders is not None:
        adjacent = borders.select("grp", F.col("a").alias("pid"), F.col("b").alias("core_pid"))
        border_labels = (
            adjacent.join(core_labels.withColumnRenamed("pid", "core_pid"), ["grp", "core_pid"])
            .groupBy("grp", "pid")
            .agg(F.min("cluster").alias("cluster"))
        )
        labels = labels.unionByName(border_labels)
    return flagged.join(labels.hint("merge"), ["grp", "pid"], "left").select(
        "grp", "pid", F.coalesce("cluster", F.lit(-1)).cast("bigint").alias("cluster"), F.col("core").alias("is_core")
    )


def dbscan_rows(
    rows: DataFrame,
    key: str,
    eps: float,
    min_samples: int,
    dims: int,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Cluster rows ``grp, <key>, idx, val``; returns ``grp, <key>, cluster, is_core``."""
    return dbscan_members(*collapse_copies(rows, key), key, eps, min_samples, dims, block_size)


def dbscan_members(
    points: DataFrame,
    members: DataFrame,
    key: str,
    eps: float,
    min_samples: int,
    dims: int,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Cluster collapsed ``points`` and label their ``members``, as ``dbscan_rows``."""
    labels = dbscan_points(points, eps, min_samples, dims, block_size)
    return members.join(labels.hint("merge"), ["grp", "pid"]).select("grp", key, "cluster", "is_core")


def copied_pairs(points: DataFrame, members: DataFrame, zero: DataFrame, key: str) -> DataFrame:
    """The pairs among rows that are copies of one non-zero point, at distance 0."""
    copied = points.where(F.col("w") > 1).join(zero, ["grp", "pid"], "left_anti").select("grp", "pid")
    copies = members.join(copied, ["grp", "pid"])
    return (
        copies.alias("x")
        .join(copies.alias("y"), ["grp", "pid"])
        .where(F.col(f"x.{key}") < F.col(f"y.{key}"))
        .select("grp", F.col(f"x.{key}").alias("src"), F.col(f"y.{key}").alias("dst"), F.lit(0.0).alias("distance"))
    )


def neighbor_pairs(
    rows: DataFrame,
    key: str,
    eps: float,
    dims: int,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Every unordered pair of rows within ``eps``: ``grp, src, dst, distance``."""
    points, members = collapse_copies(rows, key)
    stats = scaling_stats(points, dims).checkpoint()
    facts = neighbor_facts(points, stats, eps, dims, {"pair", "zero"}, block_size).checkpoint()
    pairs = facts.where(F.col("kind") == "pair").select("grp", "a", "b", F.col("value").alias("distance"))
    left = members.select("grp", F.col("pid").alias("a"), F.col(key).alias("ka"))
    right = members.select("grp", F.col("pid").alias("b"), F.col(key).alias("kb"))
    between = pairs.join(left, ["grp", "a"]).join(right, ["grp", "b"]).select(
        "grp", F.least("ka", "kb").alias("src"), F.greatest("ka", "kb").alias("dst"), "distance"
    )
    zero = facts.where(F.col("kind") == "zero").select("grp", F.col("a").alias("pid"))
    within = copied_pairs(points, members, zero, key)
    return between.unionByName(within)


def neighbor_counts(rows: DataFrame, key: str, eps: float, dims: int, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``grp, <key>, neighbors``: how many other rows lie within ``eps`` of each row.

    Copies of a non-zero point count each other; a zero scaled vector has none.
    """
    points, members = collapse_copies(rows, key)
    stats = scaling_stats(points, dims).checkpoint()
    facts = neighbor_facts(points, stats, eps, dims, {"deg", "zero"}, block_size).checkpoint()
    degree = facts.where(F.col("kind") == "deg").groupBy("grp", F.col("a").alias("pid")).agg(
        F.sum("value").alias("deg")
    )
    zero = facts.where(F.col("kind") == "zero").select("grp", F.col("a").alias("pid"), F.lit(True).alias("zero"))
    per_point = (
        points.join(degree.hint("merge"), ["grp", "pid"], "left")
        .join(zero, ["grp", "pid"], "left")
        .select(
            "grp",
            "pid",
            (
                F.coalesce("deg", F.lit(0.0))
                + F.when(F.col("zero").isNull(), F.col("w") - 1).otherwise(F.lit(0))
            ).cast("bigint").alias("neighbors"),
        )
    )
    return members.join(per_point.hint("merge"), ["grp", "pid"]).select("grp", key, "neighbors")
