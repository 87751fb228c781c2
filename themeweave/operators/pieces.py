"""Connected pieces of the radius graph, without comparing points already known to be connected.

Whether two points belong to one piece doesn't depend on every pair between them. In many
tables most points end in one large piece, so it is found first and its points are then no
longer compared with each other:

1. Each block of a group is compared with itself and with some points that all blocks of the
   group share. This costs as much as the group has points, and the shared points join what
   belongs together.
2. Every point outside the group's largest piece is compared with ``WIDER`` times as many
   points as before. Most find the piece they belong to, so few are left for the next time.
3. At last those left are compared with all points of the group. All pairs between different
   pieces are met here, so the result is that of all pairs.

A group whose largest piece holds less than half of its points is compared whole instead. That
takes time with the square of the group, as does step 3 when a fixed share of points stays alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.operators.components import connected_components
from themeweave.operators.neighbors import MOST_GROWTH, block_counts, run_tiles, tile_facts
from themeweave.session import spread_out

#: One point in so many of a block is shared, on average.
SHARED = 4
#: Large groups are cut into about this many parts for the later steps.
PARTS = 64
#: So many times more points are seen in each step than in the one before.
WIDER = 8
_PLACES = "array<struct<blk:int,ti:int,tj:int>>"
_TILES = "array<struct<ti:int,tj:int>>"


def _block(count, seed: int = 0):
    return F.pmod(F.xxhash64("pid", F.lit(seed)), count).cast("int")


def _numbers(count):
    """0 to ``count`` - 1."""
    return F.sequence(F.lit(0), count.cast("int") - 1)


def _edges(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("kind") == "link").select("grp", F.col("a").alias("u"), F.col("b").alias("v"))


def _within_blocks(points: DataFrame, stats: DataFrame, sizes: DataFrame, eps: float, dims: int, block_size: int) -> DataFrame:
    """The facts of the first step; groups of one block are settled by them."""
    blocks = F.ceil(F.col("n") / block_size).cast("int")
    cut = sizes.select("grp", "n", blocks.alias("nblocks"))
    every = F.ceil(F.col("n") * SHARED / block_size)
    shared = (F.col("nblocks") > 1) & (_block(every, 1) == 0)
    tiles = F.when(shared, _numbers(F.col("nblocks"))).otherwise(F.array(_block(F.col("nblocks"))))
    tiled = points.join(cut, "grp").select("grp", "pid", "w", "idx", "val", "nblocks", F.explode(tiles).alias("blk"))
    tiled = tiled.withColumns({"ti": F.col("blk"), "tj": F.col("blk")})
    listed = cut.select("grp", F.explode(_numbers(F.col("nblocks"))).alias("ti")).withColumn("tj", F.col("ti"))
    copies = sizes.agg(F.sum("n")).first()[0] or 0
    fn = tile_facts(eps, dims, frozenset({"link", "zero"}))
    return run_tiles(tiled, listed.join(stats.select("grp", "mu", "inv"), "grp"), fn, 2 * copies)


def _between_pieces(
    points: DataFrame, stats: DataFrame, placed: DataFrame, eps: float, dims: int, block_size: int, seen: int
) -> DataFrame:
    """``grp, u, v``: links that join the pieces of ``placed`` (``grp, pid, piece``), found by
    comparing the points outside a group's largest piece with about ``seen`` of all its points.
    Groups that the step before has seen whole are left out."""
    held = placed.groupBy("grp", "piece").agg(F.count(F.lit(1)).alias("size"))
    largest = held.groupBy("grp").agg(F.max(F.struct("size", "piece")).alias("top"), F.sum("size").alias("n"))
    one_in = F.ceil(F.col("n") / seen)
    met = F.col("n") / one_in
    part = F.least(F.lit(MOST_GROWTH * block_size), F.greatest(F.lit(4 * block_size), met / PARTS))
    rest = F.col("n") - F.col("top.size")
    plan = (
        largest.where((rest > 0) & (F.col("n") > seen // WIDER))
        .join(block_counts(placed, block_size), "grp")
        .select(
            "grp",
            F.col("top.piece").alias("main"),
            "nblocks",
            one_in.alias("one_in"),
            ((one_in == 1) & (2 * rest > F.col("n"))).alias("whole"),
            F.ceil(rest / part).cast("int").alias("few"),
            F.ceil(met / part).cast("int").alias("all"),
            "n",
            met.alias("met"),
            rest.alias("rest"),
        )
        .checkpoint()
    )
    few, every, blocks = F.col("few"), F.col("all"), F.col("nblocks")
    # Parts of the points outside the largest piece have negative numbers.
    own, outer, block = _block(every), -1 - _block(few), _block(blocks)
    beside = F.transform(_numbers(few), lambda q: F.struct(own, -1 - q, own)).cast(_PLACES)
    beside = F.when(_block(F.col("one_in"), 2) == 0, beside).otherwise(F.array().cast(_PLACES))
    across = F.transform(_numbers(every), lambda p: F.struct(outer, outer, p)).cast(_PLACES)
    square = F.transform(_numbers(blocks), lambda o: F.struct(block, F.least(block, o), F.greatest(block, o))).cast(_PLACES)
    places = F.when(F.col("whole"), square).when(F.col("piece") == F.col("main"), beside).otherwise(F.concat(beside, across))
    tiled = (
        spread_out(points, "grp", "pid")
        .join(spread_out(placed, "grp", "pid").hint("merge"), ["grp", "pid"])
        .join(plan, "grp")
        .select("grp", "piece", "w", "idx", "val", places.alias("places"))
        .select("grp", F.col("piece").alias("pid"), "w", "idx", "val", F.lit(0).alias("nblocks"), F.inline("places"))
    )
    oblong = F.flatten(F.transform(_numbers(few), lambda q: F.transform(_numbers(every), lambda p: F.struct(-1 - q, p))))
    corner = F.flatten(
        F.transform(_numbers(blocks), lambda i: F.transform(F.sequence(i, blocks - 1), lambda j: F.struct(i, j)))
    )
    listed = plan.select("grp", F.inline(F.when(F.col("whole"), corner.cast(_TILES)).otherwise(oblong.cast(_TILES))))
    copied = F.when(F.col("whole"), F.col("n") * blocks).otherwise(F.col("met") * few + F.col("rest") * every)
    copies = plan.agg(F.sum(copied)).first()[0] or 0
    fn = tile_facts(eps, dims, frozenset({"link"}))
    return _edges(run_tiles(tiled, listed.join(stats.select("grp", "mu", "inv"), "grp"), fn, copies))


def linked_pieces(
    points: DataFrame, stats: DataFrame, eps: float, dims: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """The connected pieces of all points within ``eps`` of each other, by group.

    Takes ``points`` (``grp, pid, w, idx, val``) and ``stats`` as ``neighbor_facts`` does.
    Returns ``grp, pid, root`` for every point that has a neighbour, ``root`` being the smallest
    ``pid`` of its piece, and ``grp, pid`` of the points whose scaled vectors are all zeros.
    """
    sizes = points.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    facts = _within_blocks(points, stats, sizes, eps, dims, block_size).checkpoint()
    zero = facts.where(F.col("kind") == "zero").select("grp", F.col("a").alias("pid")).distinct()
    settled = facts.where(F.col("kind") == "star").select("grp", F.col("a").alias("node"), F.col("b").alias("root"))
    roots = facts.where(F.col("kind") == "star").select("grp", F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    settled = settled.unionByName(roots).withColumnRenamed("node", "pid")
    large = sizes.where(F.col("n") > block_size).select("grp")
    most = sizes.agg(F.max("n")).first()[0] or 0
    if most <= block_size:
        return settled, zero

    found = connected_components(_edges(facts)).select("grp", F.col("node").alias("pid"), "root")
    placed = points.select("grp", "pid").join(large, "grp", "left_semi").join(found, ["grp", "pid"], "left")
    placed = placed.select("grp", "pid", F.coalesce("root", "pid").alias("piece"), F.col("root").isNotNull().alias("linked"))
    placed, seen = placed.checkpoint(), block_size
    while seen < most:
        seen *= WIDER
        links = _between_pieces(points, stats, placed.drop("linked"), eps, dims, block_size, seen)
        joined = connected_components(links).select("grp", F.col("node").alias("piece"), "root")
        placed = (
            placed.join(joined, ["grp", "piece"], "left")
            .select(
                "grp",
                "pid",
                F.coalesce("root", "piece").alias("piece"),
                (F.col("linked") | F.col("root").isNotNull()).alias("linked"),
            )
            .checkpoint()
        )
    return settled.unionByName(placed.where("linked").select("grp", "pid", F.col("piece").alias("root"))), zero
