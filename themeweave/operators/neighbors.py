"""Exact cosine-radius self-join over z-scored vectors, tiled for the cluster.

A radius of 0.5 in cosine distance is a 60-degree cone, so in hundreds of dimensions
no spatial index prunes and exact search is quadratic. The join therefore hashes the
points of each group into blocks and sends every point to the ``B`` tiles ``(i, j), i <= j``
its block takes part in. A tile holds its two blocks as sparse vectors and takes them strip
by strip: two strips at a time are scaled with the group's statistics, normalised and
multiplied. Each unordered pair of points lands in exactly one tile. In large groups blocks
grow with the square root of the group, up to ``MOST_GROWTH`` times, so a group 100 times
larger makes 10 times the copies of a point, while a task's memory stays bounded.

Tiles emit compact facts rather than raw pairs when the caller does not need pairs:

* ``pair``   ``a < b`` with ``value`` = distance, every pair within the radius;
* ``deg``    per point ``a`` the summed weight of its neighbours in the tile;
* ``zero``   point ``a`` whose scaled vector is all zeros (it has no neighbours);
* ``link``   ``a -> b``: ``b`` is the smallest point of ``a``'s connected piece inside
  the tile, over edges between core points; a spanning forest of the tile's graph has
  the same connected components as the graph itself, so edge volume stays linear;
* ``star``   as ``link``, for a group whose points all fit one tile: ``b`` is then
  already the smallest point of ``a``'s component;
* ``border`` non-core point ``a`` adjacent to core point ``b``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themeweave.session import compute_partitions

FACT_SCHEMA = "grp string, kind string, a bigint, b bigint, value double"
_EMPTY = pa.table(
    {
        "grp": pa.array([], pa.string()),
        "kind": pa.array([], pa.string()),
        "a": pa.array([], pa.int64()),
        "b": pa.array([], pa.int64()),
        "value": pa.array([], pa.float64()),
    }
)
DEFAULT_BLOCK = 4096
# Groups of more blocks than this get larger ones instead of as many more.
FEW_BLOCKS = 12
MOST_GROWTH = 16
# Points of a block that are dense at a time.
STRIP = 4096
# Copies of points that a task sorts into tiles, on average: about one tile of a large group.
TASK_POINTS = 16_384


def block_counts(points: DataFrame, block_size: int, group: str = "grp") -> DataFrame:
    """Per group the number of blocks its points are hashed into: one for each ``block_size``
    points up to ``FEW_BLOCKS``, then growing with the square root of the group."""
    plain = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_size)))
    fewer = F.greatest(plain / MOST_GROWTH, F.sqrt(plain * FEW_BLOCKS))
    return points.groupBy(group).agg(F.least(plain, F.ceil(fewer)).cast("int").alias("nblocks"))


def assign_tiles(points: DataFrame, sizes: DataFrame, group: str = "grp") -> DataFrame:
    """Replicate every point to the tiles of its block: columns ``blk``, ``ti``, ``tj``."""
    blocked = points.join(sizes, group).withColumn(
        "blk", F.pmod(F.xxhash64("pid"), F.col("nblocks")).cast("int")
    )
    partner = F.explode(F.sequence(F.lit(0), F.col("nblocks") - 1)).alias("other")
    spread = blocked.select("*", partner)
    return spread.select(
        *points.columns,
        "nblocks",
        "blk",
        F.least("blk", "other").alias("ti"),
        F.greatest("blk", "other").alias("tj"),
    )


def tile_list(sizes: DataFrame, group: str = "grp") -> DataFrame:
    """All tiles ``(ti, tj), ti <= tj`` of every group."""
    first = sizes.select(group, "nblocks", F.explode(F.sequence(F.lit(0), F.col("nblocks") - 1)).alias("ti"))
    return first.select(group, "ti", F.explode(F.sequence(F.col("ti"), F.col("nblocks") - 1)).alias("tj"))


def _flat(table: pa.Table, name: str):
    """Flat values and offsets of a list column, without per-row objects."""
    column = table.column(name).combine_chunks()
    offsets = column.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)
    return values, offsets - offsets[0]


def _dense(idx, val, offsets, rows: np.ndarray, dims: int) -> np.ndarray:
    """Dense matrix of the selected rows of a sparse list encoding."""
    out = np.zeros((len(rows), dims), dtype=np.float64)
    starts, stops = offsets[rows], offsets[rows + 1]
    lengths = stops - starts
    total = int(lengths.sum())
    if total:
        owner = np.repeat(np.arange(len(rows)), lengths)
        within = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        positions = np.repeat(starts, lengths) + within
        out[owner, idx[positions].astype(np.int64)] = val[positions]
    return out


def _unit_scaled(dense: np.ndarray, mu: np.ndarray, inv: np.ndarray):
    z = (dense - mu) * inv
    norms = np.sqrt(np.einsum("ij,ij->i", z, z))
    zero = norms == 0
    safe = np.where(zero, 1.0, norms)
    return z / safe[:, None], zero


def merge_into_forest(parent: np.ndarray, ei: np.ndarray, ej: np.ndarray) -> np.ndarray:
    """Add edges to a forest that maps each node to the smallest of its component
    (union-find by hooking larger roots under smaller ones, then full pointer jumping)."""
    parent = parent.copy()
    while True:
        pi, pj = parent[ei], parent[ej]
        differ = pi != pj
        if not differ.any():
            return parent
        lo = np.minimum(pi[differ], pj[differ])
        hi = np.maximum(pi[differ], pj[differ])
        np.minimum.at(parent, hi, lo)
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped


# Single-precision products of unit vectors are within about 384 * 2^-24 of the
# double-precision ones; pairs this close to the radius are decided in double precision.
SCREEN_MARGIN = 1e-3


# Rows screened and pairs measured at a time, which bound the memory of a tile however
# many of its pairs are close.
SCREEN_ROWS = 256
MEASURED_PAIRS = 1 << 14


def _similarity(zl, zr, ii, jj) -> np.ndarray:
    """Double-precision products of the given pairs, a bounded number at a time."""
    out = np.empty(len(ii))
    for at in range(0, len(ii), MEASURED_PAIRS):
        part = slice(at, at + MEASURED_PAIRS)
        out[part] = np.einsum("ij,ij->i", zl[ii[part]], zr[jj[part]])
    return out


def close_pairs(zl, zr, zero_l, zero_r, eps, diagonal, distances):
    """Yield index pairs within ``eps``, ``SCREEN_ROWS`` rows at a time, with their
    distances if asked for.

    Single-precision products screen the pairs (on a diagonal tile only the columns right
    of the chunk, each pair once). Pairs within ``SCREEN_MARGIN`` of the radius, or all
    when distances are asked for, are measured again in double precision, so the pairs
    are those of the double-precision product.
    """
    zl32 = zl.astype(np.float32)
    zr32 = zl32 if diagonal else zr.astype(np.float32)
    for start in range(0, len(zl32), SCREEN_ROWS):
        first = start if diagonal else 0
        screened = zl32[start : start + SCREEN_ROWS] @ zr32[first:].T
        ii, jj = np.nonzero(screened >= np.float32(1.0 - eps - SCREEN_MARGIN))
        rough = screened[ii, jj]
        ii += start
        jj += first
        keep = ~zero_l[ii] & ~zero_r[jj]
        if diagonal:
            keep &= jj > ii
        ii, jj, rough = ii[keep], jj[keep], rough[keep]
        if distances:
            dist = 1.0 - _similarity(zl, zr, ii, jj)
            keep = dist <= eps
            dist = dist[keep]
        else:
            dist = None
            keep = np.ones(len(ii), bool)
            near = np.flatnonzero(rough <= 1.0 - eps + SCREEN_MARGIN)
            keep[near] = 1.0 - _similarity(zl, zr, ii[near], jj[near]) <= eps
        if keep.any():
            yield ii[keep], jj[keep], dist


def tile_facts(eps: float, dims: int, want: frozenset, min_samples: int = 2):
    """Build the per-tile function for ``cogroup(...).applyInArrow``."""

    def run(key, pts: pa.Table, stats: pa.Table) -> pa.Table:
        grp, ti, tj = key[0].as_py(), int(key[1].as_py()), int(key[2].as_py())
        if pts.num_rows == 0 or stats.num_rows == 0:
            return _EMPTY
        mu = np.asarray(stats.column("mu")[0].as_py(), dtype=np.float64)
        inv = np.asarray(stats.column("inv")[0].as_py(), dtype=np.float64)
        diagonal = ti == tj
        blk = pts.column("blk").to_numpy()
        pid = pts.column("pid").to_numpy()
        weight = pts.column("w").to_numpy().astype(np.float64)
        idx, offsets = _flat(pts, "idx")
        val, _ = _flat(pts, "val")
        rows_l = np.flatnonzero(blk == ti)
        rows_l = rows_l[np.argsort(pid[rows_l], kind="stable")]
        rows_r = rows_l if diagonal else np.flatnonzero(blk == tj)
        if not diagonal:
            rows_r = rows_r[np.argsort(pid[rows_r], kind="stable")]
        ids_l = pid[rows_l].astype(np.int64)
        ids_r = ids_l if diagonal else pid[rows_r].astype(np.int64)
        w_l = weight[rows_l]
        w_r = w_l if diagonal else weight[rows_r]
        if "core" in pts.column_names:
            core = pts.column("core").to_numpy(zero_copy_only=False).astype(bool)
        else:
            core = np.ones(len(pid), bool)
        core_l, core_r = core[rows_l], core[rows_r]
        parts = []

        def emit(kind, a, b, value):
            count = len(a)
            parts.append(
                pa.table(
                    {
                        "grp": pa.array([grp] * count, pa.string()),
                        "kind": pa.array([kind] * count, pa.string()),
                        "a": pa.array(np.asarray(a, np.int64)),
                        "b": pa.array(np.asarray(b, np.int64)),
                        "value": pa.array(np.asarray(value, np.float64)),
                    }
                )
            )

        def unit(rows):
            return _unit_scaled(_dense(idx, val, offsets, rows, dims), mu, inv)

        def strip_pairs(distances):
            for i in range(0, len(rows_l), STRIP):
                zl, zero_l = unit(rows_l[i : i + STRIP])
                if "zero" in want and diagonal and zero_l.any():
                    z = ids_l[i : i + STRIP][zero_l]
                    emit("zero", z, z, np.zeros(len(z)))
                for j in range(i if diagonal else 0, len(rows_r), STRIP):
                    same = diagonal and i == j
                    zr, zero_r = (zl, zero_l) if same else unit(rows_r[j : j + STRIP])
                    for ii, jj, dist in close_pairs(zl, zr, zero_l, zero_r, eps, same, distances):
                        yield ii + i, jj + j, dist

        # Nodes of the tile's graph in order of their ids, rows of one id being one node;
        # ``rank`` maps a left row, or a right row after all left ones, to its node.
        ids = ids_l if diagonal else np.concatenate([ids_l, ids_r])
        right = 0 if diagonal else len(ids_l)
        nodes, rank = np.unique(ids, return_inverse=True)
        parent = np.arange(len(nodes))
        deg = np.zeros(len(ids))

        for ii, jj, dist in strip_pairs(bool(want & {"pair", "border"})):
            if "pair" in want:
                a, b = ids_l[ii], ids_r[jj]
                emit("pair", np.minimum(a, b), np.maximum(a, b), dist)
            if "deg" in want:
                deg += np.bincount(ii, weights=w_r[jj], minlength=len(ids))
                deg += np.bincount(jj + right, weights=w_l[ii], minlength=len(ids))
            if "link" in want:
                both = core_l[ii] & core_r[jj]
                parent = merge_into_forest(parent, rank[ii[both]], rank[jj[both] + right])
            if "border" in want:
                lb = ~core_l[ii] & core_r[jj]
                rb = core_l[ii] & ~core_r[jj]
                emit("border", ids_l[ii[lb]], ids_r[jj[lb]], dist[lb])
                emit("border", ids_r[jj[rb]], ids_l[ii[rb]], dist[rb])
        if "deg" in want:
            hit = deg > 0
            emit("deg", ids[hit], ids[hit], deg[hit])
        if "link" in want:
            moved = np.flatnonzero(parent != np.arange(len(nodes)))
            # A group held in one tile has its final components here already.
            kind = "star" if int(pts.column("nblocks")[0].as_py()) == 1 else "link"
            emit(kind, nodes[moved], nodes[parent[moved]], np.zeros(len(moved)))
        if not parts:
            return _EMPTY
        return pa.concat_tables(parts)

    return run


def neighbor_facts(
    points: DataFrame,
    stats: DataFrame,
    eps: float,
    dims: int,
    want: set[str],
    block_size: int = DEFAULT_BLOCK,
    min_samples: int = 2,
) -> DataFrame:
    """Run the tiled radius join and return the requested facts (``FACT_SCHEMA``).

    ``points``: ``grp, pid, w, idx, val`` and optionally ``core``; ``stats``: ``grp, mu,
    inv`` from ``scaling_stats``.
    """
    keep = ["grp", "pid", "w", "idx", "val"] + (["core"] if "core" in points.columns else [])
    sizes = block_counts(points, block_size)
    tiled = assign_tiles(points.select(*keep), sizes)
    tile_stats = tile_list(sizes).join(stats.select("grp", "mu", "inv"), "grp")
    copies = points.groupBy("grp").count().join(sizes, "grp").agg(F.sum(F.col("count") * F.col("nblocks"))).first()[0]
    return run_tiles(tiled, tile_stats, tile_facts(eps, dims, frozenset(want), min_samples), copies or 0)


def run_tiles(tiled: DataFrame, tile_stats: DataFrame, fn, copies: int) -> DataFrame:
    """The facts that ``fn`` finds in each tile ``(grp, ti, tj)`` of the ``copies`` rows of
    ``tiled``; ``tile_stats`` lists the tiles with their group's ``mu`` and ``inv``."""
    # Both sides descend from the same points; fresh column identities keep the cogroup
    # keys unambiguous. Tiles are CPU-bound matrix products, so they are spread over an
    # explicit number of partitions rather than packed by bytes, and more copies over more,
    # so that what a task sorts doesn't grow with the table.
    parts = max(compute_partitions(tiled.sparkSession), math.ceil(copies / TASK_POINTS))
    tiled = tiled.select(*[F.col(c).alias(c) for c in tiled.columns]).repartition(parts, "grp", "ti", "tj")
    tile_stats = tile_stats.select(*[F.col(c).alias(c) for c in ["grp", "ti", "tj", "mu", "inv"]]).repartition(
        parts, "grp", "ti", "tj"
    )
    return (
        tiled.groupBy("grp", "ti", "tj")
        .cogroup(tile_stats.groupBy("grp", "ti", "tj"))
        .applyInArrow(fn, FACT_SCHEMA)
    )
