"""Near-duplicate embeddings found by sorting them along random projections.

In each pass the vectors are ordered by a row of random hashes, the signs of projections, and
cut into windows of about ``WINDOW_ROWS`` neighbours; all vectors of a window are compared.
Vectors with equal hashes always share a window, so a run of close vectors longer than a window
is compared as a whole, in tiles of bounded size. The number of hashes follows the table's size
and the number of passes follows from it: a pair at the threshold stays unmet with a chance of
at most ``MISSED``, closer pairs with a smaller one. For a cosine of 0.9 the work grows with
about the 1.2th power of the table, but with the square of its largest group of close vectors.
A table no larger than a window takes one pass that misses nothing.

Only counts and one link per vector leave a tile, never the list of pairs. A pair that meets in
several passes counts in the first. Equal vectors are handled as one with a number of copies.
Cosines near the threshold are in double precision, so no link is below it.

Defined results: vectors that are null, empty, all zero or hold null or non-finite
components link with nothing. Vectors of different lengths never link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themeweave.llm.links import groups_of
from themeweave.operators.neighbors import close_pairs, merge_into_forest
from themeweave.session import spread_out

#: Neighbours in sorted order that are compared with each other.
WINDOW_ROWS = 2048
#: Chance that a pair at the threshold shares no window in any pass.
MISSED = 0.001
#: Most vectors and most components in a block, which bound the memory of a tile.
BLOCK_ROWS = 4096
BLOCK_VALUES = 1 << 21


def _dense(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def plan_passes(count: int, threshold: float, window_rows: int = WINDOW_ROWS) -> tuple[int, int]:
    """How many hashes order ``count`` vectors so that a run of equal ones fills about a
    window, and how many passes then meet all but ``MISSED`` of the pairs at the threshold."""
    hashes = max(0, math.ceil(math.log2(max(count, 1) / window_rows)))
    if not hashes:
        return 0, 1
    equal = min(1 - math.acos(min(threshold, 1.0)) / math.pi, 0.999) ** hashes
    return hashes, math.ceil(math.log(MISSED) / math.log1p(-equal))


def _hash_runs(hashes: int, passes: int):
    weights = 1 << np.arange(hashes, dtype=np.int64)[::-1]

    def hash_batches(batches):
        """Per vector the run it falls into in each pass: its hashes read as a number."""
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                vectors = _unit(_dense(part.column("embedding"), size))
                runs = np.zeros((len(vectors), passes), np.int64)
                for number in range(passes):
                    directions = np.random.default_rng([size, number]).standard_normal((size, hashes))
                    runs[:, number] = (vectors @ directions >= 0) @ weights
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": part.column("vec_id"), "size": part.column("size"), "runs": pa.array(list(runs), pa.list_(pa.int64()))}
                )

    return hash_batches


def _sorted_windows(distinct: DataFrame, hashes: int, passes: int, window_rows: int) -> DataFrame:
    """``vec_id, places``: per pass the window of the vector and the window's blocks.

    Windows are cut from the counts of the runs, a table of about one row for every
    ``window_rows`` vectors and pass, never from the vectors themselves.
    """
    placed = distinct.mapInArrow(_hash_runs(hashes, passes), "vec_id bigint, size int, runs array<bigint>")
    placed = placed.select("vec_id", "size", F.posexplode("runs").alias("pass", "run")).checkpoint()
    in_order = Window.partitionBy("size", "pass").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    most = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.expr(f"{BLOCK_VALUES} div size")))
    windows = (
        placed.groupBy("size", "pass", "run")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("window", F.floor(F.coalesce(F.sum("rows").over(in_order), F.lit(0)) / window_rows))
        .withColumn("held", F.sum("rows").over(Window.partitionBy("size", "pass", "window")))
        .select("size", "pass", "run", "window", F.ceil(F.col("held") / most).cast("int").alias("blocks"))
    )
    place = F.struct("pass", "window", "blocks")
    return placed.join(windows, ["size", "pass", "run"]).groupBy("vec_id").agg(F.array_sort(F.collect_list(place)).alias("places"))


def _tiles(distinct: DataFrame, places: DataFrame) -> DataFrame:
    """Each vector once for every tile it is compared in: two blocks of a window, or one."""
    in_pass = distinct.join(places, "vec_id").select("*", F.explode("places").alias("place"))
    in_pass = in_pass.select(
        "vec_id",
        "copies",
        "embedding",
        "size",
        "place.pass",
        "place.window",
        F.slice("places.window", F.lit(1), F.col("place.pass")).alias("before"),
        F.pmod(F.xxhash64("vec_id"), "place.blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)).alias("other"),
    )
    return in_pass.select("*", F.least("block", "other").alias("ti"), F.greatest("block", "other").alias("tj")).drop("other")


def _compare_tile(threshold: float):
    def compare(key, table):
        """Links between two blocks, or within one, that no earlier pass has met."""
        size, number, _, first, second = (k.as_py() for k in key)
        table = table.sort_by("vec_id")
        block = table.column("block").to_numpy()
        vectors = _unit(_dense(table.column("embedding"), size))
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        before = table.column("before").combine_chunks().flatten().to_numpy().reshape(len(ids), number).T.copy()
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        zero = np.zeros(len(ids), bool)
        links, root = np.zeros(len(ids)), np.arange(len(ids))
        for i, j, _ in close_pairs(vectors[left], vectors[right], zero[left], zero[right], 1 - threshold, first == second, False):
            a, b = left[i], right[j]
            for window in before:
                new = window[a] != window[b]
                a, b = a[new], b[new]
                if not len(a):
                    break
            links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = merge_into_forest(root, a, b)
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "near": ids[root[linked]]})

    return compare


def link_near_vectors(embeddings: DataFrame, threshold: float = 0.9, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Per vector ``n_links`` (others with cosine >= ``threshold``), ``component_id``
    (smallest ``vec_id`` reachable by links) and ``kept`` (it is that smallest one)."""
    single = embeddings.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = (
        usable.groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("first_id").alias("vec_id"), "copies", "embedding", F.size("embedding").alias("size"))
        .checkpoint()
    )
    hashes, passes = plan_passes(distinct.count(), threshold, window_rows)
    keys = ["size", "pass", "window", "ti", "tj"]
    found = (
        spread_out(_tiles(distinct, _sorted_windows(distinct, hashes, passes, window_rows)), *keys)
        .groupBy(*keys)
        .applyInArrow(_compare_tile(threshold), "vec_id bigint, links bigint, near bigint")
        .checkpoint()
    )
    groups = groups_of(found, "vec_id", "near")
    summary = (
        distinct.select("vec_id", "copies", "embedding")
        .join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        )
        .checkpoint()
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(summary, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
