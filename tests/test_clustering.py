"""DBSCAN, neighbours, components and ranking against direct computations."""

import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from themeweave.operators import neighbors
from themeweave.operators.components import connected_components
from themeweave.operators.dbscan import collapse_shared, dbscan_members, dbscan_rows, neighbor_counts, neighbor_pairs
from themeweave.operators.neighbors import tile_facts
from themeweave.operators.ranking import number_within, running_total_within
from themeweave.operators.vectors import dense_as_sparse, scaling_stats


def brute_dbscan(vectors, eps, min_samples):
    """Sequential DBSCAN on z-scored vectors (population deviation, constant dims 0)."""
    x = np.asarray(vectors, dtype=float)
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    z = np.where(sd < 1e-12, 0.0, (x - mu) / np.where(sd < 1e-12, 1.0, sd))
    norms = np.linalg.norm(z, axis=1)
    n = len(x)
    near = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(n):
            if i != j and norms[i] > 0 and norms[j] > 0:
                near[i, j] = 1 - z[i] @ z[j] / (norms[i] * norms[j]) <= eps
    core = near.sum(axis=1) >= min_samples - 1
    labels = np.full(n, -1)
    cluster = 0
    for i in range(n):
        if core[i] and labels[i] == -1:
            stack, labels[i] = [i], cluster
            while stack:
                p = stack.pop()
                for q in np.flatnonzero(near[p]):
                    if core[q] and labels[q] == -1:
                        labels[q] = cluster
                        stack.append(q)
            cluster += 1
    for i in range(n):
        if not core[i]:
            adjacent = [labels[q] for q in np.flatnonzero(near[i]) if core[q]]
            if adjacent:
                labels[i] = min(adjacent)
    return labels, near, core


def _rows(spark, vectors, grp="g"):
    frame = pd.DataFrame({"grp": grp, "key": range(len(vectors)), "vec": [list(map(float, v)) for v in vectors]})
    df = spark.createDataFrame(frame, "grp string, key bigint, vec array<double>")
    idx, val = dense_as_sparse(F.col("vec"))
    return df.select("grp", "key", idx.alias("idx"), val.alias("val"))


def _labels(spark, vectors, eps, min_samples, block_size):
    out = dbscan_rows(_rows(spark, vectors), "key", eps, min_samples, len(vectors[0]), block_size)
    return out.toPandas().sort_values("key")


# Seven rows of unit vectors at the given angles (degrees) and one zero vector.
ANGLES = [200, 0, 50, 285, 100, 210, None]


def _angle_vectors():
    return [[0.0, 0.0] if a is None else [math.cos(math.radians(a)), math.sin(math.radians(a))] for a in ANGLES]


def test_unscaled_angles_min_samples_two_and_three(spark):
    # Scaling moves these vectors, so the expected labels come from the brute force,
    # which applies the same scaling; both radii settings must agree with it.
    vectors = _angle_vectors()
    for min_samples in (2, 3):
        want, _, core = brute_dbscan(vectors, 0.5, min_samples)
        got = _labels(spark, vectors, 0.5, min_samples, 4096)
        assert got["cluster"].tolist() == want.tolist()
        assert got["is_core"].tolist() == core.tolist()


def test_scaling_uses_population_deviation(spark):
    rows = _rows(spark, [[1, 5], [3, 5]]).withColumn("w", F.lit(1))
    stats = scaling_stats(rows, 2).collect()[0]
    assert stats["mu"] == [2.0, 5.0]
    assert stats["inv"] == [1.0, 0.0]
    labels = _labels(spark, [[1, 5], [3, 5]], 0.5, 2, 4096)
    assert labels["cluster"].tolist() == [-1, -1]


def test_identical_rows_scale_to_zero_and_stay_noise(spark):
    labels = _labels(spark, [[2, 2]] * 3, 0.5, 2, 4096)
    assert labels["cluster"].tolist() == [-1, -1, -1]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("min_samples", [1, 2, 3, 4])
def test_dbscan_matches_brute_force(spark, seed, min_samples):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(40, 6))
    # Repeated rows, a constant dimension and near copies exercise weights and scaling.
    vectors = np.vstack([base, base[:5], base[:8] + rng.normal(scale=0.05, size=(8, 6))])
    vectors[:, 3] = 1.5
    vectors = vectors.tolist()
    want, _, _ = brute_dbscan(vectors, 0.6, min_samples)
    for block in (7, 4096):
        got = _labels(spark, vectors, 0.6, min_samples, block)
        assert got["cluster"].tolist() == want.tolist(), (block, min_samples)


def test_pairs_and_counts_match_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(30, 5))
    vectors = np.vstack([base, base[:4]]).tolist()
    _, near, _ = brute_dbscan(vectors, 0.7, 2)
    rows = _rows(spark, vectors)
    pairs = neighbor_pairs(rows, "key", 0.7, 5, block_size=6).toPandas()
    want = {(i, j) for i in range(len(vectors)) for j in range(i + 1, len(vectors)) if near[i, j]}
    assert set(zip(pairs["src"], pairs["dst"])) == want
    assert len(pairs) == len(want)
    counts = neighbor_counts(rows, "key", 0.7, 5, block_size=6).toPandas().sort_values("key")
    assert counts["neighbors"].tolist() == near.sum(axis=1).tolist()


def test_connected_components_match_union_find(spark):
    random.seed(5)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame([("g", a, b) for a, b in edges], "grp string, u bigint, v bigint")
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in members.values() for n in group}
    # One task per group, then the distributed rounds forced by a zero edge limit.
    for limit in (2_000_000, 0):
        got = {r["node"]: r["root"] for r in connected_components(df, local_limit=limit).collect()}
        assert got == want


def test_numbering_and_running_totals(spark):
    rng = np.random.default_rng(3)
    frame = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 500, p=[0.8, 0.15, 0.05]), "k": rng.permutation(500)})
    frame["v"] = rng.integers(0, 5, 500)
    df = spark.createDataFrame(frame)
    got = number_within(df, ["g"], ["k"], "n", start=1, partitions=7).toPandas()
    want = frame.assign(n=frame.groupby("g")["k"].rank().astype(int))
    assert dict(zip(got["k"], got["n"])) == dict(zip(want["k"], want["n"]))
    sums = running_total_within(df, ["g"], ["k"], "v", "s", partitions=7).toPandas()
    ordered = frame.sort_values("k")
    ordered["s"] = ordered.groupby("g")["v"].cumsum()
    assert dict(zip(sums["k"], sums["s"])) == dict(zip(ordered["k"], ordered["s"]))
    highs = running_total_within(df, ["g"], ["k"], "v", "m", how="max", partitions=7).toPandas()
    ordered["m"] = ordered.groupby("g")["v"].cummax()
    assert dict(zip(highs["k"], highs["m"])) == dict(zip(ordered["k"], ordered["m"]))


def test_full_tile_of_close_vectors_stays_in_bounded_memory():
    n, dims = 4096, 384
    vectors = 1 + 1e-3 * np.random.default_rng(1).normal(size=(n, dims))
    points = pa.table({
        "blk": np.zeros(n, np.int32), "nblocks": np.ones(n, np.int32), "pid": np.arange(n), "w": np.ones(n, np.int64),
        "idx": pa.array([np.arange(dims)] * n, pa.list_(pa.int32())), "val": pa.array(list(vectors), pa.list_(pa.float64())),
    })
    stats = pa.table({"mu": [[0.0] * dims], "inv": [[1.0] * dims]})
    tracemalloc.start()
    facts = tile_facts(0.5, dims, frozenset({"deg", "zero", "link"}))(
        (pa.scalar("g"), pa.scalar(0), pa.scalar(0)), points, stats
    ).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 256 << 20
    assert (facts[facts.kind == "deg"].value == n - 1).all()
    assert (facts[facts.kind == "star"].b == 0).all() and (facts.kind == "star").sum() == n - 1


def test_groups_that_share_rows_are_clustered_like_groups_alone(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(0, 3, size=(40, 4)).tolist()
    rows = _rows(spark, vectors)
    members = {"x": list(range(0, 30)), "y": list(range(10, 40)), "z": [3]}
    groups = spark.createDataFrame([(g, k) for g, ks in members.items() for k in ks], "grp string, key bigint")
    points, dealt = collapse_shared(groups, rows.drop("grp"), "key")
    got = {(r.grp, r.key): r.cluster for r in dbscan_members(points, dealt, "key", 0.3, 2, 4).collect()}
    want = {}
    for g, ks in members.items():
        labels, _, _ = brute_dbscan([vectors[k] for k in ks], 0.3, 2)
        want |= {(g, k): int(label) for k, label in zip(ks, labels)}
    assert got == want


def test_large_groups_get_larger_blocks(spark):
    sizes = {"a": 5, "b": 1200, "c": 120_000}
    points = spark.range(sum(sizes.values())).select(
        F.when(F.col("id") < 5, "a").when(F.col("id") < 1205, "b").otherwise("c").alias("grp")
    )
    assert {r[0]: r[1] for r in neighbors.block_counts(points, 100).collect()} == {"a": 1, "b": 12, "c": 120}


def test_strips_find_every_pair_once(spark, monkeypatch):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(230, 6)).round(2)
    vectors[17] = vectors[3]
    rows = spark.createDataFrame([("g", i, list(range(6)), v) for i, v in enumerate(vectors.tolist())], "grp string, k bigint, idx array<int>, val array<double>")
    monkeypatch.setattr(neighbors, "STRIP", 7)
    found = [(r["src"], r["dst"]) for r in neighbor_pairs(rows, "k", 0.3, 6, block_size=40).collect()]
    z = (vectors - vectors.mean(axis=0)) / vectors.std(axis=0)
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    near = np.argwhere(np.triu(z @ z.T >= 0.7, 1))
    assert sorted(found) == [tuple(p) for p in near.tolist()]


def test_more_copies_go_to_more_tasks(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(100, 4)).tolist()
    points = _rows(spark, vectors).select("grp", F.col("key").alias("pid"), F.lit(1).alias("w"), "idx", "val").checkpoint()
    monkeypatch.setattr(neighbors, "TASK_POINTS", 10)
    facts = neighbors.neighbor_facts(points, scaling_stats(points, 4), 0.5, 4, {"deg"}, 10)
    assert facts.rdd.getNumPartitions() >= 100  # 100 points in 10 tiles each
