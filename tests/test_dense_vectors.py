"""Dense vectors from sparse pairs, and the points that equal vectors make."""

import numpy as np
from pyspark.sql import functions as F

from themeweave.operators.dbscan import collapse_copies
from themeweave.operators.vectors import densify, scaled_dense, scaling_stats

SPARSE = [(0, [1, 3], [0.5, -2.0]), (1, [], []), (2, [0], [1.0])]
SCHEMA = "n int, idx array<int>, val array<double>"


def in_batches(table):
    return "ArrowEvalPython" in table._jdf.queryExecution().executedPlan().toString()


def test_sparse_pairs_become_dense_in_batches(spark):
    dense = spark.createDataFrame(SPARSE, SCHEMA).select("n", densify(F.col("idx"), F.col("val"), 4).alias("v"))
    assert {r.n: r.v for r in dense.collect()} == {0: [0.0, 0.5, 0.0, -2.0], 1: [0.0] * 4, 2: [1.0, 0.0, 0.0, 0.0]}
    assert in_batches(dense)


def test_scaled_vectors_are_computed_in_batches(spark):
    mu, inv = (F.array(*map(F.lit, numbers)) for numbers in ([1.0, 0.5, 7.0, 0.0], [2.0, 1.0, 0.0, 0.5]))
    scaled = spark.createDataFrame(SPARSE, SCHEMA).select("n", scaled_dense(F.col("idx"), F.col("val"), mu, inv, 4).alias("v"))
    assert {r.n: r.v for r in scaled.collect()} == {0: [-2.0, 0.0, 0.0, -1.0], 1: [-2.0, -0.5, 0.0, 0.0], 2: [0.0, -0.5, 0.0, 0.0]}
    assert in_batches(scaled)


def test_points_are_not_broadcast(spark):
    rows = spark.createDataFrame([("", n, [n % 3], [1.0]) for n in range(9)], "grp string, row_id bigint, idx array<int>, val array<double>")
    _, members = collapse_copies(rows, "row_id")
    plan = members._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {r.row_id: r.pid for r in members.collect()} == {n: n % 3 for n in range(9)}


def test_rows_of_one_group_are_scaled_by_plain_numbers(spark):
    rows = spark.createDataFrame(SPARSE, SCHEMA)
    scaled = rows.select("n", scaled_dense(F.col("idx"), F.col("val"), [1.0, 0.5, 7.0, 0.0], [2.0, 1.0, 0.0, 0.5], 4).alias("v"))
    assert {r.n: r.v for r in scaled.collect()} == {0: [-2.0, 0.0, 0.0, -1.0], 1: [-2.0, -0.5, 0.0, 0.0], 2: [0.0, -0.5, 0.0, 0.0]}


def test_scaling_statistics_are_those_of_dense_vectors(spark):
    draw = np.random.default_rng(4)
    dense = np.where(draw.random((300, 6)) < 0.4, draw.normal(size=(300, 6)), 0.0)
    dense[:, 1], dense[:, 2] = 0.1, 0.0
    groups, weights = draw.integers(0, 3, 300), draw.integers(1, 4, 300)
    rows = [(f"g{g}", int(w), np.flatnonzero(v).tolist(), v[v != 0].tolist()) for g, w, v in zip(groups, weights, dense)]
    table = spark.createDataFrame(rows, "grp string, w int, idx array<int>, val array<double>")
    found = {r.grp: r for r in scaling_stats(table, 6).collect()}
    assert sorted(found) == ["g0", "g1", "g2"]
    for g in range(3):
        copies = np.repeat(dense[groups == g], weights[groups == g], axis=0)
        deviation = copies.std(axis=0)
        deviation[1:3] = np.inf
        assert found[f"g{g}"].n == len(copies)
        np.testing.assert_allclose(found[f"g{g}"].mu, copies.mean(axis=0), atol=1e-12)
        np.testing.assert_allclose(found[f"g{g}"].inv, 1 / deviation, rtol=1e-9)
