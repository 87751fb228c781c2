"""Connected pieces found step by step, against all pairs."""

import numpy as np

from themeweave.operators import pieces
from themeweave.operators.vectors import scaling_stats

SCHEMA = "grp string, pid bigint, w bigint, idx array<int>, val array<double>"


def points_of(spark, groups):
    rows = [(g, i, 1, list(range(len(v))), v) for g, vectors in groups.items() for i, v in enumerate(vectors.tolist())]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def roots_of_all_pairs(vectors, eps):
    z = (vectors - vectors.mean(axis=0)) / vectors.std(axis=0)
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    near = z @ z.T >= 1 - eps
    root = np.arange(len(z))
    while True:
        least = np.where(near, root, len(z)).min(axis=1)
        if (least == root).all():
            return {i: int(r) for i, r in enumerate(root) if near[i].sum() > 1}
        root = least


def test_every_step_together_finds_the_pieces_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(pieces, "WIDER", 3)
    draw = np.random.default_rng(4)
    crowd = np.vstack([draw.normal(size=(150, 6)) * 0.6 + 2, draw.normal(size=(50, 6)) * 3])
    groups = {"crowd": crowd, "scattered": draw.normal(size=(90, 6)), "few": draw.normal(size=(5, 6))}
    points = points_of(spark, groups)
    found, _ = pieces.linked_pieces(points, scaling_stats(points, 6).checkpoint(), 0.15, 6, 8)
    got = {(r.grp, r.pid): r.root for r in found.collect()}
    assert got == {(g, i): root for g, v in groups.items() for i, root in roots_of_all_pairs(v, 0.15).items()}


def test_points_of_one_piece_are_not_all_compared(spark, monkeypatch):
    copies = []
    run = pieces.run_tiles
    monkeypatch.setattr(pieces, "run_tiles", lambda *a: copies.append(a[0].count()) or run(*a))
    turned = np.linspace(0, 2 * np.pi, 600, endpoint=False)
    points = points_of(spark, {"ring": np.stack([np.cos(turned), np.sin(turned)], axis=1)})
    found, _ = pieces.linked_pieces(points, scaling_stats(points, 2).checkpoint(), 0.5, 2, 20)
    assert {r.root for r in found.collect()} == {0}
    assert sum(copies) < 20 * 600  # all pairs of 30 blocks would take 30 copies of each point
