"""Approximate neighbours against the exact search: true pairs only, most of them."""

import os

from themeweave.plans.embedding_jobs import cosine_neighbors, cosine_neighbors_lsh


def test_lsh_returns_true_pairs_with_high_recall(spark, data_dir):
    embeddings = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    exact = {(r.src, r.dst): r.distance for r in cosine_neighbors(embeddings, 0.6).collect()}
    found = cosine_neighbors_lsh(embeddings, 0.6).collect()
    keys = [(r.src, r.dst) for r in found]
    assert len(keys) == len(set(keys))
    for key, row in zip(keys, found):
        assert key in exact and abs(exact[key] - row.distance) < 1e-12
    assert len(keys) >= 0.9 * len(exact)
