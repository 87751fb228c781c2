"""Approximate cosine neighbours by random-hyperplane hashing (Charikar, STOC 2002).

Each scaled vector gets ``bands`` signatures of ``bits`` hyperplane signs. Points that
share a signature in some band are candidates; candidates are measured exactly by the
same tiled join as the exact search (each band bucket is a group), so every returned
pair is a true pair with its exact distance. A pair at angle ``t`` shares a band's
signature with probability ``(1 - t/pi)^bits``; with the defaults a pair at cosine
distance 0.6 is found with probability above 0.98, closer pairs more often.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themeweave.operators.dbscan import collapse_copies, copied_pairs
from themeweave.operators.neighbors import DEFAULT_BLOCK, neighbor_facts
from themeweave.operators.vectors import scaled_dense, scaling_stats

BITS = 4
BANDS = 24


def _signatures(dims: int, bits: int, bands: int, seed: int):
    planes = np.random.default_rng(seed).normal(size=(dims, bits * bands))
    weights = 1 << np.arange(bits)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def sign(vectors: pd.Series) -> pd.Series:
        z = np.vstack(vectors.to_numpy()) if len(vectors) else np.zeros((0, dims))
        above = (z @ planes > 0).reshape(len(z), bands, bits)
        codes = (above * weights).sum(axis=2) + np.arange(bands) * (1 << bits)
        return pd.Series(list(codes.astype(np.int64)))

    return sign


def approximate_pairs(
    rows: DataFrame,
    key: str,
    eps: float,
    dims: int,
    bits: int = BITS,
    bands: int = BANDS,
    seed: int = 17,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Pairs ``src < dst`` within ``eps`` found through shared signatures, exact distances.

    ``rows``: ``grp, <key>, idx, val`` with one group; scaling is fitted on all rows.
    """
    points, members = collapse_copies(rows, key)
    stats = scaling_stats(points, dims).checkpoint()
    scaled = points.join(F.broadcast(stats), "grp").select(
        "grp", "pid", "w", "idx", "val",
        scaled_dense(F.col("idx"), F.col("val"), F.col("mu"), F.col("inv"), dims).alias("z"),
    )
    signed = scaled.select(
        "grp", "pid", "w", "idx", "val", F.explode(_signatures(dims, bits, bands, seed)(F.col("z"))).alias("bucket")
    )
    bucketed = signed.select(
        F.concat_ws("/", "grp", F.col("bucket").cast("string")).alias("grp"), "pid", "w", "idx", "val"
    ).checkpoint()
    # Every bucket scales with its table's statistics, not its own.
    bucket_stats = (
        bucketed.select("grp").distinct()
        .withColumn("table", F.regexp_extract("grp", "^(.*)/[0-9]+$", 1))
        .join(stats.withColumnRenamed("grp", "table"), "table")
        .select("grp", "mu", "inv")
    )
    facts = neighbor_facts(bucketed, bucket_stats, eps, dims, {"pair", "zero"}, block_size).checkpoint()
    pairs = facts.where(F.col("kind") == "pair").groupBy("a", "b").agg(F.first("value").alias("distance"))
    left = members.select(F.col("pid").alias("a"), F.col(key).alias("ka"))
    right = members.select(F.col("pid").alias("b"), F.col(key).alias("kb"))
    between = pairs.join(left, "a").join(right, "b").select(
        F.least("ka", "kb").alias("src"), F.greatest("ka", "kb").alias("dst"), "distance"
    )
    zero = facts.where(F.col("kind") == "zero").select(
        F.regexp_extract("grp", "^(.*)/[0-9]+$", 1).alias("grp"), F.col("a").alias("pid")
    )
    return between.unionByName(copied_pairs(points, members, zero.distinct(), key).drop("grp"))
