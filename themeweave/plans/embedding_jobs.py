"""Density clustering jobs over a table of dense embedding vectors.

Input rows are ``vec_id, embedding``; rows whose embedding is null, has the wrong
length or holds a null element are ignored everywhere. All jobs z-score every
dimension over the valid rows first, then use cosine distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.operators.dbscan import collapse_copies, dbscan_points, neighbor_pairs
from themeweave.operators.evidence import number_evidence_rows
from themeweave.operators.lsh import approximate_pairs
from themeweave.operators.vectors import dense_as_sparse, scaled_dense, scaling_stats

EMBEDDING_DIMS = 64


def valid_embeddings(embeddings: DataFrame, dims: int = EMBEDDING_DIMS) -> DataFrame:
    vec = F.col("embedding")
    ok = vec.isNotNull() & (F.size(vec) == dims) & ~F.exists(vec, lambda x: x.isNull())
    return embeddings.where(ok)


def embedding_rows(embeddings: DataFrame, dims: int = EMBEDDING_DIMS) -> DataFrame:
    """``grp, vec_id, idx, val`` of the valid rows, as one group."""
    idx, val = dense_as_sparse(F.col("embedding"))
    return valid_embeddings(embeddings, dims).select(
        F.lit("").alias("grp"), "vec_id", idx.alias("idx"), val.alias("val")
    )


def standardize_vectors(embeddings: DataFrame, dims: int = EMBEDDING_DIMS) -> DataFrame:
    """``vec_id, scaled``: every dimension z-scored with the population deviation; a
    dimension with deviation below 1e-12 becomes exactly 0."""
    rows = embedding_rows(embeddings, dims)
    stats = scaling_stats(rows.withColumn("w", F.lit(1)), dims)
    # One statistics row per group; here a single group.
    return rows.join(F.broadcast(stats), "grp").select(
        "vec_id", scaled_dense(F.col("idx"), F.col("val"), F.col("mu"), F.col("inv"), dims).alias("scaled")
    )


def cosine_neighbors(embeddings: DataFrame, eps: float = 0.6, dims: int = EMBEDDING_DIMS, block_size: int = 4096) -> DataFrame:
    """Every unordered pair ``src < dst`` within cosine distance ``eps`` after scaling."""
    pairs = neighbor_pairs(embedding_rows(embeddings, dims), "vec_id", eps, dims, block_size)
    return pairs.select("src", "dst", "distance")


def cosine_neighbors_lsh(embeddings: DataFrame, eps: float = 0.6, dims: int = EMBEDDING_DIMS) -> DataFrame:
    """Approximate pairs within ``eps``: only true pairs, each once, most of them found.

    Copies of one vector are not compared with each other here; they are true pairs
    at distance 0 that the exact search returns.
    """
    return approximate_pairs(embedding_rows(embeddings, dims), "vec_id", eps, dims)


def embedding_labels(
    embeddings: DataFrame, eps: float, min_samples: int, dims: int = EMBEDDING_DIMS, block_size: int = 4096
) -> DataFrame:
    """``vec_id, cluster, is_core`` for every valid row."""
    points, members = collapse_copies(embedding_rows(embeddings, dims), "vec_id")
    labels = dbscan_points(points, eps, min_samples, dims, block_size)
    return members.join(labels, ["grp", "pid"]).select("vec_id", "cluster", "is_core")


def dbscan_embeddings(embeddings: DataFrame, eps: float = 0.6, min_samples: int = 2) -> DataFrame:
    return embedding_labels(embeddings, eps, min_samples).select("vec_id", "cluster")


def dbscan_border_rows(embeddings: DataFrame, eps: float = 0.65, min_samples: int = 3) -> DataFrame:
    return embedding_labels(embeddings, eps, min_samples)


def cluster_sizes(embeddings: DataFrame, eps: float = 0.6, min_samples: int = 2) -> DataFrame:
    """Per cluster: its smallest member and member count; noise gives no row."""
    labels = embedding_labels(embeddings, eps, min_samples)
    return (
        labels.where(F.col("cluster") >= 0)
        .groupBy("cluster")
        .agg(F.min("vec_id").alias("first_vec_id"), F.count(F.lit(1)).alias("size"))
    )


def cluster_representatives(embeddings: DataFrame, eps: float = 0.6, min_samples: int = 2) -> DataFrame:
    """Per cluster: the ``vec_id`` and ``label`` of its first (smallest) member."""
    labels = embedding_labels(embeddings, eps, min_samples)
    members = labels.where(F.col("cluster") >= 0).join(valid_embeddings(embeddings).select("vec_id", "label"), "vec_id")
    first = members.groupBy("cluster").agg(F.min(F.struct("vec_id", "label")).alias("m"))
    return first.select("cluster", F.col("m.vec_id").alias("vec_id"), F.col("m.label").alias("label"))


def number_evidence(embeddings: DataFrame, eps: float = 0.6, min_samples: int = 2) -> DataFrame:
    """Evidence list: every noise row, then each cluster's first row, numbered from 1;
    rows equal in embedding and label keep only their earliest position."""
    labels = embedding_labels(embeddings, eps, min_samples).withColumn("grp", F.lit(""))
    evidence = number_evidence_rows(
        labels, key="vec_id", content=["embedding", "label"], source=valid_embeddings(embeddings)
    )
    return evidence.select("evidence_no", "vec_id", "cluster", "cluster_size")
