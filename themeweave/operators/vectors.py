"""Comment vectors: the offline hashing encoder and per-group z-score scaling.

Vectors travel as sparse pairs ``idx array<int>, val array<double>`` (the hashing
encoder touches a few dozen of 384 dimensions), and are densified only inside the
tiles of the neighbour join or when a dense column is asked for.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_DIMS = 384
# Dimensions whose population deviation is below this are treated as constant.
MIN_DEVIATION = 1e-12

SPARSE_TYPE = T.StructType(
    [
        T.StructField("idx", T.ArrayType(T.IntegerType())),
        T.StructField("val", T.ArrayType(T.DoubleType())),
    ]
)


def _token_code(token: str) -> int:
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)


def _hash_batch(texts: pa.Array, dims: int) -> pa.StructArray:
    """Sparse hashed vectors of a batch of documents.

    Splitting and token lookup run in Arrow; only distinct tokens are hashed, and the
    signed counts are summed with one ``bincount`` over (row, dimension) cells.
    """
    n = len(texts)
    lowered = pa.array([None if t is None else t.lower() for t in texts.to_pylist()], type=pa.large_string())
    parts = pc.split_pattern(lowered, " ")
    lengths = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(parts)
    encoded = pc.dictionary_encode(flat).combine_chunks() if isinstance(flat, pa.ChunkedArray) else pc.dictionary_encode(flat)
    tokens = encoded.dictionary.to_pylist()
    token_codes = np.array([_token_code(t) if t else -1 for t in tokens], dtype=np.int64)
    codes = token_codes[encoded.indices.to_numpy(zero_copy_only=False)] if len(tokens) else np.empty(0, np.int64)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    used = codes >= 0
    rows, codes = rows[used], codes[used]
    signs = np.where(codes < 2**31, 1.0, -1.0)
    dense = np.bincount(rows * dims + codes % dims, weights=signs, minlength=n * dims).reshape(n, dims)
    norms = np.sqrt(np.einsum("ij,ij->i", dense, dense))
    dense = dense / np.where(norms > 0, norms, 1.0)[:, None]
    r, c = np.nonzero(dense)
    cuts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(r, minlength=n))]), pa.int32())
    idx, val = pa.array(c.astype(np.int32)), pa.array(dense[r, c])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(cuts, a) for a in (idx, val)], ["idx", "val"])


def hashed_vector(text: Column, dims: int = HASH_DIMS) -> Column:
    """Signed feature-hashing bag of words (Weinberger et al., 2009), unit length.

    The text is lower-cased and split on single spaces; each token adds +1 to
    dimension ``h mod dims`` when ``h < 2^31`` and -1 otherwise, ``h`` being the first
    8 hex digits of the MD5 of its UTF-8 bytes; the sum is divided by its Euclidean
    length unless that is 0. It measures shared words, not meaning. Returned sparse as
    ``struct<idx, val>``.
    """

    @F.arrow_udf(SPARSE_TYPE)
    def build(batch: pa.Array) -> pa.Array:
        return _hash_batch(batch, dims)

    return build(text)


def _dense_rows(idx: pa.Array, val: pa.Array, dims: int) -> np.ndarray:
    """One dense row for each sparse pair of lists."""
    lengths = pc.fill_null(pc.list_value_length(idx), 0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(idx), dims))
    rows = np.repeat(np.arange(len(idx)), lengths)
    out[rows, idx.flatten().to_numpy(zero_copy_only=False)] = val.flatten().to_numpy(zero_copy_only=False)
    return out


def _as_lists(dense: np.ndarray) -> pa.Array:
    rows, dims = dense.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * dims, pa.int32()), pa.array(dense.ravel()))


def densify(idx: Column, val: Column, dims: int) -> Column:
    """Dense ``array<double>`` of length ``dims`` from sparse pairs."""

    @F.arrow_udf("array<double>")
    def build(idx: pa.Array, val: pa.Array) -> pa.Array:
        return _as_lists(_dense_rows(idx, val, dims))

    return build(idx, val)


def dense_as_sparse(vector: Column) -> tuple[Column, Column]:
    """Treat a dense vector as sparse pairs over all its positions."""
    return (
        F.sequence(F.lit(0), F.size(vector) - 1),
        F.transform(vector, lambda x: x.cast("double")),
    )


MOMENTS_SCHEMA = "grp string, n double, mean array<double>, m2 array<double>"


def _merge(acc, n, mean, m2):
    """Chan et al.'s pairwise update of (count, mean, sum of squared deviations)."""
    if acc is None:
        return n, mean, m2
    n0, mean0, m20 = acc
    total = n0 + n
    delta = mean - mean0
    return total, mean0 + delta * (n / total), m20 + m2 + delta * delta * (n0 * n / total)


def _partial_moments(dims: int):
    """Per partition and group: weighted count, mean and squared deviations per dimension.

    Each Arrow batch is reduced two-pass (means, then squared deviations from them) over its
    sparse entries; what a dimension lacks in entries counts as zeros. Batches merge with
    Chan's update, which keeps a constant dimension's deviation at rounding level."""

    def run(batches):
        acc: dict = {}
        for batch in batches:
            batch = batch.filter(batch.column("grp").is_valid())
            groups = batch.column("grp").dictionary_encode()
            names = groups.dictionary.to_pylist()
            code = groups.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            w = batch.column("w").to_numpy(zero_copy_only=False).astype(np.float64)
            idx, val = batch.column("idx"), batch.column("val")
            lengths = pc.list_value_length(idx).to_numpy(zero_copy_only=False)
            cells = np.repeat(code * dims, lengths) + idx.flatten().to_numpy(zero_copy_only=False)
            values, weights = val.flatten().to_numpy(zero_copy_only=False), np.repeat(w, lengths)

            def total(what):
                return np.bincount(cells, weights=what, minlength=len(names) * dims).reshape(-1, dims)

            n = np.bincount(code, weights=w, minlength=len(names))
            mean = total(weights * values) / n[:, None]
            m2 = total(weights * (values - mean.ravel()[cells]) ** 2) + (n[:, None] - total(weights)) * mean**2
            for at, name in enumerate(names):
                acc[name] = _merge(acc.get(name), n[at], mean[at].copy(), m2[at].copy())
        if acc:
            columns = zip(*acc.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(acc), pa.string()), *[pa.array(list(c)) for c in columns]], ["grp", "n", "mean", "m2"]
            )

    return run


STATS_SCHEMA = "grp string, n double, mu array<double>, inv array<double>"


def _merge_moments(key, partial):
    """One row of statistics from a group's partial moments: the total mean first, then the
    squared deviations within and between the parts."""
    n = partial.column("n").to_numpy()
    mean, m2 = (np.stack(partial.column(name).to_numpy()) for name in ("mean", "m2"))
    total = n.sum()
    mu = (n @ mean) / total
    deviation = np.sqrt((m2.sum(axis=0) + n @ (mean - mu) ** 2) / total)
    constant = deviation < MIN_DEVIATION
    inv = np.where(constant, 0.0, 1.0 / np.where(constant, 1.0, deviation))
    return pa.table(
        {"grp": pa.array([key[0].as_py()], pa.string()), "n": [total], "mu": [mu.tolist()], "inv": [inv.tolist()]}
    )


def scaling_stats(points: DataFrame, dims: int, group: str = "grp", weight: str = "w") -> DataFrame:
    """Per group: ``n`` rows, and per dimension the mean ``mu`` and the multiplier
    ``inv`` (1 / population deviation, or 0 where the deviation is below 1e-12).

    ``points`` carries sparse ``idx``/``val`` and a row ``weight`` (copies collapsed
    into one point). Partitions reduce their rows to one row of moments per group, and only
    those rows meet in the task that merges a group.
    """
    partial = points.select(
        F.col(group).alias("grp"), F.col(weight).alias("w"), "idx", "val"
    ).mapInArrow(_partial_moments(dims), MOMENTS_SCHEMA)
    stats = partial.groupBy("grp").applyInArrow(_merge_moments, STATS_SCHEMA)
    return stats.select(F.col("grp").alias(group), "n", "mu", "inv")


def scaled_dense(idx: Column, val: Column, mu, inv, dims: int) -> Column:
    """The z-scored dense vector ``(x - mu) * inv`` of sparse pairs. ``mu`` and ``inv`` are
    columns, or lists of numbers where all rows have the same."""

    def scaled(idx, val, mean, factor):
        out = _dense_rows(idx, val, dims)
        out -= mean
        out *= factor
        out[np.broadcast_to(factor == 0, out.shape)] = 0.0
        return _as_lists(out)

    if isinstance(mu, Column):

        @F.arrow_udf("array<double>")
        def build(idx: pa.Array, val: pa.Array, mu: pa.Array, inv: pa.Array) -> pa.Array:
            return scaled(idx, val, *(a.flatten().to_numpy(zero_copy_only=False).reshape(len(idx), dims) for a in (mu, inv)))

        return build(idx, val, mu, inv)

    mean, factor = np.asarray(mu, np.float64), np.asarray(inv, np.float64)

    @F.arrow_udf("array<double>")
    def build_alike(idx: pa.Array, val: pa.Array) -> pa.Array:
        return scaled(idx, val, mean, factor)

    return build_alike(idx, val)
