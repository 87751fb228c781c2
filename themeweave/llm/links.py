"""From links between documents to groups of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.operators.components import star_components


def local_roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For items ``0..count-1`` linked pairwise, the smallest item each is linked to,
    directly or through others."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _contract(batches):
    """The links of one partition as stars around the smallest node of each connected piece."""
    parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    if parts:
        left, right = (np.concatenate(side) for side in zip(*parts))
        nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
        root = local_roots(at[: len(left)], at[len(left) :], len(nodes))
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_pydict({"u": nodes[root[moved]], "v": nodes[moved]})


def groups_of(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node of its group.

    ``right`` should have few links for each node. Links are first contracted within
    partitions by it, which saves most of the rounds over all links.
    """
    edges = links.select(F.col(left).alias("u"), F.col(right).alias("v")).repartition("v")
    edges = edges.mapInArrow(_contract, "u bigint, v bigint")
    return star_components(edges.select(F.lit("").alias("grp"), "u", "v")).select("node", "root")
