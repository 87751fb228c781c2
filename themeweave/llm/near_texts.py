"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document is the set of its word shingles. MinHash samples of the set are cut into bands;
documents that agree in a whole band are brought into one neighbourhood. The samples are
also folded into an odd sketch: a small bitmap that holds, for each bit, whether an odd
number of samples fell on it. Two sketches XORed have few bits exactly when the sets are
very similar, so counting them weeds out the neighbours that cannot link. What remains is
confirmed on the full sets; a link always means the exact similarity.

Documents with equal sets are handled as one, so thousands of copies cost one comparison.
Neighbourhoods with many shingles are cut into blocks and every pair of blocks is one task;
a task follows links outward from a document and drops whatever it has reached, and it
reports one link per document, never pairs.

Bands and rows are chosen for the wanted similarity so that a pair that just reaches it is
missed with a chance of about one in a million.

Defined results: null, empty and blank texts have no shingles and link with nothing. A text
with fewer words than a shingle is one shingle. Of equal documents the smallest id stays.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.llm.links import groups_of
from themeweave.llm.words import SPACED_WORDS

ROWS = 7
MISSED = 1e-6
SKETCH_BITS = 1024
#: How far below the wanted similarity an estimate may lie and still be confirmed: over
#: five standard deviations of the sketch's estimate.
SLACK = 0.13
#: Shingles in one block of a neighbourhood.
BLOCK_SHINGLES = 1 << 20

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``words`` words."""
    codes = np.frombuffer(text.translate(SPACED_WORDS) + b" ", np.uint8)
    ends = np.flatnonzero(codes == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = ends > starts
    starts = starts[filled]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Each byte is mixed with its place in the word; a word is the sum over its bytes.
    codes = codes[starts[0] :]
    starts = starts - starts[0]
    places = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    values = _mix(codes.astype(np.uint64) + (places.astype(np.uint64) << np.uint64(8)) + _SPREAD)
    values[codes == 32] = 0
    hashes = _mix(np.add.reduceat(values, starts))
    width = min(words, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        joined = _mix(joined * _SPREAD + hashes[i : i + len(joined)])
    return np.unique(joined)


class Signatures:
    """MinHash bands and the odd sketch of shingle sets."""

    def __init__(self, similarity: float):
        self.bands = math.ceil(math.log(MISSED) / math.log(1 - similarity**ROWS))
        self.samples = self.bands * ROWS
        random = np.random.default_rng(11)
        self._flip = random.integers(0, 1 << 32, self.samples, dtype=np.uint32)[:, None]
        self._factor = random.integers(0, 1 << 31, self.samples, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self._number = np.arange(self.samples, dtype=np.uint64) * _SPREAD
        self._weights = random.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)

    def of(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """One key for each band, and the sketch."""
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.samples, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 1024):
            np.minimum(least, ((short[at : at + 1024] ^ self._flip) * self._factor).min(axis=1), out=least)
        wide = least.astype(np.uint64)
        keys = _mix((wide.reshape(self.bands, ROWS) * self._weights).sum(axis=1) + self._number[: self.bands])
        bits = np.bincount((_mix(wide + self._number) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
        return keys.view(np.int64), np.packbits((bits & 1).astype(np.uint8)).tobytes()

    def most_different_bits(self, similarity: float) -> int:
        """Bits in which the sketches of two sets this similar differ, as expected."""
        return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * self.samples * (1 - similarity) / SKETCH_BITS)))


_SIGNED = pa.struct(
    [("n_shingles", pa.int64()), ("set_high", pa.int64()), ("set_low", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())]
)
_SIGNED_SQL = "n_shingles bigint, set_high bigint, set_low bigint, bands array<bigint>, sketch binary"


def _signing(words: int, similarity: int) -> Callable:
    signatures = Signatures(similarity / 100)

    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            shingles = shingle_set(text.as_py() or b"", words)
            if not len(shingles):
                rows.append({"n_shingles": 0})
                continue
            keys, sketch = signatures.of(shingles)
            high, low = np.add.reduce(_mix(shingles)), np.bitwise_xor.reduce(_mix(shingles ^ _SPREAD))
            rows.append(
                {"n_shingles": len(shingles), "set_high": int(high.view(np.int64)), "set_low": int(low.view(np.int64)), "bands": keys, "sketch": sketch}
            )
        return pa.array(rows, _SIGNED)

    return sign


def _packing(words: int) -> Callable:
    def pack(texts: pa.Array) -> pa.Array:
        """The shingle sets as bytes, eight for each shingle."""
        return pa.array([shingle_set(t.as_py() or b"", words).tobytes() for t in texts.cast(pa.binary())], pa.binary())

    return pack


def _confirm(similarity: int, most_bits: int) -> Callable:
    def confirm(key, table):
        """One link for each document of the block that links with another."""
        ids = table.column("doc_id").to_numpy()
        areas = table.column("area").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        found = []
        order = np.lexsort([ids, areas])
        for members in np.split(order, np.flatnonzero(np.diff(areas[order])) + 1):
            left = members
            while len(left) > 1:
                reached, left = [left[0]], left[1:]
                first = reached[0]
                while reached and len(left):
                    one = reached.pop()
                    close = np.bitwise_count(sketches[left] ^ sketches[one]).sum(axis=1) <= most_bits
                    low, high = np.minimum(sizes[left], sizes[one]), np.maximum(sizes[left], sizes[one])
                    near = np.flatnonzero(close & (100 * low >= similarity * high))
                    linked = []
                    for at in near:
                        other = sets[left[at]]
                        places = np.minimum(np.searchsorted(sets[one], other), sizes[one] - 1)
                        common = int(np.count_nonzero(sets[one][places] == other))
                        if 100 * common >= similarity * (len(other) + sizes[one] - common):
                            linked.append(at)
                            reached.append(left[at])
                            found.append((ids[first], ids[left[at]]))
                    left = np.delete(left, linked)
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"first_id": pairs[:, 0], "doc_id": pairs[:, 1]})

    return confirm


def group_near_texts(documents: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links
    of at least ``similarity`` percent) and ``kept`` (it is that smallest one)."""
    signatures = Signatures(similarity / 100)
    sign = F.arrow_udf(_signing(words, similarity), _SIGNED_SQL)
    signed = documents.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*").checkpoint()
    same = ["n_shingles", "set_high", "set_low"]
    firsts = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")).checkpoint()
    sets = signed.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
    shared = shared.where("lowest < highest").select("band", "lowest").checkpoint()
    neighbours = banded.join(shared, "band").where("doc_id > lowest").select("doc_id", "lowest").distinct()
    areas = groups_of(neighbours, "lowest", "doc_id").select(F.col("node").alias("doc_id"), F.col("root").alias("area"))
    members = sets.select("doc_id", "n_shingles", "sketch").join(areas, "doc_id").checkpoint()

    # Large areas are cut into blocks that meet in pairs; small ones share a task.
    weights = members.groupBy("area").agg(F.sum("n_shingles").alias("weight"))
    weights = weights.withColumn("blocks", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")).checkpoint()
    total = weights.where("blocks = 1").agg(F.sum("weight")).first()[0] or 0
    shares = max(1, math.ceil(total / BLOCK_SHINGLES * 4), documents.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block")),
        lambda b: F.struct(F.col("area").alias("part"), F.least(b, "block").alias("one"), F.greatest(b, "block").alias("two")),
    )
    together = F.struct(F.pmod(F.xxhash64("area"), F.lit(shares)).alias("part"), F.lit(-1).alias("one"), F.lit(-1).alias("two"))
    dealt = (
        members.join(weights.select("area", "blocks"), "area")
        .withColumn("block", block)
        .select("doc_id", "area", "sketch", F.explode(F.when(F.col("blocks") == 1, F.array(together)).otherwise(others)).alias("task"))
    )
    full = F.arrow_udf(_packing(words), "binary")
    texts = documents.select("doc_id", "text").join(members.select("doc_id"), "doc_id", "left_semi")
    links = (
        dealt.join(texts.select("doc_id", full("text").alias("shingles")), "doc_id")
        .groupBy("task.part", "task.one", "task.two")
        .applyInArrow(_confirm(similarity, signatures.most_different_bits(similarity / 100 - SLACK)), "first_id bigint, doc_id bigint")
    )
    groups = groups_of(links, "first_id", "doc_id").withColumnRenamed("node", "first_id")
    named = firsts.join(groups, "first_id", "left").select(*same, F.coalesce("root", "first_id").alias("root")).checkpoint()
    component = F.coalesce("root", "doc_id")
    return signed.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_texts(documents: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """The documents without near copies of one with a smaller id."""
    dropped = group_near_texts(documents, words, similarity).where("not kept").select("doc_id").checkpoint()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
