"""Importance resampling and shards against plain restatements, on rows built for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from themeweave.llm import importance_sampling, shards

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def restated(documents, target):
    corpus = {key: buckets_of(text) for key, text in documents}
    s = Counter(b for _, found in corpus.values() for b in found)
    t = Counter(b for text in target for b in buckets_of(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))

    rows, candidates = {}, []
    for key, (words, found) in corpus.items():
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if words >= 20:
            candidates.append((-score, key))
    for rank, (_, key) in enumerate(sorted(candidates)[: 5 * len(candidates) // 100], 1):
        rows[key][3] = rank
    return rows


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(importance_sampling, "BLOCK_BYTES", 40)


def test_resampling_equals_its_definition(spark, small_blocks):
    draw = random.Random(5)
    vocabulary = ["Alpha", "beta", "Über", "x1", "été", "GAMMA", "d-e", "Καλή"]
    documents = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(0, 60)))) for i in range(700)]
    documents += [(1000, None), (1001, ""), (1002, "."), (1003, "same " * 30000), (1004, "İx \x00y")]
    target = [" ".join(draw.choices(vocabulary[:3], k=30)) for _ in range(20)] + [None]
    table = spark.createDataFrame(documents, "doc_id bigint, text string")
    found = importance_sampling.resample(table.withColumn("rank", F.lit("mine")), spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in found.collect()} == restated(documents, target)


def test_words_at_block_ends_are_counted_once(small_blocks):
    text = "one two  three, four five six seven eight nine ten eleven twelve thirteen " * 5
    found = [bucket for _, block in importance_sampling.run_buckets(text.encode()) for bucket in block.tolist()]
    assert Counter(found) == Counter(buckets_of(text)[1])


def test_limit_is_exact_among_ties(spark):
    values = spark.createDataFrame([(v,) for v in [5] * 40 + [7] * 3 + [-(2**62)] * 2 + [2**62]], "v bigint")
    for wanted, limit in [(1, 2**62), (2, 7), (4, 7), (5, 5), (44, 5), (45, -(2**62))]:
        assert importance_sampling.value_of_rank(values, "v", wanted) == limit


def test_repeated_and_unnamed_documents_are_drawn_exactly(spark):
    text = "word " * 25
    rows = [(7, text)] * 90 + [(None, text)] * 10
    found = importance_sampling.resample(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([], "text string"))
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == [1, 2, 3, 4, 5]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance_sampling.resample(empty, empty).collect() == []


def stored(spark, table, path, **options):
    shards.write_shards(table, str(path), **options)
    return shards.read_shards(spark, str(path)).collect()


def test_shards_are_equal_random_stretches(spark, tmp_path):
    draw = random.Random(8)
    rows = [(i, "ü" * draw.randrange(0, 90), "kept") for i in range(1003)] + [(2000, None, None), (2001, "z" * 50000, "kept")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(5)
    found = stored(spark, table, tmp_path / "a", shards=7, bucket_bytes=20000)
    assert sorted((tuple(r["record"]) for r in found), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(7)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r["record"]["doc_id"] for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    # In random order a record and its neighbour are a third of the range apart on average.
    assert 250 < sum(abs(a - b) for a, b in zip(order, order[1:])) / len(order) < 450
    again = stored(spark, table.repartition(3), tmp_path / "b", shards=7, bucket_bytes=20000)
    assert sorted(again, key=str) == sorted(found, key=str)
    other = stored(spark, table, tmp_path / "c", shards=7, bucket_bytes=20000, seed=1)
    assert sorted(other, key=str) != sorted(found, key=str)


def test_fewer_records_than_shards(spark, tmp_path):
    rows = [(None, "a"), (None, "a"), (1, None)]
    found = stored(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), tmp_path / "a")
    assert [r["slot"] for r in found] == [0, 0, 0] and len({r["shard"] for r in found}) == 3
