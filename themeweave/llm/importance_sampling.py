"""Drawing the documents of a corpus that read most like a target collection.

Importance resampling over hashed word runs (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023): every run of one to three words falls into one of
a fixed number of buckets, the buckets' frequencies in target and corpus give each document
a weight, and Gumbel noise on the weights turns "take the highest scores" into drawing
without replacement.

The draw sorts nothing to find its limit. Scores are stored once; a few counting jobs over
them close in on the lowest score drawn, and on the greatest ``doc_id`` drawn among the
documents that share it. Only the drawn rows are then range-partitioned for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeweave.llm.words import PLAIN_WORDS
from themeweave.operators.ranking import number_within

BUCKETS = 10_000
#: Bytes of a text that are split into words at a time.
BLOCK_BYTES = 1 << 20
#: Bucket numbers counted at a time.
PENDING = 1 << 20
#: Limits tried by one counting job; each job leaves one part in ``TRIES + 1`` to search.
TRIES = 16
GREATEST_ID = 2**63 - 1


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    plain = text.translate(PLAIN_WORDS)
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + BLOCK_BYTES)
        end = len(plain) if end < 0 else end
        if words := plain[at:end].split():
            yield words
        at = end


def run_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Per block of a text its number of words and the buckets of all runs of one to three
    words that end in it.

    A checksum can be carried on, so the code of a run is that of the run without its last
    word, continued over a space and that word.
    """
    one: list[int] = []
    two: list[int] = []
    for words in _word_blocks(text):
        spaced = [b" " + word for word in words]
        ones = list(map(crc32, words))
        shorter = one + ones[:-1]
        twos = list(map(crc32, spaced[len(spaced) - len(shorter) :], shorter))
        shorter = two + twos[:-1]
        threes = list(map(crc32, spaced[len(spaced) - len(shorter) :], shorter))
        one, two = ones[-1:], twos[-1:]
        yield len(words), np.array(ones + twos + threes, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all texts (column ``text``) fall into each bucket.

    Each task sends at most one row a bucket, and the driver gathers one number a bucket.
    """

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        pending, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in run_buckets(text.as_py() or b""):
                    pending.append(buckets)
                    size += len(buckets)
                    if size >= PENDING:
                        total += np.bincount(np.concatenate(pending), minlength=BUCKETS)
                        pending, size = [], 0
        if pending:
            total += np.bincount(np.concatenate(pending), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "runs": pa.array(total[used], pa.int64())})

    partial = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket bigint, runs bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row["bucket"]] = row["runs"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket how much more frequent it is in the target, in thousandths of a natural
    logarithm, rounded down; every bucket counts one run more than it has."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weighed(text: Column, gains: np.ndarray) -> Column:
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = runs = weight = 0
            for count, buckets in run_buckets(text.as_py() or b""):
                words += count
                runs += len(buckets)
                weight += int(gains[buckets].sum())
            rows.append({"n_words": words, "n_features": runs, "weight": weight})
        return pa.array(rows, pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")]))

    return F.arrow_udf(weigh, "n_words bigint, n_features bigint, weight bigint")(text.cast("binary"))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that depends on the document's number and the seed alone, in thousandths."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))


def value_of_rank(rows: DataFrame, value: str, wanted: int) -> int:
    """The greatest number that at least ``wanted`` values of a bigint column reach.

    ``rows`` must hold at least ``wanted`` rows; each pass over them counts exactly how many
    reach each of a few limits.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        limits = sorted({low + max(1, (high - low) * i // (TRIES + 1)) for i in range(1, TRIES + 1)} | {high})
        reached = rows.agg(*[F.count_if(F.col(value) >= F.lit(limit)) for limit in limits]).first()
        for limit, count in zip(limits, reached):
            if count < wanted:
                high = limit - 1
                break
            low = limit
    return low


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the best.

    Both tables have a column ``text``. Returns one row per document: ``doc_id``, its number
    of word runs ``n_features``, ``weight``, ``score`` and ``rank``, which counts the drawn
    documents from 1 by falling score, then by ``doc_id``, and is null for all others. Drawn
    are ``percent`` of the documents of at least ``least_words`` words, rounded down.

    A null or empty text has no runs and weight 0. A null ``doc_id`` comes after all others.
    Rows that repeat a ``doc_id`` and its text are documents of their own, in any order.
    Columns besides ``doc_id`` and ``text`` are not looked at.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = (
        documents.select("doc_id", _weighed(F.col("text"), gains).alias("found"))
        .select("doc_id", "found.*")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
        .withColumn("earliness", -F.coalesce(F.col("doc_id").cast("bigint"), F.lit(GREATEST_ID)))
        .checkpoint()
    )
    candidates = scored.where(F.col("n_words") >= least_words)
    wanted = percent * candidates.count() // 100
    report = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("bigint").alias("rank")
    if wanted == 0:
        return scored.select(*report, unranked)
    lowest = value_of_rank(candidates, "score", wanted)
    level = candidates.where(F.col("score") == lowest)
    above = candidates.where(F.col("score") > lowest).count()
    last = value_of_rank(level, "earliness", wanted - above)
    drawn = (F.col("n_words") >= least_words) & (
        (F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("earliness") >= last))
    )
    falling = scored.where(drawn).select(*report, (-F.col("score")).alias("depth"), (-F.col("earliness")).alias("turn"))
    ranked = number_within(falling, [], ["depth", "turn"], "rank", start=1)
    # More rows than wanted pass only when the last document drawn stands in several rows.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*report, rank).unionByName(scored.where(~drawn).select(*report, unranked))
