"""Shuffling a corpus that is larger than memory and dealing it into shards.

The two-pass shuffle: every record is scattered by a seeded hash of its key into one of many
buckets that each fit into memory, then each bucket gets a Fisher-Yates shuffle, which is
what Spark's ``shuffle`` of an array does. Bucket after bucket, the records are then in
uniformly random order. The shards are equal stretches of that order, so their row counts
differ by one at most, whatever the keys and texts are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.operators.ranking import running_total_within

#: Bytes of text in a bucket. A task holds its bucket about five times while it shuffles it.
BUCKET_BYTES = 16 << 20
#: Bytes that a record counts for besides its text.
RECORD_BYTES = 16


def record_bytes(text: Column | str = "text") -> Column:
    """UTF-8 bytes of the text, none for a null, and a fixed number for the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(RECORD_BYTES)).cast("bigint")


def write_shards(
    records: DataFrame, path: str, shards: int = 40, key: str = "doc_id", text: str = "text", seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Store all records in random order in the new folder ``path``, one folder per shard.

    Rows of the result hold ``shard`` (from 0), ``slot``, the place within the shard, counted
    from 0 without gaps, and the whole input row as struct ``record``, so input columns of
    any name are kept. Shards are ``shards`` in number, some empty when there are fewer
    records. The same records, keys and seed give the same order. Null keys and texts are
    allowed. Rows that share a key share a bucket.
    """
    keyed = records.select(
        F.xxhash64(F.lit(seed), F.col(key)).alias("hash"), record_bytes(text).alias("size"), F.struct("*").alias("record")
    )
    count, size = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(1, math.ceil(size / bucket_bytes))
    scattered = keyed.select(F.pmod("hash", F.lit(buckets)).cast("int").alias("bucket"), "hash", "record")

    filled = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    starts = running_total_within(filled, [], ["bucket"], "rows", "upto").select(
        "bucket", (F.col("upto") - F.col("rows")).alias("start")
    )
    # Each task gets one bucket, and with it a row that says where the bucket starts. Records
    # are collected in sorted order, so that the shuffle begins with the same one every time.
    gathered = (
        scattered.unionByName(starts, allowMissingColumns=True)
        .repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "hash")
        .groupBy("bucket")
        .agg(F.max("start").alias("start"), F.collect_list("record").alias("records"))
    )
    shuffled = gathered.select("start", F.posexplode(F.shuffle("records", seed)).alias("within", "record"))
    place = F.col("start") + F.col("within")
    # Shard s holds the places from floor(s * count / shards) on.
    placed = shuffled.select(place.alias("place"), "record").withColumn(
        "shard", F.expr(f"int(((place + 1) * {shards} - 1) div {max(count, 1)})")
    )
    slot = F.expr(f"place - (bigint(shard) * {count}) div {shards}").alias("slot")
    placed.select("shard", slot, "record").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``shard, slot, record`` of all stored records."""
    return spark.read.parquet(path).select(F.col("shard").cast("int").alias("shard"), "slot", "record")
