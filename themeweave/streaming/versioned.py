"""Keyed results maintained by micro-batches, surviving restarts.

Every micro-batch writes its rows under ``<path>/batch=<id>``, replacing whatever an
earlier attempt of the same batch wrote, so a batch replayed after a stop lands
exactly once. Readers take, per key, the rows of the newest batch that wrote the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the version written by micro-batch ``batch_id``."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def has_versions(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*"))) > 0


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every stored version's rows, with the writing ``batch`` as a column."""
    if not has_versions(spark, path):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.option("basePath", path).schema(f"{schema}, batch bigint").parquet(f"{path}/batch=*")


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Per key, the rows written by the newest batch that wrote that key."""
    rows = read_all(spark, path, schema)
    newest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return rows.join(newest, [*keys, "batch"], "left_semi").select(*columns)


def run_stream(writer, checkpoint: str, until_caught_up: bool = True):
    """Start ``writer`` (a ``DataStreamWriter``) with its checkpoint; when
    ``until_caught_up``, process what is available and return after it."""
    query = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = query.trigger(availableNow=True)
    started = query.start()
    if until_caught_up:
        started.awaitTermination()
    return started


def latest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Within one micro-batch, the row with the greatest ``order`` per key."""
    rank = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") == 1).drop("_r")
