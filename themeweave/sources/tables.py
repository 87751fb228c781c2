"""Reading the named Parquet tables that feed the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A streaming file-source path for table ``name``: its folder when the table is a
    folder of files, else a pattern matching just its single file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path
    return f"{folder.rstrip('/')}/{name}.parque[t]"
