"""Consecutive numbering within groups that does not funnel a large group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts a whole group in one
task. Here rows are range-partitioned on ``(g, k)`` so a large group spreads over many
partitions; each partition numbers its own rows, and a small table of per-partition
counts gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame,
    group: list[str],
    order: list[str],
    out: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = position of each row within its group by ``order`` (unique per
    group), counting from ``start``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    tagged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("_part", *group).orderBy(*order)
    ranked = tagged.withColumn("_local", F.row_number().over(local))
    counts = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")
    )
    joined = ranked.join(offsets, ["_part", *group])
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local") - 1 + F.lit(start)).cast("bigint").alias(out),
    )


def running_total_within(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    out: str,
    how: str = "sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = running ``sum`` or ``max`` of ``value`` over the rows of each group
    up to and including the row, by ``order`` (unique per group).

    Like ``number_within``, a large group is range-partitioned over many tasks and each
    partition starts from the total of the partitions before it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    agg = F.sum if how == "sum" else F.max
    tagged = (
        df.repartitionByRange(n, *[F.col(k) for k in group + order])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    upto = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", agg(value).over(upto))
    per_part = tagged.groupBy("_part", *group).agg(agg(value).alias("_part_total"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("_part", *group, agg("_part_total").over(before).alias("_carry"))
    joined = local.join(carried, ["_part", *group])
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_local")
    else:
        total = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.select(*df.columns, total.alias(out))
