"""How themes grow, fade and appear from month to month across all uploaded surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themeweave.operators.ranking import number_within
from themeweave.plans.survey_themes import cluster_survey
from themeweave.sources.uploads import completed_uploads, parse_uploads


def monthly_shares(labels: DataFrame) -> DataFrame:
    """``cluster, month, members, share, change`` from the ``cluster`` (noise as -1) and
    ``month`` of every record: a row for each theme and each month with records."""
    counted = labels.groupBy("cluster", "month").agg(F.count(F.lit(1)).alias("members")).checkpoint()
    # The calendar bounds this list, not the number of records.
    totals = counted.groupBy("month").agg(F.sum("members").alias("total")).collect()
    months = F.array(*[F.struct(F.lit(r["month"]).alias("month"), F.lit(r["total"]).alias("total")) for r in totals])
    themes = counted.where(F.col("cluster") >= 0).groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "members"))).alias("held")
    )
    grid = themes.select("cluster", "held", F.inline(months.cast("array<struct<month:date,total:bigint>>")))
    members = F.coalesce(F.col("held")[F.col("month")], F.lit(0))
    shares = grid.select("cluster", "month", members.alias("members"), (members / F.col("total")).alias("share"))
    in_time = Window.partitionBy("cluster").orderBy("month")
    return shares.withColumn("change", F.col("share") - F.lag("share").over(in_time))


def theme_trends(uploads: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Monthly shares of the themes found over the records of all completed uploads.

    Repeated records each count. Themes are numbered by their first record in order of
    completion; a record's month is the UTC month in which its upload was completed.
    """
    zone = uploads.sparkSession.conf.get("spark.sql.session.timeZone")
    month = F.trunc(F.to_date(F.to_utc_timestamp("completed_at", zone)), "month").alias("month")
    done = completed_uploads(uploads).select("upload_id", "completed_at", month)
    records = parse_uploads(uploads, lines, headers).join(done, "upload_id")
    placed = number_within(records, [], ["completed_at", "upload_id", "row_id"], "place").checkpoint()
    survey = placed.drop("upload_id", "completed_at", "month", "row_id").withColumnRenamed("place", "row_id")
    labels = cluster_survey(survey).join(placed.select(F.col("place").alias("row_id"), "month"), "row_id")
    return monthly_shares(labels.select("cluster", "month"))
