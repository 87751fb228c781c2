"""How the service did, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.operators.ranking import number_within
from themeweave.operators.replies import latest_model_replies
from themeweave.plans.requests import answer_requests


def median_by(rows: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """``group, median`` of the non-null values: the middle one, or the mean of the middle two.

    Rows are numbered over range partitions, so a group of any size is never held in one task.
    ``key`` makes rows with equal values distinct.
    """
    numbered = number_within(rows.where(F.col(value).isNotNull()).select(group, value, key), [group], [value, key], "place")
    counted = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("rows"))
    middle = F.abs(2 * F.col("place") - F.col("rows") + 1) <= 1
    return numbered.join(counted, group).where(middle).groupBy(group).agg(F.avg(value).alias("median"))


def daily_service_report(requests: DataFrame, survey: DataFrame, replies: DataFrame) -> DataFrame:
    """``day, status, requests, failed_calls, median_seconds`` by the UTC day of asking.

    ``failed_calls`` counts every failed attempt of the requests' model calls once, however
    often it was delivered. ``median_seconds`` runs from asking to the final report and is
    null for requests that got none.
    """
    utc = requests.sparkSession.conf.get("spark.sql.session.timeZone")
    asked = requests.dropDuplicates(["request_id"]).select(
        "request_id", "submitted_at", F.to_date(F.to_utc_timestamp("submitted_at", utc)).alias("day")
    )
    outcomes = answer_requests(requests, survey, replies).select("request_id", "status")
    failed = (
        replies.where(F.col("error").isNotNull())
        .select("request_id", "reply_id")
        .distinct()
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("failed"))
    )
    reports = latest_model_replies(replies.where(F.col("call") == "report")).select("request_id", "replied_at")
    seconds = (F.unix_micros("replied_at") - F.unix_micros("submitted_at")) / 1e6
    told = (
        asked.join(outcomes, "request_id")
        .join(failed, "request_id", "left")
        .join(reports, "request_id", "left")
        .select("request_id", "day", "status", "failed", F.when(F.col("status") == "ok", seconds).alias("seconds"))
        .checkpoint()
    )
    medians = median_by(told, "day", "seconds", "request_id").withColumn("status", F.lit("ok"))
    totals = told.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_calls")
    )
    return totals.join(medians, ["day", "status"], "left").select(
        "day", "status", "requests", "failed_calls", F.col("median").alias("median_seconds")
    )
