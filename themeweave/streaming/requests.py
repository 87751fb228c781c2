"""Answering requests continuously as requests and model replies arrive.

Both inputs are read as one stream (a union), so micro-batches apply in a single
order. Each batch appends its arrivals to versioned logs, then recomputes the outcome
of just the requests it touched from everything logged for them, and stores those
outcomes as a new version. A reply arriving before its request, a late or repeated
reply, or a replay after a restart all converge to the batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.plans.requests import answer_requests
from themeweave.streaming.replies import REPLY_SCHEMA
from themeweave.streaming.versioned import read_all, read_latest, run_stream, write_version

REQUEST_SCHEMA = "request_id string, submitted_at timestamp, received_at timestamp, body string"
OUTCOME_SCHEMA = "request_id string, status string, row_count bigint, insight_count int, summary string"
_REQUEST_COLS = ["submitted_at", "received_at", "body"]
_REPLY_COLS = ["reply_id", "call", "attempt", "replied_at", "reply", "error"]


def _arrivals(spark: SparkSession, requests_source: str, replies_source: str, files_per_batch: int | None) -> DataFrame:
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else r

    reply_types = dict(c.strip().split(" ") for c in REPLY_SCHEMA.split(","))
    request_types = dict(c.strip().split(" ") for c in REQUEST_SCHEMA.split(","))
    asked = reader(REQUEST_SCHEMA).parquet(requests_source).select(
        F.lit("request").alias("kind"),
        "request_id",
        *_REQUEST_COLS,
        *[F.lit(None).cast(reply_types[c]).alias(c) for c in _REPLY_COLS],
    )
    replied = reader(REPLY_SCHEMA).parquet(replies_source).select(
        F.lit("reply").alias("kind"),
        "request_id",
        *[F.lit(None).cast(request_types[c]).alias(c) for c in _REQUEST_COLS],
        *_REPLY_COLS,
    )
    return asked.unionByName(replied)


def _apply_batch(survey: DataFrame, logs: dict):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        write_version(batch.where(F.col("kind") == "request").select("request_id", *_REQUEST_COLS), logs["requests"], batch_id)
        write_version(batch.where(F.col("kind") == "reply").select("request_id", *_REPLY_COLS), logs["replies"], batch_id)
        touched = batch.select("request_id").distinct()
        requests = read_all(spark, logs["requests"], REQUEST_SCHEMA).join(touched, "request_id", "left_semi")
        replies = read_all(spark, logs["replies"], "request_id string, reply_id bigint, call string, attempt int, replied_at timestamp, reply string, error string").join(
            touched, "request_id", "left_semi"
        )
        outcomes = answer_requests(requests.drop("batch"), survey, replies.drop("batch"))
        write_version(outcomes, logs["outcomes"], batch_id)
        batch.unpersist()

    return run


def answer_requests_continuously(
    spark: SparkSession,
    requests_source: str,
    replies_source: str,
    survey: DataFrame,
    output: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_batch: int | None = None,
):
    """Maintain request outcomes under ``output`` (logs in sub-folders)."""
    logs = {name: f"{output.rstrip('/')}/{name}" for name in ("requests", "replies", "outcomes")}
    writer = _arrivals(spark, requests_source, replies_source, files_per_batch).writeStream.foreachBatch(
        _apply_batch(survey, logs)
    )
    return run_stream(writer, checkpoint, until_caught_up)


def current_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """The newest outcome of every request answered so far."""
    return read_latest(spark, f"{output.rstrip('/')}/outcomes", OUTCOME_SCHEMA, ["request_id"])
