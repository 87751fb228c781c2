"""Continuous gate and report outcomes from a stream of recorded model replies.

A streaming aggregate keeps, per ``(request_id, call)``, the reply row with the
greatest attempt (state holds one row per call, whatever the redeliveries). Each
micro-batch emits the calls that changed; they are stored as a new version and the
gate outcome or report status is derived from the newest version of each call, so a
later attempt replaces an earlier outcome and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.operators.replies import REPLY_FIELDS, gate_questions, validate_reports
from themeweave.streaming.versioned import read_latest, run_stream, write_version

REPLY_SCHEMA = (
    "reply_id bigint, request_id string, call string, attempt int, replied_at timestamp, "
    "reply string, error string"
)
FINAL_SCHEMA = "request_id string, call string, attempt int, replied_at timestamp, reply_id bigint, reply string, error string"


def final_replies_stream(replies: DataFrame) -> DataFrame:
    """Streaming aggregate: the final attempt of every call seen so far."""
    final = replies.groupBy("request_id", "call").agg(F.max(F.struct(*[F.col(c) for c in REPLY_FIELDS])).alias("last"))
    return final.select(
        "request_id",
        "call",
        *[F.col(f"last.{c}").alias(c) for c in ["attempt", "replied_at", "reply_id", "reply", "error"]],
    )


def maintain_final_replies(spark: SparkSession, source: str, output: str, checkpoint: str, until_caught_up: bool = True, files_per_batch: int | None = None):
    """Keep ``output`` holding the final attempt of every call in the ``source`` stream."""
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    final = final_replies_stream(reader.parquet(source))
    writer = final.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_version(batch, output, batch_id)
    )
    return run_stream(writer, checkpoint, until_caught_up)


def current_final_replies(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, FINAL_SCHEMA, ["request_id", "call"])


def gate_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Gate outcome per request from the maintained final replies."""
    return gate_questions(current_final_replies(spark, output))


def report_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Report validation status per request from the maintained final replies."""
    return validate_reports(current_final_replies(spark, output))
