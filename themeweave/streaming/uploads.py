"""Landing survey uploads continuously as they complete.

Upload sessions and export lines are read as one stream. Each micro-batch logs its
arrivals and re-lands every completed upload it touched (its completion arrived, or
lines of an already completed upload arrived late) from all lines logged for it; the
landed rows are stored as that upload's newest version. Readers take each upload's
newest version, so the result after all input equals parsing every completed upload
once, however the arrivals were batched or the job restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.sources.uploads import parse_uploads
from themeweave.streaming.versioned import read_all, read_latest, run_stream, write_version

UPLOAD_SCHEMA = (
    "upload_id string, file_name string, dialect string, initiated_at timestamp, "
    "completed_at timestamp, part_count int"
)
LINE_SCHEMA = "upload_id string, line_no bigint, line string"
_UPLOAD_COLS = ["file_name", "dialect", "initiated_at", "completed_at", "part_count"]
_LINE_COLS = ["line_no", "line"]


def _arrivals(spark, uploads_source, lines_source, files_per_batch):
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else r

    up_types = dict(c.strip().split(" ") for c in UPLOAD_SCHEMA.split(","))
    line_types = dict(c.strip().split(" ") for c in LINE_SCHEMA.split(","))
    sessions = reader(UPLOAD_SCHEMA).parquet(uploads_source).select(
        F.lit("upload").alias("kind"), "upload_id", *_UPLOAD_COLS, *[F.lit(None).cast(line_types[c]).alias(c) for c in _LINE_COLS]
    )
    lines = reader(LINE_SCHEMA).parquet(lines_source).select(
        F.lit("line").alias("kind"), "upload_id", *[F.lit(None).cast(up_types[c]).alias(c) for c in _UPLOAD_COLS], *_LINE_COLS
    )
    return sessions.unionByName(lines)


def land_uploads_continuously(
    spark: SparkSession,
    uploads_source: str,
    lines_source: str,
    headers: DataFrame,
    output: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_batch: int | None = None,
):
    """Maintain one survey version per completed upload under ``output``."""
    logs = {name: f"{output.rstrip('/')}/{name}" for name in ("uploads", "lines", "landed")}

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_version(batch.where(F.col("kind") == "upload").select("upload_id", *_UPLOAD_COLS), logs["uploads"], batch_id)
        write_version(batch.where(F.col("kind") == "line").select("upload_id", *_LINE_COLS), logs["lines"], batch_id)
        touched = batch.select("upload_id").distinct()
        sessions = read_all(spark, logs["uploads"], UPLOAD_SCHEMA).drop("batch").join(touched, "upload_id", "left_semi")
        lines = read_all(spark, logs["lines"], LINE_SCHEMA).drop("batch").join(touched, "upload_id", "left_semi")
        landed = parse_uploads(sessions.dropDuplicates(["upload_id"]), lines, headers)
        write_version(landed, logs["landed"], batch_id)
        batch.unpersist()

    writer = _arrivals(spark, uploads_source, lines_source, files_per_batch).writeStream.foreachBatch(run)
    return run_stream(writer, checkpoint, until_caught_up)


def current_surveys(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    """Each landed upload's newest survey version."""
    schema = "upload_id string, row_id bigint, " + ", ".join(f"{c} string" for c in columns)
    return read_latest(spark, f"{output.rstrip('/')}/landed", schema, ["upload_id"])
