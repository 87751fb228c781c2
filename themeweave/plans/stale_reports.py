"""Finding finished reports whose survey rows a later upload has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.operators.filters import parse_request_filters, request_specs, slice_specs
from themeweave.operators.ranking import running_total_within
from themeweave.operators.replies import validate_reports
from themeweave.sources.uploads import completed_uploads, newest_upload, parse_uploads


def uploads_in_force(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """``request_id, upload_id``: the upload completed last when the request was submitted
    (ties to the greatest id), null if there was none."""
    upload = F.struct("completed_at", "upload_id")
    done = completed_uploads(uploads).select(
        F.col("completed_at").alias("at"), F.lit("").alias("request_id"), "upload_id", upload.alias("upload")
    )
    asked = requests.dropDuplicates(["request_id"]).select(
        F.col("submitted_at").alias("at"), F.concat(F.lit("r"), "request_id").alias("request_id"), F.lit("").alias("upload_id")
    )
    # At the same time uploads come first: their request_id is empty.
    in_order = done.unionByName(asked, allowMissingColumns=True)
    followed = running_total_within(in_order, [], ["at", "request_id", "upload_id"], "upload", "last", how="max")
    return followed.where(F.col("request_id") != "").select(
        F.substring("request_id", 2, 1 << 30).alias("request_id"), F.col("last.upload_id").alias("upload_id")
    )


def _slices(records: DataFrame, specs: DataFrame) -> DataFrame:
    """``spec_id, upload_id, rows, content`` of every slice that holds a record. ``specs``:
    ``spec_id, filters, upload_id``, with each upload that the spec is asked about.

    ``content`` adds up two 60-bit parts of each record's SHA-256 digest, so it is the same for
    the same records in any order and tells repeated ones from single ones.
    """
    columns = [c for c in records.columns if c not in ("upload_id", "row_id")]
    digest = F.sha2(F.to_json(F.array(*columns)), 256)
    parts = [F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)") for at in (1, 16)]
    keyed = records.withColumn("record", F.monotonically_increasing_id()).checkpoint()
    contents = keyed.select("record", "upload_id", parts[0].alias("low"), parts[1].alias("high"))
    return (
        slice_specs(keyed.drop("row_id"), specs, "record", within="upload_id")
        .join(contents, "record")
        .groupBy("spec_id", "upload_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.struct(F.sum("low").alias("low"), F.sum("high").alias("high")).alias("content"))
    )


def stale_reports(requests: DataFrame, replies: DataFrame, uploads: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``request_id, used_upload_id, newest_upload_id, rows_then, rows_now, stale`` for every
    request with a valid report.

    A report is stale when the records that match its filters differ between the upload in
    force when it was asked for and the newest one, whatever their order. Reports asked for
    before the first upload have no rows of their own and are neither stale nor fresh.
    """
    reported = validate_reports(replies).where(F.col("status") == "ok").select("request_id")
    specs = request_specs(parse_request_filters(requests.join(reported, "request_id", "left_semi")))
    newest = newest_upload(uploads).select(F.col("upload_id").alias("newest_upload_id"))
    used = uploads_in_force(requests, uploads).withColumnRenamed("upload_id", "used_upload_id")
    # One row at most.
    asked = specs.join(used, "request_id").join(F.broadcast(newest), how="left").checkpoint()

    either = F.explode(F.array("used_upload_id", "newest_upload_id")).alias("upload_id")
    wanted = asked.select("spec_id", "filters", either).where(F.col("upload_id").isNotNull())
    wanted = wanted.dropDuplicates(["spec_id", "upload_id"]).checkpoint()
    needed = wanted.select("upload_id").distinct()
    records = parse_uploads(uploads.join(needed, "upload_id", "left_semi"), lines, headers)
    slices = _slices(records, wanted).checkpoint()

    def slice_of(upload, name):
        return slices.select("spec_id", F.col("upload_id").alias(upload), F.col("rows").alias(f"rows_{name}"), F.col("content").alias(name))

    both = asked.join(slice_of("used_upload_id", "then"), ["spec_id", "used_upload_id"], "left")
    both = both.join(slice_of("newest_upload_id", "now"), ["spec_id", "newest_upload_id"], "left")
    return both.select(
        "request_id",
        "used_upload_id",
        "newest_upload_id",
        F.when(F.col("used_upload_id").isNotNull(), F.coalesce("rows_then", F.lit(0))).alias("rows_then"),
        F.when(F.col("newest_upload_id").isNotNull(), F.coalesce("rows_now", F.lit(0))).alias("rows_now"),
        F.when(F.col("used_upload_id").isNotNull(), ~F.col("then").eqNullSafe(F.col("now"))).alias("stale"),
    )
