"""Stale reports against a plain comparison of slices in Python."""

from collections import Counter

from themeweave import jobs
from themeweave.plans.stale_reports import stale_reports
from themeweave.sources.survey import SURVEY_COLUMNS


def expected(parsed, submitted, reported, uploads, records):
    """``records``: the rows of each upload, as dictionaries."""
    done = sorted((u["completed_at"], u["upload_id"]) for u in uploads if u["completed_at"] is not None)
    newest = done[-1][1] if done else None

    def rows(upload, filters):
        matching = [r for r in records.get(upload, []) if all(r[f["column"]] is not None and r[f["column"]] in f["values"] for f in filters)]
        return Counter(tuple(r[c] for c in SURVEY_COLUMNS) for r in matching)

    out = {}
    for request in parsed:
        key = request["request_id"]
        if request["filter_status"] != "ok" or key not in reported:
            continue
        before = [upload for at, upload in done if at <= submitted[key]]
        used = before[-1] if before else None
        then, now = rows(used, request["filters"]), rows(newest, request["filters"])
        out[key] = (used, newest, then.total() if used else None, now.total() if newest else None, then != now if used else None)
    return out


def check(spark, folder, uploads):
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("requests", "model_replies", "export_lines", "survey_headers")}
    records = {}
    for row in jobs.parse_all_uploads(spark, folder).collect():
        records.setdefault(row["upload_id"], []).append(row.asDict())
    reported = {r["request_id"] for r in jobs.validate_reports(spark, folder).collect() if r["status"] == "ok"}
    submitted = {r["request_id"]: r["submitted_at"] for r in tables["requests"].collect()}
    wanted = expected(jobs.parse_request_filters(spark, folder).collect(), submitted, reported, uploads.collect(), records)
    found = stale_reports(tables["requests"], tables["model_replies"], uploads, tables["export_lines"], tables["survey_headers"]).collect()
    assert len(found) == len(wanted) > 0
    assert {r["request_id"]: tuple(r)[1:] for r in found} == wanted
    return {row[-1] for row in wanted.values()}


def test_uploads_between_question_and_now(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    uploads = spark.read.parquet(f"{folder}/uploads.parquet")
    assert True in check(spark, folder, uploads)


def test_no_completed_upload(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    uploads = spark.read.parquet(f"{folder}/uploads.parquet")
    assert check(spark, folder, uploads.where("completed_at is null")) == {None}
