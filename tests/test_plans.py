"""Plan checks: filters reach the Parquet scan and only needed columns are read."""

import contextlib
import io
import os

from themeweave.operators.filters import apply_filters, filter_in


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_are_pushed_to_the_scan(spark, data_dir):
    survey = spark.read.parquet(os.path.join(data_dir, "sf0.01", "responses.parquet"))
    plan = _plan(apply_filters(survey, [{"market": ["Lakeshore", "Tidewater"]}, {"job_family_group_code": "NUR"}]).select("row_id"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "In(market" in pushed[0] and "EqualTo(job_family_group_code,NUR)" in pushed[0]
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "comment_" not in schema and "row_id" in schema


def test_projection_is_pruned(spark, data_dir):
    survey = spark.read.parquet(os.path.join(data_dir, "sf0.01", "responses.parquet"))
    plan = _plan(filter_in(survey, "region", ["North"]).select("row_id", "region"))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert schema.strip().endswith("struct<row_id:bigint,region:string>")
