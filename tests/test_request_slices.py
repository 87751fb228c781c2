"""Requests answered together give what each gives alone."""

import os

from themeweave.operators.filters import apply_filters, parse_request_filters, slice_specs
from themeweave.plans.survey_themes import theme_evidence


def test_specs_match_only_rows_of_their_own_part(spark):
    rows = [(i, "ab"[i % 2], "North" if i < 6 else "South") for i in range(8)]
    survey = spark.createDataFrame(rows, "row_id long, upload_id string, region string")
    north = [("region", ["North"])]
    specs = [(1, north, "a"), (2, north, "a"), (2, north, "b"), (3, [], "b"), (4, north, "c")]
    specs = spark.createDataFrame(specs, "spec_id long, filters array<struct<column:string,values:array<string>>>, upload_id string")
    found = sorted(tuple(r) for r in slice_specs(survey, specs, within="upload_id").collect())
    assert found == [(1, 0), (1, 2), (1, 4), *[(2, i) for i in range(6)], *[(3, i) for i in (1, 3, 5, 7)]]
