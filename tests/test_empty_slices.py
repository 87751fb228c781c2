"""Explanations of empty slices against a direct reading of the rules."""

import json
import os

import pytest

from themeweave.functions.request_body import parse_body
from themeweave.plans.empty_slices import explain_empty_slices
from themeweave.sources.survey import SURVEY_COLUMNS


def loose(value):
    return value.lower().strip().lstrip("0")


def expected(requests, survey):
    """``{(request_id, clause_no): (column, alone, without, near)}`` row by row."""
    out = {}
    for request_id, body in dict(requests).items():
        _, clauses, status = parse_body(body, frozenset(SURVEY_COLUMNS))
        if status != "ok":
            continue
        met = [[row[c["column"]] is not None and row[c["column"]] in c["values"] for c in clauses] for row in survey]
        if sum(map(all, met)) >= 3:
            continue
        for i, clause in enumerate(clauses):
            wanted = {v for v in clause["values"] if v is not None}
            near = {row[clause["column"]] for row in survey} - wanted - {None}
            out[request_id, i + 1] = (
                clause["column"],
                sum(m[i] for m in met),
                sum(all(m[:i] + m[i + 1 :]) for m in met),
                sorted(v for v in near if loose(v) in {loose(w) for w in wanted}),
            )
    return out


def explained(requests, survey):
    return {(r[0], r[1]): tuple(r[2:]) for r in explain_empty_slices(requests, survey).collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clauses_are_explained(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    requests, survey = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("requests", "responses"))
    # Made-up requests beside the stored ones: misspelt values, clauses that exclude each other.
    place = survey.where("location_id is not null and region is not null").select("location_id", "region").first()
    specs = {
        "zeros": [{"location_id": "000" + place["location_id"]}],
        "case": [{"region": [" " + place["region"].upper() + " ", None], "location_id": place["location_id"]}],
        "twice": [{"region": place["region"]}, {"region": "nowhere"}, {"market": []}],
        "all": [],
    }
    made = spark.createDataFrame([(k, json.dumps({"query": "q", "filters": v})) for k, v in specs.items()], "request_id string, body string")
    requests = requests.select("request_id", "body").unionByName(made)
    want = expected([tuple(r) for r in requests.collect()], [r.asDict() for r in survey.collect()])
    assert want["zeros", 1][3] and want["case", 1][3] and len({k[0] for k in want}) >= 3
    assert explained(requests, survey) == want


def never_copied_for_filters(table):
    plan = table._jdf.queryExecution().executedPlan().toString()
    return "bitmap_construct_agg" in plan and "bitmap_or_agg" not in plan and "bitmap_and_agg" not in plan
