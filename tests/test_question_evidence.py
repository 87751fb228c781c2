"""Evidence for questions against a plain ranking in Python."""

import json
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from themeweave import jobs
from themeweave.functions.comments import MISSING_TOKENS
from themeweave.plans import question_evidence as ranking
from themeweave.plans.question_evidence import question_evidence
from themeweave.sources.survey import SURVEY_COLUMNS, survey_schema


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def expected(requests, survey, slices, places=10):
    """``slices``: the row ids of each request that has enough rows."""
    comments = [c for c in SURVEY_COLUMNS if c.startswith("comment_")]
    counts, first = {}, {}
    for row in sorted(survey, key=lambda r: r["row_id"]):
        filled = ["" if row[c] in MISSING_TOKENS or row[c] is None else row[c] for c in comments]
        counts[row["row_id"]] = Counter(words_of(" ".join(filled)))
        first.setdefault(tuple(row[c] for c in SURVEY_COLUMNS), row["row_id"])
    holding = Counter(w for c in counts.values() for w in c)
    total, mean = len(survey), sum(sum(c.values()) for c in counts.values()) / len(survey)
    ranked = set(first.values())
    out = {}
    for request, question in requests.items():
        scores = []
        for row in slices.get(request, set()) & ranked:
            found, length = counts[row], sum(counts[row].values())
            score = 0.0
            for word in set(words_of(question)) & set(found):
                n, f = holding[word], found[word]
                score += math.log(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)
            if score > 0:
                scores.append((-round(score, 9), row))
        for place, (score, row) in enumerate(sorted(scores)[:places], 1):
            out[request, place] = (row, -score)
    return out


def compare(found, wanted):
    got = {(r["request_id"], r["place"]): (r["row_id"], r["relevance"]) for r in found}
    assert len(got) == len(found) and got.keys() == wanted.keys()
    assert all(abs(got[k][1] - wanted[k][1]) < 1e-8 for k in wanted)
    assert all(got[k][0] == wanted[k][0] for k in wanted)


def test_made_up_questions(spark):
    # Made-up answers and questions.
    said = ["Pay is low, pay!", "PAY", "low staffing", None, "n/a", "pay is low, pay!", "", "équipe formidable", "staffing staffing staffing"]
    rows = [[i] + [None] * 34 for i in range(2 * len(said))]
    for i, row in enumerate(rows):
        row[1 + SURVEY_COLUMNS.index("market")] = "A" if i % 3 else "B"
        row[1 + SURVEY_COLUMNS.index("comment_reason_to_leave")] = said[i % len(said)]
    survey = spark.createDataFrame(rows, survey_schema())
    asked = {
        "all": ("What about pay, Pay and staffing?", []),
        "all again": ("staffing about PAY what and", []),
        "some": ("Équipe? low", [{"market": "A"}]),
        "none": ("low pay", [{"market": "C"}]),
        "mute": ("?!", []),
        "null": (None, []),
    }
    bodies = [(k, json.dumps({"query": q, "filters": f})) for k, (q, f) in asked.items()] * 2
    requests = spark.createDataFrame(bodies, "request_id string, body string")
    slices = {"all": set(range(18)), "all again": set(range(18)), "some": {i for i in range(18) if i % 3}}
    found = question_evidence(requests, survey, 4).collect()
    compare(found, expected({k: asked[k][0] for k in slices}, survey.collect(), slices, 4))
    assert {r["request_id"] for r in found} == set(slices)
    assert question_evidence(requests, survey.limit(0)).collect() == []


def test_all_requests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    survey = spark.read.parquet(f"{folder}/responses.parquet")
    slices = defaultdict(set)
    for row in jobs.slice_requests(spark, folder).collect():
        slices[row["request_id"]].add(row["row_id"])
    slices = {k: rows for k, rows in slices.items() if len(rows) >= 3}
    asked = {r["request_id"]: r["question"] for r in jobs.parse_request_filters(spark, folder).collect() if r["question"] is not None}
    compare(jobs.question_evidence(spark, folder).collect(), expected(asked, survey.collect(), slices))


def test_sheets_in_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MOST_SHEETS", 7)
    # Made-up answers; filters may name a comment too.
    survey = spark.createDataFrame([[i] + [None] * 34 for i in range(60)], survey_schema()).withColumns({
        "market": F.when(F.col("row_id") % 3 > 0, "A"), "id": F.col("row_id").cast("string"),
        "comment_burnout_reason": F.when(F.col("row_id") % 2 > 0, "low pay").otherwise("pay"),
    })
    asked = {"all": [], "paid": [{"market": "A", "comment_burnout_reason": "pay"}]}
    bodies = [(k, json.dumps({"query": "low pay", "filters": f})) for k, f in asked.items()]
    slices = {"all": set(range(60)), "paid": {i for i in range(60) if i % 3 and i % 2 == 0}}
    requests = spark.createDataFrame(bodies, "request_id string, body string")
    compare(question_evidence(requests, survey).collect(), expected(dict.fromkeys(asked, "low pay"), survey.collect(), slices))
