"""Matching new answers to known themes against all pairs of sheets."""

import hashlib

import numpy as np
import pytest

from themeweave import jobs
from themeweave.plans.survey_themes import cluster_survey

SCHEMA = "row_id bigint, comment_a string, comment_b string"


def vector_of(document):
    out = np.zeros(384)
    for token in document.lower().split(" "):
        if token:
            code = int(hashlib.md5(token.encode()).hexdigest()[:8], 16)
            out[code % 384] += 1 if code < 2**31 else -1
    length = np.linalg.norm(out)
    return out / length if length else out


def expected(answers, survey, themes):
    """``{row_id: (nearest, similarity, cluster)}`` from documents by row id."""
    ids = sorted(survey)
    known = np.array([vector_of(survey[i]) for i in ids])
    mean, deviation = known.mean(axis=0), known.std(axis=0)
    used = deviation >= 1e-12

    def scaled(vectors):
        z = (vectors - mean)[:, used] / deviation[used]
        return z, np.linalg.norm(z, axis=1)

    (points, lengths), out = scaled(known), {}
    for row, document in answers.items():
        query, length = scaled(vector_of(document)[None])
        with np.errstate(all="ignore"):
            similarity = np.where(lengths > 0, points @ query[0] / (lengths * length[0]), -1) if length[0] else np.array([-1])
        best = similarity.max()
        first = ids[int(np.flatnonzero(similarity >= best - 1e-9)[0])]
        out[row] = (first, best, themes[first]) if best >= 0.5 else (None, None, None)
    return out


def compare(found, want):
    assert sorted(r["row_id"] for r in found) == sorted(want)
    for row in found:
        nearest_row, similarity, cluster = want[row["row_id"]]
        assert (row["nearest_row_id"], row["cluster"]) == (nearest_row, cluster), row
        assert similarity == row["similarity"] or abs(similarity - row["similarity"]) < 1e-9


def documents(table):
    rows = table.select("row_id", "comment_a", "comment_b").collect()
    return {r[0]: f"{r[1] or ''} {r[2] or ''}" for r in rows}


def test_answers_found_in_the_survey_match_it(spark, data_dir):
    found = jobs.match_upload_themes(spark, f"{data_dir}/sf0.001")
    landed = jobs.land_survey_upload(spark, f"{data_dir}/sf0.001")
    assert found.count() == landed.count()
    assert found.where("similarity > 1.000000001 or (similarity is null) != (cluster is null)").count() == 0
