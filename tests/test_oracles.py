"""Each job against its plain DuckDB statement on the sf0.01 tables."""

import glob
import os

import duckdb
import pytest

from themeweave import jobs
from themeweave.oracle_sql import ORACLES

from .helpers import frames_equal

KEYS = {
    "fill_comments": ["row_id"],
    "combine_comments": ["row_id"],
    "filter_equals": ["row_id"],
    "filter_in": ["row_id"],
    "apply_filters": ["row_id"],
    "dedupe_rows": ["row_id"],
    "render_rows": ["row_id"],
    "register_survey": ["position"],
    "normalize_headers_literal": ["position"],
    "latest_model_replies": ["request_id", "call"],
    "gate_questions": ["request_id"],
    "validate_reports": ["request_id"],
    "standardize_vectors": ["vec_id"],
    "cosine_neighbors": ["src", "dst"],
    "dbscan_embeddings": ["vec_id"],
    "cluster_sizes": ["cluster"],
    "cluster_representatives": ["cluster"],
    "number_evidence": ["evidence_no"],
    "embed_comments_hashed": ["row_id"],
    "standardize_comment_vectors": ["row_id"],
    "response_neighbor_counts": ["row_id"],
    "cluster_survey": ["row_id"],
    "theme_evidence": ["evidence_no"],
    "theme_evidence_all": ["evidence_no"],
    "survey_view_evidence": ["evidence_no"],
    "survey_view_clusters": ["row_id"],
    "render_evidence": ["evidence_no"],
    "write_survey_csv": ["row_id"],
    "normalize_headers": ["upload_id", "position"],
    "parse_escaped_lines": ["upload_id", "line_no"],
}
JSON_COLS = {"render_rows": ["row_json"], "render_evidence": ["row_json"]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, duck, folder, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck.execute(ORACLES[name]).df()
    want = want[list(got.columns)] if set(got.columns) <= set(want.columns) else want
    frames_equal(got, want, KEYS[name], JSON_COLS.get(name, ()))
