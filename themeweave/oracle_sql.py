"""DuckDB statements of what the jobs in ``themeweave.jobs`` return.

Each constant is a query over the input tables registered as views under their own
names; the tests run it beside the Spark job on the same folder and compare results.
They restate the definitions plainly (all pairs, recursive reachability), which is
only practical on small tables.
"""

from __future__ import annotations

from themeweave.functions.comments import MISSING_TOKENS

COMMENTS = [
    "comment_reason_to_stay",
    "comment_reason_to_leave",
    "comment_well_being_at_work",
    "comment_well_being_outside_work",
    "comment_burnout_reason",
    "comment_burnout_improvement",
    "comment_what_is_important_for_us_to_know",
]
SURVEY = [
    "id", "hl1", "hl2", "hl3", "hl4", "hl5", "hl6", "hl7", "hl8", "hl9", "hl10", "hl11",
    "market", "region", "location", "location_id", "job_family_group_code", "job_sub_family",
    "gender", "ethnicity", "tenure_bands", "engagement_survey_participant_type",
    "nursing_satisfaction_magnet_survey_participant", "coe1", "coe2", "coe3", "coe4",
] + COMMENTS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _filled(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} IN ({_TOKENS}) THEN '' ELSE {column} END"


FILL_COMMENTS_SQL = "SELECT row_id, " + ", ".join(f"{_filled(c)} AS {c}" for c in COMMENTS) + " FROM responses"

COMBINE_COMMENTS_SQL = (
    "SELECT row_id, concat_ws(' ', " + ", ".join(_filled(c) for c in COMMENTS) + ") AS document FROM responses"
)

FILTER_EQUALS_SQL = "SELECT row_id FROM responses WHERE market = 'Lakeshore'"

FILTER_IN_SQL = "SELECT row_id, region FROM responses WHERE region IN ('North', 'East', 'Nowhere')"

APPLY_FILTERS_SQL = """SELECT row_id FROM responses
WHERE market IN ('Lakeshore', 'Tidewater') AND job_family_group_code = 'NUR'
  AND tenure_bands IN ('1-2 years', '3-5 years')"""

DEDUPE_ROWS_SQL = (
    "SELECT min(row_id) AS row_id, "
    + ", ".join(SURVEY)
    + ", count(*) AS copies FROM responses GROUP BY "
    + ", ".join(SURVEY)
)

RENDER_ROWS_SQL = (
    "SELECT row_id, json_object(" + ", ".join(f"'{c}', {c}" for c in SURVEY) + ")::VARCHAR AS row_json FROM responses"
)

REGISTER_SURVEY_SQL = """SELECT position,
  trim(regexp_replace(lower(header), '[^a-z0-9]+', '_', 'g'), '_') AS column_name,
  'string' AS data_type, starts_with(header, 'Comment:') AS is_comment
FROM survey_headers"""

NORMALIZE_HEADERS_LITERAL_SQL = """SELECT position,
  replace(replace(lower(header), ' ', '_'), ':', '_') AS column_name FROM survey_headers"""

LATEST_MODEL_REPLIES_SQL = """SELECT request_id, call, attempt, replied_at, reply, error
FROM (SELECT DISTINCT * FROM model_replies)
QUALIFY row_number() OVER (PARTITION BY request_id, call ORDER BY attempt DESC) = 1"""

# White space at both ends of a reply, Unicode spaces included.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_FINAL = f"""final AS (
  SELECT request_id, call, reply, error FROM (SELECT DISTINCT * FROM model_replies)
  QUALIFY row_number() OVER (PARTITION BY request_id, call ORDER BY attempt DESC) = 1),
stripped AS (
  SELECT request_id, call, reply, error,
         regexp_replace(reply, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM final)"""

GATE_QUESTIONS_SQL = f"""WITH {_FINAL}
SELECT request_id, s AS gate_reply,
  CASE WHEN error IS NOT NULL THEN 'model_error' WHEN s = 'Invalid' THEN 'rejected' ELSE 'accepted' END AS outcome
FROM stripped WHERE call = 'gate'"""

VALIDATE_REPORTS_SQL = f"""WITH {_FINAL}
SELECT request_id,
  CASE WHEN error IS NOT NULL THEN 'model_error'
       WHEN reply IS NULL OR NOT coalesce(json_valid(s), false) OR s = '' THEN 'invalid_json'
       WHEN json_type(s::JSON) = 'OBJECT' AND json_exists(s, '$.insights') AND json_exists(s, '$.summary')
         THEN 'ok' ELSE 'invalid_structure' END AS status
FROM stripped WHERE call = 'report'"""


def _embedding_scaled(dims: int = 64) -> str:
    return f"""valid AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = {dims}
    AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
x AS (SELECT vec_id AS id, generate_subscripts(embedding, 1) AS d, unnest(embedding)::DOUBLE AS x FROM valid),
m AS (SELECT d, avg(x) AS mu, stddev_pop(x) AS sd FROM x GROUP BY d),
z AS (SELECT id, list(CASE WHEN sd < 1e-12 THEN 0 ELSE (x - mu) / sd END ORDER BY d) AS v
      FROM x JOIN m USING (d) GROUP BY id)"""


def _connected(eps: float, rows: str = "z") -> str:
    """Labels ``(id, cluster)`` for min_samples 2 by recursive reachability."""
    return f"""e AS (SELECT a.id AS src, b.id AS dst FROM {rows} a JOIN {rows} b ON a.id <> b.id
      WHERE list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0
        AND 1 - list_cosine_similarity(a.v, b.v) <= {eps}),
r(id, root) AS (SELECT src, src FROM e UNION SELECT e.dst, r.root FROM r JOIN e ON e.src = r.id),
c AS (SELECT id, dense_rank() OVER (ORDER BY min(root)) - 1 AS cluster FROM r GROUP BY id),
labels AS (SELECT {rows}.id, coalesce(c.cluster, -1) AS cluster FROM {rows} LEFT JOIN c USING (id))"""


STANDARDIZE_VECTORS_SQL = f"WITH RECURSIVE {_embedding_scaled()} SELECT id AS vec_id, v AS scaled FROM z"

COSINE_NEIGHBORS_SQL = f"""WITH RECURSIVE {_embedding_scaled()}
SELECT a.id AS src, b.id AS dst, 1 - list_cosine_similarity(a.v, b.v) AS distance
FROM z a JOIN z b ON a.id < b.id
WHERE list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0
  AND 1 - list_cosine_similarity(a.v, b.v) <= 0.6"""

DBSCAN_EMBEDDINGS_SQL = f"""WITH RECURSIVE {_embedding_scaled()}, {_connected(0.6)}
SELECT id AS vec_id, cluster FROM labels"""

CLUSTER_SIZES_SQL = f"""WITH RECURSIVE {_embedding_scaled()}, {_connected(0.6)}
SELECT cluster, min(id) AS first_vec_id, count(*) AS size FROM labels WHERE cluster >= 0 GROUP BY cluster"""

CLUSTER_REPRESENTATIVES_SQL = f"""WITH RECURSIVE {_embedding_scaled()}, {_connected(0.6)}
SELECT cluster, min(id) AS vec_id, arg_min(label, id) AS label
FROM labels JOIN embeddings ON embeddings.vec_id = labels.id WHERE cluster >= 0 GROUP BY cluster"""

NUMBER_EVIDENCE_SQL = f"""WITH RECURSIVE {_embedding_scaled()}, {_connected(0.6)},
sized AS (SELECT cluster, count(*) AS n FROM labels WHERE cluster >= 0 GROUP BY cluster),
cand AS (
  SELECT 0 AS section, l.cluster, l.id, 1 AS cluster_size FROM labels l WHERE l.cluster = -1
  UNION ALL
  SELECT 1, s.cluster, (SELECT min(id) FROM labels l WHERE l.cluster = s.cluster), s.n FROM sized s),
withrow AS (SELECT cand.*, e.embedding, e.label FROM cand JOIN embeddings e ON e.vec_id = cand.id),
kept AS (SELECT arg_min(section, (section, cluster, id)) AS section, arg_min(cluster, (section, cluster, id)) AS cluster,
                arg_min(id, (section, cluster, id)) AS id, arg_min(cluster_size, (section, cluster, id)) AS cluster_size
         FROM withrow GROUP BY embedding, label)
SELECT row_number() OVER (ORDER BY section, cluster, id) AS evidence_no, id AS vec_id, cluster, cluster_size FROM kept"""


def _hashed(source: str = "responses", where: str = "TRUE") -> str:
    """Hashed vectors ``hv(id, v)`` (unit length) of the documents of ``source`` rows."""
    doc = "concat_ws(' ', " + ", ".join(_filled(c) for c in COMMENTS) + ")"
    return f"""docs AS (SELECT row_id AS id, {doc} AS document FROM {source} WHERE {where}),
toks AS (SELECT id, unnest(string_split(lower(document), ' ')) AS t FROM docs),
hashed AS (SELECT id, ('0x' || substr(md5(t), 1, 8))::BIGINT AS h FROM toks WHERE t <> ''),
cells AS (SELECT id, (h % 384)::INT AS d, sum(CASE WHEN h < 2147483648 THEN 1.0 ELSE -1.0 END) AS c
          FROM hashed GROUP BY id, d),
norms AS (SELECT id, sqrt(sum(c * c)) AS nrm FROM cells GROUP BY id),
grid AS (SELECT docs.id, r.range::INT AS d FROM docs CROSS JOIN range(384) r),
dense AS (SELECT grid.id, grid.d, coalesce(cells.c / nullif(norms.nrm, 0), 0.0) AS x
          FROM grid LEFT JOIN cells USING (id, d) LEFT JOIN norms USING (id)),
hv AS (SELECT id, list(x ORDER BY d) AS v FROM dense GROUP BY id),
hm AS (SELECT d, avg(x) AS mu, stddev_pop(x) AS sd FROM dense GROUP BY d),
z AS (SELECT id, list(CASE WHEN sd < 1e-12 THEN 0 ELSE (x - mu) / sd END ORDER BY d) AS v
      FROM dense JOIN hm USING (d) GROUP BY id)"""


EMBED_COMMENTS_HASHED_SQL = f"WITH RECURSIVE {_hashed()} SELECT id AS row_id, v AS vector FROM hv"

STANDARDIZE_COMMENT_VECTORS_SQL = f"WITH RECURSIVE {_hashed()} SELECT id AS row_id, v AS scaled FROM z"

RESPONSE_NEIGHBOR_COUNTS_SQL = f"""WITH RECURSIVE {_hashed()}
SELECT a.id AS row_id, count(b.id) AS neighbors FROM z a LEFT JOIN z b
  ON a.id <> b.id AND list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0
 AND 1 - list_cosine_similarity(a.v, b.v) <= 0.5
GROUP BY a.id"""

CLUSTER_SURVEY_SQL = f"""WITH RECURSIVE {_hashed()}, {_connected(0.5)}
SELECT id AS row_id, cluster, cluster = -1 AS is_unique FROM labels"""


def _evidence_ctes(source: str, content: list[str]) -> str:
    cols = ", ".join(content)
    scols = ", ".join(f"s.{c}" for c in content)
    return f"""sized AS (SELECT cluster, count(*) AS n, min(id) AS first FROM labels WHERE cluster >= 0 GROUP BY cluster),
cand AS (SELECT 0 AS section, cluster, id AS rid, 1 AS cluster_size FROM labels WHERE cluster = -1
         UNION ALL SELECT 1, cluster, first, n FROM sized),
withrow AS (SELECT cand.*, {scols} FROM cand JOIN {source} s ON s.row_id = cand.rid),
kept AS (SELECT min((section, cluster, rid, cluster_size)) AS p FROM withrow GROUP BY {cols}),
ev AS (SELECT row_number() OVER (ORDER BY p[1], p[2], p[3]) AS evidence_no, p[3] AS row_id, p[2] AS cluster,
              p[4] AS cluster_size FROM kept)"""


def _evidence(source: str, content: list[str]) -> str:
    return _evidence_ctes(source, content) + "\nSELECT * FROM ev"


_FLAGSHIP_WHERE = "market IN ('Lakeshore', 'Tidewater') AND job_family_group_code = 'NUR'"

THEME_EVIDENCE_SQL = f"""WITH RECURSIVE {_hashed(where=_FLAGSHIP_WHERE)}, {_connected(0.5)}, {_evidence('responses', SURVEY)}"""

THEME_EVIDENCE_ALL_SQL = f"""WITH RECURSIVE {_hashed()}, {_connected(0.5)}, {_evidence('responses', SURVEY)}"""

SURVEY_VIEW = """survey_view AS (
  SELECT doc_id AS row_id, CAST(doc_id AS VARCHAR) AS id, c_mktsegment AS market, r_name AS region,
         n_name AS location, source AS hl1, lang AS hl2,
         nullif(substr(body,   1, 80), '') AS comment_reason_to_stay,
         nullif(substr(body,  81, 80), '') AS comment_reason_to_leave,
         nullif(substr(body, 161, 80), '') AS comment_well_being_at_work,
         nullif(substr(body, 241, 80), '') AS comment_well_being_outside_work,
         nullif(substr(body, 321, 80), '') AS comment_burnout_reason,
         nullif(substr(body, 401, 80), '') AS comment_burnout_improvement,
         nullif(substr(body, 481, 80), '') AS comment_what_is_important_for_us_to_know
  FROM (SELECT doc_id, source, lang,
               CASE WHEN doc_id % 47 <> 46 THEN replace(text, chr(10), ' ') END AS body FROM documents) d
  JOIN customer ON c_custkey = doc_id
  JOIN nation ON n_nationkey = c_nationkey
  JOIN region ON r_regionkey = n_regionkey)"""

_VIEW_CONTENT = ["id", "market", "region", "location", "hl1", "hl2"] + COMMENTS

SURVEY_VIEW_EVIDENCE_SQL = f"""WITH RECURSIVE {SURVEY_VIEW},
{_hashed('survey_view', "region IN ('AMERICA', 'ASIA', 'EUROPE') AND hl2 = 'en'")}, {_connected(0.5)},
{_evidence('survey_view', _VIEW_CONTENT)}"""

SURVEY_VIEW_CLUSTERS_SQL = f"""WITH RECURSIVE {SURVEY_VIEW}, {_hashed('survey_view')}, {_connected(0.5)}
SELECT id AS row_id, cluster FROM labels"""

RENDER_EVIDENCE_SQL = f"""WITH RECURSIVE {_hashed(where=_FLAGSHIP_WHERE)}, {_connected(0.5)},
{_evidence_ctes('responses', SURVEY)}
SELECT ev.evidence_no, ev.row_id, json_object({', '.join(f"'{c}', r.{c}" for c in SURVEY)})::VARCHAR AS row_json
FROM ev JOIN responses r ON r.row_id = ev.row_id"""

WRITE_SURVEY_CSV_SQL = "SELECT * FROM responses"

ORACLES = {
    "fill_comments": FILL_COMMENTS_SQL,
    "combine_comments": COMBINE_COMMENTS_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "filter_in": FILTER_IN_SQL,
    "apply_filters": APPLY_FILTERS_SQL,
    "dedupe_rows": DEDUPE_ROWS_SQL,
    "render_rows": RENDER_ROWS_SQL,
    "register_survey": REGISTER_SURVEY_SQL,
    "normalize_headers_literal": NORMALIZE_HEADERS_LITERAL_SQL,
    "latest_model_replies": LATEST_MODEL_REPLIES_SQL,
    "gate_questions": GATE_QUESTIONS_SQL,
    "validate_reports": VALIDATE_REPORTS_SQL,
    "standardize_vectors": STANDARDIZE_VECTORS_SQL,
    "cosine_neighbors": COSINE_NEIGHBORS_SQL,
    "dbscan_embeddings": DBSCAN_EMBEDDINGS_SQL,
    "cluster_sizes": CLUSTER_SIZES_SQL,
    "cluster_representatives": CLUSTER_REPRESENTATIVES_SQL,
    "number_evidence": NUMBER_EVIDENCE_SQL,
    "embed_comments_hashed": EMBED_COMMENTS_HASHED_SQL,
    "standardize_comment_vectors": STANDARDIZE_COMMENT_VECTORS_SQL,
    "response_neighbor_counts": RESPONSE_NEIGHBOR_COUNTS_SQL,
    "cluster_survey": CLUSTER_SURVEY_SQL,
    "theme_evidence": THEME_EVIDENCE_SQL,
    "theme_evidence_all": THEME_EVIDENCE_ALL_SQL,
    "survey_view_evidence": SURVEY_VIEW_EVIDENCE_SQL,
    "survey_view_clusters": SURVEY_VIEW_CLUSTERS_SQL,
    "render_evidence": RENDER_EVIDENCE_SQL,
    "write_survey_csv": WRITE_SURVEY_CSV_SQL,
}

_NAME = "trim(regexp_replace(lower({0}), '[^a-z0-9]+', '_', 'g'), '_')"

NORMALIZE_HEADERS_SQL = f"""WITH first AS (
  SELECT DISTINCT upload_id,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS line
  FROM export_lines WHERE line_no = 0 AND upload_id IN (SELECT upload_id FROM uploads)),
cells AS (SELECT upload_id, unnest(string_split(line, ',')) AS field,
                 generate_subscripts(string_split(line, ','), 1) AS position FROM first)
SELECT c.upload_id, c.position::INT AS position, {_NAME.format('c.field')} AS column_name,
       coalesce({_NAME.format('c.field')} = {_NAME.format('h.header')}, false) AS matches
FROM cells c LEFT JOIN survey_headers h ON h.position = c.position"""

PARSE_ESCAPED_LINES_SQL = r"""WITH lines AS (
  SELECT DISTINCT e.upload_id, e.line_no, regexp_replace(e.line, chr(13) || '$', '') AS line
  FROM export_lines e JOIN uploads u USING (upload_id)
  WHERE u.dialect = 'escaped' AND e.line_no > 0),
closed AS (SELECT upload_id, line_no,
                  regexp_replace(line, '^((?:[^\\]|\\.)*)\\$', '\1\\\\') AS line
           FROM lines WHERE line <> '')
SELECT upload_id, line_no,
       list_transform(regexp_extract_all(line || ',', '((?:[^,\\]|\\.)*),', 1),
                      lambda f: CASE WHEN f = '\N' THEN NULL ELSE regexp_replace(f, '\\(.)', '\1', 'g') END) AS fields
FROM closed"""

ORACLES["normalize_headers"] = NORMALIZE_HEADERS_SQL
ORACLES["parse_escaped_lines"] = PARSE_ESCAPED_LINES_SQL
