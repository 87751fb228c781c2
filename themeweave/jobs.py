"""Ready-to-run jobs: each reads the named tables from a folder and returns its result.

Every function takes ``(spark, folder)``; the folder holds one ``<table>.parquet`` per
table. Fixed parameters (the example filter specifications and radii) are module
constants so a reader sees what each report computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.functions.comments import combine_comments as _combine
from themeweave.functions.comments import fill_comments as _fill
from themeweave.functions.headers import normalize_header_literal
from themeweave.functions.rendering import row_json
from themeweave.operators import dedupe as _dedupe
from themeweave.operators import filters as _filters
from themeweave.operators import replies as _replies
from themeweave.plans import anonymous_survey as _anonymous
from themeweave.plans import comment_sentiment as _sentiment
from themeweave.plans import common_comments as _common
from themeweave.plans import embedding_jobs as _emb
from themeweave.plans import empty_slices as _empty
from themeweave.plans import evidence_check as _evidence
from themeweave.plans import question_evidence as _questions
from themeweave.plans import requests as _requests
from themeweave.plans import service_report as _service
from themeweave.plans import stale_reports as _stale
from themeweave.plans import survey_themes as _themes
from themeweave.plans import theme_profiles as _profiles
from themeweave.plans import unified_attributes as _unified
from themeweave.plans import theme_trends as _trends
from themeweave.plans import upload_themes as _matches
from themeweave.plans import vector_store as _vectors
from themeweave.session import keyed_path, require_checkpoint_dir, scratch_path
from themeweave.sources import csv_export as _csv
from themeweave.sources import quarantine as _quarantine
from themeweave.sources import survey as _survey
from themeweave.sources import uploads as _uploads
from themeweave.sources.keyed import new_result_path, read_keyed, stored_result, write_keyed
from themeweave.sources.tables import read_table, stream_path

# The flagship slice: two markets, nursing job family.
FLAGSHIP_SPEC = [{"market": ["Lakeshore", "Tidewater"]}, {"job_family_group_code": "NUR"}]
# A three-clause specification: two markets, nursing, two tenure bands.
EXAMPLE_SPEC = [
    {"market": ["Lakeshore", "Tidewater"]},
    {"job_family_group_code": "NUR", "tenure_bands": ["1-2 years", "3-5 years"]},
]
EXAMPLE_MARKET = "Lakeshore"
EXAMPLE_REGIONS = ["North", "East", "Nowhere"]
# The survey view's flagship slice: English documents of three regions.
VIEW_SPEC = [{"region": ["AMERICA", "ASIA", "EUROPE"]}, {"hl2": "en"}]
# The name under which the landed survey is registered.
SURVEY_TABLE = "feedback_survey"
# Radii for the shared embedding table, whose vectors are farther apart.
EMBEDDING_EPS = 0.6
BORDER_EPS = 0.65
BORDER_MIN_SAMPLES = 3


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    require_checkpoint_dir(spark)
    return read_table(spark, folder, name)


def _stored(spark: SparkSession, df: DataFrame, key: str) -> DataFrame:
    """``df`` written as a table of its own, spread by ``key``, and read from there."""
    path = scratch_path(spark, "stored")
    write_keyed(df, key, path)
    return read_keyed(spark, path)


def _survey_table(spark, folder):
    return _read(spark, folder, "responses")


# Survey registration and headers


def register_survey(spark, folder):
    return _survey.register_survey(_read(spark, folder, "survey_headers"))


def normalize_headers(spark, folder):
    return _uploads.normalize_upload_headers(
        _read(spark, folder, "uploads"), _read(spark, folder, "export_lines"), _read(spark, folder, "survey_headers")
    )


def normalize_headers_literal(spark, folder):
    headers = _read(spark, folder, "survey_headers")
    return headers.select(
        F.col("position").cast("int").alias("position"), normalize_header_literal(F.col("header")).alias("column_name")
    )


# Landing uploads


def parse_escaped_lines(spark, folder):
    return _uploads.parse_escaped_lines(_read(spark, folder, "uploads"), _read(spark, folder, "export_lines"))


def parse_quoted_lines(spark, folder):
    return _uploads.parse_quoted_lines(_read(spark, folder, "uploads"), _read(spark, folder, "export_lines"))


def parse_all_uploads(spark, folder):
    parsed = _uploads.parse_uploads(
        _read(spark, folder, "uploads"), _read(spark, folder, "export_lines"), _read(spark, folder, "survey_headers")
    )
    return _stored(spark, parsed, "upload_id")


def land_survey_upload(spark, folder):
    landed = _uploads.land_survey_upload(
        _read(spark, folder, "uploads"), _read(spark, folder, "export_lines"), _read(spark, folder, "survey_headers")
    )
    # Each landing has a folder of its own, so readers of the survey before it finish.
    _uploads.write_survey(landed, scratch_path(spark, "survey"), SURVEY_TABLE)
    return spark.table(SURVEY_TABLE)


def quarantine_upload_records(spark, folder):
    """The damaged and doubled records; the others are stored as survey rows beside them."""
    aside, clean = scratch_path(spark, "quarantined-records"), scratch_path(spark, "clean-records")
    tables = [_read(spark, folder, name) for name in ("uploads", "export_lines", "survey_headers")]
    _quarantine.part_records(*tables, quarantine=aside, clean=clean)
    return read_keyed(spark, aside).drop("record")


def write_survey_csv(spark, folder):
    survey = _survey_table(spark, folder)
    path = scratch_path(spark, "survey-csv")
    _csv.write_survey_csv(survey, path)
    schema = _survey.survey_schema(_survey.survey_columns(survey))
    return _csv.read_survey_csv(spark, path, schema)


# Survey columns


def dedupe_rows(spark, folder):
    return _dedupe.dedupe_rows(_survey_table(spark, folder))


def fill_comments(spark, folder):
    survey = _survey_table(spark, folder)
    comments = _survey.comment_columns(survey)
    return _fill(survey, comments).select("row_id", *comments)


def combine_comments(spark, folder):
    survey = _survey_table(spark, folder)
    return _combine(survey, _survey.comment_columns(survey))


def common_comments(spark, folder):
    return _common.common_comments(_survey_table(spark, folder))


def comment_sentiment(spark, folder):
    return _sentiment.comment_sentiment(_survey_table(spark, folder))


def unify_attributes(spark, folder):
    """The merged spellings; the survey with one spelling for each value is stored beside them."""
    survey = _survey_table(spark, folder)
    variants = _unified.spelling_variants(survey).checkpoint()
    _unified.replace_values(survey, variants).write.parquet(scratch_path(spark, "unified-survey"))
    return variants


def anonymize_survey(spark, folder):
    """The published rows with the level each is shown at; the sheets themselves are stored
    with their comments but without anything that leads back to a row."""
    survey = _survey_table(spark, folder)
    shown = _anonymous.UNITS + _anonymous.TRAITS
    comments = _survey.comment_columns(survey)
    published = _anonymous.anonymize_survey(survey.select("row_id", "id", *shown, *comments)).checkpoint()
    published.select(*shown, *comments).write.parquet(scratch_path(spark, "anonymous-survey"))
    return published.select("row_id", "level", *shown)


def render_rows(spark, folder):
    survey = _survey_table(spark, folder)
    return survey.select("row_id", row_json(_survey.survey_columns(survey)).alias("row_json"))


# Filters and slices


def filter_equals(spark, folder):
    return _filters.filter_equals(_survey_table(spark, folder), "market", EXAMPLE_MARKET).select("row_id")


def filter_in(spark, folder):
    return _filters.filter_in(_survey_table(spark, folder), "region", EXAMPLE_REGIONS).select("row_id", "region")


def apply_filters(spark, folder):
    return _filters.apply_filters(_survey_table(spark, folder), EXAMPLE_SPEC).select("row_id")


def parse_request_filters(spark, folder):
    return _filters.parse_request_filters(_read(spark, folder, "requests"))


def slice_requests(spark, folder):
    slices = _requests.slice_requests(_read(spark, folder, "requests"), _survey_table(spark, folder))
    return _stored(spark, slices, "request_id")


def check_slices(spark, folder):
    return _requests.check_slices(_read(spark, folder, "requests"), _survey_table(spark, folder))


def explain_empty_slices(spark, folder):
    return _empty.explain_empty_slices(_read(spark, folder, "requests"), _survey_table(spark, folder))


# Vectors and neighbours


def embed_comments_hashed(spark, folder):
    return _themes.embed_comments_hashed(_survey_table(spark, folder))


def refresh_vector_store(spark, folder):
    """The vectors of all answers so far; each folder of tables has a store of its own."""
    tables = [_read(spark, folder, name) for name in ("uploads", "export_lines", "survey_headers")]
    store = keyed_path(spark, "comment-vectors", folder)
    return _vectors.refresh_vector_store(_survey_table(spark, folder), _uploads.parse_uploads(*tables), tables[0], store)


def standardize_comment_vectors(spark, folder):
    return _themes.standardize_comment_vectors(_survey_table(spark, folder))


def response_neighbor_counts(spark, folder):
    return _themes.response_neighbor_counts(_survey_table(spark, folder))


def standardize_vectors(spark, folder):
    return _emb.standardize_vectors(_read(spark, folder, "embeddings"))


def cosine_neighbors(spark, folder):
    return _emb.cosine_neighbors(_read(spark, folder, "embeddings"), EMBEDDING_EPS)


def cosine_neighbors_lsh(spark, folder):
    return _emb.cosine_neighbors_lsh(_read(spark, folder, "embeddings"), EMBEDDING_EPS)


def dbscan_embeddings(spark, folder):
    return _emb.dbscan_embeddings(_read(spark, folder, "embeddings"), EMBEDDING_EPS)


def dbscan_border_rows(spark, folder):
    return _emb.dbscan_border_rows(_read(spark, folder, "embeddings"), BORDER_EPS, BORDER_MIN_SAMPLES)


def cluster_sizes(spark, folder):
    return _emb.cluster_sizes(_read(spark, folder, "embeddings"), EMBEDDING_EPS)


def cluster_representatives(spark, folder):
    return _emb.cluster_representatives(_read(spark, folder, "embeddings"), EMBEDDING_EPS)


def number_evidence(spark, folder):
    return _emb.number_evidence(_read(spark, folder, "embeddings"), EMBEDDING_EPS)


# Themes


def cluster_survey(spark, folder):
    path = scratch_path(spark, "clustered-survey")
    _themes.write_clustered_survey(_survey_table(spark, folder), path)
    return spark.read.parquet(path).select("row_id", "cluster", "is_unique")


def theme_evidence(spark, folder):
    return _themes.theme_evidence(_survey_table(spark, folder), FLAGSHIP_SPEC)


def theme_evidence_all(spark, folder):
    return _themes.theme_evidence_all(_survey_table(spark, folder))


def render_evidence(spark, folder):
    return _themes.render_evidence(_survey_table(spark, folder), FLAGSHIP_SPEC)


def _survey_labels(survey):
    return _themes.cluster_survey(survey).select("row_id", "cluster").checkpoint()


def name_themes(spark, folder):
    survey = _survey_table(spark, folder)
    return _profiles.name_themes(survey, _survey_labels(survey))


def profile_themes(spark, folder):
    survey = _survey_table(spark, folder)
    return _profiles.profile_themes(survey, _survey_labels(survey))


def match_upload_themes(spark, folder):
    """The newest upload's answers sorted into the themes of the registered survey."""
    answers = _uploads.land_survey_upload(
        _read(spark, folder, "uploads"), _read(spark, folder, "export_lines"), _read(spark, folder, "survey_headers")
    )
    return _matches.match_themes(answers, _survey_table(spark, folder))


def theme_trends(spark, folder):
    return _trends.theme_trends(*[_read(spark, folder, name) for name in ("uploads", "export_lines", "survey_headers")])


def themes_per_location(spark, folder):
    return _themes.themes_per_location(_survey_table(spark, folder))


def themes_per_request(spark, folder):
    evidence = _requests.themes_per_request(_read(spark, folder, "requests"), _survey_table(spark, folder))
    return _stored(spark, evidence, "request_id")


def cluster_request_slices(spark, folder):
    path = scratch_path(spark, "clustered-slices")
    _requests.write_clustered_slices(_read(spark, folder, "requests"), _survey_table(spark, folder), path)
    return read_keyed(spark, path).select("request_id", "row_id", "cluster", "is_unique")


def _view(spark, folder):
    return _themes.survey_view(*[_read(spark, folder, t) for t in ("documents", "customer", "nation", "region")])


def survey_view_evidence(spark, folder):
    evidence = _themes.survey_view_evidence(_view(spark, folder), VIEW_SPEC)
    return evidence.select("evidence_no", "row_id", "cluster", "cluster_size")


def survey_view_clusters(spark, folder):
    return _themes.survey_view_clusters(_view(spark, folder))


# Model replies and outcomes


def latest_model_replies(spark, folder):
    return _replies.latest_model_replies(_read(spark, folder, "model_replies"))


def gate_questions(spark, folder):
    return _replies.gate_questions(_read(spark, folder, "model_replies"))


def validate_reports(spark, folder):
    return _replies.validate_reports(_read(spark, folder, "model_replies"))


def explode_insights(spark, folder):
    return _replies.explode_insights(_read(spark, folder, "model_replies"))


def verify_insights(spark, folder):
    return _evidence.verify_insights(
        _read(spark, folder, "requests"), _survey_table(spark, folder), _read(spark, folder, "model_replies")
    )


def question_evidence(spark, folder):
    return _questions.question_evidence(_read(spark, folder, "requests"), _survey_table(spark, folder))


def answer_requests(spark, folder):
    outcomes = _requests.answer_requests(
        _read(spark, folder, "requests"), _survey_table(spark, folder), _read(spark, folder, "model_replies")
    )
    return _stored(spark, outcomes, "request_id")


def stale_reports(spark, folder):
    names = ("requests", "model_replies", "uploads", "export_lines", "survey_headers")
    return _stale.stale_reports(*[_read(spark, folder, name) for name in names])


def daily_service_report(spark, folder):
    return _service.daily_service_report(
        _read(spark, folder, "requests"), _survey_table(spark, folder), _read(spark, folder, "model_replies")
    )


def _report_inputs(spark, folder):
    return [_read(spark, folder, "requests"), _survey_table(spark, folder), _read(spark, folder, "model_replies")]


def _store_reports(spark, folder) -> str:
    inputs = _report_inputs(spark, folder)
    path = new_result_path(spark, "reports", inputs)
    write_keyed(_requests.build_reports(*inputs), "request_id", path)
    return path


def build_reports(spark, folder):
    return read_keyed(spark, _store_reports(spark, folder))


def reports_lookup(spark, folder, request_id: str | None = None):
    """The stored report of one request, by default the one answered for the last question.

    Requests are answered only when no reports of these tables have been stored yet.
    """
    path = stored_result(spark, "reports", _report_inputs(spark, folder)) or _store_reports(spark, folder)
    stored = read_keyed(spark, path)
    wanted = request_id or _requests.latest_answered(stored, _read(spark, folder, "requests"))
    return _requests.lookup_report(spark, path, wanted) if wanted else stored.limit(0)


# Streams: each reads its inputs as file streams, runs until caught up, and returns
# the maintained result.


def gate_requests_stream(spark, folder):
    from themeweave.streaming import replies as s

    out, ckpt = scratch_path(spark, "gate-stream"), scratch_path(spark, "gate-stream-checkpoint")
    s.maintain_final_replies(spark, stream_path(spark, folder, "model_replies"), out, ckpt)
    return s.gate_outcomes(spark, out)


def validate_replies_stream(spark, folder):
    from themeweave.streaming import replies as s

    out, ckpt = scratch_path(spark, "report-stream"), scratch_path(spark, "report-stream-checkpoint")
    s.maintain_final_replies(spark, stream_path(spark, folder, "model_replies"), out, ckpt)
    return s.report_statuses(spark, out)


def answer_requests_stream(spark, folder):
    from themeweave.streaming import requests as s

    out, ckpt = scratch_path(spark, "answer-stream"), scratch_path(spark, "answer-stream-checkpoint")
    s.answer_requests_continuously(
        spark,
        stream_path(spark, folder, "requests"),
        stream_path(spark, folder, "model_replies"),
        _survey_table(spark, folder),
        out,
        ckpt,
    )
    return s.current_outcomes(spark, out)


def land_uploads_stream(spark, folder):
    from themeweave.streaming import uploads as s

    headers = _read(spark, folder, "survey_headers")
    out, ckpt = scratch_path(spark, "upload-stream"), scratch_path(spark, "upload-stream-checkpoint")
    s.land_uploads_continuously(
        spark, stream_path(spark, folder, "uploads"), stream_path(spark, folder, "export_lines"), headers, out, ckpt
    )
    return s.current_surveys(spark, out, _uploads.configured_names(headers))


# Model calls, with the offline stand-in backends.


def build_prompts(spark, folder):
    from themeweave.plans import prompts as p

    return p.report_prompts(_read(spark, folder, "requests"), _survey_table(spark, folder))


def complete_prompts(spark, folder):
    from themeweave.backends.language_model import extractive_reporter
    from themeweave.plans import prompts as p

    prompts = p.report_prompts(_read(spark, folder, "requests"), _survey_table(spark, folder))
    return p.complete_prompts(prompts, extractive_reporter)


def gate_questions_model(spark, folder):
    from themeweave.backends.language_model import keyword_gate
    from themeweave.plans import prompts as p

    return p.gate_questions_model(_read(spark, folder, "requests"), keyword_gate)
