"""Theme jobs over the survey: vectors, whole-survey and per-slice clustering, evidence.

The clustering follows the deployed analysis step: each answer sheet's seven filled
comments are joined into one document, embedded (here with the offline hashing
encoder), z-scored per dimension over the rows being clustered, and grouped with
cosine DBSCAN at ``eps`` 0.5 and ``min_samples`` 2. Scaling is fitted on the rows of
each group, so every slice is clustered on its own; vectors are computed once per row
and shared by all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.functions.comments import document
from themeweave.functions.rendering import row_json
from themeweave.operators.dbscan import collapse_copies, collapse_shared, dbscan_members, neighbor_counts
from themeweave.operators.evidence import number_evidence_rows
from themeweave.operators.filters import apply_filters
from themeweave.operators.vectors import HASH_DIMS, densify, hashed_vector, scaled_dense, scaling_stats
from themeweave.session import spread_out
from themeweave.sources.survey import comment_columns, survey_columns

EPS = 0.5
MIN_SAMPLES = 2
MIN_ROWS = 3


def sheet_vectors(survey: DataFrame, needed: DataFrame | None = None) -> DataFrame:
    """``row_id, idx, val``: the hashed vector of each sheet's document, sparse; only of
    the sheets in ``needed`` (``row_id``) when given.

    Only the documents cross to Python, spread over enough partitions to use every
    core (an export often arrives as few large row groups).
    """
    docs = survey.select("row_id", document(comment_columns(survey)).alias("document"))
    docs = spread_out(docs, "row_id")
    if needed is not None:
        docs = docs.join(needed, "row_id", "left_semi")
    vec = hashed_vector(F.col("document"))
    return docs.select("row_id", vec.alias("v")).select("row_id", "v.idx", "v.val")


def embed_comments_hashed(survey: DataFrame) -> DataFrame:
    """``row_id, vector``: the dense 384-dimension hashed vector of each sheet."""
    return sheet_vectors(survey).select("row_id", densify(F.col("idx"), F.col("val"), HASH_DIMS).alias("vector"))


def standardize_comment_vectors(survey: DataFrame) -> DataFrame:
    """``row_id, scaled``: hashed vectors z-scored over every sheet of the survey."""
    rows = sheet_vectors(survey).withColumn("grp", F.lit("")).checkpoint()
    # A single group, so the statistics are one row; there is none without sheets.
    scale = scaling_stats(rows.withColumn("w", F.lit(1)), HASH_DIMS).select("mu", "inv").first() or [[0.0] * HASH_DIMS] * 2
    return rows.select("row_id", scaled_dense(F.col("idx"), F.col("val"), *scale, HASH_DIMS).alias("scaled"))


def whole_survey_vectors(survey: DataFrame) -> DataFrame:
    """``grp, row_id, idx, val`` with every sheet in one group."""
    vectors = sheet_vectors(survey).checkpoint()
    return vectors.select(F.lit("").alias("grp"), "row_id", "idx", "val")


def cluster_groups(
    survey: DataFrame,
    groups: DataFrame | None = None,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    block_size: int = 4096,
) -> DataFrame:
    """``grp, row_id, cluster, is_unique`` for every row of every group. ``groups``
    (``grp, row_id``) assigns rows to groups; without it the whole survey is one group."""
    if groups is None:
        points, members = collapse_copies(whole_survey_vectors(survey), "row_id")
    else:
        vectors = sheet_vectors(survey, groups.select("row_id")).checkpoint()
        points, members = collapse_shared(groups, vectors, "row_id")
    labels = dbscan_members(points, members, "row_id", eps, min_samples, HASH_DIMS, block_size)
    return labels.select("grp", "row_id", "cluster", (F.col("cluster") == -1).alias("is_unique"))


def cluster_survey(survey: DataFrame, eps: float = EPS) -> DataFrame:
    """``row_id, cluster, is_unique`` for every sheet, scaled and clustered over all."""
    return cluster_groups(survey, eps=eps).select("row_id", "cluster", "is_unique")


def clustered_survey(survey: DataFrame, labels: DataFrame) -> DataFrame:
    """The survey with ``cluster`` and ``is_unique`` added; no document or vector."""
    return survey.join(labels.select("row_id", "cluster", "is_unique"), "row_id")


def write_clustered_survey(survey: DataFrame, path: str, eps: float = EPS) -> None:
    """Write the clustered survey (all survey columns plus labels) as Parquet."""
    clustered_survey(survey, cluster_survey(survey, eps)).write.mode("overwrite").parquet(path)


def response_neighbor_counts(survey: DataFrame, eps: float = EPS) -> DataFrame:
    """``row_id, neighbors``: other sheets within ``eps`` after whole-survey scaling."""
    rows = whole_survey_vectors(survey)
    return neighbor_counts(rows, "row_id", eps, HASH_DIMS).select("row_id", "neighbors")


def evidence_for_groups(survey: DataFrame, labels: DataFrame) -> DataFrame:
    """Numbered evidence per group from ``grp, row_id, cluster`` labels."""
    content = survey_columns(survey)
    return number_evidence_rows(labels.select("grp", "row_id", "cluster"), "row_id", content, source=survey)


def large_enough(groups: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Keep the groups holding at least ``min_rows`` rows."""
    counts = groups.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    return groups.join(counts.select("grp"), "grp", "left_semi")


def theme_evidence(survey: DataFrame, spec: list[dict], min_rows: int = MIN_ROWS) -> DataFrame:
    """Flagship: slice by ``spec``, cluster the slice alone, return numbered evidence
    ``evidence_no, row_id, cluster, cluster_size``; a slice under ``min_rows`` gives none."""
    sliced = apply_filters(survey, spec)
    groups = large_enough(sliced.select(F.lit("").alias("grp"), "row_id"), min_rows)
    labels = cluster_groups(sliced, groups)
    evidence = evidence_for_groups(sliced, labels)
    return evidence.select("evidence_no", "row_id", "cluster", "cluster_size")


def theme_evidence_all(survey: DataFrame) -> DataFrame:
    """Evidence for a request without filters: the whole survey clustered at once."""
    labels = cluster_groups(survey)
    return evidence_for_groups(survey, labels).select("evidence_no", "row_id", "cluster", "cluster_size")


def render_evidence(survey: DataFrame, spec: list[dict], min_rows: int = MIN_ROWS) -> DataFrame:
    """``evidence_no, row_id, row_json``: flagship evidence rows as JSON object texts."""
    evidence = theme_evidence(survey, spec, min_rows)
    content = survey_columns(survey)
    return evidence.join(apply_filters(survey, spec), "row_id").select("evidence_no", "row_id", row_json(content).alias("row_json"))


def themes_per_location(survey: DataFrame, eps: float = EPS) -> DataFrame:
    """Per non-null ``location_id``: sheets, clusters, noise rows and largest cluster,
    each location's sheets scaled and clustered on their own."""
    groups = survey.where(F.col("location_id").isNotNull()).select(F.col("location_id").alias("grp"), "row_id")
    labels = cluster_groups(survey, groups, eps=eps)
    sizes = (
        labels.where(F.col("cluster") >= 0)
        .groupBy("grp", "cluster")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("grp")
        .agg(F.count(F.lit(1)).alias("clusters"), F.max("size").alias("largest_cluster"))
    )
    totals = labels.groupBy("grp").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.sum(F.when(F.col("cluster") == -1, 1).otherwise(0)).cast("bigint").alias("noise_rows"),
    )
    return totals.join(sizes, "grp", "left").select(
        F.col("grp").alias("location_id"),
        "sheets",
        F.coalesce("clusters", F.lit(0)).cast("bigint").alias("clusters"),
        "noise_rows",
        F.coalesce("largest_cluster", F.lit(0)).cast("bigint").alias("largest_cluster"),
    )


def survey_view(documents: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """A survey-shaped view over a documents table and a customer geography.

    Each document becomes one answer sheet keyed by ``doc_id``: its text (line feeds
    made spaces; every 47th document left blank) is cut into seven 80-character
    comments; market, region and location come from the customer with the same key,
    ``hl1`` is the source and ``hl2`` the language.
    """
    body = F.when(F.col("doc_id") % 47 != 46, F.regexp_replace("text", "\n", " "))
    docs = documents.select("doc_id", "source", "lang", body.alias("body"))
    names = [
        "comment_reason_to_stay",
        "comment_reason_to_leave",
        "comment_well_being_at_work",
        "comment_well_being_outside_work",
        "comment_burnout_reason",
        "comment_burnout_improvement",
        "comment_what_is_important_for_us_to_know",
    ]
    pieces = [F.nullif(F.substring("body", 1 + 80 * i, 80), F.lit("")).alias(n) for i, n in enumerate(names)]
    joined = (
        docs.join(customer, F.col("c_custkey") == F.col("doc_id"))
        .join(nation, F.col("n_nationkey") == F.col("c_nationkey"))
        .join(region, F.col("r_regionkey") == F.col("n_regionkey"))
    )
    return joined.select(
        F.col("doc_id").alias("row_id"),
        F.col("doc_id").cast("string").alias("id"),
        F.col("c_mktsegment").alias("market"),
        F.col("r_name").alias("region"),
        F.col("n_name").alias("location"),
        F.col("source").alias("hl1"),
        F.col("lang").alias("hl2"),
        *pieces,
    )


def survey_view_evidence(view: DataFrame, spec: list[dict]) -> DataFrame:
    return theme_evidence(view, spec)


def survey_view_clusters(view: DataFrame) -> DataFrame:
    return cluster_survey(view).select("row_id", "cluster")
