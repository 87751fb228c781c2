"""The survey table: its configured columns and their registration as an all-text table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themeweave.functions.headers import normalize_header

# The 34 survey columns of the configured export, in export order, under the default
# naming rule: 27 respondent attributes followed by the 7 free-text comments.
SURVEY_COLUMNS = [
    "id",
    "hl1", "hl2", "hl3", "hl4", "hl5", "hl6", "hl7", "hl8", "hl9", "hl10", "hl11",
    "market", "region", "location", "location_id",
    "job_family_group_code", "job_sub_family",
    "gender", "ethnicity", "tenure_bands",
    "engagement_survey_participant_type",
    "nursing_satisfaction_magnet_survey_participant",
    "coe1", "coe2", "coe3", "coe4",
    "comment_reason_to_stay",
    "comment_reason_to_leave",
    "comment_well_being_at_work",
    "comment_well_being_outside_work",
    "comment_burnout_reason",
    "comment_burnout_improvement",
    "comment_what_is_important_for_us_to_know",
]

COMMENT_PREFIX = "comment_"
COMMENT_HEADER_PREFIX = "Comment:"


def survey_columns(df: DataFrame, key: str = "row_id") -> list[str]:
    """All survey columns of ``df`` in table order, without the row key."""
    return [c for c in df.columns if c != key]


def comment_columns(df: DataFrame) -> list[str]:
    """Comment columns found by their name prefix, in table order."""
    return [c for c in df.columns if c.startswith(COMMENT_PREFIX)]


def survey_schema(columns: list[str] | None = None, key: str | None = "row_id") -> T.StructType:
    """All-text schema of the survey, optionally led by a ``bigint`` row key."""
    fields = [T.StructField(key, T.LongType(), False)] if key else []
    fields += [T.StructField(c, T.StringType(), True) for c in (columns or SURVEY_COLUMNS)]
    return T.StructType(fields)


def register_survey(headers: DataFrame, name_rule=normalize_header) -> DataFrame:
    """Declare the survey's columns from the configured header list.

    One row per header: its position, normalised ``column_name``, the ``data_type``
    (always text) and whether it is a comment (header starts with ``Comment:``).
    Two headers that normalise to the same name make the job fail when it runs.
    """
    by_name = Window.partitionBy("column_name")
    declared = headers.select(
        F.col("position").cast("int").alias("position"),
        name_rule(F.col("header")).alias("column_name"),
        F.lit("string").alias("data_type"),
        F.col("header").startswith(COMMENT_HEADER_PREFIX).alias("is_comment"),
    )
    collision: Column = F.count(F.lit(1)).over(by_name) > 1
    return declared.select(
        "position",
        F.when(
            collision,
            F.raise_error(F.concat(F.lit("survey column name collision: "), F.col("column_name"))),
        ).otherwise(F.col("column_name")).cast("string").alias("column_name"),
        "data_type",
        "is_comment",
    )


def create_survey_table(spark: SparkSession, name: str, path: str, headers: list[str] | None = None) -> None:
    """Register the landed survey folder under one fixed table name, all columns text."""
    spark.catalog.createTable(name, path=path, source="parquet", schema=survey_schema(headers))
