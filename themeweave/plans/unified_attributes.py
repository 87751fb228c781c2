"""One spelling for each place, unit, job and group, so that exact filters find all its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeweave.operators.value_bitmaps import broadcast_if_small, survey_cells
from themeweave.sources.survey import comment_columns, survey_columns

#: The respondent's own number is no attribute that rows share.
NOT_UNIFIED = "id"


def plain_form(value: Column) -> Column:
    """The value in lower case, with single spaces and none at its ends."""
    return F.btrim(F.regexp_replace(F.lower(value), r"(?U)\s+", " "), F.lit(" "))


def spelling_variants(survey: DataFrame) -> DataFrame:
    """``column_name, value, replacement, changed_rows`` for every attribute value that has a
    more frequent spelling; ties go to the first in code point order.

    Equal values are counted first, so a value that most rows hold costs one row a task.
    """
    comments = comment_columns(survey)
    attributes = [c for c in survey_columns(survey) if c not in comments and c != NOT_UNIFIED]
    counted = survey_cells(survey, attributes).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    counted = counted.withColumn("form", plain_form(F.col("value"))).checkpoint()
    usual = counted.groupBy("column", "form").agg(F.min(F.struct((-F.col("rows")).alias("rows"), "value")).alias("most"))
    return (
        counted.join(usual, ["column", "form"])
        .where(F.col("value") != F.col("most.value"))
        .select(F.col("column").alias("column_name"), "value", F.col("most.value").alias("replacement"), F.col("rows").alias("changed_rows"))
    )


def replace_values(survey: DataFrame, variants: DataFrame) -> DataFrame:
    """The survey with the values that ``variants`` (already stored) lists replaced.

    Only changed cells are collected by row; rows without any are joined to nothing.
    """
    columns = [c for c in survey.columns if c != "row_id"]
    changes = broadcast_if_small(variants.select(F.col("column_name").alias("column"), "value", "replacement"))

    def cell(column, value):
        return F.concat(column, F.lit("="), value)

    changed = (
        survey_cells(survey, [c for c in columns if c not in comment_columns(survey)], "row_id")
        .join(changes, ["column", "value"])
        .groupBy("row_id")
        .agg(F.collect_set(F.struct(cell(F.col("column"), F.col("value")).alias("cell"), "replacement")).alias("changes"))
        .select("row_id", F.map_from_entries("changes").alias("_changes"))
    )
    comments = comment_columns(survey)
    new = [F.col(c) if c in comments else F.coalesce(F.col("_changes")[cell(F.lit(c), F.col(c))], F.col(c)).alias(c) for c in columns]
    return survey.join(changed, "row_id", "left").select("row_id", *new)
