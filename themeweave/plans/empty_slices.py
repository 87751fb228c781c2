"""Telling askers which of their filters leaves too little data, and what they may have meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeweave.functions.replies import strip_white
from themeweave.operators.filters import clause_values, parse_request_filters, request_specs
from themeweave.operators.value_bitmaps import ALL, broadcast_if_small, count_rows, named_columns, survey_cells
from themeweave.plans.survey_themes import MIN_ROWS


def loose_form(value: Column) -> Column:
    """A value without its case, outer white space and leading zeros."""
    return F.regexp_replace(strip_white(F.lower(value)), "^0+", "")


def _near_values(survey: DataFrame, clauses: DataFrame) -> DataFrame:
    """``spec_id, clause_no, near_values``: survey values that a clause misses only by case,
    outer white space or leading zeros."""
    asked = clause_values(clauses).select("spec_id", "clause_no", "column", loose_form(F.col("value")).alias("loose"))
    asked = asked.distinct().checkpoint()
    columns = named_columns(survey, asked)
    if not columns:
        return asked.select("spec_id", "clause_no", F.lit(None).cast("array<string>").alias("near_values")).limit(0)
    wanted = broadcast_if_small(asked.select("column", "loose").distinct().checkpoint())
    found = (
        survey_cells(survey, columns)
        .withColumn("loose", loose_form(F.col("value")))
        .join(wanted, ["column", "loose"])
        .select("column", "loose", "value")
        .distinct()
    )
    exact = clause_values(clauses).select("spec_id", "clause_no", "value")
    near = asked.join(found, ["column", "loose"]).join(exact, ["spec_id", "clause_no", "value"], "left_anti")
    return near.groupBy("spec_id", "clause_no").agg(F.array_sort(F.collect_set("value")).alias("near_values"))


def explain_empty_slices(requests: DataFrame, survey: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row per filter clause of every request whose slice has under ``min_rows`` rows.

    ``rows_alone`` meet the clause, ``rows_without`` all others of the request; a clause to
    blame has few of the first and leaves many of the second. ``near_values`` are existing
    values that differ from the wanted ones in case, outer white space or leading zeros.
    """
    specs = request_specs(parse_request_filters(requests)).checkpoint()
    distinct = specs.select("spec_id", "filters").dropDuplicates(["spec_id"])
    counts = count_rows(survey, distinct, each_clause=True).checkpoint()
    enough = counts.where((F.col("clause_no") == ALL) & (F.col("alone") >= min_rows))
    short = distinct.where(F.size("filters") > 0).join(enough, "spec_id", "left_anti").checkpoint()

    clauses = short.select("spec_id", F.size("filters").alias("n_clauses"), F.posexplode("filters").alias("clause_no", "clause"))
    place = ["spec_id", "clause_no"]
    told = (
        clauses.join(counts, place, "left")
        .join(_near_values(survey, short), place, "left")
    )
    without = F.when(F.col("n_clauses") == 1, F.lit(survey.count())).otherwise(F.coalesce("without", F.lit(0)))
    return specs.select("request_id", "spec_id").join(told, "spec_id").select(
        "request_id",
        (F.col("clause_no") + 1).cast("int").alias("clause_no"),
        F.col("clause.column").alias("column_name"),
        F.coalesce("alone", F.lit(0)).cast("bigint").alias("rows_alone"),
        without.cast("bigint").alias("rows_without"),
        F.coalesce("near_values", F.array().cast("array<string>")).alias("near_values"),
    )
