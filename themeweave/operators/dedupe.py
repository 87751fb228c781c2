"""Whole-row duplicates of the survey."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_rows(survey: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per group of rows equal in every column but ``key`` (nulls equal nulls,
    text compared exactly): the smallest ``key``, the columns unchanged, and ``copies``.

    A partial aggregate: a group holding a large share of the table is reduced on
    every map task before the shuffle.
    """
    content = [c for c in survey.columns if c != key]
    grouped = survey.groupBy(*content).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("copies"))
    return grouped.select(key, *content, "copies")
