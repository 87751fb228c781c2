"""Comment cleaning and the per-sheet document the encoder reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Answers that mean "no answer": these exact texts are read as missing, like the
# default missing-value markers of a pandas CSV read.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def filled(comment: Column) -> Column:
    """The comment, or empty text when it is null or exactly a missing-value token."""
    return F.when(comment.isNull() | comment.isin(MISSING_TOKENS), F.lit("")).otherwise(comment)


def fill_comments(df: DataFrame, comments: list[str]) -> DataFrame:
    """Replace missing comments by empty text; other columns are untouched."""
    return df.withColumns({c: filled(F.col(c)) for c in comments})


def document(comments: list[str]) -> Column:
    """The sheet's filled comments in column order joined by single spaces, untrimmed.

    Filling first keeps every separator, so a sheet with all comments missing yields
    ``len(comments) - 1`` spaces.
    """
    return F.concat_ws(" ", *[filled(F.col(c)) for c in comments])


def combine_comments(df: DataFrame, comments: list[str], key: str = "row_id") -> DataFrame:
    return df.select(key, document(comments).alias("document"))
