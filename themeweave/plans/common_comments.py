"""The most common comments on each survey question, whatever their spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeweave.functions.comments import filled
from themeweave.sources.survey import comment_columns

PLACES = 20


def common_form(comment: Column) -> Column:
    """The comment in lower case, with single spaces and no spaces or full stops at its ends."""
    return F.btrim(F.regexp_replace(F.lower(comment), r"(?U)\s+", " "), F.lit(" ."))


def common_comments(survey: DataFrame, places: int = PLACES) -> DataFrame:
    """``column_name, place, comment, answers, share, wording`` of each question's most
    common comments; comments without a letter or digit don't count.

    ``wording`` is the most frequent original text of a comment. Equal texts are counted
    before they are brought into their common form, so a stock answer that most sheets hold
    costs one row a task.
    """
    comments = comment_columns(survey)
    said = survey.select(*[filled(F.col(c)).alias(c) for c in comments]).unpivot([], comments, "column_name", "wording")
    texts = said.groupBy("column_name", "wording").agg(F.count(F.lit(1)).alias("rows")).where(F.col("wording").rlike(r"[\p{L}\p{Nd}]"))
    counted = (
        texts.groupBy("column_name", common_form(F.col("wording")).alias("comment"))
        .agg(F.sum("rows").alias("answers"), F.min(F.struct((-F.col("rows")).alias("rows"), "wording")).alias("most"))
        .checkpoint()
    )
    # One row for each question of the survey.
    totals = F.broadcast(counted.groupBy("column_name").agg(F.sum("answers").alias("total")))
    order = Window.partitionBy("column_name").orderBy(F.desc("answers"), "comment")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    return top.join(totals, "column_name").select(
        "column_name", "place", "comment", "answers", (F.col("answers") / F.col("total")).alias("share"), F.col("most.wording").alias("wording")
    )
