"""How positive each comment is, learned from the reasons people give to stay and to leave.

Comments are never moved word by word. They are taken in stretches, each of which lists its
different phrases once, learns their weights and then scores its comments, so what is shuffled
follows the words in use and not the length of the comments.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.functions.comments import filled
from themeweave.plans.question_evidence import all_words
from themeweave.sources.survey import comment_columns

POSITIVE = "comment_reason_to_stay"
NEGATIVE = "comment_reason_to_leave"
#: One row number in so many is never learned from, so that the scores can be tested on it.
HELD_OUT = 5
#: Answer sheets in a stretch, as a power of two.
STRETCH_BITS = 15

_COUNTS = pa.schema([("stretch", pa.int64()), ("phrase", pa.string()), ("good", pa.int64()), ("bad", pa.int64())])


def _phrases(text: str) -> set[str]:
    """The different words of a text and pairs of words that follow each other."""
    words = text.split(" ")
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _list_phrases(batches):
    def table(stretch, counts):
        good, bad = zip(*counts.values())
        return pa.record_batch([[stretch] * len(counts), list(counts), good, bad], schema=_COUNTS)

    current, counts = None, {}
    for batch in batches:
        for stretch, text, good, bad in zip(*(batch.column(c).to_pylist() for c in ("stretch", "text", "good", "bad"))):
            if stretch != current:
                if counts:
                    yield table(current, counts)
                current, counts = stretch, {}
            for phrase in _phrases(text):
                known = counts.get(phrase)
                if known is None:
                    counts[phrase] = [good, bad]
                elif good or bad:
                    known[0] += good
                    known[1] += bad
    if counts:
        yield table(current, counts)


def phrases_by_stretch(said: DataFrame) -> DataFrame:
    """``stretch, phrase, good, bad``: every different phrase of a stretch, with the positive and
    negative comments to learn from that hold it. ``said``: ``stretch, text, good, bad``."""
    return said.select("stretch", "text", "good", "bad").mapInArrow(_list_phrases, "stretch bigint, phrase string, good bigint, bad bigint")


def _score_stretch(said: pa.Table, weights: pa.Table) -> pa.Table:
    """Adds up the weights of each comment's known phrases, over the root of their number."""
    weight = dict(zip(weights.column("phrase").to_pylist(), weights.column("weight").to_pylist()))
    totals = []
    for text in said.column("text").to_pylist():
        known = [weight[phrase] for phrase in _phrases(text) if phrase in weight]
        totals.append(sum(known) / math.sqrt(len(known)) if known else 0.0)
    return said.select(["row_id", "column_name"]).append_column("total", pa.array(totals, pa.float64()))


def comment_sentiment(survey: DataFrame) -> DataFrame:
    """``row_id, column_name, score`` of every comment with a letter or digit, from 0
    (negative) to 1 (positive).

    A phrase weighs the logarithm of how much more often a positive comment holds it than a
    negative one. A comment's score adds up the weights of its known phrases, divided by the
    root of their number so that long comments don't all end up at 0 or 1. It is 0.5 if none is
    known. Only the words count, so equal wording gets equal scores wherever it stands.
    """
    comments = comment_columns(survey)
    stretch = F.shiftright(F.monotonically_increasing_id(), STRETCH_BITS).alias("stretch")
    said = survey.select("row_id", stretch, *[F.array_join(all_words(filled(F.col(c))), " ").alias(c) for c in comments])
    said = said.unpivot(["row_id", "stretch"], comments, "column_name", "text").where(F.col("text") != "")
    learned = F.col("row_id") % HELD_OUT != 0
    flags = {name: F.when(learned & (F.col("column_name") == column), 1).otherwise(0) for name, column in (("good", POSITIVE), ("bad", NEGATIVE))}
    said = said.withColumns(flags).checkpoint()
    good, bad = said.agg(F.sum("good"), F.sum("bad")).first()
    if not good or not bad:
        return said.select("row_id", "column_name", F.lit(0.5).alias("score"))

    # Counting and looking up share one exchange by phrase.
    listed = phrases_by_stretch(said).checkpoint().repartition("phrase")
    counted = listed.groupBy("phrase").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).where("good + bad > 0")
    weight = F.log((F.col("good") + 1) / (good + 2) / ((F.col("bad") + 1) / (bad + 2))).alias("weight")
    weights = listed.select("stretch", "phrase").join(counted.select("phrase", weight).hint("merge"), "phrase")
    row_type = said.schema["row_id"].dataType.simpleString()
    scored = said.groupBy("stretch").cogroup(weights.groupBy("stretch")).applyInArrow(
        _score_stretch, f"row_id {row_type}, column_name string, total double"
    )
    # Rounding hides in which order the weights were added up.
    return scored.select("row_id", "column_name", (1 / (1 + F.exp(-F.round("total", 9)))).alias("score"))
