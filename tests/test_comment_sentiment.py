"""Sentiment scores: what they learn, what they ignore, and how well they order held-out answers."""

import numpy as np

from themeweave import jobs
from themeweave.plans.comment_sentiment import NEGATIVE, POSITIVE, comment_sentiment, phrases_by_stretch

SCHEMA = f"row_id bigint, {POSITIVE} string, {NEGATIVE} string, comment_other string"


def scores(table):
    rows = table.collect()
    found = {(r["row_id"], r["column_name"]): r["score"] for r in rows}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    return found


def test_scores_follow_the_words_alone(spark):
    # Made-up answers.
    rows = [(1, "great team", "low pay", " GREAT team\n"), (2, "Great people", "bad pay", "pay"), (3, None, "n/a", "?!")]
    rows += [(5, "awful", "splendid", "splendid"), (6, "", None, "unheard of")]
    found = scores(comment_sentiment(spark.createDataFrame(rows, SCHEMA)))
    assert found[1, POSITIVE] == found[1, "comment_other"] > 0.5 > found[2, "comment_other"]
    # Row 5 is held out, so its words are unknown.
    assert {found[5, POSITIVE], found[5, NEGATIVE], found[6, "comment_other"]} == {0.5}
    assert len(found) == 10


def test_nothing_to_learn_from(spark):
    survey = spark.createDataFrame([(1, "great", None, "fine"), (5, None, "low pay", None)], SCHEMA)
    assert set(scores(comment_sentiment(survey)).values()) == {0.5}
    assert comment_sentiment(survey.limit(0)).count() == 0


def test_held_out_reasons_are_told_apart(spark, data_dir):
    found = scores(jobs.comment_sentiment(spark, f"{data_dir}/sf0.01"))
    stay, leave = (np.array([s for (row, name), s in found.items() if name == column and row % 5 == 0]) for column in (POSITIVE, NEGATIVE))
    better = (stay[:, None] > leave).mean() + (stay[:, None] == leave).mean() / 2
    assert min(len(stay), len(leave)) >= 500 and better >= 0.8, better


def test_a_stretch_lists_each_phrase_once(spark):
    # Made-up answers, one of them long: no phrase carries the text it stands in.
    long = " ".join(f"w{i}" for i in range(5000))
    said = spark.createDataFrame([(0, "low pay", 0, 1)] * 50 + [(0, long, 1, 0), (1, "low", 1, 0)], "stretch long, text string, good int, bad int")
    found = phrases_by_stretch(said.coalesce(1)).collect()
    assert len(found) == 3 + 9999 + 1
    assert sorted(tuple(r) for r in found if r["phrase"] == "low") == [(0, "low", 0, 50), (1, "low", 1, 0)]
