"""The most common comments against a plain count in Python."""

import re
from collections import Counter, defaultdict

import pytest

from themeweave import jobs
from themeweave.functions.comments import MISSING_TOKENS
from themeweave.plans.common_comments import common_comments


def expected(rows, columns, places):
    out = {}
    for column in columns:
        spellings = defaultdict(Counter)
        for row in rows:
            text = row[column]
            if text is not None and text not in MISSING_TOKENS and any(c.isalpha() or c.isdecimal() for c in text):
                spellings[re.sub(r"\s+", " ", text.lower()).strip(" .")][text] += 1
        total = sum(sum(c.values()) for c in spellings.values())
        ranked = sorted(spellings.items(), key=lambda item: (-sum(item[1].values()), item[0]))[:places]
        for place, (comment, texts) in enumerate(ranked, 1):
            answers = sum(texts.values())
            out[column, place] = (comment, answers, answers / total, min(texts, key=lambda t: (-texts[t], t)))
    return out


def found(table):
    rows = table.collect()
    result = {(r["column_name"], r["place"]): (r["comment"], r["answers"], r["share"], r["wording"]) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("places", [2, 20])
def test_spellings_are_counted_together(spark, places):
    # Made-up answers in several spellings, with ties, marks only, and missing tokens.
    said = ["Low pay.", "low  pay", "LOW PAY", "low pay", "low pay", "...", "n/a", None, "", "Équipe", "équipe", "equipe", "12", "low pay\n", " . pay . ", "?!", "pay, low"]
    rows = [(i, text, said[-1 - i] if i % 2 else None, "x") for i, text in enumerate(said)]
    survey = spark.createDataFrame(rows, "row_id bigint, comment_a string, comment_b string, place string")
    assert found(common_comments(survey, places)) == expected(survey.collect(), ["comment_a", "comment_b"], places)


def test_nothing_said(spark):
    survey = spark.createDataFrame([(1, None), (2, "...")], "row_id bigint, comment_a string")
    assert common_comments(survey).collect() == []
    assert common_comments(survey.limit(0)).collect() == []


def test_whole_survey(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    survey = spark.read.parquet(f"{folder}/responses.parquet")
    columns = [c for c in survey.columns if c.startswith("comment")]
    assert found(jobs.common_comments(spark, folder)) == expected(survey.select(columns).collect(), columns, 20)


def test_each_task_passes_on_its_best_only(spark):
    survey = spark.createDataFrame([(1, "yes")], "row_id bigint, comment_a string")
    assert "WindowGroupLimit" in common_comments(survey)._jdf.queryExecution().executedPlan().toString()
