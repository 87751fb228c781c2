"""The daily report against the outcomes and replies it sums up."""

import os
from statistics import median

import pytest
from themeweave.plans.service_report import daily_service_report, median_by


def test_medians_of_large_and_small_groups(spark):
    values = {"one": [4.0], "two": [1.0, 2.0], "same": [3.0] * 50, "many": [float(i * i) for i in range(1001)]}
    rows = [(g, v, i) for g, listed in values.items() for i, v in enumerate(listed)] + [("none", None, 0)]
    found = median_by(spark.createDataFrame(rows, "g string, v double, k int"), "g", "v", "k")
    assert {r[0]: r[1] for r in found.collect()} == {g: median(v) for g, v in values.items()}
