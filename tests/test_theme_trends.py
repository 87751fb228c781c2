"""Monthly shares of themes against all pairs of records."""

import random
from collections import Counter
from datetime import date, datetime, timezone

from themeweave.plans.theme_trends import theme_trends

from .test_clustering import brute_dbscan
from .test_upload_themes import vector_of

MONTHS = [date(2026, 1, 1), date(2026, 2, 1), date(2026, 4, 1)]


def test_shares_match_all_pairs(spark, data_dir):
    # Made-up uploads: two in January, one in February and one in April; one was abandoned.
    draw = random.Random(3)
    said = ["low pay", "Low Pay", "great team spirit", "more staff needed", "parking", ""]
    times = {"b": (2026, 1, 31, 23, 59), "a": (2026, 1, 2), "d": (2026, 4, 1), "c": (2026, 2, 9), "x": None}
    uploads, lines, texts = [], [], []
    for upload, at in times.items():
        uploads.append((upload, "escaped", datetime(*at, tzinfo=timezone.utc) if at else None))
        lines.append((upload, 0, "header"))
        for number in range(1, 13):
            answer = draw.choice(said) if upload != "d" else draw.choice(said[3:] + [f"only {number}"])
            lines.append((upload, number, "," * 27 + answer + "," * 6))
            if at:
                texts.append((uploads[-1][2], upload, number, answer))
    texts.sort()
    labels, _, _ = brute_dbscan([vector_of(t[-1]) for t in texts], 0.5, 2)
    counts = Counter((int(label), t[0].date().replace(day=1)) for label, t in zip(labels, texts))
    totals = Counter(t[0].date().replace(day=1) for t in texts)
    wanted = {}
    for cluster in {c for c, _ in counts} - {-1}:
        before = None
        for month in MONTHS:
            share = counts[cluster, month] / totals[month]
            wanted[cluster, month] = (counts[cluster, month], share, None if before is None else share - before)
            before = share

    tables = [
        spark.createDataFrame(uploads, "upload_id string, dialect string, completed_at timestamp"),
        spark.createDataFrame(lines, "upload_id string, line_no bigint, line string"),
        spark.read.parquet(f"{data_dir}/sf0.001/survey_headers.parquet"),
    ]
    found = theme_trends(*tables).collect()
    assert {(r["cluster"], r["month"]): tuple(r)[2:] for r in found} == wanted
    assert len(found) == len(wanted) >= 9 and any(row[0] == 0 for row in wanted.values())
    assert theme_trends(tables[0].where("completed_at is null"), *tables[1:]).collect() == []
