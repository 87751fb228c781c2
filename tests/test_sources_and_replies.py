"""Hand-computed cases for filters, documents, request bodies, replies and parsing."""

import csv
import glob
import io
import os
import tempfile

import pytest

from themeweave.functions.comments import combine_comments
from themeweave.functions.request_body import parse_body
from themeweave.operators.dedupe import dedupe_rows
from themeweave.operators.filters import apply_filters
from themeweave.sources.csv_export import read_survey_csv, write_survey_csv
from themeweave.sources.survey import register_survey, survey_schema

COLUMNS = ["market", "location", "comment_a", "comment_b"]


@pytest.fixture(scope="module")
def sheets(spark):
    rows = [
        (0, "East", "O'Hare", "good team", "long shifts"),
        (1, "East", "7", None, "low pay"),
        (2, "West", "007", "N/A", None),
        (3, "east", None, "parking", ""),
    ]
    return spark.createDataFrame(rows, "row_id bigint, market string, location string, comment_a string, comment_b string")


def test_documents_keep_separators(sheets):
    docs = {r["row_id"]: r["document"] for r in combine_comments(sheets, ["comment_a", "comment_b"]).collect()}
    assert docs == {0: "good team long shifts", 1: " low pay", 2: " ", 3: "parking "}


@pytest.mark.parametrize(
    "spec, rows",
    [
        ([], {0, 1, 2, 3}),
        ([{}], {0, 1, 2, 3}),
        ([{"market": ["East", "West"]}], {0, 1, 2}),
        ([{"market": "East"}], {0, 1}),
        ([{"market": "East", "location": 7}], {1}),
        ([{"location": "O'Hare"}], {0}),
        ([{"market": "East"}, {"market": "West"}], set()),
        ([{"market": []}], set()),
    ],
)
def test_filter_specs(sheets, spec, rows):
    assert {r["row_id"] for r in apply_filters(sheets, spec).collect()} == rows


def test_unknown_filter_column_is_rejected(sheets):
    with pytest.raises(ValueError):
        apply_filters(sheets, [{"nope": "x"}])


KNOWN = frozenset(["market", "region", "location_id"])


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"query": "q", "filters": null}', ("q", [], "ok")),
        ('{"query": "q"}', ("q", [], "ok")),
        ('{"query": "q", "filters": [{}]}', ("q", [], "ok")),
        ('{"query": "q", "filters": {"region": "North", "location_id": 80597}}',
         ("q", [{"column": "region", "values": ["North"]}, {"column": "location_id", "values": ["80597"]}], "ok")),
        ('{"query": "q", "filters": [{"market": ["A", null, true]}]}',
         ("q", [{"column": "market", "values": ["A", None, "true"]}], "ok")),
        ('{"query": 5, "filters": [{"market": []}]}', (None, [{"column": "market", "values": []}], "ok")),
        ('{"query": "q", "filters": [{"nope": "x"}]}', ("q", None, "invalid_filter")),
        ('{"query": "q", "filters": "market"}', ("q", None, "invalid_filter")),
        ('{"query": "q", "filters": [["market"]]}', ("q", None, "invalid_filter")),
        ('{"query": "q", "filters": [{"market": [["A"]]}]}', ("q", None, "invalid_filter")),
        ("{'query': 'q'}", (None, None, "invalid_request")),
        ('{"query": "q"', (None, None, "invalid_request")),
        ('["q"]', (None, None, "invalid_request")),
        ('{"query": NaN}', (None, None, "invalid_request")),
    ],
)
def test_request_bodies(body, expected):
    assert parse_body(body, KNOWN) == expected


def _replies(spark, rows):
    return spark.createDataFrame(
        [(i, f"r{i}", call, 1, None, reply, error) for i, (call, reply, error) in enumerate(rows)],
        "reply_id bigint, request_id string, call string, attempt int, replied_at timestamp, reply string, error string",
    )


REPORTS = [
    ('{"insights":[{"insight":"i","recommendation":"r","sample_row":"s"}],"summary":"t"}', "ok"),
    ('{"insights":[{"sample_row":{"id":1}}],"summary":"t"}', "ok"),
    ('{"insights":null,"summary":null}', "ok"),
    (' \n{"insights":[],"summary":"t"} ', "ok"),
    ('{"summary":"t"}', "invalid_structure"),
    ("[1]", "invalid_structure"),
    ("null", "invalid_structure"),
    ("{'insights':[],'summary':'t'}", "invalid_json"),
    ('{"insights":[],"summary":"t"} Hope this helps', "invalid_json"),
    ('Here you go: {"insights":[],"summary":"t"}', "invalid_json"),
    ('{"insights":[],"summary":"t"}]', "invalid_json"),
    ('{"insights":[],"summary":"t"}}', "invalid_json"),
    ('```json {"insights":[],"summary":"t"} ```', "invalid_json"),
    ("", "invalid_json"),
]


def _lines(spark, upload, dialect, lines):
    df = spark.createDataFrame([(upload, i, line) for i, line in enumerate(lines)], "upload_id string, line_no bigint, line string")
    ups = spark.createDataFrame([(upload, dialect)], "upload_id string, dialect string")
    return ups, df


def _raw_fields(text):
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    j += 1
            fields.append(text[i : j + 1])
            i = j + 1
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up answers with separators, quotes, line breaks, spaces and empty text.
    odd = ["a,b", 'say "hi"', "line\nbreak", " lead", "trail ", "", None, "back\\slash", "ünï 🙂", "\r\nwin"]
    rows = [(i, v, odd[(i + 3) % len(odd)]) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "row_id bigint, id string, comment_a string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    write_survey_csv(df, path)
    back = read_survey_csv(spark, path, survey_schema(["id", "comment_a"]))
    assert sorted(back.collect()) == sorted(df.collect())
    written = "".join(open(f, newline="").read() for f in glob.glob(path + "/part-*"))
    assert '3," lead",\n' in written and '4,"trail ",back\\slash\n' in written and written.startswith("row_id,id,comment_a\n")


def test_dedupe_keeps_first_and_counts(spark):
    df = spark.createDataFrame(
        [(5, "a", None), (2, "a", None), (3, "a", ""), (9, "b", "x")], "row_id bigint, id string, c string"
    )
    got = sorted(tuple(r) for r in dedupe_rows(df).collect())
    assert got == [(2, "a", None, 2), (3, "a", "", 1), (9, "b", "x", 1)]


def test_register_survey_fails_on_collisions(spark):
    headers = spark.createDataFrame([(1, "Comment: A"), (2, "comment a")], "position int, header string")
    with pytest.raises(Exception):
        register_survey(headers).collect()
    ok = spark.createDataFrame([(1, "Comment: Well-Being at Work"), (2, "Location ID")], "position int, header string")
    assert [tuple(r) for r in register_survey(ok).orderBy("position").collect()] == [
        (1, "comment_well_being_at_work", "string", True),
        (2, "location_id", "string", False),
    ]


def test_csv_files_are_bounded_and_each_has_a_header(spark):
    survey = spark.range(7, numPartitions=2).selectExpr("id as row_id", "concat('line\n', id) as id")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    write_survey_csv(survey, path, file_rows=2)
    texts = [open(os.path.join(path, name), newline="").read() for name in os.listdir(path) if name.endswith(".txt")]
    assert sorted(text.count('"line') for text in texts) == [1, 2, 2, 2]
    assert all(text.startswith("row_id,id\n") and text.count("row_id") == 1 for text in texts)
    back = read_survey_csv(spark, path, survey_schema(["id"]))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, survey.collect()))
