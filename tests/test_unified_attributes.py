"""Merged spellings against a plain count in Python."""

from collections import Counter, defaultdict

from themeweave.plans.unified_attributes import replace_values, spelling_variants


def expected(rows, columns):
    out = {}
    for column in columns:
        counts = Counter(r[column] for r in rows if r[column] is not None)
        forms = defaultdict(list)
        for value in counts:
            forms[" ".join(value.lower().split())].append(value)
        for values in forms.values():
            best = min(values, key=lambda v: (-counts[v], v))
            out |= {(column, v): (best, counts[v]) for v in values if v != best}
    return out


def check(survey, columns):
    variants = spelling_variants(survey).checkpoint()
    rows = survey.collect()
    wanted = expected(rows, columns)
    assert {(r["column_name"], r["value"]): (r["replacement"], r["changed_rows"]) for r in variants.collect()} == wanted
    cleaned = replace_values(survey, variants)
    assert cleaned.columns == survey.columns
    by_id = {r["row_id"]: r.asDict() for r in cleaned.collect()}
    assert len(by_id) == len(rows)
    for row in rows:
        assert by_id[row["row_id"]] == {c: wanted.get((c, v), (v,))[0] for c, v in row.asDict().items()}
    assert spelling_variants(cleaned).count() == 0
    return wanted


def test_made_up_spellings(spark):
    places = ["North", "north", " North ", "NORTH", "north", "North  Side", "north side", None, "", " ", "0417", "417", "Été", "été", "ete", "O'Hare", "o'hare"]
    rows = [(i, place.upper() if place else None, place, places[-1 - i], place) for i, place in enumerate(places)]
    survey = spark.createDataFrame(rows, "row_id bigint, id string, market string, region string, comment_a string")
    assert check(survey, ["market", "region"])
    assert spelling_variants(survey.limit(0)).count() == 0


def test_whole_survey(spark, data_dir):
    survey = spark.read.parquet(f"{data_dir}/sf0.001/responses.parquet")
    columns = [c for c in survey.columns if not c.startswith("comment_") and c not in ("row_id", "id")]
    assert len(columns) == 26 and check(survey, columns)
