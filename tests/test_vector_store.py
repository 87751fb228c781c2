"""The store of comment vectors: what it holds, and that nothing is embedded twice."""

from collections import Counter
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from themeweave import jobs
from themeweave.plans.vector_store import document_uses, read_store, refresh_vector_store

from .test_upload_themes import vector_of

SURVEY = "row_id bigint, comment_a string, comment_b string"
RECORDS = "upload_id string, " + SURVEY
UPLOADS = "upload_id string, completed_at timestamp"


def refuse(text):
    """An encoder that fails on the first text it is given."""
    failed = F.raise_error(F.concat(F.lit("embedded again: "), text))
    return F.struct(failed.cast("array<int>").alias("idx"), failed.cast("array<double>").alias("val"))


def constant(text):
    """An encoder whose vectors are easily told from others."""
    return F.struct(F.array(F.lit(0)).alias("idx"), F.array(F.length(text) + 0.5).cast("array<double>").alias("val"))


def tables(spark):
    # Made-up answers: copies, changed case and spaces, missing tokens and a blank sheet.
    survey = spark.createDataFrame([(1, "good pay", None), (2, "good pay", "n/a"), (3, None, None), (4, "Good pay", "")], SURVEY)
    records = [("u2", 1, "long nights", None), ("u1", 1, "long nights", ""), ("u1", 2, "good pay", None), ("u1", 3, "good  pay", None), ("u3", 1, "long nights", None)]
    done = datetime(2024, 5, 1)
    uploads = [("u2", done), ("u1", done), ("u3", datetime(2024, 4, 30)), ("open", None)]
    return survey, spark.createDataFrame(records, RECORDS), spark.createDataFrame(uploads, UPLOADS)


def test_one_vector_per_document(spark, tmp_path):
    rows = refresh_vector_store(*tables(spark), str(tmp_path / "store")).collect()
    found = {r["document"]: (r["first_upload"], r["uses"]) for r in rows}
    assert found == {"good pay ": (None, 3), " ": (None, 1), "Good pay ": (None, 1), "long nights ": ("u3", 3), "good  pay ": ("u1", 1)}
    assert len(rows) == len(found)
    assert all(np.allclose(r["vector"], vector_of(r["document"])) for r in rows)


def test_only_new_documents_are_embedded(spark, tmp_path):
    store = str(tmp_path / "store")
    survey, records, uploads = tables(spark)
    first = refresh_vector_store(survey, records, uploads, store).collect()
    again = refresh_vector_store(survey, records, uploads, store, encode=refuse).collect()
    assert sorted(again) == sorted(first)

    more = records.unionByName(spark.createDataFrame([("u4", 1, "new canteen", None), ("u4", 2, "good pay", None)], RECORDS))
    later = uploads.unionByName(spark.createDataFrame([("u4", datetime(2024, 6, 1))], UPLOADS))
    found = {r["document"]: r for r in refresh_vector_store(survey, more, later, store, encode=constant).collect()}
    assert found["new canteen "]["vector"][0] == len("new canteen ") + 0.5 and found["new canteen "]["first_upload"] == "u4"
    assert found["good pay "]["uses"] == 4
    assert all(found[r["document"]]["vector"] == r["vector"] for r in first)
    assert read_store(spark, store).count() == len(found)


def test_empty_tables(spark, tmp_path):
    empty = [table.limit(0) for table in tables(spark)]
    assert refresh_vector_store(*empty, str(tmp_path / "store")).collect() == []


def test_uses_add_up_to_all_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.refresh_vector_store(spark, folder).select("document", "first_upload", "uses").collect()
    survey = Counter(r["document"] for r in jobs.combine_comments(spark, folder).collect())
    assert sum(r["uses"] for r in rows) == sum(survey.values()) + jobs.parse_all_uploads(spark, folder).count()
    assert {r["document"] for r in rows if r["first_upload"] is None} == set(survey)
    assert sorted(rows) == sorted(jobs.refresh_vector_store(spark, folder).select("document", "first_upload", "uses").collect())


def test_texts_are_shuffled_once_to_be_counted(spark):
    plan = document_uses(*tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(document") == 1
