"""A store of comment vectors, so that no text is ever embedded twice.

The store is a Parquet folder with one row per document that was ever embedded: the SHA-256
of its text and its vector. A refresh compares digests alone, embeds the documents that are
missing and appends them; rows already there are never rewritten. A refresh that breaks off
leaves whole vectors or none, and the next one adds the rest. Run one refresh at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.functions.comments import document
from themeweave.operators.vectors import HASH_DIMS, densify, hashed_vector
from themeweave.session import spread_out
from themeweave.sources.survey import comment_columns
from themeweave.sources.uploads import completed_uploads

STORE_SCHEMA = "digest binary, idx array<int>, val array<double>"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored vectors; a store that doesn't exist yet is created empty."""
    spark.createDataFrame([], STORE_SCHEMA).write.mode("ignore").parquet(store)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def document_uses(survey: DataFrame, records: DataFrame, uploads: DataFrame) -> DataFrame:
    """``document, first_upload, uses`` for every different document.

    ``records`` are parsed upload records with their ``upload_id``. ``first_upload`` is the
    upload completed first among those that hold the document (ties: smallest id), or null
    if ``survey`` holds it; ``uses`` counts answer sheets and records.
    """
    order = completed_uploads(uploads).groupBy("upload_id").agg(F.min("completed_at").alias("completed_at"))
    known = survey.select(document(comment_columns(survey)).alias("document"), F.lit(None).alias("first"))
    sent = records.select(document(comment_columns(records)).alias("document"), "upload_id").join(order, "upload_id", "left")
    uses = sent.select("document", F.struct("completed_at", "upload_id").alias("first")).unionByName(known)
    # Texts are long, so they are shuffled once, for everything that is asked about them.
    return (
        uses.groupBy("document")
        .agg(F.min("first").alias("first"), F.bool_or(F.col("first").isNull()).alias("surveyed"), F.count(F.lit(1)).alias("uses"))
        .select("document", F.when(~F.col("surveyed"), F.col("first.upload_id")).alias("first_upload"), "uses")
    )


def add_missing_vectors(documents: DataFrame, store: str, encode: Callable[[Column], Column] = hashed_vector) -> None:
    """Embed and store those of the different texts in ``document`` that the store lacks.
    ``digest`` holds their SHA-256; ``encode`` turns a text into ``struct<idx, val>``."""
    missing = documents.select("digest", "document").join(read_store(documents.sparkSession, store), "digest", "left_anti")
    vectors = spread_out(missing, "digest").select("digest", encode(F.col("document")).alias("v"))
    vectors.select("digest", "v.idx", "v.val").write.mode("append").parquet(store)


def refresh_vector_store(
    survey: DataFrame,
    records: DataFrame,
    uploads: DataFrame,
    store: str,
    encode: Callable[[Column], Column] = hashed_vector,
    dims: int = HASH_DIMS,
) -> DataFrame:
    """Bring the store up to date with the survey and all uploads.

    Returns ``document, vector, first_upload, uses`` for every document of these tables;
    see ``document_uses``. Stored documents that no table holds any more stay in the store.
    """
    used = document_uses(survey, records, uploads).withColumn("digest", F.unhex(F.sha2("document", 256))).checkpoint()
    add_missing_vectors(used, store, encode)
    stored = read_store(used.sparkSession, store)
    return used.join(stored, "digest").select(
        "document", densify(F.col("idx"), F.col("val"), dims).alias("vector"), "first_upload", "uses"
    )
