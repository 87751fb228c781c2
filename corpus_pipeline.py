"""Preparing a table of raw documents for language-model training.

Each stage takes all documents that the one before it kept and returns those it keeps, with
their own columns; the last adds the encoded pieces. ``run`` writes every stage's result
and reads it again, so a lost executor costs the current stage only.

Documents whose text is null, empty or without letters have no language and go with the first
stage. Columns beside ``text`` are kept as they are, but ``n_chars`` follows the masked text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.llm import decontamination, language_id, near_texts, personal_data, piece_codec
from themeweave.session import require_checkpoint_dir, scratch_path
from themeweave.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told with the calibrated confidence."""
    model = language_id.train(docs)
    return docs.where(language_id.language_of(F.col("text"), model)["accepted"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    require_checkpoint_dir(spark)
    return near_texts.drop_near_texts(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    require_checkpoint_dir(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    require_checkpoint_dir(spark)
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids and the byte spans they cover."""
    return piece_codec.encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", keep_clear_of_benchmark),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
