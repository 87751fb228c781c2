"""Ready-to-run jobs over a folder of tables, one for each corpus operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeweave.llm import (
    decontamination,
    importance_sampling,
    language_id,
    licence_scan,
    near_texts,
    near_vectors,
    personal_data,
    piece_codec,
    repeated_text,
    shards,
    token_counts,
)
from themeweave.session import require_checkpoint_dir, scratch_path
from themeweave.sources.tables import read_table


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    require_checkpoint_dir(spark)
    return read_table(spark, folder, name)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document."""
    return language_id.identify_languages(_read(spark, folder, "documents"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence names and notices in every document."""
    return licence_scan.scan_licences(_read(spark, folder, "documents")).drop("spans")


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of the benchmark in every document."""
    return decontamination.contamination_report(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces and decode it again."""
    return piece_codec.piece_digests(_read(spark, folder, "documents"))


def group_near_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their 3-word shingles."""
    return near_texts.group_near_texts(_read(spark, folder, "documents"), words=3, similarity=85)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts.document_token_counts(_read(spark, folder, "documents"))


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.personal_data_report(_read(spark, folder, "documents"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine of at least 0.9."""
    return near_vectors.link_near_vectors(_read(spark, folder, "embeddings"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once."""
    return repeated_text.repeated_text_report(_read(spark, folder, "documents"))


def resample_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents that reads most like the benchmark."""
    return importance_sampling.resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 40 shards and list where each one stands."""
    path = scratch_path(spark, "shards")
    shards.write_shards(_read(spark, folder, "documents"), path)
    text = F.col("record.text")
    return shards.read_shards(spark, path).select(
        "record.doc_id",
        shards.record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
