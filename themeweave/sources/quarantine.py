"""Setting damaged and doubled upload records aside before they reach the survey.

A record with a missing or extra separator shifts its fields, and an unclosed quote swallows
the records after it. Such records still parse, so they are told by what they look like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.sources.keyed import write_keyed
from themeweave.sources.uploads import (
    bind_fields,
    completed_uploads,
    configured_names,
    escaped_records,
    has_broken_quote,
    has_dangling_escape,
    quoted_records,
    split_escaped,
    split_quoted,
)


def examine_records(uploads: DataFrame, lines: DataFrame, expected: int) -> DataFrame:
    """``upload_id, line_no, record, fields, problems`` for every record of every completed
    upload; ``expected`` is the number of fields a record should have.

    Problems, in this order: ``too_few_fields``, ``too_many_fields``, ``broken_quote``,
    ``dangling_escape``, and ``repeated`` for a record whose fields equal those of an earlier
    one of its upload. A sound record has none.
    """
    done, record = completed_uploads(uploads), F.col("record")
    no = F.lit(False)
    quoted = quoted_records(done, lines).select(
        "*", split_quoted(record).alias("fields"), has_broken_quote(record).alias("broken"), no.alias("dangling")
    )
    escaped = escaped_records(done, lines).select(
        "*", split_escaped(record).alias("fields"), no.alias("broken"), has_dangling_escape(record).alias("dangling")
    )
    # JSON text tells a null field from an empty one, so equal digests mean equal fields.
    parsed = quoted.unionByName(escaped).withColumn("digest", F.sha2(F.to_json("fields"), 256)).checkpoint()
    doubled = (
        parsed.groupBy("upload_id", "digest")
        .agg(F.min("line_no").alias("first_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    size = F.size("fields")
    found = {
        "too_few_fields": size < expected,
        "too_many_fields": size > expected,
        "broken_quote": F.col("broken"),
        "dangling_escape": F.col("dangling"),
        "repeated": F.coalesce(F.col("line_no") > F.col("first_no"), no),
    }
    problems = F.array_compact(F.array(*[F.when(true, F.lit(name)) for name, true in found.items()]))
    return parsed.join(doubled, ["upload_id", "digest"], "left").select(
        "upload_id", "line_no", "record", "fields", problems.alias("problems")
    )


def part_records(uploads: DataFrame, lines: DataFrame, headers: DataFrame, quarantine: str, clean: str) -> None:
    """Store every record once: those with problems in the new folder ``quarantine`` with their
    original text, all others as survey rows by upload in the new folder ``clean``."""
    names = configured_names(headers)
    examined = examine_records(uploads, lines, len(names)).checkpoint()
    sound = F.size("problems") == 0
    aside = examined.where(~sound).select(
        "upload_id", "line_no", F.size("fields").alias("field_count"), "problems", "record"
    )
    write_keyed(aside, "upload_id", quarantine)
    write_keyed(bind_fields(examined.where(sound), names, ["upload_id"]), "upload_id", clean)
