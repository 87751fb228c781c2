"""Finding passages of benchmark items in documents by winnowing, in SQL functions only.

A document and an item share a window when ten consecutive words of the item stand in the
document. Texts are fingerprinted by the smallest hash of the 5-word pieces in each window
of ten words: equal windows have equal fingerprints, so every shared window is found, and
neighbouring windows mostly share one fingerprint, so few are kept. The items' fingerprints
become a bit filter of bounded size that every document is tested against where it is
read; only windows that pass it are compared, word for word, with the items' windows.

An item of fewer than ten words is one window as a whole and is looked for at its own
length.

Defined results: null and empty texts have no words and hit nothing; an item without words
is never found. Items with a null id count as found but add nothing to the digest of ids.
Repeated items and documents are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from themeweave.llm.bit_filter import key_filter

WINDOW = 10
PIECE = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def lower_ascii(text: Column) -> Column:
    """``A-Z`` in lower case and nothing else; plain ASCII texts take the fast function."""
    other = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(other)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _places(count: Column, size: int) -> Column:
    """Starts of the windows of ``size`` among ``count`` words or pieces, from 0."""
    return F.when(count >= size, F.sequence(F.lit(0), count - size)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column, size: int) -> Column:
    """One hash for each window of ``size`` words, equal for equal windows."""

    def of_hashes(hashes: Column, width: int) -> Column:
        return F.transform(
            _places(F.size(hashes), width),
            lambda i: F.xxhash64(F.lit(size), *[F.get(hashes, i + k) for k in range(width)]),
        )

    def smallest(pieces: Column) -> Column:
        width = WINDOW - PIECE + 1
        return F.transform(_places(F.size(pieces), width), lambda i: F.array_min(F.slice(pieces, i + 1, F.lit(width))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    if size < WINDOW:
        return let(hashes, lambda h: of_hashes(h, size))
    return let(let(hashes, lambda h: of_hashes(h, PIECE)), smallest)


def _window_text(words: Column, start: Column, size) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``(size, words, print, item_ids)``: each distinct window with the items that have it."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    parts = []
    for size in range(1, WINDOW + 1):
        own = items.where(F.size("w") >= size) if size == WINDOW else items.where(F.size("w") == size)
        windows = F.arrays_zip(
            F.transform(_places(F.size("w"), size), lambda i: _window_text(F.col("w"), i, F.lit(size))).alias("words"),
            fingerprints(F.col("w"), size).alias("print"),
        )
        parts.append(own.select("item_id", F.lit(size).alias("size"), F.inline(windows).alias("words", "print")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("size", "words", "print").agg(
        F.collect_set("item_id").alias("item_ids"), F.count_distinct(F.coalesce("item_id", F.lit(-1))).alias("items")
    )


def _suspect_windows(words: Column, size: int, passes) -> Column:
    """The windows of ``size`` words whose fingerprints pass the filter."""
    starts = let(
        fingerprints(words, size), lambda prints: F.filter(_places(F.size(prints), 1), lambda i: passes(F.get(prints, i)))
    )
    return F.transform(
        starts,
        lambda i: F.struct(i.alias("start"), F.lit(size).alias("size"), _window_text(words, i, F.lit(size)).alias("words")),
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document ``n_words``, ``n_hit`` (words inside any shared window), ``n_items``,
    ``item_ids`` (sorted as text) and ``contaminated``."""
    windows = item_windows(benchmark).checkpoint()
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    suspects = [F.array().cast("array<struct<start: int, size: int, words: string>>")]
    if sizes:
        passes = key_filter(windows, "print")
        suspects += [_suspect_windows(F.col("w"), size, passes) for size in sizes]
    read = (
        documents.select("doc_id", words_of(F.col("text")).alias("w"))
        .select("doc_id", F.size("w").cast("bigint").alias("n_words"), F.concat(*suspects).alias("suspects"))
        .checkpoint()
    )
    hits = read.select("doc_id", F.inline("suspects")).join(windows.drop("print"), ["size", "words"])
    before = Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.col("start") + F.col("size")).over(before), F.lit(0))
    gained = F.greatest(F.lit(0), F.col("start") + F.col("size") - F.greatest("start", reached))
    found = (
        hits.withColumn("gained", gained)
        .groupBy("doc_id")
        .agg(
            F.sum("gained").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>")).alias("item_ids"),
            F.max(F.when(F.col("items") > F.size("item_ids"), 1).otherwise(0)).alias("unnamed"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return read.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.when(F.col("item_ids").isNull(), 0).otherwise(F.size("item_ids") + F.col("unnamed")).cast("bigint").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_benchmark_passages`` with the item ids as one digest."""
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated"
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with any item."""
    found = find_benchmark_passages(documents, benchmark).where("contaminated").select("doc_id").checkpoint()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
