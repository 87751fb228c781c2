"""The answer sheets that speak most to each question, ranked by the words they share.

Sheets are dealt into tiles, and every question comes to every tile. A tile ranks its own sheets
and passes on the best of each question, so a sheet is moved once, however many slices hold it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeweave.functions.comments import document
from themeweave.operators.dedupe import dedupe_rows
from themeweave.operators.filters import clause_values, parse_request_filters, request_specs
from themeweave.operators.value_bitmaps import broadcast_if_small, named_columns
from themeweave.plans.requests import check_slices
from themeweave.session import compute_partitions
from themeweave.sources.survey import comment_columns, survey_columns

PLACES = 10
#: How soon repeats of a word stop counting, and how much long sheets are held back (the usual
#: parameters of the BM25 ranking formula).
REPEATS = 1.2
LENGTH = 0.75
#: Sheets in a tile: at most, and at least before there are more tiles than one.
MOST_SHEETS, LEAST_SHEETS = 1 << 18, 1 << 13


def all_words(text: Column) -> Column:
    """Every run of letters and digits in ``text``, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def word_weights(survey: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row_id, weights``: what each ``wanted`` word (``word``) of a sheet adds to its
    relevance; sheets without such words are left out."""
    sheets = survey.select("row_id", all_words(document(comment_columns(survey))).alias("words"))
    sheets = sheets.select("row_id", "words", F.size("words").alias("length"))
    total, mean = sheets.agg(F.count(F.lit(1)), F.avg("length")).first()
    counted = (
        sheets.select("row_id", "length", F.explode("words").alias("word"))
        .join(broadcast_if_small(wanted), "word")
        .groupBy("row_id", "length", "word")
        .agg(F.count(F.lit(1)).alias("times"))
        .checkpoint()
    )
    holding = counted.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (total - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    held_back = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean))
    weight = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + held_back)
    weighed = counted.join(holding, "word").select("row_id", F.struct("word", weight.alias("weight")).alias("weight"))
    return weighed.groupBy("row_id").agg(F.array_sort(F.collect_list("weight")).alias("weights"))


def _numbered(texts: pa.ChunkedArray) -> tuple[np.ndarray, dict]:
    """A number for each text, -1 for null, and the texts with their numbers."""
    encoded = pc.dictionary_encode(texts.combine_chunks())
    encoded = encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    numbers = pc.fill_null(encoded.indices, -1).to_numpy(zero_copy_only=False)
    return numbers, {text: i for i, text in enumerate(encoded.dictionary.to_pylist())}


def _rank_tile(places: int):
    """Finds the best sheets of a tile for each question."""

    def run(asked: pa.Table, sheets: pa.Table) -> pa.Table:
        found = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if asked.num_rows and sheets.num_rows:
            ids = sheets.column("row_id").to_numpy()
            columns = {c: _numbered(sheets.column(c)) for c in sheets.column_names if c not in ("tile", "row_id", "weights")}
            listed = sheets.column("weights").combine_chunks()
            owner = np.repeat(np.arange(len(ids)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
            said, weight = (pa.chunked_array([part]) for part in listed.flatten().flatten())
            numbers, words = _numbered(said)
            by_word = np.argsort(numbers, kind="stable")
            ends = np.cumsum(np.bincount(numbers, minlength=len(words)))
            owner, weight = owner[by_word], weight.to_numpy()[by_word]

            question = None
            for batch in asked.sort_by("words").to_batches(max_chunksize=1000):
                for row in batch.to_pylist():
                    if row["words"] != question:
                        question, relevance = row["words"], np.zeros(len(ids))
                        for number in (words[w] for w in question.split(" ") if w in words):
                            held = slice(ends[number - 1] if number else 0, ends[number])
                            relevance[owner[held]] += weight[held]
                        speaking = np.flatnonzero(relevance)
                    kept = speaking
                    for clause in row["filters"]:
                        values, known = columns.get(clause["column"], (np.full(len(ids), -1), {}))
                        wanted = np.zeros(len(known) + 1, bool)
                        wanted[[known[v] for v in clause["values"] if v in known]] = True
                        kept = kept[wanted[values[kept]]]
                    rounded = np.round(relevance[kept], 9)
                    if len(kept) > places:
                        good = rounded >= np.partition(rounded, -places)[-places]
                        kept, rounded = kept[good], rounded[good]
                    best = kept[np.lexsort((ids[kept], -rounded))[:places]]
                    for column, part in zip(found, (np.full(len(best), row["question_id"]), ids[best], relevance[best])):
                        column.append(part)
        return pa.table([np.concatenate(parts) for parts in found], names=["question_id", "row_id", "relevance"])

    return run


def question_evidence(requests: DataFrame, survey: DataFrame, places: int = PLACES) -> DataFrame:
    """``request_id, place, row_id, relevance``: the ``places`` most relevant sheets in the
    slice of every request that has a question and enough rows.

    Relevance is BM25 over the whole survey; sheets without a word of the question are never
    listed, and of equal sheets only the first is. Requests with the same filters and the same
    words are ranked once, and each task passes on only its best sheets of a question.
    """
    parsed = parse_request_filters(requests).checkpoint()
    enough = check_slices(requests, survey).where(F.col("status") == "ok")
    asked = parsed.where(F.col("question").isNotNull()).join(enough, "request_id", "left_semi")
    words = F.array_sort(F.array_distinct(all_words(F.col("question")))).alias("words")
    specs = request_specs(asked).join(asked.select("request_id", words), "request_id").checkpoint()
    questions = specs.where(F.size("words") > 0).dropDuplicates(["spec_id", "words"]).select("spec_id", "words", "filters")
    questions = questions.withColumn("question_id", F.monotonically_increasing_id()).checkpoint()

    weights = word_weights(survey, questions.select(F.explode("words").alias("word")).distinct().checkpoint())
    total = survey.count()
    tiles = max(math.ceil(total / MOST_SHEETS), min(compute_partitions(survey.sparkSession), math.ceil(total / LEAST_SHEETS)), 1)
    # A digest stands for the whole sheet, so that comments are not moved to find equal ones.
    whole = F.unhex(F.sha2(F.to_json(F.struct(*survey_columns(survey))), 256)).alias("whole")
    sheets = dedupe_rows(survey.select("row_id", whole, *named_columns(survey, clause_values(questions))))
    sheets = sheets.drop("whole", "copies").join(weights, "row_id")
    sheets = sheets.withColumn("tile", F.pmod(F.xxhash64("row_id"), F.lit(tiles)).cast("int"))
    dealt = questions.select(
        "question_id", F.array_join("words", " ").alias("words"), "filters", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile")
    )
    ranked = dealt.groupBy("tile").cogroup(sheets.groupBy("tile")).applyInArrow(
        _rank_tile(places), "question_id bigint, row_id bigint, relevance double"
    )
    scored = ranked.withColumn("relevance", F.round("relevance", 9))
    best_first = Window.partitionBy("question_id").orderBy(F.desc("relevance"), "row_id")
    best = scored.where(F.col("relevance") > 0).withColumn("place", F.row_number().over(best_first))
    best = best.where(F.col("place") <= places)
    return (
        specs.select("request_id", "spec_id", "words")
        .join(questions.drop("filters"), ["spec_id", "words"])
        .join(best, "question_id")
        .select("request_id", "place", "row_id", "relevance")
    )
