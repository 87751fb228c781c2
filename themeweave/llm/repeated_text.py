"""Removing long byte strings that occur more than once in a corpus.

A window is any ``LENGTH`` consecutive bytes of a text. Each window is filed under the piece
inside it whose hash is smallest, its anchor; equal windows have equal anchors, so a repeat
is always found under one anchor. Consecutive windows with the same anchor form a range.

* A range whose whole text occurs again under its anchor consists of repeated windows only.
* A range whose anchor occurs nowhere else has none.
* The few other ranges lie at the borders of repeated passages. They are taken apart the
  same way with anchors that lie closer together, at last window by window.

Counting is by grouped aggregates over hashes, so a passage that a third of all texts share
is summed up in every task before anything is moved. Texts are only read again where a
border lies or something is removed. Hashes are 64 bits of a polynomial over random byte
values; texts are compared by them.

Defined results: null texts are treated as empty; texts shorter than a window lose
nothing. Matches never cross texts. A string that occurs twice in one text is repeated.
All copies are removed, the first included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeweave.llm.bit_filter import key_filter

LENGTH = 400
#: Anchors are chosen among this many places of a window: many for whole texts, which gives
#: few ranges; fewer at borders; one, which makes each window its own anchor, at the last.
PLACES = (128, 16, 1)
#: Bytes handled together; a longer text is taken in overlapping parts.
PART = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(3).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


_UP = _powers(_BASE, PART + LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PART + LENGTH)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Hasher:
    """Hashes of any stretches of one text part."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[codes] * _UP[: len(codes)])])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self._sums[ends] - self._sums[starts]) * _DOWN[starts])


def _last_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the place of the smallest, the last of equals."""
    places, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        later = values[step:] <= values[:-step]
        values = np.where(later, values[step:], values[:-step])
        places = np.where(later, places[step:], places[:-step])
        span += step
    return places


def anchored_ranges(text: np.ndarray, places: int) -> list[np.ndarray]:
    """``[anchor hashes, range hashes, first windows, last windows]`` of some text."""
    found = [[np.empty(0, np.int64)] * 4]
    size = LENGTH - places + 1
    for at in range(0, len(text) - LENGTH + 1, PART):
        part = text[at : at + PART + LENGTH - 1]
        hashed = Hasher(part)
        starts = np.arange(len(part) - size + 1)
        pieces = hashed(starts, starts + size)
        chosen = _last_smallest(pieces, places)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.append(first[1:], len(chosen)) - 1
        anchor = chosen[first]
        offset = ((anchor - first) * 1000 + last - anchor + LENGTH).astype(np.uint64)
        spans = _mix(hashed(first, last + LENGTH) + offset * np.uint64(_BASE))
        found.append([pieces[anchor].view(np.int64), spans.view(np.int64), first + at, last + at])
    return [np.concatenate(x) for x in zip(*found)]


def _lists(columns: list[list[np.ndarray]], types: list[pa.DataType], names: list[str]) -> pa.Array:
    """Arrays of equal lengths per row as one struct of lists."""
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in columns[0]])]).astype(np.int32))
    flat = [np.concatenate([*c, np.empty(0, t.to_pandas_dtype())]).astype(t.to_pandas_dtype()) for c, t in zip(columns, types)]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(f, t)) for f, t in zip(flat, types)], names)


def _range_finder(places: int):
    def ranges(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        """The ranges among the windows ``first`` to ``last`` of each text."""
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for text, first, last in zip(texts.cast(pa.binary()), firsts.to_pylist(), lasts.to_pylist()):
            codes = np.frombuffer(text.as_py(), np.uint8)
            found = []
            for low, high in zip(first, last):
                *hashes, start, end = anchored_ranges(codes[low : high + LENGTH], places)
                found.append([*hashes, start + low, end + low])
            for column, parts in zip(columns, zip(*found)):
                column.append(np.concatenate(parts))
        return _lists(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32()], ["anchor", "span", "first", "last"])

    return F.arrow_udf(ranges, "anchor array<bigint>, span array<bigint>, first array<int>, last array<int>")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``(doc_id, first, last)``: runs of windows that occur more than once."""
    texts = documents.where(F.octet_length("text") >= LENGTH).select("doc_id", "text")
    last = F.octet_length("text") - LENGTH
    searched = texts.select("*", F.array(F.lit(0)).alias("firsts"), F.array(last).alias("lasts"))
    repeated = None
    for places in PLACES:
        ranges = (
            searched.select("doc_id", _range_finder(places)("text", "firsts", "lasts").alias("r"))
            .select("doc_id", F.inline(F.arrays_zip("r.anchor", "r.span", "r.first", "r.last")).alias("anchor", "span", "first", "last"))
            .checkpoint()
        )
        met_again = ranges.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor").checkpoint()
        maybe = key_filter(met_again, "anchor")(F.col("anchor"))
        shared = ranges.where(maybe).join(met_again, "anchor", "left_semi").checkpoint()
        spans = (
            shared.groupBy("anchor", "span")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("place"))
            .checkpoint()
        )
        whole = shared.join(spans.where("copies > 1").select("span"), "span", "left_semi").select("doc_id", "first", "last")
        repeated = repeated.unionByName(whole) if repeated else whole
        if places > 1:
            # Passages that end or differ near an anchor give it several spans. One place
            # stands for each span, as equal spans hold equal windows.
            split = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
            borders = (
                spans.join(split, "anchor", "left_semi")
                .groupBy("place.doc_id")
                .agg(F.collect_list("place.first").alias("firsts"), F.collect_list("place.last").alias("lasts"))
                .checkpoint()
            )
            searched = texts.where(key_filter(borders, "doc_id")(F.col("doc_id"))).join(borders, "doc_id")
    return repeated


def _cut(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """What is left of each text, and how many bytes and runs went."""
    kept, removed, runs = [], [], []
    for text, first, last in zip(texts.cast(pa.binary()), firsts.to_pylist(), lasts.to_pylist()):
        codes = np.frombuffer(text.as_py(), np.uint8)
        change = np.zeros(len(codes) + 1, np.int32)
        np.add.at(change, np.array(first), 1)
        np.add.at(change, np.array(last) + LENGTH, -1)
        gone = np.cumsum(change)[:-1] > 0
        kept.append(codes[~gone].tobytes())
        removed.append(int(gone.sum()))
        runs.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed), pa.array(runs)], ["kept", "n_removed", "n_spans"])


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Per document ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs of removed bytes)."""
    gone = (
        repeated_ranges(documents)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
        .checkpoint()
    )
    touched = key_filter(gone, "doc_id")(F.col("doc_id"))
    plain = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    none = F.lit(0).cast("bigint")
    cut = F.arrow_udf(lambda t, f, g: _cut(t, f, g), "kept binary, n_removed bigint, n_spans bigint")
    changed = (
        documents.where(touched)
        .select("doc_id", "text")
        .join(gone, "doc_id")
        .select("doc_id", size, cut("text", F.col("ranges.first"), F.col("ranges.last")).alias("c"))
        .select("doc_id", "n_bytes", "c.n_removed", "c.n_spans", "c.kept")
    )
    whole = [none.alias("n_removed"), none.alias("n_spans"), plain.alias("kept")]
    untouched = documents.where(~touched).select("doc_id", size, *whole)
    passed = documents.where(touched).join(gone.select("doc_id"), "doc_id", "left_anti").select("doc_id", size, *whole)
    return untouched.unionByName(passed).unionByName(changed)


def repeated_text_report(documents: DataFrame) -> DataFrame:
    """``remove_repeated_text`` with the remaining bytes as a digest."""
    return remove_repeated_text(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
