"""Finding licence notices in texts, whole or quoted in pieces.

All notices and licence names go into one generalised suffix automaton over words. A
text is streamed through it once; after each word the automaton holds the longest piece
of any notice that ends there (the matching statistic). Long pieces of one notice that
stand close together are chained into a span, and a span that covers enough of the notice
gives the text that licence's label. Licence names are found at every place they stand.

Most words of most texts cannot extend a match, so only stretches in which every pair of
neighbouring words occurs in some notice are streamed; pieces of two or more words always
lie inside such a stretch.

Defined results: a null or empty text has no words, spans or labels. Notices that share
wording all get the span, each by its own coverage. Rows are judged one by one, so
repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeweave.llm.licence_texts import LICENCE_NAMES, LICENCE_NOTICES
from themeweave.llm.words import split_words

#: Shortest piece of a notice, in words, that counts towards a span.
MIN_PIECE = 5
#: Most foreign words between two pieces of one span.
MAX_GAP = 12
#: Least share of a notice's words that a span must cover.
MIN_COVERAGE = 0.5


@dataclass
class _State:
    length: int = 0
    link: int = -1
    follow: dict[int, int] = field(default_factory=dict)
    notices: int = 0
    names: tuple = ()


class LicenceAutomaton:
    """Suffix automaton of all notices and names; ``scan`` streams one text through it."""

    def __init__(self, notices: dict[str, str], names: dict[str, str]):
        self.vocabulary: dict[bytes, int] = {}
        self.labels = list(notices)
        sequences = [self._ids(text) for text in notices.values()]
        self.sizes = [len(s) for s in sequences]
        self.states = [_State()]
        for number, sequence in enumerate(sequences):
            self._add(sequence, 1 << number)
        name_ids = {label: [] for label in names.values()}
        ends = []
        for name, label in names.items():
            ids = self._ids(name)
            ends.append((self._add(ids, 0), len(ids), label))
            name_ids[label].append(ids)
            sequences.append(ids)
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(by_length):
            self.states[self.states[s].link].notices |= self.states[s].notices
        own: dict[int, list] = {}
        for state, size, label in ends:
            own.setdefault(state, []).append((size, label))
        for s in by_length:
            self.states[s].names = self.states[self.states[s].link].names + tuple(own.get(s, ()))
        # Which word may follow which inside a notice; the last row and column stand for
        # words that no notice has.
        size = len(self.vocabulary) + 1
        self.pairs = np.zeros((size, size), dtype=bool)
        for s in sequences:
            self.pairs[s[:-1], s[1:]] = True

    def _ids(self, text: str) -> list[int]:
        return [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in split_words(text.encode())]

    def _add(self, sequence: list[int], notice: int) -> int:
        """Insert one word sequence; returns the state of the whole sequence."""
        states, last = self.states, 0
        for word in sequence:
            known = states[last].follow.get(word)
            if known is not None and states[known].length == states[last].length + 1:
                last = known
            elif known is not None:
                last = self._split(last, word, known)
            else:
                new = len(states)
                states.append(_State(length=states[last].length + 1))
                at = last
                while at != -1 and word not in states[at].follow:
                    states[at].follow[word] = new
                    at = states[at].link
                if at == -1:
                    states[new].link = 0
                else:
                    target = states[at].follow[word]
                    exact = states[target].length == states[at].length + 1
                    states[new].link = target if exact else self._split(at, word, target)
                last = new
            states[last].notices |= notice
        return last

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter strings of ``target`` that end by ``word`` after ``at`` a state."""
        states, new = self.states, len(self.states)
        old = states[target]
        states.append(_State(states[at].length + 1, old.link, dict(old.follow)))
        old.link = new
        while at != -1 and states[at].follow.get(word) == target:
            states[at].follow[word] = new
            at = states[at].link
        return new

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Word count, names as ``(label, first, last)`` word numbers, and covered spans
        as ``(label, first, last, coverage)``."""
        words = split_words(text)
        if len(words) < 2:
            return len(words), [], []
        none = len(self.vocabulary)
        find = self.vocabulary.get
        ids = np.fromiter((find(w, none) for w in words), dtype=np.int32, count=len(words))
        linked = np.flatnonzero(self.pairs[ids[:-1], ids[1:]])
        if not len(linked):
            return len(words), [], []
        cuts = np.flatnonzero(np.diff(linked) > 1)
        starts = linked[np.concatenate([[0], cuts + 1])]
        stops = linked[np.concatenate([cuts, [len(linked) - 1]])] + 2
        names: list[tuple] = []
        pieces: list[tuple] = []
        for start, stop in zip(starts.tolist(), stops.tolist()):
            self._stream(ids[start:stop].tolist(), start, names, pieces)
        return len(words), names, self._spans(pieces)

    def _stream(self, ids: list[int], offset: int, names: list, pieces: list) -> None:
        states, state, length = self.states, 0, 0
        for at, word in enumerate(ids, offset):
            before, before_state = length, state
            while state and word not in states[state].follow:
                state = states[state].link
                length = states[state].length
            if word in states[state].follow:
                state = states[state].follow[word]
                length += 1
            if before >= MIN_PIECE and length <= before:
                pieces.append((at - before, at - 1, states[before_state].notices))
            for size, label in states[state].names:
                if length >= size:  # a state also stands for shorter endings of its name
                    names.append((label, at - size + 1, at))
        if length >= MIN_PIECE:
            end = offset + len(ids) - 1
            pieces.append((end - length + 1, end, states[state].notices))

    def _spans(self, pieces: list[tuple]) -> list[tuple]:
        spans = []
        for number, label in enumerate(self.labels):
            chain: list[int] = []  # first word, last word, covered words
            for first, last, notices in pieces + [(float("inf"), 0, -1)]:
                if not notices >> number & 1:
                    continue
                if chain and first - chain[1] - 1 > MAX_GAP:
                    coverage = min(1.0, chain[2] / self.sizes[number])
                    if coverage >= MIN_COVERAGE:
                        spans.append((label, chain[0], chain[1], coverage))
                    chain = []
                if not chain:
                    chain = [first, last, last - first + 1] if last else []
                elif last > chain[1]:
                    chain[2] += last - max(first - 1, chain[1])
                    chain[1] = last
        return spans


_PLACE = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
_SPAN = pa.struct([*_PLACE, ("coverage", pa.float64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("names", pa.list_(_PLACE)), ("spans", pa.list_(_SPAN))])
_FOUND_SQL = (
    "n_words bigint, names array<struct<label: string, first: bigint, last: bigint>>, "
    "spans array<struct<label: string, first: bigint, last: bigint, coverage: double>>"
)
_automaton: list[LicenceAutomaton] = []


def _scan_texts(texts: pa.Array) -> pa.Array:
    if not _automaton:
        _automaton.append(LicenceAutomaton(LICENCE_NOTICES, LICENCE_NAMES))
    place = ("label", "first", "last", "coverage")
    rows = []
    for text in texts.cast(pa.binary()):
        count, names, spans = _automaton[0].scan(text.as_py() or b"")
        rows.append(
            {"n_words": count, "names": [dict(zip(place, n)) for n in names], "spans": [dict(zip(place, s)) for s in spans]}
        )
    return pa.array(rows, _FOUND)


def licence_findings(text: Column) -> Column:
    """``struct<n_words, names, spans>``: word count, places of licence names, and covered
    spans of licence notices in a text column."""

    def scan(texts: pa.Array) -> pa.Array:
        return _scan_texts(texts)

    return F.arrow_udf(scan, _FOUND_SQL)(text)


def scan_licences(documents: DataFrame) -> DataFrame:
    """One row per document: where licences are named (``n_base``, ``first_word``,
    ``last_word``, ``base_labels``), all labels including those of covered notices, the
    spans themselves, and ``score``: 1 where a licence is named, else the best coverage of
    a notice."""
    found = documents.select("doc_id", licence_findings(F.col("text")).alias("found"))
    names, spans = F.col("found.names"), F.col("found.spans")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(names).cast("bigint").alias("n_base"),
        F.array_min(names["first"]).alias("first_word"),
        F.array_max(names["first"]).alias("last_word"),
        joined(names["label"]).alias("base_labels"),
        joined(F.concat(names["label"], spans["label"])).alias("labels"),
        F.when(F.size(names) > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)))
        .alias("score"),
        spans.alias("spans"),
    )
