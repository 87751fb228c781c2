"""Counting the tokens of a BPE vocabulary with a finite-state transducer.

The vocabulary is compiled into a deterministic transducer that reads a text character by
character; each transition carries how many tokens the text read so far gains (or loses,
when a longer piece swallows shorter ones). A state holds what can still matter: for every
recent position from which a piece may yet be completed, the place in the piece trie, the
token that ends there, and the count relative to now. The token that ends at a position
is the one that BPE leaves standing next to the token before it, which is looked up once
per pair. States and transitions are made when first needed and kept.

Long texts are read in chunks. A chunk's state map says what it does from any entry state:
the head before its first word start depends on the entry state, everything after it does
not. Maps compose associatively, so they are merged pairwise like a prefix scan.

Defined results: a null or empty text has no tokens. Each row is counted by itself.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeweave.llm.piece_model import SPACE, WORD, PieceModel, WordCache, load_piece_model, model_path

MODEL = "piece_bpe_32k.model"
CHUNK = 1 << 16
MAX_STATES = 200_000


class TokenTransducer:
    """Deterministic transducer from characters to token counts for one vocabulary."""

    def __init__(self, model: PieceModel):
        self._scores = {piece.replace(SPACE, " "): model.library.get_score(i) for piece, i in model.pieces.items()}
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[str | None] = [None]
        for piece in self._scores:
            node = 0
            for character in piece:
                following = self._children[node].setdefault(character, len(self._children))
                if following == len(self._children):
                    self._children.append({})
                    self._ends.append(None)
                node = following
            self._ends[node] = piece
        self._adjacent: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is the dictionary of its transitions; its open places are under "".
        self._states: dict[tuple, dict] = {}
        self._start = self._state(((0, "", 0),))

    def _state(self, places: tuple) -> dict:
        known = self._states.get(places)
        if known is None:
            known = self._states[places] = {"": places}
        return known

    def _stand_side_by_side(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` best piece first ends in just these two;
        ``left`` is empty where nothing can merge with ``right``."""
        known = self._adjacent.get((left, right))
        if known is not None:
            return known
        parts, scores = list(left + right), self._scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(self._adjacent) > 2_000_000:
            self._adjacent.clear()
        answer = self._adjacent[left, right] = parts == ([left, right] if left else [right])
        return answer

    def _step(self, state: dict, character: str) -> tuple[dict, int]:
        """Next state and token gain; computed once for each state and character."""
        gained, token, places = None, "", []
        for node, before, count in state[""]:
            node = self._children[node].get(character)
            if node is None:
                continue
            places.append((node, before, count))
            piece = self._ends[node]
            if piece and gained is None and self._stand_side_by_side(before, piece):
                gained, token = count + 1, piece
        if gained is None:  # no piece has this character: it falls back to its bytes
            gained, places = len(character.encode()), []
        following = (*((n, b, c - gained) for n, b, c in places if self._children[n]), (0, token, 0))
        state[character] = step = self._state(following), gained
        return step

    def count(self, text: str) -> int:
        """Tokens of a text that starts at a word start."""
        if len(self._states) > MAX_STATES:
            self._reset()
        state, total = self._start, 0
        for character in text:
            state, gained = state.get(character) or self._step(state, character)
            total += gained
        return total


class StateMap(NamedTuple):
    """What a chunk does: ``head`` is read from the entry state; if a word starts in the
    chunk, ``count`` tokens follow for certain and ``tail`` is left unfinished."""

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts tokens of whole texts chunk by chunk."""

    def __init__(self, model: PieceModel, chunk: int = CHUNK):
        if not model.by_word:
            raise ValueError("the vocabulary has pieces that cross word starts")
        self._chunk = chunk
        self._words = WordCache(TokenTransducer(model).count)

    def _map(self, chunk: str) -> StateMap:
        stretches = WORD.findall(chunk)
        if chunk[0] != " ":
            head, *stretches = stretches
        else:  # these spaces may continue a stretch of the chunk before
            head = ""
            if len(stretches) > 1 or stretches[0].strip(" "):
                spaces = len(chunk) - len(chunk.lstrip(" "))
                head, stretches[0] = chunk[:spaces], stretches[0][spaces:]
                return self._after_spaces(head, stretches)
            return StateMap(chunk)
        return self._rest(head, stretches)

    def _after_spaces(self, spaces: str, stretches: list[str]) -> StateMap:
        # The first word goes with its spaces, whose number the chunk before may raise.
        return self._rest(spaces + stretches[0], stretches[1:])

    def _rest(self, head: str, stretches: list[str]) -> StateMap:
        if not stretches:
            return StateMap(head)
        return StateMap(head, sum(map(self._words.__getitem__, stretches[:-1])), stretches[-1])

    def _count(self, text: str) -> int:
        return sum(map(self._words.__getitem__, WORD.findall(text)))

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two neighbouring chunks."""
        if left.tail is None:
            joined = self._map(left.head + right.head)
        else:
            joined = self._map(left.tail + right.head)
            joined = StateMap("", 0, left.tail + right.head) if joined.tail is None else StateMap("", self._count(joined.head) + joined.count, joined.tail)
            joined = StateMap(left.head, left.count + joined.count, joined.tail)
        if right.tail is None:
            return joined
        if joined.tail is None:
            return StateMap(joined.head, right.count, right.tail)
        return StateMap(joined.head, joined.count + self._count(joined.tail) + right.count, right.tail)

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        maps = [self._map(text[i : i + self._chunk]) for i in range(0, len(text), self._chunk)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2 :]
        return self._count(maps[0].head) + maps[0].count + self._count(maps[0].tail or "")


_counters: dict[str, TokenCounter] = {}


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of a text column under the vocabulary at ``path``."""

    def count(texts: pa.Array) -> pa.Array:
        if path not in _counters:
            _counters[path] = TokenCounter(load_piece_model(path))
        return pa.array([_counters[path].count(t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def document_token_counts(documents: DataFrame, limit: int = 4096, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its UTF-8 length, token count, and whether it exceeds ``limit``."""
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count_tokens(F.col("text"), model_path(tokenizer_dir, MODEL)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
