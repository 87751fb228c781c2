"""Repairing conversations whose turns are blank, doubled, cut off or out of turn.

A repaired conversation is empty or alternates between user and assistant, after one
optional system turn, and ends with the assistant. Four edits lead there, each with a cost:

* ``K`` keeps a turn; a cut-off one costs 3 when it stays;
* ``R`` gives a turn the role that is due, user or assistant, for 3 more;
* ``D`` deletes a turn for 4, which blank and doubled turns need;
* ``I`` inserts an empty turn of the role that is due for 3.

Of the cheapest repairs, the one whose edits come first in ASCII order is taken.

A turn matters to the choice only by its role and fault. Equal turns in a row are one run,
and a run of any length is crossed with the cached powers of two of its transition, a small
matrix under minimum and sum. The edits are then read off run by run. Tasks read the sorted
turns of a conversation as a stream and keep one sign and one count per run, so a very long
conversation needs memory for its list of edits, not for its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"
_FINE, _CUT_OFF, _TO_DELETE = range(3)
_DELETE, _INSERT, _REROLE, _STAYS_CUT_OFF = 4, 3, 3, 3
_NEVER = 1 << 60

# Where a repaired conversation stands, named for its last turn, and what may follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}
#: Cost of the turns still to insert after the last one.
_TO_FINISH = (0, 2 * _INSERT, _INSERT, 0)


def _edits(sign: int, state: int):
    """``(edit, cost, next state)`` of the edits that use up a turn; ``sign`` joins the
    turn's role and fault."""
    role, fault = divmod(sign, 3)
    yield "D", _DELETE, state
    if fault != _TO_DELETE:
        extra = _STAYS_CUT_OFF if fault == _CUT_OFF else 0
        if role == _DUE[state] or (role == _SYSTEM and state == _START):
            yield "K", extra, role
        yield "R", _REROLE + extra, _DUE[state]


def _through(left, right):
    """The transition that makes ``left`` and then ``right``."""
    return tuple(tuple(min(a + right[k][j] for k, a in enumerate(row)) for j in range(4)) for row in left)


@lru_cache(maxsize=None)
def _power(sign: int, exponent: int):
    """Least cost from state to state over ``2 ** exponent`` turns of one sign, with all
    insertions before each of them."""
    if exponent:
        half = _power(sign, exponent - 1)
        return _through(half, half)
    inserted = [[_NEVER] * 4 for _ in range(4)]
    used = [[_NEVER] * 4 for _ in range(4)]
    for state in range(4):
        at, cost = state, 0
        for _ in range(3):
            inserted[state][at] = min(inserted[state][at], cost)
            at, cost = _DUE[at], cost + _INSERT
        for _, cost, after in _edits(sign, state):
            used[state][after] = min(used[state][after], cost)
    return _through(inserted, used)


def _before_run(sign: int, count: int, costs):
    """Least costs to the end, by state, before a run; ``costs`` are those after it."""
    exponent = 0
    while count:
        if count & 1:
            costs = tuple(min(map(int.__add__, row, costs)) for row in _power(sign, exponent))
        count >>= 1
        exponent += 1
    return costs


@lru_cache(maxsize=1 << 16)
def _step(sign: int, costs):
    """As ``_before_run`` for one turn, with the least cost taken off, and the edits to choose
    in each state."""
    before = _before_run(sign, 1, costs)
    choices = []
    for state in range(4):
        edits, at = "", state
        while True:
            options = [(edit, cost + costs[after], after) for edit, cost, after in _edits(sign, at)]
            options.append(("I", _INSERT + before[_DUE[at]], None))
            edit, _, after = min(option for option in options if option[1] == before[at])
            edits += edit
            if edit != "I":
                break
            at = _DUE[at]
        choices.append((edits, after))
    least = min(before)
    return tuple(cost - least for cost in before), tuple(choices)


def cheapest_edits(signs: array, counts: array) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a list of runs."""
    costs = [_TO_FINISH]
    for sign, count in zip(reversed(signs), reversed(counts)):
        costs.append(_before_run(sign, count, costs[-1]))
    total = costs.pop()[_START]
    state, edits = _START, []
    for sign, count in zip(signs, counts):
        after = costs.pop()
        least = min(after)
        after = tuple(cost - least for cost in after)
        steps = []
        for _ in range(count):
            after, choices = _step(sign, after)
            steps.append(choices)
        for choices in reversed(steps):
            edit, state = choices[state]
            edits.append(edit)
    return total, "".join(edits) + "I" * (_TO_FINISH[state] // _INSERT)


class _Summary:
    """What one conversation's sorted turns add up to."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.signs, self.counts = array("b"), array("q")
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = None
        self.distinct = 0
        self.initial = None

    def _add(self, role: int, fault: int, count: int) -> None:
        sign = 3 * role + fault
        if self.signs and self.signs[-1] == sign:
            self.counts[-1] += count
        else:
            self.signs.append(sign)
            self.counts.append(count)

    def add(self, turn, initial: str, ending: str, seen: bool, copies: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in _LEGAL_PAIRS
        self.illegal += copies - 1
        self.initial = initial
        role = _INITIALS.get(initial, _START)
        if ending == "" or seen:
            self._add(role, _TO_DELETE, copies)
            if ending == "":
                self.blank += copies
            else:
                self.duplicate += copies
            return
        cut_off = ending not in ".!?"
        self.truncated += cut_off
        self._add(role, _CUT_OFF if cut_off else _FINE, 1)
        if copies > 1:
            self._add(role, _TO_DELETE, copies - 1)
            self.duplicate += copies - 1

    def row(self) -> dict:
        cost, audit = cheapest_edits(self.signs, self.counts)
        return {
            "conv_id": self.conversation,
            "gaps": self.last - self.first + 1 - self.distinct if self.distinct else 0,
            "blank": self.blank,
            "duplicate": self.duplicate,
            "truncated": self.truncated,
            "illegal": self.illegal,
            "cost": cost,
            "audit": audit,
        }


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLAN = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string())])
#: Conversations put into one batch of results.
_BATCH = 2000


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts as one space, and the text's digest, which settles the
    order of turns with equal numbers and roles."""
    filled = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    return filled.withColumn("digest", F.unhex(F.md5("text")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation the faults found and the cheapest repair.

    ``turns``: ``conv_id, turn, role, text``; other columns are not looked at. Returns
    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. Turns are taken by
    number, those without one first. ``gaps`` are missing turn numbers. A turn has one fault:
    it is blank, repeats the role and text of an earlier turn, or does not end with ``.``,
    ``!`` or ``?``. ``illegal`` counts neighbours whose roles don't follow each other. Null
    roles and texts count as one space. Turns without a conversation form one of their own.
    """
    ending = F.right(F.rtrim(F.col("text"), F.lit(_SPACES)), F.lit(1))
    # Copies of a turn become one row before they are shuffled.
    merged = (
        _ordered(turns)
        .groupBy("conv_id", "turn", "role", "digest", ending.alias("ending"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    first = merged.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first"), F.count(F.lit(1)).alias("places")
    )
    told = first.where(F.col("places") > 1).select(
        F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first"
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    seen = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    marked = merged.join(told, same, "left").select(
        "conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"), "ending", seen.alias("seen"), "copies"
    )
    streamed = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    columns = ["conv_id", "turn", "initial", "ending", "seen", "copies"]

    def plan(batches):
        current, done = None, []
        for batch in batches:
            for conversation, *turn in zip(*[batch.column(name).to_pylist() for name in columns]):
                if current is None or current.conversation != conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Summary(conversation)
                    if len(done) == _BATCH:
                        yield pa.RecordBatch.from_pylist(done, _PLAN)
                        done = []
                current.add(*turn)
        if current is not None:
            done.append(current.row())
        yield pa.RecordBatch.from_pylist(done, _PLAN)

    schema = "conv_id bigint, " + ", ".join(f"{name} bigint" for name in _COUNTS) + ", audit string"
    return streamed.select(*columns).mapInArrow(plan, schema)


_TURN = pa.schema(
    [("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
)


def _apply(batches):
    """Repaired turns from rows sorted by conversation, its edits first, then its turns."""
    conversation, edits, at, state, position = None, None, 0, _START, 0

    def inserted():
        nonlocal at, state, position
        while edits is not None and at < len(edits) and edits[at] == "I":
            at, state, position = at + 1, _DUE[state], position + 1
            yield conversation, position - 1, "I", _ROLES[state], ""

    for batch in batches:
        out = []
        for owner, plan, role, text in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text")]):
            if plan is not None:
                out.extend(inserted())
                conversation, edits, at, state, position = owner, plan, 0, _START, 0
                continue
            out.extend(inserted())
            edit = edits[at]
            at += 1
            if edit == "D":
                continue
            state = _DUE[state] if edit == "R" else _INITIALS[role[0]]
            out.append((conversation, position, edit, _ROLES[state] if edit == "R" else role, text))
            position += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, _TURN.types)], schema=_TURN)
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(list(zip(*inserted())) or [()] * 5, _TURN.types)], schema=_TURN
    )


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, position, edit, role, text``.

    ``plan`` comes from ``plan_repairs`` over the same turns. The rows of a conversation stand
    together and in order within their partition.
    """
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = plan.select("conv_id", "audit")
    merged = rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    streamed = merged.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return streamed.select("conv_id", "audit", "role", "text").mapInArrow(
        _apply, "conv_id bigint, position bigint, edit string, role string, text string"
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of each conversation's ``role:text`` lines.

    ``repaired`` must be the direct result of ``repaired_turns``. A digest reads its text from
    start to end, so one task streams each conversation and keeps nothing of it.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches):
        conversation, state = None, None
        for batch in batches:
            done = []
            rows = zip(*[batch.column(name).to_pylist() for name in ("conv_id", "position", "role", "text")])
            for owner, position, role, text in rows:
                if position == 0:
                    if state is not None:
                        done.append({"conv_id": conversation, "repaired_sha256": state.hexdigest()})
                    conversation, state = owner, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": state.hexdigest()}], schema)

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct ``conv_id`` of ``conversations``: the columns of ``plan_repairs``
    and the digest of the repaired text. A conversation without turns, or with none left, has
    zeros, no edits or only deletions, and the digest of an empty text."""
    plan = plan_repairs(turns).checkpoint()
    digests = conversation_digests(repaired_turns(turns, plan)).withColumnRenamed("conv_id", "digested")
    asked = conversations.select(F.col("conv_id").cast("bigint").alias("asked")).distinct()
    joined = asked.join(plan, F.col("asked").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("asked").eqNullSafe(F.col("digested")), "left"
    )
    return joined.select(
        F.col("asked").alias("conv_id"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
