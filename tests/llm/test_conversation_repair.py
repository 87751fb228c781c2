"""Conversation repair against a plain search over all edits, on turns made up for the test."""

import hashlib
import random
import re

from themeweave.llm import conversation_repair

LEGAL = re.compile(r"(s?(ua)+)?\Z")
STEPS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def faults_of(turns):
    """The first fault of each turn."""
    earlier, found = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in earlier else "truncated" if bare[-1] not in ".!?" else ""
        earlier.add((role, text))
        found.append(fault)
    return found


def cheapest(turns, faults):
    """Least ``(cost, edits, repaired turns)`` by trying every edit at every place."""
    best = {state: (0, "", ()) if state in ("", "a") else None for state in STEPS}
    for left in range(len(turns), -1, -1):
        here = {}
        for state in STEPS:
            options = [] if left < len(turns) or best[state] is None else [best[state]]
            if left < len(turns):
                role, text = turns[left][1:]
                options.append((best[state][0] + 4, "D" + best[state][1], best[state][2]))
                extra = 3 if faults[left] == "truncated" else 0
                if faults[left] in ("", "truncated"):
                    for initial, after in STEPS[state].items():
                        if role[:1] == initial:
                            cost, edits, rest = best[after]
                            options.append((cost + extra, "K" + edits, (f"{role}:{text}", *rest)))
                        if initial != "s":
                            cost, edits, rest = best[after]
                            name = {"u": "user", "a": "assistant"}[initial]
                            options.append((cost + extra + 3, "R" + edits, (f"{name}:{text}", *rest)))
            here[state] = min(options, default=None)
        for _ in range(3):  # a few rounds of insertions, each of which costs something
            for state in STEPS:
                for initial, after in STEPS[state].items():
                    if initial != "s" and here[after] is not None:
                        cost, edits, rest = here[after]
                        name = {"u": "user", "a": "assistant"}[initial]
                        option = (cost + 3, "I" + edits, (f"{name}:", *rest))
                        here[state] = option if here[state] is None else min(here[state], option)
        best = here
    return best[""]


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(3)
    texts = ["Yes.", "No", "Why?", " ", "", "ok then", "Fine!\n", "No. ", "über."]
    rows = []
    for conversation in range(300):
        for turn in range(draw.randrange(1, 12)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            text = draw.choice(texts) if draw.random() < 0.6 else f"Answer {turn}."
            rows += [(conversation, turn * draw.choice([1, 1, 2]) + 100 * turn, role, text)] * draw.choice([1, 1, 1, 1, 3])
    rows += [(900, turn, "user", "Again.") for turn in range(700)]  # one long run
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(table, table).collect()}
    assert len(found) == 301
    for conversation, row in found.items():
        turns = [r[1:] for r in rows if r[0] == conversation]
        faults = faults_of(turns)
        cost, edits, repaired = cheapest(turns, faults)
        numbers = {t[0] for t in turns}
        pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
        assert (row["cost"], row["audit"]) == (cost, edits), conversation
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        assert LEGAL.match("".join(line[0] for line in repaired))


def test_odd_turns_have_defined_results(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, audit string, digest int"
    rows = [
        (1, None, "user", "Hello.", "x", 1),
        (1, 0, "assistant", "Hi.", "x", 1),
        (2, None, None, None, "x", 1),
        (None, 5, "user", "Who?", "x", 1),
        (3, 2**62, "", "No role.", None, None),
    ]
    table = spark.createDataFrame(rows, schema)
    asked = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id bigint")
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(table, asked).collect()}
    empty = hashlib.sha256().hexdigest()
    assert len(found) == 5
    assert (found[1]["audit"], found[1]["gaps"], found[1]["cost"]) == ("KK", 0, 0)
    assert (found[2]["audit"], found[2]["blank"], found[2]["gaps"], found[2]["repaired_sha256"]) == ("D", 1, 0, empty)
    assert found[None]["audit"] == "KI" and found[3]["audit"] == "D"
    assert (found[4]["audit"], found[4]["cost"], found[4]["repaired_sha256"]) == ("", 0, empty)
    none = table.limit(0)
    assert conversation_repair.repair_report(none, none).collect() == []
