"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from kestrel.llm.conversations import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string"
SPACE = " \t\n\v\f\r"


def all_edits(turns, inserts=2):
    """Every way to edit ``(initial, fault)`` turns: cost and letters, by brute force."""
    for kinds in product("KRD", repeat=len(turns)):
        for gaps in product(range(inserts + 1), repeat=len(turns) + 1):
            roles, cost, audit = "", 5 * sum(gaps), "I" * gaps[0]
            options = ["?" * gaps[0]]
            for (initial, fault), kind, gap in zip(turns, kinds, gaps[1:]):
                if kind == "D":
                    cost += 2
                elif fault in ("blank", "duplicate"):
                    break
                else:
                    cost += (kind == "R") + 5 * (fault == "truncated")
                    options.append("?" if kind == "R" else initial)
                options.append("?" * gap)
                audit += kind + "I" * gap
            else:
                roles = "".join(options)
                for system in ("", "s"):
                    rest = len(roles) - len(system)
                    target = system + "ua" * (rest // 2)
                    if rest % 2 == 0 and rest >= 2 * len(system) and all(
                        have == want or (have == "?" and want != "s") for have, want in zip(roles, target)
                    ):
                        yield cost, audit


FAULTS = ["fine", "blank", "duplicate", "truncated"]


def coded(turns):
    return bytes(4 * "suax".index(initial) + FAULTS.index(fault) for initial, fault in turns)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3], ids=["hash", "clashing"])
def test_cheapest_edits_equal_a_search_through_all(modulus):
    rng = random.Random(5)
    cases = [[(rng.choice("suax"), rng.choice(FAULTS + ["fine"] * 4)) for _ in range(n)] for n in (0, 1, 2, 3, 3, 4) for _ in range(3 if n == 4 else 25)]
    for turns in cases:
        assert cheapest_edits(coded(turns), modulus, room=4) == min(all_edits(turns)), turns


def plain_edits(turns):
    """The same search with whole strings, which is quadratic."""
    best = {"": (0, "")}
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    def put(into, state, cost, audit):
        into[state] = min(into.get(state, (cost, audit)), (cost, audit))

    def insert():
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                put(best, follows[state], cost + 5, audit + "I")

    for initial, fault in turns:
        insert()
        after = {}
        for state, (cost, audit) in best.items():
            put(after, state, cost + 2, audit + "D")
            if fault in ("fine", "truncated"):
                cost += 5 * (fault == "truncated")
                if initial == follows[state] or (initial == "s" and state == ""):
                    put(after, initial, cost, audit + "K")
                put(after, follows[state], cost + 1, audit + "R")
        best = after
    insert()
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7], ids=["hash", "clashing"])
@pytest.mark.parametrize("roles", ["suax", "ua", "u", "xa"])
def test_long_conversations(modulus, roles):
    rng = random.Random(6)
    turns = [(rng.choice(roles), rng.choice(FAULTS + ["fine"] * 6)) for _ in range(1500)]
    assert cheapest_edits(coded(turns), modulus, room=100) == plain_edits(turns)


def expected(rows):
    """Reports and repaired turns by plain Python."""
    found = {}
    for conv in {row[0] for row in rows}:
        own = [(row[1], " " if row[2] is None else row[2], " " if row[3] is None else row[3]) for row in rows if row[0] == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.md5(r[2].encode()).digest()))
        seen, faults = set(), []
        for _, role, text in own:
            body = text.rstrip(SPACE)
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "fine" if body[-1] in ".!?" else "truncated")
            seen.add((role, text))
        initials = [role[:1] if role[:1] and role[:1] in "sua" else "x" for _, role, _ in own]
        cost, audit = plain_edits(list(zip(initials, faults)))
        known = {turn for turn, _, _ in own if turn is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        repaired, left = [], iter(own)
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(left)[1:]
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if repaired and repaired[-1][1][:1] == "u" else "user"
            repaired.append((edit, role, text))
        lines = "\n".join(f"{role}:{text}" for _, role, text in repaired)
        counts = [faults.count(kind) for kind in FAULTS[1:]]
        found[conv] = ((gaps, *counts, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()), repaired)
    return found


# Invented for the test: conversations with every kind of fault, and one much longer than the others.
MADE_UP = [
    (1, 0, "system", "Be kind.", 1, "x"), (1, 1, "user", "Hello?", 1, None), (1, 2, "assistant", "Hi!\n", None, None),
    (2, 5, "user", "So", 1, None), (2, 9, "user", "So", 1, None), (2, 9, "user", "So", 1, None), (2, 9, "assistant", " \n", 1, None),
    (3, None, None, None, None, None), (3, None, "unicorn", "Yes.", None, None), (3, 2, "", "No.", None, None),
    (None, 1, "assistant", "Été.", None, None), (None, None, "user", "日本。", None, None),
    (4, 1, "assistant", "", None, None), (2**60 + 1, 2**55 + 1, "user", "Far away.", None, None),
    (5, 1, "user", "word " * 30_000 + ".", None, None), (5, 2, "assistant", "Right.", None, None),
]


def made_up():
    rng = random.Random(7)
    texts = ["One.", "Two!", "Three", "", "Four?"] + [f"Answer {k}." for k in range(300)]
    return MADE_UP + [(6, rng.randrange(900), rng.choice(["user", "assistant", "system"]), rng.choice(texts), 0, "") for _ in range(700)]


def test_report_equals_plain_python(spark):
    rows = made_up()
    found = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = expected(rows)
    assert {row["conv_id"]: tuple(row)[1:] for row in found} == {conv: report for conv, (report, _) in want.items()}
    assert len(found) == len(want)


def test_repaired_turns_keep_their_texts(spark):
    rows = made_up()
    found = repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    want = expected(rows)
    for conv in want:
        own = [tuple(row)[1:] for row in found if row["conv_id"] == conv]
        assert own == [(k + 1, *turn) for k, turn in enumerate(want[conv][1])]
        initials = "".join(role[:1] for _, _, role, _ in own)
        assert re.fullmatch("(s?(ua)+)?", initials)


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert repaired_turns(spark.createDataFrame([], SCHEMA)).collect() == []
