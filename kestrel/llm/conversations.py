"""Repair of conversations whose turns are missing, repeated, blank, cut off or in the wrong role.

A repaired conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant; it may also be empty. Turns can be kept, given another
role, deleted or inserted at a price. The cheapest edits of each conversation are found from
one letter a turn, without its text: the search reads the turns in order and keeps the best
edits for each role that may come last. These strings of edits share their beginnings, as nodes
of a tree; where two cost the same, the first letter in which they differ decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
LEFT_TRUNCATED = 5  # for a truncated turn that isn't deleted
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
_ROLES = "sua"  # initials; any other role must be changed
_SPACE = " \t\n\v\f\r"
_SHORT = 64

# What a repaired conversation holds so far: nothing, a system turn, or it ends with user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {
    (_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER,
    (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER,
}
_WANTED = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_FULL = {"u": "user", "a": "assistant"}


class Edits:
    """Strings of edits as nodes of a tree: each is its parent's string and one letter more.

    A node knows its ancestors 1, 2, 4, 8... steps up and a rolling hash of its string, so the
    first difference of two strings is found in logarithmic time. Equal hashes are never
    trusted: the letters are compared, once for each pair of nodes.
    """

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus = modulus
        self.letter, self.length, self.hash = [""], [0], [0]
        self.above: list[list[int]] = [[]]
        self.equal: dict[int, int] = {}  # node -> an earlier node with the same string

    def add(self, parent: int, letter: str) -> int:
        above = [parent]
        while len(self.above[above[-1]]) >= len(above):
            above.append(self.above[above[-1]][len(above) - 1])
        self.above.append(above)
        self.letter.append(letter)
        self.length.append(self.length[parent] + 1)
        self.hash.append((self.hash[parent] * 1_000_003 + ord(letter)) % self.modulus)
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.above[node][0]
        return "".join(reversed(letters))

    def _up_to(self, node: int, length: int) -> int:
        while (steps := self.length[node] - length) > 0:
            node = self.above[node][steps.bit_length() - 1]
        return node

    def _first(self, node: int) -> int:
        while node in self.equal:
            node = self.equal[node]
        return node

    def same(self, x: int, y: int) -> bool:
        """Whether two strings of one length are equal, letter by letter."""
        if self.hash[x] != self.hash[y]:
            return False
        compared = []
        while (x := self._first(x)) != (y := self._first(y)):
            if self.letter[x] != self.letter[y]:
                return False
            compared.append((max(x, y), min(x, y)))
            x, y = self.above[x][0], self.above[y][0]
        self.equal.update(compared)
        return True

    def less(self, x: int, y: int) -> bool:
        """Whether the string of ``x`` comes before that of ``y`` in ASCII order."""
        length = min(self.length[x], self.length[y])
        a, b = self._up_to(x, length), self._up_to(y, length)
        if self.same(a, b):
            return self.length[x] < self.length[y]
        for step in reversed(range(len(self.above[a]))):
            if step < len(self.above[a]) and self.hash[self.above[a][step]] != self.hash[self.above[b][step]]:
                a, b = self.above[a][step], self.above[b][step]
        if not self.same(self.above[a][0], self.above[b][0]):  # different strings had one hash on the way
            return self.text(x) < self.text(y)
        return self.letter[a] < self.letter[b]


def cheapest_edits(turns: bytes, modulus: int = (1 << 61) - 1, room: int = 8192) -> tuple[int, str]:
    """The least cost of a repair and its edits, one letter each; of equally cheap ones the first in ASCII order.

    ``turns`` has a byte for each turn: four times the place of its role's initial in ``sua``
    (3 for others) plus its fault. Beginnings that all candidates share are written out
    whenever the tree has outgrown its ``room``, so it stays small for very long conversations.
    """
    edits, done = Edits(modulus), []
    best: dict[int, tuple[int, int]] = {_START: (0, 0)}  # what it ends with -> cost and node

    def offer(into: dict[int, tuple[int, int]], state: int, cost: int, parent: int, letter: str) -> None:
        old = into.get(state)
        if old is None or cost < old[0]:
            into[state] = (cost, edits.add(parent, letter))
        elif cost == old[0]:
            node = edits.add(parent, letter)
            if edits.less(node, old[1]):
                into[state] = (cost, node)

    def insert() -> None:
        for sources, target in (((_START, _SYSTEM, _ASSISTANT), _USER), ((_USER,), _ASSISTANT)):
            for state in sources:
                if state in best:
                    offer(best, target, best[state][0] + PRICES[INSERT], best[state][1], INSERT)

    limit = room
    for turn in turns:
        insert()
        role, fault = (_ROLES + "-")[turn >> 2], turn & 3
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + PRICES[DELETE], node, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            stays = cost + (LEFT_TRUNCATED if fault == TRUNCATED else 0)
            if (state, role) in _NEXT:
                offer(after, _NEXT[state, role], stays + PRICES[KEEP], node, KEEP)
            if role != _WANTED[state]:
                offer(after, _NEXT[state, _WANTED[state]], stays + PRICES[REROLE], node, REROLE)
        best = after
        if len(edits.letter) > limit:
            texts = [edits.text(node) for _, node in best.values()]
            shared = len(commonprefix(texts))
            done.append(texts[0][:shared])
            edits, known = Edits(modulus), {}
            for state, text in zip(best, texts):
                node = 0
                for letter in text[shared:]:
                    if (node, letter) not in known:
                        known[node, letter] = edits.add(node, letter)
                    node = known[node, letter]
                best[state] = (best[state][0], node)
            limit = room + 2 * len(edits.letter)
    insert()
    cost, node = best[_START]
    if _ASSISTANT in best:
        other = best[_ASSISTANT]
        if other[0] < cost or (other[0] == cost and edits.less(other[1], node)):
            cost, node = other
    return cost, "".join(done) + edits.text(node)


@lru_cache(maxsize=100_000)
def _short_edits(turns: bytes) -> tuple[int, str]:
    """Short conversations with the same letters are common."""
    return cheapest_edits(turns)


def _table(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """Rows that begin with a long id or None; pandas would make floats of ids beside a None."""
    frame = pd.DataFrame([row[1:] for row in rows], columns=columns[1:])
    frame.insert(0, columns[0], pd.array([row[0] for row in rows], dtype="Int64"))
    return frame


def _known(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


def _ordered(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return conversations.select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        _known(role_col).alias("role"),
        _known(text_col).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text")))


_ORDER = ["conv", "turn", "role", "digest"]  # nulls come first in an ascending sort
_PLAN = "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_PLANNED = [column.split()[0] for column in _PLAN.split(", ")]


def _plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation; texts stay out of this shuffle."""
    body = F.rtrim("text", F.lit(_SPACE))
    again = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    facts = turns.select(
        "conv", "turn", "role", "digest", (body == "").alias("blank"),
        (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("cut"),
    )
    fault = F.when(F.col("blank"), BLANK).when(again, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(FINE)
    initial = F.position(F.substring("role", 1, 1), F.lit(_ROLES))
    role = F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1)
    letters = facts.select(*_ORDER, (4 * role + fault).cast("int").alias("letter"))
    letters = letters.repartition("conv").sortWithinPartitions(*_ORDER)
    letters = letters.select(
        F.coalesce("conv", F.lit(0)).alias("conv"), F.col("conv").isNull().alias("no_conv"),
        F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNull().alias("no_turn"), "letter",
    )

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_conv, parts, first, last, distinct = None, [], None, None, 0

        def row() -> tuple:
            turns = b"".join(parts)
            cost, audit = _short_edits(turns) if len(turns) <= _SHORT else cheapest_edits(turns)
            codes = np.frombuffer(turns, dtype=np.uint8)
            roles, faults = codes >> 2, np.bincount(codes & 3, minlength=4).tolist()
            pairs = 4 * roles[:-1] + roles[1:]
            legal = np.isin(pairs, [4 * _ROLES.index(x) + _ROLES.index(y) for x, y in ("su", "ua", "au")])
            gaps = 0 if first is None else last - first + 1 - distinct
            return (None if open_conv[0] else open_conv[1], gaps, *faults[1:], len(pairs) - int(legal.sum()), cost, audit)

        for batch in batches:
            if not len(batch):
                continue
            conv, unnamed, turn, unknown = (batch[c].to_numpy() for c in ("conv", "no_conv", "turn", "no_turn"))
            letters = batch["letter"].to_numpy().astype(np.uint8).tobytes()
            cuts = np.flatnonzero((conv[1:] != conv[:-1]) | (unnamed[1:] != unnamed[:-1])) + 1
            rows = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(conv)]):
                name = (bool(unnamed[start]), int(conv[start]))
                if name != open_conv:
                    if open_conv is not None:
                        rows.append(row())
                    open_conv, parts, first, last, distinct = name, [], None, None, 0
                parts.append(letters[start:end])
                turns = turn[start:end][~unknown[start:end]]
                if len(turns):
                    distinct += int((turns[1:] != turns[:-1]).sum()) + (last != int(turns[0]))
                    first = int(turns[0]) if first is None else first
                    last = int(turns[-1])
            yield _table(rows, _PLANNED)
        if open_conv is not None:
            yield _table([row()], _PLANNED)

    return letters.mapInPandas(plan, _PLAN)


def _repaired(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple | None, str, str, str]]:
    """Repaired conversations in order: first ``(plan, "", "", "")``, then ``(None, edit, role, text)`` for each turn."""
    edits, role = iter(()), ""

    def follow(initial: str) -> str:
        return "a" if initial == "u" else "u"

    def inserted() -> Iterator[tuple[None, str, str, str]]:
        nonlocal role, edit
        while (edit := next(edits, None)) == INSERT:
            role = follow(role)
            yield None, INSERT, _FULL[role], ""

    edit = None
    for batch in batches:
        for conv, unnamed, name, text, *plan in zip(*(batch[c] for c in batch.columns)):
            if name is None:  # the plan comes before the turns
                yield (None if unnamed else conv, *plan), "", "", ""
                edits, role = iter(plan[-1]), ""
                yield from inserted()
                continue
            if edit == KEEP:
                role = name[:1]
                yield None, KEEP, name, text
            elif edit == REROLE:
                role = follow(role)
                yield None, REROLE, _FULL[role], text
            yield from inserted()


def _with_plans(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order behind a row that holds its plan."""
    plans = _plans(turns).withColumn("body", F.lit(0))
    facts = plans.columns[1:-1]
    both = plans.unionByName(turns.withColumn("body", F.lit(1)), allowMissingColumns=True)
    both = both.repartition("conv").sortWithinPartitions("conv", "body", "turn", "role", "digest")
    # No nulls among the numbers, which pandas would turn into floats.
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("conv", *facts[:-1])]
    return both.select(numbers[0], F.col("conv").isNull().alias("no_conv"), "role", "text", *numbers[1:], facts[-1])


def repaired_turns(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of every repaired conversation: ``(conv_id, place, edit, role, text)``.

    ``place`` counts from 1. Turns are taken in the order of their number, nulls first; turns with
    the same number in the order of role and text digest. A null role or text counts as one space.
    Rows without a conversation id are one conversation. Other columns are ignored.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, conv, place = [], None, 0

        for plan, edit, role, text in _repaired(batches):
            if plan is not None:
                conv, place = plan[0], 0
                continue
            place += 1
            rows.append((conv, place, edit, role, text))
            if len(rows) >= 5000:
                yield _table(rows, columns)
                rows = []
        yield _table(rows, columns)

    columns = ["conv_id", "place", "edit", "role", "text"]
    turns = _ordered(conversations, conv_col, turn_col, role_col, text_col)
    return _with_plans(turns).mapInPandas(rewrite, "conv_id long, place long, edit string, role string, text string")


def repair_report(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair, one row per conversation id.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by
    their first fault, ``illegal`` neighbouring roles that may not follow each other. ``cost`` and
    ``audit`` are the price and the letters of the cheapest edits, ``repaired_sha256`` the digest
    of the repaired ``role:text`` lines. Odd rows are treated as by ``repaired_turns``; no rows
    give no conversations.
    """
    columns = ["conv_id", *_PLANNED[1:], "repaired_sha256"]

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, open_plan, digest, joint = [], None, None, b""

        for plan, _, role, text in _repaired(batches):
            if plan is None:
                digest.update(joint + f"{role}:{text}".encode("utf-8", "replace"))
                joint = b"\n"
                continue
            if open_plan is not None:
                rows.append((*open_plan, digest.hexdigest()))
            open_plan, digest, joint = plan, hashlib.sha256(), b""
            if len(rows) >= 5000:
                yield _table(rows, columns)
                rows = []
        if open_plan is not None:
            rows.append((*open_plan, digest.hexdigest()))
        yield _table(rows, columns)

    turns = _ordered(conversations, conv_col, turn_col, role_col, text_col)
    schema = _PLAN.replace("conv long", "conv_id long") + ", repaired_sha256 string"
    return _with_plans(turns).mapInPandas(report, schema)
