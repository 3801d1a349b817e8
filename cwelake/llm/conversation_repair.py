"""Repairing the turn structure of conversations at least cost.

A sound conversation is an optional system turn followed by user and assistant
in alternation, ending with the assistant.  Turns are kept, given another
role, deleted or inserted.  What the rest of a conversation costs depends on
the role that came before, so it is a vector with one cost for each state; up
to a constant only a few such vectors exist.  Tables hold, for every vector
and every block of four turns, the vector before the block and the cost added.
A conversation is worked through block by block from its end; then each block
is expanded backward to choose its edits, first to last.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4

# States of the repaired part: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role begins with s, u, a or another letter; None where it may not stand.
NEXT = {START: (SYSTEM, USER, None, None), SYSTEM: (None, USER, None, None), USER: (None, None, ASSISTANT, None),
        ASSISTANT: (None, USER, None, None)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a user or assistant turn that is made to fit.
FITTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Symbols: the four initials of sound turns, the same of truncated ones, and a turn that must go.
MUST_GO, SYMBOLS = 8, 9


def _steps(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn in ``state``: the edit's letter, its cost and the next state."""
    if symbol == MUST_GO:
        return [("D", DELETE, state)]
    extra, kept = TRUNCATED * (symbol >= 4), NEXT[state][symbol % 4]
    ways = [("D", DELETE, state), ("R", RELABEL + extra, FITTED[state])]
    return ways + ([("K", extra, kept)] if kept is not None else [])


def _closed(costs: list[int]) -> tuple[int, ...]:
    """Costs of the rest for each state when turns may also be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[FITTED[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """Transitions of normalised cost vectors over single turns and over blocks of ``BLOCK`` turns."""

    def __init__(self):
        self.end = _closed([0, DELETE * 9, DELETE * 9, 0])
        self.vectors = [self.end]
        number, before, added = {self.end: 0}, [], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(SYMBOLS):
                costs = _closed([min(c + vector[s] for _, c, s in _steps(symbol, state)) for state in range(4)])
                low = min(costs)
                rest = tuple(c - low for c in costs)
                if rest not in number:
                    number[rest] = len(self.vectors)
                    self.vectors.append(rest)
                row.append((number[rest], low))
            before.append([v for v, _ in row])
            added.append([c for _, c in row])
        self.before, self.added, self.trace = before, added, self._trace()
        one, cost = np.array(before), np.array(added)
        self.block_before = np.arange(len(one))[:, None]
        self.block_added = np.zeros((len(one), 1), int)
        for _ in range(BLOCK):  # codes put the first turn of a block in the highest place
            self.block_added = (self.block_added[:, None, :] + cost[self.block_before].transpose(0, 2, 1)).reshape(
                len(one), -1)
            self.block_before = one[self.block_before].transpose(0, 2, 1).reshape(len(one), -1)
        self.block_before, self.block_added = self.block_before.tolist(), self.block_added.tolist()

    def _trace(self) -> list:
        """For the vector after a turn, its symbol and the state: the cheapest edits, first in ASCII order, and state."""
        return [[[self._edits(after, symbol, state) for state in range(4)] for symbol in range(SYMBOLS)]
                for after in self.vectors]

    @staticmethod
    def _edits(after: Sequence[int], symbol: int, state: int) -> tuple[str, int]:
        edits = ""
        while True:
            here = _closed([min(c + after[s] for _, c, s in _steps(symbol, q)) for q in range(4)])
            ways = [w for w in _steps(symbol, state) if w[1] + after[w[2]] == here[state]]
            if INSERT + here[FITTED[state]] == here[state]:
                ways.append(("I", INSERT, FITTED[state]))
            letter, _, state = min(ways)
            edits += letter
            if letter != "I":
                return edits, state

    def repair(self, symbols: Sequence[int]) -> tuple[int, str]:
        """Least cost and the edits, of equally cheap ones the first in ASCII order."""
        head = len(symbols) % BLOCK  # the first turns, which fill no block, are taken one by one
        codes = [functools.reduce(lambda code, s: code * SYMBOLS + s, symbols[i:i + BLOCK], 0)
                 for i in range(head, len(symbols), BLOCK)]
        vector, cost, after = 0, 0, []
        for code in reversed(codes):
            after.append(vector)
            cost += self.block_added[vector][code]
            vector = self.block_before[vector][code]
        after.append(vector)
        state, edits = START, []

        def expand(part: Sequence[int], vector: int) -> None:
            """Add the edits of ``part``, whose following vector is ``vector``."""
            nonlocal state
            inner = []
            for symbol in reversed(part):
                inner.append(vector)
                vector = self.before[vector][symbol]
            for symbol in part:
                some, state = self.trace[inner.pop()][symbol][state]
                edits.append(some)

        for symbol in reversed(symbols[:head]):
            cost, vector = cost + self.added[vector][symbol], self.before[vector][symbol]
        cost += self.vectors[vector][START]
        expand(symbols[:head], after.pop())
        for i in range(head, len(symbols), BLOCK):
            expand(symbols[i:i + BLOCK], after.pop())
        while state not in (START, ASSISTANT):
            edits.append("I")
            state = FITTED[state]
        return cost, "".join(edits)


tables = functools.cache(BlockTables)


def repaired_turns(edits: str, initials: Sequence[int]) -> tuple[list[int], list[str | None]]:
    """For each turn that the edits leave: its row (-1 if inserted) and its role where that is new."""
    rows, roles, state, row = [], [], START, 0
    for edit in edits:
        if edit != "D":
            state = NEXT[state][initials[row]] if edit == "K" else FITTED[state]
            rows.append(-1 if edit == "I" else row)
            roles.append(None if edit == "K" else ROLES[state])
        row += edit != "I"
    return rows, roles


REPORT = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, rows array<int>, "
          "roles array<string>")


def _repair(initials: pd.Series, faults: pd.Series, contents: pd.Series) -> pd.DataFrame:
    """Report and edits of conversations given as initials, faults (1 truncated, 2 blank) and hashes of their turns."""
    out = []
    for own, fault, content in zip(initials, faults, contents):
        own, fault, seen, symbols = own.tolist(), fault.tolist(), set(), []
        counts = [0, 0, 0, 0]
        for initial, f, c in zip(own, fault, content.tolist()):
            f = 3 if f != 2 and c in seen else f
            seen.add(c)
            counts[f] += 1
            symbols.append(MUST_GO if f > 1 else initial + 4 * f)
        cost, audit = tables().repair(symbols)
        illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in itertools.pairwise(own))
        out.append((counts[2], counts[3], counts[1], illegal, cost, audit, *repaired_turns(audit, own)))
    return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "rows", "roles"])


def _fault(text: Column) -> Column:
    """2 for text of white space alone, 1 for text without a closing mark, else 0."""
    trimmed = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 2).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, edits and repaired turns.

    Columns: ``conv_id``; ``gaps``, missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` turns, each counted for its first fault;
    ``illegal`` neighbouring roles; ``cost`` and ``audit`` of the cheapest
    edits (K keep, R other role, D delete, I insert); and ``repaired``, an
    array of (role, text).  Blank and duplicate turns are always deleted.

    Turns are ordered by number, null first, then role and text.  Null role or
    text counts as empty, rows without conv_id form a conversation of their
    own, and an empty table gives no rows.  ``conversations`` (conv_id) adds
    conversations without turns.  Other columns are not read.  A conversation
    is one row, so it must fit in a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    initial = F.substring(role, 1, 1)
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        _fault(text).alias("fault"), F.xxhash64(role, text).alias("content"))
    rows = turns.select("conv_id", turn.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    repair = F.pandas_udf(_repair, REPORT)
    report = whole.withColumn("report", repair("turns.initial", "turns.fault", "turns.content"))
    repaired = F.zip_with("report.rows", "report.roles", lambda row, role: F.struct(
        F.coalesce(role, F.get("turns.role", row)).alias("role"),
        F.coalesce(F.get("turns.text", row), F.lit("")).alias("text")))
    return report.select("conv_id", gaps.alias("gaps"),
                         *[f"report.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
                         repaired.alias("repaired"))
