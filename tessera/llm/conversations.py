"""Conversations brought into the form that chat training expects, by cheapest edits.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn.  Whether more may follow depends on one of four states:
nothing yet, after a system turn, after a user's, after an assistant's.  The
cheapest edits are a shortest path through turns and states.

The path is found in linear space by divide and conquer (Hirschberg): costs from
the start and costs to the end, a vector of four each, meet in the middle of the
conversation; the state with the least sum there is on the path, and both halves
are solved the same way.  Of equally cheap paths the one whose letters come first
in ASCII order is taken: the forward pass also ranks the four states by the
letters that lead to them.

Rows are dealt to tasks in order, so a very long conversation lies in several
parts.  Each part is first summed up as costs between any two states; these
tables tell the state at every border, and then all parts are solved at once.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.fold import Folder, fold_by_key
from tessera.operators.iterate import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FAR = 1 << 40
# The turn that may be written in each state, besides a leading system turn.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_SOUND_PAIRS = ("su", "ua", "au")
SPACE = " \t\n\v\f\r"


@lru_cache(maxsize=None)
def _steps(kind: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, letters) of every way to deal with a row.

    ``kind`` is the row's role initial and its fault: b(lank), d(uplicate),
    t(runcated) or '-'.  Turns inserted before the row belong to it.
    """
    initial, fault = kind[:-1], kind[-1]
    extra = TRUNCATED_COST if fault == "t" else 0
    steps = []
    for before in range(4):
        state, inserted = before, ""
        for _ in range(3):
            price = len(inserted) * COSTS[INSERT]
            steps.append((before, state, price + COSTS[DELETE], inserted + DELETE))
            if fault not in "bd":
                target = _NEXT[state]
                steps.append((before, target, price + COSTS[REROLE] + extra, inserted + REROLE))
                if initial == "-sua"[target]:
                    steps.append((before, target, price + COSTS[KEEP] + extra, inserted + KEEP))
                elif initial == "s" and state == NOTHING:
                    steps.append((before, SYSTEM, price + COSTS[KEEP] + extra, inserted + KEEP))
            state, inserted = _NEXT[state], inserted + INSERT
    return steps


# What is inserted after the last row to complete a conversation.
_CLOSING = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
AT_END = tuple(len(_CLOSING[s]) * COSTS[INSERT] for s in range(4))


def at_state(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else FAR for s in range(4))


@lru_cache(maxsize=100_000)
def _forward(costs: tuple, ranks: tuple, kind: str) -> tuple[tuple, tuple]:
    best: dict[int, tuple] = {}
    for before, after, cost, letters in _steps(kind):
        if costs[before] < FAR:
            way = (costs[before] + cost, ranks[before], letters)
            best[after] = min(best.get(after, way), way)
    order = sorted(best, key=lambda s: best[s][1:])
    return (tuple(best[s][0] if s in best else FAR for s in range(4)),
            tuple(order.index(s) if s in best else 4 for s in range(4)))


@lru_cache(maxsize=100_000)
def _backward(costs: tuple, kind: str) -> tuple:
    best = [FAR] * 4
    for before, after, cost, _ in _steps(kind):
        best[before] = min(best[before], costs[after] + cost)
    return tuple(best)


def _rebased(costs: tuple) -> tuple[tuple, int]:
    """Costs less their minimum: few different vectors occur, so steps are looked up."""
    least = min(costs)
    return tuple(c - least if c < FAR else FAR for c in costs), least


def costs_after(kinds: list[str], state: int) -> tuple[tuple, tuple]:
    """Least cost from ``state`` before the rows to each state after them, and the states' ranks."""
    costs, ranks, total = at_state(state), (0, 0, 0, 0), 0
    for kind in kinds:
        costs, ranks = _forward(costs, ranks, kind)
        costs, least = _rebased(costs)
        total += least
    return tuple(c + total if c < FAR else FAR for c in costs), ranks


def costs_before(kinds: list[str], end: tuple) -> tuple:
    """Least cost from each state before the rows to the end, up to a constant."""
    for kind in reversed(kinds):
        end, _ = _rebased(_backward(end, kind))
    return end


def crossing(costs: tuple, ranks: tuple, onward: tuple) -> int:
    """The state in which the best path passes from one half to the other."""
    return min(range(4), key=lambda s: (costs[s] + onward[s], ranks[s]))


def edits(kinds: list[str], state: int, end: tuple) -> list[str]:
    """The letters for every row, from ``state`` to the costs of ``end``, in linear space."""
    found = []
    open_parts = [(0, len(kinds), state, end)]
    while open_parts:
        begin, stop, state, end = open_parts.pop()
        if stop - begin == 1:
            ways = [(cost + end[after], letters) for before, after, cost, letters in _steps(kinds[begin])
                    if before == state and end[after] < FAR]
            found.append(min(ways)[1])
            continue
        middle = (begin + stop) // 2
        costs, ranks = costs_after(kinds[begin:middle], state)
        meet = crossing(costs, ranks, costs_before(kinds[middle:stop], end))
        open_parts += [(middle, stop, meet, end), (begin, middle, state, at_state(meet))]
    return found


def _written(letters: str, state: int, initial: str) -> tuple[str, int]:
    """The initials of the turns that edits write ('-' for none), and the state after them."""
    roles = ""
    for letter in letters:
        if letter != DELETE:
            state = SYSTEM if letter == KEEP and initial == "s" else _NEXT[state]
        roles += "-" if letter == DELETE else "-sua"[state]
    return roles, state


class _PartCosts(Folder):
    """Sums up a part of a conversation: cost and rank of the way from each state to each."""

    def start(self, key):
        self.key, self.kinds = key, []
        return []

    def feed(self, rows):
        self.kinds += rows["kind"]
        return []

    def end(self):
        ways = [costs_after(self.kinds, state) for state in range(4)]
        return [(*self.key, [c for costs, _ in ways for c in costs], [r for _, ranks in ways for r in ranks])]


class _Borders(Folder):
    """Finds the states in which a conversation passes from each of its parts to the next."""

    def start(self, key):
        self.key, self.parts = key[0], []
        return []

    def feed(self, rows):
        self.parts += zip(rows["part"], (np.reshape(c, (4, 4)).tolist() for c in rows["costs"]),
                          (np.reshape(r, (4, 4)).tolist() for r in rows["ranks"]))
        return []

    def end(self):
        onward = [AT_END]
        for _, costs, _ in reversed(self.parts[1:]):
            onward.append(tuple(min(c + e for c, e in zip(row, onward[-1])) for row in costs))
        state, found = NOTHING, []
        for part, costs, ranks in self.parts[:-1]:
            # The path up to here is fixed, so only the ways from its state compete.
            to = crossing(costs[state], ranks[state], onward.pop())
            found.append((self.key, part, state, to))
            state = to
        return [*found, (self.key, self.parts[-1][0], state, -1)]


class _Edits(Folder):
    """The edits of a part whose states at both ends are known (-1: the conversation's end)."""

    def start(self, key):
        self.kinds, self.places = [], []
        return []

    def feed(self, rows):
        self.ends = rows["state"][0], rows["to"][0]
        self.kinds += rows["kind"]
        self.places += rows["place"]
        return []

    def end(self):
        state, to = self.ends
        found, rows = edits(self.kinds, state, AT_END if to < 0 else at_state(to)), []
        if to < 0:
            for kind, letters in zip(self.kinds, found):
                state = _written(letters, state, kind[0])[1]
            found[-1] += _CLOSING[state]
            state = self.ends[0]
        for place, kind, letters in zip(self.places, self.kinds, found):
            roles, state = _written(letters, state, kind[0])
            rows.append((place, letters, roles))
        return rows


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` with its fault and the edits that repair its conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation's rows
    are taken by turn, nulls first, equal ones by role and the text's digest.  Rows
    without a conv_id make up one conversation; a null role or text is empty.

    ``fault`` is 'blank', 'duplicate' (role and text occurred before), 'truncated'
    (doesn't end in a full stop, exclamation or question mark) or null; the first that
    fits counts.  ``edits`` has K for a turn that is kept, R for one that gets another
    role, D for a deleted one, and I for a turn without text inserted there; ``roles``
    has the initials of the turns that result.  Blank and duplicate turns are deleted.
    ``place`` ascends with the order of rows.
    """
    key = F.to_json(F.struct("conv_id")).alias("key")
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    rows = turns.select(key, "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["key", "turn", "role", "digest"]
    # Stored, as the places must not change between their uses.
    rows = materialize(rows.withColumn("digest", F.sha2("text", 256)).withColumn("last", last)
                       .repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("place", F.monotonically_increasing_id()))
    again = (rows.groupBy("key", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    # The upper half of a place is the number of the task that had the row.
    marked = materialize(
        rows.select("key", "place", "role", "digest", "last").join(again, ["key", "role", "digest"], "left")
        .select("key", F.shiftright("place", 33).alias("part"), "place", fault.alias("fault"),
                F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"))
        .withColumn("kind", F.concat("initial", F.coalesce(F.substring("fault", 1, 1), F.lit("-")))))

    # A conversation in several parts is the first or last one of each of them.
    ends = marked.groupBy("part").agg(F.array(F.min("key"), F.max("key")).alias("keys"))
    cut = (ends.select("part", F.explode(F.array_distinct("keys")).alias("key"))
           .groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"))
    part_costs = fold_by_key(marked.join(cut, "key", "left_semi"), ["key", "part"], ["place"], _PartCosts,
                             "key string, part bigint, costs array<bigint>, ranks array<bigint>")
    borders = fold_by_key(part_costs, ["key"], ["part"], _Borders,
                          "key string, part bigint, state bigint, to bigint")
    parts = (marked.join(borders, ["key", "part"], "left")
             .withColumns({"state": F.coalesce("state", F.lit(NOTHING)), "to": F.coalesce("to", F.lit(-1))}))
    found = fold_by_key(parts.drop("fault", "initial"), ["key", "part"], ["place"], _Edits,
                        "place bigint, edits string, roles string")
    return (rows.join(marked.select("place", "fault"), "place").join(found, "place")
            .select("conv_id", "place", "turn", "role", "text", "fault", "edits", "roles"))


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The turns of sound conversations, from :func:`edited_turns`.

    Columns: conv_id, place and step (their order), role, text.
    """
    each = F.posexplode(F.split("edits", ""))
    new_role = F.when(F.substring("roles", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    return (edited.select("*", each.alias("step", "edit")).filter(F.col("edit") != DELETE)
            .select("conv_id", "place", "step",
                    F.when(F.col("edit") == KEEP, F.col("role")).otherwise(new_role).alias("role"),
                    F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text")))


class _Report(Folder):
    """Sums up one conversation from its edited rows, one at a time."""

    faults = ("blank", "duplicate", "truncated")

    def start(self, key):
        self.key = key[0]
        self.counts = dict.fromkeys(self.faults, 0)
        self.first_turn = self.last_turn = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest = [], hashlib.sha256()
        self.empty = True
        return []

    def _write(self, role, text):
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def feed(self, rows):
        names = ("has_turn", "turn", "role", "text", "fault", "edits", "roles")
        for has_turn, turn, role, text, fault, letters, roles in zip(*(rows[n] for n in names)):
            if has_turn and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in _SOUND_PAIRS
            self.initial = role[:1]
            if fault:
                self.counts[fault] += 1
            self.audit.append(letters)
            for letter, written in zip(letters, roles):
                self.cost += COSTS[letter] + TRUNCATED_COST * (fault == "truncated" and letter in (KEEP, REROLE))
                if letter != DELETE:
                    self._write(role if letter == KEEP else "user" if written == "u" else "assistant",
                                "" if letter == INSERT else text)
        return []

    def end(self):
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return [(self.key, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit),
                 self.digest.hexdigest())]


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and what its cheapest repair did.

    ``gaps`` counts the missing turn numbers between the smallest and the largest;
    ``illegal`` the neighbours whose roles can't follow one another.  ``cost`` is that
    of all edits (role 3, deletion 4, insertion 3, each truncated turn left 3), ``audit``
    their letters, ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    A conversation's rows stream through one task, as its digest needs them in order.
    """
    key = F.to_json(F.struct("conv_id")).alias("key")
    edited = edited_turns(turns).select(
        key, "place", F.col("turn").isNotNull().alias("has_turn"), F.coalesce("turn", F.lit(0)).alias("turn"),
        "role", "text", F.coalesce("fault", F.lit("")).alias("fault"), "edits", "roles")
    counts = "gaps, blank, duplicate, truncated, illegal, cost".replace(",", " bigint,") + " bigint"
    report = fold_by_key(edited, ["key"], ["place"], _Report,
                         f"key string, {counts}, audit string, repaired_sha256 string")
    conv_id = F.from_json("key", f"conv_id {turns.schema['conv_id'].dataType.simpleString()}").getField("conv_id")
    return report.select(conv_id.alias("conv_id"), *report.columns[1:])
