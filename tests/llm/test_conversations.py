"""Repaired conversations against a plain search (all chat turns are made up)."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from tessera.llm.conversations import edited_turns, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, place int, key string"
SPACE = "\x20\x09-\x0D"


def plain_report(rows):
    """The report of one conversation, from the definition; rows are (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        last = re.sub(f"[{SPACE}]+$", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen
                      else "" if last in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def search(i, written, inserted):
        """(cost, letters, turns) of the best way to go on; written: s, u, a or nothing."""
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[written]
        ways = [(0, "", ())] if i == len(rows) and written in ("", "a") else []
        if inserted < 3:
            for r in follows.replace("s", ""):
                cost, letters, turns = search(i, r, inserted + 1)
                ways.append((cost + 3, "I" + letters, ((r, None), *turns)))
        if i < len(rows):
            cost, letters, turns = search(i + 1, written, 0)
            ways.append((cost + 4, "D" + letters, turns))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                for r in follows:
                    cost, letters, turns = search(i + 1, r, 0)
                    if rows[i][1][:1] == r:
                        ways.append((cost + extra, "K" + letters, (("", i), *turns)))
                    if r != "s":
                        ways.append((cost + 3 + extra, "R" + letters, ((r, i), *turns)))
        return min(ways, key=lambda w: w[:2]) if ways else (10 ** 9, "", ())

    for i in reversed(range(len(rows))):  # from the end, so that no call goes deep
        for state in ("", "s", "u", "a"):
            search(i, state, 0)
    cost, audit, written = search(0, "", 0)
    names = {"u": "user", "a": "assistant"}
    lines = [f"{names[r] if r else rows[i][1]}:{'' if i is None else rows[i][2]}" for r, i in written]
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def made_up_turns(seed, conversations, longest):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Hello.", "Yes!", "No", "What? ", "and so", "", " \n\v", None, "Fine.\n", " ", "ü!"]
    rows = []
    for c in range(conversations):
        turn = rng.randrange(3)
        for _ in range(rng.randrange(1, longest)):
            rows.append((c or None, None if rng.random() < .05 else turn, rng.choice(roles),
                         rng.choice(texts) if rng.random() < .5 else f"{rng.random()}."))
            if rng.random() < .1:
                rows.append(rows[-1])
            turn += rng.choice([0, 1, 1, 1, 1, 2])
    return rows


def check(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS).repartition(3)
    want = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    got = {r[0]: tuple(r)[1:] for r in repair_report(df).collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c] == want[c][0]
    return df, want


def test_short_conversations_equal_a_plain_search(spark):
    df, want = check(spark, made_up_turns(1, 400, 9))
    lines = {}
    for r in repaired_turns(edited_turns(df)).orderBy("place", "step").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines == {c: w[1] for c, w in want.items() if w[1]}


def test_a_conversation_in_many_parts(spark):
    rows = made_up_turns(2, 30, 5) + [(7, *r[1:]) for r in made_up_turns(3, 1, 600)]
    # Else so few rows would all go to one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df, _ = check(spark, rows)
        parts = edited_turns(df).filter("conv_id = 7").selectExpr("shiftright(place, 33) AS part")
        assert parts.distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
