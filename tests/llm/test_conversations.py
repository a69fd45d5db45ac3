"""Repaired conversations against trying all edits.  The turns are made up
for the tests."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from tagcalc.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, number string"


def try_all(rows):
    """Faults of the turns (role, text), then cost, edits and turns of their
    cheapest repair."""
    faults = []
    for i, (role, text) in enumerate(rows):
        rest = text.strip(" \t\n\v\f\r")
        faults.append("b" if not rest else "d" if (role, text) in rows[:i] else "" if rest[-1] in ".!?" else "t")

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        """The cheapest way on from turn i after a turn whose role begins with `last`."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, edit, turn, *after):
            rest = best(*after)
            if rest:
                found.append((cost + rest[0], edit + rest[1], (turn, *rest[2]) if turn else rest[2]))

        follows = lambda role: last + role[:1] in ("s", "u", "su", "ua", "au") and role != ""
        for role in ("user", "assistant"):
            if inserted < 2 and follows(role):
                add(5, "I", (role, ""), i, role[0], inserted + 1)
        if i < len(rows):
            add(2, "D", None, i + 1, last, 0)
            role, text = rows[i]
            if faults[i] not in ("b", "d"):
                more = 5 if faults[i] == "t" else 0
                if follows(role):
                    add(more, "K", (role, text), i + 1, role[0], 0)
                for new in ("user", "assistant"):
                    if follows(new):
                        add(more + 1, "R", (new, text), i + 1, new[0], 0)
        return min(found, default=None)

    for i in range(len(rows), 0, -1):  # from the end, so that no call goes deep
        for last in ("", "s", "u", "a"):
            best(i, last, 0)
    return faults, best(0, "", 0)


def make_turns(draw, size):
    texts = ["Yes.", "No!", "And then", "", " \n", "So? \t", "x", " "]
    return [(draw.choice(["system", "user", "assistant", "user", "assistant", "tool", "", "User"]), draw.choice(texts) if draw.random() < 0.5 else f"{draw.random()}.") for _ in range(size)]


def test_search_finds_the_least_of_the_cheapest_edits():
    draw = random.Random(4)
    for _ in range(1500):
        rows = make_turns(draw, draw.randint(0, 9))
        faults, want = try_all(rows)
        initials, marks = "".join(role[0] if role[:1] in ("s", "u", "a") and role else "x" for role, _ in rows), "".join(f or "." for f in faults)
        assert conversations.join_all([conversations.whole_paths(initials, marks)]) == want[:2]
        cut = len(rows) // 3
        parts = [conversations.stretch_paths(initials[a:b], marks[a:b]) for a, b in ((0, cut), (cut, 2 * cut), (2 * cut, len(rows)))]
        assert conversations.join_all(parts) == want[:2]


def test_repair_equals_trying_all_edits(spark):
    draw = random.Random(5)
    rows = [(conv, turn, role, text, "extra") for conv in range(60) for turn, (role, text) in enumerate(make_turns(draw, draw.randint(1, 12)))]
    rows += [(100, turn, role, text, None) for turn, (role, text) in enumerate(make_turns(draw, 700))]
    rows += [(200, None, None, None, None), (200, None, "user", "First.", None), (200, 3, "assistant", "Then.", None), (200, 5, "assistant", "Then.", None)]
    rows += [(201, 1, "user", "Same.", None)] * 3 + [(202, 1, "user", "long " * 200_000 + ".", None), (202, 2, "assistant", "Good.", None), (None, 1, "user", "Lost.", None)]
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or " ", text or " "))
    report, repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(7))
    found, digests = {r["conv_id"]: r for r in report.collect()}, {r["conv_id"]: r["sha256"] for r in conversations.digests(repaired).collect()}
    turns = defaultdict(list)
    for r in repaired.orderBy("conv_id", "number").collect():
        turns[r["conv_id"]].append((r["role"], r["text"]))
    assert set(found) == set(talks)
    for conv, talk in talks.items():
        talk = [t[2:] for t in sorted(talk)]
        numbers = {turn for c, turn, *_ in rows if c == conv and turn is not None}
        r, (faults, (cost, audit, left)) = found[conv], try_all(talk)
        assert (r["cost"], r["audit"], turns[conv]) == (cost, audit, list(left)), talk
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(map(faults.count, "bdt"))
        assert r["illegal"] == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(talk, talk[1:]))
        if left:
            assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()


def test_no_conversations(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversations.digests(repaired).count() == 0


@pytest.mark.parametrize("roles, audit", [(["user"], "D"), (["user", "user", "assistant"], "DKK"), (["system", "user", "assistant"], "KKK"), (["assistant", "user", "assistant"], "DKK")])
def test_audits(roles, audit):
    initials = "".join(role[0] for role in roles)
    assert conversations.join_all([conversations.whole_paths(initials, "." * len(roles))])[1] == audit
