"""Repair of conversations whose turns are out of order, doubled or missing.

A sound conversation is empty, or has an optional system turn and then turns of
user and assistant in pairs.  Repairing one is a cheapest path through its edit
lattice: a node is a number of turns read and a state of that grammar, an edge
keeps, reroles, deletes or inserts a turn.  Two Dijkstra searches, from both
ends, meet in the middle.

Turns are sorted over the whole cluster and cut into stretches of at most
STRETCH turns.  A long conversation's stretches are searched apart, for every
state that they can begin and end in, and then joined, so no task searches an
unbounded conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcalc.llm.spread import map_texts
from tagcalc.session import cut_lineage

STRETCH_BITS = 9
STRETCH = 1 << STRETCH_BITS
BLANKS = " \t\n\v\f\r"
#: State after a turn whose role begins with s, u or a; the states are 0 (no turn yet), 1 (system), 2 (user) and 3 (assistant).
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: What a path costs, and its edits: K(eep), R(erole), D(elete), I(nsert).
Path = tuple[int, str]
Paths = dict[tuple[int, int], Path]


def edges(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Ways past one turn: state before, state after, cost, edit."""
    found = [(state, state, DELETE, "D") for state in range(4)]
    if fault in "bd":
        return found
    more = CUT_SHORT if fault == "t" else 0
    for (before, role), after in NEXT.items():
        if role == initial:
            found.append((before, after, more, "K"))
        if role in ROLES:
            found.append((before, after, more + REROLE, "R"))
    return found


INSERTIONS = [(before, after, INSERT, "I") for (before, role), after in NEXT.items() if role in ROLES]


def cheapest(initials: str, faults: str, starts: tuple[int, ...], ends: tuple[int, ...]) -> Path | None:
    """The cheapest edits that lead from one of the states `starts` to one of
    `ends`, of equal ones the first in ASCII order.

    No edits of one cost to one node begin with others, so the least way to a
    node and the least way on from it make the least way through it.  A step
    without cost always passes a turn; taking nodes of equal cost in the order
    of turns passed therefore settles ties before they are built upon."""
    n = len(initials)
    steps = [edges(initial, fault) for initial, fault in zip(initials, faults)]
    best: list[dict[tuple[int, int], Path]] = [{(0, s): (0, "") for s in starts}, {(n, s): (0, "") for s in ends}]
    heaps = [[(0, 0, s) for s in starts], [(0, 0, s) for s in ends]]
    done: list[set[tuple[int, int]]] = [set(), set()]
    least = min((0 for node in best[0] if node in best[1]), default=None)
    while heaps[0] and heaps[1] and (least is None or heaps[0][0][0] + heaps[1][0][0] <= least):
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, passed, state = heappop(heaps[back])
        at = n - passed if back else passed
        if (at, state) in done[back]:
            continue
        done[back].add((at, state))
        edits = best[back][at, state][1]
        ahead = [(passed, INSERTIONS)]
        if passed < n:
            ahead.append((passed + 1, steps[at - 1 if back else at]))
        for after_passed, ways in ahead:
            to = n - after_passed if back else after_passed
            for before, after, price, edit in ways:
                origin, target = (after, before) if back else (before, after)
                if origin != state:
                    continue
                path = (cost + price, edit + edits if back else edits + edit)
                node = (to, target)
                if node not in best[back] or path < best[back][node]:
                    best[back][node] = path
                    heappush(heaps[back], (path[0], after_passed, target))
                    if node in best[not back]:
                        total = path[0] + best[not back][node][0]
                        least = total if least is None else min(least, total)
    crossings = [(a[0] + b[0], a[1] + b[1]) for node, a in best[0].items() if (b := best[1].get(node))]
    return min(crossings, default=None)


@lru_cache(maxsize=100_000)
def whole_paths(initials: str, faults: str) -> Paths:
    """The cheapest edits of a whole conversation, under (0, 3) whatever it ends in."""
    found = cheapest(initials, faults, (0,), ENDS)
    assert found is not None  # deleting everything is always possible
    return {(0, 3): found}


def stretch_paths(initials: str, faults: str) -> Paths:
    """The cheapest edits of a stretch between any two states."""
    pairs = ((a, b) for a in range(4) for b in range(4))
    return {pair: path for pair in pairs if (path := cheapest(initials, faults, pair[:1], pair[1:]))}


def join_paths(left: Paths, right: Paths) -> Paths:
    """The cheapest edits of two stretches that follow each other."""
    found: Paths = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, further) in right.items():
            path = (cost + more, edits + further)
            if b == c and ((a, d) not in found or path < found[a, d]):
                found[a, d] = path
    return found


def join_all(parts: list[Paths]) -> Path:
    """The cheapest edits of a conversation from those of its stretches, joined
    in pairs so that edits are copied few times."""
    while len(parts) > 1:
        parts = [reduce(join_paths, parts[i : i + 2]) for i in range(0, len(parts), 2)]
    return min(path for (a, b), path in parts[0].items() if a == 0 and b in ENDS)


def replay(edits: str, initials: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns that edits leave: the number of the turn it was (None if
    inserted), and its new role (None if it keeps its own)."""
    at, state = 0, 0
    for edit in edits:
        own = edit == "K"
        if edit != "D":
            role = initials[at] if own else "a" if state == 2 else "u"
            state = NEXT[state, role]
            yield None if edit == "I" else at, None if own else ROLES[role]
        at += edit != "I"


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with `place`, a number that ascends by conv_id and turn (null
    first), then role and text.  The numbers of a conversation have no gaps
    within a stretch (place / STRETCH)."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    turns = turns.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    # The last key only spreads equal rows over partitions.
    ordered = turns.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.rand(1))
    return cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()))


def find_faults(ordered: DataFrame) -> DataFrame:
    """conv_id, place, `initial` (s, u, a, or x for any other role) and `fault`:
    b(lank), d(uplicate of an earlier turn), t(runcated) or a point."""
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.left("role", F.lit(1))
    turns = ordered.select(
        "conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), end.alias("end"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said")
    )
    first = turns.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise(".")
    return turns.join(first, "place", "left").select("conv_id", "place", "initial", fault.alias("fault"))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cheapest paths of each stretch."""
    for batch in batches:
        rows = []
        for turns, parts in zip(batch["turns"].to_pylist(), batch["parts"].to_pylist()):
            initials, faults = ("".join(t[name] for t in turns) for name in ("initial", "fault"))
            paths = whole_paths(initials, faults) if parts == 1 else stretch_paths(initials, faults)
            rows.append((turns[0]["place"], initials, faults, [{"a": a, "b": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in paths.items()]))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), SEARCHED)] if rows else [pa.array([], f.type) for f in SEARCHED]
        yield pa.record_batch([batch["conv_id"], *columns], ["conv_id", *SEARCHED.names])


SEARCHED = pa.schema(
    [
        ("first", pa.int64()),
        ("initials", pa.string()),
        ("faults", pa.string()),
        ("paths", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))),
    ]
)
SEARCHED_SQL = "first long, initials string, faults string, paths array<struct<a: int, b: int, cost: long, edits: string>>"
REPAIR = pa.schema(
    [
        ("blank", pa.int64()),
        ("duplicate", pa.int64()),
        ("truncated", pa.int64()),
        ("illegal", pa.int64()),
        ("cost", pa.int64()),
        ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))),
    ]
)
REPAIR_SQL = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<place: long, role: string>>"


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repair of each conversation, from its stretches in order."""
    for batch in batches:
        rows = []
        for parts in batch["parts"].to_pylist():
            initials, faults = ("".join(p[name] for p in parts) for name in ("initials", "faults"))
            places = [p["first"] + i for p in parts for i in range(len(p["initials"]))]
            cost, audit = join_all([{(w["a"], w["b"]): (w["cost"], w["edits"]) for w in p["paths"]} for p in parts])
            turns = [{"place": None if at is None else places[at], "role": role} for at, role in replay(audit, initials)]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, turns))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), REPAIR)] if rows else [pa.array([], f.type) for f in REPAIR]
        yield pa.record_batch([batch["conv_id"], *columns], ["conv_id", *REPAIR.names])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of `turns` (conv_id, turn, role, text) at the
    least cost.  Keeping a turn costs nothing, another role 1, deleting 2, an
    inserted turn without text 5, and a turn left truncated 5 more.  Blank turns
    and repeats of an earlier turn have to go.

    Turns are taken by `turn`, null first, and where that is equal by role and
    text.  A null role or text counts as one space.  Rows without a conv_id are
    left out, other columns are ignored, and an empty table gives empty ones.

    Returns a report (conv_id, gaps in the numbers of turns, blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost,
    audit (the edits' initials in order)) and the repaired turns (conv_id,
    number from 0, role, text)."""
    conv = dict(turns.select("conv_id").dtypes)["conv_id"]
    ordered = in_order(turns)
    stretch = F.shiftright("place", STRETCH_BITS).alias("stretch")
    stretches = find_faults(ordered).groupBy("conv_id", stretch).agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns"))
    stretches = stretches.withColumn("parts", F.count(F.lit(1)).over(Window.partitionBy("conv_id"))).select("conv_id", "turns", "parts")
    searched = map_texts(stretches, _search, f"conv_id {conv}, {SEARCHED_SQL}")
    whole = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "initials", "faults", "paths"))).alias("parts"))
    repairs = cut_lineage(map_texts(whole, _join_stretches, f"conv_id {conv}, {REPAIR_SQL}"))

    gaps = ordered.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = repairs.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    left = repairs.select("conv_id", F.posexplode("turns").alias("number", "turn")).select("conv_id", "number", "turn.place", F.col("turn.role").alias("new_role"))
    said = ordered.select("place", "role", "text")
    repaired = left.join(said, "place", "left").select("conv_id", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and `sha256` of its turns as `role:text`, joined by line breaks.
    A conversation streams through one task, as such a digest needs, and is
    never held as a whole."""
    conv = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if state is not None and conv_id == last:
                    state.update(b"\n")
                else:
                    if state is not None:
                        found.append((last, state.hexdigest()))
                    last, state = conv_id, hashlib.sha256()
                state.update(f"{role}:{text}".encode())
            if found:
                yield pa.record_batch([pa.array([f[0] for f in found], batch["conv_id"].type), pa.array([f[1] for f in found])], ["conv_id", "sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([last], batch["conv_id"].type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    rows = repaired.select("conv_id", "number", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "number")
    return map_texts(rows, digest, f"conv_id {conv}, sha256 string")
