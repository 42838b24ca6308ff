"""Repair the structure of conversations at the least cost.

A conversation is well formed if it has no turns, or an optional system turn followed by
pairs of a user and an assistant turn.  A turn is blank, a duplicate (same role and text as
an earlier one) or truncated (its last character ends no sentence); only the first of these
counts.  Edits and their costs: Keep 0, Rerole to user or assistant 1, Delete 2, Insert an
empty user or assistant turn 5.  Blank and duplicate turns must go; a truncated turn that
stays costs 5 more.

The edits form a lattice of turns read and role written last.  One search starts at its
beginning and one at its ends; they stop once no crossing as cheap as the best is left.  Among
the cheapest repairs the one whose edit initials sort first is taken.

Turns are ordered by number (missing numbers first), then role and text.  Ordering and
checks are window functions; the search needs one character per turn, and texts stream
past in order, so a long conversation is never held whole.

Defined results: null texts are blank; null roles are of no known kind and get a new role
or go; repeated rows are duplicates; rows without ``conv_id`` form one conversation; an
empty table gives an empty result.  Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.llm.frames import stored

INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
BLANKS = " \t\n\x0b\x0c\r"
#: Role written last (0: none yet), the role that follows, and the state after it.
MOVES = [(0, "s", 1), (0, "u", 2), (1, "u", 2), (3, "u", 2), (2, "a", 3)]
ENDS = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
Node = tuple[int, int]


def _edges(turns: str, at: Node, back: bool) -> Iterator[tuple[Node, int, str, str]]:
    """Edits from ``at``, or into it: the node beyond, cost, initial and role written."""
    i, state = at
    row, beyond = (i - 1, i - 1) if back else (i, i + 1)
    turn = turns[row] if 0 <= row < len(turns) else ""
    if turn:
        yield (beyond, state), DELETE, "D", ""
    for before, role, after in MOVES:
        if state != (after if back else before):
            continue
        other = before if back else after
        if role in NAMES:
            yield (i, other), INSERT, "I", role
        if turn and turn != "-":
            extra = TRUNCATED * turn.isupper()
            if turn.lower() == role:
                yield (beyond, other), extra, "K", role
            elif role in NAMES:
                yield (beyond, other), REROLE + extra, "R", role


def cheapest_edits(turns: str) -> tuple[int, list[tuple[str, str]]]:
    """Cost and (initial, role written) of each edit.  ``turns`` has a character for each turn: the initial of its
    role (``x``: none of s, u, a), in upper case if truncated, or ``-`` if it must go."""
    start, goals = (0, 0), [(len(turns), q) for q in ENDS]
    far: tuple[dict[Node, int], ...] = ({start: 0}, dict.fromkeys(goals, 0))
    done: tuple[set[Node], ...] = (set(), set())
    heaps = ([(0, start)], [(0, g) for g in goals])
    best = min((far[0][g] for g in goals if g in far[0]), default=1 << 60)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for other, step, _, _ in _edges(turns, node, bool(side)):
            if cost + step < far[side].get(other, 1 << 60):
                far[side][other] = cost + step
                heappush(heaps[side], (cost + step, other))
                best = min(best, cost + step + far[1 - side].get(other, 1 << 60))
    # Nodes reached from the start that lie on a cheapest path: all before a crossing, by edges without slack.
    ahead, good = far
    waiting = [n for n, cost in ahead.items() if cost + good.get(n, 1 << 60) == best]
    on_path = set(waiting)
    while waiting:
        node = waiting.pop()
        for other, step, _, _ in _edges(turns, node, True):
            if other not in on_path and ahead.get(other, 1 << 60) + step == ahead.get(node):
                on_path.add(other)
                waiting.append(other)
    node, spent, edits = start, 0, []
    while node not in goals or spent < best:
        letter, role, step, node = min(
            (letter, role, step, other) for other, step, letter, role in _edges(turns, node, False)
            if other in on_path and ahead[other] == spent + step or spent + step + good.get(other, 1 << 60) == best)
        edits.append((letter, role))
        spent += step
    return best, edits


def _in_order(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[dict]], columns: dict[str, str], *order: str) -> DataFrame:
    """``work`` on the rows of each conversation, which pass by in order; the first column is ``conv_id``."""
    kinds = pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out = []
        for _, own in groupby(flat, lambda row: row[0]):
            for row in work(own):
                out.append(row)
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, kinds)
                    out = []
        yield pa.RecordBatch.from_pylist(out, kinds)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, ", ".join(f"{c} {kind}" for c, kind in columns.items()))


def check_turns(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) with their ``place`` from 0, their
    ``fault`` (blank, duplicate, truncated or null), and whether they follow the turn before ``out_of_turn``
    or bear a ``new_number``."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    text, initial = F.coalesce("text", F.lit("")), F.substring(F.coalesce("role", F.lit("")), 1, 1)
    last = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
            .withColumns({"place": F.row_number().over(in_order).cast("long") - 1, "out_of_turn": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)),
                          "new_number": F.col("turn").isNotNull() & ~F.lag("turn").over(in_order).eqNullSafe(F.col("turn"))})
            .withColumn("fault", F.when(last == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")))


def _search(own: Iterator[tuple]) -> Iterator[dict]:
    """The edits up to each turn, as pairs of initial and role; those after the last turn go with it."""
    key, turns = None, []
    for key, _, role, fault in own:
        kind = role[:1] if role and role[0] in "sua" else "x"
        turns.append("-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
    place, edits = 0, ""
    steps = cheapest_edits("".join(turns))[1]
    left = len(turns)
    for letter, role in steps:
        edits += letter + (role or "-")
        left -= letter != "I"
        if letter != "I" and left:
            yield {"conv_id": key, "place": place, "edits": edits}
            place, edits = place + 1, ""
    yield {"conv_id": key, "place": place, "edits": edits}


def edit_turns(checked: DataFrame) -> DataFrame:
    """Every edit of the cheapest repairs, in the order of ``place`` and ``step``: ``edit`` (K, R, D or I) with the ``role`` and
    ``text`` that result (those of deleted turns are the old ones), and its ``cost``."""
    checked = checked.select("conv_id", "place", "role", "text", "fault")
    edits = _in_order(checked.select("conv_id", "place", "role", "fault"), _search, {"conv_id": "long", "place": "long", "edits": "string"}, "place")
    edits = edits.select(F.col("conv_id").alias("conv"), F.col("place").alias("at"), "edits")
    rows = checked.join(edits, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("place") == F.col("at")))
    each = F.sequence(F.lit(1), F.length("edits"), F.lit(2))
    rows = rows.select("conv_id", "place", "role", "text", "fault", "edits", F.explode(each).alias("step"))
    edit, to = F.substring("edits", F.col("step"), F.lit(1)), F.substring("edits", F.col("step") + 1, F.lit(1))
    written = F.when(to == "u", NAMES["u"]).otherwise(NAMES["a"])
    stays = F.when(edit.isin("K", "R") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)
    cost = F.when(edit == "I", INSERT).when(edit == "D", DELETE).when(edit == "R", REROLE).otherwise(0) + stays
    return rows.select("conv_id", "place", "step", edit.alias("edit"), F.when(edit.isin("R", "I"), written).otherwise(F.col("role")).alias("role"),
                       F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), cost.cast("long").alias("cost"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0, ``role``, ``text`` and the ``edit`` that gave the turn."""
    kept = edit_turns(stored(check_turns(turns), "turns")).where("edit <> 'D'")
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("place", "step")).cast("long") - 1
    return kept.select("conv_id", number.alias("turn"), "role", "text", "edit")


def _digest(own: Iterator[tuple]) -> Iterator[dict]:
    audit, digest, key, total, begun = [], hashlib.sha256(), None, 0, False
    for key, _, _, edit, role, text, cost in own:
        audit.append(edit)
        total += cost
        if edit != "D":
            digest.update(f"{chr(10) * begun}{role or ''}:{text or ''}".encode())
            begun = True
    yield {"conv_id": key, "cost": total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_reports(turns: DataFrame) -> DataFrame:
    """For each conversation the missing turn numbers (``gaps``), the turns with each fault, pairs of turns ``illegal`` in
    their order, the ``cost`` and edit initials (``audit``) of the repair, and the SHA-256 of the repaired ``role:text`` lines."""
    checked = stored(check_turns(turns), "turns")
    edits = _in_order(edit_turns(checked), _digest, {"conv_id": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}, "place", "step")
    count = lambda condition: F.count_if(condition).cast("long")
    faults = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_number")), F.lit(0)).alias("gaps"),
        *(F.coalesce(count(F.col("fault") == f), F.lit(0)).alias(f) for f in ("blank", "duplicate", "truncated")), count(F.col("out_of_turn")).alias("illegal"))
    return faults.join(edits.withColumnRenamed("conv_id", "conv"), F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
