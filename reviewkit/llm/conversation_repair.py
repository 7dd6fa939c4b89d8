"""Cheapest repair of a conversation's order of turns.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Repairing is parsing: an item says that the first turns of a
conversation, each kept, given another role or deleted, with turns put in
between, form a prefix of a sound one. Rules derive items from an item and an
edit, at the edit's cost. Knuth's generalisation of Dijkstra's algorithm takes
items from an agenda by cost, then by the edits' letters; the first derivation
that reaches an item is its lightest, and the goal ends the search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What may follow what in a sound conversation, by the roles' first letters; it can end after the start or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FINAL = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


def first_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Each turn's first fault: no visible text, the same role and text before, or no end of a sentence."""
    seen, faults = set(), []
    for turn in turns:
        last = _LAST.search(turn[1].rstrip("\t\n\x0b\x0c\r ")[-1:])
        faults.append(BLANK if not last else DUPLICATE if turn in seen else None if last[0] in ".!?" else CUT)
        seen.add(turn)
    return faults


class Edits:
    """A chain of edits, newest last: letter, and role of the turn it leaves (or None).

    ``digest`` stands for all letters so far, and ``jump`` leads to an earlier
    edit at a distance that depends on ``count`` alone, so that two chains are
    compared in a number of steps that grows with the logarithm of their length.
    """

    __slots__ = ("before", "letter", "role", "count", "digest", "jump")

    def __init__(self, before: Edits | None, letter: str = "", role: str | None = None):
        self.before, self.letter, self.role = before, letter, role
        if before is None:
            self.count, self.digest, self.jump = 0, 0, self
            return
        self.count, self.digest = before.count + 1, hash((before.digest, ord(letter)))
        far = before.jump
        self.jump = far.jump if before.count - far.count == far.count - far.jump.count else before


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``."""
    shorter = a.count < b.count
    while a.count != b.count:
        if a.count > b.count:
            a = a.jump if a.jump.count >= b.count else a.before
        else:
            b = b.jump if b.jump.count >= a.count else b.before
    if a.digest == b.digest:
        return shorter
    while a.before.digest != b.before.digest:
        a, b = (a.jump, b.jump) if a.jump.digest != b.jump.digest else (a.before, b.before)
    return a.letter < b.letter


def lightest_repair(initials: list[str], faults: list[str | None]) -> tuple[int, list[tuple[str, str | None]]]:
    """Least cost, and the edits as (letter, role initial), ties by the edits' letters.

    Letters are Keep, Rerole, Delete and Insert. Blank and duplicate turns must
    go; a truncated turn that stays costs extra. Among items of one cost those
    of fewer turns come first, as no rule without a cost leads back.
    """
    best = {(0, START): (0, Edits(None))}
    agenda, done = [(0, 0, START)], set()

    def derive(cost: int, turn: int, state: int | None, edits: Edits, letter: str, role: str | None) -> None:
        if state is None or (turn, state) in done:
            return
        known = best.get((turn, state))
        if known and known[0] < cost:
            return
        new = Edits(edits, letter, role)
        if not known or known[0] > cost or comes_first(new, known[1]):
            best[turn, state] = cost, new
            if not known or known[0] > cost:
                heappush(agenda, (cost, turn, state))
    while agenda:
        cost, turn, state = heappop(agenda)
        if (turn, state) in done:
            continue
        done.add((turn, state))
        edits = best.pop((turn, state))[1]
        if turn == len(initials) and state in FINAL:
            out = []
            while edits.count:
                out.append((edits.letter, edits.role))
                edits = edits.before
            return cost, out[::-1]
        for role in ROLES:
            derive(cost + INSERT, turn, FOLLOWS.get((state, role)), edits, "I", role)
        if turn < len(initials):
            derive(cost + DELETE, turn + 1, state, edits, "D", None)
            if faults[turn] not in (BLANK, DUPLICATE):
                stays = cost + (TRUNCATED if faults[turn] == CUT else 0)
                derive(stays + KEEP, turn + 1, FOLLOWS.get((state, initials[turn])), edits, "K", initials[turn])
                for role in ROLES:
                    derive(stays + REROLE, turn + 1, FOLLOWS.get((state, role)), edits, "R", role)
    raise AssertionError("deleting every turn is always a repair")


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults of some turns (role, text), the cheapest edits, and the turns after them."""
    faults = first_faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, edits = lightest_repair(initials, faults)
    left, repaired = iter(turns), []
    for letter, initial in edits:
        role, text = (ROLES[initial], "") if letter == "I" else next(left)
        if letter != "D":
            repaired.append({"role": ROLES[initial] if letter == "R" else role, "text": text})
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials[:-1], initials[1:])))
    return {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(CUT), "illegal": illegal,
            "cost": cost, "audit": "".join(letter for letter, _ in edits), "repaired": repaired}


REPAIR = "struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, repaired: array<struct<role: string, text: string>>>"
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_REPAIR = pa.struct([*[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired", pa.list_(_TURN))])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [repair([(turn["role"], turn["text"]) for turn in turns.as_py()]) for turns in batch.column("turns")]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), pa.array(out, _REPAIR)], ["conv_id", "gaps", "repair"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair each conversation's turns.

    Returns ``conv_id``; ``gaps``, how many turn numbers are missing between
    the first and the last; and ``repair``: counts of blank, duplicate and
    truncated turns and of neighbours whose roles can't follow each other, the
    ``cost``, the edits' letters (``audit``) and the ``repaired`` turns.
    Turns go by number, null ones first, then by role and text. Null roles and
    texts count as empty; repeated rows are repeated turns; null conv_ids form
    one conversation. A conversation's turns meet in one task, which repairs it
    in time and memory that grow with its length.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    whole = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"))
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    schema = whole.select("conv_id", "gaps", F.lit(None).cast(REPAIR).alias("repair")).schema
    return whole.select("conv_id", "gaps", turns).mapInArrow(_repair, schema)


def as_lines(turns: Column) -> Column:
    """Turns as ``role:text``, one after the other on lines of their own."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
