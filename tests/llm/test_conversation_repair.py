import itertools
import random
import re
from functools import lru_cache

from reviewkit.llm.conversation_repair import first_faults, lightest_repair, repair, repair_conversations


def plain_repair(initials, faults):
    """The least (cost, letters) over every way to edit, turn by turn from the end."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(turn, last, inserts):
        ways = [(0, "")] if turn == len(initials) and last in ("", "a") else []
        for role in "ua":
            if inserts and role in follows[last]:
                cost, letters = rest(turn, role, inserts - 1)
                ways.append((cost + 5, "I" + letters))
        if turn < len(initials):
            cost, letters = rest(turn + 1, last, 3)
            ways.append((cost + 2, "D" + letters))
            if faults[turn] in (None, "truncated"):
                for role, price, letter in [(initials[turn], 0, "K"), ("u", 1, "R"), ("a", 1, "R")]:
                    if role and role in follows[last]:
                        cost, letters = rest(turn + 1, role, 3)
                        ways.append((cost + price + 5 * (faults[turn] == "truncated"), letter + letters))
        return min(ways, default=(10 ** 9, ""))
    return rest(0, "", 3)


def test_every_short_conversation_gets_its_cheapest_edits():
    for n in range(5):
        for initials in itertools.product("suax", repeat=n):
            for faults in itertools.product((None, "truncated", "blank"), repeat=n):
                cost, edits = lightest_repair(list(initials), list(faults))
                assert (cost, "".join(e for e, _ in edits)) == plain_repair(initials, faults), (initials, faults)
                assert re.fullmatch("(s?(ua)+)?", "".join(role or "" for _, role in edits))


def test_long_conversations_get_their_cheapest_edits():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(60)
        initials, faults = rng.choices("suax", [1, 9, 9, 1], k=n), rng.choices([None, "truncated", "duplicate"], [8, 2, 1], k=n)
        cost, edits = lightest_repair(initials, faults)
        assert (cost, "".join(e for e, _ in edits)) == plain_repair(tuple(initials), tuple(faults))
    cost, edits = lightest_repair(["u", "a", "u"] * 30_000, [None] * 90_000)
    roles = "".join(role or "" for _, role in edits)
    assert cost <= 60_000 and roles == "ua" * (len(roles) // 2)


def test_faults_and_repaired_turns():
    # Made-up turns with each kind of fault.
    turns = [("system", "Be brief."), ("user", "Hi!"), ("user", "Hi!"), ("assistant", " \t"), ("assistant", "Hello. \n"), ("user", "and then"), ("tool", "é?")]
    assert first_faults(turns) == [None, None, "duplicate", "blank", None, "truncated", None]
    done = repair(turns)
    assert (done["blank"], done["duplicate"], done["truncated"], done["illegal"]) == (1, 1, 1, 3)
    assert (done["cost"], done["audit"]) == (8, "KKDDKDD")
    assert done["repaired"] == [{"role": r, "text": t} for r, t in (turns[0], turns[1], turns[4])]


def test_odd_rows(spark):
    rows = [(1, 0, "user", "a."), (1, 4, "assistant", "b."), (1, 4, "assistant", "b."), (2, None, None, None), (None, 1, "user", "q?"), (3, None, "assistant", "x."), (3, 7, "user", "y.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as gaps", "2 as turns")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {k: (r.gaps, r.repair.cost, r.repair.audit) for k, r in got.items()} == {
        1: (3, 2, "KKD"), 2: (0, 2, "D"), None: (0, 2, "D"), 3: (0, 2, "RR")}
    assert repair_conversations(turns.limit(0)).count() == 0
