"""Repair of conversations against every possible repair of short ones. All turns are made up."""

import hashlib
import random
from itertools import product

import pytest

from salestally.llm import conversation_repair as repair

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
ROLES = {"u": "user", "a": "assistant"}


def _tried(turns: list[repair.Turn], audit: str) -> tuple[int, list[str]] | None:
    """Cost and result of the edits in ``audit``, if they mend ``turns``; roles follow from the place."""
    rows, cost, out, last = iter(turns), 0, [], ""
    for edit in audit:
        turn = None if edit == "I" else next(rows, None)
        if edit != "I" and turn is None:
            return None
        cost += COSTS[edit]
        if edit == "D":
            continue
        if turn and turn.fault in ("blank", "duplicate"):
            return None
        cost += bool(turn and turn.fault == "truncated")
        wanted = "a" if last == "u" else "u"
        if edit == "K":
            if turn.role[:1] != wanted and not (turn.role[:1] == "s" and last == ""):
                return None
            wanted = turn.role[:1]
            out.append(f"{turn.role}:{turn.text}")
        else:
            out.append(f"{ROLES[wanted]}:{turn.text if turn else ''}")
        last = wanted
    return None if next(rows, None) or last not in ("", "a") else (cost, out)


def _cheapest(turns: list[repair.Turn]) -> tuple[int, str, list[str]]:
    tried = ((found[0], "".join(audit), found[1]) for n in range(len(turns), len(turns) + 4)
             for audit in product("DIKR", repeat=n) if (found := _tried(turns, audit)))
    return min(tried)


def _random_turns(rng: random.Random, n: int) -> list[repair.Turn]:
    return [repair.Turn(i, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), f"text {i}",
                        rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for i in range(n)]


@pytest.mark.parametrize("hashes", ["told apart", "all equal"])
def test_equals_the_cheapest_of_all_repairs(hashes, monkeypatch):
    if hashes == "all equal":
        monkeypatch.setattr(repair, "_PRIME", 1)
    monkeypatch.setattr(repair, "SETTLE", 2)
    rng = random.Random(1)
    for n in [0, 1, 1, 1, *[2, 3] * 25, *[4] * 12]:
        turns, mended = _random_turns(rng, n), repair.Repair()
        edits = [e for turn in turns for e in mended.add(turn)]
        cost, rest = mended.finish()
        edits += rest
        got = cost, "".join(e.initial for e in edits), [f"{e.role}:{e.text}" for e in edits if e.role is not None]
        assert got == _cheapest(turns), turns


def test_settled_edits_are_forgotten():
    mended, longest, edits = repair.Repair(), 0, []
    rng = random.Random(2)
    for turn in _random_turns(rng, 5000):
        edits += mended.add(turn)
        longest = max(longest, len(mended.audits.edits))
    plain = repair.Repair()
    plain._settled = lambda: []
    for turn in _random_turns(random.Random(2), 5000):
        plain.add(turn)
    assert (mended.finish()[0], edits + mended.finish()[1]) == plain.finish()
    assert longest < 20 * repair.SETTLE


def _digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs_of_whole_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 4, "user", "So"), (1, 5, "assistant", "Ok!  \n"),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "user", "There."),
            (3, None, None, "A."), (3, 7, "assistant", None), (3, 7, "assistant", " \t"),
            (None, 0, "system", "S."), (4, 0, "user", "é" * 200_000 + ".")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "1 AS fault")
    got = {r.conv_id: tuple(r)[1:] for r in repair.conversation_audits(df).collect()}
    assert got == {
        1: (2, 0, 0, 1, 0, 1, "KKKK", _digest("user:Hi.", "assistant:Yes?", "user:So", "assistant:Ok!  \n")),
        2: (0, 0, 1, 0, 2, 5, "KDR", _digest("user:Hi.", "assistant:There.")),
        3: (0, 2, 0, 0, 2, 9, "DDD", _digest()),
        None: (0, 0, 0, 0, 0, 3, "D", _digest()),
        4: (0, 0, 0, 0, 0, 2, "KI", _digest("user:" + "é" * 200_000 + ".", "assistant:")),
    }
    turns = sorted((r.turn, r.role, r.text, r.edit) for r in repair.repaired_turns(df).where("conv_id = 2").collect())
    assert turns == [(0, "user", "Hi.", "Keep"), (1, "assistant", "There.", "Rerole")]
    assert repair.conversation_audits(df.where("turn > 9")).collect() == []
