"""Mending conversations at the least cost, with an audit of what was done.

Chat turns for training must alternate: perhaps a system turn, then user and
assistant in turn, the assistant last. Collected conversations break that rule: turns are
missing, blank, sent twice or cut short, or carry the wrong role. Each turn is kept, given another
role or deleted, and empty turns may be inserted, so that the whole costs least:

- ``Keep`` costs nothing, ``Rerole`` (to user or assistant) 2, ``Delete`` 3, and
  ``Insert`` (an empty user or assistant turn) 2. A turn without an end mark that stays adds 1.
- Blank turns, and turns whose role and text already stood in the conversation, must be deleted.
- Of several cheapest repairs the one counts whose audit, the initials of its edits, comes first in ASCII order.

A conversation's turns pass through one task in order, sorted by Spark. For each
place in the pattern the task knows the cheapest audit so far. Audits are linked nodes that share their beginnings. To
break a tie, two audits are compared where they first differ; rolling hashes and links to
ancestors at powers of two find that place in logarithmic time. What all audits have in common is
written out and forgotten, so a very long conversation takes little memory.

- Null roles and texts count as one blank. Turns without a number come first; equal numbers are ordered by role and text.
- Conversations may have a null id; they count as one.
- Each text is read whole, however long. No rows give no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places in the pattern: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: For each place the turns that may follow and the place they lead to.
FOLLOWS = (
    (("s", SYSTEM), ("u", USER)),
    (("u", USER),),
    (("a", ASSISTANT),),
    (("u", USER),),
)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT = 2, 3, 2
#: What it costs at most to go on from one place as if from another: (from, to).
DETOURS = {(ASSISTANT, START): 3, (USER, START): 5, (ASSISTANT, SYSTEM): 0, (USER, SYSTEM): 2,
           (ASSISTANT, USER): 2, (USER, ASSISTANT): 2}
#: Characters that separate words.
BLANKS = " \t\n\x0b\f\r"
#: Turns between two looks at what all audits have in common.
SETTLE = 64
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Turn(NamedTuple):
    """A turn of a conversation; ``fault`` is the first of blank, duplicate and truncated that it has, or ''."""

    number: int | None
    role: str
    text: str
    fault: str


class Edit(NamedTuple):
    """One edit of an audit: its initial, and the role and text of the turn it leaves (None if deleted)."""

    initial: str
    role: str | None
    text: str | None


class Audits:
    """Sequences of edits as linked nodes; sequences with the same beginning share its nodes."""

    def __init__(self):
        self.edits: list[Edit | None] = [None]
        self.hashes = [0]
        self.depths = [0]
        self.ancestors: list[list[int]] = [[]]  # 1, 2, 4, ... steps back

    def add(self, node: int, edit: Edit) -> int:
        """The node for the sequence of ``node`` with one more edit."""
        back = [node]
        while len(self.ancestors[back[-1]]) >= len(back):
            back.append(self.ancestors[back[-1]][len(back) - 1])
        self.edits.append(edit)
        self.hashes.append((self.hashes[node] * _BASE + ord(edit.initial)) % _PRIME)
        self.depths.append(self.depths[node] + 1)
        self.ancestors.append(back)
        return len(self.edits) - 1

    def path(self, node: int, top: int = 0) -> list[Edit]:
        """The edits after ``top`` up to ``node``."""
        edits = []
        while node != top:
            edits.append(self.edits[node])
            node = self.ancestors[node][0]
        return edits[::-1]

    def _spelled(self, node: int) -> str:
        return "".join(e.initial for e in self.path(node))

    def _lifted(self, node: int, depth: int) -> int:
        """The first ``depth`` edits of ``node``."""
        while self.depths[node] > depth:
            node = self.ancestors[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the initials of ``a`` come before those of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lifted(a, depth), self._lifted(b, depth)
        if x == y:
            return self.depths[a] < self.depths[b]
        for step in reversed(range(depth.bit_length())):
            if step < len(self.ancestors[x]):
                up, other = self.ancestors[x][step], self.ancestors[y][step]
                if self.hashes[up] != self.hashes[other]:
                    x, y = up, other
        if self.hashes[x] != self.hashes[y] and self.ancestors[x][0] == self.ancestors[y][0]:
            return self.edits[x].initial < self.edits[y].initial
        return self._spelled(a) < self._spelled(b)  # equal hashes of separate nodes prove nothing


class Repair:
    """The cheapest repair of one conversation, whose turns come one by one."""

    def __init__(self):
        self.audits = Audits()
        self.best: dict[int, tuple[int, int]] = {START: (0, 0)}  # place: cost, audit
        self._insert()
        self.turns = 0

    def _offer(self, best: dict, place: int, cost: int, audit: int, edit: Edit) -> None:
        """Take ``audit`` with one more edit as the best for ``place``, if it is."""
        if place in best and cost > best[place][0]:
            return
        node = self.audits.add(audit, edit)
        if place not in best or cost < best[place][0] or self.audits.before(node, best[place][1]):
            best[place] = cost, node

    def _insert(self) -> None:
        """Reach further places by inserted turns; give up places that can't win any more."""
        for place in (START, SYSTEM, ASSISTANT, USER):
            if place in self.best:
                cost, audit = self.best[place]
                for initial, following in FOLLOWS[place]:
                    if initial in ROLES:
                        self._offer(self.best, following, cost + INSERT, audit, Edit("I", ROLES[initial], ""))
        costs = {place: cost for place, (cost, _) in self.best.items()}
        for (here, there), detour in DETOURS.items():
            if here in costs and there in costs and costs[there] > costs[here] + detour:
                self.best.pop(there, None)

    def add(self, turn: Turn) -> list[Edit]:
        """Take in the next turn; returns edits that are certain by now, in order."""
        best: dict[int, tuple[int, int]] = {}
        cut = turn.fault == "truncated"
        for place, (cost, audit) in self.best.items():
            self._offer(best, place, cost + DELETE, audit, Edit("D", None, None))
            if turn.fault in ("", "truncated"):
                for initial, following in FOLLOWS[place]:
                    if turn.role[:1] == initial:
                        self._offer(best, following, cost + cut, audit, Edit("K", turn.role, turn.text))
                    elif initial in ROLES:
                        self._offer(best, following, cost + REROLE + cut, audit, Edit("R", ROLES[initial], turn.text))
        self.best = best
        self._insert()
        self.turns += 1
        return [] if self.turns % SETTLE else self._settled()

    def _settled(self) -> list[Edit]:
        """The edits that all audits have in common, which are then dropped from them."""
        audits, common = self.audits, {audit for _, audit in self.best.values()}
        while len(common) > 1:  # a node comes after all its ancestors
            last = max(common)
            common.remove(last)
            common.add(audits.ancestors[last][0])
        top = common.pop()
        self.audits = Audits()
        moved = {top: 0}
        for place, (cost, audit) in self.best.items():
            chain = []
            while audit not in moved:
                chain.append(audit)
                audit = audits.ancestors[audit][0]
            for node in reversed(chain):
                moved[node] = self.audits.add(moved[audits.ancestors[node][0]], audits.edits[node])
            self.best[place] = cost, moved[chain[0] if chain else audit]
        return audits.path(top)

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of the whole repair, and the edits not returned so far."""
        ends = [self.best[place] for place in (START, ASSISTANT) if place in self.best]
        cost, audit = ends[0]
        for other, node in ends[1:]:
            if other < cost or other == cost and self.audits.before(node, audit):
                cost, audit = other, node
        return cost, self.audits.path(audit)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id (as text), turn, role, text and fault of every turn, each conversation in order in one partition.

    The first fault of a turn counts; the text of a turn that must go is left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), role, text)
    written = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(written == "", "blank").when(again, "duplicate")
             .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.withColumn("fault", fault).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text", "fault")
            .withColumn("text", F.when(F.col("fault").isin("blank", "duplicate"), "").otherwise(F.col("text"))))


def _by_conversation(turns: DataFrame, rows: Callable[[Iterator[Turn]], Iterator[tuple]],
                     columns: dict[str, str]) -> DataFrame:
    """The rows that ``rows`` returns for each conversation, with its conv_id before ``columns``."""
    types = {"long": pa.int64(), "string": pa.string()}
    schema = {"conv_id": "string", **columns}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = ((conv_id, *row) for conv_id, own in groupby(read, lambda row: row[0])
                 for row in rows(Turn(*r[1:]) for r in own))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, types[kind]) for values, kind in zip(zip(*part), schema.values())], names=list(schema))

    found = ordered_turns(turns).mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in schema.items()))
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def _edits(repair: Repair, turns: Iterator[Turn]) -> Iterator[Edit]:
    for turn in turns:
        yield from repair.add(turn)
    yield from repair.finish()[1]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, turn (renumbered from 0), role, text, and edit (Keep, Rerole or Insert)."""
    names = {"K": "Keep", "R": "Rerole", "I": "Insert"}

    def mend(own: Iterator[Turn]) -> Iterator[tuple]:
        left = (e for e in _edits(Repair(), own) if e.role is not None)
        return ((place, e.role, e.text, names[e.initial]) for place, e in enumerate(left))

    return _by_conversation(turns, mend, {"turn": "long", "role": "string", "text": "string", "edit": "string"})


class _Faults:
    """Counts over the turns of a conversation as they pass."""

    def __init__(self):
        self.gaps = self.illegal = 0
        self.found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def watch(self, turns: Iterator[Turn]) -> Iterator[Turn]:
        role = number = None
        for turn in turns:
            if turn.fault:
                self.found[turn.fault] += 1
            self.illegal += role is not None and role + turn.role[:1] not in ("su", "ua", "au")
            if None not in (number, turn.number):
                self.gaps += max(turn.number - number - 1, 0)
            role, number = turn.role[:1], turn.number
            yield turn


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is mended, one row each.

    conv_id; gaps (numbers missing between the first and the last turn); blank, duplicate and truncated
    (turns by their first fault); illegal (neighbours whose roles may not follow each other);
    cost and audit of the repair; repaired_sha256, a digest of the lines role:text that are left.
    """
    def judge(own: Iterator[Turn]) -> Iterator[tuple]:
        repair, faults, digest, audit, joint = Repair(), _Faults(), hashlib.sha256(), [], ""
        for edit in _edits(repair, faults.watch(own)):
            audit.append(edit.initial)
            if edit.role is not None:
                digest.update(f"{joint}{edit.role}:{edit.text}".encode())
                joint = "\n"
        yield (faults.gaps, *faults.found.values(), faults.illegal, repair.finish()[0], "".join(audit), digest.hexdigest())

    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "long")
    return _by_conversation(turns, judge, {**counts, "audit": "string", "repaired_sha256": "string"})
