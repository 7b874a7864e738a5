"""Conversations brought back to alternating turns with the fewest changes.

A sound conversation is empty, or has turns of a user and an assistant in pairs, after
an optional system text. Turns are aligned with each such sequence of roles by the
Wagner-Fischer table of edit costs. All sequences share one table, as each is the end
of a longer one, and the table is kept to Ukkonen's band: places that even a simple
repair, the incumbent, would undercut are left out. The edits of every cheapest
sequence are traced and the least of them wins, so a repair has one result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import in_order, record_batch

#: Costs of edits: removing a turn, adding an empty one, giving one another role, leaving one cut off.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Faults of turns that a repair removes.
MUST_GO = ("blank", "duplicate")
#: Pairs of first letters of roles that may follow each other.
LEGAL = {"su", "ua", "au"}
_ROLES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60


@dataclass
class Conversation:
    """The turns of a conversation in order, with the first fault of each."""

    conv_id: int
    numbers: list[int] = field(default_factory=list)
    turns: list[tuple[str, str]] = field(default_factory=list)
    faults: list[str] = field(default_factory=list)
    _seen: set[tuple[str, str]] = field(default_factory=set)

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None:
            self.numbers.append(number)
        end = text.rstrip(_BLANKS)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in self._seen
                 else "" if end in ".!?" else "truncated")
        self._seen.add((role, text))
        self.turns.append((role, text))
        self.faults.append(fault)

    def row(self) -> tuple:
        letters = [role[:1] for role, _ in self.turns]
        cost, audit = repair(letters, self.faults)
        gaps = self.numbers[-1] - self.numbers[0] + 1 - len(set(self.numbers)) if self.numbers else 0
        illegal = sum(a + b not in LEGAL for a, b in zip(letters, letters[1:]))
        return (self.conv_id, gaps, *map(self.faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                [{"role": role, "text": text} for role, text in edited(self.turns, audit)])


def _incumbent(letters: list[str], faults: list[str]) -> int:
    """Cost of a simple repair: one pass that gives each turn the role due, or removing all turns."""
    cost = size = 0
    system = letters[:1] == ["s"] and faults[0] not in MUST_GO
    for i, (letter, fault) in enumerate(zip(letters, faults)):
        if fault in MUST_GO:
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "truncated")
        if i or not system:
            cost += REROLE * (letter != "ua"[size % 2])
            size += 1
    cost += INSERT * (size % 2 or 2 * (system and not size))
    return min(cost, DELETE * len(letters))


def _cost_table(letters: list[str], faults: list[str], slack: int) -> list[dict[int, int]]:
    """Least cost of matching the turns from each place on with the last letters of ``uaua...``, by their number.

    ``slack`` is what the incumbent costs beyond the edits that no repair avoids. Each turn
    removed without need costs at least one more than those, each one added :data:`INSERT`.
    """
    table: list[dict[int, int]] = [{} for _ in range(len(letters) + 1)]
    table[-1] = {left: INSERT * left for left in range(slack // INSERT + 1)}
    kept = 0
    for i in range(len(letters) - 1, -1, -1):
        after, own = table[i + 1], table[i]
        must_go, extra = faults[i] in MUST_GO, TRUNCATED * (faults[i] == "truncated")
        kept += not must_go
        for left in range(max(kept - slack, 0), kept + slack // INSERT + 1):
            best = after.get(left, _NEVER) + DELETE
            if left:
                best = min(best, own.get(left - 1, _NEVER) + INSERT)
                if not must_go:
                    best = min(best, after.get(left - 1, _NEVER) + extra + REROLE * (letters[i] != "au"[left % 2 - 1]))
            own[left] = best
    return table


def repair(letters: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Keep, Rerole, Delete, Insert) that make the roles sound.

    ``letters`` are the first letters of roles. Of equally cheap repairs, the one whose
    initials come first in ASCII order is returned.
    """
    certain = sum(DELETE if f in MUST_GO else TRUNCATED if f == "truncated" else 0 for f in faults)
    table = _cost_table(letters, faults, _incumbent(letters, faults) - certain)
    #: Repairs by cost: how many turns go before a system text that stays, and the letters after it.
    found: dict[int, list[tuple[int | None, int]]] = {}
    for length, cost in table[0].items():
        if length % 2 == 0:
            found.setdefault(cost, []).append((None, length))
    for i, letter in enumerate(letters):
        if letter == "s" and faults[i] not in MUST_GO:
            for length, cost in table[i + 1].items():
                if length and length % 2 == 0:
                    total = DELETE * i + TRUNCATED * (faults[i] == "truncated") + cost
                    found.setdefault(total, []).append((i, length))
    least = min(found)
    return least, min(_traced(letters, faults, table, *ending) for ending in found[least])


def _traced(letters: list[str], faults: list[str], table: list[dict[int, int]], system: int | None, left: int) -> str:
    """The first initials in ASCII order among the cheapest edits for one sequence of roles."""
    at, audit = 0, []
    if system is not None:
        at, audit = system + 1, ["D" * system + "K"]
    while at < len(letters) or left:
        cost = table[at][left]
        if at < len(letters) and table[at + 1].get(left, _NEVER) + DELETE == cost:
            at, edit = at + 1, "D"
        elif left and table[at].get(left - 1, _NEVER) + INSERT == cost:
            left, edit = left - 1, "I"
        else:
            edit = "K" if letters[at] == "au"[left % 2 - 1] else "R"
            at, left = at + 1, left - 1
        audit.append(edit)
    return "".join(audit)


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits with these initials; added turns are empty."""
    out: list[tuple[str, str]] = []
    rest = iter(turns)
    for edit in audit:
        due = _ROLES["a" if out and out[-1][0][:1] == "u" else "u"]
        role, text = (due, "") if edit == "I" else next(rest)
        if edit != "D":
            out.append((role if edit == "K" else due, text))
    return out


def repaired(turns: DataFrame) -> DataFrame:
    """Repairs every conversation in ``turns`` (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by number, role and text, nulls first; null roles and texts count as empty.
    A turn is blank, repeats an earlier one, or is truncated if its text does not end a
    sentence; its first fault counts, and blank and repeated turns must go. Returns
    ``conv_id``; ``gaps``, the missing numbers; turns by fault; ``illegal``, pairs of turns
    in no legal order; ``cost`` and ``audit`` of the edits, and ``turns``, the repaired ones.

    A task holds the turns of one conversation at a time. Work grows with their number times
    the width of the band, which grows with the number of faults.
    """
    schema = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string, turns array<struct<role:string,text:string>>")
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = Conversation(conv_id)
                current.add(*turn)
            yield record_batch(done, kinds, names)
        if current:
            yield record_batch([current.row()], kinds, names)

    return in_order(turns).mapInArrow(mend, schema)


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Figures of each repair with a digest of its turns, for all of ``conversations`` (distinct ``conv_id``).

    A conversation without turns has nothing to repair.
    """
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    figures = repaired(turns).withColumn("repaired", F.array_join(lines, "\n"))
    return conversations.join(figures, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
