"""Conversations as training text, with a flag on each segment that says whether to learn from it.

A template declares the marks around the texts of each role, the roles that may follow
each other, and those a model learns to write. A finite-state machine reads the turns
of a conversation in order: its state is the role that spoke last, and a turn without
a transition from there is out of order. Such turns are formatted all the same and
counted, so nothing is lost and the caller decides.

Marks that a text spells out itself get a backslash inside, or one more than they had.
No escaped text therefore holds a mark, and :func:`conversation_digests` reads turns
back from the formatted text alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import in_order, record_batch


@dataclass(frozen=True)
class Template:
    """How conversations are written. Every mark starts and ends with a bracket and has none inside."""

    #: Opening and closing mark of each role's turns.
    marks: Mapping[str, tuple[str, str]]
    #: Marks of turns of any other role; the role's name stands between the first two.
    other_marks: tuple[str, str, str]
    #: Roles that a model learns to write.
    learned: frozenset[str]
    #: Roles that may speak after each state; a conversation starts in the state "".
    follows: Mapping[str, frozenset[str]]
    #: States in which a conversation may end.
    ends: frozenset[str] = field(default=frozenset({"assistant"}))

    @cached_property
    def _every_mark(self) -> list[str]:
        return sorted({mark for pair in self.marks.values() for mark in pair} | set(self.other_marks))

    @cached_property
    def _mark(self) -> re.Pattern[str]:
        return re.compile(f"({'|'.join(map(re.escape, self._every_mark))})")

    @cached_property
    def _likeness(self) -> re.Pattern[str]:
        """The start of a mark, with any number of backslashes after its first character."""
        first = "".join(re.escape(c) for c in sorted({mark[0] for mark in self._every_mark}))
        return re.compile(rf"[{first}]\\*(?={'|'.join(re.escape(mark[1:]) for mark in self._every_mark)})")

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.marks.items()}

    def escaped(self, text: str) -> str:
        return self._likeness.sub(lambda found: found[0] + "\\", text)

    def unescaped(self, text: str) -> str:
        return self._likeness.sub(lambda found: found[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's stretches of formatted text, each with its loss flag."""
        if role in self.marks:
            opening, closing = self.marks[role]
        else:
            opening, closing = self.other_marks[0] + self.escaped(role) + self.other_marks[1], self.other_marks[2]
        if role in self.learned:
            return [(opening, False), (self.escaped(text), True), (closing, False)]
        return [(opening + self.escaped(text) + closing, False)]

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of each turn of a formatted text that starts and ends between turns."""
        parts, at, found = self._mark.split(formatted), 1, []
        while at < len(parts):
            if parts[at] == self.other_marks[0]:
                found.append((self.unescaped(parts[at + 1]), self.unescaped(parts[at + 3])))
                at += 6
            else:
                found.append((self._roles[parts[at]], self.unescaped(parts[at + 1])))
                at += 4
        return found


#: One instruction after another, each with its answer, after an optional system text.
INSTRUCTIONS = Template(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other_marks=("[ROLE]", "[/ROLE]", "[/TURN]"),
    learned=frozenset({"assistant"}),
    follows={"": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
             "assistant": frozenset({"user"})})


def chat_segments(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Formatted text of all conversations in ``turns`` (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by number, role and text, nulls first; repeated rows are turns of their own.
    Null roles and texts count as empty. Returns one row per segment in order, all
    segments of a conversation in one partition: ``conv_id``, ``turn_no`` (from 0),
    ``segment`` (from 0 in each turn), ``text``, ``loss``, and ``in_order``, which is
    false where the turn's role may not follow. The machine reads turns as they stream
    past, so a task never holds a conversation.
    """
    schema = "conv_id bigint, turn_no bigint, segment int, text string, loss boolean, in_order boolean"
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()]
    names = ["conv_id", "turn_no", "segment", "text", "loss", "in_order"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, turn_no = object(), "", 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    current, state, turn_no = conv_id, "", 0
                allowed = role in template.follows.get(state, ())
                rows += [(conv_id, turn_no, i, *segment, allowed)
                         for i, segment in enumerate(template.segments(role, text))]
                state, turn_no = role, turn_no + 1
            yield record_batch(rows, kinds, names)

    return in_order(turns).select("conv_id", "role", "text").mapInArrow(write, schema)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What a reader finds in each formatted conversation: turns, learned text and their SHA-256.

    ``turns_sha256`` covers role and text of every turn, each followed by a newline,
    ``loss_sha256`` all text under the loss mask without a break. Both are taken from the
    segments and not from the input. ``well_formed`` tells whether all turns are in order
    and the last one may end a conversation.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint, well_formed boolean")
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, segment, text, loss, allowed in zip(*(column.to_pylist() for column in batch.columns)):
                if reader is None or reader.conv_id != conv_id:
                    done += [reader.row()] if reader else []
                    reader = _Reader(conv_id, template)
                reader.take(segment, text, loss, allowed)
            yield record_batch(done, kinds, names)
        if reader:
            yield record_batch([reader.row()], kinds, names)

    return (chat_segments(turns, template).select("conv_id", "segment", "text", "loss", "in_order")
            .mapInArrow(read, schema))


class _Reader:
    """Reads the segments of one conversation in order and keeps running digests."""

    def __init__(self, conv_id: int, template: Template):
        self.conv_id, self.template = conv_id, template
        self.turns = self.loss_chars = self.chars = 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()
        self.well_formed, self.role, self.open = True, "", ""

    def take(self, segment: int, text: str, loss: bool, allowed: bool) -> None:
        if segment == 0:
            self.finish_turn()
        self.open += text
        self.chars += len(text)
        self.well_formed &= allowed
        if loss:
            plain = self.template.unescaped(text)
            self.loss_chars += len(plain)
            self.loss_hash.update(plain.encode())

    def finish_turn(self) -> None:
        for self.role, text in self.template.turns(self.open):
            self.turns += 1
            self.turns_hash.update(f"{self.role}\n{text}\n".encode())
        self.open = ""

    def row(self) -> tuple:
        self.finish_turn()
        return (self.conv_id, self.turns, self.turns_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(),
                self.chars, self.well_formed and self.role in self.template.ends)
