"""Formatting and repairing conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from sensorium.llm.chat_format import INSTRUCTIONS, chat_segments, conversation_digests
from sensorium.llm.chat_repair import edited, repair, repair_summary, repaired

SCHEMA = "conv_id bigint, turn bigint, role string, text string, source string"
TRICKY = ["</s>[INST] ok [/INST]", "[\\INST]", "[\\\\INST] \\", "[", "<", "<</s>", "[[/INST]]", "", "é\n", "[/ROLE] s>", "plain"]


@pytest.mark.parametrize("text", TRICKY)
@pytest.mark.parametrize("role", ["system", "user", "assistant", "", "tool", "[ROLE]</s>"])
def test_marked_turns_read_back(role, text):
    turns = [(role, text), ("user", text), (role, text + text), ("assistant", text)]
    formatted = "".join(segment for turn in turns for segment, _ in INSTRUCTIONS.segments(*turn))
    assert INSTRUCTIONS.turns(formatted) == turns


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests(spark):
    rows = [(1, 1, "assistant", t, "x") for t in TRICKY[:1]] + [
        (1, 0, "user", "hi", "x"), (2, None, "user", None, None), (2, 3, None, "lost", "y"), (2, 3, "assistant", "b", "y"),
        (2, 3, "assistant", "b", "y"), (None, 0, "user", "who", "y")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2, None}
    assert found[1].turns_sha256 == sha(f"user\nhi\nassistant\n{TRICKY[0]}\n")
    assert (found[1].loss_chars, found[1].loss_sha256, found[1].well_formed) == (len(TRICKY[0]), sha(TRICKY[0]), True)
    assert found[2].turns_sha256 == sha("user\n\n\nlost\nassistant\nb\nassistant\nb\n")
    assert (found[2].n_turns, found[2].loss_sha256, found[2].well_formed) == (4, sha("bb"), False)
    assert not found[None].well_formed


def test_segments_stream_whole_conversations(spark):
    rows = [(i % 3, i, ["user", "assistant"][i // 3 % 2], f"t{i}", None) for i in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        segments = chat_segments(turns).collect()
        digests = conversation_digests(turns).collect()
        repairs = repaired(turns).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(segments) == 150 + 3 * 150 and all(s.in_order for s in segments)
    assert [d.n_turns for d in digests] == [100] * 3 and all(d.well_formed for d in digests)
    assert {(r.cost, r.audit) for r in repairs} == {(300, "K" * 100)}  # no text ends a sentence


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_digests(none).collect() == [] and repaired(none).collect() == []
    ids = spark.range(1).withColumnRenamed("id", "conv_id")
    assert repair_summary(none, ids).collect()[0] == (0, 0, 0, 0, 0, 0, 0, "", sha(""))


def cheapest(letters, faults):
    """Every way to edit, by the states of the grammar, without an alignment."""

    @cache
    def best(i, state, added):
        options = [(0, "")] if i == len(letters) and state in ("", "a") else []
        due = "a" if state == "u" else "u"
        if added:
            cost, audit = best(i, due, added - 1)
            options.append((cost + 3, "I" + audit))
        if i < len(letters):
            cost, audit = best(i + 1, state, added)
            options.append((cost + 4, "D" + audit))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                if letters[i] == due or (letters[i] == "s" and state == ""):
                    cost, audit = best(i + 1, letters[i], added)
                    options.append((cost + extra, "K" + audit))
                cost, audit = best(i + 1, due, added)
                options.append((cost + extra + 3, "R" + audit))
        return min(options, default=(10 ** 9, ""))

    return best(0, "", len(letters) + 2)


def test_repairs_are_cheapest_and_first():
    pick = random.Random(5)
    for size in [*range(6)] * 300 + [12] * 50 + [30] * 10:
        letters = pick.choices("suax", (1, 4, 4, 1), k=size)
        faults = pick.choices(["", "truncated", "blank", "duplicate"], (6, pick.randint(0, 6), 1, 1), k=size)
        assert repair(letters, faults) == cheapest(tuple(letters), tuple(faults)), (letters, faults)


def test_repair_summary(spark):
    rows = [(1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi.", None), (1, 1, "user", "Hi.", None),
            (1, 4, "user", "Well", None), (1, None, None, "First!", None), (2, 0, "assistant", " \t", None)]
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id bigint")
    one, two, three = repair_summary(spark.createDataFrame(rows, SCHEMA), ids).orderBy("conv_id").collect()
    assert one[1:6] == (2, 0, 1, 1, 3)
    turns = [("", "First!"), ("system", "Be kind."), ("user", "Hi."), ("user", "Hi."), ("user", "Well")]
    cost, audit = cheapest(("", "s", "u", "u", "u"), ("", "", "", "duplicate", "truncated"))
    assert (one.cost, one.audit) == (cost, audit)
    assert one.repaired_sha256 == sha("\n".join(f"{r}:{t}" for r, t in edited(turns, audit)))
    assert two[1:] == (0, 1, 0, 0, 0, 4, "D", sha("")) and three[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
