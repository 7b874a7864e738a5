"""Raw-message micro-patterns against plain-Python statements of their rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import rules_in_python as ref
from sensorium.operators import messages as ops
from sensorium.plans import raw
from sensorium.sources import raw_lines
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def lines(spark, tables):
    return read_table(spark, tables, "csv_lines")


@pytest.fixture(scope="module")
def expected_messages(lines):
    rows = [(r.file, r.line_no, r.line) for r in lines.collect()]
    return ref.messages(rows)


def _by_key(rows, n=2):
    return {tuple(r[:n]): r[n:] for r in rows}


def test_message_ids_dense_per_file(spark, lines, expected_messages):
    got = {(r.file, r.line_no): r.msg_id for r in raw_lines.assign_message_ids(lines, block_rows=7).collect()}
    assert got == {(f, ln): k for f, _, ln, k, _, _ in expected_messages}


def test_identity_and_projection(spark, lines, expected_messages):
    msgs = raw_lines.frame_messages(lines, block_rows=11)
    ident = {(r.file, r.msg_id): r.payload for r in ops.identity(msgs).collect()}
    assert ident == {(f, k): p + "!!!!!!" for f, _, _, k, p, _ in expected_messages}
    proj = {(r.file, r.msg_id): r.payload for r in ops.project_field(msgs).collect()}
    assert proj == {(f, k): (fs[4] if len(fs) > 4 else None) for f, _, _, k, _, fs in expected_messages}


def test_quality_check(spark, lines, expected_messages):
    got = {(r.file, r.msg_id): r.payload for r in ops.quality_check(raw_lines.frame_messages(lines)).collect()}
    want = {(f, k): p for f, kind, _, k, p, fs in expected_messages if ref.in_route(kind, fs, 1)}
    assert got == want


def test_data_gen_fields(spark, lines, expected_messages):
    got = sorted((r.file, r.msg_id, r.pos, r.field)
                 for r in ops.data_gen_fields(raw_lines.frame_messages(lines)).collect())
    want = sorted((f, k, i, x) for f, _, _, k, _, fs in expected_messages for i, x in enumerate(fs))
    assert got == want


def test_sequence_transform(spark, lines, expected_messages):
    got = {(r.file, r.msg_id): r.payload for r in ops.sequence_transform(raw_lines.frame_messages(lines)).collect()}
    want = {(f, k): ref.sequence(kind, fs) for f, kind, _, k, _, fs in expected_messages}
    assert got == want


def test_fork_merge(spark, lines, expected_messages):
    got = {(r.file, r.msg_id, r.branch): r.payload for r in ops.fork_merge(raw_lines.frame_messages(lines)).collect()}
    want = {}
    for f, kind, _, k, p, fs in expected_messages:
        for branch, payload in ref.fork(kind, fs, p).items():
            want[(f, k, branch)] = payload
    assert got == want


def test_split_merge(spark, lines, expected_messages):
    got = {(r.file, r.msg_id, r.route): r.payload for r in ops.split_merge(raw_lines.frame_messages(lines)).collect()}
    want = {}
    for f, kind, _, k, p, fs in expected_messages:
        for route, payload in ref.split(kind, fs, p).items():
            want[(f, k, route)] = payload
    assert got == want


def test_parse_event_time(spark, lines, expected_messages):
    got = {(r.file, r.msg_id): r.ts for r in raw.event_time(raw_lines.frame_messages(lines)).collect()}
    want = {}
    for f, kind, _, k, _, fs in expected_messages:
        if kind == "sys":
            ts = ref.iso_time(fs[0].strip(" ")) if fs else None
        elif kind == "plug":
            t = fs[1].strip(" ") if len(fs) > 1 else None
            ts = None
            if t is not None and ref.INTEGER.match(t) and not t.startswith("+"):
                from datetime import datetime, timezone
                ts = datetime.fromtimestamp(int(t), timezone.utc).replace(tzinfo=None)
        else:
            ts = ref.taxi_time(fs[3].strip(" ")) if len(fs) > 3 else None
        want[(f, k)] = ts
    assert got == want


def test_headers_records_and_preview(spark, lines, expected_messages):
    headers = {r.file: r.columns for r in raw_lines.read_csv_header(lines).collect()}
    raw_rows = {(r.file, r.line_no): r.line for r in lines.collect()}
    for f, cols in headers.items():
        first = raw_rows[(f, 1)]
        assert cols == (first[:-1] if first.endswith("\r") else first).split(",")
    recs = {(r.file, r.msg_id): r.attrs for r in raw.records(lines).collect()}
    for f, kind, _, k, _, fs in expected_messages:
        if kind != "sys":
            continue
        names = headers[f]
        assert recs[(f, k)] == dict(zip(names, fs))
    preview = {(r.file, r.msg_id) for r in raw_lines.batch_preview(lines, 3).collect()}
    assert preview == {(f, k) for f, _, _, k, _, _ in expected_messages if k <= 3}
    limited = raw_lines.read_raw_lines(lines, 5)
    assert limited.count() == sum(1 for (_, ln) in raw_rows if ln <= 5)


def test_branches_of_one_message(spark):
    # Made-up records; the work of 2,500 units mirrors to 2.5, and 20 degrees Celsius are 68 Fahrenheit.
    plug = "5,1377990060,2500.0,1,3,0,2"
    sensor = "2015-01-16T10:00:00.000Z,madeupdevice0000000000007,10.5,20.5,20.0,50.0,10,100.5,30"
    df = spark.createDataFrame(
        [("plug/p.csv", 1, "header"), ("plug/p.csv", 2, plug), ("sys/s.csv", 1, "header"), ("sys/s.csv", 2, sensor)],
        "file string, line_no bigint, line string")
    msgs = raw_lines.frame_messages(df)
    fork = {(r.file, r.branch): r.payload for r in ops.fork_merge(msgs).collect()}
    assert fork["plug/p.csv", "reversed"] == ",".join(reversed(plug.split(",")))
    assert fork["plug/p.csv", "converted"] == "5,1377990060,2.5,1,3,0,2"
    assert fork["plug/p.csv", "sized"] == f"{plug},{len(plug)}"
    assert fork["sys/s.csv", "converted"].split(",")[4] == "68.0"
    assert ops.data_gen_fields(msgs.where("kind = 'plug'")).count() == 7


def test_documented_example_sequence(spark):
    df = spark.createDataFrame([("plug/x.csv", 1, "h"), ("plug/x.csv", 2, "5,1377990000,12.5,1,3,0,2")],
                               "file string, line_no bigint, line string")
    out = ops.sequence_transform(raw_lines.frame_messages(df)).collect()
    assert out[0].payload == "2,0,3,1,0.0125,1377990000,5,27"


def test_edge_texts(spark):
    # Made-up lines: an '@' in a payload, empty fields, multi-byte text, CR endings.
    rows = [("taxi/t.csv", 1, "h\r"), ("taxi/t.csv", 2, "a@b,,x,\r"), ("taxi/t.csv", 3, "\r"),
            ("taxi/t.csv", 4, "é,ÄF,,,60,,,,\r"), ("taxi/t.csv", 5, ",")]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    msgs = raw_lines.frame_messages(df)
    got = {(r.msg_id, r.branch): r.payload for r in ops.fork_merge(msgs).collect()}
    assert got[(1, "reversed")] == ",x,,a@b"
    assert got[(2, "sized")] == "é,ÄF,,,60,,,,," + str(len("é,ÄF,,,60,,,,".encode()))
    assert got[(2, "converted")] == "é,ÄF,,,1.0,,,,"
    assert got[(3, "reversed")] == ","
    kept = {r.msg_id for r in ops.quality_check(msgs).collect()}
    assert kept == {2}
    assert msgs.where(F.col("msg_id") == 3).count() == 1


def test_records_with_repeated_header_name(spark):
    # Made-up file whose header repeats a name; the first position wins.
    df = spark.createDataFrame([("sys/d.csv", 1, "a,b,a\r"), ("sys/d.csv", 2, "1,2,3\r"), ("sys/d.csv", 3, "9")],
                               "file string, line_no bigint, line string")
    got = {r.msg_id: r.attrs for r in raw.records(df).collect()}
    assert got == {1: {"a": "1", "b": "2"}, 2: {"a": "9"}}
