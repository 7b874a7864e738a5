"""Plain-Python statements of the raw-message rules, used as brute-force answers.

They follow the documented rules line by line, independently of the Spark
expressions, and run on the small test tables only.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from decimal import Decimal

DECIMAL = re.compile(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
INTEGER = re.compile(r"^ *[+-]?[0-9]+ *$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
TAXI = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
KEY_INDEX = {"sys": 1, "plug": 0, "taxi": 1}
ROUTES = {1: {"sys": ("a", "l"), "plug": ("0", "3"), "taxi": ("A", "F")},
          2: {"sys": ("m", "x"), "plug": ("0", "4"), "taxi": ("4", "6")},
          3: {"sys": ("y", "z"), "plug": ("5", "9"), "taxi": ("7", "9")}}
WIDTH = {"sys": 9, "plug": 7, "taxi": 17}


def plain(v: float) -> str:
    if v != v or v in (float("inf"), float("-inf")):
        return {True: "NaN"}.get(v != v, "Infinity" if v > 0 else "-Infinity")
    s = format(Decimal(repr(v)), "f")
    return s if "." in s else s + ".0"


def number(text):
    if text is None or not DECIMAL.match(text):
        return None
    return float(text.strip(" "))


def messages(lines):
    """(file, kind, line_no, msg_id, payload, fields) for every message."""
    out = []
    by_file = {}
    for file, line_no, line in lines:
        by_file.setdefault(file, []).append((line_no, line))
    for file, rows in by_file.items():
        kind = file.split("/")[-2]
        k = 0
        for line_no, line in sorted(rows):
            payload = line[:-1] if line.endswith("\r") else line
            if line_no == 1 or payload == "":
                continue
            k += 1
            out.append((file, kind, line_no, k, payload, payload.split(",")))
    return out


def convert(kind, fields, index, prop_index=3):
    out = list(fields)
    if index >= len(fields):
        return out
    v = number(fields[index])
    if v is None:
        return out
    if kind == "sys":
        r = (9.0 / 5.0) * v + 32.0
    elif kind == "plug":
        prop = fields[prop_index] if prop_index < len(fields) else None
        r = v * 3600.0 if prop == "0" else v / 1000.0
    else:
        r = v / 60.0
    out[index] = plain(r)
    return out


def sized(text):
    return f"{text},{len(text.encode('utf-8'))}"


def in_route(kind, fields, route):
    i = KEY_INDEX[kind]
    if i >= len(fields) or fields[i] == "":
        return False
    lo, hi = ROUTES[route][kind]
    return lo <= fields[i][-1] <= hi


def sequence(kind, fields):
    rev = list(reversed(fields))
    w = WIDTH[kind]
    idx = {"sys": 4, "plug": w - 1 - 2, "taxi": w - 1 - 4}[kind]
    return sized(",".join(convert(kind, rev, idx)))


def fork(kind, fields, payload):
    idx = {"sys": 4, "plug": 2, "taxi": 4}[kind]
    return {"reversed": ",".join(reversed(fields)),
            "converted": ",".join(convert(kind, fields, idx)),
            "sized": sized(payload)}


def split(kind, fields, payload):
    idx = {"sys": 4, "plug": 2, "taxi": 4}[kind]
    out = {}
    if in_route(kind, fields, 1):
        out[1] = ",".join(reversed(fields)) + "stream1Reversed"
    if in_route(kind, fields, 2):
        out[2] = ",".join(convert(kind, fields, idx)) + "stream2Numericalop"
    if in_route(kind, fields, 3):
        out[3] = sized(payload) + "stream3addweight"
    return out


def iso_time(text):
    if text is None or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def taxi_time(text):
    if text is None or not TAXI.match(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
