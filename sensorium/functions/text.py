"""Text helpers for raw message lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_trailing_comma(text: Column | str) -> Column:
    """The text without one trailing comma."""
    text = _col(text)
    return F.when(text.endswith(","), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(payload: Column | str) -> Column:
    """Split at every comma, keeping empty pieces, also trailing ones."""
    return F.split(_col(payload), ",", -1)


def last_char(text: Column | str) -> Column:
    """The last character of the text; NULL for NULL or empty text."""
    text = _col(text)
    return F.when(F.length(text) > 0, F.substring(text, -1, 1))


def byte_length(text: Column | str) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(_col(text))
