"""Column-level helpers: parsing, formatting, time and hashing.

All helpers return Spark ``Column`` expressions so that they run inside the
JVM with whole-stage code generation; none of them is a Python UDF.
"""
from sensorium.functions.text import byte_length, last_char, split_fields, strip_cr
from sensorium.functions.times import parse_epoch_seconds, parse_iso8601, parse_taxi_time
from sensorium.functions.hashing import route_coin

__all__ = [
    
    "byte_length", "last_char", "split_fields", "strip_cr",
    "parse_epoch_seconds", "parse_iso8601", "parse_taxi_time",
    "route_coin",
]
