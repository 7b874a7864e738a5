"""Transforms of framed raw messages (``kind``, ``payload``, ``fields``).

All kinds share one expression: kind-specific constants from
:data:`sensorium.schemas.KINDS` become ``CASE WHEN kind = ...`` branches, so a
mixed table of sensor, plug and taxi messages is processed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.numbers import parse_double, with_plain_numbers
from sensorium.functions.text import byte_length, last_char
from sensorium.schemas import KINDS

IDENTITY_SUFFIX = "!!!!!!"
# Suffixes the three split-merge routes append to their payloads.
ROUTE_SUFFIXES = {1: "stream1Reversed", 2: "stream2Numericalop", 3: "stream3addweight"}


def _by_kind(values: dict[str, Column]) -> Column:
    expr = None
    for kind, value in values.items():
        cond = F.col("kind") == kind
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def field(i: int | Column) -> Column:
    """Field ``i`` (from 0) of the message; NULL when the message is shorter."""
    return F.get(F.col("fields"), i)


def routing_key() -> Column:
    """The routing key field of each kind."""
    return _by_kind({k: field(p.key_index) for k, p in KINDS.items()})


def in_route(route: int) -> Column:
    """True when the routing key's last character lies in the kind's range for ``route``."""
    ch = last_char(routing_key())
    ranges = {k: getattr(p, f"route{route}") for k, p in KINDS.items()}
    return F.coalesce(_by_kind({k: ch.between(lo, hi) for k, (lo, hi) in ranges.items()}),
                      F.lit(False))


def _converted_number(kind: str, text: Column, plug_property: Column | None = None) -> Column:
    """Unit conversion of one measure as a DOUBLE; NULL when the text is missing or
    not a number. sys: degrees Celsius to Fahrenheit; plug: kWh to kJ when the
    property is exactly ``"0"``, else W to kW; taxi: seconds to minutes."""
    v = parse_double(text)
    if kind == "sys":
        return F.lit(9.0 / 5.0) * v + F.lit(32.0)
    if kind == "plug":
        return F.when(plug_property == F.lit("0"), v * F.lit(3600.0)).otherwise(v / F.lit(1000.0))
    return v / F.lit(60.0)


def _replace_at(fields: Column, index: Column, new_value: Column) -> Column:
    """The list with element ``index`` replaced by ``new_value`` (unchanged when that
    is NULL or the list is too short). Built from slices, so it stays in generated
    code instead of a per-element lambda."""
    n = F.size(fields)
    replaced = F.concat(F.slice(fields, F.lit(1), index), F.array(new_value),
                        F.slice(fields, index + F.lit(2), F.greatest(n - index - F.lit(1), F.lit(0))))
    return F.when(new_value.isNotNull() & (n > index), replaced).otherwise(fields)


def with_converted(msgs: DataFrame, mirrored: bool = False) -> DataFrame:
    """Add ``converted``: the field list with the kind's measure unit-converted and
    printed as a plain decimal (sys field 4, plug field 2, taxi field 4).

    With ``mirrored`` the list is first reversed and the converted position (and
    the plug property it depends on) are counted on the reversed list of a
    well-formed message. The number is parsed, converted and printed once per
    message, in its own projection, before the list is rebuilt.
    """
    base = F.reverse(F.col("fields")) if mirrored else F.col("fields")
    index = {k: (4 if k == "sys" else p.width - 1 - p.convert_index) if mirrored else p.convert_index
             for k, p in KINDS.items()}
    staged = msgs.select("*", base.alias("_base"), _by_kind({k: F.lit(i) for k, i in index.items()})
                         .alias("_conv_i"))
    value = _by_kind({k: _converted_number(k, F.get(F.col("_base"), i), F.get(F.col("_base"), 3))
                      for k, i in index.items()})
    staged = with_plain_numbers(staged, {"_conv_t": value})
    return (staged.withColumn("converted", F.coalesce(
                _replace_at(F.col("_base"), F.col("_conv_i"), F.col("_conv_t")), F.col("_base")))
            .drop("_base", "_conv_i", "_conv_t"))


def join_fields(fields: Column) -> Column:
    return F.array_join(fields, ",")


def with_byte_size(text: Column) -> Column:
    """The text, a comma and its length in UTF-8 bytes."""
    return F.concat(text, F.lit(","), byte_length(text).cast("string"))


def identity(msgs: DataFrame, suffix: str = IDENTITY_SUFFIX) -> DataFrame:
    """Every message unchanged except for a fixed suffix."""
    return msgs.select("file", "msg_id", F.concat("payload", F.lit(suffix)).alias("payload"))


def project_field(msgs: DataFrame, index: int = 4) -> DataFrame:
    """Field ``index`` of each message exactly as written; NULL when it is missing."""
    return msgs.select("file", "msg_id", field(index).alias("payload"))


def sequence_transform(msgs: DataFrame) -> DataFrame:
    """Reverse the fields, convert the mirrored measure, append the byte size."""
    converted = with_converted(msgs, mirrored=True).withColumn("_joined", join_fields(F.col("converted")))
    return converted.select("file", "msg_id", with_byte_size(F.col("_joined")).alias("payload"))


def quality_check(msgs: DataFrame) -> DataFrame:
    """Messages whose routing key ends in the kind's accepted character range."""
    return msgs.where(in_route(1)).select("file", "msg_id", "payload")


def data_gen_fields(msgs: DataFrame) -> DataFrame:
    """One row per field of every message, with its 0-based position."""
    return msgs.select("file", "msg_id", F.posexplode("fields").alias("pos", "field"))


def fork_merge(msgs: DataFrame) -> DataFrame:
    """Three branches per message from one scan: reversed, converted and sized."""
    branches = F.array(
        F.struct(F.lit("reversed").alias("branch"),
                 join_fields(F.reverse(F.col("fields"))).alias("payload")),
        F.struct(F.lit("converted").alias("branch"),
                 join_fields(F.col("converted")).alias("payload")),
        F.struct(F.lit("sized").alias("branch"), with_byte_size(F.col("payload")).alias("payload")),
    )
    return (with_converted(msgs).select("file", "msg_id", F.inline(branches))
            .select("file", "msg_id", "payload", "branch"))


def split_merge(msgs: DataFrame) -> DataFrame:
    """Route by the key's last character; each route has its own transform.

    The three range tests are independent, so a message takes zero, one or two
    routes. All routes come from one scan through an exploded route list.
    """
    routes = F.array_compact(F.array(*[F.when(in_route(r), F.lit(r)) for r in (1, 2, 3)]))
    payload = (
        F.when(F.col("route") == 1, F.concat(join_fields(F.reverse(F.col("fields"))),
                                             F.lit(ROUTE_SUFFIXES[1])))
        .when(F.col("route") == 2, F.concat(join_fields(F.col("converted")),
                                            F.lit(ROUTE_SUFFIXES[2])))
        .otherwise(F.concat(with_byte_size(F.col("payload")), F.lit(ROUTE_SUFFIXES[3])))
    )
    return (with_converted(msgs).select("file", "msg_id", "kind", "payload", "fields", "converted",
                                        F.explode(routes).alias("route"))
            .select("file", "msg_id", payload.alias("payload"), F.col("route").cast("int")))
