"""Repeatable pseudo-random choices keyed by message id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_coin(route: str, msg_id: Column | str) -> Column:
    """A fair, repeatable coin for ``route``: true for about half of all ids.

    The coin is heads when the first hex digit of md5 of ``"<route>:<msg_id>"``
    is 0-7. It depends only on the route name and the id, never on partitioning,
    task order or reruns, and different routes give independent coins.
    """
    msg_id = F.col(msg_id) if isinstance(msg_id, str) else msg_id
    digest = F.md5(F.concat(F.lit(route + ":"), msg_id.cast("string")))
    return F.substring(digest, 1, 1) < F.lit("8")
