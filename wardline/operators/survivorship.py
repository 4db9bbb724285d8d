"""Top-1 per group as an aggregate.

``first_by`` keeps, per group, the row that sorts first by the given
ordering keys. It is an ordinary aggregate (``min`` of a struct whose
leading fields are the ordering keys), so Spark combines rows map-side
before the shuffle and a hot group never lands whole in one task, unlike
a ``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_last_date(c: Column) -> list[Column]:
    """Ordering keys that sort a date newest first with NULL last."""
    return [c.isNull(), -F.unix_date(c)]


def asc_nulls_first(c: Column) -> list[Column]:
    return [c.isNotNull(), c]


def first_by(df: DataFrame, group: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``group``: the ``payload`` of the row least by ``order``.

    Remaining ties are broken by the payload columns themselves, so the
    result is deterministic.
    """
    keys = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*keys, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"_best.{c}").alias(c) for c in payload])
