"""Readings far outside a subject's own recent range, exactly and without one task per subject.

Time is cut into stretches of twice the range. A stretch also gets the rows of the
range before it, so every row meets there all that it is compared with, and a subject
with a large share of all rows is spread over as many tasks as it has stretches. All
measures of a row travel together, and only once or twice.

A task sorts its rows once. Copies are then dropped in groups of equal rows, so only the
running totals need the rows of a whole stretch in memory, and only their measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def outliers(rows: DataFrame, key: str, time: str, measures: dict[str, Column], days: int, least: int, deviations: int) -> DataFrame:
    """Readings more than ``deviations`` standard deviations from the mean of the ``days`` before them.

    ``measures`` gives whole numbers over ``rows``, whose ``key`` and ``time`` (a
    timestamp) are non-NULL. Repeated rows count once. Readings of the same time are no
    part of each other's range, which must hold ``least`` readings. One row per reading
    found: the columns of ``rows``, ``measure``, ``value``, and ``n`` and ``sum`` of its range.
    """
    span = days * MICROS_PER_DAY
    into = F.pmod(F.col("_time"), F.lit(2 * span))
    start = F.col("_time") - into
    starts = F.when(into < span, F.array(start)).otherwise(F.array(start, start + 2 * span))
    others = [c for c in rows.columns if c not in (key, time)]
    dealt = rows.select(key, F.unix_micros(time).alias("_time"), *others).withColumn("_from", F.explode(starts)).repartition(key, "_from")

    equal = Window.partitionBy(key, "_from", "_time", *others).orderBy("_time")
    dealt = dealt.withColumn("_copy", F.row_number().over(equal)).where("_copy = 1")

    stretch = Window.partitionBy(key, "_from").orderBy("_time")
    earlier = stretch.rangeBetween(Window.unboundedPreceding, -1)
    left = stretch.rangeBetween(Window.unboundedPreceding, -span - 1)

    def in_range(total: Column) -> Column:
        return F.coalesce(total.over(earlier), F.lit(0)) - F.coalesce(total.over(left), F.lit(0))

    dealt = dealt.withColumns({f"_{m}": value for m, value in measures.items()})
    exact = lambda c, digits: c.cast(f"decimal({digits},0)")
    each = []
    for m in measures:
        value = F.col(f"_{m}")
        totals = {"n": F.count(value), "sum": F.sum(value), "squares": F.sum(exact(value, 19) * exact(value, 19))}
        each.append(F.struct(F.lit(m).alias("measure"), value.alias("value"), *[in_range(total).alias(k) for k, total in totals.items()]))
    columns = [F.timestamp_micros("_time").alias(time) if c == time else c for c in rows.columns]
    found = dealt.withColumn("_each", F.array(*each)).where(F.col("_from") == start).select(*columns, F.inline("_each"))
    found = found.where((F.col("n") >= least) & F.col("value").isNotNull())

    n, total = F.col("n"), exact(F.col("sum"), 19)
    apart = exact(exact(n, 10) * F.col("value") - total, 19)
    spread = exact(n, 10) * exact(F.col("squares"), 28) - total * total
    return found.where(apart * apart > spread * deviations**2).drop("squares")
