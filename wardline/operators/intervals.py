"""Intervals of days per key: merged, counted per day, and matched where they overlap.

An interval runs from ``start`` to the day before ``end``. Repeated and
overlapping intervals of a key are first combined per start day, so the rows of
a key that is repeated very often are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Overlaps are looked for within slices of this many days.
SLICE_DAYS = 28


def interval_runs(intervals: DataFrame, keys: list[str], adjoining: bool = True) -> DataFrame:
    """``start``, latest ``end`` and ``run`` for each key and first day: ``run`` is where its chain of intervals begins.

    Intervals of a chain overlap; with ``adjoining`` it also goes on where one
    begins on the day another has ended. Those that end on or before their
    first day are left out. Keys may be NULL.
    """
    longest = intervals.where("end > start").groupBy(*keys, "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy(*keys).orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = before.isNull() | (F.col("start") > before if adjoining else F.col("start") >= before)
    return longest.withColumn("run", F.when(new, F.col("start"))).withColumn("run", F.max("run").over(in_order))


def merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """The days that the intervals of each key cover, as disjoint intervals with gaps between them."""
    runs = interval_runs(intervals, keys).groupBy(*keys, "run").agg(F.max("end").alias("end"))
    return runs.select(*keys, F.col("run").alias("start"), "end")


def count_per_day(intervals: DataFrame, keys: list[str], count: str) -> DataFrame:
    """How many intervals cover each day, per key: one row per day with any.

    Sums arrivals and departures, so an interval costs two rows however long it is.
    """
    changes = intervals.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))
    )).alias("_at")).groupBy(*keys, F.col("_at.day").alias("day")).agg(F.sum("_at.change").alias("change"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    levels = changes.select(*keys, "day", F.lead("day").over(in_order).alias("_next"), F.sum("change").over(in_order).alias(count))
    return levels.where(F.col(count) > 0).withColumn("day", F.explode(F.sequence("day", F.date_sub("_next", 1)))).drop("_next")


def overlaps(intervals: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Pairs of members of one key whose intervals share days: ``a < b``, ``first_day``, ``last_day`` and ``days``.

    The intervals of one member must be disjoint. They are cut into slices of
    the calendar, so that only those of one slice are compared, and Spark can
    split the slices of a crowded key over tasks.
    """
    number = lambda day: F.floor(F.unix_date(day) / SLICE_DAYS).cast("int")
    cut = intervals.withColumn("_slice", F.explode(F.sequence(number(F.col("start")), number(F.date_sub("end", 1)))))
    first = F.date_from_unix_date(F.col("_slice") * SLICE_DAYS)
    cut = cut.select(*keys, member, "_slice", F.greatest("start", first).alias("start"), F.least("end", F.date_add(first, SLICE_DAYS)).alias("end"))
    a = cut.select(*keys, "_slice", F.col(member).alias("a"), F.col("start").alias("_from"), F.col("end").alias("_to"))
    b = cut.select(*keys, "_slice", F.col(member).alias("b"), "start", "end")
    shared = a.join(b, [*keys, "_slice"]).where("a < b AND start < _to AND _from < end")
    shared = shared.withColumns({"start": F.greatest("start", "_from"), "end": F.least("end", "_to")})
    return shared.groupBy(*keys, "a", "b").agg(
        F.min("start").alias("first_day"), F.date_sub(F.max("end"), 1).alias("last_day"), F.sum(F.datediff("end", "start")).cast("bigint").alias("days")
    )
