"""Hospitals over time: versions of their description, and weekly capacity without gaps.

Reports are first combined per hospital and week, so what a window holds of a
hospital is bounded by the number of weeks, however often a report is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import WHITESPACE, clean_lower, clean_upper
from wardline.plans.silver import CAPACITY_MEASURES

ATTRIBUTES = [
    "hospital_name", "hospital_subtype", "hospital_address", "city", "state", "zip_code", "fips_code", "metro_micro_area",
]


def _nearest(value: Column, order: Window) -> tuple[Column, Column]:
    """The last non-NULL value up to a row, and the first from it on."""
    earlier = F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return earlier, F.first(value, ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))


def dim_hospital_history(silver_capacity: DataFrame) -> DataFrame:
    """Every version of a hospital's description with the weeks in which it held.

    A week that lacks an attribute takes it from the nearest earlier week that
    has it, else from the nearest later one. A version ends where any attribute
    changes; unreported weeks don't end it.
    """
    cleaned = {c: clean_upper(c) if c == "state" else clean_lower(c) for c in ATTRIBUTES}
    weeks = silver_capacity.where("collection_week IS NOT NULL").select("hospital_pk", "collection_week", *[v.alias(c) for c, v in cleaned.items()])
    weeks = weeks.groupBy("hospital_pk", "collection_week").agg(*[F.min(c).alias(c) for c in ATTRIBUTES])
    order = Window.partitionBy("hospital_pk").orderBy("collection_week")
    filled = weeks.select("hospital_pk", "collection_week", F.struct(*[F.coalesce(*_nearest(F.col(c), order)).alias(c) for c in ATTRIBUTES]).alias("all"))
    before = F.lag("all").over(order)
    starts = filled.withColumn("new", before.isNull() | ~before.eqNullSafe(F.col("all"))).where("new")
    ends = F.lead("collection_week").over(order)
    return starts.select(
        "hospital_pk", F.col("collection_week").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"), "all.*"
    )


def complete_capacity_series(silver_capacity: DataFrame) -> DataFrame:
    """Each measure for every week from a hospital's first report to its last.

    Weeks start on Fridays. Missing and suppressed (negative) values lie on the
    straight line between the nearest reported ones, or equal the nearest one
    where only one side has any.
    """
    measures = [name for _, name in CAPACITY_MEASURES]
    days = F.unix_date("collection_week")
    friday = F.date_from_unix_date(days - F.pmod(days - 1, F.lit(7)))  # day 1 was a Friday
    reports = silver_capacity.where("collection_week IS NOT NULL").select(
        F.trim("hospital_pk", F.lit(WHITESPACE)).alias("hospital_pk"), friday.alias("collection_week"), *measures
    )
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.when(F.col(m) >= 0, F.col(m)).alias("value")) for m in measures])
    values = reports.select("hospital_pk", "collection_week", F.inline(each)).distinct()
    values = values.groupBy("hospital_pk", "collection_week", "measure").agg(F.avg("value").alias("value"))

    # Each reported week also stands for the unreported ones up to the next, so no calendar has to be joined.
    hospital = Window.partitionBy("hospital_pk", "measure")
    forwards, backwards = hospital.orderBy("collection_week"), hospital.orderBy(F.desc("collection_week"))
    known = F.when(F.col("value").isNotNull(), F.struct(F.unix_date("collection_week").alias("day"), "value"))
    rows = values.withColumns({
        "earlier": F.last(known, ignorenulls=True).over(forwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "next": F.lead("collection_week").over(forwards),
    }).withColumn("later", F.last(known, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
    until = F.coalesce(F.date_sub("next", 7), F.col("collection_week"))
    rows = rows.withColumn("week", F.explode(F.sequence(F.col("collection_week"), until, F.expr("interval 7 days"))))
    reported = F.when(F.col("week") == F.col("collection_week"), F.col("value"))
    part = (F.unix_date("week") - F.col("earlier.day")) / (F.col("later.day") - F.col("earlier.day"))
    between = F.col("earlier.value") + (F.col("later.value") - F.col("earlier.value")) * part
    both = F.col("earlier").isNotNull() & F.col("later").isNotNull()
    value = F.coalesce(reported, F.when(both, between).otherwise(F.coalesce("earlier.value", "later.value")))
    status = F.when(reported.isNotNull(), "reported").when(value.isNotNull(), "estimated").otherwise("unknown")
    return rows.select("hospital_pk", F.col("week").alias("collection_week"), "measure", value.alias("value"), status.alias("status"))
