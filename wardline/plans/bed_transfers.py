"""Where the patients of overfull hospitals find free beds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import WHITESPACE

#: Averages as exact decimal numbers; larger ones count as missing.
BEDS = "decimal(36, 18)"


def bed_balance(silver_capacity: DataFrame) -> DataFrame:
    """``state, collection_week, hospital_pk, excess`` per hospital and week: patients beyond its beds, or free beds if negative.

    Of repeated reports the fullest view counts: most beds used, fewest beds
    in all. Fractions are rounded against the hospital, so a free bed is a whole one.
    """
    beds = lambda name: F.col(name).try_cast(BEDS)
    reports = silver_capacity.where("collection_week IS NOT NULL").select(
        F.trim("hospital_pk", F.lit(WHITESPACE)).alias("hospital_pk"), "collection_week", "state",
        beds("inpatient_beds_used_7_day_avg").alias("used"), beds("total_beds_7_day_avg").alias("total"),
    )
    weeks = reports.groupBy("hospital_pk", "collection_week").agg(
        F.min("state").alias("state"), F.max(F.when(F.col("used") >= 0, F.col("used"))).alias("used"),
        F.min(F.when(F.col("total") > 0, F.col("total"))).alias("total"),
    )
    weeks = weeks.withColumn("state", F.min("state").over(Window.partitionBy("hospital_pk")))
    balance = weeks.where("state IS NOT NULL AND used IS NOT NULL AND total IS NOT NULL")
    return balance.select("state", "collection_week", "hospital_pk", F.ceil(F.col("used") - F.col("total")).alias("excess"))


def bed_transfer_plan(silver_capacity: DataFrame) -> DataFrame:
    """Patients to move between hospitals of a state per week; those left without a bed have no ``to_hospital_pk``.

    Patients and free beds of a state form two queues, the largest numbers
    first, and meet place by place. Only the places where a hospital's share
    begins or ends are compared, so neither patients nor pairs of hospitals are
    listed.
    """
    state = ["state", "collection_week"]
    sides = bed_balance(silver_capacity).where("excess != 0").select(
        *state, "hospital_pk", (F.col("excess") > 0).alias("full"), F.abs("excess").alias("beds")
    )
    queue = Window.partitionBy(*state, "full").orderBy(F.desc("beds"), "hospital_pk")
    shares = sides.withColumn("end", F.sum("beds").over(queue.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Where one share ends the next one begins; the greater struct, with an id, then wins.
    edge = lambda place, pk: F.struct(place.cast("decimal(38, 0)").alias("place"), F.struct(pk.alias("pk")).alias("share"))
    edges = shares.select(*state, "full", F.inline(F.array(
        edge(F.col("end") - F.col("beds"), F.col("hospital_pk")), edge(F.col("end"), F.lit(None).cast("string"))
    )))
    places = edges.groupBy(*state, "place").agg(
        F.max(F.when(F.col("full"), F.col("share"))).alias("from"), F.max(F.when(~F.col("full"), F.col("share"))).alias("to")
    )
    along = Window.partitionBy(*state).orderBy("place")
    current = lambda side: F.last(side, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))["pk"]
    plan = places.select(
        *state, current("from").alias("from_hospital_pk"), current("to").alias("to_hospital_pk"),
        (F.lead("place").over(along) - F.col("place")).cast("bigint").alias("patients"),
    )
    return plan.where("from_hospital_pk IS NOT NULL")
