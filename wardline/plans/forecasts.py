"""Forecasts: occupied beds per hospital, and the chance of high-risk vitals per subject and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AHEAD_WEEKS = 4
#: Weeks that make up the recent level of a series.
RECENT_WEEKS = 4

#: Days before the forecast that a subject's rate is taken over, and how many days of the overall rate it is mixed with.
HISTORY_DAYS, PRIOR_DAYS = 150, 20


def forecast_bed_demand(silver_capacity: DataFrame) -> DataFrame:
    """Occupied inpatient beds of each hospital's next four weeks, and of its last four as a backtest.

    A forecast lies between the mean of all weeks and that of the recent ones. How
    near to the recent level is fitted over all hospitals on the four weeks before
    the last four, predicted from what came before them. A backtest therefore
    reads nothing of the weeks it predicts.
    """
    beds = F.col("inpatient_beds_used_7_day_avg")
    weeks = silver_capacity.where(F.col("collection_week").isNotNull() & (beds >= 0))
    weeks = weeks.groupBy("hospital_pk", "collection_week").agg(F.avg(beds).alias("beds"))
    age = F.row_number().over(Window.partitionBy("hospital_pk").orderBy(F.desc("collection_week")))  # 1 is the latest
    weeks = weeks.withColumn("age", age)

    def level(upto: int) -> list:
        """Overall and recent mean without the last ``upto`` weeks."""
        known, recent = F.col("age") > upto, F.col("age").between(upto + 1, upto + RECENT_WEEKS)
        return [F.avg(F.when(known, F.col("beds"))).alias(f"mean_{upto}"), F.avg(F.when(recent, F.col("beds"))).alias(f"recent_{upto}")]

    cuts = (0, AHEAD_WEEKS, 2 * AHEAD_WEEKS)
    levels = weeks.groupBy("hospital_pk").agg(F.max("collection_week").alias("last"), *[x for cut in cuts for x in level(cut)])
    trial = weeks.where(F.col("age").between(AHEAD_WEEKS + 1, 2 * AHEAD_WEEKS)).join(levels, "hospital_pk")
    apart = F.col(f"recent_{cuts[2]}") - F.col(f"mean_{cuts[2]}")
    fit = trial.agg(F.sum(apart * (F.col("beds") - F.col(f"mean_{cuts[2]}"))) / F.sum(apart * apart)).first()[0]
    share = min(1.0, max(0.0, fit or 0.0))

    def predicted(upto: int):
        return (F.col(f"mean_{upto}") + share * (F.col(f"recent_{upto}") - F.col(f"mean_{upto}"))).alias("predicted_beds")

    past = weeks.where(F.col("age") <= AHEAD_WEEKS).join(levels.where(f"mean_{AHEAD_WEEKS} IS NOT NULL"), "hospital_pk")
    past = past.select("hospital_pk", "collection_week", F.lit(True).alias("is_backtest"), F.col("beds").alias("actual_beds"), predicted(AHEAD_WEEKS))
    coming = F.explode(F.transform(F.sequence(F.lit(1), F.lit(AHEAD_WEEKS)), lambda n: F.date_add("last", n * 7)))
    return past.unionAll(
        levels.select("hospital_pk", coming.alias("collection_week"), F.lit(False), F.lit(None).cast("double"), predicted(0))
    )


def predict_high_risk_days(silver_vitals: DataFrame, first: dt.date, last: dt.date, high_risk_from: int = 2) -> DataFrame:
    """Chance of a high-risk event of each known subject on each day from ``first`` to ``last``.

    It is the share of the subject's high-risk days before ``first``, drawn towards
    the share over all subjects, the more so the fewer days there are. ``high_risk``
    tells what happened.
    """
    risky = (F.col("risk_score") >= high_risk_from).alias("risky")
    days = silver_vitals.where("patient_key IS NOT NULL AND event_date IS NOT NULL").groupBy("patient_key", "event_date").agg(F.max(risky).alias("risky"))
    start = first - dt.timedelta(days=HISTORY_DAYS)
    counted = F.count_if(F.col("risky") & (F.col("event_date") >= F.lit(start)))
    subjects = days.where(F.col("event_date") < F.lit(first)).groupBy("patient_key").agg(counted.alias("risky_days"))
    overall = F.lit(subjects.agg(F.avg("risky_days")).first()[0] or 0.0) / HISTORY_DAYS
    chance = (F.col("risky_days") + PRIOR_DAYS * overall) / (HISTORY_DAYS + PRIOR_DAYS)
    calendar = subjects.select("patient_key", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), chance.alias("probability"))
    happened = days.where("risky").select("patient_key", F.col("event_date").alias("day"), F.lit(True).alias("high_risk"))
    both = calendar.join(happened, ["patient_key", "day"], "left")
    return both.select("patient_key", "day", F.coalesce("high_risk", F.lit(False)).alias("high_risk"), "probability")
