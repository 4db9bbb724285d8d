"""Reports over the admissions fact.

The dashboard reports take an inclusive admission date range; the filter
is on the bare ``admission_date`` column, the fact's partition column, so
a saved fact is pruned to the range's partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import month_start, or_unknown

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01
# Accuracy of the approximate percentiles: rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def in_range(fact: DataFrame, start: dt.date, end: dt.date, col: str = "admission_date") -> DataFrame:
    """Rows with ``col`` in [start, end]; a saved fact is pruned by its month partitions."""
    if "admission_month" in fact.columns:
        months = F.col("admission_month").between(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"))
        fact = fact.where(months).drop("admission_month")
    return fact.where(F.col(col).between(F.lit(start), F.lit(end)))


def _headline(f: DataFrame, patients) -> DataFrame:
    agg = f.agg(
        F.count(F.lit(1)).alias("admissions"),
        patients,
        F.avg("length_of_stay_days").alias("_avg_los"),
        F.avg("billing_amount").alias("_avg_billing"),
    )
    return agg.select(
        "admissions",
        agg.columns[1],
        F.coalesce(F.round("_avg_los", 2), F.lit(0.0)).alias("avg_los"),
        F.coalesce(F.round("_avg_billing", 2), F.lit(0.0)).alias("avg_billing"),
    )


def admissions_overview(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: admissions, exact distinct patients, average stay and billing."""
    return _headline(in_range(fact, start, end), F.count_distinct("patient_key").alias("patients"))


def admissions_overview_approx(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """As the overview, with the distinct patient count from a HyperLogLog++ sketch."""
    est = F.approx_count_distinct("patient_key", SKETCH_RSD).cast("double").alias("patients_estimate")
    return _headline(in_range(fact, start, end), est)


def admissions_by_day(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    f = in_range(fact, start, end)
    return f.groupBy("admission_date").agg(F.count(F.lit(1)).alias("admissions")).orderBy("admission_date")


def insurance_mix(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    f = in_range(fact, start, end)
    g = f.groupBy(or_unknown(F.col("insurance_provider")).alias("insurance_provider")).agg(
        F.count(F.lit(1)).alias("admissions")
    )
    return g.orderBy(F.col("admissions").desc(), F.col("insurance_provider").asc())


def length_of_stay_by_condition(fact: DataFrame) -> DataFrame:
    return fact.groupBy("medical_condition").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count("length_of_stay_days").alias("stays"),
        F.avg("length_of_stay_days").alias("avg_los"),
    )


def billing_by_insurance(fact: DataFrame) -> DataFrame:
    g = fact.groupBy(or_unknown(F.col("insurance_provider")).alias("insurance_provider")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("billing_amount").alias("total_billing"),
    )
    return g.withColumn("avg_billing", F.col("total_billing") / F.col("admissions"))


def admissions_by_hospital(fact: DataFrame, dim_hospital: DataFrame) -> DataFrame:
    """Per fact hospital key, named from the dimension, else the least fact name."""
    g = fact.groupBy("hospital_key").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_key").alias("patients"),
        F.sum("billing_amount").alias("total_billing"),
        F.min("hospital_name").alias("_fact_name"),
    )
    names = dim_hospital.select("hospital_key", F.col("hospital_name").alias("_dim_name"))
    j = g.join(names, "hospital_key", "left")
    return j.select(
        "hospital_key",
        F.coalesce("_dim_name", "_fact_name").alias("hospital_name"),
        "admissions",
        "patients",
        "total_billing",
    )


def monthly_admissions_by_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_start("admission_date").alias("month_start_date"), "admission_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("billing_amount").alias("total_billing"),
    )


def _share(df: DataFrame, count: str, within: list[str], name: str) -> DataFrame:
    """``count`` divided by its total within each ``within`` group (already aggregated rows)."""
    return df.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy(*within)))


def insurance_mix_by_month(fact: DataFrame) -> DataFrame:
    g = fact.groupBy(
        month_start("admission_date").alias("month_start_date"),
        or_unknown(F.col("insurance_provider")).alias("insurance_provider"),
    ).agg(F.count(F.lit(1)).alias("admissions"))
    return _share(g, "admissions", ["month_start_date"], "share")


def patient_admission_history(silver_patients: DataFrame, silver_admissions: DataFrame) -> DataFrame:
    """Per silver patient, with zeros for patients without admissions.

    Admissions are aggregated per patient before the join, so a patient
    with very many admissions costs one row in the join.
    """
    start, end = F.col("admission_date"), F.col("discharge_date")
    los = F.when(end >= start, F.datediff(end, start))
    per_patient = silver_admissions.groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
        F.sum(los).alias("total_los_days"),
        F.sum("billing_amount").alias("total_billing"),
    )
    j = silver_patients.select("patient_key", "patient_name", "age", "gender").join(per_patient, "patient_key", "left")
    return j.select(
        "patient_name",
        "age",
        "gender",
        F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
        "first_admission",
        "last_admission",
        F.coalesce("total_los_days", F.lit(0)).cast("bigint").alias("total_los_days"),
        F.coalesce("total_billing", F.lit(0.0)).alias("total_billing"),
    )


def doctor_workload(fact: DataFrame) -> DataFrame:
    return fact.groupBy("doctor_name").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_key").alias("patients"),
        F.avg("length_of_stay_days").alias("avg_los"),
    )


def medication_by_condition(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("medical_condition", "medication_name").agg(F.count(F.lit(1)).alias("admissions"))
    return _share(g, "admissions", ["medical_condition"], "share_of_condition")


def test_results_by_condition(fact: DataFrame) -> DataFrame:
    r = F.col("test_results")
    g = fact.groupBy("medical_condition").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(r == "abnormal").alias("abnormal"),
        F.count_if(r == "normal").alias("normal"),
        F.count_if(r == "inconclusive").alias("inconclusive"),
    )
    return g.withColumn("abnormal_share", F.col("abnormal") / F.col("admissions"))


def admissions_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Admissions and mean billing per weekday and holiday flag.

    The fact is reduced to one row per admission date before it meets the
    calendar, so the join handles at most one row per day.
    """
    per_day = fact.groupBy("admission_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("billing_amount").alias("_billing"),
        F.count("billing_amount").alias("_billed"),
    )
    cal = dim_date.select(F.col("date_day").alias("admission_date"), "day_of_week", "day_name", "is_us_fixed_holiday")
    j = per_day.join(cal, "admission_date", "inner")
    g = j.groupBy("day_of_week", "day_name", "is_us_fixed_holiday").agg(
        F.sum("_n").cast("bigint").alias("admissions"),
        (F.sum("_billing") / F.sum("_billed")).alias("avg_billing"),
    )
    return g


def billing_percentiles_by_condition(fact: DataFrame) -> DataFrame:
    pct = F.percentile_approx("billing_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = fact.groupBy("medical_condition").agg(F.count(F.lit(1)).alias("admissions"), pct.alias("_p"))
    return g.select(
        "medical_condition",
        "admissions",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def approx_distinct_patients_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_start("admission_date").alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.approx_count_distinct("patient_key", SKETCH_RSD).cast("double").alias("patients_estimate"),
    )


# Stays longer than this many days are reported as implausible.
MAX_PLAUSIBLE_STAY_DAYS = 365


def implausible_stays(fact: DataFrame, default_date: dt.date) -> DataFrame:
    d = F.lit(default_date)
    los = F.col("length_of_stay_days")
    issue = (
        F.when(F.col("admission_date") == d, F.lit("default_admission_date"))
        .when(F.col("discharge_date") == d, F.lit("default_discharge_date"))
        .when(los.isNull(), F.lit("discharge_before_admission"))
        .when(los > MAX_PLAUSIBLE_STAY_DAYS, F.lit("over_365_days"))
    )
    out = fact.select("admission_date", "discharge_date", "length_of_stay_days", "hospital_name", issue.alias("issue"))
    return out.where(F.col("issue").isNotNull())
