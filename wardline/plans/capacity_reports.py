"""Reports over the hospital capacity fact and the capacity extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import clean, parse_ymd_date
from wardline.operators.survivorship import first_by


def _paired_sum(value: str, other: str):
    both = F.col(value).isNotNull() & F.col(other).isNotNull()
    return F.sum(F.when(both, F.col(value)))


def weekly_bed_utilization_by_state(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("state", "collection_week").agg(
        F.count_distinct("hospital_key").alias("hospitals"),
        _paired_sum("inpatient_beds_used_7_day_avg", "total_beds_7_day_avg").alias("beds_used"),
        _paired_sum("total_beds_7_day_avg", "inpatient_beds_used_7_day_avg").alias("beds_total"),
        _paired_sum("icu_beds_used_7_day_avg", "total_icu_beds_7_day_avg").alias("icu_used"),
        _paired_sum("total_icu_beds_7_day_avg", "icu_beds_used_7_day_avg").alias("icu_total"),
    )
    return g.select(
        "state",
        "collection_week",
        "hospitals",
        "beds_used",
        "beds_total",
        F.try_divide("beds_used", F.when(F.col("beds_total") != 0, F.col("beds_total"))).alias("bed_utilization"),
        "icu_used",
        "icu_total",
        F.try_divide("icu_used", F.when(F.col("icu_total") != 0, F.col("icu_total"))).alias("icu_utilization"),
    )


def hospital_latest_utilization(fact: DataFrame) -> DataFrame:
    """Per hospital id, its newest week and that week's mean rates.

    Rows are first reduced per (id, week), then the newest week is picked
    per id; both steps are aggregates, so no id's history sits in one task.
    """
    weekly = fact.groupBy("hospital_pk", "collection_week").agg(
        F.min("hospital_key").alias("hospital_key"),
        F.count(F.lit(1)).alias("latest_rows"),
        F.avg("total_beds_7_day_avg").alias("total_beds"),
        F.avg("bed_utilization_rate").alias("bed_utilization_rate"),
        F.avg("icu_utilization_rate").alias("icu_utilization_rate"),
    )
    latest = first_by(
        weekly,
        ["hospital_pk"],
        [-F.unix_date("collection_week")],
        ["collection_week", "hospital_key", "latest_rows", "total_beds", "bed_utilization_rate", "icu_utilization_rate"],
    )
    return latest.select(
        "hospital_key",
        "hospital_pk",
        F.col("collection_week").alias("latest_week"),
        "latest_rows",
        "total_beds",
        "bed_utilization_rate",
        "icu_utilization_rate",
    )


def icu_over_capacity_weeks(fact: DataFrame) -> DataFrame:
    over_beds = F.coalesce(F.col("bed_utilization_rate") > 1, F.lit(False))
    over_icu = F.coalesce(F.col("icu_utilization_rate") > 1, F.lit(False))
    return fact.where(over_beds | over_icu).select(
        "hospital_pk",
        "collection_week",
        "hospital_name",
        "bed_utilization_rate",
        "icu_utilization_rate",
        over_beds.alias("over_beds"),
        over_icu.alias("over_icu"),
    )


def respiratory_load_by_week(fact: DataFrame) -> DataFrame:
    covid, flu = F.col("adult_covid_patients_7_day_avg"), F.col("influenza_patients_7_day_avg")
    reporting = F.when(covid.isNotNull() | flu.isNotNull(), F.col("hospital_key"))
    return fact.groupBy("collection_week").agg(
        F.sum(covid).alias("covid_patients"),
        F.sum(flu).alias("influenza_patients"),
        F.count_distinct(reporting).alias("reporting_hospitals"),
    )


def admissions_per_bed_by_hospital(fact_admissions: DataFrame, fact_capacity: DataFrame) -> DataFrame:
    """Both facts are reduced to one row per hospital key before they meet."""
    adm = fact_admissions.groupBy("hospital_key").agg(F.count(F.lit(1)).alias("admissions"))
    beds = fact_capacity.groupBy("hospital_key").agg(F.avg("total_beds_7_day_avg").alias("avg_total_beds"))
    j = adm.join(beds, "hospital_key", "inner")
    per_bed = F.try_divide(F.col("admissions").cast("double"), F.when(F.col("avg_total_beds") != 0, F.col("avg_total_beds")))
    return j.select("hospital_key", "admissions", "avg_total_beds", per_bed.alias("admissions_per_bed"))


def _reported(raw_capacity: DataFrame) -> DataFrame:
    """Raw reports with an id and a readable week."""
    week = parse_ymd_date(F.col("collection_week"))
    return raw_capacity.where(F.col("_hospital_pk").isNotNull() & week.isNotNull()).withColumn("_week", week)


def capacity_missing_weeks(raw_capacity: DataFrame) -> DataFrame:
    g = _reported(raw_capacity).groupBy(F.col("_hospital_pk").alias("hospital_pk")).agg(
        F.min("_week").alias("first_week"),
        F.max("_week").alias("last_week"),
        F.count_distinct("_week").alias("reported_weeks"),
    )
    expected = (F.floor(F.datediff("last_week", "first_week") / 7) + 1).cast("bigint")
    g = g.withColumn("expected_weeks", expected)
    return g.withColumn(
        "missing_weeks", F.greatest(F.col("expected_weeks") - F.col("reported_weeks"), F.lit(0)).cast("bigint")
    )


def duplicate_capacity_reports(raw_capacity: DataFrame) -> DataFrame:
    r = _reported(raw_capacity)
    whole_row = F.struct(*[F.col(f"`{c}`") for c in raw_capacity.columns])
    g = r.groupBy(F.col("_hospital_pk").alias("hospital_pk"), F.col("_week").alias("collection_week")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct(whole_row).alias("distinct_versions"),
    )
    return g.where(F.col("report_rows") > 1)


def hospital_name_collisions(raw_capacity: DataFrame) -> DataFrame:
    name = clean("hospital_name")
    r = raw_capacity.where(F.col("_hospital_pk").isNotNull() & name.isNotNull())
    g = r.groupBy(F.lower(name).alias("name_key")).agg(
        F.count_distinct("_hospital_pk").alias("hospital_ids"),
        F.count(F.lit(1)).alias("capacity_rows"),
    )
    return g.where(F.col("hospital_ids") > 1)


def placekey_duplicate_ids(raw_placekey: DataFrame) -> DataFrame:
    r = raw_placekey.where(F.col("hospital_pk").isNotNull())
    g = r.groupBy("hospital_pk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(clean("placekey")).alias("placekeys"),
    )
    return g.where(F.col("rows") > 1)


def capacity_ids_without_placekey(raw_capacity: DataFrame, raw_placekey: DataFrame) -> DataFrame:
    """Capacity ids lacking a usable placekey; both sides reduced per id first."""
    ids = raw_capacity.where(F.col("_hospital_pk").isNotNull()).groupBy(F.col("_hospital_pk").alias("hospital_pk")).agg(
        F.count(F.lit(1)).alias("capacity_rows")
    )
    xw = raw_placekey.where(F.col("hospital_pk").isNotNull()).groupBy("hospital_pk").agg(
        F.max(clean("placekey").isNotNull()).alias("_usable")
    )
    j = ids.join(xw, "hospital_pk", "left")
    return j.where(~F.coalesce(F.col("_usable"), F.lit(False))).select(
        "hospital_pk", "capacity_rows", F.col("_usable").isNotNull().alias("in_crosswalk")
    )


def covid_bed_share_by_state_week(fact: DataFrame) -> DataFrame:
    """Share of occupied inpatient beds held by confirmed COVID-19 adults, per state and week.

    Only rows reporting both measures count, so hospitals that suppress one
    of them do not skew the share. NULL when no such row or no beds used.
    """
    covid, used = F.col("adult_covid_patients_7_day_avg"), F.col("inpatient_beds_used_7_day_avg")
    both = covid.isNotNull() & used.isNotNull()
    g = fact.groupBy("state", "collection_week").agg(
        F.count_distinct(F.when(both, F.col("hospital_key"))).alias("reporting_hospitals"),
        F.sum(F.when(both, covid)).alias("covid_patients"),
        F.sum(F.when(both, used)).alias("beds_used"),
    )
    share = F.try_divide(F.col("covid_patients"), F.when(F.col("beds_used") > 0, F.col("beds_used")))
    return g.withColumn("covid_share", share)
