"""Reports over the vitals lake, the vitals fact and the message log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import alert_rule, parse_ymd_date, utc_date
from wardline.plans.admission_reports import PERCENTILE_ACCURACY

HIGH_RISK_FROM = 2


def lake_event_count(lake: DataFrame) -> DataFrame:
    return lake.agg(F.count(F.lit(1)).alias("events"))


def lake_partition_counts(lake: DataFrame) -> DataFrame:
    return lake.groupBy(parse_ymd_date(F.col("event_date")).alias("event_date")).agg(F.count(F.lit(1)).alias("events"))


def alert_distribution(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Events per alert flag value in an event date range, with percentages.

    The share is a window over the grouped rows, of which there are at
    most three (true, false, unknown).
    """
    f = fact.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    flag = F.coalesce(F.col("alert_flag").cast("string"), F.lit("unknown"))
    g = f.groupBy(flag.alias("alert_flag")).agg(F.count(F.lit(1)).alias("event_count"))
    g = g.withColumn("pct", F.lit(100.0) * F.col("event_count") / F.sum("event_count").over(Window.partitionBy()))
    return g.orderBy(F.col("event_count").desc(), F.col("alert_flag"))


def daily_vitals_risk_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("alert_flag")).alias("alerts"),
        F.count_if(F.col("is_tachycardic")).alias("tachycardic"),
        F.count_if(F.col("is_hypoxic")).alias("hypoxic"),
        F.count_if(F.col("is_hypertensive")).alias("hypertensive"),
        F.count_if(F.col("risk_score") >= HIGH_RISK_FROM).alias("high_risk_events"),
        F.avg("risk_score").alias("avg_risk_score"),
    )


def patient_risk_profile(fact: DataFrame) -> DataFrame:
    """Per subject; a plain aggregate, so the hot subject is combined map-side."""
    return fact.groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max("risk_score").alias("max_risk_score"),
        F.count_if(F.col("risk_score") >= HIGH_RISK_FROM).alias("high_risk_events"),
        F.avg("heart_rate").alias("avg_heart_rate"),
    )


def device_activity_summary(lake: DataFrame) -> DataFrame:
    return lake.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("subject_id").alias("subjects"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def vitals_percentiles_by_activity(silver_vitals: DataFrame) -> DataFrame:
    hr = F.percentile_approx("heart_rate", [0.5, 0.95], PERCENTILE_ACCURACY)
    ox = F.percentile_approx("oxygen_level", 0.05, PERCENTILE_ACCURACY)
    g = silver_vitals.groupBy("activity_level").agg(F.count(F.lit(1)).alias("events"), hr.alias("_hr"), ox.alias("_ox"))
    return g.select(
        "activity_level",
        "events",
        F.col("_hr")[0].cast("bigint").alias("hr_p50"),
        F.col("_hr")[1].cast("bigint").alias("hr_p95"),
        F.col("_ox").cast("bigint").alias("oxygen_p05"),
    )


def recompute_vitals_alerts(lake: DataFrame) -> DataFrame:
    rule = alert_rule(
        F.col("heart_rate"), F.col("oxygen_level"), F.col("systolic_bp"), F.col("diastolic_bp"), F.col("body_temperature")
    )
    out = lake.select("subject_id", "device_id", "event_time", "alert_flag", rule.alias("recomputed_alert"))
    return out.where(F.col("alert_flag").isNull() | (F.col("alert_flag") != F.col("recomputed_alert")))


# Physiologically possible ranges used to flag impossible readings.
OXYGEN_RANGE = (50, 100)
HEART_RATE_RANGE = (20, 250)


def vitals_out_of_range_readings(lake: DataFrame) -> DataFrame:
    ox, hr = F.col("oxygen_level"), F.col("heart_rate")
    problem = (
        F.when(F.col("subject_id").isNull(), F.lit("missing_subject"))
        .when((ox < OXYGEN_RANGE[0]) | (ox > OXYGEN_RANGE[1]), F.lit("oxygen_out_of_range"))
        .when((hr < HEART_RATE_RANGE[0]) | (hr > HEART_RATE_RANGE[1]), F.lit("heart_rate_out_of_range"))
    )
    out = lake.select("subject_id", "device_id", "event_time", "heart_rate", "oxygen_level", problem.alias("problem"))
    return out.where(F.col("problem").isNotNull())


def vitals_redelivery_dedup(lake: DataFrame) -> DataFrame:
    """One row per distinct lake row (all columns equal, NULLs equal).

    Most rows are distinct, so comparing those of one file first would only fill
    memory with them. Copies meet by all columns but the temperature, whose
    spellings of zero are equal only to ``distinct``.
    """
    return lake.repartition(*[c for c in lake.columns if c != "body_temperature"]).distinct()


def vitals_lateness_profile(decoded: DataFrame) -> DataFrame:
    """Broker arrival minus device time per arrival date, for decoded messages."""
    d = decoded.where(F.col("event_time").isNotNull())
    late = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    d = d.select(utc_date(F.col("kafka_timestamp")).alias("arrival_date"), late.alias("_late"))
    return d.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_late") > 60).alias("late_1m"),
        F.count_if(F.col("_late") > 3600).alias("late_1h"),
        F.max("_late").alias("max_lateness_s"),
    )
