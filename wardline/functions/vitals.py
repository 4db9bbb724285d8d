"""Vitals rules.

Two threshold sets exist on purpose. The device alert fires on heart rate
above 120, oxygen below 92, systolic above 160, diastolic above 100 or
temperature above 38.0. The warehouse condition flags use heart rate above
100 (tachycardic), oxygen below 92 (hypoxic) and systolic of 140 or more
(hypertensive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device alert thresholds: heart rate, oxygen, systolic, diastolic, temperature.
ALERT_HEART_RATE_ABOVE = 120
ALERT_OXYGEN_BELOW = 92
ALERT_SYSTOLIC_ABOVE = 160
ALERT_DIASTOLIC_ABOVE = 100
ALERT_TEMPERATURE_ABOVE = 38.0

# Condition flag thresholds: tachycardic, hypoxic, hypertensive.
TACHYCARDIC_ABOVE = 100
HYPOXIC_BELOW = 92
HYPERTENSIVE_FROM = 140


def alert_rule(heart_rate: Column, oxygen: Column, systolic: Column, diastolic: Column, temperature: Column) -> Column:
    """The device alert recomputed from readings; a NULL reading never trips it."""
    f = F.lit(False)
    return (
        F.coalesce(heart_rate > ALERT_HEART_RATE_ABOVE, f)
        | F.coalesce(oxygen < ALERT_OXYGEN_BELOW, f)
        | F.coalesce(systolic > ALERT_SYSTOLIC_ABOVE, f)
        | F.coalesce(diastolic > ALERT_DIASTOLIC_ABOVE, f)
        | F.coalesce(temperature > F.lit(ALERT_TEMPERATURE_ABOVE), f)
    )


def condition_flags(heart_rate: Column, oxygen: Column, systolic: Column) -> list[Column]:
    """is_tachycardic, is_hypoxic, is_hypertensive; NULL reading gives NULL."""
    return [
        (heart_rate > TACHYCARDIC_ABOVE).alias("is_tachycardic"),
        (oxygen < HYPOXIC_BELOW).alias("is_hypoxic"),
        (systolic >= HYPERTENSIVE_FROM).alias("is_hypertensive"),
    ]


def risk_score(heart_rate: Column, oxygen: Column, systolic: Column, alert_flag: Column) -> Column:
    """One point per true condition flag plus one for the alert; 0 to 4."""
    def point(c: Column) -> Column:
        return F.when(c, F.lit(1)).otherwise(F.lit(0))

    return (
        point(heart_rate > TACHYCARDIC_ABOVE)
        + point(oxygen < HYPOXIC_BELOW)
        + point(systolic >= HYPERTENSIVE_FROM)
        + point(F.coalesce(alert_flag, F.lit(False)))
    ).cast("bigint")
