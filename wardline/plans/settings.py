"""Run parameters: the snapshot date and the dashboard date ranges.

Each can be overridden per session with a Spark conf key, e.g.
``spark.conf.set("spark.wardline.runDate", "2026-02-01")``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Snapshot date used for birth dates and for an empty calendar's end.
RUN_DATE = dt.date(2026, 1, 1)
# Dashboard ranges, inclusive: admissions by admission date, vitals by event date.
ADMISSIONS_FROM, ADMISSIONS_TO = dt.date(2020, 2, 1), dt.date(2020, 4, 1)
VITALS_FROM, VITALS_TO = dt.date(2026, 1, 1), dt.date(2026, 6, 1)

# Days that high-risk vitals are predicted for, inclusive; only earlier events are learnt from.
FORECAST_FROM, FORECAST_TO = dt.date(2026, 6, 1), dt.date(2026, 6, 30)

# Patients without a hospital stay since this day are removed on a purge.
RETAINED_FROM = dt.date(2021, 1, 1)


def _date(spark: SparkSession, key: str, default: dt.date) -> dt.date:
    v = spark.conf.get(f"spark.wardline.{key}", None)
    return dt.date.fromisoformat(v) if v else default


def warehouse_root(spark: SparkSession) -> str | None:
    """The folder that tables are saved to and reports read from, if the session names one."""
    return spark.conf.get("spark.wardline.warehouse", None)


def run_date(spark: SparkSession) -> dt.date:
    return _date(spark, "runDate", RUN_DATE)


def admissions_window(spark: SparkSession) -> tuple[dt.date, dt.date]:
    return _date(spark, "admissionsFrom", ADMISSIONS_FROM), _date(spark, "admissionsTo", ADMISSIONS_TO)


def vitals_window(spark: SparkSession) -> tuple[dt.date, dt.date]:
    return _date(spark, "vitalsFrom", VITALS_FROM), _date(spark, "vitalsTo", VITALS_TO)


def forecast_window(spark: SparkSession) -> tuple[dt.date, dt.date]:
    return _date(spark, "forecastFrom", FORECAST_FROM), _date(spark, "forecastTo", FORECAST_TO)


def retained_from(spark: SparkSession) -> dt.date:
    return _date(spark, "retainedFrom", RETAINED_FROM)
