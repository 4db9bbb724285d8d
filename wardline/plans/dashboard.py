"""All panels of the dashboard as one table of figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.plans import admission_reports, vitals_reports


def _figures(report: DataFrame, panel: str, item: Column, measures: list[str]) -> DataFrame:
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(panel).alias("panel"), item.alias("item"), F.inline(each))


def dashboard_panels(admissions: DataFrame, vitals: DataFrame, admitted: tuple[dt.date, dt.date], measured: tuple[dt.date, dt.date]) -> DataFrame:
    """``panel, item, measure, value`` of the four panels, for inclusive ranges of admission and event dates."""
    overview = admission_reports.admissions_overview(admissions, *admitted)
    by_day = admission_reports.admissions_by_day(admissions, *admitted)
    payers = admission_reports.insurance_mix(admissions, *admitted)
    alerts = vitals_reports.alert_distribution(vitals, *measured)
    panels = [
        _figures(overview, "admissions_overview", F.lit(""), overview.columns),
        _figures(by_day, "admissions_by_day", F.col("admission_date").cast("string"), ["admissions"]),
        _figures(payers, "insurance_mix", F.col("insurance_provider"), ["admissions"]),
        _figures(alerts, "alert_distribution", F.col("alert_flag"), ["event_count", "pct"]),
    ]
    return panels[0].unionAll(panels[1]).unionAll(panels[2]).unionAll(panels[3])
