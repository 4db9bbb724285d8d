"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def calendar_columns(d: Column) -> list[Column]:
    """Columns of the calendar dimension for date ``d``.

    The week starts on Monday, ``day_of_week`` runs from 1 (Sunday) to
    7 (Saturday), and the fixed US holidays are Jan 1, Jul 4 and Dec 25.
    """
    y, m, dd = F.year(d), F.month(d), F.dayofmonth(d)
    return [
        (y * 10000 + m * 100 + dd).cast("bigint").alias("date_key"),
        d.alias("date_day"),
        y.cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        m.cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.trunc(d, "week").alias("week_start_date"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (((m == 1) & (dd == 1)) | ((m == 7) & (dd == 4)) | ((m == 12) & (dd == 25))).alias("is_us_fixed_holiday"),
    ]
