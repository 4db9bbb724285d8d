"""How complete and readable each column of the raw tables is, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clean, month_start, parse_decimal, parse_int, parse_ymd_date, utc_date
from wardline.plans.silver import CAPACITY_MEASURES

MEASURES = [column for column, _ in CAPACITY_MEASURES]
#: Columns that silver reads as numbers or dates, by raw table.
NUMBERS = {
    "raw_healthcare_admissions": {"age": parse_int, "billing_amount": parse_decimal},
    "raw_hospital_capacity": dict.fromkeys(MEASURES, parse_decimal),
}
DATES = {"raw_healthcare_admissions": ["date_of_admission", "discharge_date"], "raw_hospital_capacity": ["collection_week"]}


def _as_text(df: DataFrame, column: str) -> Column:
    """Equal texts for equal values only; times go by their instant, which no time zone repeats."""
    instant = df.schema[column].dataType.typeName() == "timestamp"
    return (F.unix_micros(column) if instant else F.col(column)).cast("string")


def column_quality(name: str, df: DataFrame, month: Column) -> DataFrame:
    """Missing, unreadable, negative and distinct values per column and month of one raw table.

    Equal values of a column and month are counted together first, so each is
    parsed once and a very frequent one is one row per task in the shuffle.
    """
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in df.columns])
    values = df.select(month.alias("month"), F.inline(columns)).groupBy("month", "column_name", "value").agg(F.count("*").alias("rows"))

    of = lambda c: F.col("column_name") == c
    value, numbers, no = F.col("value"), NUMBERS.get(name, {}), F.lit(False)
    unreadable = [of(c) & parse(value).isNull() for c, parse in numbers.items()] + [of(c) & parse_ymd_date(value).isNull() for c in DATES.get(name, [])]
    negative = [of(c) & F.coalesce(parse(value) < 0, no) for c, parse in numbers.items()]
    judged = values.select(
        "month", "column_name", "rows", clean(value).isNull().alias("missing"),
        reduce(Column.__or__, unreadable, no).alias("unreadable"), reduce(Column.__or__, negative, no).alias("negative"),
    )
    total = lambda which: F.sum(F.when(which, F.col("rows")).otherwise(0))
    return judged.groupBy(F.lit(name).alias("table_name"), "column_name", "month").agg(
        F.sum("rows").alias("row_count"), total(F.col("missing")).alias("missing"), total(F.expr("unreadable AND NOT missing")).alias("unreadable"),
        total(F.col("negative")).alias("negative"), F.count_if(~F.col("missing")).alias("distinct_values"),
    )


def source_quality_by_month(raw_admissions: DataFrame, raw_capacity: DataFrame, raw_placekey: DataFrame, raw_vitals: DataFrame) -> DataFrame:
    """``column_quality`` of all raw tables; rows without a readable date have no month, nor has the crosswalk."""
    return reduce(DataFrame.unionAll, [
        column_quality("raw_healthcare_admissions", raw_admissions, month_start(parse_ymd_date("date_of_admission"))),
        column_quality("raw_hospital_capacity", raw_capacity, month_start(parse_ymd_date("collection_week"))),
        column_quality("raw_hospital_placekey", raw_placekey, F.lit(None).cast("date")),
        column_quality("raw_vitals_sign", raw_vitals, month_start(utc_date("event_time"))),
    ])
