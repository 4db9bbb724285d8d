"""Hand-worked edge cases of the silver and gold models.

All names and records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tests.conftest import admission
from wardline.plans import gold, silver
from wardline.plans.warehouse import Warehouse

AS_OF = dt.date(2026, 1, 1)


def wh(spark, root, as_of=AS_OF):
    return Warehouse.from_sources(spark, root, as_of)


def test_birth_date_on_leap_day(spark):
    df = spark.createDataFrame([(4,)], "age bigint")
    got = df.select(silver.birth_date(dt.date(2024, 2, 29), F.col("age")).alias("b")).first().b
    assert got == dt.date(2020, 2, 29)
    got = df.select(silver.birth_date(dt.date(2024, 2, 29), F.lit(1).cast("bigint")).alias("b")).first().b
    assert got == dt.date(2023, 2, 28)


def test_gold_functions_do_not_need_files(spark):
    raw = spark.createDataFrame([tuple(admission().values())], ", ".join(f"{c} string" for c in admission()))
    p = silver.patients(raw, AS_OF)
    a = silver.healthcare_admissions(raw, p)
    assert a.count() == 1
    assert gold.dim_insurance(a).count() == 1
