"""Removal of patients whose last hospital stay lies before a retention date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.prefilter import without
from wardline.plans.silver import DEFAULT_DATE, admission_fields, identified

#: Tables that hold persons, by the names they are saved under, and what reports call them.
PERSONAL_TABLES = {
    "raw_healthcare_admissions": "raw_healthcare_admissions",
    "patients": "silver_patients",
    "healthcare_admissions": "silver_healthcare_admissions",
    "dim_patient": "dim_patient",
    "fact_admissions": "fact_admissions",
}


def lapsed_persons(raw_admissions: DataFrame, before: dt.date) -> DataFrame:
    """``_person, _age, _gender`` of everyone whose latest readable date lies before ``before``.

    All raw rows of a person count, also invalid ones. Persons without any
    readable date have not lapsed.
    """
    known = lambda c: F.when(F.col(c) != F.lit(DEFAULT_DATE), F.col(c))
    rows = admission_fields(raw_admissions).where(identified())
    last = rows.groupBy(F.lower("_name").alias("_person"), "_age", "_gender").agg(
        F.max(F.greatest(known("_admitted"), known("_discharged"))).alias("last")
    )
    return last.where(F.col("last") < F.lit(before)).drop("last")


def without_lapsed(tables: dict[str, DataFrame], before: dt.date) -> dict[str, DataFrame]:
    """The ``PERSONAL_TABLES`` without any row of a lapsed person, under whatever spelling.

    Raw rows that lack a name, age or gender belong to nobody and stay.
    """
    lapsed = lapsed_persons(tables["raw_healthcare_admissions"], before)
    person = ["_person", "_age", "_gender"]
    raw = tables["raw_healthcare_admissions"]
    kept = {"raw_healthcare_admissions": without(admission_fields(raw).withColumn("_person", F.lower("_name")), lapsed, person).select(*raw.columns)}
    patients = tables["patients"].select("*", F.lower("patient_name").alias("_person"), F.col("age").alias("_age"), F.col("gender").alias("_gender"))
    kept["patients"] = patients.join(lapsed, person, "left_anti").select(*tables["patients"].columns)
    keys = patients.join(lapsed, person, "left_semi").select("patient_key")
    return kept | {name: tables[name].join(keys, "patient_key", "left_anti").select(*tables[name].columns) for name in PERSONAL_TABLES if name not in kept}


def removal_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table and how many of them were removed."""
    counts = None
    for name, shown in PERSONAL_TABLES.items():
        rows = before[name].select(F.lit(1).alias("was"), F.lit(0).alias("stays")).unionAll(after[name].select(F.lit(0), F.lit(1)))
        one = rows.agg(F.coalesce(F.sum("was"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("stays"), F.lit(0)).alias("rows_kept"))
        one = one.select(F.lit(shown).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"))
        counts = one if counts is None else counts.unionAll(one)
    return counts
