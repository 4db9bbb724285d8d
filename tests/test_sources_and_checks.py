"""CSV seeds, report ordering, planted check faults and the strict refresh.

The extract rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import capacity, data_root
from wardline.operators.quality import Check, has_rows, key, run_checks
from wardline.plans import jobs
from wardline.plans.refresh import ChecksFailed, refresh_warehouse
from wardline.sources import load_seed


def _write(text: str, name: str) -> str:
    path = os.path.join(tempfile.gettempdir(), f"wardline-{uuid.uuid4().hex[:8]}-{name}")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_seed_keeps_text_and_normalises_headers(spark):
    text = (
        "﻿_Hospital_PK ,Collection Week,state,hospital_name,address,city,zip,hospital_subtype,fips_code,is_metro_micro,"
        "total_beds_7_day_avg,inpatient_beds_used_7_day_avg,total_icu_beds_7_day_avg,icu_beds_used_7_day_avg,"
        "total_adult_patients_hospitalized_confirmed_covid_7_day_avg,total_patients_hospitalized_confirmed_influenza_7_day_avg\n"
        '000123 ,2021-01-01, tx,"Clinic, North","1 Main\nSuite 2",,00501,,,"",-999999,1.50,0,,,\n'
    )
    df = load_seed(spark, _write(text, "capacity.csv"), "capacity")
    r = df.first()
    assert df.columns[0] == "_hospital_pk" and df.columns[1] == "collection_week"
    assert r._hospital_pk == "000123 " and r.state == " tx" and r.zip == "00501"
    assert r.hospital_name == "Clinic, North" and r.address == "1 Main\nSuite 2"
    assert r.total_beds_7_day_avg == "-999999" and r.inpatient_beds_used_7_day_avg == "1.50"
    assert r.is_metro_micro == "" and r.city is None


def test_capacity_header_without_underscore_is_accepted(spark):
    cols = list(capacity().keys())
    header = ",".join(["hospital_pk"] + cols[1:])
    row = ",".join(["000001"] + ["x"] * (len(cols) - 1))
    df = load_seed(spark, _write(header + "\n" + row + "\n", "capacity.csv"), "capacity")
    assert df.columns == cols and df.first()._hospital_pk == "000001"


def test_each_check_kind_catches_a_planted_fault(spark):
    df = spark.createDataFrame([(1, 5.0), (1, None), (None, 200.0)], "k int, v double")
    checks = key("k") + [Check("v", "not_null"), Check("v", "min", 10), Check("v", "max", 100), has_rows()]
    got = {(r.column_name, r.check_name): (r.failures, r.passed) for r in run_checks("t", df, checks).collect()}
    assert got == {
        ("k", "not_null"): (1, False),
        ("k", "unique"): (1, False),
        ("v", "not_null"): (1, False),
        ("v", "min"): (1, False),
        ("v", "max"): (1, False),
        ("*", "has_rows"): (0, True),
    }
    empty = run_checks("t", df.where(F.lit(False)), [has_rows(), Check("v", "min", 0)]).collect()
    assert [(r.check_name, r.failures) for r in empty] == [("has_rows", 1), ("min", 0)]


def test_strict_refresh_raises_on_failed_checks(spark):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/strict-{uuid.uuid4().hex[:8]}"
    with pytest.raises(ChecksFailed):
        refresh_warehouse(spark, os.path.join(data_root(), "sf0.001"), root, dt.date(2026, 1, 1), strict=True)
    assert spark.read.parquet(f"{root}/runs/*/quality/checks").where(~F.col("passed")).count() > 0


def _csv_field(v) -> str:
    return "" if v is None else '"' + str(v).replace('"', '""') + '"'


def test_csv_extracts_give_the_same_warehouse(spark):
    import shutil

    src = os.path.join(data_root(), "sf0.001")
    csv_dir = os.path.join(tempfile.gettempdir(), f"wardline-csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(csv_dir)
    for name in ("raw_healthcare_admissions", "raw_hospital_capacity", "raw_hospital_placekey"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        with open(f"{csv_dir}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(",".join(df.columns) + "\n")
            for r in df.collect():
                f.write(",".join(_csv_field(v) for v in r) + "\n")
    for name in ("raw_vitals_sign", "vitals_messages"):
        shutil.copy(f"{src}/{name}.parquet", f"{csv_dir}/{name}.parquet")
    for job in ("load_admissions_seed", "dim_hospital", "admissions_by_hospital", "insurance_mix_by_month",
                "capacity_rejects", "weekly_bed_utilization_by_state"):
        a = sorted((tuple(r) for r in getattr(jobs, job)(spark, src).collect()), key=repr)
        b = sorted((tuple(r) for r in getattr(jobs, job)(spark, csv_dir).collect()), key=repr)
        assert a == b, job
