"""Shared fixtures: one local Spark session and builders of small source folders."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="wardline-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("wardline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


def _strings(cols):
    return T.StructType([T.StructField(c, T.StringType()) for c in cols])


def admission(**kw) -> dict:
    """One raw admission row; fields not given are valid and ordinary.

    Patient, doctor, hospital and payer names in the tests are made up.
    """
    row = {
        "name": "Ann Lee", "age": "40", "gender": "Female", "blood_type": "A+", "medical_condition": "Asthma",
        "date_of_admission": "2020-02-10", "doctor": "Doc One", "hospital": "General Hospital",
        "insurance_provider": "Payer", "billing_amount": "100.5", "room_number": "101", "admission_type": "Urgent",
        "discharge_date": "2020-02-12", "medication": "Drug", "test_results": "Normal",
    }
    row.update(kw)
    return row


def capacity(**kw) -> dict:
    """One raw capacity row; fields not given are valid and ordinary (made up for the tests)."""
    row = {
        "_hospital_pk": "000001", "collection_week": "2021-01-01", "state": "TX", "hospital_name": "General Hospital",
        "address": "1 Main St", "city": "Austin", "zip": "73301", "hospital_subtype": "Short Term", "fips_code": "48453",
        "is_metro_micro": "true", "total_beds_7_day_avg": "100", "inpatient_beds_used_7_day_avg": "50",
        "total_icu_beds_7_day_avg": "10", "icu_beds_used_7_day_avg": "5",
        "total_adult_patients_hospitalized_confirmed_covid_7_day_avg": "3",
        "total_patients_hospitalized_confirmed_influenza_7_day_avg": "1",
    }
    row.update(kw)
    return row
