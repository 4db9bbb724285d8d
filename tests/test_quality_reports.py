"""The three check reports equal a brute-force count over the checked tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from wardline.plans import jobs
from wardline.plans.checks import DIMENSION_CHECKS, FACT_CHECKS, SILVER_CHECKS

SILVER_JOBS = {
    "patients": "silver_patients",
    "healthcare_admissions": "silver_healthcare_admissions",
    "hospital_capacity": "silver_hospital_capacity",
    "hospital_placekey": "silver_hospital_placekey",
    "vitals_sign": "silver_vitals_sign",
}


def brute_force(rows, check) -> int:
    if check.kind == "has_rows":
        return 0 if rows else 1
    values = [r[check.column] for r in rows]
    present = [v for v in values if v is not None]
    if check.kind == "not_null":
        return len(values) - len(present)
    if check.kind == "unique":
        return len(present) - len(set(present))
    if check.kind == "min":
        return sum(1 for v in present if v < check.bound)
    return sum(1 for v in present if v > check.bound)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "report, checks",
    [("quality_report_silver", SILVER_CHECKS), ("quality_report_dimensions", DIMENSION_CHECKS), ("quality_report_facts", FACT_CHECKS)],
)
def test_report_equals_brute_force(spark, folder, report, checks):
    d = os.path.join(data_root(), folder)
    got = {(r.table_name, r.column_name, r.check_name): (r.failures, r.passed) for r in getattr(jobs, report)(spark, d).collect()}
    assert len(got) == sum(len(c) for c in checks.values())
    for table, table_checks in checks.items():
        rows = [r.asDict() for r in getattr(jobs, SILVER_JOBS.get(table, table))(spark, d).collect()]
        for chk in table_checks:
            want = brute_force(rows, chk)
            assert got[(table, chk.column, chk.kind)] == (want, want == 0), (table, chk)
