"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wardline.plans import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_overview_estimate_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = jobs.admissions_overview(spark, d).first()
    approx = jobs.admissions_overview_approx(spark, d).first()
    assert (approx.admissions, approx.avg_los, approx.avg_billing) == (exact.admissions, exact.avg_los, exact.avg_billing)
    assert abs(approx.patients_estimate - exact.patients) <= 0.05 * exact.patients


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_estimates_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    fact = jobs.fact_admissions(spark, d)
    exact = {
        r.m: (r.n, r.p)
        for r in fact.groupBy(F.trunc("admission_date", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patient_key").alias("p"))
        .collect()
    }
    got = jobs.approx_distinct_patients_by_month(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, p = exact[r.month_start_date]
        assert r.admissions == n
        assert abs(r.patients_estimate - p) <= 0.05 * p


def _rank_ok(sorted_values, value, q) -> bool:
    """Some rank of ``value`` lies within 0.01 * n of q * n."""
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_billing_percentiles_are_data_values_near_their_rank(spark, folder):
    d = os.path.join(data_root(), folder)
    amounts = {}
    for r in jobs.fact_admissions(spark, d).select("medical_condition", "billing_amount").collect():
        amounts.setdefault(r.medical_condition, []).append(r.billing_amount)
    for r in jobs.billing_percentiles_by_condition(spark, d).collect():
        vals = sorted(amounts[r.medical_condition])
        assert r.admissions == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.medical_condition, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vitals_percentiles_are_data_values_near_their_rank(spark, folder):
    d = os.path.join(data_root(), folder)
    hr, ox = {}, {}
    for r in jobs.silver_vitals_sign(spark, d).select("activity_level", "heart_rate", "oxygen_level").collect():
        if r.heart_rate is not None:
            hr.setdefault(r.activity_level, []).append(r.heart_rate)
        if r.oxygen_level is not None:
            ox.setdefault(r.activity_level, []).append(r.oxygen_level)
    for r in jobs.vitals_percentiles_by_activity(spark, d).collect():
        h, o = sorted(hr.get(r.activity_level, [])), sorted(ox.get(r.activity_level, []))
        if h:
            assert _rank_ok(h, r.hr_p50, 0.5) and _rank_ok(h, r.hr_p95, 0.95)
        else:
            assert r.hr_p50 is None and r.hr_p95 is None
        if o:
            assert _rank_ok(o, r.oxygen_p05, 0.05)
        else:
            assert r.oxygen_p05 is None
