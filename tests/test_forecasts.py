"""Forecasts against what came, on whole tables; and what a backtest may read."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wardline.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bed_forecasts_are_near_what_came(spark, folder):
    src = os.path.join(data_root(), folder)
    rows = [r.asDict() for r in jobs.forecast_bed_demand(spark, src).collect()]
    beds = jobs.warehouse(spark, src).hospital_capacity.where("collection_week IS NOT NULL AND inpatient_beds_used_7_day_avg >= 0")
    series: dict[str, list] = {}
    for r in beds.groupBy("hospital_pk", "collection_week").agg(F.avg("inpatient_beds_used_7_day_avg").alias("beds")).orderBy("collection_week").collect():
        series.setdefault(r.hospital_pk, []).append((r.collection_week, r.beds))
    past = {(r["hospital_pk"], r["collection_week"]): r for r in rows if r["is_backtest"]}
    expected = {(pk, week): b for pk, s in series.items() if len(s) > 4 for week, b in s[-4:]}
    assert {k: r["actual_beds"] for k, r in past.items()} == pytest.approx(expected)
    plain = sum(abs(b - sum(x for _, x in s[:-4]) / len(s[:-4])) for s in series.values() if len(s) > 4 for _, b in s[-4:])
    assert sum(abs(r["predicted_beds"] - r["actual_beds"]) for r in past.values()) <= 1.1 * plain
    coming = {(r["hospital_pk"], r["collection_week"]) for r in rows if not r["is_backtest"]}
    assert coming == {(pk, s[-1][0] + dt.timedelta(weeks=n)) for pk, s in series.items() for n in range(1, 5)}
    assert min(r["predicted_beds"] for r in rows) >= 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chances_of_high_risk_days_beat_a_constant(spark, folder):
    src = os.path.join(data_root(), folder)
    rows = jobs.predict_high_risk_days(spark, src).toPandas()
    vitals = jobs.warehouse(spark, src).vitals_sign.where("patient_key IS NOT NULL AND risk_score >= 2")
    may = vitals.where("event_date BETWEEN '2026-05-01' AND '2026-05-31'").select("patient_key", "event_date").distinct()
    constant = may.count() / (31 * rows.patient_key.nunique())
    error = lambda p: ((p - rows.high_risk) ** 2).mean()
    assert len(rows) == 30 * rows.patient_key.nunique() and rows.probability.between(0, 1).all()
    assert error(rows.probability) <= 1.02 * error(constant)
    assert rows.probability[rows.high_risk].mean() > rows.probability[~rows.high_risk].mean()
