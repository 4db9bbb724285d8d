"""Physical plan properties: work stays in the JVM, scans are pruned, no pair explosion."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from wardline.plans import admission_reports as adm
from wardline.plans import jobs, refresh
from wardline.plans.refresh import latest_run, refresh_warehouse
from wardline.plans.warehouse import Warehouse

TABLES = [
    "patients", "healthcare_admissions", "vitals_sign", "dim_hospital", "dim_date", "fact_admissions", "fact_hospital_capacity",
    "fact_vital_signs",
]
BATCH_JOBS = [
    "quality_report_facts", "admissions_overview", "admissions_by_weekday", "admissions_per_bed_by_hospital", "patient_admission_history", "hospital_latest_utilization",
    "patient_risk_profile", "decode_vitals_messages", "duplicate_capacity_reports", "capacity_ids_without_placekey",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", TABLES + BATCH_JOBS)
def test_plans_stay_in_the_jvm_and_never_pair_rows(spark, name):
    source = os.path.join(data_root(), "sf0.001")
    text = plan_text(jobs.warehouse(spark, source).table(name) if name in TABLES else getattr(jobs, name)(spark, source))
    assert not any(n in text for n in PYTHON_NODES)
    assert not any(n in text for n in PAIR_NODES)


def _compares_after_dealing_out(df) -> bool:
    above, below = df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning", 1)
    return "Aggregate" in above and "Aggregate" not in below and "Exchange" not in below


def test_copies_of_lake_rows_are_compared_in_even_shares_not_whole_files(spark):
    assert _compares_after_dealing_out(jobs.vitals_redelivery_dedup(spark, os.path.join(data_root(), "sf0.001")))


def test_report_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.insurance_mix(spark, os.path.join(data_root(), "sf0.001")))
    reads = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "billing_amount" in line]
    assert reads
    for read in reads:
        assert "doctor" not in read and "medication" not in read and "room_number" not in read


def test_saved_fact_is_pruned_to_the_range_months(spark):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/plan-test-warehouse"
    refresh_warehouse(spark, os.path.join(data_root(), "sf0.001"), root, dt.date(2026, 1, 1)).collect()
    saved = Warehouse.from_saved(spark, latest_run(spark, root), dt.date(2026, 1, 1))
    df = adm.admissions_overview(saved.fact_admissions, dt.date(2020, 2, 1), dt.date(2020, 4, 1))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(admission_month" in text
    assert "2020-02-01" in text and "2020-04-01" in text
    built = adm.admissions_overview(Warehouse.from_sources(spark, os.path.join(data_root(), "sf0.001"), dt.date(2026, 1, 1)).fact_admissions,
                                    dt.date(2020, 2, 1), dt.date(2020, 4, 1))
    assert df.collect() == built.collect()


def test_refresh_joins_facts_with_saved_dimensions(spark, monkeypatch):
    plans, save = {}, refresh.save
    monkeypatch.setattr(refresh, "save", lambda df, path, name, **kw: (plans.update({name: plan_text(df)}), save(df, path, name, **kw)))
    root = f"{spark.conf.get('spark.checkpoint.dir')}/refresh-in-turn"
    refresh_warehouse(spark, os.path.join(data_root(), "sf0.001"), root, dt.date(2026, 1, 1))
    for fact in ("fact_admissions", "fact_hospital_capacity"):
        assert "gold/dim_hospital" in plans[fact] and "Aggregate" not in plans[fact]


def test_refresh_checks_pass_and_second_run_keeps_counts(spark):
    src = os.path.join(data_root(), "sf0.001")
    root = f"{spark.conf.get('spark.checkpoint.dir')}/refresh-twice"
    first = sorted(tuple(r) for r in refresh_warehouse(spark, src, root, dt.date(2026, 1, 1)).collect())
    second = sorted(tuple(r) for r in refresh_warehouse(spark, src, root, dt.date(2026, 1, 1)).collect())
    assert first == second
    failed = {r[1]: r[3] for r in first if r[3]}
    # dirty inputs fail some checks (glitched oxygen readings, events without a
    # subject, repeated crosswalk ids); those failures are reported, not hidden
    assert set(failed) <= {"hospital_placekey", "vitals_sign", "fact_vital_signs"}
    assert {"fact_admissions", "dim_hospital", "dim_date"}.isdisjoint(failed)
    status = spark.read.parquet(f"{latest_run(spark, root)}/quality/status").first()
    assert status.passed == (not failed)
    runs = sorted(spark.read.parquet(f"{root}/runs/*/silver/healthcare_admissions").inputFiles())
    assert runs
    keys = [
        sorted(r.admission_key for r in spark.read.parquet(f"{run}/silver/healthcare_admissions").collect())
        for run in sorted({f.split("/silver/")[0] for f in runs})
    ]
    assert len(keys) == 2 and keys[0] == keys[1]


def test_refresh_counts_equal_the_tables_built_in_memory(spark):
    src = os.path.join(data_root(), "sf0.001")
    root = f"{spark.conf.get('spark.checkpoint.dir')}/refresh-counts"
    counts = {(r.layer, r.table_name): r.rows for r in refresh_warehouse(spark, src, root, dt.date(2026, 1, 1)).collect()}
    w = Warehouse.from_sources(spark, src, dt.date(2026, 1, 1))
    for (layer, name), rows in counts.items():
        if layer == "bronze":
            want = spark.read.parquet(f"{src}/{name}.parquet").count()
        else:
            want = w.table(name).count()
        assert rows == want, (layer, name)
    assert len(counts) == 17
