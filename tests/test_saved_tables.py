"""Tables saved one by one, reports over a saved warehouse, and splittable CSV extracts.

The records written here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import admission, data_root
from tests.test_plans import plan_text
from wardline.operators.quality import Check, run_checks
from wardline.plans import jobs
from wardline.plans.refresh import latest_run
from wardline.sources import load_seed

RANGE_REPORTS = ["admissions_overview", "admissions_overview_approx", "admissions_by_day", "insurance_mix", "alert_distribution"]


@pytest.fixture
def root(spark):
    """A warehouse folder that the session names for the length of a test."""
    path = f"{spark.conf.get('spark.checkpoint.dir')}/named-{uuid.uuid4().hex[:8]}"
    spark.conf.set("spark.wardline.warehouse", path)
    yield path
    spark.conf.unset("spark.wardline.warehouse")


def test_range_reports_give_the_same_over_a_saved_warehouse(spark, root):
    src = os.path.join(data_root(), "sf0.001")
    spark.conf.unset("spark.wardline.warehouse")
    built = {name: getattr(jobs, name)(spark, src).collect() for name in RANGE_REPORTS}
    spark.conf.set("spark.wardline.warehouse", root)
    with pytest.raises(ValueError, match="refresh_warehouse"):
        jobs.insurance_mix(spark, src)
    jobs.refresh_warehouse(spark, src).collect()
    for name in RANGE_REPORTS:
        report = getattr(jobs, name)(spark, src)
        assert report.collect() == built[name], name
        text = plan_text(report)
        assert "PartitionFilters: [isnotnull(" in text and "raw_" not in text, name
    # the device readings of these tables fail some checks
    assert latest_run(spark, root) and latest_run(spark, root, passed=True) is None


def test_dimensions_of_payers_and_dates_need_no_patient_join(spark):
    w = jobs.warehouse(spark, os.path.join(data_root(), "sf0.001"))
    for table in (w.dim_insurance, w.dim_date):
        assert "Join" not in plan_text(table)


def test_csv_without_quoted_line_breaks_is_split(spark):
    names = list(admission())
    path = os.path.join(tempfile.gettempdir(), f"wardline-{uuid.uuid4().hex[:8]}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(names) + "\n")
        f.writelines(",".join(admission(name=f"P{i}").values()) + "\n" for i in range(4000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        whole, split = load_seed(spark, path, "admissions"), load_seed(spark, path, "admissions", quoted_line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
        assert split.agg(F.count_distinct("name")).first()[0] == 4000 and split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_any_aggregate_can_be_held_against_a_value(spark):
    df = spark.createDataFrame([(1, 2), (1, 3)], "k int, v int")
    checks = [Check("sum(v) - count(distinct k)", "value", 4), Check("max(v)", "value", 2), Check("max(v)", "value", 3)]
    assert [r.passed for r in run_checks("t", df, checks).collect()] == [True, False, True]
