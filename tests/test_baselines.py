"""Moving baselines: equal to comparing every pair of readings, with one shuffle."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tests.test_plans import plan_text
from wardline.operators.baselines import outliers

DAY = dt.timedelta(days=1)


def test_outliers_equal_a_comparison_of_all_readings_and_are_shuffled_once(spark):
    rng = random.Random(5)  # readings made up for the test
    start = dt.datetime(1969, 12, 20, tzinfo=dt.timezone.utc)
    rows = [
        (s, start + rng.randrange(40) * DAY + rng.randrange(2) * dt.timedelta(hours=5), rng.choice([9, 10, 11, 60, 2**31 - 1]), rng.choice([None, 5, 5, 5, 7]))
        for s in ("a", "b") for _ in range(90)
    ]
    readings = spark.createDataFrame(rows + rows[::7], "who string, at timestamp, x int, y int")
    found = outliers(readings, "who", "at", {m: F.col(m).cast("bigint") * 10 for m in ("x", "y")}, 5, 4, 2)
    expected = []
    for who, at, *values in set(rows):
        for i, (m, value) in enumerate(zip("xy", values)):
            near = [10 * r[2 + i] for r in set(rows) if r[0] == who and at - 5 * DAY <= r[1] < at and r[2 + i] is not None]
            n, total, squares = len(near), sum(near), sum(v * v for v in near)
            if value is not None and n >= 4 and (n * 10 * value - total) ** 2 > 4 * (n * squares - total**2):
                expected.append((who, at.replace(tzinfo=None), m, 10 * value, n, total))
    got = [(r.who, r.at, r.measure, r.value, r.n, r.sum) for r in found.withColumn("at", F.col("at").cast("timestamp_ntz")).collect()]
    assert expected and sorted(got) == sorted(expected)
    assert plan_text(found).split("\n\n")[0].count("Exchange") == 1


def test_tasks_sort_each_reading_without_a_second_copy_of_it(spark):
    readings = spark.createDataFrame([], "who string, at timestamp, x int, y int, note string")
    text = plan_text(outliers(readings, "who", "at", {"x": F.col("x").cast("bigint")}, 5, 4, 2))
    held = re.findall(r"\) Sort\s*\nInput \[(\d+)\]", text)
    assert held == [str(len(readings.columns) + 1)]  # and the stretch of time
    assert "Window" in text and "lag(" not in text
