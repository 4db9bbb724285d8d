"""Intervals against plain Python, and stays worked by hand. All persons are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tests.conftest import admission
from wardline.operators.intervals import count_per_day, merge_intervals, overlaps
from wardline.plans.hospital_history import dim_hospital_history

DAY = dt.date(2020, 1, 1)
day = lambda n: DAY + dt.timedelta(days=n)


def stay(first: str, last: str, **kw) -> dict:
    return admission(date_of_admission=first, discharge_date=last, **kw)


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_intervals_agree_with_single_days(spark):
    pick = random.Random(4)
    rows = [(pick.choice("xy"), pick.choice("abcd"), a, a + pick.randint(-2, 45)) for a in (pick.randint(0, 300) for _ in range(150))]
    present = defaultdict(set)
    for place, member, a, b in rows:
        for n in range(a, b):
            present[place, n].add(member)
    frame = spark.createDataFrame([(p, m, day(a), day(b)) for p, m, a, b in rows * 2], "place string, member string, start date, end date")
    merged = merge_intervals(frame, ["place", "member"])
    counted = count_per_day(merged, ["place"], "n")
    assert rows_of(counted, "place", "day", "n") == sorted((p, day(n), len(m)) for (p, n), m in present.items())

    shared = defaultdict(list)
    for (place, n), members in present.items():
        for a in members:
            for b in members:
                if a < b:
                    shared[place, a, b].append(n)
    expected = sorted((*pair, day(min(n)), day(max(n)), len(n)) for pair, n in shared.items())
    assert rows_of(overlaps(merged, ["place"], "member"), "place", "a", "b", "first_day", "last_day", "days") == expected
