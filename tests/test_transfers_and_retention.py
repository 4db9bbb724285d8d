"""Clusters of contacts, bed transfers, source quality and removal of lapsed patients. All persons and hospitals are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from tests.test_plans import plan_text
from tests.test_stays import day
from wardline.operators.prefilter import without
from wardline.plans.bed_transfers import bed_transfer_plan
from wardline.plans.stays import infection_clusters


def clusters_day_by_day(stays) -> list[tuple]:
    """Spells and their clusters from the single days of ``(person, hospital, room, first, end)``."""
    days, rooms = defaultdict(set), defaultdict(set)
    for person, hospital, room, a, b in stays:
        for n in range(a, b):
            days[person].add(n)
            if room:
                rooms[hospital, room, n].add(person)

    def spell(person, n):
        while n - 1 in days[person]:
            n -= 1
        return person, n

    group = {}
    for (_, _, n), persons in rooms.items():
        together = {s for p in persons for s in group.get(spell(p, n), {spell(p, n)})}
        group |= dict.fromkeys(together, together)
    rows = []
    for (person, first), members in group.items():
        if len(members) > 1:
            last = max(n for n in days[person] if spell(person, n) == (person, first))
            rows.append((person, day(first), day(last), min(f"{p}|{day(n)}" for p, n in members), len({p for p, _ in members})))
    return sorted(rows)


def test_only_rows_that_are_likely_gone_are_moved_to_be_compared(spark):
    rows = [(n, who, "x") for n in range(300) for who in ("a", None)] + [(None, "a", "y"), (7, "a", "again"), (7, "a", "again")]
    table = spark.createDataFrame(rows, "n int, who string, other string")
    keys = spark.createDataFrame([(7, "a"), (7, "a"), (8, None), (None, "a"), (299, "a"), (1000, "a")], "n int, who string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables are joined like large ones
    try:
        left = without(table, keys, ["n", "who"])
        tree = plan_text(left).split("\n\n")[0]
        assert "BroadcastHashJoin Inner" in tree[tree.index("SortMergeJoin"):]  # picked before they are moved
        assert sorted(map(str, left.collect())) == sorted(str(r) for r in table.collect() if (r.n, r.who) not in {(7, "a"), (299, "a")})
        assert without(table, keys.limit(0), ["n", "who"]).count() == len(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
