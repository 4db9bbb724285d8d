"""Stream jobs: restarts, late events, exactly-once results, and the codec.

The vitals events and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from wardline.operators.sessions import sessionize
from wardline.sources import LAKE_SCHEMA, ingest_lake

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 10, 12, 0, tzinfo=UTC)
MESSAGE_ARROW = pa.schema(
    [("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
     ("kafka_timestamp", pa.timestamp("us", tz="UTC")), ("value", pa.binary())]
)


def fresh(name: str) -> str:
    return f"{tempfile.gettempdir()}/wardline-{name}-{uuid.uuid4().hex[:10]}"


def event(subject="s1", minutes=0, **kw):
    body = {
        "subject_id": subject, "device_id": 7, "event_time": int((T0 + dt.timedelta(minutes=minutes)).timestamp() * 1000),
        "heart_rate": 80, "oxygen_level": 97, "systolic_bp": 120, "diastolic_bp": 80, "body_temperature": 36.6,
        "activity_level": "resting", "alert_flag": False,
    }
    body.update(kw)
    return body


def message(offset, value, topic="healthcare_vitals", partition=0, minutes=0):
    raw = value if isinstance(value, (bytes, type(None))) else json.dumps(value).encode()
    return {"topic": topic, "kafka_partition": partition, "kafka_offset": offset,
            "kafka_timestamp": T0 + dt.timedelta(minutes=minutes), "value": raw}


def write_messages(folder: str, name: str, rows) -> None:
    import os
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=MESSAGE_ARROW), f"{folder}/{name}.parquet")


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


FIRST = [
    message(0, event(minutes=0)),
    message(1, event(minutes=5, heart_rate=130)),
    message(2, b"{\"subject_id\": \"s1\", \"heart"),  # made-up truncated record
    message(3, None),
    message(4, [1, 2, 3]),
    message(5, event(minutes=10, event_time=None)),
]
SECOND = [
    message(6, event(minutes=-3 * 24 * 60, subject="s2"), minutes=30),  # three days late
    message(7, event(minutes=5, heart_rate=130), minutes=31),  # redelivered copy of offset 1
    message(0, event(minutes=20, device_id="8", event_time="2026-01-10T14:20:00.000+02:00"), topic="healthcare-vitals"),
]


def test_ingest_loads_each_file_once(spark):
    lake, bronze, ckpt = fresh("lake"), fresh("bronze"), fresh("ckpt")
    ev = spark.createDataFrame(
        [("s", 1, dt.datetime(2026, 1, 1), 70, 97, 120, 80, 36.5, "resting", False, "2026-01-01")] * 2, LAKE_SCHEMA
    )
    ev.write.partitionBy("event_date").parquet(lake)
    assert ingest_lake(spark, lake, bronze, ckpt).count() == 2
    assert ingest_lake(spark, lake, bronze, ckpt).count() == 2
    ev.write.mode("append").partitionBy("event_date").parquet(lake)
    assert ingest_lake(spark, lake, bronze, ckpt).count() == 4


def _lake_files(spark, folder, batches):
    for i, b in enumerate(batches):
        spark.createDataFrame(b, LAKE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def _lake_event(subject, minutes, hr=80, ox=97, sys_=120, alert=False):
    t = dt.datetime(2026, 1, 10, 12, 0) + dt.timedelta(minutes=minutes)
    return (subject, 1, t, hr, ox, sys_, 80, 36.6, "resting", alert, t.date().isoformat())


def _brute_sessions(events, gap_s):
    out = []
    by_key = {}
    for k, t, v in events:
        if k is not None:
            by_key.setdefault(k, []).append((t, v))
    for k, evs in by_key.items():
        evs.sort()
        cur = None
        for t, v in evs:
            if cur and (t - cur[2]).total_seconds() <= gap_s:
                cur[2], cur[3], cur[4] = t, cur[3] + 1, max(cur[4], v)
            else:
                if cur:
                    out.append(tuple(cur))
                cur = [k, t, t, 1, v]
        out.append(tuple(cur))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    events = []
    for _ in range(600):
        k = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        t = base + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 20_000), rnd.randint(0, 200) * 60, 3600 * rnd.randint(0, 5)]))
        events.append((k, t, rnd.randint(2, 4)))
    events += events[:20]  # repeated rows count each time
    df = spark.createDataFrame(events, "k string, t timestamp, v int")
    got = sessionize(df, "k", "t", "v", gap_seconds=90, bucket_seconds=600).collect()
    assert sorted(tuple(r) for r in got) == _brute_sessions(events, 90)
