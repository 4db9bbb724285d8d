"""Gap-based sessions that stay balanced when one key is hot.

A plain ``lag`` window partitioned by the key puts a hot key's events in
one task. Instead events are first sessionised inside (key, time bucket)
slices, which spreads a hot key over many tasks; shorter slices spread it
further at the cost of more slice edges to merge. Only the first and last
session of each slice can touch a neighbouring slice, so just those are
merged in a second, much smaller pass; sessions strictly inside a slice
are already final. The second pass holds at most two rows per populated
slice of a key, which grows with the time span, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _chain(df: DataFrame, part: list[str], start: str, end: str, gap_us: int) -> DataFrame:
    """Label runs where each row starts within ``gap_us`` of the previous end."""
    w = Window.partitionBy(*part).orderBy(start, end)
    prev_end = F.lag(end).over(w)
    new = F.when(prev_end.isNull() | ((F.col(start) - prev_end) > gap_us), 1).otherwise(0)
    return df.withColumn("_new", new).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    value: str,
    gap_seconds: int,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """One row per session: key, session_start, session_end, events, max value.

    Consecutive events of a key (ordered by ``ts``) belong to one session
    while each follows the previous one by at most ``gap_seconds``. Equal
    timestamps and repeated rows share a session and each count.
    """
    gap_us = gap_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    e = events.select(
        F.col(key).alias("_key"),
        F.unix_micros(F.col(ts)).alias("_t"),
        F.col(value).alias("_v"),
    ).where(F.col("_key").isNotNull() & F.col("_t").isNotNull())
    e = e.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us)))
    e = e.withColumn("_t_end", F.col("_t"))
    labelled = _chain(e, ["_key", "_bucket"], "_t", "_t_end", gap_us)
    fragments = labelled.groupBy("_key", "_bucket", "_run").agg(
        F.min("_t").alias("_s"),
        F.max("_t").alias("_e"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_v").alias("_v"),
    )
    per_bucket = Window.partitionBy("_key", "_bucket")
    fragments = fragments.withColumn("_last", F.max("_run").over(per_bucket))
    edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_last"))
    inner = fragments.where(~edge).select("_key", "_s", "_e", "_n", "_v")
    boundary = fragments.where(edge).select("_key", "_s", "_e", "_n", "_v")
    merged = _chain(boundary, ["_key"], "_s", "_e", gap_us).groupBy("_key", "_run").agg(
        F.min("_s").alias("_s"),
        F.max("_e").alias("_e"),
        F.sum("_n").alias("_n"),
        F.max("_v").alias("_v"),
    )
    sessions = inner.unionByName(merged.drop("_run"))
    return sessions.select(
        F.col("_key").alias(key),
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros("_e").alias("session_end"),
        F.col("_n").cast("bigint").alias("events"),
        F.col("_v").alias(value),
    )
