"""The vitals fact kept current from the message topics.

Every event's key is the digest of its message, so a redelivered message is
the same event. A micro-batch adds the events that the table does not have yet
and reads only the keys in the dates it touches. That also makes a batch safe to
repeat: after a failure it adds whatever is still missing, so no log of
attempts is needed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.quality import run_checks
from wardline.plans.checks import FACT_CHECKS
from wardline.plans.gold import fact_vital_signs
from wardline.plans.silver import vitals_columns
from wardline.streaming.codec import POSITION_COLUMNS, decode_vitals, events_of

TABLE, QUARANTINE = "fact_vital_signs", "undecodable_messages"
_POSITION = [*POSITION_COLUMNS, "kafka_timestamp"]


def message_facts(decoded: DataFrame) -> DataFrame:
    """One fact row per distinct decodable message of ``decode_vitals``."""
    distinct = decoded.where("_decodable").withColumn("vital_key", F.md5("value")).dropDuplicates(["vital_key"])
    events = events_of(distinct, ["vital_key"])
    return fact_vital_signs(events.select("vital_key", *vitals_columns(events)))


def _present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows saved below ``path``, none if nothing was saved yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def add_messages(messages: DataFrame, root: str) -> None:
    """Add a batch of messages to the fact below ``root``, and those that are no JSON objects to the quarantine."""
    spark = messages.sparkSession
    decoded = decode_vitals(messages).persist(StorageLevel.MEMORY_AND_DISK)  # parsed once for both tables
    facts = message_facts(decoded)
    dates = [r["event_date"] for r in facts.select("event_date").distinct().collect()]  # calendar days
    saved = _present(spark, f"{root}/{TABLE}", facts.schema)
    touched = F.col("event_date").isin([d for d in dates if d is not None]) | (F.col("event_date").isNull() & F.lit(None in dates))
    new = facts.join(saved.where(touched).select("vital_key"), "vital_key", "left_anti")
    new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(f"{root}/{TABLE}")

    bad = decoded.where("NOT _decodable").select(*_POSITION, "value")
    known = _present(spark, f"{root}/{QUARANTINE}", bad.schema).select(*POSITION_COLUMNS)
    bad.dropDuplicates(POSITION_COLUMNS).join(known, POSITION_COLUMNS, "left_anti").write.mode("append").parquet(f"{root}/{QUARANTINE}")
    decoded.unpersist()


def keep_fact_current(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``add_messages`` on every micro-batch of a message stream; by default until the stream has no more."""
    writer = messages.writeStream.foreachBatch(lambda batch, _: add_messages(batch, root)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact as saved."""
    columns = message_facts(decode_vitals(spark.createDataFrame([], "value binary"))).schema
    return _present(spark, f"{root}/{TABLE}", columns).select(*columns.names)


def checked_fact(spark: SparkSession, root: str, checks: str) -> DataFrame:
    """The fact as saved, after its declared checks were run on it and written to ``checks``."""
    fact = read_fact(spark, root)
    run_checks(TABLE, fact, FACT_CHECKS[TABLE]).write.parquet(checks)
    return fact
