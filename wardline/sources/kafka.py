"""Kafka topics: the vitals message source and the publishing sink.

The source exposes the same columns as the message log the rest of the
library reads (topic, kafka_partition, kafka_offset, kafka_timestamp,
value), so every decoder and stream job runs unchanged on either. These
need the ``spark-sql-kafka`` package on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VITALS_TOPICS = ("healthcare_vitals", "healthcare-vitals")


def kafka_messages(spark: SparkSession, servers: str, topics=VITALS_TOPICS, starting_offsets: str = "earliest") -> DataFrame:
    """A streaming frame of the topics' records, from the earliest offset by default."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        "value",
    )


def publish(messages: DataFrame, servers: str, topic: str = "healthcare_vitals") -> None:
    """Write unkeyed messages (a ``value`` column) to ``topic`` as a batch."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
