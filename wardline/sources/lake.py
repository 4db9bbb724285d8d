"""The vitals lake and table writers.

The lake is Parquet partitioned by ``event_date``. Bronze ingest appends
lake files with an ``availableNow`` file stream, whose checkpoint records
every file already loaded, so a rerun adds nothing and new files are
appended exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAKE_EVENT_FIELDS = [
    T.StructField("subject_id", T.StringType()),
    T.StructField("device_id", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("heart_rate", T.IntegerType()),
    T.StructField("oxygen_level", T.IntegerType()),
    T.StructField("systolic_bp", T.IntegerType()),
    T.StructField("diastolic_bp", T.IntegerType()),
    T.StructField("body_temperature", T.FloatType()),
    T.StructField("activity_level", T.StringType()),
    T.StructField("alert_flag", T.BooleanType()),
]
LAKE_SCHEMA = T.StructType(LAKE_EVENT_FIELDS + [T.StructField("event_date", T.StringType())])
EVENT_COLUMNS = [f.name for f in LAKE_EVENT_FIELDS]
#: Of saved tables; a quarter to a third smaller than Spark's default.
COMPRESSION = "zstd"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options):
    """A file stream over a folder, or over one file given by its path."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """All partitions of the lake (or a single lake file) as a batch frame."""
    return spark.read.schema(LAKE_SCHEMA).parquet(root)


def ingest_lake(spark: SparkSession, lake: str, bronze: str, checkpoint: str) -> DataFrame:
    """Append lake files not seen before to the bronze table at ``bronze``.

    The lake schema is enforced on read. Returns the bronze table, which
    the sink's commit log limits to completely written files.
    """
    events = stream_files(spark, lake, LAKE_SCHEMA).select(*EVENT_COLUMNS)
    q = (
        events.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", COMPRESSION)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze)
    )
    q.awaitTermination()
    return spark.read.schema(T.StructType(LAKE_EVENT_FIELDS)).parquet(bronze)


def partitioned_write(
    df: DataFrame, path: str, date_col: str, cluster_by: list[str] | None = None, mode: str = "errorifexists", placed: bool = False
) -> None:
    """Write ``df`` partitioned by ``date_col``, rows clustered within each file.

    The rebalance hint shuffles rows by the partition column so each date is
    written by few tasks, while adaptive execution splits a date too large
    for one task (a hot day) and merges small ones. Rows are then sorted by
    the cluster keys so Parquet statistics skip row groups on those keys.
    Rows that are ``placed`` come from a table written this way and are not
    shuffled again: each task already reads few dates.
    """
    rows = df if placed else df.hint("rebalance", date_col)
    out = rows.sortWithinPartitions(date_col, *(cluster_by or []))
    out.write.mode(mode).partitionBy(date_col).parquet(path, compression=COMPRESSION)


def clustered_write(df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> None:
    """Write ``df`` range-partitioned and sorted on ``keys``."""
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).parquet(path, compression=COMPRESSION)
