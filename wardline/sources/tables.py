"""Named source tables and the shared working folder.

A source root is a folder holding one table per name: Parquet
(``<root>/<name>.parquet``), or for the three batch extracts also CSV
(``<root>/<name>.csv``). Jobs that must materialise something
(bronze tables, stream checkpoints, lake folders) write below the shared
folder the cluster names in ``spark.checkpoint.dir``; each run takes a
fresh sub-folder, so nothing is ever cleared or overwritten by accident.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def seed_path(spark: SparkSession, root: str, name: str) -> str:
    """Where extract ``name`` lives: ``<name>.parquet``, else ``<name>.csv``."""
    parquet = table_path(root, name)
    csv = f"{root.rstrip('/')}/{name}.csv"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(parquet)
    if p.getFileSystem(conf).exists(p):
        return parquet
    c = jvm.org.apache.hadoop.fs.Path(csv)
    return csv if c.getFileSystem(conf).exists(c) else parquet


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def new_version() -> str:
    """A folder name that no other run takes; names sort by time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, in which ``*`` stands for any name."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(glob) or []]


def complete_versions(spark: SparkSession, parent: str, part: str) -> list[str]:
    """Subfolders of ``parent`` in which ``part`` was written completely, newest first."""
    found = folders(spark, f"{parent}/*/{part}/_SUCCESS")
    return sorted((f.removesuffix(f"/{part}/_SUCCESS") for f in found), reverse=True)


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder.

    When the session names no checkpoint folder and runs in local mode, a
    new local folder is taken and registered as the checkpoint folder; on
    a cluster the setting is required.
    """
    base = _checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="wardline-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/wardline/{job}-{uuid.uuid4().hex[:12]}"


#: Folders that this process has written for frames still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared working folder and read back, which ends its lineage."""
    path = workspace(df.sparkSession, job)
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[rows] = path
    return rows


def discard(rows: DataFrame) -> None:
    """Delete the folder that ``saved`` wrote for ``rows``, once nothing reads them any more."""
    path = _folders.pop(rows)
    context = rows.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
