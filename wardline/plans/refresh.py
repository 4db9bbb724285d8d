"""Full warehouse refresh: bronze, silver and gold written in order, then checked.

Every layer is written and read back before the next one is built, which
cuts the lineage (a later table never recomputes an earlier one) and lets
the silver admissions feed its four consumers from storage. Tables are
partitioned and sorted as the reports read them: vitals by event date
and subject, the capacity fact by week and hospital, the admissions fact
by admission month (a day grain gives too many small files for admission
volumes) with rows sorted by date, patient and hospital inside. The check
results are written with the run and a status row says whether every
check passed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import month_start
from wardline.operators.quality import run_checks
from wardline.plans.checks import DIMENSION_CHECKS, FACT_CHECKS, SILVER_CHECKS
from wardline.plans.warehouse import GOLD_TABLES, RAW_TABLES, SILVER_TABLES, Warehouse, all_checks_passed
from wardline.sources import clustered_write, ingest_lake, load_seed, partitioned_write, seed_path, table_path
from wardline.sources.lake import COMPRESSION
from wardline.sources.tables import complete_versions, folders, new_version

# How each saved table is laid out: (partition column or None, sort keys).
# The last sort key is the row key, so range partitioning can split a hot
# subject or hospital across tasks instead of writing it from one task.
LAYOUT = {
    "patients": (None, ["patient_key"]),
    "healthcare_admissions": (None, ["patient_key", "admission_key"]),
    "hospital_capacity": (None, ["hospital_pk", "collection_week", "capacity_key"]),
    "hospital_placekey": (None, ["hospital_pk"]),
    "vitals_sign": ("event_date", ["patient_key", "event_time", "vital_key"]),
    "dim_patient": (None, ["patient_key"]),
    "dim_hospital": (None, ["hospital_key"]),
    "dim_insurance": (None, ["insurance_key"]),
    "dim_location": (None, ["location_key"]),
    "dim_date": (None, ["date_day"]),
    "fact_admissions": ("admission_month", ["admission_date", "patient_key", "hospital_key", "admission_key"]),
    "fact_hospital_capacity": ("collection_week", ["hospital_key", "capacity_key"]),
    "fact_vital_signs": ("event_date", ["patient_key", "event_time", "vital_key"]),
}


# Tables of one layer are written by this many concurrent Spark jobs.
PARALLEL_WRITES = 4


def _write_all(writes) -> None:
    """Run independent writes concurrently; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def save(df: DataFrame, path: str, name: str, partition: str | None = None, placed: bool = False) -> None:
    """Write a table in its layout, or partitioned by ``partition`` instead.

    ``placed`` says that its rows come from a saved table with the same partition column.
    """
    part, keys = LAYOUT[name]
    part = partition or part
    if part == "admission_month":
        df = df.withColumn("admission_month", month_start("admission_date"))
    if part:
        partitioned_write(df, path, part, keys, placed=placed)
    else:
        clustered_write(df, path, keys)


class ChecksFailed(RuntimeError):
    """A strict refresh found failing checks; the results are saved under the root."""


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str, as_of: dt.date, strict: bool = False) -> DataFrame:
    """Build and check the warehouse under ``root``; returns per-table row counts.

    With ``strict`` a failing check raises ``ChecksFailed`` after the check
    results and status have been written.

    ``source_dir`` holds the three extracts and the vitals lake as
    ``<name>.parquet``. The lake is appended to ``<root>/bronze`` through
    a checkpointed ingest, so rerunning on the same ``root`` loads no lake
    file twice. Everything else is written into a new run folder
    ``<root>/runs/<run id>``: earlier runs are never overwritten, and
    ``latest_run`` finds the newest complete one.
    """
    run = f"{root}/runs/{new_version()}"
    tables: dict[str, DataFrame] = {}
    for name, kind in RAW_TABLES.items():
        # Silver reads the extract itself: its row keys come from positions in
        # the extract, so refreshing the same extract gives the same keys.
        tables[name] = load_seed(spark, seed_path(spark, source_dir, name), kind)
    _write_all([lambda n=n: tables[n].write.parquet(f"{run}/bronze/{n}", compression=COMPRESSION) for n in RAW_TABLES])
    tables["raw_vitals_sign"] = ingest_lake(
        spark, table_path(source_dir, "raw_vitals_sign"), f"{root}/bronze/raw_vitals_sign", f"{root}/_checkpoints/ingest"
    )

    def build() -> Warehouse:
        return Warehouse(
            spark,
            tables["raw_healthcare_admissions"],
            tables["raw_hospital_capacity"],
            tables["raw_hospital_placekey"],
            tables["raw_vitals_sign"],
            as_of,
            saved={n: tables[n] for n in SILVER_TABLES + GOLD_TABLES if n in tables},
        )

    # Each step is read back once after it is written; later steps and the
    # checks use those frames, so no table is recomputed or listed again. Facts
    # come after the dimensions, whose size then tells Spark how to join them.
    dimensions = [n for n in GOLD_TABLES if n in DIMENSION_CHECKS]
    facts = [n for n in GOLD_TABLES if n in FACT_CHECKS]
    for layer, names in (("silver", SILVER_TABLES), ("gold", dimensions), ("gold", facts)):
        w = build()
        frames = {n: w.table(n) for n in names}
        _write_all([lambda n=n: save(frames[n], f"{run}/{layer}/{n}", n, placed=n == "fact_vital_signs") for n in names])
        for name in names:
            tables[name] = spark.read.parquet(f"{run}/{layer}/{name}")

    saved = build()
    report = saved.silver_report().unionByName(saved.dimension_report()).unionByName(saved.fact_report())
    report.write.parquet(f"{run}/quality/checks")
    checks = spark.read.parquet(f"{run}/quality/checks")
    status = all_checks_passed(checks).withColumn("run_date", F.lit(as_of))
    status.write.parquet(f"{run}/quality/status")
    if strict and not spark.read.parquet(f"{run}/quality/status").first().passed:
        raise ChecksFailed(f"data checks failed; see {run}/quality/checks")

    failures = checks.groupBy("table_name").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    counts = None
    for layer, names in (("bronze", list(RAW_TABLES) + ["raw_vitals_sign"]), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        for n in names:
            c = tables[n].agg(F.count(F.lit(1)).alias("rows"))
            c = c.select(F.lit(layer).alias("layer"), F.lit(n).alias("table_name"), "rows")
            counts = c if counts is None else counts.unionByName(c)
    out = counts.join(failures, "table_name", "left")
    return out.select("layer", "table_name", "rows", F.coalesce("failed_checks", F.lit(0)).alias("failed_checks"))


def latest_run(spark: SparkSession, root: str, passed: bool = False) -> str | None:
    """The newest run folder under ``root`` whose checks were written, or None.

    With ``passed`` runs with a failed check are skipped.
    """
    for run in complete_versions(spark, f"{root}/runs", "quality/status"):
        if not passed or spark.read.parquet(f"{run}/quality/status").first().passed:
            return run
    return None


def save_table(root: str, name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
    """Save one table under ``root`` in its layout, run its checks, and return it as saved.

    Each save takes a new version folder ``<root>/tables/<name>/<version>``
    with the ``rows`` and, for tables with declared checks, the results in
    ``checks``. Readers of ``latest_table`` switch to it once it is complete,
    so the name always stands for one whole copy. Earlier versions stay until
    someone deletes them; ``saved_copies`` lists them.
    """
    spark = df.sparkSession
    version = f"{root}/tables/{name}/{new_version()}"
    if name in LAYOUT:
        save(df, f"{version}/rows", name, partition)
    else:
        df.write.parquet(f"{version}/rows", compression=COMPRESSION)
    rows = spark.read.schema(df.schema).parquet(f"{version}/rows").select(*df.columns)
    checks = (SILVER_CHECKS | DIMENSION_CHECKS | FACT_CHECKS).get(name)
    if checks:
        run_checks(name, rows, checks).write.parquet(f"{version}/checks")
    return rows


def saved_copies(spark: SparkSession, root: str, name: str) -> list[str]:
    """All folders under ``root`` with rows of a table, from single saves and from refreshes, complete or not."""
    return folders(spark, f"{root}/tables/{name}/*") + folders(spark, f"{root}/runs/*/*/{name}")


def latest_table(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete version that ``save_table`` wrote, or None."""
    return next(iter(complete_versions(spark, f"{root}/tables/{name}", "rows")), None)
