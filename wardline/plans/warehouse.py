"""The warehouse as a graph of lazily built DataFrames.

``Warehouse`` holds the bronze inputs and builds each silver and gold
table on first use, reusing the same DataFrame wherever a table feeds
several others, so one Spark plan shares its scans and exchanges. Build
it from a folder of source tables, or from one refresh run folder whose
saved tables are read back instead of being recomputed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.quality import run_checks
from wardline.plans import gold, silver
from wardline.plans.checks import DIMENSION_CHECKS, FACT_CHECKS, SILVER_CHECKS
from wardline.sources import lake_scan, load_seed, seed_path, table_path

RAW_TABLES = {
    "raw_healthcare_admissions": "admissions",
    "raw_hospital_capacity": "capacity",
    "raw_hospital_placekey": "placekey",
}
SILVER_TABLES = ["patients", "healthcare_admissions", "hospital_capacity", "hospital_placekey", "vitals_sign"]
GOLD_TABLES = [
    "dim_patient", "dim_hospital", "dim_insurance", "dim_location", "dim_date",
    "fact_admissions", "fact_hospital_capacity", "fact_vital_signs",
]


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        raw_admissions: DataFrame | None,
        raw_capacity: DataFrame | None,
        raw_placekey: DataFrame | None,
        raw_vitals: DataFrame | None,
        as_of: dt.date,
        saved: dict[str, DataFrame | str] | None = None,
    ) -> None:
        """``saved`` names tables that exist already, as frames or as paths read on first use."""
        self.spark = spark
        self.raw_admissions = raw_admissions
        self.raw_capacity = raw_capacity
        self.raw_placekey = raw_placekey
        self.raw_vitals = raw_vitals
        self.as_of = as_of
        self._saved = saved or {}

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, as_of: dt.date) -> "Warehouse":
        """Bronze inputs read straight from the extracts and the lake in ``source_dir``."""
        raw = {name: load_seed(spark, seed_path(spark, source_dir, name), kind) for name, kind in RAW_TABLES.items()}
        vitals = lake_scan(spark, table_path(source_dir, "raw_vitals_sign"))
        return cls(
            spark,
            raw["raw_healthcare_admissions"],
            raw["raw_hospital_capacity"],
            raw["raw_hospital_placekey"],
            vitals,
            as_of,
        )

    @classmethod
    def from_saved(cls, spark: SparkSession, run: str, as_of: dt.date, layers=("silver", "gold")) -> "Warehouse":
        """Silver and gold tables saved by one refresh run (see ``refresh.latest_run``)."""
        saved = {}
        for layer, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
            if layer not in layers:
                continue
            for n in names:
                saved[n] = f"{run}/{layer}/{n}"
        return cls(spark, None, None, None, None, as_of, saved)

    def with_saved(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """The same warehouse, in which ``tables`` exist already and the others follow from them."""
        return Warehouse(
            self.spark, self.raw_admissions, self.raw_capacity, self.raw_placekey, self.raw_vitals, self.as_of, self._saved | tables
        )

    def _get(self, name: str, build) -> DataFrame:
        saved = self._saved.get(name)
        if saved is None:
            return build()
        return self.spark.read.parquet(saved) if isinstance(saved, str) else saved

    # silver
    @cached_property
    def patients(self) -> DataFrame:
        return self._get("patients", lambda: silver.patients(self.raw_admissions, self.as_of))

    @cached_property
    def healthcare_admissions(self) -> DataFrame:
        return self._get("healthcare_admissions", lambda: silver.healthcare_admissions(self.raw_admissions, self.patients))

    @cached_property
    def hospital_capacity(self) -> DataFrame:
        return self._get("hospital_capacity", lambda: silver.hospital_capacity(self.raw_capacity))

    @cached_property
    def hospital_placekey(self) -> DataFrame:
        return self._get("hospital_placekey", lambda: silver.hospital_placekey(self.raw_placekey))

    @cached_property
    def vitals_sign(self) -> DataFrame:
        return self._get("vitals_sign", lambda: silver.vitals_sign(self.raw_vitals))

    # gold
    @cached_property
    def dim_patient(self) -> DataFrame:
        return self._get("dim_patient", lambda: gold.dim_patient(self.patients))

    @cached_property
    def dim_hospital(self) -> DataFrame:
        def build() -> DataFrame:
            names = self._admission_values.select("hospital_name").distinct()
            return gold.dim_hospital(self.hospital_capacity, self.hospital_placekey, names)

        return self._get("dim_hospital", build)

    @cached_property
    def _admission_values(self) -> DataFrame:
        """Hospitals, payers and dates of silver admissions: the saved table, else without the patient join."""
        if "healthcare_admissions" in self._saved:
            return self.healthcare_admissions
        return gold.admission_values(self.raw_admissions)

    @cached_property
    def dim_insurance(self) -> DataFrame:
        return self._get("dim_insurance", lambda: gold.dim_insurance(self._admission_values))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._get("dim_location", lambda: gold.dim_location(self.hospital_capacity))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._get(
            "dim_date",
            lambda: gold.dim_date(self._admission_values, self.hospital_capacity, self.vitals_sign, self.as_of),
        )

    @cached_property
    def fact_admissions(self) -> DataFrame:
        return self._get("fact_admissions", lambda: gold.fact_admissions(self.healthcare_admissions, self.dim_hospital))

    @cached_property
    def fact_hospital_capacity(self) -> DataFrame:
        return self._get(
            "fact_hospital_capacity", lambda: gold.fact_hospital_capacity(self.hospital_capacity, self.dim_hospital)
        )

    @cached_property
    def fact_vital_signs(self) -> DataFrame:
        return self._get("fact_vital_signs", lambda: gold.fact_vital_signs(self.vitals_sign))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def check_report(self, checks: dict) -> DataFrame:
        """All checks of the given tables as one report frame."""
        parts = [run_checks(name, self.table(name), cs) for name, cs in checks.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def _silver_report(self) -> DataFrame:
        return self.check_report(SILVER_CHECKS)

    @cached_property
    def _dimension_report(self) -> DataFrame:
        return self.check_report(DIMENSION_CHECKS)

    @cached_property
    def _fact_report(self) -> DataFrame:
        return self.check_report(FACT_CHECKS)

    def silver_report(self) -> DataFrame:
        return self._silver_report

    def dimension_report(self) -> DataFrame:
        return self._dimension_report

    def fact_report(self) -> DataFrame:
        return self._fact_report


def all_checks_passed(report: DataFrame) -> DataFrame:
    """One row: ``passed`` is true when every check of the report passed."""
    return report.agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"))
