"""Bronze seed loads: batch extracts read as text, unchanged.

Every column is read as a string with no type inference, so leading zeros,
``'-999999'`` markers and long values survive byte for byte. Header names
are normalised to snake_case. CSV extracts and Parquet copies of them are
both accepted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column order of the three extracts.
ADMISSIONS_COLUMNS = [
    "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission",
    "doctor", "hospital", "insurance_provider", "billing_amount", "room_number",
    "admission_type", "discharge_date", "medication", "test_results",
]
CAPACITY_COLUMNS = [
    "_hospital_pk", "collection_week", "state", "hospital_name", "address", "city", "zip",
    "hospital_subtype", "fips_code", "is_metro_micro", "total_beds_7_day_avg",
    "inpatient_beds_used_7_day_avg", "total_icu_beds_7_day_avg", "icu_beds_used_7_day_avg",
    "total_adult_patients_hospitalized_confirmed_covid_7_day_avg",
    "total_patients_hospitalized_confirmed_influenza_7_day_avg",
]
PLACEKEY_COLUMNS = ["hospital_pk", "hospital_name", "placekey"]

# Header spellings accepted for a column, per seed.
_ALIASES = {"capacity": {"hospital_pk": "_hospital_pk"}}


def normalise_header(name: str) -> str:
    """Trim, drop a byte-order mark, lower-case, and turn spaces into underscores."""
    n = name.replace("﻿", "").strip().lower()
    return re.sub(r"\s+", "_", n)


# A NUL character never occurs in the extracts; naming it the CSV null marker
# keeps a quoted empty field as blank text, while an unquoted empty field
# (the parser's own null) stays NULL.
_CSV_NULL_MARKER = "\u0000"


def _read_text(spark: SparkSession, path: str, quoted_line_breaks: bool) -> DataFrame:
    if path.lower().endswith((".csv", ".csv.gz", ".txt")):
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", quoted_line_breaks)
            .option("nullValue", _CSV_NULL_MARKER)
            .option("emptyValue", "")
            .csv(path)
        )
    return spark.read.parquet(path)


def load_seed(spark: SparkSession, path: str, kind: str, quoted_line_breaks: bool | None = None) -> DataFrame:
    """Read one extract (``admissions``, ``capacity`` or ``placekey``) as text.

    A quoted CSV field may hold line breaks, which is why one task reads a
    whole CSV file. Where no field does, say so with
    ``quoted_line_breaks=False`` or with the session setting
    ``spark.wardline.csvQuotedLineBreaks``, and large files are split.
    """
    if quoted_line_breaks is None:
        quoted_line_breaks = spark.conf.get("spark.wardline.csvQuotedLineBreaks", "true").lower() != "false"
    expected = {"admissions": ADMISSIONS_COLUMNS, "capacity": CAPACITY_COLUMNS, "placekey": PLACEKEY_COLUMNS}[kind]
    df = _read_text(spark, path, quoted_line_breaks)
    aliases = _ALIASES.get(kind, {})
    renamed = []
    for c in df.columns:
        n = normalise_header(c)
        renamed.append(F.col(f"`{c}`").cast("string").alias(aliases.get(n, n)))
    df = df.select(*renamed)
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise ValueError(f"{kind} extract at {path} lacks columns {missing}")
    return df.select(*expected)
