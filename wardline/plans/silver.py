"""Silver models: the bronze extracts and the lake, cleaned and typed.

Each function maps bronze DataFrames to a silver DataFrame. None of them
reads, writes or collects; the caller decides where the result goes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import (
    clean,
    clean_lower,
    clean_upper,
    condition_flags,
    natural_key,
    or_unknown,
    parse_decimal,
    parse_clean_int,
    parse_ymd_date,
    position_key,
    risk_score,
    utc_date,
    with_position,
)

DEFAULT_DATE = dt.date(1900, 1, 1)


def admission_fields(raw: DataFrame) -> DataFrame:
    """Raw admissions plus each field cleaned and parsed once, as ``_`` columns.

    Cleaning is one projection and parsing a second one over its names, so
    no trim or pattern is evaluated twice and the plans stay small. Columns
    a caller does not use are pruned by the optimizer.
    """
    text = raw.select(
        "*",
        clean("name").alias("_name"),
        clean("age").alias("_age_text"),
        clean_lower("gender").alias("_gender"),
        clean("blood_type").alias("_blood_type"),
        clean("medical_condition").alias("_condition"),
        clean("doctor").alias("_doctor"),
        clean("hospital").alias("_hospital"),
        clean("insurance_provider").alias("_payer"),
        clean_lower("admission_type").alias("_admission_type"),
        clean("medication").alias("_medication"),
        clean_lower("test_results").alias("_test_results"),
    )
    return text.select(
        "*",
        parse_clean_int("_age_text").alias("_age"),
        parse_decimal(F.col("billing_amount")).alias("_billing"),
        parse_ymd_date(F.col("date_of_admission")).alias("_admitted"),
        parse_ymd_date(F.col("discharge_date")).alias("_discharged"),
    )


def identified() -> Column:
    """Over ``admission_fields``: clean name, parsed age and gender all present."""
    return F.col("_name").isNotNull() & F.col("_age").isNotNull() & F.col("_gender").isNotNull()


def valid_admission() -> Column:
    """Over ``admission_fields``: an identified patient and billing that parses and is >= 0."""
    return identified() & F.coalesce(F.col("_billing") >= 0, F.lit(False))


def birth_date(as_of: dt.date | Column, age: Column) -> Column:
    """``as_of`` minus ``age`` years; Feb 29 falls back to Feb 28.

    NULL where the result lies outside the years 1 to 9999 that a date can hold.
    """
    base = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(age.between(F.year(base) - 9999, F.year(base) - 1), F.add_months(base, (age * -12).cast("int")))


def patients(raw_admissions: DataFrame, as_of: dt.date, fold_case: bool = False) -> DataFrame:
    """One patient per distinct (clean name, age, lower gender).

    Names keep their case, so spellings differing only in case are
    separate patients, and each of their admissions is matched to all of
    them. With ``fold_case`` names are grouped case-insensitively instead
    (keeping the least spelling), which removes that double counting.
    Blood type is any non-NULL clean value of the group (the least, for a
    deterministic result), else ``'unknown'``.
    """
    f = admission_fields(raw_admissions).where(identified())
    name_group = F.lower("_name") if fold_case else F.col("_name")
    grouped = (
        f.groupBy(name_group.alias("_group"), F.col("_age").alias("age"), F.col("_gender").alias("gender"))
        .agg(F.min("_name").alias("patient_name"), F.min("_blood_type").alias("blood_type"))
        .drop("_group")
    )
    return grouped.select(
        natural_key("patient_name", "age", "gender").alias("patient_key"),
        "patient_name",
        "age",
        birth_date(as_of, F.col("age")).alias("birth_date"),
        "gender",
        or_unknown(F.col("blood_type")).alias("blood_type"),
    )


def healthcare_admissions(raw_admissions: DataFrame, silver_patients: DataFrame) -> DataFrame:
    """Valid admissions joined to every patient with the same identity.

    The join compares names case-insensitively while patients are grouped
    case-sensitively, so an admission whose name has n case variants gives
    n rows. Repeated raw rows stay. Both join sides grow with the data, so
    no broadcast is forced; adaptive execution converts the join when the
    patient side is measured small, and splits skewed keys.
    """
    f = admission_fields(with_position(raw_admissions))
    valid = f.where(valid_admission()).select(
        "_wl_position",
        F.lower("_name").alias("_name_key"),
        F.col("_age").alias("_age"),
        F.col("_gender").alias("_gender"),
        or_unknown(F.col("_condition")).alias("medical_condition"),
        F.coalesce("_admitted", F.lit(DEFAULT_DATE)).alias("admission_date"),
        F.coalesce("_discharged", F.lit(DEFAULT_DATE)).alias("discharge_date"),
        or_unknown(F.col("_doctor")).alias("doctor_name"),
        or_unknown(F.col("_hospital")).alias("hospital_name"),
        or_unknown(F.col("_payer")).alias("insurance_provider"),
        F.col("_billing").alias("billing_amount"),
        or_unknown(F.col("room_number")).alias("room_number"),
        or_unknown(F.col("_admission_type")).alias("admission_type"),
        or_unknown(F.col("_medication")).alias("medication_name"),
        or_unknown(F.col("_test_results")).alias("test_results"),
    )
    people = silver_patients.select(
        F.lower("patient_name").alias("_name_key"),
        F.col("age").alias("_age"),
        F.col("gender").alias("_gender"),
        "patient_key",
    )
    joined = valid.join(people, ["_name_key", "_age", "_gender"], "inner")
    return joined.select(
        position_key(F.col("patient_key")).alias("admission_key"),
        "patient_key",
        "medical_condition",
        "admission_date",
        "discharge_date",
        "doctor_name",
        "hospital_name",
        "insurance_provider",
        "billing_amount",
        "room_number",
        "admission_type",
        "medication_name",
        "test_results",
    )


CAPACITY_MEASURES = [
    ("total_beds_7_day_avg", "total_beds_7_day_avg"),
    ("inpatient_beds_used_7_day_avg", "inpatient_beds_used_7_day_avg"),
    ("total_icu_beds_7_day_avg", "total_icu_beds_7_day_avg"),
    ("icu_beds_used_7_day_avg", "icu_beds_used_7_day_avg"),
    ("total_adult_patients_hospitalized_confirmed_covid_7_day_avg", "adult_covid_patients_7_day_avg"),
    ("total_patients_hospitalized_confirmed_influenza_7_day_avg", "influenza_patients_7_day_avg"),
]


def hospital_capacity(raw_capacity: DataFrame) -> DataFrame:
    """Weekly capacity reports that carry a hospital id, typed.

    Ids, ZIP and FIPS stay raw text; other text is cleaned with case kept
    and the state upper-cased. Unparseable weeks and measures become NULL;
    negative markers such as -999999 stay for the fact to mask.
    """
    raw = with_position(raw_capacity)
    return raw.where(F.col("_hospital_pk").isNotNull()).select(
        position_key().alias("capacity_key"),
        F.col("_hospital_pk").alias("hospital_pk"),
        parse_ymd_date(raw["collection_week"]).alias("collection_week"),
        clean_upper(raw["state"]).alias("state"),
        clean(raw["hospital_name"]).alias("hospital_name"),
        clean(raw["address"]).alias("hospital_address"),
        clean(raw["city"]).alias("city"),
        F.col("zip").alias("zip_code"),
        clean(raw["hospital_subtype"]).alias("hospital_subtype"),
        F.col("fips_code"),
        clean(raw["is_metro_micro"]).alias("metro_micro_area"),
        *[parse_decimal(raw[src]).alias(dst) for src, dst in CAPACITY_MEASURES],
    )


def hospital_placekey(raw_placekey: DataFrame) -> DataFrame:
    """Crosswalk rows with an id; repeated ids are kept for the checks to report."""
    return raw_placekey.where(F.col("hospital_pk").isNotNull()).select(
        "hospital_pk",
        clean("hospital_name").alias("hospital_name"),
        clean("placekey").alias("placekey"),
    )


def vitals_columns(events: DataFrame) -> list[Column]:
    """Typed vitals columns with flags and score, shared by silver and the fact."""
    hr = events["heart_rate"].cast("bigint")
    ox = events["oxygen_level"].cast("bigint")
    sys_ = events["systolic_bp"].cast("bigint")
    alert = F.coalesce(events["alert_flag"], F.lit(False))
    return [
        F.col("subject_id").alias("patient_key"),
        events["device_id"].cast("bigint").alias("device_id"),
        F.col("event_time"),
        utc_date(F.col("event_time")).alias("event_date"),
        hr.alias("heart_rate"),
        ox.alias("oxygen_level"),
        sys_.alias("systolic_bp"),
        events["diastolic_bp"].cast("bigint").alias("diastolic_bp"),
        F.round(events["body_temperature"].cast("double"), 1).alias("body_temperature"),
        or_unknown(clean_lower(events["activity_level"])).alias("activity_level"),
        alert.alias("alert_flag"),
        *condition_flags(hr, ox, sys_),
        risk_score(hr, ox, sys_, alert).alias("risk_score"),
    ]


def vitals_sign(raw_vitals: DataFrame) -> DataFrame:
    """Every landed event, typed, with condition flags and a 0-4 risk score.

    The device's alert flag is carried (NULL as false), not recomputed.
    """
    raw = with_position(raw_vitals)
    return raw.select(position_key().alias("vital_key"), *vitals_columns(raw))
