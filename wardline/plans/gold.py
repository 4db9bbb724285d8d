"""Gold star schema: five dimensions and three facts.

Keys that the warehouse exposes are hex MD5 digests:

    hospital_key  = md5('pk|' + hospital_pk)           with an id
                  = md5('name|' + lower(hospital_name)) without
    insurance_key = md5(lower(provider))
    location_key  = md5(STATE|city|zip|fips), NULL parts as ''
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import calendar_columns, clean, clean_lower, clean_upper, md5_key
from wardline.operators.survivorship import asc_nulls_first, desc_nulls_last_date, first_by
from wardline.plans.silver import DEFAULT_DATE, admission_fields, valid_admission, vitals_columns

DEFAULT_FIRST_DAY = dt.date(2020, 1, 1)


def dim_patient(silver_patients: DataFrame) -> DataFrame:
    """Patients with lower-cased descriptive text; no second deduplication."""
    p = silver_patients.select(
        "patient_key",
        clean_lower("patient_name").alias("patient_name"),
        F.col("age"),
        clean_lower("gender").alias("gender"),
        clean_lower("blood_type").alias("blood_type"),
        F.col("birth_date"),
        F.lit("silver.patients").alias("source_system"),
    )
    return p.where(F.col("patient_key").isNotNull() & F.col("patient_name").isNotNull() & F.col("gender").isNotNull())


def hospital_key(pk: Column, name_key: Column) -> Column:
    return F.when(pk.isNotNull(), md5_key(F.lit("pk|"), pk)).otherwise(md5_key(F.lit("name|"), name_key))


_HOSPITAL_PAYLOAD = [
    "hospital_pk", "hospital_name", "hospital_subtype", "placekey", "hospital_address",
    "city", "state", "zip_code", "fips_code", "metro_micro_area", "collection_week",
]


def admission_values(raw_admissions: DataFrame) -> DataFrame:
    """Hospital, payer and dates of the valid raw admissions, as silver states them.

    Every valid admission matches at least its own patient, so these columns
    hold exactly the distinct values of the silver table. Dimensions that
    only list them read this frame and need no patient join.
    """
    valid = admission_fields(raw_admissions).where(valid_admission())
    return valid.select(
        F.coalesce("_hospital", F.lit("unknown")).alias("hospital_name"),
        F.coalesce("_payer", F.lit("unknown")).alias("insurance_provider"),
        F.coalesce("_admitted", F.lit(DEFAULT_DATE)).alias("admission_date"),
        F.coalesce("_discharged", F.lit(DEFAULT_DATE)).alias("discharge_date"),
    )


def dim_hospital(silver_capacity: DataFrame, silver_placekey: DataFrame, hospital_names: DataFrame) -> DataFrame:
    """One hospital per lower-cased name.

    Capacity candidates are the latest report per id (newest week, NULL
    last, then smallest name, NULL first) with a placekey from the
    crosswalk. Admission candidates are the hospital names found only in
    admissions. Per name an id-carrying candidate wins, then the newest week.
    """
    placekeys = silver_placekey.groupBy("hospital_pk").agg(F.min(clean("placekey")).alias("placekey"))
    cap = silver_capacity.select(
        "hospital_pk",
        clean("hospital_name").alias("hospital_name"),
        clean("hospital_subtype").alias("hospital_subtype"),
        clean("hospital_address").alias("hospital_address"),
        clean("city").alias("city"),
        clean_upper("state").alias("state"),
        clean("zip_code").alias("zip_code"),
        clean("fips_code").alias("fips_code"),
        clean("metro_micro_area").alias("metro_micro_area"),
        "collection_week",
    )
    payload = [c for c in _HOSPITAL_PAYLOAD if c not in ("hospital_pk", "placekey")]
    latest = first_by(
        cap,
        ["hospital_pk"],
        desc_nulls_last_date(F.col("collection_week")) + asc_nulls_first(F.col("hospital_name")),
        payload,
    ).join(placekeys, "hospital_pk", "left")
    named = hospital_names.select(
        F.lit(None).cast("string").alias("hospital_pk"),
        F.col("hospital_name"),
        *[F.lit(None).cast("string").alias(c) for c in _HOSPITAL_PAYLOAD[2:-1]],
        F.lit(None).cast("date").alias("collection_week"),
    )
    candidates = latest.select(*_HOSPITAL_PAYLOAD).unionByName(named.select(*_HOSPITAL_PAYLOAD))
    candidates = candidates.where(F.col("hospital_name").isNotNull()).withColumn(
        "hospital_name_key", F.lower("hospital_name")
    )
    survivors = first_by(
        candidates,
        ["hospital_name_key"],
        [F.col("hospital_pk").isNull()]
        + desc_nulls_last_date(F.col("collection_week"))
        + [F.col("hospital_pk"), F.col("hospital_name")],
        _HOSPITAL_PAYLOAD,
    )
    pk = F.col("hospital_pk")
    return survivors.select(
        hospital_key(pk, F.col("hospital_name_key")).alias("hospital_key"),
        "hospital_pk",
        "hospital_name",
        "hospital_subtype",
        "placekey",
        "hospital_address",
        "city",
        "state",
        "zip_code",
        "fips_code",
        "metro_micro_area",
        "hospital_name_key",
        F.when(pk.isNotNull(), F.lit("hospital_capacity")).otherwise(F.lit("healthcare_admissions")).alias("source_system"),
    )


def insurance_key(provider: Column) -> Column:
    return F.md5(F.coalesce(provider, F.lit("unknown")))


def dim_insurance(admissions: DataFrame) -> DataFrame:
    """Each distinct lower-cased provider of silver admissions (or ``admission_values``) with its hash key."""
    p = admissions.select(clean_lower("insurance_provider").alias("insurance_provider"))
    p = p.where(F.col("insurance_provider").isNotNull()).distinct()
    return p.select(insurance_key(F.col("insurance_provider")).alias("insurance_key"), "insurance_provider")


def dim_location(silver_capacity: DataFrame) -> DataFrame:
    """One location per (STATE, city, zip, fips) seen in capacity reports.

    Reports without a state, a city and a ZIP are left out. A blank ZIP counts
    as one here, though it becomes NULL.
    """
    placed = silver_capacity.where(clean("state").isNotNull() | clean("city").isNotNull() | F.col("zip_code").isNotNull())
    loc = placed.select(
        clean_upper("state").alias("state"),
        clean_lower("city").alias("city"),
        clean("zip_code").alias("zip_code"),
        clean("fips_code").alias("fips_code"),
        clean("metro_micro_area").alias("metro_micro_area"),
    )
    grouped = loc.groupBy("state", "city", "zip_code", "fips_code").agg(F.min("metro_micro_area").alias("metro_micro_area"))
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("state", "city", "zip_code", "fips_code")]
    key = F.md5(F.concat_ws("|", *parts))
    return grouped.select(key.alias("location_key"), "state", "city", "zip_code", "fips_code", "metro_micro_area")


def date_bounds(dates: list[Column | DataFrame], as_of: dt.date) -> DataFrame:
    """One row: the least and greatest non-NULL date, or 2020-01-01 and ``as_of``."""
    frames = [d.select(F.col(d.columns[0]).alias("d")) for d in dates]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.agg(
        F.coalesce(F.min("d"), F.lit(DEFAULT_FIRST_DAY)).alias("lo"),
        F.coalesce(F.max("d"), F.lit(as_of)).alias("hi"),
    )


def dim_date(admissions: DataFrame, silver_capacity: DataFrame, silver_vitals: DataFrame, as_of: dt.date) -> DataFrame:
    """Gap-free calendar from the earliest to the latest silver date.

    ``admissions`` is the silver table or ``admission_values``. The
    calendar's size follows the date span, not the data volume: bad admission
    dates default to 1900-01-01, so about 46,000 days.
    """
    bounds = date_bounds(
        [
            admissions.select("admission_date"),
            admissions.select("discharge_date"),
            silver_capacity.select("collection_week"),
            silver_vitals.select("event_date"),
        ],
        as_of,
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    return days.select(*calendar_columns(F.col("date_day")))


def fact_admissions(silver_admissions: DataFrame, dim_hospital_df: DataFrame) -> DataFrame:
    """One row per silver admission with dimension keys and length of stay.

    The insurance key is the digest of the lower-cased provider. The
    insurance dimension holds exactly the providers of this table, so the
    key is computed directly instead of being looked up by a join.
    """
    # Silver text is already trimmed, non-empty and defaulted to 'unknown';
    # only the raw room number still needs cleaning.
    a = silver_admissions
    cleaned = a.select(
        "admission_key",
        "patient_key",
        "hospital_name",
        F.lower("hospital_name").alias("_hospital_name_key"),
        F.lower("insurance_provider").alias("insurance_provider"),
        "admission_date",
        "discharge_date",
        F.lower("medical_condition").alias("medical_condition"),
        "doctor_name",
        clean("room_number").alias("room_number"),
        "admission_type",
        "medication_name",
        "test_results",
        "billing_amount",
    ).where(F.col("admission_date").isNotNull() & F.col("patient_key").isNotNull())
    dh = dim_hospital_df.select(F.col("hospital_name_key").alias("_hospital_name_key"), F.col("hospital_key").alias("_dim_hospital_key"))
    j = cleaned.join(dh, "_hospital_name_key", "left")
    start, end = F.col("admission_date"), F.col("discharge_date")
    los = F.when(start.isNotNull() & end.isNotNull() & (end >= start), F.datediff(end, start).cast("bigint"))
    return j.select(
        "admission_key",
        "patient_key",
        F.coalesce(
            F.col("_dim_hospital_key"),
            md5_key(F.lit("name|"), F.coalesce(F.col("_hospital_name_key"), F.lit(""))),
        ).alias("hospital_key"),
        insurance_key(F.col("insurance_provider")).alias("insurance_key"),
        "admission_date",
        "discharge_date",
        los.alias("length_of_stay_days"),
        "medical_condition",
        "doctor_name",
        "hospital_name",
        "insurance_provider",
        "billing_amount",
        "room_number",
        "admission_type",
        "medication_name",
        "test_results",
        F.lit(1).cast("bigint").alias("admission_count"),
    )


_CAPACITY_MEASURES = [
    "total_beds_7_day_avg", "inpatient_beds_used_7_day_avg", "total_icu_beds_7_day_avg", "icu_beds_used_7_day_avg",
]


def _non_negative(c: Column) -> Column:
    return F.when(c >= 0, c)


def utilization(used: Column, total: Column) -> Column:
    """used / total when used >= 0 and total > 0; not capped or rounded."""
    return F.try_divide(F.when(used >= 0, used), F.when(total > 0, total))


def fact_hospital_capacity(silver_capacity: DataFrame, dim_hospital_df: DataFrame) -> DataFrame:
    """Weekly capacity of surviving hospitals, negatives masked, with rates."""
    c = silver_capacity.where(F.col("collection_week").isNotNull())
    dh = dim_hospital_df.where(F.col("hospital_pk").isNotNull()).select("hospital_pk", "hospital_key")
    j = c.join(dh, "hospital_pk", "inner")
    m = {n: F.col(n) for n in _CAPACITY_MEASURES}
    return j.select(
        "capacity_key",
        "hospital_key",
        "hospital_pk",
        "collection_week",
        clean("hospital_name").alias("hospital_name"),
        clean_upper("state").alias("state"),
        clean_lower("city").alias("city"),
        clean("zip_code").alias("zip_code"),
        clean("fips_code").alias("fips_code"),
        *[_non_negative(m[n]).alias(n) for n in _CAPACITY_MEASURES],
        utilization(m["inpatient_beds_used_7_day_avg"], m["total_beds_7_day_avg"]).alias("bed_utilization_rate"),
        utilization(m["icu_beds_used_7_day_avg"], m["total_icu_beds_7_day_avg"]).alias("icu_utilization_rate"),
        _non_negative(F.col("adult_covid_patients_7_day_avg")).alias("adult_covid_patients_7_day_avg"),
        _non_negative(F.col("influenza_patients_7_day_avg")).alias("influenza_patients_7_day_avg"),
    )


def fact_vital_signs(silver_vitals: DataFrame) -> DataFrame:
    """Every silver event with its key; device id as text; flags derived again."""
    v = silver_vitals
    typed = v.select(
        "vital_key",
        F.col("patient_key").cast("string").alias("subject_id"),
        F.col("device_id"),
        "event_time",
        "heart_rate",
        "oxygen_level",
        "systolic_bp",
        "diastolic_bp",
        "body_temperature",
        "activity_level",
        "alert_flag",
    )
    cols = vitals_columns(typed)
    out = typed.select("vital_key", *cols)
    return out.withColumn("device_id", F.col("device_id").cast("string"))
