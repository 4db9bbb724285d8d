"""Quarantines and data-problem reports over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import parse_ymd_date
from wardline.plans.silver import admission_fields, identified


def admissions_rejects(raw_admissions: DataFrame) -> DataFrame:
    """Raw admissions that cannot enter silver, with the first failing test."""
    f = admission_fields(raw_admissions)
    reason = (
        F.when(F.col("_name").isNull(), F.lit("missing_name"))
        .when(F.col("_age").isNull(), F.lit("bad_age"))
        .when(F.col("_gender").isNull(), F.lit("missing_gender"))
        .when(~F.coalesce(F.col("_billing") >= 0, F.lit(False)), F.lit("bad_billing"))
    )
    out = f.select(*[F.col(f"`{c}`") for c in raw_admissions.columns], reason.alias("reject_reason"))
    return out.where(F.col("reject_reason").isNotNull())


def capacity_rejects(raw_capacity: DataFrame) -> DataFrame:
    """Raw capacity reports lacking an id or a readable week."""
    reason = F.when(F.col("_hospital_pk").isNull(), F.lit("missing_id")).when(
        parse_ymd_date(F.col("collection_week")).isNull(), F.lit("bad_week")
    )
    out = raw_capacity.select(*[F.col(f"`{c}`") for c in raw_capacity.columns], reason.alias("reject_reason"))
    return out.where(F.col("reject_reason").isNotNull())


def patient_match_fanout(raw_admissions: DataFrame) -> DataFrame:
    """Identities (case-folded name, age, gender) spelled in several cases."""
    r = admission_fields(raw_admissions).where(identified())
    g = r.groupBy(F.lower("_name").alias("name_key"), F.col("_age").alias("age"), F.col("_gender").alias("gender")).agg(
        F.count_distinct("_name").alias("patient_variants"),
        F.count(F.lit(1)).alias("raw_rows"),
    )
    return g.where(F.col("patient_variants") > 1)
