"""Do rows, sums and references agree between the raw tables, silver and gold?"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.operators.reconcile import measured, reconciled
from wardline.plans.warehouse import Warehouse

#: Expected and actual figure of each check, over the measures taken below.
CHECKS = {
    "admissions_entered": ("raw_rows - rejected", "silver_rows"),
    "admissions_rows": ("silver_rows", "fact_rows"),
    "admissions_billing": ("silver_billing", "fact_billing"),
    "capacity_weeks": ("weeks", "week_rows"),
    "vitals_rows": ("lake_rows", "vitals_rows"),
    "admissions_patient": ("0", "no_patient"),
    "admissions_hospital": ("0", "no_hospital"),
    "admissions_insurance": ("0", "no_insurance"),
    "admissions_date": ("0", "no_date"),
    "capacity_hospital": ("0", "no_capacity_hospital"),
    "capacity_date": ("0", "no_capacity_date"),
    "vitals_date": ("0", "no_vitals_date"),
}


def warehouse_reconciliation(w: Warehouse, raw_admissions: DataFrame, rejects: DataFrame, lake: DataFrame) -> DataFrame:
    """Twelve checks of the warehouse ``w`` against the raw tables it was built from.

    Admissions that match several case variants of a patient multiply on their way
    into silver, which ``admissions_entered`` shows.
    """
    weeks = w.hospital_capacity.where("collection_week IS NOT NULL").groupBy("hospital_pk", "collection_week").count()
    days, hospitals = w.dim_date, w.dim_hospital
    admissions = {
        "no_patient": ("patient_key", w.dim_patient, "patient_key"),
        "no_hospital": ("hospital_key", hospitals, "hospital_key"),
        "no_insurance": ("insurance_key", w.dim_insurance, "insurance_key"),
        "no_date": ("admission_date", days, "date_day"),
    }
    capacity = {"no_capacity_hospital": ("hospital_key", hospitals, "hospital_key"), "no_capacity_date": ("collection_week", days, "date_day")}
    return reconciled(
        CHECKS,
        measured(raw_admissions, {}, raw_rows="count(*)"),
        measured(rejects, {}, rejected="count(*)"),
        measured(w.healthcare_admissions, {}, silver_rows="count(*)", silver_billing="sum(billing_amount)"),
        measured(w.fact_admissions, admissions, fact_rows="count(*)", fact_billing="sum(billing_amount)"),
        measured(weeks, {}, weeks="count(*)", week_rows="sum(count)"),
        measured(w.fact_hospital_capacity, capacity),
        measured(lake, {}, lake_rows="count(*)"),
        measured(w.fact_vital_signs, {"no_vitals_date": ("event_date", days, "date_day")}, vitals_rows="count(*)"),
    )
