"""The declared checks of every silver and gold table."""

from __future__ import annotations

from wardline.operators.quality import Check, has_rows, key, not_null

SILVER_CHECKS: dict[str, list[Check]] = {
    "patients": key("patient_key"),
    "healthcare_admissions": key("admission_key") + [Check("billing_amount", "min", 0)],
    "hospital_capacity": key("capacity_key") + not_null("hospital_pk"),
    "hospital_placekey": key("hospital_pk"),
    "vitals_sign": key("vital_key")
    + not_null("patient_key", "event_date")
    + [Check("oxygen_level", "min", 50), Check("oxygen_level", "max", 100)],
}

DIMENSION_CHECKS: dict[str, list[Check]] = {
    "dim_patient": key("patient_key") + not_null("patient_name", "gender") + [Check("age", "min", 0), has_rows()],
    "dim_hospital": key("hospital_key") + not_null("hospital_name") + [has_rows()],
    "dim_insurance": key("insurance_key") + not_null("insurance_provider") + [has_rows()],
    "dim_location": key("location_key") + [has_rows()],
    "dim_date": key("date_key") + key("date_day") + [has_rows()],
}

FACT_CHECKS: dict[str, list[Check]] = {
    "fact_admissions": key("admission_key")
    + not_null("patient_key", "hospital_key", "insurance_key", "admission_date")
    + [Check("length_of_stay_days", "min", 0), Check("billing_amount", "min", 0), has_rows()],
    "fact_hospital_capacity": key("capacity_key")
    + not_null("hospital_key", "collection_week")
    + [Check("total_beds_7_day_avg", "min", 0), has_rows()],
    "fact_vital_signs": key("vital_key")
    + not_null("patient_key", "event_date")
    + [
        Check("oxygen_level", "min", 50),
        Check("oxygen_level", "max", 100),
        Check("risk_score", "min", 0),
        Check("risk_score", "max", 4),
    ],
}
