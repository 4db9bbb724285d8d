"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is one query over the source tables registered as views
under their names (``raw_healthcare_admissions`` and so on). The tests
run them in DuckDB and compare with the Spark jobs. Tables whose keys are
free values (silver row keys) appear only inside other queries, never as
a compared result.

DuckDB differs from Spark in a few places, handled here: ``trim`` takes
an explicit character set, casts are guarded by whole-text patterns,
``dayofweek`` counts Sunday as 0 and integer sums are HUGEINT.
"""

from __future__ import annotations

from wardline.functions.text import WHITESPACE

_WS = "'" + WHITESPACE + "'"


def _clean(x: str) -> str:
    return f"nullif(trim({x}, {_WS}), '')"


def _int(x: str) -> str:
    c = _clean(x)
    return f"(case when regexp_full_match({c}, '[+-]?[0-9]+') then try_cast({c} as bigint) end)"


def _dec(x: str) -> str:
    return f"(case when regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast({x} as double) end)"


def _ymd(x: str) -> str:
    return f"(case when regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') then try_cast({x} as date) end)"


def _nkey(*parts: str) -> str:
    enc = [f"(case when {p} is null then '-' else cast(length(cast({p} as varchar)) as varchar) || ':' || cast({p} as varchar) end)" for p in parts]
    return "md5(" + " || '|' || ".join(enc) + ")"


_NAME, _AGE, _GENDER = _clean("name"), _int("age"), f"lower({_clean('gender')})"


def _valid(t: str = "") -> str:
    """A raw admission with an identified patient and a billing amount >= 0."""
    name, age, gender = _clean(f"{t}name"), _int(f"{t}age"), f"lower({_clean(f'{t}gender')})"
    billing = _dec(f"{t}billing_amount")
    return f"{name} is not null and {age} is not null and {gender} is not null and coalesce({billing} >= 0, false)"


_VALID = _valid()

SILVER_PATIENTS_CTE = f"""
silver_patients as (
  select {_nkey('patient_name', 'age', 'gender')} as patient_key, patient_name, age,
         cast(date '2026-01-01' - to_years(cast(age as integer)) as date) as birth_date, gender,
         coalesce(blood_type, 'unknown') as blood_type
  from (
    select {_NAME} as patient_name, {_AGE} as age, {_GENDER} as gender, min({_clean('blood_type')}) as blood_type
    from raw_healthcare_admissions
    where {_NAME} is not null and {_AGE} is not null and {_GENDER} is not null
    group by 1, 2, 3
  ) g
)"""

SILVER_ADMISSIONS_CTE = f"""
silver_admissions as (
  select p.patient_key,
    coalesce({_clean('a.medical_condition')}, 'unknown') as medical_condition,
    coalesce({_ymd('a.date_of_admission')}, date '1900-01-01') as admission_date,
    coalesce({_ymd('a.discharge_date')}, date '1900-01-01') as discharge_date,
    coalesce({_clean('a.doctor')}, 'unknown') as doctor_name,
    coalesce({_clean('a.hospital')}, 'unknown') as hospital_name,
    coalesce({_clean('a.insurance_provider')}, 'unknown') as insurance_provider,
    {_dec('a.billing_amount')} as billing_amount,
    coalesce(a.room_number, 'unknown') as room_number,
    coalesce(lower({_clean('a.admission_type')}), 'unknown') as admission_type,
    coalesce({_clean('a.medication')}, 'unknown') as medication_name,
    coalesce(lower({_clean('a.test_results')}), 'unknown') as test_results
  from raw_healthcare_admissions a
  join silver_patients p
    on lower({_clean('a.name')}) = lower(p.patient_name)
   and {_int('a.age')} = p.age
   and lower({_clean('a.gender')}) = p.gender
  where {_valid('a.')}
)"""

SILVER_CAPACITY_CTE = f"""
silver_capacity as (
  select _hospital_pk as hospital_pk, {_ymd('collection_week')} as collection_week,
    upper({_clean('state')}) as state, {_clean('hospital_name')} as hospital_name,
    {_clean('address')} as hospital_address, {_clean('city')} as city, zip as zip_code,
    {_clean('hospital_subtype')} as hospital_subtype, fips_code, {_clean('is_metro_micro')} as metro_micro_area,
    {_dec('total_beds_7_day_avg')} as total_beds_7_day_avg,
    {_dec('inpatient_beds_used_7_day_avg')} as inpatient_beds_used_7_day_avg,
    {_dec('total_icu_beds_7_day_avg')} as total_icu_beds_7_day_avg,
    {_dec('icu_beds_used_7_day_avg')} as icu_beds_used_7_day_avg,
    {_dec('total_adult_patients_hospitalized_confirmed_covid_7_day_avg')} as adult_covid_patients_7_day_avg,
    {_dec('total_patients_hospitalized_confirmed_influenza_7_day_avg')} as influenza_patients_7_day_avg
  from raw_hospital_capacity where _hospital_pk is not null
)"""

SILVER_PLACEKEY_SQL = f"""
select hospital_pk, {_clean('hospital_name')} as hospital_name, {_clean('placekey')} as placekey
from raw_hospital_placekey where hospital_pk is not null"""

DIM_HOSPITAL_CTE = f"""
placekeys as (
  select hospital_pk, min({_clean('placekey')}) as placekey from raw_hospital_placekey
  where hospital_pk is not null group by 1
),
cap_ranked as (
  select c.hospital_pk, c.hospital_name, c.hospital_subtype, c.hospital_address, c.city, c.state,
    {_clean('c.zip_code')} as zip_code, {_clean('c.fips_code')} as fips_code, c.metro_micro_area, c.collection_week,
    row_number() over (partition by c.hospital_pk order by c.collection_week desc nulls last, c.hospital_name asc nulls first,
      c.hospital_subtype nulls first, c.hospital_address nulls first, c.city nulls first, c.state nulls first,
      {_clean('c.zip_code')} nulls first, {_clean('c.fips_code')} nulls first, c.metro_micro_area nulls first) as rk
  from silver_capacity c
),
candidates as (
  select r.hospital_pk, r.hospital_name, r.hospital_subtype, pk.placekey, r.hospital_address, r.city, r.state,
         r.zip_code, r.fips_code, r.metro_micro_area, r.collection_week
  from cap_ranked r left join placekeys pk on pk.hospital_pk = r.hospital_pk where r.rk = 1
  union all
  select distinct null, coalesce({_clean('hospital')}, 'unknown'), null, null, null, null, null, null, null, null, cast(null as date)
  from raw_healthcare_admissions where {_VALID}
),
dim_hospital as (
  select case when hospital_pk is not null then md5('pk|' || hospital_pk) else md5('name|' || hospital_name_key) end as hospital_key,
    hospital_pk, hospital_name, hospital_subtype, placekey, hospital_address, city, state, zip_code, fips_code,
    metro_micro_area, hospital_name_key,
    case when hospital_pk is not null then 'hospital_capacity' else 'healthcare_admissions' end as source_system
  from (
    select *, lower(hospital_name) as hospital_name_key,
      row_number() over (partition by lower(hospital_name) order by hospital_pk is null, collection_week desc nulls last,
        hospital_pk nulls first, hospital_name) as rk
    from candidates where hospital_name is not null
  ) x where rk = 1
)"""

FACT_ADMISSIONS_CTE = f"""
fact_admissions as (
  select a.patient_key,
    coalesce(dh.hospital_key, md5('name|' || coalesce(lower({_clean('a.hospital_name')}), ''))) as hospital_key,
    md5(coalesce(lower({_clean('a.insurance_provider')}), 'unknown')) as insurance_key,
    a.admission_date, a.discharge_date,
    case when a.discharge_date >= a.admission_date then cast(a.discharge_date - a.admission_date as bigint) end as length_of_stay_days,
    lower({_clean('a.medical_condition')}) as medical_condition, {_clean('a.doctor_name')} as doctor_name,
    {_clean('a.hospital_name')} as hospital_name, lower({_clean('a.insurance_provider')}) as insurance_provider,
    a.billing_amount, {_clean('a.room_number')} as room_number, lower({_clean('a.admission_type')}) as admission_type,
    {_clean('a.medication_name')} as medication_name, lower({_clean('a.test_results')}) as test_results
  from silver_admissions a
  left join dim_hospital dh on dh.hospital_name_key = lower({_clean('a.hospital_name')})
)"""

FACT_CAPACITY_CTE = f"""
fact_capacity as (
  select dh.hospital_key, c.hospital_pk, c.collection_week, {_clean('c.hospital_name')} as hospital_name,
    upper({_clean('c.state')}) as state, lower({_clean('c.city')}) as city,
    case when c.total_beds_7_day_avg >= 0 then c.total_beds_7_day_avg end as total_beds_7_day_avg,
    case when c.inpatient_beds_used_7_day_avg >= 0 then c.inpatient_beds_used_7_day_avg end as inpatient_beds_used_7_day_avg,
    case when c.total_icu_beds_7_day_avg >= 0 then c.total_icu_beds_7_day_avg end as total_icu_beds_7_day_avg,
    case when c.icu_beds_used_7_day_avg >= 0 then c.icu_beds_used_7_day_avg end as icu_beds_used_7_day_avg,
    case when c.inpatient_beds_used_7_day_avg >= 0 and c.total_beds_7_day_avg > 0
         then c.inpatient_beds_used_7_day_avg / c.total_beds_7_day_avg end as bed_utilization_rate,
    case when c.icu_beds_used_7_day_avg >= 0 and c.total_icu_beds_7_day_avg > 0
         then c.icu_beds_used_7_day_avg / c.total_icu_beds_7_day_avg end as icu_utilization_rate,
    case when c.adult_covid_patients_7_day_avg >= 0 then c.adult_covid_patients_7_day_avg end as adult_covid_patients_7_day_avg,
    case when c.influenza_patients_7_day_avg >= 0 then c.influenza_patients_7_day_avg end as influenza_patients_7_day_avg
  from silver_capacity c join dim_hospital dh on dh.hospital_pk = c.hospital_pk
  where c.collection_week is not null
)"""

FACT_VITALS_CTE = f"""
fact_vitals as (
  select subject_id as patient_key, cast(device_id as varchar) as device_id, event_time,
    cast(timezone('UTC', event_time) as date) as event_date,
    heart_rate, oxygen_level, systolic_bp,
    coalesce(lower({_clean('activity_level')}), 'unknown') as activity_level,
    coalesce(alert_flag, false) as alert_flag,
    heart_rate > 100 as is_tachycardic, oxygen_level < 92 as is_hypoxic, systolic_bp >= 140 as is_hypertensive,
    cast((case when heart_rate > 100 then 1 else 0 end) + (case when oxygen_level < 92 then 1 else 0 end)
       + (case when systolic_bp >= 140 then 1 else 0 end) + (case when coalesce(alert_flag, false) then 1 else 0 end) as bigint) as risk_score
  from raw_vitals_sign
)"""


def _with(*ctes: str) -> str:
    return "with " + ",".join(ctes) + "\n"


_ADM = _with(SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE, SILVER_CAPACITY_CTE, DIM_HOSPITAL_CTE, FACT_ADMISSIONS_CTE)
_CAP = _with(SILVER_CAPACITY_CTE, DIM_HOSPITAL_CTE, FACT_CAPACITY_CTE)
_BOTH = _with(SILVER_CAPACITY_CTE, DIM_HOSPITAL_CTE, SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE, FACT_ADMISSIONS_CTE, FACT_CAPACITY_CTE)
_IN_RANGE = "where admission_date between date '2020-02-01' and date '2020-04-01'"

LOAD_ADMISSIONS_SEED = "select * from raw_healthcare_admissions"
LOAD_CAPACITY_SEED = "select * from raw_hospital_capacity"
LOAD_PLACEKEY_SEED = "select * from raw_hospital_placekey"
LAKE_EVENT_COUNT = "select count(*) as events from raw_vitals_sign"
LAKE_PARTITION_COUNTS = f"select {_ymd('event_date')} as event_date, count(*) as events from raw_vitals_sign group by 1"
VITALS_REDELIVERY_DEDUP = "select distinct * from raw_vitals_sign"
SILVER_HOSPITAL_PLACEKEY = SILVER_PLACEKEY_SQL

ADMISSIONS_REJECTS = f"""
select * from (
  select *, case when {_NAME} is null then 'missing_name' when {_AGE} is null then 'bad_age'
    when {_clean('gender')} is null then 'missing_gender'
    when not coalesce({_dec('billing_amount')} >= 0, false) then 'bad_billing' end as reject_reason
  from raw_healthcare_admissions
) r where reject_reason is not null"""

CAPACITY_REJECTS = f"""
select * from (
  select *, case when _hospital_pk is null then 'missing_id' when {_ymd('collection_week')} is null then 'bad_week' end as reject_reason
  from raw_hospital_capacity
) r where reject_reason is not null"""

RECOMPUTE_VITALS_ALERTS = """
select * from (
  select subject_id, device_id, event_time, alert_flag,
    coalesce(heart_rate > 120, false) or coalesce(oxygen_level < 92, false) or coalesce(systolic_bp > 160, false)
      or coalesce(diastolic_bp > 100, false) or coalesce(body_temperature > 38.0, false) as recomputed_alert
  from raw_vitals_sign
) r where alert_flag is null or alert_flag <> recomputed_alert"""

PATIENT_MATCH_FANOUT = f"""
select name_key, age, gender, count(distinct n) as patient_variants, count(*) as raw_rows from (
  select {_NAME} as n, lower({_NAME}) as name_key, {_AGE} as age, {_GENDER} as gender from raw_healthcare_admissions
) r where n is not null and age is not null and gender is not null
group by 1, 2, 3 having count(distinct n) > 1"""

HOSPITAL_NAME_COLLISIONS = f"""
select lower({_clean('hospital_name')}) as name_key, count(distinct _hospital_pk) as hospital_ids, count(*) as capacity_rows
from raw_hospital_capacity where _hospital_pk is not null and {_clean('hospital_name')} is not null
group by 1 having count(distinct _hospital_pk) > 1"""

_REPORTED = f"(select *, {_ymd('collection_week')} as wk from raw_hospital_capacity where _hospital_pk is not null and {_ymd('collection_week')} is not null)"

DUPLICATE_CAPACITY_REPORTS = f"""
select _hospital_pk as hospital_pk, wk as collection_week, count(*) as report_rows,
  count(distinct row(_hospital_pk, collection_week, state, hospital_name, address, city, zip, hospital_subtype, fips_code,
    is_metro_micro, total_beds_7_day_avg, inpatient_beds_used_7_day_avg, total_icu_beds_7_day_avg, icu_beds_used_7_day_avg,
    total_adult_patients_hospitalized_confirmed_covid_7_day_avg, total_patients_hospitalized_confirmed_influenza_7_day_avg)) as distinct_versions
from {_REPORTED} r group by 1, 2 having count(*) > 1"""

CAPACITY_MISSING_WEEKS = f"""
select hospital_pk, first_week, last_week, reported_weeks, expected_weeks,
  greatest(expected_weeks - reported_weeks, 0) as missing_weeks
from (
  select _hospital_pk as hospital_pk, min(wk) as first_week, max(wk) as last_week, count(distinct wk) as reported_weeks,
    cast(floor((max(wk) - min(wk)) / 7) + 1 as bigint) as expected_weeks
  from {_REPORTED} r group by 1
) g"""

PLACEKEY_DUPLICATE_IDS = f"""
select hospital_pk, count(*) as rows, count(distinct {_clean('placekey')}) as placekeys
from raw_hospital_placekey where hospital_pk is not null group by 1 having count(*) > 1"""

CAPACITY_IDS_WITHOUT_PLACEKEY = f"""
select c.hospital_pk, c.capacity_rows, x.hospital_pk is not null as in_crosswalk
from (select _hospital_pk as hospital_pk, count(*) as capacity_rows from raw_hospital_capacity where _hospital_pk is not null group by 1) c
left join (select hospital_pk, bool_or({_clean('placekey')} is not null) as usable from raw_hospital_placekey
           where hospital_pk is not null group by 1) x on x.hospital_pk = c.hospital_pk
where not coalesce(x.usable, false)"""

VITALS_OUT_OF_RANGE_READINGS = """
select * from (
  select subject_id, device_id, event_time, heart_rate, oxygen_level,
    case when subject_id is null then 'missing_subject'
         when oxygen_level < 50 or oxygen_level > 100 then 'oxygen_out_of_range'
         when heart_rate < 20 or heart_rate > 250 then 'heart_rate_out_of_range' end as problem
  from raw_vitals_sign
) r where problem is not null"""

DEVICE_ACTIVITY_SUMMARY = """
select device_id, count(*) as events, count(distinct subject_id) as subjects,
  min(event_time) as first_event_time, max(event_time) as last_event_time
from raw_vitals_sign group by 1"""

DIM_INSURANCE = _with(SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE) + f"""
select distinct md5(lower({_clean('insurance_provider')})) as insurance_key, lower({_clean('insurance_provider')}) as insurance_provider
from silver_admissions where {_clean('insurance_provider')} is not null"""

DIM_LOCATION = _with(SILVER_CAPACITY_CTE) + f"""
select md5(coalesce(state, '') || '|' || coalesce(city, '') || '|' || coalesce(zip_code, '') || '|' || coalesce(fips_code, '')) as location_key,
  state, city, zip_code, fips_code, metro_micro_area
from (
  select upper({_clean('state')}) as state, lower({_clean('city')}) as city, {_clean('zip_code')} as zip_code,
    {_clean('fips_code')} as fips_code, min({_clean('metro_micro_area')}) as metro_micro_area
  from silver_capacity where {_clean('state')} is not null or {_clean('city')} is not null or zip_code is not null group by 1, 2, 3, 4
) g"""

DIM_DATE = _with(SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE, SILVER_CAPACITY_CTE) + f""",
dates as (
  select admission_date as d from silver_admissions union all select discharge_date from silver_admissions
  union all select collection_week from silver_capacity
  union all select cast(timezone('UTC', event_time) as date) from raw_vitals_sign
),
bounds as (select coalesce(min(d), date '2020-01-01') as lo, coalesce(max(d), date '2026-01-01') as hi from dates where d is not null)
select cast(strftime(d, '%Y%m%d') as bigint) as date_key, d as date_day, cast(year(d) as bigint) as year,
  cast(quarter(d) as bigint) as quarter, cast(month(d) as bigint) as month, monthname(d) as month_name,
  cast(date_trunc('month', d) as date) as month_start_date, cast(date_trunc('week', d) as date) as week_start_date,
  cast(dayofweek(d) + 1 as bigint) as day_of_week, dayname(d) as day_name,
  (month(d) = 1 and day(d) = 1) or (month(d) = 7 and day(d) = 4) or (month(d) = 12 and day(d) = 25) as is_us_fixed_holiday
from (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as d from bounds) s"""

DIM_HOSPITAL = _with(SILVER_CAPACITY_CTE, DIM_HOSPITAL_CTE) + "select * from dim_hospital"

ADMISSIONS_OVERVIEW = _ADM + f"""
select count(*) as admissions, count(distinct patient_key) as patients,
  coalesce(round(avg(length_of_stay_days), 2), 0.0) as avg_los, coalesce(round(avg(billing_amount), 2), 0.0) as avg_billing
from fact_admissions {_IN_RANGE}"""

ADMISSIONS_BY_DAY = _ADM + f"select admission_date, count(*) as admissions from fact_admissions {_IN_RANGE} group by 1 order by 1"

INSURANCE_MIX = _ADM + f"""
select coalesce(insurance_provider, 'unknown') as insurance_provider, count(*) as admissions
from fact_admissions {_IN_RANGE} group by 1 order by 2 desc, 1"""

LENGTH_OF_STAY_BY_CONDITION = _ADM + """
select medical_condition, count(*) as admissions, count(length_of_stay_days) as stays, avg(length_of_stay_days) as avg_los
from fact_admissions group by 1"""

BILLING_BY_INSURANCE = _ADM + """
select coalesce(insurance_provider, 'unknown') as insurance_provider, count(*) as admissions,
  sum(billing_amount) as total_billing, sum(billing_amount) / count(*) as avg_billing
from fact_admissions group by 1"""

ADMISSIONS_BY_HOSPITAL = _ADM + """
select f.hospital_key, coalesce(dh.hospital_name, f.fact_name) as hospital_name, f.admissions, f.patients, f.total_billing
from (select hospital_key, count(*) as admissions, count(distinct patient_key) as patients, sum(billing_amount) as total_billing,
        min(hospital_name) as fact_name from fact_admissions group by 1) f
left join dim_hospital dh on dh.hospital_key = f.hospital_key"""

MONTHLY_ADMISSIONS_BY_TYPE = _ADM + """
select cast(date_trunc('month', admission_date) as date) as month_start_date, admission_type, count(*) as admissions,
  sum(billing_amount) as total_billing
from fact_admissions group by 1, 2"""

INSURANCE_MIX_BY_MONTH = _ADM + """
select m, p as insurance_provider, n as admissions, n / sum(n) over (partition by m) as share from (
  select cast(date_trunc('month', admission_date) as date) as m, coalesce(insurance_provider, 'unknown') as p, count(*) as n
  from fact_admissions group by 1, 2
) g"""

PATIENT_ADMISSION_HISTORY = _with(SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE) + """
select p.patient_name, p.age, p.gender, coalesce(a.n, 0) as admissions, a.first_admission, a.last_admission,
  coalesce(a.los, 0) as total_los_days, coalesce(a.billing, 0.0) as total_billing
from silver_patients p left join (
  select patient_key, count(*) as n, min(admission_date) as first_admission, max(admission_date) as last_admission,
    cast(sum(case when discharge_date >= admission_date then discharge_date - admission_date end) as bigint) as los,
    sum(billing_amount) as billing
  from silver_admissions group by 1
) a on a.patient_key = p.patient_key"""

DOCTOR_WORKLOAD = _ADM + """
select doctor_name, count(*) as admissions, count(distinct patient_key) as patients, avg(length_of_stay_days) as avg_los
from fact_admissions group by 1"""

MEDICATION_BY_CONDITION = _ADM + """
select medical_condition, medication_name, n as admissions, n / sum(n) over (partition by medical_condition) as share_of_condition
from (select medical_condition, medication_name, count(*) as n from fact_admissions group by 1, 2) g"""

TEST_RESULTS_BY_CONDITION = _ADM + """
select medical_condition, count(*) as admissions, count(*) filter (where test_results = 'abnormal') as abnormal,
  count(*) filter (where test_results = 'normal') as normal, count(*) filter (where test_results = 'inconclusive') as inconclusive,
  count(*) filter (where test_results = 'abnormal') / count(*) as abnormal_share
from fact_admissions group by 1"""

ADMISSIONS_BY_WEEKDAY = _ADM + """
select cast(dayofweek(admission_date) + 1 as bigint) as day_of_week, dayname(admission_date) as day_name,
  (month(admission_date) = 1 and day(admission_date) = 1) or (month(admission_date) = 7 and day(admission_date) = 4)
    or (month(admission_date) = 12 and day(admission_date) = 25) as is_us_fixed_holiday,
  count(*) as admissions, avg(billing_amount) as avg_billing
from fact_admissions group by 1, 2, 3"""

IMPLAUSIBLE_STAYS = _ADM + """
select * from (
  select admission_date, discharge_date, length_of_stay_days, hospital_name,
    case when admission_date = date '1900-01-01' then 'default_admission_date'
         when discharge_date = date '1900-01-01' then 'default_discharge_date'
         when length_of_stay_days is null then 'discharge_before_admission'
         when length_of_stay_days > 365 then 'over_365_days' end as issue
  from fact_admissions
) r where issue is not null"""

WEEKLY_BED_UTILIZATION_BY_STATE = _CAP + """
select state, collection_week, hospitals, beds_used, beds_total,
  case when beds_total <> 0 then beds_used / beds_total end as bed_utilization,
  icu_used, icu_total, case when icu_total <> 0 then icu_used / icu_total end as icu_utilization
from (
  select state, collection_week, count(distinct hospital_key) as hospitals,
    sum(case when total_beds_7_day_avg is not null then inpatient_beds_used_7_day_avg end) as beds_used,
    sum(case when inpatient_beds_used_7_day_avg is not null then total_beds_7_day_avg end) as beds_total,
    sum(case when total_icu_beds_7_day_avg is not null then icu_beds_used_7_day_avg end) as icu_used,
    sum(case when icu_beds_used_7_day_avg is not null then total_icu_beds_7_day_avg end) as icu_total
  from fact_capacity group by 1, 2
) g"""

HOSPITAL_LATEST_UTILIZATION = _CAP + """
select min(f.hospital_key) as hospital_key, f.hospital_pk, f.collection_week as latest_week, count(*) as latest_rows,
  avg(total_beds_7_day_avg) as total_beds, avg(bed_utilization_rate) as bed_utilization_rate,
  avg(icu_utilization_rate) as icu_utilization_rate
from fact_capacity f join (select hospital_pk, max(collection_week) as w from fact_capacity group by 1) l
  on l.hospital_pk = f.hospital_pk and l.w = f.collection_week
group by f.hospital_pk, f.collection_week"""

ICU_OVER_CAPACITY_WEEKS = _CAP + """
select hospital_pk, collection_week, hospital_name, bed_utilization_rate, icu_utilization_rate,
  coalesce(bed_utilization_rate > 1, false) as over_beds, coalesce(icu_utilization_rate > 1, false) as over_icu
from fact_capacity where bed_utilization_rate > 1 or icu_utilization_rate > 1"""

RESPIRATORY_LOAD_BY_WEEK = _CAP + """
select collection_week, sum(adult_covid_patients_7_day_avg) as covid_patients, sum(influenza_patients_7_day_avg) as influenza_patients,
  count(distinct case when adult_covid_patients_7_day_avg is not null or influenza_patients_7_day_avg is not null then hospital_key end)
    as reporting_hospitals
from fact_capacity group by 1"""

ADMISSIONS_PER_BED_BY_HOSPITAL = _BOTH + """
select a.hospital_key, a.admissions, b.avg_total_beds,
  case when b.avg_total_beds <> 0 then a.admissions / b.avg_total_beds end as admissions_per_bed
from (select hospital_key, count(*) as admissions from fact_admissions group by 1) a
join (select hospital_key, avg(total_beds_7_day_avg) as avg_total_beds from fact_capacity group by 1) b
  on a.hospital_key = b.hospital_key"""

ALERT_DISTRIBUTION = _with(FACT_VITALS_CTE) + """
select alert_flag, event_count, 100.0 * event_count / sum(event_count) over () as pct from (
  select coalesce(cast(alert_flag as varchar), 'unknown') as alert_flag, count(*) as event_count
  from fact_vitals where event_date between date '2026-01-01' and date '2026-06-01' group by 1
) g order by event_count desc, alert_flag"""

DAILY_VITALS_RISK_SUMMARY = _with(FACT_VITALS_CTE) + """
select event_date, count(*) as events, count(*) filter (where alert_flag) as alerts, count(*) filter (where is_tachycardic) as tachycardic,
  count(*) filter (where is_hypoxic) as hypoxic, count(*) filter (where is_hypertensive) as hypertensive, count(*) filter (where risk_score >= 2) as high_risk_events,
  avg(risk_score) as avg_risk_score
from fact_vitals group by 1"""

PATIENT_RISK_PROFILE = _with(FACT_VITALS_CTE) + """
select patient_key, count(*) as events, min(event_time) as first_event, max(event_time) as last_event,
  max(risk_score) as max_risk_score, count(*) filter (where risk_score >= 2) as high_risk_events, avg(heart_rate) as avg_heart_rate
from fact_vitals group by 1"""

_JSON_INT = "('UBIGINT', 'BIGINT')"


def _json_int_or_digits(f: str, to: str = "integer") -> str:
    t = f"json_type(value_text, '$.{f}')"
    s = f"json_extract_string(value_text, '$.{f}')"
    return (
        f"(case when {t} in {_JSON_INT} then try_cast({s} as {to}) "
        f"when {t} = 'VARCHAR' and regexp_full_match({s}, '[0-9]+') then try_cast({s} as {to}) end)"
    )


_DECODED = f"""
decoded as (
  select topic, kafka_partition, kafka_offset, kafka_timestamp,
    case when json_type(value_text, '$.subject_id') = 'VARCHAR' then json_extract_string(value_text, '$.subject_id') end as subject_id,
    {_json_int_or_digits('device_id')} as device_id,
    case when json_type(value_text, '$.event_time') in {_JSON_INT}
           then make_timestamp(try_cast(json_extract_string(value_text, '$.event_time') as bigint) * 1000)
         when json_type(value_text, '$.event_time') = 'VARCHAR'
           and regexp_full_match(json_extract_string(value_text, '$.event_time'),
             '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})')
           then cast(timezone('UTC', try_cast(json_extract_string(value_text, '$.event_time') as timestamptz)) as timestamp) end as event_time,
    {_json_int_or_digits('heart_rate')} as heart_rate,
    {_json_int_or_digits('oxygen_level')} as oxygen_level,
    {_json_int_or_digits('systolic_bp')} as systolic_bp,
    {_json_int_or_digits('diastolic_bp')} as diastolic_bp,
    case when json_type(value_text, '$.body_temperature') in ('UBIGINT', 'BIGINT', 'DOUBLE')
      then cast(json_extract_string(value_text, '$.body_temperature') as float) end as body_temperature,
    case when json_type(value_text, '$.activity_level') = 'VARCHAR' then json_extract_string(value_text, '$.activity_level') end as activity_level,
    case when json_type(value_text, '$.alert_flag') = 'BOOLEAN' then cast(json_extract_string(value_text, '$.alert_flag') as boolean) end as alert_flag
  from (select *, try(decode(value)) as value_text from vitals_messages) m
  where json_valid(value_text) and json_type(value_text) = 'OBJECT'
)"""

DECODE_VITALS_MESSAGES = _with(_DECODED) + """
select topic, kafka_partition, kafka_offset, subject_id, device_id, event_time, heart_rate, oxygen_level, systolic_bp,
  diastolic_bp, body_temperature, activity_level, alert_flag
from decoded"""

VITALS_LATENESS_PROFILE = _with(_DECODED) + """
select cast(timezone('UTC', kafka_timestamp) as date) as arrival_date, count(*) as messages,
  count(*) filter (where lateness > 60) as late_1m, count(*) filter (where lateness > 3600) as late_1h, max(lateness) as max_lateness_s
from (select kafka_timestamp, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 as lateness
      from decoded where event_time is not null) d
group by 1"""

VITALS_ALERT_COUNTS_STREAMING = _with(_DECODED) + """
select cast(event_time as date) as event_date, count(*) as events, count(*) filter (where alert_flag) as alerts,
  count(*) filter (where alert_flag is null) as unflagged
from decoded group by 1"""

VITALS_HOURLY_WINDOWS = """
select subject_id, date_trunc('hour', timezone('UTC', event_time)) as window_start, count(*) as events,
  avg(heart_rate) as avg_heart_rate, min(oxygen_level) as min_oxygen_level, max(systolic_bp) as max_systolic_bp,
  count(*) filter (where alert_flag) as alerts
from raw_vitals_sign group by 1, 2"""


LAND_VITALS_STREAM = _with(_DECODED) + """
select subject_id, device_id, event_time, heart_rate, oxygen_level, systolic_bp, diastolic_bp, body_temperature,
  activity_level, alert_flag, strftime(event_time, '%Y-%m-%d') as event_date
from decoded"""

INGEST_VITALS_LAKE = """
select subject_id, device_id, event_time, heart_rate, oxygen_level, systolic_bp, diastolic_bp, body_temperature,
  activity_level, alert_flag
from raw_vitals_sign"""

STREAM_VITALS_TO_DATABASE = _with(_DECODED) + """
select subject_id, cast(device_id as varchar) as device_id, event_time, heart_rate, oxygen_level, systolic_bp,
  diastolic_bp, body_temperature, activity_level, alert_flag
from decoded where topic = 'healthcare_vitals'"""

DEDUP_VITALS_MESSAGES_STREAM = _with(_DECODED) + """
select topic, kafka_partition, kafka_offset, subject_id, device_id, event_time, heart_rate, oxygen_level, systolic_bp,
  diastolic_bp, body_temperature, activity_level, alert_flag
from (
  select d.*, row_number() over (partition by m.value order by d.kafka_timestamp, d.topic, d.kafka_partition, d.kafka_offset) as rn
  from decoded d join vitals_messages m
    on m.topic = d.topic and m.kafka_partition = d.kafka_partition and m.kafka_offset = d.kafka_offset
) x where rn = 1"""

VITALS_HIGH_RISK_EPISODES = _with(FACT_VITALS_CTE) + """,
risky as (select patient_key, event_time, risk_score from fact_vitals
          where patient_key is not null and risk_score >= 2 and event_time is not null),
marked as (
  select *, case when lag(event_time) over w is null or event_time - lag(event_time) over w > interval 15 minute
                 then 1 else 0 end as new_episode
  from risky window w as (partition by patient_key order by event_time)
),
numbered as (
  select *, sum(new_episode) over (partition by patient_key order by event_time
                                   rows between unbounded preceding and current row) as episode
  from marked
)
select patient_key, min(event_time) as episode_start, max(event_time) as episode_end, count(*) as events,
  max(risk_score) as max_risk_score
from numbered group by patient_key, episode"""


COVID_BED_SHARE_BY_STATE_WEEK = _CAP + """
select state, collection_week, reporting_hospitals, covid_patients, beds_used,
  case when beds_used > 0 then covid_patients / beds_used end as covid_share
from (
  select state, collection_week,
    count(distinct case when adult_covid_patients_7_day_avg is not null and inpatient_beds_used_7_day_avg is not null
                        then hospital_key end) as reporting_hospitals,
    sum(case when inpatient_beds_used_7_day_avg is not null then adult_covid_patients_7_day_avg end) as covid_patients,
    sum(case when adult_covid_patients_7_day_avg is not null then inpatient_beds_used_7_day_avg end) as beds_used
  from fact_capacity group by 1, 2
) g"""


SILVER_PATIENTS = _with(SILVER_PATIENTS_CTE) + "select * from silver_patients"

DIM_PATIENT = _with(SILVER_PATIENTS_CTE) + f"""
select patient_key, lower({_clean('patient_name')}) as patient_name, age, lower({_clean('gender')}) as gender,
  lower({_clean('blood_type')}) as blood_type, birth_date, 'silver.patients' as source_system
from silver_patients"""

# Tables whose row key is a free value: the SQL states every other column.
SILVER_HEALTHCARE_ADMISSIONS_BUT_KEY = _with(SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE) + "select * from silver_admissions"

SILVER_HOSPITAL_CAPACITY_BUT_KEY = _with(SILVER_CAPACITY_CTE) + "select * from silver_capacity"

SILVER_VITALS_SIGN_BUT_KEY = f"""
select subject_id as patient_key, cast(device_id as bigint) as device_id, event_time,
  cast(timezone('UTC', event_time) as date) as event_date,
  cast(heart_rate as bigint) as heart_rate, cast(oxygen_level as bigint) as oxygen_level,
  cast(systolic_bp as bigint) as systolic_bp, cast(diastolic_bp as bigint) as diastolic_bp,
  round(cast(body_temperature as double), 1) as body_temperature,
  coalesce(lower({_clean('activity_level')}), 'unknown') as activity_level, coalesce(alert_flag, false) as alert_flag,
  heart_rate > 100 as is_tachycardic, oxygen_level < 92 as is_hypoxic, systolic_bp >= 140 as is_hypertensive,
  cast((case when heart_rate > 100 then 1 else 0 end) + (case when oxygen_level < 92 then 1 else 0 end)
     + (case when systolic_bp >= 140 then 1 else 0 end) + (case when coalesce(alert_flag, false) then 1 else 0 end) as bigint)
    as risk_score
from raw_vitals_sign"""

FACT_VITAL_SIGNS_BUT_KEY = SILVER_VITALS_SIGN_BUT_KEY.replace(
    "cast(device_id as bigint) as device_id", "cast(cast(device_id as bigint) as varchar) as device_id"
)

FACT_ADMISSIONS_BUT_KEY = _ADM + """
select patient_key, hospital_key, insurance_key, admission_date, discharge_date, length_of_stay_days, medical_condition,
  doctor_name, hospital_name, insurance_provider, billing_amount, room_number, admission_type, medication_name,
  test_results, cast(1 as bigint) as admission_count
from fact_admissions"""

FACT_HOSPITAL_CAPACITY_BUT_KEY = _with(SILVER_CAPACITY_CTE, DIM_HOSPITAL_CTE) + f"""
select dh.hospital_key, c.hospital_pk, c.collection_week, {_clean('c.hospital_name')} as hospital_name,
  upper({_clean('c.state')}) as state, lower({_clean('c.city')}) as city, {_clean('c.zip_code')} as zip_code,
  {_clean('c.fips_code')} as fips_code,
  case when c.total_beds_7_day_avg >= 0 then c.total_beds_7_day_avg end as total_beds_7_day_avg,
  case when c.inpatient_beds_used_7_day_avg >= 0 then c.inpatient_beds_used_7_day_avg end as inpatient_beds_used_7_day_avg,
  case when c.total_icu_beds_7_day_avg >= 0 then c.total_icu_beds_7_day_avg end as total_icu_beds_7_day_avg,
  case when c.icu_beds_used_7_day_avg >= 0 then c.icu_beds_used_7_day_avg end as icu_beds_used_7_day_avg,
  case when c.inpatient_beds_used_7_day_avg >= 0 and c.total_beds_7_day_avg > 0
       then c.inpatient_beds_used_7_day_avg / c.total_beds_7_day_avg end as bed_utilization_rate,
  case when c.icu_beds_used_7_day_avg >= 0 and c.total_icu_beds_7_day_avg > 0
       then c.icu_beds_used_7_day_avg / c.total_icu_beds_7_day_avg end as icu_utilization_rate,
  case when c.adult_covid_patients_7_day_avg >= 0 then c.adult_covid_patients_7_day_avg end as adult_covid_patients_7_day_avg,
  case when c.influenza_patients_7_day_avg >= 0 then c.influenza_patients_7_day_avg end as influenza_patients_7_day_avg
from silver_capacity c join dim_hospital dh on dh.hospital_pk = c.hospital_pk
where c.collection_week is not null"""


_VALID_STAYS = f"""
valid_admissions as (
  select lower({_NAME}) as name, {_AGE} as age, {_GENDER} as gender, lower({_clean('hospital')}) as hospital_name,
    {_clean('room_number')} as room_number, {_ymd('date_of_admission')} as first_day, {_ymd('discharge_date')} as discharged
  from raw_healthcare_admissions where {_VALID}
),
person_days as (
  select distinct name, age, gender, hospital_name, room_number, first_day, cast(unnest(generate_series(first_day, discharged - 1, interval 1 day)) as date) as day
  from valid_admissions where first_day <> date '1900-01-01' and discharged <> date '1900-01-01' and discharged > first_day
)"""

HOSPITAL_DAILY_CENSUS = _with(_VALID_STAYS) + """
select coalesce(hospital_name, 'unknown') as hospital_name, day, count(distinct (name, age, gender)) as inpatients,
  count(distinct (name, age, gender)) filter (where day = first_day) as admitted
from person_days group by 1, 2"""

ROOM_CONTACTS = _with(_VALID_STAYS) + """,
present as (
  select distinct hospital_name, room_number, name || '|' || age || '|' || gender as person, day
  from person_days where hospital_name is not null and room_number is not null
)
select a.hospital_name, a.room_number, a.person as person_a, b.person as person_b, min(a.day) as first_shared_day,
  max(a.day) as last_shared_day, count(*) as shared_days
from present a join present b on a.hospital_name = b.hospital_name and a.room_number = b.room_number and a.day = b.day and a.person < b.person
group by 1, 2, 3, 4"""

READMISSIONS_WITHIN_30_DAYS = _with(SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE) + """,
stays as (select *, lower(hospital_name) as hospital from silver_admissions where admission_date <> date '1900-01-01'),
discharges as (select distinct patient_key, hospital, discharge_date from stays where discharge_date >= admission_date),
judged as (
  select *, exists (select 1 from stays s where s.patient_key = d.patient_key and s.admission_date - d.discharge_date between 1 and 30) as again
  from discharges d
)
select hospital as hospital_name, cast(date_trunc('month', discharge_date) as date) as discharge_month,
  count(distinct patient_key) as discharged_patients, count(distinct patient_key) filter (where again) as readmitted_patients,
  count(distinct patient_key) filter (where again) / count(distinct patient_key) as readmission_rate
from judged group by 1, 2"""

BED_TRANSFER_PLAN = _with(SILVER_CAPACITY_CTE) + f""",
weeks as (
  select trim(hospital_pk, {_WS}) as pk, collection_week, min(state) as state,
    max(inpatient_beds_used_7_day_avg) filter (where inpatient_beds_used_7_day_avg >= 0)::varchar::decimal(38, 15) as used,
    min(total_beds_7_day_avg) filter (where total_beds_7_day_avg > 0)::varchar::decimal(38, 15) as total
  from silver_capacity where collection_week is not null group by 1, 2
),
homes as (select pk, min(state) as home from weeks group by 1),
gaps as (select home, collection_week, pk, ceil(used - total)::bigint as excess from weeks join homes using (pk) where home is not null),
places as (
  select home, collection_week, pk, full_up, row_number() over (partition by home, collection_week, full_up order by size desc, pk, place) as place
  from (select *, excess > 0 as full_up, abs(excess) as size, unnest(generate_series(1, abs(excess))) as place from gaps where excess <> 0)
)
select p.home as state, p.collection_week, p.pk as from_hospital_pk, b.pk as to_hospital_pk, count(*) as patients
from (select * from places where full_up) p left join (select * from places where not full_up) b using (home, collection_week, place)
group by 1, 2, 3, 4"""

_RAW_COLUMNS = {
    "raw_healthcare_admissions": [
        "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor", "hospital", "insurance_provider",
        "billing_amount", "room_number", "admission_type", "discharge_date", "medication", "test_results",
    ],
    "raw_hospital_capacity": [
        "_hospital_pk", "collection_week", "state", "hospital_name", "address", "city", "zip", "hospital_subtype", "fips_code", "is_metro_micro",
        "total_beds_7_day_avg", "inpatient_beds_used_7_day_avg", "total_icu_beds_7_day_avg", "icu_beds_used_7_day_avg",
        "total_adult_patients_hospitalized_confirmed_covid_7_day_avg", "total_patients_hospitalized_confirmed_influenza_7_day_avg",
    ],
    "raw_hospital_placekey": ["hospital_pk", "hospital_name", "placekey"],
    "raw_vitals_sign": [
        "subject_id", "device_id", "event_time", "heart_rate", "oxygen_level", "systolic_bp", "diastolic_bp", "body_temperature",
        "activity_level", "alert_flag", "event_date",
    ],
}
_RAW_MONTHS = {
    "raw_healthcare_admissions": _ymd("date_of_admission"), "raw_hospital_capacity": _ymd("collection_week"),
    "raw_hospital_placekey": "null", "raw_vitals_sign": "event_time",
}


def _column_quality(table: str, column: str) -> str:
    given, parsed = _clean(f"cast({column} as varchar)"), None
    if column == "age":
        parsed = _int(column)
    elif column == "billing_amount" or column.endswith("_7_day_avg"):
        parsed = _dec(column)
    elif column in ("date_of_admission", "discharge_date", "collection_week"):
        parsed = _ymd(column)
    unreadable = f"count(*) filter (where {given} is not null and {parsed} is null)" if parsed else "0"
    negative = f"count(*) filter (where {parsed} < 0)" if parsed and "date" not in column and column != "collection_week" else "0"
    return f"""select '{table}' as table_name, '{column}' as column_name, cast(date_trunc('month', cast({_RAW_MONTHS[table]} as date)) as date) as month,
  count(*) as row_count, count(*) filter (where {given} is null) as missing, {unreadable} as unreadable, {negative} as negative,
  count(distinct {column}) filter (where {given} is not null) as distinct_values
from {table} group by 3"""


SOURCE_QUALITY_BY_MONTH = " union all ".join(_column_quality(t, c) for t, columns in _RAW_COLUMNS.items() for c in columns)

PURGE_LAPSED_PATIENTS = _with(SILVER_PATIENTS_CTE, SILVER_ADMISSIONS_CTE) + f""",
dates as (
  select lower({_NAME}) as person, {_AGE} as age, {_GENDER} as gender, unnest([{_ymd('date_of_admission')}, {_ymd('discharge_date')}]) as day
  from raw_healthcare_admissions
),
lapsed as (
  select person, age, gender from dates where person is not null and age is not null and gender is not null and day <> date '1900-01-01'
  group by 1, 2, 3 having max(day) < date '2021-01-01'
),
raw_rows as (select (lower({_NAME}), {_AGE}, {_GENDER}) in (select (person, age, gender) from lapsed) as gone from raw_healthcare_admissions),
keys as (select patient_key, (lower(patient_name), age, gender) in (select (person, age, gender) from lapsed) as gone from silver_patients),
stays as (select k.gone from silver_admissions a join keys k using (patient_key))
select t.table_name, count(gone_rows.gone) as rows_before, count(*) filter (where gone_rows.gone) as rows_removed
from (values ('raw_healthcare_admissions'), ('silver_patients'), ('silver_healthcare_admissions'), ('dim_patient'), ('fact_admissions')) t(table_name)
left join (
  select 'raw_healthcare_admissions' as table_name, coalesce(gone, false) as gone from raw_rows
  union all select unnest(['silver_patients', 'dim_patient']), gone from keys
  union all select unnest(['silver_healthcare_admissions', 'fact_admissions']), gone from stays
) gone_rows using (table_name)
group by 1"""

_HISTORY_COLUMNS = ["hospital_name", "hospital_subtype", "hospital_address", "city", "state", "zip_code", "fips_code", "metro_micro_area"]

DIM_HOSPITAL_HISTORY = _with(SILVER_CAPACITY_CTE) + f""",
weeks as (
  select hospital_pk, collection_week, {", ".join(f"min({'upper' if c == 'state' else 'lower'}({_clean(c)})) as {c}" for c in _HISTORY_COLUMNS)}
  from silver_capacity where collection_week is not null group by 1, 2
),
filled as (
  select hospital_pk, collection_week, {{{", ".join(f"""'{c}': coalesce(
    (select arg_max(e.{c}, e.collection_week) from weeks e where e.hospital_pk = w.hospital_pk and e.collection_week <= w.collection_week and e.{c} is not null),
    (select arg_min(e.{c}, e.collection_week) from weeks e where e.hospital_pk = w.hospital_pk and e.collection_week > w.collection_week and e.{c} is not null))"""
    for c in _HISTORY_COLUMNS)}}} as v
  from weeks w
),
changes as (select *, lag(v) over (partition by hospital_pk order by collection_week) is distinct from v as new from filled)
select hospital_pk, collection_week as valid_from, lead(collection_week) over later as valid_to, lead(collection_week) over later is null as is_current, v.*
from changes where new window later as (partition by hospital_pk order by collection_week)"""

_SERIES_MEASURES = [
    "total_beds_7_day_avg", "inpatient_beds_used_7_day_avg", "total_icu_beds_7_day_avg", "icu_beds_used_7_day_avg",
    "adult_covid_patients_7_day_avg", "influenza_patients_7_day_avg",
]

COMPLETE_CAPACITY_SERIES = _with(SILVER_CAPACITY_CTE) + f""",
reports as (
  select trim(hospital_pk, {_WS}) as hospital_pk, cast(collection_week - cast((dayofweek(collection_week) + 2) % 7 as integer) as date) as week, {", ".join(_SERIES_MEASURES)}
  from silver_capacity where collection_week is not null
),
long as ({" union all ".join(f"select hospital_pk, week, '{m}' as measure, {m} as value from reports" for m in _SERIES_MEASURES)}),
known as (select hospital_pk, week, measure, avg(distinct value) as value from long where value >= 0 group by 1, 2, 3),
grid as (
  select hospital_pk, measure, cast(unnest(generate_series(min(week), max(week), interval 7 day)) as date) as week from long group by 1, 2
),
beside as (
  select g.*, k.value as own, a.week as w0, a.value as v0, b.week as w1, b.value as v1 from grid g
  left join known k on (k.hospital_pk, k.measure, k.week) = (g.hospital_pk, g.measure, g.week)
  asof left join known a on a.hospital_pk = g.hospital_pk and a.measure = g.measure and a.week <= g.week
  asof left join known b on b.hospital_pk = g.hospital_pk and b.measure = g.measure and b.week >= g.week
)
select hospital_pk, week as collection_week, measure,
  case when own is not null then own when v0 is not null and v1 is not null then v0 + (v1 - v0) * (week - w0) / (w1 - w0) else coalesce(v0, v1) end as value,
  case when own is not null then 'reported' when coalesce(v0, v1) is not null then 'estimated' else 'unknown' end as status
from beside"""

DASHBOARD_FROM_SAVED_FACTS = f"""
with overview as ({ADMISSIONS_OVERVIEW}), days as ({ADMISSIONS_BY_DAY}), payers as ({INSURANCE_MIX}), alerts as ({ALERT_DISTRIBUTION})
select 'admissions_overview' as panel, '' as item, measure, value
from (select admissions::double as admissions, patients::double as patients, avg_los::double as avg_los, avg_billing::double as avg_billing from overview)
  unpivot (value for measure in (admissions, patients, avg_los, avg_billing))
union all select 'admissions_by_day', cast(admission_date as varchar), 'admissions', admissions from days
union all select 'insurance_mix', insurance_provider, 'admissions', admissions from payers
union all select 'alert_distribution', alert_flag, 'event_count', event_count from alerts
union all select 'alert_distribution', alert_flag, 'pct', pct from alerts"""


VITALS_ANOMALY_ALERTS = """
with events as (
  select distinct subject_id, device_id, event_time, heart_rate, oxygen_level, systolic_bp, diastolic_bp, body_temperature, activity_level, alert_flag
  from raw_vitals_sign where subject_id is not null and event_time is not null
),
readings as (
  select subject_id as patient_key, device_id, event_time, measure, value from (
    select subject_id, device_id, event_time, heart_rate * 10::hugeint as heart_rate, oxygen_level * 10::hugeint as oxygen_level,
      systolic_bp * 10::hugeint as systolic_bp, diastolic_bp * 10::hugeint as diastolic_bp,
      cast(round(round(cast(body_temperature as double), 1) * 10) as hugeint) as body_temperature
    from events
  ) unpivot (value for measure in (heart_rate, oxygen_level, systolic_bp, diastolic_bp, body_temperature))
),
ranged as (
  select *, count(*) over before as n, sum(value) over before as s, sum(value * value) over before as q from readings
  window before as (partition by patient_key, measure order by epoch_us(event_time) range between 2592000000000 preceding and 1 preceding)
)
select patient_key, device_id, event_time, measure, value / 10 as reading, n as baseline_readings, s / n / 10 as baseline_mean
from ranged where n >= 10 and (n * value - s) * (n * value - s) > 9 * (n * q - s * s)"""

LIVE_VITALS_FACT_BUT_KEY = FACT_VITAL_SIGNS_BUT_KEY.replace("from raw_vitals_sign", f"from ({DEDUP_VITALS_MESSAGES_STREAM}) distinct_messages")


def reference_sql_but_key() -> dict[str, tuple[str, str]]:
    """Job name to (row key column, SQL stating every other column)."""
    return {
        "silver_healthcare_admissions": ("admission_key", SILVER_HEALTHCARE_ADMISSIONS_BUT_KEY.strip()),
        "silver_hospital_capacity": ("capacity_key", SILVER_HOSPITAL_CAPACITY_BUT_KEY.strip()),
        "silver_vitals_sign": ("vital_key", SILVER_VITALS_SIGN_BUT_KEY.strip()),
        "fact_admissions": ("admission_key", FACT_ADMISSIONS_BUT_KEY.strip()),
        "fact_hospital_capacity": ("capacity_key", FACT_HOSPITAL_CAPACITY_BUT_KEY.strip()),
        "fact_vital_signs": ("vital_key", FACT_VITAL_SIGNS_BUT_KEY.strip()),
        "live_vitals_fact": ("vital_key", LIVE_VITALS_FACT_BUT_KEY.strip()),
    }


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job whose result SQL can state."""
    names = [
        "load_admissions_seed", "load_capacity_seed", "load_placekey_seed", "lake_event_count", "lake_partition_counts",
        "vitals_redelivery_dedup", "silver_hospital_placekey", "admissions_rejects", "capacity_rejects",
        "recompute_vitals_alerts", "patient_match_fanout", "hospital_name_collisions", "duplicate_capacity_reports",
        "capacity_missing_weeks", "placekey_duplicate_ids", "capacity_ids_without_placekey",
        "vitals_out_of_range_readings", "device_activity_summary", "dim_insurance", "dim_location", "dim_date",
        "dim_hospital", "admissions_overview", "admissions_by_day", "insurance_mix", "length_of_stay_by_condition",
        "billing_by_insurance", "admissions_by_hospital", "monthly_admissions_by_type", "insurance_mix_by_month",
        "patient_admission_history", "doctor_workload", "medication_by_condition", "test_results_by_condition",
        "admissions_by_weekday", "implausible_stays", "weekly_bed_utilization_by_state", "hospital_latest_utilization",
        "icu_over_capacity_weeks", "respiratory_load_by_week", "admissions_per_bed_by_hospital", "alert_distribution",
        "daily_vitals_risk_summary", "patient_risk_profile", "decode_vitals_messages", "vitals_lateness_profile",
        "vitals_alert_counts_streaming", "vitals_hourly_windows", "land_vitals_stream", "ingest_vitals_lake",
        "stream_vitals_to_database", "dedup_vitals_messages_stream", "vitals_high_risk_episodes",
        "covid_bed_share_by_state_week", "silver_patients", "dim_patient",
        "hospital_daily_census", "room_contacts", "readmissions_within_30_days", "dim_hospital_history",
        "complete_capacity_series", "dashboard_from_saved_facts", "vitals_anomaly_alerts",
        "bed_transfer_plan", "source_quality_by_month", "purge_lapsed_patients",
    ]
    g = globals()
    return {n: g[n.upper()].strip() for n in names}
