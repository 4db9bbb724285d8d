"""Named batch jobs over a folder of source tables.

Each job takes a Spark session and the folder holding the raw tables
(``raw_healthcare_admissions``, ``raw_hospital_capacity``,
``raw_hospital_placekey``, ``raw_vitals_sign`` and ``vitals_messages``,
one ``<name>.parquet`` each) and returns its result.

The bronze, silver and gold table jobs save their table and its check
results as a new version and return what was saved. Reports read the newest
refresh of the warehouse that ``spark.wardline.warehouse`` names, and
otherwise compute what they need from the raw tables. Without that setting
all jobs of a session save to one folder below its checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import admission_reports as adm
from wardline.plans import capacity_reports as cap
from wardline.plans import bed_transfers, diagnostics, forecasts, hospital_history, reconciliation, retention, source_quality, stays
from wardline.plans import vitals_reports as vit
from wardline.plans.dashboard import dashboard_panels
from wardline.plans.refresh import latest_run, save_table, saved_copies
from wardline.plans.refresh import refresh_warehouse as refresh
from wardline.plans.settings import admissions_window, forecast_window, retained_from, run_date, vitals_window, warehouse_root
from wardline.plans.silver import DEFAULT_DATE
from wardline.plans.warehouse import Warehouse, all_checks_passed
from wardline.sources import lake_scan, load_seed, read_table, seed_path, table_path, workspace
from wardline.sources.tables import discard, saved
from wardline.streaming.codec import decoded_events, undecodable


_SEEDS = ["raw_healthcare_admissions", "raw_hospital_capacity", "raw_hospital_placekey"]
_PLANS: dict = {}


def _source_signature(spark: SparkSession, source_dir: str) -> tuple | None:
    """Size and modification time of each source file, to tell when plans go stale.

    Only tables stored as single files are covered; for folder tables
    (a partitioned lake, say) there is no cheap test, so plans are rebuilt.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    paths = [seed_path(spark, source_dir, n) for n in _SEEDS] + [table_path(source_dir, "raw_vitals_sign")]
    for name in paths:
        p = jvm.org.apache.hadoop.fs.Path(name)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return None
        st = fs.getFileStatus(p)
        if not st.isFile():
            return None
        sig.append((name, st.getLen(), st.getModificationTime()))
    return tuple(sig)


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse plan graph over ``source_dir``, shared by the jobs of a session.

    Building the graph costs Python-side work per expression, so it is kept
    per session and source folder and rebuilt when the run date changes or
    any source file changes size or modification time. Plans over folder
    tables are always rebuilt.
    """
    for stopped in [k for k, (_, w) in _PLANS.items() if w.spark.sparkContext._jsc is None]:
        del _PLANS[stopped]
    key = (id(spark), source_dir, run_date(spark))
    sig = _source_signature(spark, source_dir)
    hit = _PLANS.get(key)
    if sig is not None and hit is not None and hit[0] == sig and hit[1].spark is spark:
        return hit[1]
    w = Warehouse.from_sources(spark, source_dir, run_date(spark))
    if sig is not None:
        _PLANS[key] = (sig, w)
    return w


def reported(spark: SparkSession, source_dir: str) -> Warehouse:
    """What reports read: the newest saved refresh if the session names a warehouse, else plans over ``source_dir``."""
    root = warehouse_root(spark)
    if root is None:
        return warehouse(spark, source_dir)
    run = latest_run(spark, root)
    if run is None:
        raise ValueError(f"no complete refresh in {root}; run refresh_warehouse first")
    return Warehouse.from_saved(spark, run, run_date(spark))


def _target(spark: SparkSession) -> str:
    """Where jobs save: the warehouse the session names, else one folder for all of the session."""
    root = warehouse_root(spark) or spark.conf.get("spark.wardline.sessionFolder", None)
    if root is None:
        root = workspace(spark, "warehouse")
        spark.conf.set("spark.wardline.sessionFolder", root)
    return root


def _saved(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return save_table(_target(spark), name, warehouse(spark, source_dir).table(name))


def _save_in_turn(spark: SparkSession, w: Warehouse, names: list[str]) -> Warehouse:
    """Save tables one after another, each built from those saved before it, so that no join is done twice."""
    for name in names:
        w = w.with_saved({name: save_table(_target(spark), name, w.table(name))})
    return w


def _lake(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake_scan(spark, table_path(source_dir, "raw_vitals_sign"))


def _seed(spark: SparkSession, source_dir: str, name: str, kind: str) -> DataFrame:
    return load_seed(spark, seed_path(spark, source_dir, name), kind)


# bronze loads


def _load_bronze(spark: SparkSession, source_dir: str, name: str, kind: str) -> DataFrame:
    return save_table(_target(spark), name, _seed(spark, source_dir, name, kind))


def load_admissions_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions extract into bronze as text, every row and value unchanged."""
    return _load_bronze(spark, source_dir, "raw_healthcare_admissions", "admissions")


def load_capacity_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly capacity extract into bronze as text, unchanged."""
    return _load_bronze(spark, source_dir, "raw_hospital_capacity", "capacity")


def load_placekey_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital-to-placekey crosswalk into bronze as text, unchanged."""
    return _load_bronze(spark, source_dir, "raw_hospital_placekey", "placekey")


# messages


def decode_vitals_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed events of every decodable message; the rest go to a quarantine folder."""
    messages = read_table(spark, source_dir, "vitals_messages")
    undecodable(messages).write.parquet(f"{workspace(spark, 'quarantine')}/vitals_messages")
    return decoded_events(messages)


def vitals_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    messages = read_table(spark, source_dir, "vitals_messages")
    return vit.vitals_lateness_profile(decoded_events(messages, ["kafka_timestamp"]))


# lake


def lake_event_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.lake_event_count(_lake(spark, source_dir))


def lake_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.lake_partition_counts(_lake(spark, source_dir))


def recompute_vitals_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.recompute_vitals_alerts(_lake(spark, source_dir))


def vitals_redelivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.vitals_redelivery_dedup(_lake(spark, source_dir))


def vitals_out_of_range_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.vitals_out_of_range_readings(_lake(spark, source_dir))


def device_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.device_activity_summary(_lake(spark, source_dir))


# silver


def silver_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "patients")


def silver_healthcare_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "healthcare_admissions")


def silver_hospital_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "hospital_capacity")


def silver_hospital_placekey(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "hospital_placekey")


def silver_vitals_sign(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "vitals_sign")


# gold


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "dim_patient")


def dim_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "dim_hospital")


def dim_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "dim_insurance")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "dim_location")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "dim_date")


def fact_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "fact_admissions")


def fact_hospital_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "fact_hospital_capacity")


def fact_vital_signs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _saved(spark, source_dir, "fact_vital_signs")


# quality


def quality_report_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).silver_report()


def quality_report_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dimension_report()


def quality_report_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fact_report()


# quarantines and data problems


def admissions_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.admissions_rejects(_seed(spark, source_dir, "raw_healthcare_admissions", "admissions"))


def capacity_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.capacity_rejects(_seed(spark, source_dir, "raw_hospital_capacity", "capacity"))


def patient_match_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.patient_match_fanout(_seed(spark, source_dir, "raw_healthcare_admissions", "admissions"))


def hospital_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.hospital_name_collisions(_seed(spark, source_dir, "raw_hospital_capacity", "capacity"))


def duplicate_capacity_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.duplicate_capacity_reports(_seed(spark, source_dir, "raw_hospital_capacity", "capacity"))


def capacity_missing_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.capacity_missing_weeks(_seed(spark, source_dir, "raw_hospital_capacity", "capacity"))


def placekey_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.placekey_duplicate_ids(_seed(spark, source_dir, "raw_hospital_placekey", "placekey"))


def capacity_ids_without_placekey(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.capacity_ids_without_placekey(
        _seed(spark, source_dir, "raw_hospital_capacity", "capacity"),
        _seed(spark, source_dir, "raw_hospital_placekey", "placekey"),
    )


def implausible_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.implausible_stays(reported(spark, source_dir).fact_admissions, DEFAULT_DATE)


# admission reports


def admissions_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.admissions_overview(reported(spark, source_dir).fact_admissions, *admissions_window(spark))


def admissions_overview_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.admissions_overview_approx(reported(spark, source_dir).fact_admissions, *admissions_window(spark))


def admissions_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.admissions_by_day(reported(spark, source_dir).fact_admissions, *admissions_window(spark))


def insurance_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.insurance_mix(reported(spark, source_dir).fact_admissions, *admissions_window(spark))


def length_of_stay_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.length_of_stay_by_condition(reported(spark, source_dir).fact_admissions)


def billing_by_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.billing_by_insurance(reported(spark, source_dir).fact_admissions)


def admissions_by_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    w = reported(spark, source_dir)
    return adm.admissions_by_hospital(w.fact_admissions, w.dim_hospital)


def monthly_admissions_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.monthly_admissions_by_type(reported(spark, source_dir).fact_admissions)


def insurance_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.insurance_mix_by_month(reported(spark, source_dir).fact_admissions)


def patient_admission_history(spark: SparkSession, source_dir: str) -> DataFrame:
    w = reported(spark, source_dir)
    return adm.patient_admission_history(w.patients, w.healthcare_admissions)


def doctor_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.doctor_workload(reported(spark, source_dir).fact_admissions)


def medication_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.medication_by_condition(reported(spark, source_dir).fact_admissions)


def test_results_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.test_results_by_condition(reported(spark, source_dir).fact_admissions)


def admissions_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    w = reported(spark, source_dir)
    return adm.admissions_by_weekday(w.fact_admissions, w.dim_date)


def billing_percentiles_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.billing_percentiles_by_condition(reported(spark, source_dir).fact_admissions)


def approx_distinct_patients_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return adm.approx_distinct_patients_by_month(reported(spark, source_dir).fact_admissions)


# capacity reports


def weekly_bed_utilization_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.weekly_bed_utilization_by_state(reported(spark, source_dir).fact_hospital_capacity)


def hospital_latest_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.hospital_latest_utilization(reported(spark, source_dir).fact_hospital_capacity)


def icu_over_capacity_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.icu_over_capacity_weeks(reported(spark, source_dir).fact_hospital_capacity)


def respiratory_load_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.respiratory_load_by_week(reported(spark, source_dir).fact_hospital_capacity)


def admissions_per_bed_by_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    w = reported(spark, source_dir)
    return cap.admissions_per_bed_by_hospital(w.fact_admissions, w.fact_hospital_capacity)


# vitals reports


def alert_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.alert_distribution(reported(spark, source_dir).fact_vital_signs, *vitals_window(spark))


def daily_vitals_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.daily_vitals_risk_summary(reported(spark, source_dir).fact_vital_signs)


def patient_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.patient_risk_profile(reported(spark, source_dir).fact_vital_signs)


def vitals_percentiles_by_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return vit.vitals_percentiles_by_activity(reported(spark, source_dir).vitals_sign)


# full refresh


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, save and check every layer of the warehouse; row counts per table."""
    return refresh(spark, source_dir, _target(spark), run_date(spark))


def covid_bed_share_by_state_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.covid_bed_share_by_state_week(reported(spark, source_dir).fact_hospital_capacity)


def dashboard_from_saved_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the two facts that the dashboard needs, then read all its panels from them.

    A rerun saves them anew; their names then stand for the new copy alone.
    """
    w, root = warehouse(spark, source_dir), _target(spark)
    # Admissions need no shuffle to join the hospitals if Spark sees in advance that these are few.
    hospitals = saved(w.dim_hospital, "hospitals")
    admissions = save_table(root, "fact_admissions", w.with_saved({"dim_hospital": hospitals}).fact_admissions, "admission_date")
    discard(hospitals)
    vitals = save_table(root, "fact_vital_signs", w.fact_vital_signs, "event_date")
    return dashboard_panels(admissions, vitals, admissions_window(spark), vitals_window(spark))


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare raw tables, silver and gold; the results and whether all passed are saved."""
    w = warehouse(spark, source_dir)
    names = ["healthcare_admissions", "hospital_capacity", "dim_date", "dim_hospital", "fact_admissions", "fact_hospital_capacity", "fact_vital_signs"]
    built = _save_in_turn(spark, w, names)
    checks = reconciliation.warehouse_reconciliation(built, w.raw_admissions, admissions_rejects(spark, source_dir), w.raw_vitals)
    report = save_table(_target(spark), "reconciliation", checks)
    save_table(_target(spark), "reconciliation_status", all_checks_passed(report))
    return report


def dim_hospital_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save and return all versions of every hospital's description."""
    history = hospital_history.dim_hospital_history(warehouse(spark, source_dir).hospital_capacity)
    return save_table(_target(spark), "dim_hospital_history", history)


def complete_capacity_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return hospital_history.complete_capacity_series(warehouse(spark, source_dir).hospital_capacity)


def readmissions_within_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.readmissions(warehouse(spark, source_dir).healthcare_admissions)


def hospital_daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.hospital_daily_census(warehouse(spark, source_dir).raw_admissions)


def room_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.room_contacts(warehouse(spark, source_dir).raw_admissions)


def deidentified_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save and return the admissions without names; the tokens of the persons are saved apart from them."""
    raw = warehouse(spark, source_dir).raw_admissions
    vault = f"{workspace(spark, 'person-tokens')}/tokens"
    stays.person_tokens(raw).write.parquet(vault)
    return save_table(_target(spark), "deidentified_admissions", stays.deidentified_admissions(raw, spark.read.parquet(vault)))


def forecast_bed_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.forecast_bed_demand(warehouse(spark, source_dir).hospital_capacity)


def predict_high_risk_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chances for the month after the vitals report window's last full month."""
    return forecasts.predict_high_risk_days(warehouse(spark, source_dir).vitals_sign, *forecast_window(spark))


def infection_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.infection_clusters(warehouse(spark, source_dir).raw_admissions)


def bed_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return bed_transfers.bed_transfer_plan(warehouse(spark, source_dir).hospital_capacity)


def source_quality_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return source_quality.source_quality_by_month(w.raw_admissions, w.raw_capacity, w.raw_placekey, w.raw_vitals)


def purge_lapsed_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the tables that hold persons without those who have lapsed, and return what was removed.

    Their names stand for the new copies from then on. Jobs never delete what
    an earlier run saved: the folders that may still hold removed rows are
    listed in the saved table ``copies_to_delete``, for whoever looks after the storage.
    """
    w, root = warehouse(spark, source_dir), _target(spark)
    old = [(name, path) for name in retention.PERSONAL_TABLES for path in saved_copies(spark, root, name)]
    # Worked out once for all that follows, and deleted at the end, since they hold lapsed persons.
    found = {"dim_hospital": saved(w.dim_hospital, "hospitals"), "patients": saved(w.patients, "patients")}
    try:
        w = w.with_saved(found)
        tables = {name: w.raw_admissions if name.startswith("raw_") else w.table(name) for name in retention.PERSONAL_TABLES}
        remaining = retention.without_lapsed(tables, retained_from(spark))
        kept = {name: save_table(root, name, remaining[name]) for name in ("raw_healthcare_admissions", "patients")}
        # Admissions only join patients that stay, so their tables need no search for lapsed ones.
        others = [name for name in retention.PERSONAL_TABLES if name not in kept]
        built = _save_in_turn(spark, w.with_saved({"patients": kept["patients"]}), others)
        kept |= {name: built.table(name) for name in others}
        save_table(root, "copies_to_delete", spark.createDataFrame(old, "table_name string, path string"))
        return saved(retention.removal_report(tables, kept), "removals")
    finally:
        for rows in found.values():
            discard(rows)
