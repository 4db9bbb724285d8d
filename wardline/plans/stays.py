"""Persons and their hospital stays: census, shared rooms, chains of contacts, readmissions and a release without names.

A person is a lower-cased name with age and gender, read from the raw
admissions, so spellings that differ in case are one person. Readmissions go
by the patients of the dimension instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clean, clean_lower, month_start, or_unknown
from wardline.operators.components import components
from wardline.operators.intervals import count_per_day, interval_runs, merge_intervals, overlaps
from wardline.plans.silver import DEFAULT_DATE, admission_fields, valid_admission
from wardline.sources.tables import saved

READMITTED_WITHIN_DAYS = 30


def _valid_admissions(raw_admissions: DataFrame) -> DataFrame:
    """Valid admissions with the person they are of."""
    person = F.struct(F.lower("_name").alias("name"), F.col("_age").alias("age"), F.col("_gender").alias("gender"))
    return admission_fields(raw_admissions).where(valid_admission()).withColumn("person", person)


def person_stays(raw_admissions: DataFrame) -> DataFrame:
    """``person, hospital_name, room_number, start, end`` of all valid stays of a day or more with readable dates."""
    readable = (F.col("_admitted") != F.lit(DEFAULT_DATE)) & (F.col("_discharged") > F.col("_admitted"))
    return _valid_admissions(raw_admissions).where(readable & (F.col("_discharged") != F.lit(DEFAULT_DATE))).select(
        "person", F.lower("_hospital").alias("hospital_name"), clean("room_number").alias("room_number"),
        F.col("_admitted").alias("start"), F.col("_discharged").alias("end"),
    )


def _named_stays(raw_admissions: DataFrame) -> DataFrame:
    """``person_stays`` with each person written as ``name|age|gender``."""
    text = F.concat_ws("|", "person.name", F.col("person.age").cast("string"), "person.gender")
    return person_stays(raw_admissions).withColumn("person", text)


def hospital_daily_census(raw_admissions: DataFrame) -> DataFrame:
    """Persons in each hospital on each day, and those with a stay that begins then.

    The day of discharge is not a day in hospital. A person with several stays at once counts once.
    """
    stays = person_stays(raw_admissions).withColumn("hospital_name", or_unknown(F.col("hospital_name")))
    inpatients = count_per_day(merge_intervals(stays, ["hospital_name", "person"]), ["hospital_name"], "inpatients")
    arrivals = stays.select("hospital_name", F.col("start").alias("day"), "person").distinct()
    admitted = arrivals.groupBy("hospital_name", "day").agg(F.count("*").alias("admitted"))
    both = inpatients.join(admitted, ["hospital_name", "day"], "left")
    return both.select("hospital_name", "day", "inpatients", F.coalesce("admitted", F.lit(0)).alias("admitted"))


def room_contacts(raw_admissions: DataFrame) -> DataFrame:
    """Pairs of persons who were in one room of a hospital on the same days."""
    stays = _named_stays(raw_admissions).where("hospital_name IS NOT NULL AND room_number IS NOT NULL")
    room = ["hospital_name", "room_number"]
    found = overlaps(merge_intervals(stays, [*room, "person"]), room, "person")
    return found.select(
        *room, F.col("a").alias("person_a"), F.col("b").alias("person_b"),
        F.col("first_day").alias("first_shared_day"), F.col("last_day").alias("last_shared_day"), F.col("days").alias("shared_days"),
    )


def infection_clusters(raw_admissions: DataFrame) -> DataFrame:
    """Spells in hospital that chains of shared rooms link, with the name and the number of persons of their cluster.

    A spell is a run of days on which a person is in any hospital. While the
    stays in a room overlap without a gap, all their spells belong together,
    so each is linked to the first of them instead of to every other: a crowded
    room costs one link per stay. Spells without contacts are left out.
    """
    room = ["hospital_name", "room_number"]
    stays = _named_stays(raw_admissions)
    spells = interval_runs(stays, ["person"]).withColumn("spell", F.concat_ws("|", "person", F.col("run").cast("string")))
    in_rooms = stays.where("hospital_name IS NOT NULL AND room_number IS NOT NULL").select(*room, "person", "start", "end")
    in_rooms = in_rooms.groupBy(*room, "person", "start").agg(F.max("end").alias("end"))
    chains = interval_runs(in_rooms, room, adjoining=False).select(*room, "start", F.col("run").alias("chain"))
    present = in_rooms.join(spells.select("person", "start", "spell"), ["person", "start"]).join(chains, [*room, "start"])
    firsts = present.groupBy(*room, "chain").agg(F.min("spell").alias("b"))
    links = present.join(firsts, [*room, "chain"]).select(F.col("spell").alias("a"), "b").where("a != b").distinct()

    linked = components(saved(links, "room-links")).toDF("spell", "cluster")
    linked = linked.unionAll(linked.select("cluster", "cluster").distinct())
    whole = spells.groupBy("person", "run", "spell").agg(F.max("end").alias("end")).join(linked, "spell")
    sizes = whole.groupBy("cluster").agg(F.count_distinct("person").alias("cluster_persons"))
    return whole.join(sizes, "cluster").select(
        "person", F.col("run").alias("first_day"), F.date_sub("end", 1).alias("last_day"), "cluster", "cluster_persons"
    )


def readmissions(silver_admissions: DataFrame, within: int = READMITTED_WITHIN_DAYS) -> DataFrame:
    """Patients discharged per hospital and month, and those admitted anywhere 1 to ``within`` days later.

    One pass over the days on which anything happened to a patient finds the
    next admission; no two stays of a patient are paired.
    """
    stays = silver_admissions.select(
        "patient_key", clean_lower("hospital_name").alias("hospital_name"), "admission_date", "discharge_date"
    ).where(F.col("admission_date") != F.lit(DEFAULT_DATE))
    out = stays.where(F.col("discharge_date") >= F.col("admission_date"))
    out = out.select("patient_key", "hospital_name", F.col("discharge_date").alias("day")).distinct()
    days = stays.select("patient_key", F.col("admission_date").alias("day"), F.lit(1).alias("admitted")).unionAll(
        out.select("patient_key", "day", F.lit(0))
    )
    days = days.groupBy("patient_key", "day").agg(F.max("admitted").alias("admitted")).withColumn("number", F.unix_date("day"))
    soon = Window.partitionBy("patient_key").orderBy("number").rangeBetween(1, within)
    again = days.select("patient_key", "day", (F.max("admitted").over(soon) == 1).alias("again"))
    months = out.join(again, ["patient_key", "day"]).groupBy("hospital_name", month_start("day").alias("discharge_month"), "patient_key")
    patients = months.agg(F.max(F.coalesce("again", F.lit(False))).alias("again")).groupBy("hospital_name", "discharge_month")
    counted = patients.agg(F.count("*").alias("discharged_patients"), F.count_if("again").alias("readmitted_patients"))
    return counted.withColumn("readmission_rate", F.col("readmitted_patients") / F.col("discharged_patients"))


def person_tokens(raw_admissions: DataFrame) -> DataFrame:
    """A random token for each person. Save it before use: every evaluation draws new ones."""
    return _valid_admissions(raw_admissions).select("person").distinct().withColumn("patient_token", F.uuid())


def deidentified_admissions(raw_admissions: DataFrame, tokens: DataFrame) -> DataFrame:
    """Valid admissions with the saved ``tokens`` of ``person_tokens`` in place of names, doctors and rooms."""
    a = _valid_admissions(raw_admissions).join(tokens, "person")
    return a.select(
        "patient_token", F.col("_age").alias("age"), F.col("_gender").alias("gender"), or_unknown(F.col("_condition")).alias("medical_condition"),
        F.coalesce("_admitted", F.lit(DEFAULT_DATE)).alias("admission_date"), F.coalesce("_discharged", F.lit(DEFAULT_DATE)).alias("discharge_date"),
        or_unknown(F.col("_hospital")).alias("hospital_name"), or_unknown(F.col("_payer")).alias("insurance_provider"),
        F.col("_billing").alias("billing_amount"), or_unknown(F.col("_admission_type")).alias("admission_type"),
        or_unknown(F.col("_medication")).alias("medication_name"), or_unknown(F.col("_test_results")).alias("test_results"),
    )
