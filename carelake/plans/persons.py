"""Reports that follow a person through all stays: next stays, care episodes,
the timeline of events, and the drugs taken when a lab sample was read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.intervals import active_on, merged_intervals, next_after, within_days
from carelake.operators.ordering import Materialize, number_within

READMISSION_DAYS = 30

EVENT_ORDER = ("admission", "diagnosis", "medication_start", "lab", "medication_end", "discharge")


def readmissions_from_stays(patients: DataFrame) -> DataFrame:
    """Each record's next stay, and whether the delivered label agrees with the dates."""
    stays = patients.select("original_patient_id", "patient_key", "admission_date", "discharge_date", "readmitted_30_days")
    found = next_after(stays, "patient_key", "original_patient_id", "admission_date", "discharge_date")
    by_dates = F.when(F.col("discharge_date").isNotNull(), within_days(F.col("next_start"), F.col("discharge_date"), READMISSION_DAYS))
    return found.select(
        "original_patient_id", "patient_key", "discharge_date",
        F.col("next_id").alias("next_patient_id"), F.datediff("next_start", "discharge_date").alias("days_to_next"),
        by_dates.alias("readmitted_by_dates"), "readmitted_30_days",
        (by_dates == F.col("readmitted_30_days")).cast("int").alias("label_agrees"),
    )


def care_episodes(patients: DataFrame) -> DataFrame:
    """Stays of a person that overlap or follow within a day, merged into episodes."""
    stays = patients.filter(F.col("discharge_date") >= F.col("admission_date"))
    episodes = merged_intervals(stays, "patient_key", "original_patient_id", "admission_date", "discharge_date")
    return episodes.select(
        "patient_key", F.col("number").cast("long").alias("episode_no"), F.col("start").alias("start_date"), F.col("end").alias("end_date"),
        "n_records", F.col("first_id").alias("first_patient_id"), F.datediff("next_start", "end").alias("days_to_next"),
        within_days(F.col("next_start"), F.col("end"), READMISSION_DAYS).alias("readmitted_within_30_days"),
    )


def patient_timeline(
    patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, medications: DataFrame, materialize: Materialize, tasks: int | None = None
) -> DataFrame:
    """Every dated event of a person, numbered in order of time by ``tasks`` tasks."""
    stays = patients.select("patient_key", "original_patient_id", "admission_date", "discharge_date")

    def events(rows: DataFrame, event_type: str, day: str, record: str, detail: str | None = None, value: str | None = None) -> DataFrame:
        return rows.filter(F.col(day).isNotNull()).select(
            "patient_key", F.col(day).alias("event_date"), F.lit(event_type).alias("event_type"), "original_patient_id",
            F.col(record).alias("record_id"), (F.col(detail) if detail else F.lit(None).cast("string")).alias("detail"),
            (F.col(value) if value else F.lit(None).cast("double")).alias("test_value"),
        )

    def of_stay(rows: DataFrame) -> DataFrame:
        # The stays are looked up in a hash table, so the many child rows need no sort.
        return rows.join(stays.hint("shuffle_hash"), F.col("patient_id") == F.col("original_patient_id"))

    drugs = of_stay(medications.select("patient_id", "medication_id", "medication_name", "start_date", "end_date"))
    parts = [
        events(stays, "admission", "admission_date", "original_patient_id"),
        events(stays, "discharge", "discharge_date", "original_patient_id"),
        events(of_stay(diagnoses.select("patient_id", "diagnosis_id", "diagnosis_code")), "diagnosis", "admission_date", "diagnosis_id", "diagnosis_code"),
        events(of_stay(labs.select("patient_id", "lab_id", "test_name", "test_value", "test_date")), "lab", "test_date", "lab_id", "test_name", "test_value"),
        events(drugs, "medication_start", "start_date", "medication_id", "medication_name"),
        events(drugs, "medication_end", "end_date", "medication_id", "medication_name"),
    ]
    place = F.array_position(F.array(*[F.lit(e) for e in EVENT_ORDER]), F.col("event_type"))
    numbered = number_within(reduce(DataFrame.unionByName, parts), "patient_key", ["event_date", place, "record_id"], "event_no", materialize, tasks)
    return numbered.select("patient_key", "event_no", "event_date", "event_type", "original_patient_id", "record_id", "detail", "test_value")


def drugs_at_lab_reading(patients: DataFrame, labs: DataFrame, medications: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per lab reading and drug that the person was taking that day.

    ``tasks`` sets how many tasks share the readings when their drugs are attached.
    """
    stays = patients.select(F.col("original_patient_id").alias("patient_id"), "patient_key").hint("shuffle_hash")
    readings = labs.filter(F.col("test_date").isNotNull()).select("lab_id", "patient_id", "test_name", "test_date", "test_value").join(stays, "patient_id")
    usable = F.col("start_date").isNotNull() & F.col("medication_name").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    spans = medications.filter(usable).join(stays, "patient_id").groupBy(
        "patient_key", "medication_name", F.col("start_date").alias("start"), F.col("end_date").alias("end")
    ).agg(F.count(F.lit(1)).alias("n"))
    taken = active_on(readings.select("patient_key", "test_date").distinct(), spans, "patient_key", "test_date")
    # Both sides are dealt out alike; else Spark would move one to the number of tasks of the other.
    by_day = lambda rows: rows.repartition(*([tasks] if tasks else []), "patient_key", "test_date")
    taken = by_day(taken).groupBy("patient_key", "test_date", "medication_name").agg(F.sum("n").alias("n_prescriptions"), F.min("start").alias("since"))
    return by_day(readings).join(taken, ["patient_key", "test_date"], "left").select(
        "lab_id", "patient_key", "test_name", "test_date", "test_value", "medication_name",
        F.coalesce("n_prescriptions", F.lit(0)).cast("long").alias("n_prescriptions"), F.datediff("test_date", "since").alias("days_since_start"),
    )
