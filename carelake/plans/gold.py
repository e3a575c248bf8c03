"""Gold layer: per-patient readmission features and quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import rules
from carelake.context import RunContext
from carelake.functions.numeric import sum_flags
from carelake.operators.features import (
    attach_features,
    code_set,
    conditional_means,
    count_rows,
    equality_flags,
    pattern_flags,
)
from carelake.operators.profiling import metric_rows
from carelake.operators.quality import fill_defaults, keep_valid
from carelake.schemas import GOLD_FEATURE_COLUMNS

CONDITION_FLAG_NAMES = tuple(name for name, _ in rules.CONDITION_FLAGS)
DRUG_FLAG_NAMES = tuple(name for name, _ in rules.DRUG_FLAGS)
LAB_MEAN_NAMES = tuple(name for name, _ in rules.LAB_MEANS)


def patient_master(silver_patients: DataFrame) -> DataFrame:
    """Ten-column patient view feeding the feature table; no row is dropped."""
    return silver_patients.select(
        "patient_key",
        "original_patient_id",
        "first_name",
        "last_name",
        "age",
        "gender",
        "admission_date",
        "discharge_date",
        "length_of_stay",
        F.col("readmitted_30_days").alias("target_readmitted_30_days"),
    )


def diagnosis_features(silver_diagnoses: DataFrame, with_codes: bool = True) -> DataFrame:
    """Per patient_id: valid diagnosis count, five condition flags, chronic
    count and (optionally) the sorted distinct clean codes."""
    aggs = [count_rows("num_diagnoses"), *pattern_flags("diagnosis_code", rules.CONDITION_FLAGS)]
    if with_codes:
        aggs.append(code_set("diagnosis_code", "all_diagnosis_codes"))
    out = keep_valid(silver_diagnoses).groupBy("patient_id").agg(*aggs)
    out = out.withColumn("num_chronic_conditions", sum_flags(*rules.CHRONIC_FLAGS))
    cols = ["patient_id", "num_diagnoses", *CONDITION_FLAG_NAMES, "num_chronic_conditions"]
    if with_codes:
        cols.append("all_diagnosis_codes")
    return out.select(*cols)


def lab_features(silver_labs: DataFrame) -> DataFrame:
    """Per patient_id: valid non-outlier reading count and five rounded means."""
    return (
        keep_valid(silver_labs, zero_flags=("is_outlier",))
        .groupBy("patient_id")
        .agg(count_rows("num_lab_tests"), *conditional_means("test_name", "test_value", rules.LAB_MEANS))
    )


def medication_features(silver_meds: DataFrame, count_standardized: bool = False) -> DataFrame:
    """Per patient_id: prescription count and three drug flags.

    By default only rows whose name was left unchanged count, so a corrected
    spelling such as 'metformin' sets no flag.  ``count_standardized`` counts
    every row with a non-NULL canonical name instead.
    """
    if count_standardized:
        rows = silver_meds.filter(F.col("medication_name").isNotNull())
    else:
        rows = keep_valid(silver_meds)
    return rows.groupBy("patient_id").agg(
        count_rows("num_medications"), *equality_flags("medication_name", rules.DRUG_FLAGS)
    )


FEATURE_DEFAULTS: dict[str, object] = {
    "num_diagnoses": 0,
    "num_chronic_conditions": 0,
    **{name: 0 for name in CONDITION_FLAG_NAMES},
    "num_medications": 0,
    **{name: 0 for name in DRUG_FLAG_NAMES},
    "num_lab_tests": 0,
    **{name: 0.0 for name in LAB_MEAN_NAMES},
}


def gold_features(
    silver_patients: DataFrame,
    silver_diagnoses: DataFrame,
    silver_labs: DataFrame,
    silver_meds: DataFrame,
    ctx: RunContext,
    count_standardized: bool = False,
    defaults: dict[str, object] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """The 24-column readmission feature table, one row per silver patient.

    Children are aggregated before the joins (no fan-out) and attached by
    left joins on original_patient_id = patient_id; absent features take
    ``defaults`` (0 and 0.0).  ``tasks`` sets how many tasks share the joins; the
    aggregates are then stored first, by as many tasks.
    """
    base = patient_master(silver_patients)
    dx = diagnosis_features(silver_diagnoses, with_codes=False)
    labs = lab_features(silver_labs)
    meds = medication_features(silver_meds, count_standardized)
    features = [dx, meds, labs]
    if tasks:
        features = [ctx.materialize(t, "features", tasks) for t in features]
    joined = attach_features(base, features, "original_patient_id", "patient_id", tasks)
    filled = fill_defaults(joined, defaults if defaults is not None else FEATURE_DEFAULTS)
    filled = filled.withColumn("feature_generation_date", ctx.run_time_col())
    return filled.select(
        F.col("patient_key").cast("int"),
        F.col("original_patient_id").cast("long"),
        F.col("age").cast("int"),
        "gender",
        F.col("length_of_stay").cast("int"),
        F.col("num_diagnoses").cast("long"),
        F.col("num_chronic_conditions").cast("int"),
        *[F.col(n).cast("int") for n in CONDITION_FLAG_NAMES],
        F.col("num_medications").cast("long"),
        *[F.col(n).cast("int") for n in DRUG_FLAG_NAMES],
        F.col("num_lab_tests").cast("long"),
        *[F.col(n).cast("double") for n in LAB_MEAN_NAMES],
        F.col("target_readmitted_30_days").cast("int"),
        "feature_generation_date",
    ).select(*GOLD_FEATURE_COLUMNS)


def gold_unique_patient_features(gold: DataFrame, silver_patients: DataFrame) -> DataFrame:
    """Gold rows of records kept as the original of their identity
    (is_duplicate 0): exactly one row per patient_key."""
    originals = silver_patients.filter(F.col("is_duplicate") == 0).select("original_patient_id")
    return gold.join(originals, "original_patient_id", "left_semi").select(*GOLD_FEATURE_COLUMNS)


def gold_features_by_patient_key(
    silver_patients: DataFrame,
    silver_diagnoses: DataFrame,
    silver_labs: DataFrame,
    silver_meds: DataFrame,
) -> DataFrame:
    """One row per patient_key merging the child histories of all its stay
    records.  Counted child rows are keyed to patient_key by a join on the
    stay id, then aggregated once per identity."""
    stays = silver_patients.select(
        F.col("original_patient_id").alias("patient_id"), "patient_key"
    )
    records = silver_patients.groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("original_patient_id").alias("first_patient_id"),
        F.max(F.when(F.col("readmitted_30_days") == 1, 1).otherwise(0)).alias("any_readmitted"),
    )
    dx = (
        keep_valid(silver_diagnoses)
        .join(stays, "patient_id")
        .groupBy("patient_key")
        .agg(count_rows("num_diagnoses"), *pattern_flags("diagnosis_code", rules.CONDITION_FLAGS))
        .withColumn("num_chronic_conditions", sum_flags(*rules.CHRONIC_FLAGS))
        .select("patient_key", "num_diagnoses", "num_chronic_conditions")
    )
    meds = keep_valid(silver_meds).join(stays, "patient_id").groupBy("patient_key").agg(count_rows("num_medications"))
    labs = (
        keep_valid(silver_labs, zero_flags=("is_outlier",))
        .join(stays, "patient_id")
        .groupBy("patient_key")
        .agg(count_rows("num_lab_tests"))
    )
    out = records
    for t in (dx, meds, labs):
        out = out.join(t, "patient_key", "left")
    out = fill_defaults(out, {"num_diagnoses": 0, "num_medications": 0, "num_lab_tests": 0, "num_chronic_conditions": 0})
    return out.select(
        F.col("patient_key").cast("int"),
        F.col("n_records").cast("long"),
        F.col("first_patient_id").cast("long"),
        F.col("num_diagnoses").cast("long"),
        F.col("num_medications").cast("long"),
        F.col("num_lab_tests").cast("long"),
        F.col("num_chronic_conditions").cast("int"),
        F.col("any_readmitted").cast("int"),
    )


QUALITY_METRICS = (
    "patients_total",
    "patients_unique",
    "patients_duplicates",
    "diagnoses_total",
    "labs_total",
    "labs_outliers",
    "medications_total",
)


def quality_metrics(
    silver_patients: DataFrame,
    silver_diagnoses: DataFrame,
    silver_labs: DataFrame,
    silver_meds: DataFrame,
    ctx: RunContext,
) -> DataFrame:
    """Seven named counts over the silver tables, one aggregate per table,
    combined without collecting anything to the driver."""
    p = silver_patients.agg(
        F.count(F.lit(1)).alias("patients_total"), F.count_distinct("patient_key").alias("patients_unique")
    ).withColumn("patients_duplicates", F.col("patients_total") - F.col("patients_unique"))
    d = silver_diagnoses.agg(F.count(F.lit(1)).alias("diagnoses_total"))
    lab = silver_labs.agg(F.count(F.lit(1)).alias("labs_total"), F.count_if(F.col("is_outlier") == 1).alias("labs_outliers"))
    m = silver_meds.agg(F.count(F.lit(1)).alias("medications_total"))
    wide = p.crossJoin(d).crossJoin(lab).crossJoin(m).select(*[F.col(c).cast("long").alias(c) for c in QUALITY_METRICS])
    return metric_rows(wide, QUALITY_METRICS).select(
        "metric", F.col("value").cast("long").alias("value"), ctx.run_time_col().alias("generated_at")
    )
