"""Declared schemas of the four raw feeds and of the stored layer tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw feeds, in delivery column order.
PATIENTS_FEED = (
    "patient_id BIGINT, first_name STRING, last_name STRING, date_of_birth STRING, age INT, "
    "gender STRING, admission_date STRING, discharge_date STRING, length_of_stay INT, "
    "readmitted_30_days INT, source_file STRING, received_at TIMESTAMP"
)
DIAGNOSES_FEED = (
    "diagnosis_id BIGINT, patient_id BIGINT, diagnosis_code STRING, diagnosis_description STRING, "
    "primary_diagnosis INT, source_file STRING, received_at TIMESTAMP"
)
LAB_RESULTS_FEED = (
    "lab_id BIGINT, patient_id BIGINT, test_name STRING, test_value DOUBLE, test_date STRING, "
    "reference_range STRING, source_file STRING, received_at TIMESTAMP"
)
MEDICATIONS_FEED = (
    "medication_id BIGINT, patient_id BIGINT, medication_name STRING, dosage STRING, "
    "frequency STRING, start_date STRING, end_date STRING, source_file STRING, received_at TIMESTAMP"
)

FEED_SCHEMAS: dict[str, str] = {
    "patients": PATIENTS_FEED,
    "diagnoses": DIAGNOSES_FEED,
    "lab_results": LAB_RESULTS_FEED,
    "medications": MEDICATIONS_FEED,
}


def table_schema(feed: str) -> StructType:
    """The declared schema of a feed as a type."""
    return StructType.fromDDL(FEED_SCHEMAS[feed])


# Record id of each feed; rows sharing it are messages about one record.
FEED_KEYS: dict[str, str] = {
    "patients": "patient_id",
    "diagnoses": "diagnosis_id",
    "lab_results": "lab_id",
    "medications": "medication_id",
}

FEEDS = ("patients", "diagnoses", "lab_results", "medications")

# The ten patient record columns that a message carries.
PATIENT_RECORD_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "age",
    "gender",
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "readmitted_30_days",
)

SILVER_PATIENTS_COLUMNS = (
    "patient_key",
    "original_patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "age",
    "gender",
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "readmitted_30_days",
    "is_duplicate",
    "data_quality_issue",
    "processed_date",
)

GOLD_FEATURE_COLUMNS = (
    "patient_key",
    "original_patient_id",
    "age",
    "gender",
    "length_of_stay",
    "num_diagnoses",
    "num_chronic_conditions",
    "has_diabetes",
    "has_heart_disease",
    "has_copd",
    "has_ckd",
    "has_anxiety",
    "num_medications",
    "on_metformin",
    "on_ace_inhibitor",
    "on_statin",
    "num_lab_tests",
    "avg_hemoglobin",
    "avg_glucose",
    "avg_wbc",
    "avg_creatinine",
    "avg_bun",
    "target_readmitted_30_days",
    "feature_generation_date",
)

GOLD_FEATURES_DDL = (
    "patient_key INT, original_patient_id BIGINT, age INT, gender STRING, length_of_stay INT, "
    "num_diagnoses BIGINT, num_chronic_conditions INT, has_diabetes INT, has_heart_disease INT, "
    "has_copd INT, has_ckd INT, has_anxiety INT, num_medications BIGINT, on_metformin INT, "
    "on_ace_inhibitor INT, on_statin INT, num_lab_tests BIGINT, avg_hemoglobin DOUBLE, "
    "avg_glucose DOUBLE, avg_wbc DOUBLE, avg_creatinine DOUBLE, avg_bun DOUBLE, "
    "target_readmitted_30_days INT, feature_generation_date TIMESTAMP"
)

# The 20 predictors a readmission model may see.
GOLD_PREDICTORS = GOLD_FEATURE_COLUMNS[2:22]


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL schema, without needing a Spark session."""
    return [part.strip().split()[0] for part in ddl.split(",")]
