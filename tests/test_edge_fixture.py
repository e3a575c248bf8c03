"""Hand-worked edge cases for the silver rules and the gold features.

The names, dates and values below are made up for the test; expected values
were worked out by hand from the cleaning rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.plans import gold
from carelake.plans.layers import SilverTables
from carelake.schemas import DIAGNOSES_FEED, LAB_RESULTS_FEED, MEDICATIONS_FEED, PATIENTS_FEED

T0 = dt.datetime(2023, 1, 10, 8, 0, tzinfo=dt.timezone.utc)


def _patient(pid, first, last, birth, age=50, admission="2023-01-01", stay=3):
    return (pid, first, last, birth, age, "F", admission, "2023-01-04", stay, 0, "adt_test.csv", T0)


PATIENTS = [
    _patient(1, "Anna", "Reed", "03/04/1950", age=120),
    _patient(2, "ANNA", "reed", "1950-03-04", age=0),
    _patient(3, "Ann", "Reed", "03/04/1950", age=None),
    _patient(4, "Bo", "Kim", "01/01/1900", age=123, stay=0),
    _patient(5, "Cy", "Kim", "07/07/1980", admission="n/a"),
    _patient(6, "Di", "Kim", "09/09/1990", stay=0),
    _patient(7, None, "Reed", "01/01/1960"),
    _patient(8, "Reed", None, "01/01/1960"),
]

DIAGNOSES = [
    (101, 1, "e11.9", "Diabetes", 1),
    (102, 1, "I-10", "Hypertension", 0),
    (103, 1, "i50.9", "Heart failure", 0),
    (104, 1, "F41.1", "Anxiety", 0),
    (105, 2, "COPD", "COPD", 1),
    (106, 2, None, "Unknown", 0),
    (107, 3, "-.", "Blank", 1),
    (108, 3, "N18.3", None, 0),
    (109, 4, "j44.9", "COPD", 1),
    (110, 4, "n18.3", "CKD", 0),
    (111, 99, "E11", "Diabetes", 1),
]

LABS = [
    (201, 1, "Glucose", -5.0, "2023-01-05"),
    (202, 1, "Glucose", 70.0, "2023-01-05"),
    (203, 1, "Glucose", 80.0, "2023-01-05"),
    (204, 1, "Glucose", 85.0, "2023-01-05"),
    (205, 2, "Glucose", 90.0, "2023-01-05"),
    (206, 2, "Glucose", 95.0, "2023-01-05"),
    (207, 2, "Glucose", 100.0, "2023-01-05"),
    (208, 2, "Glucose", 130.0, "2023-01-05"),
    (209, 2, "Glucose", 131.0, "2023-01-05"),
    (210, 3, "BUN", -1.0, "2023-01-05"),
    (211, 3, "BUN", 1.0, "2023-01-05"),
    (212, 3, "BUN", 3.0, "2023-01-05"),
    (213, 3, "BUN", 5.0, "2023-01-05"),
    (214, 3, "BUN", None, "2023-01-05"),
    (215, 4, "Hemoglobin", 14.0, "2023-02-30"),
]

MEDICATIONS = [
    (301, 1, "Metformin"),
    (302, 1, "lisinopril"),
    (303, 2, "Lisinoprel"),
    (304, 2, "Atorvastatin"),
    (305, 3, "Nasal spray"),
    (306, 3, "Metformine"),
    (307, 4, None),
    (308, 4, "Lisinopril"),
]


@pytest.fixture(scope="module")
def tables(spark):
    raw = {
        "patients": spark.createDataFrame(PATIENTS, PATIENTS_FEED),
        "diagnoses": spark.createDataFrame(
            [(*r, "dx_test.csv", T0) for r in DIAGNOSES], DIAGNOSES_FEED
        ),
        "lab_results": spark.createDataFrame(
            [(*r, "70-99 mg/dL", "lab_test.csv", T0) for r in LABS], LAB_RESULTS_FEED
        ),
        "medications": spark.createDataFrame(
            [(*r, "10 mg", "Once daily", "2023-01-01", None, "rx_test.csv", T0) for r in MEDICATIONS], MEDICATIONS_FEED
        ),
    }
    ctx = RunContext.for_session(spark, "edge-fixture")
    return ctx, SilverTables(raw, ctx)


def test_patient_keys_duplicates_and_issues(tables):
    _, s = tables
    got = {r.original_patient_id: (r.patient_key, r.is_duplicate, r.data_quality_issue) for r in s.patients.collect()}
    assert got == {
        1: (1, 0, None),
        2: (1, 1, None),
        3: (2, 0, None),
        4: (3, 0, "invalid_age"),
        5: (4, 0, "null_admission_date"),
        6: (5, 0, "invalid_los"),
        7: (6, 0, "null_first_name"),
        8: (6, 1, "null_last_name"),
    }


def test_diagnosis_codes_and_issues(tables):
    _, s = tables
    got = {r.diagnosis_id: (r.diagnosis_code, r.data_quality_issue) for r in s.diagnoses.collect()}
    assert got[101] == ("E119", None) and got[102] == ("I10", None) and got[103] == ("I509", None)
    assert got[105] == ("COPD", None) and got[106] == (None, None)
    assert got[107] == ("", "empty_code") and got[108] == ("N183", "null_description")
    assert got[111] == ("E11", None)


def test_lab_outliers_and_issues(tables):
    _, s = tables
    got = {r.lab_id: (r.is_outlier, r.data_quality_issue) for r in s.lab_results.collect()}
    assert got[201] == (1, "outlier_detected")
    assert got[209] == (1, "outlier_detected")
    assert got[208] == (0, None)
    assert got[210] == (0, "negative_value")
    assert got[215] == (0, "invalid_date")
    assert sum(v[0] for v in got.values()) == 2


def test_medication_names(tables):
    _, s = tables
    got = {r.medication_id: (r.medication_name, r.data_quality_issue) for r in s.medications.collect()}
    assert got == {
        301: ("Metformin", None),
        302: ("Lisinopril", "standardized_name"),
        303: ("Lisinoprel", None),
        304: ("Atorvastatin", None),
        305: ("Aspirin", "standardized_name"),
        306: ("Metformin", "standardized_name"),
        307: (None, "standardized_name"),
        308: ("Lisinopril", None),
    }


def test_gold_features(tables):
    ctx, s = tables
    g = gold.gold_features(s.patients, s.diagnoses, s.lab_results, s.medications, ctx)
    rows = {r.original_patient_id: r for r in g.collect()}
    assert len(rows) == 8 and len(g.columns) == 24
    p1 = rows[1]
    assert (p1.num_diagnoses, p1.num_chronic_conditions, p1.num_medications, p1.num_lab_tests) == (4, 2, 1, 3)
    assert (p1.has_diabetes, p1.has_heart_disease, p1.has_anxiety, p1.on_metformin) == (1, 1, 1, 1)
    assert p1.avg_glucose == 78.33
    p2 = rows[2]
    assert (p2.num_diagnoses, p2.num_chronic_conditions, p2.num_medications, p2.num_lab_tests) == (2, 0, 2, 4)
    assert p2.on_statin == 1 and p2.avg_glucose == 103.75
    p3 = rows[3]
    assert (p3.num_diagnoses, p3.num_medications, p3.num_lab_tests, p3.avg_bun) == (0, 0, 4, 3.0)
    p4 = rows[4]
    assert (p4.num_diagnoses, p4.num_chronic_conditions, p4.has_copd, p4.has_ckd, p4.on_ace_inhibitor) == (2, 2, 1, 1, 1)
    assert p4.num_lab_tests == 0
    for pid in (5, 6, 7, 8):
        r = rows[pid]
        assert (r.num_diagnoses, r.num_medications, r.num_lab_tests, r.avg_glucose) == (0, 0, 0, 0.0)


def test_quality_metrics(tables):
    ctx, s = tables
    m = gold.quality_metrics(s.patients, s.diagnoses, s.lab_results, s.medications, ctx)
    got = {r.metric: r.value for r in m.collect()}
    assert got == {
        "patients_total": 8,
        "patients_unique": 6,
        "patients_duplicates": 2,
        "diagnoses_total": 11,
        "labs_total": 15,
        "labs_outliers": 2,
        "medications_total": 8,
    }
    assert m.select(F.countDistinct("generated_at")).first()[0] == 1
