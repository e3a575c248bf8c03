"""Clinical rule sets, kept as data so the operators stay generic.

These values define the cleaning and feature semantics of the pipeline.
"""

from __future__ import annotations

# Birth dates: month-first when the text has this shape, else ISO.
US_DATE_SHAPE = r"^\d{2}/\d{2}/\d{4}$"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE_FORMAT = "MM/dd/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Separator of the identity fingerprint FIRST|LAST|yyyy-MM-dd.
FINGERPRINT_SEPARATOR = "|"

# Characters removed from diagnosis codes after upper-casing.
CODE_STRIP_PATTERN = r"[-.]"

# Drug-name canonicalisation: the first pattern found anywhere in the
# upper-cased raw name decides the canonical name, in this order.
DRUG_PATTERNS: tuple[tuple[str, str], ...] = (
    ("METFORMIN", "Metformin"),
    ("LISINOPRIL", "Lisinopril"),
    ("ATORVASTATIN", "Atorvastatin"),
    ("OMEPRAZOLE", "Omeprazole"),
    ("ALBUTEROL", "Albuterol"),
    ("ASPIRIN|ASA", "Aspirin"),
)

# Exact-lookup alternative: whole upper-cased raw name -> canonical name.
DRUG_ALIASES: dict[str, str] = {
    "METFORMIN": "Metformin",
    "METFORMINE": "Metformin",
    "LISINOPRIL": "Lisinopril",
    "LISINOPREL": "Lisinopril",
    "ATORVASTATIN": "Atorvastatin",
    "ATORVASTINE": "Atorvastatin",
    "OMEPRAZOLE": "Omeprazole",
    "OMEPRAZOL": "Omeprazole",
    "ALBUTEROL": "Albuterol",
    "ALBUTEROL INHALER": "Albuterol",
    "ASPIRIN": "Aspirin",
    "ASA": "Aspirin",
}

# Condition flags: set when a clean diagnosis code contains the pattern.
CONDITION_FLAGS: tuple[tuple[str, str], ...] = (
    ("has_diabetes", "E11"),
    ("has_heart_disease", "I10|I5"),
    ("has_copd", "J44"),
    ("has_ckd", "N18"),
    ("has_anxiety", "F41"),
)

# Flags summed into num_chronic_conditions (anxiety is left out).
CHRONIC_FLAGS: tuple[str, ...] = ("has_diabetes", "has_heart_disease", "has_copd", "has_ckd")

# Drug flags: set when a counted canonical name equals the value.
DRUG_FLAGS: tuple[tuple[str, str], ...] = (
    ("on_metformin", "Metformin"),
    ("on_ace_inhibitor", "Lisinopril"),
    ("on_statin", "Atorvastatin"),
)

# Lab means: output column -> exact test name.
LAB_MEANS: tuple[tuple[str, str], ...] = (
    ("avg_hemoglobin", "Hemoglobin"),
    ("avg_glucose", "Glucose"),
    ("avg_wbc", "WBC"),
    ("avg_creatinine", "Creatinine"),
    ("avg_bun", "BUN"),
)

# Spellings of each lab test, in upper case without outer spaces.
LAB_TEST_SPELLINGS: dict[str, tuple[str, ...]] = {
    "Hemoglobin": ("HEMOGLOBIN", "HGB"),
    "Glucose": ("GLUCOSE", "GLUCOSE, FASTING"),
    "WBC": ("WBC", "WBC COUNT", "W.B.C."),
    "Creatinine": ("CREATININE", "CREAT"),
    "BUN": ("BUN", "UREA NITROGEN"),
    "Sodium": ("SODIUM",),
    "Potassium": ("POTASSIUM", "K+"),
    "HbA1c": ("HBA1C", "HEMOGLOBIN A1C"),
}

# Outlier fences are this many interquartile ranges beyond the quartiles.
IQR_FENCE_FACTOR = 1.5

# Quality-issue labels.
NULL_FIRST_NAME = "null_first_name"
NULL_LAST_NAME = "null_last_name"
INVALID_AGE = "invalid_age"
NULL_ADMISSION_DATE = "null_admission_date"
INVALID_LOS = "invalid_los"
EMPTY_CODE = "empty_code"
NULL_DESCRIPTION = "null_description"
OUTLIER_DETECTED = "outlier_detected"
NEGATIVE_VALUE = "negative_value"
INVALID_DATE = "invalid_date"
STANDARDIZED_NAME = "standardized_name"

MIN_AGE = 0
MAX_AGE = 120
