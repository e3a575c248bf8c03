"""Reference SQL (DuckDB dialect) stating what each deterministic report
returns, used by the tests to check the Spark plans.

Statements read the raw feeds as views named ``patients``, ``diagnoses``,
``lab_results`` and ``medications``.  They compute the silver rows with
plain window functions (fine for a single-process check) and leave out the
run-time audit columns, which no SQL can know.
"""

from __future__ import annotations

# Latest message per record, ties broken by the remaining columns (greatest wins).
_LATEST_PATIENTS = """
latest_patients AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY received_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      date_of_birth DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
      admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST,
      length_of_stay DESC NULLS LAST, readmitted_30_days DESC NULLS LAST, source_file DESC NULLS LAST) = 1
)"""

_SILVER_PATIENTS = (
    _LATEST_PATIENTS
    + """,
parsed_patients AS (
  SELECT patient_id AS original_patient_id, first_name, last_name,
    CASE WHEN regexp_full_match(date_of_birth, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(date_of_birth, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(date_of_birth, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d')::DATE
    END AS date_of_birth,
    age, gender,
    CASE WHEN regexp_full_match(admission_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(admission_date, '%Y-%m-%d')::DATE END AS admission_date,
    CASE WHEN regexp_full_match(discharge_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(discharge_date, '%Y-%m-%d')::DATE END AS discharge_date,
    length_of_stay, readmitted_30_days, source_file
  FROM latest_patients
),
checked_patients AS (
  SELECT *,
    CASE WHEN first_name IS NULL THEN 'null_first_name'
         WHEN last_name IS NULL THEN 'null_last_name'
         WHEN age < 0 OR age > 120 THEN 'invalid_age'
         WHEN admission_date IS NULL THEN 'null_admission_date'
         WHEN length_of_stay <= 0 THEN 'invalid_los' END AS data_quality_issue,
    concat_ws('|', upper(first_name), upper(last_name), CAST(date_of_birth AS VARCHAR)) AS fingerprint
  FROM parsed_patients
),
silver_patients AS (
  SELECT CAST(dense_rank() OVER (ORDER BY fingerprint) AS INTEGER) AS patient_key,
    original_patient_id, first_name, last_name, date_of_birth, age, gender, admission_date,
    discharge_date, length_of_stay, readmitted_30_days,
    CAST(CASE WHEN original_patient_id = min(original_patient_id) OVER (PARTITION BY fingerprint) THEN 0 ELSE 1 END AS INTEGER) AS is_duplicate,
    data_quality_issue, fingerprint, source_file
  FROM checked_patients
)"""
)

_SILVER_DIAGNOSES = """
latest_diagnoses AS (
  SELECT * FROM diagnoses
  QUALIFY row_number() OVER (PARTITION BY diagnosis_id ORDER BY received_at DESC) = 1
),
silver_diagnoses AS (
  SELECT diagnosis_id, patient_id,
    regexp_replace(upper(diagnosis_code), '[-.]', '', 'g') AS diagnosis_code,
    diagnosis_code AS diagnosis_code_raw, diagnosis_description, primary_diagnosis,
    CASE WHEN regexp_replace(upper(diagnosis_code), '[-.]', '', 'g') = '' THEN 'empty_code'
         WHEN diagnosis_description IS NULL THEN 'null_description' END AS data_quality_issue,
    source_file
  FROM latest_diagnoses
)"""

_LATEST_LABS = """
latest_labs AS (
  SELECT * FROM lab_results
  QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY received_at DESC) = 1
)"""

_LAB_FENCES = """
lab_ranked AS (
  SELECT test_name, test_value,
    row_number() OVER (PARTITION BY test_name ORDER BY test_value) AS rn,
    count(*) OVER (PARTITION BY test_name) AS n
  FROM latest_labs WHERE test_value IS NOT NULL
),
lab_quartiles AS (
  SELECT g.test_name, CAST(coalesce(max(r.n), 0) AS BIGINT) AS n_values,
    min(r.test_value) FILTER (WHERE r.rn >= ceil(0.25 * r.n)) AS q1,
    min(r.test_value) FILTER (WHERE r.rn >= ceil(0.75 * r.n)) AS q3
  FROM (SELECT DISTINCT test_name FROM latest_labs) g
  LEFT JOIN lab_ranked r ON g.test_name IS NOT DISTINCT FROM r.test_name
  GROUP BY g.test_name
),
lab_fences AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM lab_quartiles
)"""

_SILVER_LABS = (
    _LATEST_LABS
    + ","
    + _LAB_FENCES
    + """,
flagged_labs AS (
  SELECT l.*, CAST(CASE WHEN l.test_value < f.lower_fence OR l.test_value > f.upper_fence THEN 1 ELSE 0 END AS INTEGER) AS is_outlier,
    CASE WHEN regexp_full_match(l.test_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(l.test_date, '%Y-%m-%d')::DATE END AS parsed_date
  FROM latest_labs l LEFT JOIN lab_fences f ON l.test_name IS NOT DISTINCT FROM f.test_name
),
silver_labs AS (
  SELECT lab_id, patient_id, test_name, test_value, parsed_date AS test_date, reference_range, is_outlier,
    CASE WHEN is_outlier = 1 THEN 'outlier_detected'
         WHEN test_value < 0 THEN 'negative_value'
         WHEN parsed_date IS NULL THEN 'invalid_date' END AS data_quality_issue,
    source_file
  FROM flagged_labs
)"""
)

_SILVER_MEDICATIONS = """
latest_medications AS (
  SELECT * FROM medications
  QUALIFY row_number() OVER (PARTITION BY medication_id ORDER BY received_at DESC) = 1
),
canonical_medications AS (
  SELECT *,
    CASE WHEN regexp_matches(upper(medication_name), 'METFORMIN') THEN 'Metformin'
         WHEN regexp_matches(upper(medication_name), 'LISINOPRIL') THEN 'Lisinopril'
         WHEN regexp_matches(upper(medication_name), 'ATORVASTATIN') THEN 'Atorvastatin'
         WHEN regexp_matches(upper(medication_name), 'OMEPRAZOLE') THEN 'Omeprazole'
         WHEN regexp_matches(upper(medication_name), 'ALBUTEROL') THEN 'Albuterol'
         WHEN regexp_matches(upper(medication_name), 'ASPIRIN|ASA') THEN 'Aspirin'
         ELSE medication_name END AS canonical_name
  FROM latest_medications
),
silver_medications AS (
  SELECT medication_id, patient_id, canonical_name AS medication_name, medication_name AS medication_name_raw,
    dosage, frequency,
    CASE WHEN regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS start_date,
    CASE WHEN regexp_full_match(end_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS end_date,
    CASE WHEN canonical_name = medication_name THEN NULL ELSE 'standardized_name' END AS data_quality_issue,
    source_file
  FROM canonical_medications
)"""

_SILVER_ALL = "WITH " + ",".join([_SILVER_PATIENTS, _SILVER_DIAGNOSES, _SILVER_LABS, _SILVER_MEDICATIONS])

def _exact_mean(test: str) -> str:
    """Half-up rounded mean over ten-digit decimals, in integer arithmetic."""
    units = f"sum(CAST(CAST(CASE WHEN test_name = '{test}' THEN test_value END AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))"
    n = f"count(CASE WHEN test_name = '{test}' THEN test_value END)"
    return f"CASE WHEN {n} > 0 THEN CAST(((2 * {units} + {n} * 100000000) // (2 * {n} * 100000000)) AS DOUBLE) / 100 END"


_FEATURES = """,
dx_features AS (
  SELECT patient_id, CAST(count(*) AS BIGINT) AS num_diagnoses,
    CAST(max(CASE WHEN regexp_matches(diagnosis_code, 'E11') THEN 1 ELSE 0 END) AS INTEGER) AS has_diabetes,
    CAST(max(CASE WHEN regexp_matches(diagnosis_code, 'I10|I5') THEN 1 ELSE 0 END) AS INTEGER) AS has_heart_disease,
    CAST(max(CASE WHEN regexp_matches(diagnosis_code, 'J44') THEN 1 ELSE 0 END) AS INTEGER) AS has_copd,
    CAST(max(CASE WHEN regexp_matches(diagnosis_code, 'N18') THEN 1 ELSE 0 END) AS INTEGER) AS has_ckd,
    CAST(max(CASE WHEN regexp_matches(diagnosis_code, 'F41') THEN 1 ELSE 0 END) AS INTEGER) AS has_anxiety,
    coalesce(list_sort(list_distinct(list(diagnosis_code) FILTER (WHERE diagnosis_code IS NOT NULL))), []::VARCHAR[]) AS all_diagnosis_codes
  FROM silver_diagnoses WHERE data_quality_issue IS NULL GROUP BY patient_id
),
lab_features AS (
  SELECT patient_id, CAST(count(*) AS BIGINT) AS num_lab_tests,
    """ + _exact_mean("Hemoglobin") + """ AS avg_hemoglobin,
    """ + _exact_mean("Glucose") + """ AS avg_glucose,
    """ + _exact_mean("WBC") + """ AS avg_wbc,
    """ + _exact_mean("Creatinine") + """ AS avg_creatinine,
    """ + _exact_mean("BUN") + """ AS avg_bun
  FROM silver_labs WHERE data_quality_issue IS NULL AND is_outlier = 0 GROUP BY patient_id
),
med_features AS (
  SELECT patient_id, CAST(count(*) AS BIGINT) AS num_medications,
    CAST(max(CASE WHEN medication_name = 'Metformin' THEN 1 ELSE 0 END) AS INTEGER) AS on_metformin,
    CAST(max(CASE WHEN medication_name = 'Lisinopril' THEN 1 ELSE 0 END) AS INTEGER) AS on_ace_inhibitor,
    CAST(max(CASE WHEN medication_name = 'Atorvastatin' THEN 1 ELSE 0 END) AS INTEGER) AS on_statin
  FROM silver_medications WHERE data_quality_issue IS NULL GROUP BY patient_id
),
med_features_corrected AS (
  SELECT patient_id, CAST(count(*) AS BIGINT) AS num_medications,
    CAST(max(CASE WHEN medication_name = 'Metformin' THEN 1 ELSE 0 END) AS INTEGER) AS on_metformin,
    CAST(max(CASE WHEN medication_name = 'Lisinopril' THEN 1 ELSE 0 END) AS INTEGER) AS on_ace_inhibitor,
    CAST(max(CASE WHEN medication_name = 'Atorvastatin' THEN 1 ELSE 0 END) AS INTEGER) AS on_statin
  FROM silver_medications WHERE medication_name IS NOT NULL GROUP BY patient_id
),
gold AS (
  SELECT p.patient_key, p.original_patient_id, p.age, p.gender, p.length_of_stay,
    coalesce(d.num_diagnoses, 0) AS num_diagnoses,
    CAST(coalesce(d.has_diabetes + d.has_heart_disease + d.has_copd + d.has_ckd, 0) AS INTEGER) AS num_chronic_conditions,
    coalesce(d.has_diabetes, 0) AS has_diabetes, coalesce(d.has_heart_disease, 0) AS has_heart_disease,
    coalesce(d.has_copd, 0) AS has_copd, coalesce(d.has_ckd, 0) AS has_ckd, coalesce(d.has_anxiety, 0) AS has_anxiety,
    coalesce(m.num_medications, 0) AS num_medications, coalesce(m.on_metformin, 0) AS on_metformin,
    coalesce(m.on_ace_inhibitor, 0) AS on_ace_inhibitor, coalesce(m.on_statin, 0) AS on_statin,
    coalesce(l.num_lab_tests, 0) AS num_lab_tests,
    coalesce(l.avg_hemoglobin, 0.0) AS avg_hemoglobin, coalesce(l.avg_glucose, 0.0) AS avg_glucose,
    coalesce(l.avg_wbc, 0.0) AS avg_wbc, coalesce(l.avg_creatinine, 0.0) AS avg_creatinine,
    coalesce(l.avg_bun, 0.0) AS avg_bun, p.readmitted_30_days AS target_readmitted_30_days
  FROM silver_patients p
  LEFT JOIN dx_features d ON p.original_patient_id = d.patient_id
  LEFT JOIN med_features m ON p.original_patient_id = m.patient_id
  LEFT JOIN lab_features l ON p.original_patient_id = l.patient_id
)"""

_WITH_GOLD = _SILVER_ALL + _FEATURES


def _pct(num: str, den: str) -> str:
    return f"round(100.0 * ({num}) / nullif({den}, 0), 2)"


SILVER_DIAGNOSES_SQL = _SILVER_ALL + """
SELECT diagnosis_id, patient_id, diagnosis_code, diagnosis_code_raw, diagnosis_description, primary_diagnosis, data_quality_issue
FROM silver_diagnoses"""

SILVER_LAB_RESULTS_SQL = _SILVER_ALL + """
SELECT lab_id, patient_id, test_name, test_value, test_date, reference_range, is_outlier, data_quality_issue
FROM silver_labs"""

SILVER_MEDICATIONS_SQL = _SILVER_ALL + """
SELECT medication_id, patient_id, medication_name, medication_name_raw, dosage, frequency, start_date, end_date, data_quality_issue
FROM silver_medications"""

SILVER_PATIENTS_SQL = _SILVER_ALL + """
SELECT patient_key, original_patient_id, first_name, last_name, date_of_birth, age, gender, admission_date,
  discharge_date, length_of_stay, readmitted_30_days, is_duplicate, data_quality_issue
FROM silver_patients"""

GOLD_READMISSION_FEATURES_SQL = _WITH_GOLD + "\nSELECT * FROM gold"

PATIENT_MASTER_SQL = _SILVER_ALL + """
SELECT patient_key, original_patient_id, first_name, last_name, age, gender, admission_date, discharge_date,
  length_of_stay, readmitted_30_days AS target_readmitted_30_days
FROM silver_patients"""

DIAGNOSIS_FEATURES_SQL = _WITH_GOLD + """
SELECT patient_id, num_diagnoses, has_diabetes, has_heart_disease, has_copd, has_ckd, has_anxiety,
  CAST(has_diabetes + has_heart_disease + has_copd + has_ckd AS INTEGER) AS num_chronic_conditions, all_diagnosis_codes
FROM dx_features"""

LAB_FEATURES_SQL = _WITH_GOLD + "\nSELECT * FROM lab_features"

MEDICATION_FEATURES_SQL = _WITH_GOLD + "\nSELECT * FROM med_features"

MEDICATION_FEATURES_CORRECTED_SQL = _WITH_GOLD + "\nSELECT * FROM med_features_corrected"

GOLD_UNIQUE_PATIENT_FEATURES_SQL = _WITH_GOLD + """
SELECT g.* FROM gold g JOIN silver_patients p ON g.original_patient_id = p.original_patient_id
WHERE p.is_duplicate = 0"""

GOLD_FEATURES_BY_PATIENT_KEY_SQL = _WITH_GOLD + """,
stays AS (SELECT original_patient_id AS patient_id, patient_key FROM silver_patients),
k_dx AS (
  SELECT s.patient_key, count(*) AS num_diagnoses,
    max(CASE WHEN regexp_matches(d.diagnosis_code, 'E11') THEN 1 ELSE 0 END)
    + max(CASE WHEN regexp_matches(d.diagnosis_code, 'I10|I5') THEN 1 ELSE 0 END)
    + max(CASE WHEN regexp_matches(d.diagnosis_code, 'J44') THEN 1 ELSE 0 END)
    + max(CASE WHEN regexp_matches(d.diagnosis_code, 'N18') THEN 1 ELSE 0 END) AS num_chronic_conditions
  FROM silver_diagnoses d JOIN stays s USING (patient_id) WHERE d.data_quality_issue IS NULL GROUP BY s.patient_key
),
k_med AS (SELECT s.patient_key, count(*) AS num_medications FROM silver_medications m JOIN stays s USING (patient_id)
  WHERE m.data_quality_issue IS NULL GROUP BY s.patient_key),
k_lab AS (SELECT s.patient_key, count(*) AS num_lab_tests FROM silver_labs l JOIN stays s USING (patient_id)
  WHERE l.data_quality_issue IS NULL AND l.is_outlier = 0 GROUP BY s.patient_key),
k_rec AS (SELECT patient_key, count(*) AS n_records, min(original_patient_id) AS first_patient_id,
  max(CASE WHEN readmitted_30_days = 1 THEN 1 ELSE 0 END) AS any_readmitted FROM silver_patients GROUP BY patient_key)
SELECT r.patient_key, CAST(r.n_records AS BIGINT) AS n_records, r.first_patient_id,
  CAST(coalesce(d.num_diagnoses, 0) AS BIGINT) AS num_diagnoses,
  CAST(coalesce(m.num_medications, 0) AS BIGINT) AS num_medications,
  CAST(coalesce(l.num_lab_tests, 0) AS BIGINT) AS num_lab_tests,
  CAST(coalesce(d.num_chronic_conditions, 0) AS INTEGER) AS num_chronic_conditions,
  CAST(r.any_readmitted AS INTEGER) AS any_readmitted
FROM k_rec r LEFT JOIN k_dx d USING (patient_key) LEFT JOIN k_med m USING (patient_key) LEFT JOIN k_lab l USING (patient_key)"""

_FLAGS = ("has_diabetes", "has_heart_disease", "has_copd", "has_ckd", "has_anxiety", "on_metformin", "on_ace_inhibitor", "on_statin")

READMISSION_RATE_BY_FLAG_SQL = _WITH_GOLD + """,
labelled AS (SELECT * FROM gold WHERE target_readmitted_30_days IS NOT NULL),
combos AS (SELECT * FROM (VALUES """ + ", ".join(f"('{f}')" for f in _FLAGS) + """) t(feature), (VALUES (0), (1)) v(flag_value)),
long AS (
  SELECT f.feature, CASE f.feature """ + " ".join(f"WHEN '{f}' THEN {f}" for f in _FLAGS) + """ END AS value, target_readmitted_30_days AS t
  FROM labelled, (VALUES """ + ", ".join(f"('{f}')" for f in _FLAGS) + """) f(feature)
)
SELECT c.feature, CAST(c.flag_value AS INTEGER) AS flag_value,
  CAST(count(l.t) AS BIGINT) AS n_rows, CAST(count(l.t) FILTER (WHERE l.t = 1) AS BIGINT) AS n_readmitted,
  """ + _pct("count(l.t) FILTER (WHERE l.t = 1)", "count(l.t)") + """ AS readmission_rate_pct
FROM combos c LEFT JOIN long l ON c.feature = l.feature AND c.flag_value = l.value
GROUP BY c.feature, c.flag_value"""

READMISSION_RATE_BY_AGE_BAND_GENDER_SQL = _WITH_GOLD + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gender, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE target_readmitted_30_days = 1) AS BIGINT) AS n_readmitted,
  """ + _pct("count(*) FILTER (WHERE target_readmitted_30_days = 1)", "count(*)") + """ AS readmission_rate_pct
FROM gold WHERE target_readmitted_30_days IS NOT NULL GROUP BY 1, 2"""

GOLD_LABEL_SUMMARY_SQL = _WITH_GOLD + """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT patient_key) AS BIGINT) AS unique_patient_keys,
  24 AS n_columns, CAST(count(*) FILTER (WHERE target_readmitted_30_days = 1) AS BIGINT) AS readmitted,
  CAST(count(*) FILTER (WHERE target_readmitted_30_days = 0) AS BIGINT) AS not_readmitted,
  """ + _pct("count(*) FILTER (WHERE target_readmitted_30_days = 1)", "count(*)") + """ AS readmission_rate_pct
FROM gold"""

_NUMERIC_GOLD = (
    "patient_key", "original_patient_id", "age", "length_of_stay", "num_diagnoses", "num_chronic_conditions",
    "has_diabetes", "has_heart_disease", "has_copd", "has_ckd", "has_anxiety", "num_medications", "on_metformin",
    "on_ace_inhibitor", "on_statin", "num_lab_tests", "avg_hemoglobin", "avg_glucose", "avg_wbc", "avg_creatinine",
    "avg_bun", "target_readmitted_30_days",
)

GOLD_FEATURE_PROFILE_SQL = _WITH_GOLD + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM gold"
    for c in _NUMERIC_GOLD
)

SILVER_QUALITY_REPORT_SQL = _SILVER_ALL + """,
p AS (SELECT count(*) AS total, count(DISTINCT patient_key) AS uk, count(data_quality_issue) AS wi FROM silver_patients),
d AS (SELECT count(*) AS total, count(*) FILTER (WHERE data_quality_issue IS NULL) AS valid,
  count(*) FILTER (WHERE diagnosis_code <> diagnosis_code_raw) AS std FROM silver_diagnoses),
l AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_outlier = 1) AS outl,
  count(*) FILTER (WHERE data_quality_issue IS NULL) AS valid FROM silver_labs),
m AS (SELECT count(*) AS total, count(*) FILTER (WHERE medication_name <> medication_name_raw) AS std,
  count(*) FILTER (WHERE data_quality_issue IS NULL) AS valid FROM silver_medications)
SELECT 'patients' AS table_name, 'total' AS metric, total::DOUBLE AS value FROM p
UNION ALL SELECT 'patients', 'unique_keys', uk::DOUBLE FROM p
UNION ALL SELECT 'patients', 'duplicates', (total - uk)::DOUBLE FROM p
UNION ALL SELECT 'patients', 'duplicate_rate_pct', """ + _pct("total - uk", "total") + """ FROM p
UNION ALL SELECT 'patients', 'with_issue', wi::DOUBLE FROM p
UNION ALL SELECT 'diagnoses', 'total', total::DOUBLE FROM d
UNION ALL SELECT 'diagnoses', 'valid', valid::DOUBLE FROM d
UNION ALL SELECT 'diagnoses', 'standardized', std::DOUBLE FROM d
UNION ALL SELECT 'lab_results', 'total', total::DOUBLE FROM l
UNION ALL SELECT 'lab_results', 'outliers', outl::DOUBLE FROM l
UNION ALL SELECT 'lab_results', 'outlier_rate_pct', """ + _pct("outl", "total") + """ FROM l
UNION ALL SELECT 'lab_results', 'valid', valid::DOUBLE FROM l
UNION ALL SELECT 'medications', 'total', total::DOUBLE FROM m
UNION ALL SELECT 'medications', 'standardized', std::DOUBLE FROM m
UNION ALL SELECT 'medications', 'valid', valid::DOUBLE FROM m"""

_STACKED = """,
stacked AS (
  SELECT 'patients' AS table_name, original_patient_id AS record_id, original_patient_id AS patient_id, data_quality_issue FROM silver_patients
  UNION ALL SELECT 'diagnoses', diagnosis_id, patient_id, data_quality_issue FROM silver_diagnoses
  UNION ALL SELECT 'lab_results', lab_id, patient_id, data_quality_issue FROM silver_labs
  UNION ALL SELECT 'medications', medication_id, patient_id, data_quality_issue FROM silver_medications
)"""

QUALITY_ISSUE_BREAKDOWN_SQL = _SILVER_ALL + _STACKED + """
SELECT table_name, data_quality_issue, CAST(count(*) AS BIGINT) AS n_rows,
  round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY table_name), 2) AS pct_of_table
FROM stacked GROUP BY table_name, data_quality_issue"""

QUARANTINE_INVALID_ROWS_SQL = _SILVER_ALL + _STACKED + """
SELECT table_name, record_id, patient_id, data_quality_issue FROM stacked WHERE data_quality_issue IS NOT NULL"""

QUALITY_BY_SOURCE_FILE_SQL = _SILVER_ALL + """,
received AS (
  SELECT 'patients' AS table_name, source_file FROM patients
  UNION ALL SELECT 'diagnoses', source_file FROM diagnoses
  UNION ALL SELECT 'lab_results', source_file FROM lab_results
  UNION ALL SELECT 'medications', source_file FROM medications
),
cur AS (
  SELECT 'patients' AS table_name, source_file, data_quality_issue FROM silver_patients
  UNION ALL SELECT 'diagnoses', source_file, data_quality_issue FROM silver_diagnoses
  UNION ALL SELECT 'lab_results', source_file, data_quality_issue FROM silver_labs
  UNION ALL SELECT 'medications', source_file, data_quality_issue FROM silver_medications
),
g AS (SELECT table_name, source_file, count(*) AS rows_received FROM received GROUP BY ALL),
k AS (SELECT table_name, source_file, count(*) AS rows_current, count(data_quality_issue) AS rows_with_issue FROM cur GROUP BY ALL)
SELECT g.table_name, g.source_file, CAST(g.rows_received AS BIGINT) AS rows_received,
  CAST(coalesce(k.rows_current, 0) AS BIGINT) AS rows_current, CAST(coalesce(k.rows_with_issue, 0) AS BIGINT) AS rows_with_issue
FROM g LEFT JOIN k USING (table_name, source_file)"""

DUPLICATE_PATIENT_PAIRS_SQL = _SILVER_ALL + """
SELECT original_patient_id, min(original_patient_id) OVER (PARTITION BY patient_key) AS kept_patient_id, patient_key
FROM silver_patients QUALIFY is_duplicate = 1"""

PATIENT_FINGERPRINTS_SQL = _SILVER_ALL + """
SELECT fingerprint, min(patient_key) AS patient_key, CAST(count(*) AS BIGINT) AS n_records, min(original_patient_id) AS first_patient_id
FROM silver_patients GROUP BY fingerprint"""

# One edit in Unicode code points: equal, one deletion from the longer, or
# the same position deleted from both (DuckDB's levenshtein counts bytes).
FUZZY_DUPLICATE_PATIENTS_SQL = _SILVER_ALL + """,
pairs AS (
  SELECT a.original_patient_id AS id, b.original_patient_id AS other, upper(a.first_name) AS x, upper(b.first_name) AS y
  FROM silver_patients a JOIN silver_patients b
    ON upper(a.last_name) = upper(b.last_name) AND a.date_of_birth = b.date_of_birth
   AND b.original_patient_id < a.original_patient_id
  WHERE a.first_name IS NOT NULL AND b.first_name IS NOT NULL
),
m AS (
  SELECT id AS original_patient_id, min(other) AS matched_patient_id FROM pairs
  WHERE x = y
     OR (length(x) = length(y) AND len(list_filter(range(length(x)),
          lambda i: substring(x, 1, i) || substring(x, i + 2) = substring(y, 1, i) || substring(y, i + 2))) > 0)
     OR (length(x) = length(y) + 1 AND len(list_filter(range(length(x)), lambda i: substring(x, 1, i) || substring(x, i + 2) = y)) > 0)
     OR (length(y) = length(x) + 1 AND len(list_filter(range(length(y)), lambda i: substring(y, 1, i) || substring(y, i + 2) = x)) > 0)
  GROUP BY id
)
SELECT p.original_patient_id, m.matched_patient_id,
  CAST(CASE WHEN m.matched_patient_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_fuzzy_duplicate
FROM silver_patients p LEFT JOIN m USING (original_patient_id)"""

MEDICATION_NAME_RESOLUTION_REPORT_SQL = _SILVER_ALL + """
SELECT medication_name_raw, min(medication_name) AS medication_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(max(CASE WHEN data_quality_issue = 'standardized_name' THEN 1 ELSE 0 END) AS INTEGER) AS is_standardized
FROM silver_medications GROUP BY medication_name_raw"""

DIAGNOSIS_CODE_VARIANTS_SQL = _SILVER_ALL + """
SELECT diagnosis_code, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT diagnosis_code_raw) AS BIGINT) AS n_spellings,
  coalesce(list_sort(list_distinct(list(diagnosis_code_raw) FILTER (WHERE diagnosis_code_raw IS NOT NULL))), []::VARCHAR[]) AS spellings
FROM silver_diagnoses GROUP BY diagnosis_code"""

LAB_VALUE_SUMMARY_BY_TEST_SQL = _SILVER_ALL + """
SELECT test_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(test_value) AS BIGINT) AS n_values,
  avg(test_value) AS mean, stddev_samp(test_value) AS stddev, min(test_value) AS min_value, max(test_value) AS max_value
FROM silver_labs WHERE data_quality_issue IS NULL GROUP BY test_name"""

LAB_OUTLIER_RATE_BY_TEST_MONTH_SQL = _SILVER_ALL + """
SELECT test_name, strftime(test_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_results,
  CAST(count(*) FILTER (WHERE is_outlier = 1) AS BIGINT) AS n_outliers,
  """ + _pct("count(*) FILTER (WHERE is_outlier = 1)", "count(*)") + """ AS outlier_rate_pct
FROM silver_labs GROUP BY 1, 2"""

ADMISSIONS_BY_MONTH_SQL = _SILVER_ALL + """
SELECT strftime(admission_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_stays,
  CAST(count(DISTINCT patient_key) AS BIGINT) AS n_distinct_keys, round(avg(length_of_stay), 2) AS avg_length_of_stay,
  """ + _pct("count(*) FILTER (WHERE readmitted_30_days = 1)", "count(readmitted_30_days)") + """ AS readmission_rate_pct
FROM silver_patients GROUP BY 1"""

LENGTH_OF_STAY_BY_PRIMARY_CONDITION_SQL = _SILVER_ALL + """,
pairs AS (
  SELECT DISTINCT d.diagnosis_code, p.original_patient_id, p.length_of_stay, p.readmitted_30_days
  FROM silver_diagnoses d JOIN silver_patients p ON d.patient_id = p.original_patient_id
  WHERE d.data_quality_issue IS NULL AND d.primary_diagnosis = 1
)
SELECT diagnosis_code, CAST(count(*) AS BIGINT) AS n_stays, round(avg(length_of_stay), 2) AS avg_length_of_stay,
  """ + _pct("count(*) FILTER (WHERE readmitted_30_days = 1)", "count(readmitted_30_days)") + """ AS readmission_rate_pct
FROM pairs GROUP BY diagnosis_code"""

PRIMARY_DIAGNOSIS_CHECK_SQL = _SILVER_ALL + """,
per AS (SELECT patient_id, count(*) AS n_diagnoses, count(*) FILTER (WHERE primary_diagnosis = 1) AS n_primary
  FROM silver_diagnoses GROUP BY patient_id)
SELECT p.original_patient_id, CAST(coalesce(per.n_diagnoses, 0) AS BIGINT) AS n_diagnoses,
  CAST(coalesce(per.n_primary, 0) AS BIGINT) AS n_primary,
  CASE WHEN coalesce(per.n_primary, 0) = 0 THEN 'no_primary' ELSE 'multiple_primary' END AS problem
FROM silver_patients p LEFT JOIN per ON p.original_patient_id = per.patient_id
WHERE coalesce(per.n_primary, 0) <> 1"""

LAB_TEST_FENCES_SQL = "WITH " + _LATEST_LABS + "," + _LAB_FENCES + """
SELECT f.test_name, f.n_values, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence,
  CAST((SELECT count(*) FROM latest_labs l WHERE l.test_name IS NOT DISTINCT FROM f.test_name
     AND (l.test_value < f.lower_fence OR l.test_value > f.upper_fence)) AS BIGINT) AS n_outliers
FROM lab_fences f"""

LAB_VALUES_VS_REFERENCE_RANGE_SQL = "WITH " + _LATEST_LABS + """,
parsed AS (
  SELECT lab_id, test_value, trim(reference_range, ' ') AS t,
    regexp_full_match(trim(reference_range, ' '), '(\\d+(\\.\\d+)?)-(\\d+(\\.\\d+)?)\\s*(.*)', 's') AS ok
  FROM latest_labs
),
ranges AS (
  SELECT lab_id, test_value,
    CASE WHEN ok THEN CAST(regexp_extract(t, '^(\\d+(\\.\\d+)?)-(\\d+(\\.\\d+)?)', 1) AS DOUBLE) END AS range_low,
    CASE WHEN ok THEN CAST(regexp_extract(t, '^(\\d+(\\.\\d+)?)-(\\d+(\\.\\d+)?)', 3) AS DOUBLE) END AS range_high,
    CASE WHEN ok THEN nullif(trim(regexp_extract(t, '^(\\d+(\\.\\d+)?)-(\\d+(\\.\\d+)?)\\s*(.*)$', 5)), '') END AS unit
  FROM parsed
)
SELECT lab_id, test_value, range_low, range_high, unit,
  CASE WHEN test_value IS NULL OR range_low IS NULL OR range_high IS NULL THEN NULL
       WHEN test_value < range_low THEN 'L' WHEN test_value > range_high THEN 'H' ELSE 'N' END AS range_flag
FROM ranges"""

LATE_ARRIVING_LAB_RESULTS_SQL = "WITH " + _LATEST_LABS + """,
parsed AS (
  SELECT lab_id, patient_id, test_name, received_at,
    CASE WHEN regexp_full_match(test_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(test_date, '%Y-%m-%d')::DATE END AS test_date
  FROM latest_labs
)
SELECT lab_id, patient_id, test_name, test_date, received_at,
  (epoch_us(received_at) - epoch_us(test_date::TIMESTAMP)) / 3600000000.0 AS delay_hours
FROM parsed
WHERE test_date IS NOT NULL AND (epoch_us(received_at) - epoch_us(test_date::TIMESTAMP)) / 3600000000.0 > 72"""

MEDICATION_ALIAS_STANDARDIZE_SQL = _SILVER_ALL + """,
aliases AS (SELECT * FROM (VALUES ('METFORMIN', 'Metformin'), ('METFORMINE', 'Metformin'), ('LISINOPRIL', 'Lisinopril'),
  ('LISINOPREL', 'Lisinopril'), ('ATORVASTATIN', 'Atorvastatin'), ('ATORVASTINE', 'Atorvastatin'),
  ('OMEPRAZOLE', 'Omeprazole'), ('OMEPRAZOL', 'Omeprazole'), ('ALBUTEROL', 'Albuterol'),
  ('ALBUTEROL INHALER', 'Albuterol'), ('ASPIRIN', 'Aspirin'), ('ASA', 'Aspirin')) t(alias, canonical))
SELECT m.medication_id, m.patient_id, m.medication_name AS medication_name_raw,
  coalesce(a.canonical, m.medication_name) AS medication_name,
  CAST(CASE WHEN a.canonical IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_mapped
FROM latest_medications m LEFT JOIN aliases a ON upper(m.medication_name) = a.alias"""

ORPHAN_CHILD_RECORDS_SQL = _SILVER_ALL + """,
known AS (SELECT DISTINCT patient_id FROM patients),
kids AS (
  SELECT 'diagnoses' AS table_name, diagnosis_id AS record_id, patient_id FROM latest_diagnoses
  UNION ALL SELECT 'lab_results', lab_id, patient_id FROM latest_labs
  UNION ALL SELECT 'medications', medication_id, patient_id FROM latest_medications
)
SELECT table_name, record_id, patient_id,
  CASE WHEN patient_id IS NULL THEN 'null_patient' ELSE 'unknown_patient' END AS reason
FROM kids WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM known)"""

_DATE_COLS = (
    ("patients", "date_of_birth"),
    ("patients", "admission_date"),
    ("patients", "discharge_date"),
    ("lab_results", "test_date"),
    ("medications", "start_date"),
    ("medications", "end_date"),
)

DATE_FORMAT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CASE WHEN {c} IS NULL THEN 'null'
       WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL THEN 'us'
       ELSE 'invalid' END AS format,
  CAST(count(*) AS BIGINT) AS n_rows
FROM {t} GROUP BY ALL"""
    for t, c in _DATE_COLS
)

TOP_PATIENTS_BY_LAB_VOLUME_SQL = """
WITH ids AS (SELECT DISTINCT lab_id, patient_id FROM lab_results),
total AS (SELECT count(DISTINCT lab_id) AS n FROM lab_results),
counts AS (SELECT patient_id, count(*) AS n_labs FROM ids WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT CAST(row_number() OVER (ORDER BY n_labs DESC, patient_id) AS INTEGER) AS rank, patient_id,
  CAST(n_labs AS BIGINT) AS n_labs, round(100.0 * n_labs / (SELECT n FROM total), 2) AS share_pct
FROM counts ORDER BY n_labs DESC, patient_id LIMIT 20"""

DATASET_SUMMARY_SQL = """
WITH latest AS (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY received_at DESC) = 1),
known AS (SELECT DISTINCT patient_id FROM patients),
pr AS (SELECT count(*) AS n FROM known)
SELECT 'patients_rows' AS metric, (SELECT count(*) FROM patients)::DOUBLE AS value
UNION ALL SELECT 'diagnoses_rows', (SELECT count(*) FROM diagnoses)::DOUBLE
UNION ALL SELECT 'lab_results_rows', (SELECT count(*) FROM lab_results)::DOUBLE
UNION ALL SELECT 'medications_rows', (SELECT count(*) FROM medications)::DOUBLE
UNION ALL SELECT 'patient_records', (SELECT n FROM pr)::DOUBLE
UNION ALL SELECT 'readmission_rate_pct', (SELECT round(100.0 * count(*) FILTER (WHERE readmitted_30_days = 1) / nullif(count(readmitted_30_days), 0), 2) FROM latest)
UNION ALL SELECT 'mean_length_of_stay', (SELECT round(avg(length_of_stay), 2) FROM latest)
UNION ALL SELECT 'diagnoses_per_patient', (SELECT round(count(DISTINCT diagnosis_id) / nullif((SELECT n FROM pr), 0), 2) FROM diagnoses WHERE patient_id IN (SELECT patient_id FROM known))
UNION ALL SELECT 'labs_per_patient', (SELECT round(count(DISTINCT lab_id) / nullif((SELECT n FROM pr), 0), 2) FROM lab_results WHERE patient_id IN (SELECT patient_id FROM known))
UNION ALL SELECT 'medications_per_patient', (SELECT round(count(DISTINCT medication_id) / nullif((SELECT n FROM pr), 0), 2) FROM medications WHERE patient_id IN (SELECT patient_id FROM known))"""

RAW_ROW_DEDUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_in, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_out, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows"
    for t in ("patients", "diagnoses", "lab_results", "medications")
)

APPROX_LAB_QUARTILES_EXACT_SQL = "WITH " + _LATEST_LABS + "," + _LAB_FENCES + """
SELECT test_name, n_values, q1, q3 FROM lab_quartiles"""

LAB_TEST_NAME_VARIANTS_SQL = "WITH " + _LATEST_LABS + """
SELECT upper(trim(test_name)) AS normalized_name, test_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(CASE WHEN test_name IN ('Hemoglobin', 'Glucose', 'WBC', 'Creatinine', 'BUN') THEN 1 ELSE 0 END AS INTEGER) AS feeds_gold_mean
FROM latest_labs GROUP BY 1, 2"""

LAB_TEST_NAME_MAPPING_SQL = _WITH_GOLD.replace("SELECT * FROM lab_results", """SELECT * REPLACE (CASE
    WHEN upper(trim(test_name)) IN ('HEMOGLOBIN', 'HGB') THEN 'Hemoglobin'
    WHEN upper(trim(test_name)) IN ('GLUCOSE', 'GLUCOSE, FASTING') THEN 'Glucose'
    WHEN upper(trim(test_name)) IN ('WBC', 'WBC COUNT', 'W.B.C.') THEN 'WBC'
    WHEN upper(trim(test_name)) IN ('CREATININE', 'CREAT') THEN 'Creatinine'
    WHEN upper(trim(test_name)) IN ('BUN', 'UREA NITROGEN') THEN 'BUN'
    WHEN upper(trim(test_name)) = 'SODIUM' THEN 'Sodium'
    WHEN upper(trim(test_name)) IN ('POTASSIUM', 'K+') THEN 'Potassium'
    WHEN upper(trim(test_name)) IN ('HBA1C', 'HEMOGLOBIN A1C') THEN 'HbA1c'
    ELSE test_name END AS test_name) FROM lab_results""") + "\nSELECT * FROM lab_features"

PATIENT_RECORD_CORRECTIONS_SQL = """
WITH msgs AS (SELECT DISTINCT * FROM patients),
seq AS (
  SELECT patient_id, lag(received_at) OVER w AS old_received_at, received_at AS new_received_at,
    lag(CAST(first_name AS VARCHAR)) OVER w AS old_first_name, CAST(first_name AS VARCHAR) AS new_first_name,
    lag(CAST(last_name AS VARCHAR)) OVER w AS old_last_name, CAST(last_name AS VARCHAR) AS new_last_name,
    lag(CAST(date_of_birth AS VARCHAR)) OVER w AS old_date_of_birth, CAST(date_of_birth AS VARCHAR) AS new_date_of_birth,
    lag(CAST(age AS VARCHAR)) OVER w AS old_age, CAST(age AS VARCHAR) AS new_age,
    lag(CAST(gender AS VARCHAR)) OVER w AS old_gender, CAST(gender AS VARCHAR) AS new_gender,
    lag(CAST(admission_date AS VARCHAR)) OVER w AS old_admission_date, CAST(admission_date AS VARCHAR) AS new_admission_date,
    lag(CAST(discharge_date AS VARCHAR)) OVER w AS old_discharge_date, CAST(discharge_date AS VARCHAR) AS new_discharge_date,
    lag(CAST(length_of_stay AS VARCHAR)) OVER w AS old_length_of_stay, CAST(length_of_stay AS VARCHAR) AS new_length_of_stay,
    lag(CAST(readmitted_30_days AS VARCHAR)) OVER w AS old_readmitted_30_days, CAST(readmitted_30_days AS VARCHAR) AS new_readmitted_30_days,
    row_number() OVER w AS rn
  FROM msgs WINDOW w AS (PARTITION BY patient_id ORDER BY received_at, first_name NULLS FIRST, last_name NULLS FIRST, date_of_birth NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, length_of_stay NULLS FIRST, readmitted_30_days NULLS FIRST, source_file NULLS FIRST)
),
pairs AS (SELECT * FROM seq WHERE rn > 1),
diffs AS (
  SELECT patient_id, 'first_name' AS column_name, old_received_at, new_received_at, old_first_name AS old_value, new_first_name AS new_value FROM pairs WHERE old_first_name IS DISTINCT FROM new_first_name
  UNION ALL SELECT patient_id, 'last_name' AS column_name, old_received_at, new_received_at, old_last_name AS old_value, new_last_name AS new_value FROM pairs WHERE old_last_name IS DISTINCT FROM new_last_name
  UNION ALL SELECT patient_id, 'date_of_birth' AS column_name, old_received_at, new_received_at, old_date_of_birth AS old_value, new_date_of_birth AS new_value FROM pairs WHERE old_date_of_birth IS DISTINCT FROM new_date_of_birth
  UNION ALL SELECT patient_id, 'age' AS column_name, old_received_at, new_received_at, old_age AS old_value, new_age AS new_value FROM pairs WHERE old_age IS DISTINCT FROM new_age
  UNION ALL SELECT patient_id, 'gender' AS column_name, old_received_at, new_received_at, old_gender AS old_value, new_gender AS new_value FROM pairs WHERE old_gender IS DISTINCT FROM new_gender
  UNION ALL SELECT patient_id, 'admission_date' AS column_name, old_received_at, new_received_at, old_admission_date AS old_value, new_admission_date AS new_value FROM pairs WHERE old_admission_date IS DISTINCT FROM new_admission_date
  UNION ALL SELECT patient_id, 'discharge_date' AS column_name, old_received_at, new_received_at, old_discharge_date AS old_value, new_discharge_date AS new_value FROM pairs WHERE old_discharge_date IS DISTINCT FROM new_discharge_date
  UNION ALL SELECT patient_id, 'length_of_stay' AS column_name, old_received_at, new_received_at, old_length_of_stay AS old_value, new_length_of_stay AS new_value FROM pairs WHERE old_length_of_stay IS DISTINCT FROM new_length_of_stay
  UNION ALL SELECT patient_id, 'readmitted_30_days' AS column_name, old_received_at, new_received_at, old_readmitted_30_days AS old_value, new_readmitted_30_days AS new_value FROM pairs WHERE old_readmitted_30_days IS DISTINCT FROM new_readmitted_30_days
)
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
FROM diffs"""

READMISSIONS_FROM_STAYS_SQL = _SILVER_ALL + """,
next_stays AS (
  SELECT p.original_patient_id, min_by(n.original_patient_id, (n.admission_date, n.original_patient_id)) AS next_patient_id,
    min(n.admission_date) AS next_start
  FROM silver_patients p JOIN silver_patients n
    ON p.patient_key = n.patient_key AND n.admission_date > p.discharge_date AND n.original_patient_id <> p.original_patient_id
  GROUP BY p.original_patient_id
),
dated AS (
  SELECT p.original_patient_id, p.patient_key, p.discharge_date, n.next_patient_id,
    CAST(n.next_start - p.discharge_date AS INTEGER) AS days_to_next,
    CASE WHEN p.discharge_date IS NULL THEN NULL WHEN n.next_start - p.discharge_date <= 30 THEN 1 ELSE 0 END AS readmitted_by_dates,
    p.readmitted_30_days
  FROM silver_patients p LEFT JOIN next_stays n USING (original_patient_id)
)
SELECT *, CAST(readmitted_by_dates = readmitted_30_days AS INTEGER) AS label_agrees FROM dated"""

CARE_EPISODES_SQL = _SILVER_ALL + """,
stays AS (SELECT * FROM silver_patients WHERE discharge_date >= admission_date),
opened AS (
  SELECT *, CASE WHEN admission_date <= max(discharge_date) OVER (PARTITION BY patient_key ORDER BY admission_date, original_patient_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 THEN 0 ELSE 1 END AS opens
  FROM stays
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY patient_key ORDER BY admission_date, original_patient_id ROWS UNBOUNDED PRECEDING) AS episode_no FROM opened
),
episodes AS (
  SELECT patient_key, CAST(episode_no AS BIGINT) AS episode_no, min(admission_date) AS start_date, max(discharge_date) AS end_date,
    count(*) AS n_records, min(original_patient_id) AS first_patient_id
  FROM numbered GROUP BY ALL
),
followed AS (
  SELECT *, CAST(lead(start_date) OVER (PARTITION BY patient_key ORDER BY episode_no) - end_date AS INTEGER) AS days_to_next FROM episodes
)
SELECT *, CASE WHEN days_to_next <= 30 THEN 1 ELSE 0 END AS readmitted_within_30_days FROM followed"""

PATIENT_TIMELINE_SQL = _SILVER_ALL + """,
events AS (
  SELECT patient_key, admission_date AS event_date, 1 AS place, 'admission' AS event_type, original_patient_id, original_patient_id AS record_id,
    NULL AS detail, NULL::DOUBLE AS test_value FROM silver_patients
  UNION ALL SELECT patient_key, discharge_date, 6, 'discharge', original_patient_id, original_patient_id, NULL, NULL FROM silver_patients
  UNION ALL SELECT patient_key, admission_date, 2, 'diagnosis', original_patient_id, diagnosis_id, diagnosis_code, NULL
    FROM silver_patients JOIN silver_diagnoses ON patient_id = original_patient_id
  UNION ALL SELECT patient_key, test_date, 4, 'lab', original_patient_id, lab_id, test_name, test_value
    FROM silver_patients JOIN silver_labs ON patient_id = original_patient_id
  UNION ALL SELECT patient_key, start_date, 3, 'medication_start', original_patient_id, medication_id, medication_name, NULL
    FROM silver_patients JOIN silver_medications ON patient_id = original_patient_id
  UNION ALL SELECT patient_key, end_date, 5, 'medication_end', original_patient_id, medication_id, medication_name, NULL
    FROM silver_patients JOIN silver_medications ON patient_id = original_patient_id
)
SELECT patient_key, row_number() OVER (PARTITION BY patient_key ORDER BY event_date, place, record_id) AS event_no,
  event_date, event_type, original_patient_id, record_id, detail, test_value
FROM events WHERE event_date IS NOT NULL"""

DRUGS_AT_LAB_READING_SQL = _SILVER_ALL + """,
prescriptions AS (
  SELECT patient_key, medication_name, start_date, end_date FROM silver_medications JOIN silver_patients ON patient_id = original_patient_id
  WHERE start_date IS NOT NULL AND medication_name IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
)
SELECT * EXCLUDE (since), CAST(test_date - since AS INTEGER) AS days_since_start FROM (
  SELECT lab_id, p.patient_key, test_name, test_date, test_value, medication_name, count(medication_name) AS n_prescriptions, min(start_date) AS since
  FROM silver_labs l JOIN silver_patients p ON l.patient_id = p.original_patient_id
  LEFT JOIN prescriptions d ON d.patient_key = p.patient_key AND test_date >= start_date AND (end_date IS NULL OR test_date <= end_date)
  WHERE test_date IS NOT NULL GROUP BY ALL
)"""

GOLD_FEATURE_DRIFT_SQL = _WITH_GOLD + """,
admitted AS (
  SELECT g.*, CASE WHEN year(p.admission_date) = 2023 THEN 'baseline' ELSE strftime(p.admission_date, '%Y-%m') END AS month
  FROM gold g JOIN silver_patients p USING (original_patient_id) WHERE year(p.admission_date) >= 2023
),
long AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, month, CAST({c} AS DOUBLE) AS v FROM admitted" for c in _NUMERIC_GOLD if c not in ("patient_key", "original_patient_id", "target_readmitted_30_days")
) + """
),
sizes AS (SELECT feature, month, count(v) AS n FROM long GROUP BY ALL),
grid AS (
  SELECT m.feature, m.month, coalesce(b.n, 0) AS n_baseline, m.n AS n_month
  FROM sizes m LEFT JOIN sizes b ON b.feature = m.feature AND b.month = 'baseline' WHERE m.month <> 'baseline'
),
steps AS (
  SELECT g.feature, g.month, l.v, sum(CASE WHEN l.month = 'baseline' THEN 1 ELSE 0 END) AS b, sum(CASE WHEN l.month = 'baseline' THEN 0 ELSE 1 END) AS m
  FROM grid g JOIN long l ON l.feature = g.feature AND l.month IN ('baseline', g.month) WHERE l.v IS NOT NULL GROUP BY ALL
),
running AS (
  SELECT feature, month, sum(b) OVER w AS b, sum(m) OVER w AS m FROM steps WINDOW w AS (PARTITION BY feature, month ORDER BY v)
)
SELECT feature, month, n_baseline, n_month,
  max(CASE WHEN n_baseline > 0 AND n_month > 0 THEN abs(b / n_baseline - m / n_month) END) AS ks_distance
FROM grid LEFT JOIN running USING (feature, month) GROUP BY ALL"""

PATIENTS_SHARED_BETWEEN_MONTHS_SQL = _SILVER_ALL + """,
persons AS (SELECT DISTINCT strftime(admission_date, '%Y-%m') AS month, patient_key FROM silver_patients WHERE admission_date IS NOT NULL),
sizes AS (SELECT month, count(*) AS n FROM persons GROUP BY month),
shared AS (SELECT a.month AS month_a, b.month AS month_b, count(*) AS n FROM persons a JOIN persons b USING (patient_key) WHERE a.month < b.month GROUP BY ALL)
SELECT a.month AS month_a, b.month AS month_b, a.n AS n_a, b.n AS n_b, coalesce(s.n, 0) AS n_both
FROM sizes a JOIN sizes b ON a.month < b.month LEFT JOIN shared s ON s.month_a = a.month AND s.month_b = b.month"""

QUERIES: dict[str, str] = {
    "silver_diagnoses": SILVER_DIAGNOSES_SQL,
    "silver_lab_results": SILVER_LAB_RESULTS_SQL,
    "silver_medications": SILVER_MEDICATIONS_SQL,
    "silver_patients": SILVER_PATIENTS_SQL,
    "gold_readmission_features": GOLD_READMISSION_FEATURES_SQL,
    "patient_master": PATIENT_MASTER_SQL,
    "diagnosis_features": DIAGNOSIS_FEATURES_SQL,
    "lab_features": LAB_FEATURES_SQL,
    "lab_test_name_mapping": LAB_TEST_NAME_MAPPING_SQL,
    "medication_features": MEDICATION_FEATURES_SQL,
    "medication_features_corrected": MEDICATION_FEATURES_CORRECTED_SQL,
    "gold_unique_patient_features": GOLD_UNIQUE_PATIENT_FEATURES_SQL,
    "gold_features_by_patient_key": GOLD_FEATURES_BY_PATIENT_KEY_SQL,
    "readmission_rate_by_flag": READMISSION_RATE_BY_FLAG_SQL,
    "readmission_rate_by_age_band_gender": READMISSION_RATE_BY_AGE_BAND_GENDER_SQL,
    "gold_label_summary": GOLD_LABEL_SUMMARY_SQL,
    "gold_feature_profile": GOLD_FEATURE_PROFILE_SQL,
    "silver_quality_report": SILVER_QUALITY_REPORT_SQL,
    "quality_issue_breakdown": QUALITY_ISSUE_BREAKDOWN_SQL,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS_SQL,
    "quality_by_source_file": QUALITY_BY_SOURCE_FILE_SQL,
    "duplicate_patient_pairs": DUPLICATE_PATIENT_PAIRS_SQL,
    "patient_fingerprints": PATIENT_FINGERPRINTS_SQL,
    "fuzzy_duplicate_patients": FUZZY_DUPLICATE_PATIENTS_SQL,
    "medication_name_resolution_report": MEDICATION_NAME_RESOLUTION_REPORT_SQL,
    "diagnosis_code_variants": DIAGNOSIS_CODE_VARIANTS_SQL,
    "lab_value_summary_by_test": LAB_VALUE_SUMMARY_BY_TEST_SQL,
    "lab_outlier_rate_by_test_month": LAB_OUTLIER_RATE_BY_TEST_MONTH_SQL,
    "admissions_by_month": ADMISSIONS_BY_MONTH_SQL,
    "length_of_stay_by_primary_condition": LENGTH_OF_STAY_BY_PRIMARY_CONDITION_SQL,
    "primary_diagnosis_check": PRIMARY_DIAGNOSIS_CHECK_SQL,
    "lab_test_fences": LAB_TEST_FENCES_SQL,
    "lab_values_vs_reference_range": LAB_VALUES_VS_REFERENCE_RANGE_SQL,
    "late_arriving_lab_results": LATE_ARRIVING_LAB_RESULTS_SQL,
    "medication_alias_standardize": MEDICATION_ALIAS_STANDARDIZE_SQL,
    "orphan_child_records": ORPHAN_CHILD_RECORDS_SQL,
    "date_format_audit": DATE_FORMAT_AUDIT_SQL,
    "top_patients_by_lab_volume": TOP_PATIENTS_BY_LAB_VOLUME_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "raw_row_dedup": RAW_ROW_DEDUP_SQL,
    "lab_test_name_variants": LAB_TEST_NAME_VARIANTS_SQL,
    "patient_record_corrections": PATIENT_RECORD_CORRECTIONS_SQL,
    "readmissions_from_stays": READMISSIONS_FROM_STAYS_SQL,
    "care_episodes": CARE_EPISODES_SQL,
    "patient_timeline": PATIENT_TIMELINE_SQL,
    "drugs_at_lab_reading": DRUGS_AT_LAB_READING_SQL,
    "gold_feature_drift": GOLD_FEATURE_DRIFT_SQL,
    "patients_shared_between_months": PATIENTS_SHARED_BETWEEN_MONTHS_SQL,
}
