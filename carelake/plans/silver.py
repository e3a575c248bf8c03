"""Silver layer: latest message per record, parsed dates, labelled quality
issues, identity keys, duplicate flags, clean codes and drug names, and lab
outlier flags.  Rows are labelled, never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake import rules
from carelake.context import RunContext
from carelake.functions.dates import parse_birth_date, parse_date
from carelake.functions.text import canonicalize, fingerprint, normalize_code
from carelake.operators.identity import flag_duplicates, identity_keys
from carelake.operators.latest import latest_per_key
from carelake.operators.outliers import flag_iqr_outliers, iqr_fences, quartiles
from carelake.operators.quality import first_failed_rule, flag_rewritten
from carelake.operators.spread import spread_by_key, tasks_for_table
from carelake.schemas import FEED_KEYS, FEED_SCHEMAS, SILVER_PATIENTS_COLUMNS, column_names


def _feed_columns(df: DataFrame, name: str) -> DataFrame:
    """Only the delivered feed columns (bronze adds load metadata)."""
    return df.select(*column_names(FEED_SCHEMAS[name]))


# Feeds whose repeated ids are promised to be identical copies; for the
# others, ties on arrival time are broken by the message content.
COPY_FEEDS = ("diagnoses", "lab_results", "medications")


def by_record(stored: DataFrame, name: str) -> DataFrame:
    """The stored rows of a feed, those of a record in one of many small tasks.

    Every silver table starts from these, so that finding the latest message of
    each record takes no more memory per task over a larger feed.
    """
    return spread_by_key(stored, FEED_KEYS[name])


def current_messages(df: DataFrame, name: str) -> DataFrame:
    """One row per record id: the message with the latest ``received_at``."""
    tie_break = "any" if name in COPY_FEEDS else "columns"
    return latest_per_key(_feed_columns(df, name), [FEED_KEYS[name]], "received_at", tie_break)


def patient_rules() -> list[tuple[str, object]]:
    return [
        (rules.NULL_FIRST_NAME, F.col("first_name").isNull()),
        (rules.NULL_LAST_NAME, F.col("last_name").isNull()),
        (rules.INVALID_AGE, (F.col("age") < rules.MIN_AGE) | (F.col("age") > rules.MAX_AGE)),
        (rules.NULL_ADMISSION_DATE, F.col("admission_date").isNull()),
        (rules.INVALID_LOS, F.col("length_of_stay") <= 0),
    ]


def parsed_patients(bronze: DataFrame) -> DataFrame:
    """Current patient messages with parsed dates, the first failed rule and
    the identity fingerprint (no keys yet)."""
    current = current_messages(bronze, "patients")
    parsed = current.select(
        F.col("patient_id").alias("original_patient_id"),
        "first_name",
        "last_name",
        parse_birth_date("date_of_birth").alias("date_of_birth"),
        "age",
        "gender",
        parse_date("admission_date").alias("admission_date"),
        parse_date("discharge_date").alias("discharge_date"),
        "length_of_stay",
        "readmitted_30_days",
        "source_file",
    )
    return parsed.withColumns(
        {
            "data_quality_issue": first_failed_rule(patient_rules()),
            "fingerprint": fingerprint("first_name", "last_name", "date_of_birth"),
        }
    )


def silver_patients_with_keys(bronze: DataFrame, ctx: RunContext) -> tuple[DataFrame, DataFrame]:
    """Silver patients plus the identity key table it was numbered from.

    The record-to-fingerprint map is materialised once, so the key table and
    the records it is joined back to agree even where two messages of a
    record tie on arrival time.  The join back is on the record id, which is
    unique, so a fingerprint shared by a large share of all records cannot
    skew it.  The duplicate flag comes from the key table's lowest id, so no
    window over a fingerprint group is needed.
    """
    parsed = parsed_patients(bronze)
    prints = ctx.materialize(parsed.select("original_patient_id", "fingerprint"), "fingerprints")
    tasks = tasks_for_table(prints)
    keys = identity_keys(prints, "fingerprint", "original_patient_id", partial(ctx.materialize, tasks=tasks))
    # Keys are looked up in hash tables of a few keys each, so the records need no sort.
    keys_by_print = keys.repartition(tasks, "fingerprint").hint("shuffle_hash")
    keyed = prints.repartition(tasks, "fingerprint").join(keys_by_print, "fingerprint")
    joined = parsed.drop("fingerprint").join(keyed, "original_patient_id")
    joined = flag_duplicates(joined, "original_patient_id", "first_patient_id")
    silver = joined.withColumn("processed_date", ctx.run_time_col())
    return silver, keys


def silver_patients(bronze: DataFrame, ctx: RunContext, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    silver, _ = silver_patients_with_keys(bronze, ctx)
    return silver.select(*SILVER_PATIENTS_COLUMNS, *extra_columns)


def silver_diagnoses(bronze: DataFrame, ctx: RunContext, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Clean codes beside the raw code; empty codes and missing descriptions
    labelled.  A narrow projection: no shuffle beyond the latest-message step."""
    current = current_messages(bronze, "diagnoses")
    clean = current.withColumns(
        {"diagnosis_code_raw": F.col("diagnosis_code"), "diagnosis_code": normalize_code("diagnosis_code")}
    )
    issue = first_failed_rule(
        [
            (rules.EMPTY_CODE, F.col("diagnosis_code") == F.lit("")),
            (rules.NULL_DESCRIPTION, F.col("diagnosis_description").isNull()),
        ]
    )
    return clean.select(
        "diagnosis_id",
        "patient_id",
        "diagnosis_code",
        "diagnosis_code_raw",
        "diagnosis_description",
        "primary_diagnosis",
        issue.alias("data_quality_issue"),
        ctx.run_time_col().alias("processed_date"),
        *extra_columns,
    )


def lab_issue() -> object:
    return first_failed_rule(
        [
            (rules.OUTLIER_DETECTED, F.col("is_outlier") == 1),
            (rules.NEGATIVE_VALUE, F.col("test_value") < 0),
            (rules.INVALID_DATE, F.col("test_date").isNull()),
        ]
    )


def lab_fences(current_labs: DataFrame, ctx: RunContext, method: str = "exact") -> DataFrame:
    """Per exact test name (NULL is one group): quartiles and 1.5-IQR fences, stored."""
    q = quartiles(current_labs, "test_name", "test_value", method=method, materialize=ctx.materialize)
    return ctx.materialize(iqr_fences(q, rules.IQR_FENCE_FACTOR), "fences")


def canonical_test_name(name: str) -> Column:
    """The canonical name of a listed spelling, whatever its case and outer
    spaces; other names and NULL stay as they are."""
    spellings = [F.lit(x) for test, known in rules.LAB_TEST_SPELLINGS.items() for s in known for x in (s, test)]
    return F.coalesce(F.try_element_at(F.create_map(*spellings), F.upper(F.trim(name))), F.col(name))


def silver_lab_results(
    bronze: DataFrame,
    ctx: RunContext,
    method: str = "exact",
    extra_columns: tuple[str, ...] = (),
    fences: DataFrame | None = None,
    map_names: bool = False,
) -> DataFrame:
    """Outlier flags against per-test fences, parsed test dates, first failed rule.

    With ``map_names`` all spellings of a test share one name and so their
    fences and means; the name as delivered stays in ``test_name_raw``.
    """
    current = current_messages(bronze, "lab_results")
    if map_names:
        current = current.withColumns({"test_name": canonical_test_name("test_name"), "test_name_raw": F.col("test_name")})
        extra_columns = ("test_name_raw", *extra_columns)
    if fences is None:
        fences = lab_fences(current, ctx, method)
    flagged = flag_iqr_outliers(current, "test_name", "test_value", fences)
    flagged = flagged.withColumn("test_date", parse_date("test_date"))
    return flagged.select(
        "lab_id",
        "patient_id",
        "test_name",
        "test_value",
        "test_date",
        "reference_range",
        "is_outlier",
        lab_issue().alias("data_quality_issue"),
        ctx.run_time_col().alias("processed_date"),
        *extra_columns,
    )


def clean_medications(current: DataFrame) -> DataFrame:
    """Canonical names, parsed dates and rewrite labels for current messages."""
    return current.select(
        "medication_id",
        "patient_id",
        canonicalize("medication_name", rules.DRUG_PATTERNS).alias("medication_name"),
        F.col("medication_name").alias("medication_name_raw"),
        "dosage",
        "frequency",
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        *[c for c in current.columns if c in ("source_file", "received_at")],
    ).withColumn(
        "data_quality_issue", flag_rewritten("medication_name_raw", "medication_name", rules.STANDARDIZED_NAME)
    )


SILVER_MEDICATIONS_COLUMNS = (
    "medication_id",
    "patient_id",
    "medication_name",
    "medication_name_raw",
    "dosage",
    "frequency",
    "start_date",
    "end_date",
    "data_quality_issue",
    "processed_date",
)


def silver_medications(bronze: DataFrame, ctx: RunContext, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Drug names canonicalised by pattern; every rewritten name labelled."""
    current = current_messages(bronze, "medications")
    return clean_medications(current).withColumn("processed_date", ctx.run_time_col()).select(
        *SILVER_MEDICATIONS_COLUMNS, *extra_columns
    )
