"""Reports over the raw feeds and the silver and gold tables.

Every report is one or a few aggregates over whole tables; none collects
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import rules
from carelake.functions.dates import classify_date_format, parse_birth_date, parse_date
from carelake.functions.numeric import pct, round_half_up
from carelake.functions.text import alias_lookup, fingerprint
from carelake.operators.features import code_set
from carelake.operators.identity import lowest_lower_match, one_edit_candidates
from carelake.operators.latest import latest_per_key
from carelake.operators.outliers import approx_percentiles, iqr_fences, outside_fences
from carelake.operators.profiling import column_profile, describe_numeric, metric_rows
from carelake.plans.gold import CONDITION_FLAG_NAMES, DRUG_FLAG_NAMES
from carelake.plans.silver import current_messages, lab_issue
from carelake.schemas import FEED_KEYS, GOLD_FEATURE_COLUMNS

FLAG_FEATURES = (*CONDITION_FLAG_NAMES, *DRUG_FLAG_NAMES)


# ---------------------------------------------------------------- gold reports


def readmission_rate_by_flag(gold: DataFrame) -> DataFrame:
    """Readmission rate of labelled gold rows with and without each flag;
    16 rows, an empty combination giving 0 rows and a NULL rate."""
    labelled = gold.filter(F.col("target_readmitted_30_days").isNotNull())
    readmitted = F.col("target_readmitted_30_days") == 1
    aggs = []
    for f in FLAG_FEATURES:
        for v in (0, 1):
            aggs.append(F.count_if(F.col(f) == v).alias(f"n_{f}_{v}"))
            aggs.append(F.count_if((F.col(f) == v) & readmitted).alias(f"r_{f}_{v}"))
    wide = labelled.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(v).alias("flag_value"),
            F.col(f"n_{f}_{v}").cast("long").alias("n_rows"),
            F.col(f"r_{f}_{v}").cast("long").alias("n_readmitted"),
        )
        for f in FLAG_FEATURES
        for v in (0, 1)
    ]
    return (
        wide.select(F.explode(F.array(*entries)).alias("_e"))
        .select("_e.*")
        .withColumn("readmission_rate_pct", pct("n_readmitted", "n_rows"))
    )


def readmission_rate_by_age_band_gender(gold: DataFrame) -> DataFrame:
    """Readmission rate by ten-year age band and gender as recorded."""
    labelled = gold.filter(F.col("target_readmitted_30_days").isNotNull())
    band = (F.floor(F.col("age") / F.lit(10)) * 10).cast("int")
    return (
        labelled.groupBy(band.alias("age_band"), F.col("gender"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("target_readmitted_30_days") == 1).alias("n_readmitted"),
        )
        .withColumn("readmission_rate_pct", pct("n_readmitted", "n_rows"))
    )


def gold_label_summary(gold: DataFrame) -> DataFrame:
    """Rows, unique keys, column count, class counts and readmission rate."""
    return gold.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("patient_key").alias("unique_patient_keys"),
        F.count_if(F.col("target_readmitted_30_days") == 1).alias("readmitted"),
        F.count_if(F.col("target_readmitted_30_days") == 0).alias("not_readmitted"),
    ).select(
        F.col("total_rows").cast("long"),
        F.col("unique_patient_keys").cast("long"),
        F.lit(len(gold.columns)).cast("int").alias("n_columns"),
        F.col("readmitted").cast("long"),
        F.col("not_readmitted").cast("long"),
        pct("readmitted", "total_rows").alias("readmission_rate_pct"),
    )


def gold_feature_profile(gold: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, max of every numeric gold column."""
    numeric = [c for c in GOLD_FEATURE_COLUMNS if c not in ("gender", "feature_generation_date")]
    return describe_numeric(gold, numeric)


# -------------------------------------------------------------- silver reports


def silver_quality_report(patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, meds: DataFrame) -> DataFrame:
    """Fifteen (table_name, metric, value) rows, one aggregate per table."""
    issue = F.col("data_quality_issue")
    p = patients.agg(
        F.count(F.lit(1)).alias("total"), F.count_distinct("patient_key").alias("unique_keys"), F.count_if(issue.isNotNull()).alias("with_issue")
    ).select(
        F.col("total").cast("double"),
        F.col("unique_keys").cast("double"),
        (F.col("total") - F.col("unique_keys")).cast("double").alias("duplicates"),
        pct(F.col("total") - F.col("unique_keys"), "total").alias("duplicate_rate_pct"),
        F.col("with_issue").cast("double"),
    )
    d = diagnoses.agg(
        F.count(F.lit(1)).cast("double").alias("total"),
        F.count_if(issue.isNull()).cast("double").alias("valid"),
        F.count_if(F.col("diagnosis_code") != F.col("diagnosis_code_raw")).cast("double").alias("standardized"),
    ).select("total", "valid", "standardized")
    lab = labs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_outlier") == 1).alias("outliers"),
        F.count_if(issue.isNull()).alias("valid"),
    ).select(
        F.col("total").cast("double"),
        F.col("outliers").cast("double"),
        pct("outliers", "total").alias("outlier_rate_pct"),
        F.col("valid").cast("double"),
    )
    m = meds.agg(
        F.count(F.lit(1)).cast("double").alias("total"),
        F.count_if(F.col("medication_name") != F.col("medication_name_raw")).cast("double").alias("standardized"),
        F.count_if(issue.isNull()).cast("double").alias("valid"),
    ).select("total", "standardized", "valid")
    parts = [
        metric_rows(p, p.columns).withColumn("table_name", F.lit("patients")),
        metric_rows(d, d.columns).withColumn("table_name", F.lit("diagnoses")),
        metric_rows(lab, lab.columns).withColumn("table_name", F.lit("lab_results")),
        metric_rows(m, m.columns).withColumn("table_name", F.lit("medications")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "metric", F.col("value").cast("double"))


def _stack_issues(patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, meds: DataFrame, cols: list[str]) -> DataFrame:
    frames = [
        ("patients", patients.withColumn("record_id", F.col("original_patient_id")).withColumn("patient_id", F.col("original_patient_id"))),
        ("diagnoses", diagnoses.withColumn("record_id", F.col("diagnosis_id"))),
        ("lab_results", labs.withColumn("record_id", F.col("lab_id"))),
        ("medications", meds.withColumn("record_id", F.col("medication_id"))),
    ]
    out = None
    for name, df in frames:
        part = df.select(F.lit(name).alias("table_name"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def quality_issue_breakdown(patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, meds: DataFrame) -> DataFrame:
    """Rows per (table, issue) including the clean group, with its share."""
    stacked = _stack_issues(patients, diagnoses, labs, meds, ["data_quality_issue"])
    counts = stacked.groupBy("table_name", "data_quality_issue").agg(F.count(F.lit(1)).alias("n_rows"))
    table_total = F.sum("n_rows").over(Window.partitionBy("table_name"))
    return counts.withColumn("pct_of_table", pct(F.col("n_rows"), table_total))


def quarantine_rows(patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, meds: DataFrame) -> DataFrame:
    """Every silver row with a quality issue, with its table and record id."""
    stacked = _stack_issues(
        patients, diagnoses, labs, meds, ["record_id", "patient_id", "data_quality_issue"]
    )
    return stacked.filter(F.col("data_quality_issue").isNotNull()).select(
        "table_name", F.col("record_id").cast("long"), F.col("patient_id").cast("long"), "data_quality_issue"
    )


def quality_by_source_file(
    raw: dict[str, DataFrame], silver_with_source: dict[str, DataFrame]
) -> DataFrame:
    """Per delivery file: rows received, rows that are current silver rows,
    and how many of those carry an issue."""
    received = None
    current = None
    for name in ("patients", "diagnoses", "lab_results", "medications"):
        r = raw[name].select(F.lit(name).alias("table_name"), "source_file")
        received = r if received is None else received.unionByName(r)
        s = silver_with_source[name].select(F.lit(name).alias("table_name"), "source_file", "data_quality_issue")
        current = s if current is None else current.unionByName(s)
    got = received.groupBy("table_name", "source_file").agg(F.count(F.lit(1)).alias("rows_received"))
    kept = current.groupBy("table_name", "source_file").agg(
        F.count(F.lit(1)).alias("rows_current"), F.count_if(F.col("data_quality_issue").isNotNull()).alias("rows_with_issue")
    )
    return (
        got.join(kept, ["table_name", "source_file"], "left")
        .select(
            "table_name",
            "source_file",
            F.col("rows_received").cast("long"),
            F.coalesce(F.col("rows_current"), F.lit(0)).cast("long").alias("rows_current"),
            F.coalesce(F.col("rows_with_issue"), F.lit(0)).cast("long").alias("rows_with_issue"),
        )
    )


def duplicate_patient_pairs(patients: DataFrame, identity_keys: DataFrame) -> DataFrame:
    """Each duplicate stay record with the record kept as its original."""
    return (
        patients.filter(F.col("is_duplicate") == 1)
        .select("original_patient_id", "patient_key")
        .join(identity_keys.select("patient_key", F.col("first_patient_id").alias("kept_patient_id")), "patient_key")
        .select("original_patient_id", F.col("kept_patient_id").cast("long"), F.col("patient_key").cast("int"))
    )


def fuzzy_name_candidates(patients: DataFrame) -> DataFrame:
    """(original_patient_id, candidate_id) of one-edit first-name matches on
    equal upper-cased surname and birth date."""
    prepared = patients.select(
        "original_patient_id",
        F.upper("last_name").alias("_last"),
        F.col("date_of_birth").alias("_dob"),
        F.upper("first_name").alias("_first"),
    )
    return one_edit_candidates(prepared, "original_patient_id", ["_last", "_dob"], "_first")


def fuzzy_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Per silver row, the lowest lower id it matches, and the flag."""
    best = lowest_lower_match(fuzzy_name_candidates(patients), "original_patient_id")
    return (
        patients.select("original_patient_id")
        .join(best, "original_patient_id", "left")
        .select(
            "original_patient_id",
            F.col("matched_patient_id").cast("long"),
            F.when(F.col("matched_patient_id").isNotNull(), 1).otherwise(0).cast("int").alias("is_fuzzy_duplicate"),
        )
    )


def identity_cluster_edges(patients: DataFrame, identity_keys: DataFrame) -> DataFrame:
    """Star-shaped edges: each record to its fingerprint's first record and
    to the lowest id of each one-edit match group it belongs to."""
    by_key = patients.join(identity_keys.select("patient_key", "first_patient_id"), "patient_key").select(
        F.col("original_patient_id").alias("src"), F.col("first_patient_id").alias("dst")
    )
    fuzzy = fuzzy_name_candidates(patients).select(F.col("original_patient_id").alias("src"), F.col("candidate_id").alias("dst"))
    return by_key.unionByName(fuzzy)


def medication_name_resolution(meds: DataFrame) -> DataFrame:
    """Per raw spelling: canonical result, rows, and whether it was flagged."""
    return meds.groupBy("medication_name_raw").agg(
        F.min("medication_name").alias("medication_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(F.col("data_quality_issue") == rules.STANDARDIZED_NAME, 1).otherwise(0)).cast("int").alias("is_standardized"),
    )


def diagnosis_code_variants(diagnoses: DataFrame) -> DataFrame:
    """Per clean code: rows, distinct raw spellings and their sorted list."""
    return diagnoses.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("diagnosis_code_raw").alias("n_spellings"),
        code_set("diagnosis_code_raw", "spellings"),
    ).select("diagnosis_code", F.col("n_rows").cast("long"), F.col("n_spellings").cast("long"), "spellings")


def lab_value_summary_by_test(labs: DataFrame) -> DataFrame:
    """Distribution of valid readings per exact test name."""
    return (
        labs.filter(F.col("data_quality_issue").isNull())
        .groupBy("test_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("test_value").alias("n_values"),
            F.avg("test_value").alias("mean"),
            F.stddev_samp("test_value").alias("stddev"),
            F.min("test_value").alias("min_value"),
            F.max("test_value").alias("max_value"),
        )
    )


def lab_outlier_rate_by_test_month(labs: DataFrame) -> DataFrame:
    """Monthly readings and outliers per exact test name."""
    month = F.date_format("test_date", "yyyy-MM")
    return (
        labs.groupBy("test_name", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n_results"), F.count_if(F.col("is_outlier") == 1).alias("n_outliers"))
        .withColumn("outlier_rate_pct", pct("n_outliers", "n_results"))
    )


def admissions_by_month(patients: DataFrame) -> DataFrame:
    """Monthly stays, identities, mean stay and readmission rate."""
    month = F.date_format("admission_date", "yyyy-MM")
    return patients.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count_distinct("patient_key").alias("n_distinct_keys"),
        round_half_up(F.avg("length_of_stay")).alias("avg_length_of_stay"),
        pct(F.count_if(F.col("readmitted_30_days") == 1), F.count("readmitted_30_days")).alias("readmission_rate_pct"),
    )


def length_of_stay_by_primary_condition(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Stays, mean stay and readmission rate per clean primary code."""
    primary = diagnoses.filter(F.col("data_quality_issue").isNull() & (F.col("primary_diagnosis") == 1)).select(
        "diagnosis_code", "patient_id"
    )
    stays = patients.select(
        F.col("original_patient_id").alias("patient_id"), "length_of_stay", "readmitted_30_days"
    )
    pairs = primary.join(stays, "patient_id").dropDuplicates(["diagnosis_code", "patient_id"])
    return pairs.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("n_stays"),
        round_half_up(F.avg("length_of_stay")).alias("avg_length_of_stay"),
        pct(F.count_if(F.col("readmitted_30_days") == 1), F.count("readmitted_30_days")).alias("readmission_rate_pct"),
    )


def primary_diagnosis_check(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Stay records with no primary diagnosis or more than one."""
    per_stay = diagnoses.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_diagnoses"), F.count_if(F.col("primary_diagnosis") == 1).alias("n_primary")
    )
    joined = patients.select("original_patient_id").join(
        per_stay, F.col("original_patient_id") == F.col("patient_id"), "left"
    )
    n_primary = F.coalesce(F.col("n_primary"), F.lit(0)).cast("long")
    return joined.select(
        "original_patient_id",
        F.coalesce(F.col("n_diagnoses"), F.lit(0)).cast("long").alias("n_diagnoses"),
        n_primary.alias("n_primary"),
    ).filter(F.col("n_primary") != 1).withColumn(
        "problem", F.when(F.col("n_primary") == 0, F.lit("no_primary")).otherwise(F.lit("multiple_primary"))
    )


# ----------------------------------------------------------------- raw reports


def current_child(raw: DataFrame, name: str) -> DataFrame:
    return latest_per_key(raw, [FEED_KEYS[name]], "received_at")


def orphan_child_records(raw: dict[str, DataFrame]) -> DataFrame:
    """Current child rows whose patient reference is NULL or unknown."""
    known = raw["patients"].select("patient_id").distinct()
    out = None
    for name in ("diagnoses", "lab_results", "medications"):
        cur = current_child(raw[name].select(FEED_KEYS[name], "patient_id", "received_at"), name)
        nulls = cur.filter(F.col("patient_id").isNull()).withColumn("reason", F.lit("null_patient"))
        unknown = (
            cur.filter(F.col("patient_id").isNotNull())
            .join(known, "patient_id", "left_anti")
            .withColumn("reason", F.lit("unknown_patient"))
        )
        part = nulls.unionByName(unknown).select(
            F.lit(name).alias("table_name"), F.col(FEED_KEYS[name]).alias("record_id"), "patient_id", "reason"
        )
        out = part if out is None else out.unionByName(part)
    return out


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in ("patients", "diagnoses", "lab_results", "medications"):
        part = column_profile(raw[name], name)
        out = part if out is None else out.unionByName(part)
    return out


DATE_COLUMNS = (
    ("patients", "date_of_birth"),
    ("patients", "admission_date"),
    ("patients", "discharge_date"),
    ("lab_results", "test_date"),
    ("medications", "start_date"),
    ("medications", "end_date"),
)


def date_format_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """How each raw date column is written: iso, us, invalid or null."""
    out = None
    for table, column in DATE_COLUMNS:
        part = raw[table].select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), classify_date_format(column).alias("format")
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name", "column_name", "format").agg(F.count(F.lit(1)).alias("n_rows"))


def top_patients_by_lab_volume(labs_raw: DataFrame, k: int = 20) -> DataFrame:
    """The k stay records with most lab results and their share of all
    results; a top-k report, so the limit is the feature.  Rows repeating a
    lab_id are copies, so a hash ``distinct`` on (lab_id, patient_id) leaves
    one row per result."""
    per_id = labs_raw.select("lab_id", "patient_id").distinct()
    total = per_id.agg(F.count_distinct("lab_id").alias("_total"))
    counts = per_id.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_labs"))
    top = counts.orderBy(F.col("n_labs").desc(), F.col("patient_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_labs").desc(), F.col("patient_id").asc())))
    return ranked.crossJoin(total).select(
        F.col("rank").cast("int"),
        "patient_id",
        F.col("n_labs").cast("long"),
        pct("n_labs", "_total").alias("share_pct"),
    )


def dataset_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """Row counts, distinct records, readmission rate, mean stay and child
    rows per patient record, as (metric, value) rows."""
    patients = raw["patients"]
    ids = patients.select("patient_id").distinct()
    latest = current_messages(patients, "patients")
    p = latest.agg(
        F.count(F.lit(1)).alias("patient_records"),
        pct(F.count_if(F.col("readmitted_30_days") == 1), F.count("readmitted_30_days")).alias("readmission_rate_pct"),
        round_half_up(F.avg("length_of_stay")).alias("mean_length_of_stay"),
    )
    wide = p.crossJoin(patients.agg(F.count(F.lit(1)).alias("patients_rows")))
    for name, label in (("diagnoses", "diagnoses"), ("lab_results", "labs"), ("medications", "medications")):
        df = raw[name]
        key = FEED_KEYS[name]
        rows = df.agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        linked = (
            df.select(key, "patient_id").join(ids, "patient_id", "left_semi").agg(F.count_distinct(key).alias(f"_{label}"))
        )
        wide = wide.crossJoin(rows).crossJoin(linked)
    wide = wide.select(
        F.col("patients_rows").cast("double"),
        F.col("diagnoses_rows").cast("double"),
        F.col("lab_results_rows").cast("double"),
        F.col("medications_rows").cast("double"),
        F.col("patient_records").cast("double"),
        F.col("readmission_rate_pct").cast("double"),
        F.col("mean_length_of_stay").cast("double"),
        round_half_up(F.try_divide(F.col("_diagnoses").cast("double"), F.col("patient_records"))).alias("diagnoses_per_patient"),
        round_half_up(F.try_divide(F.col("_labs").cast("double"), F.col("patient_records"))).alias("labs_per_patient"),
        round_half_up(F.try_divide(F.col("_medications").cast("double"), F.col("patient_records"))).alias("medications_per_patient"),
    )
    return metric_rows(wide, wide.columns).select("metric", F.col("value").cast("double"))


def raw_row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of a feed with the number of copies each had."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def lab_values_vs_reference_range(labs: DataFrame) -> DataFrame:
    """Parse '<low>-<high> <unit>' reference ranges and mark each reading
    'L', 'N' or 'H' against them."""
    text = F.trim(F.col("reference_range"))
    pattern = r"^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)\s*(.*)$"
    ok = text.rlike(pattern)
    low = F.when(ok, F.regexp_extract(text, pattern, 1).try_cast("double"))
    high = F.when(ok, F.regexp_extract(text, pattern, 2).try_cast("double"))
    unit_text = F.trim(F.regexp_extract(text, pattern, 3))
    unit = F.when(ok & (unit_text != ""), unit_text)
    out = labs.select("lab_id", "test_value", low.alias("range_low"), high.alias("range_high"), unit.alias("unit"))
    v = F.col("test_value")
    flag = (
        F.when(v.isNull() | F.col("range_low").isNull() | F.col("range_high").isNull(), F.lit(None).cast("string"))
        .when(v < F.col("range_low"), F.lit("L"))
        .when(v > F.col("range_high"), F.lit("H"))
        .otherwise(F.lit("N"))
    )
    return out.withColumn("range_flag", flag)


def late_arriving_lab_results(labs: DataFrame, max_delay_hours: float = 72.0) -> DataFrame:
    """Readings that arrived more than ``max_delay_hours`` after the start
    (midnight UTC) of their test day."""
    parsed = labs.withColumn("test_date", parse_date("test_date")).filter(F.col("test_date").isNotNull())
    day_start_micros = F.unix_date("test_date").cast("long") * F.lit(86_400_000_000)
    delay = (F.unix_micros("received_at") - day_start_micros).cast("double") / F.lit(3_600_000_000.0)
    return parsed.withColumn("delay_hours", delay).filter(F.col("delay_hours") > max_delay_hours).select(
        "lab_id", "patient_id", "test_name", "test_date", "received_at", "delay_hours"
    )


def medication_alias_standardize(meds: DataFrame) -> DataFrame:
    """Exact-lookup canonicalisation of known misspellings."""
    looked = alias_lookup("medication_name", rules.DRUG_ALIASES)
    return meds.select(
        "medication_id",
        "patient_id",
        F.col("medication_name").alias("medication_name_raw"),
        F.coalesce(looked, F.col("medication_name")).alias("medication_name"),
        F.when(looked.isNotNull(), 1).otherwise(0).cast("int").alias("is_mapped"),
    )


def approx_unique_patients(patients_raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct stay records and identities."""
    current = latest_per_key(
        patients_raw.select("patient_id", "first_name", "last_name", "date_of_birth", "received_at"), ["patient_id"]
    )
    fp = fingerprint("first_name", "last_name", parse_birth_date("date_of_birth"))
    records = patients_raw.agg(F.approx_count_distinct("patient_id", rsd).alias("approx_patient_records"))
    identities = current.agg(F.approx_count_distinct(fp, rsd).alias("approx_identities"))
    return records.crossJoin(identities).select(
        F.col("approx_patient_records").cast("long"), F.col("approx_identities").cast("long")
    )


def approx_lab_quartiles(labs: DataFrame) -> DataFrame:
    return approx_percentiles(labs, "test_name", "test_value", [0.25, 0.75], ["q1", "q3"])


def approx_lab_percentiles(labs: DataFrame) -> DataFrame:
    return approx_percentiles(labs, "test_name", "test_value", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_lab_outlier_flags(labs: DataFrame) -> DataFrame:
    """Outlier flags from approximate per-test quartiles, with the silver
    rule order for the issue label."""
    fences = iqr_fences(approx_lab_quartiles(labs))
    f = fences.select(F.col("test_name").alias("_g"), F.col("lower_fence").alias("_lo"), F.col("upper_fence").alias("_hi"))
    joined = labs.join(f, F.col("test_name").eqNullSafe(F.col("_g")), "left")
    flagged = joined.withColumn("is_outlier", outside_fences(F.col("test_value"), F.col("_lo"), F.col("_hi"))).withColumn(
        "test_date", parse_date("test_date")
    )
    return flagged.select("lab_id", "test_name", "test_value", "is_outlier", lab_issue().alias("data_quality_issue"))


def lab_test_fences(labs: DataFrame, quartile_table: DataFrame) -> DataFrame:
    """Quartiles, IQR, fences and the number of readings outside them."""
    fences = iqr_fences(quartile_table)
    counted = labs.filter(F.col("test_value").isNotNull()).groupBy("test_name", "test_value").agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    f = fences.select(F.col("test_name").alias("_g"), "lower_fence", "upper_fence")
    outliers = (
        counted.join(f, F.col("test_name").eqNullSafe(F.col("_g")))
        .groupBy("_g")
        .agg(F.sum(F.when(outside_fences(F.col("test_value"), F.col("lower_fence"), F.col("upper_fence")) == 1, F.col("_cnt")).otherwise(0)).alias("n_outliers"))
    )
    return fences.join(outliers, F.col("test_name").eqNullSafe(F.col("_g")), "left").select(
        "test_name",
        "n_values",
        "q1",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers"),
    )


def lab_test_name_variants(labs: DataFrame) -> DataFrame:
    """Raw test-name spellings grouped by their trimmed, upper-cased form,
    with row counts and whether the spelling is one of the exact names the
    gold means use; shows readings that the exact-name means leave out."""
    exact = [name for _, name in rules.LAB_MEANS]
    return (
        labs.groupBy(F.upper(F.trim(F.col("test_name"))).alias("normalized_name"), F.col("test_name"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("feeds_gold_mean", F.when(F.col("test_name").isin(exact), 1).otherwise(0).cast("int"))
    )
