"""Runnable jobs: each takes a Spark session and a feed folder (holding
``patients``, ``diagnoses``, ``lab_results`` and ``medications``) and returns
the job's result as a DataFrame.

Jobs that store tables write them under a fresh run folder below the
session's storage root (see ``carelake.context``).  Reports that only read
silver or gold rows build those rows in the same plan instead of storing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.operators.history import consecutive_changes, version_intervals
from carelake.operators.identity import connected_components
from carelake.operators.spread import tasks_for, tasks_for_table
from carelake.plans import gold, monitoring, persons, reports
from carelake.plans import model as model_plans
from carelake.plans.bronze import bronze_ingest
from carelake.plans.layers import SilverTables, silver_from_feeds
from carelake.plans.pipeline import GOLD_FEATURES_TABLE, GOLD_METRICS_TABLE, run_pipeline, write_silver
from carelake.plans.silver import by_record, current_messages, lab_fences
from carelake.plans.silver import silver_lab_results as clean_lab_results
from carelake.schemas import FEEDS, PATIENT_RECORD_COLUMNS
from carelake.sources.feeds import read_feed, read_feeds
from carelake.sources.tables import table_merge_schema, table_overwrite, table_scan
from carelake.sources.csv import export_csv, read_exported_csv
from carelake.schemas import GOLD_FEATURES_DDL
from carelake.plans.layers import build_silver


def _ctx(spark: SparkSession, name: str) -> RunContext:
    return RunContext.for_session(spark, name)


def _silver(spark: SparkSession, feed_dir: str, name: str, **kw) -> tuple[RunContext, SilverTables]:
    ctx = _ctx(spark, name)
    return ctx, silver_from_feeds(spark, feed_dir, ctx, **kw)


def _gold(spark: SparkSession, feed_dir: str, name: str, **kw) -> tuple[RunContext, DataFrame, DataFrame]:
    """The run, its silver patients as stored and the gold features."""
    ctx, s = _silver(spark, feed_dir, name)
    patients = ctx.materialize(s.patients, "patients")
    g = gold.gold_features(patients, s.diagnoses, s.lab_results, s.medications, ctx, tasks=tasks_for_table(patients), **kw)
    return ctx, patients, g


# ------------------------------------------------------------------ bronze


def _bronze_job(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    ctx = _ctx(spark, f"bronze-{name}")
    table, _ = bronze_ingest(spark, feed_dir, name, ctx)
    return table


def bronze_patients_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze patients: the feed unchanged plus load time and raw-load marker."""
    return _bronze_job(spark, feed_dir, "patients")


def bronze_diagnoses_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze diagnoses: the feed unchanged plus load time."""
    return _bronze_job(spark, feed_dir, "diagnoses")


def bronze_lab_results_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze lab results: the feed unchanged plus load time."""
    return _bronze_job(spark, feed_dir, "lab_results")


def bronze_medications_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze medications: the feed unchanged plus load time."""
    return _bronze_job(spark, feed_dir, "medications")


def bronze_schema_evolution_write(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store one projection of the patients feed, then replace it with a
    projection of other columns; the stored table keeps both column sets."""
    ctx = _ctx(spark, "schema-evolution")
    path = ctx.path("bronze", "patients")
    patients = read_feed(spark, feed_dir, "patients")
    table_overwrite(patients.select("patient_id", "first_name", "gender", "source_file"), path, label="first write")
    table_merge_schema(spark, patients.select("patient_id", "last_name", "gender", "received_at"), path, label="second write")
    return table_scan(spark, path)


# ------------------------------------------------------------------ silver


def _silver_job(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Ingest one feed to bronze, build its silver table from the stored
    bronze table and store it."""
    ctx = _ctx(spark, f"silver-{name}")
    bronze_table, _ = bronze_ingest(spark, feed_dir, name, ctx)
    write_silver(ctx, {name: bronze_table}, tables=(name,))
    return table_scan(spark, ctx.path("silver", name))


def silver_patients(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored silver patients, built from stored bronze."""
    return _silver_job(spark, feed_dir, "patients")


def silver_diagnoses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored silver diagnoses, built from stored bronze."""
    return _silver_job(spark, feed_dir, "diagnoses")


def silver_lab_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored silver lab results, built from stored bronze."""
    return _silver_job(spark, feed_dir, "lab_results")


def silver_medications(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored silver medications, built from stored bronze."""
    return _silver_job(spark, feed_dir, "medications")


# -------------------------------------------------------------------- gold


def full_refresh_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild all ten layer tables; one row per table with its row count."""
    return run_pipeline(spark, feed_dir, _ctx(spark, "full-refresh")).summary()


def gold_readmission_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored gold feature table after a full refresh."""
    result = run_pipeline(spark, feed_dir, _ctx(spark, "gold"))
    return result.table("gold", GOLD_FEATURES_TABLE)


def gold_quality_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored seven-row quality metrics table."""
    ctx, s = _silver(spark, feed_dir, "gold-metrics")
    path = ctx.path("gold", GOLD_METRICS_TABLE)
    table_overwrite(gold.quality_metrics(s.patients, s.diagnoses, s.lab_results, s.medications, ctx), path, label=path)
    return table_scan(spark, path)


def patient_master(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "patient-master")
    return gold.patient_master(s.patients)


def diagnosis_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "diagnosis-features")
    return gold.diagnosis_features(s.diagnoses)


def lab_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "lab-features")
    return gold.lab_features(s.lab_results)


def lab_test_name_mapping(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lab features in which every known spelling of a test counts."""
    ctx = _ctx(spark, "lab-names")
    labs = clean_lab_results(by_record(read_feed(spark, feed_dir, "lab_results"), "lab_results"), ctx, map_names=True)
    return gold.lab_features(ctx.materialize(labs, "lab_results"))


def medication_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "medication-features")
    return gold.medication_features(s.medications)


def medication_features_corrected(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "medication-features")
    return gold.medication_features(s.medications, count_standardized=True)


def gold_unique_patient_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, patients, g = _gold(spark, feed_dir, "gold-unique")
    return gold.gold_unique_patient_features(g, patients)


def gold_features_by_patient_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "gold-by-key")
    return gold.gold_features_by_patient_key(s.patients, s.diagnoses, s.lab_results, s.medications)


def readmission_rate_by_flag(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, _, g = _gold(spark, feed_dir, "rate-by-flag")
    return reports.readmission_rate_by_flag(g)


def readmission_rate_by_age_band_gender(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, _, g = _gold(spark, feed_dir, "rate-by-age")
    return reports.readmission_rate_by_age_band_gender(g)


def gold_label_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, _, g = _gold(spark, feed_dir, "label-summary")
    return reports.gold_label_summary(g)


def gold_feature_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, _, g = _gold(spark, feed_dir, "feature-profile")
    return reports.gold_feature_profile(g)


def csv_export(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the gold feature table as CSV with a header; read it back."""
    ctx, _, g = _gold(spark, feed_dir, "csv-export")
    path = ctx.path("export", GOLD_FEATURES_TABLE)
    export_csv(g, path)
    return read_exported_csv(spark, path, GOLD_FEATURES_DDL)


# ----------------------------------------------------------- silver reports


def silver_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "quality-report")
    return reports.silver_quality_report(s.patients, s.diagnoses, s.lab_results, s.medications)


def quality_issue_breakdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "issue-breakdown")
    return reports.quality_issue_breakdown(s.patients, s.diagnoses, s.lab_results, s.medications)


def quarantine_invalid_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the quarantine table and clean copies of the silver tables."""
    ctx, s = _silver(spark, feed_dir, "quarantine")
    path = ctx.path("quarantine", "invalid_rows")
    stored = {name: ctx.materialize(df, name) for name, df in s.as_dict().items()}
    table_overwrite(reports.quarantine_rows(*stored.values()), path, label=path)
    for name, df in stored.items():
        table_overwrite(df.filter(F.col("data_quality_issue").isNull()), ctx.path("clean", name), label=f"clean/{name}")
    return table_scan(spark, path)


def quality_by_source_file(spark: SparkSession, feed_dir: str) -> DataFrame:
    ctx = _ctx(spark, "by-source-file")
    raw = read_feeds(spark, feed_dir)
    s = build_silver(raw, ctx, with_source_file=True)
    return reports.quality_by_source_file(raw, s.as_dict())


def duplicate_patient_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "duplicate-pairs")
    return reports.duplicate_patient_pairs(s.patients, s.identity_keys)


def patient_fingerprints(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "fingerprints")
    return s.identity_keys.select(
        "fingerprint", F.col("patient_key").cast("int"), F.col("n_records").cast("long"), F.col("first_patient_id").cast("long")
    )


def fuzzy_duplicate_patients(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "fuzzy-duplicates")
    return reports.fuzzy_duplicate_patients(s.patients)


def patient_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Connected identity clusters, stored keyed by original_patient_id."""
    ctx, s = _silver(spark, feed_dir, "identity-clusters")
    edges = reports.identity_cluster_edges(s.patients, s.identity_keys)
    labels = connected_components(s.patients, edges, "original_patient_id", ctx.materialize)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    clusters = labels.join(sizes, "cluster_id").select(
        F.col("original_patient_id").cast("long"), F.col("cluster_id").cast("long"), F.col("cluster_size").cast("long")
    )
    path = ctx.path("identity", "clusters")
    table_overwrite(clusters, path, label=path)
    return table_scan(spark, path)


def medication_name_resolution_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "name-resolution")
    return reports.medication_name_resolution(s.medications)


def diagnosis_code_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "code-variants")
    return reports.diagnosis_code_variants(s.diagnoses)


def lab_value_summary_by_test(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "lab-summary")
    return reports.lab_value_summary_by_test(s.lab_results)


def lab_outlier_rate_by_test_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "outlier-rate")
    return reports.lab_outlier_rate_by_test_month(s.lab_results)


def admissions_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "admissions")
    return reports.admissions_by_month(s.patients)


def length_of_stay_by_primary_condition(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "los-by-condition")
    return reports.length_of_stay_by_primary_condition(s.patients, s.diagnoses)


def primary_diagnosis_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    _, s = _silver(spark, feed_dir, "primary-check")
    return reports.primary_diagnosis_check(s.patients, s.diagnoses)


def lab_test_fences(spark: SparkSession, feed_dir: str) -> DataFrame:
    ctx = _ctx(spark, "lab-fences")
    labs = _current(spark, feed_dir, "lab_results")
    q = lab_fences(labs, ctx, "exact").select("test_name", "n_values", "q1", "q3")
    return reports.lab_test_fences(labs, q)


# --------------------------------------------------------------- raw reports


def _current(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return current_messages(by_record(read_feed(spark, feed_dir, name), name), name)


def lab_values_vs_reference_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.lab_values_vs_reference_range(_current(spark, feed_dir, "lab_results"))


def late_arriving_lab_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.late_arriving_lab_results(_current(spark, feed_dir, "lab_results"))


def approx_lab_quartiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_lab_quartiles(_current(spark, feed_dir, "lab_results"))


def approx_lab_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_lab_percentiles(_current(spark, feed_dir, "lab_results"))


def approx_lab_outlier_flags(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_lab_outlier_flags(_current(spark, feed_dir, "lab_results"))


def approx_unique_patients(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_unique_patients(read_feed(spark, feed_dir, "patients"))


def medication_alias_standardize(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.medication_alias_standardize(_current(spark, feed_dir, "medications"))


def orphan_child_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.orphan_child_records(read_feeds(spark, feed_dir))


def raw_column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile every raw column and store the profile under this load."""
    ctx = _ctx(spark, "column-profile")
    profile = reports.raw_column_profile(read_feeds(spark, feed_dir)).withColumn("profiled_at", ctx.run_time_col())
    path = ctx.path("profiles", "raw_column_profile")
    table_overwrite(profile, path, label=path)
    return table_scan(spark, path).drop("profiled_at")


def date_format_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.date_format_audit(read_feeds(spark, feed_dir))


def top_patients_by_lab_volume(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.top_patients_by_lab_volume(read_feed(spark, feed_dir, "lab_results"))


def dataset_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.dataset_summary(read_feeds(spark, feed_dir))


def raw_row_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write a deduplicated copy of each feed and report the copies removed."""
    ctx = _ctx(spark, "row-dedup")
    rows = []
    for name in FEEDS:
        copies = reports.raw_row_copies(read_feed(spark, feed_dir, name))
        m = _write_dedup(copies, ctx.path("dedup", name), name)
        rows.append((name, int(m["rows_in"] or 0), int(m["rows"])))
    df = spark.createDataFrame(rows, "table_name STRING, rows_in BIGINT, rows_out BIGINT")
    return df.withColumn("repeated_rows", F.col("rows_in") - F.col("rows_out"))


def _write_dedup(copies: DataFrame, path: str, name: str) -> dict:
    """Store the distinct rows; the input row count is observed on the way."""
    obs = Observation(f"dedup-{name}")
    observed = copies.observe(obs, F.count(F.lit(1)).alias("rows"), F.sum("_copies").alias("rows_in"))
    observed.drop("_copies").write.mode("overwrite").parquet(path)
    return dict(obs.get)


def patient_record_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    patients = read_feed(spark, feed_dir, "patients")
    return consecutive_changes(patients, "patient_id", "received_at", PATIENT_RECORD_COLUMNS[1:])


def patient_history_scd2(spark: SparkSession, feed_dir: str) -> DataFrame:
    patients = read_feed(spark, feed_dir, "patients")
    return version_intervals(patients, "patient_id", "received_at", PATIENT_RECORD_COLUMNS)


# ------------------------------------------------------------------- model


def _trained(spark: SparkSession, feed_dir: str, name: str):
    ctx, _, g = _gold(spark, feed_dir, name)
    g = ctx.materialize(g, "gold")
    model = model_plans.train_readmission_model(g, ctx.path("models", "readmission"))
    return ctx, g, model


def readmission_model_train(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fit the readmission model on training rows, save it, and report its
    held-out quality."""
    _, g, model = _trained(spark, feed_dir, "model-train")
    return model_plans.evaluate(g, model)


def readmission_risk_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score every gold row with the saved model; store the scores."""
    ctx, g, _ = _trained(spark, feed_dir, "risk-scores")
    model = model_plans.load_readmission_model(ctx.path("models", "readmission"))
    path = ctx.path("gold", "readmission_risk_scores")
    table_overwrite(model_plans.risk_scores(g, model).drop(model_plans.TARGET), path, label=path)
    return table_scan(spark, path)


def readmission_feature_importance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predictors ranked by their contribution to the fitted model."""
    _, _, model = _trained(spark, feed_dir, "feature-importance")
    return model_plans.feature_importance(model, spark)


def lab_test_name_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw lab test spellings per normalised name over the current lab rows."""
    return reports.lab_test_name_variants(_current(spark, feed_dir, "lab_results"))


# ------------------------------------------------------- persons over time


def readmissions_from_stays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each stay's next stay and a check of the delivered readmission label."""
    _, s = _silver(spark, feed_dir, "next-stays")
    return persons.readmissions_from_stays(s.patients)


def care_episodes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stays that overlap or follow within a day, as one episode each."""
    _, s = _silver(spark, feed_dir, "care-episodes")
    return persons.care_episodes(s.patients)


def patient_timeline(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every dated event of each person in order of time."""
    ctx, s = _silver(spark, feed_dir, "timeline")
    patients = ctx.materialize(s.patients, "patients")
    # Stays and prescriptions have two events each.
    events = s.rows_delivered("patients", "diagnoses", "lab_results", "medications", "patients", "medications")
    return persons.patient_timeline(patients, s.diagnoses, s.lab_results, s.medications, ctx.materialize, tasks_for(events))


def drugs_at_lab_reading(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drugs a person was taking on the day of each lab reading."""
    ctx, s = _silver(spark, feed_dir, "drugs-at-reading")
    tasks = tasks_for(s.rows_delivered("lab_results"))
    return persons.drugs_at_lab_reading(ctx.materialize(s.patients, "patients"), s.lab_results, s.medications, tasks)


def gold_feature_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distance of each month's gold features from those of the baseline year."""
    ctx, patients, g = _gold(spark, feed_dir, "feature-drift")
    return monitoring.gold_feature_drift(g, patients, ctx)


def lab_fences_by_arrival_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lab fences as they stood after each day of arrivals: all days but the
    newest are loaded first, then the newest is added to the stored sketches."""
    ctx = _ctx(spark, "lab-fence-history")
    labs = read_feed(spark, feed_dir, "lab_results")
    newest = F.lit(labs.agg(F.to_date(F.max("received_at"))).first()[0])
    history = monitoring.LabFenceHistory(ctx, ctx.path("gold", "lab_fence_sketches"))
    history.add(labs.filter(F.to_date("received_at") < newest))
    history.add(labs.filter(F.to_date("received_at") == newest))
    return history.fences()


def patients_shared_between_months(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Persons admitted in both of any two months, from stored monthly sketches."""
    ctx, s = _silver(spark, feed_dir, "shared-patients")
    path = ctx.path("gold", "monthly_persons")
    table_overwrite(monitoring.monthly_person_sketches(s.patients), path, label=path)
    return monitoring.patients_shared_between_months(table_scan(spark, path))


def frequent_diagnosis_sets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Diagnoses that often occur together in one stay."""
    ctx, s = _silver(spark, feed_dir, "diagnosis-sets")
    return monitoring.frequent_diagnosis_sets(s.patients, s.diagnoses, ctx)
