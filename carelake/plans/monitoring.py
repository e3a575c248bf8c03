"""Reports that watch the tables over time, most of them from stored summaries
that new rows are added to: feature drift, lab fences by day, patients shared
between months, and sets of diagnoses that occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake import rules
from carelake.context import RunContext
from carelake.functions.text import fingerprint
from carelake.operators.drift import ks_distances
from carelake.operators.outliers import iqr_fences
from carelake.operators.profiling import numeric_columns
from carelake.sources.tables import path_exists

BASELINE_YEAR = 2023

#: Size of a lab sketch: ranks are off by about 0.2 % of the readings.
KLL_SIZE = 2000

#: Two to this power persons are counted exactly in a month; beyond, within about 0.05 %.
THETA_LOG_SIZE = 22


def gold_feature_drift(gold: DataFrame, patients: DataFrame, ctx: RunContext, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Distance of each month's features from those of the baseline year."""
    features = [c for c in numeric_columns(gold) if c not in ("patient_key", "original_patient_id", "target_readmitted_30_days")]
    admitted = patients.select("original_patient_id", "admission_date").filter(F.year("admission_date") >= baseline_year)
    month = F.when(F.year("admission_date") == baseline_year, "baseline").otherwise(F.date_format("admission_date", "yyyy-MM"))
    rows = gold.join(admitted, "original_patient_id").withColumn("month", month)
    return ks_distances(rows, "month", "baseline", features, ctx.materialize).withColumnRenamed("n_group", "n_month")


class LabFenceHistory:
    """Outlier fences per lab test and arrival day, kept in a table of sketches.

    For every day on which values of a test arrived, the table holds a mergeable sketch of all
    its values so far.  ``add`` reads the rows of new days and each test's newest
    sketch, never older readings, and leaves stored days as they are.
    Days must be added in order and whole; days that are stored already are skipped,
    so a repeated or resumed run changes nothing.
    """

    def __init__(self, ctx: RunContext, path: str):
        self.ctx, self.path = ctx, path

    def stored(self) -> DataFrame | None:
        return self.ctx.spark.read.parquet(self.path) if path_exists(self.ctx.spark, self.path) else None

    def add(self, lab_results: DataFrame) -> None:
        """Add days; rows equal in ``lab_id`` are copies and count once."""
        day = F.to_date("received_at")
        rows = lab_results.select("lab_id", "test_name", "test_value", day.alias("arrival_date")).filter("test_value IS NOT NULL")
        stored = self.stored()
        newest = None
        if stored is not None:
            last_day = stored.agg(F.max("arrival_date")).first()[0]
            rows = rows.filter(F.col("arrival_date") > F.lit(last_day))
            by_day = Window.partitionBy("test_name").orderBy(F.desc("arrival_date"))
            newest = stored.withColumn("_n", F.row_number().over(by_day)).filter("_n = 1").drop("_n").withColumn("_new", F.lit(False))
        readings = rows.groupBy("lab_id").agg(*[F.min_by(c, "arrival_date").alias(c) for c in ("test_name", "test_value")], F.min("arrival_date").alias("arrival_date"))
        days = readings.groupBy("test_name", "arrival_date").agg(
            F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("test_value", F.lit(KLL_SIZE)).alias("sketch")
        ).withColumn("_new", F.lit(True))
        all_days = days if newest is None else days.unionByName(newest)
        so_far = Window.partitionBy("test_name").orderBy("arrival_date")  # a row per day and test
        merged = all_days.withColumns(
            {"n_values": F.sum("n_values").over(so_far), "sketch": F.kll_merge_agg_double("sketch", F.lit(KLL_SIZE)).over(so_far)}
        )
        # Stored before it is appended, as the plan reads the table it goes to.
        self.ctx.materialize(merged.filter("_new").drop("_new"), "fence-days").write.mode("append").parquet(self.path)

    def fences(self) -> DataFrame:
        """Quartiles and fences as they stood at the end of each day."""
        quartile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        table = iqr_fences(self.stored().withColumns({"q1": quartile(0.25), "q3": quartile(0.75)}), rules.IQR_FENCE_FACTOR)
        return table.select("test_name", "arrival_date", "n_values", "q1", "q3", "lower_fence", "upper_fence")


def monthly_person_sketches(patients: DataFrame) -> DataFrame:
    """One sketch of the distinct persons admitted in each month; months can be added one by one.

    Persons go in by fingerprint, as new patients renumber the keys.  The sign
    before it keeps an empty one, which sketches would leave out.
    """
    admitted = patients.filter(F.col("admission_date").isNotNull())
    person = fingerprint("first_name", "last_name", "date_of_birth")
    return admitted.groupBy(F.date_format("admission_date", "yyyy-MM").alias("month")).agg(
        F.theta_sketch_agg(F.concat(F.lit("="), person), F.lit(THETA_LOG_SIZE)).alias("persons")
    )


def patients_shared_between_months(sketches: DataFrame) -> DataFrame:
    """Persons admitted in both of any two months, from the months' sketches alone."""
    side = lambda s: sketches.select(F.col("month").alias(f"month_{s}"), F.col("persons").alias(f"persons_{s}"), F.theta_sketch_estimate("persons").alias(f"n_{s}"))
    pairs = side("a").join(side("b"), F.col("month_a") < F.col("month_b"))  # a few hundred months at most
    return pairs.select("month_a", "month_b", "n_a", "n_b", F.theta_sketch_estimate(F.theta_intersection("persons_a", "persons_b")).alias("n_both"))


def frequent_diagnosis_sets(patients: DataFrame, diagnoses: DataFrame, ctx: RunContext, min_support: float = 0.01) -> DataFrame:
    """Sets of two or more codes that occur together in at least ``min_support`` of the stays with diagnoses."""
    valid = diagnoses.filter(F.col("data_quality_issue").isNull() & F.col("diagnosis_code").isNotNull())
    valid = valid.join(patients.select(F.col("original_patient_id").alias("patient_id")), "patient_id", "left_semi")
    baskets = ctx.materialize(valid.groupBy("patient_id").agg(F.collect_set("diagnosis_code").alias("items")), "baskets")
    sets = ctx.materialize(FPGrowth(minSupport=min_support).fit(baskets).freqItemsets, "sets")
    total = F.lit(baskets.count()).cast("double")

    codes = F.array_join(F.array_sort("items"), "|").alias("codes")
    several = sets.filter(F.size("items") > 1).select("items", codes, F.size("items").alias("n_codes"), F.col("freq").alias("n_records"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("code"), (F.col("freq") / total).alias("share"))
    chance = several.select("codes", F.explode("items").alias("code")).join(single, "code").groupBy("codes").agg(F.product("share").alias("chance"))
    support = F.col("n_records") / total
    return several.join(chance, "codes").select("codes", "n_codes", "n_records", support.alias("support"), (support / F.col("chance")).alias("lift"))
