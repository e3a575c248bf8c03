"""Incremental maintenance: current-state merges of arriving messages and an
incremental refresh of the gold feature table.

Arriving feed rows are merged into keyed current tables (newest message per
record id wins).  After each batch the gold refresh finds the stay records
whose features can have changed and recomputes those only:

* stays with a patient message in the batch;
* stays referenced, before or after the batch, by a child row in the batch;
* stays with a lab reading whose outlier flag flipped because the test's
  fences moved.

A new fingerprint renumbers later identity keys.  Stays whose key moved, but
nothing else, keep their stored features and only take the new key.

The rows that differ from the stored ones are appended to the gold keyed
table; untouched rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.operators.history import version_intervals
from carelake.operators.outliers import outside_fences
from carelake.plans import gold, silver
from carelake.plans.silver import COPY_FEEDS
from carelake.schemas import FEED_KEYS, FEED_SCHEMAS, FEEDS, GOLD_FEATURE_COLUMNS, column_names
from carelake.sources.keyed_table import KeyedTable, committed_batches

log = logging.getLogger("carelake")

VERSION_COL = "_version"


def _feed_columns(name: str) -> list[str]:
    return column_names(FEED_SCHEMAS[name])


def current_table(ctx: RunContext, name: str) -> KeyedTable:
    """Keyed current table of one feed under the run folder."""
    tie_break = "any" if name in COPY_FEEDS else "columns"
    return KeyedTable(ctx.spark, ctx.path("current", name), [FEED_KEYS[name]], "received_at", tie_break=tie_break)


def merge_batches(table: KeyedTable, batches: Iterable[DataFrame]) -> list[dict]:
    """Merge successive batches; returns inserted/updated counts per batch."""
    return [table.merge(b) for b in batches]


class IncrementalGold:
    """Gold features kept current as feed batches arrive."""

    def __init__(self, ctx: RunContext):
        self.ctx = ctx
        self.feeds = {name: current_table(ctx, name) for name in FEEDS}
        self.gold = KeyedTable(ctx.spark, ctx.path("gold", "patient_readmission_features"), ["original_patient_id"], VERSION_COL)
        self.version = 0

    def _current(self, name: str) -> DataFrame:
        cur = self.feeds[name].current()
        return cur if cur is not None else self.ctx.spark.createDataFrame([], FEED_SCHEMAS[name])

    def _gold_rows(self, patients: DataFrame, fences: DataFrame, ids: DataFrame | None) -> DataFrame:
        """Gold rows computed anew, of the stays in ``ids`` or of all."""
        children = [
            silver.silver_diagnoses(self._current("diagnoses"), self.ctx),
            silver.silver_lab_results(self._current("lab_results"), self.ctx, fences=fences),
            silver.silver_medications(self._current("medications"), self.ctx),
        ]
        if ids is not None:
            patients = patients.join(ids, "original_patient_id", "left_semi")
            child_ids = ids.withColumnRenamed("original_patient_id", "patient_id")
            children = [c.join(child_ids, "patient_id", "left_semi") for c in children]
        return gold.gold_features(patients, *children, self.ctx)

    def _flipped(self, fences: DataFrame, previous: DataFrame) -> DataFrame:
        """Stays with a reading that the moved fences of its test flag otherwise than before."""
        old = previous.select(F.col("test_name").alias("_g"), F.col("lower_fence").alias("_lo"), F.col("upper_fence").alias("_hi"))
        moved = fences.select("test_name", "lower_fence", "upper_fence").join(old, F.col("test_name").eqNullSafe(F.col("_g")))
        moved = self.ctx.materialize(moved.drop("test_name"), "moved-fences")
        readings = self.feeds["lab_results"].versions().select("patient_id", "test_name", "test_value")
        met = readings.join(moved, F.col("test_name").eqNullSafe(F.col("_g")))
        value = F.col("test_value")
        flips = outside_fences(value, F.col("_lo"), F.col("_hi")) != outside_fences(value, F.col("lower_fence"), F.col("upper_fence"))
        return met.filter(flips).select(F.col("patient_id").alias("original_patient_id"))

    def _snapshot(self, name: str, before: int) -> DataFrame | None:
        """The newest committed snapshot written by a batch before ``before``."""
        found = [(seq, path) for seq, path in committed_batches(self.ctx.spark, self.ctx.path("state", name)) if seq < before]
        return self.ctx.spark.read.parquet(found[-1][1]) if found else None

    def _write_snapshot(self, name: str, version: int, df: DataFrame) -> DataFrame:
        path = self.ctx.path("state", name, f"seq={version:010d}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(path)
        return self.ctx.spark.read.parquet(path)

    def apply(self, batch: Mapping[str, DataFrame], run_time: dt.datetime | None = None) -> dict:
        """Merge one batch of feed rows and refresh the gold rows it touches,
        which are stamped with ``run_time`` (now, if None).

        The lab fences after each batch are stored as a snapshot beside the
        gold table, so a restarted refresh compares with the last completed
        batch.  Without a snapshot every row is recomputed and only rows
        that differ from the stored gold table are appended.
        """
        self.ctx = replace(self.ctx, run_time=run_time or dt.datetime.now(dt.timezone.utc))
        self.version = self.gold.next_seq()
        touched = []
        for name in FEEDS:
            rows = batch.get(name)
            if rows is None:
                continue
            rows = rows.select(*_feed_columns(name))
            touched.append(rows.select(F.col("patient_id").alias("original_patient_id")))
            stored = self.feeds[name].versions()
            if name != "patients" and stored is not None:
                key = FEED_KEYS[name]
                before = stored.join(rows.select(key).distinct(), key, "left_semi")
                touched.append(before.select(F.col("patient_id").alias("original_patient_id")))
            self.feeds[name].merge(rows)

        previous = self._snapshot("fences", self.version)
        labs = silver.current_messages(self._current("lab_results"), "lab_results")
        fences = self._write_snapshot("fences", self.version, silver.lab_fences(labs, self.ctx))
        patients = self.ctx.materialize(silver.silver_patients(self._current("patients"), self.ctx), "patients")

        stored = self.gold.current()
        if stored is None:
            fresh = self._gold_rows(patients, fences, None)
        else:
            stored = stored.select(*GOLD_FEATURE_COLUMNS)
            if previous is None:
                fresh = self._gold_rows(patients, fences, None)
            else:
                if self.feeds["lab_results"].versions() is not None:
                    touched.append(self._flipped(fences, previous))
                ids = reduce(DataFrame.unionByName, touched).filter(F.col("original_patient_id").isNotNull()).distinct()
                ids = self.ctx.materialize(ids, "touched")
                rekeyed = (
                    stored.join(ids, "original_patient_id", "left_anti")
                    .join(patients.select("original_patient_id", F.col("patient_key").alias("_key")), "original_patient_id")
                    .filter(F.col("_key") != F.col("patient_key"))
                    .withColumns({"patient_key": F.col("_key"), "feature_generation_date": self.ctx.run_time_col()})
                )
                fresh = self._gold_rows(patients, fences, ids).unionByName(rekeyed.select(*GOLD_FEATURE_COLUMNS))
            compare = F.struct(*[c for c in GOLD_FEATURE_COLUMNS if c != "feature_generation_date"])
            old = stored.select("original_patient_id", compare.alias("_old"))
            fresh = fresh.join(old, "original_patient_id", "left").filter(~compare.eqNullSafe(F.col("_old"))).drop("_old")
        metrics = self.gold.merge(fresh.withColumn(VERSION_COL, F.lit(self.version)))
        log.info("gold refresh v%s: %s", self.version, metrics)
        return metrics

    def current_gold(self) -> DataFrame:
        cur = self.gold.current()
        return cur.drop(VERSION_COL).select(*GOLD_FEATURE_COLUMNS)


class VersionHistory:
    """Type-2 history of keyed records from messages that arrive in batches.

    Each distinct message is appended once and never rewritten; versions and
    their intervals follow from the stored messages on read.  So messages with
    one arrival time all stay, and a late message takes its place in between.
    Applying a batch again changes nothing.
    """

    def __init__(self, ctx: RunContext, name: str, key: str, columns: Iterable[str], order_col: str = "received_at"):
        self.key = key
        self.columns = list(columns)
        self.order_col = order_col
        self.messages = KeyedTable(ctx.spark, ctx.path("history", name), [*self.columns, order_col], order_col)

    def apply(self, batch: DataFrame) -> dict:
        """Store the batch's new messages; returns the merge's counts."""
        return self.messages.merge(batch.select(*self.columns, self.order_col).distinct())

    def current(self) -> DataFrame:
        """All versions of all records."""
        versions = version_intervals(self.messages.current(), self.key, self.order_col, self.columns)
        return versions.select(*self.columns, "valid_from", "valid_to", "is_current")
