"""Run context: where a job stores its tables and which run time it stamps.

Every audit column of one run (``ingest_date``, ``processed_date``,
``feature_generation_date``, ``generated_at``) carries the same instant, the
run time, so a rerun with the same run time writes identical tables.

Tables are stored under a shared folder.  The folder comes from, in order:
the ``carelake.storage.root`` setting, the ``spark.checkpoint.dir`` setting
(the shared folder a cluster names for lineage cuts), or Spark's warehouse
directory.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.spread import shuffles_shared_by

log = logging.getLogger("carelake")

STORAGE_ROOT_KEY = "carelake.storage.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if the cluster names one."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def storage_root(spark: SparkSession) -> str:
    """Shared folder under which this library keeps its tables."""
    explicit = _conf(spark, STORAGE_ROOT_KEY)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/carelake"
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/carelake"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, naming one under the storage root only
    when the session has none."""
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt
    path = storage_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


@dataclass
class RunContext:
    """One run of a job: the session, a folder of its own and its run time."""

    spark: SparkSession
    root: str
    run_time: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc))
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @classmethod
    def for_session(
        cls,
        spark: SparkSession,
        name: str = "run",
        run_time: _dt.datetime | None = None,
    ) -> "RunContext":
        """A fresh run folder under the session's storage root."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        run_id = uuid.uuid4().hex[:8]
        root = f"{storage_root(spark)}/runs/{name}-{stamp}-{run_id}"
        ctx = cls(spark=spark, root=root, run_id=run_id)
        if run_time is not None:
            ctx.run_time = run_time
        return ctx

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def run_time_col(self) -> Column:
        """The run time as a timestamp literal, equal in every row."""
        return F.lit(self.run_time).cast("timestamp")

    def materialize(self, df: DataFrame, name: str, tasks: int = 1) -> DataFrame:
        """Write ``df`` as Parquet under the run folder and read it back.

        Used to cut lineage and to pin values that depend on physical layout
        (such as partition-relative row numbers) before they are reused.
        At least ``tasks`` tasks share each of its shuffles.
        """
        path = self.path("_work", f"{name}-{uuid.uuid4().hex[:8]}")
        with shuffles_shared_by(self.spark, tasks):
            df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
