"""Keyed current-state tables on plain Parquet.

A keyed table is a folder of append-only change batches.  Merging a batch
appends only the rows that win (newer than the stored version of their key)
as one new batch folder; reading resolves the newest version of every key
with one aggregate.  So:

* stored rows are never rewritten, only superseded;
* a batch folder is visible only once Spark has committed it (its
  ``_SUCCESS`` marker exists), so a merge stopped part-way leaves nothing
  behind that readers see, and rerunning it is safe;
* replaying a batch appends nothing, because no row of it is newer than what
  is stored;
* ``compact`` folds old batches into one base folder, which later reads and
  merges use in their place.  The base too is visible only once committed.

One writer at a time is assumed.  With a table format such as Delta Lake
the same contract is a ``MERGE INTO`` on the key.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.operators.latest import earliest_per_key, latest_per_key

log = logging.getLogger("carelake")

_FOLDER = r"^{}=(\d{{10}})-[0-9a-f]+$"
SEQ_COL = "_seq"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_batches(spark: SparkSession, path: str, kind: str = "seq") -> list[tuple[int, str]]:
    """(sequence, folder) of every committed change batch (or, with kind
    "base", of every base), in order."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = re.match(_FOLDER.format(kind), name)
        if not m or not status.isDirectory():
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            out.append((int(m.group(1)), f"{path.rstrip('/')}/{name}"))
    return sorted(out)


class KeyedTable:
    """Table keyed by ``keys`` keeping, per key, the row with the greatest
    ``order_col`` (or the smallest, with ``keep="first"``).  ``tie_break``
    decides between different rows of one batch tied on ``order_col`` (see
    ``latest_per_key``)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_col: str,
        keep: str = "last",
        tie_break: str = "any",
    ):
        if keep not in ("last", "first"):
            raise ValueError("keep must be 'last' or 'first'")
        self.tie_break = tie_break
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_col = order_col
        self.keep = keep

    def _folders(self, through: int | None = None) -> list[str]:
        """The newest base and the batches after it, up to ``through``."""
        bases = [b for b in committed_batches(self.spark, self.path, "base") if through is None or b[0] <= through]
        folded = bases[-1][0] if bases else 0
        later = [p for seq, p in committed_batches(self.spark, self.path) if seq > folded and (through is None or seq <= through)]
        return [p for _, p in bases[-1:]] + later

    def versions(self) -> DataFrame | None:
        """Every stored version that no base replaces, with the sequence of
        the batch that wrote it."""
        folders = self._folders()
        return self.spark.read.parquet(*folders) if folders else None

    def base(self) -> DataFrame | None:
        """The rows of the newest base."""
        bases = committed_batches(self.spark, self.path, "base")
        return self.spark.read.parquet(bases[-1][1]).drop(SEQ_COL) if bases else None

    def compact(self, through: int | None = None) -> int | None:
        """Fold the batches up to ``through`` (all, if None) into a new base;
        returns the sequence it reaches.  Stored files stay as they are."""
        batches = [seq for seq, _ in committed_batches(self.spark, self.path) if through is None or seq <= through]
        bases = committed_batches(self.spark, self.path, "base")
        if not batches or (bases and bases[-1][0] >= batches[-1]):
            return bases[-1][0] if bases else None
        rows = self._resolve(self.spark.read.parquet(*self._folders(batches[-1])))
        rows.write.mode("errorifexists").parquet(f"{self.path}/base={batches[-1]:010d}-{uuid.uuid4().hex[:8]}")
        return batches[-1]

    def _resolve(self, versions: DataFrame) -> DataFrame:
        """One version per key; of equal times the later batch wins."""
        pick = earliest_per_key if self.keep == "first" else latest_per_key
        return pick(versions, self.keys, self.order_col, then_by=[SEQ_COL])

    def current(self) -> DataFrame | None:
        """One row per key: the newest stored version (later batch wins ties)."""
        versions = self.versions()
        if versions is None:
            return None
        return self._resolve(versions).drop(SEQ_COL)

    def next_seq(self) -> int:
        batches = committed_batches(self.spark, self.path)
        return (batches[-1][0] + 1) if batches else 1

    def merge(self, batch: DataFrame) -> dict:
        """Append the batch rows that win over the stored version of their
        key (newer, or older with ``keep="first"``); return inserted and
        updated counts."""
        pick = earliest_per_key if self.keep == "first" else latest_per_key
        stored = self.versions()
        if stored is None:
            changes = pick(batch, self.keys, self.order_col, self.tie_break).withColumn("_is_new", F.lit(True))
        else:
            # As a struct, a NULL key equals another one; both sides are shuffled by it once.
            key = F.struct(*self.keys).alias("_key")
            incoming = pick(batch.select(key, "*"), ["_key"], self.order_col, self.tie_break)
            newest = F.min if self.keep == "first" else F.max
            stamps = stored.groupBy(key).agg(newest(self.order_col).alias("_stored_at"))
            joined = incoming.join(stamps, "_key", "left").drop("_key")
            wins = (
                F.col(self.order_col) < F.col("_stored_at")
                if self.keep == "first"
                else F.col(self.order_col) > F.col("_stored_at")
            )
            changes = joined.filter(F.col("_stored_at").isNull() | wins).withColumn(
                "_is_new", F.col("_stored_at").isNull()
            ).drop("_stored_at")
        seq = self.next_seq()
        obs = Observation(f"merge-{seq}")
        observed = changes.observe(
            obs,
            F.count_if(F.col("_is_new")).alias("inserted"),
            F.count_if(~F.col("_is_new")).alias("updated"),
        )
        target = f"{self.path}/seq={seq:010d}-{uuid.uuid4().hex[:8]}"
        observed.drop("_is_new").withColumn(SEQ_COL, F.lit(seq)).write.mode("errorifexists").parquet(target)
        metrics = {"seq": seq, **dict(obs.get)}
        log.info("merged into %s: %s", self.path, metrics)
        return metrics
