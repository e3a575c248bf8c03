"""The silver tables of a feed folder, built lazily in one plan.

Reports that read silver rows use this instead of a stored copy.  Each table
is only planned when first asked for, so a report on diagnoses never pays
for lab fences or identity keys.  The only steps that are materialised are
the identity key numbering and the exact lab quartiles, which rely on a
sorted layout that must be pinned before it is reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.context import RunContext
from carelake.plans import silver
from carelake.schemas import SILVER_PATIENTS_COLUMNS
from carelake.sources.feeds import read_feed


class SilverTables:
    """Silver tables over raw (or bronze) feed frames, planned on demand."""

    def __init__(
        self,
        raw: dict[str, DataFrame] | None,
        ctx: RunContext,
        lab_method: str = "exact",
        with_source_file: bool = False,
        feed_dir: str | None = None,
    ):
        self._raw = dict(raw or {})
        self._ctx = ctx
        self._lab_method = lab_method
        self._extra = ("source_file",) if with_source_file else ()
        self._feed_dir = feed_dir

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self._feed_dir is None:
                raise KeyError(name)
            self._raw[name] = read_feed(self._ctx.spark, self._feed_dir, name)
        return self._raw[name]

    def rows_delivered(self, *names: str) -> int:
        """Rows of the given feeds, repeated and older messages included."""
        return sum(self.raw(name).count() for name in names)

    def _by_record(self, name: str) -> DataFrame:
        return silver.by_record(self.raw(name), name)

    @cached_property
    def _patients_and_keys(self) -> tuple[DataFrame, DataFrame]:
        return silver.silver_patients_with_keys(self._by_record("patients"), self._ctx)

    @cached_property
    def patients(self) -> DataFrame:
        return self._patients_and_keys[0].select(*SILVER_PATIENTS_COLUMNS, *self._extra)

    @cached_property
    def identity_keys(self) -> DataFrame:
        return self._patients_and_keys[1]

    @cached_property
    def diagnoses(self) -> DataFrame:
        return silver.silver_diagnoses(self._by_record("diagnoses"), self._ctx, self._extra)

    @cached_property
    def lab_results(self) -> DataFrame:
        return silver.silver_lab_results(self._by_record("lab_results"), self._ctx, self._lab_method, self._extra)

    @cached_property
    def medications(self) -> DataFrame:
        return silver.silver_medications(self._by_record("medications"), self._ctx, self._extra)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in ("patients", "diagnoses", "lab_results", "medications")}


def build_silver(
    raw: dict[str, DataFrame],
    ctx: RunContext,
    lab_method: str = "exact",
    with_source_file: bool = False,
) -> SilverTables:
    """Silver tables from raw (or bronze) feed frames."""
    return SilverTables(raw, ctx, lab_method, with_source_file)


def silver_from_feeds(
    spark: SparkSession,
    feed_dir: str,
    ctx: RunContext,
    lab_method: str = "exact",
    with_source_file: bool = False,
) -> SilverTables:
    return SilverTables(None, ctx, lab_method, with_source_file, feed_dir=feed_dir)
