"""carelake: PySpark operators and jobs that turn raw hospital feeds into
analysis-ready bronze, silver and gold tables.

The library is organised as

* ``functions`` – Column builders (date parsing, code and name cleaning,
  fingerprints, rounding).
* ``operators`` – DataFrame -> DataFrame building blocks (latest message per
  key, ordered quality rules, exact and approximate quartiles, identity keys,
  fuzzy matching, per-patient features, profiling, change history).
* ``sources`` – feed readers, layer-table writers, CSV import/export, merge
  tables and incremental file ingest.
* ``plans`` – the bronze, silver and gold jobs and the reports built on them.
* ``streaming`` – Structured Streaming versions of the ingest and merge jobs.
"""

from carelake.context import RunContext

__all__ = ["RunContext"]
