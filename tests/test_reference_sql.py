"""Every query that has reference SQL returns the same rows as DuckDB,
on the sf0.01 feeds and on the small feeds with nulls and repeated keys."""

from __future__ import annotations

import pytest

from carelake import jobs
from carelake.plans.reference_sql import QUERIES
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import feed_dir

DATASETS = ("sf0.01", "odd")

# Queries holding means rounded to 2 decimals: a mean on a rounding midpoint
# up to float error may round either way.  Lab means are exact decimals, so
# only the means of whole-number stays are listed.
ROUNDED_MEANS = {
    "admissions_by_month",
    "length_of_stay_by_primary_condition",
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, dataset):
    folder = feed_dir(dataset)
    cols, expected = duckdb_rows(folder, QUERIES[name])
    result = getattr(jobs, name)(spark, folder)
    missing = [c for c in cols if c not in result.columns]
    assert not missing, f"columns missing from {name}: {missing}"
    tolerance = 0.01 if name in ROUNDED_MEANS else 0.0
    # Statistics over the rounded means inherit their either-way rounding;
    # variances of large ids also differ in the last digits between engines.
    relative = 1e-4 if name == "gold_feature_profile" else 0.0
    only_spark, only_sql = diff(
        spark_rows(result, cols), expected, midpoint_tolerance=tolerance, relative_tolerance=relative
    )
    assert not only_spark and not only_sql, (
        f"{name} on {dataset}: {sum(only_spark.values())} rows only in Spark, "
        f"{sum(only_sql.values())} only in SQL; e.g. {list(only_spark)[:3]} vs {list(only_sql)[:3]}"
    )
