"""DataFrame -> DataFrame building blocks."""

from carelake.operators.features import (
    attach_features,
    code_set,
    conditional_means,
    count_rows,
    equality_flags,
    pattern_flags,
)
from carelake.operators.history import consecutive_changes, version_intervals
from carelake.operators.identity import (
    connected_components,
    flag_duplicates,
    identity_keys,
    lowest_lower_match,
    one_edit_candidates,
)
from carelake.operators.latest import earliest_per_key, latest_per_key
from carelake.operators.ordering import dense_numbering, global_running_sum
from carelake.operators.outliers import (
    approx_percentiles,
    exact_percentiles,
    flag_iqr_outliers,
    iqr_fences,
    quartiles,
)
from carelake.operators.profiling import column_profile, describe_numeric, metric_rows
from carelake.operators.quality import fill_defaults, first_failed_rule, flag_rewritten, keep_valid

__all__ = [
    "approx_percentiles",
    "attach_features",
    "code_set",
    "column_profile",
    "conditional_means",
    "connected_components",
    "consecutive_changes",
    "count_rows",
    "dense_numbering",
    "describe_numeric",
    "earliest_per_key",
    "equality_flags",
    "exact_percentiles",
    "fill_defaults",
    "first_failed_rule",
    "flag_duplicates",
    "flag_iqr_outliers",
    "flag_rewritten",
    "global_running_sum",
    "identity_keys",
    "iqr_fences",
    "keep_valid",
    "latest_per_key",
    "lowest_lower_match",
    "metric_rows",
    "one_edit_candidates",
    "pattern_flags",
    "quartiles",
    "version_intervals",
]
