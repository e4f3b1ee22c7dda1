"""Column-level building blocks: value arithmetic, week labels and strict JSON tests."""

from fxseries.functions.values import (
    PAIR_COLUMNS,
    PAIRS,
    diff_values,
    stable_mean,
    iso_date_label,
    percent_change,
    percent_diff_values,
    round_half_up,
    slope_label,
    week_start,
)

__all__ = [
    "PAIRS", "PAIR_COLUMNS", "diff_values", "stable_mean", "iso_date_label",
    "percent_change", "percent_diff_values", "round_half_up", "slope_label", "week_start",
]
