"""Day-over-day and week-over-week analysis of rate series.

A series is identified by ``keys`` (``feed, pair`` for the long table) and is
expected to hold at most one rate per date, which ``current_rates`` ensures.
Every operator works on all series at once: windows are partitioned by the
series keys, so the work spreads over as many tasks as there are series, and a
series never holds more rows than there are days in its history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxseries.functions.values import (
    MEAN_ERROR,
    iso_date_label,
    percent_change,
    percent_diff_values,
    round_half_up,
    slope_label,
    stable_mean,
    week_start,
)
from fxseries.operators.current import SERIES_KEYS

MEASURES = ("last", "max", "avg")


def measure_columns(measures: Sequence[str] = MEASURES) -> list[str]:
    """The twelve measure columns of the weekly comparison, in output order."""
    cols = []
    for m in measures:
        cols += [f"curr_{m}_val", f"prev_{m}_val", f"diff_{m}_val", f"percentage_diff_{m}_val"]
    return cols


def timestamp_ntz(value: dt.datetime | str | Column | None) -> Column:
    """A zone-less timestamp literal; ``None`` means the time the query starts."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def _part_in(changed: str | None, prev: str) -> Column:
    # Whether a row or the one before it is flagged; every row without a flag column.
    return F.lit(True) if changed is None else F.col(changed) | F.col(f"{prev}.{changed}")


def daily_change(rates: DataFrame, keys: Sequence[str] = SERIES_KEYS, scale: int = 2,
                 changed: str | None = None) -> DataFrame:
    """Day-over-day change wherever the previous calendar day exists.

    ``prc_change = (rate - prev_rate) / prev_rate * 100``, rounded; positive
    when the rate rose, NULL when either rate is NULL or the previous is 0. A
    gap is not bridged: a day whose predecessor is missing gives no row. One
    window pass with ``lag`` replaces a self-join of the series. With ``changed``,
    the name of a boolean column, only changes that a flagged rate has a part in are returned.
    """
    w = Window.partitionBy(*keys).orderBy("date_val")
    flag = [changed] if changed else []
    prev = F.lag(F.struct("date_val", "rate", *flag)).over(w)
    return (rates
            .select(*keys, "date_val", "rate", *flag, prev.alias("_prev"))
            .where((F.date_diff("date_val", F.col("_prev.date_val")) == 1) & _part_in(changed, "_prev"))
            .select(*keys,
                    F.col("_prev.date_val").alias("prev_date"),
                    "date_val",
                    F.col("_prev.rate").alias("prev_rate"),
                    "rate",
                    round_half_up(percent_change(F.col("_prev.rate"), F.col("rate")), scale)
                    .alias("prc_change")))


def week_last_value(rates: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Attach the Monday of each rate's week and the rate on the week's latest date.

    The last value is taken as is, so it is NULL when the latest day's rate is
    NULL even if earlier days have values.
    """
    week = week_start(F.col("date_val"))
    w = Window.partitionBy(*keys, "first_week_day")
    return (rates
            .select(*keys, "date_val", "rate", week.alias("first_week_day"))
            .withColumn("last_weekly_value", F.max_by("rate", "date_val").over(w)))


def weekly_values(rates: DataFrame, keys: Sequence[str] = SERIES_KEYS, changed: str | None = None) -> DataFrame:
    """Per series and Monday-start week: last, highest and mean rate, day count, latest update.

    With ``changed``, the name of a boolean column, a week is flagged when any of its rates is.

    ``max_by`` folds the week's last value into the aggregate, so no window
    pass is needed; the aggregate is computed partially before its shuffle.
    """
    return (rates
            .withColumn("first_week_day", week_start(F.col("date_val")))
            .groupBy(*keys, "first_week_day")
            .agg(F.max_by("rate", "date_val").alias("last_val"),
                 F.max("rate").alias("max_val"),
                 stable_mean(F.col("rate")).alias("avg_val"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.max("updated_at").alias("max_updated_at"),
                 *([F.max(changed).alias(changed)] if changed else [])))


def compare_weeks(weekly: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                  run_ts: dt.datetime | str | Column | None = None,
                  measures: Sequence[str] = MEASURES, changed: str | None = None) -> DataFrame:
    """Week-over-week comparison of weekly values (``first_week_day``, ``<m>_val``, ``max_updated_at``).

    One row per week whose previous week (7 days earlier) exists; gaps are not
    bridged. For each measure: current, previous, ``prev - curr`` and
    ``(prev - curr) / prev * 100``. The sign convention is the opposite of the
    daily change: a positive difference means the rate fell, and the slope is
    INCREASE when the last value's difference is positive. Values are not
    rounded. With ``changed``, the name of a boolean column, only comparisons that a
    flagged week has a part in are returned.
    """
    w = Window.partitionBy(*keys).orderBy("first_week_day")
    value_cols = [f"{m}_val" for m in measures]
    flag = [changed] if changed else []
    prev = F.lag(F.struct("first_week_day", *value_cols, *flag)).over(w)
    base = (weekly
            .select(*keys, "first_week_day", *value_cols, "max_updated_at", *flag, prev.alias("_p"))
            .where((F.date_diff("first_week_day", F.col("_p.first_week_day")) == 7) & _part_in(changed, "_p")))
    out = [*keys,
           F.concat(iso_date_label(F.col("_p.first_week_day")), F.lit("/"),
                    iso_date_label(F.col("first_week_day"))).alias("week_comparison_text"),
           F.col("_p.first_week_day").alias("prev_first_week_day"),
           F.col("first_week_day").alias("curr_first_week_day")]
    for m in measures:
        curr, prv = F.col(f"{m}_val"), F.col(f"_p.{m}_val")
        out += [curr.alias(f"curr_{m}_val"), prv.alias(f"prev_{m}_val"),
                (prv - curr).alias(f"diff_{m}_val"),
                percent_diff_values(prv, curr).alias(f"percentage_diff_{m}_val")]
    out += [slope_label(F.col("_p.last_val") - F.col("last_val")).alias("slope"),
            F.col("max_updated_at").alias("last_updated_run"),
            timestamp_ntz(run_ts).alias("run_timestamp")]
    return base.select(*out)


def weekly_comparison(rates: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                      run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """Weekly values followed by the week-over-week comparison."""
    return compare_weeks(weekly_values(rates, keys), keys, run_ts)


def weekly_report(comparison: DataFrame, keys: Sequence[str] = SERIES_KEYS, scale: int = 2,
                  measures: Sequence[str] = MEASURES) -> DataFrame:
    """Presentation of a weekly comparison.

    The measures are rounded only here, after all arithmetic; means are rounded with
    regard to their small error, so that an exact half is always rounded up. Audit times are
    dropped and the rows are ordered oldest week first within each series, which must lie in one
    partition, as it does after a comparison.
    """
    curr, prev = F.abs("curr_avg_val"), F.abs("prev_avg_val")
    errors = {"curr_avg_val": curr * MEAN_ERROR, "prev_avg_val": prev * MEAN_ERROR,
              "diff_avg_val": (curr + prev) * MEAN_ERROR,
              "percentage_diff_avg_val": F.try_divide(100 * (curr + prev) * MEAN_ERROR, prev)}
    return (comparison
            .select(*keys, "week_comparison_text", "prev_first_week_day", "curr_first_week_day",
                    *[round_half_up(F.col(c), scale, errors.get(c)).alias(c) for c in measure_columns(measures)],
                    "slope")
            .sortWithinPartitions(*keys, "prev_first_week_day"))
