"""The wide rate table: one row per feed and day, one ``usdxxx`` column per pair.

The wide layout is kept only at the edges. Operators that need every pair pack
the 169 rate columns into one array per row before any shuffle, so a shuffle
moves one compact row per feed and day instead of 169 long rows, and unpack
pairs only after the join or aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxseries.functions.values import (
    PAIR_COLUMNS,
    PAIRS,
    double_array,
    stable_mean,
    percent_change,
    quoted,
    round_half_up,
    text_array,
    week_start,
)
from fxseries.operators.series import compare_weeks

WIDE_KEYS = ("id", "feed", "date_val", "updated_at")


def staging(wide: DataFrame, pair_columns: Sequence[str] = PAIR_COLUMNS) -> DataFrame:
    """The staging projection: id, feed, date, the listed pair columns and the update time."""
    return wide.select("id", "feed", "date_val", *pair_columns, "updated_at")


def unpivot_rates(wide: DataFrame, pair_columns: Sequence[str] = PAIR_COLUMNS) -> DataFrame:
    """One long row per input row and pair column, NULL rates included.

    ``pair`` is the column name upper-cased. Repeated rows and NULL dates are
    kept, so the output has exactly ``len(pair_columns)`` rows per input row.
    The unpivot is a narrow transformation: no shuffle.
    """
    return (wide
            .unpivot(list(WIDE_KEYS), list(pair_columns), "pair_column", "rate")
            .select("id", "feed", "date_val", F.upper("pair_column").alias("pair"),
                    F.col("rate").cast("double").alias("rate"), "updated_at"))


def pivot_rates(long: DataFrame, keys: Sequence[str] = WIDE_KEYS,
                pairs: Sequence[str] = PAIRS) -> DataFrame:
    """Long rows back to one column per pair (``usdxxx``), one row per distinct key.

    The pair list is given, so Spark needs no extra pass to discover it.
    """
    return (long.groupBy(*keys)
            .pivot("pair", list(pairs))
            .agg(F.first("rate"))
            .select(*keys, *[F.col(p).alias(p.lower()) for p in pairs]))


def _packed(wide: DataFrame, pair_columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return (wide.where(F.col("date_val").isNotNull())
            .select("feed", "date_val", *extra,
                    double_array([quoted(c) for c in pair_columns]).alias("rates")))


def _pair_names(pair_columns: Sequence[str]) -> Column:
    return text_array([c.upper() for c in pair_columns])


def pair_daily_change(wide: DataFrame, pair_column: str = "usdmxn", scale: int = 2) -> DataFrame:
    """Day-over-day change of one pair column, pairing rows exactly as a self-join does.

    Within each feed, every row is paired with every row of the calendar day
    before (repeats pair once per combination; NULL dates never pair). Only
    the feed, date and the one rate column are read from storage.
    """
    cur = wide.select("feed", "date_val", F.col(pair_column).cast("double").alias("_rate"))
    prev = cur.select("feed", F.date_add("date_val", 1).alias("date_val"),
                      F.col("date_val").alias("prev_date"), F.col("_rate").alias("_prev_rate"))
    return (cur.join(prev, ["feed", "date_val"])
            .select("feed", "prev_date", "date_val",
                    F.col("_prev_rate").alias(f"prev_{pair_column}"),
                    F.col("_rate").alias(pair_column),
                    round_half_up(percent_change(F.col("_prev_rate"), F.col("_rate")), scale)
                    .alias("prc_change")))


def wide_daily_change(wide: DataFrame, pair_columns: Sequence[str] = PAIR_COLUMNS,
                      scale: int = 2) -> DataFrame:
    """Day-over-day change of every pair of the wide table, in long form.

    The self-join on (feed, date) runs on packed rows; each joined pair of
    rows is then unpacked into one output row per pair. Spark takes packed rows
    for much smaller than they are and would broadcast a whole side through the
    driver, so the join is told to shuffle.
    """
    cur = _packed(wide, pair_columns)
    prev = cur.select("feed", F.date_add("date_val", 1).alias("date_val"),
                      F.col("date_val").alias("prev_date"), F.col("rates").alias("prev_rates"))
    names = _pair_names(pair_columns)
    joined = cur.join(prev.hint("merge"), ["feed", "date_val"])
    exploded = joined.select("feed", "prev_date", "date_val",
                             F.posexplode(F.arrays_zip("prev_rates", "rates")).alias("i", "r"))
    prev_rate, rate = F.col("r.prev_rates"), F.col("r.rates")
    return exploded.select(
        "feed", F.element_at(names, F.col("i") + 1).alias("pair"), "prev_date", "date_val",
        prev_rate.alias("prev_rate"), rate.alias("rate"),
        round_half_up(percent_change(prev_rate, rate), scale).alias("prc_change"))


def _last_by_row_order() -> Column:
    # The week's last value: the row with the latest date, then the latest
    # update, then the largest id, then the largest value.
    return F.max(F.struct("date_val", "updated_at", "id", "rate"))["rate"]


def wide_weekly_values(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weekly values over rows as given (repeats counted), one row per series and week."""
    return (long.where(F.col("date_val").isNotNull())
            .withColumn("first_week_day", week_start(F.col("date_val")))
            .groupBy(*keys, "first_week_day")
            .agg(_last_by_row_order().alias("last_val"),
                 F.max("rate").alias("max_val"),
                 stable_mean(F.col("rate")).alias("avg_val"),
                 F.max("updated_at").alias("max_updated_at")))


def pair_weekly_comparison(wide: DataFrame, pair_column: str = "usdmxn",
                           run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """Week-over-week comparison of one pair column, per feed."""
    rows = wide.select("id", "feed", "date_val", "updated_at",
                       F.col(pair_column).cast("double").alias("rate"))
    return compare_weeks(wide_weekly_values(rows, ["feed"]), ["feed"], run_ts)


def wide_weekly_comparison(wide: DataFrame, pair_columns: Sequence[str] = PAIR_COLUMNS,
                           run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """Week-over-week comparison of every pair of the wide table, series (feed, pair).

    Rows are unpacked to pairs before the weekly aggregate, which is computed
    partially before its shuffle, so a week's seven days per pair combine
    where they are read.
    """
    names = _pair_names(pair_columns)
    packed = _packed(wide, pair_columns, extra=("id", "updated_at"))
    long = (packed.select("feed", "date_val", "id", "updated_at", F.posexplode("rates").alias("i", "rate"))
            .select("feed", F.element_at(names, F.col("i") + 1).alias("pair"),
                    "date_val", "id", "updated_at", "rate"))
    return compare_weeks(wide_weekly_values(long, ["feed", "pair"]), ["feed", "pair"], run_ts)
