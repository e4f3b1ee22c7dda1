"""Data tests: uniqueness, NULL counts, freshness and ledger conflicts.

Each check is one aggregation pass that returns the failing values (or one
row per test) as a DataFrame, so results can be stored and inspected like any
other table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxseries.functions.values import quoted
from fxseries.operators.series import timestamp_ntz

PASS, WARN, ERROR, FAIL = "pass", "warn", "error", "fail"
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def duplicate_keys(df: DataFrame, keys: Sequence[str],
                   version_col: str = "updated_at", value_col: str = "rate") -> DataFrame:
    """Key values held by two or more rows, exact repeats included.

    ``n_rows`` counts the rows, ``n_versions`` the distinct update times and
    ``n_rates`` the distinct non-NULL values among them.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(version_col).alias("n_versions"),
                 F.count_distinct(value_col).alias("n_rates"))
            .where(F.col("n_rows") >= 2))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column (all rows count, repeats included), in one pass."""
    columns = list(columns or df.columns)
    # Built as SQL text so that a wide table costs one call, not one per column.
    counts = df.selectExpr(*[f"count(1) - count({quoted(c)}) AS {quoted(c)}" for c in columns])
    pairs = ", ".join(f"'{c}', {quoted(c)}" for c in columns)
    return (counts
            .selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)")
            .select(F.lower("column_name").alias("column_name"),
                    F.col("null_count").cast("bigint").alias("null_count"),
                    F.when(F.col("null_count") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status")))


def freshness(df: DataFrame, keys: Sequence[str], as_of: dt.datetime | str | Column,
              warn_after_days: float = 3, error_after_days: float = 7,
              time_col: str = "updated_at") -> DataFrame:
    """Grade each group pass, warn or error by the age of its latest update.

    An age of exactly the warning limit still passes and exactly the error
    limit still warns. ``age_hours`` is negative when the latest update is
    later than ``as_of``.
    """
    age_us = F.timestamp_diff("MICROSECOND", F.col("max_updated_at"), timestamp_ntz(as_of))
    return (df.groupBy(*keys)
            .agg(F.max(time_col).alias("max_updated_at"))
            .select(*keys, "max_updated_at",
                    (age_us / F.lit(_MICROS_PER_HOUR)).cast("double").alias("age_hours"),
                    F.when(age_us <= F.lit(int(warn_after_days * _MICROS_PER_DAY)), F.lit(PASS))
                    .when(age_us <= F.lit(int(error_after_days * _MICROS_PER_DAY)), F.lit(WARN))
                    .otherwise(F.lit(ERROR)).alias("status")))


def _unique_failures(df: DataFrame, column: str, within: Sequence[str]) -> DataFrame:
    return (df.where(F.col(column).isNotNull())
            .groupBy(*within, column).count()
            .where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("failures")))


def column_tests(df: DataFrame, model: str, column: str, within: Sequence[str] = ()) -> DataFrame:
    """The unique and not_null tests of one column, optionally within groups.

    unique fails once per distinct non-NULL value (per group) held by more
    than one row; not_null fails once per NULL row.
    """
    unique = _unique_failures(df, column, within).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("test"), "failures")
    not_null = df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit("not_null").alias("test"), "failures")
    return unique.unionByName(not_null)


def with_status(tests: DataFrame) -> DataFrame:
    return tests.select("model", "column_name", "test",
                        F.col("failures").cast("bigint").alias("failures"),
                        F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"))


def source_tests(rates_wide: DataFrame, weekly: DataFrame,
                 weekly_model: str = "weekly_comparison", series: Sequence[str] = ("feed",)) -> DataFrame:
    """The declared tests of the rate source and the weekly table.

    unique and not_null on the rate table's ``id``; on its ``date_val`` within
    each feed; and on the weekly ``week_comparison_text`` within each series.
    """
    tests = (column_tests(rates_wide, "rates_wide", "id")
             .unionByName(column_tests(rates_wide, "rates_wide", "date_val", series))
             .unionByName(column_tests(weekly, weekly_model, "week_comparison_text", series)))
    return with_status(tests)


def ledger_conflicts(ledger: DataFrame) -> DataFrame:
    """Process-dates recorded more than once, with their requests and statuses.

    The per-key lists are bounded by the distinct statuses of one key.
    """
    return (ledger.groupBy("process_name", "extract_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("request_id").alias("n_requests"),
                 F.sort_array(F.collect_set("status")).alias("statuses"))
            .where(F.col("n_rows") >= 2))


def rate_gaps(rates: DataFrame, keys: Sequence[str] = ("feed", "pair")) -> DataFrame:
    """Runs of missing calendar days inside each series, one row per run.

    ``rates`` holds at most one row per series and date (current rates). A gap
    is a run of days between two held dates; days before a series' first or
    after its last date are not gaps. These are the days whose day-over-day
    change cannot be computed. One window pass with ``lag`` per series.
    """
    w = Window.partitionBy(*keys).orderBy("date_val")
    prev = F.lag("date_val").over(w)
    return (rates.select(*keys, "date_val", prev.alias("_prev"))
            .where(F.date_diff("date_val", "_prev") > 1)
            .select(*keys, F.date_add("_prev", 1).alias("gap_start"), F.date_sub("date_val", 1).alias("gap_end"),
                    (F.date_diff("date_val", "_prev") - 1).cast("int").alias("missing_days")))
