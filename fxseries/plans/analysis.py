"""The analysis run on the wide rate table.

Staging is a view over the source; the single-pair daily change is a table
rebuilt in full each run; the weekly comparison is a table merged by key; the
rounded report is a view over it; and the declared data tests run last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fxseries.functions.values import PAIR_COLUMNS
from fxseries.operators.incremental import WEEK_KEY, merge_by_key
from fxseries.operators.quality import source_tests
from fxseries.operators.series import weekly_report
from fxseries.operators.wide import pair_daily_change, pair_weekly_comparison, staging
from fxseries.sources.tables import as_view, write_and_read


@dataclass(frozen=True)
class AnalysisTables:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


@dataclass
class AnalysisResult:
    staging: DataFrame
    daily: DataFrame
    weekly: DataFrame
    report: DataFrame
    tests: DataFrame


def analysis_run(spark: SparkSession, rates_wide: DataFrame, tables: AnalysisTables,
                 run_ts: dt.datetime, pair_column: str = "usdmxn",
                 stored_weekly: DataFrame | None = None) -> AnalysisResult:
    """Build staging, the daily table, the weekly table and the report, then test them.

    ``stored_weekly`` is the weekly table from an earlier run, if any; the new
    rows are merged into it by feed and week.
    """
    stg = as_view(staging(rates_wide, PAIR_COLUMNS), "staged_rates")
    daily = write_and_read(spark, pair_daily_change(stg, pair_column), tables.path("daily_change"))
    weekly_rows = pair_weekly_comparison(stg, pair_column, run_ts)
    if stored_weekly is not None:
        weekly_rows = merge_by_key(stored_weekly, weekly_rows, ["feed", WEEK_KEY])
    weekly = write_and_read(spark, weekly_rows, tables.path("weekly_comparison"))
    report = as_view(weekly_report(weekly.repartition("feed"), ["feed"]), "weekly_report")
    tests = write_and_read(spark, source_tests(stg, weekly), tables.path("source_tests"))
    return AnalysisResult(stg, daily, weekly, report, tests)
