"""The weekly comparison as a stored table, split by month, of which a refresh writes only changed months.

A refresh is told which quotes changed: new, corrected or withdrawn ones. It computes their weeks
and the weeks after them anew, from the quotes of those weeks alone, and stores the months
of these weeks once more. A week without quotes, or without a week before it, has no row afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxseries.operators.current import RATE_KEYS, SERIES_KEYS, current_rates
from fxseries.operators.incremental import WEEK_KEY, affected_weeks, changed_rates, recompute_weeks
from fxseries.operators.series import weekly_comparison
from fxseries.session import shared_dir
from fxseries.sources.history import History, by_month, in_months, month_name

WEEKLY = "weekly_comparison"


class WeeklyTable:
    """The stored weekly comparison of a history."""

    def __init__(self, history: History, keys: Sequence[str] = SERIES_KEYS):
        self.history, self.keys = history, list(keys)
        shared_dir(history.spark)
        schema = weekly_comparison(history.spark.createDataFrame(
            [], "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz"), keys).schema
        self.schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)

    def build(self, run: str, quotes: DataFrame, run_ts: dt.datetime) -> None:
        """Store the comparison of all quotes as the table's first state."""
        # Dealt by series once, the quotes need no other shuffle for their current values, weeks and comparison.
        rows = weekly_comparison(current_rates(quotes.repartition(*self.keys), [*self.keys, "date_val"]), self.keys, run_ts)
        self.history.once(WEEKLY, run, lambda: by_month(rows, WEEK_KEY), by_month=True)

    def read(self, months: Iterable[str] | None = None, before: str | None = None) -> DataFrame:
        """The table's rows, of all months or some, as the last run (or the last ``before`` one) left them."""
        found = self.history.months(WEEKLY, before)
        folders = [found[m][-1] for m in sorted(found if months is None else set(months) & set(found))]
        return self.history.read_folders(folders, self.schema).where(F.col(WEEK_KEY).isNotNull())

    def refresh(self, run: str, changed: DataFrame, quotes_of: Callable[[set[str]], DataFrame],
                run_ts: dt.datetime) -> None:
        """Bring the table up to date after changes to the quotes of ``changed`` (series keys and date_val).

        ``quotes_of`` returns the quotes as they are now, of the given months at least.
        """
        if run in self.history.finished(WEEKLY):
            return
        weeks = affected_weeks(changed, self.keys).checkpoint()
        # As many values as the calendar has weeks, whatever the number of quotes.
        mondays = [row[0] for row in weeks.select(WEEK_KEY).distinct().collect()]
        months = {month_name(day) for day in mondays}
        needed = {month_name(day + dt.timedelta(days=n)) for day in mondays for n in (-7, -1, 0, 6)}
        stored = self.read(months, before=run)
        rows = (stored.join(weeks, [*self.keys, WEEK_KEY], "left_anti")
                .unionByName(recompute_weeks(quotes_of(needed), weeks, self.keys, run_ts, resolve_current=True)))
        # An empty row for each month, so that a month that lost all its rows is stored as such.
        marks = self.history.spark.createDataFrame([(m,) for m in sorted(months)], "month string")
        self.history.once(WEEKLY, run, lambda: by_month(rows, WEEK_KEY).unionByName(marks, allowMissingColumns=True),
                          by_month=True)


def refresh_after_updates(table: WeeklyTable, run: str, quotes: DataFrame, run_ts: dt.datetime) -> None:
    """Refresh the table from quotes updated since the latest update that it reflects, by series."""
    table.refresh(run, changed_rates(quotes, table.read(), table.keys),
                  lambda months: quotes.where(in_months("date_val", months)), run_ts)


def withdrawn(quotes: DataFrame, deletions: DataFrame, keys: Sequence[str] = RATE_KEYS) -> DataFrame:
    """Add to raw quotes whether a later deletion of their series and day covers them (``withdrawn``)."""
    latest = deletions.groupBy(*keys).agg(F.max("deleted_at").alias("_deleted_at"))
    return (quotes.join(latest, list(keys), "left")
            .withColumn("withdrawn", F.coalesce(F.col("updated_at") <= F.col("_deleted_at"), F.lit(False)))
            .drop("_deleted_at"))


def refresh_after_deletions(table: WeeklyTable, run: str, quotes: DataFrame, deletions: DataFrame,
                            run_ts: dt.datetime) -> None:
    """Refresh the table after deletions (feed, pair, date_val, deleted_at) of quotes that ``quotes`` still holds.

    A deletion takes effect on quotes updated at or before its time. Repeated deletions, and
    those that match nothing, change nothing, and so does a second refresh.
    """
    def left(months: set[str]) -> DataFrame:
        return (withdrawn(quotes.where(in_months("date_val", months)), deletions.where(in_months("date_val", months)))
                .where("not withdrawn").drop("withdrawn"))

    table.refresh(run, withdrawn(quotes, deletions).where("withdrawn"), left, run_ts)
