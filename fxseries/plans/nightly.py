"""The whole job, night after night: from pending requests to the refreshed weekly comparison.

Everything that a night leaves to the next lies in one history: requests, ledger, fetched
replies, raw files, quarantine, rates and the weekly table. Steps are stored one
after the other, and a complete step is never repeated, so a night that was stopped can be started
again and ends as if it had not been. When the next night comes first, it finishes the stopped one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxseries.operators.payloads import missing_rates, payload_files, payload_rates, rates_of_dates, raw_quarantine
from fxseries.operators.series import timestamp_ntz
from fxseries.plans.extraction import RunOutputs, extraction_run
from fxseries.plans.loading import RATE_COLUMNS, RATE_SCHEMA
from fxseries.plans.weekly_table import WEEKLY, WeeklyTable
from fxseries.session import configure
from fxseries.sources.history import History, by_month, month_of
from fxseries.sources.service import Service

#: The state before the first night; its name sorts before every night's.
START = "0-start"
RATES, FETCHED, LEDGER, REQUESTS, RAW, QUARANTINE = "rates", "fetched", "ledger", "requests", "raw", "quarantine"
_NIGHT = "%Y-%m-%dT%H%M%S"


@dataclass(frozen=True)
class NightOutputs(RunOutputs):
    """Keeps an extraction run's tables as one night of a history."""

    history: History
    night: str

    def keep(self, name: str, make) -> DataFrame:
        self.history.once(name, self.night, make)
        return self.history.read(name, self.night)


def start_history(history: History, requests: DataFrame, ledger: DataFrame, rates: DataFrame,
                  run_ts: dt.datetime) -> None:
    """Take over the tables as they are before the first night; a second call changes nothing."""
    configure(history.spark)
    history.once(REQUESTS, START, lambda: requests)
    history.once(LEDGER, START, lambda: ledger)
    history.once(RATES, START, lambda: by_month(rates.select(*RATE_COLUMNS), "date_val"), by_month=True)
    WeeklyTable(history).build(START, rates, run_ts)


def run_night(history: History, service: Service, run_ts: dt.datetime, attempt: int = 1) -> DataFrame:
    """Run one night and return the weekly comparison after it; without pending requests nothing changes.

    ``attempt`` is passed on to the service. Nights are told apart by ``run_ts``, to the second.
    """
    night = run_ts.strftime(_NIGHT)
    for earlier in sorted(set(history.finished(FETCHED, before=night)) - set(history.finished(WEEKLY))):
        _close_extraction(history, service, earlier, attempt)
        _load(history, earlier)
    _close_extraction(history, service, night, attempt)
    if night in history.finished(FETCHED):
        _load(history, night)
    return WeeklyTable(history).read()


def current_rate_table(history: History, months: set[str] | None = None, before: str | None = None) -> DataFrame:
    """The rate table's rows, of all months or some."""
    found = history.months(RATES, before)
    return history.read_folders([f for m in sorted(found) if months is None or m in months for f in found[m]],
                                RATE_SCHEMA)


def _close_extraction(history: History, service: Service, night: str, attempt: int) -> None:
    """Call the service and store replies, files, ledger and requests, as far as the night lacks them."""
    if night in history.finished(REQUESTS):
        return
    extraction_run(history.spark, history.latest(REQUESTS, before=night), history.latest(LEDGER, before=night), service,
                   NightOutputs(f"{history.root}/files", history, night), dt.datetime.strptime(night, _NIGHT), attempt)


def _load(history: History, night: str) -> None:
    """Load the night's payloads: quarantine, missing rates, and the weeks that they change."""
    run_ts = dt.datetime.strptime(night, _NIGHT)
    history.once(RAW, night, lambda: payload_files(history.read(FETCHED, night)).select(
        F.col("path").alias("filename"), timestamp_ntz(run_ts).alias("last_modified"), F.col("body").alias("data")))
    raw = history.read(RAW, night)
    history.once(QUARANTINE, night, lambda: raw_quarantine(raw))
    if night not in history.finished(RATES):
        incoming = payload_rates(raw, absent=False).checkpoint()
        # No more values than the calendar has months.
        months = {row[0] for row in incoming.select(month_of("date_val")).distinct().collect()}
        held = rates_of_dates(current_rate_table(history, months, before=night),
                              incoming.select("feed", "date_val").distinct())
        history.once(RATES, night, lambda: by_month(missing_rates(incoming, held).select(*RATE_COLUMNS), "date_val"), by_month=True)
    added = history.read(RATES, night, RATE_SCHEMA)
    until = (run_ts + dt.timedelta(seconds=1)).strftime(_NIGHT)
    WeeklyTable(history).refresh(night, added, lambda m: current_rate_table(history, m, before=until), run_ts)
