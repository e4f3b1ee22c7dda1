"""Ready-to-run jobs over a folder of the project's tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<tables_dir>/<name>.parquet``) and returns its result as a DataFrame.
Jobs that must store a table write it to a new folder under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) and return the stored
rows. Run times and as-of times are parameters; the defaults are the
dates the project's sample runs use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxseries.functions.values import PAIR_COLUMNS
from fxseries.operators import (
    audit,
    current,
    fetch,
    payloads,
    quality,
    ranges,
    requests,
    restatements,
    series,
    wide,
)
from fxseries.operators.incremental import WEEK_KEY, merge_by_key
from fxseries.plans.analysis import AnalysisTables, analysis_run
from fxseries.plans.extraction import NewFolders, extraction_run, rerun_calls, runs_until_done
from fxseries.plans.nightly import run_night, start_history
from fxseries.session import work_dir
from fxseries.sources import tables as t
from fxseries.sources.history import History
from fxseries.sources.landing import write_files
from fxseries.sources.service import RecordedService

# Default run time of extraction and analysis runs.
RUN_TS = dt.datetime(2025, 2, 1)
# Default as-of time of freshness checks, and the rate table's limits in days.
FRESHNESS_AS_OF = dt.datetime(2025, 1, 3)
WARN_AFTER_DAYS, ERROR_AFTER_DAYS = 3, 7


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return t.read_table(spark, tables_dir, name)


def _quotes(spark, tables_dir):
    return _read(spark, tables_dir, t.DAILY_QUOTES)


def _current(spark, tables_dir):
    return current.current_rates(_quotes(spark, tables_dir))


# Rate analytics on the long table ------------------------------------------------------

def current_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rate per feed, pair and date."""
    return _current(spark, tables_dir)


def daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of every series, stored as a table rebuilt in full."""
    return t.write_and_read(spark, series.daily_change(_current(spark, tables_dir)),
                            work_dir(spark, "daily_change"))


def week_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.week_last_value(_current(spark, tables_dir))


def weekly_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.weekly_values(_current(spark, tables_dir))


def weekly_comparison(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return series.weekly_comparison(_current(spark, tables_dir), run_ts=run_ts)


def weekly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published weekly figures that later quotes have touched, as published and as they stand now."""
    return restatements.weekly_restatements(_quotes(spark, tables_dir))


def weekly_report(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The rounded weekly report, exposed as the view ``weekly_report``."""
    report = series.weekly_report(weekly_comparison(spark, tables_dir, run_ts))
    return t.as_view(report, "weekly_report")


# The wide table -------------------------------------------------------------------------

def _wide(spark, tables_dir):
    return _read(spark, tables_dir, t.RATES_WIDE)


def rates_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.unpivot_rates(_wide(spark, tables_dir))


def usdmxn_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USDMXN day-over-day change per feed, stored as a table rebuilt in full."""
    return t.write_and_read(spark, wide.pair_daily_change(_wide(spark, tables_dir), "usdmxn"),
                            work_dir(spark, "usdmxn_daily_change"))


def wide_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.wide_daily_change(_wide(spark, tables_dir))


def usdmxn_weekly_comparison(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """USDMXN week-over-week comparison per feed, stored as a table merged by feed and week."""
    folder = work_dir(spark, "usdmxn_weekly_comparison")
    rows = wide.pair_weekly_comparison(_wide(spark, tables_dir), "usdmxn", run_ts)
    stored = t.write_and_read(spark, rows.limit(0), f"{folder}/v0")
    return t.write_and_read(spark, merge_by_key(stored, rows, ["feed", WEEK_KEY]), f"{folder}/v1")


def wide_weekly_comparison(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return wide.wide_weekly_comparison(_wide(spark, tables_dir), PAIR_COLUMNS, run_ts)


def analysis_run_report(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Full analysis run on the wide table; returns the report view."""
    result = analysis_run(spark, _wide(spark, tables_dir), AnalysisTables(work_dir(spark, "analysis")), run_ts)
    return result.report


# Data tests -------------------------------------------------------------------------------

def source_tests(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    w = _wide(spark, tables_dir)
    return quality.source_tests(w, wide.pair_weekly_comparison(w, "usdmxn", run_ts))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_quotes(spark, tables_dir), current.RATE_KEYS)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(_wide(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    return quality.freshness(_quotes(spark, tables_dir), ["feed"], as_of, WARN_AFTER_DAYS, ERROR_AFTER_DAYS)


def wide_source_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    return quality.freshness(_wide(spark, tables_dir), ["feed"], as_of, WARN_AFTER_DAYS, ERROR_AFTER_DAYS)


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside every rate series of the long table."""
    return quality.rate_gaps(_current(spark, tables_dir))


def ledger_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ledger_conflicts(_read(spark, tables_dir, t.EXTRACT_LEDGER))


# Requests and the ledger --------------------------------------------------------------------

def _requests(spark, tables_dir):
    return _read(spark, tables_dir, t.RATE_REQUESTS)


def _ledger(spark, tables_dir):
    return _read(spark, tables_dir, t.EXTRACT_LEDGER)


def _service(spark, tables_dir):
    return RecordedService(_read(spark, tables_dir, t.API_RESPONSES))


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.pending_requests(_requests(spark, tables_dir))


def invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.invalid_requests(_requests(spark, tables_dir))


def request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_dates(_requests(spark, tables_dir))


def date_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.date_status(requests.request_dates(_requests(spark, tables_dir)), _ledger(spark, tables_dir))


def initial_status_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.initial_status_buckets(_requests(spark, tables_dir), _ledger(spark, tables_dir))


def response_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.response_classification(_read(spark, tables_dir, t.API_RESPONSES))


def _calls(spark, tables_dir):
    return rerun_calls(_requests(spark, tables_dir), _ledger(spark, tables_dir))


def fetch_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One call per unfinished process and date, with the classified reply."""
    fetched = fetch.fetch(_calls(spark, tables_dir), _service(spark, tables_dir))
    return fetched.select("process_name", "extract_date", "http_status", "status", "error_message")


def fetch_with_retries(spark: SparkSession, tables_dir: str, max_attempts: int = 3,
                       backoff: fetch.Backoff = fetch.Backoff(0.5, 2.0)) -> DataFrame:
    """Up to ``max_attempts`` calls per unfinished key with growing back-off between rounds."""
    return fetch.fetch_with_retries(_calls(spark, tables_dir), _service(spark, tables_dir),
                                    max_attempts, backoff)


def _run(spark, tables_dir, run_ts=RUN_TS):
    root = work_dir(spark, "extraction")
    outputs = NewFolders(f"{root}/files", root)
    return extraction_run(spark, _requests(spark, tables_dir), _ledger(spark, tables_dir),
                          _service(spark, tables_dir), outputs, run_ts)


def extraction_cycle(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One extraction run; returns its work items after writing files, ledger and requests."""
    return _run(spark, tables_dir, run_ts).items


def ledger_upsert(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return _run(spark, tables_dir, run_ts).ledger


def request_verdicts(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return _run(spark, tables_dir, run_ts).verdicts


def request_finalize(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return _run(spark, tables_dir, run_ts).requests


def payload_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each usable reply as its landing file; returns what was written where."""
    fetched = fetch.fetch(_calls(spark, tables_dir), _service(spark, tables_dir))
    files = payloads.payload_files(fetched)
    write_files(files, work_dir(spark, "payloads"), "path", "body")
    return files


def error_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write what every failed call returned under ``errors/``; returns what was written where."""
    fetched = fetch.fetch(_calls(spark, tables_dir), _service(spark, tables_dir))
    files = payloads.error_files(fetched)
    write_files(files, work_dir(spark, "errors"), "path", "content")
    return files


def extraction_rerun_dates(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Keys a second run would call on the tables the first run wrote."""
    result = _run(spark, tables_dir, run_ts)
    return rerun_calls(result.requests, result.ledger)


def extraction_until_done(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS,
                          max_runs: int = 3) -> DataFrame:
    """Runs 1..3, run k replaying the k-th recorded attempt, until nothing is called."""
    service = _service(spark, tables_dir)
    return runs_until_done(spark, _requests(spark, tables_dir), _ledger(spark, tables_dir),
                           lambda k: service, work_dir(spark, "until_done"), run_ts, max_runs)


def nightly_runs(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS, nights: int = 3) -> DataFrame:
    """The weekly comparison after some nights of the whole job, night k replaying the k-th recorded attempt."""
    history = History(spark, work_dir(spark, "nights"))
    start_history(history, _requests(spark, tables_dir), _ledger(spark, tables_dir), _quotes(spark, tables_dir), run_ts)
    for k in range(nights):
        weekly = run_night(history, _service(spark, tables_dir), run_ts + dt.timedelta(days=k), attempt=k + 1)
    return weekly


# Range requests -----------------------------------------------------------------------------

def request_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranges.request_ranges(_read(spark, tables_dir, t.RANGE_REQUESTS))


def invalid_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranges.invalid_range_requests(_read(spark, tables_dir, t.RANGE_REQUESTS))


def requested_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate of every requested currency pair and day, crossed through USD where needed."""
    return ranges.requested_rates(_read(spark, tables_dir, t.RANGE_REQUESTS), _current(spark, tables_dir))


# Landed payloads --------------------------------------------------------------------------------

def _raw(spark, tables_dir):
    return _read(spark, tables_dir, t.RAW_LANDING)


def raw_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.raw_quarantine(_raw(spark, tables_dir))


def payload_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_rates(_raw(spark, tables_dir))


def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.missing_rates(payloads.payload_rates(_raw(spark, tables_dir)), _quotes(spark, tables_dir))


def rates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rates merged into the current rate table, written as the new rate table."""
    merged = payloads.upsert_rates(_current(spark, tables_dir), payloads.payload_rates(_raw(spark, tables_dir)))
    return t.write_and_read(spark, merged.select("feed", "pair", "date_val", "rate", "updated_at"),
                            work_dir(spark, "rates_upsert"))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested date with the first step that it is missing on its way to the rate table."""
    return audit.delivery_audit(_read(spark, tables_dir, t.RATE_REQUESTS), _read(spark, tables_dir, t.EXTRACT_LEDGER),
                                _raw(spark, tables_dir), _quotes(spark, tables_dir))
