"""Data tests: uniqueness, NULL counts, freshness and ledger conflicts."""

import datetime as dt

import pytest

from fxseries.operators.quality import column_tests, duplicate_keys, freshness, ledger_conflicts, null_counts
from support import d, rows_of


@pytest.fixture
def ids(spark):
    return spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "id long")


def test_unique_reports_the_value_seen_twice(spark, ids):
    tests = {r.test: r.failures for r in column_tests(ids, "rates_wide", "id").collect()}
    assert tests == {"unique": 1, "not_null": 2}


def test_null_counts_every_column(spark, ids):
    out = null_counts(ids.selectExpr("id", "CAST(NULL AS string) AS Note"))
    assert rows_of(out) == [("id", 2, "fail"), ("note", 5, "fail")]


@pytest.mark.parametrize("as_of,expected", [
    ("2025-02-15 00:00:00", "pass"),
    ("2025-02-15 00:00:01", "warn"),
    ("2025-02-19 00:00:00", "warn"),
    ("2025-02-19 00:00:01", "error"),
    ("2025-02-11 00:00:00", "pass"),
])
def test_freshness_limits_are_inclusive(spark, as_of, expected):
    df = spark.createDataFrame([("fx", dt.datetime(2025, 2, 12))], "feed string, updated_at timestamp_ntz")
    r = freshness(df, ["feed"], as_of, 3, 7).first()
    assert r.status == expected
    assert r.age_hours == (dt.datetime.fromisoformat(as_of) - dt.datetime(2025, 2, 12)).total_seconds() / 3600


def test_duplicate_keys_counts_versions_and_rates(spark):
    rows = [("fx", "USDMXN", d("2025-01-01"), 1.0, dt.datetime(2025, 1, 2)),
            ("fx", "USDMXN", d("2025-01-01"), 1.0, dt.datetime(2025, 1, 2)),
            ("fx", "USDMXN", d("2025-01-01"), None, dt.datetime(2025, 1, 3)),
            ("fx", "USDMXN", d("2025-01-02"), 1.0, dt.datetime(2025, 1, 3)),
            ("fx", "usdmxn", d("2025-01-02"), 1.0, dt.datetime(2025, 1, 3))]
    df = spark.createDataFrame(rows, "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz")
    assert rows_of(duplicate_keys(df, ["feed", "pair", "date_val"])) == [("fx", "USDMXN", d("2025-01-01"), 3, 2, 1)]


def test_ledger_conflicts_lists_sorted_distinct_statuses(spark):
    rows = [(1, "fx", d("2025-01-01"), "Failed"), (2, "fx", d("2025-01-01"), "Completed"),
            (2, "fx", d("2025-01-01"), None), (3, "fx", d("2025-01-02"), "Completed")]
    df = spark.createDataFrame(rows, "request_id long, process_name string, extract_date date, status string")
    assert rows_of(ledger_conflicts(df)) == [("fx", d("2025-01-01"), 3, 2, ("Completed", "Failed"))]


def test_rate_gaps_between_held_days(spark):
    from fxseries.operators.quality import rate_gaps

    rows = [("fx", "USDMXN", d(x)) for x in ("2025-01-01", "2025-01-02", "2025-01-05", "2025-01-07")]
    rows += [("fx", "USDEUR", d("2025-01-03"))]
    df = spark.createDataFrame(rows, "feed string, pair string, date_val date")
    assert rows_of(rate_gaps(df)) == [("fx", "USDMXN", d("2025-01-03"), d("2025-01-04"), 2),
                                      ("fx", "USDMXN", d("2025-01-06"), d("2025-01-06"), 1)]
