"""Day-over-day and week-over-week analysis on a small hand-made USDMXN series."""

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fxseries.functions.values import stable_mean
from fxseries.operators.current import current_rates
from fxseries.operators.series import (
    daily_change,
    week_last_value,
    weekly_comparison,
    weekly_report,
    weekly_values,
)
from support import d, rows_of, ts

QUOTE_SCHEMA = "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz"
RUN_TS = dt.datetime(2025, 2, 13)

SERIES = [
    ("2024-12-30", 20.00), ("2024-12-31", 20.50), ("2025-01-01", 20.25), ("2025-01-05", 21.00),
    ("2025-01-06", 20.80), ("2025-01-07", 20.00), ("2025-01-13", 22.00), ("2025-01-14", 20.00),
    ("2025-01-27", 19.00), ("2025-02-03", 19.95), ("2025-02-10", 20.00), ("2025-02-11", None),
]


def quotes(spark, series=SERIES, pair="USDMXN", feed="fx", updated=None):
    rows = []
    for day, rate in series:
        date = d(day)
        upd = updated or dt.datetime.combine(date + dt.timedelta(days=1), dt.time())
        rows.append((feed, pair, date, rate, upd))
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_daily_change_has_exactly_the_six_consecutive_days(spark):
    out = daily_change(current_rates(quotes(spark))).select("date_val", "prev_rate", "rate", "prc_change")
    assert rows_of(out) == [
        (d("2024-12-31"), 20.0, 20.5, 2.5),
        (d("2025-01-01"), 20.5, 20.25, -1.22),
        (d("2025-01-06"), 21.0, 20.8, -0.95),
        (d("2025-01-07"), 20.8, 20.0, -3.85),
        (d("2025-01-14"), 22.0, 20.0, -9.09),
        (d("2025-02-11"), 20.0, None, None),
    ]


def test_daily_change_zero_previous_rate_gives_null_percent(spark):
    q = quotes(spark, [("2025-01-01", 0.0), ("2025-01-02", 1.0)])
    assert rows_of(daily_change(current_rates(q)).select("prc_change")) == [(None,)]


def test_series_never_mix(spark):
    a = quotes(spark, [("2025-01-01", 1.0), ("2025-01-03", 2.0)], pair="USDMXN")
    b = quotes(spark, [("2025-01-02", 5.0), ("2025-01-04", 6.0)], pair="USDEUR")
    other_feed = quotes(spark, [("2025-01-02", 9.0)], feed="fx2")
    assert daily_change(current_rates(a.unionByName(b).unionByName(other_feed))).count() == 0


def test_current_rates_latest_update_then_largest_non_null(spark):
    rows = [
        ("fx", "USDMXN", d("2025-01-01"), 1.0, dt.datetime(2025, 1, 2)),
        ("fx", "USDMXN", d("2025-01-01"), 2.0, dt.datetime(2025, 1, 5)),   # a later correction wins
        ("fx", "USDMXN", d("2025-01-01"), None, dt.datetime(2025, 1, 5)),  # NULL loses a tie
        ("fx", "USDMXN", d("2025-01-02"), None, dt.datetime(2025, 1, 3)),
        ("fx", "USDMXN", d("2025-01-02"), None, dt.datetime(2025, 1, 3)),  # exact repeat
        ("fx", "USDMXN", d("2025-01-03"), 3.0, dt.datetime(2025, 1, 4)),
        ("fx", "USDMXN", d("2025-01-03"), 4.0, dt.datetime(2025, 1, 4)),   # tie: the larger rate
    ]
    out = current_rates(spark.createDataFrame(rows, QUOTE_SCHEMA)).select("date_val", "rate", "updated_at")
    assert rows_of(out) == [
        (d("2025-01-01"), 2.0, dt.datetime(2025, 1, 5)),
        (d("2025-01-02"), None, dt.datetime(2025, 1, 3)),
        (d("2025-01-03"), 4.0, dt.datetime(2025, 1, 4)),
    ]


REPORT = [
    ("2024-12-30/2025-01-06", (20.00, 21.00, 1.00, 4.76), (20.80, 21.00, 0.20, 0.95), (20.40, 20.44, 0.04, 0.18), "INCREASE"),
    ("2025-01-06/2025-01-13", (20.00, 20.00, 0.00, 0.00), (22.00, 20.80, -1.20, -5.77), (21.00, 20.40, -0.60, -2.94), "SAME"),
    ("2025-01-27/2025-02-03", (19.95, 19.00, -0.95, -5.00), (19.95, 19.00, -0.95, -5.00), (19.95, 19.00, -0.95, -5.00), "DECREASE"),
    ("2025-02-03/2025-02-10", (None, 19.95, None, None), (20.00, 19.95, -0.05, -0.25), (20.00, 19.95, -0.05, -0.25), "SAME"),
]


def _report_rows(df):
    out = []
    for r in df.orderBy("prev_first_week_day").collect():
        out.append((r.week_comparison_text,
                    (r.curr_last_val, r.prev_last_val, r.diff_last_val, r.percentage_diff_last_val),
                    (r.curr_max_val, r.prev_max_val, r.diff_max_val, r.percentage_diff_max_val),
                    (r.curr_avg_val, r.prev_avg_val, r.diff_avg_val, r.percentage_diff_avg_val),
                    r.slope))
    return out


def test_weekly_report_has_the_four_comparable_weeks(spark):
    report = weekly_report(weekly_comparison(current_rates(quotes(spark)), run_ts=RUN_TS))
    assert _report_rows(report) == REPORT
    assert "last_updated_run" not in report.columns and "run_timestamp" not in report.columns


def test_weekly_comparison_audit_columns(spark):
    cmp = weekly_comparison(current_rates(quotes(spark)), run_ts=RUN_TS)
    assert cmp.agg(F.max("last_updated_run")).first()[0] == dt.datetime(2025, 2, 12)
    assert {r[0] for r in cmp.select("run_timestamp").distinct().collect()} == {RUN_TS}


def test_week_last_value_keeps_a_null_last_day(spark):
    out = week_last_value(current_rates(quotes(spark))).where(F.col("first_week_day") == d("2025-02-10"))
    assert {r.last_weekly_value for r in out.collect()} == {None}


def test_weekly_values_all_null_week(spark):
    q = quotes(spark, [("2025-01-06", None), ("2025-01-07", None)])
    r = weekly_values(current_rates(q)).first()
    assert (r.last_val, r.max_val, r.avg_val, r.n_days) == (None, None, None, 2)


def test_empty_input_gives_empty_results(spark):
    q = spark.createDataFrame([], QUOTE_SCHEMA)
    assert daily_change(current_rates(q)).count() == 0
    assert weekly_comparison(current_rates(q), run_ts=RUN_TS).count() == 0


def test_interleaved_pair_does_not_change_the_report(spark):
    other = quotes(spark, [(day, None if r is None else r * 2) for day, r in SERIES], pair="USDEUR")
    report = weekly_report(weekly_comparison(current_rates(quotes(spark).unionByName(other)), run_ts=RUN_TS))
    assert _report_rows(report.where(F.col("pair") == "USDMXN")) == REPORT


@pytest.mark.parametrize("scale", [2, 6])
def test_rounding_scale_is_a_parameter(spark, scale):
    q = quotes(spark, [("2025-01-01", 3.0e-5), ("2025-01-02", 3.1e-5)], pair="USDBTC")
    out = daily_change(current_rates(q), scale=scale).first()
    assert out.prc_change == round(3.33333333, scale)


def test_means_of_very_small_rates(spark):
    at = dt.datetime(2025, 1, 20)
    rows = [("fx", "USDAAA", d("2025-01-06"), 1.0634567891e-5, at), ("fx", "USDAAA", d("2025-01-07"), 1.0634567893e-5, at),
            ("fx", "USDBBB", d("2025-01-06"), 1.25e-9, at), ("fx", "USDBBB", d("2025-01-08"), 1.75e-9, at)]
    means = {r.pair: r.avg_val for r in weekly_values(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()}
    assert means == {"USDAAA": pytest.approx(1.0634567892e-5, rel=1e-12), "USDBBB": pytest.approx(1.5e-9, rel=1e-12)}


@pytest.mark.parametrize(("last_week", "this_week", "rounded"), [
    # Means of 22837.25 and 22831.725, and of 441.07 and 436.725: exact halves between them.
    ([22837.25], [22831.7, 22831.75], 5.53),
    ([441.0, 441.1, 441.11], [436.7, 436.75], 4.35),
    ([0.3, 0.1, 0.2, 0.005], [0.15125], 0.0),
])
def test_exact_halves_of_means_are_rounded_up(spark, last_week, this_week, rounded):
    days = [(d("2025-01-06") + dt.timedelta(days=i), rate) for i, rate in enumerate(last_week)]
    days += [(d("2025-01-13") + dt.timedelta(days=i), rate) for i, rate in enumerate(this_week)]
    rates = spark.createDataFrame([("fx", "USDPLN", day, rate, ts("2025-01-20")) for day, rate in days],
                                  "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz")
    [row] = weekly_report(weekly_comparison(rates, run_ts=RUN_TS)).collect()
    assert row["diff_avg_val"] == rounded


def test_mean_does_not_depend_on_the_order_of_rows(spark):
    values = [0.1, 28212.3, 1e-5, 0.7, None, 3.3]
    exact = float(sum(Fraction(v) for v in values if v is not None)) / 5
    for rows in (values, values[::-1]):
        df = spark.createDataFrame([(v,) for v in rows], "v double").repartition(3)
        assert df.agg(stable_mean(df["v"])).first()[0] == exact
    assert spark.createDataFrame([(1e300,)], "v double").agg(stable_mean(F.col("v"))).first()[0] == 1e300
    assert spark.createDataFrame([(None,)], "v double").agg(stable_mean(F.col("v"))).first()[0] is None
