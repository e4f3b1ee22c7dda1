"""Nights of the whole job with kept state, on a small made-up feed."""

import json

import pytest

from fxseries.operators.current import current_rates
from fxseries.operators.series import weekly_comparison
from fxseries.plans.weekly_table import WeeklyTable, refresh_after_deletions, refresh_after_updates
from fxseries.sources.history import History, in_months
from support import d, rows_of, ts

RATES = "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz"
REQUESTS = ("id long, process_name string, additional_info string, status string, ts_requested timestamp_ntz, "
            "ts_completed timestamp_ntz")
LEDGER = ("request_id long, process_name string, extract_date date, status string, record_count int, "
          "ts_requested timestamp_ntz, ts_completed timestamp_ntz")
REPLIES = "process_name string, extract_date date, attempt int, http_status int, body string, error_message string"
NIGHT1, NIGHT2, NIGHT3 = ts("2025-02-01"), ts("2025-02-02"), ts("2025-02-03")


class Stopped(Exception):
    pass


def reply(date, **quotes):
    return json.dumps({"success": True, "date": date, "quotes": quotes})


@pytest.fixture
def tables(spark):
    dates = json.dumps({"dates": ["2025-01-06", "2025-01-07", "2025-01-14", "2024-12-30"]})
    requests = [(1, "fx", dates, "Requested", ts("2025-01-20"), None), (2, "fx", "{}", "Completed", ts("2025-01-20"), None)]
    ledger = [(2, "fx", d("2024-12-30"), "Completed", 1, ts("2025-01-20"), ts("2025-01-20"))]
    # Made-up replies: one day at once, one on the second night, one never.
    replies = [("fx", d("2025-01-06"), 1, 200, reply("2025-01-06", USDMXN=21.0, USDEUR="N/A", OTHER=1), None),
               ("fx", d("2025-01-07"), 1, 500, "busy", None),
               ("fx", d("2025-01-07"), 2, 200, reply("2025-01-07", USDMXN=20.5, USDEUR=0.9), None),
               ("fx", d("2025-01-14"), 1, None, None, "reset"), ("fx", d("2025-01-14"), 2, 502, "busy", None),
               ("fx", d("2025-01-14"), 3, 200, '{"success": true, "date": "bad"}', None),
               ("fx", d("2024-12-30"), 1, 200, reply("2024-12-30", USDMXN=99.0), None)]
    rates = [("fx", "USDMXN", d("2024-12-31"), 20.0, ts("2025-03-09")), ("fx", "USDMXN", d("2025-01-06"), None, ts("2025-03-09")),
             ("fx", "USDEUR", d("2025-01-01"), 0.8, ts("2025-03-09")), ("fx", "USDMXN", d("2025-01-15"), 22.0, ts("2025-03-09"))]
    return [spark.createDataFrame(*t) for t in ((requests, REQUESTS), (ledger, LEDGER), (rates, RATES), (replies, REPLIES))]


#: The rate table after all nights: held rates, a held NULL among them, stay.
AFTER = [("fx", "USDEUR", d("2025-01-01"), 0.8, ts("2025-03-09")), ("fx", "USDEUR", d("2025-01-06"), None, NIGHT1),
         ("fx", "USDEUR", d("2025-01-07"), 0.9, NIGHT2), ("fx", "USDMXN", d("2024-12-31"), 20.0, ts("2025-03-09")),
         ("fx", "USDMXN", d("2025-01-06"), None, ts("2025-03-09")), ("fx", "USDMXN", d("2025-01-07"), 20.5, NIGHT2),
         ("fx", "USDMXN", d("2025-01-15"), 22.0, ts("2025-03-09"))]


def expected(spark, rates):
    return rows_of(weekly_comparison(current_rates(spark.createDataFrame(rates, RATES)), run_ts=NIGHT1).drop("run_timestamp"))


def quote(pair, date, rate, updated):
    return "fx", pair, d(date), rate, ts(updated)


QUOTES = [quote("USDMXN", f"2025-{m:02}-{day:02}", m + day / 100, f"2025-{m:02}-{day:02}")
          for m in range(1, 7) for day in range(1, 29, 3)]


def test_weekly_table_after_deletions_equals_a_rebuild(spark, scratch):
    quotes = spark.createDataFrame([*QUOTES, quote("USDMXN", "2025-03-04", 7.0, "2025-05-01")], RATES)
    table = WeeklyTable(History(spark, scratch))
    table.build("1", quotes, NIGHT1)
    gone = ["2025-03-04", "2025-03-10", "2025-03-13", "2025-03-16", "2025-03-19", "2025-03-19", "2025-01-02"]
    deletions = spark.createDataFrame([("fx", "USDMXN", d(day), ts("2025-04-01")) for day in gone],
                                      "feed string, pair string, date_val date, deleted_at timestamp_ntz")
    left = [q for q in QUOTES if str(q[2]) not in gone] + [quote("USDMXN", "2025-03-04", 7.0, "2025-05-01")]
    for run in ("2", "3"):
        refresh_after_deletions(table, run, quotes, deletions, NIGHT1)
        assert rows_of(table.read().drop("run_timestamp")) == expected(spark, left)


def test_a_month_can_lose_all_its_rows(spark, scratch):
    quotes = spark.createDataFrame(QUOTES[:12], RATES)
    table = WeeklyTable(History(spark, scratch))
    table.build("1", quotes, NIGHT1)
    deletions = spark.createDataFrame([(*q[:3], ts("2025-09-01")) for q in QUOTES[:12]],
                                      "feed string, pair string, date_val date, deleted_at timestamp_ntz")
    refresh_after_deletions(table, "2", quotes, deletions, NIGHT1)
    assert table.read().count() == 0


def test_a_late_correction_rewrites_two_months_at_most_and_prunes_the_scan(spark, scratch):
    stored = f"{scratch}/quotes"
    late = quote("USDMXN", "2025-03-31", 9.0, "2025-07-01")
    spark.createDataFrame([*QUOTES, late], RATES).write.parquet(stored)
    history = History(spark, f"{scratch}/history")
    table = WeeklyTable(history)
    table.build("1", spark.createDataFrame(QUOTES, RATES), NIGHT1)
    refresh_after_updates(table, "2", spark.read.parquet(stored), NIGHT1)
    assert rows_of(table.read().drop("run_timestamp")) == expected(spark, [*QUOTES, late])
    rewritten = {month for month, folders in history.months("weekly_comparison").items() if len(folders) > 1}
    # The week of the latest quote known before is taken as changed too, as its mark is inclusive.
    assert rewritten <= {"2025-03", "2025-04", "2025-06", "2025-07"}
    plan = (spark.read.parquet(stored).where(in_months("date_val", ["2025-03", "2025-04"]))
            ._jdf.queryExecution().executedPlan().toString())
    assert "GreaterThanOrEqual(date_val,2025-03-01)" in plan and "LessThan(date_val,2025-05-01)" in plan


def test_incomplete_folders_do_not_count(spark, scratch, tmp_path):
    (tmp_path / "t" / "a.000").mkdir(parents=True)
    history = History(spark, scratch)
    assert history.finished("t") == {}
    history.once("t", "a", lambda: spark.range(3))
    history.once("t", "a", lambda: spark.range(9))
    assert history.latest("t").count() == 3 and list(history.finished("t").values()) == [f"{scratch}/t/a.001"]


def test_first_weekly_table_shuffles_quotes_once_by_series(spark, scratch, tables, monkeypatch):
    history, plans = History(spark, scratch), []
    monkeypatch.setattr(history, "once", lambda table, run, make, by_month: plans.append(
        make()._jdf.queryExecution().executedPlan().toString()))
    WeeklyTable(history).build("a", tables[2], NIGHT1)
    assert plans[0].count("Exchange hashpartitioning(feed") == 1
