"""Range requests and the wide rate table."""

import datetime as dt

from pyspark.sql import functions as F

from fxseries.functions.values import PAIR_COLUMNS
from fxseries.operators.ranges import invalid_range_requests, request_ranges
from fxseries.operators.wide import pair_daily_change, pivot_rates, unpivot_rates, wide_daily_change
from support import d, plan_after_run, rows_of

RANGE_SCHEMA = ("request_id string, base_currency string, target_currency string, start_date date, "
                "end_date date, status string")


def ranges_df(spark):
    rows = [("a", "usd", " mxn ", d("2024-02-28"), d("2024-03-01"), "Requested"),
            ("b", "USD", "MXN ", d("2024-03-05"), d("2024-03-05"), "Failed"),
            ("c", "USD", "EUR", d("2024-03-09"), d("2024-03-01"), "Requested"),
            ("e", "USD", None, d("2024-03-01"), d("2024-03-02"), "Requested"),
            ("f", "USD", "EURO", d("2024-03-01"), d("2024-03-02"), "Requested"),
            ("g", "USD", "usd", d("2024-03-01"), d("2024-03-02"), "Requested"),
            ("h", "USD", "MXN", None, d("2024-03-02"), "Requested"),
            ("i", "USD", "MXN", d("2024-03-09"), d("2024-03-11"), "Requested"),
            ("j", "USD", "MXN", d("2024-03-09"), d("2024-03-11"), "Completed")]
    return spark.createDataFrame(rows, RANGE_SCHEMA)


def test_request_ranges_expand_inclusive_days(spark):
    got = rows_of(request_ranges(ranges_df(spark)).where(F.col("request_id").isin("a", "b", "c")))
    assert got == [("a", "USD", "MXN", d("2024-02-28")), ("a", "USD", "MXN", d("2024-02-29")),
                   ("a", "USD", "MXN", d("2024-03-01")), ("b", "USD", "MXN", d("2024-03-05"))]


def test_invalid_range_requests(spark):
    got = {r.request_id: r.reason for r in invalid_range_requests(ranges_df(spark)).collect()}
    assert got == {"c": "reversed", "e": "bad_currency", "f": "bad_currency", "g": "bad_currency",
                   "h": "missing_date"}


WIDE_SCHEMA = "id long, feed string, date_val date, " + ", ".join(f"{c} double" for c in PAIR_COLUMNS) + \
    ", updated_at timestamp_ntz"


def wide_df(spark):
    def row(i, day, mxn, upd):
        vals = [float(k) if k % 7 else None for k in range(len(PAIR_COLUMNS))]
        vals[PAIR_COLUMNS.index("usdmxn")] = mxn
        return (i, "fx", day, *vals, upd)

    t = dt.datetime(2025, 1, 10)
    return spark.createDataFrame([row(1, d("2025-01-01"), 20.0, t), row(2, d("2025-01-02"), 21.0, t),
                                  row(3, d("2025-01-02"), 22.0, t), row(3, d("2025-01-02"), 22.0, t),
                                  row(4, None, 23.0, t)], WIDE_SCHEMA)


def test_unpivot_keeps_every_cell_and_pivots_back(spark):
    w = wide_df(spark)
    long = unpivot_rates(w)
    assert long.count() == 5 * 169
    back = pivot_rates(long.dropDuplicates()).select(w.columns)
    assert rows_of(back) == rows_of(w.dropDuplicates())


def test_daily_change_pairs_every_combination(spark):
    w = wide_df(spark)
    single = rows_of(pair_daily_change(w, "usdmxn").select("prev_usdmxn", "usdmxn", "prc_change"))
    assert single == [(20.0, 21.0, 5.0), (20.0, 22.0, 10.0), (20.0, 22.0, 10.0)]
    allpairs = wide_daily_change(w)
    assert allpairs.count() == 3 * 169
    assert rows_of(allpairs.where(F.col("pair") == "USDMXN").select("prev_rate", "rate", "prc_change")) == single


def test_daily_change_of_all_pairs_broadcasts_no_packed_rows(spark, scratch):
    wide_df(spark).write.parquet(f"{scratch}/wide")
    assert "Broadcast" not in plan_after_run(wide_daily_change(spark.read.parquet(f"{scratch}/wide")))
