"""Late changes to published weeks, and cross rates, on hand-made rows."""

from fxseries.operators.ranges import requested_rates
from fxseries.operators.restatements import weekly_restatements
from support import d, rows_of, ts


def test_a_correction_at_publication_restates_its_week_only(spark):
    monday, tuesday = d("2024-01-01"), d("2024-01-02")
    quotes = spark.createDataFrame(
        [("fx", "USDMXN", monday, 10.0, ts("2024-01-02")), ("fx", "USDMXN", tuesday, 20.0, ts("2024-01-03")),
         ("fx", "USDMXN", tuesday, 40.0, ts("2024-01-09")),  # the very time of publication is late
         ("fx", "USDMXN", d("2024-01-08"), 5.0, ts("2024-01-15")),
         ("fx", "USDEUR", monday, None, ts("2024-02-01")), ("fx", "USDEUR", monday, None, ts("2024-02-01"))],
        "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz")
    assert rows_of(weekly_restatements(quotes)) == [
        ("fx", "USDEUR", monday, None, None, None, 0, None, None, None, 1, 2),
        ("fx", "USDMXN", monday, 20.0, 20.0, 15.0, 2, 40.0, 40.0, 25.0, 2, 1)]


def test_rates_cross_through_usd_and_are_never_filled_in(spark):
    day, after = d("2024-01-01"), d("2024-01-02")
    ranges = spark.createDataFrame(
        [("a", " eur", "MXN", day, after), ("b", "MXN", "USD", day, day), ("c", "USD", "USD", day, day),
         ("d", "USD", "MXN", after, day)],
        "request_id string, base_currency string, target_currency string, start_date date, end_date date")
    rates = spark.createDataFrame(
        [("USDEUR", day, 0.5), ("USDMXN", day, 18.0), ("USDMXN", day, 22.0), ("USDMXN", day, float("nan")),
         ("USDMXN", day, -1.0), ("USDMXN", after, 21.0), ("USDEUR", after, 0.0)],
        "pair string, date_val date, rate double")
    assert rows_of(requested_rates(ranges, rates)) == [
        ("a", "EUR", "MXN", day, 40.0), ("a", "EUR", "MXN", after, None), ("b", "MXN", "USD", day, 0.05)]
