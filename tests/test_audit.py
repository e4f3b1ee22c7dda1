"""The first missing step of requested dates."""

import datetime as dt

from fxseries.operators.audit import delivery_audit
from support import d, rows_of


def test_each_missing_step_is_named_and_counts_do_not_multiply(spark):
    t = dt.datetime(2025, 1, 9)
    days = [d(f"2025-01-0{i}") for i in range(1, 5)]
    listed = '{"dates": ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04", "2025-01-04", "2025-02-30"]}'
    requests = spark.createDataFrame(
        [(1, "fx", listed, "Completed"), (2, "fx", '{"dates": ["2025-01-01"]}', "Requested")],
        "id long, process_name string, additional_info string, status string")
    ledger = spark.createDataFrame(
        [("fx", days[0], "Completed"), ("fx", days[0], "Failed"), ("fx", days[1], "Completed"),
         ("fx", days[2], "Completed"), ("other", days[3], "Completed")],
        "process_name string, extract_date date, status string")
    # Made-up landed files: two of the first day, one of them listed twice, one of the third and a broken one.
    body = '{{"success": true, "date": "{}", "quotes": {{"USDMXN": 20.5}}}}'
    raw = spark.createDataFrame(
        [("landing/fx/a.json", t, body.format(days[0])), ("landing/fx/a.json", t, body.format(days[0])),
         ("landing/fx/a_r2.json", t, body.format(days[0])), ("landing/fx/c.json", t, body.format(days[2])),
         ("landing/fx/b.json", t, "{}")], "filename string, last_modified timestamp_ntz, data string")
    quotes = spark.createDataFrame(
        [("fx", "USDMXN", days[0], 20.5, t), ("fx", "USDEUR", days[0], 0.9, t), ("fx", "USDMXN", days[2], None, t)],
        "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz")
    found = delivery_audit(requests, ledger, raw, quotes)
    assert found.columns == ["process_name", "extract_date", "n_requests", "ledger_status", "n_files", "n_rates",
                             "missing_step"]
    assert rows_of(found) == [("fx", days[0], 2, "Completed", 2, 2, None), ("fx", days[1], 1, "Completed", 0, 0, "file"),
                              ("fx", days[2], 1, "Completed", 1, 0, "rates"),
                              ("fx", days[3], 1, "Untracked", 0, 0, "fetch")]
