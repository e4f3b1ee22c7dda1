"""Requests, date status, fetching and one whole extraction run on hand-made tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fxseries.operators.requests import (
    date_status,
    initial_status_buckets,
    invalid_requests,
    pending_requests,
    request_dates,
)
from fxseries.sources.landing import write_files
from support import d, rows_of

REQ_SCHEMA = ("id long, process_name string, additional_info string, status string, "
              "ts_requested timestamp_ntz, ts_completed timestamp_ntz")
LEDGER_SCHEMA = ("request_id long, process_name string, extract_date date, status string, "
                 "record_count int, ts_requested timestamp_ntz, ts_completed timestamp_ntz")
RUN_TS = dt.datetime(2025, 2, 1)
T0 = dt.datetime(2025, 1, 20)


def info(*days):
    return '{"dates": [' + ", ".join(f'"2025-01-{x:02d}"' for x in days) + "]}"


@pytest.fixture
def requests(spark):
    rows = [(1, "fx", info(1, 2, 3), "Requested", T0, None),
            (2, "fx", info(3, 4, 6), "Failed", T0, None),
            (3, "fx", info(1), "Completed", T0, T0),
            (4, "other", info(2), "Requested", T0, None),
            (5, "fx", None, "Requested", T0, None)]
    return spark.createDataFrame(rows, REQ_SCHEMA)


@pytest.fixture
def ledger(spark):
    rows = [(3, "fx", d("2025-01-01"), "Completed", 1, T0, T0),
            (4, "other", d("2025-01-02"), "Completed", 1, T0, T0),
            (2, "fx", d("2025-01-04"), "Failed", 1, T0, None)]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


# Made-up request texts, including broken ones.
ODD_INFOS = [
    (10, None, "missing", None),
    (11, "   ", "missing", None),
    (12, "dates=2021-01-01", "unparsable", None),
    (13, "[1]", "unparsable", None),
    (14, "{}", "no_dates", None),
    (15, '{"dates": []}', "no_dates", []),
    (16, '{"dates": "2021-01-01"}', "no_dates", None),
    (17, '{"dates": ["2021-02-30", "2021-03-01"]}', "bad_date", ["2021-02-30", "2021-03-01"]),
    (18, '{"dates": [" 2021-03-01", "2021-03-01"]}', "bad_date", [" 2021-03-01", "2021-03-01"]),
    (19, '{"dates": [20210304, "2021-03-01"]}', "bad_date", ["20210304", "2021-03-01"]),
    (20, '{"note": "x", "dates": ["2021-03-01", "2021-03-01"]}', None, ["2021-03-01", "2021-03-01"]),
    (21, '{"dates": ["2021-03-01", null]}', "bad_date", ["2021-03-01", "null"]),
    (22, '{\n  "dates": [\n    "2021-03-02"\n  ]\n}', None, ["2021-03-02"]),
]


@pytest.fixture
def odd_requests(spark):
    rows = [(i, "fx", text, "Requested", T0, None) for i, text, _, _ in ODD_INFOS]
    rows += [(30, "fx", info(1), "requested", T0, None), (31, "fx", info(1), " Requested", T0, None),
             (32, "fx", info(1), "Failed ", T0, None)]
    return spark.createDataFrame(rows, REQ_SCHEMA)


def test_pending_requests_parse_date_lists(spark, odd_requests):
    got = {r.id: r.dates for r in pending_requests(odd_requests).collect()}
    assert got == {i: dates for i, _, _, dates in ODD_INFOS}


def test_invalid_requests_first_reason(spark, odd_requests):
    got = {r.id: r.reason for r in invalid_requests(odd_requests).collect()}
    assert got == {i: reason for i, _, reason, _ in ODD_INFOS if reason}


def test_request_dates_keep_valid_distinct_dates(spark, odd_requests):
    got = rows_of(request_dates(odd_requests).select("request_id", "extract_date"))
    assert got == [(17, d("2021-03-01")), (18, d("2021-03-01")), (19, d("2021-03-01")),
                   (20, d("2021-03-01")), (21, d("2021-03-01")), (22, d("2021-03-02"))]


def test_date_status_and_buckets(spark, requests, ledger):
    status = rows_of(date_status(request_dates(requests), ledger))
    assert (1, "fx", d("2025-01-01"), "Completed") in status
    assert (4, "other", d("2025-01-02"), "Completed") in status
    assert (2, "fx", d("2025-01-04"), "Failed") in status
    assert (1, "fx", d("2025-01-02"), "Untracked") in status
    buckets = {r.request_id: (r.completed_dates, r.failed_dates, r.untracked_dates)
               for r in initial_status_buckets(requests, ledger).collect()}
    assert buckets[1] == ([d("2025-01-01")], [], [d("2025-01-02"), d("2025-01-03")])
    assert buckets[5] == ([], [], [])
    assert 3 not in buckets


def test_small_files_are_written_by_many_tasks(spark, scratch):
    files = spark.range(0, 40, 1, 1).select(F.format_string("errors/fx/%d.err", "id").alias("path"), F.lit("busy").alias("body"))
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("small files", "write small files")
    try:
        assert write_files(files, scratch) == 40
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = {s for job in tracker.getJobIdsForGroup("small files") for s in tracker.getJobInfo(job).stageIds}
    tasks = [found.numTasks for found in map(tracker.getStageInfo, stages) if found]
    assert max(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(os.listdir(f"{scratch}/errors/fx")) == 40


def test_each_date_list_is_parsed_once(requests):
    plan = invalid_requests(requests)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("parsejson(") == 2  # one parse, and one that finds text after the value
