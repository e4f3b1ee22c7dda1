"""Work items, the per-date ledger and the per-request verdicts of an extraction run.

The ledger has one key, ``(process_name, extract_date)``: a date fetched for
one request counts for every request of the same process. Each step is a
join on that key or on the request id; results are small per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxseries.operators.requests import COMPLETED, FAILED, LEDGER_KEYS, status_buckets
from fxseries.operators.series import timestamp_ntz

LEDGER_COLUMNS = ["request_id", "process_name", "extract_date", "status", "record_count",
                  "ts_requested", "ts_completed"]
REQUEST_COLUMNS = ["id", "process_name", "additional_info", "status", "ts_requested", "ts_completed"]


def work_items(date_status: DataFrame, fetched: DataFrame) -> DataFrame:
    """One item per request date with its final status.

    Items sharing a key share the key's single fetch. 'Completed' when the
    date was done before the run or the fetch succeeded, else 'Failed';
    ``error_message`` is the fetch's, NULL when the date was not fetched.
    """
    result = fetched.select(*LEDGER_KEYS, F.col("status").alias("_fetch"),
                            F.col("error_message").alias("_error"))
    status = (F.when(F.col("initial_status") == COMPLETED, F.lit(COMPLETED))
              .when(F.col("_fetch") == COMPLETED, F.lit(COMPLETED))
              .otherwise(F.lit(FAILED)))
    return (date_status.join(result, list(LEDGER_KEYS), "left")
            .select("request_id", "process_name", "extract_date", "initial_status",
                    status.alias("status"), F.col("_error").alias("error_message")))


def ledger_upsert(ledger: DataFrame, fetched: DataFrame, request_dates: DataFrame,
                  requests: DataFrame, run_ts: dt.datetime | str | Column) -> DataFrame:
    """The ledger after a run: fetched keys updated in place or inserted once.

    Existing rows of a fetched key all take the fetch's status, and
    ``ts_completed`` becomes ``run_ts`` only when that status is 'Completed'.
    A key without rows gets one new row, attributed to the smallest pending
    request id of the process that lists the date. Other rows are unchanged.
    """
    ts = timestamp_ntz(run_ts)
    new = fetched.select(*LEDGER_KEYS, F.col("status").alias("_new"))
    updated = (ledger.join(new, list(LEDGER_KEYS), "left")
               .select("request_id", "process_name", "extract_date",
                       F.coalesce("_new", "status").alias("status"), "record_count", "ts_requested",
                       F.when(F.col("_new") == COMPLETED, ts).otherwise(F.col("ts_completed"))
                       .alias("ts_completed")))
    first_request = (request_dates.groupBy(*LEDGER_KEYS).agg(F.min("request_id").alias("request_id"))
                     .join(requests.select(F.col("id").alias("request_id"), "ts_requested"), "request_id"))
    inserted = (new.join(ledger.select(*LEDGER_KEYS).distinct(), list(LEDGER_KEYS), "left_anti")
                .join(first_request, list(LEDGER_KEYS))
                .select("request_id", "process_name", "extract_date", F.col("_new").alias("status"),
                        F.lit(1).cast("int").alias("record_count"), "ts_requested",
                        F.when(F.col("_new") == COMPLETED, ts).alias("ts_completed")))
    return updated.unionByName(inserted).select(*LEDGER_COLUMNS)


def request_verdicts(pending_requests: DataFrame, items: DataFrame, invalid: DataFrame) -> DataFrame:
    """Final date lists and verdict per pending request.

    'Failed' when any of its dates failed or its list is invalid, else
    'Completed' (also when all its dates were done before the run).
    """
    buckets = status_buckets(pending_requests, items, "status", (COMPLETED, FAILED))
    flagged = invalid.select(F.col("id").alias("request_id"), F.lit(True).alias("_invalid"))
    verdict = (F.when((F.size("failed_dates") > 0) | F.col("_invalid").isNotNull(), F.lit(FAILED))
               .otherwise(F.lit(COMPLETED)))
    return (buckets.join(flagged, "request_id", "left")
            .select("request_id", "process_name", "completed_dates", "failed_dates",
                    verdict.alias("status")))


def request_finalize(requests: DataFrame, verdicts: DataFrame,
                     run_ts: dt.datetime | str | Column) -> DataFrame:
    """The request table after a run: pending requests take their verdict.

    ``ts_completed`` becomes ``run_ts`` on a 'Completed' verdict and otherwise
    stays; requests without a verdict are unchanged in every column.
    """
    ts = timestamp_ntz(run_ts)
    v = verdicts.select(F.col("request_id").alias("id"), F.col("status").alias("_verdict"))
    return (requests.join(v, "id", "left")
            .select("id", "process_name", "additional_info",
                    F.coalesce("_verdict", "status").alias("status"), "ts_requested",
                    F.when(F.col("_verdict") == COMPLETED, ts).otherwise(F.col("ts_completed"))
                    .alias("ts_completed")))
