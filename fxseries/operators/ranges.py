"""Requests for one currency pair over a date range, both ends included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxseries.functions.values import stable_mean, strip_padding
from fxseries.operators.fetch import fetch
from fxseries.operators.requests import COMPLETED, FAILED, PENDING_STATUSES
from fxseries.sources.service import Service

MISSING_DATE, REVERSED, BAD_CURRENCY = "missing_date", "reversed", "bad_currency"
SUCCESS, FAILURE = "success", "failure"
CALL_KEYS = ("base_currency", "target_currency", "extract_date")
_CODE = r"^[A-Z]{3}$"


def _code(col: str) -> Column:
    return F.upper(strip_padding(F.col(col)))


def normalized(ranges: DataFrame) -> DataFrame:
    """Currency codes stripped of padding (any whitespace) and upper-cased; NULL stays NULL."""
    return ranges.withColumns({"base_currency": _code("base_currency"),
                               "target_currency": _code("target_currency")})


def request_ranges(ranges: DataFrame) -> DataFrame:
    """One row per request and day from start to end; reversed or open ranges give none.

    A range expands inside its own row, so the work of a request stays in the
    task that read it and is bounded by the length of the range.
    """
    ok = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (
        F.col("start_date") <= F.col("end_date"))
    return (normalized(ranges).where(ok)
            .select("request_id", "base_currency", "target_currency",
                    F.explode(F.sequence("start_date", "end_date")).alias("extract_date")))


def _reason(base_col: str = "base_currency", target_col: str = "target_currency") -> Column:
    base, target = F.col(base_col), F.col(target_col)
    bad_code = (base.isNull() | target.isNull() | ~base.rlike(_CODE) | ~target.rlike(_CODE)
                | (base == target))
    return (F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit(MISSING_DATE))
            .when(F.col("start_date") > F.col("end_date"), F.lit(REVERSED))
            .when(F.coalesce(bad_code, F.lit(True)), F.lit(BAD_CURRENCY)))


def invalid_range_requests(ranges: DataFrame) -> DataFrame:
    """Requests that cannot be expanded or name no usable pair, with the first reason."""
    return (normalized(ranges).select("request_id", _reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def requested_rates(ranges: DataFrame, rates: DataFrame) -> DataFrame:
    """How much target currency one unit of base currency buys, per valid request and day.

    ``rates`` holds current USD rates (``pair``, ``date_val`` and ``rate``) of all
    feeds; a currency's rate on a day is their mean, without values that are
    NULL, not finite or not positive. The result is NULL when a currency has no
    rate on that very day. USD is 1 on every day.
    """
    usable = rates.where((F.col("rate") > 0) & (F.col("rate") < float("inf")))
    usd_rates = usable.groupBy("pair", "date_val").agg(stable_mean(F.col("rate")).alias("_rate"))
    days = request_ranges(normalized(ranges).where(_reason().isNull()))
    for side in ("base", "target"):
        code = F.col(f"{side}_currency")
        found = usd_rates.select(F.col("pair").alias("_pair"), F.col("date_val").alias("extract_date"),
                                 F.col("_rate").alias("_found"))
        days = (days.withColumn("_pair", F.concat(F.lit("USD"), code))
                .join(found, ["_pair", "extract_date"], "left")
                .withColumn(f"_{side}", F.when(code == "USD", F.lit(1.0)).otherwise(F.col("_found")))
                .drop("_pair", "_found"))
    return days.select("request_id", "base_currency", "target_currency", "extract_date",
                       (F.col("_target") / F.col("_base")).alias("rate"))


def range_work_items(ranges: DataFrame, service: Service) -> DataFrame:
    """Per-day outcome of every pending, valid range request.

    Each distinct (base, target, date) is called once, however many requests
    share it. ``error_message`` is NULL on success and names the failure
    otherwise (the call's error, the HTTP status or an unusable reply).
    """
    pend = normalized(ranges).where(F.col("status").isin(*PENDING_STATUSES)).where(_reason().isNull())
    days = request_ranges(pend)
    calls = days.select(*CALL_KEYS).distinct()
    replies = fetch(calls, service)
    message = (F.when(F.col("status") == COMPLETED, F.lit(None).cast("string"))
               .when(F.col("error_message").isNotNull() & (F.col("error_message") != ""),
                     F.col("error_message"))
               .when(F.col("http_status").isNotNull() & (F.col("http_status") != 200),
                     F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
               .otherwise(F.lit("unusable reply")))
    outcome = replies.select(*CALL_KEYS,
                             F.when(F.col("status") == COMPLETED, F.lit(SUCCESS))
                             .otherwise(F.lit(FAILURE)).alias("_s"),
                             message.alias("_m"))
    return (days.join(outcome, list(CALL_KEYS))
            .select("request_id", "extract_date", F.col("_s").alias("status"),
                    F.col("_m").alias("error_message")))


def range_request_status(ranges: DataFrame, items: DataFrame) -> DataFrame:
    """The range request table with each pending request's new status.

    'Failed' when any day failed or the request is invalid, else
    'Completed'; requests that are not pending are unchanged in every column,
    and codes keep their stored spelling.
    """
    per_request = (items.groupBy("request_id")
                   .agg(F.max(F.col("status") == FAILURE).alias("_any_failed")))
    codes = {"_base": _code("base_currency"), "_target": _code("target_currency")}
    is_pending = F.col("status").isin(*PENDING_STATUSES)
    verdict = (F.when(~is_pending, F.col("status"))
               .when(_reason("_base", "_target").isNotNull()
                     | F.coalesce(F.col("_any_failed"), F.lit(True)), F.lit(FAILED))
               .otherwise(F.lit(COMPLETED)))
    return (ranges.withColumns(codes).join(per_request, "request_id", "left")
            .select(*[verdict.alias("status") if c == "status" else F.col(c) for c in ranges.columns]))
