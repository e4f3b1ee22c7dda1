"""Pending extraction requests, their wanted dates and each date's status before a run.

A request lists its wanted dates as JSON text, ``{"dates": ["2021-03-04", ...]}``.
All parsing is done with Spark's JSON functions, row by row on the executors;
a request's date list is bounded by the size of its own row, so expanding it
never gathers data from other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxseries.functions.json import field, is_array, is_object, parse_json, strict_iso_date
from fxseries.functions.values import strip_padding

PENDING_STATUSES = ("Requested", "Failed")
COMPLETED, FAILED, UNTRACKED = "Completed", "Failed", "Untracked"
LEDGER_KEYS = ("process_name", "extract_date")

# Reasons a pending request's date list cannot be used, in the order tested.
MISSING, UNPARSABLE, NO_DATES, BAD_DATE = "missing", "unparsable", "no_dates", "bad_date"


def pending(requests: DataFrame, statuses: Sequence[str] | None = PENDING_STATUSES,
            process_name: str | None = None) -> DataFrame:
    """Requests whose status is exactly one of ``statuses`` (case and spaces count); None takes any status."""
    cond = F.lit(True) if statuses is None else F.col("status").isin(*statuses)
    if process_name is not None:
        cond = cond & (F.col("process_name") == process_name)
    return requests.where(cond)


def _with_dates(requests: DataFrame) -> DataFrame:
    blank = F.col("additional_info").isNull() | (strip_padding(F.col("additional_info")) == "")
    # Exploding an array of one value keeps the optimiser from copying the parsing into every use of its result.
    parsed = requests.select("*", F.explode(F.array(parse_json(F.col("additional_info")))).alias("_doc"))
    doc = F.col("_doc")
    raw = field(doc, "$.dates")
    usable = is_object(doc) & is_array(raw)
    dates = F.when(usable, F.transform(F.try_variant_get(raw, "$", "array<string>"),
                                       lambda d: F.coalesce(d, F.lit("null"))))
    return parsed.select(*requests.columns, blank.alias("_blank"), is_object(doc).alias("_object"),
                         F.explode(F.array(dates)).alias("dates"))


def pending_requests(requests: DataFrame, statuses: Sequence[str] = PENDING_STATUSES) -> DataFrame:
    """Pending requests with their wanted-date lists.

    ``dates`` holds the elements of the ``"dates"`` array in listed order,
    repeats kept; non-string elements appear as JSON text. It is NULL when the
    info is NULL, blank, not a JSON object, lacks ``"dates"``, or ``"dates"``
    is not an array.
    """
    return _with_dates(pending(requests, statuses)).select("id", "process_name", "status", "dates")


def _valid_dates():
    return F.filter(F.transform("dates", strict_iso_date), lambda d: d.isNotNull())


def invalid_requests(requests: DataFrame, statuses: Sequence[str] = PENDING_STATUSES) -> DataFrame:
    """Pending requests whose date list cannot be used, with the first reason found.

    Reasons in order: missing (NULL or blank info), unparsable (not JSON or
    not an object), no_dates (no array under ``"dates"``, or an empty one) and
    bad_date (an element that is not a real date written YYYY-MM-DD).
    Repeated dates are not a reason.
    """
    df = _with_dates(pending(requests, statuses))
    bad_element = F.exists("dates", lambda d: strict_iso_date(d).isNull())
    reason = (F.when(F.col("_blank"), F.lit(MISSING))
              .when(~F.col("_object"), F.lit(UNPARSABLE))
              .when(F.col("dates").isNull() | (F.size("dates") == 0), F.lit(NO_DATES))
              .when(bad_element, F.lit(BAD_DATE)))
    return (df.select("id", "process_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def request_dates(requests: DataFrame, statuses: Sequence[str] | None = PENDING_STATUSES) -> DataFrame:
    """One row per pending request and distinct valid date of its list.

    Invalid elements are skipped while the request's other dates still count.
    """
    df = _with_dates(pending(requests, statuses))
    return df.select(F.col("id").alias("request_id"), "process_name",
                     F.explode(F.array_distinct(_valid_dates())).alias("extract_date"))


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Per process and date: whether any ledger row is 'Completed'.

    Ledger rows of every request count; the aggregate is partial before the
    shuffle and yields one row per key.
    """
    return (ledger.groupBy(*LEDGER_KEYS)
            .agg(F.max(F.col("status") == COMPLETED).alias("_done")))


def date_status(dates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each request date's status before the run, matched on process and date.

    'Completed' if any ledger row of the key is, else 'Failed' if any row
    exists, else 'Untracked'. Another process's rows never match.
    """
    status = (F.when(F.col("_done"), F.lit(COMPLETED))
              .when(F.col("_done").isNotNull(), F.lit(FAILED))
              .otherwise(F.lit(UNTRACKED)))
    return (dates.join(ledger_state(ledger), list(LEDGER_KEYS), "left")
            .select("request_id", "process_name", "extract_date", status.alias("initial_status")))


def _sorted_dates_where(status_col: str, value: str):
    return F.array_sort(F.array_distinct(
        F.collect_list(F.when(F.col(status_col) == value, F.col("extract_date")))))


def _empty_dates():
    return F.array().cast("array<date>")


def status_buckets(pending_reqs: DataFrame, items: DataFrame, status_col: str,
                   statuses: Sequence[str]) -> DataFrame:
    """Per pending request, one ascending date list per status (empty, never NULL).

    The grouping is by request, and a request's items come from its own date
    list, so each group is bounded by one input row.
    """
    names = {s: f"{s.lower()}_dates" for s in statuses}
    grouped = (items.groupBy("request_id")
               .agg(*[_sorted_dates_where(status_col, s).alias(n) for s, n in names.items()]))
    return (pending_reqs.select(F.col("id").alias("request_id"), "process_name")
            .join(grouped, "request_id", "left")
            .select("request_id", "process_name",
                    *[F.coalesce(n, _empty_dates()).alias(n) for n in names.values()]))


def initial_status_buckets(requests: DataFrame, ledger: DataFrame,
                           statuses: Sequence[str] = PENDING_STATUSES) -> DataFrame:
    """Completed, failed and untracked date lists of every pending request before fetching."""
    pend = pending(requests, statuses)
    items = date_status(request_dates(requests, statuses), ledger)
    return status_buckets(pend, items, "initial_status", (COMPLETED, FAILED, UNTRACKED))
