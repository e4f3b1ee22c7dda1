"""Tables kept from run to run under one root, in folders that never change once they are complete.

Each run of a job writes ``<root>/<table>/<run>.<attempt>``. A folder counts from the moment it
holds the ``_SUCCESS`` file, which Spark writes last. A stop at any time therefore
leaves the state before it, and the same run can be started again: it reads the steps that
are complete and repeats the others in new folders. Run names sort in the order of the runs.

A table may be split by calendar month (``month=YYYY-MM``). Readers name the months they need, and
no other folder is listed or opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.sources.tables import exists, list_names

MONTH = "month"


class History:
    """The tables of one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def finished(self, table: str, before: str | None = None) -> dict[str, str]:
        """The folder of every complete run in order, or of those ``before`` a run."""
        found = {}
        for name in sorted(list_names(self.spark, f"{self.root}/{table}")):
            run, folder = name.rsplit(".", 1)[0], f"{self.root}/{table}/{name}"
            if run not in found and (before is None or run < before) and exists(self.spark, f"{folder}/_SUCCESS"):
                found[run] = folder
        return found

    def once(self, table: str, run: str, make: Callable[[], DataFrame], by_month: bool = False) -> None:
        """Store what ``make`` returns as the run's part of a table, unless a complete part is there."""
        if run in self.finished(table):
            return
        attempts = [n for n in list_names(self.spark, f"{self.root}/{table}") if n.rsplit(".", 1)[0] == run]
        writer = make().write
        (writer.partitionBy(MONTH) if by_month else writer).parquet(f"{self.root}/{table}/{run}.{len(attempts):03d}")

    def read(self, table: str, run: str, schema: str | None = None) -> DataFrame:
        """What one complete run stored; a part split by month needs its schema, as it may hold no month."""
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(self.finished(table)[run])

    def latest(self, table: str, before: str | None = None) -> DataFrame:
        """What the last complete run stored."""
        return self.spark.read.parquet(list(self.finished(table, before).values())[-1])

    def months(self, table: str, before: str | None = None) -> dict[str, list[str]]:
        """The folders that hold each month, the oldest first."""
        found: dict[str, list[str]] = {}
        for folder in self.finished(table, before).values():
            for name in list_names(self.spark, folder):
                if name.startswith(f"{MONTH}="):
                    found.setdefault(name[len(MONTH) + 1:], []).append(f"{folder}/{name}")
        return found

    def read_folders(self, folders: Sequence[str], schema: str) -> DataFrame:
        """The rows of some months' folders, none for no folder."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)


def month_of(date_col: str) -> Column:
    """The name of a date's month, by which tables are split."""
    return F.date_format(date_col, "yyyy-MM").alias(MONTH)


def by_month(rows: DataFrame, date_col: str) -> DataFrame:
    """Add the month and gather each month's rows in few partitions; adaptive execution splits large months."""
    return rows.select("*", month_of(date_col)).hint("rebalance", MONTH)


def month_name(day: dt.date) -> str:
    return f"{day:%Y-%m}"


def in_months(date_col: str, months: Iterable[str]) -> Column:
    """Whether a date lies in one of the months, as few plain ranges that a scan can use to skip data."""
    ranges: list[list[dt.date]] = []
    for month in sorted(months):
        start = dt.date.fromisoformat(f"{month}-01")
        end = (start + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    found = F.lit(False)
    for start, end in ranges:
        found = found | ((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end)))
    return found
