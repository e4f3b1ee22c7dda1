"""Day-over-day and week-over-week tables kept current while quote rows stream in.

Quote rows (corrections and late rows included) arrive through a Structured
Streaming source, and ``foreachBatch`` applies each micro-batch:

1. The batch's rows are appended to the log of rates. The current rate of a key
   is the one of its latest update, in whatever order and split rows arrive.
2. The changed days and the days after them, or the changed weeks and the weeks
   after them, are computed anew and appended under the batch's number. Rows of the log
   carry the number of their batch, so the log is shuffled once, by series, and joined with nothing.

Readers take the newest row of each key. A rate is never withdrawn, so no row has
to be deleted. A batch replayed after a failure appends the same rows again, which
changes nothing. After every so many batches, the newest rows are stored together; readers then
start from them and open later batches only, so reading does not slow down as batches add up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.operators.current import RATE_KEYS, SERIES_KEYS, current_rates
from fxseries.operators.incremental import WEEK_KEY
from fxseries.operators.series import compare_weeks, daily_change, weekly_values
from fxseries.sources.history import History
from fxseries.sources.tables import list_names

QUOTE_SCHEMA = "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz"
MONTH, BATCH, CHANGED = "month", "batch", "changed"
#: Batches after which the newest rows are stored together.
FOLD_EVERY = 50
# Days around a changed one whose rates its week and the next one are compared with.
REACH = 14


@dataclass(frozen=True)
class MaintainedTables:
    """Folders of the tables that one maintained stream keeps."""

    root: str

    @property
    def rates(self) -> str:
        return f"{self.root}/rates"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_change"

    @property
    def weekly(self) -> str:
        return f"{self.root}/weekly_comparison"


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: MaintainedTables,
                keep: Sequence[str] = ("daily",), run_ts: dt.datetime | str | None = None) -> None:
    """Apply one batch of quote rows to the maintained tables."""
    rows = batch.select(*RATE_KEYS, "rate", "updated_at")
    # Arriving files are few and large. Gathered by month, their rows are written by many tasks into few files.
    (rows.withColumns({BATCH: F.lit(batch_id).cast("long"), MONTH: F.trunc("date_val", "month")})
     .hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(tables.rates))
    near = F.explode(F.array(*[F.trunc(F.date_add("date_val", n), "month") for n in (-REACH, 0, REACH)]))
    # As many as the calendar has months, whatever the size of the batch.
    months = [r["m"] for r in rows.select(near.alias("m")).distinct().collect()]
    if not months:
        return
    log = spark.read.schema(f"{QUOTE_SCHEMA}, {BATCH} long, {MONTH} date").parquet(tables.rates)
    series = (log.where(F.col(MONTH).isin(months))
              .select(*RATE_KEYS, "rate", "updated_at", F.col(BATCH).eqNullSafe(batch_id).alias(CHANGED))
              .repartition(*SERIES_KEYS))
    rates = current_rates(series, changed=CHANGED)
    if "daily" in keep:
        _append(daily_change(rates, changed=CHANGED), tables.daily, batch_id, RATE_KEYS)
    if "weekly" in keep:
        weeks = compare_weeks(weekly_values(rates, changed=CHANGED), run_ts=run_ts, changed=CHANGED)
        _append(weeks, tables.weekly, batch_id, [*SERIES_KEYS, WEEK_KEY])


def _append(rows: DataFrame, path: str, batch_id: int, keys: Sequence[str]) -> None:
    """Store a batch's rows in a folder of their own, and fold the batches when it is time."""
    spark = rows.sparkSession
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{path}/{batch_id}")
    if batch_id - _folded(spark, path)[0] >= FOLD_EVERY:
        History(spark, f"{path}_folded").once("rows", f"{batch_id:018d}", lambda: _newest_rows(spark, path, keys))


def _folded(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The last batch whose rows are stored together with all earlier ones, and their folder."""
    found = History(spark, f"{path}_folded").finished("rows")
    last = max(found, default="-1")
    return int(last), [found[last]] if found else []


def _newest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key, with the number of its batch."""
    last, folders = _folded(spark, path)
    folders += [f"{path}/{name}" for name in list_names(spark, path) if name.isdigit() and int(name) > last]
    rows = spark.read.parquet(*folders)
    values = [c for c in rows.columns if c not in keys]
    # Few keys have several rows in one task, so combining them before the shuffle would only add a sort.
    newest = rows.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("row"))
    return newest.select(*keys, "row.*").select(*rows.columns)


def _newest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    return _newest_rows(spark, path, keys).drop(BATCH)


def maintain(spark: SparkSession, source: DataFrame, tables: MaintainedTables, checkpoint_path: str,
             keep: Sequence[str] = ("daily",), run_ts: dt.datetime | str | None = None,
             available_now: bool = True):
    """Run the maintenance stream over a streaming DataFrame of quote rows.

    With ``available_now`` the call processes everything available and
    returns; otherwise it returns the running query.
    """
    writer = (source.writeStream
              .foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, tables, keep, run_ts))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def quote_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quote rows from Parquet files landing in a folder, oldest files first."""
    reader = spark.readStream.schema(QUOTE_SCHEMA).option("maxFileAge", "3650000d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_daily(spark: SparkSession, tables: MaintainedTables) -> DataFrame:
    """The maintained day-over-day changes."""
    return _newest(spark, tables.daily, RATE_KEYS)


def read_weekly(spark: SparkSession, tables: MaintainedTables) -> DataFrame:
    """The maintained weekly comparison."""
    return _newest(spark, tables.weekly, [*SERIES_KEYS, WEEK_KEY])
