"""Maintained daily and weekly tables fed by a stream of quote rows, late corrections included."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from fxseries.operators.current import current_rates
from fxseries.operators.series import daily_change, weekly_comparison
from fxseries.streaming import maintained
from fxseries.streaming.maintained import (
    MaintainedTables,
    apply_batch,
    maintain,
    quote_stream,
    read_daily,
    read_weekly,
)
from support import rows_of

SCHEMA = "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz"
RUN_TS = dt.datetime(2025, 2, 1)


def history(seed=7, days=80):
    """A made-up quote history with gaps, NULLs, repeats and late corrections."""
    rng = random.Random(seed)
    start = dt.date(2024, 12, 20)
    rows = []
    for pair in ("USDMXN", "USDEUR"):
        for i in range(days):
            day = start + dt.timedelta(days=i)
            if rng.random() < 0.1:
                continue
            rate = None if rng.random() < 0.05 else round(rng.uniform(10, 30), 4)
            upd = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, minutes=rng.randint(0, 600))
            rows.append(("fx", pair, day, rate, upd))
            if rng.random() < 0.1:
                rows.append(("fx", pair, day, round(rng.uniform(10, 30), 4), upd + dt.timedelta(days=rng.randint(3, 40))))
            if rng.random() < 0.05:
                rows.append(rows[-1])
    return sorted(rows, key=lambda r: r[4])


def write_batches(spark, folder, rows, cuts):
    """One Parquet file per slice of arrival order, with increasing file times."""
    bounds = [0, *cuts, len(rows)]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = f"{folder}/batch{i:03d}"
        spark.createDataFrame(rows[lo:hi], SCHEMA).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            t = 1_700_000_000 + i * 60
            os.utime(os.path.join(part, name), (t, t))


def run(spark, source, root, keep):
    tables = MaintainedTables(f"{root}/tables")
    maintain(spark, quote_stream(spark, f"{source}/*", max_files_per_trigger=1), tables,
             f"{root}/checkpoint", keep, RUN_TS)
    return tables


def test_stream_equals_batch_for_any_split(spark, scratch):
    rows = history()
    expected_daily = rows_of(daily_change(current_rates(spark.createDataFrame(rows, SCHEMA))))
    expected_weekly = rows_of(weekly_comparison(current_rates(spark.createDataFrame(rows, SCHEMA)), run_ts=RUN_TS))
    rng = random.Random(3)
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    write_batches(spark, f"{scratch}/src", rows, cuts)
    tables = run(spark, f"{scratch}/src", f"{scratch}/state", ("daily", "weekly"))
    assert rows_of(read_daily(spark, tables)) == expected_daily
    weekly = read_weekly(spark, tables)
    assert rows_of(weekly.select(*weekly_comparison(current_rates(spark.createDataFrame(rows[:1], SCHEMA)),
                                                    run_ts=RUN_TS).columns)) == expected_weekly


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    rows = history(seed=11, days=40)
    half = len(rows) // 2
    write_batches(spark, f"{scratch}/src", rows[:half], [half // 2])
    run(spark, f"{scratch}/src", f"{scratch}/state", ("daily",))
    # More files arrive; the same checkpoint picks up only the new ones.
    write_batches(spark, f"{scratch}/src2", rows[half:], [])
    os.rename(f"{scratch}/src2/batch000", f"{scratch}/src/batch900")
    tables = run(spark, f"{scratch}/src", f"{scratch}/state", ("daily",))
    expected = rows_of(daily_change(current_rates(spark.createDataFrame(rows, SCHEMA))))
    assert rows_of(read_daily(spark, tables)) == expected


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = history(seed=5, days=20)
    batch = spark.createDataFrame(rows, SCHEMA)
    tables = MaintainedTables(f"{scratch}/tables")
    apply_batch(spark, batch, 0, tables, ("daily",))
    apply_batch(spark, batch, 0, tables, ("daily",))
    assert rows_of(read_daily(spark, tables)) == rows_of(daily_change(current_rates(batch)))


def test_a_batch_joins_its_rows_with_nothing(spark, scratch, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("the log of rates must be shuffled once, not joined")

    monkeypatch.setattr(type(spark.range(0)), "join", refuse)
    tables = MaintainedTables(f"{scratch}/tables")
    rows = [("fx", "USDEUR", dt.date(2025, 1, 5) + dt.timedelta(days=n), 1.0 + n, dt.datetime(2025, 1, 20)) for n in range(9)]
    apply_batch(spark, spark.createDataFrame(rows, SCHEMA), 0, tables, ("daily", "weekly"))
    assert read_daily(spark, tables).count() == 8 and read_weekly(spark, tables).count() == 2


def test_a_large_file_is_written_to_the_log_by_several_tasks(spark, scratch):
    days = spark.range(300).select(F.lit("ecb").alias("feed"), F.lit("USDMXN").alias("pair"),
                                   F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("date_val"),
                                   F.col("id").cast("double").alias("rate"),
                                   F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("updated_at"))
    tables = MaintainedTables(f"{scratch}/tables")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        apply_batch(spark, days.coalesce(1), 0, tables)
    finally:
        for key in sizes:
            spark.conf.unset(key)
    files = spark.read.parquet(tables.rates).select(F.input_file_name().alias("file"), "month").distinct().collect()
    assert len(files) == 10
    assert len({os.path.basename(r["file"]).split("-")[1] for r in files}) > 1


def test_one_corrected_rate_leaves_every_other_row(spark, scratch):
    rows = [("fx", "USDMXN", dt.date(2025, 1, day), float(day), dt.datetime(2025, 2, 1)) for day in range(1, 25)]
    correction = ("fx", "USDMXN", dt.date(2025, 1, 10), 99.0, dt.datetime(2025, 2, 2))
    tables = MaintainedTables(f"{scratch}/tables")
    apply_batch(spark, spark.createDataFrame(rows, SCHEMA), 0, tables, ("daily",))
    before = {r.date_val: (r.prev_rate, r.rate) for r in read_daily(spark, tables).collect()}
    apply_batch(spark, spark.createDataFrame([correction], SCHEMA), 1, tables, ("daily",))
    after = {r.date_val: (r.prev_rate, r.rate) for r in read_daily(spark, tables).collect()}
    assert len(before) == 23
    assert after == before | {dt.date(2025, 1, 10): (9.0, 99.0), dt.date(2025, 1, 11): (99.0, 11.0)}


def test_reading_opens_only_batches_after_the_last_fold(spark, scratch, monkeypatch):
    monkeypatch.setattr(maintained, "FOLD_EVERY", 3)
    rows = history(seed=2, days=20)
    tables = MaintainedTables(f"{scratch}/tables")
    for i in range(7):
        apply_batch(spark, spark.createDataFrame(rows[i::7], SCHEMA), i, tables, ("daily",))
    found = read_daily(spark, tables)
    assert rows_of(found) == rows_of(daily_change(current_rates(spark.createDataFrame(rows, SCHEMA))))
    opened = {f.removeprefix("file://").removeprefix(tables.daily).split("/part-")[0] for f in found.inputFiles()}
    assert opened == {"_folded/rows/000000000000000005.000", "/6"}
