"""Landing files: the exactly-once raw load, quarantine reasons and typed rates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fxseries.plans import loading
from fxseries.plans.loading import LoadTables, load_and_type
from fxseries.streaming.raw_load import load_landing, read_loaded
from support import d, rows_of

PAYLOAD = '{"success": true, "date": "2025-01-01", "quotes": {"USDMXN": 20.25, "USDEUR": 0.96, "USDBTC": 1.06e-5}}'
PRETTY = '{\n  "success": true,\n  "date": "2025-01-01",\n  "quotes": {\n    "USDMXN": 20.5\n  }\n}'


def put(root, rel, text, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


def test_raw_load_is_exactly_once(spark, scratch):
    base, raw, cp = f"{scratch}/in", f"{scratch}/raw", f"{scratch}/cp"
    put(base, "landing/fx/2025-01-01.json", PAYLOAD, dt.datetime(2025, 1, 2))
    put(base, "landing/fx/backup/2024-12-31.json", PAYLOAD, dt.datetime(2025, 1, 2))
    put(base, "landing/fx/2025-01-06.err", "oops", dt.datetime(2025, 1, 7))
    put(base, "landing/fx/2025-01-07.json", "", dt.datetime(2025, 1, 8))
    load_landing(spark, base, raw, cp)
    assert rows_of(read_loaded(spark, raw).select("filename", "feed")) == [
        ("landing/fx/2025-01-01.json", "fx"), ("landing/fx/2025-01-07.json", "fx")]
    load_landing(spark, base, raw, cp)
    assert read_loaded(spark, raw).count() == 2
    # A new file with a modification time a month old is still loaded, once.
    put(base, "landing/fx/2024-12-01.json", PRETTY, dt.datetime(2024, 12, 2))
    load_landing(spark, base, raw, cp)
    load_landing(spark, base, raw, cp)
    got = rows_of(read_loaded(spark, raw).select("filename", "last_modified", "data"))
    assert got == [("landing/fx/2024-12-01.json", dt.datetime(2024, 12, 2), PRETTY),
                   ("landing/fx/2025-01-01.json", dt.datetime(2025, 1, 2), PAYLOAD),
                   ("landing/fx/2025-01-07.json", dt.datetime(2025, 1, 8), "")]


def test_files_that_the_stream_skips_are_loaded_once(spark, scratch):
    base, raw, cp = f"{scratch}/in", f"{scratch}/raw", f"{scratch}/cp"
    first, second = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 9, 1, 2, 3, 456000)
    put(base, "landing/stray.json", PAYLOAD, first)
    put(base, "landing/fx/_x.json", PAYLOAD, first)
    put(base, "landing/fx/2025-01-01.json", PAYLOAD, first)
    load_landing(spark, base, raw, cp)
    put(base, "landing/fx/2025-01-01.json", PRETTY, second)
    load_landing(spark, base, raw, cp)
    load_landing(spark, base, raw, cp)
    assert rows_of(read_loaded(spark, raw).select("filename", "last_modified", "feed", "data", "payload_date")) == [
        ("landing/fx/2025-01-01.json", first, "fx", PAYLOAD, "2025-01-01"),
        ("landing/fx/2025-01-01.json", second, "fx", PRETTY, "2025-01-01"),
        ("landing/fx/_x.json", first, "fx", PAYLOAD, "2025-01-01")]


def test_empty_or_absent_landing_loads_nothing(spark, scratch):
    assert load_landing(spark, f"{scratch}/nothing", f"{scratch}/raw", f"{scratch}/cp") is None
    os.makedirs(f"{scratch}/empty/landing/fx")
    run = load_landing(spark, f"{scratch}/empty", f"{scratch}/raw2", f"{scratch}/cp2")
    assert read_loaded(spark, f"{scratch}/raw2").where(f"load_run = '{run}'").count() == 0


RAW_SCHEMA = "filename string, last_modified timestamp_ntz, data string"


@pytest.fixture
def raw(spark):
    t = dt.datetime(2025, 1, 2)
    # Made-up landed files, most of them broken on purpose.
    rows = [("landing/fx/2025-01-01.json", t, PAYLOAD),
            ("landing/fx/2025-01-01.json", t, PAYLOAD),
            ("landing/fx/2025-01-01_r2.json", t + dt.timedelta(days=3),
             PAYLOAD.replace("20.25", '"N/A"').replace("0.96", "0.97")),
            ("landing/fx/2025-01-02.json", t, '{"success": false, "error": {"code": 106}}'),
            ("landing/fx/2025-01-03.json", t, "{}"),
            ("landing/fx/2025-01-04.json", t, "[1]"),
            ("landing/fx/2025-01-05.json", t, "<html>502</html>"),
            ("landing/fx/2025-01-06.json", t, '{"success": true, "date": "2025-01-0'),
            ("landing/fx/2025-01-07.json", t, '{"success": true, "date": "2025-02-30", "quotes": {}}'),
            ("landing/fx/2025-01-08.json", t, '{"success": true, "date": "2025-01-08", "quotes": []}'),
            ("landing/fx/2025-01-09.json", t, '{"success": "true", "date": "2025-01-09", "quotes": {}}'),
            ("landing/fx/2025-01-10.json", t, ""),
            ("landing/fx/backup/2025-01-01.json", t, PAYLOAD),
            ("landing/fx/2025-01-06.err", t, "oops")]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_load_and_type_inserts_only_missing_rates_once(spark, scratch):
    base = f"{scratch}/in"
    put(base, "landing/fx/2025-01-01.json", PAYLOAD, dt.datetime(2025, 1, 2))
    held = spark.createDataFrame([("fx", "USDMXN", d("2025-01-01"), None, dt.datetime(2025, 1, 1))],
                                 "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz")
    tables = LoadTables(f"{scratch}/raw", f"{scratch}/cp", f"{scratch}/q", f"{scratch}/ins", f"{scratch}/typed")
    after = load_and_type(spark, base, held, tables)
    assert after.count() == 169
    assert after.where((F.col("pair") == "USDMXN")).first().rate is None
    assert after.where((F.col("pair") == "USDBTC")).first().rate == 1.06e-5
    assert load_and_type(spark, base, held, tables).count() == 169


def test_load_and_type_takes_up_what_a_stopped_run_loaded(spark, scratch, monkeypatch):
    base = f"{scratch}/in"
    put(base, "landing/fx/2025-01-01.json", PAYLOAD, dt.datetime(2025, 1, 2))
    put(base, "landing/fx/2025-01-02.json", "{}", dt.datetime(2025, 1, 3))
    held = spark.createDataFrame([], loading.RATE_SCHEMA)
    tables = LoadTables(f"{scratch}/raw", f"{scratch}/cp", f"{scratch}/q", f"{scratch}/ins", f"{scratch}/typed")

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("append_missing", "missing_rates"):  # after the raw load, then after the quarantine
        with monkeypatch.context() as patched:
            patched.setattr(loading, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                load_and_type(spark, base, held, tables)
    assert load_and_type(spark, base, held, tables).count() == 169
    assert load_and_type(spark, base, held, tables).count() == 169
    assert spark.read.parquet(tables.quarantine).count() == 1
