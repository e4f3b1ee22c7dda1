"""From landed files to the rate table.

New files are appended to the raw table once each; files that yield no rates
are kept in a quarantine table; the rates of the new files' dates are typed
(the latest file of a date winning over all loaded files) and only keys the
rate table does not hold yet are inserted. Which loads have been typed is
recorded last, so a run after a stop takes up the files of the stopped one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.operators.payloads import missing_rates, payload_dates, payload_rates, rates_of_dates, raw_quarantine
from fxseries.session import shared_dir
from fxseries.sources.tables import append_missing, read_stored
from fxseries.streaming.raw_load import load_landing, read_loaded

RATE_COLUMNS = ["feed", "pair", "date_val", "rate", "updated_at"]
RATE_SCHEMA = "feed string, pair string, date_val date, rate double, updated_at timestamp_ntz"
QUARANTINE_SCHEMA = "filename string, last_modified timestamp_ntz, reason string"


@dataclass(frozen=True)
class LoadTables:
    """Where the load keeps its tables from run to run."""

    raw: str
    checkpoint: str
    quarantine: str
    inserted: str
    typed: str


def load_and_type(spark: SparkSession, base_dir: str, rates: DataFrame, tables: LoadTables) -> DataFrame:
    """Run the load and return the rate table after it: ``rates`` plus the rows inserted so far.

    ``rates`` is the table as it was before the first load; what this and
    earlier runs inserted is kept in ``tables.inserted``. Only dates touched by
    files not typed yet are retyped. A second call on the same files adds nothing.
    """
    shared_dir(spark)
    load_landing(spark, base_dir, tables.raw, tables.checkpoint)
    raw = read_loaded(spark, tables.raw)
    typed = read_stored(spark, tables.typed, "load_run string")
    loads = raw.select("load_run").distinct().join(typed, "load_run", "left_anti").checkpoint()
    held = rates.select(*RATE_COLUMNS).unionByName(read_stored(spark, tables.inserted, RATE_SCHEMA))
    if loads.isEmpty():
        return held
    # A load has one id for all its files, so a shuffle by it would gather their texts in one task.
    new_files = raw.join(F.broadcast(loads), "load_run", "left_semi")
    append_missing(spark, raw_quarantine(new_files), tables.quarantine, QUARANTINE_SCHEMA,
                   ["filename", "last_modified"])
    touched = payload_dates(new_files).checkpoint()
    # Those dates are retyped over every loaded file of theirs, so an older file never beats a
    # newer one; the files are found by the stored date text, without parsing the others.
    same_dates = raw.join(touched.select("feed", F.date_format("date_val", "yyyy-MM-dd").alias("payload_date")),
                          ["feed", "payload_date"], "left_semi")
    missing = missing_rates(payload_rates(same_dates), rates_of_dates(held, touched))
    missing.select(*RATE_COLUMNS).write.mode("append").parquet(tables.inserted)
    loads.write.mode("append").parquet(tables.typed)
    return rates.select(*RATE_COLUMNS).unionByName(read_stored(spark, tables.inserted, RATE_SCHEMA))
