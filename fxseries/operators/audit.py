"""Where a requested date got lost on its way to the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxseries.operators.current import current_rates
from fxseries.operators.payloads import usable_file_counts
from fxseries.operators.requests import COMPLETED, date_status, request_dates


def delivery_audit(requests: DataFrame, ledger: DataFrame, raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """Follow every date that any request lists through ledger, landed files and stored rates.

    ``missing_step`` names the first step without a result: 'fetch' (not
    completed in the ledger), 'file' (no usable file of the date) or 'rates'
    (no current rate that is not NULL); it is NULL when all are there. Each
    side is counted per process and date before the joins, so counts do not
    multiply each other.
    """
    key = ["process_name", "extract_date"]
    wanted = (date_status(request_dates(requests, None), ledger).groupBy(*key)
              .agg(F.count("*").alias("n_requests"), F.min("initial_status").alias("ledger_status")))
    files = usable_file_counts(raw).select(F.col("feed").alias(key[0]), F.col("date_val").alias(key[1]), "n_files")
    rates = (current_rates(quotes).where(F.col("rate").isNotNull())
             .groupBy(F.col("feed").alias(key[0]), F.col("date_val").alias(key[1])).agg(F.count("*").alias("n_rates")))
    traced = wanted.join(files, key, "left").join(rates, key, "left").fillna(0, ["n_files", "n_rates"])
    return traced.withColumn("missing_step", F.when(F.col("ledger_status") != COMPLETED, "fetch")
                             .when(F.col("n_files") == 0, "file").when(F.col("n_rates") == 0, "rates"))
