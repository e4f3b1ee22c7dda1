"""Weekly figures as published and as they stand after late quotes and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxseries.functions.values import stable_mean, week_start
from fxseries.operators.current import SERIES_KEYS

# A week's figures are published at midnight so many days after its Monday.
PUBLISHED_AFTER_DAYS = 8


def weekly_restatements(quotes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Weeks that quotes reached after publication, with their figures then and now.

    ``quotes`` holds raw rows, repeats and corrections included. ``n_late``
    counts the week's rows that came at or after publication. Published values
    are NULL, and ``published_n_days`` is 0, when no row had arrived by then.
    Both states of a date come from one aggregate, so the quotes are read and
    shuffled once.
    """
    late = F.col("updated_at") >= F.date_add("first_week_day", PUBLISHED_AFTER_DAYS).cast("timestamp_ntz")
    version = F.struct(F.col("updated_at").alias("t"), F.col("rate").alias("v"))
    dates = (quotes
             .withColumn("first_week_day", week_start(F.col("date_val")))
             .groupBy(*keys, "first_week_day", "date_val")
             .agg(F.max(F.when(~late, version)).alias("_published"), F.max(version).alias("_present"),
                  F.count_if(late).alias("_late")))
    published_date = F.when(F.col("_published").isNotNull(), F.col("date_val"))
    return (dates
            .groupBy(*keys, "first_week_day")
            .agg(F.max_by("_published.v", published_date).alias("published_last_val"),
                 F.max("_published.v").alias("published_max_val"),
                 stable_mean(F.col("_published.v")).alias("published_avg_val"),
                 F.count("_published").alias("published_n_days"),
                 F.max_by("_present.v", "date_val").alias("last_val"),
                 F.max("_present.v").alias("max_val"),
                 stable_mean(F.col("_present.v")).alias("avg_val"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.sum("_late").alias("n_late"))
            .where(F.col("n_late") > 0))
