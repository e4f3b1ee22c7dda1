"""Reduce a long quote table to the current value of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_KEYS = ("feed", "pair")
RATE_KEYS = ("feed", "pair", "date_val")


def latest_value(time_col: str = "updated_at", value_col: str = "rate") -> Column:
    """Aggregate picking the value with the latest time.

    Among rows sharing the latest time it takes the largest non-NULL value, and
    NULL only when all are NULL: struct ordering compares the time first and
    then the value, with NULL below every number.
    """
    return F.max(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v")))


def current_rates(quotes: DataFrame, keys: Sequence[str] = RATE_KEYS, changed: str | None = None) -> DataFrame:
    """One row per key holding the latest update of the rate.

    Later corrections replace earlier values whatever their age, and exact
    repeats collapse. The aggregate is computed partially before the shuffle,
    so repeated rows of one key are combined where they are read. With ``changed``,
    the name of a boolean column, a key is flagged when any of its rows is.
    """
    flag = [changed] if changed else []
    return (quotes
            .groupBy(*keys)
            .agg(latest_value().alias("_latest"), *[F.max(c).alias(c) for c in flag])
            .select(*keys,
                    F.col("_latest.v").alias("rate"),
                    F.col("_latest.t").alias("updated_at"), *flag))
