"""Helpers shared by the operators: session settings, folds and skew-proof ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxseries.session import configure, shared_dir
from fxseries.sources.tables import read_table

#: Texts are handed to Python in small batches, so that a worker's memory holds a few
#: hundred documents however long they are.
ARROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, with the session set up for batched Python work."""
    prepare(spark)
    return read_table(spark, tables_dir, name)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and make the shared checkpoint folder known."""
    configure(spark)
    for key, value in ARROW_CONF.items():
        spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the third of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def bounded_sample(df: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows (of each value of ``by``), chosen by a hash of ``key``.

    The same rows are chosen on every run and retry. Only the key and group
    columns are read to count the rows; a group with fewer rows is taken whole.
    """
    group = F.lit(0) if by is None else F.col(by)
    counts = {r["g"]: r["n"] for r in df.groupBy(group.alias("g")).agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(group.eqNullSafe(F.lit(value)), F.lit(min(1.0, most / n))).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < share * (1 << 20))


def gapless_rank(df: DataFrame, group: str, order: str, name: str, blocks: int) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in the order of a hash-like column.

    ``order`` must hold longs spread evenly over their whole range. A group is
    numbered in ``blocks`` ranges of ``order``, each by its own task, and every
    range starts where the counts of the earlier ones end, so a group of any
    size stays spread over the cluster.
    """
    block = "__block"
    bits = max(1, min(20, (max(1, blocks) - 1).bit_length()))
    df = df.withColumn(block, F.shiftright(F.col(order), 64 - bits))
    counts = df.groupBy(group, block).agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, block, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(group, block).orderBy(order)
    return (df.withColumn("__row", F.row_number().over(within))
            .join(starts, [group, block])
            .withColumn(name, F.col("__start") + F.col("__row") - 1)
            .drop(block, "__row", "__start"))
