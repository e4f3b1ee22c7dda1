"""Reading and writing the project's tables.

Tables are Parquet folders named after the table (``<dir>/<name>.parquet``).
Writes go through the DataFrame writer so that Spark plans and commits them;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DAILY_QUOTES = "daily_quotes"
RATES_WIDE = "rates_wide"
RAW_LANDING = "raw_landing"
RATE_REQUESTS = "rate_requests"
EXTRACT_LEDGER = "extract_ledger"
API_RESPONSES = "api_responses"
RANGE_REQUESTS = "range_requests"
QUOTE_DELETIONS = "quote_deletions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a new table (or append to one), optionally partitioned; Zstandard makes texts much smaller than Snappy."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Materialise a result as a new table and return a DataFrame over the stored rows.

    The path must not exist yet: nothing is ever overwritten. The returned
    DataFrame has no lineage back to the inputs, so later steps and retries
    read the stored files instead of recomputing.
    """
    write_table(df, path, partition_by, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that the cluster reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders directly in a folder; none when there is no such folder."""
    if not exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    statuses = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [s.getPath().getName() for s in statuses]


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at a path so far; none before the first write."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def append_missing(spark: SparkSession, rows: DataFrame, path: str, schema: str, keys: list[str]) -> None:
    """Append the rows whose keys the table at ``path`` does not hold, so a repeated step adds nothing."""
    rows.join(read_stored(spark, path, schema).select(*keys), keys, "left_anti").write.mode("append").parquet(path)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
