"""Load landed JSON files exactly once into the raw table.

The landing folders are read as a Structured Streaming file source and
written with Spark's streaming Parquet sink. The source's checkpoint remembers
which files each micro-batch took, and the sink's commit log records which
output files belong to committed batches. A restart or rerun therefore never
loads a file twice, a replayed batch never shows up twice, and nothing is ever
deleted. A file with an old modification time is still picked up
(``maxFileAge`` is lifted). Every row carries the id of the run that loaded
it, so a caller can find the files new in its own run.

Each row also keeps the text of the document's top-level ``date``, so later
steps can find the files of a date with a plain join instead of parsing every
loaded document again.

The file source skips empty files and names that start with ``_`` or ``.``, and
it never takes a path again whose file was replaced. After the stream has caught
up, such files are found by name and modification time and appended beside its
output, so that they too are loaded once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.sources.landing import list_files, with_texts
from fxseries.sources.tables import exists, read_stored

RAW_SCHEMA = ("filename string, last_modified timestamp_ntz, feed string, data string, load_run string, "
              "payload_date string")
# How many tasks at most list files for Spark's file source; 10,000 unless set.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_RELATIVE = r"((landing)/([^/]+)/[^/]+)$"


def _relative(path_col: F.Column, prefix: str) -> tuple[F.Column, F.Column]:
    pattern = _RELATIVE.replace("landing", prefix)
    return F.regexp_extract(path_col, pattern, 1), F.regexp_extract(path_col, pattern, 3)


def payload_date_text(text: F.Column) -> F.Column:
    """The text under the document's top-level "date", kept so later steps can find a date's files unparsed."""
    return F.try_variant_get(F.try_parse_json(text), "$.date", "string")


def load_landing(spark: SparkSession, base_dir: str, raw_path: str, checkpoint_path: str,
                 prefix: str = "landing", max_files_per_trigger: int | None = None) -> str | None:
    """Load every new ``<base_dir>/<prefix>/<feed>/*.json`` file into the raw table.

    Returns the id of this run (the ``load_run`` of the rows it added), or
    None when there is no landing folder. An empty landing folder loads
    nothing and raises nothing.
    """
    base_dir = base_dir.rstrip("/")
    if not exists(spark, f"{base_dir}/{prefix}"):
        return None
    run_id = uuid.uuid4().hex
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("pathGlobFilter", "*.json").option("maxFileAge", "3650000d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    filename, feed = _relative(F.col("_metadata.file_path"), prefix)
    rows = (reader.load(f"{base_dir}/{prefix}/*")
            .select(filename.alias("filename"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("last_modified"),
                    feed.alias("feed"), F.col("value").alias("data"), F.lit(run_id).alias("load_run"),
                    payload_date_text(F.col("value")).alias("payload_date"))
            .where("feed <> ''"))  # files beside the feed folders belong to no feed
    # The source lists every file of a batch by itself, with one task each as far as it may.
    listing_tasks = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        query = (rows.writeStream.format("parquet")
                 .option("path", raw_path).option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(_LISTING_TASKS, listing_tasks)
    _append_unseen_files(spark, base_dir, raw_path, prefix, run_id)
    return run_id


def _append_unseen_files(spark: SparkSession, base_dir: str, raw_path: str, prefix: str, run_id: str) -> None:
    """Append the landed files that the stream does not take: empty, hidden by name, or replaced at their path."""
    listed = list_files(spark, base_dir, prefix).where(F.col("filename").endswith(".json")).alias("l")
    loaded = read_loaded(spark, raw_path).select("filename", "last_modified").alias("r")
    # Some stores list times in whole seconds only.
    same_time = ((F.col("l.last_modified") == F.col("r.last_modified"))
                 | (F.col("l.last_modified") == F.date_trunc("second", "r.last_modified").cast("timestamp_ntz")))
    unseen = listed.join(loaded, (F.col("l.filename") == F.col("r.filename")) & same_time, "left_anti").checkpoint()
    if unseen.isEmpty():
        return
    rows = with_texts(unseen, base_dir).withColumn("load_run", F.lit(run_id))
    (rows.withColumn("payload_date", payload_date_text(F.col("data")))
     .select(*[c.split()[0] for c in RAW_SCHEMA.split(", ")]).write.mode("append").parquet(f"{raw_path}_unseen"))


def read_loaded(spark: SparkSession, raw_path: str) -> DataFrame:
    """Every loaded file: the stream's committed rows and the files appended beside them."""
    return read_stored(spark, raw_path, RAW_SCHEMA).unionByName(read_stored(spark, f"{raw_path}_unseen", RAW_SCHEMA))
