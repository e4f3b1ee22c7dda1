"""Files with exact names: landing payloads, error files and their listing.

Spark's writers name their own part files, but the landing layout needs one
file per process and date at a fixed path (``landing/<feed>/<date>.json``).
``write_files`` therefore writes from ``mapInPandas`` on the executors through
Arrow's file-system layer: each file is written under a hidden temporary name
and then moved into place, so a reader never sees half a file and a rewrite
replaces the old one. Listing and reading work the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Hadoop's names of S3, which Arrow knows as "s3" only.
S3_SCHEMES = ("s3a://", "s3n://")
#: How many listed files are handed on at once.
LISTED_TOGETHER = 10_000


def arrow_uri(uri: str) -> str:
    """The same place under the scheme that Arrow's file systems know."""
    return "s3://" + uri[len("s3a://"):] if uri.startswith(S3_SCHEMES) else uri


def write_files(df: DataFrame, root: str, path_col: str = "path", content_col: str = "body") -> int:
    """Write each row's text to ``root/<path>``, replacing any earlier file; returns the count.

    Rows are spread by path, so a path is written by exactly one task even if
    it appears twice. The number of tasks is set, because the time goes with the files and
    adaptive execution would gather many small texts in one task.
    """
    root = arrow_uri(root.rstrip("/"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Runs on the executors; imports only what every worker has.
        import uuid

        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        written, made = 0, set()
        for pdf in batches:
            for path, content in zip(pdf[path_col], pdf[content_col]):
                target = f"{base}/{path}"
                folder, name = target.rsplit("/", 1)
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                staging = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(staging) as out:
                    out.write(("" if content is None else content).encode("utf-8"))
                filesystem.move(staging, target)
                written += 1
        yield pd.DataFrame({"written": [written]})

    rows = (df.select(path_col, content_col)
            .repartition(tasks, F.col(path_col))
            .mapInPandas(write, "written long")
            .agg(F.sum("written").alias("n"))
            .collect())
    return int(rows[0]["n"] or 0)


def list_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The files directly in each subfolder of ``root/folder``: filename (relative to ``root``), feed and last_modified.

    Only the subfolders are listed on the driver, one per feed; their files are
    listed on the executors. Times are cut to milliseconds, as Spark gives them.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}")
    statuses = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    feeds = [(s.getPath().getName(),) for s in statuses if s.isDirectory()]
    root = arrow_uri(root)
    tasks = min(len(feeds), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for pdf in batches:
            for feed in pdf["feed"]:
                found = [f for f in filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}/{feed}")) if f.is_file]
                for start in range(0, len(found), LISTED_TOGETHER):
                    part = found[start:start + LISTED_TOGETHER]
                    yield pd.DataFrame({"filename": [f"{folder}/{feed}/{f.base_name}" for f in part], "feed": feed,
                                        "modified_ms": [f.mtime_ns // 1_000_000 for f in part]})

    return (spark.createDataFrame(feeds, "feed string").repartition(max(1, tasks))
            .mapInPandas(listed, "filename string, feed string, modified_ms long")
            .select("filename", "feed", F.timestamp_millis("modified_ms").cast("timestamp_ntz").alias("last_modified")))


def with_texts(files: DataFrame, root: str) -> DataFrame:
    """Add ``data``, the whole text of each file named by ``filename`` under ``root``, read on the executors."""
    root = arrow_uri(root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for pdf in batches:
            for i, name in enumerate(pdf["filename"]):
                with filesystem.open_input_stream(f"{base}/{name}", compression=None) as source:
                    yield pdf.iloc[i:i + 1].assign(data=source.read().decode("utf-8", "replace"))

    return files.mapInPandas(read, files.schema.simpleString()[len("struct<"):-1] + ", data string")
