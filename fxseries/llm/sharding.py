"""A uniform shuffle of a table into shards whose row counts differ by one at most.

How many rows each input partition sends to each shard is drawn first, from the
multivariate hypergeometric law that a shuffle of all rows would give these
counts. Every partition deals its rows out by a random permutation of exactly
those counts, the rows are exchanged, and each shard is permuted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import gapless_rank, load, prepare

SHARDS = 24
#: Rows of a shard that one task sorts, about.
BLOCK_ROWS = 20_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good, for any size of table.

    The probabilities of all likely counts follow from their ratios to the most
    likely one, so nothing larger than the table's own size is ever computed.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    if low == high or not total:
        return low
    spread = np.sqrt(drawn * (good / total) * (bad / total) * max(total - drawn, 1) / max(total - 1, 1))
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    low, high = max(low, int(mode - 12 * spread - 12)), min(high, int(mode + 12 * spread + 12))
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weights = np.append(0, np.cumsum(steps))
    weights = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """The rows that each partition sends to each shard; columns add up to the shards' sizes."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for p, n in enumerate(rows):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            matrix[p, s] = sent = hypergeometric(rng, room[s], rest, n)
            room[s] -= sent
            n -= sent
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Every order of the rows is equally likely. Repeated rows and nulls are rows
    like any other; fewer rows than shards leave the last shards empty. The
    input is checkpointed, so that a retried task deals out the same rows. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    spark = prepare(df.sparkSession)
    df = df.drop("shard", "slot")
    fixed = df.checkpoint()
    counts = {r["p"]: r["n"] for r in
              fixed.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()}
    partitions = sorted(counts)
    sent = communication([counts[p] for p in partitions], shards, seed)
    # One row of counts for each input partition: megabytes for a hundred thousand of them.
    dealt = spark.sparkContext.broadcast(dict(zip(partitions, sent, strict=True)))

    @F.arrow_udf("struct<shard: int, key: bigint>")
    def deal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        partition = TaskContext.get().partitionId()
        rng = np.random.default_rng((seed, partition))
        to, at = None, 0
        for batch in batches:
            if to is None:
                to = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), dealt.value[partition]))
            keys = rng.integers(-2**63, 2**63 - 1, len(batch))
            yield pa.StructArray.from_arrays([pa.array(to[at:at + len(batch)]), pa.array(keys)], ["shard", "key"])
            at += len(batch)

    sent_to = (fixed.withColumn("__to", deal.asNondeterministic()(F.lit(0)))
               .select(*df.columns, F.col("__to.shard").alias("shard"), F.col("__to.key").alias("__key")))
    blocks = sum(counts.values()) // (shards * BLOCK_ROWS) + 1
    return gapless_rank(sent_to, "shard", "__key", "slot", blocks).select(*df.columns, "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the documents into 24 shards of equal row counts.

    Returns doc_id, size (bytes of the text and 8 more), text_crc32, law (which
    property of the shards holds: ``rows``), shard, slot and grown_shard (null:
    this law says nothing about one more shard).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = load(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
