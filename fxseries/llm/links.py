"""Groups of linked rows, and comparing the rows of large buckets block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of one bucket that are compared at once; larger buckets are cut into such blocks.
BLOCK_ROWS = 1000
#: Rows of small buckets that share a task's call, about.
CALL_ROWS = 5000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest linked id of every id in ``edges`` (a and b, both long): columns id and component.

    Each round joins every id to a neighbour and makes one id of the two, until no
    link is left. Rounds take the smallest neighbour, which closes a star at
    once, and a random one by turns, which halves a chain.
    """
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    members = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("at", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        order = F.col("v") if turn % 2 == 0 else F.xxhash64(F.lit(turn), "v")
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        near = both.union(both.select("u", "u")).groupBy("u").agg(F.min_by("v", order).alias("to")).checkpoint()
        members = (members.join(near, F.col("at") == F.col("u"), "left")
                   .select("id", F.coalesce("to", "at").alias("at")).checkpoint())
        edges = (edges.join(near.select(F.col("u").alias("a"), F.col("to").alias("c")), "a")
                 .join(near.select(F.col("u").alias("b"), F.col("to").alias("d")), "b")
                 .where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
                 .distinct().checkpoint())
        turn += 1
    smallest = members.groupBy("at").agg(F.min("id").alias("component"))
    return members.join(smallest, "at").select("id", "component")


def compare_in_blocks(rows: DataFrame, key: str, row_id: str,
                      compare: Callable[[pd.DataFrame, pd.DataFrame | None], Iterator[pd.DataFrame]],
                      schema: str | T.StructType, details: DataFrame | None = None) -> DataFrame:
    """Let ``compare`` see every two rows that share a ``key`` exactly once.

    It is called with the rows of one block, and the rows of another block or None
    when the block is to be compared with itself. A bucket of any size is spread
    over the cluster in pairs of blocks; small buckets share calls' groups.
    ``details`` holds further columns by ``row_id``, such as long texts, which join
    the rows only once these are dealt into blocks.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("__size")).where("__size > 1")
    total = sizes.agg(F.sum("__size")).first()[0] or 0
    blocks = F.ceil(F.col("__size") / BLOCK_ROWS).cast("int")
    spread = (rows.join(sizes, key)
              .withColumn("__block", F.pmod(F.xxhash64(F.lit("block"), row_id), blocks).cast("int"))
              .withColumn("__other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumns({"__first": F.least("__block", "__other"), "__second": F.greatest("__block", "__other"),
                            "__call": F.pmod(F.xxhash64(key), F.lit(total // CALL_ROWS + 1))})
              .drop("__size", "__other"))
    if details is not None:
        spread = spread.join(details, row_id)

    def call(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, bucket in group.groupby(key, sort=False):
            first, second = bucket["__first"].iat[0], bucket["__second"].iat[0]
            if first == second:
                found += compare(bucket, None)
            else:
                found += compare(bucket[bucket["__block"] == first], bucket[bucket["__block"] == second])
        return pd.concat(found) if found else pd.DataFrame(columns=names)

    names = [f.name for f in (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema))]
    return spread.groupBy("__call", "__first", "__second").applyInPandas(call, schema)
