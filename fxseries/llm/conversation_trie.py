"""The trie of conversations that begin alike, with totals over every subtree.

Prefixes are named by cutting at half depth, and again in each half: the name of a cut
prefix stands for all turns before the cut, so the trie above a cut and the forests
below it are built side by side. Totals return the same way. In each round, every node
right below a cut gives the total of its subtree to its ancestors above, back to the
cut before, so a trie of any depth takes only as many rounds as its depth has binary digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxseries.llm.frames import prepare


def named_prefixes(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Add to every conversation ``names``, one for each of its prefixes from the empty one to all turns.

    Equal sequences of turns have equal names. A prefix is named by the name at the last
    cut before its end and the turns since, with cuts at half of the depth, half of that and so on.
    """
    turn = F.transform(turns, lambda t: F.sha2(F.concat(
        F.octet_length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"),
        F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))), 256))
    # i & -i is the largest power of two that divides the depth: how far back the last cut lies.
    names = F.aggregate(
        F.sequence(F.lit(1), F.size("digests")), F.array(F.sha2(F.lit(""), 256)),
        lambda names, i: F.concat(names, F.array(F.sha2(F.concat(
            F.get(names, i - i.bitwiseAND(-i)),
            F.array_join(F.slice("digests", i - i.bitwiseAND(-i) + 1, i.bitwiseAND(-i)), "")), 256))))
    sized = F.transform(turns, lambda t: F.octet_length(F.coalesce(t["text"], F.lit(""))).cast("long"))
    root = F.array(F.sha2(F.lit(""), 256))
    return (conversations.select(F.col(conv_id).alias("conv_id"), turn.alias("digests"), sized.alias("sizes"))
            .select("conv_id", F.when(F.size("digests") > 0, names).otherwise(root).alias("names"), "sizes"))


def trie_nodes(named: DataFrame) -> DataFrame:
    """One row per distinct prefix: name, depth, conv_id, n_convs, size, and the ancestors back to the last cut."""
    depth = F.col("depth")
    since_cut = depth.bitwiseAND(-depth)
    return (named.select("conv_id", "names", "sizes", F.posexplode("names").alias("depth", "name"))
            .select("name", "depth", "conv_id", F.when(depth > 0, F.get("sizes", depth - 1)).otherwise(0).alias("size"),
                    F.slice("names", depth - since_cut + 1, since_cut).alias("above"))
            .groupBy("name", "depth")
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("size").alias("size"),
                 F.first("above").alias("above")))


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Every node of the trie of conversations, which are rows of an id and an array of turns (role and text).

    A node stands for a distinct sequence of first turns; the root stands for none.
    Returns name, depth, conv_id (the smallest member), parent_name, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (the bytes of last turns that members share with an
    earlier one, summed over the subtree). A null array is a conversation without turns,
    a null role or text is empty. Rows with a null or repeated id count as conversations of their own.
    """
    prepare(conversations.sparkSession)
    nodes = trie_nodes(named_prefixes(conversations, conv_id, turns))
    nodes = nodes.withColumn("parent_name", F.element_at(F.when(F.col("depth") > 0, F.col("above")), -1)).checkpoint()
    children = nodes.groupBy(F.col("parent_name").alias("name")).agg(F.count("*").alias("n_children"))
    totals = (nodes.join(children.where("name is not null"), "name", "left")
              .select("name", "depth", "above", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                      F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
                      ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")).checkpoint())
    deepest, cut = nodes.agg(F.max("depth")).first()[0] or 0, 1
    while cut <= deepest:
        below = totals.where(F.col("depth").bitwiseAND(F.lit(2 * cut - 1)) == cut)
        given = (below.select(F.explode("above").alias("name"), "n_leaves", "saved_tokens").groupBy("name")
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")))
        totals = (totals.join(given, "name", "left")
                  .select("name", "depth", "above", "n_children",
                          (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                          (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))
                  .checkpoint())
        cut *= 2
    parents = nodes.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("above", "size").join(totals.drop("depth", "above"), "name")
            .join(parents, "parent_name", "left")
            .select("name", "depth", "conv_id", "parent_name", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens"))


def ending_conversations(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Per node where conversations end: name and ends_sha256, of their ids in ascending order, joined by commas.

    The ids of a node are sorted and joined in ranges, each by its own task, so only the
    digest itself, which must see them in order, is left to one task for a node of any size.
    """
    ends = (named_prefixes(conversations, conv_id, turns).where("conv_id is not null")
            .select(F.element_at("names", -1).alias("name"), "conv_id"))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch.groupby("name", sort=False)["conv_id"]
            yield ids.agg(first="first", last="last", ids=lambda i: ",".join(map(str, i))).reset_index()

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, None
        for batch in batches:
            done = []
            for this, ids in zip(batch["name"], batch["ids"], strict=True):
                if this == name:
                    digest.update(b",")
                else:
                    if name is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = this, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if name is not None:
            yield pd.DataFrame([(name, digest.hexdigest())], columns=["name", "ends_sha256"])

    pieces = (ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
              .mapInPandas(joined, "name string, first long, last long, ids string"))
    return (pieces.repartition("name").sortWithinPartitions("name", "first", "last")
            .mapInPandas(digested, "name string, ends_sha256 string"))


def trie_report(conversations: DataFrame) -> DataFrame:
    """The trie's nodes with the digest of the conversations that end at each."""
    nodes = prefix_trie(conversations)
    return (nodes.join(ending_conversations(conversations), "name", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
