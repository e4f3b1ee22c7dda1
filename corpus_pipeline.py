"""Prepare a document table for training: language, quality, near duplicates, packing.

Each stage works on the documents that the one before kept, and its result is stored
as Parquet, so a run can be resumed from any stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm import language_id, near_dedup, packing, quality_rules
from fxseries.llm.frames import load
from fxseries.session import work_dir
from fxseries.sources.tables import write_and_read


def whole(docs: DataFrame) -> DataFrame:
    """Each document as one struct beside its id and text, so that no result takes the name of one of its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near enough to a language; the languages are learned from the table's own labels."""
    return language_id.identify(whole(docs), language_id.learn(docs)).where("known").select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are not anomalous beside the ones labelled good."""
    described = quality_rules.with_statistics(whole(docs)).drop("text")
    return quality_rules.judge(described, load(spark, sf_dir, "labels")).where("kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_dedup.deduplicate(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("near-duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, sf_dir), work_dir(spark, f"corpus-stage-{number}"))
    return docs
