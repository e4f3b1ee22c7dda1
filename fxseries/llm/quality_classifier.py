"""A quality score for every document, learned from labelled ones.

Statistics of whole texts are mapped to random Fourier features, whose products
approximate a Gaussian kernel. Ridge regression on them needs only sums over rows,
so every partition adds up its own part of the normal equations. Isotonic regression
turns the ridge scores into the share of good documents at that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import bounded_sample, held_out, load
from fxseries.llm.quality_rules import SHARES, with_statistics

FEATURES = 256
#: Labelled documents that are learned from, at most about.
SAMPLE = 60_000
PARTS = 16
#: Distance, in standard deviations of the statistics, at which two texts stop being alike.
WIDTH = 3.0
RIDGE = 1.0
BINS = 200


class QualityModel:
    """Random features of standardised statistics, ridge weights and the calibration steps."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.directions = rng.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.points, self.levels = np.zeros(1), np.array([0.5])

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def ridge(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The calibrated share of good documents, from 0 to 1."""
        return np.interp(self.ridge(rows), self.points, self.levels)


def isotonic(positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares that never fall from bin to bin and fit best: where each level starts, and the levels."""
    blocks: list[list[float]] = []
    for start, (p, n) in enumerate(zip(positive, count, strict=True)):
        blocks.append([start, p, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            _, p, n = blocks.pop()
            blocks[-1][1] += p
            blocks[-1][2] += n
    return np.array([int(b[0]) for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def fit(described: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """The model of ``labels`` (doc_id and quality; nulls teach nothing) for stored statistics.

    About ``sample`` labelled documents are used at most; one in five calibrates
    the scores of a model learned from the others. Without rows all scores are 0.5.
    """
    chosen = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", sample)
    shares = [F.col(f"statistics.{s}").alias(s) for s in SHARES]
    rows = described.join(chosen, "doc_id").select(
        "quality", (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5)) == 0).alias("calibrates"),
        *shares).repartition(PARTS).checkpoint()
    moments = rows.select(*[f(s).alias(f"{f.__name__}_{s}") for s in SHARES for f in (F.mean, F.stddev)]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(len(SHARES)), np.ones(len(SHARES)))
    model = QualityModel(np.array(moments[0::2], float), np.nan_to_num(np.array(moments[1::2], float)))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(batch[SHARES].to_numpy())
            total += x.T @ np.column_stack([x, batch["quality"]])
        yield pd.DataFrame({"sums": [total.ravel()]})

    parts = rows.where("not calibrates").mapInPandas(equations, "sums array<double>").collect()
    total = sum(np.array(p["sums"]) for p in parts).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    @F.pandas_udf("double")
    def ridge(values: pd.DataFrame) -> pd.Series:
        return pd.Series(model.ridge(values[SHARES].to_numpy()))

    scored = rows.where("calibrates").select("quality", ridge(F.struct(*SHARES)).alias("ridge"))
    bins = (scored.groupBy(F.floor(F.col("ridge") * BINS).alias("bin"))
            .agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").collect())
    if bins:
        starts, levels = isotonic(np.array([b["good"] for b in bins], float), np.array([b["n"] for b in bins]))
        at = np.array([b["bin"] for b in bins]) / BINS
        # A level holds from its first bin to its last; scores in between lead over to the next level.
        model.points = np.column_stack([at[starts], at[[*(starts[1:] - 1), -1]] + 0.5 / BINS]).ravel()
        model.levels = np.clip(np.repeat(levels, 2), 0.001, 0.999)
    return model


def score(described: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the score of every row that has ``statistics``; empty texts have statistics too."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def calibrated(statistics: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.score(statistics[SHARES].to_numpy()))

    return described.withColumn(name, calibrated("statistics"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    Held-out documents are never learned from.
    """
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    described = with_statistics(documents).drop("text").checkpoint()
    model = fit(described, load(spark, tables_dir, "labels").where(~held_out("doc_id")))
    return score(described, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
