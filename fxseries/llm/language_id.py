"""Language of whole texts by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed character n-grams. Each language has
a few centroids, clustered from labelled texts, and the nearest one by cosine
decides. A text far from every centroid is rejected; how near a text must be depends
on its length, since short texts lie further from any centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import bounded_sample, held_out, load, prepare

UNDETERMINED = "und"
BUCKETS = 4096
#: Labelled texts that a language's centroids are clustered from, at most about.
TEXTS_PER_LANGUAGE = 1500
CENTROIDS = 4
ROUNDS = 8
#: A text is rejected when its cosine is under this share of the usual one for its length.
LEAST_SHARE = 0.4


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed one-, two- and three-letter sequences of a text; other characters part words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    if not len(codes):
        return np.zeros(BUCKETS)
    letters = _letters(codes)
    codes = np.where(letters, codes, 32)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    counts = np.zeros(BUCKETS)
    key = codes.copy()
    for n in range(3):
        if n:
            key = key[:-1] * np.uint32(0x01000193) + codes[n:]
        if len(key):
            mixed = (key ^ (key >> 15)) * np.uint32(0x2C1B3C6D + 2 * n)
            counts += np.bincount(mixed >> 20, minlength=BUCKETS)
    return counts


def _letters(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters."""
    known = _LETTER[np.minimum(codes, len(_LETTER) - 1)]
    if codes.max() >= len(_LETTER):
        rare = codes >= len(_LETTER)
        known[rare] = [chr(c).isalpha() for c in codes[rare]]
    return known


_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])


def has_letter(text: str | None) -> bool:
    """Whether a text holds any letter."""
    return text is not None and (any(map(str.isalpha, text[:100])) or any(map(str.isalpha, text[100:])))


class Centroids:
    """The fitted model: weights of the n-grams and the centroids with their languages."""

    def __init__(self, weights: np.ndarray, languages: list[str], centroids: np.ndarray, usual: np.ndarray):
        self.weights, self.languages, self.centroids, self.usual = weights, languages, centroids, usual

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.weights)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is near enough, for every text."""
        counts = np.array([gram_counts(t or "") for t in texts]).reshape(-1, BUCKETS)
        near = np.clip(self.vectors(counts) @ self.centroids.T, 0, 1)
        known = np.array([has_letter(t) for t in texts], bool) & bool(self.languages)
        best = near.argmax(1) if self.languages else np.zeros(len(texts), int)
        languages = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        score = np.where(known, near.max(1, initial=0), 0.0)
        return languages, score, known & (score >= LEAST_SHARE * self.usual[length_class(counts)])


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    """The power of two below the number of n-grams, up to 15."""
    return np.minimum(np.log2(np.maximum(counts.sum(1), 1)).astype(int), 15)


def cluster(vectors: np.ndarray, centroids: int = CENTROIDS, seed: int = 1) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far from each other."""
    rng = np.random.default_rng(seed)
    chosen = vectors[[rng.integers(len(vectors))]]
    while len(chosen) < min(centroids, len(vectors)):
        distance = np.maximum(1 - (vectors @ chosen.T).max(1), 0) + 1e-9
        chosen = np.vstack([chosen, vectors[rng.choice(len(vectors), p=distance / distance.sum())]])
    for _ in range(ROUNDS):
        nearest = (vectors @ chosen.T).argmax(1)
        chosen = unit(np.array([
            vectors[nearest == k].sum(0) if (nearest == k).any() else chosen[k] for k in range(len(chosen))]))
    return chosen


def fit(labelled: DataFrame, sample: int = TEXTS_PER_LANGUAGE) -> Centroids:
    """The model of the languages in ``labelled`` (doc_id, text and lang; rows with nulls teach nothing).

    About ``sample`` whole texts of each language are used at most. They are
    counted and clustered by one task for each language, and only its centroids
    come back.
    """
    usable = labelled.where("lang is not null and text is not null")
    chosen = bounded_sample(usable, "doc_id", sample, by="lang").select("doc_id", "lang", "text").checkpoint()

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(BUCKETS), 0
        for batch in batches:
            for text in batch["text"]:
                total += gram_counts(text) > 0
            n += len(batch)
        yield pd.DataFrame({"n": [n], "documents": [total]})

    parts = chosen.select("text").mapInPandas(document_counts, "n long, documents array<double>").collect()
    n = sum(p["n"] for p in parts)
    weights = np.log((1 + n) / (1 + sum((np.array(p["documents"]) for p in parts), np.zeros(BUCKETS)))) + 0.1

    def centroids_of(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["doc_id", "text"])  # rows arrive in any order, and clusters depend on it
        counts = np.array([gram_counts(t) for t in texts["text"]], np.float32)
        vectors = unit(np.log1p(counts) * weights.astype(np.float32))
        centroids = cluster(vectors)
        near, size = (vectors @ centroids.T).max(1), length_class(counts)
        usual = [float(np.median(near[size == k])) if (size == k).any() else np.nan for k in range(16)]
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids.astype(float)),
                             "usual": [usual] * len(centroids)})

    found = (chosen.groupBy("lang")
             .applyInPandas(centroids_of, "lang string, centroid array<double>, usual array<double>")
             .orderBy("lang").collect())
    by_length = pd.DataFrame([r["usual"] for r in found], columns=range(16)).min()
    # Lengths that no labelled text has take the value of the next shorter ones, the shortest none.
    usual = by_length.astype(float).ffill().fillna(0.0).to_numpy()
    return Centroids(weights, [r["lang"] for r in found],
                     np.array([r["centroid"] for r in found], float).reshape(-1, BUCKETS), usual)


def identify(df: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """Add lang_pred, score (the cosine, 0 to 1) and known to every row.

    Null texts and texts without a letter are ``und`` with score 0. ``known`` is
    false for them and for texts far from every language. Columns with these
    names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, known: boolean>")
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            languages, score, known = shared.value.predict(batch.to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(score), pa.array(known)], ["lang", "score", "known"])

    found = df.withColumn("__found", predicted.asNondeterministic()(text))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score"),
                              "known": F.col("__found.known")}).drop("__found")


def learn(documents: DataFrame) -> Centroids:
    """Fit the model on the documents that are not held out."""
    prepare(documents.sparkSession)
    return fit(documents.where(~held_out("doc_id")))


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score and known."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify(documents.drop("lang"), learn(documents)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "known")
