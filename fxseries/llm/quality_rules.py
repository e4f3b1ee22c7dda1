"""Rules on the shape of a text, and an isolation forest that finds texts unlike good ones.

Base rules look at word counts and repeated passages. Statistics of the same kind
feed an isolation forest: trees of random splits over all documents labelled good, in
which an unusual text ends on a short path. All labelled rows together set the path
length below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import load
from fxseries.session import work_dir
from fxseries.sources.tables import write_and_read

#: Statistics of whole texts: counts for the base rules, then the shares that the forest splits on.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share", "capital_share",
          "digit_share", "mark_share", "top_word_share", "line_words"]
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"!?.,;:\"'()-"
TREES = 100
#: Splits on the longest path of a tree.
DEPTH = 8
#: Splits may lie this many standard deviations outside the good documents.
REACH = 3
#: Rejecting one good document is as bad as keeping so many bad ones.
GOOD_WEIGHT = 10
#: Steps of the score at which a threshold may lie.
STEPS = 10_000


def text_statistics(text: str | None) -> list[float]:
    """All counts and shares of one text; a null counts as empty."""
    data = (text or "").encode()
    words = data.split()  # bytes split at space and the control characters 9 to 13 only
    n = len(words)
    if not n:
        return [0.0] * (len(COUNTS) + len(SHARES))
    plain = b"".join(words)
    length = len(plain.decode())

    def count(characters: bytes) -> int:
        return len(plain) - len(plain.translate(None, characters))

    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    repeated_lines = len(lines) - len(set(lines))
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    repeated, symbols = repeated_words(ids), count(SYMBOLS)
    return [n, length, symbols, repeated_lines, repeated,
            length / n, symbols / length, repeated_lines / len(lines), repeated / n, len(numbers) / n ** 0.85,
            count(CAPITALS) / length, count(DIGITS) / length, count(MARKS) / length,
            np.bincount(ids).max() / n if n >= 20 else 0.0, min(n / len(lines), 200.0)]


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words (a power of two) that the text holds twice or more."""
    n, span = len(ids), 1
    if n <= window:
        return 0
    while span < window:  # number the runs of twice as many words by the pair of their halves
        pairs = ids[:-span].astype(np.int64) * (ids.max() + 1) + ids[span:]
        ids = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    found = np.bincount(ids)[ids] > 1
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.flatnonzero(found), 1)
    np.add.at(edges, np.flatnonzero(found) + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:n]))


def with_statistics(df: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add the statistics of every whole text as one struct of doubles."""
    fields = COUNTS + SHARES

    @F.arrow_udf(f"struct<{', '.join(f'{f}: double' for f in fields)}>")
    def statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = np.array([text_statistics(t) for t in batch.to_pylist()], float).reshape(-1, len(fields))
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], fields)

    return df.withColumn(name, statistics.asNondeterministic()(text))


class IsolationForest:
    """Random splits of good rows; ``score`` is near 1 for rows that few splits set apart.

    Trees grow by one level at a time, from the number of rows in every node and the range of
    their values. Both can be gathered from any number of partitions, so all rows count.
    """

    def __init__(self, reach: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 1):
        """``reach``: how far beyond the rows a split may lie, by column, so that values outside are set apart."""
        self.rng = np.random.default_rng(seed)
        self.reach, self.depth, self.usual = reach, depth, 0.0
        nodes = np.arange(2 ** (depth + 1))  # the children of node n are 2n and 2n + 1
        self.column = self.rng.integers(len(reach), size=(trees, len(nodes)), dtype=np.int8)
        self.split = np.full((trees, len(nodes)), np.nan)
        self.path = np.tile(np.log2(np.maximum(nodes, 1)).astype(int).astype(np.float32), (trees, 1))

    def nodes(self, rows: np.ndarray) -> np.ndarray:
        """The node of every tree (across) in which each row (down) ends."""
        tree, row = np.arange(len(self.split)), np.arange(len(rows))[:, None]
        node = np.ones((len(rows), len(tree)), np.int64)
        for _ in range(self.depth):
            at = self.split[tree, node]
            if np.isnan(at).all():
                break
            node = np.where(np.isnan(at), node, 2 * node + (rows[row, self.column[tree, node]] >= at))
        return node

    def ranges(self, batches: Iterator[np.ndarray], level: int) -> pd.DataFrame:
        """For every node of a level that rows reach: their number, and the range of the column that it splits."""
        width = self.split.shape[1]
        n = np.zeros(self.split.size, np.int64)
        low, high = np.full(self.split.size, np.inf), np.full(self.split.size, -np.inf)
        for rows in batches:
            node = self.nodes(rows)
            row, tree = np.nonzero(node >= 2 ** level)
            at = tree * width + node[row, tree]
            values = rows[row, self.column.ravel()[at]]
            n += np.bincount(at, minlength=len(n))
            np.minimum.at(low, at, values)
            np.maximum.at(high, at, values)
        found = np.flatnonzero(n)
        return pd.DataFrame({"node": found, "n": n[found], "low": low[found], "high": high[found]})

    def grow(self, ranges: pd.DataFrame, level: int) -> None:
        """Split the nodes of a level, given the ranges of all rows."""
        ranges = ranges.sort_values("node")
        node, n = ranges["node"].to_numpy(), ranges["n"].to_numpy()
        self.path.ravel()[node] += _expected_path(n)
        if level == 0:
            self.usual = float(_expected_path(n[:1])[0])
        if level < self.depth:
            reach = self.reach[self.column.ravel()[node]]
            at = self.rng.uniform(ranges["low"] - reach, ranges["high"] + reach)
            self.split.ravel()[node] = np.where(n > 1, at, np.nan)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The anomaly score of each row, from 0 to 1."""
        path = self.path[np.arange(len(self.path)), self.nodes(rows)].mean(axis=1, dtype=float)
        return 2.0 ** (-path / max(self.usual, 1e-9))


def _expected_path(rows: np.ndarray) -> np.ndarray:
    """The mean depth at which a random tree sets apart one of so many rows."""
    many = np.maximum(rows, 2)
    return np.where(rows < 2, 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


def fit(described: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """A forest of all documents labelled good, and the score above which a text is rejected.

    ``described`` has doc_id and statistics. All labelled documents that pass the base
    rules are used. The threshold makes the fewest mistakes on them, good ones counted
    ``GOOD_WEIGHT`` times. Without good rows there is no forest.
    """
    passed = described.where(~base_failed(F.col("statistics.n_words"), F.col("statistics.n_repeat_words")))
    rows = (passed.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
            .select((F.col("quality") == 1).alias("good"), *[f"statistics.{s}" for s in SHARES])
            .repartition(described.sparkSession.sparkContext.defaultParallelism).checkpoint())
    good = rows.where("good")
    spread = rows.agg(F.count_if("good"), *[F.stddev(s) for s in SHARES]).first()
    if spread[0] < 2:
        return None, 1.0
    # The last digits of a deviation depend on the order of rows.
    forest = IsolationForest(REACH * np.array([float(f"{s:.6g}") for s in spread[1:]]))
    for level in range(forest.depth + 1):
        def ranges(batches: Iterator[pd.DataFrame], level: int = level) -> Iterator[pd.DataFrame]:
            yield forest.ranges((batch[SHARES].to_numpy() for batch in batches), level)

        # At most one row for every node of the level, whatever the number of documents.
        forest.grow(good.mapInPandas(ranges, "node long, n long, low double, high double").groupBy("node")
                    .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas(), level)
    steps = (rows.groupBy(F.ceil(anomaly(forest, F.struct(*SHARES)) * STEPS).alias("step"))
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("step"))
    # Mistakes if all up to a step are kept: the bad ones so far and the good ones after it.
    mistakes = steps["bad"].cumsum() + GOOD_WEIGHT * (steps["good"].sum() - steps["good"].cumsum())
    return forest, float(steps["step"].to_numpy()[np.argmin(mistakes)]) / STEPS


def anomaly(forest: IsolationForest | None, statistics: Column | str) -> Column:
    """The score of a struct of statistics; 0 without a forest."""
    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(np.zeros(len(rows)) if forest is None else forest.score(rows[SHARES].to_numpy()))

    return score(statistics)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def judge(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the statistics of ``with_statistics`` by the counts, base_failed, anomaly (0 to 1) and kept.

    A text fails the base rules with under 20 words, or with over 30 % of its
    words in repeated windows; null and empty texts do. ``labels`` has doc_id and
    quality (1 good, 0 bad). The given rows are stored once, so leave out columns
    that are not needed. Columns with the names of the results are replaced.
    """
    spark = described.sparkSession
    described = write_and_read(spark, described, work_dir(spark, "statistics"))
    forest, limit = fit(described, labels)

    return (described
            .withColumns({c: F.col(f"statistics.{c}").cast("long") for c in COUNTS} | {"anomaly": anomaly(forest, "statistics")})
            .drop("statistics")
            .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit)))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document: doc_id, the counts, base_failed, anomaly and kept."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(with_statistics(documents).drop("text"), load(spark, tables_dir, "labels"))
