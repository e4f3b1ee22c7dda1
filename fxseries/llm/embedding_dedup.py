"""Links between near-equal embeddings through an inverted multi-index.

Each half of the vectors has its own codebook, and the pairs of codewords form a
grid of cells. A vector visits cells in the order of its distance to them, taken as
the sum over both halves, and meets the vectors that visit them too; their cosine is
then computed in full. How many cells are visited is measured: neighbours at the
similarity limit must meet as often as the target recall says. The grid grows with
the table, so that the vectors in a cell do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxseries.llm.frames import bounded_sample, load, prepare
from fxseries.llm.links import compare_in_blocks, connected_components
from fxseries.session import work_dir
from fxseries.sources.tables import write_and_read

SIMILARITY = 0.93
RECALL = 0.97
#: Codewords of the coarsest codebooks, and the sampled vectors that each one needs in finer ones.
CODEWORDS = 8
VECTORS_A_CODEWORD = 20
#: Work of taking a vector to one more cell, in comparisons of two vectors.
VISIT_COST = 200
#: Vectors that the codebooks and the number of visits are fitted on, at most about.
SAMPLE = 10_000
#: Links whose common cells are looked up at once.
LINKS_AT_ONCE = 1 << 17
ROUNDS = 12


class MultiIndex:
    """Codebooks of both halves and the number of cells that a vector visits.

    ``vectors`` is the sample of unit vectors that they are fitted on.
    """

    def __init__(self, vectors: np.ndarray, codewords: int, similarity: float = SIMILARITY, recall: float = RECALL,
                 seed: int = 1):
        rng = np.random.default_rng(seed)
        self.half = max(1, vectors.shape[1] // 2)
        self.books = [_codebook(part, codewords, rng) for part in (vectors[:, :self.half], vectors[:, self.half:])]
        # A neighbour at the limit: the vector turned by the limit's angle in a random direction.
        turned = rng.normal(size=vectors.shape)
        turned -= (turned * vectors).sum(1, keepdims=True) * vectors
        turned /= np.maximum(np.linalg.norm(turned, axis=1, keepdims=True), 1e-12)
        self.visits = self._visits_to_meet(vectors, similarity * vectors + np.sqrt(1 - similarity ** 2) * turned, recall)

    def cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, the nearest first, by multi-sequence traversal.

        Each half sorts its codewords by distance. For every codeword of the first half the
        traversal knows how many of the second it has passed; the smallest sum is next.
        """
        parts = vectors[:, :self.half], vectors[:, self.half:]
        squares = [((part ** 2).sum(1)[:, None] - 2 * part @ book.T + (book ** 2).sum(1))
                   for part, book in zip(parts, self.books, strict=True)]
        orders = [distances.argsort(1, kind="stable") for distances in squares]
        first, second = (np.take_along_axis(d, o, 1) for d, o in zip(squares, orders, strict=True))
        first, width = first[:, :count], second.shape[1]
        second = np.pad(second, ((0, 0), (0, 1)), constant_values=np.inf)
        every, passed = np.arange(len(vectors)), np.zeros(first.shape, int)
        sums = first + second[:, :1]
        visited = np.empty((len(vectors), min(count, len(self.books[0]) * width)), np.int32)
        for step in range(visited.shape[1]):
            row = sums.argmin(1)
            column = passed[every, row]
            visited[:, step] = orders[0][every, row] * width + orders[1][every, column]
            passed[every, row] += 1
            sums[every, row] = first[every, row] + second[every, column + 1]
        return visited

    def _visits_to_meet(self, vectors: np.ndarray, neighbours: np.ndarray, recall: float) -> int:
        """How many cells both must visit so that the ``recall`` share of neighbours has one in common."""
        count, grid = 4, len(self.books[0]) * len(self.books[1])
        while True:
            mine, theirs = self.cells(vectors, count), self.cells(neighbours, count)
            needed = np.full(len(vectors), grid + 1)
            for step, cell in enumerate(mine.T):
                same = theirs == cell[:, None]
                needed = np.where(same.any(1), np.minimum(needed, np.maximum(step, same.argmax(1)) + 1), needed)
            visits = int(np.quantile(needed, recall, method="higher"))
            if visits <= count or count >= grid:
                return min(visits, grid)
            count *= 2


def fitted_index(vectors: np.ndarray, labels: np.ndarray, rows: int, similarity: float = SIMILARITY) -> MultiIndex:
    """The index with the least work for a table of ``rows`` vectors, from a sample with its labels.

    Finer grids have emptier cells, but neighbours meet only after more visits. The codewords
    are doubled as long as that lowers the comparisons and visits expected for each vector.
    """
    best, least, codewords = None, np.inf, CODEWORDS
    while best is None or codewords * VECTORS_A_CODEWORD <= len(vectors):
        index = MultiIndex(vectors, codewords, similarity)
        cells = index.cells(vectors, index.visits)
        met = pd.DataFrame({"label": np.repeat(labels, cells.shape[1]), "cell": cells.ravel()}).value_counts().to_numpy()
        work = (met * (met - 1.0)).sum() / len(vectors) * rows / len(vectors) + VISIT_COST * index.visits
        if work >= least:
            break
        best, least, codewords = index, work, codewords * 2
    return best


def _codebook(parts: np.ndarray, codewords: int, rng: np.random.Generator) -> np.ndarray:
    """Codewords by k-means."""
    book = parts[rng.choice(len(parts), min(codewords, len(parts)), replace=False)]
    for _ in range(ROUNDS):
        nearest = ((parts ** 2).sum(1)[:, None] - 2 * parts @ book.T + (book ** 2).sum(1)).argmin(1)
        book = np.array([parts[nearest == k].mean(0) if (nearest == k).any() else book[k] for k in range(len(book))])
    return book


def met_before(cell: int, visits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether two vectors both visit a cell with a smaller number than ``cell``, for each pair of rows."""
    met = np.zeros(len(visits), bool)
    for visited in visits.T:
        met |= (visited < cell) & (others == visited[:, None]).any(1)
    return met


def unit(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors scaled to length 1 in double precision, filled up with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps the squares of very large and small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str) -> str:
    """SQL that tells whether a vector has a direction: it is not null or zero, and all numbers are finite."""
    return (f"{vector} is not null and exists({vector}, x -> x <> 0)"
            f" and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def linked_groups(df: DataFrame, row_id: str = "vec_id", vector: str = "embedding", group: str = "label",
                  similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors of one ``group``: ``row_id``, n_links and component_id for every row.

    n_links counts the other vectors at a cosine of ``similarity`` or more that the
    index finds, component_id is the smallest id that links lead to. Vectors without
    a direction and rows without a group have no links; neither do vectors of
    different lengths. Equal vectors are looked up once. Rows without an id have no links
    and no component; rows that repeat an id all get its most links and its smallest component.
    """
    spark = prepare(df.sparkSession)
    rows = df.select(F.col(row_id).alias("id"), F.col(group).alias("label"), F.col(vector).alias("vector"))
    fit_for_links = rows.where("id is not null and label is not null").where(f"coalesce({usable('vector')}, false)")
    stored = write_and_read(spark, fit_for_links, work_dir(spark, "vectors"))
    distinct = stored.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    width = stored.agg(F.max(F.size("vector"))).first()[0]
    every = rows.select("id")
    if width is None:
        return every.select(F.col("id").alias(row_id), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"))
    # Rows arrive in any order, and codebooks depend on it.
    sample = bounded_sample(distinct, "id", SAMPLE).select("id", "label", "vector").toPandas().sort_values("id")
    index = fitted_index(unit(sample["vector"], width), pd.factorize(sample["label"])[0], distinct.count(), similarity)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(visits=list(index.cells(unit(batch["vector"], width), index.visits)))

    visiting = write_and_read(
        spark, distinct.mapInPandas(visit, T.StructType([*distinct.schema, T.StructField("visits", T.ArrayType(T.IntegerType()))])), work_dir(spark, "visits"))
    met = visiting.withColumn("cell", F.explode("visits")).withColumn(
        "bucket", F.xxhash64("label", F.size("vector"), "cell"))

    def compare(part: pd.DataFrame, others: pd.DataFrame | None) -> Iterator[pd.DataFrame]:
        right = part if others is None else others
        links = unit(part["vector"], width) @ unit(right["vector"], width).T >= similarity
        if others is None:
            links = np.triu(links, 1)
        # Two vectors may meet in several cells; the smallest one that both visit counts.
        a, b = np.nonzero(links)
        mine, theirs, cell = np.stack(part["visits"]), np.stack(right["visits"]), part["cell"].iat[0]
        for start in range(0, len(a), LINKS_AT_ONCE):
            i, j = a[start:start + LINKS_AT_ONCE], b[start:start + LINKS_AT_ONCE]
            links[i, j] = ~met_before(cell, mine[i], theirs[j])
        if links.any():
            yield _summary(part, right, links)

    found = compare_in_blocks(met, "bucket", "id", compare, "id long, links long, to long").checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    by_vector = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(groups, "id", "left")
                 .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    linked = (stored.join(by_vector, ["label", "vector"]).groupBy("id")
              .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    return every.join(linked, "id", "left").select(
        F.col("id").alias(row_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def _summary(part: pd.DataFrame, right: pd.DataFrame, links: np.ndarray) -> pd.DataFrame:
    """Each row's number of links, copies counted, and the smallest id that links within the blocks lead to."""
    mine, theirs = part["id"].to_numpy(), right["id"].to_numpy()
    counts = pd.concat([
        pd.Series(links @ right["copies"].to_numpy(), mine), pd.Series(links.T @ part["copies"].to_numpy(), theirs)])
    least, their_least, high = mine.copy(), theirs.copy(), np.iinfo(np.int64).max
    while True:
        new = np.minimum(least, np.where(links, their_least[None, :], high).min(1))
        their_new = np.minimum(their_least, np.where(links, new[:, None], high).min(0))
        if part is right:
            new = their_new = np.minimum(new, their_new)
        if (new == least).all() and (their_new == their_least).all():
            break
        least, their_least = new, their_new
    to = pd.concat([pd.Series(least, mine), pd.Series(their_least, theirs)])
    rows = pd.DataFrame({"id": counts.index, "links": counts.to_numpy(), "to": to.to_numpy()})
    return rows[rows["links"] > 0]


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding within its label: vec_id, n_links, component_id and kept (one per component)."""
    return linked_groups(load(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
