"""Packing tokenised documents into training sequences of a fixed length.

Sequences are planned as a cutting-stock problem. Piece lengths are counted in
classes, and a linear program over patterns (how many pieces of each class share
a sequence) is solved by column generation: a knapsack dynamic program prices the
patterns, and the best one enters the basis until no pattern can save a
noticeable share of sequences. The patterns are rounded down, the rest of the
pieces are packed largest first, and ranked pieces take the places of the
patterns. The driver holds counts by class and patterns only, whose number does
not grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxseries.llm.bpe import encoded, read_vocabulary, vocabulary_of, word_vocabulary
from fxseries.llm.frames import gapless_rank, load, prepare
from fxseries.session import work_dir
from fxseries.sources.tables import write_and_read

CAPACITY = 2048
#: The id that ends every document.
END_ID = 1
#: Tokens between two length classes: a piece wastes less than this.
STEP = 16
#: The column generation ends when the patterns are proven this close to the optimum.
TOLERANCE = 0.0005
#: Ranked rows that one task sorts, about.
BLOCK_ROWS = 20_000


def pieces(documents: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of every document, cut into pieces of at most ``capacity``.

    Returns doc_id, start (the document's ids before the piece), length, ids
    (unsigned little-endian 32-bit numbers) and doc_tokens. Every document ends
    with ``END_ID``, so a null or empty text makes one piece of one token.
    """
    description = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[pa.Array] = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                doc_ids.append(batch.column(0))
                yield batch.column(1)

        for batch in encoded(vocabulary_of(description), texts()):
            keys = doc_ids.pop(0)
            rows, starts, parts, totals = [], [], [], []
            for row, ids in enumerate(batch):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    rows.append(row)
                    starts.append(start // 4)
                    parts.append(ids[start:start + 4 * capacity])
                    totals.append(len(ids) // 4)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary()),
                 pa.array(totals, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def plan(demand: np.ndarray, tolerance: float = TOLERANCE) -> list[tuple[np.ndarray, int]]:
    """Patterns that hold ``demand[i]`` pieces of ``i + 1`` units in sequences of ``len(demand)`` units.

    Returns each pattern's pieces by class and how many sequences use it. The
    patterns have exactly the places that the pieces need.
    """
    width = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    wanted = demand[sizes - 1].astype(float)
    basis = np.diag(width // sizes).astype(float)
    times = wanted / np.diag(basis)
    while True:
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _dearest_pattern(prices, sizes, width)
        if value <= 1 + tolerance:  # the optimum is at least the present total divided by the value
            break
        change = np.linalg.solve(basis, pattern)
        ratios = np.full(len(sizes), np.inf)
        np.divide(times, change, out=ratios, where=change > 1e-9)
        leaving = int(np.argmin(ratios))
        times = np.maximum(times - ratios[leaving] * change, 0)
        times[leaving] = ratios[leaving]
        basis[:, leaving] = pattern

    whole = np.floor(times + 1e-9).astype(np.int64)
    used = [(basis[:, k].astype(np.int64), int(n)) for k, n in enumerate(whole) if n]
    left = demand[sizes - 1] - sum((p * n for p, n in used), np.zeros(len(sizes), np.int64))
    for p, n in used:  # rounding errors of the solver must not promise more pieces than there are
        assert n > 0 and (p >= 0).all()
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), width
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        n = int(min(left[pattern > 0] // pattern[pattern > 0]))
        left = left - n * pattern
        used.append((pattern, n))
    full = []
    for pattern, n in used:
        by_class = np.zeros(width, np.int64)
        by_class[sizes - 1] = pattern
        full.append((by_class, n))
    return full


def _dearest_pattern(prices: np.ndarray, sizes: np.ndarray, width: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price, by a knapsack over the room of a sequence."""
    best, choice = np.zeros(width + 1), np.full(width + 1, -1)
    for room in range(1, width + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fitting:
            values = best[room - sizes[:fitting]] + prices[:fitting]
            if values[k := int(np.argmax(values))] > best[room] + 1e-12:
                best[room], choice[room] = values[k], k
    pattern, room = np.zeros(len(sizes)), width
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[width], pattern


def pack(cut: DataFrame, capacity: int = CAPACITY, step: int = STEP) -> DataFrame:
    """Give every piece its place in a sequence: ``sequence_id`` and ``offset`` join its columns.

    ``cut`` has doc_id, start and length (1 to ``capacity``, a multiple of
    ``step``); other columns are kept. A sequence holds its pieces without a gap
    from offset 0, and sequences are numbered from 0. No rows make no rows. Columns of
    these two names are replaced.
    """
    spark, cut = cut.sparkSession, cut.drop("sequence_id", "offset")
    stored = write_and_read(spark, cut, work_dir(spark, "pieces"))
    sized = stored.withColumn("__class", F.ceil(F.col("length") / step).cast("int"))
    demand = np.zeros(capacity // step, np.int64)
    for row in sized.groupBy("__class").agg(F.count("*").alias("n")).collect():
        demand[row["__class"] - 1] = row["n"]

    places, taken, sequences = [], np.zeros(len(demand), np.int64), 0
    for pattern, n in plan(demand):
        for i in np.flatnonzero(pattern).tolist():
            places.append((i + 1, int(taken[i]), int(taken[i] + n * pattern[i]), sequences, int(pattern[i])))
            taken[i] += n * pattern[i]
        sequences += n
    places_of = spark.createDataFrame(places, "__class int, __from long, __to long, __first long, __each long")

    ranked = gapless_rank(sized.withColumn("__order", F.xxhash64("doc_id", "start")),
                          "__class", "__order", "__rank", int(demand.sum()) // BLOCK_ROWS + 1)
    # The places are a few for each of the length classes, whatever the number of pieces.
    placed = ranked.join(F.broadcast(places_of), "__class").where("__rank >= __from and __rank < __to")
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("__class"), "__rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed
            .withColumn("sequence_id", F.expr("__first + (__rank - __from) div __each"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select(*cut.columns, "sequence_id", "offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence as one binary value, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, x'', (ids, part) -> concat(ids, part.ids))").alias("ids"))


def pack_documents(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids in place of them."""
    prepare(documents.sparkSession)
    cut = pieces(documents, vocabulary_path or word_vocabulary())
    return pack(cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(load(spark, tables_dir, "documents"))
