"""Passages that repeat over and over: maximal periodic runs of words, and texts without the repeats.

Every text is exploded into overlapping tiles, with tiles of their own for each octave
of periods, so that a tile is a few periods long. A tile is solved alone: at boundaries one
octave apart, Z-values tell how far the words before and after a boundary repeat one
period later. Only the stretches found, not the texts, are then grouped by document and
period, and stretches that continue in the next tile are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxseries.llm.frames import prepare

#: A run has at least so many words, and at least so many copies of its period.
LEAST_WORDS, LEAST_COPIES = 6, 4
#: The smallest tiles are for all periods below this; each further size is for the next octave.
SMALL_PERIODS = 256
#: Words of a tile and of its overlap with the next, in periods of the next octave. A run that two
#: tiles share has at least three copies of its period in the tile where it starts.
TILE, OVERLAP = 12, 3

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _hashed(numbers: np.ndarray) -> np.ndarray:
    """Spread small numbers over all 64-bit ones."""
    numbers = (numbers.astype(np.uint64) + np.uint64(1)) * _BASE
    numbers = (numbers ^ (numbers >> np.uint64(31))) * _MIX
    return numbers ^ (numbers >> np.uint64(29))


@lru_cache(maxsize=4)
def _smallest_factors(below: int) -> np.ndarray:
    """The smallest prime factor of every number."""
    factors = np.arange(below)
    for p in range(2, int(below ** 0.5) + 1):
        if factors[p] == p:
            multiples = factors[p * p::p]
            multiples[multiples == np.arange(p * p, below, p)] = p
    return factors


class Words:
    """A sequence of words in which any two stretches are compared at once, by sums of hashes."""

    def __init__(self, hashes: np.ndarray):
        self.n = len(hashes)
        power = np.cumprod(np.append(np.uint64(1), np.full(self.n, _BASE)))
        self.inverse = np.cumprod(np.append(np.uint64(1), np.full(self.n, np.uint64(pow(int(_BASE), -1, 2**64)))))
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * power[:-1]))

    def stretch(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """One number for the words of each stretch."""
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on (or back from there) equal those at ``b``, up to ``most``."""
        length = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            span = np.where(longer <= most, longer, 0)
            shift = span if back else 0
            equal = self.stretch(a - shift, span) == self.stretch(b - shift, span)
            length = np.where((span > 0) & equal, longer, length)
        return length


def repetitions(hashes: np.ndarray, low: int, high: int) -> np.ndarray:
    """Every maximal stretch of three copies or more whose smallest period is from ``low`` to ``high - 1``.

    ``low`` is a power of two. Returns rows of start, end and period.
    """
    words, found = Words(hashes), [np.zeros((0, 3), np.int64)]
    octave = low
    while octave < high and 3 * octave <= words.n:
        # Words one period apart are equal over two periods or more, so also after some boundary.
        boundaries = np.arange(0, words.n - octave + 1, octave)
        every = words.stretch(np.arange(words.n - octave + 1), octave)
        later = np.lib.stride_tricks.sliding_window_view(np.append(every, np.zeros(2 * octave, np.uint64)), octave)
        at, period = np.nonzero(later[boundaries + octave] == every[boundaries, None])
        start, period = boundaries[at], period + octave
        inside = start + period + octave <= words.n
        start, period = start[inside], period[inside]
        after = words.common(start, start + period, words.n - start - period)
        before = words.common(start, start + period, start, back=True)
        rows = np.unique(np.stack([start - before, start + period + after, period], axis=1), axis=0)
        found.append(rows[rows[:, 1] - rows[:, 0] >= 3 * rows[:, 2]])
        octave *= 2
    rows = np.concatenate(found)
    start, end, period = rows.T
    smallest, rest = np.ones(len(rows), bool), period
    factors = _smallest_factors(int(1 << int(period.max(initial=1)).bit_length()))
    while (rest > 1).any():
        factor = factors[rest]
        shorter = np.where(rest > 1, period // np.maximum(factor, 1), 0)
        length = end - start - shorter
        smallest &= (rest == 1) | (words.stretch(start, length) != words.stretch(start + shorter, length))
        rest = rest // np.maximum(factor, 1)
    return rows[smallest]


def _numbered_words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The words of each text as 32-bit numbers, equal words alike."""
    for batch in texts:
        rows = []
        for text in batch.cast(pa.binary()).to_pylist():
            numbers: dict[bytes, int] = {}
            # Bytes are split at space and the control characters 9 to 13 only.
            rows.append(np.array([numbers.setdefault(w, len(numbers)) for w in (text or b"").split()], "<i4").tobytes())
        yield pa.array(rows, pa.binary())


def _solved_tiles(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The periodic stretches of each tile that are long enough for a run or reach an edge of the tile."""
    for scales, tiles in batches:
        scales, tiles = np.array(scales.to_pylist(), np.int64), tiles.to_pylist()
        found: list[list[dict]] = [[] for _ in tiles]
        for scale in np.unique(scales):
            rows = np.flatnonzero(scales == scale)
            # Tiles of one scale are solved together; a word of its own ends each.
            parts = [np.frombuffer(tiles[row], "<i4") for row in rows]
            ends = np.cumsum([len(p) + 1 for p in parts])
            numbers = np.concatenate([np.append(p, 0) for p in parts]).astype(np.int64)
            numbers[ends - 1] = (1 << 32) + np.arange(len(rows))
            high = SMALL_PERIODS << int(scale)
            for start, end, period in repetitions(_hashed(numbers), high // 2 if scale else 1, high).tolist():
                part = int(np.searchsorted(ends, start, side="right"))
                first, last = int(ends[part]) - 1 - len(parts[part]), int(ends[part]) - 1
                if start == first or end == last or end - start >= max(LEAST_WORDS, LEAST_COPIES * period):
                    found[rows[part]].append({"start": start - first, "end": end - first, "period": period})
        yield pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("period", pa.int64())])))


def _without_repeats(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The words of each text, joined by single spaces, without those that a run repeats."""
    for texts, runs in batches:
        kept = []
        for text, found in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            words = (text or "").encode().split()
            if found:
                edges = np.zeros(len(words) + 1, np.int64)
                for run in found:
                    edges[run["start"] + run["period"]] += 1
                    edges[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            kept.append(b" ".join(words))
        yield pa.array(kept, pa.binary()).cast(pa.string())


#: Scale and start of every tile of a text of n words.
_TILES = f"""
flatten(transform(sequence(0, length(bin(n div {2 * SMALL_PERIODS})) - 1), scale ->
    transform(sequence(0, greatest(0, ceil((n / shiftleft({SMALL_PERIODS}, scale) - {OVERLAP}) / {TILE - OVERLAP}) - 1)),
              tile -> struct(scale, tile * {TILE - OVERLAP} * shiftleft({SMALL_PERIODS}, scale) AS first))))
"""


def periodic_runs(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every periodic run of each text: ``row_id``, text_digest, start, length and period, counted in words.

    A run is a maximal stretch with words equal one smallest period apart, of at least six
    words and four periods. Words are separated by ASCII white space. Null and empty texts
    have no run; rows with the same id (or none) and text count as one.
    """
    prepare(df.sparkSession)
    numbered = F.arrow_udf(_numbered_words, "binary")
    solved = F.arrow_udf(_solved_tiles, "array<struct<start: bigint, end: bigint, period: bigint>>")
    words = df.select(F.col(row_id).alias("id"), F.sha2(text, 256).alias("digest"),
                      numbered.asNondeterministic()(text).alias("words"))
    tiles = (words.select("*", (F.octet_length("words") / 4).cast("int").alias("n")).where(f"n >= {LEAST_WORDS}")
             .select("id", "digest", "words", F.explode(F.expr(_TILES)).alias("tile"))
             .select("id", "digest", "tile.scale", "tile.first",
                     F.expr(f"substring(words, tile.first * 4 + 1, {4 * TILE} * shiftleft({SMALL_PERIODS}, tile.scale))")
                     .alias("words")))
    stretches = (tiles.select("id", "digest", "first", F.explode(solved("scale", "words")).alias("s"))
                 .select("id", "digest", "s.period", (F.col("first") + F.col("s.start")).alias("start"),
                         (F.col("first") + F.col("s.end")).alias("end")))
    # Two stretches belong to one run when they share a period or more of words.
    by_start = Window.partitionBy("id", "digest", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    stitched = (stretches.withColumn("new", new).withColumn("run", F.sum("new").over(by_start))
                .groupBy("id", "digest", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    length = F.col("end") - F.col("start")
    return (stitched.where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_COPIES * F.col("period")))
            .select(F.col("id").alias(row_id), F.col("digest").alias("text_digest"), "start", length.alias("length"),
                    "period"))


def collapse_runs(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without what periodic runs repeat: one row per row of ``df`` with ``row_id``, runs and collapsed.

    ``runs`` lists start, period and length of every run in that order. ``collapsed`` joins the words
    that are left by single spaces: each run keeps its first period, unless another run drops
    some of it. It is empty for null texts.
    """
    runs = (periodic_runs(df, row_id, text).groupBy(F.col(row_id).alias("id"), F.col("text_digest").alias("digest"))
            .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    texts = df.select(F.col(row_id).alias("row"), F.col(text).alias("text"), F.sha2(text, 256).alias("row_digest"))
    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    return (texts.join(runs, F.col("row").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest")), "left")
            .select("row", "text", F.coalesce("runs", none).alias("runs"))
            .select(F.col("row").alias(row_id), "runs", F.arrow_udf(_without_repeats, "string")("text", "runs").alias("collapsed")))


def run_digests(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length, the first one counts, then the one with the shorter period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("by_length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.by_length")
    return (collapse_runs(df, row_id, text).withColumn("longest", longest)
            .select(row_id, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    length.alias("length"), F.col("longest.period").alias("period"),
                    F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
