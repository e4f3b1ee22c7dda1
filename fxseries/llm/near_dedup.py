"""Groups of near-duplicate texts by order MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with its occurrence. Every
sketch samples the few shingles that are smallest under its own hash and keeps
them in text order, so texts share a sketch when they are alike in content and order.
Candidates are verified by aligning their shingle sequences within a band: two texts
are linked when the aligned shingles are at least 0.8 of all shingles of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import load, prepare
from fxseries.llm.links import compare_in_blocks, connected_components
from fxseries.session import work_dir
from fxseries.sources.tables import write_and_read

WORDS = 5
SIMILARITY = 0.8
#: A pair of long texts at the similarity limit shares none of the sketches with a chance of 0.0002,
#: one of 10 shingles in all with 0.0015. Pairs of four and five shingles are always found.
SKETCHES = 16
SAMPLED = 4
#: Bins of the short signature, and the estimate from which pairs between groups are verified:
#: four standard errors below the limit.
BINS = 256
ESTIMATE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / BINS) ** 0.5

_random = np.random.default_rng(7)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_SEEDS = _random.integers(1, 2**63, SKETCHES, np.uint64)
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses, modulo 2 to the 64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return (np.cumprod(np.append(np.uint64(1), np.full(size, _BASE))),
            np.cumprod(np.append(np.uint64(1), np.full(size, inverse))))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five lower-cased words, in text order; a shorter text is one run."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    white = np.concatenate(([True], _WHITE[data], [True]))
    starts = np.flatnonzero(white[:-2] & ~white[1:-1])
    ends = np.flatnonzero(~white[1:-1] & white[2:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * power[:len(data)]))
    words = mix((sums[ends] - sums[starts]) * inverse[starts])
    run = min(WORDS, len(words))
    result = words[:len(words) - run + 1].copy()
    for k in range(1, run):
        result = result * _STEP + words[k:len(words) - run + 1 + k]
    return mix(result)


def labelled(hashes: np.ndarray) -> np.ndarray:
    """The hashes with the number of their occurrence mixed in."""
    order = np.argsort(hashes, kind="stable")
    ranked, every = hashes[order], np.arange(len(hashes))
    new = np.append(True, ranked[1:] != ranked[:-1])
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = every - np.maximum.accumulate(np.where(new, every, 0))
    return hashes + occurrence * _BASE


def sketches(text: str) -> np.ndarray:
    """The order-MinHash sketches of a text, as one number each; none for a text without words.

    A text with one shingle more than a sketch samples also gets the first sketch of
    every text that lacks one of its shingles.
    """
    sequence = labelled(shingles(text))
    n, found = len(sequence), []
    if not n:
        return np.zeros(0, np.int64)
    together = max(1, (1 << 20) // n)
    for start in range(0, SKETCHES, together):
        seeds = _SEEDS[start:start + together]
        places = np.tile(np.arange(n), (len(seeds), 1))
        if n > SAMPLED:
            order = mix(sequence[None, :] ^ seeds[:, None])
            places = np.sort(np.argpartition(order, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
        key = seeds
        for column in places.T:
            key = mix(key * _STEP + sequence[column])
        found.append(key)
    if n == SAMPLED + 1:
        hashes, left_out = shingles(text), []
        for k in range(n):
            key = _SEEDS[:1]
            for value in labelled(np.delete(hashes, k)):
                key = mix(key * _STEP + value)
            left_out.append(key)
        found.append(np.setdiff1d(left_out, np.concatenate(found)))
    return np.concatenate(found).view(np.int64)


def signature(text: str) -> bytes:
    """The smallest hash of each of 256 bins, as one byte; 0 marks an empty bin.

    Every occurrence of a shingle counts, as it does in the alignment.
    """
    hashes = mix(labelled(shingles(text)))
    least = np.full(BINS, np.iinfo(np.uint64).max)
    np.minimum.at(least, (hashes >> np.uint64(56)).astype(int), hashes << np.uint64(8))
    full = least < np.iinfo(np.uint64).max
    return np.where(full, mix(least) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes()


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """How many shingles a best alignment pairs up, when it leaves the diagonal by ``band`` at most.

    Each row of the alignment is one number with a bit for every column in the
    band, which is 0 where the count of pairs steps up.
    """
    short = min(len(a), len(b))
    same = a[:short] == b[:short]
    start = short if same.all() else int(same.argmin())
    a, b = a[start:], b[start:]
    short = min(len(a), len(b))
    same = a[len(a) - short:][::-1] == b[len(b) - short:][::-1]
    end = short if same.all() else int(same.argmin())
    a, b = a[:len(a) - end].tolist(), b[:len(b) - end].tolist()
    pairs = start + end

    where: dict[int, list[int]] = {}
    for j, symbol in enumerate(b):
        where.setdefault(symbol, []).append(j)
    masks: dict[int, tuple[int, int, int]] = {}
    top = 1 << 2 * band
    every = 2 * top - 1
    steps = every
    for i, symbol in enumerate(a):
        pairs += not steps & 1
        steps = steps >> 1 | top
        if symbol in where:
            places = where[symbol]
            mask, row, k = masks.get(symbol, (0, i, 0))
            mask >>= i - row
            while k < len(places) and places[k] <= i + band:
                if places[k] >= i - band:
                    mask |= 1 << places[k] - i + band
                k += 1
            masks[symbol] = mask, i, k
            matched = steps & mask
            steps = (steps + matched | steps - matched) & every
    return pairs + (every ^ steps).bit_count()


@lru_cache(maxsize=64)
def _shingles(text: str) -> np.ndarray:
    return shingles(text)


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Aligned shingles as a share of all shingles of two texts; 0 when it is surely below the limit."""
    n = len(x) + len(y)
    if not n or min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0
    pairs = aligned(x, y, int(n * (1 - SIMILARITY) / (1 + SIMILARITY)) + 1)
    return pairs / (n - pairs)


def near_duplicate_groups(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every row: ``row_id`` and class_id, the smallest id that links lead to.

    Equal texts are one text from the start. Rows whose text is null or has no word
    are a group of their own each. Ids must be unique longs.
    """
    spark = prepare(df.sparkSession)
    texts = df.select(F.col(row_id).alias("id"), F.col(text).alias("text"))

    @F.arrow_udf("array<bigint>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sketches(t or "") for t in batch.to_pylist()], pa.list_(pa.int64()))

    rows = write_and_read(spark, texts.select(
        "id", F.sha2("text", 256).alias("digest"), sketched("text").alias("sketches")), work_dir(spark, "sketches"))
    with_words = rows.where(F.size("sketches") > 0)
    firsts = with_words.groupBy("digest").agg(F.min("id").alias("first"), F.first("sketches").alias("sketches"))
    firsts = firsts.select("digest", "first", "sketches").checkpoint()

    shared = firsts.select(F.col("first").alias("id"), F.explode("sketches").alias("key"))
    buckets = shared.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = shared.join(buckets, "key").select("key", "pivot", "id").checkpoint()

    @F.arrow_udf("binary")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([signature(t) for t in batch.to_pylist()], pa.binary())

    # Each text is compared with the first one of each of its buckets, which links most groups. It is
    # stored beside their ids, so that it is shuffled once to be stored and once to meet them.
    by_seed = F.slice("sketches", 1, SKETCHES).alias("sketches")
    firsts_of = members.groupBy("id").agg(F.collect_set(F.when(F.col("pivot") != F.col("id"), F.col("pivot"))).alias("pivots"),
                                          F.bool_or(F.col("pivot") == F.col("id")).alias("is_pivot"))
    wanted = texts.join(firsts.select(F.col("first").alias("id"), by_seed).join(firsts_of, "id"), "id")
    candidates = write_and_read(spark, wanted.withColumn("signature", signed("text")), work_dir(spark, "candidates"))
    links = verified(candidates).where("linked").select("a", "b").checkpoint()
    candidates = candidates.drop("pivots", "is_pivot")
    nearest = links.groupBy(F.col("b").alias("a")).agg(F.min("a").alias("with"))
    groups = (links.join(nearest, "a", "left").groupBy(F.col("b").alias("id"))
              .agg(F.min(F.coalesce("with", "a")).alias("with")))
    # What is left are links of one bucket between texts that are grouped with different first ones.
    grouped = members.select("key", "id").join(groups, "id", "left").withColumn("with", F.coalesce("with", "id"))
    mixed = grouped.groupBy("key").agg(F.min("with").alias("low"), F.max("with").alias("high"))
    between = grouped.join(mixed.where("low < high").select("key"), "key")
    more = compare_in_blocks(between, "key", "id", joining_links, "a long, b long", details=candidates)
    classes = connected_components(links.select("a", "b").union(more))

    found = (firsts.select("digest", "first").join(classes, F.col("first") == F.col("id"), "left")
             .select("digest", F.coalesce("component", "first").alias("class_id")))
    keyed = rows.select("id", F.when(F.size("sketches") > 0, F.col("digest")).alias("digest"))
    return (keyed.join(found, "digest", "left")
            .select(F.col("id").alias(row_id), F.coalesce("class_id", "id").alias("class_id")))


def verified(candidates: DataFrame) -> DataFrame:
    """Pairs of a text's id (b) and one of its ``pivots`` (a), with ``linked`` found by aligning both texts."""
    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(_shingles(x), _shingles(y)) >= SIMILARITY
                         for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)])

    pairs = candidates.select(F.explode("pivots").alias("a"), F.col("id").alias("b"), F.col("text").alias("text_b"))
    pivots = candidates.where("is_pivot").select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    return pairs.join(pivots, "a").select("a", "b", linked("text_a", "text_b").alias("linked"))


def joining_links(rows: pd.DataFrame, others: pd.DataFrame | None) -> Iterator[pd.DataFrame]:
    """Links between the groups of one block, or of two, by aligning the texts where they lie.

    A pair is aligned only when its signatures agree as often as linked texts' do and its groups
    are not joined yet, so there are fewer links than texts. A pair that shares several
    sketches is taken up in the bucket of the first one only.
    """
    def bins(part: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(part["signature"]), np.uint8).reshape(-1, BINS)

    right = rows if others is None else others
    left_bins, right_bins = bins(rows), bins(right)
    left_keys, right_keys, key = np.stack(rows["sketches"]), np.stack(right["sketches"]), rows["key"].iat[0]
    # The group that each of the right rows belongs to after the links found so far.
    joined, left_groups = right["with"].to_numpy(copy=True), rows["with"].to_numpy(copy=True)
    ids, texts = right["id"].to_numpy(), right["text"].to_numpy()
    sequences: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sequence(row_id: int, text: str) -> tuple[np.ndarray, np.ndarray]:
        if row_id not in sequences:
            hashes = shingles(text)
            sequences[row_id] = hashes, np.sort(labelled(hashes))
        return sequences[row_id]

    found = []
    for i, (row_id, text) in enumerate(zip(rows["id"], rows["text"], strict=True)):
        start = i + 1 if others is None else 0
        places = start + np.flatnonzero(joined[start:] != left_groups[i])
        if not len(places):
            continue
        theirs = right_bins[places]
        agreeing = ((theirs == left_bins[i]) & (theirs > 0)).sum(1)
        places = places[agreeing >= ESTIMATE * ((theirs > 0) | (left_bins[i] > 0)).sum(1)]
        same = right_keys[places] == left_keys[i]
        for j in places[(left_keys[i][same.argmax(1)] == key) | ~same.any(1)]:
            if joined[j] == left_groups[i]:
                continue
            (x, every_x), (y, every_y) = sequence(row_id, text), sequence(ids[j], texts[j])
            # No alignment pairs up more shingles than both texts hold.
            most = len(np.intersect1d(every_x, every_y, assume_unique=True))
            if most >= SIMILARITY * (len(x) + len(y) - most) and similarity(x, y) >= SIMILARITY:
                found.append((min(row_id, ids[j]), max(row_id, ids[j])))
                old, new = joined[j], left_groups[i]
                joined[joined == old] = new
                left_groups[left_groups == old] = new
    if found:
        yield pd.DataFrame(found, columns=["a", "b"])


def deduplicate(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Ids may be null or repeated. A row without an id is kept when no row of its group has
    one. Rows without words are no duplicates of each other, unless id and text are the same.
    """
    spark = prepare(df.sparkSession)
    # The numbers stand for the rows from here on, so they are stored with them.
    numbered = write_and_read(spark, df.withColumn("__row", F.monotonically_increasing_id()), work_dir(spark, "numbered"))
    groups = near_duplicate_groups(numbered, "__row", text)
    keys = numbered.select("__row", F.col(row_id).alias("id"), F.sha2(text, 256).alias("digest"))
    first = F.min_by(F.struct("__row", "id", "digest"), F.struct(F.col("id").isNull(), "id", "__row"))
    kept = (keys.join(groups, "__row").groupBy("class_id").agg(first.alias("first")).select("first.*")
            .groupBy("id", "digest").agg(F.min("__row").alias("__row")))
    # Stored numbers have a known size: while they are few, Spark broadcasts them and no text is shuffled.
    dropped = write_and_read(spark, numbered.select("__row").join(kept, "__row", "left_anti"), work_dir(spark, "dropped"))
    return numbered.join(dropped, "__row", "left_anti").select(*df.columns)


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id and class_id."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"))
