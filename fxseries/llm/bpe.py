"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

Pairs are merged through an occurrence index over many words at once: every
adjacent pair of symbols is filed under its merge rank with all its positions,
the ranks in use are taken in ascending order, and each merge updates the lists
of the pairs that it creates. A pair that holds a merged symbol always ranks
after the merge that made the symbol, so one ascending sweep gives each word the
same result as merging it alone. Words repeat across documents, so their ids are
kept between batches.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import load

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORDS = regex.compile(r"\P{White_Space}+")
#: Python splits words at these control characters, which the vocabulary holds as symbols.
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Stands before a special token among the words, which hold no capitals otherwise.
MARK = "A"
#: Characters of the words whose ids a worker keeps.
KEPT_CHARS = 5_000_000


class Vocabulary:
    """A byte-level BPE vocabulary with word ends, read from its JSON description."""

    def __init__(self, description: str):
        parsed = json.loads(description)
        ids = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.strings = pa.array(self.tokens)
        shown = _byte_characters()
        self.inner = np.array([ids[c] for c in shown], np.int64)
        self.final = np.array([ids[c + "</w>"] for c in shown], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in parsed["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = self.left * (self.size + 1) + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.special_words = regex.compile(f"({'|'.join(map(regex.escape, self.special)) or '(?!)'})")
        self.forget()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols; the number of merges where there is none."""
        wanted = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.by_key[at], len(self.keys))

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and where each piece's ids end."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n, none, gone = len(data), len(self.keys), self.size
        symbols = np.append(self.inner[data], gone)
        symbols[ends - 1] = self.final[data[ends - 1]]
        following, preceding = np.arange(1, n + 2), np.arange(-1, n)
        following[ends - 1] = preceding[ends - lengths] = following[n] = n

        ranks = self.rank(symbols[:-1], symbols[following[:-1]])
        order = np.argsort(ranks, kind="stable")[: np.count_nonzero(ranks < none)]
        active, starts = np.unique(ranks[order], return_index=True)
        first = dict(zip(active.tolist(), np.split(order, starts[1:]), strict=False))
        index: dict[int, list[int]] = {rank: [] for rank in first}
        queue = list(index)
        while queue:
            rank = heapq.heappop(queue)
            at = np.array(index.pop(rank), np.int64)
            if rank in first:
                at = np.concatenate((first.pop(rank), at))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
            if left == right:
                at = _apart(at, following)
            after = following[at]
            symbols[at], symbols[after] = self.merged[rank], gone
            following[at] = beyond = following[after]
            preceding[beyond] = at
            changed = np.concatenate((at, preceding[at]))
            new = self.rank(symbols[changed], symbols[following[changed]])
            found = new < none
            for r, position in zip(new[found].tolist(), changed[found].tolist(), strict=True):
                if r not in index:
                    index[r] = []
                    heapq.heappush(queue, r)
                index[r].append(position)
        alive = symbols[:-1] != gone
        return symbols[:-1][alive], np.cumsum(alive)[ends - 1]

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words, as little-endian unsigned 32-bit numbers, to those known."""
        pieces: list[str] = []
        ends = [0]
        for word in words:
            if word.isalpha():
                pieces.append(word)
            else:
                pieces += PIECES.findall(word)
            ends.append(len(pieces))
        ids, last = self.merge([p.encode() for p in pieces])
        data = ids.astype("<u4").tobytes()
        bounds = np.append(0, 4 * last)[ends].tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, bounds, bounds[1:])), strict=False))
        self.known_chars += sum(map(len, words))

    def words(self, text: str) -> list[str]:
        """The lower-cased words between white space; special tokens stand alone behind their mark."""
        if "<" in text and self.special_words.search(text):
            text = " ".join(MARK + part if part in self.special else _lowered(part)
                            for part in self.special_words.split(text))
        else:
            text = _lowered(text)
        return WORDS.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none for a null."""
        split = [self.words(text or "") for text in texts]
        new = set().union(*split).difference(self.known)
        if self.known_chars + sum(map(len, new)) > KEPT_CHARS:
            self.forget()
            new = set().union(*split).difference(self.known)
        if new:
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def forget(self) -> None:
        """Drop the words met so far."""
        self.known = {MARK + token: i.to_bytes(4, "little") for token, i in self.special.items()}
        self.known_chars = 0


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def _lowered(text: str) -> str:
    """The text in composed form and lower case, a capital sigma without regard to its place."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def _apart(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of overlapping pairs in a run of one symbol, every other one from the left."""
    kept, blocked = [], -1
    for position, after in zip((at := np.unique(at)).tolist(), following[at].tolist(), strict=True):
        if position != blocked:
            kept.append(position)
            blocked = after
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def _vocabulary(description: str) -> Vocabulary:
    return Vocabulary(description)


def vocabulary_of(description: Broadcast) -> Vocabulary:
    """The vocabulary of a broadcast description: one for all tasks of a worker, with the words it has met."""
    return _vocabulary(description.value)


def read_vocabulary(path: str) -> str:
    """The description of a vocabulary, to be sent to the tasks; the file is read where the job starts."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(vocabulary: Vocabulary, batches: Iterable[pa.Array], size: int = 4 << 20) -> Iterator[list[bytes]]:
    """The ids of every batch of texts; about ``size`` bytes of text share one pair index."""
    held: list[list[str | None]] = []
    waiting = 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch.to_pylist())
            waiting += batch.nbytes
        if held and (batch is None or waiting >= size):
            ids = iter(vocabulary.encode([text for texts in held for text in texts]))
            yield from [list(itertools.islice(ids, len(texts))) for texts in held]
            held, waiting = [], 0


def _lists(batch: list[bytes]) -> pa.ListArray:
    """The ids of a batch of texts as Arrow lists."""
    ends = np.cumsum([0, *map(len, batch)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(batch), "<i4")))


def _texts(vocabulary: Vocabulary, lists: pa.ListArray) -> pa.Array:
    """The tokens of each list of ids, joined by spaces."""
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), vocabulary.strings.take(lists.flatten())), " ")


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", name: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as ``array<int>``, and their text again as ``decoded`` if named.

    A null or empty text has no ids. Special tokens written in a text get their
    own ids; none are added. Columns with the names of the results are replaced.
    """
    description = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = vocabulary_of(description)
        for batch in encoded(vocabulary, texts):
            ids = _lists(batch)
            back = _texts(vocabulary, ids) if decoded else pa.nulls(len(ids), pa.string())
            yield pa.StructArray.from_arrays([ids, back], ["ids", "decoded"])

    both = df.withColumn("__coded", coded.asNondeterministic()(text))
    results = {name: F.col("__coded.ids")} | ({decoded: F.col("__coded.decoded")} if decoded else {})
    return both.withColumns(results).drop("__coded")


def decode(df: DataFrame, vocabulary_path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of the token ids: the tokens joined by spaces, empty for null or no ids."""
    description = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("string")
    def decoded(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            yield _texts(vocabulary_of(description), batch)

    return df.withColumn(name, decoded.asNondeterministic()(ids))


def word_vocabulary() -> str:
    """The path of the word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def round_trips(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both results show whether two runs agree.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space)
    and decoded_sha256 (of the decoded text).
    """
    path = vocabulary_path or word_vocabulary()
    both = encode(load(spark, tables_dir, "documents").select("doc_id", "text"), path, decoded="decoded")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
