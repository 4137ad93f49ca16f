"""Phrases whose words keep company, mined from a prefix-free parse of the texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.blocks import Block, gather_texts, hash_words, listed, rows_of
from lakecheck.llm.texts import SPACES, WordHasher, as_bytes, mixed, shingles
from lakecheck.session import materialize

#: Bytes that no phrase crosses.
STOPS = b".,;:!?\n\x0b\x0c\r"
#: Most words of a phrase; parts of the parse overlap by one word less.
LONGEST = 4
#: One of so many windows of ``LONGEST`` - 1 words begins a new part.
TRIGGER = 32
#: Bytes of text that are parsed together.
PARSED_AT_ONCE = 4 << 20


def triggers(hashes: np.ndarray) -> np.ndarray:
    """Whether the window that begins at each word is one of those, chosen by content alone, that begin a part."""
    found = np.zeros(len(hashes), dtype=bool)
    windows = shingles(hashes, LONGEST - 1)
    found[:len(windows)] = mixed(windows) % np.uint64(TRIGGER) == 0
    return found


def parse(hasher: WordHasher, texts: list[bytes]) -> tuple[list[int], list[bytes]]:
    """The parts of some texts: the index of the text, and the words joined by single spaces.

    A part ends with a stop, or with the window that begins the next part. Every
    phrase so lies whole in the part in which it begins outside that last window.
    """
    text = b"".join(t.lower() + b"\n" for t in texts)
    hashes, starts, ends = hash_words(hasher, text)
    if not len(hashes):
        return [], []
    stops = np.zeros(256, dtype=np.int64)
    stops[list(STOPS)] = 1
    passed = np.append(0, np.cumsum(stops[np.frombuffer(text, np.uint8)]))
    fresh = np.append(True, passed[starts[1:]] > passed[ends[:-1]])
    odd = np.append(0, np.cumsum(~fresh & np.append(False, (starts[1:] - ends[:-1] != 1) | (np.frombuffer(text, np.uint8)[ends[:-1]] != 32))))
    piece_end = np.append(np.flatnonzero(fresh)[1:], len(hashes))[np.cumsum(fresh) - 1]
    goes_on = triggers(hashes) & ~fresh & (piece_end - np.arange(len(hashes)) >= LONGEST - 1)
    first = np.flatnonzero(fresh | goes_on)
    last = np.append(first[1:], len(hashes)) + np.where(np.append(goes_on[first[1:]], False), LONGEST - 1, 0) - 1
    parts = [text[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())]
    for i in np.flatnonzero(odd[last + 1] > odd[first + 1]).tolist():
        parts[i] = b" ".join(parts[i].split())
    which = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts[first], side="right")
    return which.tolist(), parts


class Dictionary(Block):
    """A block of distinct parts: which phrases begin where, how often, in which language."""

    def __init__(self, hasher: WordHasher, row: dict) -> None:
        super().__init__(hasher, row)
        # A part that ends with a trigger is followed by the one that begins there.
        ends_with = np.maximum(self.first + self.n_words - (LONGEST - 1), 0)
        overlap = triggers(self.hashes)[ends_with] & (self.n_words >= LONGEST)
        own = self.left > np.repeat(np.where(overlap, LONGEST - 1, 0), self.n_words)
        self.times = np.repeat(row["times"].values.to_numpy(), self.n_words) * own
        names = row["lang"].values.dictionary_encode()
        self.langs, lang = names.dictionary.to_pylist(), names.indices.to_numpy()
        self.lang = np.repeat(lang, self.n_words)
        salt = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in self.langs]
        self.hashes = mixed(self.hashes + np.array(salt, np.uint64)[self.lang])

    def counted(self, size: int, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of the phrases of ``size`` words that begin at ``there``, where one begins, and their numbers."""
        keys, first, which = np.unique(shingles(self.hashes, size)[there], return_index=True, return_inverse=True)
        return keys, there[first], np.bincount(which, self.times[there], len(keys)).astype(np.int64)

    def beginnings(self, size: int) -> np.ndarray:
        return np.flatnonzero((self.left >= size) & (self.times > 0))


def parse_texts(documents: DataFrame) -> DataFrame:
    """The distinct parts of all texts by ``lang`` (NULL: ``und``), with the number of ``times`` each occurs."""

    def work(batches):
        hasher = WordHasher()
        hasher.space[list(STOPS + SPACES)] = True
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), as_bytes(batch.column("text"))
            for first, end in in_parts(texts):
                which, parts = parse(hasher, texts[first:end])
                yield pa.RecordBatch.from_arrays([pa.array([langs[first + i] for i in which], pa.string()), pa.array(parts, pa.binary())],
                                                 names=["lang", "part"])

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return rows.mapInArrow(work, "lang string, part binary").groupBy("lang", "part").agg(F.count(F.lit(1)).alias("times"))


def in_parts(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``PARSED_AT_ONCE`` bytes, or of one longer text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= PARSED_AT_ONCE or i == len(texts) - 1:
            yield first, i + 1
            first, size = i + 1, 0


def count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases of up to four words that occur ``least`` times or more.

    The row of size 0 of each language has the number of all words. 1. Each block of
    distinct parts names its word pairs, weighted by how often their parts occur, and
    learns which are frequent in all. 2. Only longer phrases of frequent pairs can be
    frequent; those are counted by their text.
    """
    # In order, parts of a block have more in common: they compress better and name fewer pairs.
    parts = (parse_texts(documents).select("lang", "times", F.col("part").cast("string").alias("part"))
             .sortWithinPartitions("lang", "part"))
    blocks = gather_texts(parts, ["lang", "times"], "part", 6 << 20).where("block is not null").repartition("block")

    def pairs(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            block = Dictionary(hasher, row)
            # Pairs in an overlap add nothing here, but longer phrases may end with them.
            keys, _, n = block.counted(2, np.flatnonzero(block.left >= 2))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), row["block"].as_py())), pa.array(n)],
                                             names=["key", "block", "n"])

    # A key has one row per block at most, however frequent it is.
    frequent = (blocks.mapInArrow(pairs, "key long, block long, n long")
                .select("key", "block", F.sum("n").over(Window.partitionBy("key")).alias("n")).where(F.col("n") >= least))

    def phrases(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            block = Dictionary(hasher, row)
            known = row["frequent"].values.to_numpy() if row["frequent"].is_valid else np.zeros(0, np.int64)
            pair = np.zeros(len(block.hashes) + LONGEST, dtype=bool)
            there = np.flatnonzero(block.left >= 2)
            pair[there] = np.isin(shingles(block.hashes, 2)[there].view(np.int64), known)
            total = np.bincount(block.lang, block.times, len(block.langs)).astype(np.int64)
            yield batch(block.langs, [b""] * len(total), 0, total)
            for size in range(1, LONGEST + 1):
                at = block.beginnings(size)
                for i in range(size - 1):
                    at = at[pair[at + i]]
                _, at, n = block.counted(size, at)
                yield batch([block.langs[i] for i in block.lang[at].tolist()],
                            [block.text[a:b] for a, b in zip(block.starts[at].tolist(), block.stops[at + size - 1].tolist())], size, n)

    def batch(langs, texts, size, n):
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.binary()), pa.array([size] * len(texts), pa.int32()),
                                           pa.array(n)], names=["lang", "phrase", "size", "n"])

    return (blocks.join(listed(frequent, F.col("key"), "frequent"), "block", "left")
            .select("block", "lang", "times", "sizes", "text", "frequent")
            .mapInArrow(phrases, "lang string, phrase binary, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
            .where((F.col("size") == 0) | (F.col("n") >= least))
            .select("lang", F.col("phrase").cast("string").alias("phrase"), "size", "n"))


def part_of(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(documents: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep company.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; NULL is empty,
    a NULL ``lang`` is ``und``. A phrase of 2 to 4 words counts if it occurs ``least``
    times (``a``), overlaps and repeated rows included. Cut in two, its parts occur ``l`` and
    ``r`` times; the score is 2,000,000 a / (l + r), rounded down, for the cut where that
    is smallest (ties: the shortest first part). A phrase is left out if a longer one
    that holds it occurs at least ``covered_percent`` / 100 times as often. Ties of the
    score go to the more frequent phrase, then to the first by code point. ``n`` is
    the number of all words of the language. Other columns are ignored.
    """
    counts = materialize(count_phrases(documents, least), "phrases")
    whole = lambda x: F.col(x).cast("decimal(20,0)")
    known = counts.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part_of(F.col("words"), 1, F.col("k")).alias("head"),
                       part_of(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.call_function("div", whole("a") * 2_000_000, whole("l") + whole("r")))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part_of(F.col("words"), i, n))))
    inside = (phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * whole("longer") < covered_percent * whole("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language in the documents of a folder of exported tables."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
