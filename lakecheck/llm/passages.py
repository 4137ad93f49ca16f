"""Removal of passages that repeat within and across documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.blocks import Block, gather_texts, listed, rows_of
from lakecheck.llm.texts import WordHasher, shingles

#: A difference cover: any two places differ from two of these by the same number, modulo the period.
PERIOD, COVER = 13, (0, 1, 3, 9)


def anchors(block: Block, width: int) -> np.ndarray:
    """Where anchors begin: at covered places, in texts that are long enough for a passage."""
    covered = np.isin(np.arange(PERIOD), COVER)
    return np.flatnonzero(covered[block.place % PERIOD] & (block.left > width - PERIOD)
                          & (block.place + block.left >= width))


def earliest(keys: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, an index of each one's smallest place, and which of them every key is."""
    order = np.argsort(place, kind="stable")
    distinct, first, which = np.unique(keys[order], return_index=True, return_inverse=True)
    back = np.empty(len(keys), dtype=np.int64)
    back[order] = which
    return distinct, order[first], back


def text_order(ids: list) -> np.ndarray:
    """The rank of every text by its id, NULL first; equal ids have equal ranks."""
    ranks = {x: i for i, x in enumerate(sorted(set(ids), key=lambda x: (x is not None, x)))}
    return np.array([ranks[x] for x in ids], dtype=np.int64)


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8) of every row.

    A passage is ``width`` successive words of one text, exactly as written. All its
    words go if the same passage also begins earlier: in a text with a smaller
    ``doc_id``, or earlier in the same text. Passages are judged on the whole input,
    not on what other removals leave. The words that stay are joined by single spaces.
    NULL and empty texts have no words. Repeated rows count as one document and are
    treated alike; a NULL ``doc_id`` comes first. Other columns are not returned.

    1. Every block of texts lists the hashes of its anchors: shorter windows that
    begin at the places of a difference cover. Two equal passages always have an
    anchor at the same distance from their beginnings, so only passages around a
    repeated anchor can repeat. 2. Those are extended to their full width, and the
    earliest place of each is found. 3. Blocks drop all the others. A block names each
    hash once, so a passage in a third of all texts costs one row per block.
    """
    if width < PERIOD:
        raise ValueError(f"a passage needs at least {PERIOD} words")
    size = width - PERIOD + 1
    # The filter, which joins add anyway, lets all three readers share one shuffle.
    blocks = gather_texts(documents, ["doc_id"]).where("block is not null").repartition("block")

    def find_anchors(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            block = Block(hasher, row)
            keys, times = np.unique(shingles(block.hashes, size)[anchors(block, width)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), row["block"].as_py())),
                                              pa.array(times > 1)], names=["key", "block", "many"])

    by_key = Window.partitionBy("key").orderBy("block")
    elsewhere = F.lag("block").over(by_key).isNotNull() | F.lead("block").over(by_key).isNotNull()
    met = (blocks.mapInArrow(find_anchors, "key long, block long, many boolean")
           .select("key", "block", (F.col("many") | elsewhere).alias("repeated")).where("repeated"))

    def extend(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            block = Block(hasher, row)
            at = anchors(block, width)
            known = np.isin(shingles(block.hashes, size)[at].view(np.int64), row["met"].values.to_numpy())
            before = np.zeros(len(block.hashes) + 1, dtype=np.int64)
            before[at[known] + 1] = 1
            before = np.cumsum(before)
            starts = np.flatnonzero(block.left >= width)
            starts = starts[before[starts + PERIOD] > before[starts]]
            ids = row["doc_id"].as_py()
            text = np.repeat(np.arange(len(ids)), block.n_words)[starts]
            keys, first, _ = earliest(shingles(block.hashes, width)[starts], text_order(ids)[text] << 40 | block.place[starts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array([ids[i] for i in text[first].tolist()], pa.int64()),
                 pa.array(block.place[starts[first]]), pa.array(np.full(len(keys), row["block"].as_py()))],
                names=["key", "doc_id", "start", "block"])

    passages = (blocks.join(listed(met, F.col("key"), "met"), "block").select("block", "doc_id", "sizes", "text", "met")
                .mapInArrow(extend, "key long, doc_id long, start long, block long"))
    # Repeated rows have equal places, and so equal ranks.
    later = passages.select("key", "block", F.rank().over(Window.partitionBy("key").orderBy("doc_id", "start")).alias("rank")).where("rank > 1")

    def remove(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            block = Block(hasher, row)
            ids = row["doc_id"].as_py()
            starts = np.flatnonzero(block.left >= width)
            place = (np.repeat(text_order(ids), block.n_words)[starts] << 40) | block.place[starts]
            keys, first, which = earliest(shingles(block.hashes, width)[starts], place)
            gone = place > place[first][which]
            if row["later"].is_valid:
                gone |= np.isin(keys.view(np.int64), row["later"].values.to_numpy())[which]
            depth = np.zeros(len(block.hashes) + 1, dtype=np.int64)
            np.add.at(depth, starts[gone], 1)
            np.add.at(depth, starts[gone] + width, -1)
            stays = np.cumsum(depth)[:-1] == 0
            kept, lost = [], []
            for a, n, end, size_ in zip(block.first.tolist(), block.n_words.tolist(), block.text_ends.tolist(), row["sizes"].as_py()):
                words, mask = block.text[end - size_:end].split(), stays[a:a + n]
                lost.append(n - int(mask.sum()))
                kept.append(b" ".join([w for w, x in zip(words, mask.tolist()) if x] if lost[-1] else words))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(block.n_words), pa.array(lost, pa.int64()),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])

    return (blocks.join(listed(later, F.col("key"), "later"), "block", "left").select("block", "doc_id", "sizes", "text", "later")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of a folder of exported tables without repeated 20-word passages."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
