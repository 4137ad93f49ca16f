"""Exact n-gram Jaccard join of whole documents: similar sets agree in one of many small parts."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.components import components
from lakecheck.llm.texts import WordHasher, add_text_columns, as_bytes, mixed, release_memory, shingles, small_parts
from lakecheck.session import materialize

#: Bits of a document's signature.
BITS = 512
#: Documents are only compared within bands of sizes that grow by this factor.
BAND = math.sqrt(2)
#: Tables of at most this many rows are broadcast; pairs of tree nodes looked at together.
SMALL_ROWS, PAIRS_AT_ONCE = 2_000_000, 200_000


def shingle_set(hasher: WordHasher, text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, A-Z as lower case; a shorter text is one shingle."""
    words = hasher(text.lower())
    return np.unique(shingles(words, min(width, len(words)))) if len(words) else words


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a shingle set, of which any two sets that reach the threshold share at least one.

    A band of sizes fixes in how many shingles two such sets can differ. Their
    hashes are dealt to more parts than that, so some parts are equal in both
    sets. Each set posts its fullest parts: of the equal ones, the fullest is
    always among them. Sets that could only link with equal ones have no keys.
    """
    keys = [np.zeros(0, dtype=np.uint64)]
    n = len(found)
    for band in range(int(math.log(n, BAND) + 1e-9), int(math.log(n * 100 / percent, BAND) + 1e-9) + 1):
        differ = 2 * int(BAND ** (band + 1) + 1e-6) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        parts = differ + 2 + differ // 4
        part = ((found >> np.uint64(24)) % np.uint64(parts)).astype(np.int64)
        size = np.bincount(part, minlength=parts)
        full = np.flatnonzero(size)
        key = np.arange(parts, dtype=np.uint64)
        key[full] = np.add.reduceat(mixed(found)[np.argsort(part, kind="stable")], (np.cumsum(size) - size)[full])
        key = mixed(key + np.uint64(band << 32))
        keys.append(key[np.lexsort((key, size))[-differ - 1:]])
    return np.concatenate(keys)


def sign(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``text_hash``, set size ``n``, ``set_id`` and ``bits`` (parity of the shingles at each) of every document."""

    def start():
        hasher = WordHasher()

        def one(text: bytes) -> tuple:
            found = shingle_set(hasher, text, width)
            if not len(found):
                return 0, None, []
            bits = np.bincount(((found >> np.uint64(20)) % np.uint64(BITS)).astype(np.int64), minlength=BITS) % 2
            return (len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                    np.packbits(bits.astype(np.uint8)).view(np.int64))

        return lambda texts: list(zip(*map(one, texts))) if texts else [[]] * 3

    return add_text_columns(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), "text",
                            "n long, set_id binary, bits array<long>", start).drop("text")


def post(documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``key`` and ``id`` for each of the ``part_keys`` of every set, from the text of the document it is named after."""
    named = sets.where("n > 1").select(F.col("id").alias("doc_id"), "text_hash")
    named = F.broadcast(named) if named.count() <= SMALL_ROWS else named

    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            for part in small_parts(batch, "text"):
                keys = [part_keys(shingle_set(hasher, text, width), percent) for text in as_bytes(part.column("text"))]
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], names=["key", "id"])
        release_memory()

    return (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(named, ["doc_id", "text_hash"], "left_semi")
            .select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "key long, id long"))


def tree_pairs(key: np.ndarray, n: np.ndarray, label: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple]:
    """Pairs of rows with one key and different labels whose sets may reach the threshold, and in how many bits they differ.

    Rows come sorted by key and label. Each key has a binary tree over its rows; a node holds
    the ranges of their sizes and labels. Two nodes are only opened together if
    some sizes below them fit and not all their rows have the same label already.
    Two rows remain if their parity bits differ in no more places than their sets may.
    """
    levels = [(key, n, n, label, label, None)]
    while len(key) and (key[1:] == key[:-1]).any():
        first = np.concatenate([[True], key[1:] != key[:-1]])
        place = np.arange(len(key)) - np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
        heads = np.flatnonzero(place % 2 == 0)
        below = levels[-1]
        key = key[heads]
        joined = [f.reduceat(x, heads) for f, x in zip((np.minimum, np.maximum, np.minimum, np.maximum), below[1:5])]
        levels.append((key, *joined, np.append(heads, len(below[0]))))
    top = np.arange(len(key))
    stack = [(len(levels) - 1, top, top)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        _, low, high, label_low, label_high, heads = levels[level]
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        fits &= (label_low[a] != label_high[b]) | (label_low[b] != label_high[a])
        a, b = a[fits], b[fits]
        if not level:
            differ = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
            fits = differ * (100 + percent) <= (100 - percent) * (n[a] + n[b])
            yield a[fits], b[fits], differ[fits]
            continue
        # The four pairs of children stay together: apart, there would soon be a step of its own for every pair of rows.
        x = np.concatenate([heads[a], heads[a], heads[a] + 1, heads[a] + 1])
        y = np.concatenate([heads[b], heads[b] + 1, heads[b], heads[b] + 1])
        real = (x < np.tile(heads[a + 1], 4)) & (y < np.tile(heads[b + 1], 4)) & (np.tile(a != b, 4) | (x <= y))
        if real.any():
            stack.append((level - 1, x[real], y[real]))


def spanning_pairs(a: np.ndarray, b: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Places of the pairs that join all labels which the pairs join, by the smallest differences (Borůvka's algorithm)."""
    order = np.argsort(differ, kind="stable")
    labels, ends = np.unique(np.concatenate([a[order], b[order]]), return_inverse=True)
    a, b = ends[:len(order)], ends[len(order):]
    left, chosen = np.flatnonzero(a != b), [order[:0]]
    while len(left):
        best = np.full(len(labels), len(order))
        np.minimum.at(best, a[left], left)
        np.minimum.at(best, b[left], left)
        at = np.flatnonzero(best < len(order))
        chosen.append(np.unique(best[at]))
        root = np.arange(len(labels))
        root[at] = a[best[at]] + b[best[at]] - at
        both = (root[root] == np.arange(len(labels))) & (np.arange(len(labels)) < root)
        root[both] = np.flatnonzero(both)
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        left = left[a[left] != b[left]]
    return order[np.concatenate(chosen)]


def search_trees(postings: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs ``a``, ``b`` that meet in the tree of a key; ``postings`` has key, id, n, label and bits.

    With ``closest``, only as many of the closest pairs as it takes to join the same labels.
    """

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            keys = held.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield from pairs(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and len(held):
            yield from pairs(held)

    def pairs(table):
        key, ids, n, label = (table.column(c).to_numpy() for c in ("key", "id", "n", "label"))
        bits = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
        rows = lambda a, b: pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[a], ids[b])), pa.array(np.minimum(ids[a], ids[b]))],
                                                       names=["a", "b"])
        best = [np.zeros(0, dtype=np.int64)] * 3
        waiting, size = [], 0
        for found in tree_pairs(key, n, label, bits, percent):
            if not closest:
                yield rows(*found[:2])
                continue
            waiting.append(found)
            size += len(found[0])
            if size > PAIRS_AT_ONCE:
                best = span(label, [best, *waiting])
                waiting, size = [], 0
        if closest:
            yield rows(*span(label, [best, *waiting])[:2])

    def span(label, found):
        a, b, differ = (np.concatenate(x) for x in zip(*found))
        kept = spanning_pairs(label[a], label[b], differ)
        return [a[kept], b[kept], differ[kept]]

    return (postings.select("key", "id", "n", "label", "bits").repartition("key").sortWithinPartitions("key", "label", "n", "id")
            .mapInArrow(run, "a long, b long").distinct())


def may_reach(percent: int) -> Column:
    """Whether the sizes and parity bits of a pair leave room for the threshold."""
    differ = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return ((100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
            & (differ * (100 + percent) <= (100 - percent) * (F.col("a_n") + F.col("b_n"))))


def similar_pairs(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole texts reach the threshold, counted on their full shingle sets."""
    met = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "met")
    met = F.broadcast(met) if met.count() <= SMALL_ROWS else met
    texts = documents.select("doc_id", "text").join(met, "doc_id", "left_semi")

    def check(batches):
        hasher = WordHasher()
        for batch in batches:
            keep = []
            for a, b in zip(as_bytes(batch.column("a_text")), as_bytes(batch.column("b_text"))):
                a, b = shingle_set(hasher, a, width), shingle_set(hasher, b, width)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        release_memory()

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
            .select("a", "b", "a_text", "b_text").mapInArrow(check, "a long, b long"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100; a component is named after its smallest
    ``doc_id``. Texts without a word (or NULL) have no shingles and link with
    nothing. Repeated rows are equal documents. A NULL ``doc_id`` joins its equals.

    1. Equal sets become one. 2. Each set is posted under keys of small parts of
    it, and tried against the neighbour with which it shares most of them. 3. Where
    different components still meet under one key, trees find first the closest,
    then all pairs that may link. Every link is verified on the whole texts.
    """
    signed = materialize(sign(documents, width), "signatures")
    sets = materialize(signed.where("n > 0 and doc_id is not null").groupBy("set_id")
                       .agg(F.min(F.struct("doc_id", "text_hash")).alias("of"), F.first(F.struct("n", "bits")).alias("set"))
                       .select("set_id", F.col("of.doc_id").alias("id"), "of.text_hash", "set.*"), "sets")
    by_key = Window.partitionBy("key").orderBy("id")
    posted = materialize(post(documents, sets, width, percent).withColumn("before", F.lag("id").over(by_key))
                         .withColumn("after", F.lead("id").over(by_key)).where("before is not null or after is not null")
                         .select("key", "id", "before"), "postings")
    shared = posted.where("before is not null and before <> id").groupBy("id", "before").count()
    nearest = (shared.groupBy("id").agg(F.max(F.struct("count", "before")).alias("best"))
               .select(F.col("id").alias("a"), F.col("best.before").alias("b"), "best.count"))
    side = lambda name: sets.select(F.col("id").alias(name), F.col("n").alias(f"{name}_n"), F.col("bits").alias(f"{name}_bits"))
    tried = materialize(nearest.join(side("a"), "a").join(side("b"), "b").where(may_reach(percent)).select("a", "b"), "tried")
    links = materialize(similar_pairs(tried, documents, width, percent), "similar")
    joined = components(links)
    # The closest pairs join nearly all that belongs together, so that few pairs are left for the search of all.
    for closest in (True, False):
        labelled = posted.select("key", "id").join(joined, "id", "left").withColumn("label", F.coalesce("component", "id"))
        ends = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        mixed_keys = labelled.select("key", "id", "label").join(ends.select("key"), "key", "left_semi")
        found = materialize(search_trees(mixed_keys.join(sets.select("id", "n", "bits"), "id"), percent, closest), "found")
        more = materialize(similar_pairs(found.join(tried, ["a", "b"], "left_anti"), documents, width, percent), "similar")
        tried = tried.unionByName(found)
        if not more.isEmpty():
            links = links.unionByName(more)
            joined = components(links)
    named = sets.select("set_id", "id").join(joined, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return (signed.select("doc_id", "n", "set_id").join(named, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents (3-word shingles, similarity 0.9) of a folder of exported tables."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
