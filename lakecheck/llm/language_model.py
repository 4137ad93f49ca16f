"""Text probabilities by deleted interpolation of word n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.blocks import BLOCK_BYTES, Block, gather_texts, rows_of
from lakecheck.llm.texts import SPACES, WordHasher, as_bytes, crc_remainder, mixed, small_parts
from lakecheck.session import materialize

#: Mixture weights differ by how often a context was seen, in powers of two; 0 is never.
BUCKETS = 48
#: Stands for the end of a text, which is also what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Lower case for A-Z, and one kind of space.
PLAIN = bytes(32 if i in SPACES else i + 32 if 65 <= i <= 90 else i for i in range(256))
#: Bytes of a pair's hash that are sent: in a slice of a million pairs, about one is taken for another.
PAIR_BYTES = 5
ROUNDS = 60
#: Bytes of text in a block: a task holds some twenty numbers for each of its words.
TEXT_AT_ONCE = 2 << 20


def letter_logs(documents: DataFrame, prior: float = 0.1) -> np.ndarray:
    """log10 chance of each byte after each other one: at most 65,536 counts, whatever the corpus."""

    def count(batches):
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in (part for batch in batches for part in small_parts(batch, "text")):
            data = np.frombuffer(b" ".join([b"", *(t.translate(PLAIN) for t in as_bytes(batch.column("text"))), b""]), np.uint8).astype(np.int64)
            total += np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    table = documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(1 << 16, prior)
    counts[table["pair"].to_numpy()] += table["n"].to_numpy()
    counts = counts.reshape(256, 256)
    return np.log10(counts / counts.sum(1, keepdims=True)).ravel()


class Chunk(Block):
    """The tokens of a block of texts, each text closed by an end: distinct words and word pairs, and where they stand."""

    def __init__(self, hasher: WordHasher, row: dict) -> None:
        super().__init__(hasher, row, PLAIN)
        self.words, self.seen_at, token = np.unique(self.hashes, return_index=True, return_inverse=True)
        self.lengths = self.n_words + 1
        self.text_of = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.token = np.full(len(self.text_of), len(self.words))
        inside = np.ones(len(self.token), dtype=bool)
        inside[np.cumsum(self.lengths) - 1] = False
        self.token[inside] = token
        self.before = np.append(len(self.words), self.token[:-1])
        hashes = np.append(self.words, END)
        keys = mixed(mixed(hashes[self.before] + END) + hashes[self.token])
        self.pairs, self.pair = np.unique(keys, return_inverse=True)
        self.learn = row["learn"].values.to_numpy(zero_copy_only=False).astype(bool)

    def slices(self, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For words and for pairs: their order by slice, and where each slice begins in it."""
        found = []
        for keys in (self.words, self.pairs):
            slice_ = ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(slice_, kind="stable")
            found.append((order, np.searchsorted(slice_[order], np.arange(count + 1))))
        return found


def _pack(n: np.ndarray) -> bytes:
    """Compressed integers, with their first bytes together, then their second ones, which are mostly zeros."""
    data = np.ascontiguousarray(n.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(n).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    found = pa.decompress(data[8:], 8 * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(found, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _shorten(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES]).tobytes()


def _lengthen(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // PAIR_BYTES, 8), dtype=np.uint8)
    keys[:, :PAIR_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, PAIR_BYTES)
    return keys.view(np.uint64).ravel()


def count_blocks(documents: DataFrame, slices: int) -> DataFrame:
    """Blocks of texts with the counts, over all rows with ``learn``, of the words and word pairs that they hold.

    Every block sends its distinct keys with its own counts, slice by slice, and gets
    back the sums over all blocks. The number of slices grows with the corpus, so
    no task holds more than some megabytes of keys; no count is dropped.
    """
    blocks = gather_texts(documents, ["doc_id", "learn"], block_bytes=TEXT_AT_ONCE).where("block is not null").repartition("block")

    def ask(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            chunk = Chunk(hasher, row)
            taught = chunk.learn[chunk.text_of]
            n_words = np.bincount(chunk.token[taught], minlength=len(chunk.words) + 1)
            n_pairs = np.bincount(chunk.pair[taught], minlength=len(chunk.pairs))
            (words, w), (pairs, p) = chunk.slices(slices)
            some = np.flatnonzero((np.diff(w) > 0) | (np.diff(p) > 0)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"].as_py()] * len(some), pa.int64()), pa.array(some, pa.int32()),
                 pa.array([chunk.words[words[w[i]:w[i + 1]]].tobytes() for i in some], pa.binary()),
                 pa.array([_shorten(chunk.pairs[pairs[p[i]:p[i + 1]]]) for i in some], pa.binary()),
                 pa.array([_pack(np.append(n_words[words[w[i]:w[i + 1]]], n_pairs[pairs[p[i]:p[i + 1]]])) for i in some], pa.binary())],
                names=["block", "slice", "words", "pairs", "n"])

    def add_up(table: pa.Table) -> pa.Table:
        own = list(map(_unpack, table.column("n").to_pylist()))
        words = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
        pairs = list(map(_lengthen, table.column("pairs").to_pylist()))
        cut = [len(x) for x in words]
        totals = []
        for keys, n in ((words, [x[:i] for x, i in zip(own, cut)]), (pairs, [x[i:] for x, i in zip(own, cut)])):
            _, which = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(which, np.concatenate(n)).astype(np.int64)
            totals.append((total, np.split(total[which], np.cumsum(list(map(len, keys)))[:-1])))
        kinds, uses = int((totals[0][0] > 0).sum()), int(totals[0][0].sum())
        return pa.table({"block": table.column("block"), "slice": table.column("slice"),
                         "n": pa.array([_pack(np.append(a, b)) for a, b in zip(totals[0][1], totals[1][1])], pa.binary()),
                         "kinds": pa.array([kinds] * len(own), pa.int64()), "uses": pa.array([uses] * len(own), pa.int64())})

    answers = (blocks.mapInArrow(ask, "block long, slice int, words binary, pairs binary, n binary").groupBy("slice")
               .applyInArrow(add_up, "block long, slice int, n binary, kinds long, uses long")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slice", "n", "kinds", "uses"))).alias("answers")))
    return materialize(blocks.join(answers, "block", "left"), "counted-blocks")


@dataclass
class Corpus:
    """What holds for the whole corpus: number of texts learnt from, distinct words and all their uses, and letters."""

    texts: int
    kinds: int
    uses: int
    letters: np.ndarray
    slices: int

    def counted(self, chunk: Chunk, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of the chunk's words, with that of the end behind them, and of its pairs."""
        (words, w), (pairs, p) = chunk.slices(self.slices)
        n_words, n_pairs = np.zeros(len(chunk.words) + 1, np.int64), np.zeros(len(chunk.pairs), np.int64)
        for answer in row["answers"].values or []:
            i, n = answer["slice"].as_py(), _unpack(answer["n"].as_py())
            cut = w[i + 1] - w[i]
            n_words[words[w[i]:w[i + 1]]], n_pairs[pairs[p[i]:p[i + 1]]] = n[:cut], n[cut:]
        n_words[-1] = self.texts
        return n_words, n_pairs

    def spelled(self, chunk: Chunk) -> np.ndarray:
        """log10 chance of each distinct word by its letters, up to the space behind it; the end is a word without letters."""
        data = np.frombuffer(chunk.text, np.uint8).astype(np.int64)
        sums = np.append(0.0, np.cumsum(self.letters[np.append(32, data[:-1]) << 8 | data]))
        return np.append(sums[chunk.stops[chunk.seen_at] + 1] - sums[chunk.starts[chunk.seen_at]], self.letters[32 << 8 | 32])


def context_bucket(n: np.ndarray) -> np.ndarray:
    return np.where(n > 0, np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64) + 1, BUCKETS - 1), 0)


def learn_weights(blocks: DataFrame, corpus: Corpus) -> np.ndarray:
    """Weights of the pair, word and letter estimates for each bucket of context frequency.

    Expectation-maximisation on held-out counts: each text is held out in turn, by
    taking its own words and pairs out of the counts that estimate it. Tokens with
    about the same estimates, to a factor of two, are added up first; so the
    table that is iterated on has a bounded size.
    """

    def own_counts(text: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """How often each token's id occurs in its own text."""
        _, which, n = np.unique(text * (int(ids.max(initial=0)) + 1) + ids, return_inverse=True, return_counts=True)
        return n[which]

    def estimate(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            chunk = Chunk(hasher, row)
            n_words, n_pairs = corpus.counted(chunk, row)
            taught = chunk.learn[chunk.text_of]
            text, token, before, pair = (x[taught] for x in (chunk.text_of, chunk.token, chunk.before, chunk.pair))
            context = n_words[before] - own_counts(text, before)
            with np.errstate(divide="ignore", invalid="ignore"):
                spelled = corpus.spelled(chunk)[token] * math.log2(10)
                by_pair = np.log2((n_pairs[pair] - own_counts(text, pair)) / context) - spelled
                by_word = np.log2((n_words[token] - own_counts(text, token)) / (corpus.uses + corpus.texts - chunk.lengths[text])) - spelled
            level = lambda x: np.where(np.isfinite(x), np.clip(np.nan_to_num(np.round(x), posinf=0, neginf=0), -30, 220), -31).astype(np.int64) + 31
            cell, n = np.unique((context_bucket(context) << 8 | level(by_pair)) << 8 | level(by_word), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    table = blocks.mapInArrow(estimate, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow()
    cell, n = table["cell"].to_numpy(), table["n"].to_numpy().astype(np.float64)
    ratio = lambda level: np.where(level > 0, np.exp2(level - 31.0), 0.0)
    chances = np.stack([ratio(cell >> 8 & 255), ratio(cell & 255), np.ones(len(cell))], axis=1)
    bucket = cell >> 16
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        parts = chances * weights[bucket]
        parts *= (n / parts.sum(1))[:, None]
        # A little of everything stays, so that no text has probability 0.
        sums = np.stack([np.bincount(bucket, x, BUCKETS) for x in parts.T], axis=1) + 0.01
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of the whole text of every row: ``doc_id``, token counts, ``base_score`` and ``score``.

    ``documents`` has ``doc_id``, ``text`` and ``learn`` (whether to learn from the row).
    Texts are lower-cased (A-Z) and end with a token of their own; NULL is empty.
    ``base_score`` smooths word frequencies by adding 0.5. ``score`` mixes, for each
    token, how often it followed the one before it, how often it occurs at all, and the
    chance of its letters. The weights of the three depend on how often the token before
    was seen; see ``learn_weights``. Where nothing can be learnt, letters alone count.
    Every row gives one row, also where ids are NULL or repeated; repeated rows count
    each time. Other columns are ignored.

    Texts are scored in blocks; each gets the counts of just the words and pairs that it
    holds, however rare, so no task needs a list that grows with the corpus.
    """
    rows = documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    facts = rows.agg(F.count_if("learn").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).first()
    slices = max(16, -(-(facts["bytes"] or 0) // BLOCK_BYTES))
    letters = letter_logs(rows.where("learn"))
    blocks = count_blocks(rows, slices)
    words = (blocks.select(F.explode("answers").alias("a")).select("a.slice", "a.kinds", "a.uses").distinct()
             .agg(F.sum("kinds").alias("kinds"), F.sum("uses").alias("uses")).first())
    corpus = Corpus(facts["texts"], words["kinds"] or 0, words["uses"] or 0, letters, slices)
    weights = learn_weights(blocks, corpus)
    total = corpus.uses + corpus.texts
    kinds = corpus.kinds + (corpus.texts > 0)

    def score(batches):
        hasher = WordHasher()
        for row in rows_of(batches):
            chunk = Chunk(hasher, row)
            n_words, n_pairs = corpus.counted(chunk, row)
            context = n_words[chunk.before]
            weight = weights[context_bucket(context)]
            chance = (weight[:, 0] * n_pairs[chunk.pair] / np.maximum(context, 1) + weight[:, 1] * (n_words / max(1, total))[chunk.token]
                      + weight[:, 2] * (10 ** corpus.spelled(chunk))[chunk.token])
            # Letters of a very long word may have no chance that a number can hold.
            logs = np.where(chance > 1e-290, np.log10(np.maximum(chance, 1e-290)), np.log10(weight[:, 2]) + corpus.spelled(chunk)[chunk.token])
            base = np.log10((n_words + 0.5) / (total + 0.5 * (kinds + 1)))
            sums = lambda x: np.bincount(chunk.text_of, x, len(chunk.lengths))
            yield pa.RecordBatch.from_arrays(
                [row["doc_id"].values, pa.array(chunk.lengths), pa.array(sums((n_words > 0)[chunk.token]).astype(np.int64)),
                 pa.array(sums(base[chunk.token])), pa.array(sums(logs))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    fields = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    return (blocks.select("block", "doc_id", "learn", "sizes", "text", "answers").mapInArrow(score, fields)
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, learnt from those that are not held out."""
    held_out = crc_remainder("doc_id", 5) == 1
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(documents).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
