"""SentencePiece encoding and decoding with vectorised merge rounds."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from itertools import groupby

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lakecheck.llm.texts import add_text_columns

SPACE = "▁"
NEVER = np.int32(2 ** 31 - 1)
#: Bytes of text and distinct words encoded at once, and words remembered by a task.
TEXT_AT_ONCE, WORDS_AT_ONCE, WORDS_KEPT = 2 << 20, 50_000, 150_000


class Vocabulary:
    """Pieces, merge ranks and byte pieces of a BPE model, as plain tables that tasks can receive.

    Supports models of type BPE with byte fallback, a dummy prefix and no text
    normalisation. Symbols are numbered: pieces by id, then characters that
    occur in pieces without being one, then (from ``unknown``) all code points.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("a  ﬁ ") != f"{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("the model normalises texts, which this encoder does not")
        count = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(count)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        ordinary = {p: i for i, p in enumerate(self.pieces)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in ordinary):
            raise ValueError("the model has pieces that span words")
        self.decoded = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                        else bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(self.pieces)]
        symbols = dict(ordinary)
        for character in sorted({c for p in ordinary for c in p} - symbols.keys()):
            symbols[character] = count + len(symbols) - len(ordinary)
        self.count, self.unknown = count, count + len(symbols)
        _, ranks = np.unique([-model.get_score(i) for i in range(count)], return_inverse=True)
        singles = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self.points, self.point_symbols = np.array(singles, dtype=np.int64).T.copy()
        pairs = sorted((symbols[p[:k]] << 32 | symbols[p[k:]], i) for p, i in ordinary.items()
                       for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pairs, self.merged = np.array(pairs, dtype=np.int64).T.copy()
        self.ranks = ranks[self.merged].astype(np.int32)
        # Pieces that, once made, can take part in a merge that comes no later than their own.
        self.hasty = np.zeros(self.unknown, dtype=bool)
        for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            piece = side < count
            self.hasty[side[piece][self.ranks[piece] <= ranks[side[piece]]]] = True


def _pair_merges(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and result of merging each pair; rank NEVER where the model has no such piece."""
    key = left << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
    known = vocabulary.pairs[at] == key
    return np.where(known, vocabulary.ranks[at], NEVER), vocabulary.merged[at]


def merge_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words after all merges, in word order, and the word of each symbol.

    One round finds each word's lowest pair rank and merges its occurrences from
    the left, in all words at once. Where the piece made could take part in an
    earlier merge, only the leftmost occurrence is merged in that round. Words
    without a pair left are set aside, so later rounds only see unfinished ones.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    at = np.minimum(np.searchsorted(vocabulary.points, points), len(vocabulary.points) - 1)
    symbol = np.where(vocabulary.points[at] == points, vocabulary.point_symbols[at], vocabulary.unknown + points)
    rank, result = np.full(len(symbol), NEVER), np.zeros(len(symbol), dtype=np.int64)
    changed = np.flatnonzero(word[:-1] == word[1:])
    done_symbols, done_words = [], []
    while True:
        rank[changed], result[changed] = _pair_merges(vocabulary, symbol[changed], symbol[changed + 1])
        if len(word):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = least == NEVER
            if over.any():
                done_symbols.append(symbol[over])
                done_words.append(word[over])
                symbol, word, rank, result, least = (x[~over] for x in (symbol, word, rank, result, least))
        if not len(word):
            break
        found = np.flatnonzero(rank == least)
        start = np.concatenate([[True], np.diff(found) > 1])
        place = np.arange(len(found)) - np.maximum.accumulate(np.where(start, np.arange(len(found)), 0))
        leftmost = np.concatenate([[True], word[found[1:]] != word[found[:-1]]])
        chosen = found[(place % 2 == 0) & (leftmost | ~vocabulary.hasty[result[found]])]
        symbol[chosen] = result[chosen]
        keep = np.ones(len(symbol), dtype=bool)
        keep[chosen + 1] = False
        now = chosen - np.arange(len(chosen))
        symbol, word, rank, result = (x[keep] for x in (symbol, word, rank, result))
        touched = np.zeros(len(symbol) + 1, dtype=bool)
        touched[now] = touched[now - 1] = True
        touched = np.flatnonzero(touched[:-1])
        rank[touched] = NEVER
        touched = touched[touched + 1 < len(word)]
        changed = touched[word[touched] == word[touched + 1]]
    if not done_words:
        return symbol, word
    symbol, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return symbol[order], word[order]


class Encoder:
    """Encodes whole texts; remembers the ids of words it has met, up to a bound."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[bytes, bytes] = {}
        self.by_symbol = [np.array([i], "<u4").tobytes() for i in range(vocabulary.count)]
        self.begin, self.end = (self.by_symbol[i] for i in (vocabulary.begin, vocabulary.end))
        self.rare = {int(s): chr(int(p)) for p, s in zip(vocabulary.points, vocabulary.point_symbols)
                     if s >= vocabulary.count}

    def _learn(self, words: list[bytes]) -> None:
        plain = [SPACE + w.decode("utf-8").replace(" ", SPACE) for w in words]
        symbol, word = merge_words(self.vocabulary, plain)
        ends = np.searchsorted(word, np.arange(len(words)), side="right")
        odd = set(word[symbol >= self.vocabulary.count].tolist())
        ids, start = symbol.astype("<u4").tobytes(), 0
        for i, (key, end) in enumerate(zip(words, (4 * ends).tolist())):
            self.known[key] = ids[start:end] if i not in odd else self._with_bytes(symbol[start // 4:end // 4])
            start = end

    def _with_bytes(self, symbols: np.ndarray) -> bytes:
        """Ids of a word in which some characters are no pieces and fall back to bytes."""
        v, out = self.vocabulary, []
        for s in symbols.tolist():
            if s < v.count:
                out.append(self.by_symbol[s])
            else:
                out += [self.by_symbol[v.byte_ids[b]] for b in (self.rare.get(s) or chr(s - v.unknown)).encode("utf-8")]
        return b"".join(out)

    def words(self, text: bytes) -> list[bytes]:
        """What follows each space that begins a run of spaces; a text begins with one."""
        text = text.replace(SPACE.encode(), b" ")
        if not text:
            return []
        if b"  " in text or text[:1] == b" ":
            return [w[1:] for w in re.findall(rb" +[^ ]*", b" " + text)]
        return text.split(b" ")

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, begin and end included, as little-endian unsigned 32-bit integers."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(self.words(text))
            size += len(text)
            if size >= TEXT_AT_ONCE:
                out += self._group(group)
                group, size = [], 0
        return out + self._group(group)

    def _group(self, group: list[list[bytes]]) -> list[bytes]:
        met = set().union(*group)
        new = met - self.known.keys()
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known.clear()
            new = met
        new = list(new)
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[at:at + WORDS_AT_ONCE])
        return [b"".join([self.begin, *map(self.known.__getitem__, words), self.end]) for words in group]


def decode_ids(vocabulary: Vocabulary, ids: bytes) -> bytes:
    """The text of encoded ids in UTF-8, without the space that encoding puts first."""
    text = b"".join(map(vocabulary.decoded.__getitem__, np.frombuffer(ids, "<u4").tolist()))
    return text[1:] if text[:1] == b" " else text


def once_per_run(work: Callable[[list[bytes]], list], texts: list[bytes]) -> list:
    """The columns that ``work`` returns for ``texts``, computed once for equal texts that follow each other."""
    runs = [(text, len(list(same))) for text, same in groupby(texts)]
    columns = work([text for text, _ in runs])
    return [[x for x, (_, times) in zip(column, runs) for _ in range(times)] for column in columns]


def encode_texts(documents: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``documents`` with ``ids`` (binary: little-endian unsigned 32-bit, begin and end included) and ``decoded``.

    Whole texts are encoded; NULL and empty ones have only the begin and end ids
    and decode to an empty text. Existing columns of these names are replaced.
    Rows with equal texts that follow each other, as copies in a mix do, are encoded once.
    """
    vocabulary = Vocabulary(model_file)

    def start():
        encoder = Encoder(vocabulary)

        def work(texts: list[bytes]) -> list:
            ids = encoder(texts)
            return [ids, [decode_ids(vocabulary, x).decode("utf-8", "replace") for x in ids]]

        return lambda texts: once_per_run(work, texts)

    return add_text_columns(documents, text_column, "ids binary, decoded string", start)


def digest_texts(documents: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` instead of the ids and texts themselves."""
    vocabulary = Vocabulary(model_file)

    def start():
        encoder = Encoder(vocabulary)

        def one(ids: bytes) -> tuple[int, str, str]:
            return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(decode_ids(vocabulary, ids)).hexdigest())

        return lambda texts: list(zip(*map(one, encoder(texts)))) if texts else [[], [], []]

    return add_text_columns(documents, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def default_model() -> str:
    """The 32k BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return digest_texts(documents, default_model()).drop("text")
