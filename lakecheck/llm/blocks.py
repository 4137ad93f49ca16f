"""Whole texts in compressed blocks, for operators that read the same texts more than once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lakecheck.llm.texts import WordHasher, as_bytes, parse_fields

#: Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 4 << 20
#: Bytes that are hashed together.
HASHED_AT_ONCE = 1 << 16


def gather_texts(documents: DataFrame, columns: list[str], text_column: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block: its number, each of ``columns`` as an array, and the compressed texts.

    Every text ends with a line feed of its own, counted in ``sizes``; NULL reads as empty.
    """
    rows = documents.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text_column}`").cast("string").alias("text to read"))
    arrays = StructType()
    for field in rows.schema.fields[:-1]:
        arrays = arrays.add(field.name, ArrayType(field.dataType))
    schema = StructType([*parse_fields("block long").fields, *arrays.fields, *parse_fields("sizes array<long>, text binary").fields])
    kinds = [to_arrow_type(f.dataType) for f in schema.fields]

    def blocks(batches) -> Iterator[tuple[list, list]]:
        held, texts, size = [], [], 0
        for batch in batches:
            first = 0
            for i, text in enumerate(as_bytes(batch.column(len(columns)))):
                texts.append(text + b"\n")
                size += len(text) + 1
                if size >= block_bytes:
                    yield [*held, batch.slice(first, i + 1 - first)], texts
                    held, texts, size, first = [], [], 0, i + 1
            if first < len(batch):
                held.append(batch.slice(first).select(columns))
        if texts:
            yield held, texts

    def work(batches):
        task = TaskContext.get().partitionId() << 32
        for i, (held, texts) in enumerate(blocks(batches)):
            table = [[x for batch in held for x in batch.column(c).to_pylist()] for c in range(len(columns))]
            values = [task + i, *table, list(map(len, texts)), pa.compress(b"".join(texts), "zstd", asbytes=True)]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(values, kinds)], names=schema.names)

    return rows.mapInArrow(work, schema)


def rows_of(batches) -> Iterator[dict]:
    """The rows of Arrow batches, one at a time; long binaries are not copied for all rows at once."""
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


class Block:
    """The words of a block in the order of its texts: hashes, first and end bytes."""

    def __init__(self, hasher: WordHasher, row: dict, alike: bytes | None = None) -> None:
        """``alike`` maps bytes to those that count as equal to them."""
        sizes = row["sizes"].values.to_numpy()
        self.text = pa.decompress(row["text"].as_buffer(), int(sizes.sum()), "zstd", asbytes=True)
        self.text = self.text.translate(alike) if alike else self.text
        self.hashes, self.starts, self.stops = hash_words(hasher, self.text)
        ends = np.cumsum(sizes)
        self.text_ends = ends
        self.first = np.searchsorted(self.starts, ends - sizes)
        self.n_words = np.diff(np.append(self.first, len(self.hashes)))

    @cached_property
    def place(self) -> np.ndarray:
        return np.arange(len(self.hashes)) - np.repeat(self.first, self.n_words)

    @cached_property
    def left(self) -> np.ndarray:
        """Words from each one to the end of its text, itself included."""
        return np.repeat(self.n_words, self.n_words) - self.place


def hash_words(hasher: WordHasher, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hasher.spans`` of a text of any length, in parts that end at a space or line feed."""
    found, at = [], 0
    while at < len(text):
        end = at + HASHED_AT_ONCE
        if end < len(text):
            cut = max(text.rfind(b" ", at, end), text.rfind(b"\n", at, end))
            if cut < 0:
                later = [x for x in (text.find(b" ", end), text.find(b"\n", end)) if x >= 0]
                cut = min(later, default=len(text))
            end = cut + 1
        hashes, starts, stops = hasher.spans(text[at:end])
        found.append((hashes, starts + at, stops + at))
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def listed(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """One row per block with the values that stand for it in ``rows``: no more than the block itself asked for."""
    return rows.groupBy("block").agg(F.collect_list(value).alias(name))
