"""Shared helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

#: Bytes that separate words: space and tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text that a task works on together.
BYTES_AT_ONCE = 2 << 20


def parse_fields(fields: str) -> StructType:
    return _parse_datatype_string(fields)


def limit_batches(spark: SparkSession) -> None:
    """Let Spark send rows to Python a few MB at a time, unless the session has a size of its own.

    Each task holds its batch outside the heap, several times over; by default one may have 64 MB.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(2 * BYTES_AT_ONCE))


def add_text_columns(df: DataFrame, text_column: str, fields: str,
                     start: Callable[[], Callable[[list[bytes]], list]]) -> DataFrame:
    """``df`` with the columns ``fields`` computed from the whole text of each row.

    ``start`` runs once per task and returns the function that turns a list of
    UTF-8 texts (empty for NULL) into one list or array per new column. A column
    of ``df`` that has the name of a new one is replaced; all others pass through.
    """
    limit_batches(df.sparkSession)
    added = parse_fields(fields)
    new = {f.name.lower() for f in added.fields}
    kept = [c for c in df.columns if c.lower() not in new]
    source = "text to read"
    kinds = [to_arrow_type(f.dataType) for f in added.fields]
    schema = StructType([*df.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *added.fields])

    def add(batch, work):
        table = pa.Table.from_batches([batch])
        texts = as_bytes(table.column(source))
        table = table.drop_columns([source])
        for field, kind, values in zip(added.fields, kinds, work(texts)):
            table = table.append_column(field.name, pa.chunked_array([pa.array(values, kind)]))
        return table.to_batches()

    def run(batches):
        work = start()
        for batch in batches:
            for part in small_parts(batch, source):
                yield from add(part, work)
        del work
        release_memory()

    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_column}`").cast("string").alias(source))
    return rows.mapInArrow(run, schema)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on after a task, beside the executor's next ones."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim is not None:
        trim(0)


def small_parts(batch: pa.RecordBatch, text_column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``BYTES_AT_ONCE`` of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for first, end in zip(cuts, cuts[1:]):
        yield batch.slice(first, end - first)


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; NULL reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def crc_remainder(column: str, modulus: int) -> Column:
    """CRC-32 of a column's text modulo ``modulus``: a stable split of the rows (NULL reads as '')."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.pmod(F.crc32(text.cast("binary")), F.lit(modulus))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """64-bit hashes of all words of a text at once.

    Every byte weighs its own random number times a power of an odd base; one
    running sum over the text then gives each word's polynomial hash as a
    difference, shifted back by the inverse power. Equal words have equal hashes
    wherever they stand; two different words collide with chance about 2**-64.
    """

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self) -> None:
        self.weights = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.space = np.zeros(256, dtype=bool)
        self.space[list(SPACES)] = True
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        inverse = pow(self.BASE, -1, 1 << 64)
        ones = lambda x: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)]))
        self.up, self.down = ones(self.BASE), ones(inverse)

    def __call__(self, text: bytes) -> np.ndarray:
        return self.spans(text)[0]

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end byte (exclusive) of every word."""
        data = np.frombuffer(text, dtype=np.uint8)
        if len(data) >= len(self.up):
            self._grow(2 * len(data))
        edge = np.diff(np.concatenate([[True], self.space[data], [True]]).astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.weights[data] * self.up[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts]), starts, ends


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` words, in order; fewer words give none."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for i in range(1, width):
        out = mixed(out + np.uint64(i)) + words[i:n + i]
    return mixed(out)
