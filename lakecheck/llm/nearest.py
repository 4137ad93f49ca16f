"""Exact top-k search by distributed histogram selection."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.session import materialize

#: Histogram cells per refinement.
BINS = 2048
TILE = 64
#: Queries are sent whole to every task up to this many bytes of vectors; more are shuffled to the candidates.
SENT_BYTES = 32 << 20


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows with an id whose vector has only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))


def _matrix(rows: pa.ListScalar | pa.StructArray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled, floored vectors of one packed block."""
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    flat = rows.field("vector").flatten().to_numpy(zero_copy_only=False)
    return ids, np.floor(flat * scale).reshape(len(ids), -1)


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products: exact in doubles below 2**53, else in 64-bit integers (wrapping beyond them)."""
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if bound < 2.0 ** 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.T.astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0,
          chunk_rows: int = 8192, block_rows: int = 2048, sent_bytes: int = SENT_BYTES) -> DataFrame:
    """The ``k`` best-scoring vectors of each query: ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs have ``id`` and ``vector`` (see ``usable_vectors``). A score is the
    inner product of the vectors after ``floor(scale * x)``. Equal scores go to the
    smaller id; a query never finds its own id. Only vectors of equal length are
    compared. Repeated candidate rows count separately, repeated queries once.

    Every query block meets every chunk of candidates once per pass. A pass counts
    scores in a histogram per query over the range that still holds its k-th
    score, and the summed histograms narrow that range until it is one value.
    The last pass keeps the scores above it and, of those equal to it, the smallest
    ids of each chunk. A chunk sends at most ``k`` cells or rows per query.
    """
    spark = vectors.sparkSession
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.floor(x * scale).cast("double") ** 2)
    facts = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("norm")).first()
    asked_norm = queries.agg(F.max(norm)).first()[0]
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    if not facts["n"] or asked_norm is None:
        return empty
    chunks = math.ceil(facts["n"] / chunk_rows)
    packed = materialize(
        vectors.select(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")
                       .alias("chunk"), F.struct("id", "vector").alias("row"))
        .groupBy("width", "chunk").agg(F.collect_list("row").alias("candidates")), "candidates")
    asked = materialize(queries.groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    size = asked.agg(F.count(F.lit(1)).alias("n"), (8 * F.sum(F.size("vector"))).alias("bytes")).first()
    blocks = max(1, math.ceil(size["n"] / block_rows))
    reach = min(int(math.sqrt(facts["norm"] * asked_norm) * (1 + 1e-9)) + 1, (1 << 62) - 1)  # no product is larger
    state = asked.select("id", F.lit(-reach).cast("long").alias("low"))
    width = max(1, math.ceil((2 * reach + 1) / BINS))

    def meet(state: DataFrame, work, fields: str) -> DataFrame:
        """Run ``work`` on every pair of a query block and a chunk of candidates."""
        grouped = (asked.join(state, "id")
                   .select(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                           F.struct("id", "vector", "low").alias("row"))
                   .groupBy("width", "block").agg(F.collect_list("row").alias("asked")))
        if size["bytes"] <= sent_bytes:
            pairs = packed.join(F.broadcast(grouped), "width")
        else:
            # A copy of the queries for each chunk: Spark takes it for as small as one and would broadcast it.
            spread = grouped.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
            pairs = spread.hint("merge").join(packed, ["width", "chunk"])

        def run(batches):
            for batch in batches:
                for asked_rows, rows in zip(batch.column("asked"), batch.column("candidates")):
                    ids, right = _matrix(rows.values, scale)
                    own, left = _matrix(asked_rows.values, scale)
                    low = asked_rows.values.field("low").to_numpy(zero_copy_only=False)
                    for at in range(0, len(own), TILE):
                        part = slice(at, at + TILE)
                        score = _scores(left[part], right)
                        open_ = (score >= low[part, None]) & (ids[None, :] != own[part, None])
                        yield from work(own[part], ids, score, open_, low[part])

        return pairs.select("asked", "candidates").mapInArrow(run, fields)

    while True:
        cell_width = width

        def count(own, ids, score, open_, low):
            query, column = np.nonzero(open_)
            # The last cell holds all scores above the range.
            cell = np.minimum((score[query, column] - low[query]) // cell_width, BINS)
            cells = np.bincount(query * (BINS + 1) + cell, minlength=len(own) * (BINS + 1)).reshape(len(own), -1)
            above = np.cumsum(cells[:, ::-1], axis=1)[:, ::-1] - cells
            query, cell = np.nonzero((cells > 0) & (above < k))
            yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(cell), pa.array(cells[query, cell])],
                                             names=["id", "cell", "n"])

        down = Window.partitionBy("id").orderBy(F.col("cell").desc())
        reached = (meet(state, count, "id long, cell long, n long").groupBy("id", "cell").agg(F.sum("n").alias("n"))
                   .withColumn("upto", F.sum("n").over(down)).where((F.col("upto") >= k) & (F.col("upto") - F.col("n") < k))
                   .select("id", "cell"))
        # A query with fewer than k candidates keeps its whole range.
        state = materialize(state.join(reached, "id", "left").select(
            "id", (F.col("low") + F.coalesce("cell", F.lit(0)) * width).alias("low")), "ranges")
        if width == 1:
            break
        width = math.ceil(width / BINS)

    def select(own, ids, score, open_, low):
        query, column = np.nonzero(open_)
        value, ident = score[query, column], ids[column]
        order = np.lexsort((ident, -value, query))
        query, value, ident = query[order], value[order], ident[order]
        first = np.searchsorted(query, np.arange(len(own)))
        keep = np.arange(len(query)) - first[query] < k
        yield pa.RecordBatch.from_arrays([pa.array(own[query[keep]]), pa.array(ident[keep]), pa.array(value[keep])],
                                         names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (meet(state, select, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, over all embeddings of a folder of exported tables."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = top_k(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
