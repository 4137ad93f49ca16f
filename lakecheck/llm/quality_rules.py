"""Quality rules: resemblance to trusted text as a hashed n-gram log-likelihood ratio."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import SPACES, WordHasher, add_text_columns, as_bytes, crc_remainder, shingles

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double")


def _features(words: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of all words and word pairs of a text."""
    return (np.concatenate([words, shingles(words, 2)]) % np.uint64(buckets)).astype(np.int64)


def count_features(documents: DataFrame, trusted_ids: DataFrame, buckets: int = 1 << 16) -> DataFrame:
    """How often each n-gram bucket occurs in all texts (``raw``) and in trusted ones (``target``).

    Each task adds up its own texts, so the shuffle carries at most ``buckets``
    rows per task, whatever the texts hold.
    """
    marked = documents.select("doc_id", "text").join(
        F.broadcast(trusted_ids.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left")

    def count(batches):
        hasher = WordHasher()
        raw, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for text, trusted in zip(as_bytes(batch.column("text")), batch.column("trusted").to_pylist()):
                found = _features(hasher(text.lower()), buckets)
                np.add.at(raw, found, 1)
                if trusted:
                    np.add.at(target, found, 1)
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[some]), pa.array(target[some])],
                                         names=["bucket", "raw", "target"])

    return (marked.select("text", "trusted").mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(counts: DataFrame, buckets: int = 1 << 16, prior: float = 5.0) -> np.ndarray:
    """Per bucket log(P_target / P_raw), pulled towards 0 where few occurrences are expected.

    ``prior`` occurrences are added to both the seen and the expected count, so
    that a rare n-gram says little. Zeros if nothing is trusted.
    """
    table = counts.toPandas()
    at = table["bucket"].to_numpy(np.int64)
    raw, target = np.zeros(buckets), np.zeros(buckets)
    raw[at], target[at] = table["raw"].to_numpy(np.float64), table["target"].to_numpy(np.float64)
    if not target.sum():
        return np.zeros(buckets)
    return np.log(target + prior) - np.log(raw * (target.sum() / raw.sum()) + prior)


def measure(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``documents`` with its rule measures and ``ratio``, the mean log ratio of its n-grams (0 if none)."""

    def start():
        hasher, buckets = WordHasher(), len(ratios)

        def one(text: bytes) -> tuple:
            words = hasher(text)
            windows, where = shingles(words, 3), np.zeros(len(words) + 1, dtype=np.int64)
            if len(windows):
                _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
                again = np.flatnonzero(times[kind] > 1)
                np.add.at(where, again, 1)
                np.add.at(where, again + 3, -1) if len(again) and again[-1] + 3 <= len(words) else None
            letters = np.frombuffer(text.translate(None, SPACES), dtype=np.uint8)
            lines = [x for x in text.split(b"\n") if x.strip()]
            found = _features(hasher(text.lower()), buckets)
            return (len(words), int(np.count_nonzero(letters & 0xC0 != 0x80)),
                    len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                    int(np.count_nonzero(np.cumsum(where[:-1]))),
                    float(ratios[found].mean()) if len(found) else 0.0)

        return lambda texts: list(zip(*map(one, texts))) if texts else [[]] * 6

    return add_text_columns(documents, "text", MEASURES, start)


def judge_quality(documents: DataFrame, labels: DataFrame, trusted_rows: int = 20_000,
                  fence: float = 3.0) -> DataFrame:
    """Measure every document and keep those that read like trusted text.

    Trusted are documents labelled ``quality`` 1 and not toxic. At most
    ``trusted_rows`` of them, chosen by hash, teach the target's n-gram counts. A
    document's score is the mean, over its words and word pairs, of
    log(P_trusted / P_corpus). It is kept unless a base rule fails (fewer than 50
    words, or over half of them in repeated 3-word windows) or its score lies more than
    ``fence`` times the distance between the quartiles below the lower quartile of trusted
    scores. Every fifth trusted document takes no part in the counts; the quartiles
    come from all of these, so a few wrong labels don't move the limit, however
    many or few documents there are.

    NULL and empty texts have no words and fail the base rule. Repeated rows are
    judged alike. With no trusted document all scores are 0 and only the base
    rules decide. Other columns of ``documents`` pass through.
    """
    order = F.xxhash64("doc_id")
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    apart = crc_remainder("doc_id", 5) == 0
    taught = trusted.where(~apart).orderBy(order, "doc_id").limit(trusted_rows)
    ids = documents.sparkSession.createDataFrame(taught.toPandas(), "doc_id long")
    ratios = log_ratios(count_features(documents, ids))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    known = measure(documents.select("doc_id", "text").join(trusted.where(apart), "doc_id", "left_semi"), ratios)
    lower, upper = known.where(~failed).agg(F.percentile_approx("ratio", [0.25, 0.75], 10_000)).first()[0] or (float("-inf"), 0.0)
    least = lower - fence * (upper - lower) if upper > lower else float("-inf")  # a single score shows no spread
    return (measure(documents, ratios).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= F.lit(least))))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and the verdict for every document of a folder of exported tables."""
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", F.col("ratio").alias("score"))
