"""Hierarchical language identification: the family first, then linear SVMs inside it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.texts import add_text_columns, as_bytes, crc_remainder

#: ISO 639-1 codes of language families; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "dravidian": "kn ml ta te",
    "iranian": "fa ku ps tg",
    "austronesian": "id jv mg ms su tl",
}
UNKNOWN = "und"
DIMENSIONS = 1 << 12
#: Share of a text's n-grams that one decision needs to differ by to be near certain.
SHARPNESS = 12.0


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def ngrams(text: bytes) -> np.ndarray:
    """Buckets of all runs of two to four bytes of a text, A-Z read as lower case, with a space at each end."""
    data = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8).astype(np.uint32)
    found = []
    for width in (2, 3, 4):
        run = data[:max(0, len(data) - width + 1)].copy()
        for i in range(1, width):
            run = run * np.uint32(257) + data[i:len(run) + i]
        found.append((run + np.uint32(width)) * np.uint32(2654435761) >> np.uint32(20))
    return np.concatenate(found)


def frequencies(text: bytes) -> np.ndarray:
    """Square-rooted shares of a text's n-grams: a vector of length 1."""
    counts = np.bincount(ngrams(text), minlength=DIMENSIONS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 150) -> np.ndarray:
    """Weights (bias last) of a linear SVM with squared hinge loss, by accelerated gradient descent.

    ``y`` is 1 or -1. Both classes weigh the same, whatever their sizes.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * cost * 10
    step = 1.0 / (1.0 + 2.0 * float((weight * (x ** 2).sum(1)).sum()))
    w = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        short = np.maximum(0.0, 1 - y * (x @ ahead))
        new = ahead - step * (ahead - 2 * (x.T @ (weight * y * short)))
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


@dataclass
class LanguageModel:
    """Family log-probabilities of each n-gram, and an SVM for each pair of languages of a family."""

    families: list[list[str]]
    family_logs: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1; ``und`` and 0 for a text without a letter."""
        if not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        shares = np.bincount(ngrams(text), minlength=DIMENSIONS).astype(np.float64)
        shares /= max(1.0, shares.sum())
        logs = SHARPNESS * (self.family_logs @ shares)
        chance = np.exp(logs - logs.max())
        best = int(chance.argmax())
        languages = self.families[best]
        x = np.sqrt(shares)
        votes = dict.fromkeys(languages, 0.0)
        for (a, b), w in self.pairs.items():
            if a in votes and b in votes:
                first = 1 / (1 + np.exp(-4.0 * (x @ w[:-1] + w[-1])))
                votes[a] += first
                votes[b] += 1 - first
        winner = max(languages, key=lambda name: (votes[name], name))
        sure = votes[winner] / (len(languages) - 1) if len(languages) > 1 else 1.0
        return winner, float(min(1.0, max(0.0, sure * chance[best] / chance.sum())))


def train_languages(documents: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Learn from at most ``rows_per_language`` labelled documents of each language, chosen by hash.

    Uses columns ``doc_id``, ``text`` and ``lang``; rows without a language or a
    letter teach nothing. Of rows that share an id, one teaches. Families are told apart by naive Bayes over n-gram
    buckets, languages of one family by one-versus-one linear SVMs.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language)
              .select("doc_id").toPandas())
    ids = documents.sparkSession.createDataFrame(chosen, "doc_id long")

    def vectors(batches):
        for batch in batches:
            rows = [frequencies(x).tobytes() for x in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "x"])

    # One row for each chosen id, however often the table repeats it.
    rows = (documents.where("lang is not null").join(F.broadcast(ids), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("row"))
            .select("row.lang", "row.text").mapInArrow(vectors, "lang string, x binary").toPandas())
    if rows.empty:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), {})
    x = np.stack([np.frombuffer(v, np.float32) for v in rows["x"]])
    names = rows["lang"].to_numpy()
    order = np.lexsort((rows["x"].to_numpy(), names))
    x, names = x[order], names[order]
    groups: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        groups.setdefault(family_of(name), []).append(name)
    families = [groups[k] for k in sorted(groups)]
    logs = []
    for languages in families:
        share = np.mean([(x[names == name] ** 2).mean(0) for name in languages], axis=0) + 1e-6
        logs.append(np.log(share / share.sum()))
    pairs = {}
    for languages in families:
        for a, b in combinations(languages, 2):
            some = (names == a) | (names == b)
            pairs[a, b] = train_svm(x[some].astype(np.float64), np.where(names[some] == a, 1.0, -1.0))
    return LanguageModel(families, np.stack(logs), pairs)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), predicted from whole texts alone.

    NULL texts and texts without a letter get ``und`` and 0. Existing columns of
    these names are replaced; all others pass through.
    """

    def work(texts: list[bytes]) -> list:
        return list(zip(*map(model.predict, texts))) if texts else [[], []]

    return add_text_columns(documents, text_column, "lang_pred string, score double", lambda: work)


def learnable(documents: DataFrame) -> DataFrame:
    """The documents to learn from: all but every fifth by CRC-32 of the id."""
    return documents.where(crc_remainder("doc_id", 5) != 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = train_languages(learnable(documents))
    return (identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))
