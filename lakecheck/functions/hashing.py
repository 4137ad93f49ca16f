"""Row text and digests for content fingerprints.

Two exact styles reproduce the text a metastore's backing database would hash:

* ``plain``: values as text joined by ',', NULL as ``null``, upper-case hex MD5;
  binary columns are left out.
* ``record``: the row as record text ``(a,b)``, NULL as nothing, values quoted
  when empty or holding ``, ( ) " \\`` or white space, lower-case hex MD5.

The ``bucketed`` style is for very large relations: length-prefixed text,
rows grouped by the leading hex digits of their hash, one digest per bucket
and a digest of the bucket digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STYLES = ("plain", "record", "bucketed")

# Characters that make a record-text value need double quotes.
RECORD_QUOTE_PATTERN = r'[,()"\\\s]'


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: integers in decimal, booleans true/false, strings as is."""
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def plain_row_text(df: DataFrame, columns: list[str]) -> Column:
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    parts = [F.coalesce(value_text(F.col(c), types[c.lower()]), F.lit("null")) for c in columns]
    if not parts:
        return F.lit("")
    return F.concat_ws(",", *parts)


def _record_value(c: Column, dtype: T.DataType) -> Column:
    text = value_text(c, dtype)
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', '""')
    needs_quotes = (text == "") | text.rlike(RECORD_QUOTE_PATTERN)
    return F.when(text.isNull(), F.lit("")).when(
        needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(text)


def record_row_text(df: DataFrame, columns: list[str]) -> Column:
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    parts = [_record_value(F.col(c), types[c.lower()]) for c in columns]
    inner = F.concat_ws(",", *parts) if parts else F.lit("")
    return F.concat(F.lit("("), inner, F.lit(")"))


def framed_row_text(df: DataFrame, columns: list[str]) -> Column:
    """Unambiguous text: each value as ``<length>:<text>``, NULL as ``N``."""
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        text = value_text(F.col(c), types[c.lower()])
        parts.append(F.when(text.isNull(), F.lit("N"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws(";", *parts) if parts else F.lit("")


def row_hash(df: DataFrame, columns: list[str], style: str) -> Column:
    if style == "plain":
        return F.upper(F.md5(plain_row_text(df, columns)))
    if style == "record":
        return F.md5(record_row_text(df, columns))
    if style == "bucketed":
        return F.md5(framed_row_text(df, columns))
    raise ValueError(f"unknown fingerprint style {style!r}; expected one of {STYLES}")


def ordered_digest(df: DataFrame, columns: list[str], style: str,
                   time_column: str | None = None) -> DataFrame:
    """One row ``(count, fingerprint, timestamp)`` for an exact style.

    The digest is MD5 over the row hashes in row order, which only one
    sequential pass can compute. Spark sorts the rows by their typed values
    (NULLs last) with a range-partitioned sort over many tasks and numbers
    them in that order. One task then puts the numbered 32-character hashes in
    order and streams them through a single MD5 in Arrow batches, so memory stays
    constant however many rows the relation has (a list of all hashes would
    pass Spark's array limit near 100 million rows). ``timestamp`` is the
    largest ``time_column`` value (0 when none). For relations too large for
    one pass, use the ``bucketed`` style.
    """
    carry = [F.col(time_column).cast("long").alias("_t")] if time_column else [F.lit(None).cast("long").alias("_t")]
    hashed = df.select(*[F.col(c) for c in columns], row_hash(df, columns, style).alias("_h"), *carry)
    ordered = hashed.orderBy(*[F.col(c).asc_nulls_last() for c in columns]).select("_h", "_t")

    def md5_of_stream(batches):
        # Defined here so that it is shipped by value: executors need no copy of this package.
        import hashlib

        import pandas as pd

        digest = hashlib.md5()
        count, latest = 0, None
        for batch in batches:
            digest.update("".join(batch["_h"]).encode("ascii"))
            count += len(batch)
            top = batch["_t"].max()
            if pd.notna(top) and (latest is None or top > latest):
                latest = int(top)
        yield pd.DataFrame({"_n": [count], "_d": [digest.hexdigest()], "_t": [latest]})

    numbered = ordered.withColumn("_i", F.monotonically_increasing_id())
    streamed = numbered.repartition(1).sortWithinPartitions("_i").select("_h", "_t").mapInPandas(md5_of_stream, "_n long, _d string, _t long")
    # An empty relation may have no partition to stream: the aggregate still gives one row.
    total = streamed.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("count"),
                         F.max("_d").alias("_d"), F.max("_t").alias("_t"))
    digest = F.upper(F.col("_d")) if style == "plain" else F.col("_d")
    return total.select(
        "count", F.when(F.col("count") > 0, digest).otherwise(F.lit("")).alias("fingerprint"),
        F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("timestamp"))


def bucketed_digest(df: DataFrame, columns: list[str], width: int = 2,
                    time_column: str | None = None) -> DataFrame:
    """One row ``(count, fingerprint, bucket_count, timestamp)``; depends only on the row multiset.

    It digests the sums of ``bucket_sums`` in bucket order. Both sides of a
    comparison must use the same width.
    """
    return digest_of_sums(bucket_sums(df, columns, width, time_column))


def bucket_sums(df: DataFrame, columns: list[str], width: int = 2, time_column: str | None = None) -> DataFrame:
    """Per bucket of rows: their number ``_n`` and the sums ``_high`` and ``_low`` of both halves of their hashes.

    Rows go to ``16**width`` buckets by the first hex digits of their hash. Sums of
    parts of a relation can be added up to those of the whole.
    """
    carry = F.col(time_column) if time_column else F.lit(None).cast("long")
    hashed = df.select(row_hash(df, columns, "bucketed").alias("_h"), carry.alias("_t"))
    half = lambda start: F.conv(F.substring("_h", start, 16), 16, 10).cast("decimal(20,0)")
    per_bucket = (hashed.groupBy(F.substring("_h", 1, width).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.max("_t").alias("_t"),
                       F.sum(half(1)).alias("_high"), F.sum(half(17)).alias("_low")))
    return per_bucket


def digest_of_sums(sums: DataFrame) -> DataFrame:
    """One row ``(count, fingerprint, bucket_count, timestamp)`` from bucket sums, whole or in parts."""
    per_bucket = sums.groupBy("_b").agg(*[F.sum(c).alias(c) for c in ("_n", "_high", "_low")], F.max("_t").alias("_t"))
    line = F.concat_ws(":", "_b", *[F.col(c).cast("string") for c in ("_n", "_high", "_low")])
    total = per_bucket.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("count"),
        F.count(F.lit(1)).alias("bucket_count"), F.max("_t").alias("_t"),
        F.md5(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_b", line.alias("_l")))),
                                       lambda x: x["_l"]), "\n")).alias("_d"))
    return total.select("count", F.when(F.col("count") > 0, F.col("_d")).otherwise(F.lit(""))
                        .alias("fingerprint"), "bucket_count",
                        F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("timestamp"))


def names_fingerprint(names_sorted_joined: Column, count: Column) -> Column:
    """Lower-case hex SHA-256 of joined partition names; '' for an empty set."""
    return F.when(count > 0, F.sha2(names_sorted_joined, 256)).otherwise(F.lit(""))
