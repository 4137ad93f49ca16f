"""Lake tables measured where they lie: their rows up to a time, and the partitions in their folders."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.hashing import names_fingerprint
from lakecheck.functions.paths import key_segments, partition_name
from lakecheck.sources.listing import list_folders


@dataclass(frozen=True)
class LakeTable:
    """A table of Parquet files in its own folder; ``time_column`` says when a row came, if anything does."""

    name: str
    folder: str
    time_column: str | None = None


def not_after(column: str, kind: T.DataType, second: int) -> Column:
    """Whether a time is at or before a UTC second, whatever the session's time zone."""
    if isinstance(kind, T.TimestampNTZType):
        return F.col(column) <= F.expr(f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, {second})")
    if isinstance(kind, T.DateType):
        return F.unix_date(column).cast("long") * 86400 <= second
    return F.col(column) <= F.timestamp_seconds(F.lit(second))


def row_count(spark: SparkSession, table: LakeTable, until_ms: int) -> DataFrame:
    rows = spark.read.parquet(table.folder)
    if table.time_column is not None:
        rows = rows.where(not_after(table.time_column, rows.schema[table.time_column].dataType, until_ms // 1000 + 1))
    return rows.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(table.name))


def stored_partitions(spark: SparkSession, tables: list[LakeTable]) -> DataFrame:
    """``table_name`` and ``name`` of the distinct ``k=v/...`` folders in the tables' folders, as the store lists them.

    Executors share the listing; no file is opened. A missing folder is an error.
    """
    files = list_folders(spark, {t.name: t.folder for t in tables})
    folders = F.slice(key_segments(F.col("key")), 1, F.size(key_segments(F.col("key"))) - 1)
    return files.select(F.col("bucket").alias("table_name"), partition_name(folders).alias("name")).where("name is not null").distinct()


def lake_baseline(spark: SparkSession, tables: list[LakeTable], until_ms: int) -> DataFrame:
    """One row per table: rows up to the second after ``until_ms``, and count and fingerprint of its partitions.

    A table without a time column counts all rows. Missing times are never counted.
    Partitions are those in storage now, whatever ``until_ms``.
    """
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    counts = union([row_count(spark, t, until_ms) for t in tables])
    names = F.array_sort(F.collect_list("name"))
    found = stored_partitions(spark, tables).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.array_join(names, ",").alias("names"))
    columns = spark.createDataFrame([(t.name, t.time_column) for t in tables], "table_name string, time_column string")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return (columns.join(counts, "table_name").join(found, "table_name", "left")
            .select("table_name", "time_column", "row_count", n.alias("partition_count"),
                    F.coalesce(names_fingerprint(F.col("names"), n), F.lit("")).alias("fingerprint")))
