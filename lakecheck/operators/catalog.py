"""Catalog side: partitions the metastore holds, per location or per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.hashing import names_fingerprint
from lakecheck.operators.inventory import table_descriptors
from lakecheck.sources.metastore import Metastore


def _cutoffs(cutoffs: DataFrame) -> DataFrame:
    return cutoffs.groupBy("s3_location").agg(F.max("cutoff_s").alias("cutoff_s"))


def tables_at_locations(ms: Metastore, locations: DataFrame) -> DataFrame:
    """``(s3_location, TBL_ID)`` for tables whose descriptor location is the exact text."""
    desc = table_descriptors(ms).select("TBL_ID", F.col("LOCATION").alias("s3_location"))
    return desc.join(locations.select("s3_location").distinct(), "s3_location")


def catalog_location_partitions(ms: Metastore, cutoffs: DataFrame) -> DataFrame:
    """Catalog partitions of each location created strictly before its cutoff.

    ``cutoffs`` has ``s3_location`` and ``cutoff_s`` (NULL: no cutoff). The
    cutoff sits in the join condition, so locations without partitions survive.
    """
    cuts = _cutoffs(cutoffs)
    at = tables_at_locations(ms, cuts)
    parts = ms.partitions.select("TBL_ID", "PART_NAME", "CREATE_TIME")
    return (at.join(cuts, "s3_location").join(parts, "TBL_ID")
            .where(F.col("cutoff_s").isNull() | (F.col("CREATE_TIME") < F.col("cutoff_s")))
            .select("s3_location", F.col("PART_NAME").alias("partition_name")))


def catalog_partitions_as_of(ms: Metastore, cutoffs: DataFrame) -> DataFrame:
    """Per input location: tables there, and the partitions created before the
    cutoff, counted, listed in code-point order and fingerprinted."""
    cuts = _cutoffs(cutoffs)
    counts = tables_at_locations(ms, cuts).groupBy("s3_location").agg(
        F.count(F.lit(1)).alias("table_count"))
    names = F.array_sort(F.collect_list("partition_name"))
    per_loc = catalog_location_partitions(ms, cuts).groupBy("s3_location").agg(
        F.count(F.lit(1)).alias("partition_count"), F.array_join(names, ",").alias("partition_names"))
    out = cuts.select("s3_location").join(counts, "s3_location", "left").join(per_loc, "s3_location", "left")
    n = F.coalesce(F.col("partition_count"), F.lit(0))
    return out.select(
        "s3_location",
        F.coalesce(F.col("table_count"), F.lit(0)).cast("long").alias("table_count"),
        n.cast("long").alias("partition_count"),
        F.coalesce(F.col("partition_names"), F.lit("")).alias("partition_names"),
        names_fingerprint(F.col("partition_names"), n).alias("fingerprint"))


CATALOG_PARTITIONS_AS_OF_SQL = """
WITH locs AS (SELECT DISTINCT s.LOCATION AS s3_location
              FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds s ON s.SD_ID = t.SD_ID
              WHERE s.LOCATION IS NOT NULL),
located AS (SELECT s.LOCATION AS s3_location, t.TBL_ID
       FROM hms_tbls t JOIN hms_sds s ON s.SD_ID = t.SD_ID),
tc AS (SELECT s3_location, count(*) AS n FROM located GROUP BY s3_location),
pc AS (SELECT located.s3_location, count(*) AS n,
              string_agg(p.PART_NAME, ',' ORDER BY p.PART_NAME) AS names
       FROM located JOIN hms_partitions p ON p.TBL_ID = located.TBL_ID GROUP BY located.s3_location)
SELECT l.s3_location, CAST(coalesce(tc.n, 0) AS BIGINT) AS table_count,
       CAST(coalesce(pc.n, 0) AS BIGINT) AS partition_count,
       coalesce(pc.names, '') AS partition_names,
       CASE WHEN coalesce(pc.n, 0) > 0 THEN sha256(pc.names) ELSE '' END AS fingerprint
FROM locs l LEFT JOIN tc ON tc.s3_location = l.s3_location LEFT JOIN pc ON pc.s3_location = l.s3_location
"""


def catalog_partition_metrics(ms: Metastore) -> DataFrame:
    """Per table (with a database): partition count and SHA-256 of the names in
    PART_ID order, with lower-cased names for matching reports."""
    per_table = ms.partitions.groupBy("TBL_ID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("PART_ID", "PART_NAME"))),
                                 lambda x: x["PART_NAME"]), ",").alias("_names"))
    t = (ms.tbls.select("TBL_ID", "DB_ID", "TBL_NAME")
         .join(ms.dbs.select("DB_ID", "NAME"), "DB_ID")
         .join(per_table, "TBL_ID", "left"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return t.select(F.lower("NAME").alias("database_name"), F.lower("TBL_NAME").alias("table_name"),
                    n.cast("long").alias("partition_count"),
                    names_fingerprint(F.col("_names"), n).alias("fingerprint"))


CATALOG_PARTITION_METRICS_SQL = """
SELECT lower(d.NAME) AS database_name, lower(t.TBL_NAME) AS table_name,
       CAST(coalesce(p.n, 0) AS BIGINT) AS partition_count,
       CASE WHEN coalesce(p.n, 0) > 0 THEN sha256(p.names) ELSE '' END AS fingerprint
FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID
LEFT JOIN (SELECT TBL_ID, count(*) AS n, string_agg(PART_NAME, ',' ORDER BY PART_ID) AS names
           FROM hms_partitions GROUP BY TBL_ID) p ON p.TBL_ID = t.TBL_ID
"""
