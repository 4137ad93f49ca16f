"""Why a table no longer holds what its last successful load reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.functions import verdicts as V
from lakecheck.functions.hashing import names_fingerprint
from lakecheck.operators.catalog import CATALOG_PARTITION_METRICS_SQL
from lakecheck.operators.metrics import _ROW_COUNTS_CTE, METRIC_RECORDS_CTE
from lakecheck.sources.metastore import Metastore

NAME = "fully_qualified_table_name"


def distinct_rows_as_of(counts: DataFrame, lake_rows: DataFrame, time_columns: tuple[str, ...]) -> DataFrame:
    """``distinct_rows``: the different ``row_id`` among the rows that ``row_counts_as_of`` counted, for the tables in ``counts``."""
    upto = F.timestamp_seconds(F.floor(F.col("event_time") / 1000).cast("long") + 1)
    sides = counts.select(NAME, F.lower(NAME).alias("_lake_name"), F.lower("time_column_used").alias("_by"), upto.alias("_upto"))
    rows = lake_rows.select(F.lower("table_name").alias("_lake_name"), "row_id", *time_columns)
    counted = reduce(lambda rest, c: rest | ((F.col("_by") == c.lower()) & (F.col(c) <= F.col("_upto"))),
                     time_columns, F.col("_by").isNull())
    return (rows.join(sides, "_lake_name").where(counted).select(NAME, "row_id").distinct()
            .groupBy(NAME).agg(F.count(F.lit(1)).alias("distinct_rows")))


def row_causes(latest: DataFrame, counts: DataFrame, lake_rows: DataFrame,
               time_columns: tuple[str, ...] = ("dp_load_timestamp", "event_ts")) -> DataFrame:
    """``row_cause`` and ``row_difference`` of tables whose row count is not the reported one.

    ``lost``: fewer rows than reported. ``repeated``: more, but exactly as many
    different ones as reported. ``added``: any other surplus. ``unknown``: the lake has
    no such table. Only tables with a surplus are read again to tell rows apart.
    """
    failed = (counts.join(latest.select(NAME, "row_count"), NAME)
              .where("actual_count is null or row_count is null or actual_count <> row_count"))
    distinct = distinct_rows_as_of(failed.where("actual_count > row_count"), lake_rows, time_columns)
    cause = (F.when(F.col("actual_count").isNull(), "unknown").when(F.col("actual_count") < F.col("row_count"), "lost")
             .when(F.col("distinct_rows") == F.col("row_count"), "repeated").otherwise("added"))
    return failed.join(distinct, NAME, "left").select(
        NAME, cause.alias("row_cause"), (F.col("actual_count") - F.col("row_count")).alias("row_difference"))


def partition_causes(latest: DataFrame, checks: DataFrame, ms: Metastore) -> DataFrame:
    """``partition_cause`` and ``partition_difference`` of tables whose partitions are not the reported ones.

    ``grown``: the reported partitions are still the first ones and others followed.
    ``changed``: they are not. ``unknown``: the catalog has no such table. ``checks``
    are the verdicts of ``compare_partition_metrics``.
    """
    failed = checks.where("not passed").select(NAME, "status", "expected_count", "actual_count", "expected_fingerprint")
    tables = (ms.tbls.select("TBL_ID", "DB_ID", F.lower("TBL_NAME").alias("_table"))
              .join(ms.dbs.select("DB_ID", F.lower("NAME").alias("_database")), "DB_ID"))
    grown = (failed.where((F.col("status") == V.COUNT_MISMATCH) & (F.col("actual_count") > F.col("expected_count")))
             .join(latest.select(NAME, F.lower("schema").alias("_database"), F.lower("table_name").alias("_table")), NAME)
             .join(tables, ["_database", "_table"]))
    place = F.row_number().over(Window.partitionBy("TBL_ID", NAME).orderBy("PART_ID"))
    first = (grown.select(NAME, "TBL_ID", "expected_count").join(ms.partitions.select("TBL_ID", "PART_ID", "PART_NAME"), "TBL_ID")
             .withColumn("place", place).where("place <= expected_count").groupBy(NAME)
             .agg(F.array_sort(F.collect_list(F.struct("place", "PART_NAME")))["PART_NAME"].alias("names")))
    kept = names_fingerprint(F.array_join("names", ","), F.coalesce(F.size("names"), F.lit(0)))
    same = (grown.select(NAME, "expected_fingerprint").join(first, NAME, "left")
            .where(kept == F.col("expected_fingerprint")).select(NAME, F.lit(True).alias("same")).distinct())
    missing = F.col("status") == V.MISSING_TABLE
    return failed.join(same, NAME, "left").select(
        NAME, F.when(missing, "unknown").when(F.col("same"), "grown").otherwise("changed").alias("partition_cause"),
        F.when(~missing, F.col("actual_count") - F.col("expected_count")).alias("partition_difference"))


LOG_DIFFERENCES_SQL = METRIC_RECORDS_CTE + _ROW_COUNTS_CTE + f""",
cat AS ({CATALOG_PARTITION_METRICS_SQL}),
different AS (
  SELECT l.fully_qualified_table_name, count(DISTINCT r.row_id) AS n
  FROM latest l JOIN counts c ON c.fully_qualified_table_name = l.fully_qualified_table_name
  JOIN lake_rows r ON lower(r.table_name) = lower(l.fully_qualified_table_name)
  WHERE c.time_column_used IS NULL
     OR CASE lower(c.time_column_used) WHEN 'event_ts' THEN r.event_ts WHEN 'dp_load_timestamp' THEN r.dp_load_timestamp END
        <= to_timestamp(floor(l.event_time / 1000) + 1)
  GROUP BY 1),
numbered AS (
  SELECT lower(d.NAME) AS db, lower(t.TBL_NAME) AS tb, p.PART_NAME, p.PART_ID,
         row_number() OVER (PARTITION BY t.TBL_ID ORDER BY p.PART_ID) AS place
  FROM hms_partitions p JOIN hms_tbls t ON t.TBL_ID = p.TBL_ID JOIN hms_dbs d ON d.DB_ID = t.DB_ID),
first_ones AS (
  SELECT l.fully_qualified_table_name, sha256(string_agg(n.PART_NAME, ',' ORDER BY n.PART_ID)) AS fingerprint
  FROM latest l JOIN numbered n ON n.db = lower(l.schema) AND n.tb = lower(l.table_name) AND n.place <= l.partition_count
  GROUP BY 1),
judged AS (
  SELECT l.fully_qualified_table_name,
         CASE WHEN c.actual_count IS NULL THEN 'unknown' WHEN c.actual_count < l.row_count THEN 'lost'
              WHEN c.actual_count = l.row_count THEN NULL WHEN d.n = l.row_count THEN 'repeated' ELSE 'added' END AS row_cause,
         c.actual_count - l.row_count AS row_difference,
         CASE WHEN k.table_name IS NULL THEN 'unknown'
              WHEN k.partition_count = l.partition_count AND k.fingerprint = l.partition_fingerprint THEN NULL
              WHEN k.partition_count > l.partition_count AND coalesce(f.fingerprint, '') = l.partition_fingerprint THEN 'grown'
              ELSE 'changed' END AS partition_cause,
         k.partition_count - l.partition_count AS partition_difference
  FROM latest l LEFT JOIN counts c ON c.fully_qualified_table_name = l.fully_qualified_table_name
  LEFT JOIN different d ON d.fully_qualified_table_name = l.fully_qualified_table_name
  LEFT JOIN cat k ON k.database_name = lower(l.schema) AND k.table_name = lower(l.table_name)
  LEFT JOIN first_ones f ON f.fully_qualified_table_name = l.fully_qualified_table_name)
SELECT fully_qualified_table_name, row_cause, CASE WHEN row_cause IS NOT NULL THEN row_difference END,
       partition_cause, CASE WHEN partition_cause IS NOT NULL THEN partition_difference END
FROM judged WHERE row_cause IS NOT NULL OR partition_cause IS NOT NULL
"""
