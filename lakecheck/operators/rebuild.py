"""Rebuilds table and partition definitions from stored objects alone, for when no metastore backup is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.paths import key_segments
from lakecheck.sources.metastore import Metastore

#: Text at the start of a key that is a partition folder: name=value, followed by more.
FOLDER = r"[^/=]+=[^/]+/"
#: Values that fit an integer column: 0, or up to nine digits without a leading zero.
INTEGER = r"^(0|[1-9][0-9]{0,8})\z"


def _after_first(text: Column, mark: str) -> Column:
    return F.substring(text, F.locate(mark, text) + 1, F.length(text))


def stored_partitions(listing: DataFrame) -> DataFrame:
    """``bucket``, ``folder`` (of the table), ``partition`` ('' if there is none) and ``objects`` for all data in a listing.

    A table's folder ends before the first ``name=value`` folder, and its partition is the
    unbroken run of them. Directory markers and anything under a name that starts with
    '.' or '_' are not data. Repeated listing rows count once.
    """
    key = F.col("key")
    hidden = F.exists(key_segments(key), lambda s: s.startswith(".") | s.startswith("_"))
    run = F.regexp_extract(key, f"(?s)^.*?/((?:{FOLDER})+)", 1)
    last = F.length(F.substring_index(key, "/", -1))
    above = F.when(run != "", F.regexp_extract(key, f"(?s)^(.*?)/(?:{FOLDER})", 1)).otherwise(
        F.substring(key, F.lit(1), F.length(key) - last - 1))
    data = listing.where(~key.endswith("/") & ~hidden & ~key.rlike(f"^{FOLDER}")).select("bucket", "key").distinct()
    return (data.select("bucket", above.alias("folder"), F.rtrim(run, F.lit("/")).alias("partition")).where("folder <> ''")
            .groupBy("bucket", "folder", "partition").agg(F.count(F.lit(1)).alias("objects")))


def rebuilt_tables(partitions: DataFrame) -> DataFrame:
    """One row per table folder: its location, partition keys with types, and how much it holds.

    Keys are NULL if the table's objects don't agree on them, and such a table needs a
    person's decision. A key is ``int`` if all its values fit, else ``string``.
    """
    folders = F.when(F.col("partition") != "", F.split("partition", "/", -1)).otherwise(F.array().cast("array<string>"))
    parts = partitions.select("bucket", "folder", "partition", "objects",
                              F.transform(folders, lambda s: F.substring_index(s, "=", 1)).alias("keys"),
                              F.transform(folders, lambda s: _after_first(s, "=").rlike(INTEGER)).alias("whole"))
    # A table has at most one set of marks per combination of whole and other values, so few are collected.
    tables = parts.groupBy("bucket", "folder").agg(
        F.min("keys").alias("keys"), F.max("keys").alias("other_keys"), F.collect_set("whole").alias("marks"),
        F.count_if(F.col("partition") != "").alias("partition_count"), F.sum("objects").alias("object_count"))
    types = F.transform("keys", lambda _, i: F.when(F.forall("marks", lambda m: F.get(m, i)), "int").otherwise("string"))
    agreed = F.col("keys") == F.col("other_keys")
    return tables.select(F.concat(F.lit("s3a://"), "bucket", F.lit("/"), "folder").alias("location"),
                         F.when(agreed, F.col("keys")).alias("partition_keys"), F.when(agreed, types).alias("partition_types"),
                         "partition_count", "object_count")


def number_definitions(tables: DataFrame, partitions: DataFrame, tables_path: str, partitions_path: str) -> None:
    """Write tables and their partitions with ids of their own.

    A table is named after its folder, and its database after the folder around it
    (``default`` if there is none).
    """
    spark = tables.sparkSession
    steps = F.split(F.regexp_replace("location", "^s3a://[^/]*/", ""), "/", -1)
    named = tables.withColumn("steps", steps).select(
        (F.monotonically_increasing_id() + 1).alias("table_id"),
        F.coalesce(F.try_element_at("steps", F.lit(-2)), F.lit("default")).alias("database_name"),
        F.element_at("steps", -1).alias("table_name"), *tables.columns)
    named.write.mode("errorifexists").parquet(tables_path)
    place = F.concat(F.lit("s3a://"), "bucket", F.lit("/"), "folder")
    (partitions.where("partition <> ''").select(place.alias("location"), F.col("partition").alias("partition_name"))
     .join(spark.read.parquet(tables_path).select("location", "table_id"), "location")
     .select((F.monotonically_increasing_id() + 1).alias("partition_id"), "table_id", "partition_name",
             F.concat_ws("/", "location", "partition_name").alias("location"))
     .write.mode("errorifexists").parquet(partitions_path))


def rebuilt_metastore(spark: SparkSession, tables_path: str, partitions_path: str, created_s: int) -> Metastore:
    """The written definitions as metastore relations, to load into an empty metastore or to check with this library.

    Tables whose keys are unclear are left out. Storage descriptors of tables have even ids, those of partitions odd ones.
    """
    tables = spark.read.parquet(tables_path).where("partition_keys is not null")
    partitions = spark.read.parquet(partitions_path).join(tables.select("table_id"), "table_id", "left_semi")
    database = F.xxhash64("database_name")
    time = F.lit(created_s).cast("long").alias("CREATE_TIME")
    of_table, of_partition = 2 * F.col("table_id"), 2 * F.col("partition_id") + 1
    return Metastore(
        dbs=tables.select(database.alias("DB_ID"), F.col("database_name").alias("NAME")).distinct(),
        tbls=tables.select(F.col("table_id").alias("TBL_ID"), database.alias("DB_ID"), of_table.alias("SD_ID"),
                           F.col("table_name").alias("TBL_NAME"), F.lit("EXTERNAL_TABLE").alias("TBL_TYPE"), time),
        sds=tables.select(of_table.alias("SD_ID"), F.col("location").alias("LOCATION")).unionByName(
            partitions.select(of_partition.alias("SD_ID"), F.col("location").alias("LOCATION"))),
        partition_keys=tables.select(F.col("table_id").alias("TBL_ID"), F.posexplode(F.arrays_zip("partition_keys", "partition_types")))
        .select("TBL_ID", F.col("col.partition_keys").alias("PKEY_NAME"), F.col("col.partition_types").alias("PKEY_TYPE"),
                F.col("pos").alias("INTEGER_IDX")),
        partitions=partitions.select(F.col("partition_id").alias("PART_ID"), F.col("table_id").alias("TBL_ID"),
                                     of_partition.alias("SD_ID"), F.col("partition_name").alias("PART_NAME"), time))


REBUILT_TABLES_SQL = """
WITH object AS (
  SELECT DISTINCT bucket, key, string_split(key, '/') AS s FROM object_listing
  WHERE NOT ends_with(key, '/')
    AND len(list_filter(string_split(key, '/'), lambda x: starts_with(x, '.') OR starts_with(x, '_'))) = 0),
marked AS (SELECT *, list_transform(s[1:len(s) - 1], lambda x: strpos(x, '=') > 1 AND strpos(x, '=') < length(x)) AS m FROM object),
begun AS (SELECT *, coalesce(list_position(m, true), 0) AS b FROM marked),
ended AS (SELECT *, CASE WHEN b = 0 THEN 0 ELSE coalesce(nullif(list_position(m[b:len(m)], false), 0), len(m) - b + 2) - 1 END AS n FROM begun),
placed AS (
  SELECT bucket, key, array_to_string(CASE WHEN b = 0 THEN s[1:len(s) - 1] ELSE s[1:b - 1] END, '/') AS folder,
         CASE WHEN b = 0 THEN [] ELSE s[b:b + n - 1] END AS part
  FROM ended),
tabled AS (
  SELECT bucket, folder, count(*) AS objects, count(DISTINCT part) FILTER (WHERE len(part) > 0) AS parts,
         list(DISTINCT list_transform(part, lambda x: x[1:strpos(x, '=') - 1])) AS keys
  FROM placed WHERE folder <> '' GROUP BY ALL),
typed AS (
  SELECT bucket, folder, i, bool_and(regexp_full_match(part[i][strpos(part[i], '=') + 1:], '0|[1-9][0-9]{0,8}')) AS whole
  FROM (SELECT bucket, folder, part, unnest(range(1, len(part) + 1)) AS i FROM placed) GROUP BY ALL),
types AS (SELECT bucket, folder, list(CASE WHEN whole THEN 'int' ELSE 'string' END ORDER BY i) AS types FROM typed GROUP BY ALL)
SELECT 's3a://' || t.bucket || '/' || t.folder AS location, CASE WHEN len(keys) = 1 THEN keys[1] END AS partition_keys,
       CASE WHEN len(keys) = 1 THEN coalesce(types, []) END AS partition_types, parts AS partition_count, objects AS object_count
FROM tabled t LEFT JOIN types y ON y.bucket = t.bucket AND y.folder = t.folder
"""
