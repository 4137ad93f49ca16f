"""Which tables exist: the table inventory and catalog health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.sources.metastore import Metastore

INVENTORY_COLUMNS = ("fully_qualified_table_name", "database_name", "table_name", "table_prefix",
                     "table_type", "s3_location", "has_partitions", "partition_count",
                     "last_create_time")


def table_inventory(ms: Metastore) -> DataFrame:
    """One row per table with a database and a storage descriptor.

    Partition keys and partitions are aggregated per table before they are
    joined, so each join sees at most one row per table.
    """
    return inventory_with_ids(ms).select(*INVENTORY_COLUMNS)


def inventory_with_ids(ms: Metastore) -> DataFrame:
    """The inventory plus the table's ``TBL_ID``, for joins back to the metastore."""
    keys = ms.partition_keys.groupBy("TBL_ID").agg(F.lit("Y").alias("_has_keys"))
    parts = ms.partitions.groupBy("TBL_ID").agg(
        F.count(F.lit(1)).alias("_part_count"), F.max("CREATE_TIME").alias("_part_time"))
    t = ms.tbls.select("TBL_ID", "DB_ID", "SD_ID", "TBL_NAME", "TBL_TYPE", "CREATE_TIME")
    joined = (t.join(ms.dbs.select("DB_ID", F.col("NAME").alias("_db")), "DB_ID")
              .join(ms.sds.select("SD_ID", "LOCATION"), "SD_ID")
              .join(keys, "TBL_ID", "left")
              .join(parts, "TBL_ID", "left"))
    return joined.select(
        "TBL_ID",
        F.concat(F.col("_db"), F.lit("."), F.col("TBL_NAME")).alias("fully_qualified_table_name"),
        F.col("_db").alias("database_name"),
        F.col("TBL_NAME").alias("table_name"),
        F.substring_index(F.col("TBL_NAME"), "_", 1).alias("table_prefix"),
        F.col("TBL_TYPE").alias("table_type"),
        F.col("LOCATION").alias("s3_location"),
        F.coalesce(F.col("_has_keys"), F.lit("N")).alias("has_partitions"),
        F.coalesce(F.col("_part_count"), F.lit(0)).cast("long").alias("partition_count"),
        F.greatest(F.col("CREATE_TIME"), F.col("_part_time")).cast("long").alias("last_create_time"),
    )


TABLE_INVENTORY_SQL = """
SELECT d.NAME || '.' || t.TBL_NAME AS fully_qualified_table_name,
       d.NAME AS database_name,
       t.TBL_NAME AS table_name,
       split_part(t.TBL_NAME, '_', 1) AS table_prefix,
       t.TBL_TYPE AS table_type,
       s.LOCATION AS s3_location,
       CASE WHEN k.TBL_ID IS NULL THEN 'N' ELSE 'Y' END AS has_partitions,
       CAST(coalesce(p.n, 0) AS BIGINT) AS partition_count,
       CAST(CASE WHEN p.mx IS NULL OR p.mx < t.CREATE_TIME THEN t.CREATE_TIME ELSE p.mx END AS BIGINT)
         AS last_create_time
FROM hms_tbls t
JOIN hms_dbs d ON d.DB_ID = t.DB_ID
JOIN hms_sds s ON s.SD_ID = t.SD_ID
LEFT JOIN (SELECT DISTINCT TBL_ID FROM hms_partition_keys) k ON k.TBL_ID = t.TBL_ID
LEFT JOIN (SELECT TBL_ID, count(*) AS n, max(CREATE_TIME) AS mx FROM hms_partitions GROUP BY TBL_ID) p
  ON p.TBL_ID = t.TBL_ID
"""


def parse_name_list(tables: str | list[str] | None, lower: bool = False) -> list[str] | None:
    """A comma-separated list (or a list): entries trimmed, empties dropped."""
    if tables is None:
        return None
    items = tables.split(",") if isinstance(tables, str) else list(tables)
    names = [t.strip() for t in items if t is not None and t.strip()]
    if lower:
        names = [n.lower() for n in names]
    return names or None


def filter_tables(inventory: DataFrame, database: str | None = None,
                  tables: str | list[str] | None = None, lower: bool = False) -> DataFrame:
    """Keep one database and/or a list of table names; a missing filter keeps all."""
    out = inventory
    if database is not None:
        out = out.where(F.col("database_name") == F.lit(database))
    names = parse_name_list(tables, lower)
    if names:
        out = out.where(F.col("table_name").isin(names))
    return out


def catalog_census(ms: Metastore) -> DataFrame:
    """Tables per database; flags every empty database other than ``default``."""
    per_db = ms.tbls.groupBy("DB_ID").agg(F.count(F.lit(1)).alias("_n"))
    return (ms.dbs.select("DB_ID", "NAME").join(per_db, "DB_ID", "left")
            .select(F.col("DB_ID").alias("db_id"), F.col("NAME").alias("database_name"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("table_count"))
            .withColumn("empty_flag", (F.col("table_count") == 0)
                        & ~F.coalesce(F.col("database_name") == "default", F.lit(False))))


CATALOG_CENSUS_SQL = """
SELECT d.DB_ID AS db_id, d.NAME AS database_name, CAST(count(t.TBL_ID) AS BIGINT) AS table_count,
       (count(t.TBL_ID) = 0 AND coalesce(d.NAME <> 'default', true)) AS empty_flag
FROM hms_dbs d LEFT JOIN hms_tbls t ON t.DB_ID = d.DB_ID
GROUP BY d.DB_ID, d.NAME
"""


def table_descriptors(ms: Metastore) -> DataFrame:
    """Tables with their descriptor's location (tables without one are left out)."""
    return (ms.tbls.select("TBL_ID", "DB_ID", "SD_ID", "TBL_NAME", "TBL_TYPE")
            .join(ms.sds.select("SD_ID", "LOCATION"), "SD_ID"))


def shared_locations(ms: Metastore) -> DataFrame:
    """Locations registered by two or more tables (exact text)."""
    located = (table_descriptors(ms).where(F.col("LOCATION").isNotNull())
               .join(ms.dbs.select("DB_ID", "NAME"), "DB_ID", "left"))
    counts = (located.groupBy("LOCATION").agg(F.count(F.lit(1)).alias("table_count"))
              .where(F.col("table_count") >= 2))
    return (located.join(counts, "LOCATION")
            .select(F.col("LOCATION").alias("s3_location"),
                    F.concat(F.col("NAME"), F.lit("."), F.col("TBL_NAME")).alias("fully_qualified_table_name"),
                    F.col("table_count").cast("long").alias("table_count")))


SHARED_LOCATIONS_SQL = """
WITH located AS (
  SELECT s.LOCATION, d.NAME || '.' || t.TBL_NAME AS fqtn
  FROM hms_tbls t JOIN hms_sds s ON s.SD_ID = t.SD_ID LEFT JOIN hms_dbs d ON d.DB_ID = t.DB_ID
  WHERE s.LOCATION IS NOT NULL),
counts AS (SELECT LOCATION, count(*) AS n FROM located GROUP BY LOCATION HAVING count(*) >= 2)
SELECT l.LOCATION AS s3_location, l.fqtn AS fully_qualified_table_name, CAST(c.n AS BIGINT) AS table_count
FROM located l JOIN counts c ON c.LOCATION = l.LOCATION
"""


def orphan_catalog_rows(ms: Metastore) -> DataFrame:
    """Partitions without a table, tables without a database or descriptor."""
    no_table = (ms.partitions.join(ms.tbls.select("TBL_ID"), "TBL_ID", "left_anti")
                .select(F.lit("PARTITIONS").alias("relation"), F.col("PART_ID").alias("id"),
                        F.lit("no_table").alias("reason"), F.col("TBL_ID").alias("parent_id")))
    no_db = (ms.tbls.join(ms.dbs.select("DB_ID"), "DB_ID", "left_anti")
             .select(F.lit("TBLS").alias("relation"), F.col("TBL_ID").alias("id"),
                     F.lit("no_database").alias("reason"), F.col("DB_ID").alias("parent_id")))
    no_sd = (ms.tbls.join(ms.sds.select("SD_ID"), "SD_ID", "left_anti")
             .select(F.lit("TBLS").alias("relation"), F.col("TBL_ID").alias("id"),
                     F.lit("no_descriptor").alias("reason"), F.col("SD_ID").alias("parent_id")))
    return no_table.unionByName(no_db).unionByName(no_sd)


ORPHAN_CATALOG_ROWS_SQL = """
SELECT 'PARTITIONS' AS relation, p.PART_ID AS id, 'no_table' AS reason, p.TBL_ID AS parent_id
FROM hms_partitions p WHERE NOT EXISTS (SELECT 1 FROM hms_tbls t WHERE t.TBL_ID = p.TBL_ID)
UNION ALL
SELECT 'TBLS', t.TBL_ID, 'no_database', t.DB_ID
FROM hms_tbls t WHERE NOT EXISTS (SELECT 1 FROM hms_dbs d WHERE d.DB_ID = t.DB_ID)
UNION ALL
SELECT 'TBLS', t.TBL_ID, 'no_descriptor', t.SD_ID
FROM hms_tbls t WHERE NOT EXISTS (SELECT 1 FROM hms_sds s WHERE s.SD_ID = t.SD_ID)
"""

DRIFT_FIELDS = (("tbl_name", "TBL_NAME"), ("tbl_type", "TBL_TYPE"), ("db_id", "DB_ID"),
                ("sd_id", "SD_ID"), ("location", "LOCATION"))


def _described(tbls: DataFrame, ms: Metastore, tag: str) -> DataFrame:
    t = (tbls.select("TBL_ID", "TBL_NAME", "TBL_TYPE", "DB_ID", "SD_ID")
         .join(ms.dbs.select("DB_ID", F.col("NAME").alias("_db")), "DB_ID", "left")
         .join(ms.sds.select("SD_ID", "LOCATION"), "SD_ID", "left"))
    return t.select("TBL_ID", F.lit(True).alias(f"{tag}_present"),
                    F.concat(F.col("_db"), F.lit("."), F.col("TBL_NAME")).alias(f"{tag}_fqtn"),
                    *[F.col(src).alias(f"{tag}_{name}") for name, src in DRIFT_FIELDS])


def inventory_drift(original: Metastore, restored: Metastore, backup_time_s: int) -> DataFrame:
    """Tables whose catalog entry differs between the backup and the restore.

    The original side is taken as of the backup time (tables created at or
    before it). NULLs compare equal to NULL.
    """
    o = _described(original.tbls.where(F.col("CREATE_TIME") <= F.lit(backup_time_s)), original, "o")
    r = _described(restored.tbls, restored, "r")
    j = o.join(r, "TBL_ID", "full_outer")
    diffs = [F.when(~F.col(f"o_{name}").eqNullSafe(F.col(f"r_{name}")), F.lit(name))
             for name, _ in DRIFT_FIELDS]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    change = (F.when(F.col("r_present").isNull(), F.lit("missing_in_restored"))
              .when(F.col("o_present").isNull(), F.lit("extra_in_restored"))
              .when(F.size(changed) > 0, F.lit("changed")))
    return (j.select(F.col("TBL_ID").alias("tbl_id"),
                     F.coalesce(F.col("o_fqtn"), F.col("r_fqtn")).alias("fully_qualified_table_name"),
                     change.alias("change"),
                     F.when(change == "changed", changed)
                     .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
            .where(F.col("change").isNotNull()))


def partition_location_outliers(ms: Metastore) -> DataFrame:
    """Partitions whose own descriptor location is not under their table's location.

    "Under" uses the same rule as object matching: same bucket, and the
    partition prefix starts with the table prefix plus '/'. Such partitions are
    invisible to a listing of the table location and to a repair from it.
    """
    from lakecheck.functions.paths import location_bucket, location_prefix

    tables = (inventory_with_ids(ms).where(F.col("s3_location").isNotNull())
              .select("TBL_ID", "fully_qualified_table_name", F.col("s3_location").alias("table_location")))
    parts = (ms.partitions.select("PART_ID", "TBL_ID", "SD_ID", "PART_NAME")
             .join(ms.sds.select("SD_ID", F.col("LOCATION").alias("partition_location")), "SD_ID")
             .where(F.col("partition_location").isNotNull()))
    j = parts.join(tables, "TBL_ID")
    tb, tp = location_bucket(F.col("table_location")), location_prefix(F.col("table_location"))
    pb, pp = location_bucket(F.col("partition_location")), location_prefix(F.col("partition_location"))
    inside = (tb == pb) & pp.startswith(F.concat(tp, F.lit("/")))
    return (j.where(~F.coalesce(inside, F.lit(False)))
            .select("fully_qualified_table_name", F.col("PART_ID").alias("part_id"),
                    F.col("PART_NAME").alias("partition_name"), "table_location", "partition_location"))


def location_text_conflicts(ms: Metastore) -> DataFrame:
    """Table locations that name the same place in different text.

    Texts that differ only by scheme (``s3`` or ``s3a``) or by slashes at the
    ends point at the same objects, but exact-text comparisons treat them as
    different. One row per table whose normalised location is shared with a
    different text.
    """
    from lakecheck.functions.paths import location_bucket, location_prefix

    located = inventory_with_ids(ms).where(F.col("s3_location").isNotNull()).select(
        "fully_qualified_table_name", "s3_location",
        F.concat(F.lit("s3://"), location_bucket(F.col("s3_location")), F.lit("/"),
                 location_prefix(F.col("s3_location"))).alias("normalized_location"))
    located = located.where(F.col("normalized_location").isNotNull())
    texts = (located.groupBy("normalized_location")
             .agg(F.countDistinct("s3_location").alias("location_texts"),
                  F.count(F.lit(1)).alias("table_count"))
             .where(F.col("location_texts") > 1))
    return located.join(texts, "normalized_location").select(
        "normalized_location", "fully_qualified_table_name", "s3_location",
        F.col("location_texts").cast("long"), F.col("table_count").cast("long"))


INVENTORY_DRIFT_SQL = """
WITH o AS (
  SELECT t.TBL_ID, t.TBL_NAME, t.TBL_TYPE, t.DB_ID, t.SD_ID, s.LOCATION, d.NAME || '.' || t.TBL_NAME AS fqtn
  FROM hms_tbls t LEFT JOIN hms_dbs d ON d.DB_ID = t.DB_ID LEFT JOIN hms_sds s ON s.SD_ID = t.SD_ID
  WHERE t.CREATE_TIME <= 1759276800),
r AS (
  SELECT t.TBL_ID, t.TBL_NAME, t.TBL_TYPE, t.DB_ID, t.SD_ID, s.LOCATION, d.NAME || '.' || t.TBL_NAME AS fqtn
  FROM restored_tbls t LEFT JOIN hms_dbs d ON d.DB_ID = t.DB_ID LEFT JOIN hms_sds s ON s.SD_ID = t.SD_ID),
j AS (
  SELECT coalesce(o.TBL_ID, r.TBL_ID) AS tbl_id, coalesce(o.fqtn, r.fqtn) AS fully_qualified_table_name,
         o.TBL_ID IS NULL AS extra, r.TBL_ID IS NULL AS missing,
         list_filter([CASE WHEN o.TBL_NAME IS DISTINCT FROM r.TBL_NAME THEN 'tbl_name' END,
                      CASE WHEN o.TBL_TYPE IS DISTINCT FROM r.TBL_TYPE THEN 'tbl_type' END,
                      CASE WHEN o.DB_ID IS DISTINCT FROM r.DB_ID THEN 'db_id' END,
                      CASE WHEN o.SD_ID IS DISTINCT FROM r.SD_ID THEN 'sd_id' END,
                      CASE WHEN o.LOCATION IS DISTINCT FROM r.LOCATION THEN 'location' END],
                     lambda x: x IS NOT NULL) AS fields
  FROM o FULL OUTER JOIN r ON o.TBL_ID = r.TBL_ID)
SELECT tbl_id, fully_qualified_table_name,
       CASE WHEN missing THEN 'missing_in_restored' WHEN extra THEN 'extra_in_restored' ELSE 'changed' END AS change,
       CASE WHEN missing OR extra THEN []::VARCHAR[] ELSE fields END AS changed_fields
FROM j WHERE missing OR extra OR len(fields) > 0
"""

_LOCATED_TABLES_SQL = """
SELECT t.TBL_ID, d.NAME || '.' || t.TBL_NAME AS fully_qualified_table_name, s.LOCATION AS s3_location,
       regexp_extract(s.LOCATION, '^s3a?://([^/]*)', 1) AS bucket,
       trim(regexp_extract(s.LOCATION, '^s3a?://[^/]*(.*)$', 1), '/') AS prefix
FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds s ON s.SD_ID = t.SD_ID
WHERE s.LOCATION IS NOT NULL AND regexp_matches(s.LOCATION, '^s3a?://')
"""

LOCATION_TEXT_CONFLICTS_SQL = f"""
WITH l AS (SELECT *, 's3://' || bucket || '/' || prefix AS normalized_location FROM ({_LOCATED_TABLES_SQL}) x),
g AS (SELECT normalized_location, count(DISTINCT s3_location) AS location_texts, count(*) AS table_count
      FROM l GROUP BY normalized_location HAVING count(DISTINCT s3_location) > 1)
SELECT l.normalized_location, l.fully_qualified_table_name, l.s3_location, g.location_texts, g.table_count
FROM l JOIN g ON g.normalized_location = l.normalized_location
"""

PARTITION_LOCATION_OUTLIERS_SQL = f"""
SELECT t.fully_qualified_table_name, p.PART_ID AS part_id, p.PART_NAME AS partition_name,
       t.s3_location AS table_location, s.LOCATION AS partition_location
FROM hms_partitions p JOIN hms_sds s ON s.SD_ID = p.SD_ID
JOIN (SELECT t.TBL_ID, d.NAME || '.' || t.TBL_NAME AS fully_qualified_table_name, ts.LOCATION AS s3_location
      FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds ts ON ts.SD_ID = t.SD_ID
      WHERE ts.LOCATION IS NOT NULL) t ON t.TBL_ID = p.TBL_ID
WHERE s.LOCATION IS NOT NULL
  AND NOT coalesce(regexp_matches(t.s3_location, '^s3a?://') AND regexp_matches(s.LOCATION, '^s3a?://')
                   AND regexp_extract(t.s3_location, '^s3a?://([^/]*)', 1)
                       = regexp_extract(s.LOCATION, '^s3a?://([^/]*)', 1)
                   AND starts_with(trim(regexp_extract(s.LOCATION, '^s3a?://[^/]*(.*)$', 1), '/'),
                                   trim(regexp_extract(t.s3_location, '^s3a?://[^/]*(.*)$', 1), '/') || '/'),
                   false)
"""
