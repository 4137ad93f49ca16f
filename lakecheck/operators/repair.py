"""Partition repair: which partitions to register or drop, and applying them.

Only directories that follow a table's declared partition keys, in order,
directly under its location count (the layout ``MSCK REPAIR TABLE`` reads), so
a dry run predicts what a real repair does. Dry run is the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.batching import scope_to_manifest
from lakecheck.operators.inventory import parse_name_list
from lakecheck.operators.storage import declared_layout_partitions
from lakecheck.session import materialize
from lakecheck.sources.metastore import Metastore

MODES = ("add", "sync")
MAX_ROUNDS = 10


class ListingUnavailable(RuntimeError):
    """The object listing could not be read; a repair never treats it as empty."""


def repair_candidates(ms: Metastore, database: str | None = None, tables: str | list[str] | None = None,
                      manifest: DataFrame | None = None) -> DataFrame:
    """Tables a repair would touch (``repair``) or skip (``skip_unpartitioned``).

    Tables need a database, not a descriptor. Table names in ``tables`` are
    trimmed and lower-cased; ``manifest`` (already cut to a batch or stage)
    restricts to its tables.
    """
    t = (ms.tbls.select("TBL_ID", "DB_ID", "TBL_NAME", "TBL_TYPE")
         .join(ms.dbs.select("DB_ID", F.col("NAME").alias("_db")), "DB_ID"))
    if database is not None:
        t = t.where(F.col("_db") == F.lit(database))
    names = parse_name_list(tables, lower=True)
    if names:
        t = t.where(F.col("TBL_NAME").isin(names))
    keyed = ms.partition_keys.select("TBL_ID").distinct().withColumn("_keyed", F.lit(True))
    out = t.join(keyed, "TBL_ID", "left").select(
        "TBL_ID", F.concat(F.col("_db"), F.lit("."), F.col("TBL_NAME")).alias("fully_qualified_table_name"),
        F.col("TBL_TYPE").alias("table_type"),
        F.when(F.col("_keyed"), F.lit("repair")).otherwise(F.lit("skip_unpartitioned")).alias("action"))
    if manifest is not None:
        out = scope_to_manifest(out, manifest)
    return out


#: What tells partitions apart. Names of tables don't: they may be missing or shared.
PARTITION = ["TBL_ID", "partition_name"]


def _to_repair(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("action") == "repair").select("TBL_ID", "fully_qualified_table_name").distinct()


def _catalog_names(ms: Metastore, candidates: DataFrame) -> DataFrame:
    return (ms.partitions.select("TBL_ID", F.col("PART_NAME").alias("partition_name"))
            .join(_to_repair(candidates), "TBL_ID", "left_semi").distinct())


def _storage_names(ms: Metastore, listing: DataFrame, candidates: DataFrame) -> DataFrame:
    return (declared_layout_partitions(ms, listing, with_ids=True).join(_to_repair(candidates), "TBL_ID", "left_semi")
            .select(*PARTITION).distinct())


def sync_actions(storage: DataFrame, catalog: DataFrame, mode: str = "sync") -> DataFrame:
    """ADD for storage-only names; in sync mode also DROP for catalog-only names."""
    if mode not in MODES:
        raise ValueError(f"unknown repair mode {mode!r}; expected one of {MODES}")
    if mode == "add":
        return storage.join(catalog, PARTITION, "left_anti").select(*PARTITION, F.lit("ADD").alias("action"))
    # One join finds both sides, so the listing is read once.
    both = storage.withColumn("_stored", F.lit(True)).join(catalog.withColumn("_known", F.lit(True)), PARTITION, "full_outer")
    return (both.where("_stored is null or _known is null")
            .select(*PARTITION, F.when(F.col("_known").isNull(), F.lit("ADD")).otherwise(F.lit("DROP")).alias("action")))


def _named_actions(ms: Metastore, listing: DataFrame, candidates: DataFrame, mode: str) -> DataFrame:
    actions = sync_actions(_storage_names(ms, listing, candidates), _catalog_names(ms, candidates), mode)
    return actions.join(_to_repair(candidates), "TBL_ID").select("TBL_ID", "fully_qualified_table_name", "partition_name", "action")


def repair_add_partitions(ms: Metastore, listing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Storage partitions of the candidates missing from the catalog (action ADD), by ``TBL_ID``."""
    return _named_actions(ms, listing, candidates, "add")


def repair_sync_partitions(ms: Metastore, listing: DataFrame, candidates: DataFrame) -> DataFrame:
    """ADD storage-only partitions and DROP catalog-only ones, by ``TBL_ID``."""
    return _named_actions(ms, listing, candidates, "sync")


def without_keys(rows: DataFrame, removed: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not in ``removed``; a NULL key part matches NULL, so a
    dropped partition without a name does leave."""
    r = removed.select(*[F.col(k).alias(f"_x_{k}") for k in key])
    return rows.join(r, [rows[k].eqNullSafe(r[f"_x_{k}"]) for k in key], "left_anti")


def skipped_tables(candidates: DataFrame) -> DataFrame:
    return (candidates.where(F.col("action") == "skip_unpartitioned")
            .select("TBL_ID", "fully_qualified_table_name", F.lit(None).cast("string").alias("partition_name"),
                    F.lit("SKIP").alias("action")))


def apply_to_export(ms: Metastore, actions: DataFrame, now_s: int) -> Metastore:
    """A copy of the metastore with the actions applied to its partitions.

    Dropped names leave their tables; added names get fresh ``PART_ID`` values
    above the current maximum (unique, assigned per task without a global
    window) and ``CREATE_TIME = now_s``. The input metastore is left as it is.
    """
    return ms.with_partitions(changed_partitions(ms, actions, now_s))


def changed_partitions(ms: Metastore, actions: DataFrame, now_s: int) -> DataFrame:
    """The partitions relation after ADD and DROP actions that name their table by ``TBL_ID``."""
    drops = actions.where(F.col("action") == "DROP").select("TBL_ID", F.col("partition_name").alias("PART_NAME"))
    kept = without_keys(ms.partitions, drops, ["TBL_ID", "PART_NAME"])
    top = ms.partitions.agg(F.max("PART_ID")).first()[0] or 0
    adds = actions.where(F.col("action") == "ADD").select("TBL_ID", F.col("partition_name").alias("PART_NAME"))
    cols = {f.name: f.dataType for f in ms.partitions.schema.fields}
    new_rows = adds.select(
        *[(F.lit(int(top) + 1) + F.monotonically_increasing_id()).cast(cols["PART_ID"]).alias(c)
          if c == "PART_ID" else
          F.lit(int(now_s)).cast(cols[c]).alias(c) if c == "CREATE_TIME" else
          F.col(c) if c in ("TBL_ID", "PART_NAME") else
          F.lit(0).cast(cols[c]).alias(c) if c == "LAST_ACCESS_TIME" else
          F.lit(None).cast(cols[c]).alias(c)
          for c in ms.partitions.columns])
    return kept.unionByName(new_rows)


def apply_to_session_catalog(spark: SparkSession, actions: DataFrame, mode: str = "add") -> list[str]:
    """Repair each table that has actions with ``MSCK REPAIR TABLE``.

    Mode ``add`` only adds partitions; ``sync`` also drops stale ones. Tables
    without actions are not touched. Returns the tables repaired. DDL runs on
    the driver, one statement per table.
    """
    if mode not in MODES:
        raise ValueError(f"unknown repair mode {mode!r}; expected one of {MODES}")
    kinds = ("ADD",) if mode == "add" else ("ADD", "DROP")
    names = [r[0] for r in actions.where(F.col("action").isin(*kinds))
             .select("fully_qualified_table_name").distinct().collect()]
    clause = " SYNC PARTITIONS" if mode == "sync" else " ADD PARTITIONS"
    for name in sorted(names):
        quoted = ".".join(f"`{part.replace('`', '``')}`" for part in name.split(".", 1))
        spark.sql(f"MSCK REPAIR TABLE {quoted}{clause}")
    return sorted(names)


def ensure_listing_readable(listing: DataFrame) -> None:
    """Raise unless the listing can be read and holds at least one object."""
    try:
        empty = listing.isEmpty()
    except Exception as exc:
        raise ListingUnavailable(f"object listing cannot be read: {exc}") from exc
    if empty:
        raise ListingUnavailable("object listing is empty; refusing to plan drops from it")


def repair_fixpoint(ms: Metastore, listing: DataFrame, candidates: DataFrame,
                    max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Apply full-sync repairs to a working copy of the catalog until no action remains.

    Each round's working copy is written to the shared folder and read back,
    so the lineage stays one round long. One row per repair candidate.
    """
    storage = materialize(_storage_names(ms, listing, candidates), "repair-storage")
    working = materialize(_catalog_names(ms, candidates), "repair-working")
    touched = None
    rounds = 0
    while rounds < max_rounds:
        actions = materialize(sync_actions(storage, working, "sync"), "repair-actions")
        if actions.isEmpty():
            break
        rounds += 1
        hit = actions.select("TBL_ID").distinct()
        touched = hit if touched is None else touched.unionByName(hit)
        drops = actions.where(F.col("action") == "DROP").select(*PARTITION)
        adds = actions.where(F.col("action") == "ADD").select(*PARTITION)
        working = materialize(without_keys(working, drops, PARTITION).unionByName(adds).distinct(),
                              "repair-working")
    still_open = sync_actions(storage, working, "sync").select("TBL_ID").distinct().withColumn("_open", F.lit(True))
    finals = working.groupBy("TBL_ID").agg(F.count(F.lit(1)).alias("_final"))
    out = _to_repair(candidates).join(finals, "TBL_ID", "left").join(still_open, "TBL_ID", "left")
    if touched is None:
        out = out.withColumn("_rounds", F.lit(0))
    else:
        out = out.join(touched.groupBy("TBL_ID").agg(F.count(F.lit(1)).alias("_rounds")), "TBL_ID", "left")
    return out.select("fully_qualified_table_name",
                      F.coalesce(F.col("_rounds"), F.lit(0)).cast("long").alias("rounds_with_actions"),
                      F.coalesce(F.col("_final"), F.lit(0)).cast("long").alias("final_partition_count"),
                      F.col("_open").isNull().alias("converged"))


# Reference SQL (DuckDB) with no database, table or manifest restriction.
REPAIR_CANDIDATES_SQL = """
SELECT d.NAME || '.' || t.TBL_NAME AS fully_qualified_table_name, t.TBL_TYPE AS table_type,
       CASE WHEN EXISTS (SELECT 1 FROM hms_partition_keys k WHERE k.TBL_ID = t.TBL_ID) THEN 'repair'
            ELSE 'skip_unpartitioned' END AS action
FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID
"""

# Follows ``storage.DECLARED_LAYOUT_CTE``.
_REPAIR_SIDES_CTE = """,
cand AS (
  SELECT DISTINCT d.NAME || '.' || t.TBL_NAME AS fqtn, t.TBL_ID
  FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID
  WHERE EXISTS (SELECT 1 FROM hms_partition_keys k WHERE k.TBL_ID = t.TBL_ID)),
st AS (SELECT DISTINCT TBL_ID, fqtn, partition_name FROM layout),
ct AS (SELECT DISTINCT c.TBL_ID, c.fqtn, p.PART_NAME AS partition_name
       FROM cand c JOIN hms_partitions p ON p.TBL_ID = c.TBL_ID)
"""

_ADDS = """
SELECT fqtn AS fully_qualified_table_name, partition_name, 'ADD' AS action FROM st
WHERE NOT EXISTS (SELECT 1 FROM ct WHERE ct.TBL_ID = st.TBL_ID AND ct.partition_name = st.partition_name)
"""

REPAIR_ADD_PARTITIONS_SQL = _REPAIR_SIDES_CTE + _ADDS

REPAIR_SYNC_PARTITIONS_SQL = _REPAIR_SIDES_CTE + _ADDS + """
UNION ALL
SELECT fqtn, partition_name, 'DROP' FROM ct
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.TBL_ID = ct.TBL_ID AND st.partition_name = ct.partition_name)
"""

# A dry run in add mode: the additions plus one SKIP row per unpartitioned table.
PARTITION_REPAIR_JOB_SQL = REPAIR_ADD_PARTITIONS_SQL + """
UNION ALL
SELECT d.NAME || '.' || t.TBL_NAME, NULL, 'SKIP'
FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID
WHERE NOT EXISTS (SELECT 1 FROM hms_partition_keys k WHERE k.TBL_ID = t.TBL_ID)
"""

# One sync round makes catalog and storage agree, so a second finds nothing.
REPAIR_FIXPOINT_SQL = _REPAIR_SIDES_CTE + """,
acts AS (
  SELECT TBL_ID FROM st WHERE NOT EXISTS (
    SELECT 1 FROM ct WHERE ct.TBL_ID = st.TBL_ID AND ct.partition_name = st.partition_name)
  UNION ALL
  SELECT TBL_ID FROM ct WHERE NOT EXISTS (
    SELECT 1 FROM st WHERE st.TBL_ID = ct.TBL_ID AND st.partition_name = ct.partition_name))
SELECT c.fqtn AS fully_qualified_table_name,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM acts a WHERE a.TBL_ID = c.TBL_ID) THEN 1 ELSE 0 END AS BIGINT) AS rounds_with_actions,
       CAST((SELECT count(*) FROM st WHERE st.TBL_ID = c.TBL_ID) AS BIGINT) AS final_partition_count,
       true AS converged
FROM cand c
"""
