"""Repair of partitioned tables in the session's own catalog, checked by reading the partitions back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.paths import key_segments
from lakecheck.operators.repair import MODES
from lakecheck.session import materialize
from lakecheck.sources.listing import list_folders

#: How catalogs and folders name the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def quoted(table: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in table.split("."))


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(quoted(table)) if c.isPartition]


def table_folder(spark: SparkSession, table: str) -> str:
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").collect()}
    return described["Location"]


def registered_partitions(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``table_name`` and ``partition_name`` of all partitions that the catalog has right now."""
    names = [(t, r["partition"]) for t in tables for r in spark.sql(f"SHOW PARTITIONS {quoted(t)}").collect()]
    return spark.createDataFrame(names, "table_name string, partition_name string")


def partition_folders(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``table_name`` and ``partition_name`` of the folders ``k1=v1/.../kn=vn`` directly in each table's folder.

    A folder without files counts. A table whose folder is missing or cannot be read is an error.
    """
    found = list_folders(spark, {t: table_folder(spark, t) for t in tables})
    keys = spark.createDataFrame([(t, partition_columns(spark, t)) for t in tables], "bucket string, keys array<string>")
    depth = F.size("keys")
    folders = F.slice("segments", F.lit(1), depth)
    fits = F.forall(F.zip_with(folders, "keys", lambda s, k: F.startswith(F.lower(s), F.concat(F.lower(k), F.lit("=")))), lambda x: x)
    return (found.select("bucket", key_segments(F.col("key")).alias("segments")).join(F.broadcast(keys), "bucket")
            .where((F.size("segments") > depth) & fits)
            .select(F.col("bucket").alias("table_name"), F.array_join(folders, "/").alias("partition_name")).distinct())


def plan_live_repair(spark: SparkSession, tables: list[str], mode: str = "add") -> DataFrame:
    """ADD for folders that the catalog lacks and, in mode ``sync``, DROP for partitions that have lost theirs."""
    if mode not in MODES:
        raise ValueError(f"unknown repair mode {mode!r}; expected one of {MODES}")
    if not tables:
        return spark.createDataFrame([], "table_name string, partition_name string, action string")
    key = ["table_name", "partition_name"]
    stored, known = partition_folders(spark, tables), registered_partitions(spark, tables)
    both = stored.withColumn("stored", F.lit(True)).join(known.withColumn("known", F.lit(True)), key, "full_outer")
    action = F.when(F.col("known").isNull(), F.lit("ADD")).when(F.col("stored").isNull(), F.lit("DROP"))
    wanted = ["ADD"] if mode == "add" else ["ADD", "DROP"]
    return both.select(*key, action.alias("action")).where(F.col("action").isin(wanted))


def partition_row_counts(spark: SparkSession, table: str, partitions: DataFrame) -> DataFrame:
    """``partition_name`` and ``row_count``: the rows that the table returns for each of the given partitions.

    Values are compared as the table's own types, so ``month=01`` finds the month 1.
    """
    columns = partition_columns(spark, table)
    rows = spark.table(quoted(table))
    text = lambda i: F.url_decode(F.replace(F.substring_index(F.get(F.split("partition_name", "/"), F.lit(i)), "=", -1), F.lit("+"), F.lit("%2B")))
    value = lambda i, c: F.when(text(i) != NO_VALUE, text(i)).cast(rows.schema[c].dataType)
    asked = partitions.select("partition_name", *[value(i, c).alias(f"value_{i}") for i, c in enumerate(columns)])
    counts = rows.groupBy(*[F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(columns)]).agg(F.count(F.lit(1)).alias("row_count"))
    equal = [F.col(f"own_{i}").eqNullSafe(F.col(f"value_{i}")) for i in range(len(columns))]
    return asked.join(counts, equal, "left").select("partition_name", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def repair_live_tables(spark: SparkSession, tables: list[str], mode: str = "add", dry_run: bool = True) -> DataFrame:
    """Make the catalog's partitions match the folders of its tables, and report each change.

    One row per change: ``table_name``, ``partition_name``, ``action`` and ``row_count``, the
    rows that the table returns for an added partition afterwards (0 for a DROP; NULL in
    a dry run, which changes nothing and is the default). Changes are what differs
    between the catalog's own lists before and after. Unpartitioned tables are
    skipped, tables without actions are not touched, and a folder that cannot be
    read stops the repair before anything is changed. A partition whose folder lies
    outside its table's folder is planned as a DROP but kept, as long as that folder exists.
    """
    keyed = [t for t in tables if partition_columns(spark, t)]
    plan = materialize(plan_live_repair(spark, keyed, mode), "live-repair")
    if dry_run:
        return plan.withColumn("row_count", F.lit(None).cast("long"))
    touched = sorted(r[0] for r in plan.select("table_name").distinct().collect())
    if not touched:
        return plan.withColumn("row_count", F.lit(0).cast("long"))
    key = ["table_name", "partition_name"]
    before = registered_partitions(spark, touched)
    for table in touched:
        spark.sql(f"MSCK REPAIR TABLE {quoted(table)} {'SYNC' if mode == 'sync' else 'ADD'} PARTITIONS")
    after = registered_partitions(spark, touched)
    added = materialize(after.join(before, key, "left_anti"), "added-partitions")
    changes = before.join(after, key, "left_anti").select(*key, F.lit("DROP").alias("action"), F.lit(0).cast("long").alias("row_count"))
    for table in touched:
        counts = partition_row_counts(spark, table, added.where(F.col("table_name") == table))
        changes = changes.unionByName(counts.select(F.lit(table).alias("table_name"), "partition_name", F.lit("ADD").alias("action"), "row_count"))
    return changes
