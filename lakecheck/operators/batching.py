"""Split the inventory into batches and stages for separate runs.

These label inventory rows; they do not schedule anything. Ascending orders put
NULLs last, as the metastore's backing database does. Each window runs
over one row per table, so its single window partition is bounded by the
number of tables, not by the data in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRATEGIES = ("balanced_by_partition_size", "by_table_prefix", "create_time")
BATCH_COLUMNS = ("fully_qualified_table_name", "table_prefix", "partition_count",
                 "last_create_time", "batch")


def _check_b(b: int) -> None:
    if b is None or int(b) < 1:
        raise ValueError(f"number of batches must be >= 1, got {b!r}")


def batch_by_partition_count(inventory: DataFrame, b: int = 3) -> DataFrame:
    """Deal tables round-robin, largest partition count first: batch = rank % B + 1."""
    _check_b(b)
    w = Window.orderBy(F.desc("partition_count"), F.asc_nulls_last("fully_qualified_table_name"))
    return inventory.withColumn("batch", (F.row_number().over(w) % F.lit(int(b)) + 1).cast("long"))


def batch_by_prefix(inventory: DataFrame, b: int | None = None) -> DataFrame:
    """Tables sharing a prefix share a batch: dense rank of the prefix, mod B when given."""
    g = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("table_prefix")))
    if b is None:
        return inventory.withColumn("batch", (g + 1).cast("long"))
    _check_b(b)
    return inventory.withColumn("batch", (g % F.lit(int(b)) + 1).cast("long"))


def batch_by_create_time(inventory: DataFrame, b: int = 3) -> DataFrame:
    """B nearly equal groups, newest first; batches run from 2 to B + 1."""
    _check_b(b)
    w = Window.orderBy(F.desc("last_create_time"), F.asc_nulls_last("fully_qualified_table_name"))
    return inventory.withColumn("batch", (F.ntile(int(b)).over(w) + 1).cast("long"))


def batch_tables(inventory: DataFrame, strategy: str = "balanced_by_partition_size",
                 b: int | None = 3) -> DataFrame:
    if strategy == "balanced_by_partition_size":
        return batch_by_partition_count(inventory, 3 if b is None else b)
    if strategy == "by_table_prefix":
        return batch_by_prefix(inventory, b)
    if strategy == "create_time":
        return batch_by_create_time(inventory, 3 if b is None else b)
    raise ValueError(f"unknown batching strategy {strategy!r}; expected one of {STRATEGIES}")


def assign_stages(batched: DataFrame, b: int = 3, s: int = 1) -> DataFrame:
    """stage = (batch - 1) div (B div S) + 1, ordered by batch, prefix, name."""
    _check_b(b)
    if s is None or int(s) < 1 or int(s) > int(b):
        raise ValueError(f"number of stages must be between 1 and B={b}, got {s!r}")
    per_stage = int(b) // int(s)
    return (batched.withColumn("stage", (F.expr(f"(batch - 1) div {per_stage}") + 1).cast("long"))
            .orderBy(F.asc_nulls_last("batch"), F.asc_nulls_last("table_prefix"),
                     F.asc_nulls_last("fully_qualified_table_name")))


def stage_summary(manifest: DataFrame) -> DataFrame:
    """Per stage: its distinct batches in ascending order and its number of tables."""
    return manifest.groupBy("stage").agg(
        F.array_sort(F.collect_set("batch")).alias("batches"),
        F.count(F.lit(1)).alias("tables_count"))


def select_batch(manifest: DataFrame, batch: int | None = None, stage: int | None = None) -> DataFrame:
    """Keep one batch, one stage, or both; a missing one does not restrict."""
    out = manifest
    if batch is not None:
        out = out.where(F.col("batch") == F.lit(int(batch)))
    if stage is not None:
        out = out.where(F.col("stage") == F.lit(int(stage)))
    return out


def scope_to_manifest(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows whose fully qualified table name is in the manifest, each at most once."""
    names = manifest.select("fully_qualified_table_name").where(
        F.col("fully_qualified_table_name").isNotNull())
    return df.join(names, "fully_qualified_table_name", "left_semi")


BATCH_BY_PARTITION_COUNT_SQL = """
SELECT fully_qualified_table_name, table_prefix, partition_count, last_create_time,
       CAST(row_number() OVER (ORDER BY partition_count DESC, fully_qualified_table_name) % 3 + 1 AS BIGINT)
         AS batch
FROM ({inventory}) inv
"""

BATCH_BY_PREFIX_SQL = """
SELECT fully_qualified_table_name, table_prefix, partition_count, last_create_time,
       CAST(dense_rank() OVER (ORDER BY table_prefix) + 1 AS BIGINT) AS batch
FROM ({inventory}) inv
"""

BATCH_BY_CREATE_TIME_SQL = """
SELECT fully_qualified_table_name, table_prefix, partition_count, last_create_time,
       CAST(ntile(3) OVER (ORDER BY last_create_time DESC, fully_qualified_table_name) + 1 AS BIGINT)
         AS batch
FROM ({inventory}) inv
"""

# Reference SQL (DuckDB) for staging the round-robin batches with B = 3, S = 1.
ASSIGN_STAGES_SQL = """
SELECT fully_qualified_table_name, table_prefix, batch, CAST((batch - 1) // (3 // 1) + 1 AS BIGINT) AS stage
FROM ({batched}) b
"""

STAGE_SUMMARY_SQL = """
SELECT stage, list(DISTINCT batch ORDER BY batch) AS batches, count(*) AS tables_count
FROM ({staged}) s GROUP BY stage
"""

SELECT_BATCH_SQL = """
SELECT fully_qualified_table_name, s3_location, batch, CAST((batch - 1) // (3 // 1) + 1 AS BIGINT) AS stage
FROM (SELECT *, CAST(row_number() OVER (ORDER BY partition_count DESC, fully_qualified_table_name) % 3 + 1
                     AS BIGINT) AS batch
      FROM ({inventory}) i) b
"""

# ``rows`` is any query with fully_qualified_table_name; ``manifest`` the manifest rows.
SCOPE_TO_MANIFEST_SQL = """
SELECT fully_qualified_table_name, s3_location, partition_count, fingerprint, timestamp FROM ({rows}) r
WHERE fully_qualified_table_name IN (SELECT fully_qualified_table_name FROM ({manifest}) m)
"""
