"""End-to-end jobs: each reads its inputs, runs the operators and writes its artifact.

Jobs write only to paths they are given (never replacing an existing one) and
read their artifacts back under the declared schema, so a run's result is
exactly what the next run will read.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import verdicts as V
from lakecheck.operators import (batching, catalog, compare, inventory, log_differences, metrics, rebuild, recovery, repair,
                                 snapshot, storage)
from lakecheck.sources.artifacts import read_artifact, read_recovery_point_ms, write_artifact
from lakecheck.session import materialize
from lakecheck.sources.listing import list_objects, s3_root
from lakecheck.sources.metastore import Metastore


def build_manifest(ms: Metastore, strategy: str = "balanced_by_partition_size", b: int | None = 3,
                   s: int = 1, database: str | None = None, tables: str | list[str] | None = None) -> DataFrame:
    """Inventory rows with batch and stage, ordered by batch, prefix, name."""
    if strategy not in batching.STRATEGIES:
        raise ValueError(f"unknown batching strategy {strategy!r}; expected one of {batching.STRATEGIES}")
    stages_b = 3 if b is None else b
    if s is None or s < 1 or s > stages_b:
        raise ValueError(f"number of stages must be between 1 and B={stages_b}, got {s!r}")
    inv = inventory.filter_tables(inventory.table_inventory(ms), database, tables)
    batched = batching.batch_tables(inv, strategy, b)
    return batching.assign_stages(batched, stages_b, s)


def location_manifest_job(spark: SparkSession, ms: Metastore, out_path: str,
                          strategy: str = "balanced_by_partition_size", b: int | None = 3, s: int = 1,
                          database: str | None = None, tables: str | list[str] | None = None) -> DataFrame:
    """Write the location manifest (CSV) and its stage summary (JSON) beside it.

    Returns the manifest as read back from the file.
    """
    manifest = build_manifest(ms, strategy, b, s, database, tables)
    write_artifact(manifest, out_path, "manifest")
    batching.stage_summary(read_artifact(spark, out_path, "manifest")).write.mode(
        "errorifexists").json(f"{out_path.rstrip('/')}_stages")
    back = read_artifact(spark, out_path, "manifest")
    return back.orderBy(F.asc_nulls_last("batch"),
                        F.asc_nulls_last(F.substring_index(F.col("table_name"), "_", 1)),
                        F.asc_nulls_last("fully_qualified_table_name"))


def selected_manifest(manifest: DataFrame | None, batch: int | None, stage: int | None) -> DataFrame | None:
    if manifest is None:
        return None
    return batching.select_batch(manifest, batch, stage)


def storage_baseline_job(spark: SparkSession, ms: Metastore, listing: DataFrame | None, out_path: str,
                         database: str | None = None, tables: str | list[str] | None = None,
                         manifest: DataFrame | None = None, batch: int | None = None,
                         stage: int | None = None, root_for_bucket: Callable[[str], str] = s3_root) -> DataFrame:
    """List storage under every selected table location and write the baseline.

    Without a ready ``listing`` (such as a store's own inventory) the job lists the
    locations itself; ``root_for_bucket`` says where buckets are. A location or
    listing that cannot be read fails the job; it is never taken as empty.
    """
    inv = inventory.filter_tables(inventory.table_inventory(ms), database, tables)
    chosen = selected_manifest(manifest, batch, stage)
    if chosen is not None:
        inv = batching.scope_to_manifest(inv, chosen)
    if listing is None:
        listing = list_objects(inv, root_for_bucket).drop("s3_location")
    else:
        repair.ensure_listing_readable(listing)
    write_artifact(storage.storage_baseline(inv, listing), out_path, "storage_baseline")
    return read_artifact(spark, out_path, "storage_baseline")


def storage_catalog_check(spark: SparkSession, ms: Metastore, listing: DataFrame, baseline_path: str,
                          manifest: DataFrame | None = None, batch: int | None = None,
                          stage: int | None = None, use_baseline_timestamp: bool = False) -> DataFrame:
    """Count and fingerprint verdicts per baseline table, with one-sided partitions."""
    baseline = read_artifact(spark, baseline_path, "storage_baseline")
    chosen = selected_manifest(manifest, batch, stage)
    if chosen is not None:
        baseline = batching.scope_to_manifest(baseline, chosen)
    return compare.storage_catalog_verdicts(ms, baseline, listing, use_baseline_timestamp)


def snapshot_baseline_job(spark: SparkSession, ms: Metastore, columns: DataFrame, out_path: str,
                          cutoff_s: int | None = 1759276800, style: str = "plain") -> DataFrame:
    """Fingerprint every discovered relation of one snapshot and write the baseline."""
    write_artifact(snapshot.snapshot_baseline(spark, ms, columns, cutoff_s, style), out_path,
                   "snapshot_baseline")
    return read_artifact(spark, out_path, "snapshot_baseline")


def snapshot_compare_job(spark: SparkSession, columns: DataFrame, original_path: str,
                         restored_path: str) -> DataFrame:
    """Count and fingerprint verdicts per relation from the two baseline files."""
    original = read_artifact(spark, original_path, "snapshot_baseline")
    restored = read_artifact(spark, restored_path, "snapshot_baseline")
    return snapshot.snapshot_verdicts(snapshot.discover_relations(columns), original, restored)


def latest_reported(raw_log: DataFrame, catalogs=None, schema=None, tables=None,
                    until_ms: int | None = None, manifest: DataFrame | None = None) -> DataFrame:
    m = metrics.filter_metrics(metrics.extract_metrics(raw_log, collapse=False), catalogs, schema, tables,
                               until_ms)
    if manifest is not None:
        m = batching.scope_to_manifest(m, manifest)
    return metrics.latest_metrics(m)


def log_table_check(spark: SparkSession, ms: Metastore, raw_log: DataFrame, lake_rows: DataFrame,
                    catalogs=None, schema=None, tables=None, until_ms: int | None = None,
                    recovery_path: str | None = None, manifest: DataFrame | None = None,
                    batch: int | None = None, stage: int | None = None,
                    rejects_path: str | None = None) -> DataFrame:
    """Latest reported row and partition metrics per table, checked against the
    lake and the catalog (three verdict rows per table).

    The cutoff is ``until_ms``, else the recovery point in ``recovery_path``,
    else now. Undecodable records are written to ``rejects_path`` when given.
    """
    if until_ms is None and recovery_path is not None:
        until_ms = read_recovery_point_ms(spark, recovery_path)
    if rejects_path is not None:
        metrics.status_log_rejects(raw_log).write.mode("errorifexists").parquet(rejects_path)
    latest = materialize(latest_reported(raw_log, catalogs, schema, tables, until_ms,
                                         selected_manifest(manifest, batch, stage)))
    rows = metrics.compare_row_counts(latest, metrics.row_counts_as_of(latest, lake_rows))
    parts = metrics.compare_partition_metrics(latest, catalog.catalog_partition_metrics(ms))
    return metrics.log_table_verdicts(rows, parts)


def log_difference_job(ms: Metastore, raw_log: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Why tables fail the check against the status log, one row per such table.

    Tells a table that has only grown since its last report from one whose data was
    lost, repeated or changed. A cause is NULL where that side of the check passed.
    """
    latest = materialize(latest_reported(raw_log))
    counts = materialize(metrics.row_counts_as_of(latest, lake_rows))
    checks = metrics.compare_partition_metrics(latest, catalog.catalog_partition_metrics(ms))
    return log_differences.row_causes(latest, counts, lake_rows).join(
        log_differences.partition_causes(latest, materialize(checks), ms), "fully_qualified_table_name", "full_outer")


def catalog_rebuild_job(spark: SparkSession, listing: DataFrame, out_path: str) -> DataFrame:
    """Definitions of all tables and partitions that the stored objects imply.

    They are written under ``out_path`` (``tables``, ``partitions``);
    ``rebuild.rebuilt_metastore`` reads them as metastore relations. A listing that
    cannot be read, or is empty, stops the job.
    """
    repair.ensure_listing_readable(listing)
    partitions = materialize(rebuild.stored_partitions(listing), "stored-partitions")
    rebuild.number_definitions(rebuild.rebuilt_tables(partitions), partitions, f"{out_path}/tables", f"{out_path}/partitions")
    return spark.read.parquet(f"{out_path}/tables").drop("table_id", "database_name", "table_name")


def partition_repair_job(spark: SparkSession, ms: Metastore, listing: DataFrame, mode: str = "add",
                         dry_run: bool = True, database: str | None = None,
                         tables: str | list[str] | None = None, manifest: DataFrame | None = None,
                         batch: int | None = None, stage: int | None = None,
                         apply_to: str = "session", out_path: str | None = None) -> DataFrame:
    """Plan (and unless ``dry_run``, apply) a partition repair.

    Rows: ADD (and in sync mode DROP) actions, plus a SKIP row per unpartitioned
    table. Applying goes to the session catalog (``MSCK REPAIR TABLE`` per table
    with actions) or, with ``apply_to='export'``, writes a repaired copy of the
    partitions relation to ``out_path``.
    """
    if mode not in repair.MODES:
        raise ValueError(f"unknown repair mode {mode!r}; expected one of {repair.MODES}")
    repair.ensure_listing_readable(listing)
    cands = repair.repair_candidates(ms, database, tables, selected_manifest(manifest, batch, stage))
    if mode == "add":
        actions = repair.repair_add_partitions(ms, listing, cands)
    else:
        actions = repair.repair_sync_partitions(ms, listing, cands)
    actions = materialize(actions, "repair-actions")
    if not dry_run:
        if apply_to == "session":
            repair.apply_to_session_catalog(spark, actions, mode)
        elif apply_to == "export":
            if out_path is None:
                raise ValueError("out_path is required to write a repaired export")
            repaired = repair.apply_to_export(ms, actions, int(time.time()))
            repaired.partitions.write.mode("errorifexists").parquet(out_path)
        else:
            raise ValueError(f"unknown repair target {apply_to!r}")
    return actions.unionByName(repair.skipped_tables(cands)).drop("TBL_ID")


def table_statuses(ms: Metastore, listing: DataFrame, raw_log: DataFrame, lake_rows: DataFrame,
                   baseline: DataFrame | None = None) -> DataFrame:
    """One row per inventory table, also a nameless one, with its database and the outcome of every check.

    Storage outcomes belong to a name and location, so tables without a name keep theirs.
    """
    inv = inventory.table_inventory(ms)
    baseline = materialize(storage.storage_baseline(inv, listing) if baseline is None else baseline)
    key = ["fully_qualified_table_name", "s3_location"]
    known = materialize(catalog.catalog_partitions_as_of(ms, compare.baseline_cutoffs(baseline, False)))
    c = compare.compare_partition_counts(baseline, known).select(*key, F.struct("passed", "status").alias("_s"))
    f = compare.compare_partition_fingerprints(baseline, known).select(*key, F.struct("passed", "status").alias("_s"))
    # A failed count tells more than the fingerprint that fails with it.
    st = (c.withColumn("_order", F.when(F.col("_s.passed"), 2).otherwise(0)).unionByName(f.withColumn("_order", F.lit(1)))
          .groupBy(*key).agg(F.min_by("_s.status", "_order").alias("storage_status"))
          .select(F.col(key[0]).alias("_name"), F.col(key[1]).alias("_location"), "storage_status"))
    latest = materialize(latest_reported(raw_log))
    rows = metrics.compare_row_counts(latest, metrics.row_counts_as_of(latest, lake_rows))
    parts = metrics.compare_partition_metrics(latest, catalog.catalog_partition_metrics(ms))
    order = latest.select("fully_qualified_table_name", "event_time", "partition", "offset")
    per = (rows.select("fully_qualified_table_name", F.col("status").alias("_rs"))
           .join(parts.select("fully_qualified_table_name", F.col("status").alias("_ps")),
                 "fully_qualified_table_name", "full_outer")
           .join(order, "fully_qualified_table_name", "left"))
    pick = F.struct(F.col("event_time"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    log = per.groupBy(F.lower("fully_qualified_table_name").alias("_lk")).agg(
        F.max_by(F.struct("_rs", "_ps"), pick).alias("_s"))
    out = (inv.select("database_name", *key)
           .join(st, F.col(key[0]).eqNullSafe(F.col("_name")) & F.col(key[1]).eqNullSafe(F.col("_location")), "left")
           .withColumn("_lk", F.lower("fully_qualified_table_name")).join(log, "_lk", "left"))
    statuses = [F.col("storage_status"), F.col("_s._rs"), F.col("_s._ps")]
    ok = F.lit(True)
    for s_col in statuses:
        ok = ok & (s_col.isNull() | V.passed(s_col))
    return out.select("database_name", "fully_qualified_table_name", "storage_status",
                      F.col("_s._rs").alias("row_count_status"), F.col("_s._ps").alias("partition_status"),
                      ok.alias("all_passed"))


def reconciliation_summary(ms: Metastore, listing: DataFrame, raw_log: DataFrame,
                           lake_rows: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """One row per inventory table: storage, row count and partition statuses."""
    return table_statuses(ms, listing, raw_log, lake_rows, baseline).drop("database_name")


def mismatch_summary_by_database(statuses: DataFrame) -> DataFrame:
    """Per database: tables, storage failures, log failures and unchecked tables, from ``table_statuses``."""
    log_failed = V.failed(F.col("row_count_status")) | V.failed(F.col("partition_status"))
    unchecked = (F.col("storage_status").isNull() & F.col("row_count_status").isNull()
                 & F.col("partition_status").isNull())
    return statuses.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(V.failed(F.col("storage_status"))).alias("storage_failed"),
        F.count_if(log_failed).alias("log_failed"),
        F.count_if(unchecked).alias("unchecked"))


def live_snapshot_job(spark: SparkSession, relations: dict[str, DataFrame], out_path: str,
                      cutoff_s: int = 1759276800) -> DataFrame:
    """Fingerprint every relation of a live metastore database and write the snapshot baseline."""
    write_artifact(snapshot.live_snapshot(relations, cutoff_s), out_path, "snapshot_baseline")
    return read_artifact(spark, out_path, "snapshot_baseline")


def restore_catch_up_job(spark: SparkSession, original: Metastore, restored: Metastore, listing: DataFrame,
                         cutoff_s: int = 1759276800, dry_run: bool = True, out_path: str | None = None) -> DataFrame:
    """Plan what a restored metastore needs to match storage; unless ``dry_run``, write its relations after the plan.

    The new ``tbls`` and ``partitions`` relations go to folders of these names under
    ``out_path``. A listing that cannot be read fails the job: nothing is dropped for it.
    """
    repair.ensure_listing_readable(listing)
    plan = materialize(recovery.restore_catch_up(original, restored, listing, cutoff_s), "catch-up")
    if not dry_run:
        if out_path is None:
            raise ValueError("out_path is required to write the caught-up relations")
        tbls, partitions = recovery.caught_up(original, restored, plan, int(time.time()))
        tbls.write.mode("errorifexists").parquet(f"{out_path}/tbls")
        partitions.write.mode("errorifexists").parquet(f"{out_path}/partitions")
    return plan


#: Every check that decides about a restore, by suite.
ACCEPTANCE_CHECKS = [("storage", "count"), ("storage", "fingerprint"), ("snapshot", "count"), ("snapshot", "fingerprint"),
                     ("log", "row_count"), ("log", "partition_count"), ("log", "partition_fingerprint")]


def recovery_acceptance_job(spark: SparkSession, suites: dict[str, Callable[[], DataFrame]], out_path: str) -> DataFrame:
    """Run all suites of checks and report per check how many subjects match, are skipped or fail.

    ``suites`` maps a suite's name to the function that returns its verdicts. Failed
    verdicts go to ``out_path``/failed and the report to ``out_path``/report. A suite
    that cannot run does not keep the others from running; their failed verdicts are
    written before the errors are raised.
    """
    verdicts, errors = [], []
    for suite, run in suites.items():
        try:
            found = run()
            subject = F.col(found.columns[0]).alias("subject")
            verdicts.append(materialize(found.select(F.lit(suite).alias("suite"), "check", subject, "expected", "actual", "status"),
                                        f"verdicts-{suite}"))
        except Exception as error:
            errors.append(error)
    if verdicts:
        known = reduce(DataFrame.unionByName, verdicts)
        known.where(~F.coalesce(V.passed(F.col("status")), F.lit(False))).write.mode("errorifexists").parquet(f"{out_path}/failed")
    if errors:
        raise ExceptionGroup("recovery checks that could not run", errors)
    recovery.acceptance_report(known, ACCEPTANCE_CHECKS).write.mode("errorifexists").parquet(f"{out_path}/report")
    return spark.read.parquet(f"{out_path}/report")


# Reference SQL (DuckDB) for the jobs with their default parameters, built from
# the operators' reference SQL.
def _reference_sql() -> dict[str, str]:
    from lakecheck.operators.metrics import (COMPARE_PARTITION_METRICS_SQL, COMPARE_ROW_COUNTS_SQL,
                                             LATEST_METRICS_SQL)
    from lakecheck.operators.catalog import CATALOG_PARTITION_METRICS_SQL
    from lakecheck.operators.compare import (COMPARE_PARTITION_COUNTS_SQL, COMPARE_PARTITION_FINGERPRINTS_SQL,
                                             PARTITION_DIFF_SQL)
    from lakecheck.operators.inventory import TABLE_INVENTORY_SQL
    from lakecheck.operators.snapshot import COMPARE_SNAPSHOT_COUNTS_SQL, COMPARE_SNAPSHOT_FINGERPRINTS_SQL
    from lakecheck.operators.storage import EXTRACT_PARTITIONS_SQL, STORAGE_BASELINE_SQL

    manifest = f"""
SELECT fully_qualified_table_name, database_name, table_name, table_type, s3_location, has_partitions,
       partition_count, last_create_time, batch, CAST((batch - 1) // (3 // 1) + 1 AS BIGINT) AS stage
FROM (SELECT *, CAST(row_number() OVER (ORDER BY partition_count DESC, fully_qualified_table_name) % 3 + 1
                     AS BIGINT) AS batch
      FROM ({TABLE_INVENTORY_SQL}) i) b
"""
    empty = "[]::VARCHAR[]"
    storage_check = f"""
WITH c AS ({COMPARE_PARTITION_COUNTS_SQL.format(baseline=STORAGE_BASELINE_SQL)}),
f AS ({COMPARE_PARTITION_FINGERPRINTS_SQL.format(baseline=STORAGE_BASELINE_SQL)}),
d AS ({PARTITION_DIFF_SQL.format(extracted=EXTRACT_PARTITIONS_SQL)}),
sides AS (
  SELECT s3_location,
         list(partition_name ORDER BY partition_name) FILTER (WHERE side = 'storage_only') AS st,
         list(partition_name ORDER BY partition_name) FILTER (WHERE side = 'catalog_only') AS ct
  FROM d GROUP BY s3_location)
SELECT fully_qualified_table_name, s3_location, 'count' AS "check", expected, actual, status, passed,
       {empty} AS only_in_storage, {empty} AS only_in_catalog
FROM c
UNION ALL
SELECT f.fully_qualified_table_name, f.s3_location, 'fingerprint', f.expected, f.actual, f.status, f.passed,
       CASE WHEN NOT f.passed THEN coalesce(sides.st, {empty}) ELSE {empty} END,
       CASE WHEN NOT f.passed THEN coalesce(sides.ct, {empty}) ELSE {empty} END
FROM f LEFT JOIN sides ON sides.s3_location = f.s3_location
"""
    snapshot_compare = f"""
SELECT table_name, 'count' AS "check", expected, actual, status, passed FROM ({COMPARE_SNAPSHOT_COUNTS_SQL}) c
UNION ALL
SELECT table_name, 'fingerprint', expected, actual, status, passed FROM ({COMPARE_SNAPSHOT_FINGERPRINTS_SQL}) f
"""
    partition_metrics = COMPARE_PARTITION_METRICS_SQL.format(catalog=CATALOG_PARTITION_METRICS_SQL)
    log_check = f"""
WITH rc AS ({COMPARE_ROW_COUNTS_SQL}),
pm AS ({partition_metrics}),
pc AS (SELECT *, CASE WHEN status = 'FINGERPRINT_MISMATCH' THEN 'MATCH' ELSE status END AS cs,
                 CASE WHEN status = 'COUNT_MISMATCH' THEN 'SKIPPED' ELSE status END AS fs FROM pm)
SELECT fully_qualified_table_name, 'row_count' AS "check", CAST(expected AS VARCHAR) AS expected,
       CAST(actual AS VARCHAR) AS actual, status, passed FROM rc
UNION ALL
SELECT fully_qualified_table_name, 'partition_count', CAST(expected_count AS VARCHAR),
       CAST(actual_count AS VARCHAR), cs, cs IN ('MATCH', 'SKIPPED') FROM pc
UNION ALL
SELECT fully_qualified_table_name, 'partition_fingerprint', expected_fingerprint, actual_fingerprint,
       fs, fs IN ('MATCH', 'SKIPPED') FROM pc
"""
    summary = f"""
WITH sc AS ({storage_check}),
st AS (
  SELECT DISTINCT c.fully_qualified_table_name, c.s3_location,
         CASE WHEN NOT c.passed THEN c.status ELSE f.status END AS storage_status
  FROM sc c LEFT JOIN sc f ON f.fully_qualified_table_name IS NOT DISTINCT FROM c.fully_qualified_table_name
                          AND f.s3_location IS NOT DISTINCT FROM c.s3_location AND f."check" = 'fingerprint'
  WHERE c."check" = 'count'),
lt AS ({LATEST_METRICS_SQL}),
rc AS ({COMPARE_ROW_COUNTS_SQL}),
pm AS ({partition_metrics}),
lg AS (
  SELECT * FROM (
    SELECT lower(lt.fully_qualified_table_name) AS lk, rc.status AS rs, pm.status AS ps,
           row_number() OVER (PARTITION BY lower(lt.fully_qualified_table_name)
                              ORDER BY lt.event_time DESC, lt.partition, lt."offset") AS rn
    FROM lt LEFT JOIN rc ON rc.fully_qualified_table_name = lt.fully_qualified_table_name
            LEFT JOIN pm ON pm.fully_qualified_table_name = lt.fully_qualified_table_name)
  WHERE rn = 1),
inv AS ({TABLE_INVENTORY_SQL})
SELECT {{database}}inv.fully_qualified_table_name, st.storage_status, lg.rs AS row_count_status, lg.ps AS partition_status,
       coalesce(st.storage_status, 'MATCH') IN ('MATCH', 'SKIPPED') AND coalesce(lg.rs, 'MATCH') IN ('MATCH', 'SKIPPED')
         AND coalesce(lg.ps, 'MATCH') IN ('MATCH', 'SKIPPED') AS all_passed
FROM inv LEFT JOIN st ON st.fully_qualified_table_name IS NOT DISTINCT FROM inv.fully_qualified_table_name
                     AND st.s3_location IS NOT DISTINCT FROM inv.s3_location
         LEFT JOIN lg ON lg.lk = lower(inv.fully_qualified_table_name)
"""
    failed = "({s} IS NOT NULL AND {s} NOT IN ('MATCH', 'SKIPPED'))"
    by_database = f"""
WITH s AS ({summary.format(database='inv.database_name, ')})
SELECT database_name, count(*) AS tables,
       count(*) FILTER (WHERE {failed.format(s='s.storage_status')}) AS storage_failed,
       count(*) FILTER (WHERE {failed.format(s='s.row_count_status')} OR {failed.format(s='s.partition_status')})
         AS log_failed,
       count(*) FILTER (WHERE s.storage_status IS NULL AND s.row_count_status IS NULL
                        AND s.partition_status IS NULL) AS unchecked
FROM s GROUP BY database_name
"""
    return {
        "location_manifest_job": manifest,
        "storage_catalog_check": storage_check,
        "snapshot_compare_job": snapshot_compare,
        "log_table_check": log_check,
        "reconciliation_summary": summary.format(database=""),
        "mismatch_summary_by_database": by_database,
    }


REFERENCE_SQL = _reference_sql()
