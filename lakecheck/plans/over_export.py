"""Every query bound to a folder of exported tables: ``fn(spark, folder) -> DataFrame``.

The folder holds the metastore export (``hms_*``, ``restored_*``,
``info_columns``), the object listing, the status log, the latency export and
the lake rows, one Parquet table each. Parameters take their documented
defaults. Jobs that write artifacts write them under a fresh path in the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import (batching, catalog, compare, inventory, latency, latency_shifts, loads, log_loss, metrics,
                                 recovery, repair, snapshot, storage)
from lakecheck.plans import jobs
from lakecheck.session import materialize, new_work_path, shared_dir
from lakecheck.sources.artifacts import read_artifact, write_artifact
from lakecheck.sources.metastore import Metastore, live_relations, read_column_catalog, read_export_table
from lakecheck.sources.metastore import read_metastore as read_relation
from lakecheck.sources.status_log import read_status_log
from lakecheck.streaming import folds

BACKUP_TIME_S = 1759276800


def _ms(spark: SparkSession, folder: str, side: str = "original") -> Metastore:
    return Metastore.load(spark, folder, side)


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_table(spark, folder, "object_listing")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_status_log(spark, f"{folder.rstrip('/')}/status_log.parquet")


def _lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_table(spark, folder, "lake_rows")


def _columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_column_catalog(spark, folder)


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return latency.read_latency_samples(read_export_table(spark, folder, "latency_samples"))


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.table_inventory(_ms(spark, folder))


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_manifest(_ms(spark, folder))


# Inventory and batching

def read_metastore(spark: SparkSession, folder: str) -> DataFrame:
    return read_relation(spark, folder, "PARTITIONS")


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _inventory(spark, folder)


def filter_tables(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.filter_tables(_inventory(spark, folder))


def batch_by_partition_count(spark: SparkSession, folder: str) -> DataFrame:
    return batching.batch_by_partition_count(_inventory(spark, folder), 3).select(*batching.BATCH_COLUMNS)


def batch_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return batching.batch_by_prefix(_inventory(spark, folder)).select(*batching.BATCH_COLUMNS)


def batch_by_create_time(spark: SparkSession, folder: str) -> DataFrame:
    return batching.batch_by_create_time(_inventory(spark, folder), 3).select(*batching.BATCH_COLUMNS)


def assign_stages(spark: SparkSession, folder: str) -> DataFrame:
    batched = batching.batch_by_partition_count(_inventory(spark, folder), 3)
    return batching.assign_stages(batched, 3, 1).select(
        "fully_qualified_table_name", "table_prefix", "batch", "stage")


def stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return batching.stage_summary(_manifest(spark, folder))


def select_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batching.select_batch(_manifest(spark, folder)).select(
        "fully_qualified_table_name", "s3_location", "batch", "stage")


def catalog_census(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.catalog_census(_ms(spark, folder))


def shared_locations(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.shared_locations(_ms(spark, folder))


def orphan_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.orphan_catalog_rows(_ms(spark, folder))


def inventory_drift(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_drift(_ms(spark, folder), _ms(spark, folder, "restored"), BACKUP_TIME_S)


def location_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.location_manifest_job(spark, _ms(spark, folder), new_work_path(spark, "manifest"))


# Storage versus catalog

def objects_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return storage.objects_by_location(_inventory(spark, folder), _listing(spark, folder))


def extract_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return storage.extract_partitions(_inventory(spark, folder), _listing(spark, folder))


def storage_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return storage.storage_baseline(_inventory(spark, folder), _listing(spark, folder))


def approx_storage_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return storage.approx_storage_partition_counts(_inventory(spark, folder), _listing(spark, folder))


def catalog_partitions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    locs = (_inventory(spark, folder).where(F.col("s3_location").isNotNull())
            .select("s3_location").distinct().withColumn("cutoff_s", F.lit(None).cast("long")))
    return catalog.catalog_partitions_as_of(_ms(spark, folder), locs)


def _baseline_and_catalog(spark: SparkSession, folder: str):
    ms = _ms(spark, folder)
    baseline = storage.storage_baseline(inventory.table_inventory(ms), _listing(spark, folder))
    return baseline, catalog.catalog_partitions_as_of(ms, compare.baseline_cutoffs(baseline))


def compare_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return compare.compare_partition_counts(*_baseline_and_catalog(spark, folder))


def compare_partition_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return compare.compare_partition_fingerprints(*_baseline_and_catalog(spark, folder))


def partition_diff(spark: SparkSession, folder: str) -> DataFrame:
    ms = _ms(spark, folder)
    return compare.partition_diff(ms, inventory.table_inventory(ms), _listing(spark, folder))


def scope_to_manifest(spark: SparkSession, folder: str) -> DataFrame:
    baseline = storage_baseline(spark, folder)
    return batching.scope_to_manifest(baseline, _manifest(spark, folder)).select(
        "fully_qualified_table_name", "s3_location", "partition_count", "fingerprint", "timestamp")


def orphan_objects(spark: SparkSession, folder: str) -> DataFrame:
    return storage.orphan_objects(_ms(spark, folder), _listing(spark, folder))


def changes_since_backup(spark: SparkSession, folder: str) -> DataFrame:
    return storage.changes_since_backup(_ms(spark, folder), _listing(spark, folder), BACKUP_TIME_S)


def declared_layout_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return storage.declared_layout_partitions(_ms(spark, folder), _listing(spark, folder))


def storage_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.storage_baseline_job(spark, _ms(spark, folder), _listing(spark, folder),
                                     new_work_path(spark, "storage-baseline"))


def artifact_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_path(spark, "artifact")
    write_artifact(storage_baseline(spark, folder), path, "storage_baseline")
    return read_artifact(spark, path, "storage_baseline")


def storage_catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    ms, listing = _ms(spark, folder), _listing(spark, folder)
    path = new_work_path(spark, "storage-baseline")
    jobs.storage_baseline_job(spark, ms, listing, path)
    return jobs.storage_catalog_check(spark, ms, listing, path)


# Repair

def repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_candidates(_ms(spark, folder)).drop("TBL_ID")


def repair_add_partitions(spark: SparkSession, folder: str) -> DataFrame:
    ms = _ms(spark, folder)
    return repair.repair_add_partitions(ms, _listing(spark, folder), repair.repair_candidates(ms)).drop("TBL_ID")


def repair_sync_partitions(spark: SparkSession, folder: str) -> DataFrame:
    ms = _ms(spark, folder)
    return repair.repair_sync_partitions(ms, _listing(spark, folder), repair.repair_candidates(ms)).drop("TBL_ID")


def partition_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.partition_repair_job(spark, _ms(spark, folder), _listing(spark, folder))


def repair_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    ms = _ms(spark, folder)
    return repair.repair_fixpoint(ms, _listing(spark, folder), repair.repair_candidates(ms))


# Snapshot versus snapshot

def discover_relations(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.discover_relations(_columns(spark, folder))


def fingerprint_columns(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.fingerprint_columns(_columns(spark, folder))


def rows_as_of(spark: SparkSession, folder: str) -> DataFrame:
    ms = _ms(spark, folder)
    return snapshot.rows_as_of(ms.sds, ms)


def _fingerprints(spark: SparkSession, folder: str, style: str) -> DataFrame:
    extra = [F.col("bucket_count").cast("long")] if style == "bucketed" else []
    parts = [fp.select(F.lit(name).alias("table_name"), F.col("count").cast("long"), "fingerprint", *extra)
             for name, fp in snapshot.relation_fingerprints(spark, _ms(spark, folder),
                                                            _columns(spark, folder), None, style)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_fingerprint_plain(spark: SparkSession, folder: str) -> DataFrame:
    return _fingerprints(spark, folder, "plain")


def table_fingerprint_record(spark: SparkSession, folder: str) -> DataFrame:
    return _fingerprints(spark, folder, "record")


def table_fingerprint_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    return _fingerprints(spark, folder, "bucketed")


def snapshot_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.snapshot_baseline(spark, _ms(spark, folder), _columns(spark, folder), BACKUP_TIME_S)


def _both_baselines(spark: SparkSession, folder: str):
    cols = _columns(spark, folder)
    original = snapshot.snapshot_baseline(spark, _ms(spark, folder), cols, BACKUP_TIME_S)
    restored = snapshot.snapshot_baseline(spark, _ms(spark, folder, "restored"), cols, BACKUP_TIME_S)
    return snapshot.discover_relations(cols), original, restored


def compare_snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    cols = _columns(spark, folder)
    sides = [snapshot.snapshot_counts(spark, _ms(spark, folder, side), cols, BACKUP_TIME_S) for side in ("original", "restored")]
    return snapshot.compare_snapshot_counts(snapshot.discover_relations(cols), *sides)


def compare_snapshot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.compare_snapshot_fingerprints(*_both_baselines(spark, folder))


def baseline_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    _, original, restored = _both_baselines(spark, folder)
    return snapshot.baseline_row_diff(original, restored)


def snapshot_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.snapshot_baseline_job(spark, _ms(spark, folder), _columns(spark, folder),
                                      new_work_path(spark, "snapshot-original"))


def snapshot_compare_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = _columns(spark, folder)
    original_path = new_work_path(spark, "snapshot-original")
    restored_path = new_work_path(spark, "snapshot-restored")
    jobs.snapshot_baseline_job(spark, _ms(spark, folder), cols, original_path)
    jobs.snapshot_baseline_job(spark, _ms(spark, folder, "restored"), cols, restored_path)
    return jobs.snapshot_compare_job(spark, cols, original_path, restored_path)


# Log versus table

def decode_status_log(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.decode_status_log(_log(spark, folder))


def status_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.status_log_rejects(_log(spark, folder))


def log_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    return log_loss.log_losses(_log(spark, folder))


def extract_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.extract_metrics(_log(spark, folder))


def filter_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.filter_metrics(metrics.extract_metrics(_log(spark, folder)))


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.latest_reported(_log(spark, folder))


def row_counts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    latest = materialize(jobs.latest_reported(_log(spark, folder)))
    return metrics.row_counts_as_of(latest, _lake(spark, folder))


def catalog_partition_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_partition_metrics(_ms(spark, folder))


def compare_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    latest = materialize(jobs.latest_reported(_log(spark, folder)))
    return metrics.compare_row_counts(latest, metrics.row_counts_as_of(latest, _lake(spark, folder)))


def compare_partition_metrics(spark: SparkSession, folder: str) -> DataFrame:
    latest = jobs.latest_reported(_log(spark, folder))
    return metrics.compare_partition_metrics(latest, catalog.catalog_partition_metrics(_ms(spark, folder)))


def tables_without_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.tables_without_metrics(_inventory(spark, folder),
                                          metrics.extract_metrics(_log(spark, folder), collapse=False))


def log_table_check(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.log_table_check(spark, _ms(spark, folder), _log(spark, folder), _lake(spark, folder),
                                rejects_path=new_work_path(spark, "status-log-rejects"))


def log_difference_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.log_difference_job(_ms(spark, folder), _log(spark, folder), _lake(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.reconciliation_summary(_ms(spark, folder), _listing(spark, folder), _log(spark, folder),
                                       _lake(spark, folder))


def mismatch_summary_by_database(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.mismatch_summary_by_database(jobs.table_statuses(
        _ms(spark, folder), _listing(spark, folder), _log(spark, folder), _lake(spark, folder)))


def latest_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_path(spark, "latest-metrics-stream")
    folds.latest_metrics_stream(spark, folder, f"{out}/checkpoint", out, file_glob="status_log.parquet")
    return folds.read_latest_state(spark, out)


# Latency

def step_latency(spark: SparkSession, folder: str) -> DataFrame:
    return latency.step_latency(_log(spark, folder))


def last_latency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return latency.last_latency_ranking(latency.step_latency(_log(spark, folder), collapse=False))


def last_latency_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_path(spark, "last-latency-stream")
    folds.last_latency_stream(spark, folder, f"{out}/checkpoint", out, file_glob="status_log.parquet")
    return folds.read_latest_state(spark, out)


def read_latency_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _samples(spark, folder)


def latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return latency.latency_stats(_samples(spark, folder))


def slowest_tables(spark: SparkSession, folder: str) -> DataFrame:
    return latency.slowest_tables(latency.latency_stats(_samples(spark, folder)), 40)


def latency_report(spark: SparkSession, folder: str) -> DataFrame:
    return latency.latency_report(_samples(spark, folder), 40)


def latency_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    return latency_shifts.latency_shifts(_samples(spark, folder))


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return latency.approx_latency_percentiles(_samples(spark, folder))


def latency_samples_from_log(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_path(spark, "latency-export")
    write_artifact(latency.latency_samples_from_log(_log(spark, folder)), path, "latency_samples")
    return read_artifact(spark, path, "latency_samples")


# Further catalog health checks

def partition_location_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.partition_location_outliers(_ms(spark, folder))


def location_text_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.location_text_conflicts(_ms(spark, folder))


def unseen_data_report(spark: SparkSession, folder: str) -> DataFrame:
    return storage.unseen_data(_ms(spark, folder), _listing(spark, folder))


# Loads

def load_health_report(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_health(_log(spark, folder))


def last_consistent_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return loads.last_consistent_loads(metrics.extract_metrics(_log(spark, folder), collapse=False), _lake(spark, folder))


# After a restore

def live_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.live_snapshot_job(spark, live_relations(spark, folder), new_work_path(spark, "live-snapshot"), BACKUP_TIME_S)


def restore_difference_job(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.restore_differences(_ms(spark, folder), _ms(spark, folder, "restored"), BACKUP_TIME_S)


def snapshot_difference_ranges(spark: SparkSession, folder: str) -> DataFrame:
    trees = [recovery.snapshot_tree(_ms(spark, folder, *side), BACKUP_TIME_S) for side in ([], ["restored"])]
    return recovery.difference_ranges(*trees)


def restore_catch_up_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.restore_catch_up_job(spark, _ms(spark, folder), _ms(spark, folder, "restored"), _listing(spark, folder))


def catalog_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.catalog_rebuild_job(spark, _listing(spark, folder), new_work_path(spark, "rebuilt-catalog"))


def recovery_acceptance_job(spark: SparkSession, folder: str) -> DataFrame:
    suites = {"storage": storage_catalog_check, "snapshot": snapshot_compare_job, "log": log_table_check}
    return jobs.recovery_acceptance_job(spark, {name: lambda run=run: run(spark, folder) for name, run in suites.items()},
                                        new_work_path(spark, "acceptance"))
