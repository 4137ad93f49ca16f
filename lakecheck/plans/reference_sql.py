"""DuckDB SQL that states what queries over an export return, by the query's name in ``over_export``."""

from lakecheck.operators import (batching, catalog, compare, inventory, latency, loads, log_differences, metrics, rebuild,
                                 recovery, repair, snapshot, storage)
from lakecheck.plans import jobs
from lakecheck.sources.metastore import READ_PARTITIONS_SQL

samples = latency.READ_LATENCY_SAMPLES_SQL
inv = inventory.TABLE_INVENTORY_SQL
staged = batching.ASSIGN_STAGES_SQL.format(batched=batching.BATCH_BY_PARTITION_COUNT_SQL.format(inventory=inv))
steps = ("SELECT partition, \"offset\", (msg->>'schema') || '.' || (msg->>'table_name') AS table_key, "
         "end_ts - start_ts AS latency_ms FROM m")
BY_QUERY = {
    "table_inventory": inv,
    "filter_tables": inv,
    "catalog_census": inventory.CATALOG_CENSUS_SQL,
    "shared_locations": inventory.SHARED_LOCATIONS_SQL,
    "orphan_catalog_rows": inventory.ORPHAN_CATALOG_ROWS_SQL,
    "batch_by_partition_count": batching.BATCH_BY_PARTITION_COUNT_SQL.format(inventory=inv),
    "batch_by_prefix": batching.BATCH_BY_PREFIX_SQL.format(inventory=inv),
    "batch_by_create_time": batching.BATCH_BY_CREATE_TIME_SQL.format(inventory=inv),
    "catalog_partitions_as_of": catalog.CATALOG_PARTITIONS_AS_OF_SQL,
    "catalog_partition_metrics": catalog.CATALOG_PARTITION_METRICS_SQL,
    "extract_partitions": storage.EXTRACT_PARTITIONS_SQL,
    "storage_baseline": storage.STORAGE_BASELINE_SQL,
    "discover_relations": snapshot.DISCOVER_RELATIONS_SQL,
    "read_latency_samples": samples,
    "latency_stats": latency.LATENCY_STATS_SQL.format(samples=samples),
    "objects_by_location": storage.OBJECTS_BY_LOCATION_SQL,
    "orphan_objects": storage.ORPHAN_OBJECTS_SQL,
    "changes_since_backup": storage.CHANGES_SINCE_BACKUP_SQL,
    "inventory_drift": inventory.INVENTORY_DRIFT_SQL,
    "compare_partition_counts": compare.COMPARE_PARTITION_COUNTS_SQL.format(
        baseline=storage.STORAGE_BASELINE_SQL),
    "compare_partition_fingerprints": compare.COMPARE_PARTITION_FINGERPRINTS_SQL.format(
        baseline=storage.STORAGE_BASELINE_SQL),
    "partition_diff": compare.PARTITION_DIFF_SQL.format(extracted=storage.EXTRACT_PARTITIONS_SQL),
    "extract_metrics": metrics.EXTRACT_METRICS_SQL,
    "latest_metrics": metrics.LATEST_METRICS_SQL,
    "step_latency": metrics.STEP_LATENCY_SQL,
    "row_counts_as_of": metrics.ROW_COUNTS_AS_OF_SQL,
    "compare_row_counts": metrics.COMPARE_ROW_COUNTS_SQL,
    "compare_partition_metrics": metrics.COMPARE_PARTITION_METRICS_SQL.format(
        catalog=catalog.CATALOG_PARTITION_METRICS_SQL),
    "tables_without_metrics": metrics.TABLES_WITHOUT_METRICS_SQL,
    "last_latency_ranking": metrics.METRIC_RECORDS_CTE + latency.LAST_LATENCY_RANKING_SQL.format(steps=steps),
    "latency_samples_from_log": metrics.METRIC_RECORDS_CTE + latency.LATENCY_SAMPLES_FROM_LOG_SQL,
    "slowest_tables": latency.SLOWEST_TABLES_SQL.format(
        stats=latency.LATENCY_STATS_SQL.format(samples=samples), k=40),
    "latency_report": latency.LATENCY_REPORT_SQL.format(samples=samples, k=40),
    "declared_layout_partitions": storage.DECLARED_LAYOUT_PARTITIONS_SQL,
    "repair_candidates": repair.REPAIR_CANDIDATES_SQL,
    "repair_add_partitions": storage.DECLARED_LAYOUT_CTE + repair.REPAIR_ADD_PARTITIONS_SQL,
    "repair_sync_partitions": storage.DECLARED_LAYOUT_CTE + repair.REPAIR_SYNC_PARTITIONS_SQL,
    "assign_stages": staged,
    "stage_summary": batching.STAGE_SUMMARY_SQL.format(staged=staged),
    "select_batch": batching.SELECT_BATCH_SQL.format(inventory=inv),
    "table_fingerprint_plain": snapshot.TABLE_FINGERPRINT_PLAIN_SQL,
    "table_fingerprint_record": snapshot.TABLE_FINGERPRINT_RECORD_SQL,
    "snapshot_baseline": snapshot.SNAPSHOT_BASELINE_SQL,
    "compare_snapshot_counts": snapshot.COMPARE_SNAPSHOT_COUNTS_SQL,
    "compare_snapshot_fingerprints": snapshot.COMPARE_SNAPSHOT_FINGERPRINTS_SQL,
    "baseline_row_diff": snapshot.BASELINE_ROW_DIFF_SQL,
    "fingerprint_columns": snapshot.FINGERPRINT_COLUMNS_SQL,
    "rows_as_of": snapshot.ROWS_AS_OF_SQL,
    "read_metastore": READ_PARTITIONS_SQL,
    "artifact_round_trip": storage.STORAGE_BASELINE_SQL,
    "storage_baseline_job": storage.STORAGE_BASELINE_SQL,
    "snapshot_baseline_job": snapshot.SNAPSHOT_BASELINE_SQL,
    "scope_to_manifest": batching.SCOPE_TO_MANIFEST_SQL.format(rows=storage.STORAGE_BASELINE_SQL,
                                                               manifest=inv),
    "partition_repair_job": storage.DECLARED_LAYOUT_CTE + repair.PARTITION_REPAIR_JOB_SQL,
    "repair_fixpoint": storage.DECLARED_LAYOUT_CTE + repair.REPAIR_FIXPOINT_SQL,
    "filter_metrics": metrics.EXTRACT_METRICS_SQL,
    "decode_status_log": metrics.DECODE_STATUS_LOG_SQL,
    "latest_metrics_stream": metrics.LATEST_METRICS_SQL,
    "last_latency_stream": metrics.METRIC_RECORDS_CTE + latency.LAST_LATENCY_RANKING_SQL.format(steps=steps),
    "location_text_conflicts": inventory.LOCATION_TEXT_CONFLICTS_SQL,
    "partition_location_outliers": inventory.PARTITION_LOCATION_OUTLIERS_SQL,
    **jobs.REFERENCE_SQL,
    "unseen_data_report": storage.UNSEEN_DATA_SQL,
    "load_health_report": loads.LOAD_HEALTH_SQL,
    "last_consistent_load_job": loads.LAST_CONSISTENT_LOADS_SQL,
    "restore_difference_job": recovery.RESTORE_DIFFERENCES_SQL,
    "log_difference_job": log_differences.LOG_DIFFERENCES_SQL,
    "catalog_rebuild_job": rebuild.REBUILT_TABLES_SQL,
    "restore_catch_up_job": recovery.RESTORE_CATCH_UP_SQL,
}
