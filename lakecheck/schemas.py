"""Declared schemas of the artifacts the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION_MANIFEST = T.StructType([
    T.StructField("fully_qualified_table_name", T.StringType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("table_type", T.StringType()),
    T.StructField("s3_location", T.StringType()),
    T.StructField("has_partitions", T.StringType()),
    T.StructField("partition_count", T.LongType()),
    T.StructField("last_create_time", T.LongType()),
    T.StructField("batch", T.LongType()),
    T.StructField("stage", T.LongType()),
])

STORAGE_BASELINE = T.StructType([
    T.StructField("fully_qualified_table_name", T.StringType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("has_partitions", T.StringType()),
    T.StructField("s3_location", T.StringType()),
    T.StructField("partition_count", T.LongType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

SNAPSHOT_BASELINE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

LATENCY_EXPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("latency", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

ARTIFACTS = {
    "manifest": LOCATION_MANIFEST,
    "storage_baseline": STORAGE_BASELINE,
    "snapshot_baseline": SNAPSHOT_BASELINE,
    "latency_samples": LATENCY_EXPORT,
}

STEP = T.StructType([
    T.StructField("job_outcome", T.StringType()),
    T.StructField("job_exit_message", T.StringType()),
    T.StructField("start_ts", T.LongType()),
    T.StructField("end_ts", T.LongType()),
])

STEPS = T.MapType(T.StringType(), STEP)

ENVELOPE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("steps", STEPS),
])

METRIC = T.StructType([
    T.StructField("catalog", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("timestamp_column", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("partition_count", T.LongType()),
    T.StructField("partition_fingerprint", T.StringType()),
])

STATUS_LOG_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
