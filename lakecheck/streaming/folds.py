"""Keyed folds of the status log as Structured Streaming queries.

State is one row per table (Spark's state store, checkpointed), kept without
a watermark because a late message must still lose to a newer one rather than
be dropped. Each micro-batch writes the complete state to its own folder under
the output path, so a restart from the checkpoint neither loses nor repeats
records, and readers pick the latest committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import batching, latency, metrics
from lakecheck.sources.status_log import read_status_log_stream


def _state_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{out_path}/state/batch_id={batch_id}/attempt={attempt}")
        # Only a state that was written as a whole is listed, and only listed ones are read.
        (batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").coalesce(1)
         .write.mode("append").parquet(f"{out_path}/commits"))
    return write


def read_latest_state(spark: SparkSession, out_path: str) -> DataFrame:
    """The complete state written by the newest committed micro-batch."""
    last = spark.read.parquet(f"{out_path}/commits").agg(F.max(F.struct("batch_id", "attempt")).alias("_k")).first()["_k"]
    return spark.read.parquet(f"{out_path}/state/batch_id={last['batch_id']}/attempt={last['attempt']}")


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def latest_metrics_stream(spark: SparkSession, source, checkpoint_path: str, out_path: str,
                          catalogs=None, schema=None, tables=None, until_ms: int | None = None,
                          manifest: DataFrame | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None, wait: bool = True,
                          file_glob: str | None = None):
    """Maintain the latest successful metric per schema.table as records arrive.

    ``until_ms`` is optional here (no cutoff by default). Undecodable records go
    to ``out_path/rejects`` (a file sink, exactly once). Returns the two
    streaming queries (state, rejects).
    """
    stream = read_status_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                                    file_glob=file_glob)
    m = metrics.extract_metrics(stream, collapse=False)
    m = metrics.filter_metric_names(m, catalogs, schema, tables)
    if until_ms is not None:
        m = m.where(F.col("event_time") <= F.lit(until_ms))
    if manifest is not None:
        m = batching.scope_to_manifest(m, manifest)
    folded = metrics.latest_metrics(m)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    state_q = (folded.writeStream.outputMode("complete").foreachBatch(_state_writer(out_path))
               .option("checkpointLocation", f"{checkpoint_path}/state").trigger(**trigger).start())
    rejects = metrics.status_log_rejects(stream)
    rejects_q = (rejects.writeStream.outputMode("append").format("parquet")
                 .option("path", f"{out_path}/rejects")
                 .option("checkpointLocation", f"{checkpoint_path}/rejects").trigger(**trigger).start())
    _run(state_q, wait)
    _run(rejects_q, wait)
    return state_q, rejects_q


def last_latency_stream(spark: SparkSession, source, checkpoint_path: str, out_path: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        wait: bool = True, file_glob: str | None = None):
    """Maintain the last consumed metric-step latency per table as records arrive."""
    stream = read_status_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                                    file_glob=file_glob)
    steps = latency.step_latency(stream, collapse=False)
    last = steps.groupBy("table_key").agg(
        F.max_by("latency_ms", F.struct("partition", "offset")).alias("_ms"))
    folded = last.select("table_key", (F.col("_ms") / F.lit(1000.0)).alias("latency_sec"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q = (folded.writeStream.outputMode("complete").foreachBatch(_state_writer(out_path))
         .option("checkpointLocation", f"{checkpoint_path}/state").trigger(**trigger).start())
    return _run(q, wait)
