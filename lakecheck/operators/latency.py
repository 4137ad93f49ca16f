"""Latency of the metric step: from the status log or from the text export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.operators.metrics import collapse_copies, metric_records

# The three periods of the latency analysis (strict bounds, epoch ms):
# before the engine upgrade, after it, and after further parallelisation.
PERIODS = (
    ("A", None, 1758963600000),
    ("B", 1759136400000, 1759568437000),
    ("C", 1759568437000, None),
)

INTEGER_TEXT = r"^-?[0-9]+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_latency_samples(samples: DataFrame) -> DataFrame:
    """Typed samples: rows whose trimmed latency and timestamp are 64-bit integers.

    Empty, NULL, 'NaN' and '1.5E3'-style values drop out; repeats stay.
    """
    lat, ts = _strip(F.col("latency")), _strip(F.col("timestamp"))
    ok = lat.rlike(INTEGER_TEXT) & ts.rlike(INTEGER_TEXT)
    typed = samples.where(ok).select("table_name", lat.try_cast("bigint").alias("latency_ms"),
                                     ts.try_cast("bigint").alias("timestamp_ms"))
    return typed.where(F.col("latency_ms").isNotNull() & F.col("timestamp_ms").isNotNull())


READ_LATENCY_SAMPLES_SQL = """
SELECT table_name, CAST(trim(latency) AS BIGINT) AS latency_ms, CAST(trim(timestamp) AS BIGINT) AS timestamp_ms
FROM latency_samples
WHERE regexp_matches(trim(latency), '^-?[0-9]+$') AND regexp_matches(trim(timestamp), '^-?[0-9]+$')
  AND TRY_CAST(trim(latency) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(timestamp) AS BIGINT) IS NOT NULL
"""


def _period(df: DataFrame, after_ms: int | None, before_ms: int | None) -> DataFrame:
    if after_ms is not None:
        df = df.where(F.col("timestamp_ms") > F.lit(int(after_ms)))
    if before_ms is not None:
        df = df.where(F.col("timestamp_ms") < F.lit(int(before_ms)))
    return df


def _stats_aggs() -> list[Column]:
    return [F.min("latency_ms").alias("_min"), F.avg("latency_ms").alias("_avg"),
            F.max("latency_ms").alias("_max")]


def _stats_columns() -> list[Column]:
    min_s = F.expr("_min div 1000")
    max_s = F.expr("_max div 1000")
    avg_s = F.col("_avg") / F.lit(1000.0)
    return [min_s.cast("long").alias("min_latency_sec"), avg_s.alias("avg_latency_sec"),
            max_s.cast("long").alias("max_latency_sec"),
            F.expr("(_min div 1000) div 60").cast("long").alias("min_latency_min"),
            (avg_s / F.lit(60.0)).alias("avg_latency_min"),
            F.expr("(_max div 1000) div 60").cast("long").alias("max_latency_min"),
            F.col("_max").cast("long").alias("max_latency_ms")]


def latency_stats(samples: DataFrame, after_ms: int | None = None, before_ms: int | None = None) -> DataFrame:
    """Per table within ``after_ms < timestamp_ms < before_ms``: min, average and
    max latency in seconds and minutes (min and max truncate, the average does not)."""
    return (_period(samples, after_ms, before_ms).groupBy("table_name").agg(*_stats_aggs())
            .select("table_name", *_stats_columns()))


LATENCY_STATS_SQL = """
SELECT table_name,
       CAST(trunc(min(latency_ms) / 1000) AS BIGINT) AS min_latency_sec,
       avg(latency_ms) / 1000.0 AS avg_latency_sec,
       CAST(trunc(max(latency_ms) / 1000) AS BIGINT) AS max_latency_sec,
       CAST(trunc(trunc(min(latency_ms) / 1000) / 60) AS BIGINT) AS min_latency_min,
       avg(latency_ms) / 1000.0 / 60.0 AS avg_latency_min,
       CAST(trunc(trunc(max(latency_ms) / 1000) / 60) AS BIGINT) AS max_latency_min,
       max(latency_ms) AS max_latency_ms
FROM ({samples}) s
GROUP BY table_name
"""


def slowest_tables(stats: DataFrame, k: int = 40) -> DataFrame:
    """The k tables with the largest maximum latency (ms), ties by name, ranked 1..k.

    The top-k is taken first (``TakeOrderedAndProject``); only k rows are ranked.
    """
    top = stats.orderBy(F.desc("max_latency_ms"), F.asc_nulls_last("table_name")).limit(int(k))
    w = Window.orderBy(F.desc("max_latency_ms"), F.asc_nulls_last("table_name"))
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def latency_report(samples: DataFrame, k: int = 40) -> DataFrame:
    """Top k slowest tables in each fixed period, from one scan and one aggregation."""
    period = F.lit(None).cast("string")
    for name, after, before in reversed(PERIODS):
        cond = F.lit(True)
        if after is not None:
            cond = cond & (F.col("timestamp_ms") > F.lit(after))
        if before is not None:
            cond = cond & (F.col("timestamp_ms") < F.lit(before))
        period = F.when(cond, F.lit(name)).otherwise(period)
    per = (samples.withColumn("period", period).where(F.col("period").isNotNull())
           .groupBy("period", "table_name").agg(*_stats_aggs())
           .select("period", "table_name", *_stats_columns()))
    w = Window.partitionBy("period").orderBy(F.desc("max_latency_ms"), F.asc_nulls_last("table_name"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= int(k))
    return ranked.select("period", "rank", "table_name", "min_latency_sec", "avg_latency_sec",
                         "max_latency_sec", "min_latency_min", "avg_latency_min", "max_latency_min",
                         "max_latency_ms")


def approx_latency_percentiles(samples: DataFrame, after_ms: int | None = None,
                               before_ms: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 per table from mergeable quantile sketches."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (_period(samples, after_ms, before_ms).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("table_name", F.col("samples").cast("long"),
                    F.col("_q")[0].cast("long").alias("p50_ms"), F.col("_q")[1].cast("long").alias("p95_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def step_latency(raw: DataFrame, collapse: bool = True) -> DataFrame:
    """Duration of each successful metric step, keyed schema.table (case kept)."""
    rec = metric_records(raw).select(
        "topic", "partition", "offset",
        F.concat(F.col("_m.schema"), F.lit("."), F.col("_m.table_name")).alias("table_key"),
        "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("latency_ms"))
    return collapse_copies(rec) if collapse else rec.drop("topic")


def last_latency_ranking(steps: DataFrame) -> DataFrame:
    """The last consumed latency per table (highest partition, offset), in seconds, slowest first.

    Stored copies need not be collapsed first: they are identical rows.
    """
    last = steps.groupBy("table_key").agg(
        F.max_by("latency_ms", F.struct("partition", "offset")).alias("_ms"))
    return (last.select("table_key", (F.col("_ms") / F.lit(1000.0)).alias("latency_sec"))
            .orderBy(F.desc_nulls_last("latency_sec")))


def latency_samples_from_log(raw: DataFrame) -> DataFrame:
    """The latency export built from the log: table name, latency and end time as text."""
    rec = metric_records(raw).where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    rows = rec.select("topic", "partition", "offset", F.col("_m.table_name").alias("table_name"),
                      (F.col("end_ts") - F.col("start_ts")).cast("string").alias("latency"),
                      F.col("end_ts").cast("string").alias("timestamp"))
    return collapse_copies(rows).select("table_name", "latency", "timestamp")


# Reference SQL (DuckDB) for the queries built on the status log's metric records.
# ``steps`` is a query with partition, offset, table_key and latency_ms.
LAST_LATENCY_RANKING_SQL = """
SELECT table_key, latency_ms / 1000.0 AS latency_sec
FROM (SELECT *, row_number() OVER (PARTITION BY table_key ORDER BY partition DESC, "offset" DESC) AS rn
      FROM ({steps}) s)
WHERE rn = 1
"""

# Follows the metric records of the log (``metrics.METRIC_RECORDS_CTE``).
LATENCY_SAMPLES_FROM_LOG_SQL = """
SELECT table_name, CAST(end_ts - start_ts AS VARCHAR) AS latency, CAST(end_ts AS VARCHAR) AS timestamp
FROM (SELECT msg->>'table_name' AS table_name, start_ts, end_ts FROM m)
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
"""

SLOWEST_TABLES_SQL = """
SELECT *, row_number() OVER (ORDER BY max_latency_ms DESC, table_name) AS rank
FROM ({stats}) s
ORDER BY rank LIMIT {k}
"""

LATENCY_REPORT_SQL = """
WITH samples AS ({samples}),
periods AS (
  SELECT CASE WHEN timestamp_ms < 1758963600000 THEN 'A'
              WHEN timestamp_ms > 1759136400000 AND timestamp_ms < 1759568437000 THEN 'B'
              WHEN timestamp_ms > 1759568437000 THEN 'C' END AS period, *
  FROM samples),
stats AS (
  SELECT period, table_name,
         CAST(trunc(min(latency_ms) / 1000) AS BIGINT) AS min_latency_sec,
         avg(latency_ms) / 1000.0 AS avg_latency_sec,
         CAST(trunc(max(latency_ms) / 1000) AS BIGINT) AS max_latency_sec,
         CAST(trunc(trunc(min(latency_ms) / 1000) / 60) AS BIGINT) AS min_latency_min,
         avg(latency_ms) / 1000.0 / 60.0 AS avg_latency_min,
         CAST(trunc(trunc(max(latency_ms) / 1000) / 60) AS BIGINT) AS max_latency_min,
         max(latency_ms) AS max_latency_ms
  FROM periods WHERE period IS NOT NULL GROUP BY period, table_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY max_latency_ms DESC, table_name) AS rank FROM stats)
SELECT period, rank, table_name, min_latency_sec, avg_latency_sec, max_latency_sec, min_latency_min,
       avg_latency_min, max_latency_min, max_latency_ms
FROM ranked WHERE rank <= {k}
"""
