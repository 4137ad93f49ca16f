"""Log versus table: decode the status log, keep the latest metric per table,
and check reported row and partition counts against the lake and catalog.

Decoding is JVM-side: UTF-8 validity, JSON-object tests and typed parsing all
use built-in expressions, and undecodable records become reject rows instead
of ending the run.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions import verdicts as V
from lakecheck.operators.inventory import parse_name_list
from lakecheck.schemas import ENVELOPE, METRIC, STEPS

METRIC_STEP = "post_create_table_metric"
METRIC_COLUMNS = ("partition", "offset", "catalog", "schema", "table_name", "fully_qualified_table_name",
                  "event_time", "timestamp_column", "row_count", "partition_count", "partition_fingerprint")


def _with_object(df: DataFrame, text: Column, fields: T.StructType, name: str) -> DataFrame:
    """``df`` with the text parsed as one JSON object with the given fields; NULL if it is anything else.

    The text is parsed as a value of an enclosing object, which must hold just that
    value and a mark after it: so nothing is left over behind the object. ``explode``
    keeps Spark from parsing again for each later use of the column.
    """
    around = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":{}}')), T.MapType(T.StringType(), fields), {"allowSingleQuotes": "false"})
    alone = F.transform(F.array(around), lambda m: F.when(F.array_sort(F.map_keys(m)) == F.array(F.lit("end"), F.lit("v")), m["v"]))
    return df.select("*", F.explode_outer(alone).alias(name))


def decoded_records(raw: DataFrame) -> DataFrame:
    """Every stored record with its text, a decodable flag and the envelope."""
    text = F.when(F.expr("is_valid_utf8(value)"), F.col("value").cast("string"))
    rec = raw.select("topic", "partition", "offset", F.col("timestamp").alias("log_time"), "value")
    return _with_object(rec, text, ENVELOPE, "_env").withColumn("_decodable", F.col("_env").isNotNull())


def collapse_copies(df: DataFrame) -> DataFrame:
    """Each stored record once. Applied after filtering and projection, so the
    shuffle carries result rows, not whole log values."""
    return df.dropDuplicates(["topic", "partition", "offset"]).drop("topic")


def decode_status_log(raw: DataFrame) -> DataFrame:
    """One row per decodable record: partition, offset, log time, run id and steps."""
    rec = decoded_records(raw).where(F.col("_decodable"))
    empty = F.create_map().cast(STEPS)
    return collapse_copies(rec.select("topic", "partition", "offset", "log_time",
                                      F.col("_env.run_id").alias("run_id"),
                                      F.coalesce(F.col("_env.steps"), empty).alias("steps")))


def _with_metric(rec: DataFrame) -> DataFrame:
    """``rec`` with the metric step ``_step`` and, where it succeeded, its parsed message ``_m``."""
    step = rec.withColumn("_step", F.col("_env.steps")[METRIC_STEP])
    return _with_object(step, F.when(F.col("_step.job_outcome") == "SUCCESS", F.col("_step.job_exit_message")), METRIC, "_m")


def _rejects(raw: DataFrame) -> DataFrame:
    rec = _with_metric(decoded_records(raw))
    reason = (F.when(~F.col("_decodable"), F.lit("undecodable_value"))
              .when((F.col("_step.job_outcome") == "SUCCESS") & F.col("_m").isNull(), F.lit("bad_metric")))
    return (rec.select("topic", "partition", "offset", reason.alias("reason"),
                       F.expr("make_valid_utf8(value)").alias("value_text"))
            .where(F.col("reason").isNotNull()))


def status_log_rejects(raw: DataFrame) -> DataFrame:
    """Records that cannot be decoded, or whose successful metric message is not JSON.

    ``value_text`` is the value as UTF-8 with invalid bytes replaced by U+FFFD.
    Works on a batch or a streaming log; on a stream the de-duplication state
    holds reject keys only.
    """
    return collapse_copies(_rejects(raw))


def metric_records(raw: DataFrame) -> DataFrame:
    """Records whose metric step succeeded with a JSON-object message: topic,
    partition, offset, the step's start and end, and the parsed message ``_m``.
    Stored copies are not collapsed here."""
    return (_with_metric(decoded_records(raw)).where(F.col("_m").isNotNull())
            .select("topic", "partition", "offset", F.col("_step.start_ts").alias("start_ts"),
                    F.col("_step.end_ts").alias("end_ts"), "_m"))


def _metric_fields(m: str = "_m") -> list[Column]:
    return [
        F.col(f"{m}.catalog").alias("catalog"),
        F.col(f"{m}.schema").alias("schema"),
        F.col(f"{m}.table_name").alias("table_name"),
        F.concat(F.col(f"{m}.schema"), F.lit("."), F.col(f"{m}.table_name")).alias("fully_qualified_table_name"),
        F.coalesce(F.col(f"{m}.event_time"), F.lit(0)).cast("long").alias("event_time"),
        F.col(f"{m}.timestamp_column").alias("timestamp_column"),
        F.coalesce(F.col(f"{m}.row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col(f"{m}.partition_count"), F.lit(0)).cast("long").alias("partition_count"),
        F.coalesce(F.col(f"{m}.partition_fingerprint"), F.lit("")).alias("partition_fingerprint"),
    ]


def extract_metrics(raw: DataFrame, collapse: bool = True) -> DataFrame:
    """Typed metrics; missing fields and JSON nulls get 0 or ''.

    ``collapse=False`` keeps stored copies (identical rows), which folds that
    pick one record per key do not need collapsed.
    """
    typed = metric_records(raw).select("topic", "partition", "offset", *_metric_fields())
    return collapse_copies(typed) if collapse else typed.drop("topic")


def now_ms() -> int:
    return int(time.time() * 1000)


def filter_metric_names(metrics: DataFrame, catalogs: str | list[str] | None = None, schema: str | None = None,
                        tables: str | list[str] | None = None) -> DataFrame:
    """Exact, case-sensitive filters on the names that a metric reports."""
    out = metrics
    cats = parse_name_list(catalogs)
    if cats:
        out = out.where(F.col("catalog").isin(cats))
    if schema is not None:
        out = out.where(F.col("schema") == F.lit(schema))
    names = parse_name_list(tables)
    if names:
        out = out.where(F.col("table_name").isin(names))
    return out


def filter_metrics(metrics: DataFrame, catalogs: str | list[str] | None = None, schema: str | None = None,
                   tables: str | list[str] | None = None, until_ms: int | None = None) -> DataFrame:
    """Exact, case-sensitive name filters and ``event_time <= until_ms`` (default: now)."""
    out = filter_metric_names(metrics, catalogs, schema, tables)
    cutoff = now_ms() if until_ms is None else int(until_ms)
    return out.where(F.col("event_time") <= F.lit(cutoff))


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Per schema.table: the greatest event_time; ties go to the lowest (partition, offset).

    ``max_by`` is a partial aggregate, so a hot table's messages are folded on
    the map side before the shuffle.
    """
    order = F.struct(F.col("event_time"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    rest = [c for c in METRIC_COLUMNS if c != "fully_qualified_table_name"]
    return (metrics.where(F.col("fully_qualified_table_name").isNotNull())
            .groupBy("fully_qualified_table_name")
            .agg(F.max_by(F.struct(*rest), order).alias("_m"))
            .select(*[F.col(f"_m.{c}").alias(c) if c != "fully_qualified_table_name" else F.col(c)
                      for c in METRIC_COLUMNS]))


def _second_after(event_time_ms: Column) -> Column:
    """The whole UTC second floor(ms / 1000) + 1, as a timestamp."""
    return F.timestamp_seconds(F.floor(event_time_ms / F.lit(1000)).cast("long") + 1)


# Largest number of reported tables whose cutoffs are broadcast to the lake scan
# (three short columns each, well under the broadcast limit).
MAX_BROADCAST_TABLES = 1_000_000


def row_counts_as_of(latest: DataFrame, lake_rows: DataFrame,
                     time_columns: tuple[str, ...] = ("dp_load_timestamp", "event_ts"),
                     max_broadcast_tables: int = MAX_BROADCAST_TABLES) -> DataFrame:
    """Actual rows of each reported table up to its metric's time.

    ``lake_rows`` is one long table of all lake tables (``table_name`` is
    schema.table). The column counted is the metric's ``timestamp_column``,
    else ``dp_load_timestamp`` when the table has it, else none (all rows). A
    table "has" a column when any of its rows has it non-NULL. Counting is one
    scan with map-side partial counts per table. ``latest`` is read twice (its
    size, then the plan), so pass it materialized.
    """
    m = latest.select("fully_qualified_table_name", "event_time", "timestamp_column",
                      F.lower("fully_qualified_table_name").alias("_lt"),
                      _second_after(F.col("event_time")).alias("_cut"))
    lake = lake_rows.select(F.lower("table_name").alias("_lt"), *time_columns)
    aggs = [F.count(F.lit(1)).alias("_all")]
    for c in time_columns:
        aggs.append(F.max(F.col(c).isNotNull()).alias(f"_has_{c}"))
        aggs.append(F.count_if(F.col(c) <= F.col("_cut")).alias(f"_n_{c}"))
    side = m.select("_lt", "fully_qualified_table_name", "_cut")
    if side.count() <= max_broadcast_tables:
        # One row per reported table: broadcast, so the lake rows are counted
        # where they are read and only per-task partial counts are shuffled.
        side = F.broadcast(side)
    # Beyond the bound a shuffle join; AQE splits a hot table's partitions.
    counted = lake.join(side, "_lt").groupBy("fully_qualified_table_name").agg(*aggs)
    j = m.join(counted, "fully_qualified_table_name", "left")
    named = F.lower(F.col("timestamp_column"))
    use_named = F.col("timestamp_column").isNotNull() & (F.col("timestamp_column") != "")
    default = "dp_load_timestamp"
    used = (F.when(use_named, F.col("timestamp_column"))
            .when(F.coalesce(F.col(f"_has_{default}"), F.lit(False)), F.lit(default)))
    count_named = F.lit(None).cast("long")
    for c in reversed(time_columns):
        count_named = F.when((named == c.lower()) & F.col(f"_has_{c}"), F.col(f"_n_{c}")).otherwise(count_named)
    actual = (F.when(F.col("_all").isNull(), F.lit(None).cast("long"))
              .when(use_named, count_named)
              .when(F.col(f"_has_{default}"), F.col(f"_n_{default}"))
              .otherwise(F.col("_all")))
    return j.select("fully_qualified_table_name", "event_time", used.alias("time_column_used"),
                    actual.cast("long").alias("actual_count"))


def compare_row_counts(latest: DataFrame, counts: DataFrame) -> DataFrame:
    """Per latest metric: reported row count against the actual count then."""
    j = latest.select("fully_qualified_table_name", "row_count").join(
        counts.select("fully_qualified_table_name", "actual_count"), "fully_qualified_table_name", "left")
    status = (F.when(F.col("actual_count").isNull(), F.lit(V.MISSING_TABLE))
              .when(F.col("row_count") == F.col("actual_count"), F.lit(V.MATCH))
              .otherwise(F.lit(V.COUNT_MISMATCH)))
    return j.select("fully_qualified_table_name", F.col("row_count").alias("expected"),
                    F.col("actual_count").alias("actual"), status.alias("status")
                    ).withColumn("passed", V.passed(F.col("status")))


def compare_partition_metrics(latest: DataFrame, catalog_metrics: DataFrame) -> DataFrame:
    """Per latest metric: partition count, then id-ordered fingerprint, against the catalog."""
    cat = catalog_metrics.select(F.col("database_name").alias("_db"), F.col("table_name").alias("_tb"),
                                 F.col("partition_count").alias("_n"), F.col("fingerprint").alias("_fp"),
                                 F.lit(True).alias("_known"))
    m = latest.select("fully_qualified_table_name", "partition_count", "partition_fingerprint",
                      F.lower("schema").alias("_db"), F.lower("table_name").alias("_tb"))
    j = m.join(cat, ["_db", "_tb"], "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    actual_n = F.when(known, F.col("_n")).otherwise(F.lit(-1)).cast("long")
    actual_fp = F.when(known, F.col("_fp")).otherwise(F.lit(""))
    status = (F.when(~known, F.lit(V.MISSING_TABLE))
              .when(F.col("partition_count") != actual_n, F.lit(V.COUNT_MISMATCH))
              .when(F.col("partition_fingerprint") != actual_fp, F.lit(V.FINGERPRINT_MISMATCH))
              .otherwise(F.lit(V.MATCH)))
    return j.select("fully_qualified_table_name", F.col("partition_count").alias("expected_count"),
                    actual_n.alias("actual_count"),
                    F.col("partition_fingerprint").alias("expected_fingerprint"),
                    actual_fp.alias("actual_fingerprint"), status.alias("status")
                    ).withColumn("passed", V.passed(F.col("status")))


def tables_without_metrics(inventory: DataFrame, metrics: DataFrame) -> DataFrame:
    """Inventory tables (views aside) that no successful metric covers."""
    covered = metrics.select(F.lower("schema").alias("_db"), F.lower("table_name").alias("_tb")).distinct()
    inv = (inventory.where(F.coalesce(F.col("table_type") != "VIRTUAL_VIEW", F.lit(True)))
           .withColumn("_db", F.lower("database_name")).withColumn("_tb", F.lower("table_name")))
    return inv.join(covered, ["_db", "_tb"], "left_anti").select("fully_qualified_table_name", "table_type")


def log_table_verdicts(row_checks: DataFrame, partition_checks: DataFrame) -> DataFrame:
    """Three rows per table: row_count, partition_count and partition_fingerprint.

    Fingerprints are only compared where the partition counts agree.
    """
    rows = row_checks.select("fully_qualified_table_name", F.lit("row_count").alias("check"),
                             F.col("expected").cast("string").alias("expected"),
                             F.col("actual").cast("string").alias("actual"), "status", "passed")
    st = F.col("status")
    count_status = F.when(st == V.FINGERPRINT_MISMATCH, F.lit(V.MATCH)).otherwise(st)
    fp_status = F.when(st == V.COUNT_MISMATCH, F.lit(V.SKIPPED)).otherwise(st)
    pc = partition_checks.select("fully_qualified_table_name", F.lit("partition_count").alias("check"),
                                 F.col("expected_count").cast("string").alias("expected"),
                                 F.col("actual_count").cast("string").alias("actual"),
                                 count_status.alias("status")).withColumn("passed", V.passed(F.col("status")))
    pf = partition_checks.select("fully_qualified_table_name", F.lit("partition_fingerprint").alias("check"),
                                 F.col("expected_fingerprint").alias("expected"),
                                 F.col("actual_fingerprint").alias("actual"),
                                 fp_status.alias("status")).withColumn("passed", V.passed(F.col("status")))
    return rows.unionByName(pc).unionByName(pf)


# Reference SQL (DuckDB): metric records of the status log, each stored record once.
METRIC_RECORDS_CTE = """
WITH rec AS (SELECT DISTINCT topic, partition, "offset", value FROM status_log),
txt AS (SELECT partition, "offset", try(decode(value)) AS t FROM rec),
env AS (SELECT partition, "offset", t FROM txt
        WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'),
step AS (SELECT partition, "offset", json_extract(t, '$.steps.post_create_table_metric') AS s FROM env),
ok AS (SELECT partition, "offset", s->>'job_exit_message' AS msg,
              TRY_CAST(json_extract(s, '$.start_ts') AS BIGINT) AS start_ts,
              TRY_CAST(json_extract(s, '$.end_ts') AS BIGINT) AS end_ts
       FROM step WHERE s->>'job_outcome' = 'SUCCESS'),
m AS (SELECT partition, "offset", start_ts, end_ts, msg FROM ok
      WHERE msg IS NOT NULL AND json_valid(msg) AND json_type(msg) = 'OBJECT'),
metrics AS (
  SELECT partition, "offset", msg->>'catalog' AS catalog, msg->>'schema' AS schema,
         msg->>'table_name' AS table_name, (msg->>'schema') || '.' || (msg->>'table_name') AS fully_qualified_table_name,
         coalesce(TRY_CAST(json_extract(msg, '$.event_time') AS BIGINT), 0) AS event_time,
         msg->>'timestamp_column' AS timestamp_column,
         coalesce(TRY_CAST(json_extract(msg, '$.row_count') AS BIGINT), 0) AS row_count,
         coalesce(TRY_CAST(json_extract(msg, '$.partition_count') AS BIGINT), 0) AS partition_count,
         coalesce(msg->>'partition_fingerprint', '') AS partition_fingerprint,
         start_ts, end_ts
  FROM m)
"""

EXTRACT_METRICS_SQL = METRIC_RECORDS_CTE + """
SELECT partition, "offset", catalog, schema, table_name, fully_qualified_table_name, event_time,
       timestamp_column, row_count, partition_count, partition_fingerprint
FROM metrics
"""

LATEST_METRICS_SQL = METRIC_RECORDS_CTE + """
SELECT partition, "offset", catalog, schema, table_name, fully_qualified_table_name, event_time,
       timestamp_column, row_count, partition_count, partition_fingerprint
FROM (SELECT *, row_number() OVER (PARTITION BY fully_qualified_table_name
                                   ORDER BY event_time DESC, partition, "offset") AS rn
      FROM metrics WHERE fully_qualified_table_name IS NOT NULL)
WHERE rn = 1
"""

STEP_LATENCY_SQL = METRIC_RECORDS_CTE + """
SELECT partition, "offset", (msg->>'schema') || '.' || (msg->>'table_name') AS table_key, start_ts, end_ts,
       end_ts - start_ts AS latency_ms
FROM m
"""

_LATEST_CTE = """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fully_qualified_table_name
                                              ORDER BY event_time DESC, partition, "offset") AS rn
                 FROM metrics WHERE fully_qualified_table_name IS NOT NULL)
  WHERE rn = 1)
"""

_ROW_COUNTS_CTE = _LATEST_CTE + """,
cnt AS (
  SELECT l.fully_qualified_table_name, count(*) AS n_all,
         bool_or(r.dp_load_timestamp IS NOT NULL) AS has_dp, bool_or(r.event_ts IS NOT NULL) AS has_ev,
         count(*) FILTER (WHERE r.dp_load_timestamp <= to_timestamp(floor(l.event_time / 1000) + 1)) AS n_dp,
         count(*) FILTER (WHERE r.event_ts <= to_timestamp(floor(l.event_time / 1000) + 1)) AS n_ev
  FROM latest l JOIN lake_rows r ON lower(r.table_name) = lower(l.fully_qualified_table_name)
  GROUP BY l.fully_qualified_table_name),
counts AS (
  SELECT l.fully_qualified_table_name, l.event_time,
         CASE WHEN coalesce(l.timestamp_column, '') <> '' THEN l.timestamp_column
              WHEN c.has_dp THEN 'dp_load_timestamp' END AS time_column_used,
         CAST(CASE WHEN c.fully_qualified_table_name IS NULL THEN NULL
                   WHEN coalesce(l.timestamp_column, '') <> '' THEN
                     CASE WHEN lower(l.timestamp_column) = 'dp_load_timestamp' AND c.has_dp THEN c.n_dp
                          WHEN lower(l.timestamp_column) = 'event_ts' AND c.has_ev THEN c.n_ev END
                   WHEN c.has_dp THEN c.n_dp ELSE c.n_all END AS BIGINT) AS actual_count
  FROM latest l LEFT JOIN cnt c ON c.fully_qualified_table_name = l.fully_qualified_table_name)
"""

ROW_COUNTS_AS_OF_SQL = METRIC_RECORDS_CTE + _ROW_COUNTS_CTE + """
SELECT * FROM counts
"""

COMPARE_ROW_COUNTS_SQL = METRIC_RECORDS_CTE + _ROW_COUNTS_CTE + """
SELECT l.fully_qualified_table_name, l.row_count AS expected, c.actual_count AS actual,
       CASE WHEN c.actual_count IS NULL THEN 'MISSING_TABLE' WHEN l.row_count = c.actual_count THEN 'MATCH'
            ELSE 'COUNT_MISMATCH' END AS status,
       coalesce(l.row_count = c.actual_count, false) AS passed
FROM latest l LEFT JOIN counts c ON c.fully_qualified_table_name = l.fully_qualified_table_name
"""

COMPARE_PARTITION_METRICS_SQL = METRIC_RECORDS_CTE + _LATEST_CTE + """,
cat AS ({catalog}),
j AS (
  SELECT l.fully_qualified_table_name, l.partition_count AS expected_count,
         CAST(coalesce(c.partition_count, -1) AS BIGINT) AS actual_count,
         l.partition_fingerprint AS expected_fingerprint, coalesce(c.fingerprint, '') AS actual_fingerprint,
         c.table_name IS NOT NULL AS known
  FROM latest l LEFT JOIN cat c ON c.database_name = lower(l.schema) AND c.table_name = lower(l.table_name))
SELECT fully_qualified_table_name, expected_count, actual_count, expected_fingerprint, actual_fingerprint,
       CASE WHEN NOT known THEN 'MISSING_TABLE' WHEN expected_count <> actual_count THEN 'COUNT_MISMATCH'
            WHEN expected_fingerprint <> actual_fingerprint THEN 'FINGERPRINT_MISMATCH' ELSE 'MATCH' END AS status,
       known AND expected_count = actual_count AND expected_fingerprint = actual_fingerprint AS passed
FROM j
"""

TABLES_WITHOUT_METRICS_SQL = METRIC_RECORDS_CTE + """
SELECT d.NAME || '.' || t.TBL_NAME AS fully_qualified_table_name, t.TBL_TYPE AS table_type
FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds s ON s.SD_ID = t.SD_ID
WHERE t.TBL_TYPE IS DISTINCT FROM 'VIRTUAL_VIEW'
  AND NOT EXISTS (SELECT 1 FROM metrics m
                  WHERE lower(m.schema) = lower(d.NAME) AND lower(m.table_name) = lower(t.TBL_NAME))
"""

DECODE_STATUS_LOG_SQL = """
WITH rec AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM status_log),
txt AS (SELECT partition, "offset", timestamp, try(decode(value)) AS t FROM rec),
env AS (SELECT * FROM txt WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT')
SELECT partition, "offset", timestamp AS log_time, t->>'run_id' AS run_id,
       coalesce(TRY_CAST(json_extract(t, '$.steps') AS MAP(VARCHAR, STRUCT(job_outcome VARCHAR,
                         job_exit_message VARCHAR, start_ts BIGINT, end_ts BIGINT))), MAP {}) AS steps
FROM env
"""
