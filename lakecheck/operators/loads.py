"""What the status log says about loads: failing steps, and the last load that a table still confirms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.operators.metrics import METRIC_RECORDS_CTE, decoded_records
from lakecheck.session import materialize

DEFAULT_TIME_COLUMN = "dp_load_timestamp"
SECONDS_A_DAY = 86400


def step_attempts(raw: DataFrame) -> DataFrame:
    """One row per step of each different log value that names a pipeline.

    Values are told apart by their SHA-256, so that long messages are not shuffled
    for it; only failed steps keep their message.
    """
    rec = decoded_records(raw).where(F.col("_decodable") & F.col("_env.pipeline_name").isNotNull())
    steps = rec.select(F.sha2("value", 256).alias("value_id"), F.col("_env.pipeline_name").alias("pipeline_name"),
                       F.explode("_env.steps").alias("step_name", "step"))
    failed = F.coalesce(F.col("step.job_outcome") == "FAILED", F.lit(False))
    return steps.select("value_id", "pipeline_name", "step_name", F.col("step.end_ts").alias("end_ts"), failed.alias("failed"),
                        F.coalesce(F.col("step.job_outcome") == "SUCCESS", F.lit(False)).alias("succeeded"),
                        F.when(failed, F.col("step.job_exit_message")).alias("message")).dropDuplicates(["value_id", "step_name"])


def load_health(raw: DataFrame) -> DataFrame:
    """Per pipeline and step: attempts, failures since the last success and the last error line.

    A missing end time is earlier than any other. Among failures with one end time
    the message that sorts first counts.
    """
    key = ["pipeline_name", "step_name"]
    attempts = materialize(step_attempts(raw), "step-attempts")
    latest_first = F.struct(F.col("end_ts").isNull(), -F.col("end_ts"), F.col("message").isNull(), F.col("message").alias("text"))
    totals = attempts.groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("failed").alias("failed"),
        F.max(F.when(F.col("succeeded"), F.col("end_ts"))).alias("last_success_ts"),
        F.min(F.when(F.col("failed"), latest_first))["text"].alias("message"))
    since = (attempts.where("failed").join(totals.select(*key, "last_success_ts"), key)
             .where("last_success_ts is null or end_ts > last_success_ts")
             .groupBy(*key).agg(F.count(F.lit(1)).alias("since")))
    return totals.join(since, key, "left").select(
        *key, "attempts", "failed", "last_success_ts",
        F.coalesce("since", F.lit(0)).cast("long").alias("failures_since_success"),
        F.substring_index("message", "\n", -1).alias("last_error"))


def rows_up_to(moments: DataFrame, lake_rows: DataFrame, time_columns: tuple[str, ...]) -> DataFrame:
    """``moments`` (table, time_column, second) with ``n``, the table's rows whose time is not after that second.

    Rows are first counted per second on the map side. Running sums then go over the
    seconds of one day and over the days of one table, so no task holds a whole table.
    """
    at = F.unix_seconds("time")
    second = at + F.when(F.timestamp_seconds(at) < F.col("time"), 1).otherwise(0)
    times = F.explode(F.array(*[F.struct(F.lit(c).alias("time_column"), F.col(c).alias("time")) for c in time_columns]))
    seen = (lake_rows.select(F.lower("table_name").alias("table"), times.alias("x")).select("table", "x.*").where("time is not null")
            .groupBy("table", "time_column", second.alias("second")).agg(F.count(F.lit(1)).alias("n")))
    both = (seen.withColumn("asked", F.lit(False))
            .unionByName(moments.distinct().select("*", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")))
            .withColumn("day", F.floor(F.col("second") / SECONDS_A_DAY)))
    column = ["table", "time_column"]
    within = both.withColumn("today", F.sum("n").over(Window.partitionBy(*column, "day").orderBy("second")))
    days = (both.groupBy(*column, "day").agg(F.sum("n").alias("all_day"))
            .withColumn("before", F.sum("all_day").over(Window.partitionBy(*column).orderBy("day")) - F.col("all_day")))
    return (within.where("asked").join(days, [*column, "day"])
            .select(*column, "second", (F.col("today") + F.col("before")).alias("n")))


def last_consistent_loads(metrics: DataFrame, lake_rows: DataFrame,
                          time_columns: tuple[str, ...] = (DEFAULT_TIME_COLUMN, "event_ts")) -> DataFrame:
    """Per reported table: its latest load, and the latest whose row count the lake still confirms.

    ``later_loads`` counts the different event times after the confirmed one: what
    must be loaded again. A report names the time column that its count used; without
    one it is the load time, or all rows for a table that has none.
    """
    named = F.lower(F.nullif(F.col("timestamp_column"), F.lit("")))
    reports = materialize(metrics.where("schema is not null and table_name is not null").select(
        F.lower("fully_qualified_table_name").alias("table"), "event_time", "row_count", named.alias("named"),
        (F.floor(F.col("event_time") / 1000) + 1).cast("long").alias("second")).distinct(), "reports")
    has = [F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in time_columns]
    known = lake_rows.groupBy(F.lower("table_name").alias("table")).agg(F.count(F.lit(1)).alias("total"), *has)
    used = F.coalesce("named", F.when(F.col(f"has_{DEFAULT_TIME_COLUMN}"), F.lit(DEFAULT_TIME_COLUMN)))
    present = F.lit(False)
    for c in time_columns:
        present = present | ((F.col("time_column") == c.lower()) & F.col(f"has_{c}"))
    asked = materialize(reports.join(known, "table").withColumn("time_column", used)
                        .withColumn("present", F.coalesce(present, F.lit(False)))
                        .select("table", "event_time", "row_count", "second", "time_column", "present", "total"), "asked")
    counts = rows_up_to(asked.where("present").select("table", "time_column", "second"), lake_rows, time_columns)
    actual = F.when(F.col("time_column").isNull(), F.col("total")).when(F.col("present"), F.col("n"))
    confirmed = (asked.join(counts, ["table", "time_column", "second"], "left").where(F.col("row_count") == actual)
                 .groupBy("table").agg(F.max("event_time").alias("consistent_event_time")))
    return (reports.join(confirmed, "table", "left").groupBy(F.col("table").alias("fully_qualified_table_name")).agg(
        F.max("event_time").alias("latest_event_time"), F.max("consistent_event_time").alias("consistent_event_time"),
        F.countDistinct(F.when(F.col("consistent_event_time").isNull() | (F.col("event_time") > F.col("consistent_event_time")),
                               F.col("event_time"))).alias("later_loads")))


# Reference SQL (DuckDB) over the exported tables.
LOAD_HEALTH_SQL = """
WITH txt AS (SELECT try(decode(value)) AS t FROM (SELECT DISTINCT value FROM status_log)),
env AS (SELECT row_number() OVER () AS id, t FROM txt WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'),
names AS (SELECT id, t, t->>'pipeline_name' AS pipeline_name, unnest(json_keys(t, '$.steps')) AS step_name FROM env),
att AS (SELECT pipeline_name, step_name, s->>'job_outcome' AS outcome, s->>'job_exit_message' AS msg,
               TRY_CAST(json_extract(s, '$.end_ts') AS BIGINT) AS end_ts
        FROM (SELECT *, json_extract(t, '$.steps."' || step_name || '"') AS s FROM names) WHERE pipeline_name IS NOT NULL),
ok AS (SELECT pipeline_name, step_name, max(end_ts) FILTER (WHERE outcome = 'SUCCESS') AS last_success_ts
       FROM att GROUP BY ALL),
err AS (SELECT pipeline_name, step_name, string_split(msg, chr(10))[-1] AS last_error
        FROM att WHERE outcome = 'FAILED'
        QUALIFY row_number() OVER (PARTITION BY pipeline_name, step_name
                                   ORDER BY end_ts DESC NULLS LAST, msg NULLS LAST) = 1)
SELECT a.pipeline_name, a.step_name, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       ok.last_success_ts,
       count(*) FILTER (WHERE outcome = 'FAILED' AND (ok.last_success_ts IS NULL OR end_ts > ok.last_success_ts))
         AS failures_since_success, err.last_error
FROM att a JOIN ok USING (pipeline_name, step_name) LEFT JOIN err USING (pipeline_name, step_name)
GROUP BY ALL
"""

LAST_CONSISTENT_LOADS_SQL = METRIC_RECORDS_CTE + """,
r AS (SELECT DISTINCT lower(fully_qualified_table_name) AS t, event_time, row_count,
             lower(nullif(timestamp_column, '')) AS named
      FROM metrics WHERE fully_qualified_table_name IS NOT NULL),
has AS (SELECT lower(table_name) AS t, count(*) AS total, count(dp_load_timestamp) AS dp, count(event_ts) AS ev
        FROM lake_rows GROUP BY 1),
up AS (SELECT r.t, r.event_time,
              count(*) FILTER (WHERE l.dp_load_timestamp <= to_timestamp(floor(r.event_time / 1000) + 1)) AS dp,
              count(*) FILTER (WHERE l.event_ts <= to_timestamp(floor(r.event_time / 1000) + 1)) AS ev
       FROM (SELECT DISTINCT t, event_time FROM r) r JOIN lake_rows l ON lower(l.table_name) = r.t GROUP BY ALL),
c AS (SELECT r.t, max(r.event_time) AS consistent
      FROM r JOIN has USING (t) JOIN up USING (t, event_time)
      WHERE r.row_count = CASE WHEN named = 'dp_load_timestamp' OR (named IS NULL AND has.dp > 0)
                                 THEN CASE WHEN has.dp > 0 THEN up.dp END
                               WHEN named = 'event_ts' THEN CASE WHEN has.ev > 0 THEN up.ev END
                               WHEN named IS NULL THEN has.total END
      GROUP BY r.t)
SELECT r.t AS fully_qualified_table_name, max(r.event_time) AS latest_event_time, max(c.consistent) AS consistent_event_time,
       count(DISTINCT r.event_time) FILTER (WHERE c.consistent IS NULL OR r.event_time > c.consistent) AS later_loads
FROM r LEFT JOIN c USING (t) GROUP BY r.t
"""
