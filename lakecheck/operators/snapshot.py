"""Snapshot versus snapshot: fingerprint every metastore relation as of a time.

Relations to fingerprint are found in the backing database's column catalog:
base tables in schema ``public`` with one of the id columns. Each relation is
its own Spark plan (relations have different shapes); their one-row results
are unioned. The number of relations is that of the metastore schema, not of
the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions import verdicts as V
from lakecheck.functions.hashing import bucketed_digest, ordered_digest
from lakecheck.sources.metastore import Metastore

ID_COLUMNS = ("PART_ID", "TBL_ID", "DB_ID", "CTLGS_ID", "SD_ID")
BINARY_TYPES = ("bytea", "varbinary")

# Column catalog type names and the Spark types used for relations without data.
CATALOG_TYPES = {
    "bigint": T.LongType(), "int8": T.LongType(), "integer": T.IntegerType(), "int": T.IntegerType(),
    "int4": T.IntegerType(), "smallint": T.ShortType(), "boolean": T.BooleanType(),
    "bytea": T.BinaryType(), "varbinary": T.BinaryType(), "double precision": T.DoubleType(),
    "double": T.DoubleType(), "real": T.FloatType(),
}


def discover_relations(columns: DataFrame) -> DataFrame:
    """Base tables in schema public with a PART_ID, TBL_ID, DB_ID, CTLGS_ID or SD_ID column."""
    return (columns.where((F.col("table_schema") == "public") & (F.col("table_type") == "BASE TABLE")
                          & F.col("column_name").isin(*ID_COLUMNS))
            .select("table_name").distinct())


DISCOVER_RELATIONS_SQL = """
SELECT DISTINCT table_name FROM info_columns
WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
  AND column_name IN ('PART_ID', 'TBL_ID', 'DB_ID', 'CTLGS_ID', 'SD_ID')
"""


def fingerprint_columns(columns: DataFrame) -> DataFrame:
    """Per discovered relation: lower-cased non-binary columns in ordinal order."""
    public = columns.where(F.col("table_schema") == "public").dropDuplicates(
        ["table_name", "column_name"])
    cols = (public.where(~F.lower(F.col("data_type")).isin(*BINARY_TYPES))
            .groupBy("table_name")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("ordinal_position",
                                                                    F.lower("column_name").alias("c")))),
                             lambda x: x["c"]).alias("columns")))
    return (discover_relations(columns).join(cols, "table_name", "left")
            .select("table_name", F.coalesce(F.col("columns"), F.array().cast("array<string>"))
                    .alias("columns")))


def relation_layouts(columns: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Column names and types of each discovered relation, in ordinal order.

    This is schema metadata (a few rows per relation), read once to build
    the per-relation plans.
    """
    rows = (columns.where(F.col("table_schema") == "public")
            .dropDuplicates(["table_name", "column_name"])
            .join(discover_relations(columns), "table_name", "left_semi")
            .select("table_name", "column_name", "data_type", "ordinal_position").collect())
    layouts: dict[str, list[tuple[int, str, str]]] = {}
    for r in rows:
        layouts.setdefault(r["table_name"], []).append((r["ordinal_position"], r["column_name"],
                                                        r["data_type"]))
    return {t: [(c, d) for _, c, d in sorted(v)] for t, v in layouts.items()}


def relation_data(spark: SparkSession, ms: Metastore, name: str,
                  layout: list[tuple[str, str]]) -> DataFrame:
    """The relation's rows; a relation the snapshot holds no data for is empty."""
    try:
        return ms.relation(name)
    except (ValueError, KeyError):
        schema = T.StructType([T.StructField(c, CATALOG_TYPES.get(d.lower(), T.StringType()))
                               for c, d in layout])
        return spark.createDataFrame([], schema)


def rows_as_of(relation: DataFrame, ms: Metastore, cutoff_s: int | None = None) -> DataFrame:
    """Rows whose parent object was created at or before the cutoff.

    Parent time, first rule that applies: PART_ID to PARTITIONS, TBL_ID to
    TBLS, SD_ID to PARTITIONS; otherwise no parent (rows kept, time NULL).
    Rows without a matching parent are dropped even without a cutoff.
    """
    cols = relation.columns
    if "PART_ID" in cols:
        parents = ms.partitions.select("PART_ID", F.col("CREATE_TIME").alias("parent_create_time"))
        out = relation.join(parents, "PART_ID")
    elif "TBL_ID" in cols:
        parents = ms.tbls.select("TBL_ID", F.col("CREATE_TIME").alias("parent_create_time"))
        out = relation.join(parents, "TBL_ID")
    elif "SD_ID" in cols:
        parents = ms.partitions.groupBy("SD_ID").agg(
            F.max("CREATE_TIME").alias("parent_create_time"))
        out = relation.join(parents, "SD_ID")
    else:
        return relation.withColumn("parent_create_time", F.lit(None).cast("long"))
    out = out.select(*cols, F.col("parent_create_time").cast("long"))
    if cutoff_s is not None:
        out = out.where(F.col("parent_create_time") <= F.lit(int(cutoff_s)))
    return out


def table_fingerprint(df: DataFrame, columns: list[str], style: str = "plain",
                      bucket_width: int = 2, time_column: str | None = None) -> DataFrame:
    """One row: count and content fingerprint of ``df`` over ``columns``, and
    the largest ``time_column`` value as ``timestamp`` (0 when none)."""
    if style == "bucketed":
        return bucketed_digest(df, columns, bucket_width, time_column)
    return ordered_digest(df, columns, style, time_column)


def _style_columns(layout: list[tuple[str, str]], style: str) -> list[str]:
    if style == "record":
        return [c for c, _ in layout]
    return [c.lower() for c, d in layout if d.lower() not in BINARY_TYPES]


def relation_fingerprints(spark: SparkSession, ms: Metastore, columns: DataFrame,
                          cutoff_s: int | None, style: str) -> list[tuple[str, DataFrame]]:
    """Per discovered relation: its rows as of the cutoff and their fingerprint row."""
    out = []
    for name, layout in sorted(relation_layouts(columns).items()):
        kept = rows_as_of(relation_data(spark, ms, name, layout), ms, cutoff_s)
        out.append((name, table_fingerprint(kept, _style_columns(layout, style), style,
                                            time_column="parent_create_time")))
    return out


def snapshot_baseline(spark: SparkSession, ms: Metastore, columns: DataFrame,
                      cutoff_s: int | None = 1759276800, style: str = "plain") -> DataFrame:
    """``(table_name, count, fingerprint, timestamp)`` for every discovered relation."""
    parts = [fp.select(F.lit(name).alias("table_name"), F.col("count").cast("long"),
                       "fingerprint", "timestamp")
             for name, fp in relation_fingerprints(spark, ms, columns, cutoff_s, style)]
    if not parts:
        return spark.createDataFrame([], "table_name string, count bigint, fingerprint string, timestamp bigint")
    return reduce(DataFrame.unionByName, parts)


def snapshot_counts(spark: SparkSession, ms: Metastore, columns: DataFrame, cutoff_s: int | None) -> DataFrame:
    """``(table_name, count)`` of every discovered relation, without reading its contents for a digest."""
    counts = [rows_as_of(relation_data(spark, ms, name, layout), ms, cutoff_s).agg(F.count(F.lit(1)).alias("count"))
              .select(F.lit(name).alias("table_name"), "count") for name, layout in sorted(relation_layouts(columns).items())]
    return reduce(DataFrame.unionByName, counts)


def live_snapshot(relations: dict[str, DataFrame], cutoff_s: int, partitions: str = "hms_partitions",
                  tables: str = "hms_tbls") -> DataFrame:
    """Count and content fingerprint of every relation that has an id column, as of a cutoff.

    A relation's first column of PART_ID, TBL_ID and SD_ID finds its parents, in the
    relations named ``partitions`` and ``tables``. A row stays once per parent that
    was created by the cutoff; without such a column all rows stay. The relations are
    those of one live database, so nothing stands for one that cannot be read.
    """
    parts = []
    for name, rows in sorted(relations.items()):
        if not set(ID_COLUMNS) & set(rows.columns):
            continue
        columns = [f.name for f in rows.schema.fields if not isinstance(f.dataType, T.BinaryType)]
        parents = {"PART_ID": partitions, "TBL_ID": tables, "SD_ID": partitions}
        rule = next((c for c in parents if c in rows.columns), None)
        time = F.lit(None).cast("long")
        if rule is not None:
            owners = relations[parents[rule]].where(F.col("CREATE_TIME") <= cutoff_s)
            rows = rows.join(owners.select(rule, F.col("CREATE_TIME").alias("parent created")), rule)
            time = F.col("parent created")
        found = table_fingerprint(rows.withColumn("parent created", time), columns, time_column="parent created")
        parts.append(found.select(F.lit(name).alias("table_name"), "count", "fingerprint", "timestamp"))
    if not parts:
        raise ValueError("the database has no relation with an id column")
    return reduce(DataFrame.unionByName, parts)


def compare_snapshot_counts(relations: DataFrame, baseline: DataFrame, recovered: DataFrame) -> DataFrame:
    """Per relation: row counts of the two snapshots; a missing entry counts as 0."""
    b = baseline.select("table_name", F.col("count").alias("_b"))
    r = recovered.select("table_name", F.col("count").alias("_r"))
    j = relations.select("table_name").join(b, "table_name", "left").join(r, "table_name", "left")
    e, a = F.coalesce(F.col("_b"), F.lit(0)), F.coalesce(F.col("_r"), F.lit(0))
    status = F.when(e == a, F.lit(V.MATCH)).otherwise(F.lit(V.COUNT_MISMATCH))
    return j.select("table_name", e.cast("string").alias("expected"), a.cast("string").alias("actual"),
                    status.alias("status")).withColumn("passed", V.passed(F.col("status")))


def compare_snapshot_fingerprints(relations: DataFrame, baseline: DataFrame,
                                  recovered: DataFrame) -> DataFrame:
    """Per relation: fingerprints, compared only when both are non-empty."""
    b = baseline.select("table_name", F.col("fingerprint").alias("_b"))
    r = recovered.select("table_name", F.col("fingerprint").alias("_r"))
    j = relations.select("table_name").join(b, "table_name", "left").join(r, "table_name", "left")
    e, a = F.coalesce(F.col("_b"), F.lit("")), F.coalesce(F.col("_r"), F.lit(""))
    status = (F.when((e == "") | (a == ""), F.lit(V.SKIPPED))
              .when(e == a, F.lit(V.MATCH)).otherwise(F.lit(V.FINGERPRINT_MISMATCH)))
    return j.select("table_name", e.alias("expected"), a.alias("actual"),
                    status.alias("status")).withColumn("passed", V.passed(F.col("status")))


def snapshot_verdicts(relations: DataFrame, baseline: DataFrame, recovered: DataFrame) -> DataFrame:
    counts = compare_snapshot_counts(relations, baseline, recovered).withColumn("check", F.lit("count"))
    fps = compare_snapshot_fingerprints(relations, baseline, recovered).withColumn(
        "check", F.lit("fingerprint"))
    cols = ["table_name", "check", "expected", "actual", "status", "passed"]
    return counts.select(*cols).unionByName(fps.select(*cols))


def baseline_row_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows occurring exactly once across both inputs (NULLs equal); a row
    repeated on one side vanishes."""
    cols = ["table_name", "count", "fingerprint", "timestamp"]
    both = left.select(*cols).unionByName(right.select(*cols))
    return both.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select(*cols)


# Reference SQL (DuckDB) over the exported relations.
#
# Columns of the metastore relations, in ordinal order, as the backing
# database's column catalog lists them; relations the export holds no data
# for (MV_BLOB, TABLE_PARAMS) are empty.
REFERENCE_LAYOUTS = {
    "DBS": ("DB_ID", "DESC", "DB_LOCATION_URI", "NAME", "OWNER_NAME", "OWNER_TYPE", "CTLG_NAME"),
    "PARTITIONS": ("PART_ID", "CREATE_TIME", "LAST_ACCESS_TIME", "PART_NAME", "SD_ID", "TBL_ID"),
    "PARTITION_KEYS": ("TBL_ID", "PKEY_COMMENT", "PKEY_NAME", "PKEY_TYPE", "INTEGER_IDX"),
    "SDS": ("SD_ID", "CD_ID", "INPUT_FORMAT", "IS_COMPRESSED", "LOCATION", "NUM_BUCKETS", "SERDE_ID"),
    "TBLS": ("TBL_ID", "CREATE_TIME", "DB_ID", "LAST_ACCESS_TIME", "OWNER", "RETENTION", "SD_ID", "TBL_NAME",
             "TBL_TYPE", "VIEW_EXPANDED_TEXT", "IS_REWRITE_ENABLED"),
}
REFERENCE_EMPTY = ("MV_BLOB", "TABLE_PARAMS")
# Export table of each relation per side, and the column that finds its parent.
REFERENCE_SOURCES = {
    "DBS": ({"original": "hms_dbs", "restored": "hms_dbs"}, None),
    "PARTITIONS": ({"original": "hms_partitions", "restored": "restored_partitions"}, "PART_ID"),
    "PARTITION_KEYS": ({"original": "hms_partition_keys", "restored": "hms_partition_keys"}, "TBL_ID"),
    "SDS": ({"original": "hms_sds", "restored": "hms_sds"}, "SD_ID"),
    "TBLS": ({"original": "hms_tbls", "restored": "restored_tbls"}, "TBL_ID"),
}


def _reference_rows(name: str, side: str, cutoff_s: int | None) -> str:
    tables, rule = REFERENCE_SOURCES[name]
    cols = ", ".join(f'r."{c}"' for c in REFERENCE_LAYOUTS[name])
    parts = "hms_partitions" if side == "original" else "restored_partitions"
    tbls = "hms_tbls" if side == "original" else "restored_tbls"
    if rule is None:
        sql = f"SELECT {cols}, CAST(NULL AS BIGINT) AS parent FROM {tables[side]} r"
    elif rule == "PART_ID":
        sql = f"SELECT {cols}, p.CREATE_TIME AS parent FROM {tables[side]} r JOIN {parts} p ON p.PART_ID = r.PART_ID"
    elif rule == "TBL_ID":
        sql = f"SELECT {cols}, p.CREATE_TIME AS parent FROM {tables[side]} r JOIN {tbls} p ON p.TBL_ID = r.TBL_ID"
    else:
        sql = f"SELECT {cols}, p.CREATE_TIME AS parent FROM {tables[side]} r JOIN {parts} p ON p.SD_ID = r.SD_ID"
    if rule is not None and cutoff_s is not None:
        sql += f" WHERE p.CREATE_TIME <= {int(cutoff_s)}"
    return sql


def _reference_hash(name: str, style: str) -> str:
    cols = [f'"{c}"' for c in REFERENCE_LAYOUTS[name]]
    if style == "plain":
        return "upper(md5(concat_ws(',', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in cols) + ")))"
    quoted = []
    for c in cols:
        v = f"CAST({c} AS VARCHAR)"
        quoted.append(f"""CASE WHEN {v} IS NULL THEN '' WHEN {v} = '' OR regexp_matches({v}, '[,()"\\\\\\s]')
                 THEN '"' || replace(replace({v}, '\\', '\\\\'), '"', '""') || '"' ELSE {v} END""")
    return "md5('(' || concat_ws(',', " + ", ".join(quoted) + ") || ')')"


def reference_baseline_sql(side: str = "original", cutoff_s: int | None = 1759276800,
                           style: str = "plain") -> str:
    """DuckDB SQL for ``(table_name, count, fingerprint, timestamp)`` of every relation."""
    selects = []
    for name in sorted(REFERENCE_LAYOUTS):
        order = ", ".join(f'"{c}" ASC NULLS LAST' for c in REFERENCE_LAYOUTS[name])
        digest = f"md5(string_agg(h, '' ORDER BY {order}))"
        if style == "plain":
            digest = f"upper({digest})"
        selects.append(
            f"SELECT '{name}' AS table_name, count(*) AS count, "
            f"CASE WHEN count(*) = 0 THEN '' ELSE {digest} END AS fingerprint, "
            f"CAST(coalesce(max(parent), 0) AS BIGINT) AS timestamp "
            f"FROM (SELECT *, {_reference_hash(name, style)} AS h FROM ({_reference_rows(name, side, cutoff_s)}) x) y")
    for name in REFERENCE_EMPTY:
        selects.append(f"SELECT '{name}', CAST(0 AS BIGINT), '', CAST(0 AS BIGINT)")
    return "\nUNION ALL\n".join(selects)


TABLE_FINGERPRINT_PLAIN_SQL = f"""
SELECT table_name, count, fingerprint FROM ({reference_baseline_sql("original", None, "plain")}) b
"""

TABLE_FINGERPRINT_RECORD_SQL = f"""
SELECT table_name, count, fingerprint FROM ({reference_baseline_sql("original", None, "record")}) b
"""

SNAPSHOT_BASELINE_SQL = reference_baseline_sql("original", 1759276800, "plain")

_BOTH_BASELINES_CTE = f"""
WITH rel AS ({DISCOVER_RELATIONS_SQL}),
b AS ({reference_baseline_sql("original", 1759276800, "plain")}),
r AS ({reference_baseline_sql("restored", 1759276800, "plain")})
"""

COMPARE_SNAPSHOT_COUNTS_SQL = _BOTH_BASELINES_CTE + """
SELECT rel.table_name, CAST(coalesce(b.count, 0) AS VARCHAR) AS expected,
       CAST(coalesce(r.count, 0) AS VARCHAR) AS actual,
       CASE WHEN coalesce(b.count, 0) = coalesce(r.count, 0) THEN 'MATCH' ELSE 'COUNT_MISMATCH' END AS status,
       coalesce(b.count, 0) = coalesce(r.count, 0) AS passed
FROM rel LEFT JOIN b ON b.table_name = rel.table_name LEFT JOIN r ON r.table_name = rel.table_name
"""

COMPARE_SNAPSHOT_FINGERPRINTS_SQL = _BOTH_BASELINES_CTE + """,
j AS (SELECT rel.table_name, coalesce(b.fingerprint, '') AS expected, coalesce(r.fingerprint, '') AS actual
      FROM rel LEFT JOIN b ON b.table_name = rel.table_name LEFT JOIN r ON r.table_name = rel.table_name)
SELECT table_name, expected, actual,
       CASE WHEN expected = '' OR actual = '' THEN 'SKIPPED' WHEN expected = actual THEN 'MATCH'
            ELSE 'FINGERPRINT_MISMATCH' END AS status,
       expected = '' OR actual = '' OR expected = actual AS passed
FROM j
"""

BASELINE_ROW_DIFF_SQL = _BOTH_BASELINES_CTE + """
SELECT table_name, count, fingerprint, timestamp
FROM (SELECT * FROM b UNION ALL SELECT * FROM r) u
GROUP BY ALL HAVING count(*) = 1
"""

FINGERPRINT_COLUMNS_SQL = f"""
SELECT rel.table_name, coalesce(c.cols, []::VARCHAR[]) AS columns
FROM ({DISCOVER_RELATIONS_SQL}) rel
LEFT JOIN (SELECT table_name, list(lower(column_name) ORDER BY ordinal_position) AS cols
           FROM (SELECT DISTINCT table_name, column_name, data_type, ordinal_position FROM info_columns
                 WHERE table_schema = 'public' AND lower(data_type) NOT IN ('bytea', 'varbinary')) ic
           GROUP BY table_name) c ON c.table_name = rel.table_name
"""

ROWS_AS_OF_SQL = """
SELECT s.*, CAST(p.CREATE_TIME AS BIGINT) AS parent_create_time
FROM hms_sds s JOIN hms_partitions p ON p.SD_ID = s.SD_ID
"""
