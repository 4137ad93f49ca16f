"""After a restore: what differs from the original metastore, and what it needs to match storage again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.hashing import value_text
from lakecheck.operators.hash_tree import LEAF_BITS, differing_leaves, grow_tree, leaf_of
from lakecheck.operators.repair import changed_partitions
from lakecheck.operators.snapshot import rows_as_of
from lakecheck.operators.storage import layout_partitions, with_place
from lakecheck.session import materialize
from lakecheck.sources.metastore import Metastore

#: Columns that tell the rows of each relation apart.
ROW_KEYS = {"DBS": ["DB_ID"], "TBLS": ["TBL_ID"], "SDS": ["SD_ID"], "PARTITION_KEYS": ["TBL_ID", "PKEY_NAME"],
            "PARTITIONS": ["PART_ID"]}


def _rows(ms: Metastore, name: str, cutoff_s: int) -> DataFrame:
    return rows_as_of(ms.relation(name), ms, cutoff_s).drop("parent_create_time")


def snapshot_tree(ms: Metastore, cutoff_s: int) -> DataFrame:
    """The digest trees of all relations as of the cutoff, by ``relation``: small enough to keep beside a backup."""
    trees = []
    for name, keys in ROW_KEYS.items():
        rows = _rows(ms, name, cutoff_s)
        trees.append(grow_tree(rows, keys[0], sorted(rows.columns)).select(F.lit(name).alias("relation"), "*"))
    return materialize(reduce(DataFrame.unionByName, trees), "snapshot-tree")


def difference_ranges(original: DataFrame, restored: DataFrame) -> DataFrame:
    """The ranges of ids (``first_id`` to ``last_id``) in which two snapshots differ, by ``relation``, from their trees.

    Rows without an id count as id -1. For a partition key the id is that of its table.
    """
    first = F.shiftleft("node", LEAF_BITS)
    return differing_leaves(original, restored, ["relation"]).select(
        "relation", first.alias("first_id"), (first + (1 << LEAF_BITS) - 1).alias("last_id"))


def _row_values(rows: DataFrame, name: str, ranges: DataFrame, bounds: dict[str, tuple[int, int]], side: str) -> DataFrame:
    """The rows in the given ranges, with all values as text; the outer ``bounds`` let a scan skip the rest of a file."""
    key = F.col(ROW_KEYS[name][0])
    if name not in bounds:
        rows = rows.limit(0)
    else:
        low, high = bounds[name]
        near = key.between(low, high)
        rows = rows.where(near | key.isNull() if low < 0 else near)
    rows = rows.withColumn("_first", F.shiftleft(leaf_of(key), LEAF_BITS)).join(
        ranges.where(F.col("relation") == name).select(F.col("first_id").alias("_first")), "_first", "left_semi").drop("_first")
    values = [F.struct(F.lit(f.name).alias("name"), value_text(F.col(f.name), f.dataType).alias("value")) for f in rows.schema.fields]
    return rows.select(F.concat_ws("/", *ROW_KEYS[name]).alias("row_id"), F.array(*values).alias(side))


def restore_differences(original: Metastore, restored: Metastore, cutoff_s: int, original_tree: DataFrame | None = None) -> DataFrame:
    """Every row and value that differs between the original at the cutoff and the restored copy.

    A row of one side only is ``missing`` or ``extra``; a row of both gives one
    ``changed`` row per column whose values differ, where NULL equals only NULL.

    Digest trees show which ranges of ids differ; only rows in those are joined. With
    the ``original_tree`` kept from the time of the backup, the rest of the original
    is not read at all.
    """
    trees = original_tree or snapshot_tree(original, cutoff_s), snapshot_tree(restored, cutoff_s)
    ranges = materialize(difference_ranges(*trees), "difference-ranges")
    bounds = {r["relation"]: (r["low"], r["high"]) for r in  # a row per relation
              ranges.groupBy("relation").agg(F.min("first_id").alias("low"), F.max("last_id").alias("high")).collect()}
    parts = []
    for name in ROW_KEYS:
        o, r = (_row_values(_rows(ms, name, cutoff_s), name, ranges, bounds, side) for ms, side in ((original, "o"), (restored, "r")))
        both = o.join(r, "row_id", "full_outer")
        pairs = F.zip_with("o", "r", lambda o, r: F.struct(
            F.lit("changed").alias("change"), o["name"].alias("column_name"), o["value"].alias("original_value"), r["value"].alias("restored_value")))
        text = F.lit(None).cast("string")
        whole = lambda change: F.array(F.struct(F.lit(change).alias("change"), text.alias("column_name"),
                                                text.alias("original_value"), text.alias("restored_value")))
        found = (F.when(F.col("r").isNull(), whole("missing")).when(F.col("o").isNull(), whole("extra"))
                 .otherwise(F.filter(pairs, lambda x: ~x["original_value"].eqNullSafe(x["restored_value"]))))
        parts.append(both.select(F.lit(name).alias("relation"), "row_id", F.inline(found)))
    return reduce(DataFrame.unionByName, parts)


def _all_tables(original: Metastore, restored: Metastore) -> DataFrame:
    """The restored copy's tables and those it lacks (``lost``), each with name and location."""
    columns = ["TBL_ID", "DB_ID", "SD_ID", "TBL_NAME", "CREATE_TIME"]
    lost = original.tbls.select(*columns).join(restored.tbls.select("TBL_ID"), "TBL_ID", "left_anti")
    both = restored.tbls.select(*columns, F.lit(False).alias("lost")).unionByName(lost.withColumn("lost", F.lit(True)))
    return (both.join(restored.dbs.select("DB_ID", "NAME"), "DB_ID", "left")
            .join(restored.sds.select("SD_ID", F.col("LOCATION").alias("s3_location")), "SD_ID", "left")
            .select("TBL_ID", "lost", "CREATE_TIME", "s3_location",
                    F.concat("NAME", F.lit("."), "TBL_NAME").alias("fully_qualified_table_name")))


def restore_catch_up(original: Metastore, restored: Metastore, listing: DataFrame, cutoff_s: int) -> DataFrame:
    """What a restored metastore needs to match today's storage, and why.

    CREATE_TABLE per table that only the original has; ADD and DROP per partition
    name that only storage or only the restored catalog has. Only partitioned tables
    with a readable location are compared. ``cause``: ``lost_in_restore`` if the
    original knew it at the cutoff, ``after_backup`` if only later, ``unregistered``
    if never, and ``not_in_storage`` for a DROP.
    """
    tables = _all_tables(original, restored)
    age = lambda time: F.when(time <= cutoff_s, F.lit("lost_in_restore")).when(time.isNotNull(), F.lit("after_backup"))
    out = ["tbl_id", "fully_qualified_table_name", "partition_name", "action", "cause"]
    creates = tables.where("lost").select(F.col("TBL_ID").alias("tbl_id"), "fully_qualified_table_name",
                                          F.lit(None).cast("string").alias("partition_name"),
                                          F.lit("CREATE_TABLE").alias("action"), age(F.col("CREATE_TIME")).alias("cause"))
    compared = (with_place(tables, "s3_location").join(restored.partition_keys.select("TBL_ID"), "TBL_ID", "left_semi")
                .select("TBL_ID", "fully_qualified_table_name", "s3_location"))
    key = ["TBL_ID", "partition_name"]
    stored = layout_partitions(compared.drop("fully_qualified_table_name"), restored, listing).withColumn("stored", F.lit(True))
    named = lambda ms: ms.partitions.where("PART_NAME is not null").groupBy("TBL_ID", F.col("PART_NAME").alias("partition_name"))
    known = named(restored).agg(F.lit(True).alias("known"))
    before = named(original).agg(F.min("CREATE_TIME").alias("first"))
    partitions = (stored.join(known, key, "full_outer").where("stored is null or known is null")
                  .join(compared.drop("s3_location"), "TBL_ID").join(before, key, "left"))
    add = F.col("known").isNull()
    return creates.unionByName(partitions.select(
        F.col("TBL_ID").alias("tbl_id"), "fully_qualified_table_name", "partition_name",
        F.when(add, F.lit("ADD")).otherwise(F.lit("DROP")).alias("action"),
        F.when(add, F.coalesce(age(F.col("first")), F.lit("unregistered"))).otherwise(F.lit("not_in_storage")).alias("cause"))).select(*out)


def caught_up(original: Metastore, restored: Metastore, plan: DataFrame, now_s: int) -> tuple[DataFrame, DataFrame]:
    """The restored copy's tables and partitions relations after a catch-up plan."""
    created = original.tbls.join(plan.where("action = 'CREATE_TABLE'").select(F.col("tbl_id").alias("TBL_ID")), "TBL_ID", "left_semi")
    actions = plan.select(F.col("tbl_id").alias("TBL_ID"), "partition_name", "action")
    return restored.tbls.unionByName(created), changed_partitions(restored, actions, now_s)


def acceptance_report(verdicts: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Per suite and check: how many subjects match, are skipped or fail; a check without subjects passes."""
    expected = verdicts.sparkSession.createDataFrame(checks, "suite string, check string")
    status = F.coalesce("status", F.lit(""))
    counts = verdicts.groupBy("suite", "check").agg(
        F.count(F.lit(1)).alias("subjects"), F.count_if(status == "MATCH").alias("matched"),
        F.count_if(status == "SKIPPED").alias("skipped"))
    return (expected.join(counts, ["suite", "check"], "left").na.fill(0, ["subjects", "matched", "skipped"])
            .withColumn("failed", F.col("subjects") - F.col("matched") - F.col("skipped"))
            .withColumn("passed", F.col("failed") == 0))


# Reference SQL (DuckDB) over the exported tables, with the backup time 1759276800.
_SIDES = {
    "DBS": ("hms_dbs", "hms_dbs", ["DB_ID"], None),
    "TBLS": ("hms_tbls", "restored_tbls", ["TBL_ID"], ("hms_tbls", "restored_tbls", "TBL_ID")),
    "SDS": ("hms_sds", "hms_sds", ["SD_ID"], ("hms_partitions", "restored_partitions", "SD_ID")),
    "PARTITION_KEYS": ("hms_partition_keys", "hms_partition_keys", ["TBL_ID", "PKEY_NAME"], ("hms_tbls", "restored_tbls", "TBL_ID")),
    "PARTITIONS": ("hms_partitions", "restored_partitions", ["PART_ID"], ("hms_partitions", "restored_partitions", "PART_ID")),
}


def _side_sql(relation: str, side: int) -> str:
    tables, keys, parent = _SIDES[relation][:2], _SIDES[relation][2], _SIDES[relation][3]
    kept = f"WHERE {parent[2]} IN (SELECT {parent[2]} FROM {parent[side]} WHERE CREATE_TIME <= 1759276800)" if parent else ""
    row_id = " || '/' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return (f"SELECT row_id, name, value FROM (SELECT {row_id} AS row_id, to_json(x) AS j FROM {tables[side]} x {kept}) r, "
            "LATERAL (SELECT unnest(json_keys(j)) AS name) k, LATERAL (SELECT j->>name AS value) v")


RESTORE_DIFFERENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
WITH o AS ({_side_sql(relation, 0)}), r AS ({_side_sql(relation, 1)})
SELECT '{relation}' AS relation, row_id, 'changed' AS change, o.name AS column_name, o.value AS original_value, r.value AS restored_value
FROM o JOIN r USING (row_id, name) WHERE o.value IS DISTINCT FROM r.value
UNION ALL SELECT DISTINCT '{relation}', row_id, 'missing', NULL, NULL, NULL FROM o WHERE row_id NOT IN (SELECT row_id FROM r)
UNION ALL SELECT DISTINCT '{relation}', row_id, 'extra', NULL, NULL, NULL FROM r WHERE row_id NOT IN (SELECT row_id FROM o))
""" for relation in _SIDES)

RESTORE_CATCH_UP_SQL = """
WITH tabs AS (
  SELECT TBL_ID, DB_ID, SD_ID, TBL_NAME, CREATE_TIME, false AS lost FROM restored_tbls
  UNION ALL SELECT TBL_ID, DB_ID, SD_ID, TBL_NAME, CREATE_TIME, true FROM hms_tbls
  WHERE TBL_ID NOT IN (SELECT TBL_ID FROM restored_tbls)),
named AS (
  SELECT t.*, d.NAME || '.' || t.TBL_NAME AS fqtn, regexp_extract(s.LOCATION, '^s3a?://([^/]*)', 1) AS bucket,
         trim(regexp_extract(s.LOCATION, '^s3a?://[^/]*(.*)$', 1), '/') || '/' AS prefix, s.LOCATION AS loc,
         (SELECT list(PKEY_NAME ORDER BY INTEGER_IDX) FROM hms_partition_keys k WHERE k.TBL_ID = t.TBL_ID) AS ks
  FROM tabs t LEFT JOIN hms_dbs d ON d.DB_ID = t.DB_ID LEFT JOIN hms_sds s ON s.SD_ID = t.SD_ID),
cmp AS (SELECT * FROM named WHERE ks IS NOT NULL AND regexp_matches(loc, '^s3a?://')),
rel AS (SELECT c.TBL_ID, c.ks, string_split(substr(o.key, length(c.prefix) + 1), '/') AS segs
        FROM cmp c JOIN object_listing o ON o.bucket = c.bucket AND starts_with(o.key, c.prefix)),
st AS (SELECT DISTINCT TBL_ID, array_to_string(segs[1:len(ks)], '/') AS p FROM rel
       WHERE len(segs) > len(ks)
         AND len(list_filter(segs[1:len(ks) + 1], lambda x: starts_with(x, '.') OR starts_with(x, '_'))) = 0
         AND len(list_filter(generate_series(1, len(ks)), lambda i: NOT (starts_with(segs[i], ks[i] || '=')
                             AND length(segs[i]) > length(ks[i]) + 1))) = 0),
ct AS (SELECT DISTINCT TBL_ID, PART_NAME AS p FROM restored_partitions
       WHERE PART_NAME IS NOT NULL AND TBL_ID IN (SELECT TBL_ID FROM cmp)),
old AS (SELECT TBL_ID, PART_NAME AS p, min(CREATE_TIME) AS t FROM hms_partitions GROUP BY ALL)
SELECT TBL_ID AS tbl_id, fqtn AS fully_qualified_table_name, NULL AS partition_name, 'CREATE_TABLE' AS action,
       CASE WHEN CREATE_TIME <= 1759276800 THEN 'lost_in_restore' ELSE 'after_backup' END AS cause
FROM named WHERE lost
UNION ALL
SELECT a.TBL_ID, c.fqtn, a.p, 'ADD', CASE WHEN old.t <= 1759276800 THEN 'lost_in_restore' WHEN old.t IS NOT NULL
                                          THEN 'after_backup' ELSE 'unregistered' END
FROM (SELECT * FROM st EXCEPT SELECT * FROM ct) a JOIN cmp c ON c.TBL_ID = a.TBL_ID
LEFT JOIN old ON old.TBL_ID = a.TBL_ID AND old.p = a.p
UNION ALL
SELECT a.TBL_ID, c.fqtn, a.p, 'DROP', 'not_in_storage'
FROM (SELECT * FROM ct EXCEPT SELECT * FROM st) a JOIN cmp c ON c.TBL_ID = a.TBL_ID
"""
