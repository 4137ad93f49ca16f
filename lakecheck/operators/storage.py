"""Storage side: match listed objects to table locations and derive partitions.

Matching a listing to locations is an equi-join, not a prefix scan: every key
is cut at the few depths that table locations have, and each cut is joined to
the locations on ``(bucket, prefix)``. The depths are a handful of integers
(one per distinct number of path segments in a location), so the cut is cheap,
and ``t1`` never covers ``t10``. Objects are reduced to distinct partitions per
candidate location before the join, so the join and the per-table aggregates
see partitions, not objects; a hot table with a third of all objects only adds
partial-aggregation work on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.functions.hashing import names_fingerprint
from lakecheck.functions.paths import (candidate_prefixes, is_hidden, key_segments,
                                       location_bucket, location_prefix, partition_name,
                                       prefix_at, prefix_depth, segments_after, top_prefix)
from lakecheck.session import materialize
from lakecheck.sources.metastore import Metastore
from lakecheck.operators.inventory import inventory_with_ids


def location_keys(locations: DataFrame, column: str = "s3_location") -> DataFrame:
    """Distinct location texts with their bucket, prefix and depth."""
    return (locations.where(F.col(column).isNotNull()).select(F.col(column).alias("s3_location"))
            .distinct()
            .select("s3_location", location_bucket(F.col("s3_location")).alias("bucket"),
                    location_prefix(F.col("s3_location")).alias("prefix"))
            .where(F.col("bucket").isNotNull())
            .withColumn("depth", prefix_depth(F.col("prefix"))))


# Largest number of distinct locations joined by broadcast (about 200 bytes each).
BROADCAST_MAX_LOCATIONS = 200_000


class LocationIndex:
    """Distinct locations with the depths they have and whether they are few
    enough to broadcast; both come from one small aggregate over the locations."""

    def __init__(self, locations: DataFrame, column: str = "s3_location",
                 max_broadcast: int | None = None):
        self.locs = location_keys(locations, column)
        per_depth = self.locs.groupBy("depth").count().collect()
        self.depths = sorted(r["depth"] for r in per_depth)
        self.size = sum(r["count"] for r in per_depth)
        limit = BROADCAST_MAX_LOCATIONS if max_broadcast is None else max_broadcast
        self.broadcast = self.size <= limit

    def side(self, *cols: str) -> DataFrame:
        side = self.locs.select(*cols)
        return F.broadcast(side) if self.broadcast else side

    def cut(self, listing: DataFrame, outer: bool = False) -> DataFrame:
        return cut_keys(listing, self.depths, outer)

    def outside(self, rows: DataFrame, path: str) -> DataFrame:
        """The rows whose ``path`` lies below none of the locations, by one anti-join
        per depth: no row is copied, and few locations need no shuffle of the rows."""
        for depth in self.depths:
            level = self.locs.where(F.col("depth") == depth).select(
                F.col("bucket").alias("_bucket"), F.col("prefix").alias("_prefix"))
            rows = rows.join(F.broadcast(level) if self.broadcast else level,
                             (F.col("bucket") == F.col("_bucket"))
                             & (prefix_at(F.col(path), depth) == F.col("_prefix")), "left_anti")
        return rows


def with_place(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``bucket``, ``prefix`` and ``depth`` of a location column; rows without a readable location go."""
    return (df.withColumn("bucket", location_bucket(F.col(column))).where("bucket is not null")
            .withColumn("prefix", location_prefix(F.col(column))).withColumn("depth", prefix_depth(F.col("prefix"))))


def place_depths(places: DataFrame) -> tuple[list[int], bool]:
    """The distinct depths of the rows' locations, and whether the rows are few enough to broadcast."""
    counts = places.groupBy("depth").count().collect()
    return sorted(r["depth"] for r in counts), sum(r["count"] for r in counts) <= BROADCAST_MAX_LOCATIONS


def cut_keys(listing: DataFrame, depths: list[int], outer: bool = False) -> DataFrame:
    """Each object once per candidate location prefix: bucket, prefix, depth, segments."""
    segs = key_segments(F.col("key"))
    cands = candidate_prefixes(segs, depths)
    explode = F.explode_outer if outer else F.explode
    return (listing.select("bucket", "key", "last_modified", "size", segs.alias("_segs"),
                           explode(cands).alias("_c"))
            .select("bucket", "key", "last_modified", "size", "_segs",
                    F.col("_c.depth").alias("depth"), F.col("_c.prefix").alias("prefix")))


def listed_once(listing: DataFrame) -> DataFrame:
    """Each object once, with its largest size, in ranges of keys.

    The objects of a folder stay together, so they can be added up where they are.
    Dealt out by hash, nearly each of them would be shuffled again with its folder.
    """
    copies = Window.partitionBy("bucket", "key").orderBy(F.desc("size"))
    return (listing.select("bucket", "key", "size").repartitionByRange("bucket", "key")
            .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy"))


def objects_by_location(locations: DataFrame, listing: DataFrame) -> DataFrame:
    """Every object paired with each location that contains it (copies once)."""
    index = LocationIndex(locations)
    return (index.cut(listing).join(index.side("bucket", "prefix", "s3_location"), ["bucket", "prefix"])
            .select("s3_location", "bucket", "key", "last_modified").distinct())


def location_partitions(locations: DataFrame, listing: DataFrame) -> DataFrame:
    """Per location: each partition name (NULL for objects without one) and the
    latest modification time of its objects, hidden objects included."""
    index = LocationIndex(locations)
    named = index.cut(listing).select(
        "bucket", "prefix", "last_modified",
        F.when(~is_hidden(F.col("_segs")),
               partition_name(segments_after(F.col("_segs"), F.col("depth")))).alias("partition_name"))
    side = index.side("bucket", "prefix", "s3_location")
    if index.broadcast:
        # Few locations: the broadcast join filters cuts on the map side, then
        # partitions are reduced per location before the shuffle.
        return (named.join(side, ["bucket", "prefix"])
                .groupBy("s3_location", "partition_name").agg(F.max("last_modified").alias("last_modified")))
    # Many locations: reduce to distinct partitions per candidate prefix first,
    # so the shuffle join sees partitions, not objects.
    reduced = named.groupBy("bucket", "prefix", "partition_name").agg(
        F.max("last_modified").alias("last_modified"))
    return (reduced.join(side, ["bucket", "prefix"])
            .select("s3_location", "partition_name", "last_modified"))


def extract_partitions(locations: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct storage partition names under each location."""
    return (location_partitions(locations, listing).where(F.col("partition_name").isNotNull())
            .select("s3_location", "partition_name"))


def partition_set_stats(parts: DataFrame) -> DataFrame:
    """Per location: partition count, name-ordered fingerprint and latest second."""
    names = F.array_sort(F.collect_list("partition_name"))
    return parts.groupBy("s3_location").agg(
        F.count("partition_name").alias("_n"),
        F.array_join(names, ",").alias("_names"),
        F.max("last_modified").alias("_lm")).select(
        "s3_location", F.col("_n").cast("long").alias("partition_count"),
        names_fingerprint(F.col("_names"), F.col("_n")).alias("fingerprint"),
        F.unix_seconds(F.col("_lm")).alias("timestamp"))


def storage_baseline(inventory: DataFrame, listing: DataFrame) -> DataFrame:
    """Per inventory table with a location: storage partition count, SHA-256 of
    the sorted names ('' when none) and latest object time in whole seconds."""
    located = inventory.where(F.col("s3_location").isNotNull())
    stats = partition_set_stats(location_partitions(located, listing))
    return (located.select("fully_qualified_table_name", "database_name", "table_name",
                           "has_partitions", "s3_location")
            .join(stats, "s3_location", "left")
            .select("fully_qualified_table_name", "database_name", "table_name", "has_partitions",
                    "s3_location",
                    F.coalesce(F.col("partition_count"), F.lit(0)).cast("long").alias("partition_count"),
                    F.coalesce(F.col("fingerprint"), F.lit("")).alias("fingerprint"),
                    F.coalesce(F.col("timestamp"), F.lit(0)).cast("long").alias("timestamp")))


def approx_storage_partition_counts(inventory: DataFrame, listing: DataFrame,
                                    precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of each location's distinct storage partitions.

    Sketches merge map-side per candidate prefix, so no distinct shuffle is
    needed; a location without partitions gives exactly 0.
    """
    located = inventory.where(F.col("s3_location").isNotNull())
    index = LocationIndex(located)
    named = index.cut(listing).select("bucket", "prefix", F.when(~is_hidden(F.col("_segs")), partition_name(
        segments_after(F.col("_segs"), F.col("depth")))).alias("partition_name"))
    side = index.side("bucket", "prefix", "s3_location")
    if index.broadcast:
        per_loc = (named.join(side, ["bucket", "prefix"]).groupBy("s3_location")
                   .agg(F.hll_sketch_estimate(F.hll_sketch_agg("partition_name", precision)).alias("_est")))
    else:
        sketches = named.groupBy("bucket", "prefix").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("partition_name", precision)).alias("_est"))
        per_loc = sketches.join(side, ["bucket", "prefix"]).select("s3_location", "_est")
    return (located.select("fully_qualified_table_name", "s3_location")
            .join(per_loc, "s3_location", "left")
            .select("fully_qualified_table_name", "s3_location",
                    F.coalesce(F.col("_est"), F.lit(0)).cast("long").alias("partition_count_estimate")))


def orphan_objects(ms: Metastore, listing: DataFrame) -> DataFrame:
    """Objects no descriptor location covers (tables and partitions), per top two key levels.

    Most objects and partitions lie in the folder of a table, and tables are few. So what
    lies there is left out where it is read; only the rest is compared with every location.
    """
    of_tables = ms.sds.join(ms.tbls.select("SD_ID"), "SD_ID", "left_semi").select("LOCATION")
    tables = LocationIndex(materialize(of_tables, "table-locations"), "LOCATION")
    index = LocationIndex(tables.outside(with_place(ms.sds, "LOCATION"), "prefix"), "LOCATION")
    marks = index.locs.select("bucket", "prefix", F.lit(True).alias("_hit")).distinct()
    flagged = index.cut(tables.outside(listing, "key"), outer=True).join(
        F.broadcast(marks) if index.broadcast else marks, ["bucket", "prefix"], "left")
    per_key = flagged.groupBy("bucket", "key").agg(
        F.max(F.coalesce(F.col("_hit"), F.lit(False))).alias("_covered"),
        F.max("size").alias("size"), F.max("last_modified").alias("last_modified"))
    return (per_key.where(~F.col("_covered"))
            .groupBy("bucket", top_prefix(F.col("key")).alias("top_prefix"))
            .agg(F.count(F.lit(1)).alias("object_count"),
                 F.sum("size").cast("long").alias("total_bytes"),
                 F.max("last_modified").alias("last_modified")))


def changes_since_backup(ms: Metastore, listing: DataFrame, cutoff_s: int = 1759276800) -> DataFrame:
    """Per table: partitions registered and objects written after the cutoff."""
    inv = inventory_with_ids(ms).where(F.col("s3_location").isNotNull())
    index = LocationIndex(inv)
    cutoff_ts = F.timestamp_seconds(F.lit(int(cutoff_s)))
    recent = listing.where(F.col("last_modified") > cutoff_ts)
    obj = (index.cut(recent).join(index.side("bucket", "prefix", "s3_location"), ["bucket", "prefix"])
           .groupBy("s3_location").agg(F.countDistinct("key").alias("new_objects"),
                                       F.max("last_modified").alias("_obj_time")))
    parts = (ms.partitions.where(F.col("CREATE_TIME") > F.lit(int(cutoff_s)))
             .groupBy("TBL_ID").agg(F.count(F.lit(1)).alias("new_partitions"),
                                    F.max("CREATE_TIME").alias("_part_time")))
    out = (inv.select("TBL_ID", "fully_qualified_table_name", "s3_location")
           .join(parts, "TBL_ID", "left").join(obj, "s3_location", "left"))
    return (out.select(
        "fully_qualified_table_name",
        F.coalesce(F.col("new_partitions"), F.lit(0)).cast("long").alias("new_partitions"),
        F.coalesce(F.col("new_objects"), F.lit(0)).cast("long").alias("new_objects"),
        F.greatest(F.timestamp_seconds(F.col("_part_time")), F.col("_obj_time")).alias("latest_change"))
        .where((F.col("new_partitions") > 0) | (F.col("new_objects") > 0)))


def _partition_keys_per_table(ms: Metastore) -> DataFrame:
    return ms.partition_keys.groupBy("TBL_ID").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("INTEGER_IDX", "PKEY_NAME"))),
                    lambda x: x["PKEY_NAME"]).alias("_keys"))


def layout_partitions(tables: DataFrame, ms: Metastore, listing: DataFrame) -> DataFrame:
    """Each table's storage partitions that follow its declared keys, in order, directly under its location.

    ``tables`` has ``TBL_ID`` and ``s3_location``; its other columns pass through,
    with ``partition_name`` added. The first n segments after the location must be
    ``k1=v1/.../kn=vn`` with non-empty values and at least one segment must follow;
    none of the first n + 1 segments may start with '.' or '_'.
    """
    keyed = with_place(tables.join(_partition_keys_per_table(ms), "TBL_ID"), "s3_location")
    carried = [c for c in tables.columns if c != "s3_location"]
    depths, few = place_depths(keyed)
    cut = cut_keys(listing, depths)
    rel = segments_after(F.col("_segs"), F.col("depth"))
    last = F.element_at(rel, -1)
    dirs = cut.select("bucket", "prefix", F.slice(rel, 1, F.size(rel) - 1).alias("_dirs"),
                      (last.startswith(".") | last.startswith("_")).alias("_last_bad"))
    side = keyed.select(*carried, "bucket", "prefix", "_keys")
    # Few tables: objects become partitions where they are read. Many: each directory is shuffled once.
    j = dirs.join(F.broadcast(side), ["bucket", "prefix"]) if few else dirs.distinct().join(side, ["bucket", "prefix"])
    n = F.size("_keys")
    head = F.slice(F.col("_dirs"), 1, n)
    key_ok = F.forall(
        F.zip_with(head, F.col("_keys"),
                   lambda d, k: d.startswith(F.concat(k, F.lit("=")))
                   & (F.length(d) > F.length(k) + 1)
                   & ~d.startswith(".") & ~d.startswith("_")),
        lambda ok: ok)
    nxt = F.when(F.size("_dirs") > n, F.element_at(F.col("_dirs"), n + 1))
    next_ok = F.when(nxt.isNull(), ~F.col("_last_bad")).otherwise(
        ~nxt.startswith(".") & ~nxt.startswith("_"))
    keep = (F.size("_dirs") >= n) & key_ok & next_ok
    return j.where(keep).select(*carried, F.array_join(head, "/").alias("partition_name")).distinct()


def declared_layout_partitions(ms: Metastore, listing: DataFrame, with_ids: bool = False) -> DataFrame:
    """Storage partitions of all inventory tables, in the layout that a metastore repair registers."""
    tables = (inventory_with_ids(ms).where(F.col("s3_location").isNotNull())
              .select("TBL_ID", "fully_qualified_table_name", "s3_location"))
    found = layout_partitions(tables, ms, listing)
    return found if with_ids else found.drop("TBL_ID").distinct()


def unseen_data(ms: Metastore, listing: DataFrame) -> DataFrame:
    """Per partitioned table: stored data that no registered partition's location covers.

    Queries read only registered partitions, so this data is paid for and never
    seen. Directory markers and anything below a name that starts with '.' or '_'
    are no data. Objects are added up per folder first, since a location covers all
    objects of a folder or none. A folder is compared with locations only at the depths
    that its own table's partitions have, mostly one.
    """
    name = F.concat("NAME", F.lit("."), "TBL_NAME").alias("fully_qualified_table_name")
    tables = with_place(ms.tbls.join(ms.partition_keys.select("TBL_ID"), "TBL_ID", "left_semi")
                        .join(ms.sds.select("SD_ID", "LOCATION"), "SD_ID").join(ms.dbs.select("DB_ID", "NAME"), "DB_ID", "left")
                        .select("TBL_ID", name, "LOCATION"), "LOCATION")
    registered = with_place(ms.partitions.select("TBL_ID", "SD_ID").join(ms.sds.select("SD_ID", "LOCATION"), "SD_ID"), "LOCATION")
    registered = materialize(registered.select("TBL_ID", "bucket", "prefix", "depth").distinct(), "registered-places")
    file = F.substring_index("key", "/", -1)
    folder = F.expr("left(key, length(key) - length(substring_index(key, '/', -1)))")
    folders = (listed_once(listing.where((file != "") & ~file.startswith(".") & ~file.startswith("_")))
               .groupBy("bucket", folder.alias("folder")).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")))
    segments = key_segments(F.col("folder"))
    depths, few = place_depths(tables)
    partition_depths = registered.groupBy("TBL_ID").agg(F.collect_set("depth").alias("partition_depths"))
    side = tables.drop("LOCATION", "depth").join(partition_depths, "TBL_ID", "left")
    own = (folders.withColumn("_c", F.explode(candidate_prefixes(segments, depths)))
           .select("bucket", "folder", "n", "bytes", "_c.*").join(F.broadcast(side) if few else side, ["bucket", "prefix"])
           .where(~F.exists(segments_after(segments, F.col("depth")), lambda s: s.startswith(".") | s.startswith("_")))
           .drop("prefix", "depth"))
    covers = registered.select("TBL_ID", "bucket", "prefix", F.lit(True).alias("seen"))
    cuts = F.filter(candidate_prefixes(segments, place_depths(registered)[0]),
                    lambda cut: F.array_contains("partition_depths", cut["depth"]))
    marked = (own.withColumn("prefix", F.explode_outer(cuts["prefix"])).drop("partition_depths")
              .join(covers, ["TBL_ID", "bucket", "prefix"], "left")
              .groupBy("TBL_ID", "fully_qualified_table_name", "bucket", "folder", "n", "bytes").agg(F.max("seen").alias("seen")))
    return (marked.groupBy("TBL_ID", "fully_qualified_table_name")
            .agg(F.sum(F.when(F.col("seen").isNull(), F.col("n"))).alias("unseen_objects"),
                 F.sum(F.when(F.col("seen").isNull(), F.col("bytes"))).alias("unseen_bytes"), F.sum("bytes").alias("total_bytes"))
            .where("unseen_objects > 0").withColumnRenamed("TBL_ID", "tbl_id"))


UNSEEN_DATA_SQL = """
WITH place AS (
  SELECT SD_ID, regexp_extract(LOCATION, '^s3a?://([^/]*)', 1) AS bucket,
         trim(regexp_extract(LOCATION, '^s3a?://[^/]*(.*)$', 1), '/') || '/' AS prefix
  FROM hms_sds WHERE regexp_matches(LOCATION, '^s3a?://')),
own AS (
  SELECT DISTINCT t.TBL_ID, d.NAME || '.' || t.TBL_NAME AS name, o.bucket, o.key, o.size, s.prefix
  FROM hms_tbls t JOIN place s ON s.SD_ID = t.SD_ID LEFT JOIN hms_dbs d ON d.DB_ID = t.DB_ID
  JOIN object_listing o ON o.bucket = s.bucket AND starts_with(o.key, s.prefix)
  WHERE t.TBL_ID IN (SELECT TBL_ID FROM hms_partition_keys) AND NOT ends_with(o.key, '/')
    AND NOT regexp_matches('/' || substr(o.key, length(s.prefix) + 1), '/[._]')),
dirs AS (SELECT DISTINCT TBL_ID, bucket, regexp_replace(key, '[^/]*$', '') AS dir FROM own),
seen AS (
  SELECT DISTINCT d.TBL_ID, d.bucket, d.dir
  FROM dirs d JOIN hms_partitions p ON p.TBL_ID = d.TBL_ID JOIN place s ON s.SD_ID = p.SD_ID
  WHERE s.bucket = d.bucket AND starts_with(d.dir, s.prefix))
SELECT own.TBL_ID AS tbl_id, own.name AS fully_qualified_table_name, count(*) FILTER (WHERE seen.dir IS NULL) AS unseen_objects,
       CAST(sum(size) FILTER (WHERE seen.dir IS NULL) AS BIGINT) AS unseen_bytes, CAST(sum(size) AS BIGINT) AS total_bytes
FROM own LEFT JOIN seen ON seen.TBL_ID = own.TBL_ID AND seen.bucket = own.bucket
                       AND seen.dir = regexp_replace(own.key, '[^/]*$', '')
GROUP BY ALL HAVING count(*) FILTER (WHERE seen.dir IS NULL) > 0
"""

STORAGE_PARTITIONS_CTE = """
WITH inv AS (
  SELECT d.NAME || '.' || t.TBL_NAME AS fully_qualified_table_name, d.NAME AS database_name,
         t.TBL_NAME AS table_name, s.LOCATION AS s3_location,
         CASE WHEN EXISTS (SELECT 1 FROM hms_partition_keys k WHERE k.TBL_ID = t.TBL_ID) THEN 'Y' ELSE 'N' END
           AS has_partitions
  FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds s ON s.SD_ID = t.SD_ID),
locs AS (
  SELECT DISTINCT s3_location, regexp_extract(s3_location, '^s3a?://([^/]*)', 1) AS bucket,
         trim(regexp_extract(s3_location, '^s3a?://[^/]*(.*)$', 1), '/') AS prefix
  FROM inv WHERE s3_location IS NOT NULL AND regexp_matches(s3_location, '^s3a?://')),
objs AS (
  SELECT l.s3_location, o.key, o.last_modified, substr(o.key, length(l.prefix) + 2) AS rel,
         string_split(o.key, '/') AS segs
  FROM locs l JOIN object_listing o ON o.bucket = l.bucket AND starts_with(o.key, l.prefix || '/')),
parts AS (
  SELECT s3_location, last_modified,
         CASE WHEN len(list_filter(segs[1:len(segs) - 1], lambda x: starts_with(x, '.'))) > 0 THEN NULL
              ELSE nullif(array_to_string(list_filter(string_split(rel, '/'), lambda x: contains(x, '=')), '/'), '')
         END AS partition_name
  FROM objs)
"""

EXTRACT_PARTITIONS_SQL = STORAGE_PARTITIONS_CTE + """
SELECT DISTINCT s3_location, partition_name FROM parts WHERE partition_name IS NOT NULL
"""

STORAGE_BASELINE_SQL = STORAGE_PARTITIONS_CTE + """,
stats AS (
  SELECT s3_location, count(DISTINCT partition_name) AS n,
         string_agg(DISTINCT partition_name, ',' ORDER BY partition_name) AS names,
         CAST(floor(epoch(max(last_modified))) AS BIGINT) AS ts
  FROM parts GROUP BY s3_location)
SELECT i.fully_qualified_table_name, i.database_name, i.table_name, i.has_partitions, i.s3_location,
       CAST(coalesce(st.n, 0) AS BIGINT) AS partition_count,
       CASE WHEN coalesce(st.n, 0) > 0 THEN sha256(st.names) ELSE '' END AS fingerprint,
       coalesce(st.ts, 0) AS timestamp
FROM inv i LEFT JOIN stats st ON st.s3_location = i.s3_location
WHERE i.s3_location IS NOT NULL
"""

OBJECTS_BY_LOCATION_SQL = STORAGE_PARTITIONS_CTE + """
SELECT DISTINCT l.s3_location, o.bucket, o.key, o.last_modified
FROM locs l JOIN object_listing o ON o.bucket = l.bucket AND starts_with(o.key, l.prefix || '/')
"""

ORPHAN_OBJECTS_SQL = """
WITH locs AS (
  SELECT DISTINCT regexp_extract(LOCATION, '^s3a?://([^/]*)', 1) AS bucket,
         trim(regexp_extract(LOCATION, '^s3a?://[^/]*(.*)$', 1), '/') AS prefix
  FROM hms_sds WHERE LOCATION IS NOT NULL AND regexp_matches(LOCATION, '^s3a?://')),
keys AS (
  SELECT bucket, key, max(size) AS size, max(last_modified) AS last_modified
  FROM object_listing GROUP BY bucket, key),
orphans AS (
  SELECT * FROM keys k
  WHERE NOT EXISTS (SELECT 1 FROM locs l WHERE l.bucket = k.bucket AND starts_with(k.key, l.prefix || '/')))
SELECT bucket,
       CASE WHEN len(string_split(key, '/')) <= 2 THEN key
            ELSE array_to_string(string_split(key, '/')[1:2], '/') END AS top_prefix,
       count(*) AS object_count, CAST(sum(size) AS BIGINT) AS total_bytes, max(last_modified) AS last_modified
FROM orphans GROUP BY 1, 2
"""

CHANGES_SINCE_BACKUP_SQL = """
WITH inv AS (
  SELECT t.TBL_ID, d.NAME || '.' || t.TBL_NAME AS fully_qualified_table_name, s.LOCATION AS s3_location
  FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds s ON s.SD_ID = t.SD_ID
  WHERE s.LOCATION IS NOT NULL),
locs AS (
  SELECT DISTINCT s3_location, regexp_extract(s3_location, '^s3a?://([^/]*)', 1) AS bucket,
         trim(regexp_extract(s3_location, '^s3a?://[^/]*(.*)$', 1), '/') AS prefix
  FROM inv WHERE regexp_matches(s3_location, '^s3a?://')),
obj AS (
  SELECT l.s3_location, count(DISTINCT o.key) AS n, max(o.last_modified) AS t
  FROM locs l JOIN object_listing o ON o.bucket = l.bucket AND starts_with(o.key, l.prefix || '/')
  WHERE o.last_modified > to_timestamp(1759276800) GROUP BY l.s3_location),
parts AS (
  SELECT TBL_ID, count(*) AS n, max(CREATE_TIME) AS t
  FROM hms_partitions WHERE CREATE_TIME > 1759276800 GROUP BY TBL_ID)
SELECT i.fully_qualified_table_name, CAST(coalesce(p.n, 0) AS BIGINT) AS new_partitions,
       CAST(coalesce(o.n, 0) AS BIGINT) AS new_objects, greatest(to_timestamp(p.t), o.t) AS latest_change
FROM inv i LEFT JOIN parts p ON p.TBL_ID = i.TBL_ID LEFT JOIN obj o ON o.s3_location = i.s3_location
WHERE coalesce(p.n, 0) > 0 OR coalesce(o.n, 0) > 0
"""

# Tables with declared keys and an s3 location, and the key-ordered layout
# partitions under each (DuckDB reference SQL).
DECLARED_LAYOUT_CTE = """
WITH keyed AS (
  SELECT t.TBL_ID, d.NAME || '.' || t.TBL_NAME AS fqtn,
         regexp_extract(s.LOCATION, '^s3a?://([^/]*)', 1) AS bucket,
         trim(regexp_extract(s.LOCATION, '^s3a?://[^/]*(.*)$', 1), '/') AS prefix,
         k.ks
  FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds s ON s.SD_ID = t.SD_ID
  JOIN (SELECT TBL_ID, list(PKEY_NAME ORDER BY INTEGER_IDX) AS ks FROM hms_partition_keys GROUP BY TBL_ID) k
    ON k.TBL_ID = t.TBL_ID
  WHERE s.LOCATION IS NOT NULL AND regexp_matches(s.LOCATION, '^s3a?://')),
rel AS (
  SELECT k.TBL_ID, k.fqtn, k.ks, string_split(substr(o.key, length(k.prefix) + 2), '/') AS segs
  FROM keyed k JOIN object_listing o ON o.bucket = k.bucket AND starts_with(o.key, k.prefix || '/')),
layout AS (
  SELECT DISTINCT TBL_ID, fqtn, array_to_string(segs[1:len(ks)], '/') AS partition_name
  FROM rel
  WHERE len(segs) >= len(ks) + 1
    AND len(list_filter(segs[1:len(ks) + 1], lambda x: starts_with(x, '.') OR starts_with(x, '_'))) = 0
    AND len(list_filter(generate_series(1, len(ks)),
                        lambda i: NOT (starts_with(segs[i], ks[i] || '=')
                                       AND length(segs[i]) > length(ks[i]) + 1))) = 0)
"""

DECLARED_LAYOUT_PARTITIONS_SQL = DECLARED_LAYOUT_CTE + """
SELECT DISTINCT fqtn AS fully_qualified_table_name, partition_name FROM layout
"""
