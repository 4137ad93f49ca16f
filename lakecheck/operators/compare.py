"""Storage versus catalog: count and fingerprint verdicts, and the diff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions import verdicts as V
from lakecheck.operators.catalog import catalog_location_partitions, catalog_partitions_as_of
from lakecheck.operators.storage import extract_partitions
from lakecheck.session import materialize
from lakecheck.sources.metastore import Metastore

VERDICT_COLUMNS = ("fully_qualified_table_name", "s3_location", "expected", "actual", "status", "passed")


def baseline_cutoffs(baseline: DataFrame, use_baseline_timestamp: bool = False) -> DataFrame:
    """Per baseline location: its largest baseline timestamp, or no cutoff."""
    g = baseline.where(F.col("s3_location").isNotNull()).groupBy("s3_location")
    if use_baseline_timestamp:
        return g.agg(F.max("timestamp").cast("long").alias("cutoff_s"))
    return g.agg(F.lit(None).cast("long").alias("cutoff_s"))


def _joined(baseline: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog.select("s3_location", F.col("table_count").alias("_tables"),
                         F.col("partition_count").alias("_cat_count"),
                         F.col("fingerprint").alias("_cat_fp"))
    return baseline.join(cat, "s3_location", "left")


def _count_verdict(j: DataFrame) -> dict[str, Column]:
    tables = F.coalesce(F.col("_tables"), F.lit(0))
    status = (F.when(tables >= 2, F.lit(V.AMBIGUOUS_LOCATION))
              .when(tables == 0, F.lit(V.MISSING_TABLE))
              .when(F.col("partition_count") == F.col("_cat_count"), F.lit(V.MATCH))
              .otherwise(F.lit(V.COUNT_MISMATCH)))
    return {"expected": F.col("partition_count").cast("string"),
            "actual": F.when(tables > 0, F.col("_cat_count").cast("string")),
            "status": status, "passed": V.passed(status)}


def _fingerprint_verdict(j: DataFrame) -> dict[str, Column]:
    tables = F.coalesce(F.col("_tables"), F.lit(0))
    status = (F.when(tables >= 2, F.lit(V.AMBIGUOUS_LOCATION))
              .when(tables == 0, F.lit(V.MISSING_TABLE))
              .when(F.coalesce(F.col("_cat_count"), F.lit(0)) == 0, F.lit(V.SKIPPED))
              .when(F.col("fingerprint") == F.col("_cat_fp"), F.lit(V.MATCH))
              .otherwise(F.lit(V.FINGERPRINT_MISMATCH)))
    return {"expected": F.coalesce(F.col("fingerprint"), F.lit("")),
            "actual": F.coalesce(F.col("_cat_fp"), F.lit("")),
            "status": status, "passed": V.passed(status)}


def compare_partition_counts(baseline: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per baseline row: storage partition count against the catalog's."""
    j = _joined(baseline, catalog)
    v = _count_verdict(j)
    return j.select("fully_qualified_table_name", "s3_location", *[c.alias(n) for n, c in v.items()])


def compare_partition_fingerprints(baseline: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per baseline row: name-ordered fingerprints; an empty catalog is SKIPPED."""
    j = _joined(baseline, catalog)
    v = _fingerprint_verdict(j)
    return j.select("fully_qualified_table_name", "s3_location", *[c.alias(n) for n, c in v.items()])


def one_sided_partitions(storage_parts: DataFrame, catalog_parts: DataFrame) -> DataFrame:
    """``(s3_location, partition_name, side)`` present on exactly one side."""
    s = storage_parts.select("s3_location", "partition_name").distinct().withColumn("_s", F.lit(True))
    c = catalog_parts.select("s3_location", "partition_name").distinct().withColumn("_c", F.lit(True))
    j = s.join(c, ["s3_location", "partition_name"], "full_outer")
    side = (F.when(F.col("_c").isNull(), F.lit("storage_only"))
            .when(F.col("_s").isNull(), F.lit("catalog_only")))
    return j.select("s3_location", "partition_name", side.alias("side")).where(F.col("side").isNotNull())


def partition_diff(ms: Metastore, locations: DataFrame, listing: DataFrame,
                   cutoff_s: int | None = None) -> DataFrame:
    """Partitions only in storage or only in the catalog, per location."""
    locs = locations.where(F.col("s3_location").isNotNull()).select("s3_location").distinct()
    cuts = locs.withColumn("cutoff_s", F.lit(cutoff_s).cast("long"))
    return one_sided_partitions(extract_partitions(locs, listing),
                                catalog_location_partitions(ms, cuts))


def storage_catalog_verdicts(ms: Metastore, baseline: DataFrame, listing: DataFrame,
                             use_baseline_timestamp: bool = False) -> DataFrame:
    """Two verdict rows per baseline table (``count`` and ``fingerprint``).

    Both checks come from one join of the baseline with the catalog, written
    once to the shared folder (one row per table). Failed fingerprint rows
    carry the one-sided partition names; the diff is computed only for the
    locations that failed (digest first, detail later).
    """
    cuts = baseline_cutoffs(baseline, use_baseline_timestamp)
    j = _joined(baseline, catalog_partitions_as_of(ms, cuts))
    key = ["fully_qualified_table_name", "s3_location"]
    checks = {"c": _count_verdict(j), "f": _fingerprint_verdict(j)}
    both = materialize(j.select(*key, *[c.alias(f"{tag}_{n}") for tag, v in checks.items()
                                        for n, c in v.items()]))
    failed_locs = both.where(~F.col("f_passed")).select("s3_location").distinct()
    failed_cuts = cuts.join(failed_locs, "s3_location", "left_semi")
    diff = one_sided_partitions(extract_partitions(failed_locs, listing),
                                catalog_location_partitions(ms, failed_cuts))
    # Names in code-point order with a NULL name (a dirty catalog row) last.
    entry = F.struct((F.col("side") == "storage_only").alias("s"),
                     F.col("partition_name").isNull().alias("n"), F.col("partition_name").alias("p"))
    listed = diff.groupBy("s3_location").agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    sides = listed.select(
        "s3_location",
        F.transform(F.filter("_l", lambda x: x["s"]), lambda x: x["p"]).alias("only_in_storage"),
        F.transform(F.filter("_l", lambda x: ~x["s"]), lambda x: x["p"]).alias("only_in_catalog"))
    empty = F.array().cast("array<string>")
    count_rows = both.select(*key, F.lit("count").alias("check"),
                             *[F.col(f"c_{c}").alias(c) for c in ("expected", "actual", "status", "passed")],
                             empty.alias("only_in_storage"), empty.alias("only_in_catalog"))
    fp_rows = both.join(sides, "s3_location", "left").select(
        *key, F.lit("fingerprint").alias("check"),
        *[F.col(f"f_{c}").alias(c) for c in ("expected", "actual", "status", "passed")],
        F.when(~F.col("f_passed"), F.coalesce("only_in_storage", empty)).otherwise(empty).alias("only_in_storage"),
        F.when(~F.col("f_passed"), F.coalesce("only_in_catalog", empty)).otherwise(empty).alias("only_in_catalog"))
    return count_rows.unionByName(fp_rows)


# Reference SQL (DuckDB) over the exported relations, with no cutoff.
_BASELINE_WITH_CATALOG_SQL = """
WITH b AS ({baseline}),
located AS (SELECT s.LOCATION AS s3_location, t.TBL_ID FROM hms_tbls t JOIN hms_sds s ON s.SD_ID = t.SD_ID),
tc AS (SELECT s3_location, count(*) AS n FROM located GROUP BY s3_location),
pc AS (SELECT located.s3_location, count(*) AS n, string_agg(p.PART_NAME, ',' ORDER BY p.PART_NAME) AS names
       FROM located JOIN hms_partitions p ON p.TBL_ID = located.TBL_ID GROUP BY located.s3_location),
j AS (SELECT b.*, coalesce(tc.n, 0) AS tables, coalesce(pc.n, 0) AS cat_n,
             CASE WHEN coalesce(pc.n, 0) > 0 THEN sha256(pc.names) ELSE '' END AS cat_fp
      FROM b LEFT JOIN tc ON tc.s3_location = b.s3_location LEFT JOIN pc ON pc.s3_location = b.s3_location)
"""

COMPARE_PARTITION_COUNTS_SQL = _BASELINE_WITH_CATALOG_SQL + """,
v AS (SELECT fully_qualified_table_name, s3_location, CAST(partition_count AS VARCHAR) AS expected,
             CASE WHEN tables > 0 THEN CAST(cat_n AS VARCHAR) END AS actual,
             CASE WHEN tables >= 2 THEN 'AMBIGUOUS_LOCATION' WHEN tables = 0 THEN 'MISSING_TABLE'
                  WHEN partition_count = cat_n THEN 'MATCH' ELSE 'COUNT_MISMATCH' END AS status
      FROM j)
SELECT *, status = 'MATCH' AS passed FROM v
"""

COMPARE_PARTITION_FINGERPRINTS_SQL = _BASELINE_WITH_CATALOG_SQL + """,
v AS (SELECT fully_qualified_table_name, s3_location, fingerprint AS expected, cat_fp AS actual,
             CASE WHEN tables >= 2 THEN 'AMBIGUOUS_LOCATION' WHEN tables = 0 THEN 'MISSING_TABLE'
                  WHEN cat_n = 0 THEN 'SKIPPED' WHEN fingerprint = cat_fp THEN 'MATCH'
                  ELSE 'FINGERPRINT_MISMATCH' END AS status
      FROM j)
SELECT *, status IN ('MATCH', 'SKIPPED') AS passed FROM v
"""

PARTITION_DIFF_SQL = """
WITH sp AS ({extracted}),
located AS (
  SELECT DISTINCT l.s3_location, t.TBL_ID
  FROM (SELECT DISTINCT s.LOCATION AS s3_location
        FROM hms_tbls t JOIN hms_dbs d ON d.DB_ID = t.DB_ID JOIN hms_sds s ON s.SD_ID = t.SD_ID
        WHERE s.LOCATION IS NOT NULL) l
  JOIN hms_sds s ON s.LOCATION = l.s3_location JOIN hms_tbls t ON t.SD_ID = s.SD_ID),
cp AS (SELECT DISTINCT located.s3_location, p.PART_NAME AS partition_name
       FROM located JOIN hms_partitions p ON p.TBL_ID = located.TBL_ID)
SELECT coalesce(sp.s3_location, cp.s3_location) AS s3_location,
       coalesce(sp.partition_name, cp.partition_name) AS partition_name,
       CASE WHEN cp.s3_location IS NULL THEN 'storage_only' ELSE 'catalog_only' END AS side
FROM sp FULL OUTER JOIN cp ON sp.s3_location = cp.s3_location AND sp.partition_name = cp.partition_name
WHERE sp.s3_location IS NULL OR cp.s3_location IS NULL
"""
