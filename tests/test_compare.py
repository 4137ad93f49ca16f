from lakecheck.operators import catalog, compare, snapshot
from lakecheck.operators import inventory, storage
from lake import listing, metastore

BASE = ("fully_qualified_table_name string, s3_location string, partition_count long, fingerprint string, "
        "timestamp long")


def _ms(spark, parts=()):
    return metastore(spark, dbs=[(1, "db")],
                     tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 0), (2, 1, 2, "s1", "EXTERNAL_TABLE", 0),
                           (3, 1, 3, "s2", "EXTERNAL_TABLE", 0)],
                     sds=[(1, "s3a://b/db/t"), (2, "s3a://b/db/shared"), (3, "s3a://b/db/shared")],
                     parts=list(parts))


def test_storage_only_partitions_fail_counts_and_skip_fingerprints(spark):
    ms = _ms(spark)
    base = spark.createDataFrame([("db.t", "s3a://b/db/t", 2, "abc", 10),
                                  ("db.s1", "s3a://b/db/shared", 0, "", 10),
                                  ("db.x", "s3a://b/db/none", 0, "", 10)], BASE)
    cat = catalog.catalog_partitions_as_of(ms, compare.baseline_cutoffs(base))
    counts = {r.fully_qualified_table_name: (r.expected, r.actual, r.status, r.passed)
              for r in compare.compare_partition_counts(base, cat).collect()}
    assert counts == {"db.t": ("2", "0", "COUNT_MISMATCH", False),
                      "db.s1": ("0", "0", "AMBIGUOUS_LOCATION", False),
                      "db.x": ("0", None, "MISSING_TABLE", False)}
    fps = {r.fully_qualified_table_name: (r.status, r.passed)
           for r in compare.compare_partition_fingerprints(base, cat).collect()}
    assert fps["db.t"] == ("SKIPPED", True)


def test_baseline_timestamp_cutoff_is_strict(spark):
    ms = _ms(spark, parts=[(1, 1, 11, "p=1", 10), (2, 1, 12, "p=2", 9)])
    base = spark.createDataFrame([("db.t", "s3a://b/db/t", 2, "x", 10)], BASE)
    cat = catalog.catalog_partitions_as_of(ms, compare.baseline_cutoffs(base, True)).first()
    assert (cat.partition_count, cat.partition_names) == (1, "p=2")


def test_verdicts_carry_one_sided_partitions_for_failures(spark):
    ms = _ms(spark, parts=[(1, 1, 11, "p=1", 1), (2, 1, 12, "p=7", 1)])
    objs = listing(spark, [("b", "db/t/p=1/f", 1), ("b", "db/t/p=0/f", 1)])
    inv = inventory.table_inventory(ms).where("table_name = 't'")
    base = storage.storage_baseline(inv, objs)
    rows = {r.check: r for r in compare.storage_catalog_verdicts(ms, base, objs).collect()}
    assert rows["count"].status == "MATCH" and rows["count"].only_in_storage == []
    fp = rows["fingerprint"]
    assert (fp.status, fp.only_in_storage, fp.only_in_catalog) == ("FINGERPRINT_MISMATCH", ["p=0"], ["p=7"])
    diff = {(r.partition_name, r.side) for r in compare.partition_diff(ms, inv, objs).collect()}
    assert diff == {("p=0", "storage_only"), ("p=7", "catalog_only")}


def test_snapshot_checks_treat_missing_as_empty(spark):
    rel = spark.createDataFrame([("A",), ("B",), ("C",)], "table_name string")
    sb = "table_name string, count long, fingerprint string, timestamp long"
    base = spark.createDataFrame([("A", 0, "", 0), ("B", 2, "x", 5), ("C", 1, "y", 5)], sb)
    rec = spark.createDataFrame([("B", 2, "x", 5), ("C", 1, "z", 5)], sb)
    counts = {r.table_name: r.status for r in snapshot.compare_snapshot_counts(rel, base, rec).collect()}
    assert counts == {"A": "MATCH", "B": "MATCH", "C": "MATCH"}
    fps = {r.table_name: (r.status, r.passed) for r in snapshot.compare_snapshot_fingerprints(rel, base, rec).collect()}
    assert fps == {"A": ("SKIPPED", True), "B": ("MATCH", True), "C": ("FINGERPRINT_MISMATCH", False)}


def test_baseline_row_diff_drops_rows_repeated_on_one_side(spark):
    sb = "table_name string, count long, fingerprint string, timestamp long"
    left = spark.createDataFrame([("a", 1, None, 0), ("a", 1, None, 0), ("b", 1, "", 0)], sb)
    right = spark.createDataFrame([("b", 1, "", 0), ("c", 1, "", 0)], sb)
    assert [r.table_name for r in snapshot.baseline_row_diff(left, right).collect()] == ["c"]


def test_inventory_drift(spark):
    from lakecheck.sources.metastore import Metastore
    ms = metastore(spark, dbs=[(1, "db")], sds=[(1, "s3a://b/1"), (2, "s3a://b/2")],
                   tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 5), (2, 1, 2, "u", "EXTERNAL_TABLE", 5),
                         (3, 1, 2, "new", "EXTERNAL_TABLE", 99), (4, 1, None, "v", "VIRTUAL_VIEW", 5)])
    restored_tbls = spark.createDataFrame([(1, 1, 1, "t", "MANAGED_TABLE", 5), (4, 1, None, "v", "VIRTUAL_VIEW", 5),
                                           (5, 1, 1, "x", "EXTERNAL_TABLE", 5)], ms.tbls.schema)
    restored = Metastore(ms.dbs, restored_tbls, ms.sds, ms.partition_keys, ms.partitions)
    got = {r.tbl_id: (r.change, r.changed_fields) for r in inventory.inventory_drift(ms, restored, 50).collect()}
    assert got == {1: ("changed", ["tbl_type"]), 2: ("missing_in_restored", []), 5: ("extra_in_restored", [])}


def test_census_and_orphans(spark):
    ms = metastore(spark, dbs=[(1, "default"), (2, "db"), (3, "empty")], sds=[(1, "s3a://b/1")],
                   tbls=[(1, 2, 1, "t", "EXTERNAL_TABLE", 5), (2, 9, 1, "u", "EXTERNAL_TABLE", 5),
                         (3, 2, 8, "w", "EXTERNAL_TABLE", 5)],
                   parts=[(1, 1, 11, "p=1", 1), (2, 7, 12, "p=2", 1)])
    census = {r.database_name: (r.table_count, r.empty_flag) for r in inventory.catalog_census(ms).collect()}
    assert census == {"default": (0, False), "db": (2, False), "empty": (0, True)}
    orphans = {(r.relation, r.id, r.reason, r.parent_id) for r in inventory.orphan_catalog_rows(ms).collect()}
    assert orphans == {("PARTITIONS", 2, "no_table", 7), ("TBLS", 2, "no_database", 9),
                       ("TBLS", 3, "no_descriptor", 8)}
    inv = {r.fully_qualified_table_name for r in inventory.table_inventory(ms).collect()}
    assert inv == {"db.t"}


def test_partition_location_outliers_and_location_text_conflicts(spark):
    ms = metastore(spark, dbs=[(1, "db")],
                   tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 0), (2, 1, 2, "u", "EXTERNAL_TABLE", 0),
                         (3, 1, 3, "w", "EXTERNAL_TABLE", 0)],
                   sds=[(1, "s3a://b/db/t"), (2, "s3://b/db/t/"), (3, "s3a://b/db/w"),
                        (11, "s3a://b/db/t/p=1"), (12, "s3a://other/db/t/p=2"), (13, "s3a://b/db/t10/p=3")],
                   parts=[(1, 1, 11, "p=1", 0), (2, 1, 12, "p=2", 0), (3, 1, 13, "p=3", 0)])
    out = {r.part_id for r in inventory.partition_location_outliers(ms).collect()}
    assert out == {2, 3}
    conflicts = {(r.fully_qualified_table_name, r.location_texts) for r in
                 inventory.location_text_conflicts(ms).collect()}
    assert conflicts == {("db.t", 2), ("db.u", 2)}


def test_verdicts_keep_a_nameless_table_whole_and_list_nameless_partitions_last(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, None, "EXTERNAL_TABLE", 0)],
                   sds=[(1, "s3a://b/db/t")], parts=[(1, 1, 11, "p=9", 5), (2, 1, 12, None, 5)])
    base = spark.createDataFrame([(None, "s3a://b/db/t", 1, "abc", 10)], BASE)
    objs = listing(spark, [("b", "db/t/p=1/f", 10)])
    rows = compare.storage_catalog_verdicts(ms, base, objs).collect()
    assert sorted((r.check, r.status) for r in rows) == [("count", "COUNT_MISMATCH"),
                                                        ("fingerprint", "FINGERPRINT_MISMATCH")]
    fp = [r for r in rows if r.check == "fingerprint"][0]
    assert (fp.only_in_storage, fp.only_in_catalog) == (["p=1"], ["p=9", None])
