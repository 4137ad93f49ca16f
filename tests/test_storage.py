import hashlib

import pytest
from pyspark.sql import functions as F

from lakecheck.operators import inventory, storage
from lake import listing, metastore, ts

# Keys relative to the table location and the partition each one yields.
EDGE_KEYS = [
    ("y=1/m=2/f", "y=1/m=2"),
    ("y=1/x/m=2/f", "y=1/m=2"),
    ("y=1/a=b.csv", "y=1/a=b.csv"),
    ("_tmp/y=9/f", "y=9"),
    ("y=3/.f.crc", "y=3"),
    ("y=4/", "y=4"),
    (".st/y=8/f", None),
    ("f", None),
]


def _one_table(spark, location="s3a://bkt/db/t"):
    return metastore(spark, dbs=[(1, "db")], tbls=[(10, 1, 100, "t", "EXTERNAL_TABLE", 5)],
                     sds=[(100, location)])


def test_partition_names_follow_the_segment_rules(spark):
    ms = _one_table(spark)
    objs = listing(spark, [("bkt", f"db/t/{k}", 1000 + i) for i, (k, _) in enumerate(EDGE_KEYS)])
    got = {r.partition_name for r in storage.extract_partitions(inventory.table_inventory(ms), objs).collect()}
    assert got == {p for _, p in EDGE_KEYS if p}


def test_baseline_timestamp_counts_hidden_objects_and_fingerprint_sorts_by_code_point(spark):
    ms = _one_table(spark)
    objs = listing(spark, [("bkt", "db/t/month=2/f", 100), ("bkt", "db/t/month=10/f", 200),
                           ("bkt", "db/t/.st/month=3/f", 900), ("bkt", "db/t/month=2/f", 100)])
    row = storage.storage_baseline(inventory.table_inventory(ms), objs).collect()[0]
    assert row.partition_count == 2
    assert row.fingerprint == hashlib.sha256(b"month=10,month=2").hexdigest()
    assert row.timestamp == 900


def test_empty_location_gives_zero_and_empty_fingerprint(spark):
    ms = _one_table(spark)
    objs = listing(spark, [("bkt", "db/other/x=1/f", 100)])
    row = storage.storage_baseline(inventory.table_inventory(ms), objs).collect()[0]
    assert (row.partition_count, row.fingerprint, row.timestamp) == (0, "", 0)


def test_prefix_match_keeps_t1_apart_from_t10_and_handles_slashes_and_schemes(spark):
    ms = metastore(spark, dbs=[(1, "db")],
                   tbls=[(1, 1, 1, "t1", "EXTERNAL_TABLE", 5), (2, 1, 2, "t10", "EXTERNAL_TABLE", 5),
                         (3, 1, 3, "t1s", "EXTERNAL_TABLE", 5), (4, 1, 4, "v", "VIRTUAL_VIEW", 5)],
                   sds=[(1, "s3a://bkt/db/t1"), (2, "s3://bkt/db/t10/"), (3, "s3a://bkt/db/t1/"), (4, None)])
    objs = listing(spark, [("bkt", "db/t1/p=1/f", 1), ("bkt", "db/t10/p=2/f", 2), ("other", "db/t1/p=3/f", 3)])
    got = {(r.s3_location, r.key) for r in
           storage.objects_by_location(inventory.table_inventory(ms), objs).collect()}
    assert got == {("s3a://bkt/db/t1", "db/t1/p=1/f"), ("s3a://bkt/db/t1/", "db/t1/p=1/f"),
                   ("s3://bkt/db/t10/", "db/t10/p=2/f")}


def test_nested_locations_both_get_the_object(spark):
    ms = metastore(spark, dbs=[(1, "db")],
                   tbls=[(1, 1, 1, "a", "EXTERNAL_TABLE", 5), (2, 1, 2, "b", "EXTERNAL_TABLE", 5)],
                   sds=[(1, "s3a://bkt/db/a"), (2, "s3a://bkt/db/a/sub")])
    objs = listing(spark, [("bkt", "db/a/sub/p=1/f", 1)])
    got = storage.objects_by_location(inventory.table_inventory(ms), objs).select("s3_location").collect()
    assert sorted(r[0] for r in got) == ["s3a://bkt/db/a", "s3a://bkt/db/a/sub"]


def test_approximate_counts_are_close_and_zero_exactly(spark):
    ms = metastore(spark, dbs=[(1, "db")],
                   tbls=[(1, 1, 1, "a", "EXTERNAL_TABLE", 5), (2, 1, 2, "b", "EXTERNAL_TABLE", 5)],
                   sds=[(1, "s3a://bkt/db/a"), (2, "s3a://bkt/db/b")])
    objs = listing(spark, [("bkt", f"db/a/p={i}/f", 1) for i in range(3000)] + [("bkt", "db/b/f", 1)])
    got = {r.fully_qualified_table_name: r.partition_count_estimate for r in
           storage.approx_storage_partition_counts(inventory.table_inventory(ms), objs).collect()}
    assert abs(got["db.a"] - 3000) <= 150
    assert got["db.b"] == 0


def test_orphan_objects_summarised_by_top_two_levels(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "a", "EXTERNAL_TABLE", 5)],
                   sds=[(1, "s3a://bkt/db/a"), (7, "s3a://bkt/moved/p=1")])
    objs = spark.createDataFrame(
        [("bkt", "db/a/p=1/f", ts(1), 5),
         ("bkt", "db/gone/p=1/f", ts(2), 5),
         ("bkt", "db/gone/p=1/f", ts(2), 5),
         ("bkt", "db/gone/p=2/g", ts(3), 7),
         ("bkt", "moved/p=1/f", ts(4), 9),
         ("bkt", "top", ts(5), 11)],
        "bucket string, key string, last_modified timestamp, size long")
    got = {(r.top_prefix, r.object_count, r.total_bytes) for r in storage.orphan_objects(ms, objs).collect()}
    assert got == {("db/gone", 2, 12), ("top", 1, 11)}


@pytest.mark.parametrize("most", [0, 200_000])
def test_orphan_objects_of_odd_keys_and_places(spark, monkeypatch, most):
    monkeypatch.setattr(storage, "BROADCAST_MAX_LOCATIONS", most)
    places = ["s3a://b/db/t1/", "s3://b/db/t1/in/ner", "s3a://c", "hdfs://b/gone", None, "s3a://b/old/p=1", "s3a://b/db/t1/p=1", "s3a://b/old/p=1/q=2"]
    ms = metastore(spark, tbls=[(i, 1, i, "t", "T", 5) for i in range(5)] + [(9, 1, None, "t", "T", 5)],
                   sds=list(enumerate(places)))
    keys = [("b", k) for k in ("db/t1", "db/t1/", "db/t1/p=1/f", "db/t10/f", "DB/t1/f", "old/p=1", "old/p=1/q=2/f", "old/p=2/f",
                               "gone/f", "/db/t1/f", "db//t1/f", "", "top", None)] + [("c", "/f"), ("c", "f"), ("d", "db/t1/f")]
    objs = spark.createDataFrame([(b, k, ts(1), size) for b, k in keys for size in (3, None, 3)],
                                 "bucket string, key string, last_modified timestamp, size long")
    got = {(r.bucket, r.top_prefix): (r.object_count, r.total_bytes) for r in storage.orphan_objects(ms, objs).collect()}
    assert got == {(b, k): (1, 3) for b, k in [
        ("b", "db/t1"), ("b", "db/t10"), ("b", "DB/t1"), ("b", "old/p=1"), ("b", "old/p=2"), ("b", "gone/f"), ("b", "/db"), ("b", "db/"),
        ("b", ""), ("b", "top"), ("b", None), ("c", "f"), ("d", "db/t1")]}


def test_objects_in_table_folders_are_left_out_before_keys_are_cut_and_shuffled(spark):
    ms = _one_table(spark)
    plan = storage.orphan_objects(ms, listing(spark, [("bkt", "db/t/f", 1)]))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.partition("Generate explode")[2].partition("Aggregate")[0]


def test_objects_are_listed_once_and_those_of_a_folder_stay_together(spark):
    keys = [f"t/p={i:02}/{j}" for i in range(20) for j in range(10)] + [None]
    rows = [("b", k, ts(1), n) for n in (3, None, 5) for k in keys] + [("b", "none", ts(1), None)] * 2
    objs = spark.createDataFrame(rows, "bucket string, key string, last_modified timestamp, size long").repartition(7)
    once = storage.listed_once(objs)
    assert sorted(map(str, once.collect())) == sorted(map(str, objs.groupBy("bucket", "key").agg(F.max("size").alias("size")).collect()))
    parts = once.rdd.glom().map(lambda part: {r.key[:6] for r in part if r.key}).collect()
    assert sum(map(len, parts)) <= 21 + len(parts)


def test_declared_layout_follows_keys_in_order(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 5)],
                   sds=[(1, "s3a://bkt/db/t")], keys=[(1, "m", 1), (1, "y", 0)])
    keys = ["y=1/m=2/f", "y=2/a=b.csv", "_tmp/y=9/m=1/f", "m=1/y=1/f", "y=3/m=4/", "y=5/m=6/_SUCCESS",
            "y=7/m=/f", "y=8/m=9"]
    objs = listing(spark, [("bkt", f"db/t/{k}", 1) for k in keys])
    got = {r.partition_name for r in storage.declared_layout_partitions(ms, objs).collect()}
    assert got == {"y=1/m=2", "y=3/m=4"}


def test_declared_layout_single_key_reads_file_named_like_a_partition(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 5)],
                   sds=[(1, "s3a://bkt/db/t")], keys=[(1, "y", 0)])
    objs = listing(spark, [("bkt", "db/t/y=2/a=b.csv", 1), ("bkt", "db/t/_tmp/y=9/f", 1)])
    got = [r.partition_name for r in storage.declared_layout_partitions(ms, objs).collect()]
    assert got == ["y=2"]


def test_changes_since_backup(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 5),
                                                  (2, 1, 2, "u", "EXTERNAL_TABLE", 5)],
                   sds=[(1, "s3a://bkt/db/t"), (2, "s3a://bkt/db/u")],
                   parts=[(1, 1, 11, "p=1", 50), (2, 1, 12, "p=2", 150)])
    objs = listing(spark, [("bkt", "db/t/p=1/f", 10), ("bkt", "db/t/.h/p=3/f", 120),
                           ("bkt", "db/t/.h/p=3/f", 120), ("bkt", "db/u/p=1/f", 20)])
    rows = storage.changes_since_backup(ms, objs, 100).collect()
    assert [(r.fully_qualified_table_name, r.new_partitions, r.new_objects) for r in rows] == [("db.t", 1, 1)]
    assert rows[0].latest_change == ts(150)


def test_partition_name_is_null_without_equals(spark):
    df = spark.createDataFrame([("a/b",)], "k string")
    from lakecheck.functions.paths import partition_name
    assert df.select(partition_name(F.split("k", "/"))).first()[0] is None


def test_many_locations_take_the_shuffle_path_with_equal_results(spark, data_dir, monkeypatch):
    import os
    from lakecheck.plans import over_export as q

    folder = os.path.join(data_dir, "sf0.01")
    names = ["storage_baseline", "approx_storage_partition_counts", "orphan_objects", "changes_since_backup",
             "declared_layout_partitions", "objects_by_location"]
    broadcast = {n: sorted(map(tuple, getattr(q, n)(spark, folder).collect())) for n in names}
    monkeypatch.setattr(storage, "BROADCAST_MAX_LOCATIONS", 0)
    for n in names:
        assert sorted(map(tuple, getattr(q, n)(spark, folder).collect())) == broadcast[n], n
