import os

import pytest

from pyspark import TaskContext

from lakecheck.operators import inventory, storage
from lakecheck.plans import jobs
from lakecheck.sources.listing import list_objects
from lakecheck.sources.metastore import JdbcSource, Metastore, read_metastore
from lake import metastore


def test_jdbc_relation_scan_is_range_partitioned(spark, scratch):
    url = f"jdbc:derby:{os.path.join(scratch, 'hms')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, i % 3, i + 100, f"p=i{i}", 1000 + i) for i in range(1, 51)]
    spark.createDataFrame(rows, "PART_ID long, TBL_ID long, SD_ID long, PART_NAME string, CREATE_TIME long") \
        .write.jdbc(url, '"PARTITIONS"', properties=props)
    df = read_metastore(spark, JdbcSource(url, props, num_partitions=4), "partitions")
    assert df.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in df.collect()) == rows


def test_unknown_relation_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        read_metastore(spark, scratch, "COLUMNS_V2")


def test_listing_walks_every_object_including_hidden_ones(spark, scratch):
    root = os.path.join(scratch, "bkt")
    for rel in ["db/t/y=1/part-0", "db/t/.hive-staging/y=2/x", "db/t/_SUCCESS", "db/t10/y=3/f"]:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("x")
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 0)],
                   sds=[(1, "s3a://bkt/db/t")])
    listed = list_objects(inventory.table_inventory(ms), lambda bucket: f"file://{scratch}/{bucket}")
    keys = sorted(r.key for r in listed.collect())
    assert keys == ["db/t/.hive-staging/y=2/x", "db/t/_SUCCESS", "db/t/y=1/part-0"]
    base = storage.storage_baseline(inventory.table_inventory(ms), listed.drop("s3_location")).first()
    assert (base.partition_count, base.timestamp > 0) == (1, True)


def test_listing_keeps_partitions_that_are_only_a_directory_marker(spark, scratch):
    os.makedirs(os.path.join(scratch, "marked", "db/t/y=4/m=1"))
    locations = spark.createDataFrame([("s3a://marked/db/t",)], "s3_location string")
    listed = list_objects(locations, lambda bucket: f"file://{scratch}/{bucket}")
    assert [(r.key, r.size) for r in listed.collect()] == [("db/t/y=4/m=1/", 0)]


def test_listing_fails_on_a_missing_location(spark, scratch):
    os.makedirs(os.path.join(scratch, "present", "db"))
    for location in ["s3a://absent/db", "s3a://present/db/t"]:
        locations = spark.createDataFrame([(location,)], "s3_location string")
        with pytest.raises(Exception, match="(?i)no such file|not found|does not exist"):
            list_objects(locations, lambda bucket: f"file://{scratch}/{bucket}").collect()


def test_a_deep_branch_is_listed_by_many_tasks(spark, scratch):
    branch = os.path.join(scratch, "deep", "t")
    want = set()
    for depth in range(12):
        branch = os.path.join(branch, f"d={depth}")
        os.makedirs(branch)
        for i in range(5):
            want.add(os.path.relpath(os.path.join(branch, f"f{i}"), os.path.join(scratch, "deep")))
            open(os.path.join(branch, f"f{i}"), "w").close()
    tasks = os.path.join(scratch, "tasks")
    os.makedirs(tasks)

    def root(bucket):
        open(os.path.join(tasks, str(TaskContext.get().taskAttemptId())), "w").close()
        return f"file://{scratch}/{bucket}"

    locations = spark.createDataFrame([("s3a://deep/t",)], "s3_location string")
    listed = [r.key for r in list_objects(locations, root, split_after=10).collect()]
    assert set(listed) == want and len(listed) == len(want)
    assert len(os.listdir(tasks)) >= 6


def test_baseline_job_lists_storage_by_itself(spark, scratch):
    for rel in ["db/t/y=1/f", "db/t/y=2/f", "db/flat/f"]:
        path = os.path.join(scratch, "own", rel)
        os.makedirs(os.path.dirname(path))
        open(path, "w").close()
    tables = [(1, 1, 1, "t", "EXTERNAL_TABLE", 0), (2, 1, 2, "flat", "EXTERNAL_TABLE", 0)]
    places = [(1, "s3a://own/db/t"), (2, "s3a://own/db/flat/")]
    ms = metastore(spark, dbs=[(1, "db")], tbls=tables, sds=places)
    root = lambda bucket: f"file://{scratch}/{bucket}"
    found = jobs.storage_baseline_job(spark, ms, None, os.path.join(scratch, "baseline"), root_for_bucket=root).collect()
    assert {r.table_name: r.partition_count for r in found} == {"t": 2, "flat": 0}
    gone = metastore(spark, dbs=[(1, "db")], tbls=tables, sds=[places[0], (2, "s3a://own/db/gone")])
    with pytest.raises(Exception, match="(?i)no such file|not found|does not exist"):
        jobs.storage_baseline_job(spark, gone, None, os.path.join(scratch, "broken"), root_for_bucket=root)


def test_metastore_export_round_trip(spark, scratch):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 0)], sds=[(1, "s3a://b/t")])
    for name, df in [("hms_dbs", ms.dbs), ("hms_tbls", ms.tbls), ("hms_sds", ms.sds),
                     ("hms_partition_keys", ms.partition_keys), ("hms_partitions", ms.partitions)]:
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    back = Metastore.load(spark, scratch)
    assert [tuple(r) for r in back.tbls.collect()] == [tuple(r) for r in ms.tbls.collect()]
