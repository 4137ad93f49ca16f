"""Jobs after a restore, on made-up metastores with known answers."""

import pytest

from lakecheck.operators import metrics, recovery, storage
from lakecheck.operators.lake import LakeTable, lake_baseline
from lakecheck.operators.snapshot import live_snapshot
from lakecheck.plans import jobs
from lakecheck.sources.metastore import Metastore
from tests.lake import listing, metastore, ts

CUTOFF = 100
DBS = [(1, "sales")]
SDS = [(10, "s3a://lake/sales/orders/"), (20, "s3://lake/sales/items"), (30, None)]
KEYS = [(1, "y", 0), (2, "y", 0)]
ORIGINAL = dict(dbs=DBS, sds=SDS, keys=KEYS,
                tbls=[(1, 1, 10, "orders", "T", 50), (2, 1, 20, "items", "T", 150), (3, 9, 30, "view", "V", 60)],
                parts=[(1, 1, 91, "y=1", 50), (2, 1, 92, "y=2", 150)])
RESTORED = dict(ORIGINAL, tbls=[(1, 1, 10, "orders", "T", 50)], parts=[(3, 1, 93, "y=9", 50)])
STORED = [("lake", f"sales/{key}", 1) for key in ("orders/y=1/a", "orders/y=2/a", "orders/y=3/a", "items/y=1/a", "orders/_tmp/y=5/a")]


def test_catch_up_names_every_action_and_its_cause_and_leaves_nothing_to_do(spark, scratch):
    original, restored = metastore(spark, **ORIGINAL), metastore(spark, **RESTORED)
    plan = jobs.restore_catch_up_job(spark, original, restored, listing(spark, STORED), CUTOFF, dry_run=False, out_path=scratch + "/new")
    assert {tuple(r) for r in plan.collect()} == {
        (2, "sales.items", None, "CREATE_TABLE", "after_backup"), (3, None, None, "CREATE_TABLE", "lost_in_restore"),
        (1, "sales.orders", "y=1", "ADD", "lost_in_restore"), (1, "sales.orders", "y=2", "ADD", "after_backup"),
        (1, "sales.orders", "y=3", "ADD", "unregistered"), (2, "sales.items", "y=1", "ADD", "unregistered"),
        (1, "sales.orders", "y=9", "DROP", "not_in_storage")}
    new = Metastore(restored.dbs, spark.read.parquet(scratch + "/new/tbls"), restored.sds, restored.partition_keys,
                    spark.read.parquet(scratch + "/new/partitions"))
    assert recovery.restore_catch_up(original, new, listing(spark, STORED), CUTOFF).isEmpty()


def test_restore_differences_swap_with_the_sides(spark):
    original = metastore(spark, **ORIGINAL)
    restored = metastore(spark, **dict(ORIGINAL, tbls=[(1, 1, 10, "Orders", None, 50), (4, 1, 10, "new", "T", 70)]))
    changes = lambda a, b: {tuple(r)[1:] for r in recovery.restore_differences(a, b, CUTOFF).where("relation = 'TBLS'").collect()}
    assert changes(original, restored) == {
        ("1", "changed", "TBL_NAME", "orders", "Orders"), ("1", "changed", "TBL_TYPE", "T", None),
        ("3", "missing", None, None, None), ("4", "extra", None, None, None)}
    assert ("1", "changed", "TBL_TYPE", None, "T") in changes(restored, original)
    assert recovery.restore_differences(original, original, CUTOFF).isEmpty()


def test_unseen_data_is_what_no_registered_partition_covers(spark):
    ms = metastore(spark, **dict(ORIGINAL, sds=SDS + [(91, "s3://lake/sales/orders/y=1/"), (92, None)]))
    found = storage.unseen_data(ms, listing(spark, STORED + STORED[:2])).collect()
    assert {tuple(r) for r in found} == {(1, "sales.orders", 2, 2, 3), (2, "sales.items", 1, 1, 1)}


@pytest.mark.parametrize("most", [0, 200_000])
def test_unseen_data_of_odd_tables_and_keys(spark, monkeypatch, most):
    monkeypatch.setattr(storage, "BROADCAST_MAX_LOCATIONS", most)
    places = ["s3a://b/t", "s3://b/t/", "s3a://b/u", "s3a://b/w", "s3a://b/t/p=1", "s3a://b/t/p=2/q=1", "s3a://b/t/p=2", "s3a://b/w/", "s3a://c/far/p=9", "hdfs://b/u/p=1", None]
    tables = [(0, 1, 0, "t", "T", 5), (1, 1, 1, "same", "T", 5), (2, 9, 2, "u", "T", 5), (3, 1, 3, "w", "T", 5), (4, 1, 10, "nowhere", "T", 5), (0, 1, 0, "t", "T", 5)]
    parts = [(i, table, sd, None, 5) for i, (table, sd) in enumerate([(0, 4), (0, 5), (0, 6), (0, 4), (1, 8), (2, 9), (2, None), (3, 7), (None, 4)])]
    ms = metastore(spark, dbs=[(1, "d")], tbls=tables, sds=list(enumerate(places)), keys=[(i, "p", 0) for i in range(5)], parts=parts)
    sizes = [("b", "t/p=1/f", 1), ("b", "t/p=2/q=1/f", 2), ("b", "t/p=2/g", None), ("b", "t/p=3/f", 4), ("b", "t/p=3/g", None), ("b", "t/p=10/x/f", 8),
             ("b", "t/f", 16), ("b", "t/p=1/", 32), ("b", "t/_x/f", 64), ("b", "u/p=1/f", None), ("b", "w/f", 128), ("b", None, 256), ("b", "t", 512)]
    objects = spark.createDataFrame([(b, k, ts(1), n) for b, k, n in sizes * 2], "bucket string, key string, last_modified timestamp, size long")
    assert {tuple(r) for r in storage.unseen_data(ms, objects).collect()} == {(0, "d.t", 4, 28, 31), (1, "d.same", 7, 31, 31), (2, None, 1, None, None)}


def test_folders_are_compared_at_the_depths_of_their_own_tables_partitions(spark):
    plan = storage.unseen_data(metastore(spark, **ORIGINAL), listing(spark, STORED))._jdf.queryExecution().optimizedPlan().toString()
    assert any("Generate" in line and "array_contains(partition_depths" in line for line in plan.splitlines())


def test_unseen_data_adds_up_folders_from_ranges_of_keys(spark):
    plan = storage.unseen_data(metastore(spark, **ORIGINAL), listing(spark, STORED))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(bucket" in plan


def test_acceptance_runs_every_suite_and_keeps_failed_verdicts(spark, scratch):
    made = spark.createDataFrame([("t", "count", "1", "2", "COUNT_MISMATCH"), (None, "count", "1", "1", "MATCH"),
                                  ("t", "fingerprint", "", "", "SKIPPED")],
                                 "name string, check string, expected string, actual string, status string")
    report = jobs.recovery_acceptance_job(spark, {"storage": lambda: made}, scratch + "/a")
    rows = {(r.suite, r.check): tuple(r)[2:] for r in report.collect()}
    assert len(rows) == 7 and rows["storage", "count"] == (2, 1, 0, 1, False)
    assert rows["storage", "fingerprint"] == (1, 0, 1, 0, True) and rows["log", "row_count"] == (0, 0, 0, 0, True)

    def broken():
        raise OSError("unreadable")

    with pytest.raises(ExceptionGroup):
        jobs.recovery_acceptance_job(spark, {"snapshot": broken, "storage": lambda: made}, scratch + "/b")
    assert spark.read.parquet(scratch + "/b/failed").count() == 1


def test_live_snapshot_takes_any_relation_with_an_id_and_keeps_rows_per_parent(spark):
    frame = spark.createDataFrame
    relations = {"hms_partitions": frame([(1, 7, 50), (2, 7, 60), (3, 8, 150)], "PART_ID long, SD_ID long, CREATE_TIME long"),
                 "hms_tbls": frame([(1, 50)], "TBL_ID long, CREATE_TIME long"),
                 "params": frame([(7, "a"), (8, "b")], "SD_ID long, v string"), "other": frame([(1,)], "part_id long")}
    found = {r.table_name: (r["count"], r.timestamp) for r in live_snapshot(relations, CUTOFF).collect()}
    assert found == {"hms_partitions": (2, 60), "hms_tbls": (1, 50), "params": (2, 60)}


def test_lake_baseline_reads_folders_and_fails_on_a_missing_one(spark, scratch):
    rows = spark.sql("SELECT timestamp_ntz'1970-01-01 00:00:01' AS t, '1' AS d UNION ALL SELECT timestamp_ntz'1970-01-01 00:00:09', '2' "
                     "UNION ALL SELECT NULL, NULL")
    rows.write.partitionBy("d").parquet(scratch + "/x=1/timed")
    found = lake_baseline(spark, [LakeTable("timed", scratch + "/x=1/timed", "t")], 500).first()
    assert (found.row_count, found.partition_count) == (1, 3)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        lake_baseline(spark, [LakeTable("gone", scratch + "/gone")], 500)


def test_fingerprints_are_skipped_where_counts_differ(spark):
    checks = spark.createDataFrame([("s.t", 1, 2, "a", "b", "COUNT_MISMATCH", False)], "fully_qualified_table_name string, "
                                   "expected_count long, actual_count long, expected_fingerprint string, actual_fingerprint string, "
                                   "status string, passed boolean")
    none = spark.createDataFrame([], "fully_qualified_table_name string, expected long, actual long, status string, passed boolean")
    found = {r.check: (r.status, r.passed) for r in metrics.log_table_verdicts(none, checks).collect()}
    assert found == {"partition_count": ("COUNT_MISMATCH", False), "partition_fingerprint": ("SKIPPED", True)}
