import pytest

from lakecheck.operators import repair
from lakecheck.plans import jobs
from lake import listing, metastore


def _lake(spark):
    ms = metastore(spark, dbs=[(1, "db")],
                   tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 0), (2, 1, 2, "flat", "EXTERNAL_TABLE", 0)],
                   sds=[(1, "s3a://b/db/t"), (2, "s3a://b/db/flat")], keys=[(1, "p", 0)],
                   parts=[(70, 1, 17, "p=7", 5)])
    objs = listing(spark, [("b", "db/t/p=0/f", 1), ("b", "db/t/p=1/f", 1), ("b", "db/flat/f", 1)])
    return ms, objs


def _names(ms, table_id=1):
    return sorted(r.PART_NAME for r in ms.partitions.where(f"TBL_ID = {table_id}").collect())


def test_candidates_skip_unpartitioned_tables(spark):
    ms, _ = _lake(spark)
    got = {r.fully_qualified_table_name: r.action for r in repair.repair_candidates(ms).collect()}
    assert got == {"db.t": "repair", "db.flat": "skip_unpartitioned"}
    assert repair.repair_candidates(ms, tables=" T ,").count() == 1


def test_add_only_keeps_catalog_only_partitions(spark):
    ms, objs = _lake(spark)
    actions = repair.repair_add_partitions(ms, objs, repair.repair_candidates(ms))
    assert sorted((r.partition_name, r.action) for r in actions.collect()) == [("p=0", "ADD"), ("p=1", "ADD")]
    after = repair.apply_to_export(ms, actions, 100)
    assert _names(after) == ["p=0", "p=1", "p=7"]
    assert _names(ms) == ["p=7"]


def test_sync_adds_and_drops_then_reaches_a_fixpoint(spark):
    ms, objs = _lake(spark)
    cands = repair.repair_candidates(ms)
    actions = repair.repair_sync_partitions(ms, objs, cands)
    assert sorted((r.partition_name, r.action) for r in actions.collect()) == [
        ("p=0", "ADD"), ("p=1", "ADD"), ("p=7", "DROP")]
    after = repair.apply_to_export(ms, actions, 100)
    assert _names(after) == ["p=0", "p=1"]
    assert repair.repair_sync_partitions(after, objs, repair.repair_candidates(after)).count() == 0
    fix = {r.fully_qualified_table_name: (r.rounds_with_actions, r.final_partition_count, r.converged)
           for r in repair.repair_fixpoint(ms, objs, cands).collect()}
    assert fix == {"db.t": (1, 2, True)}


def test_an_empty_listing_is_refused(spark):
    _, objs = _lake(spark)
    with pytest.raises(repair.ListingUnavailable):
        repair.ensure_listing_readable(objs.limit(0))


def test_fixpoint_drops_a_partition_without_a_name(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 0)],
                   sds=[(1, "s3a://b/db/t")], keys=[(1, "p", 0)],
                   parts=[(1, 1, 11, "p=1", 5), (2, 1, 12, None, 5)])
    objs = listing(spark, [("b", "db/t/p=1/f", 10), ("b", "db/t/p=2/f", 10)])
    cands = repair.repair_candidates(ms)
    row = repair.repair_fixpoint(ms, objs, cands).first()
    assert (row.rounds_with_actions, row.final_partition_count, row.converged) == (1, 2, True)
    actions = repair.repair_sync_partitions(ms, objs, cands)
    repaired = repair.apply_to_export(ms, actions, 100)
    assert sorted(r.PART_NAME for r in repaired.partitions.collect()) == ["p=1", "p=2"]


def test_tables_without_a_name_keep_their_partitions(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, None, "EXTERNAL_TABLE", 0), (2, 1, 2, None, "EXTERNAL_TABLE", 0)],
                   sds=[(1, "s3a://b/db/lost"), (2, "s3a://b/db/also")], keys=[(1, "p", 0), (2, "p", 0)],
                   parts=[(1, 1, 11, "p=1", 5), (2, 1, 12, "p=2", 5), (3, 2, 13, "p=1", 5)])
    objs = listing(spark, [("b", "db/lost/p=1/f", 10), ("b", "db/lost/p=2/f", 10), ("b", "db/also/p=1/f", 10), ("b", "db/also/p=3/f", 10)])
    cands = repair.repair_candidates(ms)
    for plan in (repair.repair_add_partitions, repair.repair_sync_partitions):
        assert [(r.TBL_ID, r.partition_name, r.action) for r in plan(ms, objs, cands).collect()] == [(2, "p=3", "ADD")]
    fixed = repair.repair_fixpoint(ms, objs, cands).collect()
    assert sorted((r.rounds_with_actions, r.final_partition_count, r.converged) for r in fixed) == [(0, 2, True), (1, 2, True)]
    assert jobs.partition_repair_job(spark, ms, objs, "sync").count() == 1
