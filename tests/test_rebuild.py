"""Definitions rebuilt from a made-up listing, and loaded back as a metastore."""

import pytest

from lakecheck.operators import rebuild, repair
from lakecheck.plans import jobs
from tests.lake import listing

KEYS = ["sales/orders/y=2024/m=1/a", "sales/orders/y=2024/m=1/a", "sales/orders/y=2024/m=02/b", "sales/orders/y=2025/m=1/",
        "sales/orders/_tmp/y=9/m=9/a", "sales/orders/y=2025/m=3/.part",
        "plain/a", "plain/b=c", "top", "y=1/lost/z=2/a",
        "mixed/y=1/a", "mixed/b", "sales/late/y=1/more/z=2/a", "sales/odd/=1/a", "sales/odd/k==/a"]


def test_tables_follow_from_their_folders(spark, scratch):
    got = jobs.catalog_rebuild_job(spark, listing(spark, [("lake", k, 1) for k in KEYS]), scratch + "/new")
    assert {r[0].removeprefix("s3a://lake/"): tuple(r)[1:] for r in got.collect()} == {
        "sales/orders": (["y", "m"], ["int", "string"], 2, 2),
        "plain": ([], [], 0, 2),
        "mixed": (None, None, 1, 2),
        "sales/late": (["y"], ["int"], 1, 1),
        "sales/odd/=1": ([], [], 0, 1),
        "sales/odd": (["k"], ["string"], 1, 1)}


def test_a_rebuilt_metastore_needs_no_repair(spark, scratch):
    stored = listing(spark, [("lake", k, 1) for k in KEYS[:7]])
    jobs.catalog_rebuild_job(spark, stored, scratch + "/new")
    ms = rebuild.rebuilt_metastore(spark, scratch + "/new/tables", scratch + "/new/partitions", created_s=5)
    found = ms.tbls.join(ms.dbs, "DB_ID").join(ms.sds, "SD_ID").select("NAME", "TBL_NAME", "LOCATION").collect()
    assert {tuple(r) for r in found} == {("sales", "orders", "s3a://lake/sales/orders"), ("default", "plain", "s3a://lake/plain")}
    parts = ms.partitions.join(ms.sds, "SD_ID").select("PART_NAME", "LOCATION").collect()
    assert {tuple(r) for r in parts} == {(p, f"s3a://lake/sales/orders/{p}") for p in ("y=2024/m=1", "y=2024/m=02")}
    data = stored.where("key not like '%/' and key not like '%/.%'")
    assert repair.repair_sync_partitions(ms, data, repair.repair_candidates(ms)).isEmpty()


def test_an_unreadable_listing_is_not_an_empty_lake(spark, scratch):
    with pytest.raises(repair.ListingUnavailable):
        jobs.catalog_rebuild_job(spark, listing(spark, []), scratch + "/new")
