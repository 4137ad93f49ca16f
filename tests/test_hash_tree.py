"""Digest trees against a comparison of all rows."""

import os
from collections import Counter

import pytest

from lakecheck.operators import hash_tree, recovery
from lakecheck.operators.snapshot import rows_as_of
from lakecheck.plans.over_export import BACKUP_TIME_S, snapshot_difference_ranges
from lakecheck.sources.metastore import Metastore

FIELDS = "id long, name string, at int"


def leaves(a, b):
    trees = [hash_tree.grow_tree(x, "id", ["id", "name", "at"]) for x in (a, b)]
    return sorted(r.node for r in hash_tree.differing_leaves(*trees, within=[]).collect())


def test_only_changed_ranges_are_found(spark):
    rows = [(i, f"n{i}", i % 7) for i in range(0, 300_000, 50)] + [(None, "lost", 1), (10**15, "far", None)]
    same = spark.createDataFrame(rows, FIELDS)
    assert leaves(same, same.repartition(7)) == []
    changed = {(2_000, "n2000", 2_000 % 7): (2_000, "n2000", None), (299_950, "n299950", 299_950 % 7): None, (None, "lost", 1): (None, "found", 1)}
    other = [changed.get(r, r) for r in rows]
    other = [r for r in other if r is not None] + [(10**15, "far", None), (70_001, None, None)]
    assert leaves(same, spark.createDataFrame(other, FIELDS)) == [-1, 2_000 >> 10, 70_001 >> 10, 299_950 >> 10, 10**15 >> 10]
    assert leaves(same, same.limit(0)) == sorted({-1 if i is None else i >> 10 for i, *_ in rows})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranges_of_an_export_equal_a_full_comparison(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    sides = [Metastore.load(spark, folder), Metastore.load(spark, folder, "restored")]
    want = set()
    for name, keys in recovery.ROW_KEYS.items():
        counts = []
        for ms in sides:
            rows = rows_as_of(ms.relation(name), ms, BACKUP_TIME_S).drop("parent_create_time")
            counts.append(Counter((r[keys[0]] >> 10, *r) for r in rows.select(sorted(rows.columns)).collect()))
        want |= {(name, row[0] << 10) for row in (counts[0] - counts[1]) + (counts[1] - counts[0])}
    found = snapshot_difference_ranges(spark, folder).collect()
    assert {(r.relation, r.first_id) for r in found} == want and len(found) == len(want)
    assert all(r.last_id - r.first_id == 1023 for r in found)


def test_rows_outside_differing_ranges_are_not_joined(spark):
    rows = spark.range(100_000).selectExpr("id as TBL_ID", "'x' as TBL_NAME")
    ranges = spark.createDataFrame([("TBLS", 2048), ("TBLS", 5120)], "relation string, first_id long")
    kept = recovery._row_values(rows, "TBLS", ranges, {"TBLS": (2048, 6143)}, "o")
    assert kept.count() == 2048
    assert recovery._row_values(rows, "TBLS", ranges, {}, "o").isEmpty()
