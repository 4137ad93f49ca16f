"""Causes of failed log checks on made-up tables with known changes."""

import hashlib

from lakecheck.operators import catalog, log_differences, metrics
from tests.lake import metastore, ts

LATEST = ("fully_qualified_table_name string, schema string, table_name string, event_time long, timestamp_column string, "
          "row_count long, partition_count long, partition_fingerprint string")


def reported(name: str, rows: int, parts: list[str]):
    text = hashlib.sha256(",".join(parts).encode()).hexdigest() if parts else ""
    return f"db.{name}", "db", name, 9_500, None, rows, len(parts), text


def test_row_causes(spark):
    latest = spark.createDataFrame([reported(*x, []) for x in (("same", 2), ("lost", 3), ("twice", 2), ("more", 2), ("gone", 1))], LATEST)
    rows = {"same": [1, 2], "lost": [1], "twice": [1, 1, 2], "more": [1, 2, 3]}
    lake = spark.createDataFrame([(f"db.{t}", i, ts(5), None) for t, ids in rows.items() for i in ids] + [("db.same", 9, ts(11), None)],
                                 "table_name string, row_id long, dp_load_timestamp timestamp, event_ts timestamp")
    got = log_differences.row_causes(latest, metrics.row_counts_as_of(latest, lake), lake)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "db.lost": ("lost", -2), "db.twice": ("repeated", 1), "db.more": ("added", 1), "db.gone": ("unknown", None)}


def test_partition_causes(spark):
    tables = {"same": ["a=1"], "grown": ["a=1", "a=2", "a=3"], "changed": ["a=9", "a=2", "a=3"], "new": ["a=1"], "renamed": ["a=8"]}
    latest = spark.createDataFrame([reported("same", 0, ["a=1"]), reported("grown", 0, ["a=1", "a=2"]), reported("changed", 0, ["a=1", "a=2"]),
                                    reported("new", 0, []), reported("renamed", 0, ["a=1"]), reported("gone", 0, ["a=1"])], LATEST)
    ms = metastore(spark, dbs=[(1, "DB")], tbls=[(i, 1, i, t, "T", 1) for i, t in enumerate(tables)],
                   parts=[(10 * i + j, i, None, p, 1) for i, names in enumerate(tables.values()) for j, p in enumerate(names)])
    checks = metrics.compare_partition_metrics(latest, catalog.catalog_partition_metrics(ms))
    got = log_differences.partition_causes(latest, checks, ms)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "db.grown": ("grown", 1), "db.changed": ("changed", 1), "db.new": ("grown", 1), "db.renamed": ("changed", 0), "db.gone": ("unknown", None)}
