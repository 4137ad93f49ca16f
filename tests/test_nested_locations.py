"""Nested table folders on a small lake."""

import pytest

from lakecheck.operators import nested_locations as nested
from lakecheck.operators import storage
from lakecheck.operators.nested_locations import nested_locations
from lake import listing, ts


def test_objects_belong_to_the_innermost_place(spark):
    places = ["s3a://b/db", "s3://b/db/t/", "s3a://b/db/t", "s3a://b/db/t/sub/deep", "s3a://b/db/t1", "s3a://c/x", None, "hdfs://b/db"]
    tables = spark.createDataFrame([(p,) for p in places], "location string")
    objects = listing(spark, [("b", "db/loose", 1), ("b", "db/t/f", 1), ("b", "db/t/f", 1), ("b", "db/t/sub/f", 1), ("b", "db/t/sub/deep/p=1/f", 1), ("b", "db/t10/f", 1), ("b", "top", 1)])
    size = objects.first()["size"]
    found = {r.place: tuple(r)[1:] for r in nested_locations(tables, objects).collect()}
    assert found == {"b/db": (1, None, 0, 2, 2 * size, 5 * size), "b/db/t": (2, "b/db", 1, 2, 2 * size, 3 * size),
                     "b/db/t/sub/deep": (1, "b/db", 2, 1, size, size), "b/db/t1": (1, "b/db", 1, 0, 0, 0), "c/x": (1, None, 0, 0, 0, 0)}


@pytest.mark.parametrize("most", [0, 200_000])
def test_odd_keys_and_places(spark, monkeypatch, most):
    monkeypatch.setattr(storage, "BROADCAST_MAX_LOCATIONS", most)
    tables = spark.createDataFrame([(p,) for p in ["s3a://b", "s3a://b/t", "s3a://b/t/x/y", "s3a://b/t/x/y/z", "s3a://c/t", "s3a://d/alone"]], "location string")
    sizes = [("b", "top", 1), ("b", "/f", 2), ("b", "/t/f", 4), ("b", "t", 8), ("b", "t/", 16), ("b", "t//f", 32), ("b", "t/x/f", 64),
             ("b", "t/x/y/f", None), ("b", "t/x/y/z/_h/f", 128), ("b", None, 256), ("b", "", 512), ("c", "T/f", 1024)]
    objects = spark.createDataFrame([(b, k, ts(1), n) for b, k, n in sizes * 2], "bucket string, key string, last_modified timestamp, size long")
    found = {r.place: tuple(r)[1:] for r in nested_locations(tables, objects).collect()}
    assert found == {"b/": (1, None, 0, 2, 6, 6), "b/t": (1, None, 0, 3, 112, 240), "b/t/x/y": (1, "b/t", 1, 1, 0, 128),
                     "b/t/x/y/z": (1, "b/t", 2, 1, 128, 128), "c/t": (1, None, 0, 0, 0, 0), "d/alone": (1, None, 0, 0, 0, 0)}


def test_without_tables_or_objects(spark):
    tables, objects = spark.createDataFrame([("s3a://b/t",)], "location string"), listing(spark, [("b", "t/f", 1)])
    assert nested_locations(tables.limit(0), objects).isEmpty()
    assert [tuple(r) for r in nested_locations(tables, objects.limit(0)).collect()] == [("b/t", 1, None, 0, 0, 0, 0)]


def test_only_places_with_paths_inside_are_joined_to_the_paths(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(nested, "materialize", lambda rows, name: kept.setdefault(name, rows))
    tables = spark.createDataFrame([(f"s3a://b/db/t{p}",) for p in ["", "/p=1", "/p=2", "/p=3"]], "location string")
    nested_locations(tables, listing(spark, [("b", "db/t/p=1/f", 1), ("b", "db/t/p=2/_tmp/f", 1)]))
    assert {r.prefix for r in kept["outer-places"].collect()} == {"db/t", "db/t/p=2"}
