import hashlib

import pytest
from pyspark.sql import functions as F

from lakecheck.functions.hashing import bucket_sums, bucketed_digest, digest_of_sums, ordered_digest
from lakecheck.operators import catalog, snapshot
from lake import metastore

ROWS = [(2, "b"), (10, "a"), (2, None)]


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_plain_digest_matches_hashlib(spark):
    df = spark.createDataFrame(ROWS, "a long, b string")
    row = ordered_digest(df, ["a", "b"], "plain").first()
    expected = _md5("".join(_md5(t).upper() for t in ["2,b", "2,null", "10,a"])).upper()
    assert (row["count"], row["fingerprint"]) == (3, expected)
    assert expected == "388B18294F88B3FEC2CA9E1CADC1C40F"


def test_record_digest_matches_hashlib(spark):
    df = spark.createDataFrame(ROWS, "a long, b string")
    row = ordered_digest(df, ["a", "b"], "record").first()
    expected = _md5("".join(_md5(t) for t in ["(2,b)", "(2,)", "(10,a)"]))
    assert row["fingerprint"] == expected == "60a1f6f1b6391b4eb9af500a9e556c5c"


def test_record_text_quotes_special_values(spark):
    df = spark.createDataFrame([("a b", 'q"x', "", "p\\q", "(z)")], "a string, b string, c string, d string, e string")
    row = ordered_digest(df, ["a", "b", "c", "d", "e"], "record").first()
    text = '("a b","q""x","","p\\\\q","(z)")'
    assert row["fingerprint"] == _md5(_md5(text))


def test_empty_relation_has_empty_fingerprint(spark):
    df = spark.createDataFrame([], "a long, b string")
    for style in ("plain", "record"):
        row = ordered_digest(df, ["a", "b"], style).first()
        assert (row["count"], row["fingerprint"]) == (0, "")
    assert bucketed_digest(df, ["a", "b"]).first()["fingerprint"] == ""


@pytest.mark.parametrize("style", ["plain", "record", "bucketed"])
def test_digest_ignores_row_order_and_partitioning(spark, style):
    rows = [(i % 7, f"v{i % 5}" if i % 3 else None) for i in range(500)]
    a = spark.createDataFrame(rows, "a long, b string").repartition(7)
    b = spark.createDataFrame(list(reversed(rows)), "a long, b string").repartition(3, "b")
    fa = (bucketed_digest(a, ["a", "b"]) if style == "bucketed" else ordered_digest(a, ["a", "b"], style)).first()
    fb = (bucketed_digest(b, ["a", "b"]) if style == "bucketed" else ordered_digest(b, ["a", "b"], style)).first()
    assert fa["fingerprint"] == fb["fingerprint"]
    changed = a.withColumn("b", F.when((F.col("a") == 3) & (F.col("b") == "v1"), "w").otherwise(F.col("b")))
    fc = (bucketed_digest(changed, ["a", "b"]) if style == "bucketed"
          else ordered_digest(changed, ["a", "b"], style)).first()
    assert fc["fingerprint"] != fa["fingerprint"]


def test_bucketed_text_is_unambiguous(spark):
    a = spark.createDataFrame([("a,b", "c")], "x string, y string")
    b = spark.createDataFrame([("a", "b,c")], "x string, y string")
    assert bucketed_digest(a, ["x", "y"]).first()["fingerprint"] != bucketed_digest(b, ["x", "y"]).first()["fingerprint"]


def test_partition_fingerprints_by_name_and_by_id(spark):
    ms = metastore(spark, dbs=[(1, "DB")], tbls=[(1, 1, 1, "T", "EXTERNAL_TABLE", 0)],
                   sds=[(1, "s3a://b/db/t")],
                   parts=[(1, 1, 11, "d=2", 1), (2, 1, 12, "d=10", 1), (3, 1, 13, "d=1", 1)])
    by_id = catalog.catalog_partition_metrics(ms).first()
    assert (by_id.database_name, by_id.table_name, by_id.partition_count) == ("db", "t", 3)
    assert by_id.fingerprint == "96c1cec378cd803cdea71bc67c20e95ae46d2d235bafdc31a5b8f210061fa8a3"
    cut = spark.createDataFrame([("s3a://b/db/t", None)], "s3_location string, cutoff_s long")
    by_name = catalog.catalog_partitions_as_of(ms, cut).first()
    assert by_name.partition_names == "d=1,d=10,d=2"
    assert by_name.fingerprint == "488f2026e016bc50792c77e8d2e9697c707bad8dc3fb6f31964af413798b8dd2"


def test_as_of_cutoffs_differ_by_operator(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 100)],
                   sds=[(1, "s3a://b/db/t"), (11, "s3a://b/db/t/p=1")],
                   parts=[(1, 1, 11, "p=1", 100)])
    cut = spark.createDataFrame([("s3a://b/db/t", 100)], "s3_location string, cutoff_s long")
    assert catalog.catalog_partitions_as_of(ms, cut).first().partition_count == 0
    kept = snapshot.rows_as_of(ms.partitions, ms, 100).collect()
    assert len(kept) == 1 and kept[0].parent_create_time == 100


def test_rows_as_of_parent_rules(spark):
    ms = metastore(spark, dbs=[(1, "db")], tbls=[(1, 1, 1, "t", "EXTERNAL_TABLE", 50)],
                   sds=[(1, "s3a://b/db/t"), (11, "s3a://b/db/t/p=1"), (12, "s3a://b/db/t/p=2")],
                   parts=[(1, 1, 11, "p=1", 100), (2, 1, 12, "p=2", 300), (3, 9, 13, "p=3", 10)])
    sds = snapshot.rows_as_of(ms.sds, ms, 200).collect()
    assert [(r.SD_ID, r.parent_create_time) for r in sds] == [(11, 100)]
    dbs = snapshot.rows_as_of(ms.dbs, ms, 0).collect()
    assert [(r.DB_ID, r.parent_create_time) for r in dbs] == [(1, None)]
    parts = {r.PART_ID for r in snapshot.rows_as_of(ms.partitions, ms).collect()}
    assert parts == {1, 2, 3}


def test_copied_catalog_rows_list_a_column_once(spark):
    cols = spark.createDataFrame(
        [("public", "T", "BASE TABLE", "TBL_ID", "bigint", 1),
         ("public", "T", "BASE TABLE", "TBL_ID", "bigint", 1),
         ("public", "T", "BASE TABLE", "NAME", "text", 2),
         ("public", "T", "BASE TABLE", "BLOB", "bytea", 3)],
        "table_schema string, table_name string, table_type string, column_name string, "
        "data_type string, ordinal_position int")
    row = snapshot.fingerprint_columns(cols).first()
    assert row["columns"] == ["tbl_id", "name"]
    assert snapshot.relation_layouts(cols) == {"T": [("TBL_ID", "bigint"), ("NAME", "text"), ("BLOB", "bytea")]}


def test_digest_follows_row_order_across_many_partitions(spark):
    rows = [(i % 97, f"v{i % 13}" if i % 11 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b string").repartition(7)
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    text = "".join(_md5(f"{a},{'null' if b is None else b}").upper() for a, b in ordered)
    row = ordered_digest(df, ["a", "b"], "plain").first()
    assert (row["count"], row["fingerprint"]) == (3000, _md5(text).upper())


def test_digest_of_no_rows(spark):
    df = spark.createDataFrame(ROWS, "a long, b string")
    empty = ordered_digest(df.limit(0), ["a", "b"], "record").first()
    assert (empty["count"], empty["fingerprint"], empty["timestamp"]) == (0, "", 0)


def test_bucketed_digest_matches_its_definition(spark):
    rows = [(i % 41, None if i % 7 == 0 else f"n{i % 5};x") for i in range(500)] + [(None, "")]
    df = spark.createDataFrame(rows, "a long, b string").repartition(5)

    def framed(v):
        return "N" if v is None else f"{len(str(v))}:{v}"

    hashes = [_md5(";".join(framed(v) for v in r)) for r in rows]
    buckets = {}
    for h in hashes:
        buckets.setdefault(h[:2], []).append(h)
    lines = [f"{b}:{len(hs)}:{sum(int(h[:16], 16) for h in hs)}:{sum(int(h[16:], 16) for h in hs)}"
             for b, hs in sorted(buckets.items())]
    row = bucketed_digest(df, ["a", "b"], 2).first()
    assert (row["count"], row["bucket_count"]) == (len(rows), len(buckets))
    assert row["fingerprint"] == _md5("\n".join(lines))


def test_bucket_sums_of_two_halves_give_the_digest_of_the_whole(spark):
    whole = spark.range(200).selectExpr("id AS a", "concat('n', id % 7) AS b")
    halves = [bucket_sums(whole.where(f"a % 2 = {i}"), ["a", "b"]) for i in (0, 1)]
    assert digest_of_sums(halves[0].unionByName(halves[1])).first() == bucketed_digest(whole, ["a", "b"]).first()


def test_wide_rows_are_not_sorted_in_the_task_that_hashes_them(spark):
    df = spark.range(1000).selectExpr("id AS a", "repeat('x', 50) AS b").repartition(4)
    plan = ordered_digest(df, ["a", "b"], "plain")._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("MapInPandas"):]
    assert "SinglePartition" in below or "RoundRobinPartitioning(1)" in below
    assert below.index("_i") < below.index("rangepartitioning")
