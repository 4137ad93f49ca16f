import pytest

from lakecheck.operators import batching

INV = ("fully_qualified_table_name string, table_prefix string, partition_count long, "
       "last_create_time long")


def _inv(spark, rows):
    return spark.createDataFrame(rows, INV)


def test_round_robin_largest_first(spark):
    inv = _inv(spark, [("d.a", "a", 40, 0), ("d.b", "b", 30, 0), ("d.c", "c", 20, 0), ("d.e", "e", 10, 0)])
    got = batching.batch_by_partition_count(inv, 3).orderBy("partition_count", ascending=False).collect()
    assert [r.batch for r in got] == [2, 3, 1, 2]


def test_round_robin_ties_by_name(spark):
    inv = _inv(spark, [("d.b", "b", 5, 0), ("d.a", "a", 5, 0)])
    got = {r.fully_qualified_table_name: r.batch for r in batching.batch_by_partition_count(inv, 3).collect()}
    assert got == {"d.a": 2, "d.b": 3}


def test_create_time_groups_newest_first(spark):
    inv = _inv(spark, [(f"d.t{i}", "t", 0, 100 - i) for i in range(7)])
    got = batching.batch_by_create_time(inv, 3).orderBy("last_create_time", ascending=False).collect()
    assert [r.batch for r in got] == [2, 2, 2, 3, 3, 4, 4]


def test_prefix_batches_keep_prefixes_together(spark):
    inv = _inv(spark, [("d.a_1", "a", 0, 0), ("d.a_2", "a", 0, 0), ("d.b_1", "b", 0, 0), ("d.c_1", "c", 0, 0)])
    with_b = {r.fully_qualified_table_name: r.batch for r in batching.batch_by_prefix(inv, 2).collect()}
    assert with_b == {"d.a_1": 2, "d.a_2": 2, "d.b_1": 1, "d.c_1": 2}
    without = {r.fully_qualified_table_name: r.batch for r in batching.batch_by_prefix(inv).collect()}
    assert without == {"d.a_1": 2, "d.a_2": 2, "d.b_1": 3, "d.c_1": 4}


def test_stages_use_integer_division(spark):
    df = spark.createDataFrame([(f"d.t{i}", "t", i) for i in range(1, 6)],
                               "fully_qualified_table_name string, table_prefix string, batch long")
    got = batching.assign_stages(df, 5, 2).collect()
    assert [(r.batch, r.stage) for r in got] == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)]


def test_more_stages_than_batches_is_an_error(spark):
    df = spark.createDataFrame([("d.t", "t", 1)], "fully_qualified_table_name string, table_prefix string, batch long")
    with pytest.raises(ValueError):
        batching.assign_stages(df, 2, 3)


def test_unknown_strategy_is_an_error(spark):
    with pytest.raises(ValueError):
        batching.batch_tables(_inv(spark, [("d.a", "a", 1, 1)]), "random", 3)


def test_stage_summary_and_select_batch(spark):
    df = spark.createDataFrame([("d.a", 2, 1), ("d.b", 1, 1), ("d.c", 2, 1), ("d.d", 3, 2)],
                               "fully_qualified_table_name string, batch long, stage long")
    got = {r.stage: (r.batches, r.tables_count) for r in batching.stage_summary(df).collect()}
    assert got == {1: ([1, 2], 3), 2: ([3], 1)}
    assert batching.select_batch(df, batch=2).count() == 2
    assert batching.select_batch(df, batch=2, stage=2).count() == 0
    assert batching.select_batch(df).count() == 4


def test_scope_to_manifest_keeps_each_row_once(spark):
    rows = spark.createDataFrame([("d.a", 1), ("d.b", 2)], "fully_qualified_table_name string, v long")
    manifest = spark.createDataFrame([("d.a",), ("d.a",), ("D.B",)], "fully_qualified_table_name string")
    assert [r.v for r in batching.scope_to_manifest(rows, manifest).collect()] == [1]
