"""Repairs of stored tables in the session's catalog."""

import os

import pytest

from lakecheck.operators import live_catalog, repair


@pytest.fixture()
def table(spark, scratch):
    """A stored table of which the catalog knows two partitions, one of them without a folder."""
    folder = os.path.join(scratch, "visits")
    rows = [(1, 2024, "a b"), (2, 2024, "a b"), (3, 2024, "50%+1"), (4, 2025, None), (4, 2025, None), (5, 2023, "old")]
    spark.createDataFrame(rows, "n int, year int, place string").write.partitionBy("year", "place").parquet(folder)
    name = f"visits_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql(f"CREATE TABLE {name} (n int, year int, place string) USING parquet PARTITIONED BY (year, place) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (year=2023, place='old') PARTITION (year=1999, place='gone')")
    os.rmdir(os.path.join(folder, "year=1999", "place=gone"))
    yield name, folder
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def changes(df):
    return sorted((r.partition_name, r.action, r.row_count) for r in df.collect())


def test_partitions_come_and_go_and_a_second_run_does_nothing(spark, table):
    name, _ = table
    dry = live_catalog.repair_live_tables(spark, [name], "sync")
    assert [(p, a) for p, a, _ in changes(dry)] == [
        ("year=1999/place=gone", "DROP"), ("year=2024/place=50%25+1", "ADD"), ("year=2024/place=a b", "ADD"),
        ("year=2025/place=__HIVE_DEFAULT_PARTITION__", "ADD")]
    assert spark.table(name).count() == 1
    done = live_catalog.repair_live_tables(spark, [name], "sync", dry_run=False)
    assert changes(done) == [("year=1999/place=gone", "DROP", 0), ("year=2024/place=50%25+1", "ADD", 1), ("year=2024/place=a b", "ADD", 2),
                             ("year=2025/place=__HIVE_DEFAULT_PARTITION__", "ADD", 2)]
    assert spark.table(name).count() == 6
    assert live_catalog.repair_live_tables(spark, [name], "sync", dry_run=False).isEmpty()


def test_add_mode_keeps_partitions_without_a_folder(spark, table):
    name, _ = table
    done = live_catalog.repair_live_tables(spark, [name], "add", dry_run=False)
    assert {a for _, a, _ in changes(done)} == {"ADD"}
    assert "year=1999/place=gone" in {r.partition_name for r in live_catalog.registered_partitions(spark, [name]).collect()}


def test_planned_actions_reach_the_catalog(spark, table):
    name, _ = table
    actions = spark.createDataFrame([(f"default.{name}", "year=2024/place=a b", "ADD"), ("default.other", "y=1", "DROP")],
                                    "fully_qualified_table_name string, partition_name string, action string")
    assert repair.apply_to_session_catalog(spark, actions, "add") == [f"default.{name}"]
    assert live_catalog.plan_live_repair(spark, [name], "add").isEmpty()


def test_an_unreadable_folder_stops_the_repair(spark, table):
    name, folder = table
    os.rename(folder, folder + "-moved")
    with pytest.raises(Exception, match="(?i)no such file|not found|does not exist"):
        live_catalog.repair_live_tables(spark, [name], "sync", dry_run=False)
    assert live_catalog.registered_partitions(spark, [name]).count() == 2


def test_unpartitioned_tables_are_skipped(spark, scratch):
    name = f"flat_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql(f"CREATE TABLE {name} (n int) USING parquet LOCATION '{scratch}/flat'")
    assert live_catalog.repair_live_tables(spark, [name], "sync", dry_run=False).isEmpty()
    spark.sql(f"DROP TABLE {name}")
