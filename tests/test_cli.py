"""The command line over a folder of exported tables."""

import os

import pytest

from lakecheck.plans import cli


def test_a_check_takes_one_batch_of_a_manifest(spark, data_dir, scratch):
    export = os.path.join(data_dir, "sf0.001")
    rows = lambda run: spark.read.parquet(f"{scratch}/{run}/result")
    cli.main(["manifest", "--export", export, "--out", f"{scratch}/m"])
    wanted = {r[0] for r in rows("m").where("batch = 1").select("fully_qualified_table_name").collect()}
    cli.main(["storage-check", "--export", export, "--out", f"{scratch}/one", "--manifest", f"{scratch}/m/manifest", "--batch", "1"])
    got = {r[0] for r in rows("one").select("fully_qualified_table_name").collect()}
    assert got and got == wanted and len(wanted) < rows("m").count()


def test_the_catalog_is_rebuilt_from_the_listing(spark, data_dir, scratch):
    cli.main(["rebuild", "--export", os.path.join(data_dir, "sf0.001"), "--out", f"{scratch}/new"])
    assert spark.read.parquet(f"{scratch}/new/partitions").count() == spark.read.parquet(
        f"{scratch}/new/result").groupBy().sum("partition_count").first()[0]


def test_a_batch_needs_its_manifest():
    with pytest.raises(SystemExit):
        cli.main(["repair", "--export", "/exports", "--out", "/runs/1", "--batch", "1"])
