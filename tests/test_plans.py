"""Plan shape: no cartesian products and no Python evaluation in the operators."""

import os

import pytest

from lakecheck.plans import over_export as q

CHECKED = ["storage_baseline", "objects_by_location", "extract_partitions", "orphan_objects",
           "declared_layout_partitions", "repair_sync_partitions", "catalog_partitions_as_of",
           "partition_diff", "changes_since_backup", "approx_storage_partition_counts",
           "extract_metrics", "latest_metrics", "row_counts_as_of", "compare_partition_metrics",
           "latency_report", "last_latency_ranking", "inventory_drift"]
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_cartesian_product_or_python(spark, data_dir, name):
    plan = _plan(getattr(q, name)(spark, os.path.join(data_dir, "sf0.001")))
    for word in BANNED:
        assert word not in plan, f"{name} plan contains {word}"


def test_listing_scan_reads_only_needed_columns(spark, data_dir):
    plan = getattr(q, "storage_baseline")(spark, os.path.join(data_dir, "sf0.001"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "etag" not in text and "storage_class" not in text


def test_exact_digest_runs_python_only_as_one_streamed_md5(spark, data_dir):
    plan = _plan(q.snapshot_baseline(spark, os.path.join(data_dir, "sf0.001")))
    for word in BANNED:
        if word != "MapInPandas":
            assert word not in plan, f"snapshot_baseline plan contains {word}"
    assert "MapInPandas" in plan
