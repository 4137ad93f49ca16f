"""Spark queries against their reference SQL, run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from lakecheck.operators.latency import READ_LATENCY_SAMPLES_SQL
from lakecheck.plans import over_export as q
from lakecheck.plans.reference_sql import BY_QUERY

TABLES = ("hms_dbs", "hms_tbls", "hms_sds", "hms_partition_keys", "hms_partitions", "info_columns",
          "object_listing", "latency_samples", "restored_tbls", "restored_partitions", "status_log",
          "lake_rows")
SCALES = ("sf0.01", "odd")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(tuple(x.values()) if isinstance(x, dict) else x)) for k, x in value.items()))
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir, scale, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cons[scale] = con
    yield cons


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, duck, data_dir, scale, name):
    sql = BY_QUERY[name]
    got = _rows(tuple(r) for r in getattr(q, name)(spark, os.path.join(data_dir, scale)).collect())
    want = _rows(duck[scale].execute(sql).fetchall())
    assert got == want


@pytest.mark.parametrize("scale", [*SCALES, "sf0.1"])
def test_approximate_partition_counts_are_close_to_exact(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = {(r.fully_qualified_table_name, r.s3_location): r.partition_count
             for r in q.storage_baseline(spark, folder).collect()}
    approx = {(r.fully_qualified_table_name, r.s3_location): r.partition_count_estimate
              for r in q.approx_storage_partition_counts(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key
        assert (approx[key] == 0) == (n == 0), key


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_percentiles_fall_at_their_ranks(spark, duck, data_dir, scale):
    samples = duck[scale].execute(
        f"SELECT table_name, list(latency_ms ORDER BY latency_ms) FROM ({READ_LATENCY_SAMPLES_SQL}) s GROUP BY table_name").fetchall()
    exact = dict(samples)
    got = q.approx_latency_percentiles(spark, os.path.join(data_dir, scale)).collect()
    assert {r.table_name for r in got} == set(exact)
    for r in got:
        values = exact[r.table_name]
        assert r.samples == len(values)
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            slack = max(1, len(values) // 10000 + 1)
            lo = max(0, math.ceil(p * len(values)) - 1 - slack)
            hi = min(len(values) - 1, math.ceil(p * len(values)) - 1 + slack)
            assert values[lo] <= v <= values[hi], (r.table_name, p)
