from lakecheck.operators import latency


def _samples(spark, rows):
    return latency.read_latency_samples(
        spark.createDataFrame(rows, "table_name string, latency string, timestamp string"))


def test_read_samples_keeps_integers_only(spark):
    rows = [("a", "1999", "10"), ("a", " 2999 ", "20"), ("a", "", "30"), ("a", "NaN", "40"), ("a", "1.5E3", "50"),
            ("a", None, "60"), ("a", "-5", "70"), ("a", "1", "99999999999999999999"), ("a", "1999", "10")]
    got = [(r.latency_ms, r.timestamp_ms) for r in _samples(spark, rows).collect()]
    assert sorted(got) == [(-5, 70), (1999, 10), (1999, 10), (2999, 20)]


def test_stats_truncate_min_and_max_but_not_average(spark):
    s = _samples(spark, [("a", "1999", "10"), ("a", "2999", "20"), ("b", "150000", "15")])
    got = {r.table_name: r for r in latency.latency_stats(s).collect()}
    a = got["a"]
    assert (a.min_latency_sec, a.max_latency_sec, a.max_latency_ms) == (1, 2, 2999)
    assert abs(a.avg_latency_sec - 2.499) < 1e-12
    b = got["b"]
    assert (b.min_latency_min, b.max_latency_min) == (2, 2) and abs(b.avg_latency_min - 2.5) < 1e-12
    bounded = latency.latency_stats(s, after_ms=10, before_ms=20).collect()
    assert [r.table_name for r in bounded] == ["b"]


def test_slowest_tables_top_k_with_ties(spark):
    s = _samples(spark, [("c", "5", "1"), ("b", "9", "1"), ("a", "9", "1"), ("d", "1", "1")])
    got = [(r.rank, r.table_name) for r in latency.slowest_tables(latency.latency_stats(s), 3).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_report_periods_are_strict(spark):
    s = _samples(spark, [("a", "1000", "1758963599999"), ("a", "2000", "1758963600000"),
                         ("b", "3000", "1759136400001"), ("c", "4000", "1759568437000"),
                         ("c", "5000", "1759568437001")])
    got = {(r.period, r.table_name, r.max_latency_ms) for r in latency.latency_report(s).collect()}
    assert got == {("A", "a", 1000), ("B", "b", 3000), ("C", "c", 5000)}


def test_percentiles_are_sample_values_near_the_exact_rank(spark):
    import math
    values = list(range(1, 1001))
    s = _samples(spark, [("a", str(v), "1") for v in values])
    r = latency.approx_latency_percentiles(s).first()
    assert r.samples == 1000
    for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
        assert abs(values.index(got) + 1 - math.ceil(q * 1000)) <= 10
