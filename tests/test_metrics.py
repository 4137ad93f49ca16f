import datetime as dt
import json

from lakecheck.operators import metrics
from lake import ts

LOG = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
STEP = "post_create_table_metric"


def _record(partition, offset, metric=None, outcome="SUCCESS", message=None, start=1, end=3):
    if message is None and metric is not None:
        message = json.dumps(metric)
    steps = {STEP: {"job_outcome": outcome, "job_exit_message": message, "start_ts": start, "end_ts": end}}
    value = json.dumps({"run_id": f"r{offset}", "steps": steps}).encode()
    return ("log", partition, offset, ts(1), None, bytearray(value))


def _metric(table, event_time, **extra):
    return {"catalog": "hive", "schema": "s", "table_name": table, "event_time": event_time, **extra}


def test_latest_prefers_newest_event_then_lowest_position(spark):
    rows = [_record(0, 4, _metric("t", 10, row_count=1)), _record(0, 9, _metric("t", 10, row_count=2)),
            _record(1, 1, _metric("t", 5, row_count=3)), _record(0, 12, _metric("u", 7, row_count=4)),
            _record(0, 13, _metric("u", 3, row_count=5))]
    raw = spark.createDataFrame(rows + rows[:1], LOG)
    got = {r.fully_qualified_table_name: (r.offset, r.row_count) for r in
           metrics.latest_metrics(metrics.extract_metrics(raw)).collect()}
    assert got == {"s.t": (4, 1), "s.u": (12, 4)}


def test_defaults_for_missing_fields_and_nulls(spark):
    raw = spark.createDataFrame([_record(0, 1, {"schema": "S", "table_name": "T", "row_count": None})], LOG)
    r = metrics.extract_metrics(raw).first()
    assert (r.fully_qualified_table_name, r.event_time, r.row_count, r.partition_count,
            r.partition_fingerprint, r.timestamp_column) == ("S.T", 0, 0, 0, "", None)


def test_rejects_and_skipped_outcomes(spark):
    good = _record(0, 1, _metric("t", 1))
    failed = _record(0, 2, _metric("t", 2), outcome="FAILED")
    bad_metric = _record(0, 3, message="metrics collected")
    null_metric = _record(0, 4, outcome="SUCCESS", message=None)
    truncated = ("log", 0, 5, ts(1), None, bytearray(b'{"run_id": "x", "steps": {'))
    not_utf8 = ("log", 0, 6, ts(1), None, bytearray(b'\xff\xfe{"a": 1}'))
    null_value = ("log", 0, 7, ts(1), None, None)
    array_value = ("log", 0, 8, ts(1), None, bytearray(b"[1, 2]"))
    no_steps = ("log", 0, 9, ts(1), None, bytearray(b'{"run_id": "y"}'))
    raw = spark.createDataFrame([good, failed, bad_metric, null_metric, truncated, not_utf8, null_value,
                                 array_value, no_steps, truncated], LOG)
    rejects = {r.offset: r.reason for r in metrics.status_log_rejects(raw).collect()}
    assert rejects == {3: "bad_metric", 4: "bad_metric", 5: "undecodable_value", 6: "undecodable_value",
                       7: "undecodable_value", 8: "undecodable_value"}
    assert [r.offset for r in metrics.extract_metrics(raw).collect()] == [1]
    decoded = {r.offset: r.steps for r in metrics.decode_status_log(raw).collect()}
    assert sorted(decoded) == [1, 2, 3, 4, 9] and decoded[9] == {}
    text = {r.offset: r.value_text for r in metrics.status_log_rejects(raw).collect()}
    assert text[6].startswith("�") and text[7] is None


def test_filter_metrics_is_exact(spark):
    rows = [_record(0, 1, {**_metric("t", 100), "catalog": "hive"}),
            _record(0, 2, {**_metric("T", 100), "catalog": "hive"}),
            _record(0, 3, {**_metric("t", 200), "catalog": "other"})]
    m = metrics.extract_metrics(spark.createDataFrame(rows, LOG))
    assert {r.offset for r in metrics.filter_metrics(m, catalogs=" hive, ,", tables="t").collect()} == {1}
    assert {r.offset for r in metrics.filter_metrics(m, until_ms=150).collect()} == {1, 2}


def test_row_counts_count_up_to_the_next_whole_second(spark):
    lake = spark.createDataFrame(
        [("s.t", 1, dt.datetime(2023, 11, 14, 22, 13, 21), None),
         ("s.t", 2, dt.datetime(2023, 11, 14, 22, 13, 21, 1), None),
         ("s.t", 3, None, None),
         ("s.u", 4, None, dt.datetime(2020, 1, 1)),
         ("s.u", 5, None, dt.datetime(2030, 1, 1)),
         ("s.v", 6, None, None)],
        "table_name string, row_id long, dp_load_timestamp timestamp, event_ts timestamp")
    latest = spark.createDataFrame(
        [("s.t", 1700000000000, None, 1), ("S.T", 1700000000999, "", 1), ("s.u", 1700000000000, "event_ts", 1),
         ("s.u2", 1, None, 0), ("s.v", 1, "dp_load_timestamp", 1), ("s.w", 1, None, 1)],
        "fully_qualified_table_name string, event_time long, timestamp_column string, row_count long")
    got = {r.fully_qualified_table_name: (r.time_column_used, r.actual_count)
           for r in metrics.row_counts_as_of(latest, lake).collect()}
    assert got == {"s.t": ("dp_load_timestamp", 1), "S.T": ("dp_load_timestamp", 1),
                   "s.u": ("event_ts", 1), "s.u2": (None, None), "s.v": ("dp_load_timestamp", None),
                   "s.w": (None, None)}
    shuffled = {r.fully_qualified_table_name: (r.time_column_used, r.actual_count)
                for r in metrics.row_counts_as_of(latest, lake, max_broadcast_tables=0).collect()}
    assert shuffled == got
    verdicts = {r.fully_qualified_table_name: r.status
                for r in metrics.compare_row_counts(latest, metrics.row_counts_as_of(latest, lake)).collect()}
    assert verdicts["s.t"] == "MATCH" and verdicts["s.w"] == "MISSING_TABLE"


def test_partition_metrics_against_catalog(spark):
    latest = spark.createDataFrame(
        [("S.T", "S", "T", 2, "ab"), ("s.u", "s", "u", 1, "x"), ("s.v", "s", "v", 1, "y"), ("s.z", "s", "z", 0, "")],
        "fully_qualified_table_name string, schema string, table_name string, partition_count long, "
        "partition_fingerprint string")
    cat = spark.createDataFrame([("s", "t", 2, "ab"), ("s", "u", 2, "x"), ("s", "v", 1, "q")],
                                "database_name string, table_name string, partition_count long, fingerprint string")
    got = {r.fully_qualified_table_name: (r.actual_count, r.actual_fingerprint, r.status)
           for r in metrics.compare_partition_metrics(latest, cat).collect()}
    assert got == {"S.T": (2, "ab", "MATCH"), "s.u": (2, "x", "COUNT_MISMATCH"),
                   "s.v": (1, "q", "FINGERPRINT_MISMATCH"), "s.z": (-1, "", "MISSING_TABLE")}


def test_folds_do_not_need_collapsed_copies(spark, data_dir):
    import os
    from lakecheck.sources.status_log import read_status_log
    raw = read_status_log(spark, os.path.join(data_dir, "sf0.01", "status_log.parquet"))
    cols = list(metrics.METRIC_COLUMNS)
    fast = metrics.latest_metrics(metrics.extract_metrics(raw, collapse=False)).select(*cols).collect()
    exact = metrics.latest_metrics(metrics.extract_metrics(raw)).select(*cols).collect()
    assert sorted(map(tuple, fast)) == sorted(map(tuple, exact))
    keys = metrics.extract_metrics(raw).select("partition", "offset")
    assert keys.count() == keys.distinct().count()
