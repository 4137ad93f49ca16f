import os

import pyarrow.parquet as pq
import pytest

from lakecheck.operators import latency, metrics
from lakecheck.plans import over_export
from lakecheck.sources.status_log import read_status_log
from lakecheck.streaming import folds


def _split_log(data_dir, scratch, parts):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "status_log.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(scratch, f"log-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_metrics_stream_equals_batch_across_restart(spark, data_dir, scratch):
    files = _split_log(data_dir, scratch, 4)
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    folds.latest_metrics_stream(spark, src, ckpt, out, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    folds.latest_metrics_stream(spark, src, ckpt, out, max_files_per_trigger=1)
    streamed = folds.read_latest_state(spark, out)
    batch = metrics.latest_metrics(metrics.extract_metrics(read_status_log(spark, src)))
    cols = list(metrics.METRIC_COLUMNS)
    assert _rows(streamed, cols) == _rows(batch, cols)
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert _rows(rejects, ["partition", "offset", "reason"]) == _rows(
        metrics.status_log_rejects(read_status_log(spark, src)), ["partition", "offset", "reason"])


def test_last_latency_stream_equals_batch(spark, data_dir, scratch):
    files = _split_log(data_dir, scratch, 3)
    src = os.path.dirname(files[0])
    out, ckpt = os.path.join(scratch, "lat"), os.path.join(scratch, "lat-ckpt")
    folds.last_latency_stream(spark, src, ckpt, out, max_files_per_trigger=1, file_glob="log-*.parquet")
    streamed = folds.read_latest_state(spark, out)
    batch = latency.last_latency_ranking(latency.step_latency(read_status_log(spark, files)))
    assert _rows(streamed, ["table_key", "latency_sec"]) == _rows(batch, ["table_key", "latency_sec"])


def _export_log(data_dir, scratch, parts):
    """A folder with a status log in one file, or in a folder of several."""
    files = _split_log(data_dir, scratch, parts)
    log = os.path.join(scratch, "export", "status_log.parquet")
    os.makedirs(os.path.dirname(log) if parts == 1 else log)
    for f in files:
        os.rename(f, log if parts == 1 else os.path.join(log, os.path.basename(f)))
    return os.path.dirname(log)


@pytest.mark.parametrize("parts", [1, 3])
def test_last_latency_stream_reads_one_or_many_files(spark, data_dir, scratch, parts):
    folder, cols = _export_log(data_dir, scratch, parts), ["table_key", "latency_sec"]
    assert _rows(over_export.last_latency_stream(spark, folder), cols) == _rows(over_export.last_latency_ranking(spark, folder), cols)


@pytest.mark.parametrize("parts", [1, 3])
def test_latest_metrics_stream_reads_one_or_many_files(spark, data_dir, scratch, parts):
    folder, cols = _export_log(data_dir, scratch, parts), list(metrics.METRIC_COLUMNS)
    assert _rows(over_export.latest_metrics_stream(spark, folder), cols) == _rows(over_export.latest_metrics(spark, folder), cols)
