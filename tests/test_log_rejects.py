"""Status-log rejects against a plain-Python decoding of every stored record."""

import json
import os

import pyarrow.parquet as pq
import pytest

from lakecheck.plans import over_export as q


def _reason(value):
    if value is None:
        return "undecodable_value"
    try:
        envelope = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "undecodable_value"
    if not isinstance(envelope, dict):
        return "undecodable_value"
    steps = envelope.get("steps")
    step = steps.get("post_create_table_metric") if isinstance(steps, dict) else None
    if isinstance(step, dict) and step.get("job_outcome") == "SUCCESS":
        message = step.get("job_exit_message")
        try:
            parsed = json.loads(message) if isinstance(message, str) else None
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return "bad_metric"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_match_a_plain_decoding(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = {}
    for r in pq.read_table(os.path.join(folder, "status_log.parquet")).to_pylist():
        reason = _reason(r["value"])
        if reason:
            text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
            want[(r["partition"], r["offset"])] = (reason, text)
    got = {(r.partition, r.offset): (r.reason, r.value_text) for r in q.status_log_rejects(spark, folder).collect()}
    assert got == want
