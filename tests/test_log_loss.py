"""Lost stretches of the log against a plain walk over all offsets. All records are made up."""

import datetime
import os
import random

import pytest

from lakecheck.operators.log_loss import log_losses
from lakecheck.operators.metrics import decode_status_log

RAW = "topic string, partition int, offset long, timestamp timestamp, value binary"
START = datetime.datetime(2025, 1, 1)


def walked(records):
    """``records`` has, by log, the time and readability of each stored offset."""
    found = []
    for log, stored in records.items():
        offset, last = min(stored), max(stored)
        while offset <= last:
            first = offset
            while offset <= last and not stored.get(offset, (None, False))[1]:
                offset += 1
            if offset > first:
                bad = sum(o in stored for o in range(first, offset))
                found.append((*log, first, offset - 1, offset - first - bad, bad, stored.get(first - 1, (None,))[0], stored.get(offset, (None,))[0]))
            offset += 1
    return sorted(found, key=repr)


@pytest.mark.parametrize("at_once", [4, 64, 1 << 20])
def test_runs_match_a_walk_over_all_offsets(spark, at_once):
    draw = random.Random(2)
    records = {}
    for log in [("a", 0), ("a", 1), ("b", 0), ("all bad", 0), ("one", 3), ("fine", 0)]:
        share = {"all bad": 0.0, "one": 1.0, "fine": 1.0}.get(log[0], 0.8)
        offsets = [7] if log[0] == "one" else range(5, 300) if log[0] == "fine" else [o for o in range(5, 300) if draw.random() < 0.7 and not 90 < o < 170]
        records[log] = {o: (START + datetime.timedelta(seconds=o), draw.random() < share) for o in offsets}
    rows = [(*log, o, time, b'{"run_id":"x"}' if good else draw.choice([b"{", b"\xff", None])) for log, stored in records.items() for o, (time, good) in stored.items()]
    found = log_losses(spark.createDataFrame(rows + rows[::5], RAW), at_once).collect()
    assert sorted(map(tuple, found), key=repr) == walked(records)


def test_a_gap_of_billions_is_one_row(spark):
    rows = [("t", 0, 1, START, b"{}"), ("t", 0, 5_000_000_000, START, b"{}")]
    assert [(r.first_offset, r.last_offset, r.missing) for r in log_losses(spark.createDataFrame(rows, RAW)).collect()] == [(2, 4_999_999_999, 4_999_999_998)]
    assert log_losses(spark.createDataFrame([], RAW)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_log_matches_a_walk(spark, data_dir, scale):
    raw = spark.read.parquet(os.path.join(data_dir, scale, "status_log.parquet"))
    good = {(r.partition, r.offset) for r in decode_status_log(raw).collect()}
    records = {}
    for r in raw.select("topic", "partition", "offset", "timestamp").collect():
        records.setdefault((r.topic, r.partition), {})[r.offset] = (r.timestamp, (r.partition, r.offset) in good)
    assert sorted(map(tuple, log_losses(raw).collect()), key=repr) == walked(records)
