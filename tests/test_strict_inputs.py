"""Inputs that must be told apart exactly. All values are made up for the tests."""

import pytest

from lakecheck.operators.metrics import decode_status_log
from lakecheck.streaming.folds import read_latest_state, _state_writer

RAW = "topic string, partition int, offset long, timestamp timestamp, value binary"


@pytest.mark.parametrize("text, valid", [
    ('{"run_id":"x"}', True), (' {"run_id":"x","steps":{}} ', True), ('{}', True), ('{"run_id":"x"} trailing', False),
    ('{"run_id":"x"}{"run_id":"y"}', False), ('{"run_id":"a\nb"}', False), ('{"run_id":"x"', False), ("[1]", False),
    ("1", False), ("", False), ('{"run_id":"x"},"w":{}', False)])
def test_only_a_single_json_object_decodes(spark, text, valid):
    raw = spark.createDataFrame([("t", 0, 1, None, text.encode())], RAW)
    assert decode_status_log(raw).count() == int(valid)


def test_a_partly_written_state_is_not_read(spark, scratch):
    write = _state_writer(scratch)
    write(spark.createDataFrame([("t", 1), ("u", 2)], "name string, n long"), 4)
    spark.createDataFrame([("t", 9)], "name string, n long").write.parquet(f"{scratch}/state/batch_id=4/attempt=zz")
    assert {tuple(r) for r in read_latest_state(spark, scratch).collect()} == {("t", 1), ("u", 2)}
