import glob
import time

from pyspark.errors import AnalysisException

import pytest

from lakecheck.session import WorkTables, materialize


def test_work_tables_remove_only_their_own(spark):
    other = materialize(spark.range(3), "other")
    work = WorkTables(spark)
    mine = work.materialize(spark.range(5), "mine")
    path = work.paths[0]
    assert mine.count() == 5
    work.remove()
    assert work.paths == [] and other.count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)


def test_written_intermediates_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for d in folders for f in glob.glob(f"{d}/**/shuffle_*.data", recursive=True)}
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = files(), spark.conf.get(key)
    shuffled = spark.range(1000).repartition(3, "id")
    for written in (materialize(shuffled, "shuffled"), WorkTables(spark).materialize(shuffled, "shuffled")):
        end = time.time() + 20
        while files() - before and time.time() < end:
            time.sleep(0.1)
        assert not files() - before and written.count() == 1000
        before = files()
    assert spark.conf.get(key) == setting
