"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "lakecheck",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with AQE on and the session zone in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written artifacts.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lakecheck-")
    sc.setCheckpointDir(local)
    return local


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/lakecheck/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside drop their shuffle files when they end, not when the driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df, name: str = "intermediate"):
    """Write a small, reused intermediate to the shared folder and read it back.

    Used for per-table results that several branches of a plan read: they are
    computed once (a single job), the lineage is cut, and the copy survives the
    loss of an executor.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    with shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class WorkTables:
    """Intermediate tables of one call, which it can remove once their last reader is done.

    Only tables written through this object are removed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def materialize(self, df, name: str):
        """Write an intermediate to the shared folder and read it back."""
        self.paths.append(new_work_path(self.spark, name))
        with shuffles_removed(self.spark):
            df.write.mode("errorifexists").parquet(self.paths[-1])
        return self.spark.read.parquet(self.paths[-1])

    def remove(self) -> None:
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self.paths:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(conf).delete(path, True)
