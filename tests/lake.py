"""Tiny hand-built metastores and listings for the tests (all names made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from lakecheck.sources.metastore import Metastore

DBS = "DB_ID long, NAME string"
TBLS = "TBL_ID long, DB_ID long, SD_ID long, TBL_NAME string, TBL_TYPE string, CREATE_TIME long"
SDS = "SD_ID long, LOCATION string"
KEYS = "TBL_ID long, PKEY_NAME string, INTEGER_IDX int"
PARTS = "PART_ID long, TBL_ID long, SD_ID long, PART_NAME string, CREATE_TIME long"
LISTING = "bucket string, key string, last_modified timestamp, size long"


def metastore(spark: SparkSession, dbs=(), tbls=(), sds=(), keys=(), parts=()) -> Metastore:
    return Metastore(spark.createDataFrame(list(dbs), DBS), spark.createDataFrame(list(tbls), TBLS),
                     spark.createDataFrame(list(sds), SDS), spark.createDataFrame(list(keys), KEYS),
                     spark.createDataFrame(list(parts), PARTS))


def ts(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def listing(spark: SparkSession, rows):
    return spark.createDataFrame([(b, k, ts(t), 1) for b, k, t in rows], LISTING)
