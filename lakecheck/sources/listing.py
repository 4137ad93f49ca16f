"""Object listings: a ready listing table, or a parallel listing of locations.

A listing is one row per object: ``bucket, key, last_modified, size`` (plus
``etag`` and ``storage_class`` when the store reports them).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.paths import location_bucket, location_prefix
from lakecheck.session import materialize

LISTED_SCHEMA = ("s3_location string, bucket string, key string, "
                 "last_modified timestamp, size long")


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """A listing already exported as a table (for example an S3 inventory)."""
    return spark.read.parquet(path)


def s3_root(bucket: str) -> str:
    return f"s3://{bucket}"


_ENTRY_SCHEMA = pa.schema([("is_dir", pa.bool_()), ("s3_location", pa.string()), ("bucket", pa.string()),
                           ("key", pa.string()), ("last_modified", pa.timestamp("us", tz="UTC")),
                           ("size", pa.int64())])
ENTRY_SCHEMA = "is_dir boolean, " + LISTED_SCHEMA
#: Listed objects that a task hands on together.
ROWS_AT_ONCE = 10_000
#: Entries after which the rest of a directory tree goes on to other tasks.
SPLIT_AFTER = 50_000


def _lister(root_for_bucket: Callable[[str], str], split_after: int, top: bool):
    """Lists ``(s3_location, bucket, prefix)`` rows: their objects, and the directories left for other tasks.

    Each tree is walked breadth first, one directory at a time, until ``split_after``
    entries are seen. A directory without entries exists only by its marker object,
    which stores report as a directory; it is listed as that object. The ``top``
    directory of a location is no such marker.
    """
    def entries(filesystem, root: str, base: str) -> Iterator[tuple]:
        from pyarrow import fs as pafs

        waiting, seen = deque([base]), 0
        while waiting and (not seen or seen < split_after):
            folder = waiting.popleft()
            found = filesystem.get_file_info(pafs.FileSelector(folder))
            seen += len(found)
            if not found and not (top and folder == base):
                yield False, folder[len(root) + 1:] + "/", None, 0
            for info in found:
                if info.type == pafs.FileType.File:
                    yield False, info.path[len(root) + 1:], info.mtime, info.size
                elif info.type == pafs.FileType.Directory:
                    waiting.append(info.path)
        for folder in waiting:
            yield True, folder[len(root) + 1:], None, None

    def list_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        from pyarrow import fs as pafs

        for batch in batches:
            for row in batch.to_pylist():
                filesystem, root = pafs.FileSystem.from_uri(root_for_bucket(row["bucket"]))
                root = root.rstrip("/")
                base = f"{root}/{row['prefix']}" if row["prefix"] else root
                for is_dir, key, last_modified, size in entries(filesystem, root, base):
                    yield {"is_dir": is_dir, "s3_location": row["s3_location"], "bucket": row["bucket"], "key": key,
                           "last_modified": last_modified, "size": size}

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list_rows(batches)
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(some, schema=_ENTRY_SCHEMA)
    return list_batches


def list_places(places: DataFrame, root_for_bucket: Callable[[str], str], num_tasks: int | None = None,
                split_after: int = SPLIT_AFTER) -> DataFrame:
    """Every object below each place (``s3_location``, ``bucket``, ``prefix``), hidden ones included.

    Listing goes in rounds. A task walks each of its directories until it has seen
    ``split_after`` entries; what is left is dealt out to all tasks in the next round.
    So a table that holds most of the lake, or one deep branch of it, keeps many tasks
    busy. Each round is written to the shared folder and survives a lost executor.
    One flat directory is listed by one task, as stores hand it out in order.
    A place that is missing or cannot be read fails the job: it is never taken as
    empty, so a repair can't drop the partitions of a mistyped bucket.
    """
    spread = num_tasks or 2 * places.sparkSession.sparkContext.defaultParallelism
    todo, rounds = places.select("s3_location", "bucket", "prefix"), []
    while True:
        lister = _lister(root_for_bucket, split_after, top=not rounds)
        rounds.append(materialize(todo.repartition(spread).mapInArrow(lister, ENTRY_SCHEMA), "listing"))
        left = rounds[-1].where("is_dir")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, [r.where("not is_dir").drop("is_dir") for r in rounds])
        todo = left.select("s3_location", "bucket", F.col("key").alias("prefix"))


def list_objects(locations: DataFrame, root_for_bucket: Callable[[str], str] = s3_root,
                 num_tasks: int | None = None, split_after: int = SPLIT_AFTER) -> DataFrame:
    """List every object under each ``s3_location``, as ``list_places`` does.

    ``root_for_bucket`` maps a bucket name to a filesystem URI (S3 by default).
    """
    places = (locations.where(F.col("s3_location").isNotNull())
              .select("s3_location").distinct()
              .select("s3_location", location_bucket(F.col("s3_location")).alias("bucket"),
                      location_prefix(F.col("s3_location")).alias("prefix"))
              .where(F.col("bucket").isNotNull()))
    return list_places(places, root_for_bucket, num_tasks, split_after)


def list_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The objects of some named folders anywhere: ``bucket`` is the name, ``key`` the path inside the folder."""
    roots = {name: folder if "://" in folder else "file://" + folder.removeprefix("file:") for name, folder in folders.items()}
    places = spark.createDataFrame([(folder, name, "") for name, folder in roots.items()], "s3_location string, bucket string, prefix string")
    return list_places(places, roots.__getitem__)
