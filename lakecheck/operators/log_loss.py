"""Stretches of the status log that are missing or unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.operators.metrics import decoded_records

#: Offsets that one task looks at together.
RANGE = 1 << 20

def log_losses(raw: DataFrame, offsets_at_once: int = RANGE) -> DataFrame:
    """One row per unbroken run of lost offsets, as long as possible, by ``topic`` and ``partition``.

    An offset between the smallest and largest stored one is lost if no record has
    it (``missing``) or if its value doesn't decode (``undecodable``). ``after_time`` and
    ``before_time`` are those of the readable records around the run. A record stored
    twice counts once.

    Readable records are compared with the one before them inside ranges of offsets;
    the ends of those ranges are then compared across ranges. So no task holds a whole
    partition of the log, and a run of billions of offsets costs one row.
    """
    log = ["topic", "partition"]
    part = (F.floor(F.col("offset") / offsets_at_once)).alias("part")
    records = (decoded_records(raw).groupBy(*log, "offset", part)
               .agg(F.max("_decodable").alias("good"), F.min("log_time").alias("time")))
    mark = F.struct("place", "offset", "time")
    in_part = Window.partitionBy(*log, "part").orderBy("offset")
    placed = records.withColumn("place", F.row_number().over(in_part).cast("long")).withColumn("mark", F.when(F.col("good"), mark))
    inside = placed.select(*log, "mark", F.last("mark", ignorenulls=True).over(in_part.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    inside = inside.where("mark is not null and before is not null")

    # The rest is one row per range.
    parts = placed.groupBy(*log, "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high"), F.min("mark").alias("first"), F.max("mark").alias("last"))
    in_log = Window.partitionBy(*log).orderBy("part")
    earlier = in_log.rowsBetween(Window.unboundedPreceding, -1)
    shifted = lambda mark: F.when(F.col(mark).isNotNull(), F.struct((F.col(f"{mark}.place") + F.col("passed")).alias("place"), f"{mark}.offset", f"{mark}.time"))
    parts = parts.withColumn("passed", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = parts.select(*log, "part", "n", "low", "high", "passed", shifted("first").alias("first"), shifted("last").alias("last"))
    across = parts.select(*log, F.col("first").alias("mark"), F.last("last", ignorenulls=True).over(earlier).alias("before")).where("mark is not null")
    whole = parts.groupBy(*log).agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"), F.max("last").alias("last"))
    no_time = F.lit(None).cast("timestamp").alias("time")
    start = F.struct(F.lit(0).cast("long").alias("place"), (F.col("low") - 1).alias("offset"), no_time)
    end = F.struct((F.col("n") + 1).alias("place"), (F.col("high") + 1).alias("offset"), no_time)
    edges = (across.where("before is null").join(whole.select(*log, start.alias("start")), log).select(*log, "mark", F.col("start").alias("before"))
             .unionByName(whole.select(*log, end.alias("mark"), F.coalesce("last", start).alias("before"))))
    pairs = inside.unionByName(across.where("before is not null")).unionByName(edges)
    lost = F.col("mark.offset") - F.col("before.offset") - 1
    unread = F.col("mark.place") - F.col("before.place") - 1
    return pairs.where(lost > 0).select(
        *log, (F.col("before.offset") + 1).alias("first_offset"), (F.col("mark.offset") - 1).alias("last_offset"),
        (lost - unread).alias("missing"), unread.alias("undecodable"), F.col("before.time").alias("after_time"), F.col("mark.time").alias("before_time"))
