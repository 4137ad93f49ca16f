"""Tables inside other tables' folders, and which of them owns each stored object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.paths import candidate_prefixes, folder_of, key_segments, prefix_at, prefix_depth
from lakecheck.operators.storage import listed_once, place_depths, with_place
from lakecheck.session import materialize

PLACE = ["bucket", "prefix"]


def nested_locations(tables: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per distinct place of ``tables`` (``location``), with what lies around and inside it.

    ``root_place`` is the outermost place around it, ``depth`` the number of places around
    it. Each stored object belongs to the innermost place that holds it
    (``own_objects``, ``own_bytes``); ``total_bytes`` covers the places inside as well. Objects
    listed twice count once. Tables without a readable location are left out.

    Places and folders with objects are added up together by path, since most folders are
    places themselves. Few places have another path inside. Only these outer places are
    joined to the paths, once per depth that they have.
    """
    folders = listed_once(listing).select("bucket", folder_of(F.col("key")).alias("prefix"), F.lit(0).alias("tables"),
                                          F.lit(1).alias("objects"), F.col("size").alias("bytes"))
    located = with_place(tables, "location").select(*PLACE, F.lit(1).alias("tables"), F.lit(0).alias("objects"), F.lit(0).alias("bytes"))
    paths = (located.unionByName(folders.where("prefix is not null")).groupBy(*PLACE)
             .agg(F.sum("tables").alias("tables"), F.sum("objects").alias("objects"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))
    paths = materialize(paths.withColumn("depth", prefix_depth(F.col("prefix"))), "paths")

    places = paths.where("tables > 0").select(*PLACE, "depth")
    above = candidate_prefixes(key_segments(F.col("prefix")), place_depths(places)[0])["prefix"]
    outer = materialize(places.join(paths.select("bucket", F.explode(above).alias("prefix")).distinct(), PLACE, "left_semi"), "outer-places")
    depths, few = place_depths(outer)
    for depth in depths:
        level = outer.where(F.col("depth") == depth).select(
            F.col("bucket").alias("_bucket"), F.col("prefix").alias("_prefix"), F.lit(depth).alias(f"outer_{depth}"))
        inside = (F.col("bucket") == F.col("_bucket")) & (prefix_at(F.col("prefix"), depth) == F.col("_prefix"))
        paths = paths.join(F.broadcast(level) if few else level, inside, "left").drop("_bucket", "_prefix")

    # Depths of the places that hold a path, its own included if it is one: each of them gets the path's bytes.
    holders = F.array_compact(F.array(*[f"outer_{depth}" for depth in depths], F.when(F.col("tables") > 0, F.col("depth"))))
    held = paths.withColumn("holders", holders).withColumn("holder", F.explode("holders"))
    itself = (F.col("tables") > 0) & (F.col("holder") == F.col("depth"))
    innermost = F.col("holder") == F.array_max("holders")
    total = lambda condition, value: F.sum(F.when(condition, value).otherwise(0))
    return (held.groupBy("bucket", F.expr("substring_index(prefix, '/', holder)").alias("prefix"))
            .agg(total(itself, F.col("tables")).alias("table_count"), total(itself, F.size("holders") - 1).alias("depth"),
                 F.max(F.when(itself, F.array_min("holders"))).alias("root"), total(innermost, F.col("objects")).alias("own_objects"),
                 total(innermost, F.col("bytes")).alias("own_bytes"), F.sum("bytes").alias("total_bytes"))
            .select(F.concat_ws("/", *PLACE).alias("place"), "table_count",
                    F.when(F.col("depth") > 0, F.concat("bucket", F.lit("/"), F.expr("substring_index(prefix, '/', root)"))).alias("root_place"),
                    "depth", "own_objects", "own_bytes", "total_bytes"))
