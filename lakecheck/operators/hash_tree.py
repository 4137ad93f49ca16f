"""Digest trees over key ranges: find where two snapshots differ without comparing their rows.

A leaf adds up the hashes of all rows whose id lies in one range of ids; a node above
adds up its children. Sums merge, so parts of a snapshot can be hashed apart, and a
tree kept beside a backup stands in for the backup's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.hashing import framed_row_text

#: A leaf covers 2**10 ids, and a node 2**4 nodes of the level below; there are so many levels.
LEAF_BITS, NODE_BITS, LEVELS = 10, 4, 4
SUMS = ("rows", "high", "low")


def leaf_of(key: Column) -> Column:
    """The leaf of an id; rows without one share a leaf."""
    return F.shiftright(F.coalesce(key.cast("long"), F.lit(-1)), LEAF_BITS)


def grow_tree(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``level``, ``node`` and the sums ``rows``, ``high`` and ``low`` of every node with rows.

    One pass reads the rows; each level above adds up the much smaller one below it.
    Repeated rows count each time, so a row stored twice on one side makes a difference.
    """
    text = framed_row_text(rows, columns)
    half = lambda seed: F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(20,0)")).cast("decimal(38,0)")
    level = rows.groupBy(leaf_of(F.col(key)).alias("node")).agg(F.count(F.lit(1)).alias("rows"), half(1).alias("high"), half(2).alias("low"))
    levels = [level]
    for _ in range(1, LEVELS):
        level = level.groupBy(F.shiftright("node", NODE_BITS).alias("node")).agg(*[F.sum(x).cast(level.schema[x].dataType).alias(x) for x in SUMS])
        levels.append(level)
    return reduce(DataFrame.unionByName, [x.select(F.lit(i).alias("level"), "node", *SUMS) for i, x in enumerate(levels)])


def differing_leaves(original: DataFrame, restored: DataFrame, within: list[str]) -> DataFrame:
    """The leaves whose rows differ between two trees; ``within`` names the columns that tell several trees apart.

    Goes from the top down: below a node with equal sums nothing is looked at.
    """
    found = None
    for level in reversed(range(LEVELS)):
        sides = [tree.where(F.col("level") == level).select(*within, "node", F.struct(*SUMS).alias(name))
                 for tree, name in ((original, "o"), (restored, "r"))]
        if found is not None:
            above = found.select(*within, F.col("node").alias("above"))
            sides = [x.withColumn("above", F.shiftright("node", NODE_BITS)).join(above, [*within, "above"], "left_semi").drop("above") for x in sides]
        found = sides[0].join(sides[1], [*within, "node"], "full_outer").where(~F.col("o").eqNullSafe(F.col("r"))).select(*within, "node")
    return found
