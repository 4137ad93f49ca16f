"""Pairs restored tables that lost their id and name with the originals they came from, by their partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.session import WorkTables, materialize
from lakecheck.sources.metastore import Metastore


def _named(partitions: DataFrame, tables: DataFrame) -> DataFrame:
    """Distinct partition names of the given tables."""
    return (partitions.where("PART_NAME is not null").join(tables.select("TBL_ID"), "TBL_ID", "left_semi")
            .select("TBL_ID", F.col("PART_NAME").alias("name")).distinct())


def _name_sets(names: DataFrame) -> DataFrame:
    """``TBL_ID``, ``name_set`` and its size ``n``; tables with equal names share a set."""
    digest = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("name")).alias("x"),
                      F.bit_xor(F.xxhash64(F.lit(1), "name")).alias("y"))
    return names.groupBy("TBL_ID").agg(digest.alias("name_set")).select("TBL_ID", "name_set", "name_set.n")


def similar_sets(originals: DataFrame, renamed: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of sets ``o`` and ``r`` (rows: ``name_set``, ``n``, ``name``) with at least the given Jaccard ``similarity``.

    Names are ordered by rarity. Two sets that are similar enough share one of their
    first ``n - min_similarity * n + 1`` names, so only those are joined.
    """
    rarity = originals.unionByName(renamed).groupBy("name").agg(F.count(F.lit(1)).alias("used"))
    order = Window.partitionBy("name_set").orderBy("used", "name")
    # A little less than the exact overlap, so that rounding can't shorten the part that is joined.
    first = F.col("n") - F.ceil(F.col("n") * min_similarity - 1e-6) + 1

    def rare(sets: DataFrame, side: str) -> DataFrame:
        return (sets.join(rarity, "name").withColumn("place", F.row_number().over(order)).where(F.col("place") <= first)
                .select("name", F.col("name_set").alias(side)))

    met = rare(originals, "o").join(rare(renamed, "r"), "name").where(
        F.least("o.n", "r.n") >= F.greatest("o.n", "r.n") * min_similarity - 1e-6).select("o", "r").distinct()
    common = (met.join(originals.select(F.col("name_set").alias("o"), "name"), "o")
              .join(renamed.select(F.col("name_set").alias("r"), "name"), ["r", "name"])
              .groupBy("o", "r").agg(F.count(F.lit(1)).alias("common")))
    return (common.withColumn("similarity", F.col("common") / (F.col("o.n") + F.col("r.n") - F.col("common")))
            .where(F.col("similarity") >= min_similarity).select("o", "r", "similarity"))


def pair_in_order(originals: DataFrame, renamed: DataFrame, similar: DataFrame) -> DataFrame:
    """One-to-one pairs, the most similar first; ties go to the smaller original id, then the smaller restored one.

    ``originals`` and ``renamed`` have ``TBL_ID`` and ``name_set``. A pair of sets that
    is the best choice of both sides is settled at once: their tables pair up in order
    of id, up to the first table for which another set is as good and comes first. So
    many tables with equal partitions take one round rather than one each.
    """
    work = WorkTables(similar.sparkSession)
    in_order = Window.partitionBy("name_set").orderBy("TBL_ID")
    queue = lambda tables, side: work.materialize(
        tables.select(F.col("name_set").alias(side), F.col("TBL_ID").alias(f"{side}_id"), F.row_number().over(in_order).alias("place")),
        f"{side}-tables")
    o_tables, r_tables = queue(originals, "o"), queue(renamed, "r")
    similar = work.materialize(similar, "similar-sets")
    pairs = None
    while True:
        def waiting(tables: DataFrame, side: str) -> DataFrame:
            """Tables without a partner, numbered anew within their set."""
            if pairs is None:
                return tables
            taken = pairs.groupBy(side).agg(F.count(F.lit(1)).alias("taken"))
            return (tables.join(taken, side, "left").withColumn("place", F.col("place") - F.coalesce("taken", F.lit(0)))
                    .where("place > 0").drop("taken"))

        o_left, r_left = waiting(o_tables, "o"), waiting(r_tables, "r")
        heads = (similar.join(o_left.where("place = 1").drop("place"), "o").join(r_left.where("place = 1").drop("place"), "r"))
        of_o = Window.partitionBy("o").orderBy(F.desc("similarity"), "r_id")
        of_r = Window.partitionBy("r").orderBy(F.desc("similarity"), "o_id")
        rival = lambda column, window: F.when(F.lead("similarity").over(window) == F.col("similarity"), F.lead(column).over(window))
        best = (heads.select("o", "r", "similarity", F.row_number().over(of_o).alias("choice_of_o"), rival("r_id", of_o).alias("next_r"),
                             F.row_number().over(of_r).alias("choice_of_r"), rival("o_id", of_r).alias("next_o"))
                .where("choice_of_o = 1 and choice_of_r = 1").select("o", "r", "similarity", "next_o", "next_r"))
        found = work.materialize(
            best.join(o_left, "o").join(r_left, ["r", "place"])
            .where("(next_o is null or o_id < next_o) and (next_r is null or r_id < next_r)")
            .select("o", "r", "o_id", "r_id", "similarity"), "pairs")
        if pairs is not None and found.isEmpty():
            break
        pairs = found if pairs is None else work.materialize(pairs.unionByName(found), "all-pairs")
    result = materialize(pairs.select(F.col("r_id").alias("restored_tbl_id"), F.col("o_id").alias("original_tbl_id"), "similarity"),
                         "renamed-tables")
    work.remove()
    return result


def renamed_tables(original: Metastore, restored: Metastore, cutoff_s: int, renamed: DataFrame | None = None,
                   min_similarity: float = 0.8) -> DataFrame:
    """The original of each renamed table: ``restored_tbl_id``, ``original_tbl_id`` and ``similarity``.

    ``renamed`` lists the restored tables in question (``TBL_ID``); by default those
    whose id the original doesn't know. Candidates are the originals whose id no other
    restored table has. Tables are compared by their distinct partition names, for
    originals those created up to ``cutoff_s``: names in both over names in either.
    Tables without partition names have no evidence and stay unpaired.
    """
    if renamed is None:
        renamed = restored.tbls.join(original.tbls.select("TBL_ID"), "TBL_ID", "left_anti")
    kept = restored.tbls.join(renamed.select("TBL_ID"), "TBL_ID", "left_anti")
    lost = original.tbls.join(kept.select("TBL_ID"), "TBL_ID", "left_anti")
    sides = []
    for partitions, tables in ((original.partitions.where(F.col("CREATE_TIME") <= cutoff_s), lost),
                               (restored.partitions, restored.tbls.join(renamed.select("TBL_ID"), "TBL_ID", "left_semi"))):
        names = materialize(_named(partitions, tables), "partition-names")
        tables = materialize(_name_sets(names), "name-sets")
        one_each = tables.groupBy("name_set", "n").agg(F.min("TBL_ID").alias("TBL_ID"))
        sides.append((tables, one_each.join(names, "TBL_ID").select("name_set", "n", "name")))
    (originals, original_sets), (found, found_sets) = sides
    return pair_in_order(originals, found, similar_sets(original_sets, found_sets, min_similarity))
