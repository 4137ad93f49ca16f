"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
#: Slices of the order per refinement; two refinements leave about one row in SLICES**2 to sort.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words (runs of other characters than space and tab to carriage return); 0 for NULL."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return words.cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """One row per source: ``source_size`` and ``target``, both in words.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order (NULL last)
    weigh ``weights``, repeating. Together they get ``share`` times all words. No
    target exceeds ``most_copies`` times its source's size; what is cut off goes
    to the others by weight. That fixed point is min(cap, level * weight): sources
    are full in the order of cap / weight, and running sums give the level. The
    windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most_copies))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    listed = (per_source
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (place % len(weights) + 1).cast("int")))
              .withColumn("cap", cap)
              .withColumn("full", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(total)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (F.sum("source_size").over(total) * F.lit(float(share)) - F.col("full"))
                          / F.col("open"))
              .withColumn("is_open", F.col("level") * F.col("weight") <= F.col("cap")))
    level = F.min(F.when(F.col("is_open"), F.struct("full", "level"))).over(total)["level"]
    return listed.withColumn("level", level).select(
        "source", "source_size",
        F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target"))


def expected_copies(sizes: DataFrame, targets: DataFrame, most_copies: float, length_power: float) -> DataFrame:
    """How many copies a document of each ``source`` and size class is expected to have, and what is left to draw.

    Expected copies grow with the class's typical size to the ``length_power``, up to
    ``most_copies``, at the level where the source's words add up to its target.
    Classes reach the limit in order of size, so running sums give that level.
    ``missing`` are the source's words beyond all whole copies. The windows run over
    at most 64 classes a source.
    """
    favour = F.pow(F.lit(2.0), F.col("class") * length_power)
    words = (sizes.groupBy("source", "class").agg(F.sum("size").alias("words")).withColumn("favour", favour).alias("w")
             .join(targets.alias("t"), F.col("w.source").eqNullSafe(F.col("t.source"))).select("w.*", "source_size", "target"))
    down = Window.partitionBy("source").orderBy(F.desc("class"))
    larger = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("favour")).over(down.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(rest > 0, (F.col("target") - most_copies * larger) / rest)
    tried = words.withColumn("level", level).withColumn("full", F.coalesce(F.col("level") * F.col("favour") >= most_copies * (1 - 1e-12), F.lit(True)))
    whole = Window.partitionBy("source")
    shared = F.max_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("class"))).over(whole)
    copies = F.when(F.col("full"), F.lit(most_copies)).otherwise(F.greatest(shared * F.col("favour"), F.lit(0.0)))
    copies = F.when(F.col("source_size") > 0, copies).otherwise(F.lit(0.0))
    parts = tried.withColumn("expected", copies).withColumn("sure", F.floor(F.col("expected") + F.lit(1e-12)).cast("long"))
    return parts.select("source", "class", "source_size", "target", "sure", F.greatest(F.col("expected") - F.col("sure"), F.lit(0.0)).alias("part"),
                        (F.col("target") - F.sum(F.col("sure") * F.col("words")).over(whole)).alias("missing"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                most_copies: float = 2.0, length_power: float = 0.25, seed: int = 17) -> DataFrame:
    """How many ``copies`` of each document the mix takes so that each source meets its target.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``document`` (all columns) for every row. Longer documents, which hold more
    context, are expected to have more copies (see ``expected_copies``). The whole part
    is certain; for the rest, its source's documents are ranked by the odds of a
    random number over the odds of inclusion, and taken in that order until their
    words make up what is missing (the last one only if that comes nearer).

    The place of the cut is found from sums per slice of the ranking, then per
    slice of the one slice that holds it, so no source is ever sorted as a whole.
    The random number hashes ``doc_id`` (the text where that is NULL) and ``seed``: reruns agree. Ties go by
    ``doc_id`` and text. NULL texts have size 0, a NULL source is a source of
    its own, and an empty table gives no rows.
    """
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    whole = (documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"),
                              F.xxhash64("text").alias("tie"), F.struct("*").alias("document"))
             .withColumn("class", F.floor(F.log2(F.col("size") + 1)).cast("int")))
    sized = materialize(whole.drop("document"), "sizes")
    targets = source_targets(sized, weights, share, most_copies)
    plan = materialize(expected_copies(sized, targets, most_copies, length_power), "targets")
    chance = (F.shiftrightunsigned("key", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = (F.col("u") / (1 - F.col("u"))) / (F.col("part") / (1 - F.col("part")))
    # odds / (1 + odds) keeps the order and lies in [0, 1).
    placed = F.when(F.col("part") > 0, odds / (1 + odds)).otherwise(F.lit(0.0)) * SLICES
    few = F.broadcast(plan) if plan.count() <= 1_000_000 else plan

    def ranked(rows: DataFrame) -> DataFrame:
        return (rows.join(few, rows["source"].eqNullSafe(plan["source"]) & (rows["class"] == plan["class"]))
                .drop(plan["source"]).drop(plan["class"])
                .withColumn("u", chance).withColumn("place", placed)
                .withColumn("slice", F.floor("place"))
                .withColumn("slice2", F.floor((F.col("place") - F.col("slice")) * SLICES)))

    def cut(rows: DataFrame, slice_: str, missing: str) -> DataFrame:
        """Per source, the slice in which the running sum of words reaches ``missing``, and the sum before it."""
        order = Window.partitionBy("source").orderBy(slice_)
        sums = (rows.groupBy("source", slice_).agg(F.sum("size").alias("words"), F.first(missing).alias("missing"))
                .withColumn("upto", F.sum("words").over(order)))
        return (sums.where("upto >= missing").groupBy("source")
                .agg(F.min(F.struct(slice_, (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
                .select(F.col("source").alias("cut_source"), F.col(f"cut.{slice_}").alias(f"cut_{slice_}"),
                        F.col("cut.before").alias(f"before_{slice_}")))

    def with_cut(rows: DataFrame, cuts: DataFrame) -> DataFrame:
        return rows.join(cuts, rows["source"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source")

    sampled = F.col("part") > 0
    inside = sampled & (F.col("slice") == F.col("cut_slice"))
    cuts = materialize(cut(ranked(sized).where(sampled), "slice", "missing"), "cuts")
    coarse = lambda rows: with_cut(ranked(rows), cuts).withColumn("missing2", F.col("missing") - F.col("before_slice"))
    # The cuts come from sizes alone; only the last pass carries whole documents.
    fine = with_cut(coarse(whole), materialize(cut(coarse(sized).where(inside), "slice2", "missing2"), "cuts"))
    edge = inside & (F.col("slice2") == F.col("cut_slice2"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("place", "doc_id", "tie")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (fine.where(edge).withColumn("upto", upto)
            .withColumn("extra", (F.col("upto") - F.col("size") / 2 < F.col("missing2") - F.col("before_slice2"))))
    before = sampled & (F.col("cut_slice").isNull() | (F.col("slice") < F.col("cut_slice"))
                        | (inside & (F.col("cut_slice2").isNull() | (F.col("slice2") < F.col("cut_slice2")))))
    rest = fine.where(~F.coalesce(edge, F.lit(False))).withColumn("extra", F.coalesce(before, F.lit(False)))
    out = ["doc_id", "source", "size", "source_size", "target",
           (F.col("sure") + F.col("extra").cast("long")).alias("copies"), "document"]
    return rest.select(*out).unionByName(last.select(*out))


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes from each document of a folder of exported tables."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
