"""Near-duplicate lines, found by an exact set-similarity join and removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.session import WorkTables, materialize

#: Cells of the word-frequency table; a cell holds the joint count of the words that hash to it.
CELLS = 1 << 18
#: Tables of at most this many rows are broadcast; larger ones are joined by a shuffle.
SMALL_ROWS = 2_000_000


def small_broadcast(df: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def with_plain_spaces(text: Column) -> Column:
    """A text with tabs and the like turned into spaces; line feeds stay.

    Most texts have none, and looking for them takes a fraction of a replacement's time.
    """
    others = "\t\x0b\x0c\r"
    replaced = reduce(lambda x, space: F.replace(x, F.lit(space), F.lit(" ")), others, text)
    return F.when(reduce(Column.__or__, [F.contains(text, F.lit(space)) for space in others]), replaced).otherwise(text)


def words_of(text: Column) -> Column:
    """Lower-case words between plain spaces; may hold empty ones.

    Splitting at one fixed character takes a fraction of a pattern search's time.
    """
    return F.split(F.lower(text), " ")


def rarity_classes(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """One row with ``classes``: for each cell of word hashes the doubled binary logarithm of its words' count, in the top byte.

    Counts cover all texts; the array has the same size for any number of words.
    ``middle`` is the class that parts the words of all texts in halves, rare and common ones.
    """
    cell = F.xxhash64("word").bitwiseAND(CELLS - 1)
    # Spark adds a filter on the size of what explode() reads, which would split each text twice; not so here.
    counts = (documents.select(F.explode_outer(words_of(F.replace(with_plain_spaces(F.col(text_column)), F.lit("\n"), F.lit(" ")))).alias("word")).where("word <> ''")
              .groupBy(cell.alias("id")).agg(F.count(F.lit(1)).alias("n")))
    level = F.floor(2 * F.log2(F.coalesce("n", F.lit(0)) + 1)).cast("long")
    levels = documents.sparkSession.range(CELLS).join(counts, "id", "left").select(
        F.struct("id", F.shiftleft(level, 56).alias("level")).alias("x"), level.alias("level"), F.coalesce("n", F.lit(0)).alias("n"))
    return levels.agg(F.sort_array(F.collect_list("x"))["level"].alias("classes"), F.percentile("level", 0.5, F.col("n")).cast("long").alias("middle"))


def word_hashes(line: Column) -> Column:
    """The hashes of a line's distinct words."""
    return F.array_distinct(F.transform(F.array_remove(words_of(line), ""), lambda w: F.xxhash64(w)))


def word_set(line: Column, classes: Column) -> Column:
    """The distinct words of a line as sorted 63-bit keys: rarity class first, then the word's hash."""
    # Every cell has a class. Spark sorts numbers several times faster if it knows that none is NULL.
    level = lambda h: F.coalesce(F.get(classes, h.bitwiseAND(CELLS - 1)), F.lit(0))
    return F.sort_array(F.transform(word_hashes(line), lambda h: level(h).bitwiseOR(F.shiftrightunsigned(h, 8))))


def n_below(words: Column, key: int) -> Column:
    """How many of the sorted ``words`` come before ``key``; no function with a lambda, which takes far longer."""
    key = F.lit(key).cast("long")
    return F.array_position(F.sort_array(F.array_append(words, key)), key).cast("int") - 1


def parity_bits(words: Column) -> Column:
    """64 bits, each the parity of the number of words that hash to it."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda x, w: x.bitwiseXOR(F.call_function(
        "shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))


def reaches(common: Column, total: Column, percent: int) -> Column:
    """Whether two sets of ``total`` words together reach the Jaccard threshold with ``common`` shared ones."""
    return common * (100 + percent) >= total * percent


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sizes and parity bits leave room for the threshold: bits differ in no more places than the sets."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = sum(F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in ("bits", "more_bits"))
    return (100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")) & reaches(total - differ, 2 * total, percent)


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (``a``, ``b``) of sets that may reach the threshold, at least one of them ``open``.

    ``sets`` has ``id``, ``n``, ``bits``, ``more_bits``, ``open`` (1 or 0) and ``prefix``: the rarest
    words, of which two similar sets share at least one. A pair that meets at some word
    is dropped if ``may_match`` says so, or if the words left after that place are too few.
    """
    posted = sets.select("id", "n", "bits", "more_bits", "open", F.posexplode("prefix").alias("place", "word"))
    a, b = posted.alias("a"), posted.alias("b")
    after = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    # Both sides read one shuffle, as no condition is about one side alone.
    return a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.open") + F.col("b.open") > 0)
                  & ((F.col("a.n") > F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.id") > F.col("b.id"))))
                  & reaches(after, F.col("a.n") + F.col("b.n"), percent) & may_match("a", "b", percent)
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def settling_pairs(firsts: DataFrame, percent: int) -> DataFrame:
    """Each set (``later``) with the ``earlier`` ones that are the first to have one of its rare words, eight at most.

    In a group of near copies that settles nearly all, with a few pairs a set.
    """
    # The count behind the rarity class is over 2, so other lines may have the word.
    met = F.slice(F.filter("prefix", lambda w: F.shiftright(w, 56) > 3), 1, 8)
    rare = firsts.select(F.struct("first", "id", "n", "bits", "more_bits").alias("own"), F.explode(met).alias("word"))
    # A window deals the words once; a join with the first of each would do so twice.
    return (rare.withColumn("head", F.min("own").over(Window.partitionBy("word")))
            .where((F.col("head.first") < F.col("own.first")) & may_match("own", "head", percent))
            .select(F.col("own.id").alias("later"), F.col("head.id").alias("earlier")).distinct())


def remove_similar_lines(documents: DataFrame, percent: int = 80, text_column: str = "text") -> DataFrame:
    """``documents`` without lines that are similar to an earlier line, and ``n_removed`` per document.

    Lines are compared as sets of words, letter case aside. A line goes if an
    earlier one (by ``doc_id``, then place in the text) has a Jaccard similarity of
    at least ``percent`` / 100 with it, equal lines included. Lines without a word
    stay. NULL texts stay NULL; a text that loses all its lines becomes empty.
    Repeated rows count as one document and are treated alike; a NULL ``doc_id``
    comes first. All other columns pass through; an existing ``n_removed`` is replaced.

    Equal sets are joined into one before the search, so a line that a third of
    all documents hold costs one set. Words are told apart by 56-bit hashes.
    """
    documents, work = documents.drop("n_removed"), WorkTables(documents.sparkSession)
    # Tasks get the array as the result of a subquery; as a constant, it would be spelled out in every plan the driver keeps.
    rarity = work.materialize(rarity_classes(documents, text_column), "rarity")
    middle = (rarity.select("middle").first()[0] or 0) << 56
    classes = F.col("classes")
    row = F.xxhash64("doc_id", text_column).alias("row")
    lines = documents.select("doc_id", row, F.posexplode(F.split(with_plain_spaces(F.col(text_column)), "\n")).alias("line", "words"))
    # A test of the line itself: one of its word set would build that set twice.
    words = (lines.where(F.trim("words") != "").select("*", rarity.select("classes").scalar().alias("classes"))
             .select("doc_id", "row", "line", word_set(F.col("words"), classes).alias("words"))
             .withColumn("rare", n_below(F.col("words"), middle)))
    n = F.size("words").cast("long")
    full_lines = WorkTables(documents.sparkSession)
    known = full_lines.materialize(words.select("doc_id", "row", "line", F.xxhash64("words").alias("id"), n.alias("n"), parity_bits(F.slice("words", 1, F.col("rare"))).alias("bits"),
                                     parity_bits(F.slice("words", F.col("rare") + 1, F.size("words"))).alias("more_bits"),
                                     F.slice("words", 1, (n - F.ceil(n * percent / 100) + 1).cast("int"))
                                     .alias("prefix")), "lines")
    place = F.struct("doc_id", "row", "line")
    firsts = work.materialize(known.select("id", place.alias("first"), F.struct("n", "bits", "more_bits", "prefix").alias("set"))
                              .groupBy("id").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("times"), F.first("set").alias("set"))
                              .select("id", "first", "times", "set.*"), "firsts")
    # From here on, the sets are read from their first lines alone.
    known = work.materialize(known.select("id", "doc_id", "row", "line"), "places")
    full_lines.remove()

    def verified(pairs: DataFrame) -> DataFrame:
        """The later sets of pairs whose full word sets, fetched from the texts, reach the threshold."""
        asked = pairs.select(F.explode(F.array("later", "earlier")).alias("id")).distinct()
        wanted = small_broadcast(work.materialize(firsts.join(asked, "id").select("id", "first.row", "first.line"), "wanted"))
        full = work.materialize(documents.select(row, text_column).join(wanted, "row")
                                .select("id", F.get(F.split(with_plain_spaces(F.col(text_column)), "\n"), F.col("line")).alias("words"))
                                .select("id", word_hashes(F.col("words")).alias("words"))
                                .dropDuplicates(["id"]), "word-sets")
        common = F.size(F.array_intersect("x", "y"))
        return work.materialize(pairs.join(full.select(F.col("id").alias("later"), F.col("words").alias("x")), "later")
                                .join(full.select(F.col("id").alias("earlier"), F.col("words").alias("y")), "earlier")
                                .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("later").distinct(), "similar")

    settled = verified(work.materialize(settling_pairs(firsts, percent), "line-pairs"))
    # Sets that are settled only meet those that are not, which may still need an earlier one.
    sets = (firsts.select("id", "n", "bits", "more_bits", "prefix")
            .join(small_broadcast(settled).select(F.col("later").alias("id"), F.lit(0).alias("open")), "id", "left").withColumn("open", F.coalesce("open", F.lit(1))))
    side = lambda name: firsts.select(F.col("id").alias(name), F.col("first").alias(f"{name}_first"))
    met = similar_sets(sets, percent).join(side("a"), "a").join(side("b"), "b")
    swap = F.col("a_first") < F.col("b_first")
    pairs = met.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("later"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("earlier"))
    rest = verified(work.materialize(pairs.join(settled, "later", "left_anti"), "line-pairs"))
    gone = settled.unionByName(rest).select(F.col("later").alias("id"), F.lit(True).alias("all"))
    repeated = (firsts.join(gone, "id", "left").where("all or times > 1")
                .select("id", F.when(~F.coalesce("all", F.lit(False)), F.col("first")).alias("kept")))
    later = (known.select("id", "doc_id", "row", "line").join(small_broadcast(work.materialize(repeated, "repeated")), "id")
             .where(F.col("kept").isNull() | (place > F.col("kept"))))
    removed = materialize(later.groupBy("row").agg(F.collect_set("line").alias("lines")), "removed-lines")
    work.remove()
    # Packed, so that no column can clash with those of the join.
    packed = documents.select(row, F.struct("*").alias("document")).join(small_broadcast(removed), "row", "left")
    text = F.col(f"document.`{text_column}`")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("lines", i)), "\n")
    return packed.select(*[F.when(F.col("lines").isNull(), text).otherwise(kept).alias(c) if c == text_column else F.col(f"document.`{c}`")
                           for c in documents.columns], F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of exported tables, without lines similar to earlier ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_similar_lines(documents.select("doc_id", "text")).select("doc_id", "n_removed", "text")
