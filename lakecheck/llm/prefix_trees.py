"""The tree of common beginnings of conversations: what a prompt cache could share."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.session import materialize

#: Items that may still meet neighbours in other partitions; and finished runs of nodes.
OPEN = "forest int, place int, edge int, depth int, n long, least long, children long, leaves long, weight long, turns array<long>, sizes array<long>"
DONE = "above binary, top int, bottom binary, saved array<long>"


@dataclass(slots=True)
class Item:
    """Neighbouring conversations that share their first ``depth`` turns.

    ``turns`` and ``sizes`` have the hashes and the bytes up to each of these turns.
    ``weight`` adds up, over all neighbours inside, the bytes that both begin with.
    An item is ``held`` while it may have more members beyond those known here.
    """

    depth: int
    n: int
    least: int
    children: int
    leaves: int
    weight: int
    turns: np.ndarray
    sizes: np.ndarray
    held: bool = False

    def node(self, depth: int) -> bytes | None:
        """The identity of the node at a depth; the root has nothing above it."""
        return hashlib.blake2b(self.turns[:depth].tobytes(), digest_size=16).digest() if depth >= 0 else None

    def cut(self, depth: int) -> dict | None:
        """Go up to ``depth``. Returns the run of nodes that is complete by that, from the top down."""
        if self.held or self.depth <= depth:
            return None
        before = np.append(0, self.sizes)[np.maximum(np.arange(depth, self.depth), 0)]
        done = {"above": self.node(depth), "top": depth + 1, "bottom": self.node(self.depth), "depth": self.depth, "n": self.n,
                "least": self.least, "children": self.children, "leaves": max(1, self.leaves), "saved": self.weight - (self.n - 1) * before}
        self.depth, self.children, self.leaves = depth, 1, max(1, self.leaves)
        self.turns, self.sizes = self.turns[:max(0, depth)], self.sizes[:max(0, depth)]
        return done


def common_turns(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def merge_neighbours(items: list[Item], edges: list[int], whole: bool) -> tuple[list[dict], list[tuple[Item, int]]]:
    """Finished runs of nodes, and the items that are left with the edge after each.

    ``edges`` has the number of turns that each item shares with the next one. They are
    taken from the deepest up: each joins the two items that it lies between into a
    branching node. Unless ``items`` are the ``whole`` order, the first and last may
    go on in other partitions; they stay, with all that must wait for them: at most two
    items for each depth.
    """
    done, parent = [], list(range(len(items)))
    items[0].held, items[-1].held = not whole, not whole

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in np.argsort([-x for x in edges], kind="stable").tolist():
        depth, first, second = edges[i], find(i), find(i + 1)
        a, b = items[first], items[second]
        done += filter(None, (a.cut(depth), b.cut(depth)))
        if a.depth == b.depth == depth:
            parent[second] = first
            a.n, a.least, a.held = a.n + b.n, min(a.least, b.least), a.held or b.held
            a.children, a.leaves = a.children + b.children, a.leaves + b.leaves
            a.weight += b.weight + (int(a.sizes[depth - 1]) if depth else 0)
        else:
            a.held = b.held = True
    if whole:
        done.append(items[find(0)].cut(-1))
        return done, []
    ends = [i for i in range(len(items)) if i + 1 == len(items) or find(i) != find(i + 1)]
    return done, [(items[find(i)], edges[i] if i < len(edges) else -1) for i in ends]


def written(forest: int, done: list[dict], left: list[tuple[Item, int]]) -> pa.RecordBatch:
    rows = [*done, *({"forest": forest, "place": i, "edge": edge, **{x: getattr(item, x) for x in Item.__slots__ if x != "held"}}
                     for i, (item, edge) in enumerate(left))]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [x.split() for x in f"{OPEN}, {DONE}".split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in fields], names=[f[0] for f in fields])


def plant(conversations: DataFrame) -> DataFrame:
    """The forests over each partition of the ordered conversations (``conv_id``, ``turns``, ``sizes``)."""

    def work(batches):
        items, edges = [], []
        for batch in batches:
            for conv, turns, sizes in zip(*(batch.column(c) for c in ("conv_id", "turns", "sizes"))):
                turns = turns.values.to_numpy()
                if items:
                    edges.append(common_turns(items[-1].turns, turns))
                items.append(Item(len(turns), 1, conv.as_py(), 0, 0, 0, turns, np.cumsum(sizes.values.to_numpy())))
        if items:
            yield written(TaskContext.get().partitionId(), *merge_neighbours(items, edges, False))

    ordered = conversations.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    return materialize(ordered.mapInArrow(work, f"{OPEN}, {DONE}"), "forests")


def merge_forests(left: DataFrame, at_once: int, whole: bool) -> DataFrame:
    """Join neighbouring forests, ``at_once`` of them in a task; in the last round that is the ``whole``."""

    def work(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["forest"], r["place"]))
        items = [Item(**{x: np.array(r[x], np.int64) if x in ("turns", "sizes") else r[x] for x in Item.__slots__ if x != "held"}) for r in rows]
        edges = [r["edge"] if r["edge"] >= 0 else common_turns(a.turns, b.turns) for r, a, b in zip(rows, items, items[1:])]
        return pa.Table.from_batches([written(rows[0]["forest"] // at_once, *merge_neighbours(items, edges, whole))])

    group = F.floor(F.col("forest") / at_once)
    return materialize(left.groupBy(group).applyInArrow(work, f"{OPEN}, {DONE}"), "forests")


def end_digests(conversations: DataFrame) -> DataFrame:
    """For each distinct conversation, the SHA-256 of the ids of its copies: ascending, joined by commas.

    The ids of a node come in order and pass through one hash, so many copies take no memory.
    """

    def name(batches):
        for batch in batches:
            nodes = [hashlib.blake2b(x.values.to_numpy().tobytes(), digest_size=16).digest() for x in batch.column("turns")]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), batch.column("conv_id")], names=["bottom", "conv_id"])

    def work(batches):
        node, digest = None, None
        for batch in batches:
            found = []
            for bottom, conv in zip(batch.column("bottom").to_pylist(), batch.column("conv_id").to_pylist()):
                if bottom == node:
                    digest.update(b",%d" % conv)
                    continue
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = bottom, hashlib.sha256(b"%d" % conv)
            if found:
                yield result(found)
        if node is not None:
            yield result([(node, digest.hexdigest())])

    result = lambda found: pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["bottom", "ends_sha256"])
    named = conversations.select("conv_id", "turns").mapInArrow(name, "bottom binary, conv_id long")
    return named.repartition("bottom").sortWithinPartitions("bottom", "conv_id").mapInArrow(work, "bottom binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame, forests_at_once: int = 64) -> DataFrame:
    """The nodes of the prefix tree over conversations (``conv_id``, ``turns``, ``sizes``).

    ``turns`` has a hash of each turn in order, ``sizes`` its bytes. A node stands for one
    distinct beginning of ``depth`` turns; it is named by its smallest ``conv_id``. Its
    ``saved_tokens`` are the bytes that need no second reading if all its conversations
    share what they have in common: 0 for a beginning that only one has.
    Ids must be distinct. An empty table has no nodes, not even a root. A conversation
    takes 16 bytes a turn in the task that orders it.

    Conversations are ordered by their turns, so those with a common beginning are
    neighbours. Each partition builds its forest by union-find over the common
    beginnings of neighbours, the deepest first. Only items at the partition's edges
    stay open; by those alone, ``forests_at_once`` neighbouring forests are merged in a
    task, and the results again, until one is left.
    """
    rounds = [plant(conversations)]
    while True:
        left = rounds[-1].where("forest is not null")
        forests = left.select(F.max("forest")).first()[0]
        if forests is None:
            break
        rounds.append(merge_forests(left, forests_at_once, forests < forests_at_once))
    runs = rounds[0]
    for later in rounds[1:]:
        runs = runs.unionByName(later)
    runs = runs.where("forest is null")
    parents = runs.select(F.col("bottom").alias("above"), F.col("least").alias("parent"))
    named = runs.join(parents, "above", "left").join(end_digests(conversations), "bottom", "left")
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest()))
    nodes = named.select("*", F.posexplode("saved").alias("down", "saved_tokens"))
    depth = F.col("top") + F.col("down")
    last = depth == F.col("depth")
    return nodes.select(
        F.col("least").alias("conv_id"), depth.cast("long").alias("depth"), F.when(F.col("down") == 0, F.col("parent")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, F.col("children")).otherwise(F.lit(1)).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
        "saved_tokens", F.when(last, ends).otherwise(F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def ordered_turns(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` and ``sizes`` of every conversation in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, NULL first, then by role and text; repeated rows are turns of
    their own. NULL roles and texts are empty. Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text"))
    rows = messages.where("conv_id is not null").select("conv_id", "turn", role, text)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    turns = rows.select("conv_id", F.struct(place.alias("place"), F.xxhash64("role", "text").alias("hash"), F.octet_length("text").cast("long").alias("size")).alias("turn"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("all"))
            .select(F.col("conv_id").cast("long"), F.col("all.hash").alias("turns"), F.col("all.size").alias("sizes")))


def share_openings(conversations: DataFrame, group: int = 5, longest: int = 8) -> DataFrame:
    """Give neighbouring conversations a common opening, as assistants with a fixed set of prompts have.

    Each takes its first turns, 0 to ``longest`` by the CRC-32 of its id, from the one whose
    id is the next lower multiple of ``group``, or none if that is missing.
    """
    of_group = F.col("conv_id") - F.col("conv_id") % group
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    opening = conversations.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("from"), *[F.slice(x, 1, longest).alias(f"opening_{x}") for x in ("turns", "sizes")])

    def rebuilt(x: str) -> Column:
        head = F.slice(F.coalesce(f"opening_{x}", F.array().cast("array<long>")), F.lit(1), F.col("taken"))
        return F.concat(head, F.slice(x, F.col("taken") + 1, F.greatest(F.size(x), F.lit(1)))).alias(x)

    return (conversations.withColumn("from", of_group).withColumn("taken", taken.cast("int")).join(opening, "from", "left")
            .select("conv_id", rebuilt("turns"), rebuilt("sizes")))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of the conversations of a folder of exported tables, with shared openings."""
    messages = spark.read.parquet(f"{folder}/conversations.parquet")
    return prefix_tree(materialize(share_openings(ordered_turns(messages)), "conversations"))
