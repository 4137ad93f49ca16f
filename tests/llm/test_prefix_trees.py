"""Prefix trees of conversations against a plain list of all beginnings. All turns are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from lakecheck.llm import prefix_trees

FIELDS = "conv_id long, turn int, role string, text string, turns string, n string"


def ordered(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: [x[1:] for x in sorted(turns)] for conv, turns in found.items()}


def plain_tree(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        among, above = members[node], node[:-1]
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + (len(among) - 1) * len(node[-1][1].encode() if node else b"")
        ends = ",".join(str(c) for c in sorted(among) if len(conversations[c]) == len(node))
        found.append((min(among), len(node), min(members[above]) if node else -1, len(among), len(below[node]), leaves[node], saved[node],
                      hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            below[above].append(node)
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    rows = []
    for conv in draw.sample(range(1000), 300):
        n = draw.choice([1, 2, 3, 5, 9, 12])
        rows += [(conv, turn, draw.choice(["user", "user", "bot"]), draw.choice(["a", "a", "é", "bc"])) for turn in range(n)]
    rows += [(2000 + i, t, "user", f"copy {t}") for i in range(150) for t in range(4)]
    rows += [(3000, t, "user", "on and on") for t in range(3000)]
    return rows + [(1, None, None, None), (2, 1, "user", None), (2, 1, "user", None), (2, 1, "bot", "x"), (None, 1, "user", "lost"), (4, None, "", "")]


@pytest.mark.parametrize("forests_at_once", [2, 64])
def test_trees_match_a_plain_list(spark, rows, forests_at_once):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several forests
    try:
        turns = prefix_trees.ordered_turns(spark.createDataFrame([(*r, "clash", "clash") for r in rows], FIELDS))
        found = prefix_trees.prefix_tree(turns, forests_at_once).na.fill(-1, ["parent_conv_id"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == plain_tree(ordered(rows))


def test_openings_are_shared(spark, rows):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], FIELDS)
    found = {r.conv_id: r.sizes for r in prefix_trees.share_openings(prefix_trees.ordered_turns(table)).collect()}
    before = ordered(rows)
    taken = lambda conv: zlib.crc32(str(conv).encode()) % 9
    assert found == {conv: [len(x.encode()) for _, x in before.get(conv - conv % 5, [])[:taken(conv)] + turns[taken(conv):]]
                     for conv, turns in before.items()}


def test_empty_and_turnless_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turns array<long>, sizes array<long>")
    assert prefix_trees.prefix_tree(none).isEmpty()
    assert prefix_trees.ordered_turns(spark.createDataFrame([], FIELDS)).isEmpty()
    turnless = spark.createDataFrame([(7, [], []), (3, [], [])], none.schema)
    node, = prefix_trees.prefix_tree(turnless).collect()
    assert tuple(node) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())
