"""Renamed tables on made-up metastores, against a plain greedy pairing of all tables."""

import random

import pytest

from lakecheck.operators.renamed import renamed_tables
from tests.lake import metastore

CUTOFF = 100


def greedy(originals: dict, renamed: dict, least: float) -> set:
    """Take the most similar pair, then the most similar of the rest, and so on."""
    scored = []
    for o, a in originals.items():
        for r, b in renamed.items():
            if a and b and len(a & b) / len(a | b) >= least:
                scored.append((-len(a & b) / len(a | b), o, r))
    used_o, used_r, pairs = set(), set(), set()
    for score, o, r in sorted(scored):
        if o not in used_o and r not in used_r:
            used_o.add(o), used_r.add(r)
            pairs.add((r, o, round(-score, 9)))
    return pairs


def store(spark, tables: dict, first_part: int = 1):
    parts = [(tbl, name) for tbl, names in tables.items() for name in sorted(names)]
    return metastore(spark, tbls=[(t, 1, t, None, "T", 1) for t in tables],
                     parts=[(first_part + i, t, None, name, 50) for i, (t, name) in enumerate(parts)])


def found(*args, **kwargs) -> set:
    return {(r[0], r[1], round(r[2], 9)) for r in renamed_tables(*args, **kwargs).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_pairs_equal_a_greedy_pairing_of_all_tables(spark, seed):
    rng = random.Random(seed)
    # Few kinds of tables, so that many have equal or equally similar partitions.
    kinds = [{f"d={i}" for i in range(start, start + size)} for start, size in ((0, 9), (0, 10), (1, 10), (40, 5), (41, 4))]
    table = lambda: set(rng.choice(kinds)) - ({"d=3"} if rng.random() < 0.3 else set())
    originals = {i: table() for i in rng.sample(range(1, 60), 18)}
    renamed = {i: table() for i in rng.sample(range(100, 160), 15)}
    assert found(store(spark, originals), store(spark, renamed), CUTOFF, min_similarity=0.7) == greedy(originals, renamed, 0.7)


def test_unrelated_and_nameless_tables_stay_unpaired(spark):
    original = store(spark, {1: {"d=1", "d=2"}, 2: set(), 3: {"d=7"}})
    restored = store(spark, {11: {"d=1", "d=2"}, 12: set(), 13: {"x=7"}})
    assert found(original, restored, CUTOFF) == {(11, 1, 1.0)}


def test_originals_that_another_restored_table_continues_are_no_candidates(spark):
    original = store(spark, {1: {"d=1"}, 2: {"d=1"}})
    restored = store(spark, {1: {"d=1"}, 9: {"d=1"}})
    assert found(original, restored, CUTOFF) == {(9, 2, 1.0)}
    named = restored.tbls.where("TBL_ID = 1")
    assert found(original, restored, CUTOFF, renamed=named) == {(1, 1, 1.0)}


def test_partitions_made_after_the_backup_do_not_count(spark):
    late = metastore(spark, tbls=[(1, 1, 1, None, "T", 1)], parts=[(1, 1, None, "d=1", 50), (2, 1, None, "d=2", 150)])
    assert found(late, store(spark, {9: {"d=1"}}), CUTOFF) == {(9, 1, 1.0)}
    assert found(late, store(spark, {}), CUTOFF) == set()
