"""Repeated passages against a plain search of all windows. All texts are made up."""

import random

import pytest

from lakecheck.llm import passages

FIELDS = "doc_id long, text string, n_words string, block string, key string"


def without_repeats(rows, width):
    order = lambda i: (i is not None, i or 0)
    words = [(order(i), (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - width + 1):
            place = first.setdefault(tuple(w[s:s + width]), (i, s))
            first[tuple(w[s:s + width])] = min(place, (i, s))
    found = []
    for (i, w), (doc_id, _) in zip(words, rows):
        gone = {x for s in range(len(w) - width + 1) if first[tuple(w[s:s + width])] < (i, s) for x in range(s, s + width)}
        found.append((doc_id, len(w), len(gone), b" ".join(x for n, x in enumerate(w) if n not in gone)))
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    prose = lambda n: " ".join(f"{draw.choice('abcdefgh')}{draw.randrange(40)}" for _ in range(n))
    shared = [prose(n) for n in (19, 20, 21, 60, 400)]
    texts = [f"{prose(draw.randrange(40))}  {draw.choice(shared)}\n{prose(draw.randrange(40))}\t{draw.choice(shared)}" for _ in range(120)]
    texts += [shared[4]] * 30 + [" ".join(shared), "é " * 300, "x " * 20_000, None, "", " \n ", "one", shared[3].upper(), "long" * 50_000]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    return rows + [(None, shared[3]), (None, shared[1] + " end"), rows[5], rows[5], (rows[6][0], rows[9][1])]


@pytest.mark.parametrize("width", [20, 14])
def test_only_the_first_of_equal_passages_stays(spark, rows, width):
    table = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], FIELDS).repartition(5)
    found = passages.remove_repeated_passages(table, width).collect()
    text = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in found), key=text) == sorted(without_repeats(rows, width), key=text)


def test_empty_tables_and_short_passages(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], FIELDS)).isEmpty()
    with pytest.raises(ValueError):
        passages.remove_repeated_passages(spark.createDataFrame([], FIELDS), width=5)
