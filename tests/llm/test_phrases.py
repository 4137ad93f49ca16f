"""Mined phrases against a plain count of all word sequences. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from lakecheck.llm import phrases

FIELDS = "lang string, text string, times string, phrase string, n string"


def plain_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for part in {p[i:i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
                longer[part] = max(longer[part], a)
        best = []
        for p, a in frequent.items():
            if not longer[p] or 100 * longer[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, x, y, words[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(best)[:top])]
    return sorted(found)


def test_phrases_match_a_plain_count(spark):
    draw = random.Random(8)
    names = ["New York City", "as well as", "ice cream", "ÉCOLE normale Supérieure", "de facto", "en und de"]
    prose = lambda: " ".join(draw.choice(names) if draw.random() < 0.2 else f"w{int(draw.paretovariate(0.7)) % 300}" + draw.choice(["", "", "", ",", ". ", "\n"])
                             for _ in range(draw.randrange(200)))
    rows = [(draw.choice(["en", "de", None]), prose()) for _ in range(300)]
    rows += [rows[0]] * 40 + [("en", None), ("de", ""), (None, " .,;\n"), ("und", "as well as"), ("x", "go " * 5000), ("x", "a\tb  a b " * 90), ("y", "z" * 100_000)]
    table = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], FIELDS).repartition(4)
    for least, top in ((30, 2000), (5, 7)):
        assert sorted(map(tuple, phrases.mine_phrases(table, least, top).collect())) == plain_phrases(rows, least, top)
    assert phrases.mine_phrases(table.limit(0)).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    # Made-up counts, as they would come from a very large corpus.
    many = 9_000_000_000_000_000_000
    counts = spark.createDataFrame([("en", "", 0, many), ("en", "a", 1, many), ("en", "b", 1, many - 7), ("en", "a b", 2, many - 9)],
                                   "lang string, phrase string, size int, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda documents, least: counts)
    assert [r.score for r in phrases.mine_phrases(counts).collect()] == [2_000_000 * (many - 9) // (2 * many - 7)]
