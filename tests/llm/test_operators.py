"""Small tests of the corpus operators against plain computations. All texts are made up."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from lakecheck.llm import (archives, language_model, languages, lines, mixing, near_duplicates, nearest, pieces,
                           quality_rules)

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, word string, row string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def sample_texts():
    draw = random.Random(5)
    vocabulary = {"en": "the and of river house walks under green light with some old stones".split(),
                  "de": "der und das schöner über wald nicht straße mit einer alten brücke größe".split(),
                  "fr": "le et la rivière maison où était forêt avec une vieille pierre garçon".split()}
    rows = []
    for i in range(90):
        lang = ("en", "de", "fr")[i % 3]
        text = " ".join(draw.choice(vocabulary[lang]) + draw.choice(["", "", "s", "e", str(i)]) for _ in range(60))
        rows.append((text[:200] + "\n" + text[200:], lang))
    rows += [(rows[0][0], "en"), (rows[0][0].upper(), "en"), (rows[1][0] + " und noch", "de"), (None, None), ("", None),
             ("\n \t\n", "en"), ("1234 !!", None), ("word", "en"), ("Word", "fr"), ("x " * 30_000, "en")]
    return [(i, t, l, None if i % 11 == 0 else f"s{i % 4}", 0, "clash", "clash") for i, (t, l) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return sample_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FIELDS)


def test_languages_are_told_apart(documents, empty, rows):
    model = languages.train_languages(documents.where("doc_id % 3 <> 0 or doc_id % 2 = 0"))
    found = {r.doc_id: r for r in languages.identify_languages(documents, model).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(90))
    assert [(found[i].lang_pred, found[i].score) for i in (93, 94, 95, 96)] == [("und", 0.0)] * 4
    assert all(0 <= r.score <= 1 and r.word == "clash" for r in found.values())
    nothing = languages.train_languages(empty)
    assert languages.identify_languages(documents, nothing).where("lang_pred <> 'und'").isEmpty()


def test_texts_reach_python_in_small_batches(spark):
    long = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 10_000).alias("text"))
    languages.identify_languages(long, languages.LanguageModel([], np.zeros((0, languages.DIMENSIONS)), {}))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    assert long.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 8 << 20


def test_top_k_breaks_ties_by_id(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.integers(-3, 4, 4) / 4]) for i in range(400)]
    odd = [(1000, None), (1001, [1.0, float("nan"), 0.0, 0.0]), (1002, [1.0, None, 0.0, 0.0]), (None, [1.0] * 4)]
    table = nearest.usable_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    assert table.count() == 400
    found = nearest.top_k(table, table.where("id % 50 = 0"), k=7, chunk_rows=90, block_rows=3).collect()
    whole = np.floor(1024 * np.array([v for _, v in vectors])).astype(int)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:7]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    few = nearest.top_k(table.where("id < 3"), table.where("id = 0"))
    assert few.count() == 2
    assert nearest.top_k(table.where("id < 0"), table).isEmpty()


def test_copies_of_the_queries_are_never_broadcast(spark, capsys):
    draw = np.random.default_rng(2)
    table = spark.createDataFrame([(i, draw.random(4).tolist()) for i in range(300)], "id long, vector array<double>")
    answers = []
    for options in ({}, {"sent_bytes": 0}):
        found = nearest.top_k(table, table.where("id % 10 = 0"), k=3, chunk_rows=40, block_rows=7, **options)
        answers.append(sorted(map(tuple, found.collect())))
        capsys.readouterr()
        found.explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "chunk" in line]
        assert not any("Broadcast" in line for line in joins)
    assert len(answers[0]) == 90 and answers[0] == answers[1]


def test_similar_lines_go_and_the_first_stays(spark, empty):
    texts = ["a b c d e f g h i j\nOnly here", "A B C D E F G H I K\n\nonly  HERE now", "a b c d e f g h i j x", None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    found = lines.remove_similar_lines(table).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in found] == [
        (texts[0], 0), (texts[0], 0), ("\nonly  HERE now", 1), ("", 1), (None, 0), ("", 0)]
    assert lines.remove_similar_lines(empty).isEmpty()


def test_word_sets_are_known_to_hold_no_null(spark):
    """Spark sorts numbers several times faster if their type says that none is NULL."""
    found = spark.range(1).select(lines.word_set(F.lit("b a  B"), F.array(F.lit(0).cast("long"))).alias("words"))
    assert not found.schema["words"].dataType.containsNull
    assert len(found.first().words) == 2


def test_all_kinds_of_space_part_the_words_of_a_line(spark):
    texts = ["a b c d e\n\t\r", "a\tb\x0bc\x0cd e\r\nx\ty", "X Y\r\nz"]
    found = lines.remove_similar_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in found] == [(texts[0], 0), ("x\ty", 1), ("z", 1)]


def test_plans_of_the_line_search_stay_short(spark):
    """The driver keeps the text of each plan, so a table of word frequencies must not be spelled out there."""
    store = spark._jsparkSession.sharedState().statusStore()

    def latest():
        found = store.executionsList(max(0, store.executionsCount() - 50), 50)
        return [found.apply(i) for i in range(found.size())]

    before = max((x.executionId() for x in latest()), default=-1)
    lines.remove_similar_lines(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f\ng h")], "doc_id long, text string")).collect()
    sizes = [len(x.physicalPlanDescription()) for x in latest() if x.executionId() > before]
    assert sizes and max(sizes) < 100_000


@pytest.mark.parametrize("percent", [50, 80])
def test_parity_bits_never_part_similar_lines(spark, percent):
    draw = random.Random(percent)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for n in (5, 20, 45, 62, 64, 66, 150):
        first = draw.sample(words, n)
        texts += [" ".join(first), *(" ".join(first[k:] + draw.sample(words, k)) for k in (1, n // 12, n // 9, n // 7, n // 4))]
    kept, sets = [], [set(t.split()) for t in texts]
    for i, x in enumerate(sets):
        if not any(100 * len(x & y) >= percent * len(x | y) for y in sets[:i]):
            kept.append(i)
    found = lines.remove_similar_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent)
    assert sorted(r.doc_id for r in found.where("n_removed = 0").collect()) == kept


def test_base_scores_match_a_plain_count(spark, documents, rows):
    from pyspark.sql import functions as F

    found = language_model.score_texts(documents.withColumn("learn", F.col("doc_id") % 4 != 1)
                                       .withColumn("apart", F.col("doc_id") % 8 == 0)).collect()
    tokens = {r[0]: [w.lower() for w in (r[1] or "").encode().split()] + [None] for r in rows}
    counts = {}
    for i, words in tokens.items():
        for w in words if i % 4 != 1 else []:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), n)
        assert r.n_known == sum(w in counts for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and -1e9 < r.score < 0


def test_rare_ngrams_count_in_a_large_corpus(spark):
    # Made-up words: the first held-out one begins like a word seen once, the second has the same letters.
    texts = ["the old house by the river " * 4000] * 20 + ["zqxwv", "zqxwa", "xzwqa"]
    table = spark.createDataFrame([(i, x, i < 21, i == 0) for i, x in enumerate(texts)],
                                  "doc_id long, text string, learn boolean, apart boolean")
    found = {r.doc_id: r.score for r in language_model.score_texts(table).where("doc_id > 20").collect()}
    assert found[21] > found[22] + 1


def test_word_order_counts(spark):
    # Made-up text and the same words in another order.
    texts = ["the old house stands by the green river and the road goes on"] * 20
    texts += ["the green river and the old house", "house green the and old the river"]
    table = spark.createDataFrame([(i, x, i < 20, i % 5 == 0) for i, x in enumerate(texts)],
                                  "doc_id long, text string, learn boolean, apart boolean")
    found = {r.doc_id: r for r in language_model.score_texts(table).where("doc_id >= 20").collect()}
    assert found[20].base_score == pytest.approx(found[21].base_score) and found[20].score > found[21].score + 0.5


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://x/a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\nv%0D", None), (4, "u", ""), (5, "w", "x" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = archives.write_archives(table, f"{scratch}/warc", archive_bytes=1000)
    found = {r.page_id: r for r in archives.read_archives(written).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 100_000)}
    assert found[5].payload == b"x" * 100_000 and found[3].url == "u\r\nv%0D" and found[1].payload_digest == found[2].payload_digest
    assert archives.write_archives(table.limit(0), f"{scratch}/none").isEmpty()


def test_sources_meet_their_targets(documents, empty):
    found = mixing.mix_sources(documents.where("length(text) < 5000 or text is null")).collect()
    by_source = {}
    for r in found:
        assert 0 <= r.copies <= 2
        by_source.setdefault((r.source, r.source_size, r.target), []).append(r.size * r.copies)
    assert all(abs(sum(taken) - target) <= 60 and target <= 2 * size for (_, size, target), taken in by_source.items())
    assert sum(t for _, _, t in by_source) == pytest.approx(1.5 * sum(r.size for r in found))
    assert mixing.mix_sources(empty).isEmpty()


def test_pieces_equal_the_library(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode_texts(documents, path).collect():
        want = library.encode(rows[r.doc_id][1] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.decoded == library.decode(want)
    encoder = pieces.Encoder(pieces.Vocabulary(path))
    for text in ("  a  b ", "▁x", "日本語 😀\x00", "=" * 99, "<s>\r\n", "aaaa" * 50):
        assert np.frombuffer(encoder([text.encode()])[0], "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_copies_in_a_row_are_encoded_once():
    asked = []
    work = lambda texts: [asked.extend(texts) or [t.upper() for t in texts], [len(t) for t in texts]]
    assert pieces.once_per_run(work, [b"a", b"a", b"", b"bc", b"bc", b"bc", b"a"]) == [
        [b"A", b"A", b"", b"BC", b"BC", b"BC", b"A"], [1, 1, 0, 2, 2, 2, 1]]
    assert asked == [b"a", b"", b"bc", b"a"]
    assert pieces.once_per_run(work, []) == [[], []]


def test_quality_keeps_clean_texts(spark, documents):
    noise = spark.createDataFrame([(500 + i, " ".join(f"q{i * j % 97}%%% z{j}###" for j in range(80))) for i in range(9)],
                                  "doc_id long, text string")
    table = documents.select("doc_id", "text").unionByName(noise)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(table, labels).collect()}
    assert all(found[i].kept for i in range(60)) and not any(found[500 + i].kept for i in range(9))
    assert found[93].base_failed and found[93].n_words == 0 and found[99].n_repeat_words == 30_000
    assert {r.kept for r in quality_rules.judge_quality(table, labels.limit(0)).where("not base_failed").collect()} == {True}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(documents, empty, rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(documents, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(empty).isEmpty()


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_sets_that_reach_the_threshold_share_a_key(percent):
    draw = np.random.default_rng(percent)
    for n in [*range(2, 60), *range(60, 900, 7)]:
        pool = np.unique(draw.integers(0, 1 << 63, 3 * n, dtype=np.uint64))
        draw.shuffle(pool)
        common = int(draw.integers(-(-n * percent // 100), n + 1))
        own = int(draw.integers(0, n - common + 1))
        # As different as the threshold allows: ``own`` shingles on one side, the rest on the other.
        other = common * 100 // percent - common - own
        if other < 0 or own + other == 0:
            continue
        a, b = np.sort(pool[:common + own]), np.sort(np.concatenate([pool[:common], pool[common + own:common + own + other]]))
        assert len(np.intersect1d(near_duplicates.part_keys(a, percent), near_duplicates.part_keys(b, percent)))


def test_a_group_of_near_copies_is_joined_by_few_pairs(spark):
    draw = np.random.default_rng(3)
    rows = [(7, i, 200, i, [int(draw.integers(0, 4))] + [5] * 7) for i in range(400)]
    table = spark.createDataFrame(rows, "key long, id long, n long, label long, bits array<long>")
    found = near_duplicates.search_trees(table, 90, True)
    assert found.count() == 399 and near_duplicates.components(found).where("component = 0").count() == 399
    assert near_duplicates.search_trees(table, 90, False).count() == 400 * 399 // 2


def test_inclusion_follows_the_size_of_documents(spark):
    draw = random.Random(9)
    table = spark.createDataFrame([(i, "w " * draw.choice([10, 40, 160, 640]), f"s{i % 3}") for i in range(6000)], "doc_id long, text string, source string")
    found = mixing.mix_sources(table).collect()
    assert {(r.doc_id, r.copies) for r in found} == {(r.doc_id, r.copies) for r in mixing.mix_sources(table.repartition(5)).collect()}
    for source in ("s0", "s1", "s2"):
        rows = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 640
        by_size = {n: [r.copies for r in rows if r.size == n] for n in (10, 40, 160, 640)}
        rates = [sum(x) / len(x) for x in by_size.values()]
        if rows[0].target < 1.9 * rows[0].source_size:
            # Two more bits of size make 2 ** 0.5 times the copies, until the limit of 2 is near.
            assert all(1.25 < b / a < 1.6 for a, b in zip(rates, rates[1:]) if b < 1.9)
        assert all(0 <= c <= 2 for x in by_size.values() for c in x)


def test_columns_with_internal_names_pass_through(spark):
    texts = ["a b c d e f g h\na b c d e f g h", "x y z"]
    table = spark.createDataFrame([(i, t, "r", "k", "l") for i, t in enumerate(texts)], "doc_id long, text string, removed string, `row key` string, lines string")
    found = lines.remove_similar_lines(table).orderBy("doc_id").collect()
    assert [(r.text, r.removed, r["row key"], r.lines, r.n_removed) for r in found] == [("a b c d e f g h", "r", "k", "l", 1), ("x y z", "r", "k", "l", 0)]


def test_every_row_is_scored(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a b c d"), (1, "a"), (1, "b b b"), (2, None), (3, "a b")], "doc_id long, text string")
    found = language_model.score_texts(table.selectExpr("*", "true as learn", "coalesce(doc_id = 3, false) as apart")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 3), (0, 5), (1, 2), (1, 4), (2, 1), (3, 3)]


def test_queries_from_outside_the_table_are_answered(spark):
    near = spark.createDataFrame([(i, [0.01 * i, 0.0]) for i in range(5)], "id long, vector array<double>")
    far = spark.createDataFrame([(99, [500.0, 1.0])], near.schema)
    assert [r.id for r in nearest.top_k(near, far, k=3).orderBy("rank").collect()] == [4, 3, 2]


def test_removed_lines_match_all_pairs(spark):
    draw = random.Random(12)
    line = lambda: " ".join(f"w{int(draw.paretovariate(0.6)) % 80}" for _ in range(draw.randrange(1, 14)))
    pool = [line() for _ in range(60)]
    near = lambda x: " ".join(w if draw.random() < 0.93 else f"v{draw.randrange(9)}" for w in x.split())
    texts = ["\n".join(near(draw.choice(pool[:5] if i % 3 else pool)) for _ in range(draw.randrange(1, 9))) for i in range(150)]
    seen, want = [], []
    for text in texts:
        kept = []
        for x in text.split("\n"):
            words = set(x.split())
            if not any(100 * len(words & y) >= 80 * len(words | y) for y in seen):
                kept.append(x)
            seen.append(words)
        want.append("\n".join(kept))
    found = lines.remove_similar_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == want
