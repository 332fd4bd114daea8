"""Toxicity, corpus scores, benchmark leaks, repeated passages and the whole pipeline."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from postingflow.llm import contamination, queries, suffix_tree, toxicity

DATA = os.environ["TEST_DATA_DIR"]


def test_toxicity_of_held_out_documents(spark):
    truth = dict(spark.read.parquet(f"{DATA}/sf0.1/labels.parquet").select("doc_id", "toxic").collect())
    rows = [r for r in queries.document_toxicity(spark, f"{DATA}/sf0.1").collect() if r.held_out and r.doc_id in truth]
    toxic = [r.predicted for r in rows if truth[r.doc_id]]
    clean = [r.predicted for r in rows if not truth[r.doc_id]]
    assert sum(toxic) / len(toxic) > 0.8 and sum(clean) / len(clean) < 0.02


def test_offending_sentence_is_located(spark, odd_documents):
    # Labelled texts made up for the test: one word decides.
    draw = random.Random(3)
    calm = ["green", "river", "stone", "paper", "cloud", "house"]
    rows = []
    for i in range(400):
        said = [" ".join(draw.choices(calm, k=5)) for _ in range(4)]
        if i % 4 == 0:
            said[draw.randrange(4)] += " grumbleface"
        rows.append((i, ". ".join(said) + ".", int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    text = "Green river. You grumbleface, stone! House."
    found = toxicity.score(spark.createDataFrame([(text,)], "text string"), model).first()
    assert found.toxicity > 0.5
    assert [text[s.start : s.start + s.length] for s in found.offending] == [" You grumbleface, stone"]
    assert all(r.toxicity < 0.5 and r.offending == [] for r in toxicity.score(odd_documents, model).collect())
    assert toxicity.fit(odd_documents, odd_documents.withColumn("toxic", F.lit(None).cast("int"))).weights == {}


def test_scores_of_texts(spark):
    docs = dict(spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    split = {i: (t or "").encode().lower().split() + ["end"] for i, t in docs.items()}
    learned = Counter(w for i, s in split.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in s)
    total, kinds = learned.total(), len(learned)
    rows = queries.text_probabilities(spark, f"{DATA}/sf0.01").collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(learned[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((learned[w] + 1) / (total + kinds + 1)) for w in words), rel_tol=1e-9)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
    held = [r for r in rows if r.held_out]
    assert sum(r.score > r.base_score for r in held) > 0.9 * len(held)


def test_next_words_of_a_context_have_probability_one(spark):
    rows = [(i, "a b a b a b c " * 5, True) for i in range(30)] + [(99, "b c x", False), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean")
    alphabet = {b"a": 2, b"b": 3, b"c": 4}
    tree = suffix_tree.fit_tree(suffix_tree.numbered(docs), alphabet, np.array([0, 30, 450, 450, 150]))
    assert len(tree.log10) > 3
    assert all(abs(sum(10.0 ** row.astype(float)) - 1) < 1e-5 for row in tree.log10)
    scored = suffix_tree.score_texts(docs).collect()
    assert len(scored) == 32 and {r.n_tokens for r in scored if r.doc_id is None} == {1}
    assert suffix_tree.score_texts(docs.where("not learn")).count() == 1
    assert suffix_tree.score_texts(docs.limit(0)).count() == 0


def test_rare_words_are_contexts_too(spark):
    pairs = [(i, f"left{i % 3000} right{i % 3000}", True) for i in range(6000)]
    asked = [(-1, "left5 right5", False), (-2, "left5 right6", False), (-3, "other right5", False)]
    rows = suffix_tree.score_texts(spark.createDataFrame(pairs + asked, "doc_id bigint, text string, learn boolean")).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[-1] > score[-2] + 2 and score[-1] > score[-3] + 2
    assert math.isclose(score[-1], score[5], rel_tol=1e-9)


def test_every_run_of_words_counts(spark):
    draw = random.Random(5)
    texts = [[f"w{int(3000 * draw.random() ** 2)}" for _ in range(draw.randrange(6))] for _ in range(4000)]
    texts += [t[:2] + u[1:] for t, u in zip(texts[:200], texts[200:])]
    docs = spark.createDataFrame([(i, " ".join(t), i < 4000) for i, t in enumerate(texts)], "doc_id bigint, text string, learn boolean").repartition(3)
    seen = Counter()
    for t in texts[:4000]:
        padded = ["", "", *t, ""]
        seen.update(tuple(padded[i - n : i + 1]) for i in range(2, len(padded)) for n in range(3))
    single = {r[0]: n for r, n in seen.items() if len(r) == 1}
    tokens, ends = sum(single.values()), single.pop("")
    frequent = sorted(w for w, n in single.items() if n >= tokens / 2500)
    others = tokens - ends - sum(single[w] for w in frequent)
    assert 0 < len(frequent) < len(single) / 2
    alphabet = {w.encode(): i for i, w in enumerate(frequent, 2)}
    tree = suffix_tree.fit_tree(suffix_tree.numbered(docs), alphabet, np.array([others, ends, *(single[w] for w in frequent)]))
    scored = {r.doc_id: r.score for r in suffix_tree.score_texts(docs).collect()}
    assert len(scored) == len(texts)
    for i in [*range(100), *range(4000, 4200)]:
        padded = ["", "", *texts[i], ""]
        row = np.array([alphabet.get(w.encode(), 0) if w else 1 for w in padded], np.uint16)
        by_tree, score = tree.log10[tree.states(row), row[2:]], 0
        for at, chance in enumerate(10.0 ** by_tree.astype(float), 2):
            if row[at] == 0:
                chance *= (single.get(padded[at], 0) + 1) / (others + len(single) - len(frequent) + 1)
            for n in (1, 2):
                before = ends if at == 2 else seen[tuple(padded[at - n : at])]
                if before:
                    chance = 0.9 * chance + 0.1 * seen[tuple(padded[at - n : at + 1])] / before
            score += math.log10(chance)
        assert math.isclose(scored[i], score, rel_tol=1e-5)


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_closest_part_equals_the_full_table():
    draw = random.Random(5)
    for _ in range(400):
        item, text = ("".join(draw.choices("abc", k=draw.randint(low, 80))) for low in (1, 0))
        assert contamination.closest(item, text)[0] == plain_distance(item, text)


def test_edited_items_are_found_and_others_left_alone(spark, odd_documents):
    items = [(1, "The quick brown fox jumps over the lazy dog near the old river bank today."), (2, "Completely different words that no document here contains at all."), (3, None), (4, ""), (5, "word")]
    edited = items[0][1].replace("quick", "quikc").replace("old", "odd").upper().replace(" ", "  \n", 3)
    docs = spark.createDataFrame([(1, "x " * 5000 + edited + " y"), (2, items[0][1][:40]), (3, None), (4, "the dog"), (5, items[0][1] * 2)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.distance) for r in contamination.contaminated(docs, benchmark).collect()} == {(1, 1, 3), (5, 1, 0)}
    short = [tuple(r) for r in contamination.contaminated(odd_documents, benchmark).collect()]
    assert sorted(short) == [(4, 5, 0), (5, 5, 0)]
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_several_passes(spark, monkeypatch):
    items = [(1, "What is 2 + 2?"), (2, "The capital of this made-up country is Quondam."), (2, "The capital of this made-up land is Quondam."), (3, "art")]
    texts = [(1, "what is  2 + 2?"), (2, "Somewhat is 2 + 2?"), (3, items[1][1]), (3, items[1][1]), (4, "A party starts."), (5, "Art!"), (6, None)]
    docs, benchmark = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items * 2, "item_id bigint, text string")
    for characters in (contamination.ITEM_CHARACTERS, 20):
        monkeypatch.setattr(contamination, "ITEM_CHARACTERS", characters)
        found = [tuple(r) for r in contamination.contaminated(docs, benchmark).collect()]
        assert sorted(found) == [(1, 1, 0), (3, 2, 0), (5, 3, 0)]
        named = docs.withColumnRenamed("doc_id", "_leaked")
        kept = contamination.without_items(named, benchmark)
        assert kept.columns == named.columns and sorted(r[0] for r in kept.collect()) == [2, 4, 6]


def test_leaks_include_every_exact_one(spark):
    docs = dict(spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    items = dict(spark.read.parquet(f"{DATA}/sf0.01/benchmark.parquet").select("item_id", "text").collect())
    exact = {(d, i) for d, t in docs.items() for i, item in items.items() if item in t}
    found = {(r.doc_id, r.item_id) for r in queries.leaked_benchmark_items(spark, f"{DATA}/sf0.01").collect()}
    assert exact and exact <= found and len(found) <= len(exact) + 2


def groups_of(links):
    group = {}

    def find(i):
        while group.setdefault(i, i) != i:
            i = group[i]
        return i

    for a, b in links:
        group[max(find(a), find(b))] = min(find(a), find(b))
    return find


def test_pipeline(spark):
    out = corpus_pipeline.run(spark, f"{DATA}/sf0.001")
    docs = spark.read.parquet(f"{DATA}/sf0.001/documents.parquet")
    rows = out.collect()
    assert out.columns == [*docs.columns, "token_ids", "round_trip"] and all(r.round_trip for r in rows)
    assert 0.5 * docs.count() < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)


def test_near_duplicates_under_repeated_ids(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(200)) for _ in range(4))
    # Made up for the test: id 2 stands for a copy and for a text of its own, id 3 for two rows that are equal.
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (4, d), (5, d), (None, a)], "doc_id bigint, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == sorted([(0, a), (1, a), (2, b), (3, c), (4, d)])


def test_stages_with_odd_and_no_documents(spark, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, f"{DATA}/sf0.001")
            assert kept.columns[: len(docs.columns)] == docs.columns
            assert kept.count() <= docs.count()
