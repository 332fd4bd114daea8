"""Sharding, languages, fingerprints and tokens of documents, against brute force."""

import os
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from postingflow.llm import bpe, language, queries, sharding, simhash

DATA = os.environ["TEST_DATA_DIR"]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_shards_are_even_gapless_and_move_only_into_the_new_one(spark):
    rows = queries.document_shards(spark, f"{DATA}/sf0.1").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(len(s) - 250) < 80 for s in slots.values())
    assert 150 < sum(r.grown_shard == 40 for r in rows) < 350


def test_changed_weight_moves_keys_only_from_or_to_its_subtrees(spark):
    before = sharding.uniform_topology(3, 2, 2)
    after = [s if s.shard != 5 else sharding.Shard(s.region, s.rack, 5, 3.0) for s in before]
    gone = [s if s.shard != 5 else sharding.Shard(s.region, s.rack, 5, 0.0) for s in before]
    key = F.col("id")
    rows = spark.range(20_000).select(*(sharding.shard_of(key, t) for t in (before, after, gone))).collect()
    region = {s.shard: s.region for s in before}
    for old, heavier, without in rows:
        assert region[old] == region[heavier] or region[heavier] == region[5]
        assert without != 5 and (region[old] == region[without] or region[old] == region[5])
    share = Counter(r[1] for r in rows)
    assert share[5] > 2 * share[4]


def test_placing_odd_documents(spark, odd_documents):
    rows = sharding.place_documents(odd_documents, sharding.uniform_topology(1, 1, 1)).collect()
    assert sorted(r.slot for r in rows) == list(range(12))
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id in (1, 2)} == {(16, 0)}
    assert sharding.place_documents(odd_documents.limit(0), sharding.uniform_topology(1, 1, 2)).count() == 0


def test_languages_of_held_out_documents(spark):
    truth = dict(spark.read.parquet(f"{DATA}/sf0.1/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in queries.document_languages(spark, f"{DATA}/sf0.1").collect() if r.held_out]
    assert len(rows) > 2000
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) / len(rows) > 0.98
    assert sum(r.accepted for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_dictionaries_take_pieces_from_all_over_the_texts(spark):
    # Made up for the test: all texts begin alike and differ in language only after 3,000 characters.
    words = {"aa": "lorem ipsum dolor sit amet ", "bb": "zwölf boxkämpfer jagen viktor quer "}
    rows = [(i, "common opening words " * 150 + words[lang] * 2000, lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample_docs=20, dictionary_bytes=4096)
    assert all(3500 < len(sample) <= 4096 for sample in model.samples.values())
    assert b"lorem" in model.samples["aa"] and "zwölf".encode() in model.samples["bb"]


def test_languages_of_odd_documents(spark, odd_documents):
    model = language.fit(odd_documents)
    rows = {r.doc_id: r for r in language.identify(odd_documents, model).collect()}
    assert all(rows[i].lang_pred == "und" and not rows[i].lang_accepted for i in (1, 2, 3, 10))
    assert rows[7].lang_pred == "en" and rows[9].lang_pred == "fr"
    assert {r.lang_pred for r in language.identify(odd_documents, language.fit(odd_documents.limit(0))).collect()} == {"und"}


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in codes}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in codes:
        for b in codes:
            if a < b and (codes[a] ^ codes[b]).bit_count() <= radius:
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    return {i: find(i) for i in codes}


def test_similar_documents_equal_brute_force(spark):
    texts = dict(spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(codes, 4)
    rows = queries.similar_documents(spark, f"{DATA}/sf0.01").collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{codes[i]:016x}", expected[i]) for i in texts}
    assert len(set(expected.values())) < len(expected)


def test_links_of_close_codes_equal_brute_force(spark):
    import random

    draw = random.Random(7)
    codes = {draw.getrandbits(64) for _ in range(40)}
    for code in list(codes)[:12]:  # chains whose ends are far apart, and dense clusters
        for _ in range(25):
            codes.add(code)
            code ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
            codes.add(code)
    signed = {i: c for i, c in enumerate(sorted(c - (c >> 63 << 64) for c in codes))}
    frame = spark.createDataFrame([(c,) for c in signed.values()], "code bigint")
    found = {r.node: r.root for r in simhash.connected(simhash.linked_codes(frame, 4)).collect()}
    expected = plain_components({i: c & 0xFFFFFFFFFFFFFFFF for i, c in signed.items()}, 4)
    assert {c: found.get(c, c) for c in signed.values()} == {signed[i]: signed[g] for i, g in expected.items()}


def test_similar_odd_documents(spark, odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    ids = defaultdict(set)
    for r in rows:
        ids[r.component_id].add(r.doc_id)
    assert len(rows) == 12
    assert ids[1] == {1, 2, 3} and ids[4] == {4, 5} and ids[7] == {7, 8}
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_tokens_equal_those_of_the_tokenizers_library(spark, odd_documents):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(VOCABULARY)
    docs = spark.read.parquet(f"{DATA}/sf0.001/documents.parquet").select("text").union(odd_documents.select("text"))
    definition = bpe.read_definition(VOCABULARY)
    for r in bpe.decode(bpe.encode(docs, definition), definition).collect():
        assert r.token_ids == theirs.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_pieces_are_cut_and_decoded_as_the_tokenizers_library_does():
    import random

    from tokenizers import Tokenizer

    theirs, ours = Tokenizer.from_file(VOCABULARY), bpe.Vocabulary(bpe.read_definition(VOCABULARY))
    draw = random.Random(1)
    characters = [chr(c) for c in [*range(0x3100), 0x1F600, 0xFEFF] if not 0xD800 <= c < 0xE000]
    for _ in range(5000):
        text = "".join(draw.choice(characters if draw.random() < 0.4 else " \n\t\x1c\x85\xa0ab'1s,. ") for _ in range(draw.randint(0, 25)))
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        part = ids[: draw.randint(0, len(ids))]
        assert ours.decode(part) == theirs.decode(part, skip_special_tokens=False)
