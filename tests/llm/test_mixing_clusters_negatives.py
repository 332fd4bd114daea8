"""Source mixing, centroid clustering and hard negatives, against plain loops."""

import hashlib
import math
import os

from pyspark.sql import functions as F

from postingflow.llm import clustering, hard_negatives, mixing, queries

DATA = os.environ["TEST_DATA_DIR"]


def plain_targets(sizes, weights, share, repeats):
    left, rest, out = dict(sizes), share * sum(sizes.values()), {}
    while left:
        per_weight = rest / sum(weights[s] for s in left)
        above = [s for s in left if weights[s] * per_weight > repeats * left[s]]
        for s in above or list(left):
            out[s] = repeats * left.pop(s) if above else weights[s] * per_weight
            left.pop(s, None)
        rest = share * sum(sizes.values()) - sum(out.values())
    return out


def check_mix(rows, weights, share, repeats, near):
    sizes, taken, longest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        assert 0 <= r.taken <= repeats * r.size and (r.size == 0 or r.taken % r.size == 0)
    wanted = plain_targets({s: n for s, n in sizes.items() if n}, weights, share, repeats)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert math.isclose(r.target, wanted.get(r.source, 0), rel_tol=1e-9)
    for source, target in wanted.items():
        fits = min((r.size for r in rows if r.source == source and r.size and r.taken < repeats * r.size), default=0)
        assert taken[source] <= target + 1e-6
        assert target - taken[source] <= max(near * target + 1, fits, 1), (source, target, taken[source])


def test_mixed_documents_meet_their_targets(spark):
    rows = queries.mixed_documents(spark, f"{DATA}/sf0.01").collect()
    texts = dict(spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    names = sorted({r.source for r in rows})
    check_mix(rows, {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}, 1.5, 2, 0.01)
    assert sorted(rows) == sorted(queries.mixed_documents(spark, f"{DATA}/sf0.01").collect())


def test_mix_of_odd_documents(spark):
    rows = [(i, None if i % 3 == 0 else "a", 1 + i % 7) for i in range(300)]
    rows += [(1000, "a", 100_000), (1001, "b", 0), (1002, "b", None), (1003, "c", 12), (1003, "c", 12), (None, "d", 5), (None, "d", 6)]
    rows += [(2000 + i, "hot", 40) for i in range(3000)]
    docs = spark.createDataFrame([(*r, "old", 1) for r in rows], "doc_id bigint, source string, size int, target string, place int").repartition(7)
    weights = {None: 5, "a": 2, "b": 1, "c": 5, "d": 1, "hot": 1}
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mixing.mix(docs, given, share=0.7).collect()
    assert len(found) == len(rows)
    check_mix(found, weights, 0.7, 2, 0.01)
    assert len({r.taken for r in found if r.doc_id == 1003}) == 1
    assert mixing.mix(docs.limit(0), given).count() == 0
    assert {r.taken for r in mixing.mix(docs, given.where("source = 'b'")).collect()} == {0}
    everything = mixing.mix(docs, given, share=9.0)
    assert everything.where("taken <> 2 * size").isEmpty()


def test_sources_are_numbered_in_order(spark):
    names = ["b", "a", None, "é", "Z", "a", "\U0001f600", "￿"]
    rows = mixing.numbered(spark.createDataFrame([(n,) for n in names * 3], "source string").repartition(5), "source").collect()
    order = sorted({n for n in names if n is not None}) + [None]
    assert {r.source: r.number for r in rows} == {n: i for i, n in enumerate(order)}


def usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def plain_clusters(rows, k, rounds, scale):
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in first[:k]]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids)) for _, p in points]

    for _ in range(rounds):
        members = {}
        for (_, p), (_, j) in zip(points, nearest()):
            members.setdefault(j, []).append(p)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if j in members else c for j, c in enumerate(centroids)]
    found = nearest()
    return sorted((i, j, d, sum(e for e, m in found if m == j), sum(e for e, _ in found), centroids[j]) for (i, _), (d, j) in zip(points, found))


def test_vector_clusters_equal_plain_loops(spark):
    vectors = spark.read.parquet(f"{DATA}/sf0.01/embeddings.parquet").select("vec_id", "embedding").collect()
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in plain_clusters(vectors, 16, 3, 64)]
    assert sorted(tuple(r) for r in queries.vector_clusters(spark, f"{DATA}/sf0.01").collect()) == want


def test_clusters_of_odd_vectors(spark):
    good = [(i, [float(i % 4), -i / 3, 0.25]) for i in range(40)] + [(7, [7.0 % 4, -7 / 3, 0.25]), (50, [9e5, -9e5, 0.0])]
    bad = [(60, None), (61, []), (62, [1.0]), (63, [1.0, None, 2.0]), (64, [1.0, float("nan"), 2.0]), (65, [float("-inf"), 0.0, 0.0]), (66, [1e300, 0.0, 0.0])]
    rows = spark.createDataFrame([(*r, "old") for r in good + bad], "vec_id bigint, embedding array<double>, cluster string").repartition(4)
    for k in (5, 100):
        found = clustering.cluster(rows, k=k, rounds=2, length=3).collect()
        assert sorted(tuple(r) for r in found) == plain_clusters(good, k, 2, 64)
    assert clustering.cluster(rows.limit(0), length=3).count() == 0


def plain_negatives(rows, is_anchor, scale=256):
    known = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows if i is not None and label is not None and usable(v)]
    out = set()
    for a, label, v in known:
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, m, w in known if i != a and len(v) == len(w))
            for cost, positive, _ in [s for s in scored if s[2] == label][:5]:
                fit = [(i, -c) for c, i, m in scored if m != label and -50 * cost <= -100 * c <= -95 * cost][:3]
                out |= {(a, positive, rank, i, -cost, score) for rank, (i, score) in enumerate(fit, 1)}
    return out


COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_near_misses_equal_plain_loops(spark):
    vectors = spark.read.parquet(f"{DATA}/sf0.1/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    vectors = [(i, (m + 1) % 10 if i % 7 == 0 else m, v) for i, m, v in vectors]
    found = queries.near_misses(spark, f"{DATA}/sf0.1").select(*COLUMNS).collect()
    want = plain_negatives(vectors, lambda i: i % 50 == 0)
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_hard_negatives_of_odd_vectors(spark):
    rows = [(i, i % 3, [1.0 + i % 5, 0.5, (i % 7) / 8]) for i in range(60)]  # many ties
    rows += [(i, i % 2, [0.0] * 3) for i in range(100, 110)] + [(i, i % 2, [float(i)]) for i in range(200, 220)]
    rows += [(300, 1, None), (301, 1, []), (302, None, [1.0] * 3), (303, 1, [1.0, None, 1.0]), (304, 1, [float("inf")] * 3), (None, 1, [1.0] * 3)]
    rows += [(400 + i, i % 2, [1e6 + i, -1e6, 3.0, 5.0]) for i in range(20)]  # sums beyond the exact range of a double
    vectors = spark.createDataFrame([(*r, "old", 0) for r in rows], "vec_id bigint, label int, embedding array<double>, codes string, rank int").repartition(5)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).select(*COLUMNS).collect()
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_intervals_hold_the_products_and_leave_few():
    import numpy as np

    values = np.floor(256 * np.random.default_rng(3).standard_normal((3000, 50)))
    asked = hard_negatives.Queries(values[:20])
    low, high = asked.interval(slice(0, 20), *hard_negatives.coded(values))
    products = values[:20] @ values.T
    assert (low <= products).all() and (products <= high).all()
    tenth = np.sort(products, axis=1)[:, -10:-9]
    assert (high >= tenth).mean() < 0.1
