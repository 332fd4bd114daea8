"""Top-k search and URL rules, against brute force."""

import math
import os
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from postingflow.llm import queries, topk, url_filter

DATA = os.environ["TEST_DATA_DIR"]


def plain_top(vectors, is_query, k):
    whole = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in vectors
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in whole:
        if is_query(q):
            hits = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
            out |= {(q, rank, i, -cost) for rank, (cost, i) in enumerate(hits[:k], 1)}
    return out


def test_nearest_vectors_equal_brute_force(spark):
    vectors = spark.read.parquet(f"{DATA}/sf0.01/embeddings.parquet").select("vec_id", "embedding").collect()
    found = queries.nearest_vectors(spark, f"{DATA}/sf0.01").collect()
    assert {tuple(r) for r in found} == plain_top(vectors, lambda i: i % 20 == 0, 20)
    assert len(found) == 20 * sum(r.vec_id % 20 == 0 for r in vectors)


def test_top_k_of_odd_vectors(spark):
    rows = [(i, [float(i % 3), 1.0, -0.5]) for i in range(30)]  # many ties
    rows += [(40, None), (60, [1.0, None, 2.0]), (80, [float("nan")] * 3), (100, [float("inf"), 0.0, 0.0]), (120, []), (140, [1.0]), (None, [1.0] * 3)]
    rows += [(160, [3e7, 1e7, 1.0]), (161, [-2e7, 1e7, 5.0])]  # sums beyond the exact range of a double
    vectors = spark.createDataFrame([(*r, "old", 0) for r in rows], "vec_id bigint, embedding array<double>, score string, rank int").repartition(5)
    found = topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=4)
    assert {tuple(r) for r in found.collect()} == plain_top(rows, lambda i: i % 20 == 0, 4)
    assert topk.top_k(vectors.limit(0), F.lit(True), k=4).count() == 0


def plain_verdict(url):
    at = (url or "").find("://")
    rest = url[at + 3 :] if at >= 0 and url else ""
    host = rest
    for c in "/?#":
        host = host.split(c)[0]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in queries.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fitting, key=lambda r: len(r.text), default=None)
    return host, path, rule and rule.text, rule.verdict if rule else "allow"


def test_page_verdicts_equal_a_check_of_every_rule(spark):
    urls = dict(spark.read.parquet(f"{DATA}/sf0.1/pages.parquet").select("page_id", "url").collect())
    rows = queries.page_verdicts(spark, f"{DATA}/sf0.1").collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: plain_verdict(u) for i, u in urls.items()}
    assert urlsplit(urls[0]).hostname == next(r.host for r in rows if r.page_id == 0)


def test_verdicts_of_odd_urls(spark):
    urls = [
        None, "", "no scheme", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x", "https://example.com?x=/en/",
        "https://a.b.example.com/en/#f", "https://notexample.com/en/", "https://www.example.com/en/a?b://c", "http://x.net/es/", "http://x.net/es",
        "http://example.com./en/", "http://İ.com/ß", "http://.com/", "http://a..com/x\ny", "x://y://z.com/",
    ]
    pages = spark.createDataFrame([(u, "old", 3) for u in urls * 2], "url string, host string, rule int")
    rows = url_filter.judge_urls(pages, queries.RULES).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url), r.url
    assert url_filter.judge_urls(pages.limit(0), queries.RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, [], default="block").collect()} == {"block"}
