"""Stores that take changes, on built rows (all made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from postingflow.plans import ingest as I
from postingflow.plans.changes import ChangeStore, Table
from tests.pages import T0, detail_page, listing_page
from tests.test_ingest import BASE, card, tables

PAIR = StructType([StructField("k", StringType()), StructField("n", IntegerType())])


def small_store(spark, path):
    return ChangeStore(spark, str(path), {
        "latest": Table(PAIR, ("k",), 16, key=("k",), layers=2), "log": Table(PAIR, ("k",), 0, layers=3),
    })


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), PAIR)


def content(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_rows_of_a_key_count_and_other_partitions_keep_their_files(spark, tmp_path):
    store = small_store(spark, tmp_path)
    first = [(c, i) for i, c in enumerate("abcdefgh")]
    assert store.commit("1", {"latest": pairs(spark, *first, ("a", 7)), "log": pairs(spark, ("x", 1))})
    before = set(store.listed)
    assert store.commit("2", {"latest": pairs(spark, ("b", 10), ("b", 11))}, gone={"latest": pairs(spark, ("a", 0), ("b", 0))})
    expected = sorted([p for p in first if p[0] not in "ab"] + [("b", 10), ("b", 11)])
    assert content(store.read("latest")) == expected
    assert before <= set(store.listed)
    for n in range(3, 9):  # merges the partition of c again and again
        assert store.commit(str(n), {"latest": pairs(spark, ("c", n)), "log": pairs(spark, ("x", n), ("y", n))})
        assert not store.commit(str(n), {"latest": pairs(spark, ("c", 99))})
    expected = sorted([p for p in expected if p[0] != "c"] + [("c", 8)])
    again = small_store(spark, tmp_path)
    for s in (store, again):
        assert content(s.read("latest")) == expected
        assert content(s.read("latest", pairs(spark, ("c", 0)))) == [("c", 8)]
        assert content(s.read("log")) == sorted([("x", 1)] + [(k, n) for k in "xy" for n in range(3, 9)])
        assert content(s.added("log", "5")) == [("x", 5), ("y", 5)]
    untouched = {e for e in before if e[0] == "latest" and not content(spark.read.parquet(e[2]).where("k in ('a', 'b', 'c')"))}
    assert untouched and untouched <= set(store.listed)
    layers = [e[:2] for e in store.listed]
    assert max(map(layers.count, layers)) <= 3


def test_a_commit_stopped_between_tables_leaves_nothing(spark, tmp_path):
    store = small_store(spark, tmp_path)
    store.commit("1", {"latest": pairs(spark, ("a", 1)), "log": pairs(spark, ("a", 1))})

    def stop(name):
        raise RuntimeError(name)

    change = {"latest": pairs(spark, ("a", 2), ("b", 2)), "log": pairs(spark, ("a", 2))}
    with pytest.raises(RuntimeError):
        store.commit("2", change, after_write=stop)
    for s in (store, small_store(spark, tmp_path)):
        assert content(s.read("latest")) == content(s.read("log")) == [("a", 1)]
    store = small_store(spark, tmp_path)
    assert store.commit("2", change)
    assert content(store.read("latest")) == [("a", 2), ("b", 2)] and content(store.read("log")) == [("a", 1), ("a", 2)]


def ingest_tables(spark, industries, stored=()):
    listing = [(1, 1, "p1", listing_page(" 1 ", [card(n) for n in industries]), T0)]
    details = [(f"{BASE}/job/{n}", 1, detail_page(job_id=f"JOB-{n}", industry=i), T0) for n, i in industries.items()]
    return tables(spark, listing, details, stored=stored, dims=[("industry", 7, "Mining")], links=[("JOB-0", "industry", 7)])


def test_ingests_append_once_and_never_reuse_a_label_id(spark, tmp_path):
    old = ("job-0", "Old", "", "", dt.date(2015, 1, 1), dt.date(2015, 2, 1), T0, "u", "", "", "", 1, "")
    t = ingest_tables(spark, {1: "Café", 2: "Bakery"}, stored=[old, old])
    store = I.open_store(spark, str(tmp_path), t, buckets=8)

    def ingest(batch, t):
        now = {**t, **{n: store.read(n) for n in ("stored_job", "dimension_label", "job_link", "last_label_id")}}
        return I.commit_ingest(store, I.plan_ingest(now, "2015-06-01 12:00:00"), batch)

    def industries():
        return content(store.read("dimension_label").where("dimension = 'industry'").select("label_id", "label"))

    before = {e for e in store.listed if e[0] == "stored_job"}
    assert ingest("1", t) and not ingest("1", t)
    assert industries() == [(7, "Mining"), (8, "Café"), (9, "Bakery")]
    links = content(store.added("job_link", "1").where("dimension = 'industry'").select("job_id", "label_id"))
    assert links == [("JOB-1", 8), ("JOB-2", 9)]
    assert content(store.read("stored_job").select("job_id")) == [("JOB-1",), ("JOB-2",), ("job-0",), ("job-0",)]
    rewritten = {e[1] for e in store.listed if e[0] == "stored_job" and e[3] == store.batches["1"]}
    assert len(rewritten) <= 2 and {e for e in before if e[1] not in rewritten} <= set(store.listed)

    assert ingest("2", t)  # the same pages again: nothing new
    assert store.added("job_link", "2").isEmpty() and store.added("dimension_label", "2").isEmpty()

    # The newest label is removed; the next one gets an id of its own.
    kept = store.read("dimension_label").where("label <> 'Bakery'").checkpoint()
    store.commit("removal", {}, rewritten={"dimension_label": kept})
    assert industries() == [(7, "Mining"), (8, "Café")]
    assert ingest("3", ingest_tables(spark, {3: "Fishing"}))
    assert industries() == [(7, "Mining"), (8, "Café"), (10, "Fishing")]


def captures(spark, listing=(), details=()):
    rows = [("listing", 1, run, "p", html, at) for run, html, at in listing]
    rows += [("detail", None, None, f"{BASE}/job/{n}", html, at) for n, html, at in details]
    return spark.createDataFrame(rows, "kind string, page_no int, run_id bigint, url string, html string, fetched_at timestamp")
