"""Ingest rules on small built tables (all rows made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.operators import frontier as FR
from postingflow.plans import ingest as I
from tests.pages import T0, detail_page, listing_page

AS_OF = "2015-06-01 12:00:00.700"
BASE = "https://jobs.example.com"


def tables(spark, listing_rows, detail_rows, runs=None, stored=(), dims=(), links=()):
    runs = runs or [(1, 1, -1, T0, None)]
    return {
        "listing_pages": spark.createDataFrame(listing_rows, schemas.LISTING_PAGES),
        "detail_pages": spark.createDataFrame(detail_rows, schemas.DETAIL_PAGES),
        "crawl_runs": spark.createDataFrame(runs, schemas.CRAWL_RUNS),
        "stored_job": spark.createDataFrame(list(stored), schemas.JOB),
        "dimension_label": spark.createDataFrame(list(dims), schemas.DIMENSION_LABEL),
        "job_link": spark.createDataFrame(list(links), schemas.JOB_LINK),
    }


def card(n, locs="North"):
    return (f"Role {n} (ID:JOB-{n})", f"/job/{n}", locs)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_golden_page_loads_into_empty_tables(spark):
    t = tables(
        spark,
        [(1, 1, "p1", listing_page(" 1 ", [("Data Engineer (Senior) (ID:JOB-0000000001)", "/job/1", "North | Central")]), T0)],
        [(f"{BASE}/job/1", 1, detail_page(), T0)],
    )
    res = I.plan_ingest(t, AS_OF)
    job = res.job.first()
    assert job["job_id"] == "JOB-0000000001" and job["vacancies"] == 2
    assert job["posting_date"] == dt.date(2015, 5, 26) and job["closing_date"] == dt.date(2015, 6, 25)
    assert job["last_updated"] == dt.datetime(2015, 6, 1, 12, 0, 0)
    assert res.dimension_label.count() == 8
    assert res.new_links.count() == 8
    assert res.rejects.count() == 0


def test_collation_merges_labels_and_ids_follow_first_sighting(spark):
    pages = [(1, 1, "p1", listing_page(" 1 ", [card(1), card(2), card(3)]), T0)]
    details = [
        (f"{BASE}/job/1", 1, detail_page(job_id="JOB-1", industry="Café", emp_types=("Contract", " Contract")), T0),
        (f"{BASE}/job/2", 1, detail_page(job_id="JOB-2", industry="CAFE", emp_types=("Contract ",)), T0),
        (f"{BASE}/job/3", 1, detail_page(job_id="JOB-3", industry="Bakery"), T0),
    ]
    dims = [("industry", 7, "Mining"), ("employment_type", 1, "Contract")]
    res = I.plan_ingest(tables(spark, pages, details, dims=dims), AS_OF)
    ind = rows(res.dimension_label.where("dimension = 'industry'"), "label_id", "label")
    assert ind == [(7, "Mining"), (8, "Café"), (9, "Bakery")]
    emp = rows(res.dimension_label.where("dimension = 'employment_type'"), "label_id", "label")
    assert emp == [(1, "Contract"), (2, " Contract"), (3, "Full Time")]
    links = rows(res.new_links.where("dimension = 'industry'"), "job_id", "label_id")
    assert links == [("JOB-1", 8), ("JOB-2", 8), ("JOB-3", 9)]


def test_locations_keep_empty_piece(spark):
    pages = [(1, 1, "p1", listing_page(" 1 ", [card(1, "North||North")]), T0)]
    details = [(f"{BASE}/job/1", 1, detail_page(job_id="JOB-1"), T0)]
    res = I.plan_ingest(tables(spark, pages, details), AS_OF)
    locs = rows(res.dimension_label.where("dimension = 'location'"), "label")
    assert locs == [("",), ("North",)]
    assert res.new_links.where("dimension = 'location'").count() == 2


def test_gate_reasons_and_integer_rules(spark):
    cards = [card(n) for n in range(1, 7)]
    pages = [(1, 1, "p1", listing_page(" 1 ", cards), T0)]
    details = [
        (f"{BASE}/job/1", 1, detail_page(job_id="JOB-1", vacancies="3.0"), T0),
        (f"{BASE}/job/2", 1, detail_page(job_id="JOB-2", vacancies="many"), T0),
        (f"{BASE}/job/3", 1, detail_page(job_id="JOB-3", vacancies="007"), T0),
        (f"{BASE}/job/4", 1, detail_page(job_id="JOB-4", closing="Closing Date: 31-Feb-2015"), T0),
        (f"{BASE}/job/5", 1, detail_page(job_id="JOB-5", title=None), T0),
        (f"{BASE}/job/6", 1, detail_page(job_id="JOB-6", posting="Posting Date: 05/06/2015", closing="Closing Date: 26/05/2015", vacancies="200"), T0),
    ]
    res = I.plan_ingest(tables(spark, pages, details), AS_OF)
    rej = rows(res.rejects, "job_id", "stage", "reason", "field")
    assert rej == [
        ("JOB-1", "posting", "bad_integer", "vacancies"),
        ("JOB-2", "posting", "bad_integer", "vacancies"),
        ("JOB-4", "posting", "bad_date", "closing_date"),
        ("JOB-5", "posting", "missing_field", "title"),
    ]
    jobs = {r["job_id"]: r for r in res.job.collect()}
    assert set(jobs) == {"JOB-3", "JOB-6"}
    assert jobs["JOB-3"]["vacancies"] == 7 and jobs["JOB-6"]["vacancies"] == 200
    assert jobs["JOB-6"]["posting_date"] == dt.date(2015, 5, 6)
    assert jobs["JOB-6"]["closing_date"] == dt.date(2015, 5, 26)
    # A rejected posting leaves nothing in any table.
    assert res.new_links.where("job_id in ('JOB-1','JOB-2','JOB-4','JOB-5')").count() == 0


def test_known_job_updates_columns_not_links(spark):
    stored = [("job-1 ", "Old title", "", "", dt.date(2015, 1, 1), dt.date(2015, 2, 1), T0, f"{BASE}/job/1", "", "", "", 1, "")]
    pages = [(1, 1, "p1", listing_page(" 1 ", [card(1)]), T0)]
    details = [(f"{BASE}/job/1", 1, detail_page(job_id="JOB-1", title="New title"), T0)]
    t = tables(spark, pages, details, stored=stored)
    skipped = I.plan_ingest(t, AS_OF)
    assert rows(skipped.job, "job_id", "title") == [("job-1 ", "Old title")]
    refreshed = I.plan_ingest(t, AS_OF, skip_known=False)
    assert rows(refreshed.job, "job_id", "title") == [("job-1 ", "New title")]
    assert refreshed.new_links.count() == 0 and refreshed.dimension_label.count() > 0


def test_one_job_under_two_urls(spark):
    pages = [(1, 1, "p1", listing_page(" 1 ", [("A (ID:JOB-1)", "/job/1", "North"), ("B (ID:JOB-1)", "/job/1b", "South")]), T0)]
    details = [
        (f"{BASE}/job/1", 1, detail_page(job_id="JOB-1", title="First", industry="Mining"), T0),
        (f"{BASE}/job/1b", 1, detail_page(job_id="JOB-1", title="Second", industry="Bakery"), T0),
    ]
    res = I.plan_ingest(tables(spark, pages, details), AS_OF)
    assert rows(res.job, "title", "url") == [("Second", f"{BASE}/job/1b")]
    ind = res.new_links.where("dimension = 'industry'").join(res.dimension_label, ["dimension", "label_id"])
    assert rows(ind, "label") == [("Mining",)]


def test_url_dedup_and_hosts(spark):
    cards = [
        ("A (ID:JOB-1)", "/job/1?b=1&a=2#top", "N"),
        ("A (ID:JOB-1)", "/job/1?a=2&b=1", "N"),
        ("C (ID:JOB-3)", ".clk.example.net/r", "N"),
        ("D (ID:JOB-4)", "/job/4?", "N"),
    ]
    df = spark.createDataFrame([(1, 1, "p1", listing_page(" 1 ", cards), T0)], schemas.LISTING_PAGES)
    from postingflow.operators import extract as E

    good = E.listing_cards(df).where("reason is null")
    kept = FR.allowed_hosts(good)
    assert rows(kept, "position") == [(0,), (1,), (3,)]
    d = FR.url_dedup(kept)
    assert rows(d, "canonical_url", "position", "n_cards") == [
        (f"{BASE}/job/1?a=2&b=1", 0, 2),
        (f"{BASE}/job/4", 3, 1),
    ]


@pytest.mark.parametrize(
    "start,stop,expected",
    [(3, 5, (3, 5)), (5, 5, (1, 5)), (8, -1, (8, 10)), (12, -1, (12, 12))],
)
def test_page_window(spark, start, stop, expected):
    runs = spark.createDataFrame([(1, start, stop, T0, None)], schemas.CRAWL_RUNS)
    totals = spark.createDataFrame([(1, 10)], "run_id long, total_pages int")
    w = FR.run_windows(runs, totals).first()
    assert (w["window_start"], w["window_end"]) == expected


def test_column_helpers(spark):
    df = spark.createDataFrame([("abc", "  x \t", "a b")], "a string, b string, c string")
    r = df.select(
        C.space_join("a").alias("s"), C.strip_text("b").alias("t"), C.space_join("c").alias("u"),
        C.job_key(F.lit(" job-1\n")).alias("k"),
    ).first()
    assert (r["s"], r["t"], r["u"], r["k"]) == ("a b c", "x", "a   b", "JOB-1")


def test_create_tables_is_idempotent(spark):
    import tempfile

    from postingflow.sources import tables as T

    loc = tempfile.mkdtemp(prefix="pf-create-")
    names = T.create_tables(spark, loc, "pf_store_test")
    assert T.create_tables(spark, loc, "pf_store_test") == names
    assert len(names) == 12
    assert spark.table("pf_store_test.job").schema == schemas.JOB
    assert spark.table("pf_store_test.assoc_job_industry").columns == ["job_id", "industry_id"]


def test_pending_cards_ignore_failed_renders_and_repeats(spark):
    cards = spark.createDataFrame(
        [("u1", 0), ("u2", 1), ("u3", 2), ("u3", 3)], "url string, position int"
    )
    # u1 is captured many times, u2 only failed to render, u3 never captured
    details = spark.createDataFrame(
        [("u1", 1, "<html/>", T0 + dt.timedelta(minutes=i)) for i in range(50)]
        + [("u2", 1, None, T0), ("u2", None, None, T0), ("u9", 1, "<html/>", T0)],
        schemas.DETAIL_PAGES,
    )
    assert rows(FR.pending_cards(cards, details), "url", "position") == [
        ("u2", 1),
        ("u3", 2),
        ("u3", 3),
    ]
