"""Industry repair on built stored tables and pages (all rows made up for the tests)."""

import datetime as dt
import tempfile

from postingflow import schemas
from postingflow.plans import ingest as I
from postingflow.plans import repair as P
from tests.pages import T0, detail_page

BASE = "https://jobs.example.com"


def job(n):
    return (f"JOB-{n}", f"Role {n}", "", "", dt.date(2015, 1, 1), dt.date(2015, 2, 1), T0, f"{BASE}/job/{n}", "", "", "", 1, "")


def tables(spark):
    dims = [
        ("industry", 1, "Accommodation and Food Services"),
        ("industry", 5, "Logistics"),
        ("industry", 9, "Mining"),
        ("location", 1, "North"),
    ]
    links = [
        ("JOB-1", "industry", 1),  # page says Logistics: moves to 5
        ("JOB-2", "industry", 1),  # page says a new industry: gets id 10
        ("JOB-3", "industry", 1),  # no page: keeps its link, one reject
        ("JOB-4", "industry", 1),  # page says Logistics, link to 5 exists: merged
        ("JOB-4", "industry", 5),
        ("JOB-5", "industry", 9),  # not a suspect: untouched
        ("JOB-1", "location", 1),
    ]
    pages = [
        (f"{BASE}/job/1", 1, detail_page(industry=" LOGISTICS "), T0),
        (f"{BASE}/job/1", 1, detail_page(industry="Mining"), T0 - dt.timedelta(days=1)),
        (f"{BASE}/job/2", 1, detail_page(industry="Bakery"), T0),
        (f"{BASE}/job/3", 1, None, T0),
        (f"{BASE}/job/4", 1, detail_page(industry="Logistics"), T0),
    ]
    return {
        "stored_job": spark.createDataFrame([job(n) for n in range(1, 6)], schemas.JOB),
        "job_link": spark.createDataFrame(links, schemas.JOB_LINK),
        "dimension_label": spark.createDataFrame(dims, schemas.DIMENSION_LABEL),
        "detail_pages": spark.createDataFrame(pages, schemas.DETAIL_PAGES),
    }


def repaired(spark, **kw):
    t = tables(spark)
    store = I.open_store(spark, tempfile.mkdtemp(prefix="pf-repair-test-"), {n: t[n] for n in ("job_link", "dimension_label")})
    before = list(store.listed)
    plan = P.repair_store(store, t["stored_job"], t["detail_pages"], "repair", **kw)
    assert P.repair_store(store, t["stored_job"], t["detail_pages"], "repair", **kw) is None
    return plan, store, before


def test_repair_moves_planted_links(spark):
    plan, store, before = repaired(spark)
    got = {r["job_id"]: (r["new_label"], r["new_industry_id"]) for r in plan.collect()}
    assert got == {
        "JOB-1": ("Logistics", 5),
        "JOB-2": ("Bakery", 10),
        "JOB-3": (None, None),
        "JOB-4": ("Logistics", 5),
    }
    links = store.read("job_link")
    ind = sorted((r["job_id"], r["label_id"]) for r in links.where("dimension = 'industry'").collect())
    assert ind == [("JOB-1", 5), ("JOB-2", 10), ("JOB-3", 1), ("JOB-4", 5), ("JOB-5", 9)]
    assert links.where("dimension = 'location'").count() == 1
    assert sorted((r["label_id"], r["label"]) for r in store.read("dimension_label").where("dimension = 'industry'").collect()) == [
        (1, "Accommodation and Food Services"), (5, "Logistics"), (9, "Mining"), (10, "Bakery"),
    ]
    assert [(r["job_id"], r["stage"]) for r in store.added("rejects", "repair").collect()] == [("JOB-3", "repair")]
    # Only the industry links were written anew.
    kept = [e for e in before if e in store.listed]
    assert ("job_link", "location") in {e[:2] for e in kept} and ("job_link", "industry") not in {e[:2] for e in kept}


def test_repair_dl_position_reads_categories(spark):
    plan, _, _ = repaired(spark, dl_position=2)
    got = {r["job_id"]: r["new_label"] for r in plan.collect()}
    assert got["JOB-1"] == "Engineering"
