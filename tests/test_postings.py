"""Archived postings and refreshed labels, against plain Python over whole tables; stopped and repeated batches."""

import collections
import datetime as dt

import pytest

from postingflow import queries as Q
from postingflow.operators import records as RE
from postingflow.plans import postings as P
from tests.pages import T0, detail_page, listing_page
from tests.test_ingest import BASE, tables
from tests.test_job_values import stored_row
from tests.test_records import STORE, current, exported, folded, key, read

CUT = dt.date(2015, 4, 1)


def records(df):
    """job key -> its whole record, label lists sorted."""
    rows = [r.asDict() for r in df.collect()]
    out = {key(r["job_id"]): {c: sorted(v) if isinstance(v, list) else v for c, v in r.items()} for r in rows}
    assert len(out) == len(rows)
    return out


def test_closed_postings_move_to_the_archive(spark, tables_root, tmp_path):
    stored = records(Q.posting_export(spark, tables_root))
    closed = {k: job for k, job in stored.items() if job["closing_date"] < CUT}
    before = current([r.asDict() for r in Q.T.load(spark, tables_root, "archived_posting").collect()])
    expected = {k: {c: sorted(v) if isinstance(v, list) else v for c, v in job.items()} for k, job in before.items()}
    for k, job in closed.items():
        if k not in expected or job["last_updated"] >= expected[k]["last_updated"]:
            expected[k] = job

    names = (*STORE, "archived_posting")
    store = P.open_postings(spark, str(tmp_path), Q.T.load_all(spark, tables_root, names))

    def stop(table):
        if table == "archive":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        P.archive_closed(store, "2015-04-01", "first", after_write=stop)
    store = P.open_postings(spark, str(tmp_path), {})
    assert store.read("stored_job").count() == len(read(tables_root, "stored_job"))
    assert P.archive_closed(store, "2015-04-01", "first") and not P.archive_closed(store, "2015-04-01", "first")
    for again in (False, True):
        if again:
            assert P.archive_closed(store, "2015-04-01", "second")
        assert records(store.read("archive").select(*RE.EXPORT_COLUMNS)) == expected
        left = [r.job_id for r in store.read("stored_job").collect()]
        assert sorted(left) == sorted(r["job_id"] for r in read(tables_root, "stored_job") if key(r["job_id"]) not in closed)
        links = collections.Counter((r.job_id, r.dimension, r.label_id) for r in store.read("job_link").collect())
        assert links == collections.Counter(
            (r["job_id"], r["dimension"], r["label_id"]) for r in read(tables_root, "job_link") if key(r["job_id"]) not in closed
        )


def test_labels_follow_the_last_captures(spark, tables_root):
    jobs, labels, links = [read(tables_root, t) for t in STORE]
    fields = {}
    gate = {(r.url, r.fetched_at) for r in Q.storable_gate(spark, tables_root).where("storable").collect()}
    latest = {(r.url, r.fetched_at) for r in Q.detail_page_scan(spark, tables_root).select("url", "fetched_at").collect()}
    for r in Q.detail_fields(spark, tables_root).select("url", "fetched_at", "categories", "emp_types", "industry", "job_level").collect():
        if (r.url, r.fetched_at) in gate & latest:
            fields[r.url] = {"job_category": r.categories, "employment_type": r.emp_types, "industry": [r.industry], "job_level": [r.job_level]}
    cards = {}
    for r in Q.listing_cards(spark, tables_root).where("reason is null").collect():
        order = (r.fetched_at, r.page_no, r.position)
        cards[r.url] = max(cards.get(r.url, (order, r.locations)), (order, r.locations))
    shown = {}
    for k, job in current(jobs).items():
        for d, read_labels in {**fields.get(job["url"], {}), **({"location": cards[job["url"]][1]} if job["url"] in cards else {})}.items():
            shown[k, d] = [x for x in read_labels or [] if x is not None]
    spelling = {}
    for (_, d), found in shown.items():
        for x in found:
            spelling[d, folded(x)] = min(x, spelling.get((d, folded(x)), x))
    for r in sorted(labels, key=lambda r: -r["label_id"]):
        spelling[r["dimension"], folded(r["label"])] = r["label"]
    places = {d: i + 2 for i, d in enumerate(RE.LISTS)}
    expected = {job_id: list(record) for job_id, record in exported(jobs, labels, links).items()}
    for k, job in current(jobs).items():
        for d, i in places.items():
            if (k, d) in shown:
                expected[job["job_id"]][i] = sorted({spelling[d, folded(x)] for x in shown[k, d]})
    found = {r.job_id: [r[c] for c in RE.LISTS.values()] for r in Q.link_refresh(spark, tables_root).collect()}
    assert found == {job_id: record[2:] for job_id, record in expected.items()} and shown


def test_refreshed_links_of_built_captures(spark, tmp_path):
    # Job 1 has a page without categories and a new level; job 2 was never captured.
    page = detail_page(categories=(), industry="Café", levels=("Chief",))
    t = tables(
        spark, [(1, 1, "p1", listing_page("1", [("Role (ID:JOB-1)", "/job/1", "North | South")]), T0)], [(f"{BASE}/job/1", 1, page, T0)],
        stored=[stored_row(url=f"{BASE}/job/1"), stored_row(job_id="JOB-2", url=f"{BASE}/job/2")],
        dims=[("job_category", 1, "Analytics"), ("industry", 4, "CAFE"), ("location", 2, "north")],
        links=[("JOB-1", "job_category", 1), ("JOB-2", "job_category", 1), ("JOB-1", "job_level", 7)],
    )
    store = P.open_postings(spark, str(tmp_path), t)
    for batch in ("1", "2"):
        assert P.refresh_links(store, t["detail_pages"], t["listing_pages"], batch)
        texts = {(r.dimension, r.label_id): r.label for r in store.read("dimension_label").collect()}
        links = {(r.job_id, r.dimension, texts[r.dimension, r.label_id]) for r in store.read("job_link").collect()}
        assert links >= {("JOB-2", "job_category", "Analytics"), ("JOB-1", "industry", "CAFE"), ("JOB-1", "job_level", "Chief"), ("JOB-1", "location", "north")}
        assert ("JOB-1", "job_category", "Analytics") not in links and len(texts) == 7
        assert texts.get(("job_level", 7)) is None  # a dangling link's id is not given to a new label
    assert store.read("stored_job").count() == 2
