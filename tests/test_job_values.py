"""Jobs without reference SQL, worked out again in plain Python from the tables and from the parsed pages."""

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from postingflow import queries as Q
from postingflow import schemas
from postingflow.operators import quality
from postingflow.operators import records as RE
from tests.compare import normalized, spark_rows
from tests.pages import T0
from tests.test_records import folded, key, read


def job_key(text):
    return text.strip().upper()


def check(df, expected):
    assert normalized(spark_rows(df)) == normalized(expected)
    return len(expected)


@pytest.fixture(scope="module")
def parsed(spark):
    """Results of the page jobs per folder, collected once."""
    held = {}

    def get(root, name):
        if (root, name) not in held:
            held[root, name] = [r.asDict() for r in getattr(Q, name)(spark, root).collect()]
        return held[root, name]

    return get


@pytest.fixture
def latest(parsed, tables_root):
    """url -> the fields of its latest page."""
    times = {r["url"]: r["fetched_at"] for r in parsed(tables_root, "detail_page_scan")}
    fields = {(r["url"], r["fetched_at"]): r for r in parsed(tables_root, "detail_fields")}
    return {url: fields[url, at] for url, at in times.items()}


def test_pages_still_missing(spark, tables_root, parsed):
    have = {(r["run_id"], r["page_no"]) for r in read(tables_root, "listing_pages") if r["html"] is not None}
    expected = [
        (r["run_id"], page)
        for r in parsed(tables_root, "crawl_progress") if r["window_end"] is not None
        for page in range(r["window_start"], r["window_end"] + 1) if (r["run_id"], page) not in have
    ]
    check(Q.missing_pages(spark, tables_root), expected)
    due = {r["run_id"]: r["pages_due"] for r in parsed(tables_root, "crawl_progress") if r["window_end"] is not None}
    counted = collections.Counter(run for run, _ in expected)
    assert due == {run: counted[run] for run in due}


def test_cards_that_lead_to_another_job(spark, tables_root, parsed, latest):
    expected = []
    for r in parsed(tables_root, "listing_cards"):
        if r["reason"] is None and r["url"] in latest:
            found = latest[r["url"]]["job_id"]
            if found is None or job_key(found) != job_key(r["listing_job_id"]):
                expected.append((r["page_no"], r["run_id"], r["fetched_at"], r["position"], r["listing_job_id"], found))
    check(Q.listing_detail_id_mismatch(spark, tables_root), expected)


def test_pages_that_no_card_links_to(spark, tables_root, parsed):
    linked = {r["url"] for r in parsed(tables_root, "listing_cards")}
    groups = collections.defaultdict(list)
    for r in read(tables_root, "detail_pages"):
        groups[r["url"]].append(r["fetched_at"])
    check(Q.orphan_detail_pages(spark, tables_root), [(u, len(t), max(t)) for u, t in groups.items() if u not in linked])


def test_required_fields_and_coverage(spark, tables_root, parsed):
    fields = parsed(tables_root, "detail_fields")
    missing = [next((f for f in ("job_id", "title") if r[f] is None), None) for r in fields]
    check(Q.required_fields(spark, tables_root), [(r["url"], r["fetched_at"], m, m is None) for r, m in zip(fields, missing)])
    texts = parsed(tables_root, "html_to_text")
    columns = {n: [r[n] for r in fields] for n, _ in schemas.POSTING_FIELDS} | {n: [r[n] for r in texts] for n in ("description", "requirements")}
    expected = [(n, sum(bool(v) for v in values), len(values), sum(bool(v) for v in values) / len(values)) for n, values in columns.items()]
    assert check(Q.field_coverage(spark, tables_root), expected) == 15


def test_industries_of_pages_are_looked_up(spark, tables_root, parsed):
    known = {}
    for r in sorted((r for r in read(tables_root, "dimension_label") if r["dimension"] == "industry"), key=lambda r: -r["label_id"]):
        known[folded(r["label"])] = (r["label_id"], r["label"])
    values = {r["industry"] for r in parsed(tables_root, "detail_fields")} - {None}
    check(Q.label_lookup(spark, tables_root), [(v, *known.get(folded(v), (None, None))) for v in values])


def test_labels_stored_twice(spark, tables_root):
    groups = collections.defaultdict(dict)
    for r in read(tables_root, "dimension_label"):
        groups[r["dimension"], folded(r["label"])][r["label_id"]] = r["label"]
    expected = [(d, min(g), g[min(g)], sorted(g), len(g)) for (d, _), g in groups.items() if len(g) > 1]
    assert check(Q.duplicate_label_groups(spark, tables_root), expected) > 0


def test_links_that_no_longer_match_their_page(spark, tables_root, latest):
    labels = {(r["dimension"], r["label_id"]): r["label"] for r in read(tables_root, "dimension_label")}
    links = collections.defaultdict(set)
    for r in read(tables_root, "job_link"):
        links[r["job_id"], r["dimension"]].add(r["label_id"])
    pages = collections.defaultdict(list)
    for r in read(tables_root, "stored_job"):
        if r["url"] in latest and latest[r["url"]] not in pages[r["job_id"]]:
            pages[r["job_id"]].append(latest[r["url"]])
    single = {job: p[0] for job, p in pages.items() if len(p) == 1}  # ids stored under several URLs are left to other tests
    drift, differing = [], []
    for job, page in single.items():
        shown = {
            "job_category": page["categories"] or [], "employment_type": page["emp_types"] or [],
            "industry": [page["industry"]], "job_level": [page["job_level"]],
        }
        for dimension, texts in shown.items():
            texts = {t for t in texts if t is not None}
            stored = {labels[dimension, i] for i in links[job, dimension] if (dimension, i) in labels}
            on_page = sorted(t for t in texts if folded(t) not in map(folded, stored))
            linked = sorted(s for s in stored if folded(s) not in map(folded, texts))
            if on_page or linked:
                differing.append((job, dimension, on_page, linked))
        if page["industry"] is not None:
            same = [i for (d, i), label in labels.items() if d == "industry" and folded(label) == folded(page["industry"])]
            linked = sorted(links[job, "industry"])
            drift.append((job, page["industry"], min(same, default=None), linked, bool(set(same) & set(linked))))
    assert check(Q.industry_link_drift(spark, tables_root).where(F.col("job_id").isin(list(single))), drift) > 0
    assert check(Q.link_drift(spark, tables_root).where(F.col("job_id").isin(list(single))), differing) > 0


def test_industries_read_again(spark, tables_root, parsed, latest):
    expected = set()
    for r in parsed(tables_root, "jobs_by_industry"):
        page = latest.get(r["url"])
        expected.add((r["job_id"], r["url"], page and page["fetched_at"], page and page["industry"]))
    assert check(Q.industry_reextract(spark, tables_root), list(expected)) > 0


def test_rejects_are_counted_and_runs_summed_up(spark, tables_root, parsed):
    rejects = collections.Counter((r["stage"], r["reason"], r["field"]) for r in parsed(tables_root, "reject_sink"))
    check(Q.reject_summary(spark, tables_root), [(*k, n) for k, n in rejects.items()])
    captures = read(tables_root, "listing_pages")
    kept = {(r["run_id"], r["page_no"], r["fetched_at"]) for r in parsed(tables_root, "page_window")}
    first = {(r["run_id"], r["page_no"], r["fetched_at"], r["position"]) for r in parsed(tables_root, "listing_cards")}
    for r in Q.crawl_run_summary(spark, tables_root).collect():
        of_run = [c for c in captures if c["run_id"] == r.run_id]
        assert (r.captures, r.failed) == (len(of_run), sum(c["html"] is None for c in of_run))
        assert r.in_window == sum(p["run_id"] == r.run_id for p in parsed(tables_root, "page_window"))
        cards = [c for c in parsed(tables_root, "listing_cards") if (c["run_id"], c["page_no"], c["fetched_at"]) in kept and c["run_id"] == r.run_id]
        assert (r.cards, r.bad_cards) == (len(cards), sum(c["reason"] is not None for c in cards)) and len(first) >= len(cards)


def test_filled_postings_and_spaces_are_taken_out_before_the_gate(spark, tables_root):
    plain = {job_key(r.job_id): r.title for r in Q.posting_ingest(spark, tables_root).collect()}
    staged = {job_key(r.job_id): r.title for r in Q.posting_stages(spark, tables_root).collect()}
    stored = {key(r["job_id"]) for r in read(tables_root, "stored_job")}
    assert staged == {k: t for k, t in plain.items() if k in stored or not re.search(r"\(filled\)", t, re.I)}


def stored_row(**changed):
    row = dict(job_id="JOB-1", title="t", description="d", requirements="r", posting_date=dt.date(2015, 1, 1), closing_date=dt.date(2015, 2, 1),
               last_updated=T0, url="u", salary="", shift_pattern="", working_hours="", vacancies=1, years_of_exp="")
    return tuple({**row, **changed}[c] for c in schemas.JOB_COLUMNS)


def test_audits_name_every_violation(spark):
    jobs = spark.createDataFrame([
        stored_row(), stored_row(job_id="JOB-2", salary="é" * 128, vacancies=-129), stored_row(job_id="J" * 21, title=None, url="x" * 65536),
        stored_row(job_id="JOB-3", salary="é" * 127, vacancies=127), stored_row(job_id="JOB-3", vacancies=128),
    ], schemas.JOB)
    labels = spark.createDataFrame([
        ("job_category", 1, "é" * 255), ("job_category", 2, "x" * 256), ("industry", 3, "é" * 128), ("industry", 0, None), ("location", 32768, ""),
    ], schemas.DIMENSION_LABEL)
    limits = [
        ("stored_job", "JOB-2", "salary:bytes", 1), ("stored_job", "JOB-2", "vacancies:range", 1), ("stored_job", "JOB-3", "vacancies:range", 1),
        ("stored_job", "J" * 21, "job_id:chars", 1), ("stored_job", "J" * 21, "title:not_null", 1), ("stored_job", "J" * 21, "url:bytes", 1),
        ("dimension_label", "job_category|2", "label:chars", 1), ("dimension_label", "industry|3", "label:bytes", 1),
        ("dimension_label", "industry|0", "label:not_null", 1), ("dimension_label", "industry|0", "label_id:range", 1),
        ("dimension_label", "location|32768", "label_id:range", 1),
    ]
    check(quality.column_limits_check(jobs, labels), limits)
    links = spark.createDataFrame([("JOB-1", "industry", 3), ("JOB-1", "industry", 9), ("gone", "industry", 3), ("gone", "industry", 3)], schemas.JOB_LINK)
    check(quality.stored_tables_audit(jobs, labels, links), [("limits", *r) for r in limits] + [
        ("foreign_key", "job_link", "JOB-1|industry|9", "label", 1), ("foreign_key", "job_link", "gone|industry|3", "job", 2),
        ("primary_key", "stored_job", "JOB-3", "duplicate_key", 2), ("primary_key", "job_link", "gone|industry|3", "duplicate_key", 2),
    ])


def test_restored_job_does_not_take_over_dangling_links(spark):
    labels = spark.createDataFrame([("industry", 1, "Bakery"), ("industry", 2, "Mining")], schemas.DIMENSION_LABEL)
    links = spark.createDataFrame([("JOB-9", "industry", 1), ("JOB-1", "industry", 1)], schemas.JOB_LINK)
    archived = spark.createDataFrame([(*stored_row(job_id="JOB-9"), [], [], ["Mining"], [], [])], schemas.ARCHIVED_POSTING)
    store = RE.restore_archive(archived, spark.createDataFrame([stored_row()], schemas.JOB), labels, links)
    assert {r.job_id: r.industries for r in RE.posting_export(*store).collect()} == {"JOB-1": ["Bakery"], "JOB-9": ["Mining"]}
