"""Posting records and store changes against plain Python over whole tables, and on built rows."""

import collections
import datetime as dt
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postingflow import queries as Q
from postingflow import schemas
from postingflow.operators import extract
from postingflow.operators import frontier as FR
from postingflow.operators import quality
from postingflow.operators import records as RE
from postingflow.plans import successive
from tests.pages import T0, detail_page, listing_page
from tests.test_ingest import BASE, card, tables

STORE = ("stored_job", "dimension_label", "job_link")


def read(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def key(job_id):
    return job_id.strip().upper()


def folded(label):
    """A label without case, accents and trailing spaces."""
    plain = "".join(c for c in unicodedata.normalize("NFD", label) if not unicodedata.combining(c))
    return plain.lower().rstrip(" ")


def current(jobs):
    best = {}
    for job in jobs:
        order = (job["last_updated"], job["job_id"], job["url"])
        if key(job["job_id"]) not in best or order > best[key(job["job_id"])][0]:
            best[key(job["job_id"])] = (order, job)
    return {k: job for k, (_, job) in best.items()}


def exported(jobs, labels, links):
    """job key -> (title, last_updated, label texts per dimension)."""
    text = {(r["dimension"], r["label_id"]): r["label"] for r in labels}
    found = collections.defaultdict(set)
    for r in links:
        if (r["dimension"], r["label_id"]) in text:
            found[key(r["job_id"]), r["dimension"]].add(text[r["dimension"], r["label_id"]])
    return {
        job["job_id"]: (job["title"], job["url"], *[sorted(found[k, d]) for d in RE.LISTS])
        for k, job in current(jobs).items()
    }


def as_export(df):
    rows = df.collect()
    out = {r.job_id: (r.title, r.url, *[r[c] for c in RE.LISTS.values()]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_records_carry_all_labels(spark, tables_root):
    df = Q.posting_export(spark, tables_root)
    assert df.columns == RE.EXPORT_COLUMNS
    assert as_export(df) == exported(*[read(tables_root, t) for t in STORE])


def test_restored_archive(spark, tables_root):
    jobs, labels, links = [read(tables_root, t) for t in STORE]
    known, archive = current(jobs), current(read(tables_root, "archived_posting"))
    expected = exported(jobs, labels, links)
    smallest = {}
    for r in sorted(labels, key=lambda r: -r["label_id"]):
        smallest[r["dimension"], folded(r["label"])] = r["label"]
    new = {k: job for k, job in archive.items() if k not in known}
    spellings = collections.defaultdict(list)
    for job in new.values():
        for d, c in RE.LISTS.items():
            for label in job[c] or []:
                spellings[d, folded(label)].append(label)
    for k, job in archive.items():
        if k in new:
            expected[job["job_id"]] = (job["title"], job["url"], *[
                sorted({smallest.get((d, folded(x))) if (d, folded(x)) in smallest else min(spellings[d, folded(x)]) for x in job[c] or []})
                for d, c in RE.LISTS.items()
            ])
        elif job["last_updated"] > known[k]["last_updated"]:
            job_id = known[k]["job_id"]
            expected[job_id] = (job["title"], job["url"], *expected[job_id][2:])
    assert as_export(Q.archive_restore(spark, tables_root)) == expected


def test_restoring_twice_changes_nothing(spark, tables_root):
    archived, *store = [Q.T.load(spark, tables_root, t) for t in ("archived_posting", *STORE)]
    once = [df.checkpoint() for df in RE.restore_archive(archived, *store)]
    twice = RE.restore_archive(archived, *once)
    for a, b in zip(once, twice):
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_clean_store_passes_its_audits_and_loses_nothing(spark, tables_root):
    jobs, labels, links = [Q.T.load(spark, tables_root, t) for t in STORE]
    clean_jobs, clean_links, removed = [df.checkpoint() for df in RE.clean_store(jobs, labels, links)]
    assert quality.foreign_key_check(clean_links, clean_jobs, labels).isEmpty()
    assert quality.primary_key_check(clean_jobs, labels.distinct(), clean_links).isEmpty()
    gone = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
    assert clean_jobs.count() + gone.get("stored_job", 0) == jobs.count()
    assert clean_links.count() + gone.get("job_link", 0) == links.count()

    known = {k: job["job_id"] for k, job in current(read(tables_root, "stored_job")).items()}
    named = {(r["dimension"], r["label_id"]) for r in read(tables_root, "dimension_label")}
    expected = {
        (known[key(r["job_id"])], r["dimension"], r["label_id"])
        for r in read(tables_root, "job_link") if key(r["job_id"]) in known and (r["dimension"], r["label_id"]) in named
    }
    assert {tuple(r) for r in clean_links.collect()} == expected
    assert RE.clean_store(clean_jobs, labels, clean_links)[2].isEmpty()


def test_merged_labels_leave_no_link_dangling(spark, tables_root):
    labels, links, merges = [Q.T.load(spark, tables_root, t) for t in ("dimension_label", "job_link", "label_merges")]
    new_labels, new_links = [df.checkpoint() for df in RE.merge_labels(labels, links, merges)]
    change = {}
    for r in sorted(read(tables_root, "label_merges"), key=lambda r: (r["requested_at"], r["new_id"])):
        change[r["dimension"], r["old_id"]] = r["new_id"]

    def final(d, i):
        seen, at = {i}, i
        while change.get((d, at), at) != at:
            at = change[d, at]
            if at in seen:
                return i
            seen.add(at)
        return at

    kept = {}
    for r in sorted(read(tables_root, "dimension_label"), key=lambda r: r["label_id"]):
        at = (r["dimension"], final(r["dimension"], r["label_id"]))
        if at not in kept or at[1] == r["label_id"]:
            kept[at] = r["label"]
    assert {(r.dimension, r.label_id): r.label for r in new_labels.collect()} == kept
    moved = {(r["job_id"], r["dimension"], final(r["dimension"], r["label_id"])) for r in read(tables_root, "job_link")}
    got = [tuple(r) for r in Q.label_merge(spark, tables_root).collect()]
    assert sorted(got, key=str) == sorted([(*r, kept.get(r[1:])) for r in moved], key=str)
    assert RE.merge_labels(new_labels, new_links, merges)[1].exceptAll(new_links).isEmpty()


def test_terms_that_set_industries_apart(spark, tables_root):
    industries, words = {}, {}
    text = {r["job_id"]: (r["description"] or "") + " " + (r["requirements"] or "") for r in current(read(tables_root, "stored_job")).values()}
    for job_id, record in exported(*[read(tables_root, t) for t in STORE]).items():
        industries[job_id] = record[2 + list(RE.LISTS).index("industry")]
        words[job_id] = {w.lower() for w in re.findall(r"[^\W\d_]+", text[job_id])}
    expected = {}
    for industry in {i for x in industries.values() for i in x}:
        inside = [j for j in industries if industry in industries[j]]
        outside = [j for j in industries if industry not in industries[j]]
        count, other = (collections.Counter(w for j in side for w in words[j]) for side in (inside, outside))
        scored = sorted((-round(n / len(inside) - other[w] / max(len(outside), 1), 10), w, n) for w, n in count.items())
        for rank, (score, word, n) in enumerate(scored[:20], 1):
            expected[industry, rank] = (word, n, -score)
    got = {(r.industry, r["rank"]): (r.word, r.jobs, round(r.score, 10)) for r in Q.industry_terms(spark, tables_root).collect()}
    assert got == expected


def test_next_requests_tell_failed_from_untried(spark):
    missing = spark.createDataFrame([(1, 2), (2, 2), (1, 3), (1, 4)], "run_id bigint, page_no int")
    pages = spark.createDataFrame([(2, 1, "p2", None, T0), (2, 1, "p2", None, T0), (3, 2, "p3", "<html/>", T0)], schemas.LISTING_PAGES)
    pending = spark.createDataFrame([("a",), ("a",), ("b",)], "url string")
    later = T0 + dt.timedelta(hours=1)
    tries = [("a", 1, T0, "slow"), ("a", 1, T0, "slow"), ("a", None, T0, "timeout"), ("a", 1, later, None), ("c", 1, T0, "slow")]
    got = FR.next_crawl_requests(missing, pending, pages, spark.createDataFrame(tries, schemas.DETAIL_ATTEMPTS), "s?page=")
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        ("detail", "a", 1, "failed", 3, "timeout"),
        ("detail", "b", 1, "untried", 0, None),
        ("listing", "s?page=2", 5, "failed", 1, None),
        ("listing", "s?page=4", 5, "untried", 0, None),
    ]


def test_second_ingest_builds_on_the_first(spark, tmp_path):
    later = T0 + dt.timedelta(days=10)
    t = tables(
        spark,
        [(1, 1, "p1", listing_page(" 1 ", [card(1), card(2)]), T0), (1, 2, "p1", listing_page(" 1 ", [card(1), card(3)]), later)],
        [
            (f"{BASE}/job/1", 1, detail_page(job_id="JOB-1", industry="Mining"), T0),
            (f"{BASE}/job/2", 1, detail_page(job_id="JOB-2", industry="Bakery"), later),
            (f"{BASE}/job/3", 2, detail_page(job_id="JOB-3", industry="Mining"), later),
        ],
        runs=[(1, 1, -1, T0, None), (2, 1, -1, later, None)],
    )
    cuts = [f"{T0 + dt.timedelta(days=d):%Y-%m-%d %H:%M:%S}" for d in (5, 15)]
    out = str(tmp_path)
    first = successive.successive_ingests(spark, t, cuts[:1], out)
    assert [r.job_id for r in first["stored_job"].collect()] == ["JOB-1"]
    mining = first["dimension_label"].where("dimension = 'industry'").collect()
    # A batch that stopped between two writes has no marker.
    first["stored_job"].write.parquet(f"{out}/batch=20990101000000/job")

    second = successive.successive_ingests(spark, t, cuts, out)
    assert {r.job_id for r in second["stored_job"].collect()} == {"JOB-1", "JOB-2", "JOB-3"}
    assert set(mining) < set(second["dimension_label"].where("dimension = 'industry'").collect())
    assert second["job_link"].count() == second["job_link"].distinct().count() == 3 * 7
    sizes = {name: df.count() for name, df in second.items()}
    replayed = successive.successive_ingests(spark, t, cuts, out)
    assert {name: df.count() for name, df in replayed.items()} == sizes
    assert len(successive.committed_ids(spark, out)) == 2


@pytest.mark.parametrize("field, page, cards", [
    ("locations", 1, [(None, None, None)]),
    ("listing_job_id", 1, [(None, "/job/5", "East")]),
])
def test_rejected_cards_name_the_first_missing_field(spark, field, page, cards):
    pages = spark.createDataFrame([(page, 1, "p", listing_page(" 1 ", cards), T0)] * 2, schemas.LISTING_PAGES)
    assert [(r.reason, r.field) for r in Q.E.distinct_cards(pages).collect()] == [("missing_field", field)]


def test_reports_read_only_the_columns_they_need(spark, tables_root):
    physical = Q.open_postings_by_day(spark, tables_root)._jdf.queryExecution().executedPlan().toString()
    assert all("description" not in s and "requirements" not in s for s in re.findall(r"ReadSchema: struct<[^>]*>", physical))


def test_pages_are_parsed_before_repeats_are_dropped(spark, tables_root, monkeypatch):
    def plan():
        return Q.detail_fields(spark, tables_root)._jdf.queryExecution().executedPlan().toString()

    # So small a table is dealt over the cores before it is parsed, but not by its pages.
    before = plan()[plan().index("MapInArrow"):]
    assert before.count("Exchange") == 1 and "RoundRobinPartitioning" in before
    monkeypatch.setattr(extract, "SPLIT_BYTES", 0)  # now the table counts as large
    assert plan().index("Exchange") < plan().index("MapInArrow") and "Exchange" not in plan()[plan().index("MapInArrow"):]


def test_card_filters_drop_the_featured_posting_and_cards_without_locations(spark, tmp_path):
    featured = card(9)
    pages = [(n, 1, f"p{n}", listing_page(" 2 ", [featured, card(n), (f"Role (ID:JOB-7{n})", f"/job/7{n}", None)]), T0) for n in (1, 2)]
    built = tables(spark, pages, [])
    for name in ("listing_pages", "crawl_runs", "stored_job"):
        built[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r.listing_job_id for r in Q.card_filters(spark, str(tmp_path)).collect()} == {"JOB-1", "JOB-2"}
