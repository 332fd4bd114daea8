"""Reports without a SQL statement of their result: brute force, bounds, round trips."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from postingflow import queries as Q
from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.operators import analytics as A
from postingflow.operators import merge as M
from postingflow.plans import ingest as I
from postingflow.sources import tables as T
from tests.compare import normalized, spark_rows
from tests.conftest import data_dir

T0 = dt.datetime(2015, 3, 1, 9, 0, 0)


def job_row(job_id, description, title="t", updated=T0):
    return (job_id, title, description, "", dt.date(2015, 1, 1), dt.date(2015, 2, 1), updated, "u", "", "", "", 1, "")


def shingles(text):
    words = text.lower().split()
    if not words:
        return set()
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def brute_pairs(descs):
    out = {}
    for (a, da), (b, db) in itertools.combinations(sorted(descs.items()), 2):
        sa, sb = shingles(da), shingles(db)
        if sa and sb:
            out[(a, b)] = len(sa & sb) / len(sa | sb)
    return out


def test_near_duplicates_against_brute_force(spark):
    # Made-up descriptions: exact copies, one-word edits, short texts and an empty one.
    base = "we build data tools for the warehouse team and run reports every week for the managers"
    descs = {
        "JOB-1": base,
        "JOB-2": base,
        "JOB-3": base.replace("week", "month"),
        "JOB-4": "completely different text about nursing shifts in the north ward of the hospital",
        "JOB-5": "short text",
        "JOB-6": "Short   TEXT",
        "JOB-7": "",
        "JOB-8": base + " and more",
    }
    df = spark.createDataFrame([job_row(k, v) for k, v in descs.items()], schemas.JOB)
    got = {(r["job_id_a"], r["job_id_b"]): r["similarity"] for r in A.near_duplicate_postings(df).collect()}
    truth = brute_pairs(descs)
    high = {p for p, s in truth.items() if s >= 0.9}
    assert high <= set(got)
    for p, s in got.items():
        assert s >= 0.7 and abs(s - truth[p]) < 1e-9


def test_near_duplicates_on_odd_tables(spark):
    job = T.load(spark, os.path.join(data_dir(), "odd"), "stored_job")
    current = {r["job_id"]: r["description"] for r in A.current_jobs(job).collect()}
    truth = brute_pairs(current)
    got = {(r["job_id_a"], r["job_id_b"]) for r in A.near_duplicate_postings(job).collect()}
    high = {p for p, s in truth.items() if s >= 0.9}
    assert len(high & got) >= 0.9 * len(high)
    assert all(truth[p] >= 0.7 for p in got)


def _reposts_by_walk(jobs, pairs):
    """Predecessor and chain start of every repost, by plain loops (the brute force)."""
    info = {r["job_id"]: r for r in jobs}
    cands = {}
    for (a, b), sim in pairs.items():
        for x, y in ((a, b), (b, a)):
            jx, jy = info[x], info[y]
            if None in (jx["title"], jy["title"], jx["closing_date"], jy["posting_date"]):
                continue
            if jx["title"].strip().lower() == jy["title"].strip().lower() and jy["posting_date"] > jx["closing_date"]:
                cands.setdefault(y, []).append((jx["closing_date"], sim, x))
    pred = {y: max(c) for y, c in cands.items()}
    want = set()
    for y, (closed, sim, x) in pred.items():
        seen, cur, hops = {y, x}, x, 1
        while cur in pred and pred[cur][2] not in seen:
            cur = pred[cur][2]
            seen.add(cur)
            hops += 1
        first = None if cur in pred else cur
        want.add((y, x, first, hops if first else None, round(sim, 9), (info[y]["posting_date"] - closed).days))
    return want


def _repost_rows(df):
    return {(r["job_id"], r["reposted_from"], r["first_job_id"], r["hops"], round(r["similarity"], 9), r["gap_days"]) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_repost_links_against_brute_force(spark, sf):
    job = T.load(spark, os.path.join(data_dir(), sf), "stored_job")
    current = A.current_jobs(job)
    rows = current.collect()
    pairs = {p: v for p, v in brute_pairs({r["job_id"]: r["description"] for r in rows}).items() if v >= 0.8}
    pairs_df = spark.createDataFrame([(a, b, v) for (a, b), v in pairs.items()], "job_id_a string, job_id_b string, similarity double")
    assert _repost_rows(A.repost_links(current, pairs_df)) == _reposts_by_walk(rows, pairs)


def test_repost_chains_of_built_jobs(spark):
    # Made-up postings: one opening posted three times, a copy posted before the first closed,
    # a copy under another title, and a pair whose dates run backwards.
    text = "we build data tools for the warehouse team and run reports every week for the managers"
    other = "nurses wanted for the night shift in the north ward of the city hospital every weekend"

    def job(job_id, title, desc, posted, closed):
        return (job_id, title, desc, "", posted, closed, T0, "u", "", "", "", 1, "")

    d = dt.date
    jobs = [
        job("JOB-1", "Data Engineer", text, d(2015, 1, 1), d(2015, 1, 31)),
        job("JOB-2", "data engineer ", text, d(2015, 2, 10), d(2015, 3, 10)),
        job("JOB-3", "Data Engineer", text + " now", d(2015, 4, 1), d(2015, 4, 30)),
        job("JOB-4", "Data Engineer", text, d(2015, 1, 15), d(2015, 2, 15)),  # posted while JOB-1 was open
        job("JOB-5", "Analyst", text, d(2015, 6, 1), d(2015, 6, 30)),  # other title
        job("JOB-6", "Nurse", other, d(2015, 3, 1), d(2015, 1, 1)),  # closes before it is posted
        job("JOB-7", "Nurse", other, d(2015, 2, 1), d(2014, 12, 1)),
    ]
    got = {r["job_id"]: r for r in A.repost_chains(spark.createDataFrame(jobs, schemas.JOB)).collect()}
    assert set(got) == {"JOB-2", "JOB-3", "JOB-6", "JOB-7"}
    assert (got["JOB-2"]["reposted_from"], got["JOB-2"]["first_job_id"], got["JOB-2"]["hops"]) == ("JOB-1", "JOB-1", 1)
    assert got["JOB-2"]["gap_days"] == 10 and got["JOB-2"]["similarity"] == 1.0
    assert (got["JOB-3"]["reposted_from"], got["JOB-3"]["first_job_id"], got["JOB-3"]["hops"]) == ("JOB-2", "JOB-1", 2)
    assert got["JOB-6"]["reposted_from"] == "JOB-7" and got["JOB-7"]["reposted_from"] == "JOB-6"
    assert got["JOB-6"]["first_job_id"] is None and got["JOB-7"]["first_job_id"] is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_description_length_quantiles_bounds(spark, sf):
    job = T.load(spark, os.path.join(data_dir(), sf), "stored_job")
    lengths = sorted(len(r["description"]) for r in job.select("description").collect())
    n = len(lengths)
    for r in A.description_length_quantiles(job).collect():
        assert r["length"] in lengths
        at_most = sum(1 for x in lengths if x <= r["length"])
        assert (r["q"] - 0.01) * n - 1 <= at_most <= (r["q"] + 0.01) * n + 1 or at_most >= r["q"] * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_urls_within_five_percent(spark, sf):
    dp = T.load(spark, os.path.join(data_dir(), sf), "detail_pages")
    exact = dp.groupBy(F.to_date("fetched_at").alias("day")).agg(F.count_distinct(C.canonical_url("url")).alias("n"))
    joined = A.distinct_urls_approx(dp).join(exact, "day", "full_outer").collect()
    for r in joined:
        assert r["approx_urls"] is not None and r["n"] is not None
        assert abs(r["approx_urls"] - r["n"]) <= 0.05 * r["n"]


def test_label_merge_closure_chains_cycles_and_self_maps(spark):
    rows = [
        ("industry", 1, 2, T0), ("industry", 2, 3, T0), ("industry", 3, 3, T0),
        ("industry", 7, 8, T0), ("industry", 8, 7, T0),
        ("location", 5, 9, T0), ("location", 5, 6, T0 + dt.timedelta(hours=1)),
        ("location", 4, 99, T0),
    ]
    df = spark.createDataFrame(rows, schemas.LABEL_REKEYS)
    got = {(r["dimension"], r["old_id"]): (r["final_id"], r["hops"]) for r in M.label_merge_closure(df).collect()}
    assert got == {
        ("industry", 1): (3, 2),
        ("industry", 2): (3, 1),
        ("industry", 3): (3, 0),
        ("industry", 7): (None, None),
        ("industry", 8): (None, None),
        ("location", 5): (6, 1),
        ("location", 4): (99, 1),
    }


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_industry_suggestion_beats_majority(spark, sf):
    root = os.path.join(data_dir(), sf)
    out = Q.industry_suggestion(spark, root)
    hold = out.where("holdout")
    acc = hold.agg(F.avg((F.col("suggested_id") == F.col("actual_id")).cast("double"))).first()[0]
    job, links, dims = (T.load(spark, root, n) for n in ("stored_job", "job_link", "dimension_label"))
    lab = (
        A.current_jobs(job)
        .join(A.job_links(links, dims, "industry").groupBy("job_id").agg(F.count("*").alias("n"), F.first("label_id").alias("a")), "job_id")
        .where("n = 1 and a != 1")
        .where(~F.col("job_key").rlike("[05]$"))
    )
    majority = lab.groupBy("a").count().agg(F.max("count")).first()[0] / lab.count()
    assert acc > majority
    assert out.where("not holdout").count() == Q.jobs_by_industry(spark, root).select("job_id").distinct().count()
    assert out.where("suggested_id = 1").count() == 0


def test_database_round_trip(spark, tables_root):
    back = Q.database_round_trip(spark, tables_root)
    want = T.table_scan(spark, tables_root)
    assert back.schema == want.schema
    assert normalized(spark_rows(back)) == normalized(spark_rows(want))


def test_ingest_replay_on_own_output_changes_nothing(spark):
    root = os.path.join(data_dir(), "sf0.001")
    tables = T.load_all(spark, root, Q.INGEST_TABLES)
    as_of = Q.default_as_of(tables)
    first = I.plan_ingest(tables, as_of).job.cache()
    again = dict(tables)
    again["stored_job"] = first
    second = I.plan_ingest(again, as_of).job
    assert normalized(spark_rows(second)) == normalized(spark_rows(first))


def test_previous_in_order_with_a_hot_key(spark):
    from postingflow.operators.ordering import previous_in_order

    # One key holds most rows; the others are small, one has a single row.
    rows = [("hot", i, f"v{i % 7}") for i in range(400)] + [("a", 5, "x"), ("a", 1, "y"), ("b", 3, "z")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"]) for r in previous_in_order(df, ["k"], ["t"], ["v"], slices=6).collect()}
    want = {}
    for k in {"hot", "a", "b"}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(seq):
            want[(k, t)] = seq[i - 1] if i else (None, None)
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_posting_changes_against_brute_force(spark, sf):
    from postingflow.operators import extract as E

    root = os.path.join(data_dir(), sf)
    dp = T.load(spark, root, "detail_pages").where("html is not null").select("url", "fetched_at", "html").distinct()
    fields = E.detail_fields(dp.withColumn("h", F.col("html")), with_text=False).select(
        "url", "fetched_at", "h", "title", "closing_date", "vacancies"
    )
    by_url = {}
    for r in fields.collect():
        by_url.setdefault(r["url"], []).append(r)
    want = set()
    for url, caps in by_url.items():
        caps.sort(key=lambda r: (r["fetched_at"], r["h"].encode("utf-8")))
        for prev, cur in zip(caps, caps[1:]):
            changed = tuple(c for c in ("title", "closing_date", "vacancies") if prev[c] != cur[c])
            if changed:
                want.add((url, cur["fetched_at"], prev["fetched_at"], changed))
    got = {(r["url"], r["fetched_at"], r["prev_fetched_at"], tuple(r["changed"])) for r in Q.posting_changes(spark, root).collect()}
    assert got == want


def _history_by_walk(rows):
    """Versions by walking each URL's captures in order (the brute force)."""
    cols = A.HISTORY_COLUMNS

    def value(r, c):
        v = r[c]
        return tuple(v) if isinstance(v, list) else v

    by_url = {}
    for r in rows:
        by_url.setdefault(r["url"], []).append(r)
    want = set()
    for url, caps in by_url.items():
        caps.sort(key=lambda r: (r["fetched_at"], r["html"].encode("utf-8")))
        opens = [caps[0]] + [cur for prev, cur in zip(caps, caps[1:]) if any(value(prev, c) != value(cur, c) for c in cols)]
        for i, r in enumerate(opens):
            until = opens[i + 1]["fetched_at"] if i + 1 < len(opens) else None
            want.add((url, r["fetched_at"], until, until is None, *[value(r, c) for c in cols]))
    return want


def _history_rows(df):
    cols = ["url", "valid_from", "valid_to", "is_current", *A.HISTORY_COLUMNS]
    return {tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect()}


def _typed_captures(spark, detail_pages):
    from postingflow.operators import extract as E

    dp = detail_pages.where("html is not null").select("url", "fetched_at", "html").distinct()
    f = E.detail_fields(dp.withColumn("tie", F.lit(0)).withColumn("page", F.col("html")))
    return f.select(
        "url", "fetched_at", F.col("page").alias("html"),
        C.strip_text("job_id").alias("job_id"), "title", "description", "requirements",
        C.parse_date("posting_date").alias("posting_date"), C.parse_date("closing_date").alias("closing_date"),
        "salary", "shift_pattern", "working_hours", C.to_int("vacancies").alias("vacancies"),
        "years_of_exp", "industry", "categories", "emp_types", "job_level",
    ).collect()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_posting_history_against_brute_force(spark, sf):
    root = os.path.join(data_dir(), sf)
    want = _history_by_walk(_typed_captures(spark, T.load(spark, root, "detail_pages")))
    got = _history_rows(Q.posting_history(spark, root))
    assert got == want


def test_posting_history_versions_of_built_captures(spark):
    from tests.pages import detail_page

    later = [T0 + dt.timedelta(hours=h) for h in range(6)]
    a, b = detail_page(), detail_page(vacancies=" 3 ")
    padded = detail_page(vacancies=" 003 ")  # same stored number as b
    rows = [
        ("u1", 1, a, later[0]),
        ("u1", 1, a, later[0]),  # repeated row
        ("u1", 1, a, later[1]),
        ("u1", 2, b, later[2]),
        ("u1", 2, padded, later[3]),
        ("u1", 3, a, later[4]),  # back to the first content: a new version
        ("u2", 1, detail_page(industry=None, closing=None), later[0]),
        ("u2", 1, None, later[1]),  # failed render
        ("u2", 2, detail_page(industry=None, closing=None, title=" Data Engineer "), later[2]),
        ("u2", 2, detail_page(industry=None, closing=None, title=" Data Engineer  (Senior) "), later[2]),  # same time, other page
    ]
    pages = spark.createDataFrame(rows, schemas.DETAIL_PAGES)
    captures = A.distinct_captures_ranked(pages)
    from postingflow.operators import extract as E

    got = A.posting_history(E.detail_fields(captures)).select("url", "valid_from", "valid_to", "is_current", "vacancies", "title").collect()
    by_url = {}
    for r in got:
        by_url.setdefault(r["url"], []).append(r)
    u1 = sorted(by_url["u1"], key=lambda r: r["valid_from"])
    assert [(r["valid_from"], r["valid_to"], r["vacancies"]) for r in u1] == [
        (later[0], later[2], 2), (later[2], later[4], 3), (later[4], None, 2)
    ]
    assert [r["is_current"] for r in u1] == [False, False, True]
    u2 = sorted(by_url["u2"], key=lambda r: (r["valid_from"], r["valid_to"] is None))
    assert len(u2) == 3 and u2[-1]["is_current"] and sum(r["is_current"] for r in u2) == 1
    assert _history_rows(A.posting_history(E.detail_fields(captures))) == _history_by_walk(_typed_captures(spark, pages))


def test_salary_bands_against_brute_force(spark):
    import math

    def job(job_id, salary, updated=T0):
        return (job_id, "t", "d", "", dt.date(2015, 1, 1), dt.date(2015, 2, 1), updated, "u", salary, "", "", 1, "")

    later = T0 + dt.timedelta(days=1)
    jobs = [
        job("JOB-1", "$4000to$6000"),
        job("JOB-2", "$1,000to$2,000"),
        job("JOB-3", ""),  # no salary shown
        job("JOB-4", "$3000"),
        job("JOB-5", "$9000to$7000"),  # bounds in reverse order
        job("JOB-6", "negotiable"),
        job("job-7 ", "$100to$200"),  # older spelling of JOB-7, replaced below
        job("JOB-7", "$500to$700", later),
        job("JOB-8", "$2000to$2500"),  # no links at all
        job("JOB-9", "$8000to$9000"),
    ]
    labels = [("industry", 1, "Logistics"), ("industry", 2, "Retail"), ("job_level", 10, "Executive"), ("job_level", 11, "Manager")]
    links = [
        ("JOB-1", "industry", 1), ("JOB-1", "job_level", 10),
        ("JOB-2", "industry", 1), ("JOB-2", "job_level", 10), ("JOB-2", "job_level", 10),  # repeated link
        ("JOB-3", "industry", 1), ("JOB-3", "job_level", 10),
        ("JOB-4", "industry", 2), ("JOB-4", "job_level", 11),
        ("JOB-5", "industry", 1), ("JOB-5", "industry", 2),  # two industries, no level
        ("JOB-6", "industry", 2), ("JOB-6", "job_level", 11),
        ("JOB-7", "industry", 2), ("JOB-7", "job_level", 11),
        ("JOB-9", "industry", 99),  # label that does not exist
    ]
    got = A.salary_bands(
        spark.createDataFrame(jobs, schemas.JOB),
        spark.createDataFrame(links, schemas.JOB_LINK),
        spark.createDataFrame(labels, schemas.DIMENSION_LABEL),
    )
    bounds = {"JOB-1": (4000, 6000), "JOB-2": (1000, 2000), "JOB-4": (3000, 3000), "JOB-5": (7000, 9000),
              "JOB-7": (500, 700), "JOB-8": (2000, 2500), "JOB-9": (8000, 9000)}
    groups = {
        (1, "Logistics", 10, "Executive"): ["JOB-1", "JOB-2", "JOB-3"],
        (1, "Logistics", None, None): ["JOB-5"],
        (2, "Retail", None, None): ["JOB-5"],
        (2, "Retail", 11, "Manager"): ["JOB-4", "JOB-6", "JOB-7"],
        (None, None, None, None): ["JOB-8", "JOB-9"],
    }
    want = []
    for key, members in groups.items():
        b = [bounds[m] for m in members if m in bounds]
        mids = sorted((lo + hi) / 2 for lo, hi in b)
        want.append(key + (
            len(members), len(b), float(min(lo for lo, _ in b)), sum(lo for lo, _ in b) / len(b),
            sum(hi for _, hi in b) / len(b), float(max(hi for _, hi in b)), mids[math.ceil(len(mids) / 2) - 1],
        ))
    assert normalized(spark_rows(got)) == normalized(want)


def test_salary_bands_over_tables(spark, tables_root):
    t = T.load_all(spark, tables_root, ("stored_job", "job_link", "dimension_label"))
    rows = A.salary_bands(t["stored_job"], t["job_link"], t["dimension_label"]).collect()
    jobs = A.current_jobs(t["stored_job"]).count()
    assert sum(r["jobs"] for r in rows) >= jobs
    for r in rows:
        assert 0 <= r["with_salary"] <= r["jobs"]
        if r["with_salary"]:
            assert r["min_lower"] <= r["avg_lower"] <= r["avg_upper"] <= r["max_upper"]
            assert r["min_lower"] <= r["median_mid"] <= r["max_upper"]
        else:
            assert r["median_mid"] is None
