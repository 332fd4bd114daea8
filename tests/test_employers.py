"""Employers of stored jobs, against the pages' markup and on built pages (made up for the tests)."""

import datetime as dt
import html
import re

from postingflow import queries as Q
from postingflow import schemas
from postingflow.plans.employers import backfill_employers
from tests.pages import T0, detail_page
from tests.test_job_values import stored_row
from tests.test_records import current, folded, read


def employer_in(markup):
    right = re.search(r"""<div class=["']jd_contentRight["']>(.*)""", markup, re.S)
    block = right and re.search(r"<dl>(.*?)</dl>", right[1], re.S)
    span = block and re.search(r"<span[^>]*>([^<]*)", block[1])
    return html.unescape(span[1]).strip() if span else None


def test_employers_of_all_stored_jobs(spark, tables_root):
    pages = {}
    for r in read(tables_root, "detail_pages"):
        if r["html"] is not None:
            pages[r["url"]] = max(pages.get(r["url"], (r["fetched_at"], r["html"])), (r["fetched_at"], r["html"]))
    shown = {}
    for job in current(read(tables_root, "stored_job")).values():
        at, page = pages.get(job["url"], (None, None))
        shown[job["job_id"]] = (at, employer_in(page) if page else None)
    ids = {}
    for at, name in sorted(s for s in shown.values() if s[1] is not None):
        ids.setdefault(folded(name), (len(ids) + 1, name))
    expected = {job: ids[folded(name)] if name is not None else (None, None) for job, (_, name) in shown.items()}
    rows = Q.employer_backfill(spark, tables_root).collect()
    assert {r.job_id: (r.employer_id, r.employer) for r in rows} == expected and len(rows) == len(expected)
    assert len(ids) > 1


def test_a_later_run_keeps_the_ids(spark, tmp_path):
    def pages(*names):
        rows = [(f"u{i}", 1, detail_page().replace("Example Ltd", n), T0 - dt.timedelta(days=i)) for i, n in enumerate(names)]
        return spark.createDataFrame(rows, schemas.DETAIL_PAGES)

    jobs = spark.createDataFrame([stored_row(job_id=f"JOB-{i}", url=f"u{i}") for i in range(4)], schemas.JOB)

    def run(batch, *names):
        return {r.job_id: (r.employer_id, r.employer) for r in backfill_employers(spark, jobs, pages(*names), str(tmp_path), batch).collect()}

    first = run("1", "Café A", "Bank B", "CAFE A")
    assert first == {"JOB-0": (1, "CAFE A"), "JOB-1": (2, "Bank B"), "JOB-2": (1, "CAFE A"), "JOB-3": (None, None)}
    assert run("1", "Café A", "Bank B", "CAFE A") == first
    assert run("2", "Dairy D", "bank b", "Café A", "Eggs E") == {
        "JOB-0": (4, "Dairy D"), "JOB-1": (2, "Bank B"), "JOB-2": (1, "CAFE A"), "JOB-3": (3, "Eggs E"),
    }
