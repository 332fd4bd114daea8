"""Extraction from hand-built pages, including untidy HTML."""

import datetime as dt
from types import SimpleNamespace

import pyarrow as pa

from postingflow.functions import html as H
from postingflow.operators import extract as E
from postingflow.schemas import DETAIL_PAGES, LISTING_PAGES
from tests.pages import T0, detail_page, listing_page


def test_golden_detail_page(spark):
    df = spark.createDataFrame([("https://jobs.example.com/job/1", 1, detail_page(), T0)], DETAIL_PAGES)
    r = E.detail_fields(df.select("url", "fetched_at", "html")).first().asDict()
    assert r["title"] == "Data Engineer (Senior)"
    assert (r["posting_date"], r["closing_date"], r["job_id"]) == ("26-May-2015", "25-Jun-2015", "JOB-0000000001")
    assert r["description"] == "Build **data** & reporting tools.\n\n"
    assert r["requirements"] == "SQL and Python\n\n"
    assert r["categories"] == ["Engineering", "Analytics"]
    assert r["industry"] == "Logistics"
    assert r["emp_types"] == ["Contract", "Full Time"]
    assert (r["working_hours"], r["shift_pattern"], r["salary"]) == ("9am to 6pm", "Day", "$4000to$6000")
    assert (r["job_level"], r["years_of_exp"], r["vacancies"]) == ("Executive", "3 years", "2")


def test_missing_parts_of_detail_page(spark):
    page = detail_page(title=None, posting="no colon here", description=None, categories=(), salary=(), vacancies=None)
    df = spark.createDataFrame([("u", 1, page, T0)], DETAIL_PAGES)
    r = E.detail_fields(df.select("url", "fetched_at", "html")).first().asDict()
    assert r["title"] is None and r["posting_date"] is None
    assert r["description"] == "" and r["categories"] == [] and r["salary"] == ""
    # Without the vacancies span, the view count is the first span of class text.
    assert r["vacancies"] == "99"


def test_industry_from_another_dl(spark):
    df = spark.createDataFrame([("u", 1, detail_page(), T0)], DETAIL_PAGES)
    assert E.industry_text(df.select("url", "fetched_at", "html"), 3).first()["industry"] == "Logistics"
    assert E.industry_text(df.select("url", "fetched_at", "html"), 2).first()["industry"] == "Engineering"


def test_listing_cards_and_reasons(spark):
    page = listing_page(
        " 3 ",
        [
            ("Data Engineer (Senior) (ID:JOB-0000000001)", "/job/1", "North | Central"),
            ("Eng", "/job/2", "North"),
            ("Eng (ID:JOB-1) (new)", "/job/3", "North||North"),
            ("Eng (ID: JOB-4)", "/job/4 ", "East"),
            (None, "/job/5", "East"),
            ("Eng (ID:JOB-6)", "/job/6", None),
        ],
    )
    df = spark.createDataFrame([(1, 7, "https://jobs.example.com/search?page=1", page, T0)], LISTING_PAGES)
    rows = sorted(E.listing_cards(df).collect(), key=lambda r: r["position"])
    got = [(r["position"], r["listing_job_id"], r["locations"], r["url"], r["reason"], r["field"]) for r in rows]
    assert got == [
        (0, "JOB-0000000001", ["North", "Central"], "https://jobs.example.com/job/1", None, None),
        (1, None, ["North"], "https://jobs.example.com/job/2", "bad_job_id", "listing_job_id"),
        (2, "JOB-1) (new", ["North", "", "North"], "https://jobs.example.com/job/3", None, None),
        (3, " JOB-4", ["East"], None, "bad_url", "url"),
        (4, None, ["East"], None, "missing_field", "listing_job_id"),
        (5, "JOB-6", None, "https://jobs.example.com/job/6", "missing_field", "locations"),
    ]


def test_total_pages_from_first_capture(spark):
    rows = [
        (2, 1, "u2", listing_page(" 9 ", []), T0 + dt.timedelta(minutes=1)),
        (1, 1, "u1", listing_page(" 3 ", []), T0),
        (1, 2, "u1", listing_page("3.0", []), T0),
        (1, 3, "u1", None, T0),
    ]
    df = spark.createDataFrame(rows, LISTING_PAGES)
    got = {r["run_id"]: (r["first_page_no"], r["total_pages"]) for r in E.total_pages(df).collect()}
    assert got == {1: (1, 3), 2: (1, None), 3: (1, None)}


def test_untidy_html_tree():
    page = (
        "<html><body><article><h1>Title &amp; more</h1><p>one <b>bold<p>two</article>"
        "<script>var x = '</article><h1>fake</h1>';</script><!-- <h1>no</h1> -->"
        "<nav><a href='/a?x=1'>A</a><div><a href=\"/b\">B</a></div></nav></body></html>"
    )
    root = H.parse(page)
    assert H.select(root, (H.desc("article"), H.child("h1"), H.TEXT)) == ["Title & more"]
    assert H.select(root, (H.desc("nav"), H.desc("a"), "@href")) == ["/a?x=1", "/b"]
    article = H.select(root, (H.desc("article"), H.NODE))[0]
    text = H.to_markdown(article)
    assert "**bold**" in text and "two" in text and "<" not in text
    assert text.index("one") < text.index("bold") < text.index("two")


def test_custom_extraction_null_page(spark):
    df = spark.createDataFrame([(1, None), (2, "<nav><a href='x'>y</a></nav>")], "page_id long, html string")
    sel = {"nav_links": (H.desc("nav"), H.desc("a"), "@href")}
    got = {r["page_id"]: r["nav_links"] for r in E.custom_extraction(df, sel).collect()}
    assert got == {1: [], 2: ["x"]}


def _walk(node):
    for c in node.children:
        if isinstance(c, H.Element):
            yield c
            yield from _walk(c)


def test_descendant_steps_from_many_and_nested_contexts():
    # Unclosed cells and paragraphs, nested sections and a section that is
    # still open at the end of the page.
    page = (
        "<div id=a><section><p>1<span>x</span><section><span>y</span></section></section>"
        "<table><tr><td><span>z<td><span>w</table></div>"
        "<section><p><span>v</p><p>q<span>u"
    )
    root = H.parse(page)
    sections = [n for n in _walk(root) if n.tag == "section"]
    cells = [n for n in _walk(root) if n.tag == "td"]
    for ctx in (sections, cells, sections + cells, [root], sections[1:], sections[:1]):
        want = sorted({id(d): d for c in ctx for d in _walk(c) if d.tag == "span"}.values(), key=lambda e: e.order)
        got = H.select_nodes(ctx, (H.desc("span"),))
        assert [g.order for g in got] == [w.order for w in want]
    texts = H.select(root, (H.desc("section"), H.desc("span"), H.TEXT))
    assert texts == ["x", "y", "v", "u"]


def test_pages_of_a_large_batch_are_parsed_and_returned_a_few_at_a_time(spark):
    schema = spark.createDataFrame([], "url string, html string").schema
    pages = SimpleNamespace(columns=["url", "html"], schema=schema, sparkSession=spark, mapInArrow=lambda run, _: run)
    parsed = []
    run = E._arrow_map(pages, schema.fields[1:], lambda html: (parsed.append(html) or html,))
    urls = [str(i) for i in range(2 * E.SLICE_ROWS + 1)]
    out = run(iter([pa.RecordBatch.from_pydict({"url": urls, "html": urls})]))
    first = next(out)
    assert len(first) == len(parsed) == E.SLICE_ROWS
    assert [r for b in (first, *out) for r in b.to_pylist()] == [{"url": u, "html": u} for u in urls]
