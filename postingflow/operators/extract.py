"""Extraction jobs: captured HTML to rows.

Each page kind is parsed in exactly one ``mapInArrow`` pass.  The Python side
only builds the element tree and returns the raw matches of each selector
(lists of text nodes, attribute values, converted blocks); stripping,
splitting, picking the n-th match and validation happen afterwards in native
Spark columns.  Callers select just the key columns and ``html`` before the
pass (column pruning does not reach into Python) and filter rows before it
(filters are not pushed below it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from postingflow.functions import columns as C
from postingflow.functions import html as H
from postingflow.session import ship_package

BASE_URL = "https://jobs.example.com"

#: A file is read by about one task for so many bytes.
SPLIT_BYTES = 128 << 20

#: Pages that are parsed and returned at a time, so that a task never holds the results of a large batch.
SLICE_ROWS = 100

STR = StringType()
STRS = ArrayType(StringType())

# --- selectors --------------------------------------------------------------

# Listing page: the site's total page count.
TOTAL_PAGES = (H.desc("input", id="totalPageNum"), "@value")
# Card selectors, relative to each //article.
ARTICLE = (H.desc("article"), H.NODE)
CARD_TITLE = (H.desc("td", cls="jobDesActive"), H.child("a", cls="text"), H.NODE)
CARD_LOCATIONS = (H.desc("td", cls="location"), H.child("div"), H.child("p"), "@title")
CARD_HREF = (H.desc("td", cls="jobDesActive"), H.child("a"), "@href")


def _right(step, *rest):
    return (H.desc("div", cls="jd_contentRight"), step, *rest)


# Detail page fields: output name -> selector returning a list of strings.
DETAIL_SELECTORS = {
    "h3_texts": (H.desc("div", cls="jobDes"), H.desc("h3"), H.TEXT),
    "p_texts": (H.desc("div", cls="jobDes"), H.desc("div"), H.child("p"), H.TEXT),
    "categories_raw": _right(H.child("dl", 2), H.desc("li"), H.child("span"), H.TEXT),
    "industry_raw": _right(H.child("dl", 3), H.desc("span"), H.TEXT),
    "emp_types_raw": _right(H.child("ul", 1), H.desc("li"), H.child("span"), H.TEXT),
    "working_hours_raw": _right(H.child("ul", 2), H.desc("li"), H.child("span"), H.TEXT),
    "shift_pattern_raw": _right(H.child("ul", 3), H.desc("li"), H.child("span"), H.TEXT),
    "salary_raw": _right(H.child("ul", 4), H.desc("span"), H.TEXT),
    "job_level_raw": _right(H.child("ul", 5), H.desc("span"), H.TEXT),
    "years_of_exp_raw": _right(H.child("ul", 6), H.desc("li"), H.TEXT),
    "vacancies_raw": _right(H.child("span", 1, cls="text"), H.TEXT),
}
DESCRIPTION = (H.desc("div", id="divMainJobDescription"), H.NODE)
REQUIREMENTS = (H.desc("div", id="divMainSkillsRequired"), H.NODE)


def industry_selector(dl_position: int = 3):
    """First span text under the n-th dl child of the right-hand column."""
    return _right(H.child("dl", dl_position), H.desc("span"), H.TEXT)


# --- generic Arrow pass -----------------------------------------------------


def _arrow_type(t):
    import pyarrow as pa
    from pyspark.sql import types as ST

    if isinstance(t, ST.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    return {
        ST.StringType: pa.string(),
        ST.IntegerType: pa.int32(),
        ST.LongType: pa.int64(),
        ST.BooleanType: pa.bool_(),
        ST.DoubleType: pa.float64(),
        ST.DateType: pa.date32(),
    }[type(t)]


def _arrow_map(df: DataFrame, out_fields: list[StructField], row_fn, explode: bool = False) -> DataFrame:
    """Run ``row_fn(html) -> tuple`` (or a list of tuples when ``explode``) per row.

    Every input column other than ``html`` is passed through unchanged.
    """
    import pyarrow as pa

    keep = [c for c in df.columns if c != "html"]
    in_schema = df.schema
    out_schema = StructType([in_schema[c] for c in keep] + out_fields)
    names = [f.name for f in out_fields]

    new_types = [_arrow_type(f.dataType) for f in out_fields]

    def run(batches):
        for batch in (whole.slice(at, SLICE_ROWS) for whole in batches for at in range(0, len(whole), SLICE_ROWS)):
            htmls = batch.column(batch.schema.get_field_index("html")).to_pylist()
            values = [[] for _ in names]
            take = []
            for i, h in enumerate(htmls):
                results = row_fn(h)
                if not explode:
                    results = [results]
                for r in results:
                    take.append(i)
                    for k, v in enumerate(r):
                        values[k].append(v)
            idx = pa.array(take, type=pa.int64())
            arrays = [batch.column(batch.schema.get_field_index(c)).take(idx) for c in keep]
            arrays += [pa.array(values[k], type=t) for k, t in enumerate(new_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + names)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, out_schema)


# --- listing pages ----------------------------------------------------------


def _card_parts(html):
    root = H.parse(html)
    out = []
    for pos, article in enumerate(H.select(root, ARTICLE)):
        anchors = H.select_nodes([article], CARD_TITLE[:-1])
        a_text = next((c for a in anchors for c in a.children if isinstance(c, str)), None)
        titles = H.select_nodes([article], CARD_LOCATIONS[:-1])
        titles = [n.attrs["title"] for n in titles if "title" in n.attrs]
        hrefs = [n.attrs["href"] for n in H.select_nodes([article], CARD_HREF[:-1]) if "href" in n.attrs]
        out.append((pos, bool(anchors), a_text, titles[0] if titles else None, hrefs[0] if hrefs else None))
    return out


def card_parts(pages: DataFrame) -> DataFrame:
    """One raw row per article of each page, in document order (position from 0)."""
    from pyspark.sql.types import BooleanType, IntegerType

    fields = [
        StructField("position", IntegerType()),
        StructField("has_anchor", BooleanType()),
        StructField("anchor_text", STR),
        StructField("locations_text", STR),
        StructField("href", STR),
    ]
    return _arrow_map(pages, fields, _card_parts, explode=True)


def on_all_cores(pages: DataFrame) -> DataFrame:
    """``pages`` dealt over all cores if their files are too small to be read by as many tasks.

    Parsing takes far longer than moving so few pages; larger tables stay as they are read.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    size = int(str(pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))  # from the file sizes, without a job
    return pages.repartition(cores) if size < cores * SPLIT_BYTES else pages


def distinct_parsed(pages: DataFrame, parse) -> DataFrame:
    """``parse(pages)`` with the rows of repeated captures once.

    Captures are told apart by a digest of their page, in column ``capture``,
    after the parse: pages of large tables are never shuffled.
    """
    captures = on_all_cores(pages).where(F.col("html").isNotNull()).withColumn("capture", F.sha2("html", 256))
    return parse(captures).distinct()


def distinct_cards(listing_pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """``listing_cards`` of every distinct capture with html."""
    pages = listing_pages.withColumnRenamed("url", "page_url")
    cards = distinct_parsed(pages, lambda p: listing_cards(p, base_url, carry=("page_url", "capture")))
    return cards.drop("page_url", "capture")


def distinct_details(detail_pages: DataFrame, with_text: bool = True) -> DataFrame:
    """``detail_fields`` of every distinct capture with html."""
    return distinct_parsed(detail_pages, lambda p: detail_fields(p, with_text)).drop("run_id", "capture")


def listing_cards(pages: DataFrame, base_url: str = BASE_URL, carry: tuple[str, ...] = ()) -> DataFrame:
    """Split listing captures into cards with listing id, locations and URL.

    ``pages`` holds captures with html; ``carry`` names further columns to
    pass on.  reason is the first of missing_field, bad_job_id, bad_url (null
    for a readable card) and field the first field with that reason; failed
    fields are null.
    """
    raw = card_parts(pages.select("page_no", "run_id", "fetched_at", *carry, "html"))
    url = C.absolute_url(base_url, F.col("href"))
    id_ok = C.has_listing_id("anchor_text")
    reason_field = (
        F.when(F.col("locations_text").isNull(), F.struct(F.lit("missing_field"), F.lit("locations")))
        .when(F.col("anchor_text").isNull(), F.struct(F.lit("missing_field"), F.lit("listing_job_id")))
        .when(F.col("href").isNull(), F.struct(F.lit("missing_field"), F.lit("url")))
        .when(~id_ok, F.struct(F.lit("bad_job_id"), F.lit("listing_job_id")))
        .when(url.rlike(r"\s"), F.struct(F.lit("bad_url"), F.lit("url")))
    )
    return raw.select(
        "page_no",
        "run_id",
        "fetched_at",
        "position",
        C.job_id_from_title("anchor_text").alias("listing_job_id"),
        C.split_locations("locations_text").alias("locations"),
        F.when(~url.rlike(r"\s"), url).alias("url"),
        reason_field.getField("col1").alias("reason"),
        reason_field.getField("col2").alias("field"),
        *carry,
    )


def _total_value(html):
    vals = H.select(H.parse(html), TOTAL_PAGES)
    return (vals[0] if vals else None,)


def total_pages(listing_pages: DataFrame) -> DataFrame:
    """The site's total page count per run, from the run's first capture.

    The first capture is chosen by (fetched_at, page_no) with a partial
    aggregation before any page is parsed, so only one page per run reaches
    Python.
    """
    first = (
        listing_pages.groupBy("run_id")
        .agg(F.min_by(F.struct("fetched_at", "page_no", "html"), F.struct("fetched_at", "page_no", "html")).alias("c"))
        .select("run_id", F.col("c.page_no").alias("first_page_no"), F.col("c.fetched_at").alias("first_fetched_at"), "c.html")
    )
    raw = _arrow_map(first, [StructField("total_text", STR)], _total_value)
    return raw.select("run_id", "first_page_no", "first_fetched_at", _total_int("total_text").alias("total_pages"))


def _total_int(c):
    return C.to_int(C.strip_text(c))


def capture_totals(listing_pages: DataFrame) -> DataFrame:
    """Every capture's reported total as raw text, plus whether it had html.

    Used where captures arrive over time and the run's first capture is not
    known in advance; each capture is parsed once.
    """
    pages = listing_pages.select(
        "run_id", "page_no", "fetched_at", F.col("html").isNotNull().alias("has_html"), "html"
    )
    return _arrow_map(pages, [StructField("total_text", STR)], _total_value)


def totals_from_text(captures: DataFrame) -> DataFrame:
    """Total page count per run from its first capture, over capture_totals rows."""
    first = captures.groupBy("run_id").agg(
        F.min_by(F.struct("page_no", "fetched_at", "total_text"), F.struct("fetched_at", "page_no", "total_text")).alias("c")
    )
    return first.select(
        "run_id",
        F.col("c.page_no").alias("first_page_no"),
        F.col("c.fetched_at").alias("first_fetched_at"),
        _total_int("c.total_text").alias("total_pages"),
    )


# --- detail pages -----------------------------------------------------------


def _detail_parts(selectors, with_text):
    def fn(html):
        root = H.parse(html)
        vals = [H.select(root, s) for s in selectors.values()]
        if with_text:
            vals.append("".join(H.to_markdown(n) for n in H.select(root, DESCRIPTION)))
            vals.append("".join(H.to_markdown(n) for n in H.select(root, REQUIREMENTS)))
        return tuple(vals)

    return fn


def detail_parts(pages: DataFrame, industry_dl: int = 3, with_text: bool = True) -> DataFrame:
    """Raw selector matches of detail captures (one parse per capture)."""
    selectors = dict(DETAIL_SELECTORS)
    selectors["industry_raw"] = industry_selector(industry_dl)
    fields = [StructField(n, STRS) for n in selectors]
    if with_text:
        fields += [StructField("description", STR), StructField("requirements", STR)]
    return _arrow_map(pages, fields, _detail_parts(selectors, with_text))


def detail_columns(raw: DataFrame) -> list:
    """Clean the raw matches into the posting fields (native expressions)."""
    def first(c):
        return C.strip_text(C.first_text(c))

    return [
        first("h3_texts").alias("title"),
        C.after_colon(C.nth("p_texts", 0)).alias("posting_date"),
        C.after_colon(C.nth("p_texts", 1)).alias("closing_date"),
        C.strip_text(C.nth("p_texts", 2)).alias("job_id"),
        C.strip_each("categories_raw").alias("categories"),
        first("industry_raw").alias("industry"),
        F.col("emp_types_raw").alias("emp_types"),
        first("working_hours_raw").alias("working_hours"),
        first("shift_pattern_raw").alias("shift_pattern"),
        C.salary_text("salary_raw").alias("salary"),
        first("job_level_raw").alias("job_level"),
        first("years_of_exp_raw").alias("years_of_exp"),
        first("vacancies_raw").alias("vacancies"),
    ]


def detail_fields(pages: DataFrame, with_text: bool = True) -> DataFrame:
    """Posting fields of each detail capture as raw text and lists, before typing.

    ``pages`` has url, fetched_at and html (other columns pass through).
    With ``with_text`` the description and requirements blocks are converted
    to Markdown-style text in the same pass.
    """
    raw = detail_parts(pages, with_text=with_text)
    keep = [c for c in pages.columns if c != "html"]
    extra = ["description", "requirements"] if with_text else []
    return raw.select(*keep, *detail_columns(raw), *extra)


def html_to_text(pages: DataFrame) -> DataFrame:
    """Markdown-style text of the description and requirements blocks."""

    def fn(html):
        root = H.parse(html)
        return (
            "".join(H.to_markdown(n) for n in H.select(root, DESCRIPTION)),
            "".join(H.to_markdown(n) for n in H.select(root, REQUIREMENTS)),
        )

    return _arrow_map(pages, [StructField("description", STR), StructField("requirements", STR)], fn)


def industry_text(pages: DataFrame, dl_position: int = 3) -> DataFrame:
    """The industry read again from each page, under a chosen dl position."""
    sel = industry_selector(dl_position)

    def fn(html):
        return (H.select(H.parse(html), sel),)

    raw = _arrow_map(pages, [StructField("industry_raw", STRS)], fn)
    keep = [c for c in pages.columns if c != "html"]
    return raw.select(*keep, C.strip_text(C.first_text("industry_raw")).alias("industry"))


def custom_extraction(pages: DataFrame, selectors: dict) -> DataFrame:
    """Run caller-given selectors over arbitrary pages; one list column per selector.

    ``selectors`` maps an output column name to a selector tuple (see
    ``postingflow.functions.html``) that ends in ``TEXT`` or ``"@attr"``.
    Values are returned in document order, entities decoded, not stripped;
    a null page gives empty lists.
    """
    sels = dict(selectors)

    def fn(html):
        root = H.parse(html)
        return tuple(H.select(root, s) for s in sels.values())

    return _arrow_map(pages, [StructField(n, STRS) for n in sels], fn)
