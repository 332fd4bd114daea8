"""Named jobs over a folder of tables, one function per job.

Every function takes a ``SparkSession`` and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame with the job's
documented columns.  The work is in ``postingflow.operators`` and
``postingflow.plans``; these functions only load inputs and pick parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.functions import html as H
from postingflow.operators import analytics as A
from postingflow.operators import extract as E
from postingflow.operators import frontier as FR
from postingflow.operators import merge as M
from postingflow.operators import quality as Q
from postingflow.operators import records as RE
from postingflow.operators import repair as R
from postingflow.plans import ingest as I
from postingflow.plans import postings as P
from postingflow.plans.employers import backfill_employers
from postingflow.plans.repair import repair_store
from postingflow.session import scratch_path
from postingflow.sources import tables as T

CARD_KEY = FR.CARD_KEY
INGEST_TABLES = ("listing_pages", "detail_pages", "crawl_runs", "stored_job", "dimension_label", "job_link")


def _t(spark, root, *names):
    return [T.load(spark, root, n) for n in names]


def default_as_of(tables: dict) -> str:
    """The batch time of an ingest over captured pages: its newest capture, to the second."""
    ts = (
        tables["listing_pages"].select("fetched_at")
        .unionByName(tables["detail_pages"].select("fetched_at"))
        .agg(F.date_trunc("second", F.max("fetched_at")))
        .first()[0]
    )
    return ts.strftime("%Y-%m-%d %H:%M:%S") if ts else "1970-01-01 00:00:00"


def _ingest(spark, root, skip_known=True, **kw) -> I.Ingest:
    tables = T.load_all(spark, root, INGEST_TABLES)
    return I.plan_ingest(tables, default_as_of(tables), skip_known=skip_known, **kw)


def _ingested(spark, root, names: tuple[str, ...], skip_known=True):
    """The store after one ingest over all captures, which wrote its changes to the named tables."""
    tables = T.load_all(spark, root, INGEST_TABLES)
    store = I.open_store(spark, scratch_path(spark, "ingest"), {n: tables[n] for n in names if n in tables})
    I.commit_ingest(store, I.plan_ingest(tables, default_as_of(tables), skip_known=skip_known), "1", names)
    return store


def _selected(spark, root, **kw) -> I.Cards:
    return I.select_cards(T.load_all(spark, root, ("listing_pages", "crawl_runs", "stored_job")), **kw)


def _written(spark, name, frames: dict[str, DataFrame], table: str) -> DataFrame:
    """Write a job's tables as one committed batch and read one of them back."""
    out = scratch_path(spark, name)
    I.write_batch(spark, frames, f"{out}/batch=1", 1)
    return I.read_committed(spark, out, table, frames[table].schema)


def _good_cards(spark, root, stage: bool = False) -> DataFrame:
    """Readable cards of every distinct capture; staged when a job uses them twice."""
    cards = E.distinct_cards(T.load(spark, root, "listing_pages")).where(F.col("reason").isNull())
    return cards.checkpoint() if stage else cards


def _current_fields(spark, root, with_text=True) -> DataFrame:
    """detail_fields of every distinct capture with html."""
    return E.distinct_details(T.load(spark, root, "detail_pages"), with_text)


# --- scans and sources --------------------------------------------------------


def listing_page_scan(spark: SparkSession, root: str) -> DataFrame:
    good, _ = T.listing_page_scan(T.load(spark, root, "listing_pages"))
    return good.select("page_no", "run_id", "url", "html", "fetched_at")


def detail_page_scan(spark: SparkSession, root: str) -> DataFrame:
    return T.detail_page_scan(T.load(spark, root, "detail_pages"))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return T.table_scan(spark, root)


# --- extraction ---------------------------------------------------------------


def total_pages(spark: SparkSession, root: str) -> DataFrame:
    return E.total_pages(T.load(spark, root, "listing_pages"))


def listing_cards(spark: SparkSession, root: str) -> DataFrame:
    return E.distinct_cards(T.load(spark, root, "listing_pages")).select(*CARD_KEY, "listing_job_id", "locations", "url", "reason")


def detail_fields(spark: SparkSession, root: str) -> DataFrame:
    cols = ["url", "fetched_at"] + [n for n, _ in schemas.POSTING_FIELDS]
    return _current_fields(spark, root, with_text=False).select(*cols)


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    texts = E.distinct_parsed(T.load(spark, root, "detail_pages"), E.html_to_text)
    return texts.select("url", "fetched_at", "description", "requirements")


def custom_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Article headings and navigation links of arbitrary captured pages."""
    selectors = {
        "headings": (H.desc("article"), H.child("h1"), H.TEXT),
        "nav_links": (H.desc("nav"), H.desc("a"), "@href"),
    }
    pages = T.load(spark, root, "pages").select("page_id", "html")
    return E.custom_extraction(pages, selectors)


# --- frontier -----------------------------------------------------------------


def _windows(spark, root):
    listing, runs = _t(spark, root, "listing_pages", "crawl_runs")
    return FR.run_windows(runs, E.total_pages(listing))


def page_window(spark: SparkSession, root: str) -> DataFrame:
    listing = T.load(spark, root, "listing_pages")
    return FR.page_window(listing, _windows(spark, root)).select("page_no", "run_id", "url", "html", "fetched_at")


def allowed_hosts(spark: SparkSession, root: str) -> DataFrame:
    return FR.allowed_hosts(_good_cards(spark, root), I.DOMAIN).select(*CARD_KEY, "url", "host")


def url_dedup(spark: SparkSession, root: str) -> DataFrame:
    return FR.url_dedup(_good_cards(spark, root))


def skip_known_jobs(spark: SparkSession, root: str) -> DataFrame:
    stored = T.load(spark, root, "stored_job")
    return FR.skip_known_jobs(_good_cards(spark, root), stored).select(*CARD_KEY, "listing_job_id", "url")


def card_detail_join(spark: SparkSession, root: str) -> DataFrame:
    cards = _good_cards(spark, root, stage=True)
    dp = T.load(spark, root, "detail_pages")
    details = FR.latest_details(dp, cards.select("url"))
    fields = E.detail_fields(details.select("url", "fetched_at", "html"), with_text=False)
    return FR.card_detail_join(cards.drop("reason", "field"), fields).select(
        *CARD_KEY, "url", "locations", "detail_fetched_at", "job_id"
    )


def pending_cards(spark: SparkSession, root: str) -> DataFrame:
    pending = FR.pending_cards(_selected(spark, root).wanted, T.load(spark, root, "detail_pages"))
    return pending.select(*CARD_KEY, "listing_job_id", "url")


def next_crawl_requests(spark: SparkSession, root: str) -> DataFrame:
    """Result and posting pages that the next crawl must fetch, and whether they failed before."""
    listing, dp, runs, tries = _t(spark, root, "listing_pages", "detail_pages", "crawl_runs", "detail_attempts")
    picked = _selected(spark, root)
    missing = FR.missing_pages(runs, listing, picked.totals)
    pending = FR.pending_cards(picked.wanted, dp)
    return FR.next_crawl_requests(missing, pending, listing, tries, f"{E.BASE_URL}/search?page=")


def crawl_progress(spark: SparkSession, root: str) -> DataFrame:
    listing, runs = _t(spark, root, "listing_pages", "crawl_runs")
    return FR.crawl_progress(runs, listing, E.total_pages(listing))


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    listing, runs = _t(spark, root, "listing_pages", "crawl_runs")
    return FR.missing_pages(runs, listing, E.total_pages(listing))


def listing_detail_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    cards = _good_cards(spark, root, stage=True)
    dp = T.load(spark, root, "detail_pages")
    fields = E.detail_fields(FR.latest_details(dp, cards.select("url")).select("url", "fetched_at", "html"), with_text=False)
    joined = FR.card_detail_join(cards.drop("reason", "field"), fields)
    differs = F.col("job_id").isNull() | (C.job_key("job_id") != C.job_key("listing_job_id"))
    return joined.where(differs).select(*CARD_KEY, "listing_job_id", "job_id")


def orphan_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    listing, dp = _t(spark, root, "listing_pages", "detail_pages")
    card_urls = E.distinct_cards(listing).where(F.col("url").isNotNull()).select("url").distinct()
    return A.orphan_detail_pages(dp, card_urls)


# --- validation -----------------------------------------------------------------


def required_fields(spark: SparkSession, root: str) -> DataFrame:
    return Q.required_fields(_current_fields(spark, root)).select("url", "fetched_at", "missing", "passed")


def storable_gate(spark: SparkSession, root: str) -> DataFrame:
    return Q.storable_gate(_current_fields(spark, root, with_text=False)).select(
        "url", "fetched_at", "reason", "field", "storable"
    )


def job_projection(spark: SparkSession, root: str) -> DataFrame:
    tables = T.load_all(spark, root, ("listing_pages", "detail_pages"))
    as_of = default_as_of(tables)
    cards = _good_cards(spark, root, stage=True)
    details = FR.latest_details(tables["detail_pages"], cards.select("url"))
    fields = E.detail_fields(details.select("url", "fetched_at", "html"))
    joined = Q.storable_gate(FR.card_detail_join(cards.drop("reason", "field"), fields))
    return Q.job_projection(joined.where("storable"), as_of)


def space_join_fields(spark: SparkSession, root: str) -> DataFrame:
    job = T.load(spark, root, "stored_job")
    return job.select(
        "job_id",
        C.space_join("title").alias("title"),
        C.space_join("description").alias("description"),
        C.space_join("requirements").alias("requirements"),
    )


def column_limits_check(spark: SparkSession, root: str) -> DataFrame:
    job, dims = _t(spark, root, "stored_job", "dimension_label")
    return Q.column_limits_check(job, dims)


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    links, job, dims = _t(spark, root, "job_link", "stored_job", "dimension_label")
    return Q.foreign_key_check(links, job, dims)


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    job, dims, links = _t(spark, root, "stored_job", "dimension_label", "job_link")
    return Q.primary_key_check(job, dims, links)


def stored_tables_audit(spark: SparkSession, root: str) -> DataFrame:
    job, dims, links = _t(spark, root, "stored_job", "dimension_label", "job_link")
    return Q.stored_tables_audit(job, dims, links)


# --- ingest -------------------------------------------------------------------


def posting_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all captures into the store, with labels, links and rejects; the job table afterwards."""
    names = ("stored_job", "dimension_label", "last_label_id", "job_link", "rejects")
    return _ingested(spark, root, names).read("stored_job").select(*schemas.JOB_COLUMNS)


def job_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored job table from all captures, known jobs included."""
    return _ingested(spark, root, ("stored_job",), skip_known=False).read("stored_job").select(*schemas.JOB_COLUMNS)


def reject_sink(spark: SparkSession, root: str) -> DataFrame:
    """What an ingest stored in its rejects table."""
    return _ingested(spark, root, ("rejects",)).added("rejects", "1").select("url", "job_id", "stage", "reason", "field")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    rejects = _ingest(spark, root).rejects
    return rejects.groupBy("stage", "reason", "field").agg(F.count(F.lit(1)).alias("n"))


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    labels = _ingest(spark, root).labels
    return labels.select("dimension", F.col("label").cast("string").alias("label"), "occurrences", "spellings")


def dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored labels after an ingest appended those that it saw first."""
    return _ingested(spark, root, ("dimension_label", "last_label_id")).read("dimension_label")


def _links(spark, root, dimension):
    """Links of one dimension that an ingest appended, in one commit with the labels they need."""
    store = _ingested(spark, root, ("dimension_label", "last_label_id", "job_link"))
    return M.link_table(store.added("job_link", "1"), dimension)


def link_categories(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root, "job_category")


def link_employment_types(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root, "employment_type")


def link_industry(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root, "industry")


def link_locations(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root, "location")


def link_job_level(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root, "job_level")


def posting_stages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest with two caller stages before the gate.

    The stages shown trim surrounding white space from employment types and
    drop postings whose title says the opening was filled; the result is the
    job table after the batch.
    """

    def strip_types(df):
        return df.withColumn("emp_types", C.strip_each("emp_types"))

    def drop_filled(df):
        return df.where(~F.lower(F.coalesce("title", F.lit(""))).contains("(filled)"))

    return _ingest(spark, root, posting_stages=(strip_types, drop_filled)).job.select(*schemas.JOB_COLUMNS)


def card_filters(spark: SparkSession, root: str) -> DataFrame:
    """Cards left after a caller's predicates, before any detail page is parsed.

    The predicates shown keep only cards with at least one location and drop
    the featured posting that heads every listing page (the URL carried by
    cards of every page in a run).  The result lists the surviving cards.
    """

    def has_location(df):
        return df.where(F.size("locations") > 0)

    def not_featured(df):
        pages_per_run = df.groupBy("run_id").agg(F.count_distinct("page_no").alias("pages"))
        per_url = df.groupBy("run_id", "url").agg(F.count_distinct("page_no").alias("on_pages"))
        featured = per_url.join(pages_per_run, "run_id").where("pages > 1 and on_pages = pages").select("run_id", "url")
        return df.join(featured, ["run_id", "url"], "left_anti")

    picked = _selected(spark, root, card_filters=(has_location, not_featured))
    return picked.wanted.select(*CARD_KEY, "listing_job_id", "url")


# --- repair and lookups -----------------------------------------------------------


def jobs_by_industry(spark: SparkSession, root: str) -> DataFrame:
    job, links, dims = _t(spark, root, "stored_job", "job_link", "dimension_label")
    return R.jobs_by_industry(job, links, dims, 1)


def industry_count(spark: SparkSession, root: str) -> DataFrame:
    return R.industry_count(T.load(spark, root, "dimension_label"))


def keyed_lookup(spark: SparkSession, root: str) -> DataFrame:
    dims = T.load(spark, root, "dimension_label")
    return R.keyed_lookup(dims, {"dimension": "industry", "label": "Café"}, "label_id")


def exists_flag(spark: SparkSession, root: str) -> DataFrame:
    links, job = _t(spark, root, "job_link", "stored_job")
    return R.exists_flag(links, job)


def label_lookup(spark: SparkSession, root: str) -> DataFrame:
    values = _current_fields(spark, root, with_text=False).where(F.col("industry").isNotNull()).select("industry")
    return R.label_lookup(values, T.load(spark, root, "dimension_label"))


def industry_reextract(spark: SparkSession, root: str) -> DataFrame:
    job, links, dims, dp = _t(spark, root, "stored_job", "job_link", "dimension_label", "detail_pages")
    return R.industry_reextract(job, links, dims, dp, 1, 3)


def industry_repair(spark: SparkSession, root: str) -> DataFrame:
    """Move links that are wrongly filed under industry 1 in the store; what became of each suspect."""
    job, links, dims, dp = _t(spark, root, "stored_job", "job_link", "dimension_label", "detail_pages")
    store = I.open_store(spark, scratch_path(spark, "repair"), {"job_link": links, "dimension_label": dims})
    return repair_store(store, job, dp, "repair", 1, 3)


def keyed_update(spark: SparkSession, root: str) -> DataFrame:
    links, rekeys = _t(spark, root, "job_link", "label_rekeys")
    return M.keyed_update(links, rekeys)


def cascade_rekey(spark: SparkSession, root: str) -> DataFrame:
    dims, links, rekeys = _t(spark, root, "dimension_label", "job_link", "label_rekeys")
    labels, rekeyed = M.cascade_rekey(dims, links, rekeys)
    return _written(spark, "cascade-rekey", {"dimension_label": labels, "job_link": rekeyed}, "dimension_label")


def label_merge(spark: SparkSession, root: str) -> DataFrame:
    """Links after the requested label merges, with the label each id has then."""
    dims, links, merges = _t(spark, root, "dimension_label", "job_link", "label_merges")
    labels, moved = RE.merge_labels(dims, links, merges)
    out = scratch_path(spark, "label-merge")
    I.write_rekey(spark, labels, moved, out, 1)
    return RE.labelled_links(I.read_committed(spark, out, "job_link"), I.read_committed(spark, out, "dimension_label"))


def label_merge_closure(spark: SparkSession, root: str) -> DataFrame:
    return M.label_merge_closure(T.load(spark, root, "label_rekeys"))


# --- whole stores ---------------------------------------------------------------------


def posting_export(spark: SparkSession, root: str) -> DataFrame:
    """Each stored posting as one record with its label texts."""
    return RE.posting_export(*_t(spark, root, "stored_job", "dimension_label", "job_link"))


def store_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Links of the store once repeated keys and dangling links are in quarantine."""
    jobs, links, removed = RE.clean_store(*_t(spark, root, "stored_job", "dimension_label", "job_link"))
    return _written(spark, "store-cleanup", {"stored_job": jobs, "job_link": links, "quarantine": removed}, "job_link")


def archive_restore(spark: SparkSession, root: str) -> DataFrame:
    """Records of the store after merging another store's exported postings into it."""
    jobs, labels, links = RE.restore_archive(
        *_t(spark, root, "archived_posting", "stored_job", "dimension_label", "job_link")
    )
    out = scratch_path(spark, "archive-restore")
    names = ("stored_job", "dimension_label", "job_link")
    I.write_batch(spark, dict(zip(names, (jobs, labels, links))), f"{out}/batch=1", 1)
    return RE.posting_export(*[I.read_committed(spark, out, name) for name in names])


def posting_archive(spark: SparkSession, root: str, closed_before: str = "2015-04-01") -> DataFrame:
    """The archive after moving all postings that closed before a date out of the store."""
    names = ("stored_job", "dimension_label", "job_link", "archived_posting")
    store = P.open_postings(spark, scratch_path(spark, "postings"), T.load_all(spark, root, names))
    P.archive_closed(store, closed_before, f"closed before {closed_before}")
    return store.read("archive").select(*RE.EXPORT_COLUMNS)


def link_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The labels of all stored jobs after taking over what their last captures show."""
    tables = T.load_all(spark, root, ("stored_job", "dimension_label", "job_link", "detail_pages", "listing_pages"))
    store = P.open_postings(spark, scratch_path(spark, "postings"), tables)
    P.refresh_links(store, tables["detail_pages"], tables["listing_pages"], "1")
    records = RE.posting_export(*[store.read(name) for name in ("stored_job", "dimension_label", "job_link")])
    return records.select("job_id", *RE.LISTS.values())


CUTS = ["2015-04-01 00:00:00", "2015-07-01 00:00:00", "2015-10-01 00:00:00", "2016-01-01 00:00:00"]


def successive_ingests(spark: SparkSession, root: str, cuts: list[str] = CUTS) -> DataFrame:
    """Records of the store after one ingest per cut, each on top of the one before."""
    from postingflow.plans import successive

    store = successive.successive_ingests(spark, T.load_all(spark, root, INGEST_TABLES), cuts, scratch_path(spark, "ingests"))
    return RE.posting_export(store["stored_job"], store["dimension_label"], store["job_link"])


def employer_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The employer of every stored job, from the latest page of its URL."""
    job, dp = _t(spark, root, "stored_job", "detail_pages")
    return backfill_employers(spark, job, dp, scratch_path(spark, "employers"), "1")


def industry_terms(spark: SparkSession, root: str) -> DataFrame:
    """The twenty words that most set each industry's postings apart."""
    return RE.industry_terms(*_t(spark, root, "stored_job", "dimension_label", "job_link"))


# --- reports ------------------------------------------------------------------------


def recapture_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.recapture_counts(T.load(spark, root, "detail_pages"))


def posting_changes(spark: SparkSession, root: str) -> DataFrame:
    captures = A.distinct_captures_ranked(T.load(spark, root, "detail_pages"))
    return A.posting_changes(E.detail_fields(captures, with_text=False))


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every captured posting, with the stored values of each version."""
    captures = A.distinct_captures_ranked(T.load(spark, root, "detail_pages"))
    return A.posting_history(E.detail_fields(captures))


def date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.date_format_profile(_current_fields(spark, root, with_text=False))


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    return A.field_coverage(_current_fields(spark, root))


def distinct_urls_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_urls_approx(T.load(spark, root, "detail_pages"))


def open_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    return A.open_postings_by_day(T.load(spark, root, "stored_job"))


def postings_by_month_industry(spark: SparkSession, root: str) -> DataFrame:
    job, links, dims = _t(spark, root, "stored_job", "job_link", "dimension_label")
    return A.postings_by_month_industry(job, links, dims)


def closing_soon(spark: SparkSession, root: str) -> DataFrame:
    return A.closing_soon(T.load(spark, root, "stored_job"), "2015-07-01", 7)


def vacancy_totals_by_level(spark: SparkSession, root: str) -> DataFrame:
    job, links, dims = _t(spark, root, "stored_job", "job_link", "dimension_label")
    return A.vacancy_totals_by_level(job, links, dims)


def salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """Salary ranges (lowest, mean bounds, highest, median midpoint) per industry and level."""
    job, links, dims = _t(spark, root, "stored_job", "job_link", "dimension_label")
    return A.salary_bands(job, links, dims)


def job_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return A.job_key_collisions(T.load(spark, root, "stored_job"))


def label_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    dims, links, job = _t(spark, root, "dimension_label", "job_link", "stored_job")
    return A.label_usage_counts(dims, links, job)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    dims, links, job = _t(spark, root, "dimension_label", "job_link", "stored_job")
    return A.top_categories(dims, links, job, 10)


def duplicate_label_groups(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_label_groups(T.load(spark, root, "dimension_label"))


def industry_link_drift(spark: SparkSession, root: str) -> DataFrame:
    job, links, dims, dp = _t(spark, root, "stored_job", "job_link", "dimension_label", "detail_pages")
    return A.industry_link_drift(job, links, dims, dp)


def link_drift(spark: SparkSession, root: str) -> DataFrame:
    job, links, dims, dp = _t(spark, root, "stored_job", "job_link", "dimension_label", "detail_pages")
    return A.link_drift(job, links, dims, dp)


def description_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.description_length_quantiles(T.load(spark, root, "stored_job"))


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return A.near_duplicate_postings(T.load(spark, root, "stored_job"))


def repost_chains(spark: SparkSession, root: str) -> DataFrame:
    """Jobs reposted under a new id after the earlier posting closed, with their chain's first job."""
    return A.repost_chains(T.load(spark, root, "stored_job"))


def industry_suggestion(spark: SparkSession, root: str) -> DataFrame:
    job, links, dims = _t(spark, root, "stored_job", "job_link", "dimension_label")
    return A.industry_suggestion(job, links, dims, 1)


def crawl_run_summary(spark: SparkSession, root: str) -> DataFrame:
    listing, runs = _t(spark, root, "listing_pages", "crawl_runs")
    windows = FR.run_windows(runs, E.total_pages(listing))
    return A.crawl_run_summary(runs, listing, windows)


# --- stores -------------------------------------------------------------------------

# An in-process database for the round trip: Derby's in-memory engine ships
# with Spark.  It is visible to this JVM only, so on a cluster pass the URL
# of a shared database instead.
DEFAULT_JDBC_URL = "jdbc:derby:memory:postingflow;create=true"


def database_round_trip(spark: SparkSession, root: str, url: str = DEFAULT_JDBC_URL) -> DataFrame:
    from postingflow.plans.store import jdbc_round_trip

    return jdbc_round_trip(T.table_scan(spark, root), url, "STORED_JOB")


# --- streaming ------------------------------------------------------------------------


def _stream_source(root, name):
    return (root, f"{name}.parquet")
