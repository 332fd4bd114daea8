"""Which cards to work on: page windows, host filter, URL dedup, known jobs.

These run before any detail page is parsed, so every card they drop costs
nothing downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postingflow.functions import columns as C

CARD_KEY = ["page_no", "run_id", "fetched_at", "position"]

# The largest side that is broadcast; beyond either bound joins shuffle.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether a side is small, by its rows and the bytes of its texts."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    size = sum(texts, F.lit(8 * len(df.columns)))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and total <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side only after checking that it is small; else the planner picks a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def seq() -> F.Column:
    """Arrival order of a card: when its listing page was fetched, then where."""
    return F.struct("fetched_at", "page_no", "position")


def run_windows(crawl_runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Page window of each run.

    start is start_page, or 1 when a stop page is set and start >= stop.  end
    is the smaller of the run's reported total and its stop page (-1 or null
    mean no bound), raised to start; null when neither bound exists.
    """
    stop = F.col("stop_page")
    total = F.col("total_pages")
    start = F.when((stop != -1) & (F.col("start_page") >= stop), F.lit(1)).otherwise(F.col("start_page"))
    stop_bound = F.when(stop != -1, stop)
    total_bound = F.when(total != -1, total)
    end = F.least(total_bound, stop_bound)
    return (
        crawl_runs.join(totals.select("run_id", "total_pages"), "run_id", "left")
        .select(
            "run_id",
            "start_page",
            "stop_page",
            "total_pages",
            start.cast("int").alias("window_start"),
        )
        .withColumn("window_end", F.when(end.isNotNull(), F.greatest(end, F.col("window_start"))).cast("int"))
    )


def in_window(page_no="page_no") -> F.Column:
    p = C.col_of(page_no)
    return (p >= F.col("window_start")) & (F.col("window_end").isNull() | (p <= F.col("window_end")))


def page_window(listing_pages: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct listing captures that lie inside their run's window.

    Pages outside it are dropped before any page is shuffled.
    """
    return pages_in_window(listing_pages, windows).dropDuplicates()


def pages_in_window(listing_pages: DataFrame, windows: DataFrame) -> DataFrame:
    """Listing captures inside their run's window, repeats included."""
    w = bounded_broadcast(windows.select("run_id", "window_start", "window_end").checkpoint())
    return listing_pages.join(w, "run_id").where(in_window()).select(*listing_pages.columns)


def allowed_hosts(cards: DataFrame, domain: str = "jobs.example.com") -> DataFrame:
    """Cards whose URL host is the domain or one of its subdomains, with host."""
    with_host = cards.withColumn("host", C.url_host("url"))
    return with_host.where(C.host_allowed("host", domain))


def url_dedup(cards: DataFrame) -> DataFrame:
    """First card per (run, canonical URL) by (fetched_at, page_no, position).

    A partial aggregation: a URL on every listing page (a featured posting)
    is reduced inside each map task before the shuffle.
    """
    return (
        cards.withColumn("canonical_url", C.canonical_url("url"))
        .groupBy("run_id", "canonical_url")
        .agg(
            F.min_by(
                F.struct("page_no", "fetched_at", "position", "url"),
                F.struct("fetched_at", "page_no", "position", "url"),
            ).alias("c"),
            F.count(F.lit(1)).alias("n_cards"),
        )
        .select("run_id", "canonical_url", "c.page_no", "c.fetched_at", "c.position", "c.url", "n_cards")
    )


def dedup_cards(cards: DataFrame) -> DataFrame:
    """The url_dedup winners with all their card columns.

    The whole card rides in the ``min_by`` value, so the cards are read once
    (no join of the winners back to the cards).
    """
    order = F.struct("fetched_at", "page_no", "position", "url")
    cols = cards.columns
    return (
        cards.withColumn("_canonical", C.canonical_url("url"))
        .groupBy("run_id", "_canonical")
        .agg(F.min_by(F.struct(*cols), order).alias("c"))
        .select("c.*")
    )


def stored_keys(stored_job: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct job keys of the stored table, optionally only those in ``among``.

    With ``among`` (a batch's keys, usually far fewer than the stored jobs)
    the stored table is first narrowed by a semi join, which adaptive
    execution turns into a broadcast of the batch's keys, so the stored table
    is scanned but not shuffled.
    """
    keys = stored_job.select(C.job_key("job_id").alias("job_key"))
    if among is not None:
        keys = keys.join(among.select("job_key").distinct(), "job_key", "left_semi")
    return keys.distinct()


def skip_known_jobs(cards: DataFrame, stored_job: DataFrame) -> DataFrame:
    """Drop cards whose listing id (stripped, upper-cased) is already stored."""
    keyed = cards.withColumn("job_key", C.job_key("listing_job_id"))
    return keyed.join(stored_keys(stored_job, keyed), "job_key", "left_anti").drop("job_key")


def for_wanted_urls(pages: DataFrame, urls: DataFrame, pick, max_urls: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``pick(pages)`` restricted to the wanted URLs, without a hot URL in one task.

    When the wanted URLs are within the bound (measured first), they are
    broadcast and the pages are narrowed map-side before ``pick``, so only
    pages that some card needs are shuffled.  Above the bound ``pick`` runs
    over all pages and its result (one row per URL) is joined to the wanted
    URLs: a shuffle semi join of the pages themselves would send every
    capture of a URL captured again and again into one task, while ``pick``
    reduces them map-side first.
    """
    wanted = urls.select("url").distinct()
    if fits_broadcast(wanted, max_urls):
        return pick(pages.join(F.broadcast(wanted), "url", "left_semi"))
    return pick(pages).join(wanted, "url", "left_semi")


def latest_details(detail_pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Latest capture with html per URL, optionally only for the wanted URLs."""
    from postingflow.sources.tables import detail_page_scan

    if urls is None:
        return detail_page_scan(detail_pages)
    return for_wanted_urls(detail_pages, urls, detail_page_scan)


def card_detail_join(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Pair cards with the parsed latest capture of their exact URL.

    ``details`` holds detail_fields of the latest capture per url.  The
    detail page's id replaces the listing id; locations and url come from
    the card.
    """
    d = details.withColumnRenamed("fetched_at", "detail_fetched_at")
    return cards.drop("job_id").join(d, "url", "inner")


def pending_cards(cards: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Cards whose URL has no detail capture with html yet.

    The captured URLs are made distinct first; that is a partial (map-side)
    aggregation, so a URL captured again and again sends one row per map task
    to the anti join, not one row per capture.
    """
    have = detail_pages.where(F.col("html").isNotNull()).select("url").distinct()
    return cards.join(have, "url", "left_anti")


def page_words(listing_pages: DataFrame) -> DataFrame:
    """Captured pages of each run as bits: bit ``page_no`` % 64 of ``pages`` in ``word`` ``page_no`` / 64.

    Words of the same run and number merge by bitwise or.
    """
    captured = listing_pages.where(F.col("html").isNotNull() & F.col("page_no").isNotNull())
    bit = F.expr("shiftleft(1L, cast(pmod(page_no, 64) as int))")
    return captured.groupBy("run_id", F.floor(F.col("page_no") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("pages"))


def merged_words(words: DataFrame) -> DataFrame:
    return words.groupBy("run_id", "word").agg(F.bit_or("pages").alias("pages"))


def progress(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Furthest captured page and pages still due of each run's window, from the runs' page bits."""
    low = F.greatest(F.col("window_start") - F.col("word") * 64, F.lit(0))
    high = F.least(F.coalesce(F.col("window_end") - F.col("word") * 64, F.lit(63)), F.lit(63))
    inside = words.join(windows.select("run_id", "window_start", "window_end"), "run_id").withColumn("low", low).withColumn("high", high)
    # Bits low to high are set in the mask.
    mask = F.expr("shiftleft(-1L, low) & shiftrightunsigned(-1L, 63 - high)")
    seen = inside.where("low <= 63 and high >= low").withColumn("seen", F.col("pages").bitwiseAND(mask)).where("seen <> 0")
    furthest = F.col("word") * 64 + F.length(F.bin("seen")) - 1
    captured = seen.groupBy("run_id").agg(F.max(furthest).alias("current_page"), F.sum(F.bit_count("seen")).alias("captured"))
    size = (F.col("window_end") - F.col("window_start") + 1).cast("long")
    due = F.when(F.col("window_end").isNotNull(), size - F.coalesce(F.col("captured"), F.lit(0)))
    return windows.join(captured, "run_id", "left").select(
        "run_id",
        "start_page",
        "stop_page",
        F.col("total_pages").cast("int").alias("total_pages"),
        "window_start",
        "window_end",
        F.col("current_page").cast("int").alias("current_page"),
        due.alias("pages_due"),
        F.coalesce(due == 0, F.lit(False)).alias("finished"),
    )


def crawl_progress(crawl_runs: DataFrame, listing_pages: DataFrame, totals: DataFrame) -> DataFrame:
    """Window, reported total, furthest captured page and pages still due per run."""
    return progress(run_windows(crawl_runs, totals), page_words(listing_pages))


def missing_pages(crawl_runs: DataFrame, listing_pages: DataFrame, totals: DataFrame) -> DataFrame:
    """(run, page) pairs of each bounded window without a successful capture."""
    windows = run_windows(crawl_runs, totals).where(F.col("window_end").isNotNull())
    due = windows.select(
        "run_id", F.explode(F.sequence("window_start", "window_end")).alias("page_no")
    )
    have = listing_pages.where(F.col("html").isNotNull()).select("run_id", "page_no")
    return due.join(have, ["run_id", "page_no"], "left_anti").select("run_id", F.col("page_no").cast("int"))


def next_crawl_requests(
    missing: DataFrame, pending: DataFrame, listing_pages: DataFrame, detail_attempts: DataFrame, search_url: str
) -> DataFrame:
    """Result pages and posting pages still to fetch, with the tries made so far.

    ``missing`` holds the runs' missing pages and ``pending`` the cards
    without a detail page.  A result page that any run captured is not due.
    """
    captures = listing_pages.select("page_no", "run_id", "url", "fetched_at", F.col("html").isNotNull().alias("usable"))
    tries = captures.distinct().groupBy("page_no").agg(F.count(F.lit(1)).alias("attempts"), F.max("usable").alias("usable"))
    listing = missing.select("page_no").distinct().join(tries, "page_no", "left").where("usable is null or not usable").select(
        F.lit("listing").alias("kind"), F.concat(F.lit(search_url), "page_no").alias("url"), F.lit(5).alias("priority"),
        "attempts", F.lit(None).cast("string").alias("last_error"),
    )
    failures = F.when(F.col("error").isNotNull(), F.struct("attempted_at", "error"))
    tried = detail_attempts.distinct().groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(failures).getField("error").alias("last_error")
    )
    detail = pending.select("url").distinct().join(tried, "url", "left").select(
        F.lit("detail").alias("kind"), "url", F.lit(1).alias("priority"), "attempts", "last_error"
    )
    attempts = F.coalesce("attempts", F.lit(0)).cast("long")
    return listing.unionByName(detail).select(
        "kind", "url", "priority", F.when(attempts > 0, "failed").otherwise("untried").alias("state"),
        attempts.alias("attempts"), "last_error",
    )
