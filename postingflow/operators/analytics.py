"""Reports over the stored tables and the captures.

All of these are aggregations, joins and windows over small per-row
projections; none of them holds HTML after the one parse it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from postingflow import schemas
from postingflow.operators.chains import chain_ends
from postingflow.functions import columns as C
from postingflow.operators import extract as E
from postingflow.operators.merge import bounded_broadcast


def current_jobs(stored_job: DataFrame, *columns: str) -> DataFrame:
    """One row per job_key: the latest last_updated, ties to greatest job_id, url.

    Only the named columns are read, or all of them if none is named.
    """
    cols = columns or stored_job.columns
    return (
        stored_job.withColumn("job_key", C.job_key("job_id"))
        .groupBy("job_key")
        .agg(F.max_by(F.struct(*cols), F.struct("last_updated", "job_id", "url")).alias("r"))
        .select("job_key", "r.*")
    )


def labels_of(dimension_label: DataFrame, dimension: str | None = None) -> DataFrame:
    d = dimension_label if dimension is None else dimension_label.where(F.col("dimension") == dimension)
    return d.select("dimension", "label_id", "label").dropDuplicates(["dimension", "label_id"])


def job_links(job_link: DataFrame, dimension_label: DataFrame, dimension: str | None = None) -> DataFrame:
    """Distinct links whose label exists, with the label text."""
    links = job_link if dimension is None else job_link.where(F.col("dimension") == dimension)
    labels = bounded_broadcast(labels_of(dimension_label, dimension))
    return links.select("job_id", "dimension", "label_id").distinct().join(labels, ["dimension", "label_id"])


# --- captures -------------------------------------------------------------------


def recapture_counts(detail_pages: DataFrame) -> DataFrame:
    return detail_pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(F.col("html").isNull(), 1)).alias("failed"),
        F.count_distinct("fetched_at").alias("distinct_times"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("run_id").alias("runs"),
    )


def posting_changes(fields: DataFrame) -> DataFrame:
    """Captures whose title, closing date or vacancies differ from the previous one.

    ``fields`` holds detail_fields of distinct captures with ``tie``, the rank
    of a capture's html among captures of the same URL and time.  Captures
    are ordered by (fetched_at, tie) per URL with a skew-safe previous-row
    pass, so a URL captured again and again is spread over many tasks.  The
    pass reads its input twice, so the tracked fields are staged in the
    checkpoint folder first and the pages are parsed once.
    """
    from postingflow.operators.ordering import previous_in_order

    tracked = ["title", "closing_date", "vacancies"]
    staged = fields.select("url", "fetched_at", "tie", *tracked).checkpoint()
    prev = previous_in_order(staged, ["url"], ["fetched_at", "tie"], tracked)
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in tracked])
    )
    return (
        prev.where(F.col("prev_fetched_at").isNotNull())
        .select("url", "fetched_at", "prev_fetched_at", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


HISTORY_COLUMNS = (
    "job_id", "title", "description", "requirements", "posting_date", "closing_date",
    "salary", "shift_pattern", "working_hours", "vacancies", "years_of_exp",
    "industry", "categories", "emp_types", "job_level",
)


def posting_history(fields: DataFrame) -> DataFrame:
    """Dated versions of each posting: one row per stretch of captures with equal content.

    ``fields`` holds detail_fields (with text) of distinct captures and
    ``tie`` as in ``posting_changes``.  Values are typed as the job table
    stores them (job id stripped, dates parsed, vacancies as a number), so a
    capture opens a new version only when a stored value would change; nulls
    compare equal.  ``valid_from`` is the capture time that opened the
    version, ``valid_to`` the one that opened the next (null for the current
    version).  Both passes over a URL's captures are the skew-safe previous-row
    pass; the second runs backwards over the opening captures only, so its
    "previous" row is the next version.  Each pass reads its input twice, so
    the typed captures and the opening captures are staged in the checkpoint
    folder: the pages are parsed once.
    """
    from postingflow.operators.ordering import previous_in_order

    typed = fields.select(
        "url", "fetched_at", "tie",
        C.strip_text("job_id").alias("job_id"),
        "title", "description", "requirements",
        C.parse_date("posting_date").alias("posting_date"),
        C.parse_date("closing_date").alias("closing_date"),
        "salary", "shift_pattern", "working_hours",
        C.to_int("vacancies").alias("vacancies"),
        "years_of_exp", "industry", "categories", "emp_types", "job_level",
    )
    tracked = list(HISTORY_COLUMNS)
    prev = previous_in_order(typed.checkpoint(), ["url"], ["fetched_at", "tie"], tracked)
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in tracked])
    opens = prev.where(F.col("prev_fetched_at").isNull() | differs).select(
        "url", "fetched_at", "tie", *tracked,
        (-F.unix_micros("fetched_at")).alias("_back_t"),
        (-F.col("tie")).alias("_back_tie"),
    ).checkpoint()
    nxt = previous_in_order(opens, ["url"], ["_back_t", "_back_tie"], ["fetched_at", *tracked])
    return nxt.select(
        "url",
        F.col("fetched_at").alias("valid_from"),
        F.col("prev_fetched_at").alias("valid_to"),
        F.col("prev_fetched_at").isNull().alias("is_current"),
        *tracked,
    )


def distinct_captures_ranked(detail_pages: DataFrame) -> DataFrame:
    """Distinct (url, fetched_at, html) captures with html, and each one's tie rank.

    Captures sharing a URL and a time are few, so grouping on both keys is
    never hot; the sorted set gives the binary order of their html.
    """
    groups = (
        detail_pages.where(F.col("html").isNotNull())
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set("html")).alias("pages"))
    )
    return groups.select("url", "fetched_at", F.posexplode("pages").alias("tie", "html"))


def orphan_detail_pages(detail_pages: DataFrame, card_urls: DataFrame) -> DataFrame:
    return (
        detail_pages.groupBy("url")
        .agg(F.count(F.lit(1)).alias("captures"), F.max("fetched_at").alias("last_fetched_at"))
        .join(card_urls, "url", "left_anti")
    )


def date_format_profile(fields: DataFrame) -> DataFrame:
    stacked = fields.select(
        F.explode(
            F.array(
                F.struct(F.lit("posting_date").alias("field"), C.date_format_name("posting_date").alias("format")),
                F.struct(F.lit("closing_date").alias("field"), C.date_format_name("closing_date").alias("format")),
            )
        ).alias("s")
    )
    return stacked.groupBy("s.field", "s.format").agg(F.count(F.lit(1)).alias("n"))


def field_coverage(fields: DataFrame) -> DataFrame:
    """Share of captures where each field's selector finds something."""
    names = [n for n, _ in schemas.POSTING_FIELDS] + ["description", "requirements"]
    types = dict(schemas.POSTING_FIELDS)

    def present(n):
        c = F.col(n)
        if n in types and types[n].simpleString().startswith("array"):
            return c.isNotNull() & (F.size(c) > 0)
        return c.isNotNull() & (c != "")

    agg = fields.agg(
        F.count(F.lit(1)).alias("total"), *[F.count(F.when(present(n), 1)).alias(n) for n in names]
    )
    stacked = agg.select(
        "total",
        F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("present")) for n in names])).alias("s"),
    )
    return stacked.select(
        "s.field",
        F.col("s.present").cast("long").alias("present"),
        F.col("total").cast("long").alias("total"),
        (F.col("s.present") / F.col("total")).cast("double").alias("share"),
    )


def distinct_urls_approx(detail_pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct canonical posting URLs per UTC day, by HyperLogLog++."""
    return detail_pages.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct(C.canonical_url("url"), rsd).cast("double").alias("approx_urls")
    )


# --- stored jobs ------------------------------------------------------------------


def open_postings_by_day(stored_job: DataFrame) -> DataFrame:
    """Open jobs per calendar day, from +1/-1 events instead of one row per open day."""
    jobs = current_jobs(stored_job, "posting_date", "closing_date")
    bounds = jobs.agg(F.min("posting_date").alias("lo"), F.max("closing_date").alias("hi"))
    valid = jobs.where(F.col("posting_date") <= F.col("closing_date"))
    events = valid.select(F.col("posting_date").alias("day"), F.lit(1).alias("d")).unionByName(
        valid.select(F.date_add("closing_date", 1).alias("day"), F.lit(-1).alias("d"))
    )
    deltas = events.groupBy("day").agg(F.sum("d").alias("d"))
    days = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(deltas, "day", "left")
        .select("day", F.sum(F.coalesce("d", F.lit(0))).over(running).cast("long").alias("open_jobs"))
    )


def postings_by_month_industry(stored_job: DataFrame, job_link: DataFrame, dimension_label: DataFrame) -> DataFrame:
    jobs = current_jobs(stored_job, "job_id", "posting_date").select("job_id", F.trunc("posting_date", "month").alias("month"))
    links = job_links(job_link, dimension_label, "industry").select("job_id", F.col("label_id").alias("industry_id"), F.col("label").alias("industry"))
    return (
        jobs.join(links, "job_id", "left")
        .groupBy("month", "industry_id", "industry")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .select("month", "industry_id", "industry", "jobs")
    )


def closing_soon(stored_job: DataFrame, as_of: str = "2015-07-01", days: int = 7) -> DataFrame:
    d0 = F.to_date(F.lit(as_of))
    jobs = current_jobs(stored_job, "job_id", "title", "closing_date")
    return jobs.where((F.col("closing_date") >= d0) & (F.col("closing_date") < F.date_add(d0, days))).select(
        "job_id", "title", "closing_date", F.datediff("closing_date", d0).cast("int").alias("days_left")
    )


def vacancy_totals_by_level(stored_job: DataFrame, job_link: DataFrame, dimension_label: DataFrame) -> DataFrame:
    jobs = current_jobs(stored_job, "job_id", "vacancies")
    links = job_links(job_link, dimension_label, "job_level")
    return (
        jobs.join(links, "job_id")
        .groupBy("label_id", "label")
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum(F.col("vacancies").cast("long")).alias("vacancies"))
    )


def salary_bands(
    stored_job: DataFrame, job_link: DataFrame, dimension_label: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Salary ranges per industry and job level, from the stored salary text.

    Each current job's salary text is read as numeric lower and upper
    bounds; a job counts once under every (industry, level) pair it is
    linked to, with null labels for a missing link.  Every aggregate combines
    map-side (the median midpoint is a mergeable quantile sketch), so a hot
    industry is reduced inside each task before the shuffle.
    """
    bounds = C.salary_bounds("salary")
    jobs = current_jobs(stored_job, "job_id", "salary").select(
        "job_id", bounds.getField("lower").alias("lower"), bounds.getField("upper").alias("upper")
    )
    industry = job_links(job_link, dimension_label, "industry").select(
        "job_id", F.col("label_id").alias("industry_id"), F.col("label").alias("industry")
    )
    level = job_links(job_link, dimension_label, "job_level").select(
        "job_id", F.col("label_id").alias("job_level_id"), F.col("label").alias("job_level")
    )
    mid = (F.col("lower") + F.col("upper")) / 2
    return (
        jobs.join(industry, "job_id", "left")
        .join(level, "job_id", "left")
        .groupBy("industry_id", "industry", "job_level_id", "job_level")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count("lower").alias("with_salary"),
            F.min("lower").alias("min_lower"),
            F.avg("lower").alias("avg_lower"),
            F.avg("upper").alias("avg_upper"),
            F.max("upper").alias("max_upper"),
            F.percentile_approx(mid, 0.5, accuracy).alias("median_mid"),
        )
    )


def job_key_collisions(stored_job: DataFrame) -> DataFrame:
    return (
        stored_job.groupBy(C.job_key("job_id").alias("job_key"))
        .agg(F.array_sort(F.collect_set("job_id")).alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("spellings") > 1)
    )


def label_usage_counts(dimension_label: DataFrame, job_link: DataFrame, stored_job: DataFrame) -> DataFrame:
    jobs = stored_job.select("job_id").distinct()
    used = (
        job_link.select("job_id", "dimension", "label_id")
        .distinct()
        .join(jobs, "job_id", "left_semi")
        .groupBy("dimension", "label_id")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    return labels_of(dimension_label).join(used, ["dimension", "label_id"], "left").select(
        "dimension", "label_id", "label", F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs")
    )


def top_categories(dimension_label: DataFrame, job_link: DataFrame, stored_job: DataFrame, k: int = 10) -> DataFrame:
    usage = label_usage_counts(dimension_label.where(F.col("dimension") == "job_category"), job_link.where(F.col("dimension") == "job_category"), stored_job)
    order = [F.col("jobs").desc(), F.col("label").asc(), F.col("label_id").asc()]
    top = usage.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "label_id", "label", "jobs"
    )


def duplicate_label_groups(dimension_label: DataFrame) -> DataFrame:
    labels = labels_of(dimension_label)
    return (
        labels.groupBy("dimension", C.collated("label").alias("k"))
        .agg(
            F.min_by(F.struct("label_id", "label"), F.col("label_id")).alias("keep"),
            F.array_sort(F.collect_list("label_id")).alias("ids"),
            F.count(F.lit(1)).alias("n"),
        )
        .where("n >= 2")
        .select("dimension", F.col("keep.label_id").alias("keep_id"), F.col("keep.label").alias("keep_label"), "ids", "n")
    )


# --- drift between stored links and pages -----------------------------------------


def job_pages(stored_job: DataFrame, detail_pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Fields of the latest capture with html of each stored job's URL."""
    from postingflow.operators.frontier import latest_details

    urls = stored_job.select("job_id", "url").distinct()
    pages = latest_details(detail_pages, urls).select("url", "fetched_at", "html")
    fields = E.detail_fields(pages, with_text=with_text).withColumnRenamed("job_id", "page_job_id")
    return (
        urls.join(fields, "url")
        .groupBy("job_id")
        .agg(F.max_by(F.struct(*[c for c in fields.columns]), F.struct("fetched_at", "url")).alias("p"))
        .select("job_id", "p.*")
    )


def industry_link_drift(stored_job, job_link, dimension_label, detail_pages) -> DataFrame:
    pages = job_pages(stored_job, detail_pages).where(F.col("industry").isNotNull()).select("job_id", "industry")
    ind = labels_of(dimension_label, "industry")
    ids = ind.groupBy(C.collated("label").alias("k")).agg(F.min("label_id").alias("page_industry_id"))
    pages = pages.withColumn("k", C.collated("industry")).join(bounded_broadcast(ids), "k", "left")
    links = job_link.where(F.col("dimension") == "industry").select("job_id", "label_id").distinct()
    linked = (
        links.join(bounded_broadcast(ind.select("label_id", "label")), "label_id", "left")
        .groupBy("job_id")
        .agg(
            F.array_sort(F.collect_list("label_id")).alias("linked_ids"),
            F.collect_list(F.col("label")).alias("linked_labels"),
        )
    )
    p = pages.join(linked, "job_id", "left")
    ids_arr = F.coalesce("linked_ids", F.array().cast("array<bigint>"))
    label_match = F.exists(
        F.coalesce("linked_labels", F.array().cast("array<string>")),
        lambda x: C.collated(x) == C.collated(F.col("industry")),
    )
    agrees = (F.col("page_industry_id").isNotNull() & F.array_contains(ids_arr, F.col("page_industry_id"))) | label_match
    return p.select(
        "job_id",
        F.col("industry").alias("page_industry"),
        "page_industry_id",
        ids_arr.alias("linked_ids"),
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def link_drift(stored_job, job_link, dimension_label, detail_pages) -> DataFrame:
    """Per job and dimension, page labels without a link and linked labels not on the page."""
    pages = job_pages(stored_job, detail_pages)
    arrays = {
        "job_category": F.col("categories"),
        "employment_type": F.col("emp_types"),
        "industry": F.array(F.col("industry")),
        "job_level": F.array(F.col("job_level")),
    }
    page_labels = reduce(
        DataFrame.unionByName,
        [
            pages.select("job_id", F.lit(d).alias("dimension"), F.explode(a).alias("label")).where(F.col("label").isNotNull())
            for d, a in arrays.items()
        ],
    ).distinct()
    jobs = pages.select("job_id")
    linked = (
        job_links(job_link, dimension_label)
        .where(F.col("dimension").isin(*arrays))
        .join(jobs, "job_id", "left_semi")
        .select("job_id", "dimension", "label")
    )
    a = page_labels.withColumn("k", C.collated("label")).withColumnRenamed("label", "page_label")
    b = linked.withColumn("k", C.collated("label")).withColumnRenamed("label", "link_label")
    both = a.join(b, ["job_id", "dimension", "k"], "full_outer")
    out = both.groupBy("job_id", "dimension").agg(
        F.array_sort(F.collect_set(F.when(F.col("link_label").isNull(), F.col("page_label")))).alias("on_page_only"),
        F.array_sort(F.collect_set(F.when(F.col("page_label").isNull(), F.col("link_label")))).alias("linked_only"),
    )
    return out.where((F.size("on_page_only") > 0) | (F.size("linked_only") > 0)).select(
        "job_id",
        "dimension",
        F.col("on_page_only").cast("array<string>"),
        F.col("linked_only").cast("array<string>"),
    )


# --- statistics -------------------------------------------------------------------


def description_length_quantiles(stored_job: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of description length (Greenwald-Khanna sketch)."""
    length = F.char_length("description")
    agg = stored_job.agg(F.percentile_approx(length, list(qs), accuracy).alias("v"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.length").cast("long").alias("length"))


def shingle_sets(jobs: DataFrame) -> DataFrame:
    """Distinct 3-word shingles of each job's lower-cased description.

    The words are computed once as a column before the shingles are cut:
    referenced inside the ``transform`` lambda, the split would run again for
    every shingle, quadratic in the description's length.
    """
    words = F.col("_words")
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.array_join(F.slice(words, i + 1, 3), " "))
    sh = F.when(n == 0, F.array().cast("array<string>")).when(n < 3, F.array(F.array_join(words, " "))).otherwise(runs)
    split = jobs.select("job_id", F.filter(F.split(F.lower("description"), r"\s+"), lambda w: w != "").alias("_words"))
    # A description without words has no shingles; dropping it on the words
    # keeps the filter from cutting the shingles a second time.
    return split.where(n > 0).select("job_id", F.sort_array(F.array_distinct(sh)).alias("shingles"))


def near_duplicate_postings(
    stored_job: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5
) -> DataFrame:
    """Pairs of jobs whose description shingle sets have Jaccard >= threshold.

    Identical shingle sets are grouped first, so MinHash banding runs once per
    distinct set; candidate set pairs from shared band buckets are verified
    with the exact Jaccard index before members are paired.
    """
    jobs = current_jobs(stored_job, "job_id", "description")
    sets = shingle_sets(jobs).withColumn("set_key", F.sha2(F.array_join("shingles", "\u0001"), 256))
    reps = sets.groupBy("set_key").agg(F.first("shingles").alias("shingles"))
    k = bands * rows
    sig = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.array_min(F.transform("shingles", lambda s: F.xxhash64(s, i))),
    )
    signed = reps.select("set_key", "shingles", sig.alias("sig"))
    buckets = signed.select(
        "set_key",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    cand = (
        buckets.alias("a")
        .join(buckets.alias("b"), ["band", "bucket"])
        .where(F.col("a.set_key") < F.col("b.set_key"))
        .select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb"))
        .distinct()
    )
    sh = signed.select("set_key", "shingles")
    scored = (
        cand.join(sh.withColumnRenamed("set_key", "ka").withColumnRenamed("shingles", "sa"), "ka")
        .join(sh.withColumnRenamed("set_key", "kb").withColumnRenamed("shingles", "sb"), "kb")
        .select(
            "ka",
            "kb",
            (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    same = sets.select("set_key", F.col("set_key").alias("kb"), F.lit(1.0).alias("similarity")).withColumnRenamed("set_key", "ka").distinct()
    set_pairs = scored.unionByName(same)
    members = sets.select("set_key", "job_id")
    pairs = (
        set_pairs.join(members.withColumnRenamed("set_key", "ka").withColumnRenamed("job_id", "ja"), "ka")
        .join(members.withColumnRenamed("set_key", "kb").withColumnRenamed("job_id", "jb"), "kb")
        .where(F.col("ja") != F.col("jb"))
        .select(
            F.least("ja", "jb").alias("job_id_a"),
            F.greatest("ja", "jb").alias("job_id_b"),
            F.col("similarity").cast("double"),
        )
    )
    return pairs.dropDuplicates(["job_id_a", "job_id_b"])



def repost_chains(stored_job: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Openings posted again under a new id after the earlier posting closed.

    A job is a repost of an earlier one when their descriptions are near
    duplicates (the pairs of ``near_duplicate_postings``), their titles are
    equal after trimming and lowercasing, and it was posted after the earlier
    one's closing date.  See ``repost_links`` for the chain each repost joins.
    """
    return repost_links(current_jobs(stored_job, "job_id", "title", "posting_date", "closing_date"), near_duplicate_postings(stored_job, threshold))


def repost_links(jobs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each repost's predecessor and the first posting of its chain.

    ``jobs`` has job_id, title, posting_date and closing_date; ``pairs`` has
    job_id_a, job_id_b and similarity in either orientation.  Among the
    earlier jobs a repost qualifies for, its predecessor is the one that
    closed last (then the more similar, then the greater id), picked with a
    map-side ``max_by`` so a description shared by many jobs never sends
    its candidates to one task as a list.  A chain that runs into a cycle
    (possible only when dates run backwards) has no first job.
    """
    j = jobs.select("job_id", F.lower(F.trim("title")).alias("t"), "posting_date", "closing_date")
    both = pairs.select(F.col("job_id_a").alias("x"), F.col("job_id_b").alias("y"), "similarity").unionByName(
        pairs.select(F.col("job_id_b").alias("x"), F.col("job_id_a").alias("y"), "similarity")
    )
    earlier = j.select(F.col("job_id").alias("x"), F.col("t").alias("tx"), F.col("closing_date").alias("x_closed"))
    later = j.select(F.col("job_id").alias("y"), F.col("t").alias("ty"), F.col("posting_date").alias("y_posted"))
    edges = (
        both.join(earlier, "x")
        .join(later, "y")
        .where((F.col("tx") == F.col("ty")) & (F.col("y_posted") > F.col("x_closed")))
    )
    pred = edges.groupBy("y").agg(
        F.max_by(F.struct("x", "similarity", "x_closed", "y_posted"), F.struct("x_closed", "similarity", "x")).alias("p")
    )
    links = pred.select(
        F.col("y").alias("job_id"),
        F.col("p.x").alias("reposted_from"),
        F.col("p.similarity").alias("similarity"),
        F.datediff("p.y_posted", "p.x_closed").alias("gap_days"),
    ).checkpoint()
    roots = chain_ends(links.select(F.col("job_id").alias("node"), F.col("reposted_from").alias("next"))).select(
        F.col("node").alias("job_id"), F.col("end").alias("first_job_id"), F.when(F.col("end").isNotNull(), F.col("hops")).alias("hops")
    )
    return links.join(roots, "job_id").select(
        "job_id", "reposted_from", "first_job_id", F.col("hops").cast("int").alias("hops"), "similarity", "gap_days"
    )

def industry_suggestion(
    stored_job: DataFrame, job_link: DataFrame, dimension_label: DataFrame, suspect_id: int = 1
) -> DataFrame:
    """Suggest an industry for jobs filed under a suspect id, learned from titles.

    Labelled jobs have exactly one industry link to an existing label other
    than the suspect id; those whose key ends in 0 or 5 are held out to
    measure accuracy, the rest train the model.  Suspects are the jobs
    linked to the suspect id.  The model is Complement Naive Bayes over
    binary title words and word pairs: it copes with the skewed class sizes,
    and titles carry the signal (description words did not help on held-out
    jobs).  score is the suggested class's probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
    from pyspark.ml.functions import vector_to_array

    from postingflow.operators.repair import jobs_by_industry

    jobs = current_jobs(stored_job, "job_id", "title")
    links = job_link.where("dimension = 'industry'").select("job_id", "label_id").distinct()
    per_job = links.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), F.first("label_id").alias("actual_id"))
    existing = bounded_broadcast(labels_of(dimension_label, "industry").select(F.col("label_id").alias("actual_id")))
    labelled = (
        jobs.join(per_job.where("n = 1").join(existing, "actual_id", "left_semi"), "job_id")
        .where(F.col("actual_id") != F.lit(suspect_id))
        .withColumn("holdout", F.col("job_key").rlike("[05]$"))
    )
    suspect_ids = jobs_by_industry(stored_job, job_link, dimension_label, suspect_id).select("job_id").distinct()
    suspects = (
        stored_job.join(suspect_ids, "job_id", "left_semi")
        .groupBy("job_id")
        .agg(F.max_by("title", F.struct("last_updated", "url")).alias("title"))
    )
    text = F.coalesce(F.col("title"), F.lit(""))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label_str", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\w]+"),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS tokens FROM __THIS__"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16, binary=True),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="complement"),
        ]
    )
    train = labelled.where(~F.col("holdout")).select(
        text.alias("text"), F.col("actual_id").cast("string").alias("label_str")
    )
    model = pipeline.fit(train)
    classes = model.stages[0].labelsArray[0]
    lookup = F.array(*[F.lit(int(c)) for c in classes])
    rows = labelled.where("holdout").select("job_id", F.lit(True).alias("holdout"), "actual_id", "title").unionByName(
        suspects.select("job_id", F.lit(False).alias("holdout"), F.lit(None).cast("long").alias("actual_id"), "title")
    )
    scored = model.transform(rows.withColumn("text", text).withColumn("label_str", F.lit(classes[0])))
    return scored.select(
        "job_id",
        "holdout",
        F.col("actual_id").cast("long"),
        F.element_at(lookup, F.col("prediction").cast("int") + 1).cast("long").alias("suggested_id"),
        F.array_max(vector_to_array("probability")).cast("double").alias("score"),
    )


def crawl_run_summary(crawl_runs: DataFrame, listing_pages: DataFrame, windows: DataFrame) -> DataFrame:
    """Captures, failures, windowed captures, cards and distinct URLs per run."""
    from postingflow.operators.frontier import pages_in_window

    caps = listing_pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("captures"), F.count(F.when(F.col("html").isNull(), 1)).alias("failed")
    )
    kept = pages_in_window(listing_pages, windows)
    captures = kept.withColumn("html", F.sha2("html", 256)).distinct()
    in_win = captures.groupBy("run_id").agg(F.count(F.lit(1)).alias("in_window"))
    cards = E.distinct_cards(kept)
    card_stats = cards.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_cards"),
        F.count_distinct(F.when(F.col("reason").isNull(), C.canonical_url("url"))).alias("urls"),
    )
    out = crawl_runs.select("run_id").join(caps, "run_id", "left").join(in_win, "run_id", "left").join(card_stats, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("captures", "failed", "in_window", "cards", "bad_cards", "urls")]
    )
