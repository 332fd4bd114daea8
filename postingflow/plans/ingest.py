"""The ingest job: captured pages to the job table, dimensions, links, rejects.

    listing pages -> cards -> window, hosts, URL dedup, known ids -> + latest detail
    -> fields -> gate -> job upsert, new labels, links of new jobs; rejects aside

``plan_ingest`` returns every stage as a lazy DataFrame; ``write_ingest``
persists the parsed postings once (so the HTML is parsed once however many
tables are written) and writes all twelve outputs of a batch into a new
folder, committing it with a marker written last.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postingflow.plans.changes import ChangeStore, Table
from postingflow.plans.store import read_if_there
from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.operators import extract as E
from postingflow.operators import frontier as FR
from postingflow.operators import merge as M
from postingflow.operators import quality as Q
from postingflow.sources import tables as T

DOMAIN = "jobs.example.com"


@dataclass
class Ingest:
    cards: DataFrame  # listing_cards of all distinct captures with html
    good_cards: DataFrame  # cards that survive window, hosts, dedup, known ids, filters
    pending: DataFrame  # good cards without a detail capture yet
    postings: DataFrame  # good cards joined to their detail fields, gated
    storable: DataFrame
    new_rows: DataFrame  # typed job rows of storable postings
    updated: DataFrame  # one row for each job_key of new_rows, as stored afterwards
    job: DataFrame
    labels: DataFrame
    new_labels: DataFrame
    dimension_label: DataFrame
    new_links: DataFrame
    job_link: DataFrame
    rejects: DataFrame
    extra: dict = field(default_factory=dict)


@dataclass
class Parsed:
    """Captures already parsed, for callers that parse as pages arrive.

    cards: listing_cards of every distinct listing capture with html.
    listing_rejects: rejects of listing captures without html.
    totals: reported total per run (total_pages columns).
    fields: detail_fields (with text) of every distinct detail capture with
    html, plus ``tie_html``, the page itself, which orders captures of one URL
    taken at the same time.
    """

    cards: DataFrame
    listing_rejects: DataFrame
    totals: DataFrame
    fields: DataFrame


def latest_parsed_details(fields: DataFrame, urls: DataFrame) -> DataFrame:
    """Fields of the latest capture per wanted URL, from parsed captures."""
    cols = [c for c in fields.columns if c not in ("url", "tie_html")]

    def latest(f):
        return (
            f.groupBy("url")
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "tie_html")).alias("d"))
            .select("url", "d.*")
        )

    return FR.for_wanted_urls(fields, urls, latest)


def card_rejects(cards: DataFrame) -> DataFrame:
    return cards.where(F.col("reason").isNotNull()).select(
        "url",
        F.col("listing_job_id").alias("job_id"),
        F.lit("card").alias("stage"),
        "reason",
        "field",
    )


def posting_rejects(postings: DataFrame) -> DataFrame:
    return postings.where(~F.col("storable")).select(
        "url", "job_id", F.lit("posting").alias("stage"), "reason", "field"
    )


@dataclass
class Cards:
    all: DataFrame  # listing_cards of all distinct captures with html
    wanted: DataFrame  # cards that survive window, hosts, filters, dedup, known ids
    listing_rejects: DataFrame
    totals: DataFrame
    windows: DataFrame


def select_cards(
    tables: dict[str, DataFrame],
    base_url: str = E.BASE_URL,
    domain: str = DOMAIN,
    skip_known: bool = True,
    card_filters=(),
    stage_parsed: bool = True,
    parsed: Parsed | None = None,
) -> Cards:
    """The part of an ingest that reads listing pages only (see ``plan_ingest``)."""
    if parsed is None:
        listing = tables["listing_pages"]
        _, listing_rejects = T.listing_page_scan(listing)
        totals = E.total_pages(listing)
        cards = E.distinct_cards(listing, base_url)
        if stage_parsed:
            cards = cards.checkpoint()
    else:
        listing_rejects, totals, cards = parsed.listing_rejects, parsed.totals, parsed.cards
    windows = FR.run_windows(tables["crawl_runs"], totals)
    if stage_parsed:
        windows = windows.checkpoint()
    in_window = (
        cards.join(windows.select("run_id", "window_start", "window_end"), "run_id")
        .where(FR.in_window())
        .drop("window_start", "window_end")
    )
    ok = in_window.where(F.col("reason").isNull())
    ok = FR.allowed_hosts(ok, domain).drop("host")
    for f in card_filters:
        ok = ok.transform(f)
    ok = FR.dedup_cards(ok)
    if skip_known:
        ok = FR.skip_known_jobs(ok, tables["stored_job"])
    if stage_parsed:
        ok = ok.checkpoint()
    return Cards(cards, ok, listing_rejects, totals, windows)


def plan_ingest(
    tables: dict[str, DataFrame],
    as_of,
    base_url: str = E.BASE_URL,
    domain: str = DOMAIN,
    skip_known: bool = True,
    card_filters=(),
    posting_stages=(),
    stage_parsed: bool = True,
    parsed: Parsed | None = None,
) -> Ingest:
    """All stages of one ingest batch over the given tables, lazily.

    With ``stage_parsed`` (the default) the parsed cards, the cards that pass
    all card filters and the postings are checkpointed into the shared
    checkpoint folder (``spark.checkpoint.dir``): the cards feed the window,
    the URL dedup, the known-id check and the choice of detail pages, and
    the postings feed the job, label and link tables, so without staging each
    of those uses would parse the pages again.  Lost executors then recompute
    from the staged rows, not from the pages.

    ``card_filters`` are DataFrame-to-DataFrame functions applied to cards
    of all pages, before a URL's repeats are dropped and before any detail
    page is joined or parsed; ``posting_stages`` are applied in order to the
    joined postings before the gate.

    With ``parsed`` the pages were parsed already (as they arrived) and the
    capture tables are not read; everything else is the same plan.
    """
    stored_job = tables["stored_job"]
    picked = select_cards(tables, base_url, domain, skip_known, card_filters, stage_parsed, parsed)
    cards, ok = picked.all, picked.wanted

    if parsed is None:
        details = FR.latest_details(tables["detail_pages"], ok.select("url"))
        fields = E.detail_fields(details.select("url", "fetched_at", "html"))
        captured = tables["detail_pages"]
    else:
        fields = latest_parsed_details(parsed.fields, ok.select("url"))
        captured = parsed.fields.select("url", F.col("tie_html").alias("html"))
    joined = FR.card_detail_join(ok.drop("reason", "field"), fields)
    for stage in posting_stages:
        joined = joined.transform(stage)
    postings = Q.storable_gate(joined)
    if stage_parsed:
        postings = postings.checkpoint()
    storable = postings.where("storable")
    pending = FR.pending_cards(ok, captured)

    new_rows = Q.job_projection(storable, as_of)
    updated = M.updated_jobs(stored_job, new_rows)
    labels = M.distinct_labels(storable)
    new_labels = M.new_labels(tables["dimension_label"], labels, tables.get("last_label_id"))
    dims = tables["dimension_label"].unionByName(new_labels)
    firsts = M.new_job_postings(storable, stored_job)
    links = M.new_links(firsts, dims, tables["job_link"])
    job_link = tables["job_link"].unionByName(links)

    rejects = picked.listing_rejects.unionByName(card_rejects(cards)).unionByName(posting_rejects(postings))
    return Ingest(
        cards=cards,
        good_cards=ok,
        pending=pending,
        postings=postings,
        storable=storable,
        new_rows=new_rows,
        updated=updated,
        job=M.with_updates(stored_job, updated),
        labels=labels,
        new_labels=new_labels,
        dimension_label=dims,
        new_links=links,
        job_link=job_link,
        rejects=rejects,
        extra={"totals": picked.totals, "windows": picked.windows, "fields": fields},
    )


# --- a store that takes changes -----------------------------------------------

JOB_BUCKETS = 16


def store_tables(buckets: int = JOB_BUCKETS) -> dict[str, Table]:
    """The store's tables: jobs in hash buckets of their key, labels and links by dimension."""
    keyed = StructType([*schemas.JOB.fields, StructField("job_key", StringType())])
    last_id = StructType([StructField("dimension", StringType()), StructField("last_id", LongType())])
    return {
        "stored_job": Table(keyed, ("job_key",), buckets, key=("job_key",), layers=1),
        "dimension_label": Table(schemas.DIMENSION_LABEL, ("dimension",), 0),
        "last_label_id": Table(last_id, ("dimension",), 1, key=("dimension",)),
        "job_link": Table(schemas.JOB_LINK, ("dimension",), 0),
        "rejects": Table(schemas.REJECTS, ("stage",), 0),
    }


def last_label_ids(labels: DataFrame) -> DataFrame:
    return labels.groupBy("dimension").agg(F.max("label_id").alias("last_id"))


def open_store(spark: SparkSession, path: str, tables: dict[str, DataFrame], buckets: int = JOB_BUCKETS) -> ChangeStore:
    """The store under ``path``; a new one starts with the given job table, labels and links."""
    store = ChangeStore(spark, path, store_tables(buckets))
    first = {name: tables[name] for name in ("stored_job", "dimension_label", "job_link") if name in tables}
    if "stored_job" in first:
        first["stored_job"] = first["stored_job"].withColumn("job_key", C.job_key("job_id"))
    if "dimension_label" in first:
        first["last_label_id"] = last_label_ids(first["dimension_label"])
    store.commit("start", first)
    return store


def commit_ingest(store: ChangeStore, result: Ingest, batch: str, names: tuple[str, ...] | None = None) -> bool:
    """Store what an ingest changed, in one commit: its job rows, new labels, new links and rejects.

    ``names`` limits this to some of the tables.  Repeating a committed batch
    adds nothing.
    """
    if batch in store.batches:
        return False
    labels = result.new_labels.checkpoint() if names is None or "dimension_label" in names else result.new_labels
    changes = {
        "stored_job": result.updated, "dimension_label": labels, "last_label_id": last_label_ids(labels),
        "job_link": result.new_links, "rejects": result.rejects,
    }
    return store.commit(batch, {n: changes[n] for n in names or changes})


# --- whole tables per batch ------------------------------------------------------

OUTPUT_TABLES = (
    "job",
    "job_category",
    "employment_type",
    "industry",
    "location",
    "job_level",
    "assoc_job_job_category",
    "assoc_job_employment_type",
    "assoc_job_industry",
    "assoc_job_location",
    "assoc_job_job_level",
    "rejects",
)
# Parents before links, so a reader never sees a link whose parent is absent.
LINK_TABLE = {d: f"assoc_job_{d}" for d in schemas.DIMENSION_NAMES}


def output_frames(result: Ingest, materialize: bool = False) -> dict[str, DataFrame]:
    """The twelve output tables of a batch, parents before links.

    With ``materialize`` the upserted dimension and link tables are
    checkpointed once, so the ten per-dimension tables are cheap filters of
    staged rows instead of ten runs of the upsert.
    """
    dims, links = result.dimension_label, result.job_link
    if materialize:
        dims, links = dims.checkpoint(), links.checkpoint()
    out = {"job": result.job}
    for dim, id_col, _ in schemas.DIMENSIONS:
        out[dim] = dims.where(F.col("dimension") == dim).select(F.col("label_id").alias(id_col), "label")
    for dim, id_col, _ in schemas.DIMENSIONS:
        out[LINK_TABLE[dim]] = M.link_table(links, dim)
    out["rejects"] = result.rejects
    return out


def committed(spark: SparkSession, batch_dir: str) -> bool:
    """Whether a batch folder carries its commit marker."""
    marker = read_if_there(spark, f"{batch_dir}/commit_marker", "batch_id string")
    return marker is not None and not marker.isEmpty()


def write_batch(spark: SparkSession, frames: dict[str, DataFrame], batch_dir: str, batch_id) -> bool:
    """Write all frames of one batch, then the marker; skip a committed batch.

    Each table is written with overwrite into the batch's own folder, so a
    batch replayed after a failure between two writes rewrites the same
    files instead of adding rows.  Returns False when the batch was already
    committed.
    """
    if committed(spark, batch_dir):
        return False
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{batch_dir}/{name}")
    spark.createDataFrame([(str(batch_id),)], "batch_id string").write.mode("overwrite").parquet(
        f"{batch_dir}/commit_marker"
    )
    return True


def write_ingest(spark: SparkSession, result: Ingest, out_dir: str, batch_id) -> bool:
    """Persist one ingest batch: all eleven tables and rejects, committed last.

    Build ``result`` with ``stage_parsed=True`` so the twelve writes share
    one parse of the HTML.
    """
    batch_dir = f"{out_dir}/batch={batch_id}"
    if committed(spark, batch_dir):
        return False
    return write_batch(spark, output_frames(result, materialize=True), batch_dir, batch_id)


def write_rekey(spark: SparkSession, dimension_label: DataFrame, job_link: DataFrame, out_dir: str, batch_id) -> bool:
    """Persist re-keyed labels together with their links, committed last, so that no link is left dangling."""
    return write_batch(spark, {"dimension_label": dimension_label, "job_link": job_link}, f"{out_dir}/batch={batch_id}", batch_id)


def read_committed(spark: SparkSession, out_dir: str, name: str, schema=None) -> DataFrame:
    """A table from the newest committed batch folder under ``out_dir``."""
    markers = spark.read.parquet(f"{out_dir}/batch=*/commit_marker").select(
        F.input_file_name().alias("f"), "batch_id"
    )
    last = markers.agg(F.max_by("batch_id", F.struct(F.col("batch_id").try_cast("long"), "batch_id"))).first()[0]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{out_dir}/batch={last}/{name}")
