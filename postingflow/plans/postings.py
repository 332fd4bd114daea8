"""Upkeep of stored postings as a whole: archiving closed ones, and bringing labels up to date.

The store is kept by job: jobs, their links and the archive lie in hash buckets
of the job key.  A batch writes only the jobs that it touches, and takes effect
in all tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.operators import extract as E
from postingflow.operators import quality as Q
from postingflow.operators.analytics import current_jobs
from postingflow.operators.frontier import latest_details
from postingflow.operators.merge import label_ids
from postingflow.operators.ordering import numbered
from postingflow.operators.records import EXPORT_COLUMNS, posting_export
from postingflow.plans import ingest as I
from postingflow.plans.changes import ChangeStore, Table


def by_job(schema: StructType, *key: str) -> Table:
    return Table(StructType([*schema.fields, StructField("job_key", StringType())]), ("job_key",), key=("job_key", *key))


TABLES = {
    "archive": by_job(schemas.ARCHIVED_POSTING),
    "stored_job": by_job(schemas.JOB),
    "job_link": by_job(schemas.JOB_LINK, "dimension"),
    **{name: table for name, table in I.store_tables().items() if name in ("dimension_label", "last_label_id")},
}


def open_postings(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> ChangeStore:
    """The store under ``path``; a new one takes over ``stored_job``, ``dimension_label``, ``job_link`` and ``archived_posting``."""
    store = ChangeStore(spark, path, TABLES)
    if "start" in store.batches:
        return store
    labels, links = tables["dimension_label"], tables["job_link"]
    keyed = {name: tables[name].withColumn("job_key", C.job_key("job_id")) for name in ("stored_job", "job_link")}
    used = labels.select("dimension", "label_id").unionByName(links.select("dimension", "label_id"))
    first = {**keyed, "dimension_label": labels, "last_label_id": I.last_label_ids(used)}
    if "archived_posting" in tables:
        first["archive"] = current_jobs(tables["archived_posting"], *EXPORT_COLUMNS)
    store.commit("start", first)
    return store


def archive_closed(store: ChangeStore, closed_before: str, batch: str, after_write=None) -> bool:
    """Move jobs whose current closing date is before a date into the archive, with their label texts.

    Of a moved job that was archived before, the record updated last is kept
    whole; the moved one if both are equally old.  False if the batch was
    committed before.
    """
    if batch in store.batches:
        return False
    jobs = store.read("stored_job")
    closed = current_jobs(jobs, "closing_date").where(F.col("closing_date") < F.lit(closed_before).cast("date")).select("job_key").checkpoint()
    jobs, links = jobs.join(closed, "job_key", "left_semi"), store.read("job_link", of=closed)
    moved = posting_export(jobs, store.read("dimension_label"), links).withColumn("job_key", C.job_key("job_id"))
    records = moved.withColumn("moved", F.lit(True)).unionByName(store.read("archive", of=closed).withColumn("moved", F.lit(False)))
    newest = F.max_by(F.struct(*EXPORT_COLUMNS), F.struct("last_updated", "moved"))
    return store.commit(
        batch,
        {"archive": records.groupBy("job_key").agg(newest.alias("r")).select("job_key", "r.*"),
         "stored_job": jobs.where("false"), "job_link": links.where("false")},
        gone={"stored_job": closed, "job_link": links},
        after_write=after_write,
    )


def shown_labels(jobs: DataFrame, detail_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """``job_key``, ``job_id``, ``dimension`` and ``labels`` as the last captures of each job's URL show them.

    Locations come from the last readable card, the rest from the latest page,
    if it could be stored.  What was not captured so has no row.
    """
    pages = latest_details(detail_pages, jobs).select("url", "fetched_at", "html")
    fields = Q.storable_gate(E.detail_fields(pages, with_text=False)).where("storable")
    lists = {"job_category": F.col("categories"), "employment_type": F.col("emp_types"),
             "industry": F.array("industry"), "job_level": F.array("job_level")}
    on_page = fields.select("url", F.explode(F.array(*[
        F.struct(F.lit(dimension).alias("dimension"), labels.alias("labels")) for dimension, labels in lists.items()
    ])).alias("s")).select("url", "s.*")
    cards = E.distinct_cards(listing_pages).where("reason is null")
    on_card = cards.groupBy("url").agg(F.max_by("locations", F.struct("fetched_at", "page_no", "position", "locations")).alias("labels"))
    shown = on_page.unionByName(on_card.select("url", F.lit("location").alias("dimension"), "labels"))
    return jobs.select("job_key", "job_id", "url").join(shown, "url").drop("url")


def refresh_links(store: ChangeStore, detail_pages: DataFrame, listing_pages: DataFrame, batch: str, after_write=None) -> bool:
    """Replace the links of stored jobs by the labels that their last captures show.

    Labels are equal if only case, accents and trailing spaces differ; one that
    the store lacks is added in its smallest spelling, under an id that no label
    or link of its dimension has had.  False if the batch was committed before.
    """
    if batch in store.batches:
        return False
    shown = shown_labels(current_jobs(store.read("stored_job"), "job_id", "url"), detail_pages, listing_pages).checkpoint()
    texts = shown.select("job_key", "job_id", "dimension", F.explode("labels").alias("label")).where("label is not null")
    texts, labels = texts.withColumn("k", C.collated("label")), store.read("dimension_label")
    unknown = texts.groupBy("dimension", "k").agg(F.min("label").alias("label")).join(label_ids(labels), ["dimension", "k"], "left_anti")
    added = numbered(unknown.select("dimension", "label"), ["dimension", "label"]).join(store.read("last_label_id"), "dimension", "left").select(
        "dimension", (F.coalesce("last_id", F.lit(0)) + F.col("number")).cast("long").alias("label_id"), "label"
    ).checkpoint()
    links = texts.join(label_ids(labels.unionByName(added)), ["dimension", "k"]).select("job_key", "job_id", "dimension", "label_id").distinct()
    return store.commit(
        batch, {"dimension_label": added, "last_label_id": I.last_label_ids(added), "job_link": links},
        gone={"job_link": shown}, after_write=after_write,
    )
