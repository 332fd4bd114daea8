"""Employers of stored jobs, read again from their captured pages.

The job table does not say who offers a job, but its page does.  The backfill
keeps two tables of its own: employers with their ids, and the employer of each
job.  A later run keeps the ids already given and numbers new employers after
them; the store's other tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.operators import extract as E
from postingflow.operators.analytics import current_jobs
from postingflow.operators.frontier import latest_details
from postingflow.operators.ordering import numbered
from postingflow.plans.changes import ChangeStore, Table

EMPLOYER_DL = 1  # the dl of a detail page that names the company
TABLES = {
    "employer": Table(schemas._schema(("employer_id", LongType()), ("employer", StringType())), ("employer_id",), 16),
    "job_employer": Table(
        schemas._schema(("job_key", StringType()), ("job_id", StringType()), ("employer_id", LongType())), ("job_key",), 16, key=("job_key",)
    ),
}


def shown_employers(stored_job: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Each current job with the employer on the latest page of its URL, and when that page was fetched."""
    jobs = current_jobs(stored_job, "job_id", "url")
    pages = latest_details(detail_pages, jobs).select("url", "fetched_at", "html")
    found = E.industry_text(pages, EMPLOYER_DL).withColumnRenamed("industry", "employer")
    return jobs.select("job_key", "job_id", "url").join(found, "url", "left").drop("url")


def backfill_employers(spark: SparkSession, stored_job: DataFrame, detail_pages: DataFrame, path: str, batch: str) -> DataFrame:
    """Bring the employer tables under ``path`` up to date; each job with its employer.

    Employers are equal if only case, accents and trailing spaces differ.  New
    ones are numbered, and spelled, as the earliest page shows them; of pages
    fetched at one time the smallest spelling counts.  Jobs without a page or
    an employer on it have nulls.
    """
    store = ChangeStore(spark, path, TABLES)
    shown = shown_employers(stored_job, detail_pages).withColumn("k", C.collated("employer")).checkpoint()
    known = store.read("employer")
    firsts = shown.where("employer is not null").groupBy("k").agg(F.min(F.struct("fetched_at", "employer")).alias("first"))
    new = firsts.join(known.select(C.collated("employer").alias("k")), "k", "left_anti").select("first.*")
    last = known.agg(F.max("employer_id")).first()[0] or 0
    added = numbered(new, ["fetched_at", "employer"]).select((F.col("number") + last).alias("employer_id"), "employer").checkpoint()
    ids = known.unionByName(added).select(C.collated("employer").alias("k"), "employer_id")
    store.commit(batch, {"employer": added, "job_employer": shown.join(ids, "k", "left").select("job_key", "job_id", "employer_id")})
    return store.read("job_employer").join(store.read("employer"), "employer_id", "left").select("job_id", "employer_id", "employer")
