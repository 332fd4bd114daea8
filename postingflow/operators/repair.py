"""Lookups and the industry-link repair.

The repair finds jobs filed under a suspect industry id, reads the industry
again from each job's latest captured page and moves the link to the
industry that page shows, creating the label when it does not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postingflow.functions import columns as C
from postingflow.operators import extract as E
from postingflow.operators.frontier import latest_details
from postingflow.operators.merge import bounded_broadcast


def industry_labels(dimension_label: DataFrame) -> DataFrame:
    return dimension_label.where(F.col("dimension") == "industry").select("label_id", "label")


def jobs_by_industry(
    stored_job: DataFrame, job_link: DataFrame, dimension_label: DataFrame, industry_id: int = 1
) -> DataFrame:
    """Stored jobs linked to one industry id, with URL and the stored label.

    An inner join, so stored or link repeats give repeated rows.  The one
    label row is broadcast (its size is checked first), so the single hot
    link key never has to be shuffled against it.
    """
    links = job_link.where((F.col("dimension") == "industry") & (F.col("label_id") == F.lit(industry_id)))
    label = industry_labels(dimension_label).where(F.col("label_id") == F.lit(industry_id))
    return (
        stored_job.select("job_id", "url")
        .join(links.select("job_id", "label_id"), "job_id")
        .join(bounded_broadcast(label, 10_000), "label_id")
        .select(
            "job_id",
            "url",
            F.lit(industry_id).cast("long").alias("old_industry_id"),
            F.col("label").alias("old_desc"),
        )
    )


def industry_count(dimension_label: DataFrame) -> DataFrame:
    """Size of the industry dimension (labels equal under collation count apart)."""
    return dimension_label.where(F.col("dimension") == "industry").agg(F.count(F.lit(1)).alias("n"))


def keyed_lookup(table: DataFrame, conditions: dict, column: str = "label_id") -> DataFrame:
    """Smallest ``column`` among rows matching all exact equalities; no row if none."""
    df = table
    for k, v in conditions.items():
        df = df.where(F.col(k) == F.lit(v))
    return df.agg(F.min(column).alias(column)).where(F.col(column).isNotNull())


def exists_flag(job_link: DataFrame, stored_job: DataFrame) -> DataFrame:
    """For each job id named by a link, whether the job table holds it exactly."""
    stored = stored_job.select("job_id").distinct().withColumn("hit", F.lit(True))
    return (
        job_link.select("job_id")
        .distinct()
        .join(stored, "job_id", "left")
        .select("job_id", F.coalesce("hit", F.lit(False)).alias("exists"))
    )


def label_lookup(values: DataFrame, dimension_label: DataFrame, column: str = "industry") -> DataFrame:
    """Resolve industry texts to the smallest equal industry id and its label."""
    ids = industry_labels(dimension_label).groupBy(C.collated("label").alias("k")).agg(
        F.min_by(F.struct("label_id", "label"), F.col("label_id")).alias("m")
    )
    v = values.select(column).distinct().withColumn("k", C.collated(column))
    return v.join(bounded_broadcast(ids), "k", "left").select(
        column, F.col("m.label_id").alias("label_id"), F.col("m.label").alias("stored_label")
    )


def industry_reextract(
    stored_job: DataFrame,
    job_link: DataFrame,
    dimension_label: DataFrame,
    detail_pages: DataFrame,
    industry_id: int = 1,
    dl_position: int = 3,
) -> DataFrame:
    """Industry read again from the latest capture of each suspect job's URL."""
    suspects = jobs_by_industry(stored_job, job_link, dimension_label, industry_id).select("job_id", "url").distinct()
    pages = latest_details(detail_pages, suspects).select("url", "fetched_at", "html")
    found = E.industry_text(pages, dl_position)
    return suspects.join(found, "url", "left").select("job_id", "url", "fetched_at", "industry")


def repair_plan(
    stored_job: DataFrame,
    job_link: DataFrame,
    dimension_label: DataFrame,
    detail_pages: DataFrame,
    industry_id: int = 1,
    dl_position: int = 3,
    last_id: int = 0,
) -> DataFrame:
    """Per suspect job: the old id and the industry it should move to.

    Suspects are distinct (job, target) industry links of stored jobs, when
    the target label exists.  The page is the latest capture with html among
    the job's stored URLs.  A label equal (under the collation) to an
    existing one takes its smallest id and stored spelling; otherwise equal
    new labels share one fresh id above every existing industry id and above
    ``last_id``, the last one ever given.  With no page or no industry on it,
    both new columns are null.
    """
    ind = industry_labels(dimension_label)
    target = ind.where(F.col("label_id") == F.lit(industry_id)).select("label_id").distinct()
    suspects = (
        job_link.where((F.col("dimension") == "industry") & (F.col("label_id") == F.lit(industry_id)))
        .select("job_id", F.col("label_id").alias("old_industry_id"))
        .distinct()
        .join(stored_job.select("job_id").distinct(), "job_id", "left_semi")
        .join(bounded_broadcast(target.withColumnRenamed("label_id", "old_industry_id"), 10_000), "old_industry_id", "left_semi")
    )
    urls = stored_job.select("job_id", "url").distinct().join(suspects.select("job_id"), "job_id", "left_semi")
    pages = latest_details(detail_pages, urls).select("url", "fetched_at", "html")
    found = E.industry_text(pages, dl_position)
    per_job = (
        urls.join(found, "url", "inner")
        .groupBy("job_id")
        .agg(F.max_by(F.struct("industry", "fetched_at"), F.struct("fetched_at", "industry")).alias("p"))
        .select("job_id", F.col("p.industry").alias("page_label"), F.col("p.fetched_at").alias("page_fetched_at"))
    )
    plan = suspects.join(per_job, "job_id", "left").withColumn("k", C.collated("page_label"))
    known = ind.groupBy(C.collated("label").alias("k")).agg(
        F.min_by(F.struct("label_id", "label"), F.col("label_id")).alias("m")
    )
    plan = plan.join(bounded_broadcast(known), "k", "left")
    fresh = (
        plan.where(F.col("page_label").isNotNull() & F.col("m").isNull())
        .groupBy("k")
        .agg(F.min_by("page_label", F.struct("page_fetched_at", "page_label")).alias("fresh_label"),
             F.min("page_fetched_at").alias("first_at"))
    )
    # One scalar: the largest industry id, above which fresh ids start.
    max_id = max(ind.agg(F.max("label_id")).first()[0] or 0, last_id)
    fresh = fresh.select(
        "k",
        "fresh_label",
        (F.lit(max_id) + F.row_number().over(Window.orderBy("first_at", "fresh_label"))).cast("long").alias("fresh_id"),
    )
    plan = plan.join(fresh, "k", "left")
    return plan.select(
        "job_id",
        F.col("old_industry_id").cast("long"),
        F.coalesce(F.col("m.label"), F.col("fresh_label")).alias("new_label"),
        F.coalesce(F.col("m.label_id"), F.col("fresh_id")).cast("long").alias("new_industry_id"),
    )


def apply_repair(plan: DataFrame, job_link: DataFrame, dimension_label: DataFrame):
    """The industry links afterwards, the industry labels to append, and rejects.

    Moved links replace their old pair; a moved pair that already exists is
    merged into it.  Suspects without a usable page keep their old link and
    get a reject row.
    """
    industry = job_link.where(F.col("dimension") == "industry").select("job_id", "dimension", "label_id")
    moves = plan.where(F.col("new_industry_id").isNotNull())
    pair = ["job_id", "label_id"]
    untouched = industry.join(moves.select("job_id", F.col("old_industry_id").alias("label_id")), pair, "left_anti")
    moved = moves.select("job_id", F.lit("industry").alias("dimension"), F.col("new_industry_id").alias("label_id")).distinct()
    links = untouched.select("job_id", "dimension", "label_id").unionByName(moved.join(untouched, pair, "left_anti"))
    new_labels = (
        moves.select(F.lit("industry").alias("dimension"), F.col("new_industry_id").alias("label_id"), F.col("new_label").alias("label"))
        .distinct()
        .join(industry_labels(dimension_label).select("label_id"), "label_id", "left_anti")
    )
    rejects = plan.where(F.col("new_industry_id").isNull()).select(
        F.lit(None).cast("string").alias("url"),
        "job_id",
        F.lit("repair").alias("stage"),
        F.lit("missing_field").alias("reason"),
        F.lit("industry").alias("field"),
    )
    return links, new_labels, rejects
