"""Whole posting records, and changes that keep jobs, labels and links consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.operators.analytics import current_jobs, labels_of
from postingflow.operators.frontier import bounded_broadcast
from postingflow.operators.merge import label_ids, label_merge_closure

# The label dimensions and the list column that holds each one's texts.
LISTS = {
    "job_category": "job_categories",
    "employment_type": "employment_types",
    "industry": "industries",
    "location": "locations",
    "job_level": "job_levels",
}
EXPORT_COLUMNS = [*schemas.JOB_COLUMNS, *LISTS.values()]


def posting_export(stored_job: DataFrame, dimension_label: DataFrame, job_link: DataFrame) -> DataFrame:
    """One record per posting: its current row and its sorted, distinct label texts per dimension."""
    links = job_link.select(C.job_key("job_id").alias("job_key"), "dimension", "label_id").distinct()
    texts = links.join(bounded_broadcast(labels_of(dimension_label)), ["dimension", "label_id"])
    lists = texts.groupBy("job_key").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("dimension") == dimension, F.col("label")))).alias(name)
        for dimension, name in LISTS.items()
    ])
    none = F.array().cast("array<string>")
    return current_jobs(stored_job, *schemas.JOB_COLUMNS).join(lists, "job_key", "left").select(
        *schemas.JOB_COLUMNS, *[F.coalesce(name, none).alias(name) for name in LISTS.values()]
    )


def merge_labels(dimension_label: DataFrame, job_link: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels and links after moving label ids to the ends of their chains of requests.

    A label that already has the final id stays; else the moved label with
    the smallest old id takes it.  Ids in a cycle do not move.
    """
    moves = bounded_broadcast(
        label_merge_closure(requests)
        .where("final_id is not null and final_id <> old_id")
        .select("dimension", F.col("old_id").alias("label_id"), "final_id")
    )
    target = F.coalesce("final_id", "label_id").alias("label_id")
    labels = (
        dimension_label.join(moves, ["dimension", "label_id"], "left")
        .select("dimension", target, "label", F.struct(F.col("final_id").isNotNull(), "label_id").alias("order"))
        .groupBy("dimension", "label_id")
        .agg(F.min_by("label", "order").alias("label"))
    )
    links = job_link.join(moves, ["dimension", "label_id"], "left").select("job_id", "dimension", target).distinct()
    return labels, links


def labelled_links(job_link: DataFrame, dimension_label: DataFrame) -> DataFrame:
    """Every link with its label, null where the id has none."""
    labels = bounded_broadcast(labels_of(dimension_label))
    return job_link.join(labels, ["dimension", "label_id"], "left").select("job_id", "dimension", "label_id", "label")


def clean_store(
    stored_job: DataFrame, dimension_label: DataFrame, job_link: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Jobs and links with unique keys and no dangling link, and the rows removed for it.

    Removed rows keep all their values, with ``table_name`` and the reason:
    no_job, no_label or repeated_key.  Rows are numbered in the checkpoint
    folder first, so that of equal rows exactly one stays.
    """
    jobs = stored_job.select(
        C.job_key("job_id").alias("job_key"), F.monotonically_increasing_id().alias("row"), *schemas.JOB_COLUMNS
    ).checkpoint()
    current = jobs.groupBy("job_key").agg(
        F.max_by(F.struct("row", "job_id"), F.struct("last_updated", "job_id", "url", "row")).alias("c")
    ).select("job_key", F.col("c.row").alias("row"), F.col("c.job_id").alias("current_id"))
    clean_jobs = jobs.join(current.select("row"), "row", "left_semi")
    repeated_jobs = jobs.join(current.select("row"), "row", "left_anti")

    labels = bounded_broadcast(dimension_label.select("dimension", "label_id", F.lit(True).alias("has_label")).distinct())
    links = (
        job_link.withColumn("job_key", C.job_key("job_id"))
        .join(current.select("job_key", "current_id"), "job_key", "left")
        .join(labels, ["dimension", "label_id"], "left")
        .select("job_id", "dimension", "label_id", "current_id", F.monotonically_increasing_id().alias("row"),
                F.when(F.col("current_id").isNull(), "no_job").when(F.col("has_label").isNull(), "no_label").alias("reason"))
        .checkpoint()
    )
    sound = links.where("reason is null")
    clean_links = sound.groupBy(F.col("current_id").alias("job_id"), "dimension", "label_id").agg(F.min("row").alias("row"))
    repeated_links = sound.join(clean_links.select("row"), "row", "left_anti").withColumn("reason", F.lit("repeated_key"))

    values = ["job_id", "dimension", "label_id", "reason"]
    removed_links = links.where("reason is not null").select(*values).unionByName(repeated_links.select(*values))
    quarantine = (
        repeated_jobs.select(*schemas.JOB_COLUMNS, F.lit("repeated_key").alias("reason"))
        .withColumn("table_name", F.lit("stored_job"))
        .unionByName(removed_links.withColumn("table_name", F.lit("job_link")), allowMissingColumns=True)
    )
    return clean_jobs.select(*schemas.JOB_COLUMNS), clean_links.select("job_id", "dimension", "label_id"), quarantine


def restore_archive(
    archived: DataFrame, stored_job: DataFrame, dimension_label: DataFrame, job_link: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Jobs, labels and links after merging postings exported from another store.

    Unknown jobs are inserted with their labels.  Known jobs keep their id
    and links, and take the other columns if the archived row is newer.
    Equal labels (case, accents and trailing spaces aside) share an id; new
    ones get ids that neither a label nor a link of their dimension has used.
    """
    archive = current_jobs(archived, *EXPORT_COLUMNS)
    known = current_jobs(stored_job, "job_id", "last_updated").select(
        "job_key", F.col("job_id").alias("stored_id"), F.col("last_updated").alias("stored_at")
    )
    sided = archive.join(known, "job_key", "left").checkpoint()
    inserted = sided.where("stored_id is null")
    renewed = sided.where("last_updated > stored_at").withColumn("job_id", F.col("stored_id"))
    stored = stored_job.withColumn("job_key", C.job_key("job_id"))
    jobs = (
        stored.join(renewed.select("job_key"), "job_key", "left_anti").select(*schemas.JOB_COLUMNS)
        .unionByName(renewed.select(*schemas.JOB_COLUMNS))
        .unionByName(inserted.select(*schemas.JOB_COLUMNS))
    )

    none = F.array().cast("array<struct<dimension:string,label:string>>")

    def named(dimension, column):
        pairs = F.transform(column, lambda x: F.struct(F.lit(dimension).alias("dimension"), x.alias("label")))
        return F.coalesce(pairs, none)

    texts = (
        inserted.select("job_id", F.explode(F.concat(*[named(*pair) for pair in LISTS.items()])).alias("t"))
        .select("job_id", "t.*").where("label is not null").withColumn("k", C.collated("label"))
    )
    used = dimension_label.select("dimension", "label_id").unionByName(job_link.select("dimension", "label_id"))
    last = used.groupBy("dimension").agg(F.max("label_id").alias("last_id"))
    unknown = texts.groupBy("dimension", "k").agg(F.min("label").alias("label")).join(
        label_ids(dimension_label), ["dimension", "k"], "left_anti"
    )
    number = F.row_number().over(Window.partitionBy("dimension").orderBy("label"))
    labels = dimension_label.unionByName(
        unknown.join(last, "dimension", "left").select(
            "dimension", (F.coalesce("last_id", F.lit(0)) + number).cast("long").alias("label_id"), "label"
        )
    ).checkpoint()
    links = texts.join(label_ids(labels), ["dimension", "k"]).select("job_id", "dimension", "label_id").distinct()
    # Links that the store held under the id of a job it did not have are not the inserted job's.
    held = job_link.withColumn("job_key", C.job_key("job_id")).join(inserted.select("job_key"), "job_key", "left_anti")
    return jobs, labels, held.select("job_id", "dimension", "label_id").unionByName(links)


def industry_terms(
    stored_job: DataFrame, dimension_label: DataFrame, job_link: DataFrame, top: int = 20
) -> DataFrame:
    """The words whose share among an industry's jobs most exceeds their share among all other jobs.

    Words count once per job.  Within an industry both shares have fixed
    denominators, so scores are compared exactly, as whole numbers.
    """
    industries = job_link.where("dimension = 'industry'")
    jobs = posting_export(stored_job, dimension_label, industries).select("description", "requirements", "industries")
    text = F.concat_ws(" ", "description", "requirements")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), F.lower))
    # Jobs are counted per word and set of industries once; all other counts are sums of these.
    counts = jobs.select("industries", F.explode(words).alias("word")).groupBy("industries", "word").count().checkpoint()
    sizes = jobs.groupBy("industries").count().checkpoint()
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    members = sizes.select(F.explode("industries").alias("industry"), "count").groupBy("industry").agg(F.sum("count").alias("members"))
    everywhere = counts.groupBy("word").agg(F.sum("count").alias("everywhere"))
    found = counts.select(F.explode("industries").alias("industry"), "word", "count").groupBy("industry", "word").agg(F.sum("count").alias("jobs"))

    others = F.lit(total) - F.col("members")
    elsewhere = F.col("everywhere") - F.col("jobs")
    whole = "decimal(18,0)"
    scored = found.join(everywhere, "word").join(bounded_broadcast(members), "industry").select(
        "industry", "word", "jobs",
        (F.col("jobs") / F.col("members")).alias("share"),
        F.when(others > 0, elsewhere / F.greatest(others, F.lit(1))).otherwise(F.lit(0.0)).alias("other_share"),
        (F.col("jobs").cast(whole) * F.greatest(others, F.lit(1)).cast(whole)
         - elsewhere.cast(whole) * F.col("members").cast(whole)).alias("lead"),
    )
    rank = F.row_number().over(Window.partitionBy("industry").orderBy(F.desc("lead"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "industry", "rank", "word", "jobs", "share", "other_share", (F.col("share") - F.col("other_share")).alias("score")
    )
