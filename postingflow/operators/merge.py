"""Upserts of the job table, the five label dimensions and their links.

Order decides ids and winning writes, so every row carries ``seq``, the
arrival order of its card (fetched_at, page_no, position).  "Latest" and
"first" per key are partial aggregations (``max_by`` / ``min_by``), which
stay cheap when one key holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postingflow.operators.chains import chain_ends
from postingflow import schemas
from postingflow.functions import columns as C
from postingflow.operators.frontier import bounded_broadcast, seq

JOB_COLUMNS = schemas.JOB_COLUMNS


# --- job table --------------------------------------------------------------


def updated_jobs(stored_job: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``job_key`` and the job row of every key with new rows.

    The row has the columns of its last new row by arrival order; job_id keeps
    the spelling of the earliest stored row of that key, when there is one.
    """
    last = (
        new_rows.withColumn("job_key", C.job_key("job_id"))
        .groupBy("job_key")
        .agg(F.max_by(F.struct(*JOB_COLUMNS), seq()).alias("r"))
        .select("job_key", "r.*")
    )
    spelling = (
        stored_job.select(C.job_key("job_id").alias("job_key"), "job_id", "last_updated")
        .join(last.select("job_key"), "job_key", "left_semi")
        .groupBy("job_key")
        .agg(F.min_by("job_id", F.struct("last_updated", "job_id")).alias("stored_id"))
    )
    return last.join(spelling, "job_key", "left").withColumn("job_id", F.coalesce("stored_id", "job_id")).select("job_key", *JOB_COLUMNS)


def with_updates(stored_job: DataFrame, updated: DataFrame) -> DataFrame:
    """The job table with ``updated_jobs`` in place of all stored rows of their keys."""
    kept = stored_job.withColumn("job_key", C.job_key("job_id")).join(updated.select("job_key"), "job_key", "left_anti")
    return kept.select(*JOB_COLUMNS).unionByName(updated.select(*JOB_COLUMNS))


def job_upsert(stored_job: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The job table after applying typed new rows.

    Stored rows whose job_key gets no new row stay as they are, repeats included.
    """
    return with_updates(stored_job, updated_jobs(stored_job, new_rows))


def new_job_postings(postings: DataFrame, stored_job: DataFrame) -> DataFrame:
    """The first storable posting of each job whose key is not stored yet.

    These give the links of newly inserted jobs; later postings of the same
    job change its columns but never its links.
    """
    from postingflow.operators.frontier import stored_keys

    firsts = (
        postings.withColumn("job_key", C.job_key("job_id"))
        .groupBy("job_key")
        .agg(F.min_by(F.struct(*[c for c in postings.columns]), seq()).alias("p"))
        .select("job_key", "p.*")
    )
    return firsts.join(stored_keys(stored_job, firsts), "job_key", "left_anti")


# --- labels -----------------------------------------------------------------


def _label_arrays(postings: DataFrame):
    """(dimension, array of labels) per posting, as they are looked up."""
    return {
        "job_category": F.col("categories"),
        "employment_type": F.col("emp_types"),
        "industry": F.array(C.strip_text("industry")),
        "location": F.col("locations"),
        "job_level": F.array(C.strip_text("job_level")),
    }


def label_occurrences(postings: DataFrame) -> DataFrame:
    """One row per label occurrence: dimension, label, seq, pos, job_id.

    All five dimensions come out of a single explode, so the postings (and
    the parse behind them) are read once, not once per dimension.
    """
    def tag(dim):
        return lambda x, i: F.struct(F.lit(dim).alias("dimension"), i.alias("pos"), x.alias("label"))

    tagged = [F.transform(arr, tag(dim)) for dim, arr in _label_arrays(postings).items()]
    occ = postings.select(
        C.strip_text("job_id").alias("job_id"),
        seq().alias("seq"),
        F.explode(F.concat(*[F.coalesce(t, F.array().cast("array<struct<dimension:string,pos:int,label:string>>")) for t in tagged])).alias("o"),
    )
    return occ.select("o.dimension", "job_id", "seq", "o.pos", "o.label").where(F.col("label").isNotNull())


def distinct_labels(postings: DataFrame) -> DataFrame:
    """One row per dimension and collation class of labels.

    label is the first spelling seen (card order, then list position),
    occurrences counts the class's occurrences and spellings its distinct
    exact spellings; first_seen orders new classes for id assignment.
    """
    occ = label_occurrences(postings).withColumn("k", C.collated("label"))
    first = F.struct("seq", "pos")
    return occ.groupBy("dimension", "k").agg(
        F.min_by("label", first).alias("label"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("label").alias("spellings"),
        F.min(first).alias("first_seen"),
    )


def new_labels(dimension_label: DataFrame, labels: DataFrame, last_ids: DataFrame | None = None) -> DataFrame:
    """Labels that no stored one equals, with the next ids of their dimension by first sighting.

    Ids start above the largest stored one, and above ``last_id`` of the
    dimension where ``last_ids`` has it, so the id of a label that was removed
    is not used again.  The ranking window sees only the new distinct label
    classes of a dimension, a handful per batch, never the postings.
    """
    existing = dimension_label.select("dimension", C.collated("label").alias("k")).distinct()
    new = labels.join(existing, ["dimension", "k"], "left_anti")
    used = dimension_label.select("dimension", "label_id")
    if last_ids is not None:
        used = used.unionByName(last_ids.select("dimension", F.col("last_id").alias("label_id")))
    max_ids = used.groupBy("dimension").agg(F.max("label_id").alias("max_id"))
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy("first_seen", "label"))
    return new.join(max_ids, "dimension", "left").select(
        "dimension",
        (F.coalesce("max_id", F.lit(0)) + rank).cast("long").alias("label_id"),
        F.col("label").cast("string").alias("label"),
    )


def dimension_upsert(dimension_label: DataFrame, labels: DataFrame) -> DataFrame:
    """Existing labels keep their ids; new classes get the next ones."""
    return dimension_label.unionByName(new_labels(dimension_label, labels))


def label_ids(dimension_label: DataFrame) -> DataFrame:
    """Smallest id per dimension and collation class (the lookup table)."""
    return dimension_label.groupBy("dimension", C.collated("label").alias("k")).agg(
        F.min("label_id").alias("label_id")
    )


def new_links(first_postings: DataFrame, dimension_label: DataFrame, job_link: DataFrame) -> DataFrame:
    """Distinct (job_id, dimension, label_id) links of new jobs, minus stored pairs.

    The label table here is derived from the batch, so its size is only known
    at run time: adaptive execution broadcasts it once the shuffle statistics
    show it is small, instead of running the batch twice to count it.
    """
    occ = label_occurrences(first_postings).withColumn("k", C.collated("label"))
    ids = label_ids(dimension_label)
    links = occ.join(ids, ["dimension", "k"], "inner").select("job_id", "dimension", "label_id").distinct()
    return links.join(job_link.select("job_id", "dimension", "label_id"), ["job_id", "dimension", "label_id"], "left_anti")


def link_table(links: DataFrame, dimension: str) -> DataFrame:
    """Links of one dimension under that dimension's own id column."""
    return links.where(F.col("dimension") == dimension).select(
        "job_id", F.col("label_id").alias(schemas.ID_COLUMN[dimension])
    )


# --- re-keying ----------------------------------------------------------------


def latest_changes(label_rekeys: DataFrame) -> DataFrame:
    """Latest request per (dimension, old_id); ties go to the largest new_id."""
    return label_rekeys.groupBy("dimension", "old_id").agg(
        F.max_by("new_id", F.struct("requested_at", "new_id")).alias("new_id")
    )


def keyed_update(job_link: DataFrame, label_rekeys: DataFrame) -> DataFrame:
    """Set new label ids on matching link rows, once (chains are not followed)."""
    ch = latest_changes(label_rekeys).withColumnRenamed("old_id", "label_id")
    return job_link.join(ch, ["dimension", "label_id"], "left").select(
        "job_id", "dimension", F.coalesce("new_id", "label_id").alias("label_id")
    )


def cascade_rekey(dimension_label: DataFrame, job_link: DataFrame, label_rekeys: DataFrame):
    """Changed label ids in the dimension table and in every link to them."""
    ch = latest_changes(label_rekeys).withColumnRenamed("old_id", "label_id")
    dims = dimension_label.join(ch, ["dimension", "label_id"], "left").select(
        "dimension", F.coalesce("new_id", "label_id").alias("label_id"), "label"
    )
    return dims, keyed_update(job_link, label_rekeys)


def label_merge_closure(label_rekeys: DataFrame) -> DataFrame:
    """Follow chains of id changes to each id's final target (null if they run into a cycle).

    An id without a change, or moved to itself, ends its chain.
    """
    ch = latest_changes(label_rekeys)
    stays = F.col("old_id") == F.col("new_id")
    moves = ch.where(~stays).select("dimension", F.col("old_id").alias("node"), F.col("new_id").alias("next"))
    ends = chain_ends(moves, ["dimension"]).select(
        "dimension",
        F.col("node").alias("old_id"),
        F.col("end").alias("final_id"),
        F.when(F.col("end").isNotNull(), F.col("hops")).cast("int").alias("hops"),
    )
    return ends.unionByName(ch.where(stays).select("dimension", "old_id", F.col("new_id").alias("final_id"), F.lit(0).alias("hops")))
