"""Ingests that build on each other: every batch starts from the store that the last one committed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from postingflow import schemas
from postingflow.plans import ingest as I
from postingflow.plans.store import read_if_there


def committed_ids(spark: SparkSession, out_dir: str) -> list[int]:
    """Numbers of the batches committed under ``out_dir``, in order; half-written ones are left out."""
    markers = read_if_there(spark, f"{out_dir}/batch=*/commit_marker", "batch_id string")
    return sorted(int(r.batch_id) for r in markers.collect()) if markers is not None else []


def load_store(spark: SparkSession, out_dir: str, batch_id: int) -> dict[str, DataFrame]:
    """The job table, labels and links of a committed batch, as the next ingest reads them."""
    def read(name):
        return spark.read.schema(schemas.STORE_TABLES[name]).parquet(f"{out_dir}/batch={batch_id}/{name}")

    def stacked(tables, column):
        return reduce(DataFrame.unionByName, [
            read(table).withColumnRenamed(schemas.ID_COLUMN[dimension], "label_id").withColumn("dimension", F.lit(dimension))
            for dimension, table in tables.items()
        ]).select(*column)

    return {
        "stored_job": read("job"),
        "dimension_label": stacked({d: d for d in schemas.DIMENSION_NAMES}, ["dimension", "label_id", "label"]),
        "job_link": stacked(I.LINK_TABLE, ["job_id", "dimension", "label_id"]),
    }


def successive_ingests(spark: SparkSession, tables: dict[str, DataFrame], cuts: list[str], out_dir: str) -> dict[str, DataFrame]:
    """Ingest the captures fetched before each cut, each on the store of the cut before; the last store.

    ``tables`` holds the captures and the store to start from.  Cuts are
    ``yyyy-MM-dd HH:mm:ss`` in rising order.  A cut that ``out_dir`` already
    holds is not written again.
    """
    store = {name: tables[name] for name in ("stored_job", "dimension_label", "job_link")}
    done = set(committed_ids(spark, out_dir))
    for cut in cuts:
        batch_id = int("".join(c for c in cut if c.isdigit()))
        if batch_id not in done:
            before = F.col("fetched_at") < F.lit(cut).cast("timestamp")
            captured = {name: tables[name].where(before) for name in ("listing_pages", "detail_pages")}
            result = I.plan_ingest({"crawl_runs": tables["crawl_runs"], **captured, **store}, cut)
            I.write_ingest(spark, result, out_dir, batch_id)
        store = load_store(spark, out_dir, batch_id)
    return store
