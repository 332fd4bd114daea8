"""Reading captures and stored tables under declared schemas.

A file whose columns or types differ from the declared schema fails the read
instead of yielding nulls: the file's own schema is checked against the
declared one before the data is scanned (a footer read, no data scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from postingflow import schemas


class SchemaMismatch(ValueError):
    pass


def _check(found: StructType, declared: StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{path}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{path}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table under a declared schema, failing on any mismatch."""
    found = spark.read.parquet(path).schema
    _check(found, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known tables under ``root`` (``<root>/<name>.parquet``)."""
    return read_declared(spark, table_path(root, name), schemas.TABLES[name])


def load_all(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    names = names or list(schemas.TABLES)
    return {n: load(spark, root, n) for n in names}


def listing_page_scan(listing_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct usable listing captures, and rejects for failed fetches.

    Exact repeated rows count once.  Captures with null html are set aside as
    rejects (stage 'listing', reason 'missing_field', field 'html').
    """
    distinct = listing_pages.dropDuplicates()
    good = distinct.where(F.col("html").isNotNull())
    rejects = distinct.where(F.col("html").isNull()).select(
        "url",
        F.lit(None).cast("string").alias("job_id"),
        F.lit("listing").alias("stage"),
        F.lit("missing_field").alias("reason"),
        F.lit("html").alias("field"),
    )
    return good, rejects


def detail_page_scan(detail_pages: DataFrame) -> DataFrame:
    """The current page of each posting URL: its latest capture with html.

    Ties on fetched_at go to the greatest html.  The latest time of each URL is
    found without the pages; then only the pages of those times are fetched,
    in a join that does not sort them and that spreads a URL captured again and
    again by its capture times.  Only pages that share their URL's latest time
    with another are compared.
    """
    usable = detail_pages.where(F.col("html").isNotNull()).select("url", "run_id", "html", "fetched_at")
    times = usable.groupBy("url", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    latest = times.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"), F.max_by("n", "fetched_at").alias("n"))

    def pages(which: str) -> DataFrame:
        return usable.join(latest.where(which).hint("shuffle_hash"), ["url", "fetched_at"], "left_semi")

    tied = pages("n > 1").groupBy("url").agg(F.max_by(F.struct("run_id", "html", "fetched_at"), "html").alias("c"))
    return pages("n = 1").select("url", "run_id", "html", "fetched_at").unionByName(tied.select("url", "c.*"))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored job table, every row as stored, in declared column order."""
    return load(spark, root, "stored_job").select(*schemas.JOB_COLUMNS)


def create_tables(spark: SparkSession, location: str, database: str = "postingflow") -> list[str]:
    """Create the store's tables in the catalog when they do not exist yet.

    Each table is Parquet under ``<location>/<name>`` with its declared
    schema; existing tables are left as they are.  Returns the table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for name, schema in schemas.STORE_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({schemas.ddl(schema)}) "
            f"USING parquet LOCATION '{location}/{name}'"
        )
        names.append(f"{database}.{name}")
    return names
