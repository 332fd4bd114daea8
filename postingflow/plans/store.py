"""Replay-safe appends and the relational-database round trip.

A stored table is a folder of batch folders, ``<table>/batch_id=<b>``, plus a
hidden ledger of committed batch ids, ``<table>/_batches/batch_id=<b>``.  An
append writes its folder with overwrite and records the batch id last, so a
batch replayed after a failure rewrites its own files and a committed batch
is never written twice.  Readers only see committed batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def _ledger(table_dir: str) -> str:
    return f"{table_dir}/_batches"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files under a path, or None if it does not exist; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Batch ids recorded in a table's ledger (a handful of tiny files)."""
    rows = read_if_there(spark, _ledger(table_dir), "batch string")
    return sorted({str(r["batch"]) for r in rows.collect()}) if rows is not None else []


def append_batch(spark: SparkSession, rows: DataFrame, table_dir: str, batch_id) -> bool:
    """Append ``rows`` as batch ``batch_id``; a batch already committed adds nothing.

    Returns True when the batch was written now.
    """
    batch_id = str(batch_id)
    if batch_id in committed_batches(spark, table_dir):
        return False
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch string").write.mode("overwrite").parquet(
        f"{_ledger(table_dir)}/batch_id={batch_id}"
    )
    return True


def land(spark: SparkSession, batch_df: DataFrame, landing_dir: str, batch_id) -> DataFrame:
    """Write a streaming micro-batch once and return the written rows, read by ``spark``.

    A micro-batch whose plan holds streaming state must run exactly once
    per attempt, also when it is replayed after a stop: writing it with
    overwrite into its own folder does that, and every later step reads the
    landed rows instead of running the stream's plan again.

    The session of a micro-batch plans without adaptive execution, which holds
    for all that is derived from its rows: every shuffle keeps its full number
    of partitions, and each of these writes a file to every partition of a table.
    """
    path = f"{landing_dir}/batch_id={batch_id}"
    batch_df.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def read_table(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All committed batches of a table under its declared schema."""
    ids = committed_batches(spark, table_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{table_dir}/batch_id={b}" for b in ids]
    return spark.read.schema(schema).parquet(*paths)


def jdbc_round_trip(df: DataFrame, url: str, table: str, properties: dict | None = None, tasks: int = 8) -> DataFrame:
    """Write a table to a relational database over JDBC and read it back.

    The write replaces the table, so running it twice gives the same rows.
    Every row is stored with a bucket number, ``bucket_no``, by which ``tasks``
    tasks read the table back side by side.  The result has the same column
    names and types as ``df``.
    """
    props = dict(properties or {})
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(tasks)).cast("int")
    df.withColumn("bucket_no", bucket).write.mode("overwrite").jdbc(url, table, properties=props)
    back = df.sparkSession.read.jdbc(url, table, column="bucket_no", lowerBound=0, upperBound=tasks, numPartitions=tasks, properties=props)
    lower = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in df.schema.fields])
