"""Previous row within a key, without putting a whole key into one task.

A window partitioned by the key sends every row of a key to one task; a key
that holds a large share of the rows (a posting captured again and again)
then serializes the job.  Here the rows are range-partitioned on
(key, order), so a hot key is cut into several ordered slices on different
tasks.  Inside a slice the previous row comes from a window over
(slice, key), which is bounded by the slice size.  The first row of each
slice takes its predecessor from the last row of the key's previous slice:
those last rows form a table with at most one row per (slice, key), and
linking them is a second small window per key over at most as many rows as
there are slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def previous_in_order(df: DataFrame, key: list[str], order: list[str], values: list[str],
                      slices: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for every order and value column: the previous row of the key.

    ``order`` must make rows of a key unique.  The first row of a key gets
    nulls.  The sliced rows are checkpointed: both uses below must see the
    same slices, and a range partitioning that is planned again may cut
    elsewhere.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    carried = order + values
    cut = df.repartitionByRange(n, *key, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_slice", *key).orderBy(*order)
    rows = cut.select(
        *key, "_slice", *carried,
        *[F.lag(c).over(within).alias(f"prev_{c}") for c in carried],
        (F.row_number().over(within) == 1).alias("_first"),
    )
    last = cut.groupBy("_slice", *key).agg(
        F.max_by(F.struct(*carried), F.struct(*order)).alias("_last")
    )
    linked = last.select(
        "_slice", *key,
        F.lag("_last").over(Window.partitionBy(*key).orderBy("_slice")).alias("_pred"),
    )
    joined = rows.join(linked, ["_slice", *key], "left")
    return joined.select(
        *key,
        *carried,
        *[
            F.when(F.col("_first"), F.col(f"_pred.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
            for c in carried
        ],
    )


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``number``, counting rows from 1 in rising order, without bringing them into one task.

    The rows are sorted by range; each takes its place in its slice plus the
    sizes of the slices before.  ``order`` must make rows unique.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    cut = df.orderBy(*order).withColumn("_slice", F.spark_partition_id()).withColumn("_place", place).checkpoint()
    before = F.sum("count").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = cut.groupBy("_slice").count().select("_slice", F.coalesce(before, F.lit(0)).alias("_before"))  # one row a slice
    return cut.join(starts, "_slice").withColumn("number", F.col("_before") + F.col("_place") + 1).drop("_slice", "_place", "_before")
