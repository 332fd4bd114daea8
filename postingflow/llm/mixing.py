"""Mix the documents of several sources to target weights.

Every document has a fixed place, a hash of its id.  A source fills its budget
with the documents below a threshold.  To find it, sizes are summed by source
and hash bucket; only the bucket in which the budget ends is looked at again,
in finer buckets, until one place is left.  No document is sorted, and the same
documents are taken in every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingflow.llm.arrow import staged

#: Bits of a document's place, and bits by which each look at a bucket is finer.
PLACE_BITS, LEVEL_BITS = 63, 9
#: Tasks over which the documents of one source are dealt when they are joined.
SPREAD = 64


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def numbered(values: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, numbered from 0 in rising order, null last; no task sees them all."""
    spots = values.select(column).distinct().orderBy(F.col(column).asc_nulls_last()).select(
        column, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")
    ).checkpoint()
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = spots.groupBy("part").count().withColumn("before", F.coalesce(before, F.lit(0)))  # one row a partition
    return spots.join(starts, "part").select(column, (F.col("before") + F.col("at")).alias("number"))


def targets(sizes: DataFrame, share: float, repeats: int) -> DataFrame:
    """``target`` for each row of ``source_size`` and ``weight``: ``share`` of all sizes, dealt by weight.

    A target stops at ``repeats`` times its source's size; what it leaves is
    dealt again among the others, until none is above.
    """
    limit = F.col("source_size") * repeats
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1  # the target for a weight of 1, and the sources that have reached their limit
    while True:
        reached = (F.col("weight") * level >= limit) & (F.col("weight") > 0)
        count, used, open_weight = sizes.agg(
            F.count(F.when(reached, 1)), F.sum(F.when(reached, limit)), F.sum(F.when(~reached, F.col("weight")))
        ).first()
        if count <= full or not open_weight:
            break
        full, level = count, max(0.0, budget - (used or 0)) / open_weight
    wanted = F.least(F.col("weight") * level, limit.cast("double")) if open_weight else limit.cast("double")
    return sizes.withColumn("target", F.when(F.col("weight") > 0, wanted).otherwise(0.0))


def joined(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document with its source's row; a source with very many documents is dealt over several tasks."""
    spread = sources.withColumnRenamed("source", "of").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    documents = documents.withColumn("slot", (F.col("place") % SPREAD).cast("int"))
    return documents.join(spread, (documents["slot"] == spread["slot"]) & documents["source"].eqNullSafe(spread["of"])).drop("slot", "of")


def boundary(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where the budget of each source ends: ``end``, the place that no longer fits, and ``left``, the budget before it.

    Of each source only documents from place ``begin`` on and of at most
    ``most`` words count.  Sources whose documents all fit have no row.
    """
    node = budgets.select("source", "begin", "most", F.col("most").alias("left"), F.lit(0).cast("bigint").alias("bucket"))
    source = Window.partitionBy("source").orderBy("bucket")
    for bits in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = joined(documents, node.withColumnRenamed("bucket", "within")).where(
            (F.shiftright("place", bits + LEVEL_BITS) == F.col("within")) & (F.col("place") >= F.col("begin")) & (F.col("size") <= F.col("most"))
        )
        sums = inside.groupBy("source", "begin", "most", "left", F.shiftright("place", bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("place").alias("end"), F.max("place").alias("last")
        )
        ends = sums.withColumn("upto", F.sum("words").over(source)).where("upto > left and upto - words <= left")
        node = staged(ends.select("source", "begin", "most", (F.expr("left - (upto - words)")).alias("left"), "bucket", "end", "last"), "mix-boundary")
        if node.where("end < last").isEmpty():
            break
        node = node.drop("end", "last")
    return node.select("source", "end", "left")


def mix(documents: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 2, near: float = 0.01) -> DataFrame:
    """How many words each document adds to a mix of its source's weight.

    ``documents`` has ``doc_id``, ``source`` and ``size``, a whole number; it
    is read several times.  ``weights`` has ``source`` and ``weight``; a source
    without a weight adds nothing.  The mix holds ``share`` times all words.
    Adds ``source_size``, ``target`` and ``taken``: the document's size times
    how often it is taken, ``repeats`` times at most.

    A document that does not fit into what is left of its source's budget is
    passed over, and smaller ones after it are taken, until less than ``near``
    of the target is left or no document fits.  Rows of one id are taken
    alike.  A null source is a source like any other; null sizes count as 0.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - PLACE_BITS)
    rows = documents.withColumn("size", F.coalesce("size", F.lit(0)).cast("bigint")).withColumn("place", place)
    known = rows.select("source", "size", "place")
    sizes = known.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    dealt = targets(staged(weighted.fillna(0, "weight"), "mix-sources"), share, repeats)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = staged(dealt.withColumn("times", times).withColumn(
        "most", F.floor(F.col("target") - F.col("times") * F.col("source_size"))
    ), "mix-budgets")

    ranges, still = [], budgets.where("most > 0").select("source", "target", "most", F.lit(0).cast("bigint").alias("begin"))
    while not still.isEmpty():
        ends = boundary(known, still).withColumnRenamed("source", "of")
        cut = staged(still.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-cut")
        ranges.append(cut.select("source", F.struct("begin", "end", "most").alias("range")))
        still = cut.where(F.col("left") > near * F.col("target")).select("source", "target", F.col("left").alias("most"), (F.col("end") + 1).alias("begin"))
    chosen = budgets.select("source", "source_size", "target", "times")
    if ranges:
        taken = reduce(DataFrame.unionByName, ranges).groupBy(F.col("source").alias("of")).agg(F.collect_list("range").alias("ranges"))
        chosen = chosen.join(taken, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    else:
        chosen = chosen.withColumn("ranges", F.lit(None).cast("array<struct<begin: bigint, end: bigint, most: bigint>>"))

    def fits(r: Column) -> Column:
        return (F.col("place") >= r["begin"]) & (r["end"].isNull() | (F.col("place") < r["end"])) & (F.col("size") <= r["most"])

    again = F.coalesce(F.exists("ranges", fits), F.lit(False)).cast("int")
    mixed = joined(rows.drop("source_size", "target", "taken", "times", "ranges"), staged(chosen, "mix-chosen"))
    return mixed.withColumn("taken", (F.col("size") * (F.col("times") + again)).cast("bigint")).drop("place", "times", "ranges")
