"""Follow chains of links to their ends, in a number of joins that grows with the logarithm of the longest."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def chain_ends(links: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys``, ``node``, ``end`` and ``hops`` for links ``node`` -> ``next``.

    Each node has one link at most within its keys.  Every round doubles how
    far a node looks ahead, so all chains are at their end after as many
    rounds as the number of links has binary digits; what can still move
    then runs into a cycle, and its ``end`` is null.
    """
    keys = keys or []
    state = links.select(*keys, "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops")).checkpoint()
    for _ in range(state.count().bit_length() + 1):
        ahead = state.select(*keys, F.col("node").alias("end"), F.col("end").alias("further"), F.col("hops").alias("more"))
        step = state.join(ahead, [*keys, "end"], "left").select(
            *keys, "node", F.coalesce("further", "end").alias("end"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.col("further").isNotNull().alias("moved"),
        ).checkpoint()
        state = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    onward = links.select(*keys, F.col("node").alias("end"), F.lit(True).alias("cyclic"))
    return state.join(onward, [*keys, "end"], "left").select(
        *keys, "node", F.when(F.col("cyclic").isNull(), F.col("end")).alias("end"), "hops"
    )
