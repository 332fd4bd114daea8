"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At every node the children draw a weighted hash of the document's key and the
lowest draw wins, so a child gets keys in proportion to its weight and a
changed weight moves keys only into or out of that child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def uniform_topology(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards numbered from 0, ``shards`` to a rack and ``racks`` to a region."""
    return [
        Shard(f"region{i // (racks * shards)}", f"rack{i // shards % racks}", i)
        for i in range(regions * racks * shards)
    ]


def add_shard(topology: list[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard in a region of its own, so that keys move only into it.

    Inside an existing region the heavier region would also draw keys for its
    older shards.
    """
    n = max((s.shard for s in topology), default=-1) + 1
    return [*topology, Shard(f"region-of-shard{n}", "rack0", n, weight)]


def _tree(topology: list[Shard]) -> list[list[tuple[str, float, int]]]:
    """Children of each inner node as (name, weight, next): an index into this list, or a shard."""
    regions: dict[str, dict[str, list[Shard]]] = {}
    for s in topology:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)
    if not regions:
        raise ValueError("the topology has no shard with a positive weight")
    nodes: list[list[tuple[str, float, int]]] = [[]]
    for region, racks in regions.items():
        children: list[tuple[str, float, int]] = []
        nodes[0].append((region, sum(s.weight for r in racks.values() for s in r), len(nodes)))
        nodes.append(children)
        for rack, shards in racks.items():
            children.append((f"{region}/{rack}", sum(s.weight for s in shards), len(nodes)))
            nodes.append([(f"shard{s.shard}", s.weight, s.shard) for s in shards])
    return nodes


def shard_of(key: Column, topology: list[Shard]) -> Column:
    """Shard number for a key.  Null keys share one shard; weight 0 takes nothing."""
    nodes = F.array(*[
        F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight"), F.lit(k).alias("next")) for n, w, k in node])
        for node in _tree(topology)
    ])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) / F.lit(float(2**53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["next"].alias("next"))

    at = F.lit(0)
    for _ in ("region", "rack", "shard"):
        at = F.array_min(F.transform(F.get(nodes, at), draw))["next"]
    return at


def number_within(df: DataFrame, group: str, key: str, out: str, buckets: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group may hold any share of the rows: it is cut into ``buckets`` by the
    key's hash, each bucket is numbered on its own and starts where the
    bucket before it ends.  Only ``groups * buckets`` counts meet in a join.
    """
    cut = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key)) - 1
    return (
        cut.withColumn("_inside", inside)
        .join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(out, F.col("_start") + F.col("_inside"))
        .drop("_bucket", "_inside", "_group", "_b", "_start")
    )


def place_documents(docs: DataFrame, topology: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 length plus 16 bytes of overhead, ``slot``
    the row's place in its shard and ``grown_shard`` its shard in the
    ``grown`` topology (null without one).  A null text has no bytes and
    checksum 0.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        shard_of(F.col("doc_id"), topology).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_within(rows, "shard", "doc_id", "slot")
