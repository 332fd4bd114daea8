"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within the radius agree on at least some of the blocks their bits
are cut into, so each choice of agreeing blocks names a shard.  Every shard
holds its fingerprints in a BK-tree, whose search follows only edges within
the radius, and reports which of them hang together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.arrow import add_columns, runs, words
from postingflow.llm.components import connected
from postingflow.session import ship_package

SEED = 42
#: Shingles whose bits are counted at a time, so that a long text needs no more memory than this.
COUNTED = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is 1 if it is set in over half of the shingles' hashes; 0 without words."""
    found = words(text)
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    starts = [0]
    for w in found:
        starts.append(starts[-1] + len(w) + 1)
    ends = starts[shingle:] or starts[-1:]
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)], "<u8").view(np.uint8).reshape(-1, 8)
    set_bits = sum(
        np.unpackbits(hashes[at : at + COUNTED], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for at in range(0, len(hashes), COUNTED)
    )
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprint(docs: DataFrame, shingle: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64-bit fingerprint of each whole text as a signed long."""

    def make():
        def run(batch: pa.RecordBatch) -> list:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(text)], np.uint64)
            return [pa.array(found.view(np.int64))]

        return run

    return add_columns(docs, f"`{out}` bigint", make)


class BKTree:
    """Children keyed by their distance to the parent; groups what lies within ``radius``.

    ``group`` is a disjoint-set forest over the inserted codes.  A subtree
    known to hold one group only is not searched again by members of that
    group, which keeps dense clusters from costing a visit per pair.
    """

    def __init__(self, radius: int) -> None:
        self.radius = radius
        self.codes: list[int] = []
        self.edges: list[dict[int, int]] = []
        self.group: list[int] = []
        self.single: list[bool] = []

    def find(self, i: int) -> int:
        group = self.group
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    def add(self, code: int) -> None:
        """Insert a code and join its group with those of all codes within the radius."""
        new = len(self.codes)
        self.codes.append(code)
        self.edges.append({})
        self.group.append(new)
        self.single.append(True)
        if not new:
            return
        stack = [0]
        while stack:
            at = stack.pop()
            if self.single[at] and self.find(at) == self.find(new):
                continue
            distance = (self.codes[at] ^ code).bit_count()
            if distance <= self.radius:
                a, b = self.find(at), self.find(new)
                self.group[max(a, b)] = min(a, b)
            stack.extend(child for edge, child in self.edges[at].items() if abs(edge - distance) <= self.radius)
        at, path = 0, []
        while True:
            path.append(at)
            distance = (self.codes[at] ^ code).bit_count()
            if distance not in self.edges[at]:
                self.edges[at][distance] = new
                break
            at = self.edges[at][distance]
        for at in reversed(path):
            own = self.find(at)
            self.single[at] = all(self.single[c] and self.find(c) == own for c in self.edges[at].values())


def shard_keys(code: Column, radius: int, agreeing: int = 2) -> Column:
    """Keys of the shards that a code belongs to.

    The 64 bits are cut into ``radius + agreeing`` blocks.  Codes that differ
    in at most ``radius`` bits agree on ``agreeing`` blocks at least.
    """
    blocks = radius + agreeing
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, agreeing)):
        mask = sum(chosen)
        keys.append(F.struct(F.lit(n).alias("choice"), code.bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bits")))
    return F.array(*keys)


def linked_codes(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct codes within ``radius`` bits of each other.

    ``codes`` has one column ``code`` without repeats.  Every group of a
    shard gives one link per further member, not one per pair.
    """
    ship_package(codes.sparkSession)
    sharded = codes.select("code", F.explode(shard_keys(F.col("code"), radius)).alias("shard")).select("shard.choice", "shard.bits", "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in runs(batches, 2):
            codes, a, b = rows["code"].to_numpy(), [], []
            for n in np.flatnonzero(np.diff(bounds) > 1):
                tree, shard = BKTree(radius), codes[bounds[n] : bounds[n + 1]].tolist()
                for code in shard:
                    tree.add(code & 0xFFFFFFFFFFFFFFFF)
                for i, code in enumerate(shard):
                    if (first := tree.find(i)) != i:
                        a.append(shard[first])
                        b.append(code)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return sharded.repartition("choice", "bits").sortWithinPartitions("choice", "bits", "code").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, signed long ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links.
    Texts without words (null, empty, white space) share fingerprint 0.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    prints = add_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint()
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected(linked_codes(codes.select("code"), radius))
    member = codes.join(groups, codes["code"] == groups["node"], "left").select("code", "first_id", F.coalesce("root", "code").alias("root"))
    first = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(first, "root").select(F.col("code").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
