"""Exact top-k search by inner product, in tiles of queries and candidates.

Vectors are packed into blocks.  Every block of queries meets every block of
candidates in one matrix product, keeps its best k per query, and the lists
are merged a few at a time until one per query is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.session import ship_package

#: Vectors in a block, blocks of candidates that one task multiplies, and lists merged at a time.
BLOCK, BLOCKS, FAN_IN = 2048, 8, 16
NONE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, id: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``values``: floor(scale * x) of each component, for vectors that are whole.

    Left out are null ids and vectors that are null, empty or hold a null or
    non-finite component.
    """
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return vectors.where(F.col(id).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(id).cast("bigint").alias("id"), values.alias("values"))


def pack(vectors: DataFrame) -> DataFrame:
    """Blocks of up to 2048 vectors of one length: ``length``, ``ids``, ``matrix`` (float64 bytes)."""
    ship_package(vectors.sparkSession)

    def block(length: int, ids: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([length], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([np.concatenate(rows).tobytes()], pa.binary())],
            names=["length", "ids", "matrix"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for batch in batches:
            for id, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = row.values.to_numpy(zero_copy_only=False)
                ids, rows = open_blocks.setdefault(len(values), ([], []))
                ids.append(id)
                rows.append(values)
                if len(ids) == BLOCK:
                    yield block(len(values), *open_blocks.pop(len(values)))
        for length, held in open_blocks.items():
            yield block(length, *held)

    return vectors.mapInArrow(run, "length int, ids array<bigint>, matrix binary")


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point where no sum can round."""
    bound = np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1]
    if bound < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.array([int(x) for x in m.flat], object).reshape(m.shape) for m in (queries, candidates)]
    return (whole[0] @ whole[1].T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[list[dict]]:
    """Per row the k highest scores as (cost, id), smaller ids first among equals; own ids are left out."""
    order = np.argsort(ids, kind="stable")
    ids, scores, n = ids[order], scores[:, order], len(ids)
    if int(np.abs(scores).max()) < 2**62 // n:
        keys = scores * n + np.arange(n - 1, -1, -1)
    else:
        keys = np.empty(scores.shape, np.int64)
        for row, s in zip(keys, scores):
            row[np.lexsort((ids, -s))] = np.arange(n - 1, -1, -1)
    keys[ids[None, :] == own[:, None]] = NONE
    top = np.argpartition(keys, n - k, axis=1)[:, n - k :] if n > k else np.broadcast_to(np.arange(n), keys.shape)
    found = np.take_along_axis(keys, top, 1)
    top = np.take_along_axis(top, np.argsort(-found, axis=1, kind="stable"), 1)
    chosen, kept = np.take_along_axis(scores, top, 1), np.take_along_axis(keys, top, 1) != NONE
    return [
        [{"cost": -s, "id": i} for s, i, keep in zip(row.tolist(), ids[t].tolist(), keep_row) if keep]
        for row, t, keep_row in zip(chosen, top, kept.tolist())
    ]


def top_k(vectors: DataFrame, is_query: Column, k: int, id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """The k highest inner products of each query with every other vector.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by smaller id, and a query with fewer partners gets them all.
    Queries are the rows where ``is_query`` holds.  Vectors meet only others
    of their own length.  If ids repeat, the greatest vector of a query's id
    is searched for, and every row with another id is a candidate.
    """
    spark = vectors.sparkSession
    candidates = pack(whole_vectors(vectors, id, vector, scale)).checkpoint()
    asked = whole_vectors(vectors.where(is_query), id, vector, scale).groupBy("id").agg(F.max("values").alias("values"))
    queries = pack(asked).checkpoint()
    slots = 1 + queries.count()
    parts = max(1 + candidates.count() // BLOCKS, spark.sparkContext.defaultParallelism)

    def place(blocks: DataFrame, n: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")

    left = queries.withColumn("slot", place(queries, slots)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = candidates.withColumn("part", place(candidates, parts)).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))

    kind = pa.list_(pa.struct([("cost", pa.int64()), ("id", pa.int64())]))

    def multiply(asked: pa.Table, held: pa.Table) -> pa.Table:
        query_ids, lists = [], []
        for length, ids, matrix in zip(*(asked.column(c).to_pylist() for c in ("length", "ids", "matrix"))):
            q = np.frombuffer(matrix).reshape(-1, length)
            for other, held_ids, held_matrix in zip(*(held.column(c) for c in ("length", "ids", "matrix"))):
                if other.as_py() == length:
                    c = np.frombuffer(held_matrix.as_buffer()).reshape(-1, length)
                    query_ids += ids
                    lists += best(products(q, c), held_ids.values.to_numpy(), np.array(ids), k)
        part = pa.array(asked["part"].to_pylist()[:1] * len(lists), pa.int32())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "part": part, "top": pa.array(lists, kind)})

    lists = left.groupBy("slot", "part").cogroup(right.groupBy("slot", "part")).applyInArrow(
        multiply, "query_id bigint, part int, top array<struct<cost: bigint, id: bigint>>"
    )
    while parts > 1:
        parts = -(-parts // FAN_IN)
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).cast("int").alias("part")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        )
    return lists.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.cost")).alias("score")
    )
