"""Hard negatives: vectors of other labels that score just below an anchor's positives.

All vectors are rotated and stored as a few codes of one bit a component.  The
first code holds the signs of the rotated vector, each further one the signs
of what the codes before leave over; every code comes with its alignment, the
length of the vector along it.  Counting the bits that a code shares with a
query estimates their product.  By Cauchy and Schwarz the rest of the product
is at most the query's length times that of the uncoded remainder, so each
estimate is the middle of an interval that holds the true product.  Only pairs
whose interval reaches into the wanted range, and above the best found so far,
are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingflow.llm.arrow import add_columns, staged

#: Codes of a vector, and bits to which a query's components are rounded for counting.
CODES, PLANES = 4, 6
#: Queries and vectors that meet in one task, and of these how many at a time.
QUERIES, VECTORS, TILE = 2048, 16384, (128, 1024)
#: Vectors whose squared length is beyond this have products that a bigint may not hold.
LONGEST = float(2**60)
NONE = np.iinfo(np.int64).min


def rotation(size: int) -> np.ndarray:
    """A fixed rotation made of Hadamard matrices and random signs, the same on every machine."""
    hadamard = np.ones((1, 1))
    while len(hadamard) < size:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    signs = np.random.RandomState(1).randint(0, 2, (3, size)) * 2.0 - 1
    turned = np.eye(size)
    for row in signs:
        turned = (turned * row) @ hadamard / np.sqrt(size)
    return turned


def rotated(values: np.ndarray) -> np.ndarray:
    """Rotated rows, with zeros added up to a power of two of at least 64."""
    size = max(64, 1 << (values.shape[1] - 1).bit_length())
    return np.pad(values, ((0, 0), (0, size - values.shape[1]))) @ rotation(size)


def packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, their alignments, and the lengths of the coded part and of the remainder."""
    whole = rotated(values)
    rest, codes, aligned = whole.copy(), [], []
    for _ in range(CODES):
        bits = rest >= 0
        codes.append(packed(bits))
        aligned.append(np.abs(rest).sum(1) / np.sqrt(rest.shape[1]))
        rest -= np.where(bits, 1, -1) * (aligned[-1] / np.sqrt(rest.shape[1]))[:, None]
    return np.stack(codes, 1), np.stack(aligned, 1), np.linalg.norm(whole - rest, axis=1), np.linalg.norm(rest, axis=1)


def with_codes(vectors: DataFrame) -> DataFrame:
    """``values`` of each row with ``codes``, ``aligned``, ``covered`` and ``uncovered``."""

    def make():
        def run(batch: pa.RecordBatch) -> list:
            lists = batch.column("values")
            lengths = np.asarray(lists.value_lengths())
            out: list[list] = [[None] * len(lists) for _ in range(4)]
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                found = coded(lists.take(pa.array(at)).flatten().to_numpy().reshape(-1, length))
                for i, *row in zip(at.tolist(), map(bytes, found[0]), found[1].tolist(), found[2].tolist(), found[3].tolist()):
                    for column, value in zip(out, row):
                        column[i] = value
            return [pa.array(c, t) for c, t in zip(out, (pa.binary(), pa.list_(pa.float64()), pa.float64(), pa.float64()))]

        return run

    return add_columns(vectors, "codes binary, aligned array<double>, covered double, uncovered double", make)


def matrix(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy().astype(kind, copy=False).reshape(len(column), -1)


class Queries:
    """Queries of one length, rotated and rounded for counting bits."""

    def __init__(self, values: np.ndarray):
        turned = rotated(values)
        self.size = turned.shape[1]
        self.length = np.linalg.norm(turned, axis=1)
        self.low = turned.min(1)
        self.step = (turned.max(1) - self.low) / (2**PLANES - 1)
        levels = np.rint((turned - self.low[:, None]) / np.where(self.step > 0, self.step, 1)[:, None]).astype(np.int64)
        near = self.low[:, None] + self.step[:, None] * levels
        self.total, self.rounded = near.sum(1), np.linalg.norm(turned - near, axis=1)
        self.planes = np.stack([packed(levels >> j & 1 == 1) for j in range(PLANES)])

    def interval(self, rows: slice, codes: np.ndarray, aligned: np.ndarray, covered: np.ndarray, uncovered: np.ndarray):
        """Least and greatest possible product of some queries with coded vectors."""
        middle = np.zeros((len(self.low[rows]), len(codes)))
        for m in range(CODES):
            shared = np.zeros(middle.shape)
            for j in range(PLANES):
                for w in range(codes.shape[2]):
                    shared += np.bitwise_count(self.planes[j, rows, None, w] & codes[None, :, m, w]) * float(2**j)
            ones = np.bitwise_count(codes[:, m]).sum(1)
            signed = 2 * (self.low[rows, None] * ones + self.step[rows, None] * shared) - self.total[rows, None]
            middle += signed * (aligned[:, m] / np.sqrt(self.size))
        lengths = self.length[rows, None]
        half = (self.rounded[rows, None] * covered + lengths * uncovered) * (1 + 1e-9) + 1e-9 * lengths * (covered + uncovered) + 1e-6
        return middle - half, middle + half


def whole_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Products of rows with rows, pair by pair: in floating point where no sum can round."""
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    return np.einsum("ij,ij->i", queries.astype(kind), vectors.astype(kind)).astype(np.int64)


def best_in_ranges(asked: pa.Table, held: pa.Table, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k highest products in each range of each query: query, range, product and vector.

    ``held`` must be sorted by id, so that of equal products the smaller id is found first.
    """
    q, v = matrix(asked["values"]), matrix(held["values"])
    ids, own = held["id"].to_numpy(), asked["id"].to_numpy()
    labels, own_labels = held["label"].to_numpy(), asked["label"].to_numpy()
    low, high = matrix(asked["lows"], np.int64), matrix(asked["highs"], np.int64)
    codes = np.frombuffer(b"".join(held["codes"].to_pylist()), np.uint64).reshape(len(held), CODES, -1)
    further = matrix(held["aligned"]), held["covered"].to_numpy(), held["uncovered"].to_numpy()
    queries = Queries(q)
    score, vector = np.full((*low.shape, k), NONE), np.full((*low.shape, k), -1)
    for start in range(0, len(q), TILE[0]):
        rows = slice(start, start + TILE[0])
        for begin in range(0, len(v), TILE[1]):
            columns = slice(begin, begin + TILE[1])
            least, most = queries.interval(rows, codes[columns], *(c[columns] for c in further))
            fits = (own_labels[rows, None] == labels[columns]) == same_label
            fits &= own[rows, None] != ids[columns]
            reached = np.zeros(fits.shape, bool)
            for j in range(low.shape[1]):
                reached |= (most >= np.maximum(low[rows, j], score[rows, j, -1])[:, None]) & (least <= high[rows, j, None])
            i, c = np.nonzero(fits & reached)
            i, c = i + start, c + begin
            products = whole_products(q[i], v[c])
            for j in range(low.shape[1]):
                better = (products >= low[i, j]) & (products <= high[i, j]) & (products > score[i, j, -1])
                at, new, of = i[better], products[better], c[better]
                touched = np.unique(at)
                at, new, of = (np.r_[a, b.ravel()] for a, b in zip((at, new, of), (np.repeat(touched, k), score[touched, j], vector[touched, j])))
                order = np.lexsort((of, -(new + 1), at))  # an empty place is the lowest number, which has no negative
                at, new, of = at[order], new[order], of[order]
                starts = np.searchsorted(at, touched)[:, None] + np.arange(k)
                score[touched, j], vector[touched, j] = new[starts], of[starts]
    i, j, n = np.nonzero(vector >= 0)
    return i, j, score[i, j, n], ids[vector[i, j, n]]


def search(asked: DataFrame, held: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``id``, ``range`` (from 0), ``rank``, ``found`` and ``product``: the k best vectors in each range of each query.

    Queries and vectors are dealt into groups of bounded size, and every group
    of queries meets every group of vectors in one task.
    """
    groups, parts = 1 + asked.count() // QUERIES, 1 + held.count() // VECTORS
    parts = max(parts, -(-held.sparkSession.sparkContext.defaultParallelism // groups))

    def dealt(side: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("id", "values"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        ).withColumn("length", F.size("values"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], t) for n, t in (("id", pa.int64()), ("range", pa.int32()), ("product", pa.int64()), ("found", pa.int64()))})
        i, j, product, found = best_in_ranges(left, right.sort_by("id"), k, same_label)
        return pa.table({"id": left["id"].to_numpy()[i], "range": j.astype(np.int32), "product": product, "found": found})

    keys = ["length", "group", "part"]
    lists = dealt(asked, "group", groups, "part", parts).groupBy(*keys).cogroup(dealt(held, "part", parts, "group", groups).groupBy(*keys))
    best = Window.partitionBy("id", "range").orderBy(F.desc("product"), "found")
    return lists.applyInArrow(meet, "id bigint, range int, product bigint, found bigint").withColumn(
        "rank", F.row_number().over(best)
    ).where(F.col("rank") <= k)


def comparable(vectors: DataFrame, id: str, label: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``values``, floor(scale * x) of each component, of the rows that can be scored."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < LONGEST))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
    rows = rows.select(
        F.col(id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("values"),
    )
    return rows.where(F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x) < LONGEST)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` of other labels.

    A negative's score is between ``least`` and ``most`` percent of the
    positive's.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; equal scores
    rank by smaller id, and pairs without such negatives give no rows.

    Rows with a null id, label or vector, an empty vector, a null or
    non-finite component, or a scaled length above 2^30 take no part.  Vectors
    meet only others of their own length.  If an anchor's id repeats, its
    greatest row is the anchor; rows with the anchor's own id are never its partners.
    """
    known = staged(with_codes(comparable(vectors, id, label, vector, scale)), "coded-vectors")
    asked = comparable(vectors.where(is_anchor), id, label, vector, scale).groupBy("id").agg(F.max(F.struct("values", "label")).alias("row"))
    anchors = staged(asked.select("id", "row.*"), "anchors")
    everything = anchors.withColumn("lows", F.array(F.lit(NONE + 1))).withColumn("highs", F.array(F.lit(np.iinfo(np.int64).max)))
    pairs = staged(search(everything, known, positives, same_label=True), "positives")

    def percent(of: int) -> Column:
        return F.col("product").cast("decimal(20,0)") * of / 100  # a bigint may not hold 100 products

    ranges = pairs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.ceil(percent(least)).cast("bigint").alias("low"), F.floor(percent(most)).cast("bigint").alias("high")
    ))).alias("r")).select("id", F.col("r.low").alias("lows"), F.col("r.high").alias("highs"))
    padded = [F.concat(c, F.array_repeat(F.lit(v).cast("bigint"), F.lit(positives) - F.size(c))).alias(c) for c, v in (("lows", 1), ("highs", 0))]
    found = search(anchors.join(ranges, "id").select("id", "label", "values", *padded), known, negatives, same_label=False).select(
        F.col("id").alias("anchor_id"), (F.col("range") + 1).alias("nth"), "rank", F.col("found").alias("negative_id"), F.col("product").alias("negative_score")
    )
    matches = pairs.select(
        F.col("id").alias("anchor_id"), F.col("rank").alias("nth"), F.col("found").alias("positive_id"), F.col("product").alias("positive_score")
    )
    return found.join(matches, ["anchor_id", "nth"]).drop("nth")
