"""Find benchmark items in documents, allowing for a share of edited characters.

An item with a budget of k edits is cut into k + 1 pieces.  If the item occurs
within the budget, at least one piece occurs unchanged, so only the places
around exact piece hits are compared, with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm.arrow import add_columns

#: Characters of items that travel to every task at a time; more items are matched in several passes.
ITEM_CHARACTERS = 16 * 1024 * 1024


def plain(text: str) -> str:
    """Lower case, with one space for any white space."""
    return " ".join(text.lower().split())


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    found = distance, 0
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(across | up) & full, up & across
        distance += bool(rise & last) - bool(fall & last)
        if distance < found[0]:
            found = distance, end
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((equal | down) | rise) & full, rise & (equal | down)
    return found


class Items:
    """An automaton over the pieces of all items; items under ``least`` characters must occur unchanged, as whole words."""

    def __init__(self, items: list[tuple[int, str]], edits: float, least: int) -> None:
        texts = {i: plain(t) for i, t in items}
        self.least = least
        self.items = {i: (t, int(edits * len(t)) if len(t) >= least else 0) for i, t in texts.items()}
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (text, budget) in self.items.items():
            cuts = [len(text) * n // (budget + 1) for n in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    places.setdefault(text[a:b], []).append((i, b))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        if places:
            self.pieces.make_automaton()

    def search(self, text: str) -> list[tuple[int, int]]:
        """Items that occur in the text within their budget, with the distance of a found place."""
        text, found = plain(text), {}
        if not len(self.pieces):
            return []
        looked: set[tuple[int, int]] = set()
        for at, where in self.pieces.iter(text):
            for i, end in where:
                start = at + 1 - end
                if i in found or (i, start) in looked:
                    continue
                looked.add((i, start))
                item, budget = self.items[i]
                if len(item) < self.least:
                    if not (text[at : at + 2][1:].isalnum() or start and text[start - 1].isalnum()):
                        found[i] = 0
                elif text.startswith(item, max(0, start)):
                    found[i] = 0
                elif (distance := closest(item, text[max(0, start - budget) : start + len(item) + budget])[0]) <= budget:
                    found[i] = distance
        return sorted(found.items())


def passes(benchmark: DataFrame) -> Iterator[list[tuple[int, int, str]]]:
    """The distinct items with a text, numbered, in groups of a size that can travel to every task."""
    usable = benchmark.where(F.trim("text") != "").select("item_id", "text").distinct()
    groups = 1 + (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARACTERS
    for n in range(groups):
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == n)
        yield [(i, *r) for i, r in enumerate(sorted(map(tuple, part.collect()), key=str))]


def contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, least: int = 20) -> DataFrame:
    """Which benchmark items occur in which documents: ``doc_id``, ``item_id`` and the least ``distance``, one row each.

    An item counts as found if some part of the text is within ``edits``
    times its length of it; both are compared in lower case with white space
    made even.  Items shorter than ``least`` characters must occur unchanged
    and as whole words.  Null and empty items and documents match nothing;
    rows that repeat a doc_id or item_id count as one document or item.
    """
    found = None
    for items in passes(benchmark):
        rows = matches(docs, items, edits, least)
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def without_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, least: int = 20) -> DataFrame:
    """``docs`` without the documents that ``contaminated`` finds, dropped as they are read."""
    flag = "_leaked"
    while flag in docs.columns:
        flag += "_"

    def marked(items: list[tuple[int, int, str]]):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def make():
            search = Items([(n, text) for n, _, text in shared.value], edits, least).search
            return lambda batch: [pa.array([bool(search(t.as_py() or "")) for t in batch.column("text")], pa.bool_())]

        return make

    for items in passes(benchmark):
        docs = add_columns(docs, f"`{flag}` boolean", marked(items)).where(~F.col(flag)).drop(flag)
    return docs


def matches(docs: DataFrame, items: list[tuple[int, int, str]], edits: float, least: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def make():
        search = Items([(n, text) for n, _, text in shared.value], edits, least).search
        name = {n: item for n, item, _ in shared.value}

        def run(batch: pa.RecordBatch) -> list:
            hits = [[{"item_id": name[n], "distance": d} for n, d in search(t.as_py() or "")] for t in batch.column("text")]
            return [pa.array(hits, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))]

        return run

    hits = add_columns(docs.select("doc_id", "text"), "hits array<struct<item_id: bigint, distance: int>>", make)
    return hits.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.item_id", "hit.distance")
