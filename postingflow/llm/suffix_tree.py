"""Language-model scoring with a probabilistic suffix tree over words.

The tree's symbols are the frequent words, the end of a text and one symbol
for all other words.  A state is a context of up to two symbols, kept only
if the next symbols after it diverge from those after its longest kept
suffix.  A word outside the alphabet is then told apart by its own frequency.

The tree alone knows nothing of what follows a rarer word.  So every run of
two or three words is counted too, however rare, in a table that grows with the
corpus, and their shares are mixed into what the tree expects.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm.arrow import staged, words
from postingflow.session import ship_package

DEPTH = 2
#: Least shares of all tokens for a word to be a symbol and for a context to be
#: tested.  They bound the alphabet to 2,500 words and the tree to 8,000 states;
#: all other words and contexts have their counts in the table of word runs.
SYMBOL_SHARE, CONTEXT_SHARE = 1 / 2500, 1 / 4000
#: Bits of a word run's hash: of ten billion distinct runs, one in thirty thousand shares its hash with another.
RUN_BITS = 48
#: The token that ends a text, which no word can equal, and the symbols' fixed places.
END = b"\n"
OTHER, END_SYMBOL = 0, 1
#: UTF-8 bytes of text in a block of documents that is numbered and scored at a time.
BLOCK_BYTES = 8 * 1024 * 1024
#: Blocks are large rows, so their size is looked at after each of them.
BLOCK_FILES = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(32 * 1024 * 1024)}


def packed(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed, their first bytes together, then their second ones and so on."""
    columns = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return len(numbers).to_bytes(8, "little") + pa.compress(columns.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    data, size = data.as_buffer(), np.dtype(kind).itemsize
    length = int.from_bytes(data.slice(0, 8).to_pybytes(), "little")
    if not length:
        return np.empty(0, kind)
    columns = np.frombuffer(pa.decompress(data.slice(8), length * size, "zstd"), np.uint8).reshape(size, length)
    return np.ascontiguousarray(columns.T).view(kind)[:, 0]


def packed_words(words: Iterable[bytes]) -> bytes:
    return packed(np.frombuffer(b" ".join(words), np.uint8))


def words_of(listed: pa.Scalar) -> list[bytes]:
    joined = unpacked(listed, np.uint8).tobytes()
    return joined.split(b" ") if joined else []


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, boolean ``learn``, ``text``) split into words once, in blocks.

    Each block has its distinct words in ``listed``, packed and END first, with their
    ``counts`` in the texts to learn from.  ``ids`` has all texts as places in that list,
    32 bits each and packed, every text followed by DEPTH ends; ``lengths`` are in words.
    """
    kind = next(f.dataType.simpleString() for f in docs.schema if f.name == "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        close = np.zeros(DEPTH, np.int32)
        held: list[tuple] = []
        size, place = 0, defaultdict(count().__next__)
        place[END]

        def finished(id_type: pa.DataType) -> pa.RecordBatch:
            doc_ids, learn, lengths, texts = zip(*held)
            learned = [t for t, wanted in zip(texts, learn) if wanted]
            counts = np.bincount(np.concatenate([close[:0], *learned]), minlength=len(place))
            counts[0] = len(learned)
            ids = packed(np.concatenate([part for t in texts for part in (t, close)]))
            return pa.RecordBatch.from_arrays([
                pa.array([block], pa.int64()), pa.array([doc_ids], pa.list_(id_type)), pa.array([learn], pa.list_(pa.bool_())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([ids], pa.binary()),
                pa.array([packed_words(place)], pa.binary()), pa.array([counts], pa.list_(pa.int64())),
            ], names=["block", "doc_ids", "learn", "lengths", "ids", "listed", "counts"])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, learn, text in zip(batch.column("doc_id"), batch.column("learn"), batch.column("text")):
                text = text.as_py()
                found = words(text)
                held.append((doc_id.as_py(), learn.as_py(), len(found), np.fromiter(map(place.__getitem__, found), np.int32, len(found))))
                size += len(text or "")
                if size >= BLOCK_BYTES:
                    yield finished(id_type)
                    block, held, size, place = block + 1, [], 0, defaultdict(count().__next__)
                    place[END]
        if held:
            yield finished(id_type)

    return docs.select("doc_id", F.coalesce("learn", F.lit(False)).alias("learn"), "text").mapInArrow(
        run, f"block bigint, doc_ids array<{kind}>, learn array<boolean>, lengths array<int>, ids binary, listed binary, counts array<bigint>"
    )


def symbols_of(words: list[bytes], alphabet: dict[bytes, int]) -> np.ndarray:
    """The symbol of each word of a block, whose first is END."""
    found = np.fromiter(map(alphabet.get, words, repeat(OTHER)), np.uint16, len(words))
    found[0] = END_SYMBOL
    return found


def symbol_row(ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The symbols of a block's texts, after DEPTH ends.

    So the first contexts of a text hold nothing of the text before it.
    """
    return np.concatenate([np.full(DEPTH, END_SYMBOL, np.uint16), symbols[ids]])


def is_token(lengths: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which places of a block are words, or the one end that counts, of a wanted text."""
    after = np.cumsum(lengths + DEPTH)
    found = np.repeat(wanted, lengths + DEPTH)
    for extra in range(1, DEPTH):
        found[after - extra] = False
    return found


def contexts(row: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` symbols before each position from DEPTH on, 16 bits each, the nearest lowest."""
    code = np.zeros(len(row) - DEPTH, np.uint64)
    for back in range(1, depth + 1):
        code |= row[DEPTH - back : len(row) - back].astype(np.uint64) << np.uint64(16 * (back - 1))
    return code


class SuffixTree:
    """States by depth, and the log10 probabilities of each state's next symbol."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.codes: list[np.ndarray] = []
        self.first: list[int] = []
        self.log10 = np.empty((0, size), np.float32)

    def states(self, row: np.ndarray) -> np.ndarray:
        """The deepest state that ends before each position from DEPTH on."""
        found = np.zeros(len(row) - DEPTH, np.int64)
        for depth, (codes, first) in enumerate(zip(self.codes, self.first)):
            if depth and len(codes):
                code = contexts(row, depth)
                at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                found = np.where(codes[at] == code, first + at, found)
        return found

    def grow(self, codes: np.ndarray, counts: np.ndarray, gain: float = 3.0, prior: float = 20.0) -> None:
        """Add the next depth: contexts with a row of next-symbol counts each.

        A context stays if its own distribution codes what follows it better
        than its parent's by ``gain`` nats for each distinct next symbol.  It
        is smoothed by its parent's, which weighs ``prior`` observations.
        """
        depth = len(self.codes)
        total = counts.sum(axis=1, keepdims=True)
        if not depth:
            chance = (counts + 1) / (total + self.size)
        else:
            parent = np.zeros(len(codes), np.int64)
            for d in range(1, depth):
                known, suffix = self.codes[d], codes & np.uint64((1 << 16 * d) - 1)
                if len(known):
                    at = np.minimum(np.searchsorted(known, suffix), len(known) - 1)
                    parent = np.where(known[at] == suffix, self.first[d] + at, parent)
            before = 10.0 ** self.log10[parent].astype(np.float64)
            with np.errstate(divide="ignore", invalid="ignore"):
                saved = np.where(counts > 0, counts * np.log(counts / total / before), 0).sum(axis=1)
            keep = saved >= gain * (counts > 0).sum(axis=1)
            codes, counts, total, before = codes[keep], counts[keep], total[keep], before[keep]
            chance = (counts + prior * before) / (total + prior)
        self.codes.append(codes)
        self.first.append(len(self.log10))
        self.log10 = np.concatenate([self.log10, np.log10(chance).astype(np.float32)])


def followers(blocks: DataFrame, alphabet: dict[bytes, int], size: int, tested: np.ndarray, depth: int) -> np.ndarray:
    """How often each of ``size`` symbols follows each of the ``tested`` contexts of one depth."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(tested) * size, np.int64)
        for batch in batches:
            for lengths, learn, ids, listed in zip(*(batch.column(n) for n in ("lengths", "learn", "ids", "listed"))):
                row = symbol_row(unpacked(ids, np.int32), symbols_of(words_of(listed), alphabet))
                counted = is_token(lengths.values.to_numpy(), learn.values.to_numpy(zero_copy_only=False))
                code, symbol = contexts(row, depth)[counted], row[DEPTH:][counted]
                at = np.minimum(np.searchsorted(tested, code), len(tested) - 1)
                known = tested[at] == code
                np.add.at(counts, at[known] * size + symbol[known], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["cell", "n"])

    found = blocks.select("lengths", "learn", "ids", "listed").mapInArrow(run, "cell bigint, n bigint")
    rows = found.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(tested) * size, np.int64)
    out[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(-1, size)


def fit_tree(blocks: DataFrame, alphabet: dict[bytes, int], single: np.ndarray) -> SuffixTree:
    """Grow the tree depth by depth; only contexts that are frequent enough are counted further.

    ``single`` has the number of times that each symbol occurs.
    """
    tree = SuffixTree(len(single))
    tested, tokens = np.zeros(1, np.uint64), single.sum()
    for depth in range(DEPTH + 1):
        counts = followers(blocks, alphabet, tree.size, tested, depth) if depth else single[None, :]
        tree.grow(tested, counts)
        context, symbol = np.nonzero(counts >= max(1, CONTEXT_SHARE * tokens))
        tested = np.sort(tested[context] << np.uint64(16) | symbol.astype(np.uint64))
        if not len(tested):
            break
    return tree


def dealt(words: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``words`` by the part that counts them, and where each part begins and ends."""
    part = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def words_elsewhere(blocks: DataFrame, parts: int, least: float) -> DataFrame:
    """How often each block's words occur in the texts to learn from of all other blocks.

    Returns ``block``, ``part`` and packed ``elsewhere``, in the order of ``dealt``.
    One row of each part has the number of its distinct words to learn from as
    ``vocabulary``, and as ``frequent`` those that occur ``least`` times or more, and END.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, listed, counts in zip(*batch.columns):
                words, counts = words_of(listed), counts.values.to_numpy()
                order, bounds = dealt(words, parts)
                pieces = [(packed_words(words[i] for i in order[a:b]), packed(counts[order[a:b]])) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(parts, block.as_py())), pa.array(np.arange(parts, dtype=np.int32)), *(pa.array(c, pa.binary()) for c in zip(*pieces)),
                ], names=["block", "part", "listed", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        counts = [unpacked(c, np.int64) for c in rows["counts"]]
        coded = pa.array((w for listed in rows["listed"] for w in words_of(listed)), pa.binary()).dictionary_encode()
        place, own = coded.indices.to_numpy(), np.concatenate(counts)
        totals = np.bincount(place, own).astype(np.int64)
        pieces = np.split(totals[place] - own, np.cumsum([len(c) for c in counts])[:-1])
        frequent = [{"word": w, "n": n} for w, n in zip(coded.dictionary.to_pylist(), totals.tolist()) if n >= least or w == END]
        rest = len(rows) - 1
        return pa.table({
            "block": rows["block"], "part": rows["part"], "elsewhere": pa.array(map(packed, pieces), pa.binary()),
            "vocabulary": pa.array([int((totals > 0).sum()), *[0] * rest], pa.int64()),
            "frequent": pa.array([frequent, *[[]] * rest], pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))),
        })

    counted = blocks.select("block", "listed", "counts").mapInArrow(count_words, "block bigint, part int, listed binary, counts binary")
    return counted.groupBy("part").applyInArrow(
        add, "block bigint, part int, elsewhere binary, vocabulary bigint, frequent array<struct<word: binary, n: bigint>>"
    )


def word_runs(ids: np.ndarray, words: list[bytes], token: np.ndarray) -> np.ndarray:
    """A hash of RUN_BITS of each token of a block with the word before it, then of each with the two before it, and so on to DEPTH."""
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    row = np.concatenate([np.full(DEPTH, hashed[0]), hashed[ids]])
    run, found = row[DEPTH:], []
    for back in range(1, DEPTH + 1):
        run = run * np.uint64(0x9E3779B97F4A7C15) + row[DEPTH - back : len(row) - back]
        found.append(run[token] >> np.uint64(64 - RUN_BITS))
    return np.concatenate(found)


def runs_elsewhere(blocks: DataFrame, parts: int) -> DataFrame:
    """How often each block's distinct word runs occur in the texts to learn from of all other blocks.

    The hashes are dealt to the parts by range.  Returns ``block``, ``part`` and
    packed ``elsewhere``: in order of ``part`` they are in order of the hashes.
    """
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << RUN_BITS) // parts)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lengths, learn, ids, listed in zip(*batch.columns):
                lengths = lengths.values.to_numpy()
                token = is_token(lengths, np.ones(len(lengths), bool))
                learned = np.repeat(learn.values.to_numpy(zero_copy_only=False), lengths + 1)
                run = word_runs(unpacked(ids, np.int32), words_of(listed), token) << np.uint64(1) | np.tile(learned, DEPTH)
                run.sort()
                starts = np.flatnonzero(np.r_[True, run[1:] >> np.uint64(1) != run[:-1] >> np.uint64(1)])
                counts = np.add.reduceat(run & np.uint64(1), starts).astype(np.uint32)
                run = run[starts] >> np.uint64(1)
                bounds = np.r_[0, np.searchsorted(run, edges), len(run)]
                pieces = [(packed(np.diff(run[a:b], prepend=np.uint64(0))), packed(counts[a:b])) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(parts, block.as_py())), pa.array(np.arange(parts, dtype=np.int32)), *(pa.array(c, pa.binary()) for c in zip(*pieces)),
                ], names=["block", "part", "steps", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        runs, counts = [np.cumsum(unpacked(r, np.uint64)) for r in rows["steps"]], [unpacked(r, np.uint32) for r in rows["counts"]]
        _, place = np.unique(np.concatenate(runs), return_inverse=True)
        own = np.concatenate(counts)
        elsewhere = np.bincount(place, own).astype(np.int64)[place] - own
        pieces = np.split(elsewhere, np.cumsum([len(r) for r in runs])[:-1])
        return rows.select(["block", "part"]).append_column("elsewhere", pa.array(map(packed, pieces), pa.binary()))

    counted = blocks.select("block", "lengths", "learn", "ids", "listed").mapInArrow(count_runs, "block bigint, part int, steps binary, counts binary")
    return counted.groupBy("part").applyInArrow(add, "block bigint, part int, elsewhere binary")


def score_texts(docs: DataFrame, weight: float = 0.1) -> DataFrame:
    """Score every text by a model learned from the rows whose boolean ``learn`` is true.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (words on their own, one added to each count) and ``score``
    (the tree and all word runs), both log10 probabilities of the text and its end.  A null text
    counts as empty: its only token is the end.  A null ``learn`` is false.

    What followed the last word in the texts to learn from, and then what
    followed the last two, takes ``weight`` of the probability that the tree gives.

    Counts of words and of their runs grow with the corpus, so no task holds them
    all: each block of documents is sent what the others count of its own.
    """
    ship_package(docs.sparkSession)
    blocks = staged(numbered(docs), "numbered-texts", **BLOCK_FILES)
    parts = max(1, blocks.count())  # so that a task holds about a block's worth of each
    tokens = blocks.select(F.explode("counts").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counted = staged(words_elsewhere(blocks, parts, max(1, SYMBOL_SHARE * tokens)), "word-counts")
    vocabulary = counted.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    frequent = {bytes(r["word"]): r["n"] for r in counted.select(F.explode("frequent").alias("f")).select("f.*").collect()}
    ends = frequent.pop(END, 0)
    names = sorted(frequent)
    alphabet = {w: i for i, w in enumerate(names, END_SYMBOL + 1)}
    others = tokens - ends - sum(frequent.values())
    single = np.array([others, ends, *map(frequent.get, names)])
    tree = fit_tree(blocks, alphabet, single)
    own = np.log10(tokens + vocabulary + 1)
    among_others = np.log10(others + vocabulary - len(frequent) - (ends > 0) + 1)
    shared = docs.sparkSession.sparkContext.broadcast((alphabet, tree))

    def score(block: pa.Table, sent: pa.Table) -> pa.Table:
        alphabet, tree = shared.value
        sent = sent.sort_by([("runs", "ascending"), ("part", "ascending")])["elsewhere"]
        lengths, doc_ids, learn, counts = (block[n].combine_chunks()[0].values for n in ("lengths", "doc_ids", "learn", "counts"))
        listed = words_of(block["listed"][0])
        symbols = symbols_of(listed, alphabet)
        count_of = counts.to_numpy().copy()
        count_of[dealt(listed, parts)[0]] += np.concatenate([unpacked(n, np.int64) for n in sent[:parts]])
        alone = np.log10(count_of + 1)
        ids, lengths = unpacked(block["ids"][0], np.int32), lengths.to_numpy()
        row = symbol_row(ids, symbols)
        token = is_token(lengths, np.ones(len(lengths), bool))
        first = np.cumsum(lengths + DEPTH) - lengths - DEPTH
        chance = 10.0 ** (tree.log10[tree.states(row), row[DEPTH:]] + np.where(symbols == OTHER, alone - among_others, 0)[ids])
        _, place = np.unique(word_runs(ids, listed, token), return_inverse=True)
        learned = np.repeat(learn.to_numpy(zero_copy_only=False), lengths + 1)
        totals = np.bincount(place, np.tile(learned, DEPTH)) + np.concatenate([unpacked(n, np.int64) for n in sent[parts:]])
        seen = count_of[ids]
        for run in np.split(place, DEPTH):
            before = np.r_[ends, seen[:-1]]  # a text's first word follows ends only
            seen = np.full(len(ids), ends)
            seen[token] = totals[run]
            chance = np.where(before > 0, (1 - weight) * chance + weight * seen / np.maximum(before, 1), chance)
        return pa.table({
            "doc_id": doc_ids,
            "learn": learn,
            "n_tokens": pa.array(lengths + 1, pa.int64()),
            "n_known": pa.array(np.add.reduceat((count_of > 0)[ids] & token, first, dtype=np.int64)),
            "train_tokens": pa.array(np.full(len(lengths), tokens), pa.int64()),
            "base_score": pa.array(np.add.reduceat((alone - own)[ids] * token, first)),
            "score": pa.array(np.add.reduceat(np.log10(chance) * token, first)),
        })

    sent = counted.select("block", "part", "elsewhere", F.lit(False).alias("runs")).unionByName(runs_elsewhere(blocks, parts).withColumn("runs", F.lit(True)))
    kind = next(f.dataType.simpleString() for f in docs.schema if f.name == "doc_id")
    return blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
