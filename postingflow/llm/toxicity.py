"""Toxicity by multiple-instance learning: a text is toxic if any of its sentences is.

Labels exist for whole texts only.  Each sentence has a probability, a text's
score is the noisy-or of its sentences, and fitting that score to the labels
teaches the model which sentences offend.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm.arrow import add_columns

SENTENCE = re.compile(r"[^.!?\n]+")
#: Letters of a word's beginning that count as features beside the whole word.
BEGINNINGS = (4, 5)
#: A feature must occur in this many sampled documents, and the score of a sentence starts here.
LEAST_DOCS, START = 5, -8.0
#: Distinct words whose weight a task remembers; the memory is emptied beyond.
REMEMBERED = 500_000


def features(word: str) -> list[int]:
    """Hashes of the word without signs around it, and of its first letters."""
    core = word.strip("!\"#$%&'()*+,-/:;<=>@[]^_`{|}~").lower()
    found = [core, *(f"{core[:n]}*" for n in BEGINNINGS if len(core) >= n)] if core else []
    return [xxhash.xxh32_intdigest(f) >> 1 for f in found]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[int, float]
    start: float = START


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = 2500, rounds: int = 80, sparse: float = 2e-5) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``sample_docs`` labels of each class are drawn by a hash of
    ``doc_id``; every label is counted first, so the draw is even.  Only these
    few labels travel to the documents.  Null texts and labels do not count.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = dict(usable.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return ToxicityModel({}, START)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("toxicity")), 11) / F.lit(float(2**53))
    share = F.when(F.col("toxic") == 1, min(1.0, sample_docs / counts[1])).otherwise(min(1.0, sample_docs / counts[0]))
    drawn = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(usable.where(draw < share)), "doc_id")

    def make():
        def run(batch: pa.RecordBatch) -> list:
            bags = [[sorted({f for w in s.split() for f in features(w)}) for s in SENTENCE.findall(t.as_py())] for t in batch.column("text")]
            return [pa.array(bags, pa.list_(pa.list_(pa.int32())))]

        return run

    rows = add_columns(drawn.select("toxic", "text"), "bags array<array<int>>", make).select("toxic", "bags").toArrow()
    labels = rows["toxic"].to_numpy().astype(np.float64)
    bags = rows["bags"].combine_chunks()
    sentences = bags.flatten()
    names, feature = np.unique(sentences.flatten().to_numpy(), return_inverse=True)
    in_sentence = np.repeat(np.arange(len(sentences), dtype=np.int32), sentences.value_lengths().to_numpy())
    in_doc = np.repeat(np.arange(len(bags), dtype=np.int32), bags.value_lengths().to_numpy())
    pairs = np.unique(feature * len(bags) + in_doc[in_sentence])
    common = np.bincount(pairs // len(bags), minlength=len(names)) >= LEAST_DOCS
    number = np.cumsum(common) - 1
    used = common[feature]
    feature, in_sentence = number[feature[used]], in_sentence[used]
    importance = np.where(labels == 1, counts[1], counts[0]) / np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()) / sum(counts.values())

    weights, start = np.zeros(int(common.sum())), START
    moved, moved_start = np.full(len(weights), 1e-12), 1e-12
    for _ in range(rounds):
        z = start + np.bincount(in_sentence, weights[feature], len(sentences))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(in_doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags)))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * importance
        slope = pull[in_doc] * p
        by_feature = np.bincount(feature, slope[in_sentence], len(weights))
        moved += by_feature**2
        step = 0.5 / np.sqrt(moved)
        weights -= step * by_feature
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparse, 0)
        moved_start += slope.sum() ** 2
        start -= 0.3 * slope.sum() / np.sqrt(moved_start)
    return ToxicityModel({n: float(w) for n, w in zip(names[common].tolist(), weights) if w}, float(start))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``offending``, the sentences scored 0.5 or more.

    Each offending sentence has its ``start`` and ``length`` in characters and
    its ``score``.  A text without a sentence (null, empty, only full stops)
    scores like one sentence without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    class Weights(dict):
        def __missing__(self, word: str) -> float:
            weight = self[word] = sum(shared.value.weights.get(f, 0.0) for f in features(word))
            return weight

    def make():
        weights, start = Weights(), shared.value.start

        def judge(value: str) -> tuple[float, list[dict]]:
            found = [(m.start(), m.end() - m.start(), start + sum(map(weights.__getitem__, m.group().split()))) for m in SENTENCE.finditer(value)]
            p = 1 / (1 + np.exp(-np.clip([z for _, _, z in found] or [start], -50, 50)))
            return float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())), [
                {"start": a, "length": n, "score": float(x)} for (a, n, _), x in zip(found, p) if x >= 0.5
            ]

        def run(batch: pa.RecordBatch) -> list:
            if len(weights) > REMEMBERED:
                weights.clear()
            found = [judge(t.as_py() or "") for t in batch.column(text)]
            spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
            return [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], spans)]

        return run

    return add_columns(docs, "toxicity double, offending array<struct<start: int, length: int, score: double>>", make)
