"""Language identification by compression.

Text compresses best after text of its own language: each language has a
zstandard dictionary of raw sample text, and the smallest output wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.arrow import add_columns

#: Text is compressed in pieces of this many bytes, so that a long text keeps
#: being compared with the dictionaries instead of with its own beginning.
PIECE = 4096
LEVEL = 9


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content dictionary per language, in order of its name."""

    samples: dict[str, bytes]


def filled(texts: list[bytes], size: int) -> bytes:
    """A dictionary to which all texts give equal parts, and the longer ones what short ones leave."""
    parts, room = [], size
    for i, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
        parts.append(text[: max(0, room // (len(texts) - i) - 1)])
        room -= len(parts[-1]) + 1
    return b"\n".join(parts)


def fit(labelled: DataFrame, sample_docs: int = 300, dictionary_bytes: int = 64 * 1024) -> LanguageModel:
    """Learn from rows with a ``text`` and a ``lang``; both must be non-null to count.

    About ``sample_docs`` documents per language are drawn by a hash of
    ``doc_id``.  Each gives a piece from a place drawn anywhere in its text, the
    longer the fewer documents a language has, up to ``dictionary_bytes`` a
    language.  All rows are counted first, so the draw is even over the table.
    """
    def drawn(salt: str) -> Column:
        return F.xxhash64("doc_id", F.lit(salt))

    counts = {r["lang"]: r["count"] for r in labelled.where("text is not null and lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({})
    chosen = {lang: min(sample_docs, n) for lang, n in counts.items()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, chosen[lang] / n)])[F.col("lang")]
    length = F.create_map(*[F.lit(x) for lang, n in chosen.items() for x in (lang, 4 * dictionary_bytes // n)])[F.col("lang")]
    start = 1 + F.pmod(drawn("place"), F.greatest(F.length("text") - length, F.lit(0)) + 1)
    rows = (
        labelled.where("text is not null and lang is not null")
        .where(F.shiftrightunsigned(drawn("dictionary"), 11) / F.lit(float(2**53)) < share)
        .select("lang", F.lower(F.substr("text", start.cast("int"), length)).alias("text")).collect()
    )
    samples: dict[str, list[bytes]] = {}
    for r in sorted(rows):
        samples.setdefault(r["lang"], []).append(r["text"].encode())
    return LanguageModel({lang: filled(texts, dictionary_bytes) for lang, texts in samples.items()})


def identify(docs: DataFrame, model: LanguageModel, narrow: float = 0.005, text: str = "text", prefix: str = "lang") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``, or under another prefix.

    The score grows with the margin: how much smaller the best output is
    than the second.  Documents with a margin below ``narrow`` are not accepted.
    A text that is null or has no letter is ``und``, scores 0 and is not
    accepted; so is any text if the model knows no language.  Of languages with
    equally small outputs the first by name is given, and not accepted.
    """
    names = list(model.samples)
    shared = docs.sparkSession.sparkContext.broadcast(model.samples)

    def make():
        compressors = []
        for lang in names:
            dictionary = zstandard.ZstdCompressionDict(shared.value[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress)

        def judge(value: str | None) -> tuple[str, float, bool]:
            if not names or not value or not any(map(str.isalpha, value)):
                return "und", 0.0, False
            data = value.lower().encode()
            pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
            sizes = sorted((sum(len(compress(p)) for p in pieces), lang) for lang, compress in zip(names, compressors))
            if len(sizes) == 1:
                return sizes[0][1], 1.0, True
            margin = 1 - sizes[0][0] / sizes[1][0]
            return sizes[0][1], margin / (margin + 0.05), margin >= narrow

        def run(batch: pa.RecordBatch) -> list:
            found = [judge(t.as_py()) for t in batch.column(text)]
            return [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

        return run

    return add_columns(docs, f"{prefix}_pred string, {prefix}_score double, {prefix}_accepted boolean", make)
