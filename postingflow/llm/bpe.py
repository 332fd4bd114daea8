"""Byte-level BPE encoding and decoding with a given vocabulary file.

Each piece of text is a doubly linked list of symbols; a priority queue holds
the merge rank of every neighbouring pair, and entries whose symbols have
changed since are skipped.  Decoding joins the bytes of the vocabulary strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from postingflow.llm.arrow import add_columns

# How a byte-level vocabulary splits text before merging: contractions, runs
# of letters, digits or other characters with one leading space, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: A queue entry is a merge rank above the place of the pair; pairs that never merge come after all ranks.
PLACE_BITS = 32
PLACE, NO_MERGE = (1 << PLACE_BITS) - 1, 1 << 62

#: Distinct words whose ids a worker remembers; the memory is emptied beyond.
REMEMBERED = 1_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if visible, else the next one from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class WideSpace(Exception):
    """A space that touches more white space, so that the text around it is cut as a whole."""


class Words(dict):
    """Ids of words that follow a single space, 32 bits each, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise WideSpace
        ids = self[word] = self.encode(word)
        return ids


class Vocabulary:
    """Token ids, merge ranks and special tokens of a byte-level BPE file in JSON."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        ids: dict[str, int] = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.first = [ids[c] for c in characters]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in data["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank << PLACE_BITS for rank, (a, b) in enumerate(merges)}
        self.byte_ranks = {(a, b): self.ranks.get(x << 32 | y, NO_MERGE) for a, x in enumerate(self.first) for b, y in enumerate(self.first)}
        self.merged = [ids[a + b] for a, b in merges]
        self.bytes = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.pieces = regex.compile(PIECES)
        special = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.specials = re.compile(f"({special})") if special else None
        self.known = Words(self.spaced)

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece, merging the pair of lowest rank, leftmost first, until none is left.

        An entry of the queue is a rank with the place of the pair's first
        symbol; ``entries`` has the one that is valid now for each place.
        """
        data = piece.encode()
        ids = [*map(self.first.__getitem__, data)]
        entries = [rank + i for i, rank in enumerate(map(self.byte_ranks.__getitem__, zip(data, data[1:])))]
        queue = [entry for entry in entries if entry < NO_MERGE]
        if not queue:
            return ids
        heapify(queue)
        entries.append(NO_MERGE)
        end, rank_of, merged_of = len(ids), self.ranks.get, self.merged
        before, after = [*range(-1, end)], [*range(1, end + 2)]
        while queue:
            entry = heappop(queue)
            i = entry & PLACE
            if entries[i] != entry:
                continue  # one of the two symbols has changed since
            j = after[i]
            merged = ids[i] = merged_of[entry >> PLACE_BITS]
            ids[j] = -1
            entries[j] = entries[i] = NO_MERGE
            after[i] = k = after[j]
            before[k] = i
            if k < end and (rank := rank_of(merged << 32 | ids[k])) is not None:
                entries[i] = entry = rank + i
                heappush(queue, entry)
            if (h := before[i]) >= 0:
                if (rank := rank_of(ids[h] << 32 | merged)) is not None:
                    entries[h] = entry = rank + h
                    heappush(queue, entry)
                else:
                    entries[h] = NO_MERGE
        return [x for x in ids if x >= 0]

    def spaced(self, word: str) -> bytes:
        """Ids of a word after a space; a closing comma or full stop never merges with letters."""
        if word.isalpha():
            return packed(self.merge(" " + word))
        if word[-1] in ".," and word[:-1].isalpha():
            return self.known[word[:-1]] + packed([self.first[ord(word[-1])]])
        return self.cut(" " + word)

    def cut(self, text: str) -> bytes:
        return packed([x for piece in self.pieces.findall(text) for x in self.merge(piece)])

    def encode_packed(self, text: str) -> bytes:
        """The text's ids, 32 bits each."""
        known, out = self.known, []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(packed([self.special[part]]))
                continue
            start, *words = part.split(" ")
            try:
                if not start or start[-1].isspace():
                    raise WideSpace
                ids = b"".join(map(known.__getitem__, words))
                out += self.cut(start), ids
            except WideSpace:
                out.append(self.cut(part))
        if len(known) > REMEMBERED:
            known.clear()
        return b"".join(out)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary_of(definition: str) -> Vocabulary:
    """One vocabulary per Python worker, which serves many tasks."""
    return Vocabulary(definition)


def read_definition(path: str) -> str:
    """The vocabulary file's text: a small file that the driver reads and hands to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, definition: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text; a null or empty text has none.

    Special tokens written out in a text get their own id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        vocabulary = vocabulary_of(shared.value)

        def run(batch: pa.RecordBatch) -> list:
            ids = [vocabulary.encode_packed(value.as_py() or "") for value in batch.column(text)]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

        return run

    return add_columns(docs, f"`{out}` array<int>", make)


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that each list of ids stands for; a null list gives an empty text.

    Bytes that are no valid UTF-8 become U+FFFD; an id outside the vocabulary is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        vocabulary = vocabulary_of(shared.value)

        def run(batch: pa.RecordBatch) -> list:
            column = batch.column(ids)
            return [pa.array([vocabulary.decode(v.values.to_numpy(zero_copy_only=False).tolist() if v.is_valid else []) for v in column], pa.string())]

        return run

    return add_columns(docs, f"`{out}` string", make)
