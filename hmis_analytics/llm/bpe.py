"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

A text is cut into pieces by the vocabulary's pattern. Each piece becomes a
doubly linked list of byte symbols; a priority queue holds the merges of
neighbours by rank and then position. An entry whose symbols have changed
since it was queued is stale and skipped, so a piece of n bytes takes
O(n log n) steps however long it is. Decoding concatenates the vocabulary's
byte strings.

The vocabulary file is read once by the caller's process and travels with
the tasks, so executors need no access to it. Its size is fixed by the file.

Defined results: a NULL text counts as empty and has no tokens; special
tokens written out in a text become their ids; columns of the input named
like a result are replaced.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from hmis_analytics.llm.frames import with_fields

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Letters and numbers that Unicode gained after version 16, which these vocabularies cut as other characters.
_NEWER = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 "
    "16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 "
    "1B168-1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 "
    "1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E-2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
NEWER = "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in _NEWER.split())


def piece_pattern(letter: str, number: str) -> str:
    """How byte-level vocabularies cut a text: contractions, letters, numbers, others, white space."""
    other = rf"(?:(?!{letter}|{number})[^{_SPACE}])"
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"


_any_script = regex.compile(piece_pattern(r"\p{L}", r"\p{N}"), regex.DOTALL).findall
_newer_script = regex.compile(
    piece_pattern(rf"(?:(?![{NEWER}])\p{{L}})", rf"(?:(?![{NEWER}])\p{{N}})"), regex.DOTALL
).findall
_newer = regex.compile(f"[{NEWER}]").search
#: Latin letters without those characters that Python's own patterns take for letters but are numbers.
_beyond_latin = re.compile("[^\x00-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]").search
_latin = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\t-\r \x85\xa0\w]|_)+|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"
).findall


def pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded on their own."""
    if not _beyond_latin(text):
        return _latin(text)
    return _newer_script(text) if _newer(text) else _any_script(text)


#: Pieces whose encoding a worker remembers; it forgets all of them when full.
REMEMBERED = 100_000


def _byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in set(printable))
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


class _Pieces(dict):
    """Encoded pieces as little-endian int32 ids; a missing one is encoded."""

    def __init__(self, encode, most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._most:
            self.clear()
        ids = self[piece] = np.array(self._encode(piece.encode()), "<i4").tobytes()
        return ids


class BytePairCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        spec = json.loads(definition)
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.strings: dict[int, bytes] = {i: bytes(letters[c] for c in word) for word, i in vocabulary.items()}
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.strings |= {i: content.encode() for content, i in self._special.items()}
        self._bytes = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self._ranks: dict[int, int] = {}
        self._merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self._merged.append(vocabulary[left + right])
        self._pieces = _Pieces(self.merge, remembered)
        marks = "|".join(regex.escape(s) for s in sorted(self._special, key=len, reverse=True))
        self._cut = regex.compile(f"({marks})").split if marks else lambda text: [text]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        rank_of, merged, push, pop = self._ranks.get, self._merged, heapq.heappush, heapq.heappop
        symbols = [self._bytes[b] for b in piece]
        end = len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        pairs = enumerate(zip(symbols, symbols[1:], strict=False))
        # An entry has the rank in its high bits and the position in its low ones.
        queue = [rank << 32 | i for i, (a, b) in pairs if (rank := rank_of(a << 32 | b)) is not None]
        heapq.heapify(queue)
        while queue:
            best = pop(queue)
            i = best & 0xFFFFFFFF
            j = after[i]
            if j >= end or rank_of(symbols[i] << 32 | symbols[j]) != best >> 32:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged[best >> 32], -1
            j = after[i] = after[j]
            if j < end:
                before[j] = i
                rank = rank_of(symbols[i] << 32 | symbols[j])
                if rank is not None:
                    push(queue, rank << 32 | i)
            j = before[i]
            if j >= 0:
                rank = rank_of(symbols[j] << 32 | symbols[i])
                if rank is not None:
                    push(queue, rank << 32 | j)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        parts = []
        for part in self._cut(text):
            if part in self._special:
                parts.append(np.array([self._special[part]], "<i4").tobytes())
            else:
                parts.extend(map(self._pieces.__getitem__, pieces(part)))
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(definition: str, remembered: int = REMEMBERED) -> BytePairCodec:
    """The codec of a vocabulary file's content, built once per process."""
    return BytePairCodec(definition, remembered)


def read_definition(path: str) -> str:
    """Content of a vocabulary file."""
    return Path(path).read_text(encoding="utf-8")


def _id_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, "i4")
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, "<i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))


def encode(
    docs: DataFrame,
    definition: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Add the token ids of each text and, if named, the text decoded from them.

    Workers remember the encoding of ``remembered`` pieces, at about 200 bytes each.
    """
    fields = {ids_col: ArrayType(IntegerType(), False)} | ({decoded_col: StringType()} if decoded_col else {})

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        own = codec(definition, remembered)
        ids = [own.encode(text or "") for text in batch.column(text_col).to_pylist()]
        texts = [pa.array([own.decode(i.tolist()) for i in ids], pa.string())] if decoded_col else []
        return [_id_lists(ids), *texts]

    return with_fields(docs, fields, add, text_col)


def decode(tokens: DataFrame, definition: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each list of token ids; a NULL list gives an empty text."""

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        own = codec(definition)
        return [pa.array([own.decode(ids or ()) for ids in batch.column(ids_col).to_pylist()], pa.string())]

    return with_fields(tokens, {text_col: StringType()}, add)
