"""Sentence-piece encoding that keeps the source bytes of every piece, and decoding.

A text is first normalised: at each position the longest prefix that the
model's compiled character map holds is replaced, and every normalised byte
records the source byte it comes from. White space becomes a visible mark,
so the normalised text can be cut before each mark that starts a word, and
neighbouring symbols merge by score within a cut. Each piece then projects
back, through the recorded alignment, to the span of source bytes it stands
for. Decoding concatenates the pieces' strings.

The model file is read once by the caller's process and travels with the
tasks. Its size is fixed by the file.

Defined results: a NULL text counts as empty; an empty text has no piece but
the end id, if asked for; a character that the model lacks is spelled in
bytes, of which the last has the character's span and the others are empty;
repeated rows are encoded alike. A text is held whole by one task, at about
fifty bytes of memory per byte of text. Columns named like a result are
replaced, whatever their case.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from hmis_analytics.llm.frames import with_fields

MARK = "▁"
_MARK_BYTES = np.frombuffer(MARK.encode(), "u1")

#: Cuts whose encoding a worker remembers, if no longer than ``REMEMBERED_LENGTH``; it forgets all when full.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 40

# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Models that merge by score have this type.
BPE_MODEL = 2


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = number() if kind == 2 else 4 if kind == 5 else 8
        value = message[at : at + size]
        at += size
        yield key >> 3, struct.unpack("<f", value)[0] if kind == 5 else value


def read_character_map(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map: a double-array trie over UTF-8 bytes, then the new strings."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, strings = np.frombuffer(compiled[4 : 4 + size], "<u4").astype("i8"), compiled[4 + size :]

    def step(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    labels, rules = np.arange(1, 256), {}
    open_nodes = [(b"", step(int(units[0])))]
    while open_nodes:
        prefix, base = open_nodes.pop()
        for label in labels[(units[base ^ labels] & 0x800000FF) == labels].tolist():
            unit = int(units[base ^ label])
            key, below = prefix + bytes([label]), base ^ label ^ step(unit)
            if unit & 256:
                start = int(units[below]) & 0x7FFFFFFF
                rules[key.decode()] = strings[start : strings.index(0, start)].decode()
            open_nodes.append((key, below))
    return rules


class _Cuts(dict):
    """Encoded cuts as pairs of int32, a piece's id and its normalised bytes; a missing one is encoded."""

    def __init__(self, encode, most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, cut: str) -> bytes:
        pairs = np.array(self._encode(cut), "<i4").tobytes()
        if len(cut) <= REMEMBERED_LENGTH:
            if len(self) >= self._most:
                self.clear()
            self[cut] = pairs
        return pairs


class SentencePieceCodec:
    """Encoder and decoder of one model file."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        parts: dict[int, list] = {}
        for number, value in _fields(model):
            parts.setdefault(number, []).append(value)
        trainer = dict(_fields(b"".join(parts.get(2, []))))
        rules = dict(_fields(b"".join(parts.get(3, []))))
        pieces = [dict(_fields(p)) for p in parts[1]]
        kinds = [p.get(3, NORMAL) for p in pieces]
        if trainer.get(3) != BPE_MODEL or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE} or BYTE not in kinds:
            raise ValueError("only models that merge by score and spell unknown characters in bytes are supported")
        self.end_id: int = trainer.get(42, 2)
        self._prefixed, self._trimmed = bool(rules.get(3, 1)), bool(rules.get(4, 1))

        names = [p[1].decode() for p in pieces]
        self._ids = {name: i for i, (name, kind) in enumerate(zip(names, kinds, strict=True)) if kind == NORMAL}
        scores = {name: pieces[i].get(2, 0.0) for name, i in self._ids.items()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {name: order[score] for name, score in scores.items()}
        spelled = [i for i, kind in enumerate(kinds) if kind == BYTE]
        self._bytes = {int(names[i][3:-1], 16): i for i in spelled}

        unknown = trainer.get(44, " ⁇ ".encode())
        shown = {NORMAL: lambda n: n.replace(MARK, " ").encode(), UNKNOWN: lambda n: unknown, CONTROL: lambda n: b""}
        shown[BYTE] = lambda n: bytes([int(n[3:-1], 16)])
        self.strings: list[bytes] = [shown[kind](name) for name, kind in zip(names, kinds, strict=True)]
        self._starts_marked = {i for name, i in self._ids.items() if name.startswith(MARK)}
        self._silent = {i for i, kind in enumerate(kinds) if kind == CONTROL}

        self._map = read_character_map(rules.get(2, b""))
        self._lengths: dict[str, list[int]] = {}
        for key in sorted(self._map, key=len, reverse=True):
            lengths = self._lengths.setdefault(key[0], [])
            if len(key) not in lengths:
                lengths.append(len(key))
        self._mapped = re.compile("[" + "".join(map(re.escape, self._lengths)) + "]").search if self._map else None

        # No merge crosses from a character to a mark, or touches a control character that no piece holds.
        if any(MARK in name.lstrip(MARK) for name in self._ids):
            self._cut = lambda text: [text] if text else []
        else:
            alone = "".join(re.escape(chr(c)) for c in range(32) if not any(chr(c) in n for n in self._ids))
            self._cut = re.compile(f"{MARK}*[^{MARK}{alone}]+|{MARK}+|[{alone}]+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+").findall
        self._cuts = _Cuts(self.merge, remembered)

    def _replaced(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the text after the character map, and the source byte of each."""
        if self._mapped is None or not self._mapped(text):
            data = np.frombuffer(text.encode(), "u1")
            return data, np.arange(len(data) + 1, dtype="i4")
        out, source, at, byte = [], [], 0, 0
        while at < len(text):
            found = self._mapped(text, at)
            plain = text[at : found.start() if found else len(text)].encode()
            out.append(plain)
            source.append(np.arange(byte, byte + len(plain), dtype="i4"))
            byte += len(plain)
            if not found:
                break
            at = found.start()
            size = next((n for n in self._lengths[text[at]] if text[at : at + n] in self._map), 0)
            old = text[at : at + max(size, 1)]
            new = self._map[old].encode() if size else old.encode()
            out.append(new)
            source.append(np.full(len(new), byte, "i4"))
            at, byte = at + len(old), byte + len(old.encode())
        return np.frombuffer(b"".join(out), "u1"), np.append(np.concatenate(source), np.int32(byte))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is encoded, and for each of its bytes, and its end, the source byte it comes from."""
        data, source = self._replaced(text)
        space = data == 32
        if self._trimmed and len(data):
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            solid = np.flatnonzero(~space)
            last = solid[-1] + 1 if len(solid) else 0
            keep[last:] = False
            data, space = data[keep], space[keep]
            source = np.append(source[:-1][keep], source[last])
        if not len(data):
            return "", source[-1:]
        if self._prefixed:
            data, space = np.append(np.uint8(32), data), np.append(True, space)
            source = np.append(source[:1], source)
        widths = np.where(space, len(_MARK_BYTES), 1)
        wide = np.repeat(data, widths)
        starts = (np.cumsum(widths) - widths)[space]
        for i, byte in enumerate(_MARK_BYTES):
            wide[starts + i] = byte
        return wide.tobytes().decode(), np.append(np.repeat(source[:-1], widths), source[-1])

    def merge(self, cut: str) -> list[tuple[int, int]]:
        """Ids of one cut's pieces, each with the number of normalised bytes it stands for."""
        rank_of, push, pop = self._ranks.get, heapq.heappush, heapq.heappop
        symbols = list(cut)
        end = len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        # An entry has the rank in its high bits and the position in its low ones.
        queue = [r << 32 | i for i in range(end - 1) if (r := rank_of(symbols[i] + symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            best = pop(queue)
            i = best & 0xFFFFFFFF
            j = after[i]
            if not symbols[i] or j >= end or rank_of(symbols[i] + symbols[j]) != best >> 32:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = symbols[i] + symbols[j], ""
            j = after[i] = after[j]
            if j < end:
                before[j] = i
                if (r := rank_of(symbols[i] + symbols[j])) is not None:
                    push(queue, r << 32 | i)
            j = before[i]
            if j >= 0 and (r := rank_of(symbols[j] + symbols[i])) is not None:
                push(queue, r << 32 | j)
        out = []
        for symbol in filter(None, symbols):
            data = symbol.encode()
            if symbol in self._ids:
                out.append((self._ids[symbol], len(data)))
            else:
                out.extend((self._bytes[b], 0) for b in data[:-1])
                out.append((self._bytes[data[-1]], len(data)))
        return out

    def encode(self, text: str, end: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids and the first and past-the-last source byte of each; ``end`` adds the end id."""
        normal, source = self.normalise(text)
        pairs = np.frombuffer(b"".join(map(self._cuts.__getitem__, self._cut(normal))), "<i4").reshape(-1, 2)
        stops = np.cumsum(pairs[:, 1])
        ids, starts, ends = pairs[:, 0], source[stops - pairs[:, 1]], source[stops]
        if end:
            ids, starts, ends = np.append(ids, self.end_id), np.append(starts, source[-1]), np.append(ends, source[-1])
        return ids, starts, ends

    def _shown(self, ids: Iterable[int]) -> str:
        data = b"".join(map(self.strings.__getitem__, ids))
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "\ufffd", data.decode("utf-8", "surrogateescape"))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that form no character become U+FFFD each."""
        ids = list(ids)
        while ids and ids[-1] in self._silent:
            ids.pop()
        if self._silent.isdisjoint(ids):
            text = self._shown(ids)
        else:  # bytes on both sides of a control id form no character together
            text = "".join(self._shown(run) for silent, run in groupby(ids, self._silent.__contains__) if not silent)
        first = next((i for i in ids if i not in self._silent), None)
        return text[1:] if (self._prefixed or self._trimmed) and first in self._starts_marked else text


@lru_cache(maxsize=4)
def codec(model: bytes, remembered: int = REMEMBERED) -> SentencePieceCodec:
    """The codec of a model file's content, built once per process."""
    return SentencePieceCodec(model, remembered)


def read_model(path: str) -> bytes:
    """Content of a model file."""
    return Path(path).read_bytes()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype="i4")
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype("i4", copy=False), pa.int32()))


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    ids_col: str = "piece_ids",
    starts_col: str = "piece_starts",
    ends_col: str = "piece_ends",
    decoded_col: str | None = None,
    end: bool = True,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Add each text's piece ids and the UTF-8 byte spans of the text they stand for (end exclusive).

    ``decoded_col`` also names a column for the text decoded from the ids.
    """
    fields = dict.fromkeys([ids_col, starts_col, ends_col], ArrayType(IntegerType(), False))
    if decoded_col:
        fields[decoded_col] = StringType()

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        own = codec(model, remembered)
        rows = [own.encode(text or "", end) for text in batch.column(text_col).to_pylist()]
        texts = [pa.array([own.decode(row[0].tolist()) for row in rows], pa.string())] if decoded_col else []
        return [*(_lists([row[i] for row in rows]) for i in range(3)), *texts]

    return with_fields(docs, fields, add, text_col)


def decode_pieces(rows: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each list of piece ids; a NULL list gives an empty text."""

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        own = codec(model)
        return [pa.array([own.decode(ids or ()) for ids in batch.column(ids_col).to_pylist()], pa.string())]

    return with_fields(rows, {text_col: StringType()}, add)
