"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A text column's bytes lie in one buffer. Words are runs of bytes allowed by
a table of 256 flags; their 64-bit fingerprints come from running sums of
per-byte values times powers of a base, so that any stretch of the buffer is
fingerprinted in constant time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)

_BYTES = np.arange(256)
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Digits, letters and all bytes of non-ASCII characters.
ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: Values with A-Z read as a-z.
FOLDED = _VALUES.copy()
FOLDED[65:91] = _VALUES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, "i8")[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, "u1")[at[0] : at[-1]] if data is not None else np.zeros(0, "u1")
    return body, at - at[0]


_kept: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; a process keeps those of the longest buffer."""
    if len(_kept.get(int(base), ())) < max(n, 1):
        out = np.full(n + n // 4 + 1, base, "u8")
        out[0] = 1
        _kept[int(base)] = np.multiply.accumulate(out)
    return _kept[int(base)][:n]


class Prints:
    """Fingerprints of stretches of one buffer."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _VALUES):
        self._sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(values[data] * powers(_BASE, len(data)), out=self._sums[1:])
        self._back = powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


@dataclass
class Words:
    """Words in text order: where they lie, their fingerprints, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    prints: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(column: pa.Array, allowed: np.ndarray, fold: bool = True) -> Words:
    """Words of each text of a column, made of ``allowed`` bytes; ``fold`` ignores the case of A-Z."""
    data, at = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = allowed[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = at[:-1][np.diff(at) > 0]  # a word never runs over into the next text
    begins[edges] = inside[1:-1][edges]
    edges = at[1:][np.diff(at) > 0] - 1
    stops[edges] = inside[1:-1][edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    prints = Prints(data, FOLDED if fold else _VALUES).of(starts, ends)
    return Words(starts, ends, prints, np.searchsorted(starts, at))
