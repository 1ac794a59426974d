"""Benchmark passages in training texts, found with an FM-index per shard.

Every shard of texts becomes one sequence of word numbers. Only words that
the benchmark uses matter: any other word ends a stretch, and stretches
shorter than the shortest test phrase are left out before indexing. All
phrases (windows of ten consecutive words of an item, or a whole shorter
item) are searched backwards together through wavelet-tree ranks;
occurrences are located by sampled suffix positions and merged into spans.

The benchmark's phrases travel with the tasks, in parts of about
``PART_BYTES`` of text. A benchmark of several parts is searched part by part:
each text carries a flag per word on to the next part, so that hits that
overlap count once, and the texts are stored between parts.

Defined results: words are runs of ASCII letters and digits and non-ASCII
characters, without regard to the case of A-Z; NULL and empty texts have no
words; items without words occur nowhere; repeated items each count; columns
named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from hmis_analytics.llm.fm_index import FMIndex
from hmis_analytics.llm.frames import with_fields
from hmis_analytics.llm.words import ALPHANUMERIC, text_bytes, words
from hmis_analytics.session import ensure_checkpoint_dir

# What a text carries from one part of the benchmark to the next.
_FLAGS, _ITEMS = "_hit_words", "_hit_items"

WINDOW = 10
PART_BYTES = 4_000_000


@dataclass
class Phrases:
    """Distinct test phrases by length, and the items each one comes from."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    phrase_items: dict[int, list[np.ndarray]]
    items: list[str]


def phrases(item_ids: list[str], texts: pa.Array, window: int = WINDOW) -> Phrases:
    """Test phrases of benchmark items."""
    found = words(texts, ALPHANUMERIC)
    vocabulary, numbers = np.unique(found.prints, return_inverse=True)
    rows: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[int]] = {}
    for i in range(len(item_ids)):
        own = numbers[found.first[i] : found.first[i + 1]] + 1  # 0 is for words outside the benchmark
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            rows.setdefault(size, []).append(own[k : k + size])
            owners.setdefault(size, []).append(i)
    by_length, phrase_items = {}, {}
    for size, own in rows.items():
        by_length[size], which = np.unique(np.array(own), axis=0, return_inverse=True)
        order = np.argsort(which, kind="stable")
        cuts = np.searchsorted(which[order], np.arange(1, len(by_length[size])))
        phrase_items[size] = [np.unique(x) for x in np.split(np.array(owners[size])[order], cuts)]
    return Phrases(vocabulary, by_length, phrase_items, item_ids)


def benchmark_parts(benchmark: DataFrame, window: int = WINDOW) -> Iterator[Phrases]:
    """Phrases of the whole benchmark table, one bounded part of its items at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    count = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    for part in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part).collect()
        yield phrases([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()), window)


def _number(prints: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Word numbers, 0 for words that the benchmark lacks."""
    if not len(vocabulary):
        return np.zeros(len(prints), "i8")
    at = np.minimum(np.searchsorted(vocabulary, prints), len(vocabulary) - 1)
    return np.where(vocabulary[at] == prints, at + 1, 0)


def occurrences(column: pa.Array, test: Phrases) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Byte starts and ends of the hit words' flags, and (text, item) pairs, of one shard.

    Returns the words' texts, a flag per word, and pairs of texts and items.
    """
    found = words(column, ALPHANUMERIC)
    rows = found.rows
    hit = np.zeros(len(rows) + 1, "i8")
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    shortest = min(test.by_length, default=0)
    if shortest and len(rows):
        number = _number(found.prints, test.vocabulary)
        # Stretches of benchmark words within one text.
        breaks = np.concatenate([[True], (number[1:] == 0) | (number[:-1] == 0) | (rows[1:] != rows[:-1])])
        begin = np.flatnonzero(breaks)
        size = np.diff(np.append(begin, len(rows)))
        long = (size >= shortest) & (number[begin] > 0)
        begin, size = begin[long], size[long]
        # Each stretch is followed by a 0, so that no phrase runs over its end.
        at = np.repeat(begin - np.cumsum(size + 1) + size + 1, size + 1) + np.arange((size + 1).sum())
        text = np.where(np.arange(len(at)) == np.repeat(np.cumsum(size + 1) - 1, size + 1), 0, number[np.minimum(at, len(rows) - 1)])
        index = FMIndex(text)
        for length, own in test.by_length.items():
            low, high = index.search(own)
            times = high - low
            which = np.repeat(np.arange(len(own)), times)
            place = at[index.locate(np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum()))]
            np.add.at(hit, place, 1)
            np.add.at(hit, place + length, -1)
            if len(place):
                seen = np.unique(np.stack([rows[place], which]), axis=1)
                items = [test.phrase_items[length][p] for p in seen[1]]
                pairs.append((np.repeat(seen[0], [len(x) for x in items]), np.concatenate(items)))
    return found, np.cumsum(hit)[:-1] > 0, pairs


def _cleaned(column: pa.Array, found, hit: np.ndarray) -> pa.Array:
    """The texts without the stretches from a first to a last hit word."""
    texts = column.to_pylist()
    data, at = text_bytes(column)
    rows = found.rows
    edge = np.diff(np.concatenate([[0], hit.view("i1"), [0]]))
    for a, b in zip(np.flatnonzero(edge == 1)[::-1], np.flatnonzero(edge == -1)[::-1], strict=True):
        # A run of hit words may go over several texts; each loses its own part.
        for row in range(rows[b - 1], rows[a] - 1, -1):
            first, last = max(a, found.first[row]), min(b, found.first[row + 1])
            if first < last:
                own = texts[row].encode() if isinstance(texts[row], str) else texts[row]
                texts[row] = own[: found.starts[first] - at[row]] + own[found.ends[last - 1] - at[row] :]
    return pa.array([t.decode() if isinstance(t, bytes) else t for t in texts], pa.string())


def _search(docs: DataFrame, test: Phrases, text_col: str, last: bool) -> DataFrame:
    """Search one part's phrases, on top of what earlier parts found; the last part's columns are the results."""
    later = _FLAGS in docs.columns

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(text_col)
        found, hit, pairs = occurrences(column, test)
        items: list[list[str]] = batch.column(_ITEMS).to_pylist() if later else [[] for _ in range(len(column))]
        if pairs:
            for row, item in np.unique(np.concatenate([np.stack(p) for p in pairs], axis=1), axis=1).T.tolist():
                items[row].append(test.items[item] or "")
        if later:
            hit = hit | np.frombuffer(b"".join(batch.column(_FLAGS).to_pylist()), bool)
        if not last:
            flags = [hit[a:b].tobytes() for a, b in zip(found.first, found.first[1:], strict=False)]
            return [pa.array(flags, pa.binary()), pa.array(items, pa.list_(pa.string()))]
        return [
            pa.array(np.diff(found.first), pa.int64()),
            pa.array(np.bincount(found.rows[hit], minlength=len(column)), pa.int64()),
            pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            _cleaned(column, found, hit) if hit.any() else column.cast(pa.string()),
        ]

    listed = ArrayType(StringType())
    fields = {"n_words": LongType(), "n_hit": LongType(), "items": listed, "clean_text": StringType()}
    return with_fields(docs, fields if last else {_FLAGS: BinaryType(), _ITEMS: listed}, add, text_col)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words in test phrases), ``items`` (ids as sorted strings) and ``clean_text``."""
    parts = benchmark_parts(benchmark, window)
    test = next(parts)
    for following in parts:
        ensure_checkpoint_dir(docs.sparkSession)
        docs = _search(docs, test, text_col, last=False).checkpoint()
        test = following
    return _search(docs, test, text_col, last=True).drop(_FLAGS, _ITEMS)
