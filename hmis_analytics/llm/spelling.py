"""Grouping of spelling variants: words one letter apart, and the common form each belongs to.

Words are numbered along two tries, one over the words and one over the
reversed words. A prefix is then one integer and a suffix another, and a word
with one position skipped is the pair (prefix node, suffix node). Two words
that share such a pair differ in that letter only; a word whose skipped pair
is a plain cut of another word has one letter more. So rows of integer pairs
that meet in a shuffle give exact neighbours, and no two words are ever
compared. A pair is shared by at most as many words as the alphabet has
letters, plus one, so no group grows with the data.

Tries are built by streams of sorted words that remember only the path to the
last word. Nodes of up to four letters are numbered by the letters
themselves, so words that differ in their first four letters can be numbered
by different tasks. A word's own node grows in code-point order, and serves
as its number.

Defined results: NULL and empty texts have no words; a NULL document id
counts as an empty one; repeated rows count again; an empty table gives no
rows. Very long runs of letters are words like others, and cost memory in
proportion to their length. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hmis_analytics.llm.frames import slices
from hmis_analytics.session import ensure_checkpoint_dir

MIN_LENGTH = 7
MIN_COUNT = 2
#: Of this many runs of letters, one loses a letter before words are counted.
SLIP_EVERY = 31
#: How many times more frequent than a word its form must be.
FORM_RATIO = 10

_RUNS = re.compile(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}").findall

# A node's number has its first four letters in the high 32 bits and a running number in the low 31.
_HEAD = 4
_LOW_BITS = 31

# How a row of integer pairs came about.
_WHOLE, _SKIPPED, _SKIPPED_AGAIN = 0, 1, 2


def slip(doc_id: str, run: str) -> str:
    """The run as it is counted: some lose a letter, chosen by document and run alike."""
    h = zlib.crc32(f"{doc_id}:{run}".encode())
    at = h % len(run)
    return run if h % SLIP_EVERY else run[:at] + run[at + 1 :]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of at least ``MIN_LENGTH`` letters that occur at least ``MIN_COUNT`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                # Bytes are lower-cased in A-Z only.
                for found, n in Counter(_RUNS((text or "").encode().lower().decode())).items():
                    word = slip(doc_id, found)
                    if len(word) >= MIN_LENGTH:
                        counts[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class Trie:
    """Numbers of the nodes on the path to each of a sorted stream of words."""

    def __init__(self) -> None:
        self._last, self._path, self._used = "", [0], 0

    def path(self, word: str) -> list[int]:
        """Node numbers of all prefixes, from the empty one to the word itself."""
        shared = len(commonprefix((self._last, word)))
        if shared < _HEAD:
            self._used = 0
        path = self._path[: shared + 1]
        for depth in range(shared + 1, min(len(word), _HEAD) + 1):
            letters = word[:depth].ljust(_HEAD, "\0").encode("latin-1")
            path.append(int.from_bytes(letters, "big") << _LOW_BITS)
        new = len(word) + 1 - len(path)
        if new > 0:
            last = path[_HEAD] + self._used
            path.extend(range(last + 1, last + new + 1))
            self._used += new
            if self._used >> _LOW_BITS:
                raise OverflowError(f"too many words start with {word[:_HEAD]!r}")
        self._last, self._path = word, path
        return path


def _sorted_by_head(words: DataFrame, key: str) -> DataFrame:
    return words.repartition(F.substring(key, 1, _HEAD)).sortWithinPartitions(key)


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie()
    for batch in batches:
        paths = [trie.path(w) for w in batch.column("word").to_pylist()]
        columns = [*batch.columns, pa.array([p[-1] for p in paths], pa.int64()), pa.array(paths, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "number", "prefixes"])


def _pair_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's pairs of prefix and suffix node, whole and with one letter skipped."""
    trie = Trie()
    for batch in slices(batches, "backwards"):
        prefixes, suffixes, kinds, sizes = [], [], [], []
        for backwards, before in zip(batch.column("backwards").to_pylist(), batch.column("prefixes").to_pylist(), strict=True):
            after = trie.path(backwards)[::-1]
            prefixes += before + before[:-1]
            suffixes += after + after[1:]
            kinds += [_WHOLE] * len(before)
            # Skipping any letter of a run of equal ones gives the same shorter word: only the first counts there.
            kinds.append(_SKIPPED)
            word = backwards[::-1]
            kinds += [_SKIPPED_AGAIN if a == b else _SKIPPED for a, b in zip(word, word[1:], strict=False)]
            sizes.append(len(before) * 2 - 1)
        repeated = [pa.array(np.repeat(batch.column(c).to_numpy(), sizes), pa.int64()) for c in ("number", "n")]
        arrays = [pa.array(prefixes, pa.int64()), pa.array(suffixes, pa.int64()), pa.array(kinds, pa.int8()), *repeated]
        yield pa.RecordBatch.from_arrays(arrays, ["prefix", "suffix", "kind", "number", "n"])


def _near_in_groups(prefix, suffix, kind, number, n) -> list[np.ndarray]:
    """Near words of each word within groups of equal pairs, whose rows stand from the best word to the worst."""
    starts = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])))
    sizes = np.diff(np.append(starts, len(prefix)))
    shared = np.repeat(sizes > 1, sizes)
    kind, number, n, sizes = kind[shared], number[shared], n[shared], sizes[sizes > 1]
    if not len(sizes):
        return [number, n, number, n]
    starts, row, none = np.cumsum(sizes) - sizes, np.arange(len(kind)), len(kind)

    def per_row(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, sizes)

    def first(rows: np.ndarray) -> np.ndarray:
        return per_row(np.minimum.reduceat(np.where(rows, row, none), starts))

    def count(rows: np.ndarray) -> np.ndarray:
        return per_row(np.add.reduceat(rows.astype("i8"), starts))

    whole, longer, skipped = kind == _WHOLE, kind == _SKIPPED, kind != _WHOLE
    best = first(skipped)
    other = np.where(row == best, first(skipped & (row != best)), best)
    near = np.where(whole, count(longer), count(skipped) - 1 + longer * count(whole))
    best = np.where(whole, first(longer), np.where(longer, np.minimum(other, first(whole)), other))
    found = near > 0
    best = best[found]
    return [number[found], near[found], number[best], n[best]]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and pair: how many near words it meets there, and the most frequent of them."""
    held: list[np.ndarray] | None = None

    def result(columns: list[np.ndarray]) -> pa.RecordBatch:
        arrays = [pa.array(c, pa.int64()) for c in _near_in_groups(*columns)]
        return pa.RecordBatch.from_arrays(arrays, ["number", "n_near", "form_number", "form_n"])

    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        # The last group may go on in the next batch.
        last = (columns[0] == columns[0][-1:]) & (columns[1] == columns[1][-1:])
        held = [c[last] for c in columns]
        if not last.all():
            yield result([c[~last] for c in columns])
    if held and len(held[0]):
        yield result(held)


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form), which doubles its reach with every round."""
    reach = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reach.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        reach = longer.drop("next")
        if longer.where("next is not null").isEmpty():
            return reach


def group_variants(words: DataFrame) -> DataFrame:
    """Each word's near words, form and root.

    ``words`` has distinct words of letters up to U+00FF and their counts n.
    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. A word's form is its most frequent near word (of equal
    ones the first in code-point order) if that is ``FORM_RATIO`` times as
    frequent; its root is where its chain of forms ends. Forms grow along a
    chain by that factor, so chains are short and have no cycles.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").where("word is not null").checkpoint()
    numbered = _sorted_by_head(words, "word").mapInArrow(_number_words, "word string, n long, number long, prefixes array<long>")
    backwards = numbered.select(F.reverse("word").alias("backwards"), "n", "number", "prefixes")
    pairs = _sorted_by_head(backwards, "backwards").mapInArrow(
        _pair_nodes, "prefix long, suffix long, kind byte, number long, n long"
    )
    met = pairs.repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix", F.desc("n"), "number")
    near = met.mapInArrow(_near_words, "number long, n_near long, form_number long, form_n long")
    best = F.max(F.struct("form_n", (-F.col("form_number")).alias("last"))).alias("best")
    near = near.groupBy("number").agg(F.sum("n_near").alias("n_near"), best)

    numbers = numbered.select("word", "n", "number").checkpoint()
    joined = numbers.join(near, "number", "left")
    follows = F.col("best.form_n") >= FORM_RATIO * F.col("n")
    joined = joined.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, -F.col("best.last")).alias("form_number"),
        F.when(follows, F.col("best.form_n")).alias("form_n"),
    )
    names = numbers.select(F.col("number").alias("form_number"), F.col("word").alias("form"))
    rows = joined.join(names, "form_number", "left").checkpoint()
    roots = _last_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
