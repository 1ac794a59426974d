"""Removal of passages that occur more than once, by suffix arrays of shards.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another. Comparing every position with
every other is avoided in two steps that lose none:

* The start of each such string falls to the smallest fingerprint of the
  shorter strings in it, at its first place. Equal strings have equal ones, so a stretch of
  starts needs company only from stretches of the same fingerprint. Whole
  stretches that are equal are settled at once.
* Stretches that share a fingerprint but differ meet in shards, each with a
  suffix array refined as by Larsson and Sadakane and common prefixes by
  Kasai's rule.
* Where the differing stretches of one fingerprint exceed a shard, as at the
  edges of a passage in very many texts, they are cut again into their single
  strings. These fall to the fingerprint of the whole string, so they spread
  over all tasks, and equal ones still meet.

Texts are known by a 64-bit fingerprint; copies of a text are settled
without looking inside. A stretch that many texts share leaves each slice of
the input once.

Defined results: NULL and empty texts have no bytes and lose none; texts
shorter than ``length`` lose none; of repeated texts every copy is removed,
as the rule says; columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from hmis_analytics.llm.frames import slices, with_fields
from hmis_analytics.llm.suffixes import byte_words, common_prefixes, suffix_array
from hmis_analytics.llm.words import Prints, text_bytes
from hmis_analytics.session import ensure_checkpoint_dir

LENGTH = 200
#: Bytes of the strings whose smallest fingerprint a position falls to.
GRAM = 80
#: Bytes of stretches that one suffix array takes.
SHARD_BYTES = 4_000_000

_FIELDS = [("least", LongType()), ("whole", LongType()), ("text_key", LongType()), ("start", IntegerType()), ("end", IntegerType())]
_STRETCHES = StructType([*(StructField(n, t) for n, t in _FIELDS), StructField("state", IntegerType())])
#: States of a stretch: alone in its slice, equal to others there, and settled as one of those others.
ALONE, SHARED, SETTLED = 0, 1, 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo("u8").max, "u8")
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(column: pa.Array, keys: np.ndarray, length: int, gram: int) -> list[np.ndarray]:
    """Stretches of starts with one smallest fingerprint, as the columns of ``_STRETCHES``."""
    data, at = text_bytes(column)
    if len(data) < length:
        return [np.zeros(0, t) for t in ("i8", "i8", "i8", "i4", "i4", "i4")]
    prints = Prints(data)
    grams = np.arange(len(data) - gram + 1)
    values = prints.of(grams, grams + gram)
    least = _sliding_least(values, length - gram + 1)
    row = np.repeat(np.arange(len(column)), np.diff(at))[: len(least)]
    fits = np.flatnonzero(np.arange(len(least)) + length <= at[row + 1])
    if not len(fits):
        return [np.zeros(0, t) for t in ("i8", "i8", "i8", "i4", "i4", "i4")]
    # Leaving the place of the smallest value ends a stretch too, so text that repeats itself has company.
    change = (np.diff(fits) > 1) | (np.diff(least[fits]) != 0) | (np.diff(row[fits]) != 0) | (values[fits] == least[fits])[:-1]
    begin = fits[np.append(True, change)]
    end = fits[np.append(change, True)] + length
    own = row[begin]
    return _with_state(least[begin], prints.of(begin, end), keys[own], begin - at[own], end - at[own])


def _with_state(value: np.ndarray, whole: np.ndarray, key: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Stretches of a slice as the columns of ``_STRETCHES``, like ones side by side."""
    order = np.lexsort((begin, key, whole, value))
    value, whole, key, begin, end = (c[order] for c in (value, whole, key, begin, end))
    same = np.append(False, (value[1:] == value[:-1]) & (whole[1:] == whole[:-1]))
    state = np.where(same, SETTLED, np.where(np.append(same[1:], False), SHARED, ALONE))
    return [value.view("i8"), whole.view("i8"), key, begin.astype("i4"), end.astype("i4"), state.astype("i4")]


def single_strings(column: pa.Array, keys: np.ndarray, cuts: list[list[dict]], length: int) -> list[np.ndarray]:
    """Every string of ``length`` bytes in the cuts of each text, as a stretch of its own fingerprint."""
    data, at = text_bytes(column)
    row = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
    first = np.array([c["start"] for own in cuts for c in own], "i8")
    many = np.array([c["end"] for own in cuts for c in own], "i8") - first - length + 1
    row, inner = np.repeat(row, many), np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    start = np.repeat(first, many) + inner
    prints = Prints(data).of(at[row] + start, at[row] + start + length)
    return _with_state(prints, prints, keys[row], start, start + length)


_MET = StructType([*_STRETCHES.fields, StructField("open", BooleanType())])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep stretches in company; those with only unlike company, and one of each like group there, stay open."""
    parts = []
    for batch in batches:
        columns = [batch.column(n).to_numpy() for n in _STRETCHES.names]
        settled = columns[-1] == SETTLED
        if settled.any():
            yield pa.RecordBatch.from_arrays([*(pa.array(c[settled]) for c in columns), pa.array(np.zeros(settled.sum(), bool))], _MET.names)
        parts.append([c[~settled] for c in columns])
    if not parts:
        return
    least, whole, key, start, end, state = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((start, key, whole, least))
    least, whole, key, start, end, state = (c[order] for c in (least, whole, key, start, end, state))
    twin = np.append(False, (least[1:] == least[:-1]) & (whole[1:] == whole[:-1]) & (key[1:] == key[:-1]) & (start[1:] == start[:-1]))
    # The same stretch may come from copies of its text in several slices.
    least, whole, key, start, end, state = (c[~twin] for c in (least, whole, key, start, end, state))
    like = np.append(False, (least[1:] == least[:-1]) & (whole[1:] == whole[:-1]))
    repeated = like | np.append(like[1:], False) | (state == SHARED)
    first = np.append(True, least[1:] != least[:-1])[: len(least)]
    group = np.cumsum(first) - 1
    unlike = (np.bincount(group, ~like) > 1)[group] if len(group) else like
    state = np.where(repeated, SETTLED, ALONE).astype("i4")
    opened = unlike & ~like
    keep = repeated | opened
    yield pa.RecordBatch.from_arrays([*(pa.array(c[keep]) for c in (least, whole, key, start, end, state)), pa.array(opened[keep])], _MET.names)


_BYTES = StructType([*(StructField(n, t) for n, t in _FIELDS), StructField("body", BinaryType())])
_SPANS = StructType([StructField("text_key", LongType()), StructField("start", IntegerType()), StructField("end", IntegerType())])


def _shard(bodies: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text of a shard, its suffix array, the starts that fit a string, and which of them repeat in it."""
    text = np.frombuffer(b"\xff".join([*bodies, b""]), "u1")
    word = byte_words(text)
    order, _ = suffix_array(word, 8)
    equal = common_prefixes(word, order, length) >= length
    sizes = np.array([len(b) for b in bodies])
    begin = np.cumsum(sizes + 1) - sizes - 1
    fits = np.zeros(len(text) + 1, "i8")
    np.add.at(fits, begin, 1)
    np.add.at(fits, begin + sizes - length + 1, -1)
    fits = np.cumsum(fits)[:-1] > 0
    again = np.zeros(len(text), bool)
    again[order] = equal | np.append(equal[1:], False)
    return text, order, fits, again & fits


def _found_in(text: np.ndarray, starts: np.ndarray, other: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which strings at ``starts`` occur in another shard, by binary search in its suffix array."""
    ahead = np.append(other, np.full(length, 255, "u1"))
    low, high = np.zeros(len(starts), "i8"), np.full(len(starts), len(order))

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sign of the first difference of two strings each, 0 for equal ones."""
        sign, left = np.zeros(len(a), "i8"), np.arange(len(a))
        for k in range(length):
            x, y = text[a[left] + k].astype("i8"), ahead[b[left] + k].astype("i8")
            sign[left] = np.sign(x - y)
            left = left[x == y]
            if not len(left):
                break
        return sign

    while (low < high).any():
        live = np.flatnonzero(low < high)
        middle = (low[live] + high[live]) // 2
        beyond = compare(starts[live], order[middle]) > 0
        low[live] = np.where(beyond, middle + 1, low[live])
        high[live] = np.where(beyond, high[live], middle)
    found = low < len(order)
    found[found] = compare(starts[found], order[low[found]]) == 0
    return found


def repeated_spans(rows: list[tuple[int, int, int, bytes]], length: int, shard_bytes: int = SHARD_BYTES) -> list[tuple[int, int, int]]:
    """(key, start, end) of what repeats among stretches (fingerprint, key, start, bytes), sorted by fingerprint."""
    shards: list[list[tuple[int, int, int, bytes]]] = [[]]
    held = 0
    for row in rows:
        if held and held + len(row[3]) > shard_bytes:
            shards.append([])
            held = 0
        shards[-1].append(row)
        held += len(row[3])
    built = [_shard([r[3] for r in shard], length) for shard in shards if shard]
    for i, (text, _, fits, again) in enumerate(built):
        for j, (other, order, _, _) in enumerate(built):
            # Stretches with one fingerprint lie side by side: only those shards can match.
            if i != j and shards[min(i, j)][-1][0] == shards[max(i, j)][0][0]:
                starts = np.flatnonzero(fits & ~again)
                again[starts[_found_in(text, starts, other, order, length)]] = True
    spans = []
    for shard, (_, _, _, again) in zip(shards, built, strict=False):
        edge = np.diff(np.concatenate([[0], again.view("i1"), [0]]))
        begin = np.cumsum([0, *(len(r[3]) + 1 for r in shard)])
        for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
            k = np.searchsorted(begin, a, "right") - 1
            offset = shard[k][2] - int(begin[k])
            spans.append((shard[k][1], int(a) + offset, int(b) - 1 + length + offset))
    return spans


def frequent_prints(met: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(least,): fingerprints whose open stretches exceed a shard."""
    sizes = met.where("open").groupBy("least").agg(F.sum((F.col("end") - F.col("start")).cast("long")).alias("size"))
    return sizes.where(F.col("size") > shard_bytes).select("least")


def find_repeats(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(text_key, start, end): bytes of distinct texts (text_key, text) covered by strings that occur elsewhere."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, first = np.unique(batch.column("text_key").to_numpy(), return_index=True)
            found = stretches(batch.column("text").take(pa.array(first)), keys, length, gram)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], _STRETCHES.names)

    # What is settled already needs no company and is spread by its text.
    place = F.when(F.col("state") == SETTLED, F.col("text_key")).otherwise(F.col("least"))
    met = texts.mapInArrow(cut, _STRETCHES).repartition(place).mapInArrow(_meet, _MET).checkpoint()
    spans = met.where(F.col("state") == SETTLED).select("text_key", "start", "end")

    def with_cuts(stretches: DataFrame) -> DataFrame:
        wanted = stretches.groupBy("text_key").agg(F.collect_list(F.struct("least", "whole", "start", "end")).alias("cuts"))
        return texts.join(wanted, "text_key").dropDuplicates(["text_key"])

    def cut_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, cuts = batch.column("text_key").to_numpy(), batch.column("cuts").to_pylist()
            found = single_strings(batch.column("text"), keys, cuts, length)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], _STRETCHES.names)

    opened = met.where("open")
    frequent = frequent_prints(met, shard_bytes).checkpoint()  # at most one for each shard's worth of input
    if not frequent.isEmpty():
        strings = with_cuts(opened.join(F.broadcast(frequent), "least", "left_semi")).mapInArrow(cut_again, _STRETCHES)
        again = strings.repartition(place).mapInArrow(_meet, _MET)
        spans = spans.unionAll(again.where(F.col("state") == SETTLED).select("text_key", "start", "end"))
        opened = opened.join(F.broadcast(frequent), "least", "left_anti")

    bodies = StructType([_BYTES["least"], _BYTES["text_key"], _BYTES["start"], _BYTES["body"]])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [
                (c["least"], key, c["start"], own[c["start"] : c["end"]])
                for key, text, cuts in zip(*(batch.column(n).to_pylist() for n in ("text_key", "text", "cuts")), strict=True)
                for own in [text.encode()]
                for c in cuts
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                bodies.names,
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0

        def settle(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
            spans = repeated_spans(rows, length, shard_bytes) if rows else []
            return pa.RecordBatch.from_arrays(
                [pa.array([s[k] for s in spans], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], _SPANS.names
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > shard_bytes and row[0] != held[-1][0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        yield settle(held)

    compared = (
        with_cuts(opened)
        .mapInArrow(fetch, bodies)
        .repartition("least")
        .sortWithinPartitions("least")
        .mapInArrow(compare, _SPANS)
    )
    return spans.unionAll(compared)


def remove_repeats(
    docs: DataFrame, text_col: str = "text", length: int = LENGTH, gram: int = GRAM, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Replace ``text_col`` by ``kept`` (the remaining bytes) with ``n_bytes``, ``n_removed`` and ``n_spans``."""
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumn(text_col, body).withColumn("text_key", F.xxhash64(body))
    texts = keyed.where(F.octet_length(text_col) >= length).select("text_key", F.col(text_col).alias("text"))
    copies = (
        texts.groupBy("text_key")
        .agg(F.count("*").alias("n"), F.first(F.octet_length("text")).alias("end"))
        .where("n > 1")
        .select("text_key", F.lit(0).alias("start"), "end")
    )
    spans = (
        find_repeats(texts, length, gram, shard_bytes)
        .unionAll(copies)
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    )

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        kept, counts = [], []
        for text, found in zip(batch.column(text_col).to_pylist(), batch.column("_spans").to_pylist(), strict=True):
            own, parts, done, removed, runs = text.encode(), [], 0, 0, 0
            last = -1  # end of the last removed run
            for span in found or ():
                if span["start"] > last:
                    parts.append(own[done : span["start"]])
                    runs += 1
                    removed += span["end"] - span["start"]
                elif span["end"] > last:
                    removed += span["end"] - last
                last = done = max(last, span["end"])
            kept.append(b"".join([*parts, own[done:]]))
            counts.append((len(own), removed, runs))
        return [pa.array(kept, pa.binary()), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3))]

    fields = {"kept": BinaryType(), "n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType()}
    return with_fields(keyed.join(spans, "text_key", "left"), fields, cut, text_col).drop(text_col, "text_key", "_spans")
