"""How predictable each text is from the others: stupid backoff over n-gram counts.

Texts are dealt into blocks of about ``BLOCK_BYTES``. Each block's distinct
n-grams and their counts go to buckets by hash, are summed into the count
table of the whole corpus, and the totals go back to the blocks that asked.
There every word is scored by the longest n-gram ending in it that also
occurs in other texts, and the logarithms are summed per text. A frequent
n-gram reaches its bucket once per block, however often it occurs.

Defined results: words are runs of non-space characters without regard to
the case of A-Z; NULL and empty texts have no words and a NULL score; a
text's own words never count for itself, a repeated row's do; columns named
like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from hmis_analytics.llm.words import NOT_SPACE, mix, words

BLOCK_BYTES = 3_000_000
#: What a score is multiplied by for each word of context given up.
BACKOFF = 0.4

_ASKED = StructType([StructField("bucket", LongType()), StructField("block", LongType())] + [StructField(n, BinaryType()) for n in ("steps", "times")])
#: ``found``: a bit for each n-gram asked for, set if other blocks have it; ``elsewhere``: how often, for those only.
_TOTALS = StructType([StructField("block", LongType()), StructField("bucket", LongType()), StructField("found", BinaryType()), StructField("elsewhere", BinaryType())])
#: What tells n-grams of one bucket apart.
_IN_BUCKET = np.uint64((1 << 38) - 1)
#: Buckets per shuffle partition; a task holds one at a time.
BUCKETS = 4


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """Numbers as all their lowest bytes, then all the next ones: the high bytes are nearly all 0 and compress."""
    return numbers.astype("<u8").view("u1").reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(planes: bytes, width: int) -> np.ndarray:
    parts = np.frombuffer(planes, "u1").reshape(width, -1)
    out = np.zeros((parts.shape[1], 8), "u1")
    out[:, :width] = parts.T
    return out.reshape(-1).view("<u8")


class _Grams:
    """N-grams of a block of texts: ``of[k]`` has for each word its k + 1 words long n-gram, or -1."""

    def __init__(self, column: pa.Array, order: int, buckets: int):
        found = words(column, NOT_SPACE)
        self.rows, n = found.rows, len(found.prints)
        inner = np.arange(n) - found.first[:-1][self.rows] if n else np.zeros(0, "i8")
        every, places = [], []
        key = found.prints.copy()
        for k in range(order):
            if k:
                key[k:] = mix(key[k:] + found.prints[: n - k] * np.uint64(0x9E3779B97F4A7C15 + 2 * k)) if n > k else key[k:]
            places.append(np.flatnonzero(inner >= k))
            every.append(key[places[-1]])
        whole = np.concatenate(every)
        bucket = whole % np.uint64(buckets)
        # Sorted by bucket and then by the part that tells n-grams of a bucket apart.
        near = whole // np.uint64(buckets) & _IN_BUCKET
        self.keys, which = np.unique(bucket << np.uint64(40) | near, return_inverse=True)
        self.times = np.bincount(which, minlength=len(self.keys))
        self.of = []
        for place, own in zip(places, np.split(which, np.cumsum([len(p) for p in places])[:-1]), strict=True):
            self.of.append(np.full(n, -1))
            self.of[-1][place] = own


def _ask(block: pa.Table, order: int, buckets: int) -> pa.Table:
    grams = _Grams(block["text"].combine_chunks(), order, buckets)
    cuts = np.searchsorted(grams.keys, np.arange(buckets + 1, dtype="u8") << np.uint64(40))
    parts = [slice(cuts[b], cuts[b + 1]) for b in range(buckets)]
    # Keys travel as steps from one to the next.
    steps = [np.diff(grams.keys[p] & _IN_BUCKET, prepend=np.uint64(0)) for p in parts]
    return pa.table(
        {
            "bucket": pa.array(range(buckets), pa.int64()),
            "block": pa.array([block["block"][0].as_py()] * buckets, pa.int64()),
            "steps": pa.array([_planes(s, 5) for s in steps], pa.binary()),
            "times": pa.array([_planes(grams.times[p], 4) for p in parts], pa.binary()),
        }
    )


def _total(bucket: int, parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Answers to all blocks that asked for n-grams of one bucket."""
    keys, which = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
    totals = np.bincount(which, np.concatenate([p[2] for p in parts]), len(keys)).astype("i8")
    found, elsewhere = [], []
    for part, own in zip(parts, np.split(which, np.cumsum([len(p[1]) for p in parts])[:-1]), strict=True):
        rest = totals[own] - part[2]
        found.append(np.packbits(rest > 0).tobytes())
        elsewhere.append(_planes(rest[rest > 0], 5))
    columns = [pa.array([p[0] for p in parts]), pa.array([bucket] * len(parts)), pa.array(found, pa.binary()), pa.array(elsewhere, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, _TOTALS.names)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's buckets one after the other; their rows come sorted by bucket."""
    bucket, parts = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if parts and row["bucket"] != bucket:
                yield _total(bucket, parts)
                parts = []
            bucket = row["bucket"]
            parts.append((row["block"], np.cumsum(_numbers(row["steps"], 5)), _numbers(row["times"], 4).astype("u4")))
    if parts:
        yield _total(bucket, parts)


def _elsewhere(grams: _Grams, answers: pa.Table, buckets: int) -> np.ndarray:
    """For each n-gram of a block, how often it occurs in other blocks."""
    cuts = np.searchsorted(grams.keys, np.arange(buckets + 1, dtype="u8") << np.uint64(40))
    out = np.zeros(len(grams.keys), "i8")
    for bucket, found, times in zip(*(answers[c].to_pylist() for c in ("bucket", "found", "elsewhere")), strict=True):
        own = out[cuts[bucket] : cuts[bucket + 1]]
        own[np.unpackbits(np.frombuffer(found, "u1"), count=len(own)) > 0] = _numbers(times, 5)
    return out


def _own_counts(rows: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """How often each word's n-gram occurs in the word's own text."""
    pairs = rows.astype("u8") << np.uint64(40) | gram.astype("u8")
    _, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
    return times[which]


def _score(block: pa.Table, answers: pa.Table, order: int, buckets: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed logarithms of each text of a block."""
    n = block.num_rows
    grams = _Grams(block["text"].combine_chunks(), order, buckets)
    if not len(grams.rows):
        return np.zeros(n, "i8"), np.zeros(n)
    totals = _elsewhere(grams, answers, buckets) + grams.times
    own_words = np.bincount(grams.rows, minlength=n)
    # Occurrences in other texts only.
    others = []
    for k in range(order):
        has = grams.of[k] >= 0
        others.append(np.zeros(len(grams.rows), "i8"))
        others[k][has] = totals[grams.of[k][has]] - _own_counts(grams.rows[has], grams.of[k][has])
    rest = np.maximum(size - own_words[grams.rows], 1)
    value = np.log(np.maximum(others[0], BACKOFF) / rest) + (order - 1) * np.log(BACKOFF)
    for k in range(1, order):
        # The context of a word's n-gram is the shorter n-gram ending in the word before.
        context = np.append(0, others[k - 1][:-1])
        seen = (others[k] > 0) & (context > 0)
        value[seen] = np.log(others[k][seen] / context[seen]) + (order - 1 - k) * np.log(BACKOFF)
    return own_words, np.bincount(grams.rows, value, n)


def score_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", order: int = 3) -> DataFrame:
    """(id, n_words, log_score, perplexity) of each row; ``order`` is the length of the longest n-grams."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    no_words = r"[^ \t-\r]+"
    size, total = texts.agg(F.sum(F.octet_length("text")), F.sum(F.regexp_count("text", F.lit(no_words)).cast("long"))).first()
    blocks = (size or 0) // BLOCK_BYTES + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(lambda block: _ask(block, order, buckets), _ASKED)
    totals = asked.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_sum_up, _TOTALS)
    result = StructType([StructField(id_col, LongType()), StructField("n_words", LongType()), StructField("log_score", DoubleType()), StructField("perplexity", DoubleType())])

    def answer(block: pa.Table, answers: pa.Table) -> pa.Table:
        count, score = _score(block, answers, order, buckets, int(total))
        none = count == 0
        return pa.table(
            {
                id_col: block["id"].combine_chunks(),
                "n_words": pa.array(count, pa.int64()),
                "log_score": pa.array(score, pa.float64(), mask=none),
                "perplexity": pa.array(np.exp(-score / np.maximum(count, 1)), pa.float64(), mask=none),
            }
        )

    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(answer, result)
