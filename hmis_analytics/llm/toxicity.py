"""Toxicity of texts from subword embeddings.

A text is read in short windows of words. Each word of a window is a bag of
character n-grams, hashed into a table of embeddings; the window's average
embedding goes through a linear softmax. Embeddings and softmax are trained
together in numpy, so a misspelt or inflected insult that was never seen
shares most of its n-grams with seen ones. A text scores as its worst window
does: one insult in a long text is not averaged away.

Training takes at most ``MAX_TEXTS`` labelled texts per class, of at most
``MAX_LENGTH`` characters each and chosen by a hash of their ids; that
bounds the one task that trains. Which window of a toxic text is the toxic one
is not labelled: a first pass marks all of them, later passes only the worst
one of each text.

Defined results: NULL and empty texts have no window and score as an empty
window does, near 0; repeated rows score alike; without labels of both
classes every text scores 0; columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hmis_analytics.llm.frames import slices, with_fields
from hmis_analytics.llm.words import ALPHANUMERIC, FOLDED, mix, powers, text_bytes, words

#: Bounds of the training sample: texts per class, and characters of a text that may be in it.
MAX_TEXTS = 1500
MAX_LENGTH = 4000

WINDOW = 4
BATCH = 6000
LEAST_BATCHES = 20
SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 8

_STEP = np.uint64(0xA0761D6478BD642F)
_MODEL = pa.schema([("weights", pa.binary()), ("bias", pa.float64())])


@dataclass
class Bags:
    """Subword features of distinct words: word i has ``features[at[i]:at[i + 1]]``."""

    features: np.ndarray
    at: np.ndarray


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Bags:
    """N-gram buckets of words, each between a leading and a closing mark."""
    lengths = ends - starts + 2
    at = np.concatenate([[0], np.cumsum(lengths)])
    marked = np.full(at[-1], FOLDED[60], "u8")
    inner = np.arange(at[-1]) - np.repeat(at[:-1], lengths)
    body = (inner > 0) & (inner < np.repeat(lengths, lengths) - 1)
    marked[body] = FOLDED[data[(np.repeat(starts, lengths) + inner - 1)[body]]]
    marked[at[1:] - 1] = FOLDED[62]
    left = np.repeat(at[1:], lengths) - np.arange(at[-1])
    owner = np.repeat(np.arange(len(starts)), lengths)
    found, owners, rolling = [], [], np.zeros(at[-1], "u8")
    scale = powers(_STEP, max(SIZES))
    for n in range(1, max(SIZES) + 1):
        reach = len(marked) - n + 1
        if reach <= 0:
            break
        rolling[:reach] += marked[n - 1 :] * scale[n - 1]
        if n in SIZES:
            fits = np.flatnonzero(left[:reach] >= n)
            found.append((mix(rolling[fits]) >> np.uint64(40)).astype("i8") % BUCKETS)
            owners.append(owner[fits])
    features = np.concatenate(found) if found else np.zeros(0, "i8")
    owners = np.concatenate(owners) if owners else np.zeros(0, "i8")
    order = np.argsort(owners, kind="stable")
    return Bags(features[order], np.searchsorted(owners[order], np.arange(len(starts) + 1)))


def windows(column: pa.Array) -> tuple[Bags, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' subwords; for each word its distinct word and its window; for each window its text."""
    found = words(column, ALPHANUMERIC)
    _, first, which = np.unique(found.prints, return_index=True, return_inverse=True)
    data, _ = text_bytes(column)
    bags = subwords(data, found.starts[first], found.ends[first])
    rows = found.rows
    inner = np.arange(len(rows)) - found.first[:-1][rows]
    opens = inner % WINDOW == 0
    return bags, which, np.cumsum(opens) - 1, rows[opens]


def sliced_windows(column: pa.Array) -> tuple[Bags, np.ndarray, np.ndarray, np.ndarray]:
    """``windows`` of a long column, read in slices; a word of several slices has its subwords in each."""
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    features, at, which, window, text = [], [np.zeros(1, "i8")], [], [], []
    n_features = n_words = n_windows = n_texts = 0
    for part in slices(iter([batch]), "text"):
        bags, own_which, own_window, own_text = windows(part.column("text"))
        features.append(bags.features.astype("i4"))
        at.append(bags.at[1:] + n_features)
        which.append(own_which + n_words)
        window.append(own_window + n_windows)
        text.append(own_text + n_texts)
        n_features, n_words = n_features + len(bags.features), n_words + len(bags.at) - 1
        n_windows, n_texts = n_windows + len(own_text), n_texts + part.num_rows
    joined = [np.concatenate(x) if x else np.zeros(0, "i8") for x in (features, at, which, window, text)]
    return Bags(joined[0], joined[1]), joined[2], joined[3], joined[4]


@dataclass
class Model:
    """What scoring needs: each subword's share in the difference of the two classes' logits, and the bias."""

    weights: np.ndarray
    bias: float

    def window_scores(self, bags: Bags, which: np.ndarray, window: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[bags.features], dtype="f8")])
        value = sums[bags.at[1:]] - sums[bags.at[:-1]]
        count = np.diff(bags.at)
        n = int(window[-1]) + 1 if len(window) else 0
        mean = np.bincount(window, value[which], n) / np.maximum(np.bincount(window, count[which], n), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50)))

    def score(self, column: pa.Array) -> np.ndarray:
        """The score of each text of a column."""
        bags, which, window, text = windows(column)
        scores = np.full(len(column), 1 / (1 + np.exp(-min(self.bias, 0.0))) if len(self.weights) else 0.0)
        if len(self.weights):
            np.maximum.at(best := np.zeros(len(column)), text, self.window_scores(bags, which, window))
            scores[np.unique(text)] = best[np.unique(text)]
        return scores


def train(texts: pa.Array, toxic: np.ndarray, passes: int = 10, rate: float = 0.5, seed: int = 7) -> Model:
    """Embeddings and softmax for texts with labels 0 and 1."""
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(0, "f4"), 0.0)
    rng = np.random.default_rng(seed)
    bags, which, window, text = sliced_windows(texts)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype("f4")
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype("f4")
    bias = np.zeros(2, "f4")
    first = np.searchsorted(window, np.arange(len(text) + 1))
    target = toxic[text].astype("i8")
    squares = np.full(BUCKETS, 1e-8, "f4")
    counts = np.diff(bags.at)

    def difference() -> Model:
        return Model(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))

    used = np.arange(len(text))
    for k in range(passes):
        if k >= 2:  # from now on only the worst window of a toxic text counts as toxic
            scores = difference().window_scores(bags, which, window)
            order = np.lexsort((scores, text))
            worst = order[np.append(np.diff(text[order]) > 0, True)]
            clean = np.flatnonzero(toxic[text] == 0)
            hard = clean[np.argsort(-scores[clean])[: len(clean) // 4]]
            toxic_worst = worst[toxic[text[worst]] == 1]
            used = np.concatenate([hard, np.repeat(toxic_worst, max(1, len(hard) // max(1, 4 * len(toxic_worst))))])
        rng.shuffle(used)
        for batch in np.array_split(used, max(LEAST_BATCHES, len(used) // BATCH)):
            if not len(batch):
                continue
            # The words of the batch's windows, then the subwords of those words.
            sizes = first[batch + 1] - first[batch]
            own = np.repeat(np.arange(len(batch)), sizes)
            word = which[np.repeat(first[batch] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            many = counts[word]
            owner = np.repeat(own, many)
            feature = bags.features[np.repeat(bags.at[word] - np.cumsum(many) + many, many) + np.arange(many.sum())]
            n = np.maximum(np.bincount(owner, minlength=len(batch)), 1).astype("f4")[:, None]
            at = np.searchsorted(owner, np.arange(len(batch)))
            rows = embeddings[feature]
            mean = np.add.reduceat(np.vstack([rows, np.zeros((1, DIMENSIONS), "f4")]), at) / n
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(batch)), target[batch]] -= 1
            back = (error @ softmax.T / n)[owner]
            softmax -= rate * mean.T @ error / len(batch)
            bias -= rate * error.mean(0)
            change = np.stack([np.bincount(feature, back[:, d], BUCKETS) for d in range(DIMENSIONS)], 1)
            squares += (change**2).mean(1)
            embeddings -= (rate * change / np.sqrt(squares)[:, None]).astype("f4")
    return difference()


def labelled_sample(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """At most ``MAX_TEXTS`` texts of each class, the same ones on every run: (text, toxic)."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("_toxic"))
    fitting = docs.select("doc_id", F.col(text_col).alias("text")).where(F.length("text") <= MAX_LENGTH)
    short = fitting.select("doc_id").join(known, "doc_id")
    chosen = [
        short.where(F.col("_toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TEXTS) for k in (0, 1)
    ]
    few = chosen[0].unionAll(chosen[1]).distinct()
    return fitting.join(few, "doc_id").select("text", F.col("_toxic").alias("toxic")).limit(4 * MAX_TEXTS)


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> Model:
    """Train on a bounded sample of labelled texts, in one task; only the model reaches the caller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int64())]))
        # Tasks may deliver the sample in any order.
        sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])
        model = train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.astype("f4").tobytes()], "bias": [model.bias]}, _MODEL)

    sample = labelled_sample(docs, labels, text_col)
    sample = sample.select(F.col("text").cast("string"), F.col("toxic").cast("long"))
    found = sample.coalesce(1).mapInArrow(run, "weights binary, bias double").first()
    return Model(np.frombuffer(found["weights"], "f4"), found["bias"]) if found else Model(np.zeros(0, "f4"), 0.0)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add the score, 0 to 1, of each text."""
    return with_fields(docs, {score_col: DoubleType()}, lambda batch: [pa.array(model.score(batch.column(text_col)))], text_col)
