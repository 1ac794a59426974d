"""Audit of how document filters overlap, for every order in which they could run.

Five filters each fail some documents. Four look at one text; the fifth fails
a text that also stands under a smaller id. That one is an existential
self-join: a left-semi join on hash, exact text and smaller id keeps a copy's
row only if an earlier copy exists. Texts take part only if their hash occurs
more than once, the earlier side has one row per text, and the copies of a
frequent text are dealt over as many salts as their number asks for.

The ids that fail are then united into one set of failures per document, and
documents are counted by the combination of filters they fail. There are at
most 32 combinations per part, so the results of all orders follow from them
without another look at the documents.

Defined results: a NULL text counts as empty, and so equals an empty one; a
NULL source is the part with an empty name. Rows that share an id count as
one document of the greatest source, which fails what any of them fails; a
row without an id counts by itself and is never a later copy. Of repeated
labels the greatest counts, and missing ones count as 0. An empty table gives
no rows. Other columns are ignored. A text is held whole by one task.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hmis_analytics.llm.frames import counted, with_fields
from hmis_analytics.session import ensure_checkpoint_dir

#: The filters by the letter that names them in an order: short, repetitive, shouting, symbols, copy.
FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(5))

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
BANNED = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))

#: Copies of one text that one salt takes.
COPIES_PER_SALT = 2_000


def text_failures(text: str) -> int:
    """The filters that a text fails by itself, as bits."""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    return (
        SHORT * (len(words) < MIN_WORDS)
        | REPETITIVE * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
        | SHOUTING * (100 * (len(data) - len(data.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * len(text))
        | SYMBOLS * (len(data.translate(None, BANNED)) < len(data))
    )


def later_copies(docs: DataFrame) -> DataFrame:
    """Ids of the documents whose text also stands under a smaller id."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    salts = F.ceil(F.col("n") / COPIES_PER_SALT).cast("int")
    copies = rows.join(counted(repeated.select("hash", salts.alias("salts"))), "hash")
    first = copies.groupBy("hash", "text", "salts").agg(F.min("doc_id").alias("first_id"))
    first = first.select("hash", "text", "first_id", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    later = copies.withColumn("salt", F.pmod(F.xxhash64("doc_id"), "salts").cast("int")).alias("later")
    same = [F.col(f"later.{c}") == F.col(f"first.{c}") for c in ("hash", "salt", "text")]
    smaller = F.col("first.first_id") < F.col("later.doc_id")
    return later.join(first.alias("first"), [*same, smaller], "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and combination of failed filters: all, good ones and toxic ones."""
    ensure_checkpoint_dir(docs.sparkSession)
    part = F.coalesce("source", F.lit("")).alias("part")

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([text_failures(t or "") for t in batch.column("text").to_pylist()], pa.int32())]

    own = with_fields(docs.select("doc_id", part, "text"), {"failed": IntegerType()}, add, "text").drop("text")
    own = own.checkpoint()
    copies = later_copies(docs).select("doc_id", F.lit(None).cast("string").alias("part"), F.lit(COPY).alias("failed"))
    united = own.where("doc_id is not null").unionByName(copies)
    united = united.groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("failed").alias("failed"))
    marks = labels.groupBy("doc_id").agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "bad")))
    )
    return (
        united.unionByName(own.where("doc_id is null"))
        .join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("good", "bad")))
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per part.

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and
    toxic. ``shapley`` adds up what a filter removes over all orders: a
    document that fails k filters falls to each of them in one order of k.
    """
    steps = [
        (order, i + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(b) for b in order[:i]))
        for order in map("".join, permutations(FILTERS))
        for i, letter in enumerate(order)
    ]
    # One text constant holds all steps; as 2,400 literals they would outgrow generated code.
    listed = F.from_json(
        F.lit("[" + ",".join(f'{{"o":"{o}","s":{s},"f":{f},"b":{b}}}' for o, s, f, b in steps) + "]"),
        "array<struct<o:string,s:int,f:int,b:int>>",
    )
    rows = failure_counts(docs, labels).withColumn("x", F.explode(listed))
    failed, own, earlier = F.col("failed"), F.col("x.f"), F.col("x.b")
    fails, alive = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) == 0
    orders = len(steps) // len(FILTERS)

    def total(when, what="n"):
        return F.sum(F.when(when, F.col(what)).otherwise(0)).cast("long")

    return rows.groupBy("part", F.col("x.o").alias("filter_order"), F.col("x.s").alias("step")).agg(
        total(alive & ~fails).alias("kept"),
        total(alive & fails).alias("removed"),
        total(~alive & fails).alias("redundant"),
        total(failed == own).alias("unique_fails"),
        total(alive & fails, "good").alias("good_lost"),
        total(alive & fails, "bad").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * F.expr(f"{orders} div bit_count(failed)")).otherwise(0)).cast("long").alias("shapley"),
    )
