"""Token totals by source, language and tokenizer version, kept up by changes.

Counting a corpus anew for each delivery reads everything again. Here each
batch of changes adds signed rows: an insert counts up, a delete counts down,
a revision does both. The sums of a batch are all that is stored, and the
totals are the sum over batches, whatever their order.

A batch is committed under its name. Each attempt writes its sums to a folder
of its own and then appends one row to the list of commits; readers take the
first commit of each name, so a batch that is sent again, or an attempt that
was cut short, changes nothing.

Defined results: NULL texts count as empty; NULL sources and languages are
groups of their own; groups whose documents are all gone stay with zeros
until read, where they are left out; repeated rows of a batch each count.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hmis_analytics.llm.bpe import REMEMBERED, codec
from hmis_analytics.llm.frames import with_fields

GROUP = ("source", "lang", "tokenizer")
INSERT, DELETE = 1, -1


def count_tokens(
    docs: DataFrame, definition: str, version: str, text_col: str = "text", remembered: int = REMEMBERED
) -> DataFrame:
    """Add ``n_tokens`` and the name of the tokenizer version that counted them.

    Workers remember the encoding of ``remembered`` pieces, at about 200 bytes each.
    """

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        own = codec(definition, remembered)
        return [pa.array(np.array([len(own.encode(t or "")) for t in batch.column(text_col).to_pylist()], "i8"))]

    return with_fields(docs, {"n_tokens": LongType()}, add, text_col).withColumn("tokenizer", F.lit(version))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that take counted documents from one state to the next."""
    columns = [*GROUP, "n_tokens"]
    return before.select(*columns, F.lit(DELETE).alias("sign")).unionByName(after.select(*columns, F.lit(INSERT).alias("sign")))


def _commits(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{target}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def apply_batch(changes: DataFrame, target: str, batch: str) -> bool:
    """Add a batch of signed changes to the totals in ``target``; False if it was there already."""
    spark = changes.sparkSession
    commits = _commits(spark, target)
    if commits is not None and commits.where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("n_tokens")
    ).write.parquet(f"{target}/sums/attempt={attempt}")
    done = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
    done.write.mode("append").parquet(f"{target}/commits")
    return True


def totals(spark: SparkSession, target: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version."""
    first = spark.read.parquet(f"{target}/commits").groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
    sums = spark.read.option("basePath", f"{target}/sums").parquet(f"{target}/sums")
    return (
        sums.join(first, "attempt", "left_semi")
        .groupBy(*GROUP)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        .where("n_docs <> 0 or n_tokens <> 0")
    )
