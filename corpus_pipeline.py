"""Cleaning of a document table for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes a session, the documents
that its predecessor kept, and the folder of the tables that rules come from
(``labels``, ``benchmark``), and returns documents with the same columns; the
last one adds token ids. ``run`` writes each stage as Parquet and reads it
back for the next, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hmis_analytics.llm import bpe, decontamination, jaccard, pii, toxicity
from hmis_analytics.llm.frames import counted
from hmis_analytics.llm.queries import table, vocabulary
from hmis_analytics.session import new_run_dir


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst passage is more likely clean than toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = jaccard.near_duplicates(docs).checkpoint()
    known = groups.where("doc_id is not null")
    # Ids are unique by rights; of rows that share one, one stays.
    repeated = known.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("least")).where("n > 1")
    losers = known.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = repeated.where("least = doc_id").select("doc_id")
    kept = docs.join(counted(losers.union(repeated)), "doc_id", "left_anti")
    once = docs.join(counted(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(once.select(docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items share with them."""
    found = decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return _with_length(found.withColumn("text", F.col("clean_text"))).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind."""
    return _with_length(pii.redact(pii.find_pii(docs, result_col="_pii"), spans_col="_pii")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs, target = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
