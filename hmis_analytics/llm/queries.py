"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet datasets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hmis_analytics.llm import (
    bpe,
    decontamination,
    filter_audit,
    html_text,
    jaccard,
    language_model,
    pii,
    quality_rules,
    repeats,
    sentence_pieces,
    spelling,
    toxicity,
)

VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One dataset of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """Content of the byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text counts, whether the base rules fail it, and the verdict of the adaptive cutoffs."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.apply_quality_rules(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many hits of each base kind, a digest of them, and all spans found."""
    docs = pii.find_pii(table(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    kinds = F.col("pii.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("pii")).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its token count and digests of its token ids and of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary(), decoded_col="decoded", remembered=700_000).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, from a model that never saw the held-out fifth of the documents' labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, score_col="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shingle count and the smallest id among the documents it is linked with."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes stand in passages that occur elsewhere, and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how well the other documents' runs of up to three words predict it."""
    return language_model.score_texts(table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its sentence pieces, the source bytes they cover, and digests of the ids and the decoded text."""
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return sentence_pieces.encode_pieces(docs, model, decoded_col="decoded", remembered=700_000).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("piece_ends", -1).cast("long").alias("n_bytes"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, order of the five filters and step: what the step removes, keeps and loses."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return filter_audit.audit_filters(docs.select("doc_id", "text", "source"), labels.select("doc_id", "quality", "toxic"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per word with planted slips: its near words, and the common form that it is a variant of."""
    return spelling.group_variants(spelling.count_words(table(spark, folder, "documents").select("doc_id", "text")))
