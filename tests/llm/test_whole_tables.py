"""The corpus queries and every cleaning stage on whole small tables, odd and empty ones included.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hmis_analytics.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int, component_id string, pii string, n_words string, token_ids string",
    "labels": "doc_id long, quality int, toxic int, text string",
    "benchmark": "item_id string, text string, n_hit string",
    "pages": "page_id long, url string, html string, text string",
}
PASSAGE = " ".join(f"question{i}" for i in range(12))
needs_vocabularies = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabularies")


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "green", "walk", "Über", "seven", "light", "paper"]) + str(rng.randrange(50)) for _ in range(n))


def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    plain = {i: sentences(rng, 60) for i in range(10, 60)}
    insults = {i: f"{sentences(rng, 20)} you filthy grobnik scum {sentences(rng, 20)}" for i in range(60, 80)}
    odd = {0: None, 1: "", 2: " \n\t", 3: "word", 4: plain[10], 5: plain[11] + " tail", 6: f"see {PASSAGE} there", 7: "mail me@example.org or 10.0.0.1, 10.0.0.999"}
    return odd | plain | insults


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = {
        "documents": [(i, t, None if i % 7 == 0 else "en", "web" if i % 3 else None, None, "x", "x", "x", "x") for i, t in texts().items()],
        "labels": [(i, 1, int(i >= 60), "x") for i in texts()],
        "benchmark": [("b", PASSAGE, "x"), ("a", "word", "x"), ("c", None, None), (None, "stone", None)],
        "pages": [(1, "http://a.example/x", "<article><p>Some text</p></article>", "x"), (2, None, None, None), (3, "", "<p>", "x")],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-corpus"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows) == len(texts())
    return found


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_hits_match_every_window(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"b": PASSAGE.split(), "a": ["word"]}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = by_id(queries.benchmark_hits(spark, folder))
    for i, text in texts().items():
        own, hit, which = word.findall((text or "").translate(lower)), set(), set()
        for item, listed in items.items():
            n = min(10, len(listed))
            windows = {tuple(listed[k : k + n]) for k in range(len(listed) - n + 1)}
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    which.add(item)
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(which), bool(hit)), i
        assert row.items_sha256 == sha(",".join(sorted(which)))


def test_personal_data_digest(spark, folder):
    found = by_id(queries.personal_data(spark, folder))
    assert (found[7].n_email, found[7].n_ip, found[7].base_sha256) == (1, 1, sha("email:5:19,ip:23:31"))
    assert (found[0].n_email, found[0].spans, found[0].base_sha256) == (0, "", sha(""))


def test_toxicity_never_learns_from_held_out_labels(spark, folder):
    found = by_id(queries.toxicity_scores(spark, folder))
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held = [i for i, row in found.items() if row.held_out and i >= 10]
    assert len(held) > 5 and all(found[i].predicted == (i >= 60) for i in held)


def test_near_duplicates_and_repeats(spark, folder):
    groups = {i: r.component_id for i, r in by_id(queries.near_duplicate_groups(spark, folder)).items() if r.component_id != i}
    assert groups == {10: 4, 11: 5}
    removed = {i for i, r in by_id(queries.repeated_passages(spark, folder)).items() if r.n_removed}
    assert removed == {4, 5, 10, 11}


def test_each_cleaning_stage(spark, folder):
    docs = queries.table(spark, folder, "documents")

    def stage(name: str) -> dict:
        out = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
        assert out.columns == docs.columns
        return {r.doc_id: r.text for r in out.collect()}

    before = texts()
    assert set(stage("toxicity")) == {i for i in before if i < 60}
    assert set(stage("near_duplicates")) == set(before) - {10, 11}
    cut = stage("decontamination")
    assert PASSAGE not in cut[6] and {i for i in before if cut[i] != before[i]} == {3, 6}
    masked = stage("personal_data")
    assert masked[7] == "mail [EMAIL] or [IP], 10.0.0.999" and {i for i in before if masked[i] != before[i]} == {7}


@needs_vocabularies
def test_the_whole_pipeline(spark, folder):
    kept = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in kept.collect()} == {i for i in texts() if i < 60} - {10, 11}
    assert kept.where("doc_id > 11 and size(token_ids) = 0").count() == 0


@needs_vocabularies
def test_empty_tables(spark, empty_folder):
    corpus = [
        queries.near_duplicate_groups, queries.adaptive_quality, queries.benchmark_hits, queries.page_texts, queries.personal_data,
        queries.token_round_trip, queries.text_perplexity, queries.repeated_passages, queries.toxicity_scores, queries.piece_round_trip,
        queries.filter_interactions, queries.spelling_variants, corpus_pipeline.run,
    ]
    for query in corpus:
        assert query(spark, empty_folder).where(F.lit(True)).collect() == [], query.__name__
