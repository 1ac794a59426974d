"""Sentence pieces against the sentencepiece library, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from hmis_analytics.llm import sentence_pieces
from hmis_analytics.llm.queries import PIECE_MODEL

LETTERS = " ▁\n\tab éﬁ１가각ㄱé中文𓀀\x00​　㍿<>s/"


@pytest.fixture(scope="module")
def models():
    """The model as it is, and with a character map that folds compatible characters and white space."""
    plain = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    folding = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    return {"plain": plain, "folding": plain + folding}


def texts() -> list[str]:
    rng = random.Random(3)
    return ["", " ", "  a  b ", "</s>", "word " * 3000, "x" * 20_000] + [
        "".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 30))) for _ in range(400)
    ]


@pytest.mark.parametrize("name", ["plain", "folding"])
def test_ids_spans_and_text_equal_the_library(models, name):
    library = sentencepiece.SentencePieceProcessor(model_proto=models[name])
    own = sentence_pieces.SentencePieceCodec(models[name])
    for text in texts():
        ids, starts, ends = own.encode(text, end=True)
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert own.decode(ids.tolist()) == library.decode(ids.tolist())
        if len(text) < 99:
            spans = list(zip(starts[:-1].tolist(), ends[:-1].tolist(), strict=True))
            assert spans == [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]


def test_any_ids_decode_like_the_library(models):
    library = sentencepiece.SentencePieceProcessor(model_proto=models["plain"])
    own = sentence_pieces.SentencePieceCodec(models["plain"])
    rng = random.Random(4)
    for _ in range(500):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(259, 32_000)]) for _ in range(rng.randint(0, 6))]
        assert own.decode(ids) == library.decode(ids), ids


def test_rows_keep_their_other_columns(spark, models):
    rows = [(1, "a b", "clash"), (1, "a b", "clash"), (None, None, None), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, PIECE_IDS string")
    found = sentence_pieces.encode_pieces(docs, models["plain"], decoded_col="back")
    assert found.columns == ["doc_id", "text", "piece_ids", "piece_starts", "piece_ends", "back"]
    by_text = {r.text: r for r in found.collect()}
    assert len(found.collect()) == 4
    assert (by_text[None].piece_ids, by_text[None].back) == ([2], "")
    assert by_text["a b"].piece_ends == [1, 3, 3]
    again = sentence_pieces.decode_pieces(found.drop("back"), models["plain"]).select("text", "decoded").collect()
    assert all(r.decoded == (r.text or "") for r in again)
    assert sentence_pieces.encode_pieces(docs.limit(0), models["plain"]).count() == 0
