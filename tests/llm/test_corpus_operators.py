"""Corpus operators against brute force and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hmis_analytics.llm import (
    bpe,
    decontamination,
    html_text,
    jaccard,
    language_model,
    pii,
    quality_rules,
    repeats,
    token_counts,
    toxicity,
)
from hmis_analytics.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, odd and empty texts."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "Über", "xyz"]) for _ in range(n)) for n in (3, 40, 60, 90, 400)]
    near = texts[3].split()
    near[10] = "changed"
    return [None, "", " \n ", *texts, " ".join(near), texts[2], texts[4][:900] + " tail", "line one\nline one\nline two"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "web", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, pii string").repartition(3).cache()


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs):
    sets = [shingles(t) for t in made_up_texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_many_short_texts_in_one_slice(spark):
    rows = [(i, f"short text {i // 2}") for i in range(5000)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (1, i - i % 2) for i in range(5000)}


def test_copies_share_their_blocks_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(i, text) for i in range(40)] + [(40, text + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    classes = jaccard.shingle_classes(docs).drop("doc_id").distinct()
    near = jaccard.near_blocks(jaccard.shared_blocks(docs), classes).where(f"unit - _class = {jaccard.OWN}")
    own = [jaccard.parity_blocks(*jaccard.shingle_sets(pa.array([t]))) for t in (text, text + " more")]
    common = set(own[0][0][own[0][2] == jaccard.OWN]) & set(own[1][0][own[1][2] == jaccard.OWN])
    assert near.count() == 2 * len(common) > 0


def test_sketches_differ_in_no_more_blocks_than_sets_in_shingles():
    rng = random.Random(8)
    for n in (1, 3, 15, 16, 20, 64, 70, 255, 300, 1100):
        words = [str(rng.random()) for _ in range(n + 4)]
        other = words[: len(words) - n // 8]
        a, b = (set(jaccard.shingle_sets(pa.array([" ".join(w)]))[0].tolist()) for w in (words, other))
        assert 100 * len(a & b) >= 75 * len(a | b)
        first, second = (
            set(zip(blocks.tolist(), sketch.tolist(), strict=True))
            for blocks, _, sketch, _ in (jaccard.parity_blocks(*jaccard.shingle_sets(pa.array([" ".join(w)]))) for w in (words, other))
        )
        met = {block for block, _ in first} & {block for block, _ in second}
        assert met, n
        own = [{block for block, sketch in x if sketch == jaccard.OWN} for x in (first, second)]
        if (len(a).bit_length() - 1) // 2 == (len(b).bit_length() - 1) // 2:  # the same band
            assert max(len(own[0] - own[1]), len(own[1] - own[0])) <= len(a ^ b)


def test_similar_texts_of_every_size_are_linked(spark):
    rng = random.Random(9)
    texts = []
    for n in [*range(1, 80), 250, 256, 257, 300, 340, 1020, 1030, 1360]:
        words = [str(rng.randrange(10**9)) for _ in range(n + 4)]
        texts += [" ".join(words), " ".join(words[: len(words) - n // 4]), " ".join([*words[: len(words) - n // 3 - 1], "end"])]
    sets = [shingles(t) for t in texts]
    expected = {}
    for i in range(0, len(sets), 3):  # only the three texts of one size share words
        root = [0, 1, 2]
        for _ in root:
            for a in range(3):
                for b in range(3):
                    x, y = sets[i + a], sets[i + b]
                    if 100 * len(x & y) >= 75 * len(x | y):
                        root[a] = root[b] = min(root[a], root[b])
        expected |= {i + k: i + root[k] for k in range(3)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()} == expected


def test_quality_counts_match_plain_python(docs):
    for row in quality_rules.measure(docs).collect():
        words = WORD.findall(row.text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))


def test_personal_data_is_validated_and_masked(spark):
    # Numbers and addresses made up for the test.
    text = "mail a.b@example.org, card 4111 1111 1111 1111 not 4111 1111 1111 1112, IBAN GB82 WEST 1234 5698 7654 32, 10.0.0.256 10.0.0.1"
    row = pii.redact(pii.find_pii(spark.createDataFrame([(text,), (None,)], "text string"))).where("text is not null").first()
    assert [s.kind for s in row.pii] == ["email", "card", "iban", "ip"]
    assert row.text == "mail [EMAIL], card [CARD] not 4111 1111 1111 1112, IBAN [IBAN], 10.0.0.256 [IP]"


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, in sentences made up for the test.
    texts = ["pay BE68539007547034 BIC GEBABEBB", "ES91 2100 0418 4502 0005 1332 BIC X", "NO93 8601 1117 947 AND 12"]
    rows = pii.redact(pii.find_pii(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))).collect()
    assert [r.text for r in rows] == ["pay [IBAN] BIC GEBABEBB", "[IBAN] BIC X", "[IBAN] AND 12"]


def test_encoding_round_trip(docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    for row in bpe.encode(docs, bpe.read_definition(path), decoded_col="decoded").collect():
        assert row.token_ids == own.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_benchmark_passages_are_cut(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    docs = spark.createDataFrame([(1, f"before {passage.upper()} after"), (2, "w1 w2 w3"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([(7, passage), (8, "w2 w3"), (9, None)], "item_id int, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.clean_text) for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {1: (14, ["7", "8"], "before  after"), 2: (2, ["8"], "w1 "), 3: (0, [], None)}


def test_repeated_bytes_match_all_positions(docs):
    texts = [(t or "").encode() for t in made_up_texts()]
    often = Counter(t[i : i + 50] for t in texts for i in range(len(t) - 49))
    for row in repeats.remove_repeats(docs, length=50, gram=20).collect():
        own = texts[row.doc_id]
        gone = {i + k for i in range(len(own) - 49) if often[own[i : i + 50]] > 1 for k in range(50)}
        assert row.kept == bytes(b for i, b in enumerate(own) if i not in gone)


def test_a_passage_in_most_texts_is_cut_again(spark, monkeypatch):
    rng = random.Random(3)
    passage = " ".join(str(rng.random()) for _ in range(8))
    texts = [f"{rng.random()} {rng.random()} {passage} {rng.random()} {rng.random()} {rng.random()}" for _ in range(60)]
    held = []
    whole = repeats.frequent_prints
    monkeypatch.setattr(repeats, "frequent_prints", lambda met, size: held.append(whole(met, size).count()) or whole(met, size))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    often = Counter(t[i : i + 50] for t in texts for i in range(len(t) - 49))
    for row in repeats.remove_repeats(docs, length=50, gram=20, shard_bytes=1000).collect():
        own = texts[row.doc_id]
        gone = {i + k for i in range(len(own) - 49) if often[own[i : i + 50]] > 1 for k in range(50)}
        assert gone and row.kept.decode() == "".join(c for i, c in enumerate(own) if i not in gone)
    assert held[0] > 0


def test_main_text_and_shared_lines(spark):
    pages = [
        (1, "http://h.org/a/1", "<div>Site</div><div>First &amp; own</div><div>Imprint</div>"),
        (2, "http://h.org/a/2", "<div>Site</div><div>Second</div><div>Imprint</div>"),
        (3, "http://h.org/b", "<nav>menu</nav><article><p>Kept<p>text</article><footer>end</footer>"),
        (4, None, None),
    ]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {1: "First & own", 2: "Second", 3: "Kept\ntext", 4: ""}


def test_shared_lines_inside_articles(spark):
    own = {1: "The first page tells of rivers and boats", 2: "Another one is about houses on hills", 4: "The last speaks of roads"}
    own[3] = own[2]  # a copy under another URL
    pages = [(i, f"http://h.org/a/{i}", f"<main><div>Home</div><p>{t}</p><div>Read more</div></main>") for i, t in own.items()]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == own


def test_near_copies_keep_their_text():
    part = "A long first part that both versions of the page have"
    page, edited, other = (["Home", *x, "Read more"] for x in ([part, "then one end"], [part, "and another"], ["Else"]))
    sizes = [*map(len, page)]
    assert html_text.furniture_lines(page, sizes, True, [edited, other]) == [0, 3]
    assert html_text.furniture_lines(page, sizes, False, [edited, other]) == [0, 3]
    assert html_text.furniture_lines(page, sizes, False, [page]) == []


def test_passages_that_articles_quote_stay():
    quoted = "A passage of some length that more than one article on the site quotes"
    page = ["Title", "First words of this article, which no other page has, and which go on", quoted, "Short", "End of this one."]
    other = ["Else", quoted, "Short", "Another end.", "And many other words that make the other page something else again"]
    assert html_text.furniture_lines(page, [*map(len, page)], True, [other]) == []
    assert html_text.furniture_lines(page, [*map(len, page)], False, [other]) == [2, 3]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="content-sidebar-wrap"><article><p>Kept</article></div>', "Kept"),
        ('<body class="has-sidebar"><div class="sidebar"><article><p>Kept</article>', "Kept"),
        ('<article><p class="notice">Gone<p>First paragraph<p>Second</article>', "First paragraph\nSecond"),
        ('<article><ul><li class="share">Gone <ul><li>gone</ul> gone<li>Kept</ul>Also kept</article>', "Kept\nAlso kept"),
        ('<article><table><tr><td class="ad">Gone<td>Kept</table><dl><dt>Kept too<dd class="promo">Gone</dl>End</article>', "Kept\nKept too\nEnd"),
        ('<article>Text</article><div class="comments"><article>Reader</article></div><article class="comment">Reader</article>', "Text"),
        ("<nav><a>Menu</a></nav><article>a&nbsp;&amp;\n b<br>c <b>d</b></article><footer>f</footer>", "a & b\nc d"),
        ('<div class="ad">Never closed<article>Text cut of', "Text cut of"),
    ],
)
def test_articles_stay_whole(page, text):
    assert "\n".join(html_text.page_lines(page)[0]) == text


def test_page_texts_do_not_depend_on_how_pages_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(html_text, "RUN", 7)
    rng = random.Random(9)
    bits = ["Home", "News of the day", "Contact", "A longer sentence that many pages of this host have in common"]
    rows = [(i, f"http://h{i % 3}.org/{rng.randrange(20)}/{i}", "".join(f"<div>{rng.choice([*bits, f'own {i} {k}'])}</div>" for k in range(9))) for i in range(90)]
    rows += [rows[0], (None, None, None), (91, None, ""), (92, "no url", "<p>x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("TEXT", F.lit("clash"))

    def texts(dealt):
        return sorted(((r.page_id, r.text) for r in html_text.extract_text(dealt).collect()), key=repr)

    whole = texts(pages.coalesce(1))
    assert len(whole) == len(rows)
    assert whole == texts(pages.repartition(40))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert whole == texts(pages.repartition(5))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_common_lines_are_a_longest_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found, rest = html_text.common_lines(a, b), iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_scores_of_texts_without_words_are_null(docs):
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == docs.count()
    assert all((r.log_score is None) == (r.n_words == 0) for r in rows)


def test_scores_match_backoff_over_three_words(docs, monkeypatch):
    texts = [WORD.findall((t or "").lower()) for t in made_up_texts()]
    often = [Counter(tuple(t[i : i + k]) for i in range(len(t) - k + 1)) for t in texts for k in (1, 2, 3)]
    own = [sum(often[3 * i : 3 * i + 3], Counter()) for i in range(len(texts))]
    every = sum(own, Counter())
    size = sum(map(len, texts))

    def score(doc: int) -> float:
        others, words, value = every - own[doc], texts[doc], 0.0
        for i in range(len(words)):
            for k in (3, 2, 1):
                gram = tuple(words[i - k + 1 : i + 1]) if i >= k - 1 else None
                if k == 1:
                    value += np.log(0.4**2 * max(others[gram], 0.4) / (size - len(words)))
                elif gram and others[gram] and others[gram[:-1]]:
                    value += np.log(0.4 ** (3 - k) * others[gram] / others[gram[:-1]])
                    break
        return value

    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    found = {r.doc_id: r.log_score for r in language_model.score_texts(docs).collect() if r.n_words}
    assert found == pytest.approx({i: score(i) for i, t in enumerate(texts) if t})


def test_a_batch_counts_once(spark, scratch):
    rows = spark.createDataFrame([("a", None, "v", 5, 1), ("a", None, "v", 2, 1)], "source string, lang string, tokenizer string, n_tokens long, sign int")
    assert token_counts.apply_batch(rows, scratch, "one")
    assert not token_counts.apply_batch(rows, scratch, "one")
    assert token_counts.apply_batch(rows.where("n_tokens = 2").withColumn("sign", F.lit(-1)), scratch, "two")
    assert [tuple(r) for r in token_counts.totals(spark, scratch).collect()] == [("a", None, "v", 1, 5)]


def test_token_counts_are_the_same_however_few_pieces_are_remembered(spark):
    definition = json.dumps({"model": {"vocab": {c: b for c, b in bpe._byte_letters().items()}, "merges": []}})
    docs = spark.createDataFrame([("one two three one",), (None,), ("Über",)], "text string")
    for remembered in (1, 1000):
        counted = token_counts.count_tokens(docs, definition, "bytes", remembered=remembered)
        assert [r.n_tokens for r in counted.collect()] == [17, 0, 5]


def test_unseen_misspellings_score_as_toxic(spark):
    # Insults made up for the test.
    rng = random.Random(1)
    plain = [" ".join(rng.choice(["the", "river", "house", "green", "walks", "under"]) for _ in range(12)) for _ in range(120)]
    docs = [(i, t + (" grumblefox" if i % 2 else ""), i % 2) for i, t in enumerate(plain)]
    table = spark.createDataFrame(docs, "doc_id int, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "the grumblefoxx walks under"), (2, "the green house walks under"), (3, None)], "k int, text string")
    scores = {r.k: r.toxicity for r in toxicity.score_toxicity(asked, model).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] < 0.51


def test_training_texts_stay_out_of_the_calling_process(spark, monkeypatch):
    caller, train = os.getpid(), toxicity.train

    def elsewhere(texts, toxic):
        assert os.getpid() != caller
        return train(texts, toxic)

    monkeypatch.setattr(toxicity, "train", elsewhere)
    rows = [(i, "you fool" if i % 2 else "kind words", i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    clean, toxic = model.score(pa.array(["kind words", "you fool"]))
    assert clean < 0.5 < toxic
    # Without labels there is nothing to train on.
    assert not toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0)).score(pa.array(["you fool"])).any()


def test_index_finds_nothing_for_symbols_beyond_its_text():
    index = FMIndex(np.array([1, 2, 1, 2, 0]))
    low, high = index.search(np.array([[1, 2], [2, 1000], [1000, 1], [2, 2]]))
    assert (high - low).tolist() == [2, 0, 0, 0]
    low, high = FMIndex(np.array([], "i8")).search(np.array([[1305, 7]]))
    assert (high - low).tolist() == [0]


def test_quality_verdicts_follow_the_group(spark):
    # Made-up documents: one source uses many bars everywhere, in the other they are the exception.
    words = " ".join(f"w{i}" for i in range(60))
    bars = words + " |" * 40
    rows = [(i, bars, "en", "tables") for i in range(120)] + [(i, words, "en", "prose") for i in range(200, 320)]
    rows += [(400, bars, "en", "prose"), (401, None, "en", "prose"), (402, "too short", None, None), (403, words, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.apply_quality_rules(docs).collect()}
    assert len(found) == len(rows)
    assert {i for i, (_, kept) in found.items() if not kept} == {400, 401, 402}
    assert {i for i, (failed, _) in found.items() if failed} == {401, 402}


def test_texts_with_very_many_addresses(spark):
    # Addresses made up for the test.
    text = "Ü " + " and ".join(f"user{i}@example.org" for i in range(20_000)) + " 𓀀 end"
    found = pii.find_pii(spark.createDataFrame([(1, text), (2, "one a@b.org")], "doc_id int, text string"))
    started = time.monotonic()
    rows = {r.doc_id: r for r in pii.redact(found).collect()}
    assert time.monotonic() - started < 60
    assert rows[1].text == "Ü " + " and ".join(["[EMAIL]"] * 20_000) + " 𓀀 end"
    assert [text[s.start : s.end] for s in rows[1].pii[::4000]] == [f"user{i}@example.org" for i in range(0, 20_000, 4000)]


def test_context_words_count_across_pages_of_long_texts(spark):
    # Numbers made up for the test; the word "social" stands right before a page's end.
    texts = ["x" * 3980 + " social no. 123-45-6789", "x" * 3980 + " other no. 123-45-6789"]
    rows = pii.find_pii(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {len(r.pii) for r in rows if "social" in r.text} == {1}
    assert {len(r.pii) for r in rows if "other" in r.text} == {0}


def test_a_benchmark_in_parts_finds_the_same(spark, docs, monkeypatch):
    texts = [t for t in made_up_texts() if t]
    passages = [" ".join(t.split()[k : k + 14]) for t in texts for k in range(0, 30, 5)] + [None, "ab cd", "nowhere found"]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(passages)], "item_id int, text string")

    def rows():
        found = decontamination.find_contamination(docs, items)
        assert found.columns == [*docs.columns, "n_words", "n_hit", "items", "clean_text"]
        return sorted(map(tuple, found.select("doc_id", "n_words", "n_hit", "items", "clean_text").collect()))

    whole = rows()
    monkeypatch.setattr(decontamination, "PART_BYTES", 400)
    assert len([*decontamination.benchmark_parts(items)]) > 3
    assert rows() == whole
    assert sum(r[2] for r in whole) > 100


def test_benchmark_hits_match_a_plain_search(spark, docs):
    texts = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode()) for t in made_up_texts()]
    items = {"a": " ".join(texts[4][5:25]), "b": "AB cd", "c": " ".join(texts[6][-12:]) + " else", "d": None}
    windows = {i: [w[k : k + min(10, len(w))] for k in range(max(1, len(w) - 9))] for i, t in items.items() if (w := (t or "").encode().lower().decode().split())}
    expected = {}
    for doc, words in enumerate(texts):
        hit, own = set(), set()
        for item, wanted in windows.items():
            for window in wanted:
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        own.add(item)
        expected[doc] = (len(words), len(hit), sorted(own))
    found = decontamination.find_contamination(docs, spark.createDataFrame([*items.items()], "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected
