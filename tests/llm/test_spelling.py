"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from hmis_analytics.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    rows, forms = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[o], o) for o in counts if near(word, o))
        form = close[0][1] if close and -close[0][0] >= 10 * n else None
        forms[word] = form
        rows[word] = [form, None, n, len(close), counts[form] if form else None]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word][1] = root
    return {w: tuple(r) for w, r in rows.items()}


def made_up_counts() -> dict[str, int]:
    rng = random.Random(2)
    words = {"aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaaaa": 500, "baaaaaaa": 40, "é" * 7: 2, "é" * 8: 20, "ÿ" + "é" * 7: 20, "lonelyword": 9}
    for _ in range(12):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 10)))
        for _ in range(25):
            i = rng.randrange(len(word))
            changed = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abéz") + word[i:], word[:i] + "b" + word[i + 1 :]])
            if len(changed) >= 7:
                words[changed] = rng.choice([2, 3, 30, 30, 400, 5000])
            word = changed if len(changed) >= 7 and rng.random() < 0.3 else word
    return words | {"x" * 3000: 2, "x" * 3001: 25}


def as_found(rows) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_match_all_pairs(spark):
    counts = made_up_counts()
    words = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long").repartition(3)
    assert as_found(spelling.group_variants(words).collect()) == expected(counts)


def test_groups_may_span_batches(spark):
    counts = made_up_counts()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = spelling.group_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert as_found(found) == expected(counts)


def test_words_are_counted_with_their_slips(spark):
    rng = random.Random(6)
    stems = ["Hospital", "KLINIKÉN", "maternity", "vaccines", "Übergangs", "short", "abcdefg"]
    rows = [(i, " ".join(rng.choices(stems, k=40)) + ",×÷×÷×÷×9", "clash") for i in range(60)]
    rows += [(None, "maternity", ""), (7, None, ""), (8, "", ""), rows[0]]
    counts: Counter = Counter()
    for i, text, _ in rows:
        for found in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in found)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            word = run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[word] += len(word) >= 7
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {w: n for w, n in counts.items() if n > 1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
