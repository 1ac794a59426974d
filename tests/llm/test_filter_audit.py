"""The filter audit against a plain run of all orders, on documents made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from hmis_analytics.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, failed int"
LABELS = "doc_id long, quality int, toxic int"


def made_up_documents() -> list[tuple]:
    rng = random.Random(8)
    words = [f"w{i}" for i in range(90)] + ["CAPS", "cost$", "ÄÖ"]
    texts = [None, "", " \n", "one", *(" ".join(rng.choices(words[: rng.choice([30, 93])], k=rng.choice([20, 49, 50, 80]))) for _ in range(60))]
    texts += rng.choices(texts, k=60)
    return [(i, t, rng.choice(["web", "books", None, ""]), "clash", 7) for i, t in enumerate(texts)]


def expected(docs, labels):
    first: dict[str, int] = {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    failures = {}
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures[i] = {
            letter
            for letter, fails in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": first[text] < i,
            }.items()
            if fails
        }
    rows = {}
    for order in permutations("ABCDE"):
        alive = {i: d[2] or "" for i, d in enumerate(docs)}
        for step, letter in enumerate(order, 1):
            for part in {d[2] or "" for d in docs}:
                fails = [i for i in failures if (docs[i][2] or "") == part and letter in failures[i]]
                gone = [i for i in fails if i in alive]
                rows[part, "".join(order), step] = [
                    sum(p == part for p in alive.values()) - len(gone),
                    len(gone),
                    len(fails) - len(gone),
                    sum(len(failures[i]) == 1 for i in fails),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
            alive = {i: p for i, p in alive.items() if letter not in failures[i]}
    totals: dict[tuple, int] = {}
    for (part, order, step), row in rows.items():
        totals[part, order[step - 1]] = totals.get((part, order[step - 1]), 0) + row[1]
    return {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_all_orders_match_a_plain_run(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_SALT", 2)
    docs = made_up_documents()
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 100, 2)}
    table = spark.createDataFrame(docs, DOCS).repartition(3)
    label_rows = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (4, None, None)], LABELS)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(table, label_rows).collect()}
    assert found == expected(docs, labels)


def test_rows_without_id_and_repeated_ids(spark):
    rows = [(None, "x", "a", "", 0), (None, "x", "a", "", 0), (5, "x", "a", "", 0), (5, "x $", "b", "", 0), (6, "x", "b", "", 0)]
    counts = filter_audit.failure_counts(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS))
    short, copy, symbols = filter_audit.SHORT, filter_audit.COPY, filter_audit.SYMBOLS
    assert {(r.part, r.failed): r.n for r in counts.collect()} == {("a", short): 2, ("b", short | symbols): 1, ("b", short | copy): 1}


def test_empty_table(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
