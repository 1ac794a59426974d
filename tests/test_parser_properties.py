"""Value parsers agree with a plain-Python reading of the same rules on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hmis_analytics.functions import parse_boolean, parse_count, parse_number, period_start

ALPHABET = "0123456789-.+e ,\n\t٣"


def brute_count(text):
    if text is None or not re.fullmatch(r"[0-9]+", text) or text.endswith("\n"):
        return None
    n = int(text)
    return n if n <= 2**31 - 1 else None


def brute_number(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) or text.endswith("\n"):
        return None
    return float(text)


def brute_boolean(text):
    return {"true": 1.0, "True": 1.0, "1": 1.0, "false": 0.0, "False": 0.0, "0": 0.0}.get(text)


def brute_month(text):
    head = (text or "")[:6]
    if text is None or not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", head):
        return None
    return (int(head[:4]), int(head[4:6]))


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14), st.sampled_from(["True", "false", "007", "2147483648", "202413", "20240215"])), min_size=50, max_size=200)


@settings(max_examples=4, deadline=None)
@given(values=texts)
def test_parsers_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v",
        parse_count("v").alias("c"),
        parse_number("v").alias("n"),
        parse_boolean("v").alias("b"),
        F.year(period_start("v")).alias("y"),
        F.month(period_start("v")).alias("m"),
    ).collect()
    for r in got:
        assert r["c"] == brute_count(r["v"]), r
        assert r["n"] == brute_number(r["v"]), r
        assert r["b"] == brute_boolean(r["v"]), r
        assert (None if r["y"] is None else (r["y"], r["m"])) == brute_month(r["v"]), r
