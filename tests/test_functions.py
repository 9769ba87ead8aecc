"""Column functions: price parsing, bands, blank tests and sentiment, in both ANSI modes."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stay_analytics.functions import (
    is_blank,
    price_band,
    price_number,
    sentiment_score,
    text_length,
)
from stay_analytics.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS

PRICES = [
    ("$1,200.00", 1200.0), ("$5,000.00", 5000.0), ("$0.00", 0.0), ("N/A", None), ("", None),
    ("€90", None), ("1.234,50", 1.2345), (None, None), ("12d", None), ("Infinity", None),
    ("$49.99", 49.99), ("-5", -5.0),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_price_number_both_ansi_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(p,) for p, _ in PRICES], "price string")
        got = [r[0] for r in df.select(price_number("price")).collect()]
        assert got == [v for _, v in PRICES]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_price_band_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 49.99, 50.0, 149.99, 150.0, 1e9, None)], "p double")
    got = [r[0] for r in df.select(price_band("p")).collect()]
    assert got == ["Budget", "Budget", "Budget", "Mid-range", "Mid-range", "Luxury", "Luxury", None]


def test_blank_and_length(spark):
    texts = [None, "", "   ", "\n", "\t", " ", "<br/>", " a ", "a\r\nb", "😀"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    rows = df.select(is_blank("c"), text_length("c")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False, False, False]
    assert [r[1] for r in rows][1:] == [0, 3, 1, 1, 1, 5, 3, 4, 1]


def python_score(text):
    """Plain-Python restatement of the scoring rule, used as the brute-force check."""
    if text is None:
        return None
    runs = re.findall(r"[a-z]+", text.lower())
    return float(sum(r in POSITIVE_WORDS for r in runs) - sum(r in NEGATIVE_WORDS for r in runs))


def test_sentiment_examples(spark):
    texts = ["GREAT place, GREAT host", "not good", "goodness", "café nice_2", "", None,
             "Unpleasant, \"lovely\"", "BAD bad Bad"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(sentiment_score("c")).collect()]
    assert got == [2.0, 1.0, 0.0, 1.0, 0.0, None, 0.0, -3.0]
    assert df.select(sentiment_score("c")).schema[0].dataType.simpleString() == "float"


WORDS = list(POSITIVE_WORDS + NEGATIVE_WORDS) + ["goodness", "nicer", "x", "ok"]
TEXT = st.lists(
    st.one_of(st.sampled_from(WORDS), st.sampled_from([" ", ", ", "!", "_", "2", "\n", "é", "GOOD"])),
    max_size=30,
).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_sentiment_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(sentiment_score("c")).collect()]
    assert got == [python_score(t) for t in texts]


def test_sentiment_stays_in_jvm(spark):
    df = spark.createDataFrame([("good",)], "c string").select(sentiment_score("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_custom_word_lists(spark):
    df = spark.createDataFrame([("cosy cosy damp",)], "c string")
    got = df.select(sentiment_score("c", positive=["cosy"], negative=["damp"])).first()[0]
    assert got == 1.0
    assert df.select(F.lit(1)).count() == 1
