"""Text cleaning: the golden table of both modes, each stage alone, and laws."""

from __future__ import annotations

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodscope.functions import text as T

# (input, content mode, keyword mode)
GOLDENS = [
    ("¡Qué BUEN Café!", "que buen cafe", "que buen cafe"),
    ("pingüino PINGÜINO", "ping ino pinguino", "pingüino pinguino"),
    ("São Paulo, crêpe", "s o paulo cr pe", "são paulo crêpe"),
    ("see https://t.co/Ab1 great phone, really", "see really", "see really"),
    ("wait... what a day", "", ""),
    ("good.Very good! yes", "yes", "yes"),
    ("v1.2 costs 3.50", "v1 2 costs 3 50", "v1 2 costs 3 50"),
    ("@Bob #Spark_4 covid-19", "bob spark_4 covid 19", "@bob spark_4 covid-19"),
    ("C++", "c", "c++"),
    ("amazon.com", "", ""),
    (".", "", ""),
    ("a{2,3}", "a 2 3", "a{2 3}"),
    ("shop.test", "", ""),
]


def _clean(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(fn("c")).collect()]


def test_content_and_keyword_goldens(spark):
    inputs = [g[0] for g in GOLDENS]
    assert _clean(spark, inputs, T.normalize_text_col) == [g[1] for g in GOLDENS]
    assert _clean(spark, inputs, T.normalize_query_col) == [g[2] for g in GOLDENS]


def test_null_stays_null(spark):
    for fn in (T.normalize_text_col, T.normalize_query_col, T.fold_accents_col, T.squeeze_spaces_col):
        assert _clean(spark, [None], fn) == [None]


@pytest.mark.parametrize(
    "fn, raw, expected",
    [
        (T.fold_accents_col, "ÁéÜü ñÑçÇ âß", "AeUü nNcC âß"),
        (T.lowercase_ascii_col, "ABC Ñ É Ü z", "abc ñ É Ü z"),
        (T.strip_urls_col, "see go.test/ab great day, ok", "see  , ok"),
        (T.strip_urls_col, "Visit Go.TEST now", "Visit Go.TEST now"),
        (T.strip_punctuation_col, "a.b,c/d:e;f(g)h#i?j¿k!l¡m'n@-+", "a b c d e f g h i j k l m n@-+"),
        (T.strip_symbols_col, "Ab_9 é\tx😀", " b_9   x "),
        (T.squeeze_spaces_col, " \t a \n\n b\u00a0 \r", "a b\u00a0"),
    ],
)
def test_single_stages(spark, fn, raw, expected):
    assert _clean(spark, [raw], fn) == [expected]


def test_decomposed_accent_leaves_letter_and_space(spark):
    # 'e' followed by a combining acute accent
    assert _clean(spark, ["cafe\u0301 bar"], T.normalize_text_col) == ["cafe bar"]


def test_pattern_validation(spark):
    df = spark.createDataFrame([("gra",), ("*word",), ("[word",), ("w{2 3}",), ("a|b",), ("^x$",)], "q string")
    got = [r[0] for r in df.select(T.pattern_is_valid_col(T.search_pattern_col("q"))).collect()]
    assert got == [True, False, False, False, True, True]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aAbÉé ü.,!#@-\t\n:/Çç0", max_size=30), min_size=1, max_size=8))
def test_content_cleaning_is_idempotent_and_clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    once = df.select(T.normalize_text_col("c").alias("c"))
    twice = once.select(T.normalize_text_col("c").alias("c2"), "c")
    for c, c2 in [(r["c"], r["c2"]) for r in twice.collect()]:
        assert c == c2
        assert all(ch in "abcdefghijklmnopqrstuvwxyz0123456789_ " for ch in c)
        assert not c.startswith(" ") and not c.endswith(" ") and "  " not in c


def test_urls_are_stripped_as_the_plain_pattern_states(spark):
    random.seed(11)
    parts = ["http://", "https://", "http", "a", "b9", ".", "..", "-", "/", ":", " ", "_", "é", "co", "com", "x" * 9]
    texts = ["".join(random.choices(parts, k=random.randint(1, 14))) for _ in range(4000)]
    assert _clean(spark, texts, T.strip_urls_col) == [re.sub(T.URL_PATTERN, " ", t) for t in texts]


def test_long_unbroken_text_is_cleaned_in_linear_time(spark):
    long = ["a" * 1_000_000 + " . b", "a-" * 500_000 + " ..", "http" * 250_000 + " ."]
    _clean(spark, long[:1], T.normalize_text_col)
    start = time.monotonic()
    assert [t[-3:] for t in _clean(spark, long, T.normalize_text_col)] == ["a b", "a a", "ttp"]
    assert time.monotonic() - start < 10


def test_cleaning_costs_little_more_than_changing_letters(spark):
    """Posts of many short words, made up for the test; replacing all that is no word took ten times as long."""
    posts = spark.range(0, 60_000, 1, 4).select(F.concat_ws(" ", *(F.hash("id", F.lit(k)).cast("string") for k in range(20))).alias("content")).cache()
    posts.count()

    def seconds(column):
        taken = []
        for _ in range(4):
            began = time.perf_counter()
            posts.agg(F.sum(F.length(column))).collect()
            taken.append(time.perf_counter() - began)
        return min(taken)

    assert seconds(T.normalize_text_col("content")) < 6 * seconds(F.translate("content", "abc-", "xyz_"))
    posts.unpersist()
