"""The watch-list workload on the golden posts: runs, marks and term matching."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import make_posts
from golden import GOLDEN_POSTS, GOLDEN_TERMS
from moodscope.operators.terms import load_terms, tag_terms
from moodscope.plans.watchlist import track_terms
from moodscope.sources.store import read_append_table
from moodscope.sources.tables import TERM_RESULTS_SCHEMA


def ms(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


@pytest.fixture(scope="module")
def posts(spark):
    return make_posts(spark, GOLDEN_POSTS)


@pytest.fixture(scope="module")
def terms(spark):
    return load_terms(spark.createDataFrame([(i, t) for i, t in enumerate(GOLDEN_TERMS)], "term_id long, term string"))


def rows_of(df):
    return {r["term"]: (ms(r["start_timestamp"]), ms(r["stop_timestamp"]), r["processed_posts"], r["total_relevance"], r["result"]) for r in df.collect()}


def test_terms_are_cleaned_and_distinct(terms):
    assert sorted(r["term"] for r in terms.collect()) == ["absent", "cafe", "new", "new york"]


def test_whole_run(spark, posts, terms, scratch):
    got = rows_of(track_terms(spark, posts, terms, f"{scratch}/results", "en", 1000, 1250))
    assert got == {
        "cafe": (1000, 1250, 3, 3.0, pytest.approx(2 / 3)),
        "new": (1000, 1250, 2, 2.0, 0.5),
        "new york": (1000, 1250, 1, 1.0, 1.0),
    }


def test_consecutive_runs_resume_from_the_mark(spark, posts, terms, scratch):
    table = f"{scratch}/results"
    run1 = rows_of(track_terms(spark, posts, terms, table, "en", 1000, 1100))
    assert run1 == {"cafe": (1000, 1100, 2, 2.0, 0.5)}
    late = make_posts(spark, GOLDEN_POSTS + [(16, "cafe arrives late", 1050, 1, "en")])
    run2 = rows_of(track_terms(spark, late, terms, table, "en", 1000, 1250))
    assert run2 == {
        "cafe": (1101, 1250, 1, 1.0, 1.0),
        "new": (1101, 1250, 2, 2.0, 0.5),
        "new york": (1101, 1250, 1, 1.0, 1.0),
    }
    run3 = track_terms(spark, late, terms, table, "en", 1000, 1250)
    assert run3.count() == 0
    assert read_append_table(spark, table, TERM_RESULTS_SCHEMA).count() == 4


def test_nothing_found_writes_nothing(spark, posts, terms, scratch):
    table = f"{scratch}/results"
    assert track_terms(spark, posts, terms, table, "fr", 1000, 1250).count() == 0
    assert read_append_table(spark, table, TERM_RESULTS_SCHEMA).count() == 0


def brute_force_matches(content_clean: str, term: str) -> bool:
    c = content_clean
    return (f" {term} " in f" {c} ") and c != term


def test_tag_terms_equals_brute_force_match(spark, posts, terms):
    from moodscope.functions.text import normalize_text_col

    cleaned = {r["post_id"]: r["c"] for r in posts.select("post_id", normalize_text_col("content").alias("c")).collect()}
    term_list = [r["term"] for r in terms.collect()]
    expected = sorted(
        (pid, t) for pid, c in cleaned.items() if c is not None for t in term_list if brute_force_matches(c, t)
    )
    got = sorted((r["post_id"], r["term"]) for r in tag_terms(posts, terms).collect())
    assert got == expected
    assert (14, "new") in got and (14, "new york") in got and (4, "cafe") not in got
