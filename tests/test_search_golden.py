"""The search workload on the golden posts: windows, global row, report, sinks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import make_posts
from golden import GOLDEN_POSTS
from moodscope.operators.filters import InvalidPatternError
from moodscope.plans.options import SearchOptions
from moodscope.plans.search import run_search, search_totals, sentiment_search
from moodscope.sources.store import read_append_table, read_latest_version, write_new_version
from moodscope.sources.tables import SEARCH_COUNTS_SCHEMA, SEARCH_RESULTS_SCHEMA

OPTS = SearchOptions(job_id="j1", search_query="Café", language="en", start_timestamp=1000, stop_timestamp=1250, window_size=100)

EXPECTED = {
    1100: (0.5, 2, 2, 0, 1, 0.5, 1, 0.5),
    1200: (0.5, 1, 0, 1, 0, 0.0, 0, 0.0),
    1300: (1.0, 2, 2, 0, 2, 1.0, 0, 0.0),
    None: (0.7, 5, 4, 1, 3, 0.75, 1, 0.25),
}


@pytest.fixture(scope="module")
def posts(spark):
    return make_posts(spark, GOLDEN_POSTS)


def test_windows_and_global_row(posts):
    rows = {r["window_end"]: tuple(r)[1:] for r in sentiment_search(posts, OPTS).collect()}
    assert set(rows) == set(EXPECTED)
    for key, exp in EXPECTED.items():
        assert rows[key] == pytest.approx(exp)


def test_start_after_stop_counts_nothing(posts):
    rows = sentiment_search(posts, OPTS.with_(start_timestamp=1300, stop_timestamp=1200)).collect()
    assert [r["matches"] for r in rows] == [0]


def test_bad_pattern_and_window_are_errors_before_any_write(spark, posts, scratch):
    with pytest.raises(InvalidPatternError):
        run_search(spark, posts, OPTS.with_(search_query="*word"), f"{scratch}/r", f"{scratch}/c")
    with pytest.raises(ValueError):
        run_search(spark, posts, OPTS.with_(window_size=0), f"{scratch}/r", f"{scratch}/c")
    assert read_append_table(spark, f"{scratch}/r", SEARCH_RESULTS_SCHEMA).count() == 0


def test_run_search_stores_report_and_counts(spark, posts, scratch):
    results, counts = f"{scratch}/results", f"{scratch}/counts"
    write_new_version(spark.createDataFrame([("cafe", 4), ("tea", 1)], SEARCH_COUNTS_SCHEMA), counts)
    run_search(spark, posts, OPTS, results, counts)
    run_search(spark, posts, OPTS.with_(job_id="j2", search_query="CAFE"), results, counts)
    run_search(spark, posts, OPTS.with_(job_id="j3", search_query="#Tea"), results, counts)
    stored = read_append_table(spark, results, SEARCH_RESULTS_SCHEMA).orderBy("job_id").collect()
    assert [r["job_id"] for r in stored] == ["j1", "j2", "j3"]
    assert [r["search_query"] for r in stored] == ["cafe", "cafe", "tea"]
    assert stored[0]["job_tag"] == "untagged"
    assert json.loads(stored[0]["result"])["global"]["matches"] == 5
    got = dict(read_latest_version(spark, counts, SEARCH_COUNTS_SCHEMA).collect())
    assert got == {"cafe": 6, "tea": 2}


def test_substring_alternation_and_anchor(posts):
    def matches(q):
        return sentiment_search(posts, OPTS.with_(search_query=q)).where(F.col("window_end").isNull()).first()["matches"]

    assert matches("cafeteria") == 1
    assert matches("cafeteria|york") == 2
    assert matches("^new") == 1
    assert matches(".") == 8  # every complete English post in range
