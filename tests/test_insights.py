"""Reports that explain or correct watch-list results, on small rows and against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import make_posts
from moodscope.operators.filters import dedupe_posts
from moodscope.operators.mentions import author_relevance
from moodscope.operators import phrases
from moodscope.operators.phrases import emerging_phrases
from moodscope.plans.restate import restate_term_results
from moodscope.plans.watchlist import Schedule, counting_rows
from moodscope.sources.store import read_latest_version
from moodscope.sources.tables import POSTS_SCHEMA, TERM_RESULTS_SCHEMA

DAY = 86_400_000
START = 1_704_067_200_000  # 2024-01-01


def _mentions(spark, rows):
    arrived = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(k, nick, text, START, 0, "en", arrived) for k, (nick, text) in enumerate(rows)], POSTS_SCHEMA)


def _relevance(links: set[tuple[str, str]], authors: set[str]) -> dict[str, float]:
    """The weights as the solution of a dense system of equations."""
    order = sorted(authors)
    at = {a: k for k, a in enumerate(order)}
    passes = np.zeros((len(order), len(order)))
    for src, dst in links:
        passes[at[dst], at[src]] = 1
    out = passes.sum(axis=0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / len(order))
    return dict(zip(order, np.linalg.solve(np.eye(len(order)) - 0.85 * passes, np.full(len(order), 0.15))))


def test_relevance_of_a_few_authors(spark):
    rows = [
        ("ana", "@bo, hello @cy!?) and mail@bo"),  # the last one is no mention
        ("ana", "@bo, hello @cy!?) and mail@bo"),
        ("bo", "hi\t@cy @bo @nobody @"),
        ("cy", "x @ana"),
        ("di", "@Ana is somebody else"),
        ("eve", None),
        (None, "@di"),
    ]
    got = {r["nick"]: r["relevance"] for r in author_relevance(_mentions(spark, rows)).collect()}
    links = {("ana", "bo"), ("ana", "cy"), ("bo", "cy"), ("cy", "ana")}
    assert got == pytest.approx(_relevance(links, {"ana", "bo", "cy", "di", "eve"}), rel=1e-9)


def test_relevance_without_links_is_one(spark):
    assert [tuple(r) for r in author_relevance(_mentions(spark, [("ana", "x")])).collect()] == [("ana", 1.0)]
    assert author_relevance(_mentions(spark, [(None, "@x")])).count() == 0


def test_phrase_emerges_once_a_week_of_posts_lies_before(spark):
    def day(k, texts):
        return [(100 * k + i, text, START + k * DAY + i, 0, "en") for i, text in enumerate(texts)]

    quiet = [row for k in range(7) for row in day(k, ["calm day"] * 12)]
    posts = make_posts(spark, quiet + day(7, ["new comet seen"] * 10 + ["calm day", "comet"]) + day(3, ["early bird"] * 12))
    terms = spark.createDataFrame([("seen",)], "term string")
    got = [tuple(r) for r in emerging_phrases(posts, terms, START).collect()]
    # 'comet' and the others lie inside the longer phrase; 'early bird' has no week before it.
    assert got == [("new comet seen", dt.date(2024, 1, 8), 10, 10 / 12, 0.0)]


def test_restated_runs(spark, scratch):
    def post(post_id, at, arrived, sentiment, text="about acme"):
        instants = dt.datetime(2024, 1, 1) + dt.timedelta(hours=arrived)
        return (post_id, "u", text, START + at * 3_600_000, sentiment, "en", instants)

    posts = spark.createDataFrame(
        [
            post(1, 1, 1, 1), post(1, 1, 9, -1),  # re-scored after the first run
            post(2, 7, 7, 1),  # unchanged
            post(3, 13, 13, 1), post(3, 13, 30, None),  # lost its score
            post(4, 2, 40, 1, "late zeta"),
        ],
        POSTS_SCHEMA,
    )
    ms = dt.timedelta(milliseconds=1)
    ends = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * k) for k in range(4)]
    runs = [("acme", a, b - ms, 1, 1.0, 1.0) for a, b in zip(ends, ends[1:])]
    kept = spark.createDataFrame([("old", ends[0] - ms, ends[0] - ms, 3, 3.0, 0.5)], TERM_RESULTS_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    changes = restate_term_results(
        kept, spark.createDataFrame(runs, TERM_RESULTS_SCHEMA), posts, spark.createDataFrame([("acme",), ("zeta",)], "term string"),
        f"{scratch}/restated", "en", Schedule(START, 4),
    )
    got = changes.withColumn("hour", F.hour("start_timestamp")).drop("start_timestamp", "stop_timestamp").orderBy("hour", "term").collect()
    assert [tuple(r) for r in got] == [
        ("acme", 1, 1, 1.0, 0.0, 0),
        ("zeta", 0, 1, None, 1.0, 0),
        ("acme", 1, 0, 1.0, None, 12),
    ]
    stored = read_latest_version(spark, f"{scratch}/restated", TERM_RESULTS_SCHEMA)
    assert sorted((r["term"], r["processed_posts"], r["result"]) for r in stored.collect()) == [
        ("acme", 1, 0.0), ("acme", 1, 1.0), ("old", 3, 0.5), ("zeta", 1, 1.0),
    ]


def test_more_posts_are_counted_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "POSTS_PER_PART", 2)
    posts = spark.range(1000).selectExpr("'tea time' AS content", "id AS post_timestamp", "string(id) AS nick")
    daily = phrases.daily_authors(posts)
    assert "hashpartitioning(phrase" in (plan := daily._jdf.queryExecution().executedPlan().toString()) and ", 500)" in plan
    assert {(r.phrase, r.authors) for r in daily.collect()} == {("tea", 1000), ("time", 1000), ("tea time", 1000)}
