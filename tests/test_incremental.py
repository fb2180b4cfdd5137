"""Resume marks, run-by-run replays, per-language marks and history checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, make_posts
from moodscope.functions.text import normalize_text_col
from moodscope.operators.incremental import next_range, resolve_range
from moodscope.operators.terms import load_terms
from moodscope.plans import history, watchlist as W
from moodscope.sources.store import read_append_table, seed_append_table
from moodscope.sources.tables import POSTS_SCHEMA, TERM_RESULTS_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def ts(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def test_next_range_default_and_mark(spark):
    empty = spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    assert resolve_range(empty, 500, 900) == (500, 900)
    stored = spark.createDataFrame([("a", ts(0), ts(1000), 1, 1.0, 1.0), ("b", ts(0), ts(400), 1, 1.0, 1.0)], TERM_RESULTS_SCHEMA)
    assert next_range(stored, 500, 900).first().asDict() == {"start_ms": 1001, "stop_ms": 900}


def _random_posts(spark, n=400, seed=7):
    """Random small posts with late arrivals, repeats and odd rows (made up for the tests)."""
    rnd = random.Random(seed)
    words = ["cafe", "new", "york", "tea", "the", "cafe new"]
    rows = []
    for i in range(n):
        t = 1000 + rnd.randrange(0, 2400)
        delay = rnd.choice([1, 5, 50, 300, 900])
        text = " ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 5)))
        lang = rnd.choice(["en", "en", "en", "es", None])
        s = rnd.choice([-1, 0, 1, 1, None, 3])
        rows.append((i, "u", text, t, s, lang, ts(t + delay) + dt.timedelta(microseconds=rnd.choice([0, 500]))))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def _brute_catch_up(posts, terms, mark, schedule):
    tl = [r["term"] for r in terms.collect()]
    rows = posts.select(normalize_text_col("content").alias("c"), "post_timestamp", "sentiment", "language", F.unix_micros("crawled_at").alias("cr")).collect()
    out = []
    for k in range(1, schedule.runs + 1):
        c = schedule.clock(k)
        found = {}
        for r in rows:
            if r["c"] is None or r["sentiment"] is None or r["language"] != "en" or r["post_timestamp"] is None:
                continue
            if not (mark < r["post_timestamp"] <= c and r["cr"] <= 1000 * c):
                continue
            for t in tl:
                if f" {t} " in f" {r['c']} " and r["c"] != t:
                    n, s = found.get(t, (0, 0))
                    found[t] = (n + 1, s + r["sentiment"])
        if found:
            for t, (n, s) in found.items():
                out.append((t, mark + 1, c, n, round((s / n + 1) / 2, 9)))
            mark = c
    return sorted(out)


def test_catch_up_equals_run_by_run_brute_force(spark, scratch):
    posts = _random_posts(spark)
    terms = load_terms(spark.createDataFrame([(1, "Cafe"), (2, "new"), (3, "New York"), (4, "zzz")], "term_id long, term string"))
    schedule = W.Schedule(base=1000, runs=12, every=200)
    table = f"{scratch}/results"
    seed_append_table(spark.createDataFrame([("cafe", ts(0), ts(999), 1, 1.0, 1.0)], TERM_RESULTS_SCHEMA), table)
    got = W.track_terms_catch_up(spark, posts, terms, table, "en", 0, schedule)
    rows = sorted(
        (r["term"], int((r["start_timestamp"] - EPOCH).total_seconds() * 1000), int((r["stop_timestamp"] - EPOCH).total_seconds() * 1000), r["processed_posts"], round(r["result"], 9))
        for r in got.collect()
    )
    assert rows == _brute_catch_up(posts, terms, 999, schedule)
    stored = read_append_table(spark, table, TERM_RESULTS_SCHEMA, with_commit=True).where(~F.col("commit").endswith("-seed"))
    assert sorted(map(tuple, stored.drop("commit").collect())) == sorted(map(tuple, got.collect()))
    again = W.track_terms_catch_up(spark, posts, terms, table, "en", 0, schedule)
    assert again.count() == 0


def test_resume_runs_add_up_to_one_run(spark, scratch):
    posts = _random_posts(spark, seed=11)
    terms = load_terms(spark.createDataFrame([(1, "cafe"), (2, "new york"), (3, "tea")], "term_id long, term string"))
    split, end = 2000, 3400
    a = f"{scratch}/a"
    r1 = W.track_terms(spark, posts, terms, a, "en", 1000, split).collect()
    r2 = W.track_terms(spark, posts, terms, a, "en", 1000, end).collect()
    assert W.track_terms(spark, posts, terms, a, "en", 1000, end).count() == 0
    whole = {r["term"]: r["processed_posts"] for r in W.track_terms(spark, posts, terms, f"{scratch}/b", "en", 1000, end).collect()}
    summed = {}
    for r in r1 + r2:
        summed[r["term"]] = summed.get(r["term"], 0) + r["processed_posts"]
    assert r1 and summed == whole


def test_history_rollup_counts_repeated_rows_once(spark):
    rows = [
        ("cafe", ts(0), ts(99), 2, 2.0, 0.75),
        ("cafe", ts(0), ts(99), 2, 2.0, 0.75),  # the same run written twice
        ("cafe", ts(100), ts(199), 2, 2.0, 0.25),
        ("tea", ts(100), ts(199), 1, 0.0, 0.5),
    ]
    df = spark.createDataFrame(rows, TERM_RESULTS_SCHEMA)
    got = {r["term"]: r for r in history.term_history_rollup(df).collect()}
    assert got["cafe"]["runs"] == 2 and got["cafe"]["processed_posts"] == 4
    assert got["cafe"]["result"] == pytest.approx(0.5)
    assert got["tea"]["result"] == 0.0
    audit = history.audit_term_runs(df).orderBy("start_timestamp").collect()
    assert [(r["row_count"], r["repeated_rows"], r["gap_ms"]) for r in audit] == [(2, 1, None), (2, 0, 0)]


def test_per_language_marks_are_independent(spark, scratch):
    posts = _random_posts(spark, seed=3)
    terms = load_terms(spark.createDataFrame([(1, "cafe")], "term_id long, term string"))
    en, es = f"{scratch}/en", f"{scratch}/es"
    W.track_terms(spark, posts, terms, en, "en", 1000, 3400)
    assert resolve_range(read_append_table(spark, es, TERM_RESULTS_SCHEMA), 1000, 3400) == (1000, 3400)
    assert W.track_terms(spark, posts, terms, es, "es", 1000, 3400).count() == 1


def test_odd_tables_run(spark):
    """The small tables with nulls, repeated rows and repeated keys go through."""
    from moodscope.plans import watch_jobs

    odd = data_dir("odd")
    terms = {r.term for r in watch_jobs.load_terms_job(spark, odd).collect()}
    found = [r.term for r in watch_jobs.track_terms_job(spark, odd).collect()]
    assert len(set(found)) == len(found) and set(found) <= terms
    stored = watch_jobs.term_history_rollup_job(spark, odd)
    assert stored.count() == stored.select("term").distinct().count() > 0


def test_one_pass_per_language_equals_separate_runs(spark, scratch):
    posts = _random_posts(spark, seed=5)
    terms = load_terms(spark.createDataFrame([(1, "cafe"), (2, "new"), (3, "tea the")], "term_id long, term string"))
    tables = {"en": f"{scratch}/en", "es": f"{scratch}/es"}
    seed_append_table(spark.createDataFrame([("cafe", ts(0), ts(1500), 1, 1.0, 1.0)], TERM_RESULTS_SCHEMA), tables["en"])
    got = sorted(tuple(r) for r in W.track_terms_by_language(spark, posts, terms, tables, 1000, 3400).collect())
    separate = []
    for lang, start in (("en", 1501), ("es", 1000)):
        table = f"{scratch}/sep-{lang}"
        if lang == "en":
            seed_append_table(spark.createDataFrame([("cafe", ts(0), ts(1500), 1, 1.0, 1.0)], TERM_RESULTS_SCHEMA), table)
        separate += [(lang, *tuple(r)) for r in W.track_terms(spark, posts, terms, table, lang, 1000, 3400).collect()]
    assert got == sorted(separate) and {r[0] for r in got} == {"en", "es"}
    assert all(r[2] == ts(1501) for r in got if r[0] == "en")
    assert W.track_terms_by_language(spark, posts, terms, tables, 1000, 3400).count() == 0


def test_backfill_gives_new_terms_the_history_of_all_runs(spark, scratch):
    """Two runs overlap, one post lies between runs, and a second backfill adds nothing."""
    runs = [(0, 99), (100, 199), (150, 299), (100_000_000, 300_000_000)]
    given = [("cafe", ts(a), ts(b), 1, 1.0, 1.0) for a, b in runs] + [("cafe", ts(0), ts(99), 1, 1.0, 1.0)]
    rows = [(1, "tea time", 0, 1, "en"), (2, "green tea", 160, 1, "en"), (3, "tea now", 199, -1, "en"), (3, "tea now", 199, -1, "en"),
            (4, "tea late", 300, 1, "en"), (5, "tea time", 250_000_000, 0, "en"), (6, "el tea", 10, 1, "es"), (7, "a cafe", 10, 1, "en"), (8, "tea", 10, 1, "en")]
    posts = make_posts(spark, rows)
    terms = spark.createDataFrame([("tea",), ("cafe",), ("never",)], "term string")
    table = f"{scratch}/results"
    seed_append_table(spark.createDataFrame(given, TERM_RESULTS_SCHEMA), table)
    added = sorted((r.term, r.stop_timestamp, r.processed_posts, r.result) for r in W.backfill_terms(spark, posts, terms, table, "en").collect())
    assert added == [("tea", ts(99), 1, 1.0), ("tea", ts(199), 3, (-1 / 3 + 1) / 2), ("tea", ts(299), 3, (-1 / 3 + 1) / 2), ("tea", ts(300_000_000), 1, 0.5)]
    assert W.backfill_terms(spark, posts, terms, table, "en").count() == 0
    assert W.backfill_terms(spark, posts, terms, f"{scratch}/none", "en").count() == 0
