"""Streaming jobs: several files, micro-batches, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import collect_sorted, make_posts
from golden import GOLDEN_POSTS, GOLDEN_TERMS
from moodscope.operators.filters import dedupe_posts
from moodscope.operators.terms import load_terms
from moodscope.plans.search import sentiment_search
from moodscope.plans.options import SearchOptions
from moodscope.plans.watchlist import track_terms
from moodscope.sources.layout import ingest_posts, read_quarantine
from moodscope.sources.store import read_append_table
from moodscope.sources.tables import POSTS_SCHEMA, TERM_RESULTS_SCHEMA
from moodscope.streaming import corrections
from moodscope.streaming import jobs as SJ
from moodscope.streaming.corrections import stream_corrected_scores


def _land(spark, folder, rows, name):
    """Write one landing file of posts the way an upstream crawler would."""
    pdf = make_posts(spark, rows).toPandas()
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    pq.write_table(table.cast(pa.schema([
        ("post_id", pa.int64()), ("nick", pa.string()), ("content", pa.string()), ("post_timestamp", pa.int64()),
        ("sentiment", pa.int32()), ("language", pa.string()), ("crawled_at", pa.timestamp("us", tz="UTC")),
    ])), os.path.join(folder, name))


@pytest.fixture()
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    _land(spark, folder, GOLDEN_POSTS[:5], "part-1.parquet")
    _land(spark, folder, GOLDEN_POSTS[5:10] + GOLDEN_POSTS[:1], "part-2.parquet")  # a repeated row
    return folder


def test_stream_ingest_restart_equals_batch(spark, scratch, landing):
    table, quarantine, ckpt = f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck"
    SJ.stream_ingest_posts(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1)
    _land(spark, landing, GOLDEN_POSTS[10:], "part-3.parquet")
    got = SJ.stream_ingest_posts(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1)
    SJ.stream_ingest_posts(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1)  # nothing new
    batch = ingest_posts(spark, landing, f"{scratch}/bt", f"{scratch}/bq")
    assert collect_sorted(got) == collect_sorted(batch)
    assert collect_sorted(SJ.read_stream_quarantine(spark, quarantine)) == collect_sorted(read_quarantine(spark, f"{scratch}/bq"))
    total = len(GOLDEN_POSTS) + 1
    assert got.count() + read_quarantine(spark, f"{scratch}/bq").count() == total


def test_stream_search_windows_equal_batch_with_late_file(spark, scratch, landing):
    opts = SearchOptions(search_query="cafe|new", language="en", start_timestamp=1000, stop_timestamp=1250, window_size=100)
    args = (opts.search_query, "en", 1000, 1250, 100, f"{scratch}/w", f"{scratch}/ck")
    SJ.stream_search_windows(spark, landing, *args, max_files_per_trigger=1)
    _land(spark, landing, GOLDEN_POSTS[10:], "part-3.parquet")  # arrives late, older post times
    got = SJ.stream_search_windows(spark, landing, *args, max_files_per_trigger=1)
    everything = spark.read.schema(POSTS_SCHEMA).parquet(landing)
    expected = sentiment_search(everything, opts).where("window_end IS NOT NULL")
    assert collect_sorted(got) == collect_sorted(expected)


def test_stream_track_terms_equals_batch_and_replay_adds_nothing(spark, scratch, landing):
    terms = load_terms(spark.createDataFrame([(i, t) for i, t in enumerate(GOLDEN_TERMS)], "term_id long, term string"))
    _land(spark, landing, GOLDEN_POSTS[10:], "part-3.parquet")
    table = f"{scratch}/results"
    got = SJ.stream_track_terms(spark, landing, terms, table, "en", 1000, 1250, f"{scratch}/ck", max_files_per_trigger=1)
    before = read_append_table(spark, table, TERM_RESULTS_SCHEMA).count()
    tag = "stream-" + SJ.fixed_range(spark, f"{scratch}/ck", None)[2]
    batch0 = spark.read.schema(POSTS_SCHEMA).parquet(f"{landing}/part-1.parquet")
    assert SJ.track_batch(batch0, 0, terms, "en", 1000, 1250, table, tag) is not None
    assert read_append_table(spark, table, TERM_RESULTS_SCHEMA).count() == before
    everything = spark.read.schema(POSTS_SCHEMA).parquet(landing)
    expected = track_terms(spark, everything, terms, f"{scratch}/batch", "en", 1000, 1250)
    assert _close(got, expected)


def test_a_second_stream_on_the_same_table_returns_its_own_terms(spark, scratch, landing):
    terms = load_terms(spark.createDataFrame([(1, "cafe")], "term_id long, term string"))
    table = f"{scratch}/shared"
    first = SJ.stream_track_terms(spark, landing, terms, table, "en", 1000, 1100, f"{scratch}/a").collect()
    second = SJ.stream_track_terms(spark, landing, terms, table, "en", 1000, 1250, f"{scratch}/b").collect()
    assert [r.term for r in first] == [r.term for r in second] == ["cafe"]
    assert first[0].stop_timestamp < second[0].start_timestamp


def test_a_crash_on_the_first_start_does_not_stop_a_restart(spark, scratch):
    os.makedirs(f"{scratch}/crashed/first_start/_staging-0")  # what a write cut short leaves behind
    assert SJ.fixed_range(spark, f"{scratch}/crashed", lambda: (5, 9))[:2] == (5, 9)


def _close(a, b):
    ra, rb = collect_sorted(a), collect_sorted(b)
    return len(ra) == len(rb) and all(x[:5] == y[:5] and abs(x[5] - y[5]) < 1e-9 for x, y in zip(ra, rb))


def test_stream_new_posts_keeps_range_fixed(spark, scratch, landing):
    results = spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    got = SJ.stream_new_posts(spark, landing, results, 1000, 1100, f"{scratch}/o", f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(r["post_timestamp"] for r in got.collect()) == sorted(
        r[2] for r in GOLDEN_POSTS[:10] + GOLDEN_POSTS[:1] if r[2] is not None and 1000 <= r[2] <= 1100
    )
    assert SJ.fixed_range(spark, f"{scratch}/ck", lambda: (0, 0))[:2] == (1000, 1100)


def test_corrected_scores_equal_a_run_over_the_latest_copies(spark, scratch):
    """Copies made up for the test come in any order, with restarts; some take their post back."""
    random.seed(7)
    texts = ["the cafe", "new york cafe", "new york is new", "tea", "cafe", None]
    copies = [
        (k % 40, f"u{k}", random.choice(texts), random.choice([1100, 1200, 9000, None]), random.choice([-1, 0, 1, None]),
         random.choice(["en", "en", "en", "es", None]), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=random.randint(0, 10**6), microseconds=k))
        for k in range(200)
    ]
    copies += copies[:30]
    terms = load_terms(spark.createDataFrame([(1, "cafe"), (2, "new york"), (3, "york"), (4, "never")], "term_id long, term string"))
    none = spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    args = (terms, none, f"{scratch}/changes", "en", 1000, 2000, f"{scratch}/ck")
    for part in range(3):
        rows = spark.createDataFrame(copies[part::3], POSTS_SCHEMA)
        rows.repartition(2).write.mode("append").parquet(f"{scratch}/landing")
        found = stream_corrected_scores(spark, f"{scratch}/landing", *args, max_files_per_trigger=1)
        read_so_far = spark.read.schema(POSTS_SCHEMA).parquet(f"{scratch}/landing")
        expected = track_terms(spark, dedupe_posts(read_so_far), terms, f"{scratch}/batch-{part}", "en", 1000, 2000)
        assert collect_sorted(found) == collect_sorted(expected) and found.count() == 3
    again = stream_corrected_scores(spark, f"{scratch}/landing", *args)
    assert collect_sorted(again) == collect_sorted(expected)


def test_many_small_batches_remember_every_post(spark, scratch, monkeypatch):
    """Each later file takes back or re-scores a few posts of the first one, across the batches that write all posts again."""
    monkeypatch.setattr(corrections, "FULL_EVERY", 2)
    terms = spark.createDataFrame([("cafe",)], "term string")
    none = spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    args = (terms, none, f"{scratch}/changes", "en", 1000, 2000, f"{scratch}/ck")
    for part in range(6):
        posts = [(k, "u", "the cafe", 1100, (0, 1, None)[part % 3], "en", dt.datetime(2024, 1, 1 + part)) for k in range(20) if not part or k % 6 == part]
        spark.createDataFrame(posts, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        found = stream_corrected_scores(spark, f"{scratch}/landing", *args)
    # Files 2 and 5 took back three posts each; files 1 and 4 scored four and three.
    (row,) = found.collect()
    assert (row.processed_posts, row.result) == (14, (7 / 14 + 1) / 2)
