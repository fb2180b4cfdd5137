"""Physical plan checks, scan keys and the result-table store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from moodscope.functions.timecols import salt_col, time_key_col
from moodscope.operators.terms import tag_terms
from moodscope.sources import store
from moodscope.plans import search_jobs, table_jobs, watch_jobs
from moodscope.sources.store import (
    append_atomically,
    read_append_table,
    read_latest_version,
    write_new_version,
    write_version,
)
from moodscope.sources.layout import layout_posts, read_layout, write_layout
from moodscope.sources.tables import POSTS_SCHEMA, SEARCH_COUNTS_SCHEMA, read_named

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        search_jobs.window_totals_job,
        search_jobs.search_by_language_job,
        watch_jobs.term_totals_job,
        watch_jobs.tag_terms_job,
        watch_jobs.weighted_term_scores_job,
    ],
)
def test_no_python_in_hot_path(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_search_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = plan_of(search_jobs.window_totals_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(content), IsNotNull(post_timestamp)" in plan
    assert "EqualTo(language,en)" in plan
    assert "ReadSchema: struct<content:string,post_timestamp:bigint,sentiment:int,language:string>" in plan


def test_term_join_is_a_hash_join(spark):
    plan = plan_of(watch_jobs.tag_terms_job(spark, data_dir("sf0.001")))
    assert "HashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_long_terms_take_no_further_passes_over_a_text(spark):
    posts = read_named(spark, data_dir("sf0.001"), "posts")
    short, long = (spark.createDataFrame([(" ".join("abcdefgh"[:n]),) for n in lengths], "term string") for lengths in ([1], range(1, 9)))
    assert plan_of(tag_terms(posts, short)).count("regexp") == plan_of(tag_terms(posts, long)).count("regexp")


def test_time_range_scan_prunes_days(spark):
    df = table_jobs.scan_time_range_job(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "GreaterThanOrEqual(time_key" in plan


@pytest.mark.parametrize(
    "ms, key",
    [
        (0, "9223372036854775807"),
        (1500000000000, "9223370536854775807"),
        (1600000000000, "9223370436854775807"),
        (9000000000000000000, "0223372036854775807"),
        (-1, None),
        (None, None),
    ],
)
def test_time_keys(spark, ms, key):
    got = spark.createDataFrame([(ms,)], "t long").select(time_key_col("t")).first()[0]
    assert got == key


def test_salt_is_non_negative_two_digits(spark):
    got = [r[0] for r in spark.createDataFrame([(-1,), (33,), (31,)], "id long").select(salt_col("id")).collect()]
    assert got == ["31", "01", "31"]


def test_append_is_all_or_nothing_and_replay_safe(spark, scratch):
    table = f"{scratch}/t"
    rows = spark.createDataFrame([("a", 1)], SEARCH_COUNTS_SCHEMA)
    assert append_atomically(rows.where("false"), table) is None
    assert append_atomically(rows, table, commit_id="c1") == "c1"
    assert append_atomically(rows, table, commit_id="c1") == "c1"
    failing = rows.select(F.when(F.col("times") > 0, F.raise_error(F.lit("boom"))).cast("string").alias("term"), "times")
    with pytest.raises(Exception):
        append_atomically(failing, table)
    assert read_append_table(spark, table, SEARCH_COUNTS_SCHEMA).collect() == [("a", 1)]


def test_versions_replace_without_touching_readers(spark, scratch):
    table = f"{scratch}/v"
    v1 = spark.createDataFrame([("a", 1)], SEARCH_COUNTS_SCHEMA)
    assert write_new_version(v1, table) == 1
    reader = read_latest_version(spark, table, SEARCH_COUNTS_SCHEMA)
    assert write_new_version(v1.select("term", (F.col("times") + 1).alias("times")), table) == 2
    assert reader.collect() == [("a", 1)]
    assert read_latest_version(spark, table, SEARCH_COUNTS_SCHEMA).collect() == [("a", 2)]
    assert write_version(v1, table, 2) is False


def test_long_watch_list_is_joined_without_broadcast(spark, monkeypatch):
    from moodscope.operators import terms as TM

    monkeypatch.setattr(TM, "BROADCAST_MAX_TERMS", 0)
    posts = spark.read.parquet(f"{data_dir('sf0.001')}/posts.parquet")
    watch = spark.read.parquet(f"{data_dir('sf0.001')}/watch_terms.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = TM.tag_terms(posts, TM.load_terms(watch))
        plan = plan_of(tagged)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        monkeypatch.setattr(TM, "BROADCAST_MAX_TERMS", 10**6)
        assert sorted(map(tuple, tagged.collect())) == sorted(map(tuple, TM.tag_terms(posts, TM.load_terms(watch)).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_layout_write_spreads_a_group_of_copies(spark, scratch):
    import datetime as dt
    import os

    row = (1, "bot", "same words", 1704067200000, 1, "en", dt.datetime(2024, 1, 1, 0, 0, 1))
    copies = spark.createDataFrame([row] * 4000, POSTS_SCHEMA).repartition(8)
    others = spark.createDataFrame(
        [(i, f"u{i}", "other", 1704067200000 + i, 0, "en", dt.datetime(2024, 1, 2)) for i in range(2, 200)], POSTS_SCHEMA
    )
    path = f"{scratch}/layout"
    # small inputs are merged into one partition by adaptive execution; large ones are not
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_layout(layout_posts(copies.unionByName(others)), path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    day = os.path.join(path, "day=2024-01-01")
    files = [f for f in os.listdir(day) if f.endswith(".parquet")]
    assert len(files) > 1
    table = read_layout(spark, path)
    assert table.count() == 4000 + 198
    assert table.where("post_id = 1").count() == 4000


def test_second_writer_of_a_version_fails(spark, scratch, monkeypatch):
    """Both jobs start from the same version; the slower one must not add to, hide or replace the other's."""
    table, rows = f"{scratch}/counts", "term string, times bigint"
    store.write_new_version(spark.createDataFrame([("a", 1)], rows), table)
    publish = store._publish

    def publish_after_another(session, staging, final):
        monkeypatch.setattr(store, "_publish", publish)
        store.write_new_version(spark.createDataFrame([("a", 2)], rows), table)
        publish(session, staging, final)

    monkeypatch.setattr(store, "_publish", publish_after_another)
    with pytest.raises(RuntimeError, match="exist"):
        store.write_new_version(spark.createDataFrame([("a", 3)], rows), table)
    assert [tuple(r) for r in store.read_latest_version(spark, table, SEARCH_COUNTS_SCHEMA).collect()] == [("a", 2)]
    assert store.latest_version(spark, table) == 2


def test_second_publisher_of_a_run_fails(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, "a-run"), (2, "b-run")], "v int, commit string")
    table, committed = f"{scratch}/runs", store.committed_ids
    assert store.append_commits_in_order(rows, table) == ["a-run", "b-run"]
    assert store.append_commits_in_order(rows, table) == []
    monkeypatch.setattr(store, "committed_ids", lambda *_: [])  # as seen just before another job publishes
    with pytest.raises(RuntimeError, match="could not publish"):
        store.append_commits_in_order(rows, table)
    monkeypatch.setattr(store, "committed_ids", committed)
    assert store.read_append_table(spark, table, T.StructType().add("v", T.IntegerType())).count() == 2
