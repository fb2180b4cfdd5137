"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from moodscope.sources.tables import POSTS_SCHEMA

TABLES = ["posts", "watch_terms", "search_requests", "author_weights", "term_results", "search_counts"]


def data_dir(scale: str = "sf0.01") -> str:
    """A table folder under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1, or the odd-rows copy.

    The odd-rows copy sits beside the TEST_DATA_DIR folder when it is not inside it.
    """
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, scale)
    if not os.path.isdir(path) and scale == "odd":
        path = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    return path


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("moodscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodscope-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    d = data_dir("sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="moodscope-test-run-")


def make_posts(spark, rows):
    """Posts from (post_id, content, post_timestamp, sentiment, language) tuples.

    nick and crawled_at are filled in: nick 'u<id>', arrival = post time + 1 s
    (or the epoch when the time is missing).
    """
    import datetime as dt

    full = []
    for pid, content, ts, sentiment, language in rows:
        arrived = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=(ts or 0) + 1000)
        full.append((pid, f"u{pid}", content, ts, sentiment, language, arrived))
    return spark.createDataFrame(full, POSTS_SCHEMA)


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
