"""Times, window sizes and texts at the edge of what their types can hold."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moodscope.functions.text import normalize_query_col
from moodscope.operators.windows import assign_windows
from moodscope.plans.search import search_totals
from moodscope.session import work_dir
from moodscope.sources.layout import layout_posts, scan_time_range, write_layout
from moodscope.sources.tables import POSTS_SCHEMA

LARGEST = 2**63 - 1
AT = dt.datetime(2024, 1, 2)


def _posts(spark, *times):
    return spark.createDataFrame([(k, "u", "cafe", t, 1, "en", AT) for k, t in enumerate(times)], POSTS_SCHEMA)


def test_label_past_the_long_range_is_an_error(spark):
    with pytest.raises(Exception, match="past the largest BIGINT"):
        assign_windows(_posts(spark, 1000), 1000, 9000, LARGEST).collect()


def test_post_far_in_the_future_is_laid_out_and_found(spark):
    path = work_dir(spark, "edge-layout")
    write_layout(layout_posts(_posts(spark, 0, 1_700_000_000_000, 9_000_000_000_000_000_000)), path)
    row = spark.read.parquet(path).where("post_id = 2").first()
    assert (row.time_key, row.day) == ("0223372036854775807", None)
    assert [r.post_id for r in scan_time_range(spark, path, 10**15, LARGEST).collect()] == [2]
    assert [r.post_id for r in scan_time_range(spark, path, 1, 10**15).collect()] == [1]


def test_files_of_the_layout_are_in_key_order(spark):
    path = work_dir(spark, "edge-order")
    write_layout(layout_posts(_posts(spark, *[1_700_000_000_000 + (k * 7919) % 1000 for k in range(500)])), path)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.collect_list("time_key").alias("keys")).collect()
    assert files and all(r["keys"] == sorted(r["keys"]) for r in files)


@pytest.mark.parametrize("end", ["\u0085", " "])
def test_trim_stops_at_a_separator_above_the_space(spark, end):
    text = "abc " + end
    assert spark.createDataFrame([(text,)], "q string").select(normalize_query_col("q")).first()[0] == text
