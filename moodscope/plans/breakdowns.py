"""Sentiment split by language label, per query or per day.

Both are one grouped aggregate over the counting rows with partial
aggregation in the scan tasks, so a dominant language costs one partial row
per task; labels compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from moodscope.functions.metrics import count_totals, flagged_totals, metric_columns
from moodscope.functions.text import normalize_text_col
from moodscope.functions.timecols import window_end_col
from moodscope.operators.filters import complete_posts, filter_time_range, prepare_query
from moodscope.operators.windows import check_window_size
from moodscope.sources.tables import spread_small_input


def search_by_language(posts: DataFrame, query: str | None, start: int, stop: int) -> DataFrame:
    """Overall metrics of a query's matching posts for every language label."""
    spark = posts.sparkSession
    _, pattern = prepare_query(spark, query)
    rows = spread_small_input(filter_time_range(complete_posts(posts), start, stop))
    matched = normalize_text_col("content").rlike(pattern)
    return (
        rows.select("language", "sentiment", matched.alias("_matched"))
        .groupBy("language")
        .agg(*flagged_totals("_matched"))
        .where(F.col("matches") > 0)
        .select("language", *metric_columns())
    )


def language_day_sentiment(posts: DataFrame, start: int, stop: int, size: int) -> DataFrame:
    """Per language and non-empty window of all complete posts: the eight metrics."""
    size = check_window_size(size)
    rows = filter_time_range(complete_posts(posts), start, stop)
    return (
        rows.select("language", window_end_col("post_timestamp", start, size).alias("window_end"), "sentiment")
        .groupBy("language", "window_end")
        .agg(*count_totals())
        .select("language", "window_end", *metric_columns())
    )


def language_label_audit(posts: DataFrame) -> DataFrame:
    """Every language label with its post count and the label it most likely means.

    Workloads compare labels as exact text, so 'EN', 'en-US' or ' es' never
    count as 'en' or 'es'. The canonical form is the leading run of letters,
    lower-cased ('en-US' -> 'en', ' es' -> 'es'); exact is true when the label
    already is its canonical form. NULL labels form one row with NULL canonical.
    """
    canonical = F.lower(F.regexp_extract(F.col("language"), r"^\s*([A-Za-z]+)", 1))
    canonical = F.when(canonical != "", canonical)
    return (
        posts.groupBy("language")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(
            "language",
            canonical.alias("canonical"),
            F.coalesce(F.col("language") == canonical, F.lit(False)).alias("exact"),
            "posts",
        )
    )
