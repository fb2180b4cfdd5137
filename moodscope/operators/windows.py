"""Tumbling windows and the search aggregates over them.

A search groups its counting rows by the end of their right-closed window.
Each window aggregate is algebraic (sum and counts), so Spark runs a partial
aggregate in every scan task and shuffles one row per window and task; a hot
window costs no more than a cold one. The global figures are an aggregate
over the window totals and reuse the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.functions.metrics import METRIC_COLUMNS, count_totals, flagged_totals, metric_columns
from moodscope.functions.text import normalize_text_col
from moodscope.functions.timecols import certain_label, window_end_col
from moodscope.operators.filters import (
    complete_posts,
    filter_language,
    filter_time_range,
    query_pattern,
    search_posts,
)
from moodscope.sources.tables import spread_small_input


def check_window_size(size: int) -> int:
    if size is None or int(size) <= 0:
        raise ValueError(f"window size must be > 0, got {size!r}")
    return int(size)


def assign_windows(posts: DataFrame, start: int, stop: int, size: int) -> DataFrame:
    """Label each row in [start, stop] with the end of its tumbling window."""
    size = check_window_size(size)
    return filter_time_range(posts, start, stop).withColumn(
        "window_end", certain_label(window_end_col("post_timestamp", int(start), size))
    )


def search_rows(
    posts: DataFrame,
    query: str | None,
    language: str,
    start: int,
    stop: int,
    cleaned: str | None = None,
) -> DataFrame:
    """The rows a search counts: complete, in the language, in range, matching.

    Cheap predicates come first so the scan filters rows before any text is
    cleaned; only the surviving rows pay for the regular expressions.
    """
    rows = complete_posts(posts)
    rows = filter_language(rows, language)
    rows = filter_time_range(rows, start, stop)
    return search_posts(spread_small_input(rows), query, cleaned)


def window_totals(rows: DataFrame, start: int, size: int) -> DataFrame:
    """Per non-empty window: sentiment sum, matches, positives, negatives."""
    size = check_window_size(size)
    return (
        rows.select(window_end_col("post_timestamp", int(start), size).alias("window_end"), "sentiment")
        .groupBy("window_end")
        .agg(*count_totals())
    )


def window_metrics(totals: DataFrame) -> DataFrame:
    """The eight metrics of each window."""
    return totals.select(certain_label("window_end").alias("window_end"), *metric_columns())


def global_totals(totals: DataFrame) -> DataFrame:
    """Sum the window totals into exactly one row, zeros when empty."""
    agg = totals.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
            for c in ("sentiment_sum", "matches", "pos_matches", "neg_matches")
        ]
    )
    pol = F.col("pos_matches") + F.col("neg_matches")
    return agg.select(
        "sentiment_sum",
        "matches",
        "pos_matches",
        "neg_matches",
        pol.alias("pol_matches"),
        (F.col("matches") - pol).alias("neutral_matches"),
    )


def global_metrics(totals: DataFrame) -> DataFrame:
    """The eight metrics over the whole range, weighted by post, not by window."""
    return global_totals(totals).select(*metric_columns())


def order_windows(metrics: DataFrame) -> DataFrame:
    """Windows by time, oldest first. The sort runs on aggregated rows only."""
    return metrics.orderBy("window_end")


def window_totals_report(totals: DataFrame) -> DataFrame:
    """Window totals under the column names of the per-window report."""
    return totals.select(
        certain_label("window_end").alias("window_end"),
        "sentiment_sum",
        "matches",
        F.col("pos_matches").alias("positives"),
        F.col("neg_matches").alias("negatives"),
    )


def search_window_totals(
    posts: DataFrame,
    query: str | None,
    language: str,
    start: int,
    stop: int,
    size: int,
    cleaned: str | None = None,
) -> DataFrame:
    """Window totals of a search in one pass, the regex inside the aggregate.

    The cheap predicates go into the scan; the text is cleaned and matched
    as an input column of the partial aggregate, which runs after any
    spreading of a small input, and windows without a match are dropped
    once aggregated. Equal to ``window_totals(search_rows(...))``.
    """
    size = check_window_size(size)
    _, pattern = query_pattern(posts.sparkSession, query, cleaned)
    rows = spread_small_input(filter_time_range(filter_language(complete_posts(posts), language), start, stop))
    matched = normalize_text_col("content").rlike(pattern)
    return (
        rows.select(
            window_end_col("post_timestamp", int(start), size).alias("window_end"),
            "sentiment",
            matched.alias("_matched"),
        )
        .groupBy("window_end")
        .agg(*flagged_totals("_matched"))
        .where(F.col("matches") > 0)
    )
