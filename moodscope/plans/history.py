"""Checks and roll-ups over the stored watch-list history and arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscope.operators.filters import complete_posts, filter_language, filter_time_range
from moodscope.sources.tables import TERM_RESULT_COLUMNS


def term_history_rollup(term_results: DataFrame) -> DataFrame:
    """Per-term totals over all stored runs, a retried run's repeated rows once.

    Rows equal in (term, start_timestamp) are one run's row written again, so
    the first aggregate keeps one of them (combined map-side); the second
    sums per term and rebuilds the score from the runs' sentiment sums.
    """
    runs = term_results.groupBy("term", "start_timestamp").agg(
        *[F.any_value(c).alias(c) for c in ("stop_timestamp", "processed_posts", "total_relevance", "result")]
    )
    sentiment_sum = (F.lit(2.0) * F.col("result") - F.lit(1.0)) * F.col("total_relevance")
    agg = runs.groupBy("term").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("processed_posts").cast("long").alias("processed_posts"),
        F.sum("total_relevance").cast("double").alias("total_relevance"),
        F.sum(sentiment_sum).alias("_s"),
        F.min("start_timestamp").alias("first_start"),
        F.max("stop_timestamp").alias("last_stop"),
    )
    result = F.coalesce((F.try_divide(F.col("_s"), F.col("total_relevance")) + F.lit(1.0)) / F.lit(2.0), F.lit(0.0))
    return agg.select("term", "runs", "processed_posts", "total_relevance", result.alias("result"), "first_start", "last_stop")


def audit_term_runs(term_results: DataFrame) -> DataFrame:
    """One row per stored run: size, distinct terms, repeated rows, gap to the run before.

    The first aggregate reduces the table to one row per run; only those rows
    (one per scheduled run, not per post or term) are ordered by a window to
    find each run's predecessor.
    """
    runs = term_results.groupBy("start_timestamp", "stop_timestamp").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("term").alias("terms"),
        F.countDistinct(*TERM_RESULT_COLUMNS).alias("_distinct_rows"),
    )
    order = Window.orderBy("start_timestamp", "stop_timestamp")
    prev_stop = F.lag(F.unix_millis("stop_timestamp")).over(order)
    return runs.select(
        "start_timestamp",
        "stop_timestamp",
        "row_count",
        "terms",
        (F.col("row_count") - F.col("_distinct_rows")).alias("repeated_rows"),
        (F.unix_millis("start_timestamp") - prev_stop - F.lit(1)).alias("gap_ms"),
    )


def late_posts(posts: DataFrame, language: str, base: int, every: int, runs: int) -> DataFrame:
    """Rows that arrived after the scheduled run covering their time had run.

    Run k's clock is ``base + every * k - 1``; a row is due at the first clock
    at or after its post time and is late when it arrived after that clock.
    """
    last = base + every * runs - 1
    rows = filter_time_range(filter_language(complete_posts(posts), language), base, last)
    d = F.col("post_timestamp") - F.lit(base - 1)
    k = F.call_function("div", d, F.lit(every)) + F.when(d % F.lit(every) > 0, F.lit(1)).otherwise(F.lit(0))
    due = F.lit(base - 1) + F.lit(every) * F.greatest(F.lit(1).cast("long"), k)
    arrived = F.unix_millis("crawled_at")
    return (
        rows.select("post_id", "post_timestamp", "crawled_at", due.alias("due"), arrived.alias("_arrived"))
        .where(F.col("_arrived") > F.col("due"))
        .select("post_id", "post_timestamp", "crawled_at", "due", (F.col("_arrived") - F.col("due")).alias("delay_ms"))
    )
