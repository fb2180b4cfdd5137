"""Corrects stored watch-list runs once all posts of their ranges are known.

A scheduled run misses posts that arrive after it, counts copies of a post
again, and keeps scores that are revised later. Here the same ranges are
counted anew over the latest copy of each post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.operators.filters import dedupe_posts
from moodscope.operators.terms import tag_terms
from moodscope.plans.watchlist import Schedule, counting_rows
from moodscope.sources.store import write_new_version
from moodscope.sources.tables import TERM_RESULT_COLUMNS

_KEY = ["term", "start_timestamp", "stop_timestamp"]


def recount_runs(posts: DataFrame, terms: DataFrame, runs: DataFrame, language: str, schedule: Schedule) -> DataFrame:
    """Term results of the distinct ranges in ``runs``, over the latest copy of each post, whenever it arrived.

    The ranges are those of productive runs of ``schedule``: at most one for
    each run, without overlap.
    """
    start, stop = F.unix_millis("start_timestamp"), F.unix_millis("stop_timestamp")
    ranges = runs.select("start_timestamp", "stop_timestamp").distinct().checkpoint()
    first, last = ranges.agg(F.min(start), F.max(stop)).first()
    if first is None:
        return runs.select(*TERM_RESULT_COLUMNS, F.lit(0).cast("bigint").alias("sentiment_sum")).limit(0)
    due_runs = ranges.select("*", F.explode(F.sequence(schedule.due_col(start), schedule.due_col(stop))).alias("due"))
    rows = counting_rows(dedupe_posts(posts), language, first, last)
    tagged = tag_terms(rows, terms, keep=["post_timestamp", "sentiment"])
    by_due = tagged.groupBy("term", schedule.due_col(F.col("post_timestamp")).alias("due")).agg(
        F.count("*").alias("n"), F.sum("sentiment").alias("s")
    )
    totals = by_due.join(F.broadcast(due_runs), "due").groupBy(*_KEY).agg(
        F.sum("n").alias("processed_posts"), F.sum("s").alias("sentiment_sum")
    )
    return totals.select(
        *_KEY,
        "processed_posts",
        F.col("processed_posts").cast("double").alias("total_relevance"),
        ((F.col("sentiment_sum") / F.col("processed_posts") + 1) / 2).alias("result"),
        "sentiment_sum",
    )


def restate_term_results(
    kept: DataFrame, runs: DataFrame, posts: DataFrame, terms: DataFrame, table: str, language: str, schedule: Schedule
) -> DataFrame:
    """One row per term and range whose posts or sentiment sum change when ``runs`` are counted anew.

    ``runs`` are the rows that the schedule appended after the rows ``kept``.
    The kept rows, unchanged, and the recounted ones become a new version of
    the versioned results table ``table``. The session needs a checkpoint folder.
    """
    recount = recount_runs(posts, terms, runs, language, schedule).checkpoint()
    write_new_version(kept.select(*TERM_RESULT_COLUMNS).unionByName(recount.select(*TERM_RESULT_COLUMNS)), table)

    # The stored result is a mean, so the sum it came from is the nearest whole number.
    stored_sum = F.round((2 * F.col("result") - 1) * F.col("processed_posts")).cast("bigint")
    stored = runs.select(*_KEY, F.col("processed_posts").alias("stored_posts"), F.col("result").alias("stored_result"), stored_sum.alias("stored_sum"))
    anew = recount.select(*_KEY, F.col("processed_posts").alias("restated_posts"), F.col("result").alias("restated_result"), "sentiment_sum")
    changed = ~(F.col("stored_posts").eqNullSafe(F.col("restated_posts")) & F.col("stored_sum").eqNullSafe(F.col("sentiment_sum")))
    return stored.join(anew, _KEY, "full").where(changed).select(
        *_KEY,
        F.coalesce("stored_posts", F.lit(0)).alias("stored_posts"),
        F.coalesce("restated_posts", F.lit(0)).alias("restated_posts"),
        "stored_result",
        "restated_result",
    )
