"""The search workload: sentiment per window and overall for one query.

``sentiment_search`` is the lazy result; ``run_search`` is the whole job: it
rejects a bad pattern or window size before writing anything, appends one
row with the JSON report to the search results, and upserts the counter of
the cleaned query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.metrics import METRIC_COLUMNS
from moodscope.functions.text import normalize_query_col
from moodscope.operators.filters import prepare_query
from moodscope.functions.timecols import epoch_ms_to_timestamp
from moodscope.operators.report import json_report
from moodscope.operators.windows import (
    check_window_size,
    global_metrics,
    search_window_totals,
    window_metrics,
)
from moodscope.plans.options import DEFAULT_TAG, SearchOptions
from moodscope.sources.store import append_atomically, read_latest_version, write_new_version
from moodscope.sources.tables import SEARCH_COUNTS_SCHEMA, SEARCH_RESULT_COLUMNS


def search_totals(posts: DataFrame, opts: SearchOptions, cleaned: str | None = None) -> DataFrame:
    """Per non-empty window: sentiment sum, matches, positives, negatives."""
    return search_window_totals(
        posts,
        opts.search_query,
        opts.language,
        opts.start_timestamp,
        opts.stop_timestamp,
        opts.window_size,
        cleaned,
    )


def series_from_totals(totals: DataFrame) -> DataFrame:
    """Window rows plus one global row (``window_end`` NULL) from window totals.

    Both halves read the same aggregate, so the plan shuffles once.
    """
    windows = window_metrics(totals)
    overall = global_metrics(totals).select(F.lit(None).cast("long").alias("window_end"), *METRIC_COLUMNS)
    return windows.unionByName(overall)


def sentiment_search(posts: DataFrame, opts: SearchOptions) -> DataFrame:
    """Window rows plus one global row (``window_end`` NULL) for a search."""
    return series_from_totals(search_totals(posts, opts))


def search_result_row(report: DataFrame, opts: SearchOptions, cleaned: str) -> DataFrame:
    """The stored row of a finished search, built around its report."""
    return report.select(
        F.lit(opts.job_id).cast("string").alias("job_id"),
        F.lit(cleaned).alias("search_query"),
        epoch_ms_to_timestamp(F.lit(int(opts.start_timestamp))).alias("start_timestamp"),
        epoch_ms_to_timestamp(F.lit(int(opts.stop_timestamp))).alias("stop_timestamp"),
        F.col("report").alias("result"),
        F.lit(opts.job_tag if opts.job_tag is not None else DEFAULT_TAG).alias("job_tag"),
    ).select(*SEARCH_RESULT_COLUMNS)


def save_search_result(report: DataFrame, opts: SearchOptions, cleaned: str, results_table: str) -> DataFrame:
    """Append the search's row to the results table; earlier rows stay as they are."""
    row = search_result_row(report, opts, cleaned)
    append_atomically(row, results_table, skip_empty=False)
    return row


def update_search_counts(counts: DataFrame, cleaned_queries: DataFrame) -> DataFrame:
    """Add one per accepted search to its cleaned query's counter, or insert it.

    ``cleaned_queries`` holds one row per accepted search (column ``term``).
    A union and one grouped sum, combined map-side: a query searched very
    often costs one partial row per task.
    """
    added = cleaned_queries.select("term", F.lit(1).cast("long").alias("times"))
    return (
        counts.select("term", "times")
        .unionByName(added)
        .groupBy("term")
        .agg(F.sum("times").cast("long").alias("times"))
    )


def upsert_search_counts(spark: SparkSession, counts_table: str, cleaned_queries: DataFrame) -> DataFrame:
    """Publish the upserted counters as a new version and return it."""
    current = read_latest_version(spark, counts_table, SEARCH_COUNTS_SCHEMA)
    updated = update_search_counts(current, cleaned_queries)
    write_new_version(updated, counts_table)
    return read_latest_version(spark, counts_table, SEARCH_COUNTS_SCHEMA)


def run_search(
    spark: SparkSession,
    posts: DataFrame,
    opts: SearchOptions,
    results_table: str,
    counts_table: str,
) -> DataFrame:
    """The search job: validate, aggregate, store the report, count the query.

    The window aggregate is checkpointed to the shared folder once, so the
    stored report and the returned series read it without scanning posts
    again, and a lost executor does not send either back to the scan.
    """
    size = check_window_size(opts.window_size)
    query = opts.search_query if opts.search_query is not None else "."
    cleaned, _ = prepare_query(spark, query)
    totals = search_totals(posts, opts.with_(window_size=size), cleaned).checkpoint(eager=True)
    if totals.where("window_end IS NULL").take(1):
        raise ValueError("a window of this search ends past the largest BIGINT; use a smaller window size")
    save_search_result(json_report(totals, opts.start_timestamp, size), opts, cleaned, results_table)
    upsert_search_counts(spark, counts_table, spark.range(1).select(F.lit(cleaned).alias("term")))
    return series_from_totals(totals)
