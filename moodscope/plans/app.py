"""One entry point for both workloads; a mode option picks which.

    python -m moodscope.plans.app --store /data/sentiment --posts /data/posts \\
        --mode search -q "cafe|coffee" -l en -b 1704067200000 -e 1706745599999 -w 3600000

    python -m moodscope.plans.app --store /data/sentiment --posts /data/posts \\
        --mode watch --terms /data/watch_terms --now 1719792000000

Options default to query '.' (which matches every post), language
'en', range 1500000000000-1600000000000, 15-minute windows, tag
'untagged'. The store folder holds the result tables: ``search_results``
and ``term_results`` (append tables) and ``search_counts`` (versioned).
In watch mode the range start comes from the stored results and the stop is
the clock (``--now``, default: the current time).
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession

from moodscope.operators.terms import load_terms
from moodscope.plans.options import (
    DEFAULT_JOB_ID,
    DEFAULT_LANGUAGE,
    DEFAULT_QUERY,
    DEFAULT_START,
    DEFAULT_STOP,
    DEFAULT_TAG,
    DEFAULT_WINDOW,
    SearchOptions,
)
from moodscope.plans.search import run_search
from moodscope.plans.watchlist import track_terms
from moodscope.session import ensure_utc
from moodscope.sources.tables import WATCH_TERMS_SCHEMA, read_table, scan_posts

SEARCH, WATCH = "search", "watch"


def run(
    spark: SparkSession,
    mode: str,
    store: str,
    posts: str,
    terms: str | None = None,
    posts_format: str = "parquet",
    job_id: str = DEFAULT_JOB_ID,
    search_query: str | None = DEFAULT_QUERY,
    language: str = DEFAULT_LANGUAGE,
    start_timestamp: int = DEFAULT_START,
    stop_timestamp: int = DEFAULT_STOP,
    window_size: int = DEFAULT_WINDOW,
    job_tag: str | None = DEFAULT_TAG,
    now: int | None = None,
) -> DataFrame:
    """Run one workload; returns the search series or the appended term rows."""
    ensure_utc(spark)
    store = store.rstrip("/")
    post_table = scan_posts(spark, posts, posts_format)
    if mode == SEARCH:
        opts = SearchOptions(job_id, search_query, language, start_timestamp, stop_timestamp, window_size, job_tag)
        return run_search(spark, post_table, opts, f"{store}/search_results", f"{store}/search_counts")
    if mode == WATCH:
        if terms is None:
            raise ValueError("watch mode needs the watch-list table (terms)")
        clock = int(time.time() * 1000) if now is None else int(now)
        watch = load_terms(read_table(spark, terms, WATCH_TERMS_SCHEMA))
        return track_terms(spark, post_table, watch, f"{store}/term_results", language, start_timestamp, clock)
    raise ValueError(f"unknown mode {mode!r}; use {SEARCH!r} or {WATCH!r}")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="moodscope", description="Sentiment search and watch-list scoring")
    p.add_argument("--mode", choices=[SEARCH, WATCH], default=SEARCH)
    p.add_argument("--store", required=True, help="folder of the result tables")
    p.add_argument("--posts", required=True, help="post table (folder or file)")
    p.add_argument("--posts-format", default="parquet")
    p.add_argument("--terms", help="watch-list table (watch mode)")
    p.add_argument("-i", "--job-id", default=DEFAULT_JOB_ID)
    p.add_argument("-q", "--search-query", default=DEFAULT_QUERY)
    p.add_argument("-l", "--language", default=DEFAULT_LANGUAGE)
    p.add_argument("-b", "--start-timestamp", type=int, default=DEFAULT_START)
    p.add_argument("-e", "--stop-timestamp", type=int, default=DEFAULT_STOP)
    p.add_argument("-w", "--window-size", type=int, default=DEFAULT_WINDOW)
    p.add_argument("-t", "--job-tag", default=DEFAULT_TAG)
    p.add_argument("--now", type=int, help="clock of a watch-list run, epoch ms")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"moodscope_{args.job_id}").getOrCreate()
    result = run(
        spark,
        args.mode,
        args.store,
        args.posts,
        terms=args.terms,
        posts_format=args.posts_format,
        job_id=args.job_id,
        search_query=args.search_query,
        language=args.language,
        start_timestamp=args.start_timestamp,
        stop_timestamp=args.stop_timestamp,
        window_size=args.window_size,
        job_tag=args.job_tag,
        now=args.now,
    )
    for row in result.orderBy(result.columns[0]).toLocalIterator():
        print(*row, sep="\t")


if __name__ == "__main__":
    main()
