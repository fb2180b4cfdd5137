"""Search-side jobs over a folder of tables, with the standard report options.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` with their declared schemas, and returns a
lazy DataFrame. The standard search is the daily report of English posts
mentioning ``Gra`` over the first half of 2024. Beside each job that can be
stated in SQL sits a DuckDB text computing the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions import text as T
from moodscope.functions.timecols import epoch_ms_to_timestamp, timestamp_to_epoch_ms
from moodscope.operators import filters, windows
from moodscope.operators.report import json_report
from moodscope.plans import search as S
from moodscope.plans.options import SearchOptions
from moodscope.plans.sqltext import (
    quote,
    sql_metrics,
    sql_normalize_query,
    sql_normalize_text,
    sql_search_match,
    sql_totals,
    sql_window_end,
)
from moodscope.session import ensure_utc, work_dir
from moodscope.sources.store import read_append_table, read_latest_version, write_new_version
from moodscope.sources.tables import POST_COLUMNS, SEARCH_COUNTS_SCHEMA, SEARCH_RESULTS_SCHEMA, read_named, spread_small_input

SPAN_START = 1704067200000  # 2024-01-01T00:00:00Z
SPAN_STOP = 1719791999999  # 2024-06-30T23:59:59.999Z
DAY_MS = 86400000
APRIL_FIRST = (1711929600000, 1712015999999)  # one UTC day, both ends inclusive

STANDARD_SEARCH = SearchOptions(
    job_id="daily-gra-2024h1",
    search_query="Gra",
    language="en",
    start_timestamp=SPAN_START,
    stop_timestamp=SPAN_STOP,
    window_size=DAY_MS,
    job_tag="Daily",
)

_STD = STANDARD_SEARCH
_CLEANED_STD = "gra"
_POSTS = ", ".join(POST_COLUMNS)
_POSTS_SQL = _POSTS.replace("crawled_at", "crawled_at::TIMESTAMP AS crawled_at")


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_named(spark, tables_dir, "posts")


def _counting_sql(opts: SearchOptions = _STD, cleaned: str = _CLEANED_STD, language_filter: bool = True) -> str:
    lang = f"AND language = {quote(opts.language)}" if language_filter else ""
    return f"""
      SELECT * FROM posts
      WHERE content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL
        AND language IS NOT NULL {lang}
        AND post_timestamp BETWEEN {opts.start_timestamp} AND {opts.stop_timestamp}
        AND {sql_search_match('content', cleaned)}"""


def _window_totals_sql(opts: SearchOptions = _STD) -> str:
    return f"""
      SELECT {sql_window_end('post_timestamp', opts.start_timestamp, opts.window_size)} AS window_end, {sql_totals()}
      FROM ({_counting_sql(opts)}) GROUP BY 1"""


# ---------------------------------------------------------------- scans


def scan_posts_job(spark, tables_dir):
    """The post table as stored, declared schema, six columns."""
    from moodscope.sources.tables import scan_posts, table_path

    return scan_posts(spark, table_path(tables_dir, "posts")).drop("crawled_at")


SCAN_POSTS_SQL = "SELECT post_id, nick, content, post_timestamp, sentiment, language FROM posts"


# ---------------------------------------------------------------- filters


def complete_posts_job(spark, tables_dir):
    return filters.complete_posts(_posts(spark, tables_dir))


COMPLETE_POSTS_SQL = f"""
SELECT {_POSTS_SQL} FROM posts
WHERE content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL AND language IS NOT NULL"""


def filter_language_job(spark, tables_dir):
    return filters.filter_language(_posts(spark, tables_dir), "en")


FILTER_LANGUAGE_SQL = f"SELECT {_POSTS_SQL} FROM posts WHERE language = 'en'"


def filter_time_range_job(spark, tables_dir):
    return filters.filter_time_range(_posts(spark, tables_dir), *APRIL_FIRST)


FILTER_TIME_RANGE_SQL = (
    f"SELECT {_POSTS_SQL} FROM posts WHERE post_timestamp BETWEEN {APRIL_FIRST[0]} AND {APRIL_FIRST[1]}"
)


def search_posts_job(spark, tables_dir):
    return filters.search_posts(_posts(spark, tables_dir), _STD.search_query)


SEARCH_POSTS_SQL = f"""
SELECT {_POSTS_SQL} FROM posts WHERE content IS NOT NULL AND {sql_search_match('content', _CLEANED_STD)}"""


def flag_sentiment_job(spark, tables_dir):
    return filters.flag_sentiment(_posts(spark, tables_dir))


FLAG_SENTIMENT_SQL = """
SELECT post_id, crawled_at::TIMESTAMP AS crawled_at, sentiment,
       CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment > 0 THEN 1 ELSE 0 END AS positive,
       CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment < 0 THEN 1 ELSE 0 END AS negative
FROM posts"""


def validate_posts_job(spark, tables_dir):
    return filters.validate_posts(_posts(spark, tables_dir))


VALIDATE_POSTS_SQL = """
SELECT post_id, crawled_at::TIMESTAMP AS crawled_at,
       list_filter([CASE WHEN content IS NULL THEN 'content' END,
                    CASE WHEN post_timestamp IS NULL THEN 'post_timestamp' END,
                    CASE WHEN sentiment IS NULL THEN 'sentiment' END,
                    CASE WHEN language IS NULL THEN 'language' END], lambda x: x IS NOT NULL) AS missing
FROM posts
WHERE content IS NULL OR post_timestamp IS NULL OR sentiment IS NULL OR language IS NULL"""


def dedupe_posts_job(spark, tables_dir):
    return filters.dedupe_posts(_posts(spark, tables_dir))


DEDUPE_POSTS_SQL = f"""
SELECT {_POSTS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY crawled_at DESC) AS rn FROM posts
) WHERE rn = 1"""


# ---------------------------------------------------------------- text


def _content_job(fn):
    def job(spark, tables_dir):
        return fn(spread_small_input(_posts(spark, tables_dir).select("post_id", "crawled_at", "content")), "content")

    job.__doc__ = f"posts.content through {fn.__name__}."
    return job


fold_accents_job = _content_job(T.fold_accents)
lowercase_ascii_job = _content_job(T.lowercase_ascii)
strip_urls_job = _content_job(T.strip_urls)
strip_punctuation_job = _content_job(T.strip_punctuation)
strip_symbols_job = _content_job(T.strip_symbols)
squeeze_spaces_job = _content_job(T.squeeze_spaces)
normalize_text_job = _content_job(T.normalize_text)


def _content_sql(expr: str) -> str:
    return f"SELECT post_id, crawled_at::TIMESTAMP AS crawled_at, {expr} AS content FROM posts"


FOLD_ACCENTS_SQL = _content_sql(f"translate(content, {quote(T.ACCENTED)}, {quote(T.UNACCENTED)})")
LOWERCASE_ASCII_SQL = _content_sql(f"translate(content, {quote(T.UPPER)}, {quote(T.LOWER)})")
STRIP_URLS_SQL = _content_sql(f"regexp_replace(content, {quote(T.URL_PATTERN)}, ' ', 'g')")
STRIP_PUNCTUATION_SQL = _content_sql(f"translate(content, {quote(T.PUNCTUATION)}, {quote(' ' * len(T.PUNCTUATION))})")
STRIP_SYMBOLS_SQL = _content_sql("regexp_replace(content, '[^a-z0-9_ ]', ' ', 'g')")
SQUEEZE_SPACES_SQL = _content_sql(
    f"regexp_replace(regexp_replace(content, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), {quote(T.CONTROL_EDGES)}, '', 'g')"
)
NORMALIZE_TEXT_SQL = _content_sql(sql_normalize_text("content"))


def normalize_queries_job(spark, tables_dir):
    ensure_utc(spark)
    req = read_named(spark, tables_dir, "search_requests")
    return T.normalize_queries(req.select("job_id", "requested_at", "search_query"), "search_query", "cleaned_query")


NORMALIZE_QUERIES_SQL = f"""
SELECT job_id, requested_at::TIMESTAMP AS requested_at, search_query, {sql_normalize_query('search_query')} AS cleaned_query
FROM search_requests"""


def convert_epochs_job(spark, tables_dir):
    """Epoch ms to timestamps and back, for the result tables' ranges."""
    posts = _posts(spark, tables_dir)
    return posts.select(
        "post_id",
        "post_timestamp",
        epoch_ms_to_timestamp("post_timestamp").alias("post_time"),
        "crawled_at",
        timestamp_to_epoch_ms("crawled_at").alias("crawled_ms"),
    )


CONVERT_EPOCHS_SQL = """
SELECT post_id, post_timestamp, make_timestamp(post_timestamp * 1000) AS post_time,
       crawled_at::TIMESTAMP AS crawled_at, epoch_us(crawled_at) // 1000 AS crawled_ms
FROM posts"""


# ---------------------------------------------------------------- windows and metrics


def assign_windows_job(spark, tables_dir):
    posts = _posts(spark, tables_dir)
    return windows.assign_windows(posts, SPAN_START, SPAN_STOP, DAY_MS).select(
        "post_id", "crawled_at", "post_timestamp", "window_end"
    )


ASSIGN_WINDOWS_SQL = f"""
SELECT post_id, crawled_at::TIMESTAMP AS crawled_at, post_timestamp,
       {sql_window_end('post_timestamp', SPAN_START, DAY_MS)} AS window_end
FROM posts WHERE post_timestamp BETWEEN {SPAN_START} AND {SPAN_STOP}"""


def _std_totals(spark, tables_dir):
    return S.search_totals(_posts(spark, tables_dir), _STD)


def window_totals_job(spark, tables_dir):
    return windows.window_totals_report(_std_totals(spark, tables_dir))


WINDOW_TOTALS_SQL = f"""
SELECT window_end, sentiment_sum, matches, pos_matches AS positives, neg_matches AS negatives
FROM ({_window_totals_sql()})"""


def window_metrics_job(spark, tables_dir):
    return windows.window_metrics(_std_totals(spark, tables_dir))


WINDOW_METRICS_SQL = f"SELECT window_end, {sql_metrics()} FROM ({_window_totals_sql()})"


def order_windows_job(spark, tables_dir):
    return windows.order_windows(windows.window_metrics(_std_totals(spark, tables_dir)))


ORDER_WINDOWS_SQL = WINDOW_METRICS_SQL + " ORDER BY window_end"


def global_totals_job(spark, tables_dir):
    return windows.global_totals(_std_totals(spark, tables_dir))


_GLOBAL_TOTALS_INNER = f"SELECT {sql_totals()} FROM ({_counting_sql()})"
GLOBAL_TOTALS_SQL = f"""
SELECT sentiment_sum, matches, pos_matches, neg_matches,
       (pos_matches + neg_matches)::BIGINT AS pol_matches,
       (matches - pos_matches - neg_matches)::BIGINT AS neutral_matches
FROM ({_GLOBAL_TOTALS_INNER})"""


def global_metrics_job(spark, tables_dir):
    return windows.global_metrics(_std_totals(spark, tables_dir))


GLOBAL_METRICS_SQL = f"SELECT {sql_metrics()} FROM ({_GLOBAL_TOTALS_INNER})"


def json_report_job(spark, tables_dir):
    return json_report(_std_totals(spark, tables_dir), _STD.start_timestamp, _STD.window_size)


def _run_standard_search(spark, tables_dir) -> tuple[str, DataFrame]:
    """The standard search through the command-line entry point, in search mode.

    Results and counters live in a fresh store folder of the shared checkpoint
    location, seeded from the given counters, so every call is a clean run.
    """
    from moodscope.plans import app
    from moodscope.sources.tables import table_path

    ensure_utc(spark)
    store = work_dir(spark, "search")
    write_new_version(read_named(spark, tables_dir, "search_counts"), f"{store}/search_counts")
    series = app.run(
        spark,
        app.SEARCH,
        store,
        table_path(tables_dir, "posts"),
        job_id=_STD.job_id,
        search_query=_STD.search_query,
        language=_STD.language,
        start_timestamp=_STD.start_timestamp,
        stop_timestamp=_STD.stop_timestamp,
        window_size=_STD.window_size,
        job_tag=_STD.job_tag,
    )
    return store, series


def sentiment_search_job(spark, tables_dir):
    """The whole search job: window rows plus the global row; stores its
    report and counts its query on the way."""
    return _run_standard_search(spark, tables_dir)[1]


SENTIMENT_SEARCH_SQL = f"""
SELECT window_end, {sql_metrics()} FROM ({_window_totals_sql()})
UNION ALL
SELECT NULL::BIGINT AS window_end, {sql_metrics()} FROM ({_GLOBAL_TOTALS_INNER})"""


def save_search_result_job(spark, tables_dir):
    """Runs the standard search and returns the stored results table."""
    store, _ = _run_standard_search(spark, tables_dir)
    return read_append_table(spark, f"{store}/search_results", SEARCH_RESULTS_SCHEMA)


def update_search_counts_job(spark, tables_dir):
    """Counters after every accepted search request of the table is counted."""
    from moodscope.plans.requests import accepted_requests, effective_requests

    ensure_utc(spark)
    root = work_dir(spark, "counts")
    counts = f"{root}/search_counts"
    write_new_version(read_named(spark, tables_dir, "search_counts"), counts)
    accepted = accepted_requests(effective_requests(read_named(spark, tables_dir, "search_requests")))
    return S.upsert_search_counts(spark, counts, accepted.select(F.col("cleaned_query").alias("term")))


# ---------------------------------------------------------------- language splits


def search_by_language_job(spark, tables_dir):
    """Overall sentiment of the standard query's posts for every language label."""
    from moodscope.plans.breakdowns import search_by_language

    return search_by_language(_posts(spark, tables_dir), _STD.search_query, SPAN_START, SPAN_STOP)


SEARCH_BY_LANGUAGE_SQL = f"""
SELECT language, {sql_metrics()} FROM (
  SELECT language, {sql_totals()} FROM ({_counting_sql(language_filter=False)}) GROUP BY language)"""


def language_day_sentiment_job(spark, tables_dir):
    """Daily sentiment per language label over all complete posts."""
    from moodscope.plans.breakdowns import language_day_sentiment

    return language_day_sentiment(_posts(spark, tables_dir), SPAN_START, SPAN_STOP, DAY_MS)


LANGUAGE_DAY_SENTIMENT_SQL = f"""
SELECT language, window_end, {sql_metrics()} FROM (
  SELECT language, {sql_window_end('post_timestamp', SPAN_START, DAY_MS)} AS window_end, {sql_totals()}
  FROM posts
  WHERE content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL AND language IS NOT NULL
    AND post_timestamp BETWEEN {SPAN_START} AND {SPAN_STOP}
  GROUP BY 1, 2)"""
