"""Watch-list jobs over a folder of tables, with the standard run options.

The standard run scores English posts for every stored term from the mark
left in the given results up to the clock 2024-07-01T00:00:00Z. Jobs that
write keep their tables in a fresh folder of the shared checkpoint location,
seeded with a copy of the given results, so each call is a clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.metrics import count_totals, polarity
from moodscope.functions.timecols import window_end_col
from moodscope.operators import incremental, terms as TM
from moodscope.plans import history, watchlist as W
from moodscope.plans.sqltext import quote, sql_normalize_text, sql_window_end
from moodscope.session import ensure_utc, work_dir
from moodscope.sources.store import read_append_table, seed_append_table
from moodscope.sources.tables import POST_COLUMNS, TERM_RESULTS_SCHEMA, read_named

LANGUAGE = "en"
DEFAULT_START = 1500000000000
NOW = 1719792000000  # 2024-07-01T00:00:00Z
RESUME_CLOCKS = (1711929600000, 1719792000000, 1719792000000)
LANGUAGES = ("en", "es", "pt", "fr", "de", "gl")
SCHEDULE = W.Schedule(base=1704067200000, runs=728)
SPAN_START, SPAN_STOP, DAY_MS = 1704067200000, 1719791999999, 86400000


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_named(spark, tables_dir, n) for n in names]


def _terms(spark, tables_dir) -> DataFrame:
    (watch,) = _read(spark, tables_dir, "watch_terms")
    return TM.load_terms(watch)


def _std_range(spark, tables_dir) -> tuple[int, int]:
    (results,) = _read(spark, tables_dir, "term_results")
    return incremental.resolve_range(results, DEFAULT_START, NOW)


def _seeded_results(spark, tables_dir, name: str = "term_results") -> str:
    (given,) = _read(spark, tables_dir, "term_results")
    table = f"{work_dir(spark, 'watch')}/{name}"
    seed_append_table(given, table)
    return table


# ---------------------------------------------------------------- SQL building blocks

_NORM_TERM = sql_normalize_text("term")
TERMS_SQL = f"SELECT DISTINCT {_NORM_TERM} AS term FROM watch_terms WHERE term IS NOT NULL AND {_NORM_TERM} <> ''"
_MATCH = "contains(' ' || p.c || ' ', ' ' || t.term || ' ') AND p.c <> t.term"
_POSTS_C = f"SELECT *, {sql_normalize_text('content')} AS c FROM posts WHERE content IS NOT NULL"
_MARK = f"coalesce((SELECT max(epoch_us(stop_timestamp)) // 1000 FROM term_results) + 1, {DEFAULT_START})"


def _counting_sql(language: str = LANGUAGE) -> str:
    return f"""
      SELECT p.*, t.term FROM ({_POSTS_C}) p JOIN ({TERMS_SQL}) t ON {_MATCH}
      WHERE p.post_timestamp IS NOT NULL AND p.sentiment IS NOT NULL AND p.language = {quote(language)}
        AND p.post_timestamp >= {_MARK} AND p.post_timestamp <= {NOW}"""


def _track_sql(language: str = LANGUAGE) -> str:
    return f"""
      SELECT term, make_timestamp({_MARK} * 1000) AS start_timestamp, make_timestamp({NOW}::BIGINT * 1000) AS stop_timestamp,
             count(*)::BIGINT AS processed_posts, count(*)::DOUBLE AS total_relevance,
             (sum(sentiment)::DOUBLE / count(*) + 1) / 2 AS result
      FROM ({_counting_sql(language)}) GROUP BY term"""


# ---------------------------------------------------------------- terms and matching


def load_terms_job(spark, tables_dir):
    return _terms(spark, tables_dir)


LOAD_TERMS_SQL = TERMS_SQL


def tag_terms_job(spark, tables_dir):
    (posts,) = _read(spark, tables_dir, "posts")
    return TM.tag_terms(posts, _terms(spark, tables_dir))


TAG_TERMS_SQL = f"""
SELECT p.post_id, p.crawled_at::TIMESTAMP AS crawled_at, p.nick, t.term, p.post_timestamp, p.sentiment, p.language
FROM ({_POSTS_C}) p JOIN ({TERMS_SQL}) t ON {_MATCH}"""


def posts_with_any_term_job(spark, tables_dir):
    (posts,) = _read(spark, tables_dir, "posts")
    return TM.posts_with_any_term(posts, _terms(spark, tables_dir))


_POST_COLS_SQL = ", ".join(POST_COLUMNS).replace("crawled_at", "crawled_at::TIMESTAMP AS crawled_at")
POSTS_WITH_ANY_TERM_SQL = f"""
SELECT {_POST_COLS_SQL} FROM ({_POSTS_C}) p
WHERE EXISTS (SELECT 1 FROM ({TERMS_SQL}) t WHERE {_MATCH})"""


def terms_per_post_job(spark, tables_dir):
    (posts,) = _read(spark, tables_dir, "posts")
    return TM.terms_per_post(TM.tag_terms(posts, _terms(spark, tables_dir), keep=["post_id"]))


TERMS_PER_POST_SQL = f"""
SELECT p.post_id, list_sort(list(DISTINCT t.term)) AS terms
FROM ({_POSTS_C}) p JOIN ({TERMS_SQL}) t ON {_MATCH} GROUP BY p.post_id"""


# ---------------------------------------------------------------- weights


def latest_author_weights_job(spark, tables_dir):
    (weights,) = _read(spark, tables_dir, "author_weights")
    return TM.latest_author_weights(weights)


LATEST_AUTHOR_WEIGHTS_SQL = """
SELECT nick, relevance, updated_at::TIMESTAMP AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY nick ORDER BY updated_at DESC) AS rn FROM author_weights) WHERE rn = 1"""


def with_relevance_job(spark, tables_dir):
    posts, weights = _read(spark, tables_dir, "posts", "author_weights")
    return TM.with_relevance(posts, weights)


WITH_RELEVANCE_SQL = f"""
SELECT p.post_id, p.crawled_at::TIMESTAMP AS crawled_at, p.nick, coalesce(w.relevance, 1.0) AS relevance
FROM posts p LEFT JOIN ({LATEST_AUTHOR_WEIGHTS_SQL}) w ON p.nick = w.nick"""


# ---------------------------------------------------------------- incremental range


def next_range_job(spark, tables_dir):
    (results,) = _read(spark, tables_dir, "term_results")
    return incremental.next_range(results, DEFAULT_START, NOW)


NEXT_RANGE_SQL = f"SELECT {_MARK}::BIGINT AS start_ms, {NOW}::BIGINT AS stop_ms"


def new_posts_job(spark, tables_dir):
    (posts,) = _read(spark, tables_dir, "posts")
    start, stop = _std_range(spark, tables_dir)
    return incremental.new_posts(posts, start, stop)


NEW_POSTS_SQL = f"SELECT {_POST_COLS_SQL} FROM posts WHERE post_timestamp >= {_MARK} AND post_timestamp <= {NOW}"


# ---------------------------------------------------------------- term scores


def _std_tagged(spark, tables_dir, keep=("sentiment",)):
    (posts,) = _read(spark, tables_dir, "posts")
    start, stop = _std_range(spark, tables_dir)
    return TM.tag_terms(W.counting_rows(posts, LANGUAGE, start, stop), _terms(spark, tables_dir), keep=list(keep))


def term_totals_job(spark, tables_dir):
    return TM.term_totals(_std_tagged(spark, tables_dir))


TERM_TOTALS_SQL = f"""
SELECT term, sum(sentiment)::BIGINT AS sentiment_sum, count(*)::BIGINT AS processed_posts,
       count(*)::DOUBLE AS total_relevance
FROM ({_counting_sql()}) GROUP BY term"""


def term_scores_job(spark, tables_dir):
    return TM.term_scores(TM.term_totals(_std_tagged(spark, tables_dir)))


TERM_SCORES_SQL = f"""
SELECT term, count(*)::BIGINT AS processed_posts, count(*)::DOUBLE AS total_relevance,
       (sum(sentiment)::DOUBLE / count(*) + 1) / 2 AS result
FROM ({_counting_sql()}) GROUP BY term"""


def order_terms_job(spark, tables_dir):
    return TM.order_terms(TM.term_scores(TM.term_totals(_std_tagged(spark, tables_dir))))


ORDER_TERMS_SQL = TERM_SCORES_SQL + " ORDER BY term COLLATE \"binary\""


def weighted_term_scores_job(spark, tables_dir):
    posts, weights = _read(spark, tables_dir, "posts", "author_weights")
    start, stop = _std_range(spark, tables_dir)
    return W.weighted_term_scores(posts, _terms(spark, tables_dir), weights, LANGUAGE, start, stop)


WEIGHTED_TERM_SCORES_SQL = f"""
SELECT term, make_timestamp({_MARK} * 1000) AS start_timestamp, make_timestamp({NOW}::BIGINT * 1000) AS stop_timestamp,
       count(*)::BIGINT AS processed_posts, sum(w)::DOUBLE AS total_relevance,
       coalesce((sum(w * sentiment) / nullif(sum(w), 0) + 1) / 2, 0.0) AS result
FROM (SELECT c.term, c.sentiment, coalesce(lw.relevance, 1.0) AS w
      FROM ({_counting_sql()}) c LEFT JOIN ({LATEST_AUTHOR_WEIGHTS_SQL}) lw ON c.nick = lw.nick)
GROUP BY term"""


def term_window_trends_job(spark, tables_dir):
    """Daily series per term over English posts of the first half of 2024."""
    (posts,) = _read(spark, tables_dir, "posts")
    rows = W.counting_rows(posts, LANGUAGE, SPAN_START, SPAN_STOP)
    tagged = TM.tag_terms(rows, _terms(spark, tables_dir), keep=["post_timestamp", "sentiment"])
    return term_window_trends(tagged, SPAN_START, DAY_MS)


def term_window_trends(tagged: DataFrame, start: int, size: int) -> DataFrame:
    """Per term and non-empty window: counting rows, sentiment, positives, negatives, polarity."""
    totals = (
        tagged.select("term", window_end_col("post_timestamp", start, size).alias("window_end"), "sentiment")
        .groupBy("term", "window_end")
        .agg(*count_totals())
    )
    return totals.select(
        "term",
        "window_end",
        F.col("matches").alias("processed_posts"),
        "sentiment_sum",
        "pos_matches",
        "neg_matches",
        polarity("sentiment_sum", "matches").alias("polarity"),
    )


TERM_WINDOW_TRENDS_SQL = f"""
SELECT term, window_end, count(*)::BIGINT AS processed_posts, sum(sentiment)::BIGINT AS sentiment_sum,
       count(*) FILTER (WHERE sentiment > 0)::BIGINT AS pos_matches,
       count(*) FILTER (WHERE sentiment < 0)::BIGINT AS neg_matches,
       (sum(sentiment)::DOUBLE / count(*) + 1) / 2 AS polarity
FROM (SELECT t.term, p.sentiment, {sql_window_end('p.post_timestamp', SPAN_START, DAY_MS)} AS window_end
      FROM ({_POSTS_C}) p JOIN ({TERMS_SQL}) t ON {_MATCH}
      WHERE p.post_timestamp IS NOT NULL AND p.sentiment IS NOT NULL AND p.language = 'en'
        AND p.post_timestamp BETWEEN {SPAN_START} AND {SPAN_STOP})
GROUP BY term, window_end"""


# ---------------------------------------------------------------- runs that write


def _run_standard_watch(spark, tables_dir) -> tuple[str, DataFrame]:
    """One standard run through the command-line entry point, in watch mode,
    against a store seeded with a copy of the given results."""
    from moodscope.plans import app
    from moodscope.sources.tables import table_path

    ensure_utc(spark)
    store = work_dir(spark, "watch")
    (given,) = _read(spark, tables_dir, "term_results")
    seed_append_table(given, f"{store}/term_results")
    rows = app.run(
        spark,
        app.WATCH,
        store,
        table_path(tables_dir, "posts"),
        terms=table_path(tables_dir, "watch_terms"),
        language=LANGUAGE,
        start_timestamp=DEFAULT_START,
        now=NOW,
    )
    return store, rows


def track_terms_job(spark, tables_dir):
    """One standard run; returns the rows it appended to the results."""
    return _run_standard_watch(spark, tables_dir)[1]


TRACK_TERMS_SQL = _track_sql()


def save_term_results_job(spark, tables_dir):
    """The results table after the standard run: earlier rows plus the run's rows."""
    store, _ = _run_standard_watch(spark, tables_dir)
    return read_append_table(spark, f"{store}/term_results", TERM_RESULTS_SCHEMA)


SAVE_TERM_RESULTS_SQL = f"""
SELECT term, start_timestamp::TIMESTAMP AS start_timestamp, stop_timestamp::TIMESTAMP AS stop_timestamp,
       processed_posts, total_relevance, result FROM term_results
UNION ALL {_track_sql()}"""


def resume_track_terms_job(spark, tables_dir):
    """Three consecutive runs on one results table; the rows each appended."""
    posts, watch = _read(spark, tables_dir, "posts", "watch_terms")
    terms = TM.load_terms(watch)
    table = _seeded_results(spark, tables_dir)
    out = None
    for i, now in enumerate(RESUME_CLOCKS, start=1):
        rows = W.track_terms(spark, posts, terms, table, LANGUAGE, DEFAULT_START, now)
        rows = rows.checkpoint(eager=True).select(F.lit(i).alias("run"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def track_terms_catch_up_job(spark, tables_dir):
    """The six-hourly schedule over the first half of 2024, replayed run by run."""
    posts, watch = _read(spark, tables_dir, "posts", "watch_terms")
    table = _seeded_results(spark, tables_dir)
    return W.track_terms_catch_up(spark, posts, TM.load_terms(watch), table, LANGUAGE, DEFAULT_START, SCHEDULE)


def track_terms_per_language_job(spark, tables_dir):
    """One results table per language, each starting from a copy of the given one."""
    posts, watch = _read(spark, tables_dir, "posts", "watch_terms")
    tables = {lang: _seeded_results(spark, tables_dir, f"term_results_{lang}") for lang in LANGUAGES}
    return W.track_terms_by_language(spark, posts, TM.load_terms(watch), tables, DEFAULT_START, NOW)


TRACK_TERMS_PER_LANGUAGE_SQL = " UNION ALL ".join(
    f"SELECT {quote(lang)} AS language, * FROM ({_track_sql(lang)})" for lang in LANGUAGES
)


def backfill_terms_job(spark, tables_dir):
    """Adds the history of new terms to a copy of the given results; returns the added rows."""
    (posts,) = _read(spark, tables_dir, "posts")
    table = _seeded_results(spark, tables_dir)
    return W.backfill_terms(spark, posts, _terms(spark, tables_dir), table, LANGUAGE)


BACKFILL_TERMS_SQL = f"""
SELECT term, r.start_timestamp::TIMESTAMP AS start_timestamp, r.stop_timestamp::TIMESTAMP AS stop_timestamp,
       count(*)::BIGINT AS processed_posts, count(*)::DOUBLE AS total_relevance, (sum(sentiment)::DOUBLE / count(*) + 1) / 2 AS result
FROM (SELECT t.term, p.sentiment, p.post_timestamp FROM ({_POSTS_C}) p
      JOIN ({TERMS_SQL}) t ON {_MATCH}
      WHERE p.sentiment IS NOT NULL AND p.language = {quote(LANGUAGE)}
        AND t.term NOT IN (SELECT term FROM term_results)) c
JOIN (SELECT DISTINCT start_timestamp, stop_timestamp FROM term_results) r
  ON c.post_timestamp BETWEEN epoch_ms(r.start_timestamp) AND epoch_ms(r.stop_timestamp)
GROUP BY ALL"""


# ---------------------------------------------------------------- history


def term_history_rollup_job(spark, tables_dir):
    (results,) = _read(spark, tables_dir, "term_results")
    return history.term_history_rollup(results)


TERM_HISTORY_ROLLUP_SQL = """
SELECT term, count(*)::BIGINT AS runs, sum(processed_posts)::BIGINT AS processed_posts,
       sum(total_relevance)::DOUBLE AS total_relevance,
       coalesce((sum((2 * result - 1) * total_relevance) / nullif(sum(total_relevance), 0) + 1) / 2, 0.0) AS result,
       min(start_timestamp)::TIMESTAMP AS first_start, max(stop_timestamp)::TIMESTAMP AS last_stop
FROM (SELECT DISTINCT ON (term, start_timestamp) * FROM term_results)
GROUP BY term"""


def audit_term_runs_job(spark, tables_dir):
    (results,) = _read(spark, tables_dir, "term_results")
    return history.audit_term_runs(results)


AUDIT_TERM_RUNS_SQL = """
SELECT start_timestamp::TIMESTAMP AS start_timestamp, stop_timestamp::TIMESTAMP AS stop_timestamp,
       row_count, terms, (row_count - distinct_rows)::BIGINT AS repeated_rows,
       (epoch_us(start_timestamp) // 1000
        - lag(epoch_us(stop_timestamp) // 1000) OVER (ORDER BY start_timestamp, stop_timestamp) - 1)::BIGINT AS gap_ms
FROM (SELECT start_timestamp, stop_timestamp, count(*)::BIGINT AS row_count, count(DISTINCT term)::BIGINT AS terms,
             count(DISTINCT (term, processed_posts, total_relevance, result))::BIGINT AS distinct_rows
      FROM term_results GROUP BY 1, 2)"""


def late_posts_job(spark, tables_dir):
    (posts,) = _read(spark, tables_dir, "posts")
    return history.late_posts(posts, LANGUAGE, SCHEDULE.base, SCHEDULE.every, SCHEDULE.runs)


LATE_POSTS_SQL = f"""
SELECT post_id, post_timestamp, crawled_at::TIMESTAMP AS crawled_at, due, (epoch_us(crawled_at) // 1000 - due)::BIGINT AS delay_ms
FROM (SELECT *, {SCHEDULE.base - 1} + {SCHEDULE.every} * greatest(1, (post_timestamp - {SCHEDULE.base - 1} + {SCHEDULE.every} - 1) // {SCHEDULE.every}) AS due
      FROM posts
      WHERE content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL AND language = 'en'
        AND post_timestamp BETWEEN {SCHEDULE.base} AND {SCHEDULE.clock(SCHEDULE.runs)})
WHERE epoch_us(crawled_at) // 1000 > due"""
